"""Incremental and streaming jobs: trip files arriving one at a time and
survey batches merged into an existing star schema."""
