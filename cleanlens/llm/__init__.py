"""Corpus preparation for language-model training: filters, duplicates, mixing and tokens.

Each module holds one operator. The ``*_job(spark, tables_dir)`` functions
apply it to a whole table of a folder and return the full result.
"""
