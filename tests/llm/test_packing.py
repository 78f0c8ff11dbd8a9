"""Packing under several limits, and documents cut into pieces of token ids."""

import os
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from cleanlens.llm import packing
from cleanlens.llm.packing import Limits


def sequences(rows):
    """Rows of each sequence in their order; checks that they follow each other without gaps."""
    found = defaultdict(list)
    for row in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"], r["tokens"])):
        assert row["offset"] == sum(r["tokens"] for r in found[row["sequence_id"]])
        found[row["sequence_id"]].append(row)
    return found


def test_examples_keep_all_three_limits(spark):
    # Made-up instruction data: long prompts with short answers, and short prompts with long answers.
    rng = np.random.default_rng(5)
    rows = [(k, int(n), int(n * rng.choice([0.1, 0.9]))) for k, n in enumerate(rng.integers(1, 550, 3000))]
    rows += [(-1, 0, 0), (-2, None, None), (-3, 1001, 0), (-4, 900, 501), (7, 5, 5), (7, 5, 5)]
    limits = Limits(tokens=1000, segments=6, loss_tokens=500)
    examples = spark.createDataFrame(rows, "id long, tokens long, loss_tokens long").coalesce(2)
    packed = packing.pack_examples(examples, limits).fillna(0, ["tokens", "loss_tokens"]).collect()
    assert sorted(r["id"] for r in packed) == sorted(r[0] for r in rows)
    assert {r["id"] for r in packed if r["sequence_id"] is None} == {-3, -4}
    full = sequences([r for r in packed if r["sequence_id"] is not None])
    for parts in full.values():
        assert len(parts) <= 6 and sum(r["tokens"] for r in parts) <= 1000 and sum(r["loss_tokens"] for r in parts) <= 500
    # No packing can do with fewer sequences than the scarcer of the two sums needs.
    fewest = max(sum(r[1] for r in rows[:3000]) / 1000, sum(r[2] for r in rows[:3000]) / 500)
    assert len(full) <= 1.2 * fewest


def test_documents_leave_little_padding(spark):
    sizes = np.random.default_rng(6).lognormal(6, 1, 20_000).astype(int) % 2048 + 1
    sequence, _ = packing.pack(np.column_stack([sizes, np.ones_like(sizes), sizes]), Limits())
    assert sizes.sum() / (2048 * (sequence.max() + 1)) > 0.999


def test_pieces_hold_the_ids_of_the_public_tokenizer(spark):
    texts = ["", None, " ", "One  two\n\n three\t", "naïve café №5 ½ 日本語 \x1c\x85 don't", "a<|endoftext|> b", "word " * 3000 + "end", "x" * 5000]
    docs = spark.createDataFrame([(k, t, k) for k, t in enumerate([*texts, texts[3]])], "doc_id long, text string, start long")
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    whole = packing.pack_documents(docs, packing.tokenizer_ranks()).collect()
    digests = packing.pack_documents(docs, packing.tokenizer_ranks(), digests=True).collect()
    for k, text in enumerate([*texts, texts[3]]):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        parts = sorted((r for r in whole if r["doc_id"] == k), key=lambda r: r["start"])
        assert [i for r in parts for i in r["ids"]] == ids
        assert all(r["doc_tokens"] == len(ids) and r["tokens"] == len(r["ids"]) <= 2048 for r in parts)
        crcs = [zlib.crc32(np.array(r["ids"], "<u4")) for r in parts]
        assert crcs == [r["ids_crc32"] for r in sorted(digests, key=lambda r: r["start"]) if r["doc_id"] == k]
    assert len(sequences(whole)) == -(-sum(r["tokens"] for r in whole) // 2048)
    assert packing.pack_documents(docs.limit(0), packing.tokenizer_ranks()).count() == 0
