"""Packing of examples into sequences under several limits at once.

Every sequence has room for so many tokens, so many segments and so many tokens
that bear loss. The open sequence takes the waiting example whose demands, seen as
a vector, have the largest dot product with the room that is left, until none fits.
"""

from __future__ import annotations

import os
import zlib
from base64 import b64decode
from collections.abc import Iterator
from functools import lru_cache
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cleanlens.llm.common import map_texts, read_table, staged

TOKENIZER_FILE = "byte_bpe_50k.tiktoken"
# How the vocabulary splits a text before merging.
PIECES = r"""'(?:s|t|re|ve|m|ll|d)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
SPECIAL = {"<|endoftext|>": 50256}
END = 1  # id after the last one of a document
PER_TASK = 20_000  # pieces packed by one task, at least


class Limits(NamedTuple):
    """Room of one sequence."""

    tokens: int = 2048
    segments: int = 256
    loss_tokens: int = 2048


def pack(demands: np.ndarray, limits: Limits) -> tuple[np.ndarray, np.ndarray]:
    """Sequence of each example, from 0, and the tokens before it there; each row of ``demands`` fits the limits."""
    kinds, kind, left = np.unique(demands, axis=0, return_inverse=True, return_counts=True)
    waiting = [p.tolist() for p in np.split(np.argsort(kind.ravel(), kind="stable"), np.cumsum(left)[:-1])]
    shares = kinds / limits
    weighted = shares * (left @ shares)  # what is scarce in total counts more
    sequence, offset = np.zeros(len(demands), np.int64), np.zeros(len(demands), np.int64)
    for number in count():
        if not left.any():
            return sequence, offset
        room = np.array(limits)
        while (fits := np.flatnonzero((left > 0) & (kinds <= room).all(axis=1))).size:
            best = fits[np.argmax(weighted[fits] @ (room / limits))]
            example = waiting[best].pop()
            sequence[example], offset[example] = number, limits.tokens - room[0]
            room, left[best] = room - kinds[best], left[best] - 1


def pack_examples(examples: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """Deal examples with columns tokens and loss_tokens into sequences.

    Adds ``sequence_id`` and ``offset``, the tokens before the example in its
    sequence. All rows come back, repeated ones too; an example that exceeds a limit
    on its own has no sequence (both NULL). A NULL number counts as 0. Input columns
    named like a new one are replaced. Each Arrow batch is packed by itself, so there
    is no shuffle, and a batch leaves one sequence partly empty. As the sequences
    depend on the batches, ``examples`` should be a stored table.
    """
    examples = examples.drop("sequence_id", "offset")
    schema = T.StructType(examples.schema.fields + [T.StructField(name, T.LongType()) for name in ("sequence_id", "offset")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        out, first = to_arrow_schema(schema), TaskContext.get().partitionId() << 40
        for batch in batches:
            tokens, loss = (batch.column(name).fill_null(0).to_numpy(zero_copy_only=False) for name in ("tokens", "loss_tokens"))
            demands = np.column_stack([tokens, np.ones_like(tokens), loss]).astype(np.int64)
            fits = (demands <= limits).all(axis=1)
            found = np.zeros((2, len(demands)), np.int64)
            found[:, fits] = pack(demands[fits], limits)
            ids, offsets = pa.array(found[0] + first, mask=~fits), pa.array(found[1], mask=~fits)
            yield pa.RecordBatch.from_arrays([*batch.columns, ids, offsets], schema=out)
            first += int(found[0].max(initial=-1)) + 1

    return examples.mapInArrow(run, schema)


@lru_cache(maxsize=1)
def encoding_for(ranks: bytes):
    """The encoding of this Python worker, from the content of a file with one token and its rank per line."""
    import tiktoken

    tokens = {b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("bytes", pat_str=PIECES, mergeable_ranks=tokens, special_tokens=SPECIAL)


def tokenizer_ranks(folder: str | None = None) -> bytes:
    """Content of the vocabulary file in a folder, by default the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), "rb") as file:
        return file.read()


def document_pieces(docs: DataFrame, ranks: bytes, most: int = Limits().tokens, digests: bool = False) -> DataFrame:
    """Token ids of each ``text`` with END after them, cut into pieces of ``most`` ids and a shorter last one.

    One row per piece: the other columns of ``docs``, doc_tokens (ids of the whole
    document), start, tokens (ids of the piece) and either ``ids`` or, with ``digests``,
    their CRC-32 as ``ids_crc32``. A NULL or empty text is one piece that holds END
    alone. Input columns named like a new one are replaced.
    """
    name, kind = ("ids_crc32", "long") if digests else ("ids", "array<int>")

    def make():
        encoding = encoding_for(ranks)

        def pieces(text):
            ids = np.append(encoding.encode_to_numpy(text or "", allowed_special="all"), END).astype("<u4")
            parts = [ids[at : at + most] for at in range(0, len(ids), most)]
            return len(ids), [zlib.crc32(part) for part in parts] if digests else parts

        def work(texts):
            sizes, parts = zip(*map(pieces, texts)) if texts else ((), ())
            return {"doc_tokens": sizes, "parts": parts}

        return work

    docs = docs.drop("doc_tokens", "parts", "at", "start", "tokens", name)
    cut = map_texts(docs, make, {"doc_tokens": "long", "parts": f"array<{kind}>"})
    cut = cut.select(*[c for c in cut.columns if c != "parts"], F.posexplode("parts").alias("at", name))
    start = F.col("at").cast("long") * most
    cut = cut.withColumn("start", start).withColumn("tokens", F.least(F.lit(most), F.col("doc_tokens") - start))
    return cut.drop("at")


def pack_documents(docs: DataFrame, ranks: bytes, limits: Limits = Limits(), digests: bool = False) -> DataFrame:
    """The pieces of all documents, packed; every token of a document bears loss."""
    pieces = document_pieces(docs, ranks, min(limits.tokens, limits.loss_tokens), digests)
    pieces = staged(pieces.withColumn("loss_tokens", F.col("tokens")), "pieces")
    return pack_examples(pieces.coalesce(max(1, pieces.count() // PER_TASK)), limits)


def packing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every piece of every document in the packed sequences."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    packed = pack_documents(docs, tokenizer_ranks(), digests=True)
    return packed.select("doc_id", "start", F.col("tokens").alias("length"), "ids_crc32", "doc_tokens", "sequence_id", "offset")
