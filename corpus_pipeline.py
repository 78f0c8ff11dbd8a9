"""Prepare a document table for training: filter, de-duplicate, mix and encode.

Each stage takes all rows the one before it kept, written as Parquet in between.
All stages but the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cleanlens.llm.bpe import encode_documents, tokenizer_definition
from cleanlens.llm.common import growing, read_table, staged
from cleanlens.llm.lines import drop_repeated_lines
from cleanlens.llm.mixing import mix_documents
from cleanlens.llm.near_duplicates import near_duplicates
from cleanlens.llm.toxicity import fit_toxicity, score_toxicity

REMEMBERED = 300_000  # chunks per Python worker; the encoder shares its memory with what earlier stages left


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, trained on the labels table, does not reject."""
    model = fit_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return score_toxicity(docs, model, keep_text=True).where("predicted = 0").select(*docs.columns)


def drop_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without repeated lines; those left without any text go."""
    return drop_repeated_lines(docs).where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near duplicates, and all others."""
    dropped = near_duplicates(docs).where(~F.col("kept")).select("doc_id")
    return docs.join(growing(dropped), "doc_id", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mix_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document of the mix, with the text they decode to."""
    return encode_documents(docs.select("doc_id", "source", "text"), tokenizer_definition(), remembered=REMEMBERED)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_lines),
    ("near-duplicate documents", drop_near_duplicates),
    ("source mix", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
