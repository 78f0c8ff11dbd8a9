"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cleanlens.session import new_work_dir

# A word is a run of characters other than the space and the five ASCII control
# characters that separate words and lines. In UTF-8 this is what bytes.split() gives.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SLICE_BYTES = 2_000_000


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write a table below the shared folder of the session and read it back.

    It cuts the lineage: later steps read files that every executor can reach,
    so nothing is computed twice and a lost executor costs no earlier step.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def growing(df: DataFrame) -> DataFrame:
    """Mark a join side that grows with the corpus: it is shuffled at every size, never broadcast."""
    return df.hint("merge")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def without_lines(text: Column, places: Column) -> Column:
    """The text without the lines at ``places``, numbered from 0; NULL places leave it as it is."""
    # An array of one element binds the split text, so it is split once. array_except hashes the places.
    def rest(lines: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), places)
        return F.transform(kept, lambda at: F.get(lines, at))

    left = F.flatten(F.transform(F.array(F.split(text, "\n")), rest))
    return F.when(places.isNull(), text).otherwise(F.array_join(left, "\n"))


def id_bucket(key: Column, buckets: int) -> Column:
    """Stable fold of a row: crc32 of its id written as text, modulo the number of folds."""
    return F.crc32(key.cast("string").cast("binary")) % buckets


def text_slices(batch: pa.RecordBatch, text: str) -> Iterator[pa.RecordBatch]:
    """Cut a batch where its texts exceed SLICE_BYTES, so that Python holds few split words at a time."""
    sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // SLICE_BYTES)) + 1
    for start, end in pairwise([0, *cuts.tolist(), batch.num_rows]):
        yield batch.slice(start, end - start)


def map_texts(
    df: DataFrame, make: Callable[[], Callable[[list], dict]], fields: dict[str, str], text: str = "text", keep_text: bool = False
) -> DataFrame:
    """Add columns computed from whole texts, one Arrow batch at a time.

    ``make`` runs once per task and returns a function from a list of texts
    (``None`` for NULL) to one list or array per name of ``fields``. All other
    columns pass through; the text itself is dropped unless ``keep_text`` is set.
    """
    passed = [f for f in df.schema.fields if keep_text or f.name != text]
    schema = T.StructType(passed + [T.StructField(k, T.DataType.fromDDL(v)) for k, v in fields.items()])
    columns = [f.name for f in passed]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        out, work = to_arrow_schema(schema), make()
        for batch in (part for whole in batches for part in text_slices(whole, text)):
            found = work(batch.column(text).to_pylist())
            arrays = [batch.column(name) for name in columns]
            arrays += [pa.array(found[name], out.field(name).type) for name in fields]
            yield pa.RecordBatch.from_arrays(arrays, names=out.names)

    return df.mapInArrow(run, schema)


def bounded_sample(df: DataFrame, key: str, most: int) -> DataFrame:
    """At most ``most`` rows, the same ones in every run: those whose ids hash lowest.

    Only ids are ranked; the rows are then fetched by a join with that short list.
    """
    ids = df.select(key).where(F.col(key).isNotNull()).distinct()
    chosen = ids.orderBy(F.xxhash64(key), key).limit(most)
    return df.join(F.broadcast(chosen), key, "left_semi")
