"""Merging survey batches into an existing star schema.

Dimension ids derive from the natural key only, so an existing row never
changes and a new key gets the id it would have had in a full rebuild. Each
batch writes its new dimension rows and its facts into folders named after
the batch; rerunning a batch overwrites exactly those folders, so a replay
after a stop adds no duplicate facts or dimension rows.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cleanlens.operators.star import assert_unique_ids, build_dimension, natural_key_id
from cleanlens.plans.adoption import FACT_MEASURES, STAR_DIMENSIONS, clean_survey

BATCH_COLUMN = "batch"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def read_star_table(spark: SparkSession, star_dir: str, name: str) -> DataFrame:
    """One star table, without its batch column."""
    return spark.read.parquet(f"{star_dir.rstrip('/')}/{name}").drop(BATCH_COLUMN)


def merge_survey_batch(spark: SparkSession, raw_batch: DataFrame, star_dir: str, batch: str) -> None:
    """Clean one raw survey batch and merge it into the star tables below ``star_dir``.

    New natural keys are found with an anti join on the key columns, NULL-safe,
    against the dimension rows written by other batches, so ``check_star`` also
    sees two keys of different batches that share an id. The batch's facts
    replace its own fact folder.
    """
    root = star_dir.rstrip("/")
    clean = clean_survey(raw_batch).persist(StorageLevel.MEMORY_AND_DISK)  # read by all four writes
    for name, (cols, id_col) in STAR_DIMENSIONS.items():
        path = f"{root}/{name}"
        keys = build_dimension(clean, cols, id_col)
        if _exists(spark, path):
            others = spark.read.parquet(path).filter(F.col(BATCH_COLUMN) != batch).drop(BATCH_COLUMN)
            known = others.select(*[F.col(c).alias(f"__{c}") for c in cols])
            same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"__{c}")) for c in cols])
            keys = keys.join(known, same, "left_anti")
        keys.write.mode("overwrite").parquet(f"{path}/{BATCH_COLUMN}={batch}")
    fact = clean.select(
        *[natural_key_id(cols).alias(id_col) for cols, id_col in STAR_DIMENSIONS.values()],
        *[F.col(m) for m in FACT_MEASURES],
    )
    fact.write.mode("overwrite").parquet(f"{root}/fact_adoption/{BATCH_COLUMN}={batch}")
    clean.unpersist()


def check_star(spark: SparkSession, star_dir: str) -> None:
    """Each dimension holds each id once."""
    for name, (_, id_col) in STAR_DIMENSIONS.items():
        assert_unique_ids(read_star_table(spark, star_dir, name), id_col, name)
