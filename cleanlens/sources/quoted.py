"""Delimited text whose quoted fields hold line breaks, read by many tasks.

Spark reads such a file with one task, because a line break may be inside a
field. Here every task reads the lines of its part of the file. The quotes in all
earlier parts tell whether a part begins inside a field, and so which lines begin a record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cleanlens.session import new_work_dir

# The lines of one file are in this order: by part, then by their place in it.
PLACE = ("start", "line")


def numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of all files below a path: file, start (first byte of the part that a task read), line, text and the quotes in it."""
    text = spark.read.option("lineSep", "\n").text(path)
    parts = text.select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("line"), F.col("value").alias("text"),
    )
    return parts.withColumn("quotes", F.length("text") - F.length(F.translate("text", '"', "")))


def quoted_records(spark: SparkSession, path: str) -> DataFrame:
    """Records of all files below a path: file, first (whether it is the file's first record) and record.

    A line begins a record if an even number of quotes stands before it in its file.
    Only sums per part of a file are put in order across tasks; the lines of
    a part are ordered among themselves, and a record that reaches into later parts takes
    its lines from there.
    """
    work = new_work_dir(spark, "lines")
    numbered_lines(spark, path).write.parquet(work)
    lines = spark.read.parquet(work)

    in_part, along = Window.partitionBy("file", "start").orderBy("line"), Window.partitionBy("file").orderBy("start")
    earlier_parts = along.rowsBetween(Window.unboundedPreceding, -1)
    quotes = lines.groupBy("file", "start").agg(F.sum("quotes").alias("quotes"))
    quotes = quotes.select("file", "start", F.coalesce(F.sum("quotes").over(earlier_parts), F.lit(0)).alias("before"))
    before = F.coalesce(F.sum("quotes").over(in_part.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    lines = lines.withColumn("here", before).join(quotes, ["file", "start"])
    place = F.struct(*PLACE)
    lines = lines.withColumn("begins", F.when((F.col("before") + F.col("here")) % 2 == 0, place))
    # The lines before the first record of a part belong to the last one that began earlier.
    lasts = lines.groupBy("file", "start").agg(F.max("begins").alias("last"))
    lasts = lasts.select("file", "start", F.max("last").over(earlier_parts).alias("open"))
    begins = F.coalesce(F.max("begins").over(in_part.rowsBetween(Window.unboundedPreceding, 0)), F.col("open"))
    lines = lines.join(lasts, ["file", "start"]).select("file", begins.alias("begins"), place.alias("place"), "text")

    records = lines.groupBy("file", "begins").agg(F.sort_array(F.collect_list(F.struct("place", "text"))).alias("lines"))
    record = F.regexp_replace(F.array_join(F.transform("lines", lambda line: line["text"]), "\n"), "\r$", "")
    firsts = lines.groupBy("file").agg(F.min("begins").alias("top"))
    return records.join(firsts, "file").select("file", (F.col("begins") == F.col("top")).alias("first"), record.alias("record"))


def read_quoted_text(spark: SparkSession, path: str, sep: str = "\t") -> DataFrame:
    """Headed text with every column as a string; quoted fields may hold separators, doubled quotes and line breaks.

    Empty fields are NULL. All files below ``path`` have the header of the first, and
    lines end with a line feed, with or without a carriage return before it. Blank lines between records are skipped.
    """
    options = {"sep": sep, "quote": '"', "escape": '"', "multiLine": "true", "maxCharsPerColumn": "-1"}
    names = spark.read.options(**options, header="true", inferSchema="false").csv(path).columns
    schema = ", ".join(f"`{name}` string" for name in names)
    records = quoted_records(spark, path).where("not first and record != ''")
    fields = records.select(F.from_csv("record", schema, options).alias("row")).select("row.*")
    return fields.select(*[F.nullif(F.col(f"`{name}`"), F.lit("")).alias(name) for name in names])
