"""Trip files as a stream: validated append, running hourly counts, per-month cleaning.

Each job reads a folder of trip files with Structured Streaming (a file source
with a declared schema, each file taken once), keeps its progress in a
checkpoint folder and writes through ``foreachBatch``. Every micro-batch
writes to a location named after its batch id with overwrite semantics, so a
batch replayed after a stop replaces its own output instead of adding to it:
the tables end up the same whatever the batch sizes, arrival order or restarts.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cleanlens.functions.scalars import minutes_between
from cleanlens.plans.taxi_cleaning import CLEAN_COLUMNS, clean_trips

BATCH_COLUMN = "batch_id"


def trip_stream(
    spark: SparkSession, source: str, schema: T.StructType | str, files_per_batch: int | None = None, bytes_per_batch: int = 4 << 30
) -> DataFrame:
    """Trip files below ``source`` (a folder or glob) as a streaming DataFrame.

    Batches are limited by bytes, or by a number of files if one is given.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch is None:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    else:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def _lower_names(df: DataFrame) -> DataFrame:
    return df.toDF(*[c.strip().lower() for c in df.columns])


def rejection_reason() -> Column:
    """Why a lower-cased trip row fails the trip rules, or NULL when it passes.

    A NULL inside a rule makes that rule false; a missing timestamp or a
    duration outside (0, 240] minutes rejects the row.
    """
    d, fare, pc, dur = (F.col(c) for c in ("trip_distance", "fare_amount", "passenger_count", "trip_duration"))

    def holds(c: Column) -> Column:
        return F.coalesce(c, F.lit(False))

    return (
        F.when(F.col("tpep_pickup_datetime").isNull() | F.col("tpep_dropoff_datetime").isNull(), "missing timestamp")
        .when(~holds((dur > 0) & (dur <= 240)), "duration outside (0, 240] minutes")
        .when(holds(pc > 6), "more than 6 passengers")
        .when(holds((d <= 0.1) & (fare > 300)), "near-zero distance with fare over 300")
        .when(holds((d == 0) & (fare == 0) & (F.col("pulocationid") != F.col("dolocationid"))), "zero distance and fare between zones")
        .when(holds(d > 250), "distance over 250 miles")
    )


def validate_trips(raw: DataFrame) -> DataFrame:
    """Lower-cased names, ``trip_duration`` and a ``reason`` column (NULL for valid rows)."""
    df = _lower_names(raw)
    df = df.withColumn("trip_duration", minutes_between("tpep_pickup_datetime", "tpep_dropoff_datetime"))
    return df.withColumn("reason", rejection_reason())


def _write_batch(batch: DataFrame, path: str, batch_id: int) -> None:
    batch.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{BATCH_COLUMN}={batch_id}")


def start_validated_append(
    stream: DataFrame, table_dir: str, quarantine_dir: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Append valid trips to ``table_dir`` and rejected ones, with a reason, to ``quarantine_dir``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        # Both outputs read the batch: keep it for the two writes (a lost
        # block is recomputed from the batch's own files).
        checked = validate_trips(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            _write_batch(checked.filter(F.col("reason").isNull()).drop("reason"), table_dir, batch_id)
            _write_batch(checked.filter(F.col("reason").isNotNull()), quarantine_dir, batch_id)
        finally:
            checked.unpersist()

    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """A table written batch by batch, without its batch column."""
    return spark.read.parquet(path).drop(BATCH_COLUMN)


def start_hourly_counts(
    stream: DataFrame, result_dir: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Running trip counts per (pickup date, pickup hour), late rows included.

    No watermark: a late row still counts in its own hour, so the state holds
    one count per date and hour seen (about 8,800 keys a year). The query runs
    in update mode: each batch writes only the hours whose totals changed, with
    their new totals, into its own batch folder; ``read_hourly_counts`` takes
    the latest total of every hour.
    """
    t = F.col("tpep_pickup_datetime")
    counts = (
        stream.filter(t.isNotNull())
        .groupBy(F.to_date(t).alias("pickup_date"), F.hour(t).cast("int").alias("pickup_hour"))
        .agg(F.count(F.lit(1)).alias("trips"))
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, result_dir, batch_id)

    writer = (
        counts.writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_hourly_counts(spark: SparkSession, result_dir: str) -> DataFrame:
    """The current count of every (pickup date, pickup hour): its total in the latest batch that changed it."""
    changes = spark.read.parquet(result_dir)
    return changes.groupBy("pickup_date", "pickup_hour").agg(
        F.max_by("trips", BATCH_COLUMN).alias("trips")
    )


def same_months(trips: DataFrame, arrived: DataFrame) -> DataFrame:
    """Trips of the months that ``arrived`` has trips of.

    A batch has few months, so they are sent to the trips. Joined by a shuffle, all
    trips of a month would be read by one task.
    """
    months = arrived.select(F.col("source_file").alias("__month")).distinct()
    return trips.join(F.broadcast(months), F.col("source_file").eqNullSafe(F.col("__month")), "left_semi")


def start_incremental_clean(
    stream: DataFrame, clean_dir: str, raw_dir: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Clean the months that new trip files belong to and put them into the cleaned table.

    Statistics are taken within each source_file. A month may arrive in several
    files and batches: its raw rows are kept below ``raw_dir``, and each batch
    cleans again only the months it touches, from all rows they have so far. Every
    month is its own ``source_file=...`` partition, which is replaced as a whole,
    so a replayed batch changes nothing.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        _write_batch(batch, raw_dir, batch_id)
        arrived = spark.read.schema(batch.schema).parquet(f"{raw_dir.rstrip('/')}/{BATCH_COLUMN}={batch_id}")
        # Folders of later batches exist only if this batch is a replay; their rows come with their own batch.
        kept = spark.read.schema(batch.schema.add(BATCH_COLUMN, "long")).parquet(raw_dir)
        kept = kept.filter(F.col(BATCH_COLUMN) <= batch_id).drop(BATCH_COLUMN)
        touched = same_months(kept, arrived).persist(StorageLevel.MEMORY_AND_DISK)  # read by the statistics passes and the write
        try:
            (
                clean_trips(touched, per="source_file")
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("source_file")
                .parquet(clean_dir)
            )
        finally:
            touched.unpersist()

    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_clean_table(spark: SparkSession, clean_dir: str) -> DataFrame:
    """The incrementally cleaned trips, columns in the cleaned table's order."""
    return spark.read.parquet(clean_dir).select(*CLEAN_COLUMNS)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query to drain its input; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
