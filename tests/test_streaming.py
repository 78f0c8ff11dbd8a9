from collections import Counter

import pytest
from pyspark.sql import functions as F

from cleanlens.plans import adoption
from cleanlens.plans.taxi_cleaning import clean_trips
from cleanlens.streaming import star_batches, trips
from tests.conftest import data_root

MONTHS = ("2023-01.parquet", "2023-02.parquet", "2023-03.parquet")


def _multiset(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def raw(spark):
    df = spark.read.parquet(f"{data_root()}/odd/taxi_trips.parquet")
    return df.filter(F.col("source_file").isin(list(MONTHS)))


def _stage(raw, root, months=MONTHS):
    for m in months:
        raw.filter(F.col("source_file") == m).write.mode("overwrite").parquet(f"{root}/files/{m}")
    return f"{root}/files/*/*.parquet"


def test_validated_append_survives_restarts_and_batch_sizes(spark, raw, scratch_dir):
    files = _stage(raw, scratch_dir, MONTHS[:2])

    def run(n, tag):
        stream = trips.trip_stream(spark, files, raw.schema, files_per_batch=n)
        out = f"{scratch_dir}/{tag}"
        trips.run_to_end(
            trips.start_validated_append(stream, f"{out}/trips", f"{out}/quarantine", f"{out}/ckpt")
        )

    run(1, "a")
    run(1, "a")  # a restart with nothing new adds nothing
    _stage(raw, scratch_dir, MONTHS[2:])
    run(1, "a")  # the restarted stream takes only the new file
    run(5, "b")  # one batch holding every file

    checked = trips.validate_trips(raw)
    want = _multiset(checked.filter("reason IS NULL").drop("reason"))
    got_a = _multiset(trips.read_batches(spark, f"{scratch_dir}/a/trips"))
    got_b = _multiset(trips.read_batches(spark, f"{scratch_dir}/b/trips"))
    assert got_a == want and got_b == want
    quarantine = trips.read_batches(spark, f"{scratch_dir}/a/quarantine")
    assert quarantine.count() == raw.count() - sum(want.values())
    assert quarantine.filter("reason IS NULL").count() == 0


def test_rejection_rules(spark):
    rows = [
        # pickup, dropoff minutes later, passengers, distance, fare, pu, do
        (10, 2, 1.0, 0.05, 350.0, 1, 2),
        (10, 2, None, 0.0, 0.0, 1, 2),
        (10, 2, 7.0, 1.0, 10.0, 1, 1),
        (10, 300, 1.0, 1.0, 10.0, 1, 1),
        (None, 2, 1.0, 1.0, 10.0, 1, 1),
        (10, 2, None, 0.0, 0.0, 5, 5),
        (10, 2, 1.0, 260.0, 10.0, 5, 5),
    ]
    df = spark.createDataFrame(rows, "h int, mins int, passenger_count double, trip_distance double, fare_amount double, PULocationID bigint, DOLocationID bigint")
    df = df.select(
        F.make_timestamp_ntz(F.lit(2023), F.lit(1), F.lit(1), F.col("h"), F.lit(0), F.lit(0)).alias("tpep_pickup_datetime"),
        (F.make_timestamp_ntz(F.lit(2023), F.lit(1), F.lit(1), F.lit(10), F.lit(0), F.lit(0)) + F.make_interval(mins=F.col("mins"))).alias("tpep_dropoff_datetime"),
        "passenger_count", "trip_distance", "fare_amount", "PULocationID", "DOLocationID",
    )
    reasons = [r.reason for r in trips.validate_trips(df).collect()]
    assert reasons == [
        "near-zero distance with fare over 300",
        "zero distance and fare between zones",
        "more than 6 passengers",
        "duration outside (0, 240] minutes",
        "missing timestamp",
        None,
        "distance over 250 miles",
    ]


def test_hourly_counts_match_batch(spark, raw, scratch_dir):
    def run():
        stream = trips.trip_stream(spark, files, raw.schema)
        trips.run_to_end(trips.start_hourly_counts(stream, f"{scratch_dir}/hourly", f"{scratch_dir}/ckpt"))

    files = _stage(raw, scratch_dir, MONTHS[:2])
    run()
    run()  # a restart with nothing new counts nothing twice
    _stage(raw, scratch_dir, MONTHS[2:])
    run()  # the late file's rows land in their own hours
    got = _multiset(trips.read_hourly_counts(spark, f"{scratch_dir}/hourly"))
    t = F.col("tpep_pickup_datetime")
    want = _multiset(
        raw.filter(t.isNotNull()).groupBy(F.to_date(t).alias("d"), F.hour(t).alias("h")).count()
    )
    assert got == want


@pytest.mark.parametrize("per_batch", [1, 2])
def test_incremental_clean_cleans_each_month_alone(spark, raw, scratch_dir, per_batch):
    files = _stage(raw, scratch_dir)
    stream = trips.trip_stream(spark, files, raw.schema, files_per_batch=per_batch)
    trips.run_to_end(trips.start_incremental_clean(stream, f"{scratch_dir}/clean", f"{scratch_dir}/raw", f"{scratch_dir}/ckpt"))
    table = trips.read_clean_table(spark, f"{scratch_dir}/clean")
    for m in MONTHS:
        want = _multiset(clean_trips(raw.filter(F.col("source_file") == m)))
        assert _multiset(table.filter(F.col("source_file") == m)) == want


def test_star_batches_equal_full_build_and_replay_safely(spark, scratch_dir):
    survey = spark.read.parquet(f"{data_root()}/odd/tool_adoption.parquet")
    # Batches by adoption year, arriving out of order, NULL years last.
    years = sorted(r[0] for r in survey.select("adoption_year").distinct().collect() if r[0] is not None)
    parts = [survey.filter(F.col("adoption_year") == y) for y in reversed(years)]
    parts.append(survey.filter(F.col("adoption_year").isNull()))
    root = f"{scratch_dir}/star"
    for i, part in enumerate(parts):
        star_batches.merge_survey_batch(spark, part, root, f"b{i}")
    star_batches.merge_survey_batch(spark, parts[1], root, "b1")  # replay after a stop
    assert len(parts) >= 3
    star_batches.check_star(spark, root)
    full = adoption.star_schema(adoption.clean_survey(survey))
    assert _multiset(star_batches.read_star_table(spark, root, "fact_adoption")) == _multiset(full["fact_adoption"])
    for name in ("dim_company", "dim_time", "dim_genai_tool"):
        assert _multiset(star_batches.read_star_table(spark, root, name)) == _multiset(full[name])


def test_a_month_in_several_files_and_batches_is_cleaned_as_a_whole(spark, raw, scratch_dir):
    month = raw.filter(F.col("source_file") == MONTHS[0])
    parts = month.randomSplit([0.5, 0.3, 0.2], seed=1)
    for i, part in enumerate(parts):
        part.coalesce(1).write.parquet(f"{scratch_dir}/files/p{i}")
        if i == 1:  # the stream stops here and goes on when the last part has arrived
            _clean_all(spark, raw.schema, scratch_dir)
    _clean_all(spark, raw.schema, scratch_dir)
    assert _multiset(trips.read_clean_table(spark, f"{scratch_dir}/clean")) == _multiset(clean_trips(month))


def test_trips_of_a_month_are_not_gathered_in_one_task(spark, raw):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as if the new files were large
    try:
        found = trips.same_months(raw, raw.filter(F.col("source_file") == MONTHS[1]))
        assert "SortMergeJoin" not in found._jdf.queryExecution().executedPlan().toString()
        assert _multiset(found) == _multiset(raw.filter(F.col("source_file") == MONTHS[1]))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def _clean_all(spark, schema, root):
    stream = trips.trip_stream(spark, f"{root}/files/*", schema, files_per_batch=1)
    trips.run_to_end(trips.start_incremental_clean(stream, f"{root}/clean", f"{root}/raw", f"{root}/ckpt"))


def test_two_keys_with_one_id_in_different_batches_are_reported(spark, scratch_dir, monkeypatch):
    survey = spark.read.parquet(f"{data_root()}/odd/tool_adoption.parquet").filter("adoption_year is not null")
    monkeypatch.setattr("cleanlens.operators.star.natural_key_id", lambda cols: F.lit(1).cast("long"))
    for year in (2022, 2023):
        star_batches.merge_survey_batch(spark, survey.filter(F.col("adoption_year") == year), f"{scratch_dir}/star", str(year))
    with pytest.raises(ValueError, match="shared by several natural keys"):
        star_batches.check_star(spark, f"{scratch_dir}/star")
