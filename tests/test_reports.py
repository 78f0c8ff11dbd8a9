import os
from collections import Counter
from glob import glob

from pyspark.sql import functions as F

from cleanlens.__main__ import main
from cleanlens.plans import adoption, flights, orders, patients, taxi, weather
from cleanlens.session import shared_dir
from tests.conftest import data_root


def test_trip_report_samples_cleans_and_answers(spark, scratch_dir):
    tables = f"{data_root()}/sf0.01"
    answers = taxi.trip_report(
        spark, f"{tables}/taxi_trips.parquet", f"{tables}/taxi_zones.parquet", scratch_dir, sample_fraction=0.5
    )
    sample = spark.read.parquet(f"{scratch_dir}/sample_parquet")
    csv = spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(f"{scratch_dir}/sample_csv")
    assert sample.count() == csv.count() > 0
    clean = spark.read.parquet(f"{scratch_dir}/clean_trips")
    hourly = answers["hourly_pickups"].collect()
    assert len(hourly) == 24 and sum(r.trips for r in hourly) == clean.count()
    peaks = answers["scaled_peak_hours"].collect()
    assert all(r.scaled_trips == round(r.trips / 0.5) for r in peaks)
    assert set(answers) >= {"zone_trip_counts", "slow_routes", "tip_cohorts", "passenger_heatmap"}


def test_dataset_reports(spark, scratch_dir):
    tables = f"{data_root()}/odd"
    got = orders.orders_report(spark, f"{tables}/order_lines.parquet")
    assert got["top_items"].count() == 5
    assert weather.weather_report(spark, f"{tables}/weather_days.parquet")["cloudy_wind"].count() == 1
    assert patients.patients_report(spark, f"{tables}/patient_records.parquet")["stage_iv_countries"].count() == 3
    assert flights.flights_report(spark, f"{tables}/flight_records.parquet")["long_haul_departure"].count() == 1
    star = adoption.adoption_report(spark, f"{tables}/tool_adoption.parquet", f"{scratch_dir}/star")
    fact = spark.read.parquet(f"{scratch_dir}/star/fact_adoption")
    assert fact.count() == spark.read.parquet(f"{tables}/tool_adoption.parquet").count()
    assert star["dim_time"].count() == fact.select("time_id").distinct().count()


def test_command_line(spark, scratch_dir):
    tables = f"{data_root()}/sf0.01"
    main(["orders", "--lines", f"{tables}/order_lines.parquet", "--out", f"{scratch_dir}/orders"])
    assert spark.read.parquet(f"{scratch_dir}/orders/top_items").count() == 5
    main(["weather", "--input", f"{tables}/weather_days.parquet", "--out", f"{scratch_dir}/weather"])
    assert os.path.isdir(f"{scratch_dir}/weather/rain_tomorrow_days")
    row = spark.read.parquet(f"{scratch_dir}/orders/total_revenue").first()
    assert row.total_revenue == orders.total_revenue_job(spark, tables).select(F.col("total_revenue")).first()[0]


def test_trip_report_from_monthly_files(spark, scratch_dir):
    tables = f"{data_root()}/sf0.01"
    raw = spark.read.parquet(f"{tables}/taxi_trips.parquet")
    for m in ("2023-01.parquet", "2023-02.parquet"):
        raw.filter(F.col("source_file") == m).drop("source_file").write.parquet(f"{scratch_dir}/in/{m}")
    # A deliberately corrupted monthly file, made up for the test.
    with open(f"{scratch_dir}/in/2023-03.parquet", "wb") as fh:
        fh.write(b"garbage")
    answers = taxi.trip_report(
        spark, f"{scratch_dir}/in", f"{tables}/taxi_zones.parquet", f"{scratch_dir}/out", monthly_pattern="2023-*.parquet"
    )
    assert [r.path.rsplit("/", 1)[-1] for r in answers["skipped_files"].collect()] == ["2023-03.parquet"]
    months = {r.source_file for r in spark.read.parquet(f"{scratch_dir}/out/clean_trips").select("source_file").distinct().collect()}
    assert months == {"2023-01.parquet", "2023-02.parquet"}


def test_command_line_taxi_and_patients(spark, scratch_dir):
    tables = f"{data_root()}/sf0.01"
    main([
        "taxi", "--trips", f"{tables}/taxi_trips.parquet", "--zones", f"{tables}/taxi_zones.parquet",
        "--out", f"{scratch_dir}/taxi",
    ])
    assert spark.read.parquet(f"{scratch_dir}/taxi/hourly_pickups").count() == 24
    assert spark.read.parquet(f"{scratch_dir}/taxi/work/clean_trips").count() > 0
    main([
        "patients", "--input", f"{tables}/patient_records.parquet", "--out", f"{scratch_dir}/patients",
        "--checkpoint-dir", f"{scratch_dir}/ckpt",
    ])
    assert spark.read.parquet(f"{scratch_dir}/patients/stage_iv_countries").count() == 3


def test_trip_report_answers_equal_their_own_jobs(spark):
    tables = f"{data_root()}/sf0.01"
    before = set(glob(f"{shared_dir(spark)}/cleanlens/trip-report-*"))
    rows = {r.answer: r.rows for r in taxi.report_job(spark, tables).collect()}
    (root,) = set(glob(f"{shared_dir(spark)}/cleanlens/trip-report-*")) - before
    assert len(rows) == 44 and rows["taxi_hourly_pickups"] == 24
    assert {path.rsplit("/", 1)[-1] for path in glob(f"{root}/*")} == set(rows)  # the cleaned trips are written once
    for name in ("scaled_peak_hours", "monthly_sample", "paid_trips", "zone_profile", "scatter_points", "tip_cohorts"):
        alone = getattr(taxi, f"{name}_job")(spark, tables)
        written = spark.read.parquet(f"{root}/taxi_{name}")
        assert alone.columns == written.columns and rows[f"taxi_{name}"] == written.count()
        assert Counter(map(repr, alone.collect())) == Counter(map(repr, written.collect()))
