"""Laws the answers must satisfy whatever the data: shares sum to 100, counts add up, joins keep rows."""

import pytest
from pyspark.sql import functions as F

from cleanlens.plans import taxi
from cleanlens.plans.taxi_cleaning import clean_trips, paid_trips
from tests.conftest import data_root


@pytest.fixture(scope="module")
def frames(spark):
    tables = f"{data_root()}/odd"
    raw = spark.read.parquet(f"{tables}/taxi_trips.parquet")
    clean = clean_trips(raw).cache()
    zones = spark.read.parquet(f"{tables}/taxi_zones.parquet")
    yield raw, clean, paid_trips(clean), zones
    clean.unpersist()


def total(df, col):
    return sum(r[col] for r in df.collect() if r[col] is not None)


def test_shares_sum_to_100(frames):
    _, clean, paid, _ = frames
    assert total(taxi.passenger_count_distribution(clean), "pct") == pytest.approx(100)
    assert total(taxi.ratecode_distribution(clean), "pct") == pytest.approx(100)
    assert total(taxi.quarterly_share(paid), "share_pct") == pytest.approx(100)
    assert total(taxi.night_day_revenue(paid), "share_pct") == pytest.approx(100)
    assert abs(total(taxi.payment_mix(clean), "pct") - 100) <= 0.005 * clean.select("payment_type").distinct().count()


def test_counts_add_up(frames):
    raw, clean, paid, _ = frames
    n = clean.count()
    assert total(taxi.hourly_pickups(clean), "trips") == n
    assert total(taxi.monthly_pickups(clean), "trips") == n
    assert total(taxi.weekday_pickups(clean), "trips") == n
    assert total(taxi.weekday_weekend_hourly(clean), "trips") == n
    assert total(taxi.monthly_revenue(paid), "revenue") == pytest.approx(paid.agg(F.sum("total_amount")).first()[0])
    for r in taxi.late_rows_by_file(raw).collect():
        assert r.null_pickups + r.early_pickups + r.after_pickups + r.in_month == r.rows
    dup = taxi.duplicate_rows(raw).collect()
    assert sum(r.rows for r in dup) == raw.count()
    assert sum(r.distinct_rows for r in dup) == raw.distinct().count()
    tips = {(r.dimension, r.value): r.trips for r in taxi.tip_percentage(paid).collect()}
    for dim in ("distance_tier", "passenger_count", "pickup_hour"):
        assert sum(v for (d, _), v in tips.items() if d == dim) == paid.count()


def test_shapes(frames):
    _, clean, paid, zones = frames
    heat = taxi.passenger_heatmap(clean)
    assert heat.count() == 7 and len(heat.columns) == 26
    assert taxi.fare_per_mile_by_day(paid).count() == 7
    assert taxi.zone_trip_counts(clean, zones).count() == zones.count()
    repeated = zones.groupBy("LocationID").count().filter("count > 1").select("LocationID", (F.col("count") - 1).alias("more"))
    matched_more = clean.join(repeated, clean.pulocationid == repeated.LocationID).agg(F.sum("more")).first()[0] or 0
    assert taxi.trips_with_zones(clean, zones).count() == clean.count() + matched_more
    flows = taxi.zone_flow_ratio(clean).collect()
    assert {r.list for r in flows} == {"highest", "lowest"} and all(r.ratio == (r.pickups + 1) / (r.dropoffs + 1) for r in flows)
    top = taxi.top_zones(clean).collect()
    assert all(r.rank <= 10 for r in top) and len(top) <= 20


def test_paid_is_a_subset_of_clean(frames):
    _, clean, paid, _ = frames
    assert paid.exceptAll(clean).count() == 0
    assert paid.filter("fare_amount <= 0 OR total_amount <= 0 OR trip_distance <= 0 OR tip_amount < 0").count() == 0
