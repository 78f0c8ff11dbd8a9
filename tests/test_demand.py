"""Demand forecast and repositioning of idle cabs."""

import math
from collections import Counter
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from cleanlens.plans import demand

TRIP = "pulocationid int, tpep_pickup_datetime timestamp_ntz, dolocationid int, tpep_dropoff_datetime timestamp_ntz"


@pytest.fixture(scope="module")
def clean(spark, sf001):
    return demand.clean_trips(demand.read_table(spark, sf001, "taxi_trips")).checkpoint()


def test_forecast_beats_repeating_the_last_weeks(spark, clean):
    rows = demand.zone_demand_forecast(clean).collect()
    trips = Counter((r[0], r[1].replace(minute=0, second=0, microsecond=0)) for r in clean.select("pulocationid", "tpep_pickup_datetime").collect())
    first = datetime(2023, 12, 4)
    zones = {zone for zone, at in trips if at < first}
    assert {(r["pulocationid"], r["hour_start"]) for r in rows} == {(z, first + timedelta(hours=h)) for z in zones for h in range(28 * 24)}
    assert len(rows) == len(zones) * 28 * 24 and all(r["trips"] == trips[r["pulocationid"], r["hour_start"]] for r in rows)
    assert all(r["forecast"] >= 0 for r in rows)
    total = sum(r["trips"] for r in rows)
    assert math.isclose(sum(r["forecast"] for r in rows), total, rel_tol=0.1)
    repeated = sum((trips[r["pulocationid"], r["hour_start"] - timedelta(days=28)] - r["trips"]) ** 2 for r in rows)
    assert sum((r["forecast"] - r["trips"]) ** 2 for r in rows) <= 0.6 * repeated


def test_later_trips_change_no_forecast(spark, clean):
    with_later = demand.zone_demand_forecast(clean)
    earlier = clean.where(F.col("tpep_pickup_datetime") < F.lit("2023-12-04").cast("timestamp_ntz"))
    without = {(r[0], r[1]): r for r in demand.zone_demand_forecast(earlier.repartition(7)).collect()}
    rows = with_later.collect()
    assert len(rows) == len(without)
    for r in rows:
        other = without[r["pulocationid"], r["hour_start"]]
        assert other["trips"] == 0 and math.isclose(other["forecast"], r["forecast"], rel_tol=1e-9)


def test_forecast_of_a_steady_zone_follows_its_week(spark):
    # Twelve weeks with 30 trips every Monday from 8 to 9 and 10 every Tuesday from 9 to 10.
    rows = []
    for week in range(1, 13):
        for day, hour, n in ((0, 8, 30), (1, 9, 10)):
            at = datetime(2023, 12, 4) - timedelta(weeks=week) + timedelta(days=day, hours=hour)
            rows += [(5, at + timedelta(minutes=k), 6, at + timedelta(minutes=k + 5)) for k in range(n)]
    found = demand.zone_demand_forecast(spark.createDataFrame(rows, TRIP), date(2023, 12, 4), 7).where("forecast > 0").collect()
    assert {r["hour_start"]: round(r["forecast"], 9) for r in found} == {datetime(2023, 12, 4, 8): 30, datetime(2023, 12, 5, 9): 10}
    assert demand.zone_demand_forecast(spark.createDataFrame([], TRIP)).count() == 0


def test_centroids_of_hand_worked_shapes(spark):
    shapes = {
        1: "POLYGON ((0 0, 4 0, 4 2, 0 2, 0 0))",
        # A square of 6 with a hole of 2 in its left half: (36 * 3 - 4 * 2) / 32.
        2: "polygon((0 0,0 6,6 6,6 0,0 0),(1 2,3 2,3 4,1 4,1 2))",
        3: "MULTIPOLYGON (((0 0, 2 0, 2 2, 0 2, 0 0)), ((10 0, 12 0, 12 4, 10 4, 10 0), (10 0, 12 0, 12 2, 10 2, 10 0)))",
        4: "POLYGON Z ((1000000 1000000 5, 1000003 1000000 5, 1000000 1000003 5, 1000000 1000000 5))",
        5: "POINT (1 2)", 6: "POLYGON EMPTY", 7: None, 8: "POLYGON ((1 1, 2 2, 1 1))",
    }
    zones = spark.createDataFrame(list(shapes.items()), "LocationID long, geometry string")
    found = {r["location_id"]: (round(r["x"], 6), round(r["y"], 6)) for r in demand.zone_places(zones).collect()}
    assert found == {1: (2, 1), 2: (3.125, 3), 3: (6, 2), 4: (1000001, 1000001)}


def square(x, y):
    return f"POLYGON (({x} {y}, {x + 2} {y}, {x + 2} {y + 2}, {x} {y + 2}, {x} {y}))"


def test_idle_cabs_go_to_the_nearest_zone_that_lacks_them(spark):
    zones = [(1, square(0, 0)), (2, square(3, 0)), (3, square(-3, 0)), (4, square(90, 0)), (4, square(0, 4)), (5, None)]
    zones = spark.createDataFrame(zones, "LocationID long, geometry string")
    monday, saturday = datetime(2023, 5, 1, 8), datetime(2023, 5, 6, 8)
    minute = timedelta(minutes=1)
    trips = [(2, monday, 1, monday + minute), (3, monday, 1, monday + minute), (5, monday, 1, monday + minute), (2, monday, 4, monday + minute)]
    # Picked up in one hour and set down in the next, where no zone lacks a cab.
    trips += [(1, saturday, 2, saturday + 60 * minute)]
    plan = demand.repositioning_plan(spark.createDataFrame(trips, TRIP), zones)
    rows = {(r[0], r[1], r[2]): tuple(r)[3:] for r in plan.collect()}
    # Zones 2 and 3 are equally near to zone 1; the second shape of zone 4 is the closer one.
    assert rows == {
        ("Weekday", 8, 1): (3, 2, 2, 3.0),
        ("Weekday", 8, 4): (1, 2, 2, 5.0),
        ("Weekend", 9, 2): (1, None, None, None),
    }
