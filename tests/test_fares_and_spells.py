"""Fares that don't fit their trips, and spells of wet and dry days."""

from datetime import date, datetime

import numpy as np
import pytest

from cleanlens.plans import taxi_fares, weather
from tests.conftest import data_root
from tests.oracle import assert_matches

TRIP = (
    "tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, pulocationid int, dolocationid int, "
    "ratecodeid int, trip_distance double, trip_duration double, fare_amount double"
)


def test_planted_fares_are_found(spark):
    # Made-up trips of two rate codes; some zones have a constant of their own, and a few fares are wrong.
    rng, at = np.random.default_rng(2), datetime(2023, 1, 1)
    rows, wrong = [], set()
    for k in range(1500):
        rate, zone, miles, minutes = int(k % 3 == 0) + 1, int(rng.integers(1, 9)), float(rng.uniform(1, 9)), float(rng.uniform(5, 40))
        fare = 3 * rate + zone / 2 + 2.5 * rate * miles + 0.4 * minutes + float(rng.normal(0, 0.3))
        if k % 100 == 50:
            fare, wrong = fare + 25, wrong | {k}
        rows.append((at, at, zone, k, rate, miles, minutes, fare))
    rows += [(at, at, 99, -1, 1, 5.0, 5.0, 5000.0), rows[50]]  # alone in its zone, and a repeated wrong fare
    found = taxi_fares.fare_anomalies(spark.createDataFrame(rows, TRIP).repartition(6)).collect()
    assert sorted(r["dolocationid"] for r in found) == sorted([*wrong, 50])

    expected = {}
    for rate in (1, 2):
        own = [r for r in rows if r[4] == rate]
        places = sorted({r[2] for r in own})
        design = np.array([[r[5], r[6], *[float(r[2] == z) for z in places]] for r in own])
        fit = design @ np.linalg.lstsq(design, np.array([r[7] for r in own]))[0]
        expected |= {r[3]: e for r, e in zip(own, fit)}
    assert all(r["expected_fare"] == pytest.approx(expected[r["dolocationid"]], abs=1e-6) for r in found)


def test_fares_of_measures_that_vary_together(spark):
    at = datetime(2023, 1, 1)
    rows = [(at, at, 1, k, 1, float(k), 2.0 * k, 3.0 * k + (500 if k == 7 else 0)) for k in range(60)]
    rows += [(at, at, 1, k, 5, 2.0, 3.0, 52.0) for k in range(100, 120)]  # a flat rate
    found = taxi_fares.fare_anomalies(spark.createDataFrame(rows, TRIP)).collect()
    assert [r["dolocationid"] for r in found] == [7]
    assert taxi_fares.fare_anomalies(spark.createDataFrame([], TRIP)).count() == 0


def test_spells_by_hand(spark):
    days = {"Here": "YYnYYYnnn", "There": "nn-nn?Y"}  # a dash is a day without a row, a question mark one without a flag
    flags = {"Y": "Yes", "n": "No", "?": None}
    rows = [(place, f"2024-05-0{k}", flags[c]) for place, text in days.items() for k, c in enumerate(text, 1) if c != "-"]
    rows += [("Here", "2024-05-03", "No"), ("Here", "2024-05-01", "No"), ("Here", "2024-05-32", "Yes"), ("Here", "5 May", "Yes")]
    table = spark.createDataFrame(rows, "Location string, Date string, RainToday string")
    may = lambda k: date(2024, 5, k)
    assert {tuple(r) for r in weather.rain_spells(table).collect()} == {
        ("Here", "wet", 3, may(4), may(6)), ("Here", "dry", 3, may(7), may(9)),
        ("There", "dry", 2, may(1), may(2)), ("There", "wet", 1, may(7), may(7)),
    }


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_spells_match_sql(spark, which):
    tables = f"{data_root()}/{which}"
    assert_matches(weather.rain_spells_job(spark, tables), tables, weather.RAIN_SPELLS_SQL)
