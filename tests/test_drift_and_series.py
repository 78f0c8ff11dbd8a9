"""Changes between deliveries, complete weather series, cabs per zone and exact percentiles."""

from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest

from cleanlens.operators.drift import successive_drift
from cleanlens.operators.selection import selected_percentiles
from cleanlens.plans import demand, taxi, taxi_sql, weather_series
from tests.conftest import data_root
from tests.oracle import assert_matches

JOBS = {
    "drift": (taxi.file_drift_job, taxi_sql.TAXI_FILE_DRIFT_SQL),
    "fleet": (demand.fleet_allocation_job, demand.FLEET_ALLOCATION_SQL),
    "series": (weather_series.daily_series_job, weather_series.DAILY_SERIES_SQL),
}


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize("job", JOBS)
def test_matches_sql(spark, job, which):
    run, sql = JOBS[job]
    tables = f"{data_root()}/{which}"
    assert_matches(run(spark, tables), tables, sql)


def test_drift_by_hand(spark):
    files = {
        "a": [(1.0, None), (1.0, 5.0), (2.0, None), (3.0, None)],
        "b": [(1.0, None), (2.0, None), (2.0, float("nan")), (3.0, None)],
        "c": [(-4.0, 1.0), (float("inf"), 1.0)],
    }
    rows = [(name, *r) for name, own in files.items() for r in own]
    schema = "file string, x double, y double"
    found = {tuple(r)[:2]: tuple(r)[2:] for r in successive_drift(spark.createDataFrame(rows, schema), "file", ["x", "y"]).collect()}
    assert found == {("b", "x"): (0, 0, 0.25), ("b", "y"): (1, 0.25, None), ("c", "x"): (0, 0, 0.5), ("c", "y"): (0, -1, None)}
    twice = successive_drift(spark.createDataFrame(rows + [r for r in rows if r[0] == "b"], schema), "file", ["x", "y"])
    assert {tuple(r)[:2]: tuple(r)[2:] for r in twice.collect()} == found
    assert successive_drift(spark.createDataFrame([], schema), "file", ["x"]).count() == 0


def test_cabs_by_hand(spark):
    at = lambda hour, minute=0, day=1: datetime(2023, 1, day, hour, minute)
    # Zone 1 sees pickups at 8:00, 8:05 and 9:00 and a dropoff at 8:05; the last trip ends after midnight.
    trips = [(1, at(8), 2, at(8, 30)), (1, at(8, 5), 2, at(8, 40)), (3, at(7), 1, at(8, 5)), (1, at(9), 2, at(0, 10, 2))]
    schema = "pulocationid int, tpep_pickup_datetime timestamp_ntz, dolocationid int, tpep_dropoff_datetime timestamp_ntz"
    found = {tuple(r) for r in demand.fleet_allocation(spark.createDataFrame(trips, schema)).collect()}
    first, second = date(2023, 1, 1), date(2023, 1, 2)
    assert found == {(first, 1, 3, 1, 2, 0), (first, 2, 0, 2, 0, 2), (first, 3, 1, 0, 1, 0), (second, 2, 0, 1, 0, 1)}


def test_series_by_hand(spark):
    steady = weather_series.STEADY
    rows = [("A", "2024-02-28", 10.0, 1.0), ("A", "2024-03-02", 16.0, None), ("A", "2024-03-03", None, 2.0), ("A", "2024-03-03", None, 4.0)]
    rows += [("A", "2024-02-30", 99.0, 9.0), ("B", "2024-01-01", None, None)]
    table = spark.createDataFrame(rows, "Location string, Date string, MinTemp double, Rainfall double")
    table = table.selectExpr("*", *[f"cast(null as double) {m}" for m in steady[1:]])
    found = [(r["Location"], r["Date"].isoformat()[5:], r["MinTemp"], r["Rainfall"], r["filled"]) for r in weather_series.daily_series(table).collect()]
    assert sorted(found) == [
        ("A", "02-28", 10.0, 1.0, 0), ("A", "02-29", 12.0, None, 1), ("A", "03-01", 14.0, None, 1),
        ("A", "03-02", 16.0, None, 0), ("A", "03-03", 16.0, 3.0, 1), ("B", "01-01", None, None, 0),
    ]


def test_percentiles_equal_a_full_sort(spark):
    rng, probs = np.random.default_rng(4), [0.0, 0.01, 0.5, 0.75, 0.9999, 1.0]
    n = 120_000  # enough for the ranges to leave most values out
    columns = {"even": rng.normal(size=n), "ties": rng.integers(0, 5, n).astype(float), "skew": np.exp(rng.normal(0, 9, n))}
    table = spark.createDataFrame(pd.DataFrame(columns)).selectExpr("*", "cast(null as int) none", "if(even > 3.5, even, null) few")
    found = {r["column_name"]: r for r in selected_percentiles(table.repartition(5), [*columns, "none", "few"], probs).collect()}
    columns["few"] = columns["even"][columns["even"] > 3.5]
    for name, values in columns.items():
        assert found[name]["n"] == len(values)
        assert found[name]["percentiles"] == pytest.approx(np.quantile(values, probs).tolist(), rel=1e-12)
    assert found["none"]["n"] == 0 and found["none"]["percentiles"] is None


def test_missing_days_are_added_after_the_reports_are_sorted(spark):
    empty = dict.fromkeys((*weather_series.STEADY, "Rainfall"))
    reports = [{**empty, "Date": f"2020-01-0{d}", "Location": "x", "MinTemp": t} for d, t in ((1, 1.0), (3, None), (5, 5.0))]
    columns = ["Date string", "Location string", *[f"{m} double" for m in empty]]
    series = weather_series.daily_series(spark.createDataFrame(reports, ", ".join(columns)))
    plan = series._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate explode") < plan.index("Window")
    assert [r["MinTemp"] for r in series.orderBy("Date").collect()] == [1.0, 2.0, 3.0, 4.0, 5.0]
