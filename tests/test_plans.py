"""Plan checks: answers stay on Spark's built-in expressions and scans read only what they need."""

import contextlib
import io

import pytest

from cleanlens.plans import adoption, flights, orders, patients, taxi, weather
from tests.conftest import data_root

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")
MODULES = (orders, weather, patients, flights, adoption, taxi)
JOBS = [(m.__name__.split(".")[-1], name) for m in MODULES for name in dir(m) if name.endswith("_job")]


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("module,job", JOBS, ids=[f"{m}.{j}" for m, j in JOBS])
def test_no_python_evaluation(spark, module, job):
    mod = {m.__name__.split(".")[-1]: m for m in MODULES}[module]
    plan = plan_of(getattr(mod, job)(spark, f"{data_root()}/sf0.01"))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_scans_are_pruned(spark):
    tables = f"{data_root()}/sf0.01"
    plan = plan_of(orders.top_items_job(spark, tables))
    assert "choice_description" not in plan.split("ReadSchema:")[1].split("\n")[0]
    plan = plan_of(taxi.late_rows_by_file_job(spark, tables))
    read = plan.split("ReadSchema:")[1].split("\n")[0]
    assert read == " struct<tpep_pickup_datetime:timestamp_ntz,source_file:string>"
    plan = plan_of(weather.max_temp_3pm_job(spark, tables))
    assert plan.split("ReadSchema:")[1].split("\n")[0] == " struct<Temp3pm:string>"


def test_top_k_and_per_group_limits_are_planned(spark):
    tables = f"{data_root()}/sf0.01"
    assert "TakeOrderedAndProject" in plan_of(taxi.slow_routes_job(spark, tables))
    assert "WindowGroupLimit" in plan_of(taxi.top_zones_job(spark, tables))


# Operators whose output is bounded by a key domain or a limit rather than by the input size.
BOUNDED = (
    "HashAggregateExec", "ObjectHashAggregateExec", "SortAggregateExec", "TakeOrderedAndProjectExec",
    "GlobalLimitExec", "CollectLimitExec", "LocalTableScanExec", "RangeExec",
)


def _tree(nodes, i=0):
    node = nodes[i]
    children, nxt = [], i + 1
    for _ in range(node["num-children"]):
        child, nxt = _tree(nodes, nxt)
        children.append(child)
    return (node, children), nxt


def _bounded(tree) -> bool:
    node, children = tree
    name = node["class"].rsplit(".", 1)[-1]
    if name in BOUNDED:
        return True
    return bool(children) and all(_bounded(c) for c in children)


def _unpartitioned_windows(tree):
    node, children = tree
    found = []
    if node["class"].endswith("WindowExec") and node.get("partitionSpec") in ([], "[]"):
        found.append(tree)
    for c in children:
        found += _unpartitioned_windows(c)
    return found


@pytest.mark.parametrize("module,job", JOBS, ids=[f"{m}.{j}" for m, j in JOBS])
def test_unpartitioned_windows_only_see_bounded_rows(spark, module, job):
    import json

    mod = {m.__name__.split(".")[-1]: m for m in MODULES}[module]
    df = getattr(mod, job)(spark, f"{data_root()}/sf0.01")
    tree, _ = _tree(json.loads(df._jdf.queryExecution().sparkPlan().toJSON()))
    for window in _unpartitioned_windows(tree):
        assert all(_bounded(c) for c in window[1]), window[0]["class"]


def test_window_check_catches_a_window_over_raw_rows(spark):
    import json

    from pyspark.sql import Window
    from pyspark.sql import functions as F

    raw = spark.read.parquet(f"{data_root()}/sf0.01/taxi_trips.parquet")
    bad = raw.withColumn("rank", F.row_number().over(Window.orderBy("fare_amount")))
    tree, _ = _tree(json.loads(bad._jdf.queryExecution().sparkPlan().toJSON()))
    windows = _unpartitioned_windows(tree)
    assert windows and not all(_bounded(c) for c in windows[0][1])


def test_trip_cleaning_reads_trips_once_without_shuffling_them(spark):
    for which in ("sf0.01", "odd"):
        plan = plan_of(taxi.clean_job(spark, f"{data_root()}/{which}")).split("\n\n")[0]
        # The kept medians per payment type are the one table that is joined.
        before, _, after = plan.partition("BroadcastExchange")
        assert before.count("Scan parquet") == 1 and "Exchange" not in before and before.count("Join") == 1, plan
        assert "InMemoryTableScan" in after, plan
