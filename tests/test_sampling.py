import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cleanlens.operators.sampling import sample_rows, stratified_sample
from cleanlens.plans import taxi
from tests.conftest import data_root, plan_nodes


def _multiset(df):
    return Counter(tuple(r) for r in df.collect())


def _half_even(x):
    return round(x)  # Python rounds half to even


@pytest.mark.parametrize("fraction", [0.05, 0.5])
def test_monthly_sample_quotas_and_subset(spark, fraction):
    raw = spark.read.parquet(f"{data_root()}/odd/taxi_trips.parquet")
    drawn = taxi.monthly_sample(raw, fraction=fraction)
    assert drawn.columns == raw.columns
    key = [F.col("source_file"), F.to_date("tpep_pickup_datetime").alias("d"), F.hour("tpep_pickup_datetime").alias("h")]
    want = {
        (r.source_file, r.d, r.h): _half_even(r.n * fraction)
        for r in raw.filter("tpep_pickup_datetime IS NOT NULL").groupBy(*key).agg(F.count("*").alias("n")).collect()
    }
    got = {(r.source_file, r.d, r.h): r.n for r in drawn.groupBy(*key).agg(F.count("*").alias("n")).collect()}
    assert {k: v for k, v in want.items() if v} == got
    population = _multiset(raw.filter("tpep_pickup_datetime IS NOT NULL"))
    sample = _multiset(drawn)
    assert all(population[row] >= n for row, n in sample.items())


def test_sample_does_not_depend_on_partitioning(spark):
    raw = spark.read.parquet(f"{data_root()}/sf0.01/taxi_trips.parquet")
    a = _multiset(taxi.monthly_sample(raw.repartition(3), fraction=0.3))
    b = _multiset(taxi.monthly_sample(raw.repartition(11), fraction=0.3))
    assert a == b


def test_bucketed_strata_keep_exact_quotas(spark):
    raw = spark.read.parquet(f"{data_root()}/odd/taxi_trips.parquet").filter("tpep_pickup_datetime IS NOT NULL")
    drawn = stratified_sample(raw, ["source_file"], fraction=0.1, bucket_bits=4)
    want = {r.source_file: round(r["count"] * 0.1) for r in raw.groupBy("source_file").count().collect()}
    got = {r.source_file: r["count"] for r in drawn.groupBy("source_file").count().collect()}
    assert got == want
    population = _multiset(raw)
    assert all(population[row] >= n for row, n in _multiset(drawn).items())


def test_quota_rounding_and_hot_copies(spark):
    # One stratum made of 70 copies of the same row plus 30 distinct rows,
    # and strata of 10, 11, 30 and 50 rows.
    rows = [("hot", 0)] * 70 + [("hot", i) for i in range(1, 31)]
    for name, n in (("s10", 10), ("s11", 11), ("s30", 30), ("s50", 50)):
        rows += [(name, i) for i in range(n)]
    df = spark.createDataFrame(rows, "g string, v int")
    for bits in (12, 3):  # mostly one row per bucket, and several
        out = stratified_sample(df, ["g"], fraction=0.05, bucket_bits=bits)
        counts = {r.g: r["count"] for r in out.groupBy("g").count().collect()}
        assert counts == {"hot": 5, "s11": 1, "s30": 2, "s50": 2}
        assert out.filter("g = 'hot' AND v = 0").count() <= 5


def test_sample_rows_size_subset_and_stability(spark):
    df = spark.range(0, 1000).select((F.col("id") % 97).alias("a"), (F.col("id") % 13).alias("b"))
    a = sample_rows(df.repartition(4), n=50)
    b = sample_rows(df.repartition(9), n=50)
    assert a.count() == 50
    assert _multiset(a) == _multiset(b)
    pop = _multiset(df)
    assert all(pop[r] >= n for r, n in _multiset(a).items())
    assert sample_rows(df, n=5000).count() == 1000


def test_scatter_points_laws(spark):
    tables = f"{data_root()}/sf0.01"
    paid = taxi.paid_trips(taxi.clean_trips(spark.read.parquet(f"{tables}/taxi_trips.parquet")))
    pts = taxi.scatter_points(paid, n=500)
    rows = pts.collect()
    assert len(rows) == 500
    pairs = Counter((r.trip_distance, r.fare_amount) for r in paid.select("trip_distance", "fare_amount").collect())
    for (x, y), n in Counter((r.x, r.y) for r in rows).items():
        assert pairs[(x, y)] >= n
    xs = sorted(v[0] for v in pairs.elements())
    import numpy as np

    assert rows[0].x_p99 == pytest.approx(float(np.percentile(xs, 99)))
    assert len({(r.x_p99, r.y_p99) for r in rows}) == 1


def test_fare_quantiles_within_rank_tolerance(spark):
    tables = f"{data_root()}/odd"
    paid = taxi.paid_trips(taxi.clean_trips(spark.read.parquet(f"{tables}/taxi_trips.parquet")))
    got = {r.pulocationid: r for r in taxi.fare_quantiles_approx(paid).collect()}
    fares = {}
    for r in paid.select("pulocationid", "fare_amount").collect():
        fares.setdefault(r.pulocationid, []).append(r.fare_amount)
    assert set(got) == set(fares)
    for zone, values in fares.items():
        values.sort()
        n = len(values)
        assert got[zone].trips == n
        for p, v in ((0.5, got[zone].p50), (0.9, got[zone].p90), (0.99, got[zone].p99)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - p * n) for r in ranks) <= 0.01 * n + 1


def test_sample_rows_draws_copies_independently(spark):
    # 500 copies of one row and 500 distinct rows: a uniform draw of 100 holds
    # about 50 copies on average (hypergeometric), not all or none.
    df = spark.range(0, 1000).select(F.when(F.col("id") < 500, F.lit(-1)).otherwise(F.col("id")).alias("v"))
    drawn = [sample_rows(df, n=100, seed=s).filter("v = -1").count() for s in range(20)]
    assert all(0 < d < 100 for d in drawn)
    assert 45 < sum(drawn) / len(drawn) < 55


def test_sample_rows_with_a_huge_copy_group(spark):
    df = spark.range(0, 20000).select(F.when(F.col("id") < 15000, F.lit(0)).otherwise(F.col("id")).alias("v"))
    out = sample_rows(df, n=50)
    assert out.count() == 50 and 25 < out.filter("v = 0").count() <= 50


def test_null_stratum_is_sampled(spark):
    df = spark.createDataFrame([(None, i) for i in range(40)] + [("a", i) for i in range(20)], "g string, v int")
    for bits in (12, 2):
        out = stratified_sample(df, ["g"], fraction=0.1, bucket_bits=bits)
        counts = {r.g: r["count"] for r in out.groupBy("g").count().collect()}
        assert counts == {None: 4, "a": 2}


def test_only_the_boundary_bucket_of_a_stratum_is_shuffled(spark):
    df = spark.range(0, 3000).select((F.col("id") % 3).alias("g"), F.col("id").alias("v"))
    drawn = stratified_sample(df, ["g"], fraction=0.1)
    whole = drawn._jdf.queryExecution().optimizedPlan().children().apply(0).toString()
    assert "Aggregate" not in whole.split("InMemoryRelation")[0]
    assert drawn.count() == 300


def test_repeated_trips_are_found_without_shuffling_whole_rows(spark):
    rows = [("a", None, 1), ("a", 1, None), ("a", 1, None), ("b", 1, None)]
    found = taxi.duplicate_rows(spark.createDataFrame(rows, "source_file string, x int, y int"))
    keys = re.findall(r"hashpartitioning\(([^)]*)", found._jdf.queryExecution().executedPlan().toString())
    assert keys and not any(" x#" in k for k in keys)
    assert {tuple(r) for r in found.collect()} == {("a", 3, 2, 1, 1), ("b", 1, 1, 0, 0)}


def test_only_rows_that_can_be_drawn_are_expanded_into_their_copies(spark):
    df = spark.range(0, 20_000).select((F.col("id") % 50).alias("a"))
    drawn = sample_rows(df, n=20)
    expanded = next(n for n in plan_nodes(drawn._jdf.queryExecution().optimizedPlan()) if n.nodeName() == "Generate")
    assert any(n.nodeName() == "Filter" and "LOG1P" in n.simpleString(1000) for n in plan_nodes(expanded))
    assert drawn.count() == 20
