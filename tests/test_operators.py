import datetime as dt
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cleanlens.functions import (
    bin_values,
    days_between,
    label_by_rules,
    map_codes,
    minutes_between,
    parse_currency,
    parse_date,
    parse_timestamp,
    ratio,
    round_half_even,
    round_half_up,
    row_sum,
    time_features,
    truncate_text,
)
from cleanlens.operators import aggregates as A
from cleanlens.operators import cleaning as C
from cleanlens.operators import columns as P
from cleanlens.operators import joins as J
from cleanlens.operators import profiling as R
from cleanlens.operators import ranking as O
from cleanlens.operators import star as S
from cleanlens.sources import (
    read_csv_strings,
    read_delimited,
    read_monthly_files,
    union_by_name,
    write_csv,
    write_parquet,
)


def rows(df, *cols):
    return [tuple(r[c] for c in cols) if cols else tuple(r) for r in df.collect()]


# ------------------------------------------------------------------ sources


def test_csv_strings_and_tokens(spark, scratch_dir):
    path = os.path.join(scratch_dir, "w.csv")
    with open(path, "w") as fh:
        fh.write("Date,Rain,Cloud\n2020-01-01,NA,7\n2020-01-02,1.5,N/A\n2020-01-03,,x\n")
    raw = read_csv_strings(spark, path)
    assert dict(raw.dtypes) == {"Date": "string", "Rain": "string", "Cloud": "string"}
    typed = read_delimited(spark, path, {"Rain": "double", "Cloud": "int"})
    assert rows(typed.orderBy("Date"), "Rain", "Cloud") == [(None, 7), (1.5, None), (None, None)]


def test_tsv_by_extension(spark, scratch_dir):
    from cleanlens.plans.orders import load_order_lines

    path = os.path.join(scratch_dir, "lines.tsv")
    # A made-up order line for the test.
    with open(path, "w") as fh:
        fh.write("order_id\tquantity\titem_name\tchoice_description\titem_price\n")
        fh.write("1\t2\tChips\t[Fresh]\t$2.39 \n")
    lines = load_order_lines(spark, path)
    assert rows(lines) == [(1, 2, "Chips", "[Fresh]", 2.39)]


def test_monthly_files_drift_and_unreadable(spark, scratch_dir):
    import pyarrow as pa
    import pyarrow.parquet as pq

    folder = os.path.join(scratch_dir, "months")
    os.makedirs(folder)
    pq.write_table(pa.table({"VendorID": pa.array([1, 2], pa.int32()), "Airport_fee": [1.25, None]}), f"{folder}/2023-01.parquet")
    pq.write_table(pa.table({"VendorID": pa.array([3], pa.int64()), "airport_fee": [None]}), f"{folder}/2023-02.parquet")
    pq.write_table(pa.table({"VendorID": pa.array([4], pa.int64()), "airport_fee": [0.5]}), f"{folder}/2023-03.parquet")
    # A deliberately corrupted file, made up for the test.
    with open(f"{folder}/2023-04.parquet", "wb") as fh:
        fh.write(b"not a parquet file")
    got = read_monthly_files(spark, folder, "2023-*.parquet")
    assert len(got.skipped) == 1 and got.skipped[0].endswith("2023-04.parquet")
    df = got.frame
    assert dict(df.dtypes)["VendorID"] == "bigint"
    assert sorted(rows(df, "VendorID", "Airport_fee", "source_file")) == [
        (1, 1.25, "2023-01.parquet"), (2, 0.0, "2023-01.parquet"), (3, 0.0, "2023-02.parquet"), (4, 0.5, "2023-03.parquet")]
    one = read_monthly_files(spark, folder, "2023-0[23].parquet").frame
    assert sorted(rows(one, "VendorID", "airport_fee")) == [(3, None), (4, 0.5)]


def test_monthly_folders(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "folders")
    write_parquet(spark.createDataFrame([(1,)], "v int"), f"{folder}/2023-01.parquet")
    write_parquet(spark.createDataFrame([(2,)], "v int"), f"{folder}/2023-02.parquet")
    df = read_monthly_files(spark, folder, "2023-*.parquet").frame
    assert sorted(rows(df, "v", "source_file")) == [(1, "2023-01.parquet"), (2, "2023-02.parquet")]


def test_sinks_round_trip(spark, scratch_dir):
    df = spark.createDataFrame([(1, "  padded  ", 'say "hi", then\nleave'), (2, None, "x")], "id int, a string, b string")
    write_parquet(df, f"{scratch_dir}/p")
    assert sorted(rows(spark.read.parquet(f"{scratch_dir}/p"))) == sorted(rows(df))
    write_csv(df, f"{scratch_dir}/c")
    back = spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(f"{scratch_dir}/c")
    got = sorted((int(r.id), r.a, r.b) for r in back.collect())
    assert got == [(1, "  padded  ", 'say "hi", then\nleave'), (2, None, "x")]


def test_union_by_name(spark):
    a = spark.createDataFrame([(1, "x")], "k int, a string")
    b = spark.createDataFrame([("y", 2)], "a string, k int")
    c = spark.createDataFrame([(3,)], "k int")
    assert sorted(rows(union_by_name([a, b, c]), "k", "a"), key=lambda t: t[0]) == [(1, "x"), (2, "y"), (3, None)]


# ------------------------------------------------------------------ columns


def test_standardise_and_drop(spark):
    df = spark.createDataFrame([(1, 2, 3)], "`Unnamed: 0` int, ` Productivity Change (%) ` int, `Employee  Sentiment` int")
    out = P.drop_columns(P.standardise_columns(df, "lower"), prefixes=("unnamed",))
    assert out.columns == ["productivity change (%)", "employee  sentiment"]
    assert P.standardise_columns(df).columns == ["unnamed:_0", "productivity_change_pct", "employee_sentiment"]


def test_merge_case_variants(spark):
    df = spark.createDataFrame([(1.0, None), (None, 2.0), (None, None)], "Airport_fee double, x double").toDF("Airport_fee", "airport_fee")
    out = P.merge_case_variants(df, "airport_fee")
    assert out.columns == ["airport_fee"] and rows(out) == [(1.0,), (2.0,), (0.0,)]
    single = spark.createDataFrame([(None,)], "Airport_fee double")
    assert rows(P.merge_case_variants(single, "airport_fee")) == [(None,)]


def test_cast_and_filters(spark):
    df = spark.createDataFrame([("1.0", "2.5", 23), ("x", None, 3), ("7", "1", 12)], "a string, b string, h int")
    cast = P.cast_columns(df, {"a": "int", "b": "double"})
    assert rows(cast, "a", "b") == [(1, 2.5), (None, None), (7, 1.0)]
    assert rows(P.filter_rows(cast, F.col("b") > 1), "a") == [(1,)]
    assert rows(P.filter_in(df, "a", ["x", "7"]), "a") == [("x",), ("7",)]
    assert rows(P.filter_missing(df, ["b"]), "a") == [("1.0",), ("7",)]
    assert rows(P.filter_missing(df, ["b"], keep=True), "a") == [("x",)]
    assert rows(P.filter_hours(df, "h", 23, 5), "h") == [(23,), (3,)]
    assert rows(P.drop_outliers(cast, [F.col("b") > 2]), "a") == [(None,), (7,)]


# ------------------------------------------------------------------ cleaning


def test_imputation(spark):
    df = spark.createDataFrame(
        [(1.0, 0.0, 5, "a", 2), (2.0, 3.0, None, "a", 0), (3.0, None, 5, None, 1), (4.0, 4.0, 7, "b", 1), (None, -1.0, 7, "b", 0)],
        "x double, p double, m int, g string, code int",
    )
    assert rows(C.impute_median(df, ["x"]), "x")[-1] == (2.5,)
    assert rows(C.impute_positive_median(df, "p"), "p") == [(3,), (3,), (3,), (4,), (3,)]
    assert rows(C.impute_mode(df, ["m"]), "m") == [(5,), (5,), (5,), (7,), (7,)]
    assert rows(C.replace_invalid_code(df, "code"), "code") == [(2,), (1,), (1,), (1,), (1,)]
    assert rows(C.fix_negatives(df, ["p", "absent"]), "p")[-1] == (1.0,)
    assert rows(C.fill_constants(df, {"g": "Unknown", "absent": 1}), "g")[2] == ("Unknown",)


def test_group_median_fill(spark):
    df = spark.createDataFrame(
        [("a", 1.0), ("a", 3.0), ("a", None), ("b", None), (None, 10.0), (None, None)], "g string, v double"
    )
    def ordered(out):
        return sorted(rows(out, "g", "v"), key=lambda t: (t[0] is None, t[0] or "", t[1]))

    # a: median 2; b: no values, so the median after the group fill, of 1, 3, 2, 10, 10.
    kept = C.impute_group_median(df, "v", "g")
    assert ordered(kept) == [("a", 1.0), ("a", 2.0), ("a", 3.0), ("b", 3.0), (None, 10.0), (None, 10.0)]
    blanked = C.impute_group_median(df, "v", "g", drop_null_key_values=True)
    assert ordered(blanked) == [("a", 1.0), ("a", 2.0), ("a", 3.0), ("b", 2.0), (None, 2.0), (None, 2.0)]


def test_coerce_int_codes_and_flags(spark):
    df = spark.createDataFrame([("1.6", " Yes "), ("junk", "NO"), ("2", "1"), ("2.5", "maybe")], "c string, f string")
    assert rows(C.coerce_int_codes(df, ["c"]), "c") == [(2,), (2,), (2,), (2,)]
    assert rows(C.normalise_yes_no(df, ["f"]), "f") == [(1,), (0,), (1,), (None,)]
    dup = spark.createDataFrame([(1, None), (1, None), (1, "a")], "a int, b string")
    assert C.drop_duplicates(dup).count() == 2


# ----------------------------------------------------------------- profiling


def test_profiles_against_pandas(spark):
    rng = np.random.default_rng(7)
    pdf = pd.DataFrame({"x": rng.normal(size=200).round(2), "y": rng.integers(-3, 5, 200).astype(float), "g": rng.integers(0, 3, 200)})
    pdf.loc[::17, "x"] = np.nan
    df = spark.createDataFrame(pdf).withColumn("x", F.nanvl("x", F.lit(None).cast("double")))
    desc = {r.column_name: r for r in R.describe_columns(df, ["x", "y"]).collect()}
    for c in ("x", "y"):
        s = pdf[c].dropna()
        assert desc[c]["count"] == len(s)
        assert desc[c].mean == pytest.approx(s.mean())
        assert desc[c].std == pytest.approx(s.std())
        assert desc[c].p25 == pytest.approx(s.quantile(0.25))
        assert desc[c].p50 == pytest.approx(s.median())
    nulls = {r.column_name: (r.null_count, r.rank) for r in R.null_profile(df).collect()}
    assert nulls["x"] == (int(pdf.x.isna().sum()), 1)
    neg = {r.column_name: r.negative_count for r in R.negative_counts(df).collect()}
    assert neg == {"x": int((pdf.x < 0).sum()), "y": int((pdf.y < 0).sum())}
    rng_prof = {r.column_name: r for r in R.range_profile(df, ["y"]).collect()}
    assert rng_prof["y"].zero_count == int((pdf.y == 0).sum()) and rng_prof["y"].max_value == pdf.y.max()
    vc = {r.g: (r["count"], r.pct) for r in R.value_counts(df, "g").collect()}
    for g, n in pdf.g.value_counts().items():
        assert vc[g][0] == n and vc[g][1] == pytest.approx(100 * n / len(pdf))
    over = {r.column_name: r for r in R.table_overview(df).collect()}
    assert over["x"].non_null == pdf.x.notna().sum() and over["g"].data_type == "bigint" and over["x"].column_count == 3


def test_describe_always_reports_the_median(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,)], "x double")
    row = R.describe_columns(df, ["x"], percentiles=(0.1, 0.9)).first()
    assert row.p50 == 2.5 and row.p10 == pytest.approx(1.3) and row.p90 == pytest.approx(3.7)
    assert R.describe_columns(df, ["x"], accuracy=100).first().p50 in (2.0, 3.0)


def test_no_task_holds_all_values_of_a_described_column(spark):
    found = R.describe_columns(spark.range(1, 5).toDF("x"), ["x"])
    assert " percentile(" not in found._jdf.queryExecution().optimizedPlan().toString()
    assert found.first().p50 == 2.5


def test_box_stats_keeps_a_null_group(spark):
    df = spark.createDataFrame([(None, 1.0), (None, 2.0), (None, 100.0), (1, 5.0)], "g int, v double")
    got = {r.g: r for r in R.box_stats(df, "v", "g").collect()}
    assert got[None].trips == 3 and got[None].median == 2.0 and got[None].lower_whisker == 1.0
    assert got[1].outliers == 0


def test_box_stats_against_brute_force(spark):
    rng = np.random.default_rng(3)
    pdf = pd.DataFrame({"g": rng.integers(1, 4, 300), "v": np.concatenate([rng.normal(10, 2, 290), [60, 70, -40, 55, 80, 90, -50, 99, 100, 101]]).round(2)})
    df = spark.createDataFrame(pdf)
    got = {r.g: r for r in R.box_stats(df, "v", "g").collect()}
    for g, s in pdf.groupby("g").v:
        q1, med, q3 = s.quantile([0.25, 0.5, 0.75])
        lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        r = got[g]
        assert (r.q1, r.median, r.q3) == pytest.approx((q1, med, q3))
        assert r.lower_whisker == s[s >= lo].min() and r.upper_whisker == s[s <= hi].max()
        assert r.outliers == int(((s < lo) | (s > hi)).sum()) and r.trips == len(s)


# --------------------------------------------------------------------- joins


def test_joins(spark):
    fact = spark.createDataFrame([(1, 10), (2, 20), (3, 30), (1, 40)], "zone_id int, v int")
    dim = spark.createDataFrame([(1, "A"), (2, "B"), (2, "B2"), (5, "E")], "LocationID int, name string")
    joined = J.lookup_join(fact, dim, {"zone_id": "LocationID"})
    assert joined.count() == 5
    metrics = fact.groupBy("zone_id").agg(F.count("*").alias("n"), F.avg("v").alias("mean"))
    attached = J.attach_metrics(dim, metrics, {"LocationID": "zone_id"}, {"n": 0})
    assert sorted(rows(attached, "LocationID", "n", "mean")) == [(1, 2, 25.0), (2, 1, 20.0), (2, 1, 20.0), (5, 0, None)]
    left = spark.createDataFrame([(1, 3), (2, 1)], "k int, pickups bigint")
    right = spark.createDataFrame([(2, 5), (4, 2)], "k int, dropoffs bigint")
    assert sorted(rows(J.outer_join_counts(left, right, "k"))) == [(1, 3, 0), (2, 1, 5), (4, 0, 2)]
    top = J.keep_top_keys(fact, "zone_id", k=2)
    assert sorted(rows(top, "zone_id")) == [(1,), (1,), (2,)]
    hours = J.domain_frame(spark, "h", list(range(4)))
    counts = spark.createDataFrame([(1, 7)], "h int, n bigint")
    assert sorted(rows(J.densify(counts, "h", hours, {"n": 0}))) == [(0, 0), (1, 7), (2, 0), (3, 0)]


def test_star_ids_are_stable_and_unambiguous(spark):
    df = spark.createDataFrame([("a", "b", 1), ("a", None, 2), (None, "a", 3), ("a", "b", 4)], "x string, y string, m int")
    dim = S.build_dimension(df, ["x", "y"], "xy_id")
    assert dim.count() == 3
    S.assert_unique_ids(dim, "xy_id")
    again = S.build_dimension(df.repartition(5), ["x", "y"], "xy_id")
    assert set(rows(dim)) == set(rows(again))
    star = S.build_star(df, {"dim_xy": (["x", "y"], "xy_id")}, ["m"])
    back = star["fact"].join(star["dim_xy"], "xy_id").select("x", "y", "m")
    assert sorted(rows(back), key=str) == sorted(rows(df), key=str)


# ---------------------------------------------------------------- aggregates


def test_aggregates(spark):
    df = spark.createDataFrame([(1, "a", 2.0), (1, "b", 4.0), (2, None, None), (3, "a", 6.0)], "k int, s string, v double")
    empty = A.aggregate(df, {"total": F.sum("v"), "n": F.count("*")}, where=F.col("v") > 100).first()
    assert empty.total is None and empty.n == 0
    assert A.count_distinct(df, "s").first()[0] == 2
    assert A.count_distinct(df, "s", include_null=True).first()[0] == 3
    rate = A.conditional_rate(df, F.col("v") > 3, over="v").first()
    assert (rate.matches, rate.rows, rate.rate) == (2, 3, pytest.approx(2 / 3))
    ties = spark.createDataFrame([("b",), ("a",), ("b",), ("a",), (None,), (None,), (None,)], "d string")
    assert rows(A.mode_value(ties, "d")) == [("a", 2)]
    q = A.exact_quantiles(spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,)], "x double"), ["x"], [0.5]).first()
    assert q.q0 == 2.5
    const = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0)], "x double, y double")
    assert A.correlation(const, [("x", "y")]).first().r is None
    lin = spark.createDataFrame([(1.0, 2.0), (2.0, 4.1), (3.0, 5.9), (None, 1.0)], "x double, y double")
    r = A.correlation(lin, [("x", "y")]).first()
    assert r.pairs == 3 and r.r == pytest.approx(np.corrcoef([1, 2, 3], [2, 4.1, 5.9])[0, 1])
    wide = A.pivot_table(df, "k", "s", ["a", "b", "c"], F.sum("v"), prefix="s_")
    assert sorted(rows(wide), key=lambda t: t[0]) == [(1, 2.0, 4.0, None), (2, None, None, None), (3, 6.0, None, None)]
    cmp = {r.metric: r for r in A.compare_cohorts(df, {"low": F.col("v") < 5, "high": F.col("v") >= 5}, {"v": F.col("v")}).collect()}
    assert (cmp["v"].low, cmp["v"].high) == (3.0, 6.0)
    med = A.approx_median(spark.range(1, 101).toDF("x"), "x").first()[0]
    assert med in (50, 51)


def test_mean_of_totals(spark):
    df = spark.createDataFrame([(1, 2), (1, 3), (2, 4)], "o int, q int")
    r = A.mean_of_totals(df, "o", "q").first()
    assert (r["keys"], r.mean_total) == (2, 4.5)


# ------------------------------------------------------------------- ranking


def test_ranking(spark):
    df = spark.createDataFrame([("x", 1, 5), ("y", 1, 5), ("z", 2, 1), ("w", 2, 9)], "k string, g int, v int")
    assert rows(O.top_k(df, [F.col("v").desc(), F.col("k")], 3), "k", "rank") == [("w", 1), ("x", 2), ("y", 3)]
    assert rows(O.arg_max(df, "k", "v")) == [("w", 9)]
    per = O.top_per_group(df, ["g"], [F.col("v").desc(), F.col("k")], k=1)
    assert sorted(rows(per, "k")) == [("w",), ("x",)]
    shares = {r.k: r.share_pct for r in O.share_of_total(df, "v").collect()}
    assert sum(shares.values()) == pytest.approx(100)
    days = spark.createDataFrame([("Sunday",), ("Monday",), ("Friday",)], "d string")
    assert rows(O.sort_by_domain(days, "d", ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"])) == [
        ("Monday",), ("Friday",), ("Sunday",)]
    assert O.preview(df, 2, [F.col("k")]).count() == 2
    assert rows(O.sort_rows(df, [F.col("v").asc(), F.col("k").desc()]), "k")[0] == ("z",)


# ------------------------------------------------------------------- scalars


def test_scalar_functions(spark):
    df = spark.createDataFrame(
        [("$1,5", "2023-02-30", "2023-03-05 10:15:30", 2.0, 0.0), (" $12.50\t", "2024-02-29", "junk", 2.0001, None),
         (None, "1/2/2023", None, -1.0, 12.345)],
        "price string, d string, ts string, dist double, v double",
    )
    out = df.select(
        parse_currency("price").alias("p"),
        parse_date("d").alias("d"),
        parse_timestamp("ts").alias("t"),
        bin_values("dist", [0, 2, 5, float("inf")], ["<=2", "2-5", ">5"]).alias("tier"),
        round_half_even("v", 2).alias("even"),
        round_half_up(F.lit(2.5)).alias("up"),
        round_half_even(F.lit(2.5)).alias("even0"),
        row_sum(["v", "dist"]).alias("total"),
        truncate_text(F.lit("abcdef"), 3).alias("cut"),
    ).collect()
    assert [r.p for r in out] == [None, 12.5, None]
    assert [r.d for r in out] == [None, dt.date(2024, 2, 29), None]
    assert out[0].t == dt.datetime(2023, 3, 5, 10, 15, 30) and out[1].t is None
    assert [r.tier for r in out] == ["<=2", "2-5", None]
    assert [r.even for r in out] == [0.0, None, 12.34]
    assert (out[0].up, out[0].even0, out[0].cut) == (3, 2, "abc")
    assert [r.total for r in out] == [2.0, 2.0001, 11.345]


def test_time_and_label_functions(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2023, 1, 1, 23, 59), dt.datetime(2023, 1, 2, 0, 1, 30), 7), (dt.datetime(2023, 1, 2, 5, 0), dt.datetime(2023, 1, 2, 4, 0), 1)],
        "a timestamp_ntz, b timestamp_ntz, code int",
    )
    feats = time_features(df, "a").collect()
    assert [(r.pickup_day, r.pickup_day_order, r.pickup_day_type, r.pickup_hour, r.pickup_quarter) for r in feats] == [
        ("Sunday", 7, "Weekend", 23, 1), ("Monday", 1, "Weekday", 5, 1)]
    out = df.select(
        minutes_between("a", "b").alias("m"),
        days_between(F.to_date("a"), F.to_date("b")).alias("d"),
        map_codes("code", {1: "Credit card"}).alias("label"),
        label_by_rules([(F.col("code") > 5, "big")], "small").alias("size"),
        ratio(F.lit(3), F.lit(0), smooth=1).alias("r"),
        ratio(F.lit(1), F.lit(0)).alias("r0"),
    ).collect()
    assert [r.m for r in out] == [2.5, -60.0]
    assert [r.d for r in out] == [1, 0]
    assert [r.label for r in out] == ["Type 7", "Credit card"]
    assert [r.size for r in out] == ["big", "small"]
    assert (out[0].r, out[0].r0) == (4.0, None)


def test_round_value_modes(spark):
    from cleanlens.functions import round_value

    df = spark.createDataFrame([(2.5,), (1.015,), (-2.5,)], "x double")
    assert rows(df.select(round_value("x"))) == [(2.0,), (1.0,), (-2.0,)]
    assert rows(df.select(round_value("x", 2))) == [(2.5,), (1.02,), (-2.5,)]
    assert rows(df.select(round_value("x", 0, "half_up"))) == [(3.0,), (1.0,), (-3.0,)]
    with pytest.raises(ValueError):
        round_value("x", 0, "down")
