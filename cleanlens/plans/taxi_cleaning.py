"""Cleaning of raw taxi trip records, in a fixed order of steps.

Each statistic is taken on the table as it stands at its step: exact,
interpolated medians and modes that ignore NULLs and pick the smallest value on
ties. The statistics of the whole table are applied as literals, and the medians
per payment type are joined as a table with one row per type, so the final plan
reads the trips once:

1. trim names; drop ``unnamed*``, ``store_and_fwd_flag`` and ``pickup_hour``;
   merge case variants of the airport fee; lowercase all names;
2. absolute values of ``trip_distance`` and the nine money columns;
3. ``passenger_count`` NULL or <= 0 becomes the truncated median of the
   positive values, rounded half-even to an integer;
4. NULL ``ratecodeid`` becomes its mode, rounded to an integer;
5. NULL ``congestion_surcharge`` becomes its payment type's median (a NULL
   payment type is a group too), then the column median after that fill;
6. NULL ``vendorid`` and ``payment_type`` become their modes, other numeric
   NULLs their column medians;
7. ``trip_duration``: signed fractional minutes from pickup to dropoff;
8. keep ``passenger_count <= 6``; drop near-zero distances with fares over
   300, zero distance and fare between different zones, and distances over 250;
9. payment type 0 becomes the mode of the positive types that remain;
10. keep ``0 < trip_duration <= 240`` (a missing duration fails);
11. code columns become int (half-even rounding).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cleanlens.functions.scalars import minutes_between
from cleanlens.operators.cleaning import broadcast_if_few, mode_expr, scalars
from cleanlens.operators.columns import any_rule, drop_columns, merge_case_variants

MONEY_COLUMNS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
    "airport_fee",
)
CODE_COLUMNS = ("vendorid", "passenger_count", "ratecodeid", "pulocationid", "dolocationid", "payment_type")
CLEAN_COLUMNS = (
    "vendorid",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "passenger_count",
    "trip_distance",
    "ratecodeid",
    "pulocationid",
    "dolocationid",
    "payment_type",
    *MONEY_COLUMNS,
    "source_file",
    "trip_duration",
)
# Columns repaired by their own rule before the general median fill.
_SPECIAL = ("passenger_count", "ratecodeid", "congestion_surcharge", "vendorid", "payment_type")


def normalise_trip_columns(raw: DataFrame) -> DataFrame:
    """Steps 1 and 2: names and absolute values."""
    df = raw.toDF(*[c.strip() for c in raw.columns])
    df = drop_columns(df, names=[c for c in df.columns if c.lower() in ("store_and_fwd_flag", "pickup_hour")])
    df = merge_case_variants(df, "airport_fee")
    df = df.toDF(*[c.lower() for c in df.columns])
    absolute = {c: F.abs(F.col(c)) for c in (*MONEY_COLUMNS, "trip_distance") if c in df.columns}
    return df.withColumns(absolute)


def trip_validity_rules():
    """Step 8's outlier rules; a rule on a NULL value does not match."""
    d, fare = F.col("trip_distance"), F.col("fare_amount")
    return [
        (d <= 0.1) & (fare > 300),
        (d == 0) & (fare == 0) & (F.col("pulocationid") != F.col("dolocationid")),
        d > 250,
    ]


def _numeric(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]


def _join_stats(df: DataFrame, stats: DataFrame, keys: list[str]) -> DataFrame:
    """Left join a small statistics table (one row per key) on NULL-safe key equality."""
    renamed = stats.select(*[F.col(k).alias(f"__k_{k}") for k in keys], *[c for c in stats.columns if c not in keys])
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"__k_{k}"))
        cond = c if cond is None else cond & c
    return df.join(broadcast_if_few(renamed), cond, "left").drop(*[f"__k_{k}" for k in keys])


def _repair_counts(df: DataFrame, pc_fill: Column, rc_mode: Column) -> DataFrame:
    """Steps 3 and 4."""
    pc = F.col("passenger_count")
    step3 = F.when(pc.isNull() | (pc <= 0), pc_fill).otherwise(pc)
    rc = F.coalesce(F.col("ratecodeid"), rc_mode)
    return df.withColumns({"passenger_count": F.bround(step3).cast("int"), "ratecodeid": F.bround(rc).cast("int")})


def _fill_group_median(df: DataFrame, keys: list[str]) -> DataFrame:
    """Step 5, first half: per-payment-type medians (one row per group), joined back."""
    medians = df.groupBy(*keys, "payment_type").agg(F.median("congestion_surcharge").alias("__cs_group"))
    joined = _join_stats(df, medians, [*keys, "payment_type"])
    filled = F.coalesce(F.col("congestion_surcharge"), F.col("__cs_group"))
    return joined.withColumn("congestion_surcharge", filled).drop("__cs_group")


def _fill_rest(df: DataFrame, cs_median: Column, vendor_mode: Column, pay_mode: Column, medians: dict) -> DataFrame:
    """Step 5, second half, and step 6."""
    fills = {
        "congestion_surcharge": F.coalesce(F.col("congestion_surcharge"), cs_median),
        "vendorid": F.coalesce(F.col("vendorid"), vendor_mode),
        "payment_type": F.coalesce(F.col("payment_type"), pay_mode),
    }
    for c, m in medians.items():
        fills[c] = F.coalesce(F.col(c).cast("double"), m)
    return df.withColumns(fills)


def _filter_outliers(df: DataFrame) -> DataFrame:
    """Steps 7 and 8."""
    df = df.withColumn("trip_duration", minutes_between("tpep_pickup_datetime", "tpep_dropoff_datetime"))
    df = df.filter(F.coalesce(F.col("passenger_count") <= 6, F.lit(False)))
    return df.filter(~any_rule(trip_validity_rules()))


def _positive_payment_mode() -> Column:
    pay = F.col("payment_type")
    return mode_expr(F.when(pay > 0, pay))


def _finish(df: DataFrame, pos_mode: Column) -> DataFrame:
    """Steps 9 to 11."""
    pay = F.col("payment_type")
    df = df.withColumn("payment_type", F.when((pay == 0) & pos_mode.isNotNull(), pos_mode).otherwise(pay))
    duration = F.col("trip_duration")
    df = df.filter(F.coalesce((duration > 0) & (duration <= 240), F.lit(False)))
    df = df.withColumns({c: F.bround(F.col(c)).cast("int") for c in CODE_COLUMNS})
    return df.select(*CLEAN_COLUMNS)


def _first_pass_exprs() -> dict[str, Column]:
    pc = F.col("passenger_count")
    return {
        "pc_fill": F.floor(F.median(F.when(pc > 0, pc))),
        "rc_mode": mode_expr("ratecodeid"),
        "vendor_mode": mode_expr("vendorid"),
        "pay_mode": mode_expr("payment_type"),
    }


# Columns the step-8 rules read; when none of them needs a median fill the
# rules do not depend on the second pass and its statistics can be taken
# together with the mode of the positive payment types that survive them.
_RULE_COLUMNS = ("trip_distance", "fare_amount", "pulocationid", "dolocationid")


def clean_trips(raw: DataFrame, per: str | None = None) -> DataFrame:
    """The cleaned trip table (see the module docstring for the steps).

    Whole-table statistics take at most three scans: the first gathers the
    global statistics and the per-payment-type medians together (a rollup),
    the second the medians after the group fill and, when possible, the
    payment mode after the outlier rules; the third is the cleaning itself.
    With ``per`` (for example ``"source_file"``) every statistic is taken
    within each value of that column, as if each file were cleaned alone; the
    statistics are then grouped aggregates joined back (one row per value)
    instead of literals, so many files are cleaned in one set of passes.
    Returns a DataFrame; persist or write it when several analyses read it.
    """
    df = normalise_trip_columns(raw)
    others = [c for c in _numeric(df) if c not in _SPECIAL]
    null_counts = {f"nulls_{c}": F.count_if(F.col(c).isNull()) for c in others}
    if per is None:
        return _clean_whole(df, others, null_counts)
    nulls = scalars(df, null_counts)
    return _clean_per(df, [c for c in others if nulls[f"nulls_{c}"]], per)


def _clean_whole(df: DataFrame, others: list[str], null_counts: dict[str, Column]) -> DataFrame:
    pay = F.col("payment_type")
    rolled = df.rollup("payment_type").agg(
        F.grouping("payment_type").alias("__overall"),
        F.median("congestion_surcharge").alias("__cs_group"),
        *[e.alias(k) for k, e in {**_first_pass_exprs(), **null_counts}.items()],
    )
    # A few rows: kept, so that the later passes do not take the medians again.
    rolled = rolled.persist()
    overall = rolled.filter("__overall = 1").first()
    # An empty input has no rollup rows at all: every statistic is NULL.
    first = overall.asDict() if overall else {**{k: None for k in _first_pass_exprs()}, **{k: 0 for k in null_counts}}
    needs_median = [c for c in others if first[f"nulls_{c}"]]
    df = _repair_counts(df, F.lit(first["pc_fill"]), F.lit(first["rc_mode"]))
    medians = rolled.filter("__overall = 0").select("payment_type", "__cs_group")
    df = _join_stats(df, medians, ["payment_type"])
    df = df.withColumn("congestion_surcharge", F.coalesce("congestion_surcharge", "__cs_group")).drop("__cs_group")

    pay_filled = F.coalesce(pay, F.lit(first["pay_mode"]))
    second_exprs = {"cs": F.median("congestion_surcharge"), **{c: F.median(c) for c in needs_median}}
    rules_ready = not set(needs_median) & set(_RULE_COLUMNS)
    if rules_ready:
        survives = F.coalesce(F.col("passenger_count") <= 6, F.lit(False)) & ~any_rule(trip_validity_rules())
        second_exprs["pos_mode"] = mode_expr(F.when(survives & (pay_filled > 0), pay_filled))
    second = scalars(df, second_exprs)
    medians = {c: F.lit(second[c]) for c in needs_median if second[c] is not None}
    df = _fill_rest(df, F.lit(second["cs"]), F.lit(first["vendor_mode"]), F.lit(first["pay_mode"]), medians)
    df = _filter_outliers(df)
    pos_mode = second["pos_mode"] if rules_ready else scalars(df, {"m": _positive_payment_mode()})["m"]
    return _finish(df, F.lit(pos_mode))


def _clean_per(df: DataFrame, needs_median: list[str], per: str) -> DataFrame:
    first = df.groupBy(per).agg(*[e.alias(f"__{k}") for k, e in _first_pass_exprs().items()])
    df = _join_stats(df, first, [per])
    df = _repair_counts(df, F.col("__pc_fill"), F.col("__rc_mode"))
    df = _fill_group_median(df, [per])
    second = df.groupBy(per).agg(
        F.median("congestion_surcharge").alias("__cs"), *[F.median(c).alias(f"__m_{c}") for c in needs_median]
    )
    df = _join_stats(df, second, [per])
    medians = {c: F.col(f"__m_{c}") for c in needs_median}
    df = _fill_rest(df, F.col("__cs"), F.col("__vendor_mode"), F.col("__pay_mode"), medians)
    df = _filter_outliers(df)
    third = df.groupBy(per).agg(_positive_payment_mode().alias("__pos_mode"))
    df = _join_stats(df, third, [per])
    return _finish(df, F.col("__pos_mode"))


def paid_trips(clean: DataFrame) -> DataFrame:
    """Trips with positive fare, total and distance and a non-negative tip (zero tips stay)."""
    return clean.filter(
        (F.col("fare_amount") > 0)
        & (F.col("total_amount") > 0)
        & (F.col("trip_distance") > 0)
        & (F.col("tip_amount") >= 0)
    )


def _other_numeric_sql() -> list[str]:
    return ["trip_distance", "pulocationid", "dolocationid", *[c for c in MONEY_COLUMNS if c != "congestion_surcharge"]]


def _mode_sql(col: str, table: str, where: str = "") -> str:
    cond = f"{col} IS NOT NULL" + (f" AND {where}" if where else "")
    return f"(SELECT {col} FROM {table} WHERE {cond} GROUP BY {col} ORDER BY COUNT(*) DESC, {col} ASC LIMIT 1)"


def _clean_sql() -> str:
    others = _other_numeric_sql()
    stats = ",\n         ".join(f"quantile_cont(CAST({c} AS DOUBLE), 0.5) AS med_{c}" for c in others)
    other_fills = ",\n         ".join(f"COALESCE(CAST({c} AS DOUBLE), st.med_{c}) AS {c}" for c in others)
    money = ", ".join(f"abs({c}) AS {c}" for c in MONEY_COLUMNS if c != "airport_fee")
    rules = (
        "COALESCE(trip_distance <= 0.1 AND fare_amount > 300, false) "
        "OR COALESCE(trip_distance = 0 AND fare_amount = 0 AND pulocationid <> dolocationid, false) "
        "OR COALESCE(trip_distance > 250, false)"
    )
    return f"""
WITH s1 AS (
  SELECT VendorID AS vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count,
         abs(trip_distance) AS trip_distance, RatecodeID AS ratecodeid, PULocationID AS pulocationid,
         DOLocationID AS dolocationid, payment_type, {money}, abs(Airport_fee) AS airport_fee, source_file
  FROM taxi_trips),
st AS (
  SELECT floor(quantile_cont(passenger_count, 0.5) FILTER (WHERE passenger_count > 0)) AS pc_fill,
         {_mode_sql('ratecodeid', 's1')} AS rc_mode,
         {_mode_sql('vendorid', 's1')} AS vendor_mode,
         {_mode_sql('payment_type', 's1')} AS pay_mode,
         {stats}
  FROM s1),
gm AS (SELECT payment_type, quantile_cont(congestion_surcharge, 0.5) AS gmed FROM s1 GROUP BY payment_type),
s5 AS (
  SELECT s1.* REPLACE (
           round_even(CASE WHEN passenger_count IS NULL OR passenger_count <= 0 THEN st.pc_fill
                           ELSE passenger_count END, 0) AS passenger_count,
           round_even(COALESCE(ratecodeid, st.rc_mode), 0) AS ratecodeid,
           COALESCE(congestion_surcharge, gm.gmed) AS congestion_surcharge)
  FROM s1 CROSS JOIN st LEFT JOIN gm ON s1.payment_type IS NOT DISTINCT FROM gm.payment_type),
st2 AS (SELECT quantile_cont(congestion_surcharge, 0.5) AS cmed FROM s5),
s6 AS (
  SELECT s5.* REPLACE (
           COALESCE(congestion_surcharge, st2.cmed) AS congestion_surcharge,
           COALESCE(vendorid, st.vendor_mode) AS vendorid,
           COALESCE(payment_type, st.pay_mode) AS payment_type,
           {other_fills}),
         (epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) / 60000000.0 AS trip_duration
  FROM s5 CROSS JOIN st CROSS JOIN st2),
s8 AS (SELECT * FROM s6 WHERE passenger_count <= 6 AND NOT ({rules})),
pm AS (SELECT {_mode_sql('payment_type', 's8', 'payment_type > 0')} AS pmode),
s10 AS (
  SELECT s8.* REPLACE (CASE WHEN payment_type = 0 AND pm.pmode IS NOT NULL THEN pm.pmode ELSE payment_type END AS payment_type)
  FROM s8 CROSS JOIN pm
  WHERE trip_duration > 0 AND trip_duration <= 240)
SELECT CAST(round_even(vendorid, 0) AS INTEGER) AS vendorid, tpep_pickup_datetime, tpep_dropoff_datetime,
       CAST(passenger_count AS INTEGER) AS passenger_count, trip_distance,
       CAST(ratecodeid AS INTEGER) AS ratecodeid,
       CAST(round_even(pulocationid, 0) AS INTEGER) AS pulocationid,
       CAST(round_even(dolocationid, 0) AS INTEGER) AS dolocationid,
       CAST(round_even(payment_type, 0) AS INTEGER) AS payment_type,
       {", ".join(MONEY_COLUMNS)}, source_file, trip_duration
FROM s10
"""


# Reference SQL (DuckDB) over a view named taxi_trips.
TAXI_CLEAN_SQL = _clean_sql()
TAXI_PAID_TRIPS_SQL = (
    f"SELECT * FROM ({TAXI_CLEAN_SQL}) "
    "WHERE fare_amount > 0 AND total_amount > 0 AND trip_distance > 0 AND tip_amount >= 0"
)
