"""Taxi trip analyses.

Three inputs feed them: the raw trip table (profiles and audits), the cleaned
trips (``taxi_cleaning.clean_trips``) and the paid trips (cleaned trips with
positive fare, total and distance). Hours, days, months and quarters are those
of the pickup's wall-clock time.

Every analysis aggregates before it ranks, joins or densifies, so windows and
joins only ever see one row per key of a bounded domain (hours, days, zones,
payment types); a hot zone or hour is absorbed by the map-side partial
aggregate. Questions with two sides (pickup and dropoff zones) or several
groupings (tip tiers, passengers, hours) read the trips once and explode the
sides instead of scanning once per side.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cleanlens.functions.scalars import (
    DAY_NAMES,
    bin_values,
    day_order,
    minutes_between,
    map_codes,
    round_half_even,
    row_sum,
)
from cleanlens.operators.aggregates import compare_cohorts, correlation
from cleanlens.operators.columns import hour_in_range
from cleanlens.operators.drift import successive_drift
from cleanlens.operators.joins import densify, domain_frame
from cleanlens.operators.profiling import (
    box_stats,
    describe_columns,
    negative_counts,
    null_profile,
    range_profile,
    table_overview,
)
from cleanlens.operators.ranking import share_of_total, top_k
from cleanlens.operators.sampling import sample_rows, stratified_sample
from cleanlens.operators.selection import selected_percentiles
from cleanlens.plans.taxi_cleaning import clean_trips, paid_trips
from cleanlens.session import new_work_dir
from cleanlens.sources.files import MonthlyFiles, read_monthly_files, read_zones, table_path, write_csv, write_parquet

PICKUP = "tpep_pickup_datetime"

# Payment type labels by code; other codes read 'Type <code>'.
PAYMENT_LABELS = {1: "Credit card", 2: "Cash", 3: "No charge", 4: "Dispute", 5: "Unknown", 6: "Voided trip"}
# The charges that make a trip "surcharged".
SURCHARGE_COLUMNS = (
    "extra",
    "mta_tax",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
    "tolls_amount",
)
# Raw measures whose distribution tells whether a monthly file was delivered well.
DRIFT_MEASURES = (
    "passenger_count", "trip_distance", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
    "improvement_surcharge", "total_amount", "congestion_surcharge", "Airport_fee",
)
NIGHT_FIRST_HOUR, NIGHT_LAST_HOUR = 23, 5


def _hour() -> Column:
    return F.hour(PICKUP)


def _i(c: Column) -> Column:
    return c.cast("int")


# ---------------------------------------------------------------- raw table


def overview(raw: DataFrame) -> DataFrame:
    """Each raw column's name, Spark type and non-null count, with the row and column counts."""
    return table_overview(raw)


def raw_null_profile(raw: DataFrame) -> DataFrame:
    """NULL count and percentage of every raw column, ranked largest first."""
    return null_profile(raw).select("column_name", "null_count", "null_pct", _i(F.col("rank")).alias("rank"))


def raw_negative_counts(raw: DataFrame) -> DataFrame:
    """Numeric raw columns holding negative values, with how many."""
    return negative_counts(raw)


def negative_fare_audit(raw: DataFrame) -> DataFrame:
    """Raw rows with a negative fare per rate code (a NULL code is its own row)."""
    return raw.filter(F.col("fare_amount") < 0).groupBy("RatecodeID").agg(F.count(F.lit(1)).alias("trips"))


def duplicate_rows(raw: DataFrame) -> DataFrame:
    """Per file: rows, distinct rows, extra copies and repeated groups.

    Rows are told apart by 128 bits of hashes, which take far less room than the rows.
    Copies are counted before they are shuffled, so a large group of them becomes one row.
    """
    columns = [F.col(f"`{c}`") for c in raw.columns]
    # A NULL leaves a hash as it is, so the places of the NULLs are hashed too.
    content = [*columns, *[c.isNull() for c in columns]]
    hashes = [F.xxhash64(F.lit(seed), *content).alias(f"__h{seed}") for seed in (1, 2)]
    copies = raw.groupBy("source_file", *hashes).agg(F.count(F.lit(1)).alias("__m"))
    return copies.groupBy("source_file").agg(
        F.sum("__m").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        (F.sum("__m") - F.count(F.lit(1))).alias("extra_copies"),
        F.count_if(F.col("__m") > 1).alias("repeated_groups"),
    )


def file_drift(raw: DataFrame) -> DataFrame:
    """Per monthly file and measure, how much missing values and the distribution changed since the file before."""
    return successive_drift(raw, "source_file", DRIFT_MEASURES)


def file_month_start(source_file: Column) -> Column:
    """First instant of the month named by 'YYYY-MM.parquet'."""
    return F.to_timestamp_ntz(F.concat(F.substring(source_file, 1, 7), F.lit("-01 00:00:00")))


def late_rows_by_file(raw: DataFrame) -> DataFrame:
    """Per monthly file: rows, NULL pickups, and pickups before, after or inside the file's month."""
    start = file_month_start(F.col("source_file"))
    end = F.to_timestamp_ntz(F.concat(F.date_format(F.add_months(F.to_date(start), 1), "yyyy-MM-dd"), F.lit(" 00:00:00")))
    t = F.col(PICKUP)
    return (
        raw.select("source_file", t.alias("t"), start.alias("s"), end.alias("e"))
        .groupBy("source_file")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("t").isNull()).alias("null_pickups"),
            F.count_if(F.col("t") < F.col("s")).alias("early_pickups"),
            F.count_if(F.col("t") >= F.col("e")).alias("after_pickups"),
            F.count_if((F.col("t") >= F.col("s")) & (F.col("t") < F.col("e"))).alias("in_month"),
        )
    )


def ingest_trip_files(spark: SparkSession, folder: str, pattern: str = "*.parquet") -> MonthlyFiles:
    """Monthly trip files as one table with lower-case names; unreadable files are reported by name and left out."""
    found = read_monthly_files(spark, folder, pattern)
    return found._replace(frame=found.frame.toDF(*[c.lower() for c in found.frame.columns]))


def monthly_sample(raw: DataFrame, fraction: float = 0.05, seed: int = 42) -> DataFrame:
    """Exactly round-half-even(n * fraction) trips per (file, pickup date, pickup hour)."""
    cols = raw.columns
    base = raw.filter(F.col(PICKUP).isNotNull()).withColumns(
        {"__date": F.to_date(PICKUP), "__hour": _hour()}
    )
    # An hour has few trips, so 64 buckets leave few to rank and few counts to shuffle.
    drawn = stratified_sample(base, ["source_file", "__date", "__hour"], fraction=fraction, seed=seed, bucket_bits=6)
    return drawn.select(*cols)


# ---------------------------------------------------------- cleaned trips


def trips_with_zones(clean: DataFrame, zones: DataFrame) -> DataFrame:
    """Every cleaned trip with its pickup zone and borough (a repeated zone id repeats the trip)."""
    z = zones.select(F.col("LocationID").alias("__loc"), "zone", "borough")
    return clean.join(z, clean["pulocationid"] == z["__loc"], "left").drop("__loc")


def describe_measures(clean: DataFrame) -> DataFrame:
    """Count, mean, deviation, range and tail percentiles of distance, fare, tip, total and duration."""
    return describe_columns(
        clean,
        ["trip_distance", "fare_amount", "tip_amount", "total_amount", "trip_duration"],
        percentiles=(0.01, 0.05, 0.5, 0.95, 0.99),
        names=("p01", "p05", "p50", "p95", "p99"),
    )


def _distribution(clean: DataFrame, col: str) -> DataFrame:
    counts = clean.groupBy(col).agg(F.count(F.lit(1)).alias("trips"))
    return share_of_total(counts, "trips", name="pct")


def passenger_count_distribution(clean: DataFrame) -> DataFrame:
    """Trips and share of all trips per passenger count."""
    return _distribution(clean, "passenger_count")


def ratecode_distribution(clean: DataFrame) -> DataFrame:
    """Trips and share of all trips per rate code."""
    return _distribution(clean, "ratecodeid")


def financial_profile(clean: DataFrame) -> DataFrame:
    """Zero and negative counts, minimum and maximum of fare, tip, total and distance."""
    return range_profile(clean, ["fare_amount", "tip_amount", "total_amount", "trip_distance"])


def _hour_counts(clean: DataFrame) -> DataFrame:
    counts = clean.groupBy(_i(_hour()).alias("pickup_hour")).agg(F.count(F.lit(1)).alias("trips"))
    hours = domain_frame(clean.sparkSession, "pickup_hour", list(range(24)))
    return densify(counts, "pickup_hour", hours, {"trips": 0})


def hourly_pickups(clean: DataFrame) -> DataFrame:
    """Trips for each hour 0-23 (0 where none), ranked by trips then hour."""
    w = Window.orderBy(F.col("trips").desc(), F.col("pickup_hour").asc())
    return _hour_counts(clean).withColumn("rank", _i(F.row_number().over(w)))


def busiest_hour(clean: DataFrame) -> DataFrame:
    """The pickup hour with the most trips (earliest on ties) and its count."""
    return hourly_pickups(clean).filter(F.col("rank") == 1).select("pickup_hour", "trips")


def scaled_peak_hours(clean: DataFrame, fraction: float = 0.05, k: int = 5) -> DataFrame:
    """The k busiest hours with counts scaled up by the sampling fraction."""
    ranked = top_k(_hour_counts(clean), [F.col("trips").desc(), F.col("pickup_hour").asc()], k)
    return ranked.select(
        "pickup_hour",
        "trips",
        F.bround(F.col("trips") / F.lit(float(fraction))).cast("bigint").alias("scaled_trips"),
        _i(F.col("rank")).alias("rank"),
    )


def _days(spark: SparkSession) -> DataFrame:
    return domain_frame(spark, "pickup_day", list(DAY_NAMES), "string", order_col="day_order")


def weekday_pickups(clean: DataFrame) -> DataFrame:
    """Trips per weekday Monday-Sunday; a day without trips stays NULL."""
    counts = clean.groupBy(_i(day_order(PICKUP)).alias("day_order")).agg(F.count(F.lit(1)).alias("trips"))
    return densify(counts, "day_order", _days(clean.sparkSession)).select("pickup_day", "day_order", "trips")


def monthly_pickups(clean: DataFrame) -> DataFrame:
    """Trips per calendar month 1-12, whatever the year; 0 where none."""
    counts = clean.groupBy(_i(F.month(PICKUP)).alias("pickup_month")).agg(F.count(F.lit(1)).alias("trips"))
    months = domain_frame(clean.sparkSession, "pickup_month", list(range(1, 13)))
    return densify(counts, "pickup_month", months, {"trips": 0})


def weekday_weekend_hourly(clean: DataFrame) -> DataFrame:
    """Trip totals per pickup hour, split into weekdays and weekends."""
    day_type = F.when(F.weekday(PICKUP) >= 5, "Weekend").otherwise("Weekday")
    return clean.groupBy(day_type.alias("day_type"), _i(_hour()).alias("pickup_hour")).agg(
        F.count(F.lit(1)).alias("trips")
    )


def passenger_heatmap(clean: DataFrame) -> DataFrame:
    """Mean passengers per weekday (rows) and pickup hour (columns h0-h23)."""
    wide = (
        clean.select(_i(day_order(PICKUP)).alias("day_order"), _i(_hour()).alias("h"), "passenger_count")
        .groupBy("day_order")
        .pivot("h", list(range(24)))
        .agg(F.avg("passenger_count"))
    )
    wide = wide.select("day_order", *[F.col(f"`{h}`").alias(f"h{h}") for h in range(24)])
    return densify(wide, "day_order", _days(clean.sparkSession)).select(
        "pickup_day", "day_order", *[f"h{h}" for h in range(24)]
    )


def _sides(clean: DataFrame, extra: Sequence[Column] = ()) -> DataFrame:
    """One row per (trip, side): ('pickup', pulocationid) and ('dropoff', dolocationid)."""
    pair = F.array(
        F.struct(F.lit("pickup").alias("side"), _i(F.col("pulocationid")).alias("location_id")),
        F.struct(F.lit("dropoff").alias("side"), _i(F.col("dolocationid")).alias("location_id")),
    )
    return clean.select(*extra, F.inline(pair))


def _rank_within(df: DataFrame, part: str, order: Sequence[Column], k: int) -> DataFrame:
    """Top k rows per ``part`` of an aggregated table (a bounded number of rows per part)."""
    w = Window.partitionBy(part).orderBy(*order)
    return df.withColumn("rank", _i(F.row_number().over(w))).filter(F.col("rank") <= k)


def _top_zones_of(trips: DataFrame, k: int) -> DataFrame:
    counts = _sides(trips).groupBy("side", "location_id").agg(F.count(F.lit(1)).alias("trips"))
    ranked = _rank_within(counts, "side", [F.col("trips").desc(), F.col("location_id").asc()], k)
    return ranked.select("side", "rank", "location_id", "trips")


def top_zones(clean: DataFrame, k: int = 10) -> DataFrame:
    """The k busiest pickup zones and the k busiest dropoff zones."""
    return _top_zones_of(clean, k)


def night_zones(clean: DataFrame, k: int = 10) -> DataFrame:
    """Busiest zones among trips picked up from 23:00 to 05:59 (dropoffs use the pickup hour)."""
    night = clean.filter(hour_in_range(_hour(), NIGHT_FIRST_HOUR, NIGHT_LAST_HOUR))
    return _top_zones_of(night, k)


def top_zone_hourly(clean: DataFrame, k: int = 10) -> DataFrame:
    """Trips per (side, hour, zone) for each side's k busiest zones overall."""
    hourly = (
        _sides(clean, [_i(_hour()).alias("pickup_hour")])
        .groupBy("side", "location_id", "pickup_hour")
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    totals = hourly.groupBy("side", "location_id").agg(F.sum("trips").alias("total"))
    top = _rank_within(totals, "side", [F.col("total").desc(), F.col("location_id").asc()], k)
    # At most 2k keys.
    chosen = hourly.join(F.broadcast(top.select("side", "location_id")), ["side", "location_id"], "left_semi")
    return chosen.select("side", "pickup_hour", "location_id", "trips")


def zone_flow_ratio(clean: DataFrame, k: int = 10) -> DataFrame:
    """Zones with the highest and lowest (pickups + 1) / (dropoffs + 1)."""
    per_zone = _sides(clean).groupBy("location_id").agg(
        F.count_if(F.col("side") == "pickup").alias("pickups"),
        F.count_if(F.col("side") == "dropoff").alias("dropoffs"),
    ).withColumn("ratio", (F.col("pickups") + 1).cast("double") / (F.col("dropoffs") + 1))
    both = per_zone.select(
        "*",
        F.inline(
            F.array(
                F.struct(F.lit("highest").alias("list"), (-F.col("ratio")).alias("__key")),
                F.struct(F.lit("lowest").alias("list"), F.col("ratio").alias("__key")),
            )
        ),
    )
    ranked = _rank_within(both, "list", [F.col("__key").asc(), F.col("location_id").asc()], k)
    return ranked.select("list", "rank", "location_id", "pickups", "dropoffs", "ratio")


def zone_passengers(clean: DataFrame, k: int = 20) -> DataFrame:
    """Pickup zones with the highest mean passenger count."""
    per_zone = clean.groupBy(_i(F.col("pulocationid")).alias("location_id")).agg(
        F.avg("passenger_count").alias("avg_passenger_count"),
        F.count(F.lit(1)).alias("trips"),
    )
    ranked = top_k(per_zone, [F.col("avg_passenger_count").desc(), F.col("location_id").asc()], k)
    return ranked.select(_i(F.col("rank")).alias("rank"), "location_id", "avg_passenger_count", "trips")


def _zone_layer(clean: DataFrame, zones: DataFrame) -> DataFrame:
    per_zone = clean.groupBy(F.col("pulocationid").cast("bigint").alias("__loc")).agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.avg("passenger_count").alias("avg_passenger_count"),
    )
    joined = zones.join(per_zone, zones["LocationID"] == per_zone["__loc"], "left").drop("__loc")
    return joined.fillna({"trip_count": 0})


def zone_trip_counts(clean: DataFrame, zones: DataFrame) -> DataFrame:
    """Every zone row with its pickup count (0 where none): the data behind the trip map."""
    return _zone_layer(clean, zones).select("OBJECTID", "LocationID", "zone", "trip_count")


def zone_profile(clean: DataFrame, zones: DataFrame) -> DataFrame:
    """Every zone row with its pickup count (0 if none) and mean passenger count."""
    return _zone_layer(clean, zones).select(
        "OBJECTID", "LocationID", "zone", "borough", "trip_count", "avg_passenger_count"
    )


def surcharged() -> Column:
    """True when the six extra charges, NULL as 0, add up to more than 0."""
    return row_sum(SURCHARGE_COLUMNS) > 0


def surcharge_prevalence(clean: DataFrame) -> DataFrame:
    """Share of trips carrying each kind of charge, ranked."""
    agg = clean.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(F.col(c) > 0).alias(f"__{c}") for c in SURCHARGE_COLUMNS],
    )
    rows = agg.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("charge"),
                        F.try_divide(F.col(f"__{c}") * F.lit(100.0), F.col("__rows")).alias("applied_pct"),
                    )
                    for c in SURCHARGE_COLUMNS
                ]
            )
        )
    )
    w = Window.orderBy(F.col("applied_pct").desc_nulls_last(), F.col("charge").asc())
    return rows.withColumn("rank", _i(F.row_number().over(w)))


def surcharge_by_hour(clean: DataFrame) -> DataFrame:
    """Share of trips carrying any charge, per pickup hour."""
    return clean.groupBy(_i(_hour()).alias("pickup_hour")).agg(
        F.count(F.lit(1)).alias("trips"),
        (F.count_if(surcharged()) * F.lit(100.0) / F.count(F.lit(1))).alias("surcharge_pct"),
    )


def surcharge_by_zone(clean: DataFrame, k: int = 10) -> DataFrame:
    """The k pickup zones where trips most often carry a charge."""
    per_zone = clean.groupBy(_i(F.col("pulocationid")).alias("location_id")).agg(
        F.count(F.lit(1)).alias("trips"),
        (F.count_if(surcharged()) * F.lit(100.0) / F.count(F.lit(1))).alias("surcharge_pct"),
    )
    ranked = top_k(per_zone, [F.col("surcharge_pct").desc(), F.col("location_id").asc()], k)
    return ranked.select(_i(F.col("rank")).alias("rank"), "location_id", "trips", "surcharge_pct")


def payment_mix(clean: DataFrame) -> DataFrame:
    """Trips, label and share (2 places, half-even) per payment type."""
    counts = clean.groupBy("payment_type").agg(F.count(F.lit(1)).alias("trips"))
    shares = share_of_total(counts, "trips", name="pct")
    return shares.select(
        "payment_type",
        map_codes("payment_type", PAYMENT_LABELS).alias("label"),
        "trips",
        round_half_even(F.col("pct"), 2).alias("pct"),
    )


def _borough_lookup(zones: DataFrame) -> DataFrame:
    """One row per zone id: its borough (the smallest name for an id listed twice)."""
    return zones.groupBy(F.col("LocationID").cast("int").alias("__loc")).agg(F.min("borough").alias("__borough"))


def borough_flows(clean: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips, revenue and mean duration between pickup and dropoff boroughs.

    Trips are aggregated per (pickup zone, dropoff zone) first, so the joins to
    the zone table see at most one row per zone pair. A zone id listed twice
    takes the smallest of its borough names; ids missing from the zone table
    count as 'Unknown'.
    """
    pairs = clean.groupBy("pulocationid", "dolocationid").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("total_amount").alias("revenue"),
        F.sum("trip_duration").alias("__minutes"),
    )
    lookup = _borough_lookup(zones)
    pu = lookup.select(F.col("__loc").alias("__pu"), F.col("__borough").alias("pickup_borough"))
    do = lookup.select(F.col("__loc").alias("__do"), F.col("__borough").alias("dropoff_borough"))
    named = (
        pairs.join(pu, pairs["pulocationid"] == pu["__pu"], "left")
        .join(do, pairs["dolocationid"] == do["__do"], "left")
        .fillna({"pickup_borough": "Unknown", "dropoff_borough": "Unknown"})
    )
    return named.groupBy("pickup_borough", "dropoff_borough").agg(
        F.sum("trips").alias("trips"),
        F.sum("revenue").alias("revenue"),
        (F.sum("__minutes") / F.sum("trips")).alias("avg_duration_min"),
    )


# Duration bands in minutes, right-closed, covering the cleaned range (0, 240].
DURATION_EDGES = (0, 5, 15, 30, 60, 240)
DURATION_LABELS = ("0-5", "5-15", "15-30", "30-60", "60-240")


def trip_duration_distribution(clean: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips, mean distance and mean fare per pickup borough and duration band.

    Trips are aggregated per (pickup zone, band) first, so the zone join sees
    at most one row per zone and band.
    """
    x = F.col("trip_duration")
    band = F.when(x <= 0, F.lit(None).cast("string"))
    for lo, hi, label in zip(DURATION_EDGES, DURATION_EDGES[1:], DURATION_LABELS):
        band = band.when((x > lo) & (x <= hi), F.lit(label))
    per_zone = clean.groupBy("pulocationid", band.alias("duration_band")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("trip_distance").alias("__distance"),
        F.sum("fare_amount").alias("__fare"),
    )
    lookup = _borough_lookup(zones)
    named = per_zone.join(lookup, per_zone["pulocationid"] == lookup["__loc"], "left").fillna(
        {"__borough": "Unknown"}
    )
    return named.groupBy(F.col("__borough").alias("pickup_borough"), "duration_band").agg(
        F.sum("trips").alias("trips"),
        (F.sum("__distance") / F.sum("trips")).alias("avg_distance"),
        (F.sum("__fare") / F.sum("trips")).alias("avg_fare"),
    )


def cabs_in_use(clean: DataFrame) -> DataFrame:
    """Per clock hour: the most cabs occupied at one instant, and the occupied time in hours.

    A trip occupies its cab up to, but not at, its dropoff. Trips are cut at full
    hours; entries and exits are summed per instant before they are put in order,
    so an hour sorts one row per distinct instant, however many trips it has.
    """
    def hour_of(ts: str) -> str:
        return f"({ts} - make_dt_interval(0, 0, minute({ts}), extract(SECOND FROM {ts})))"

    pickup, dropoff = PICKUP, "tpep_dropoff_datetime"
    hours = F.expr(f"explode(sequence({hour_of(pickup)}, {hour_of(dropoff)}, INTERVAL 1 HOUR))").alias("hour_start")
    parts = clean.where(F.col(dropoff) > F.col(pickup)).select(pickup, dropoff, hours)
    parts = parts.select(
        "hour_start",
        F.greatest(pickup, "hour_start").alias("enter"),
        F.least(F.col(dropoff), F.expr("hour_start + INTERVAL 1 HOUR")).alias("leave"),
    ).where("leave > enter")
    minutes = minutes_between("enter", "leave")
    moves = F.array(
        F.struct(F.col("enter").alias("at"), F.lit(1).alias("cabs"), minutes.alias("minutes")),
        F.struct(F.col("leave").alias("at"), F.lit(-1).alias("cabs"), F.lit(0.0).alias("minutes")),
    )
    instants = parts.select("hour_start", F.inline(moves)).groupBy("hour_start", "at")
    instants = instants.agg(F.sum("cabs").alias("cabs"), F.sum("minutes").alias("minutes"))
    so_far = Window.partitionBy("hour_start").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    return instants.withColumn("cabs", F.sum("cabs").over(so_far)).groupBy("hour_start").agg(
        F.max("cabs").alias("peak_cabs"), (F.sum("minutes") / 60).alias("cab_hours")
    )


# ------------------------------------------------------------- paid trips


def fare_per_mile() -> Column:
    """Fare divided by distance for one trip."""
    return F.col("fare_amount") / F.col("trip_distance")


def tip_pct() -> Column:
    """Tip as a percentage of the fare; 0 when the fare is not positive."""
    fare = F.col("fare_amount")
    return F.when(fare > 0, F.col("tip_amount") * F.lit(100.0) / fare).otherwise(F.lit(0.0))


def monthly_revenue(paid: DataFrame) -> DataFrame:
    """Summed total amount per calendar month 1-12; 0 where none."""
    sums = paid.groupBy(_i(F.month(PICKUP)).alias("pickup_month")).agg(F.sum("total_amount").alias("revenue"))
    months = domain_frame(paid.sparkSession, "pickup_month", list(range(1, 13)))
    return densify(sums, "pickup_month", months, {"revenue": 0.0})


def quarterly_share(paid: DataFrame) -> DataFrame:
    """Revenue and share of all revenue per pickup quarter present."""
    sums = paid.groupBy(_i(F.quarter(PICKUP)).alias("pickup_quarter")).agg(F.sum("total_amount").alias("revenue"))
    return share_of_total(sums, "revenue", name="share_pct")


def night_day_revenue(paid: DataFrame) -> DataFrame:
    """Revenue and share for night (23:00-05:59) and day pickups; always both rows."""
    night = hour_in_range(_hour(), NIGHT_FIRST_HOUR, NIGHT_LAST_HOUR)
    agg = paid.agg(
        F.coalesce(F.sum(F.when(night, F.col("total_amount"))), F.lit(0.0)).alias("night"),
        F.coalesce(F.sum(F.when(~night, F.col("total_amount"))), F.lit(0.0)).alias("day"),
    )
    both = F.col("night") + F.col("day")
    return agg.select(
        F.inline(
            F.array(
                F.struct(
                    F.lit("Night").alias("period"),
                    F.col("night").alias("revenue"),
                    F.try_divide(F.col("night") * F.lit(100.0), both).alias("share_pct"),
                ),
                F.struct(
                    F.lit("Day").alias("period"),
                    F.col("day").alias("revenue"),
                    F.try_divide(F.col("day") * F.lit(100.0), both).alias("share_pct"),
                ),
            )
        )
    )


def correlations(paid: DataFrame) -> DataFrame:
    """Pearson r of fare with distance, duration and passengers, and of tip with distance."""
    return correlation(
        paid,
        [
            ("trip_distance", "fare_amount"),
            ("trip_duration", "fare_amount"),
            ("passenger_count", "fare_amount"),
            ("trip_distance", "tip_amount"),
        ],
    )


def fare_box_stats(paid: DataFrame) -> DataFrame:
    """Fare quartiles, whiskers and outlier count per passenger count."""
    return box_stats(paid, "fare_amount", "passenger_count").select(
        "passenger_count", "trips", "q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers"
    )


def fare_quantiles_approx(paid: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Sketch quantiles of fare per pickup zone; each zone keeps a bounded sketch."""
    q = F.percentile_approx("fare_amount", F.array(F.lit(0.5), F.lit(0.9), F.lit(0.99)), accuracy)
    return paid.groupBy("pulocationid").agg(F.count(F.lit(1)).alias("trips"), q.alias("__q")).select(
        "pulocationid",
        "trips",
        F.col("__q")[0].alias("p50"),
        F.col("__q")[1].alias("p90"),
        F.col("__q")[2].alias("p99"),
    )


def scatter_points(
    paid: DataFrame, x_column: str = "trip_distance", y_column: str = "fare_amount", n: int = 50_000, seed: int = 42
) -> DataFrame:
    """Up to n sampled (x, y) points with each axis's exact 99th percentile over all rows."""
    # Rows with the same (x, y) are interchangeable in the output, so the
    # uniform draw runs over the two columns only.
    pairs = paid.select(F.col(x_column).cast("double").alias("x"), F.col(y_column).cast("double").alias("y"))
    # One scalar subquery over all rows, evaluated once.
    found = selected_percentiles(pairs, ["x", "y"], [0.99])
    p99 = found.agg(F.struct(*[F.max(F.when(F.col("column_name") == c, F.get("percentiles", F.lit(0)))).alias(c) for c in ("x", "y")])).scalar()
    points = sample_rows(pairs, n=n, seed=seed)
    return points.select("x", "y", p99["x"].alias("x_p99"), p99["y"].alias("y_p99"))


def slow_routes(paid: DataFrame, min_trips: int = 30, k: int = 20) -> DataFrame:
    """Slowest (pickup zone, dropoff zone, hour) routes by mean distance over mean duration."""
    routes = paid.groupBy("pulocationid", "dolocationid", _i(_hour()).alias("pickup_hour")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg("trip_distance").alias("avg_distance"),
        F.avg("trip_duration").alias("avg_duration_min"),
    )
    kept = routes.filter((F.col("avg_duration_min") > 0) & (F.col("trips") >= min_trips)).withColumn(
        "avg_speed_mph", F.col("avg_distance") / (F.col("avg_duration_min") / 60)
    )
    order = [F.col("avg_speed_mph").asc(), F.col("pulocationid"), F.col("dolocationid"), F.col("pickup_hour")]
    ranked = top_k(kept, order, k)
    return ranked.select(
        _i(F.col("rank")).alias("rank"),
        "pulocationid",
        "dolocationid",
        "pickup_hour",
        "trips",
        "avg_distance",
        "avg_duration_min",
        "avg_speed_mph",
    )


def tip_percentage(paid: DataFrame) -> DataFrame:
    """Mean tip percentage by distance tier, passenger count and pickup hour, in one pass."""
    tier = bin_values("trip_distance", [0, 2, 5, 10, float("inf")], ["0-2", "2-5", "5-10", ">10"])
    views = F.array(
        F.struct(F.lit("distance_tier").alias("dimension"), tier.alias("value")),
        F.struct(F.lit("passenger_count").alias("dimension"), F.col("passenger_count").cast("string").alias("value")),
        F.struct(F.lit("pickup_hour").alias("dimension"), _hour().cast("string").alias("value")),
    )
    long = paid.select(tip_pct().alias("__tip"), F.inline(views)).filter(F.col("value").isNotNull())
    return long.groupBy("dimension", "value").agg(
        F.avg("__tip").alias("avg_tip_pct"), F.count(F.lit(1)).alias("trips")
    )


def tip_cohorts(paid: DataFrame, low: float = 10, high: float = 25) -> DataFrame:
    """Low tippers against high tippers on distance, fare, passengers and card share."""
    t = tip_pct()
    return compare_cohorts(
        paid,
        {"low_tip_group": t < low, "high_tip_group": t > high},
        {
            "avg_trip_distance": F.col("trip_distance"),
            "avg_fare_amount": F.col("fare_amount"),
            "avg_passenger_count": F.col("passenger_count"),
            "credit_card_share": (F.col("payment_type") == 1).cast("double"),
        },
    )


def tip_by_payment_and_borough(paid: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips and mean tip percentage per payment type and pickup borough.

    Trips are summed up per zone before the zone table is joined. A trip whose
    zone is unknown or has no borough belongs to the group with a NULL borough.
    """
    per_zone = paid.groupBy("payment_type", "pulocationid").agg(
        F.count(F.lit(1)).alias("trips"), F.sum(tip_pct()).alias("__tips")
    )
    lookup = _borough_lookup(zones)
    named = per_zone.join(lookup, per_zone["pulocationid"] == lookup["__loc"], "left")
    return named.groupBy("payment_type", F.col("__borough").alias("borough")).agg(
        F.sum("trips").alias("trips"), (F.sum("__tips") / F.sum("trips")).alias("avg_tip_pct")
    )


def fare_per_passenger_mile(paid: DataFrame) -> DataFrame:
    """Mean fare per mile per passenger for each passenger count."""
    return paid.groupBy("passenger_count").agg(
        F.avg(fare_per_mile() / F.col("passenger_count")).alias("avg_fare_per_mile_per_passenger")
    )


def fare_per_mile_by_hour(paid: DataFrame) -> DataFrame:
    """Mean of per-trip fare per mile for each pickup hour."""
    return paid.groupBy(_i(_hour()).alias("pickup_hour")).agg(F.avg(fare_per_mile()).alias("avg_fare_per_mile"))


def fare_per_mile_by_day(paid: DataFrame) -> DataFrame:
    """Mean of per-trip fare per mile for Monday to Sunday; NULL for a day without trips."""
    means = paid.groupBy(_i(day_order(PICKUP)).alias("day_order")).agg(F.avg(fare_per_mile()).alias("avg_fare_per_mile"))
    return densify(means, "day_order", _days(paid.sparkSession)).select("pickup_day", "day_order", "avg_fare_per_mile")


def vendor_hourly_fare(paid: DataFrame) -> DataFrame:
    """Mean of per-trip fare per mile per vendor and pickup hour."""
    return paid.groupBy("vendorid", _i(_hour()).alias("pickup_hour")).agg(F.avg(fare_per_mile()).alias("avg_fare_per_mile"))


def vendor_tier_fare(paid: DataFrame) -> DataFrame:
    """Mean of per-trip fare per mile per vendor and distance tier."""
    tier = bin_values("trip_distance", [0, 2, 5, float("inf")], ["<=2 miles", "2-5 miles", ">5 miles"])
    return (
        paid.withColumn("distance_tier", tier)
        .filter(F.col("distance_tier").isNotNull())
        .groupBy("vendorid", "distance_tier")
        .agg(F.avg(fare_per_mile()).alias("avg_fare_per_mile"))
    )


# ----------------------------------------------------------------- reports


def trip_report(
    spark: SparkSession,
    trips_path: str,
    zones_path: str,
    out_dir: str,
    sample_fraction: float | None = None,
    seed: int = 42,
    monthly_pattern: str | None = None,
    clean_path: str | None = None,
) -> dict[str, DataFrame]:
    """Sampling (optional), cleaning and the trip questions, in that order.

    ``trips_path`` is a Parquet table, or with ``monthly_pattern`` a folder of
    monthly files combined by ``read_monthly_files``; unreadable files are
    left out and listed in the ``skipped_files`` answer. With ``sample_fraction``
    the exact per-(file, date, hour) sample is written as Parquet and as headed
    CSV below ``out_dir`` and becomes the input of the cleaning. The cleaned
    trips are written (overwriting) to ``clean_path``, by default ``clean_trips`` below
    ``out_dir``, and every analysis reads that table instead of re-running the cleaning.
    """
    root = out_dir.rstrip("/")
    skipped: list[str] = []
    if monthly_pattern:
        raw, skipped = read_monthly_files(spark, trips_path, monthly_pattern)
    else:
        raw = spark.read.parquet(trips_path)
    if sample_fraction:
        write_parquet(monthly_sample(raw, fraction=sample_fraction, seed=seed), f"{root}/sample_parquet")
        raw = spark.read.parquet(f"{root}/sample_parquet")
        write_csv(raw, f"{root}/sample_csv")
    clean_path = clean_path or f"{root}/clean_trips"
    write_parquet(clean_trips(raw), clean_path)
    clean = spark.read.parquet(clean_path)
    paid = paid_trips(clean)
    zones = read_zones(spark, zones_path)
    return {
        "skipped_files": spark.createDataFrame([(p,) for p in skipped], "path string"),
        "overview": overview(raw),
        "null_profile": raw_null_profile(raw),
        "negative_counts": raw_negative_counts(raw),
        "negative_fare_audit": negative_fare_audit(raw),
        "describe_measures": describe_measures(clean),
        "passenger_count_distribution": passenger_count_distribution(clean),
        "ratecode_distribution": ratecode_distribution(clean),
        "scatter_points": scatter_points(paid),
        "trips_with_zones": trips_with_zones(clean, zones),
        "hourly_pickups": hourly_pickups(clean),
        "weekday_pickups": weekday_pickups(clean),
        "monthly_pickups": monthly_pickups(clean),
        "financial_profile": financial_profile(clean),
        "monthly_revenue": monthly_revenue(paid),
        "quarterly_share": quarterly_share(paid),
        "correlations": correlations(paid),
        "fare_box_stats": fare_box_stats(paid),
        "payment_mix": payment_mix(clean),
        "top_zones": top_zones(clean),
        "zone_trip_counts": zone_trip_counts(clean, zones),
        "slow_routes": slow_routes(paid),
        "busiest_hour": busiest_hour(clean),
        "scaled_peak_hours": scaled_peak_hours(clean, fraction=sample_fraction or 1.0),
        "weekday_weekend_hourly": weekday_weekend_hourly(clean),
        "top_zone_hourly": top_zone_hourly(clean),
        "zone_flow_ratio": zone_flow_ratio(clean),
        "night_zones": night_zones(clean),
        "night_day_revenue": night_day_revenue(paid),
        "fare_per_passenger_mile": fare_per_passenger_mile(paid),
        "fare_per_mile_by_hour": fare_per_mile_by_hour(paid),
        "fare_per_mile_by_day": fare_per_mile_by_day(paid),
        "vendor_hourly_fare": vendor_hourly_fare(paid),
        "vendor_tier_fare": vendor_tier_fare(paid),
        "tip_percentage": tip_percentage(paid),
        "tip_cohorts": tip_cohorts(paid),
        "passenger_heatmap": passenger_heatmap(clean),
        "zone_passengers": zone_passengers(clean),
        "zone_profile": zone_profile(clean, zones),
        "surcharge_prevalence": surcharge_prevalence(clean),
        "surcharge_by_hour": surcharge_by_hour(clean),
        "surcharge_by_zone": surcharge_by_zone(clean),
    }


def report_job(spark, d):
    """The whole study over all trips: writes every answer as a table below the shared work folder; returns their row counts."""
    root = new_work_dir(spark, "trip-report")
    clean_path = f"{root}/taxi_clean"  # the cleaned trips are an answer too, so they are written only once
    answers = trip_report(spark, table_path(d, "taxi_trips"), table_path(d, "taxi_zones"), root, clean_path=clean_path)
    clean = spark.read.parquet(clean_path)
    answers |= {
        "clean": clean,
        "paid_trips": paid_trips(clean),
        "monthly_sample": monthly_sample(_raw(spark, d)),
        "scaled_peak_hours": scaled_peak_hours(clean),
    }
    del answers["skipped_files"]

    def written(name: str) -> tuple[str, int]:
        path = f"{root}/taxi_{name}"
        if path != clean_path:
            write_parquet(answers[name], path)
        rows = spark.read.schema(answers[name].schema).parquet(path).count()
        return f"taxi_{name}", rows

    # Most answers are small jobs; a few at a time keep the cluster busy.
    with ThreadPoolExecutor(4) as pool:
        return spark.createDataFrame(list(pool.map(written, answers)), "answer string, rows bigint")


# ------------------------------------------------------ (spark, dir) jobs


def _raw(spark, d):
    return spark.read.parquet(table_path(d, "taxi_trips"))


def _zones(spark, d):
    return read_zones(spark, table_path(d, "taxi_zones"))


def _clean(spark, d):
    return clean_trips(_raw(spark, d))


def _paid(spark, d):
    return paid_trips(_clean(spark, d))


def overview_job(spark, d):
    return overview(_raw(spark, d))


def null_profile_job(spark, d):
    return raw_null_profile(_raw(spark, d))


def negative_counts_job(spark, d):
    return raw_negative_counts(_raw(spark, d))


def negative_fare_audit_job(spark, d):
    return negative_fare_audit(_raw(spark, d))


def duplicate_rows_job(spark, d):
    return duplicate_rows(_raw(spark, d))


def file_drift_job(spark, d):
    return file_drift(_raw(spark, d))


def late_rows_by_file_job(spark, d):
    return late_rows_by_file(_raw(spark, d))


def monthly_sample_job(spark, d):
    return monthly_sample(_raw(spark, d))


def clean_job(spark, d):
    return _clean(spark, d)


def paid_trips_job(spark, d):
    return _paid(spark, d)


def trips_with_zones_job(spark, d):
    return trips_with_zones(_clean(spark, d), _zones(spark, d))


def describe_measures_job(spark, d):
    return describe_measures(_clean(spark, d))


def passenger_count_distribution_job(spark, d):
    return passenger_count_distribution(_clean(spark, d))


def ratecode_distribution_job(spark, d):
    return ratecode_distribution(_clean(spark, d))


def financial_profile_job(spark, d):
    return financial_profile(_clean(spark, d))


def hourly_pickups_job(spark, d):
    return hourly_pickups(_clean(spark, d))


def busiest_hour_job(spark, d):
    return busiest_hour(_clean(spark, d))


def scaled_peak_hours_job(spark, d):
    return scaled_peak_hours(_clean(spark, d))


def weekday_pickups_job(spark, d):
    return weekday_pickups(_clean(spark, d))


def monthly_pickups_job(spark, d):
    return monthly_pickups(_clean(spark, d))


def weekday_weekend_hourly_job(spark, d):
    return weekday_weekend_hourly(_clean(spark, d))


def passenger_heatmap_job(spark, d):
    return passenger_heatmap(_clean(spark, d))


def top_zones_job(spark, d):
    return top_zones(_clean(spark, d))


def night_zones_job(spark, d):
    return night_zones(_clean(spark, d))


def top_zone_hourly_job(spark, d):
    return top_zone_hourly(_clean(spark, d))


def zone_flow_ratio_job(spark, d):
    return zone_flow_ratio(_clean(spark, d))


def zone_passengers_job(spark, d):
    return zone_passengers(_clean(spark, d))


def zone_trip_counts_job(spark, d):
    return zone_trip_counts(_clean(spark, d), _zones(spark, d))


def zone_profile_job(spark, d):
    return zone_profile(_clean(spark, d), _zones(spark, d))


def surcharge_prevalence_job(spark, d):
    return surcharge_prevalence(_clean(spark, d))


def surcharge_by_hour_job(spark, d):
    return surcharge_by_hour(_clean(spark, d))


def surcharge_by_zone_job(spark, d):
    return surcharge_by_zone(_clean(spark, d))


def borough_flows_job(spark, d):
    return borough_flows(_clean(spark, d), _zones(spark, d))


def trip_duration_distribution_job(spark, d):
    return trip_duration_distribution(_clean(spark, d), _zones(spark, d))


def cabs_in_use_job(spark, d):
    return cabs_in_use(_clean(spark, d))


def tip_by_payment_and_borough_job(spark, d):
    return tip_by_payment_and_borough(_paid(spark, d), _zones(spark, d))


def payment_mix_job(spark, d):
    return payment_mix(_clean(spark, d))


def monthly_revenue_job(spark, d):
    return monthly_revenue(_paid(spark, d))


def quarterly_share_job(spark, d):
    return quarterly_share(_paid(spark, d))


def night_day_revenue_job(spark, d):
    return night_day_revenue(_paid(spark, d))


def correlations_job(spark, d):
    return correlations(_paid(spark, d))


def fare_box_stats_job(spark, d):
    return fare_box_stats(_paid(spark, d))


def fare_quantiles_approx_job(spark, d):
    return fare_quantiles_approx(_paid(spark, d))


def scatter_points_job(spark, d):
    return scatter_points(_paid(spark, d))


def slow_routes_job(spark, d):
    return slow_routes(_paid(spark, d))


def tip_percentage_job(spark, d):
    return tip_percentage(_paid(spark, d))


def tip_cohorts_job(spark, d):
    return tip_cohorts(_paid(spark, d))


def fare_per_passenger_mile_job(spark, d):
    return fare_per_passenger_mile(_paid(spark, d))


def fare_per_mile_by_hour_job(spark, d):
    return fare_per_mile_by_hour(_paid(spark, d))


def fare_per_mile_by_day_job(spark, d):
    return fare_per_mile_by_day(_paid(spark, d))


def vendor_hourly_fare_job(spark, d):
    return vendor_hourly_fare(_paid(spark, d))


def vendor_tier_fare_job(spark, d):
    return vendor_tier_fare(_paid(spark, d))
