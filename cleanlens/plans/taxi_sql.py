"""Reference SQL (DuckDB) for the taxi analyses, over views named taxi_trips and taxi_zones.

Each statement states what its analysis returns, independently of the Spark
plan; the cleaned and paid trips are the cleaning statement used as a CTE.
Sampling and sketch-based analyses have no statement here: their rows are
open within stated laws, and tests check those laws instead.
"""

from __future__ import annotations

from cleanlens.plans.taxi_cleaning import TAXI_CLEAN_SQL

# Raw trip columns with their Spark type names, as the table is delivered.
RAW_TRIP_COLUMNS = (
    ("VendorID", "bigint"),
    ("tpep_pickup_datetime", "timestamp_ntz"),
    ("tpep_dropoff_datetime", "timestamp_ntz"),
    ("passenger_count", "double"),
    ("trip_distance", "double"),
    ("RatecodeID", "double"),
    ("store_and_fwd_flag", "string"),
    ("PULocationID", "bigint"),
    ("DOLocationID", "bigint"),
    ("payment_type", "bigint"),
    ("fare_amount", "double"),
    ("extra", "double"),
    ("mta_tax", "double"),
    ("tip_amount", "double"),
    ("tolls_amount", "double"),
    ("improvement_surcharge", "double"),
    ("total_amount", "double"),
    ("congestion_surcharge", "double"),
    ("Airport_fee", "double"),
    ("source_file", "string"),
)
_NUMERIC = [c for c, t in RAW_TRIP_COLUMNS if t in ("bigint", "double")]

_CLEAN = f"WITH clean AS ({TAXI_CLEAN_SQL}),\n"
_PAID = (
    _CLEAN
    + "paid AS (SELECT * FROM clean WHERE fare_amount > 0 AND total_amount > 0 "
    "AND trip_distance > 0 AND tip_amount >= 0),\n"
)
_HOUR = "CAST(hour(tpep_pickup_datetime) AS INTEGER)"
_DOW = "CAST(isodow(tpep_pickup_datetime) AS INTEGER)"
_DAYS = (
    "days AS (SELECT * FROM (VALUES ('Monday', 1), ('Tuesday', 2), ('Wednesday', 3), ('Thursday', 4), "
    "('Friday', 5), ('Saturday', 6), ('Sunday', 7)) d(pickup_day, day_order)),\n"
)
_HOURS = "hours AS (SELECT CAST(range AS INTEGER) AS pickup_hour FROM range(24)),\n"
_MONTHS = "months AS (SELECT CAST(range AS INTEGER) AS pickup_month FROM range(1, 13)),\n"
_NIGHT = f"({_HOUR} >= 23 OR {_HOUR} <= 5)"
_SURCHARGED = (
    "(COALESCE(extra, 0) + COALESCE(mta_tax, 0) + COALESCE(improvement_surcharge, 0) + "
    "COALESCE(congestion_surcharge, 0) + COALESCE(airport_fee, 0) + COALESCE(tolls_amount, 0) > 0)"
)
_FPM = "fare_amount / trip_distance"
_TIP_PCT = "CASE WHEN fare_amount > 0 THEN 100.0 * tip_amount / fare_amount ELSE 0.0 END"


def _union(parts):
    return "\nUNION ALL\n".join(parts)


TAXI_OVERVIEW_SQL = _union(
    f"SELECT '{c}' AS column_name, '{t}' AS data_type, CAST(COUNT({c}) AS BIGINT) AS non_null, "
    f"CAST(COUNT(*) AS BIGINT) AS row_count, {len(RAW_TRIP_COLUMNS)} AS column_count FROM taxi_trips"
    for c, t in RAW_TRIP_COLUMNS
)

TAXI_NULL_PROFILE_SQL = (
    "SELECT column_name, null_count, null_pct, "
    "CAST(row_number() OVER (ORDER BY null_count DESC, column_name ASC) AS INTEGER) AS rank FROM (\n"
    + _union(
        f"SELECT '{c}' AS column_name, CAST(count_if({c} IS NULL) AS BIGINT) AS null_count, "
        f"100.0 * count_if({c} IS NULL) / COUNT(*) AS null_pct FROM taxi_trips"
        for c, _ in RAW_TRIP_COLUMNS
    )
    + ")"
)

TAXI_NEGATIVE_COUNTS_SQL = (
    "SELECT * FROM (\n"
    + _union(
        f"SELECT '{c}' AS column_name, CAST(count_if({c} < 0) AS BIGINT) AS negative_count FROM taxi_trips"
        for c in _NUMERIC
    )
    + ") WHERE negative_count > 0"
)

TAXI_NEGATIVE_FARE_AUDIT_SQL = (
    "SELECT RatecodeID, CAST(COUNT(*) AS BIGINT) AS trips FROM taxi_trips WHERE fare_amount < 0 GROUP BY RatecodeID"
)

TAXI_DUPLICATE_ROWS_SQL = """
SELECT source_file, CAST(SUM(m) AS BIGINT) AS rows, CAST(COUNT(*) AS BIGINT) AS distinct_rows,
       CAST(SUM(m) - COUNT(*) AS BIGINT) AS extra_copies, CAST(count_if(m > 1) AS BIGINT) AS repeated_groups
FROM (SELECT *, COUNT(*) AS m FROM taxi_trips GROUP BY ALL)
GROUP BY source_file
"""

TAXI_LATE_ROWS_BY_FILE_SQL = """
SELECT source_file, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(count_if(t IS NULL) AS BIGINT) AS null_pickups,
       CAST(count_if(t < s) AS BIGINT) AS early_pickups,
       CAST(count_if(t >= s + INTERVAL 1 MONTH) AS BIGINT) AS after_pickups,
       CAST(count_if(t >= s AND t < s + INTERVAL 1 MONTH) AS BIGINT) AS in_month
FROM (SELECT source_file, tpep_pickup_datetime AS t,
             CAST(strptime(substr(source_file, 1, 7) || '-01', '%Y-%m-%d') AS TIMESTAMP) AS s
      FROM taxi_trips)
GROUP BY source_file
"""

TAXI_TRIPS_WITH_ZONES_SQL = _CLEAN + """
z AS (SELECT LocationID, zone, borough FROM taxi_zones)
SELECT clean.*, z.zone, z.borough FROM clean LEFT JOIN z ON clean.pulocationid = z.LocationID
"""

TAXI_DESCRIBE_MEASURES_SQL = _CLEAN + "x AS (SELECT 1)\n" + _union(
    f"SELECT '{c}' AS column_name, CAST(COUNT({c}) AS BIGINT) AS count, AVG({c}) AS mean, "
    f"stddev_samp({c}) AS std, MIN({c}) AS min, "
    + ", ".join(f"quantile_cont({c}, {p}) AS p{n}" for p, n in ((0.01, "01"), (0.05, "05"), (0.5, "50"), (0.95, "95"), (0.99, "99")))
    + f", MAX({c}) AS max FROM clean"
    for c in ("trip_distance", "fare_amount", "tip_amount", "total_amount", "trip_duration")
)


def _distribution(col: str) -> str:
    return _CLEAN + f"""x AS (SELECT 1)
SELECT {col}, CAST(COUNT(*) AS BIGINT) AS trips, 100.0 * COUNT(*) / SUM(COUNT(*)) OVER () AS pct
FROM clean GROUP BY {col}
"""


TAXI_PASSENGER_COUNT_DISTRIBUTION_SQL = _distribution("passenger_count")
TAXI_RATECODE_DISTRIBUTION_SQL = _distribution("ratecodeid")

TAXI_FINANCIAL_PROFILE_SQL = _CLEAN + "x AS (SELECT 1)\n" + _union(
    f"SELECT '{c}' AS column_name, CAST(count_if({c} = 0) AS BIGINT) AS zero_count, "
    f"CAST(count_if({c} < 0) AS BIGINT) AS negative_count, MIN({c}) AS min_value, MAX({c}) AS max_value FROM clean"
    for c in ("fare_amount", "tip_amount", "total_amount", "trip_distance")
)

_HOUR_COUNTS = (
    _CLEAN
    + _HOURS
    + f"hc AS (SELECT h.pickup_hour, CAST(COALESCE(c.trips, 0) AS BIGINT) AS trips FROM hours h LEFT JOIN "
    f"(SELECT {_HOUR} AS pickup_hour, COUNT(*) AS trips FROM clean GROUP BY 1) c USING (pickup_hour))\n"
)

TAXI_HOURLY_PICKUPS_SQL = _HOUR_COUNTS + (
    "SELECT pickup_hour, trips, CAST(row_number() OVER (ORDER BY trips DESC, pickup_hour ASC) AS INTEGER) AS rank FROM hc"
)
TAXI_BUSIEST_HOUR_SQL = _HOUR_COUNTS + "SELECT pickup_hour, trips FROM hc ORDER BY trips DESC, pickup_hour ASC LIMIT 1"
TAXI_SCALED_PEAK_HOURS_SQL = _HOUR_COUNTS + """
SELECT pickup_hour, trips, CAST(round_even(trips / 0.05, 0) AS BIGINT) AS scaled_trips,
       CAST(row_number() OVER (ORDER BY trips DESC, pickup_hour ASC) AS INTEGER) AS rank
FROM hc ORDER BY trips DESC, pickup_hour ASC LIMIT 5
"""

TAXI_WEEKDAY_PICKUPS_SQL = _CLEAN + _DAYS + f"""
c AS (SELECT {_DOW} AS day_order, CAST(COUNT(*) AS BIGINT) AS trips FROM clean GROUP BY 1)
SELECT d.pickup_day, d.day_order, c.trips FROM days d LEFT JOIN c USING (day_order)
"""

TAXI_MONTHLY_PICKUPS_SQL = _CLEAN + _MONTHS + """
c AS (SELECT CAST(month(tpep_pickup_datetime) AS INTEGER) AS pickup_month, COUNT(*) AS trips FROM clean GROUP BY 1)
SELECT m.pickup_month, CAST(COALESCE(c.trips, 0) AS BIGINT) AS trips FROM months m LEFT JOIN c USING (pickup_month)
"""

TAXI_WEEKDAY_WEEKEND_HOURLY_SQL = _CLEAN + f"""x AS (SELECT 1)
SELECT CASE WHEN {_DOW} >= 6 THEN 'Weekend' ELSE 'Weekday' END AS day_type, {_HOUR} AS pickup_hour,
       CAST(COUNT(*) AS BIGINT) AS trips
FROM clean GROUP BY 1, 2
"""

TAXI_PASSENGER_HEATMAP_SQL = _CLEAN + _DAYS + (
    f"c AS (SELECT {_DOW} AS day_order, "
    + ", ".join(f"AVG(passenger_count) FILTER (WHERE {_HOUR} = {h}) AS h{h}" for h in range(24))
    + " FROM clean GROUP BY 1)\n"
    + "SELECT d.pickup_day, d.day_order, "
    + ", ".join(f"c.h{h}" for h in range(24))
    + " FROM days d LEFT JOIN c USING (day_order)"
)


def _top_zones(where: str) -> str:
    return _CLEAN + f"""s AS (
  SELECT 'pickup' AS side, pulocationid AS location_id FROM clean WHERE {where}
  UNION ALL SELECT 'dropoff', dolocationid FROM clean WHERE {where}),
c AS (SELECT side, location_id, CAST(COUNT(*) AS BIGINT) AS trips FROM s GROUP BY 1, 2)
SELECT side, rank, location_id, trips FROM (
  SELECT side, CAST(row_number() OVER (PARTITION BY side ORDER BY trips DESC, location_id ASC) AS INTEGER) AS rank,
         location_id, trips FROM c)
WHERE rank <= 10
"""


TAXI_TOP_ZONES_SQL = _top_zones("TRUE")
TAXI_NIGHT_ZONES_SQL = _top_zones(_NIGHT)

TAXI_TOP_ZONE_HOURLY_SQL = _CLEAN + f"""s AS (
  SELECT 'pickup' AS side, pulocationid AS location_id, {_HOUR} AS pickup_hour FROM clean
  UNION ALL SELECT 'dropoff', dolocationid, {_HOUR} FROM clean),
t AS (SELECT side, location_id FROM (
        SELECT side, location_id, row_number() OVER (PARTITION BY side ORDER BY COUNT(*) DESC, location_id ASC) AS rn
        FROM s GROUP BY 1, 2) WHERE rn <= 10)
SELECT side, pickup_hour, location_id, CAST(COUNT(*) AS BIGINT) AS trips
FROM s JOIN t USING (side, location_id) GROUP BY 1, 2, 3
"""

TAXI_ZONE_FLOW_RATIO_SQL = _CLEAN + """z AS (
  SELECT location_id, CAST(SUM(p) AS BIGINT) AS pickups, CAST(SUM(d) AS BIGINT) AS dropoffs,
         (SUM(p) + 1.0) / (SUM(d) + 1.0) AS ratio
  FROM (SELECT pulocationid AS location_id, 1 AS p, 0 AS d FROM clean
        UNION ALL SELECT dolocationid, 0, 1 FROM clean) GROUP BY 1)
SELECT * FROM (
  SELECT 'highest' AS list, CAST(row_number() OVER (ORDER BY ratio DESC, location_id ASC) AS INTEGER) AS rank,
         location_id, pickups, dropoffs, ratio FROM z
  UNION ALL
  SELECT 'lowest', CAST(row_number() OVER (ORDER BY ratio ASC, location_id ASC) AS INTEGER),
         location_id, pickups, dropoffs, ratio FROM z)
WHERE rank <= 10
"""

TAXI_ZONE_PASSENGERS_SQL = _CLEAN + """x AS (SELECT 1)
SELECT CAST(row_number() OVER (ORDER BY avg_passenger_count DESC, location_id ASC) AS INTEGER) AS rank,
       location_id, avg_passenger_count, trips
FROM (SELECT pulocationid AS location_id, AVG(passenger_count) AS avg_passenger_count,
             CAST(COUNT(*) AS BIGINT) AS trips FROM clean GROUP BY 1)
ORDER BY rank LIMIT 20
"""

_ZONE_LAYER = _CLEAN + """c AS (SELECT pulocationid, CAST(COUNT(*) AS BIGINT) AS trip_count,
              AVG(passenger_count) AS avg_passenger_count FROM clean GROUP BY 1)
"""
TAXI_ZONE_TRIP_COUNTS_SQL = _ZONE_LAYER + """
SELECT z.OBJECTID, z.LocationID, z.zone, COALESCE(c.trip_count, 0) AS trip_count
FROM taxi_zones z LEFT JOIN c ON z.LocationID = c.pulocationid
"""
TAXI_ZONE_PROFILE_SQL = _ZONE_LAYER + """
SELECT z.OBJECTID, z.LocationID, z.zone, z.borough, COALESCE(c.trip_count, 0) AS trip_count, c.avg_passenger_count
FROM taxi_zones z LEFT JOIN c ON z.LocationID = c.pulocationid
"""

_CHARGES = ("extra", "mta_tax", "improvement_surcharge", "congestion_surcharge", "airport_fee", "tolls_amount")
TAXI_SURCHARGE_PREVALENCE_SQL = _CLEAN + "x AS (SELECT 1)\n" + (
    "SELECT charge, applied_pct, CAST(row_number() OVER (ORDER BY applied_pct DESC, charge ASC) AS INTEGER) AS rank FROM (\n"
    + _union(f"SELECT '{c}' AS charge, 100.0 * count_if({c} > 0) / COUNT(*) AS applied_pct FROM clean" for c in _CHARGES)
    + ")"
)
TAXI_SURCHARGE_BY_HOUR_SQL = _CLEAN + f"""x AS (SELECT 1)
SELECT {_HOUR} AS pickup_hour, CAST(COUNT(*) AS BIGINT) AS trips, 100.0 * count_if({_SURCHARGED}) / COUNT(*) AS surcharge_pct
FROM clean GROUP BY 1
"""
TAXI_SURCHARGE_BY_ZONE_SQL = _CLEAN + f"""x AS (SELECT 1)
SELECT CAST(row_number() OVER (ORDER BY surcharge_pct DESC, location_id ASC) AS INTEGER) AS rank,
       location_id, trips, surcharge_pct
FROM (SELECT pulocationid AS location_id, CAST(COUNT(*) AS BIGINT) AS trips,
             100.0 * count_if({_SURCHARGED}) / COUNT(*) AS surcharge_pct FROM clean GROUP BY 1)
ORDER BY rank LIMIT 10
"""

TAXI_PAYMENT_MIX_SQL = _CLEAN + """c AS (SELECT payment_type, COUNT(*) AS trips FROM clean GROUP BY 1)
SELECT payment_type,
       CASE payment_type WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No charge'
            WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' WHEN 6 THEN 'Voided trip'
            ELSE 'Type ' || CAST(payment_type AS VARCHAR) END AS label,
       CAST(trips AS BIGINT) AS trips,
       CAST(round_even(CAST(100.0 * trips / SUM(trips) OVER () AS DECIMAL(38, 12)), 2) AS DOUBLE) AS pct
FROM c
"""

TAXI_PAID_MONTHLY_REVENUE_SQL = _PAID + _MONTHS + """
c AS (SELECT CAST(month(tpep_pickup_datetime) AS INTEGER) AS pickup_month, SUM(total_amount) AS revenue FROM paid GROUP BY 1)
SELECT m.pickup_month, COALESCE(c.revenue, 0.0) AS revenue FROM months m LEFT JOIN c USING (pickup_month)
"""

TAXI_QUARTERLY_SHARE_SQL = _PAID + """x AS (SELECT 1)
SELECT CAST(quarter(tpep_pickup_datetime) AS INTEGER) AS pickup_quarter, SUM(total_amount) AS revenue,
       100.0 * SUM(total_amount) / SUM(SUM(total_amount)) OVER () AS share_pct
FROM paid GROUP BY 1
"""

TAXI_NIGHT_DAY_REVENUE_SQL = _PAID + f"""r AS (
  SELECT COALESCE(SUM(total_amount) FILTER (WHERE {_NIGHT}), 0.0) AS night,
         COALESCE(SUM(total_amount) FILTER (WHERE NOT {_NIGHT}), 0.0) AS day FROM paid)
SELECT 'Night' AS period, night AS revenue, CASE WHEN night + day <> 0 THEN 100.0 * night / (night + day) END AS share_pct FROM r
UNION ALL
SELECT 'Day', day, CASE WHEN night + day <> 0 THEN 100.0 * day / (night + day) END FROM r
"""

TAXI_CORRELATIONS_SQL = _PAID + "x AS (SELECT 1)\n" + _union(
    f"SELECT '{x}' AS x_column, '{y}' AS y_column, "
    f"CASE WHEN regr_sxx({y}, {x}) * regr_syy({y}, {x}) > 0 "
    f"THEN regr_sxy({y}, {x}) / sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x})) END AS r, "
    f"CAST(regr_count({y}, {x}) AS BIGINT) AS pairs FROM paid"
    for x, y in (
        ("trip_distance", "fare_amount"),
        ("trip_duration", "fare_amount"),
        ("passenger_count", "fare_amount"),
        ("trip_distance", "tip_amount"),
    )
)

TAXI_FARE_BOX_STATS_SQL = _PAID + """q AS (
  SELECT passenger_count, CAST(COUNT(*) AS BIGINT) AS trips, quantile_cont(fare_amount, 0.25) AS q1,
         quantile_cont(fare_amount, 0.5) AS median, quantile_cont(fare_amount, 0.75) AS q3
  FROM paid GROUP BY 1)
SELECT q.passenger_count, q.trips, q.q1, q.median, q.q3,
       MIN(p.fare_amount) FILTER (WHERE p.fare_amount >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower_whisker,
       MAX(p.fare_amount) FILTER (WHERE p.fare_amount <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker,
       CAST(count_if(p.fare_amount < q.q1 - 1.5 * (q.q3 - q.q1) OR p.fare_amount > q.q3 + 1.5 * (q.q3 - q.q1)) AS BIGINT) AS outliers
FROM q JOIN paid p USING (passenger_count)
GROUP BY q.passenger_count, q.trips, q.q1, q.median, q.q3
"""

TAXI_SLOW_ROUTES_SQL = _PAID + f"""r AS (
  SELECT pulocationid, dolocationid, {_HOUR} AS pickup_hour, CAST(COUNT(*) AS BIGINT) AS trips,
         AVG(trip_distance) AS avg_distance, AVG(trip_duration) AS avg_duration_min
  FROM paid GROUP BY 1, 2, 3)
SELECT CAST(row_number() OVER (ORDER BY avg_speed_mph, pulocationid, dolocationid, pickup_hour) AS INTEGER) AS rank,
       pulocationid, dolocationid, pickup_hour, trips, avg_distance, avg_duration_min, avg_speed_mph
FROM (SELECT *, avg_distance / (avg_duration_min / 60) AS avg_speed_mph FROM r
      WHERE avg_duration_min > 0 AND trips >= 30)
ORDER BY rank LIMIT 20
"""

TAXI_TIP_PERCENTAGE_SQL = _PAID + f"""t AS (SELECT *, {_TIP_PCT} AS tip_pct,
  CASE WHEN trip_distance >= 0 AND trip_distance <= 2 THEN '0-2' WHEN trip_distance > 2 AND trip_distance <= 5 THEN '2-5'
       WHEN trip_distance > 5 AND trip_distance <= 10 THEN '5-10' WHEN trip_distance > 10 THEN '>10' END AS tier FROM paid)
SELECT 'distance_tier' AS dimension, tier AS value, AVG(tip_pct) AS avg_tip_pct, CAST(COUNT(*) AS BIGINT) AS trips
FROM t WHERE tier IS NOT NULL GROUP BY 1, 2
UNION ALL
SELECT 'passenger_count', CAST(passenger_count AS VARCHAR), AVG(tip_pct), CAST(COUNT(*) AS BIGINT) FROM t GROUP BY 1, 2
UNION ALL
SELECT 'pickup_hour', CAST({_HOUR} AS VARCHAR), AVG(tip_pct), CAST(COUNT(*) AS BIGINT) FROM t GROUP BY 1, 2
"""

TAXI_TIP_COHORTS_SQL = _PAID + f"""t AS (SELECT *, {_TIP_PCT} AS tip_pct FROM paid)
SELECT 'avg_trip_distance' AS metric, AVG(trip_distance) FILTER (WHERE tip_pct < 10) AS low_tip_group,
       AVG(trip_distance) FILTER (WHERE tip_pct > 25) AS high_tip_group FROM t
UNION ALL SELECT 'avg_fare_amount', AVG(fare_amount) FILTER (WHERE tip_pct < 10), AVG(fare_amount) FILTER (WHERE tip_pct > 25) FROM t
UNION ALL SELECT 'avg_passenger_count', AVG(passenger_count) FILTER (WHERE tip_pct < 10), AVG(passenger_count) FILTER (WHERE tip_pct > 25) FROM t
UNION ALL SELECT 'credit_card_share', AVG(CASE WHEN payment_type = 1 THEN 1.0 ELSE 0.0 END) FILTER (WHERE tip_pct < 10),
                 AVG(CASE WHEN payment_type = 1 THEN 1.0 ELSE 0.0 END) FILTER (WHERE tip_pct > 25) FROM t
"""

TAXI_FARE_PER_PASSENGER_MILE_SQL = _PAID + f"""x AS (SELECT 1)
SELECT passenger_count, AVG({_FPM} / passenger_count) AS avg_fare_per_mile_per_passenger FROM paid GROUP BY 1
"""
TAXI_FARE_PER_MILE_BY_HOUR_SQL = _PAID + f"""x AS (SELECT 1)
SELECT {_HOUR} AS pickup_hour, AVG({_FPM}) AS avg_fare_per_mile FROM paid GROUP BY 1
"""
TAXI_FARE_PER_MILE_BY_DAY_SQL = _PAID + _DAYS + f"""
c AS (SELECT {_DOW} AS day_order, AVG({_FPM}) AS avg_fare_per_mile FROM paid GROUP BY 1)
SELECT d.pickup_day, d.day_order, c.avg_fare_per_mile FROM days d LEFT JOIN c USING (day_order)
"""
TAXI_VENDOR_HOURLY_FARE_SQL = _PAID + f"""x AS (SELECT 1)
SELECT vendorid, {_HOUR} AS pickup_hour, AVG({_FPM}) AS avg_fare_per_mile FROM paid GROUP BY 1, 2
"""
TAXI_VENDOR_TIER_FARE_SQL = _PAID + f"""t AS (SELECT *,
  CASE WHEN trip_distance >= 0 AND trip_distance <= 2 THEN '<=2 miles'
       WHEN trip_distance > 2 AND trip_distance <= 5 THEN '2-5 miles'
       WHEN trip_distance > 5 THEN '>5 miles' END AS distance_tier FROM paid)
SELECT vendorid, distance_tier, AVG({_FPM}) AS avg_fare_per_mile FROM t WHERE distance_tier IS NOT NULL GROUP BY 1, 2
"""

TAXI_BOROUGH_FLOWS_SQL = _CLEAN + """b AS (SELECT CAST(LocationID AS INTEGER) AS loc, MIN(borough) AS borough FROM taxi_zones GROUP BY 1)
SELECT COALESCE(pb.borough, 'Unknown') AS pickup_borough, COALESCE(db.borough, 'Unknown') AS dropoff_borough,
       CAST(COUNT(*) AS BIGINT) AS trips, SUM(total_amount) AS revenue, AVG(trip_duration) AS avg_duration_min
FROM clean LEFT JOIN b pb ON clean.pulocationid = pb.loc LEFT JOIN b db ON clean.dolocationid = db.loc
GROUP BY 1, 2
"""

TAXI_TRIP_DURATION_DISTRIBUTION_SQL = _CLEAN + """b AS (SELECT CAST(LocationID AS INTEGER) AS loc, MIN(borough) AS borough FROM taxi_zones GROUP BY 1)
SELECT COALESCE(b.borough, 'Unknown') AS pickup_borough,
       CASE WHEN trip_duration <= 0 THEN NULL WHEN trip_duration <= 5 THEN '0-5' WHEN trip_duration <= 15 THEN '5-15'
            WHEN trip_duration <= 30 THEN '15-30' WHEN trip_duration <= 60 THEN '30-60'
            WHEN trip_duration <= 240 THEN '60-240' END AS duration_band,
       CAST(COUNT(*) AS BIGINT) AS trips, AVG(trip_distance) AS avg_distance, AVG(fare_amount) AS avg_fare
FROM clean LEFT JOIN b ON clean.pulocationid = b.loc
GROUP BY 1, 2
"""

TAXI_TIP_BY_PAYMENT_AND_BOROUGH_SQL = _PAID + f"""b AS (SELECT CAST(LocationID AS INTEGER) AS loc, MIN(borough) AS borough FROM taxi_zones GROUP BY 1)
SELECT payment_type, b.borough, CAST(COUNT(*) AS BIGINT) AS trips, AVG({_TIP_PCT}) AS avg_tip_pct
FROM paid LEFT JOIN b ON paid.pulocationid = b.loc
GROUP BY 1, 2
"""

# The peak is the largest number of trips that overlap the start of any trip of the hour.
TAXI_CABS_IN_USE_SQL = _CLEAN + """h AS (
  SELECT unnest(generate_series(date_trunc('hour', tpep_pickup_datetime), tpep_dropoff_datetime, INTERVAL 1 HOUR)) AS hour_start,
         tpep_pickup_datetime AS p, tpep_dropoff_datetime AS d FROM clean),
parts AS (SELECT hour_start, greatest(p, hour_start) AS s, least(d, hour_start + INTERVAL 1 HOUR) AS e FROM h WHERE d > hour_start),
starts AS (SELECT DISTINCT hour_start, s FROM parts),
cabs AS (SELECT a.hour_start, a.s, COUNT(*) AS n FROM starts a JOIN parts o ON o.hour_start = a.hour_start AND o.s <= a.s AND o.e > a.s GROUP BY 1, 2)
SELECT hour_start, CAST(MAX(n) AS BIGINT) AS peak_cabs,
       (SELECT SUM(epoch_us(e) - epoch_us(s)) / 3600000000.0 FROM parts WHERE parts.hour_start = cabs.hour_start) AS cab_hours
FROM cabs GROUP BY hour_start
"""

# Both shares are looked up at every value that either file has.
TAXI_FILE_DRIFT_SQL = """
WITH v AS (
  SELECT source_file, measure, value FROM taxi_trips UNPIVOT INCLUDE NULLS (value FOR measure IN (
    passenger_count, trip_distance, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
    improvement_surcharge, total_amount, congestion_surcharge, Airport_fee))),
x AS (SELECT source_file, measure, CASE WHEN isnan(value) THEN NULL ELSE value END AS value FROM v),
s AS (SELECT source_file, measure, count(value) AS n, 1 - count(value) / count(*) AS missing FROM x GROUP BY ALL),
p AS (SELECT *, lag(source_file) OVER w AS old_file, lag(n) OVER w AS old_n, lag(missing) OVER w AS old_missing
      FROM s WINDOW w AS (PARTITION BY measure ORDER BY source_file)),
g AS (SELECT source_file, measure, value, count(*) AS n FROM x WHERE value IS NOT NULL GROUP BY ALL),
c AS (SELECT source_file, measure, value, sum(n) OVER (PARTITION BY source_file, measure ORDER BY value) AS upto FROM g),
places AS (SELECT DISTINCT p.source_file, p.old_file, p.measure, p.n, p.old_n, c.value
       FROM p JOIN c ON c.measure = p.measure AND c.source_file IN (p.source_file, p.old_file) WHERE p.n > 0 AND p.old_n > 0),
d AS (SELECT q.source_file, q.measure, max(abs(coalesce(a.upto, 0) / q.n - coalesce(b.upto, 0) / q.old_n)) AS drift
      FROM places q ASOF LEFT JOIN c a ON a.source_file = q.source_file AND a.measure = q.measure AND a.value <= q.value
      ASOF LEFT JOIN c b ON b.source_file = q.old_file AND b.measure = q.measure AND b.value <= q.value GROUP BY ALL)
SELECT p.source_file, p.measure, missing AS missing_share, missing - old_missing AS missing_change, d.drift
FROM p LEFT JOIN d ON d.source_file = p.source_file AND d.measure = p.measure WHERE p.old_file IS NOT NULL
"""
