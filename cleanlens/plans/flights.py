"""Flight delay analyses.

Input: flight records, every column text as read from CSV. Departure and
arrival times are decimal hours (9.5 is 09:30), not HHMM; delays are minutes,
negative when early.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cleanlens.functions.scalars import hours_to_hhmm, parse_date, parse_number, ratio
from cleanlens.operators.profiling import describe_columns
from cleanlens.sources.files import read_text_or_parquet, table_path

MEASURES = ("DEP_TIME", "DEP_DELAY", "ARR_TIME", "ARR_DELAY", "AIR_TIME", "DISTANCE")
COLUMNS = ("FL_DATE", "AIRLINE", "ORIGIN", "DEST", *MEASURES)


def clean_flights(raw: DataFrame) -> DataFrame:
    """Date parsed as M/d/yyyy and the six measures as doubles; junk becomes NULL."""
    typed = {"FL_DATE": parse_date(F.col("FL_DATE").cast("string"), "M/d/yyyy")}
    for c in MEASURES:
        typed[c] = parse_number(c)
    return raw.select(*[(typed[c] if c in typed else F.col(c)).alias(c) for c in COLUMNS])


def load_flights(spark: SparkSession, path: str) -> DataFrame:
    """Flight records from a CSV (every column text) or Parquet table, typed."""
    return clean_flights(read_text_or_parquet(spark, path))


def early_arrivals(flights: DataFrame) -> DataFrame:
    """Flights that arrived early (negative arrival delay)."""
    return flights.agg(F.count_if(F.col("ARR_DELAY") < 0).alias("early_flights"))


def long_haul_departure(flights: DataFrame, miles: float = 2000, accuracy: int = 10000) -> DataFrame:
    """Count, mean and sketch median departure time of flights longer than ``miles``.

    The median comes from Spark's quantile sketch: an observed value whose rank
    is within count / ``accuracy`` of the middle.
    """
    stats = flights.filter(F.col("DISTANCE") > miles).agg(
        F.count(F.lit(1)).alias("n_flights"),
        F.avg("DEP_TIME").alias("mean_dep_time_hours"),
        F.percentile_approx("DEP_TIME", 0.5, accuracy).alias("median_dep_time_hours"),
    )
    return stats.select(
        "n_flights",
        "mean_dep_time_hours",
        hours_to_hhmm("mean_dep_time_hours").alias("mean_dep_time_hhmm"),
        "median_dep_time_hours",
        hours_to_hhmm("median_dep_time_hours").alias("median_dep_time_hhmm"),
    )


def long_delay_share(flights: DataFrame, minutes: float = 60) -> DataFrame:
    """Share of flights with a recorded arrival delay that arrived over an hour late."""
    rated = F.count("ARR_DELAY")
    late = F.count_if(F.col("ARR_DELAY") > minutes)
    return flights.agg(
        rated.alias("flights_with_arr_delay"),
        late.alias("long_delays"),
        F.try_divide(late.cast("double"), rated).alias("share"),
    )


def morning_airtime(flights: DataFrame, before_hour: float = 9) -> DataFrame:
    """Mean air time of flights departing before 09:00."""
    morning = F.col("DEP_TIME") < before_hour
    return flights.agg(
        F.count_if(morning).alias("morning_flights"),
        F.avg(F.when(morning, F.col("AIR_TIME"))).alias("avg_air_time"),
    )


def max_delay_on_time_departure(flights: DataFrame) -> DataFrame:
    """Largest arrival delay among flights that left on time or early."""
    on_time = F.col("DEP_DELAY") <= 0
    return flights.agg(
        F.count_if(on_time).alias("on_time_departures"),
        F.max(F.when(on_time, F.col("ARR_DELAY"))).alias("max_arr_delay"),
    )


def delay_describe(flights: DataFrame) -> DataFrame:
    """Count, mean, deviation, quartiles and range of delays, air time and distance."""
    return describe_columns(flights, ["DEP_DELAY", "ARR_DELAY", "AIR_TIME", "DISTANCE"])


def airline_delays(flights: DataFrame, late_minutes: float = 15) -> DataFrame:
    """Per airline: flights, mean departure and arrival delay, and the share arriving late.

    late_share is over flights with a recorded arrival delay.
    """
    late = F.count_if(F.col("ARR_DELAY") > late_minutes)
    return flights.groupBy("AIRLINE").agg(
        F.count(F.lit(1)).alias("flights"),
        F.avg("DEP_DELAY").alias("avg_dep_delay"),
        F.avg("ARR_DELAY").alias("avg_arr_delay"),
        late.alias("late_arrivals"),
        F.try_divide(late.cast("double"), F.count("ARR_DELAY")).alias("late_share"),
    )


def route_delays(flights: DataFrame) -> DataFrame:
    """Per (ORIGIN, DEST): flights, mean arrival delay and the share cancelled (no departure time)."""
    return flights.groupBy("ORIGIN", "DEST").agg(
        F.count(F.lit(1)).alias("flights"),
        F.avg("ARR_DELAY").alias("avg_arr_delay"),
        (F.count_if(F.col("DEP_TIME").isNull()) / F.count(F.lit(1))).alias("cancelled_share"),
    )


def monthly_punctuality(flights: DataFrame, late_minutes: float = 15) -> DataFrame:
    """On-time share per airline and month among flights with a recorded arrival delay.

    Early arrivals are on time; flights without a date form a group with a NULL month.
    """
    month = F.trunc("FL_DATE", "month").alias("month")
    on_time = F.count_if(F.col("ARR_DELAY") <= late_minutes)
    return flights.where(F.col("ARR_DELAY").isNotNull()).groupBy("AIRLINE", month).agg(
        F.count(F.lit(1)).alias("flights_with_arr_delay"),
        on_time.alias("on_time"),
        (on_time / F.count(F.lit(1))).alias("on_time_share"),
    )


def timetable(flights: DataFrame) -> DataFrame:
    """Planned and actual minutes of each distinct flight, counted on one clock that all airports share.

    The clock times wrap at midnight, so a flight arrives when the clock first shows its
    arrival time after it left. Flights that lack a date, time or delay are left out.
    """
    given = flights.select("FL_DATE", *COLUMNS[1:]).dropna(subset=["FL_DATE", "DEP_TIME", "DEP_DELAY", "ARR_TIME", "ARR_DELAY"]).distinct()
    minutes = {
        "clock": F.round(F.col("DEP_TIME") * 60 - F.col("DEP_DELAY")), "late": F.round("DEP_DELAY"),
        "shown": F.round(F.col("ARR_TIME") * 60), "later": F.round("ARR_DELAY"),
    }
    given = given.select("ORIGIN", "DEST", F.unix_date("FL_DATE").alias("day"), *[m.cast("long").alias(name) for name, m in minutes.items()])
    day = F.lit(24 * 60)
    given = given.withColumn("leaves", F.col("day") * day + F.pmod("clock", day)).withColumn("left", F.col("leaves") + F.col("late"))
    given = given.withColumn("arrived", F.col("left") + F.pmod(F.col("shown") - F.col("left"), day))
    return given.select("ORIGIN", "DEST", "leaves", "left", (F.col("arrived") - F.col("later")).alias("arrives"), "arrived")


def missed_connections(flights: DataFrame, shortest: int = 30, longest: int = 180) -> DataFrame:
    """Per airport: pairs of flights that connect by plan, and those lost because the first came in late.

    A second flight connects if it leaves ``shortest`` to ``longest`` minutes after the
    first arrives and doesn't go back to where the first came from. Both sides are counted
    per minute first and meet in slices of time, so a busy airport is split and
    its pairs of flights are never listed. Pairs back to the origin are counted
    in the same way and taken off.
    """
    table = timetable(flights)
    airports = table.select(F.col("DEST").alias("airport")).distinct()

    def pairs(*ends: str) -> DataFrame:
        """Connecting and missed pairs by airport; flights back to the origin only, if the other end counts too."""
        came = table.select(F.col("DEST").alias("airport"), F.col("ORIGIN").alias("other"), "arrives", "arrived")
        goes = table.select(F.col("ORIGIN").alias("airport"), F.col("DEST").alias("other"), "leaves", "left")
        came = came.groupBy("airport", *ends, "arrives", "arrived").agg(F.count("*").alias("came"))
        goes = goes.groupBy("airport", *ends, "leaves", "left").agg(F.count("*").alias("goes"))
        slice_of = lambda minute: F.floor(minute / longest)
        slices = F.sequence(slice_of(F.col("arrives") + shortest), slice_of(F.col("arrives") + longest))
        met = came.withColumn("slice", F.explode(slices)).join(goes.withColumn("slice", slice_of(F.col("leaves"))), ["airport", *ends, "slice"])
        met = met.where((F.col("leaves") - F.col("arrives")).between(shortest, longest)).withColumn("n", F.col("came") * F.col("goes"))
        missed = F.when(F.col("left") - F.col("arrived") < shortest, F.col("n")).otherwise(0)
        return met.groupBy("airport").agg(F.sum("n").alias("connections"), F.sum(missed).alias("missed"))

    back = pairs("other").select("airport", *[(-F.col(name)).alias(name) for name in ("connections", "missed")])
    sums = pairs().unionByName(back).groupBy("airport").agg(F.sum("connections").alias("connections"), F.sum("missed").alias("missed"))
    found = airports.join(sums, "airport", "left").fillna(0, ["connections", "missed"])
    return found.withColumn("missed_share", ratio("missed", "connections"))


def flights_report(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """Loads and types once (checkpointed to the shared folder), then answers five questions."""
    from cleanlens.session import shared_dir

    shared_dir(spark)
    flights = load_flights(spark, path).checkpoint(eager=True)
    return {
        "early_arrivals": early_arrivals(flights),
        "long_haul_departure": long_haul_departure(flights),
        "long_delay_share": long_delay_share(flights),
        "morning_airtime": morning_airtime(flights),
        "max_delay_on_time_departure": max_delay_on_time_departure(flights),
    }


def _flights(spark, tables_dir):
    return load_flights(spark, table_path(tables_dir, "flight_records"))


def clean_job(spark, tables_dir):
    return _flights(spark, tables_dir)


def early_arrivals_job(spark, tables_dir):
    return early_arrivals(_flights(spark, tables_dir))


def long_haul_departure_job(spark, tables_dir):
    return long_haul_departure(_flights(spark, tables_dir))


def long_delay_share_job(spark, tables_dir):
    return long_delay_share(_flights(spark, tables_dir))


def morning_airtime_job(spark, tables_dir):
    return morning_airtime(_flights(spark, tables_dir))


def max_delay_on_time_departure_job(spark, tables_dir):
    return max_delay_on_time_departure(_flights(spark, tables_dir))


def airline_delays_job(spark, tables_dir):
    return airline_delays(_flights(spark, tables_dir))


def route_delays_job(spark, tables_dir):
    return route_delays(_flights(spark, tables_dir))


def monthly_punctuality_job(spark, tables_dir):
    return monthly_punctuality(_flights(spark, tables_dir))


def missed_connections_job(spark, tables_dir):
    return missed_connections(_flights(spark, tables_dir))


def delay_describe_job(spark, tables_dir):
    return delay_describe(_flights(spark, tables_dir))


# Reference SQL (DuckDB) over a view named flight_records.
def _double(c: str) -> str:
    return f"CASE WHEN isfinite(TRY_CAST({c} AS DOUBLE)) THEN TRY_CAST({c} AS DOUBLE) END"


FLIGHTS_CLEAN_SQL = (
    "SELECT CASE WHEN regexp_full_match(FL_DATE, '\\d{1,2}/\\d{1,2}/\\d{4}') "
    "THEN TRY_CAST(try_strptime(FL_DATE, '%m/%d/%Y') AS DATE) END AS FL_DATE, AIRLINE, ORIGIN, DEST, "
    + ", ".join(f"{_double(c)} AS {c}" for c in MEASURES)
    + " FROM flight_records"
)
_WITH = f"WITH f AS ({FLIGHTS_CLEAN_SQL})\n"

EARLY_ARRIVALS_SQL = _WITH + "SELECT CAST(count_if(ARR_DELAY < 0) AS BIGINT) AS early_flights FROM f"
LONG_DELAY_SHARE_SQL = _WITH + """
SELECT CAST(COUNT(ARR_DELAY) AS BIGINT) AS flights_with_arr_delay,
       CAST(count_if(ARR_DELAY > 60) AS BIGINT) AS long_delays,
       CASE WHEN COUNT(ARR_DELAY) > 0 THEN count_if(ARR_DELAY > 60) / COUNT(ARR_DELAY) END AS share
FROM f
"""
MORNING_AIRTIME_SQL = _WITH + """
SELECT CAST(count_if(DEP_TIME < 9) AS BIGINT) AS morning_flights,
       AVG(AIR_TIME) FILTER (WHERE DEP_TIME < 9) AS avg_air_time
FROM f
"""
MAX_DELAY_ON_TIME_DEPARTURE_SQL = _WITH + """
SELECT CAST(count_if(DEP_DELAY <= 0) AS BIGINT) AS on_time_departures,
       MAX(ARR_DELAY) FILTER (WHERE DEP_DELAY <= 0) AS max_arr_delay
FROM f
"""
DELAY_DESCRIBE_SQL = _WITH + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(COUNT({c}) AS BIGINT) AS count, AVG({c}) AS mean, "
    f"stddev_samp({c}) AS std, MIN({c}) AS min, quantile_cont({c}, 0.25) AS p25, "
    f"quantile_cont({c}, 0.5) AS p50, quantile_cont({c}, 0.75) AS p75, MAX({c}) AS max FROM f"
    for c in ("DEP_DELAY", "ARR_DELAY", "AIR_TIME", "DISTANCE")
)

AIRLINE_DELAYS_SQL = _WITH + """
SELECT AIRLINE, CAST(COUNT(*) AS BIGINT) AS flights, AVG(DEP_DELAY) AS avg_dep_delay, AVG(ARR_DELAY) AS avg_arr_delay,
       CAST(count_if(ARR_DELAY > 15) AS BIGINT) AS late_arrivals,
       CASE WHEN COUNT(ARR_DELAY) > 0 THEN count_if(ARR_DELAY > 15) / COUNT(ARR_DELAY) END AS late_share
FROM f GROUP BY AIRLINE
"""

ROUTE_DELAYS_SQL = _WITH + """
SELECT ORIGIN, DEST, CAST(COUNT(*) AS BIGINT) AS flights, AVG(ARR_DELAY) AS avg_arr_delay,
       count_if(DEP_TIME IS NULL) / COUNT(*) AS cancelled_share
FROM f GROUP BY ORIGIN, DEST
"""

MONTHLY_PUNCTUALITY_SQL = _WITH + """
SELECT AIRLINE, CAST(date_trunc('month', FL_DATE) AS DATE) AS month, CAST(COUNT(*) AS BIGINT) AS flights_with_arr_delay,
       CAST(count_if(ARR_DELAY <= 15) AS BIGINT) AS on_time, count_if(ARR_DELAY <= 15) / COUNT(*) AS on_time_share
FROM f WHERE ARR_DELAY IS NOT NULL GROUP BY 1, 2
"""

# Over a view named timetable, which holds the rows of the function of that name.
MISSED_CONNECTIONS_SQL = """
WITH pairs AS (
  SELECT a.DEST AS airport, b."left" - a.arrived < 30 AS missed
  FROM timetable a JOIN timetable b ON a.DEST = b.ORIGIN AND b.DEST <> a.ORIGIN AND b.leaves - a.arrives BETWEEN 30 AND 180)
SELECT t.airport, count(p.missed) AS connections, count(nullif(p.missed, false)) AS missed, count(nullif(p.missed, false)) / nullif(count(p.missed), 0) AS missed_share
FROM (SELECT DISTINCT DEST AS airport FROM timetable) t LEFT JOIN pairs p USING (airport) GROUP BY t.airport
"""
