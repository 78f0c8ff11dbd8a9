"""One complete daily weather series per location, made from patchy reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cleanlens.functions.scalars import parse_date
from cleanlens.plans.weather import WEATHER_LOAD_SQL, load_weather
from cleanlens.sources.files import table_path

# Measures that change little by little, so that a missing day lies between its neighbours.
STEADY = (
    "MinTemp", "MaxTemp", "Evaporation", "Sunshine", "WindGustSpeed", "WindSpeed9am", "WindSpeed3pm",
    "Humidity9am", "Humidity3pm", "Pressure9am", "Pressure3pm", "Temp9am", "Temp3pm",
)


def on_the_line(before: Column, after: Column, day: Column) -> Column:
    """Value at ``day`` on the straight line between two records (day, value), or that of the only one."""
    share = F.date_diff(day, before["day"]) / F.date_diff(after["day"], before["day"])
    between = before["value"] + (after["value"] - before["value"]) * share
    return F.coalesce(between, before["value"], after["value"])


def daily_series(weather: DataFrame) -> DataFrame:
    """One row per location and day from its first to its last report, with gaps filled in.

    Several rows of one day are averaged. A missing measure lies on the straight line between
    the nearest records before and after it; beyond the first or last record it equals the
    nearest. Rainfall stays missing, since other days don't tell it. ``filled`` counts the
    values of the row that were filled in. Rows without a valid date are left out.
    """
    dated = weather.withColumn("day", parse_date("Date")).where("day is not null")
    # Reports without a location say nothing about each other.
    known = [F.avg(F.when(F.col("Location").isNotNull(), F.col(m))).alias(m) for m in (*STEADY, "Rainfall")]
    reported = dated.groupBy("Location", "day").agg(*known)

    # Only reports are sorted; the missing days up to the next report are added afterwards.
    # The records after a day are those before it in falling order, so both directions keep running values.
    rising, falling = (Window.partitionBy("Location").orderBy(order) for order in (F.col("day"), F.col("day").desc()))
    sides = {"before": rising.rowsBetween(Window.unboundedPreceding, 0), "after": falling.rowsBetween(Window.unboundedPreceding, -1)}
    nearest = {"next": F.lead("day").over(rising)}
    for m in STEADY:
        record = F.when(F.col(m).isNotNull(), F.struct("day", F.col(m).alias("value")))
        nearest |= {f"{side}_{m}": F.last(record, ignorenulls=True).over(window) for side, window in sides.items()}
    days = F.sequence("day", F.coalesce(F.date_sub("next", 1), "day"))
    series = reported.withColumns(nearest).withColumn("at", F.explode(days))

    own = {m: F.when(F.col("at") == F.col("day"), F.col(m)) for m in (*STEADY, "Rainfall")}
    full = [F.coalesce(own[m], on_the_line(F.col(f"before_{m}"), F.col(f"after_{m}"), F.col("at"))).alias(m) for m in STEADY]
    gaps = [own[m].isNull() & (F.col(f"before_{m}").isNotNull() | F.col(f"after_{m}").isNotNull()) for m in STEADY]
    filled = sum((gap.cast("int") for gap in gaps), F.lit(0))
    return series.select("Location", F.col("at").alias("Date"), *full, own["Rainfall"].alias("Rainfall"), filled.alias("filled"))


def daily_series_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_series(load_weather(spark, table_path(tables_dir, "weather_days")))


def _series_sql() -> str:
    """Reference SQL (DuckDB): each gap looks up its neighbours on its own."""
    values, flags = [], []
    for m in STEADY:
        near = "(SELECT {f}(struct_pack(d := b.day, v := b.{m}), b.day) FROM r b WHERE b.Location = s.Location AND b.{m} IS NOT NULL AND b.day {o} s.day)"
        low, high = near.format(f="arg_max", m=m, o="<"), near.format(f="arg_min", m=m, o=">")
        values.append(f"r.{m} AS {m}, {low} AS lo_{m}, {high} AS hi_{m}")
        flags.append(f"CAST({m} IS NULL AND (lo_{m} IS NOT NULL OR hi_{m} IS NOT NULL) AS INTEGER)")
    line = "coalesce({m}, lo_{m}.v + (hi_{m}.v - lo_{m}.v) * (day - lo_{m}.d) / (hi_{m}.d - lo_{m}.d), lo_{m}.v, hi_{m}.v) AS {m}"
    return f"""
WITH w AS ({WEATHER_LOAD_SQL}),
dated AS (SELECT *, TRY_CAST(Date AS DATE) AS day FROM w WHERE regexp_full_match(Date, '\\d{{4}}-\\d{{2}}-\\d{{2}}') AND TRY_CAST(Date AS DATE) IS NOT NULL),
r AS (SELECT Location, day, {", ".join(f"avg({m}) AS {m}" for m in (*STEADY, "Rainfall"))} FROM dated GROUP BY ALL),
s AS (SELECT Location, CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM r GROUP BY Location),
n AS (SELECT s.Location, s.day, r.Rainfall, {", ".join(values)} FROM s LEFT JOIN r ON r.Location = s.Location AND r.day = s.day)
SELECT Location, day AS Date, {", ".join(line.format(m=m) for m in STEADY)}, Rainfall, {" + ".join(flags)} AS filled FROM n
"""


DAILY_SERIES_SQL = _series_sql()
