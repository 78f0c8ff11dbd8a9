"""Daily weather analyses.

Input: one row per station and day, every column text as read from CSV, with
'NA' and similar tokens for missing values. Loading turns the tokens into NULL
and types the measures; repeated rows are kept and counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cleanlens.functions.scalars import parse_date
from cleanlens.operators.profiling import null_profile
from cleanlens.sources.files import MISSING_TOKENS, clean_text_table, read_text_or_parquet, table_path

DOUBLE_COLUMNS = (
    "MinTemp", "MaxTemp", "Rainfall", "Evaporation", "Sunshine", "WindGustSpeed",
    "WindSpeed9am", "WindSpeed3pm", "Humidity9am", "Humidity3pm", "Pressure9am",
    "Pressure3pm", "Temp9am", "Temp3pm",
)
INT_COLUMNS = ("Cloud9am", "Cloud3pm")
COLUMNS = (
    "Date", "Location", "MinTemp", "MaxTemp", "Rainfall", "Evaporation", "Sunshine",
    "WindGustDir", "WindGustSpeed", "WindDir9am", "WindDir3pm", "WindSpeed9am",
    "WindSpeed3pm", "Humidity9am", "Humidity3pm", "Pressure9am", "Pressure3pm",
    "Cloud9am", "Cloud3pm", "Temp9am", "Temp3pm", "RainToday", "RainTomorrow",
)


def type_weather(raw: DataFrame) -> DataFrame:
    """Missing-value tokens become NULL; measures become double, cloud cover int."""
    types = {c: "double" for c in DOUBLE_COLUMNS} | {c: "int" for c in INT_COLUMNS}
    as_text = raw.select(*[F.col(c).cast("string").alias(c) for c in COLUMNS])
    return clean_text_table(as_text, types)


def load_weather(spark: SparkSession, path: str) -> DataFrame:
    """Weather from a headed CSV (by extension) or a Parquet table of text columns."""
    return type_weather(read_text_or_parquet(spark, path))


def rain_tomorrow_days(weather: DataFrame) -> DataFrame:
    """Rows whose RainTomorrow is exactly 'Yes'."""
    return weather.agg(F.count_if(F.col("RainTomorrow") == "Yes").alias("rain_tomorrow_days"))


def dry_day_sunshine(weather: DataFrame) -> DataFrame:
    """Mean sunshine over rows with no rainfall."""
    return weather.agg(F.avg(F.when(F.col("Rainfall") == 0, F.col("Sunshine"))).alias("avg_sunshine"))


def max_temp_3pm(weather: DataFrame) -> DataFrame:
    """The highest 3 pm temperature."""
    return weather.agg(F.max("Temp3pm").alias("max_temp3pm"))


def humidity_before_rain(weather: DataFrame) -> DataFrame:
    """Mean 3 pm humidity on days followed by rain."""
    return weather.agg(
        F.avg(F.when(F.col("RainTomorrow") == "Yes", F.col("Humidity3pm"))).alias("avg_humidity3pm")
    )


def cloudy_wind(weather: DataFrame, threshold: int = 5) -> DataFrame:
    """Most frequent 9 am wind direction when Cloud9am > threshold (smallest text on ties)."""
    counts = (
        weather.filter((F.col("Cloud9am") > threshold) & F.col("WindDir9am").isNotNull())
        .groupBy("WindDir9am")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return counts.agg(
        F.min_by(F.col("WindDir9am"), F.struct(-F.col("n"), F.col("WindDir9am"))).alias("wind_dir_9am"),
        F.max("n").alias("days"),
    )


def location_rainfall(weather: DataFrame) -> DataFrame:
    """Per location: days observed, rainy days (RainToday 'Yes'), mean and total rainfall."""
    return weather.groupBy("Location").agg(
        F.count(F.lit(1)).alias("days"),
        F.count_if(F.col("RainToday") == "Yes").alias("rain_days"),
        F.avg("Rainfall").alias("avg_rainfall"),
        F.sum("Rainfall").alias("total_rainfall"),
    )


def rain_spells(weather: DataFrame) -> DataFrame:
    """The longest unbroken run of wet and of dry days at each location, the earliest on ties.

    A day is wet if any of its rows reports rain, else dry if any reports none. Days
    without such a report end a run, as do days without a row.
    """
    days = weather.select("Location", parse_date("Date").alias("day"), "RainToday").where("day is not null and RainToday in ('Yes', 'No')")
    # 'Yes' is the larger text. From here on there is one row per location and day.
    days = days.groupBy("Location", "day").agg(F.max("RainToday").alias("rain"))
    days = days.withColumn("kind", F.when(F.col("rain") == "Yes", "wet").otherwise("dry"))
    place = F.row_number().over(Window.partitionBy("Location", "kind").orderBy("day"))
    runs = days.withColumn("run", F.date_sub("day", place))  # equal for days in a row
    runs = runs.groupBy("Location", "kind", "run").agg(F.count("*").cast("int").alias("days"), F.min("day").alias("first_day"), F.max("day").alias("last_day"))
    longest = F.max_by(F.struct("days", "first_day", "last_day"), F.struct("days", -F.unix_date("first_day"))).alias("longest")
    return runs.groupBy("Location", "kind").agg(longest).select("Location", "kind", "longest.*")


def weather_null_profile(weather: DataFrame) -> DataFrame:
    """NULL count and percentage of every column after token handling, ranked."""
    return null_profile(weather).select("column_name", "null_count", "null_pct", F.col("rank").cast("int"))


def weather_report(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """Loads the weather once and answers the five weather questions."""
    weather = load_weather(spark, path)
    return {
        "rain_tomorrow_days": rain_tomorrow_days(weather),
        "dry_day_sunshine": dry_day_sunshine(weather),
        "max_temp_3pm": max_temp_3pm(weather),
        "humidity_before_rain": humidity_before_rain(weather),
        "cloudy_wind": cloudy_wind(weather),
    }


def _weather(spark, tables_dir):
    return load_weather(spark, table_path(tables_dir, "weather_days"))


def load_job(spark, tables_dir):
    return _weather(spark, tables_dir)


def rain_tomorrow_days_job(spark, tables_dir):
    return rain_tomorrow_days(_weather(spark, tables_dir))


def dry_day_sunshine_job(spark, tables_dir):
    return dry_day_sunshine(_weather(spark, tables_dir))


def max_temp_3pm_job(spark, tables_dir):
    return max_temp_3pm(_weather(spark, tables_dir))


def humidity_before_rain_job(spark, tables_dir):
    return humidity_before_rain(_weather(spark, tables_dir))


def cloudy_wind_job(spark, tables_dir):
    return cloudy_wind(_weather(spark, tables_dir))


def rain_spells_job(spark, tables_dir):
    return rain_spells(_weather(spark, tables_dir))


def location_rainfall_job(spark, tables_dir):
    return location_rainfall(_weather(spark, tables_dir))


def null_profile_job(spark, tables_dir):
    return weather_null_profile(_weather(spark, tables_dir))


# Reference SQL (DuckDB) over a view named weather_days.
def _typed_sql() -> str:
    tokens = ", ".join(f"'{t}'" for t in MISSING_TOKENS)
    parts = []
    for c in COLUMNS:
        text = f"CASE WHEN {c} IN ({tokens}) THEN NULL ELSE {c} END"
        if c in DOUBLE_COLUMNS:
            expr = f"CASE WHEN isnan(TRY_CAST({text} AS DOUBLE)) THEN NULL ELSE TRY_CAST({text} AS DOUBLE) END"
        elif c in INT_COLUMNS:
            expr = f"TRY_CAST(trunc(TRY_CAST({text} AS DOUBLE)) AS INTEGER)"
        else:
            expr = text
        parts.append(f"{expr} AS {c}")
    return "SELECT " + ",\n       ".join(parts) + "\nFROM weather_days"


WEATHER_LOAD_SQL = _typed_sql()
_WITH = f"WITH w AS ({WEATHER_LOAD_SQL})\n"

RAIN_TOMORROW_DAYS_SQL = _WITH + "SELECT CAST(count_if(RainTomorrow = 'Yes') AS BIGINT) AS rain_tomorrow_days FROM w"
DRY_DAY_SUNSHINE_SQL = _WITH + "SELECT AVG(Sunshine) FILTER (WHERE Rainfall = 0) AS avg_sunshine FROM w"
MAX_TEMP_3PM_SQL = _WITH + "SELECT MAX(Temp3pm) AS max_temp3pm FROM w"
HUMIDITY_BEFORE_RAIN_SQL = _WITH + "SELECT AVG(Humidity3pm) FILTER (WHERE RainTomorrow = 'Yes') AS avg_humidity3pm FROM w"
CLOUDY_WIND_SQL = _WITH + """
SELECT d.wind_dir_9am, d.days FROM (SELECT 1 AS one) o LEFT JOIN (
  SELECT WindDir9am AS wind_dir_9am, CAST(COUNT(*) AS BIGINT) AS days
  FROM w WHERE Cloud9am > 5 AND WindDir9am IS NOT NULL
  GROUP BY WindDir9am ORDER BY days DESC, wind_dir_9am ASC LIMIT 1) d ON TRUE
"""
WEATHER_NULL_PROFILE_SQL = _WITH + (
    "SELECT column_name, null_count, null_pct, "
    "CAST(row_number() OVER (ORDER BY null_count DESC, column_name ASC) AS INTEGER) AS rank FROM (\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, CAST(count_if({c} IS NULL) AS BIGINT) AS null_count, "
        f"100.0 * count_if({c} IS NULL) / COUNT(*) AS null_pct FROM w"
        for c in COLUMNS
    )
    + ")"
)

LOCATION_RAINFALL_SQL = _WITH + """
SELECT Location, CAST(COUNT(*) AS BIGINT) AS days, CAST(count_if(RainToday = 'Yes') AS BIGINT) AS rain_days,
       AVG(Rainfall) AS avg_rainfall, SUM(Rainfall) AS total_rainfall
FROM w GROUP BY Location
"""

RAIN_SPELLS_SQL = """
WITH days AS (
  SELECT Location, TRY_CAST(Date AS DATE) AS day, CASE WHEN max(RainToday) = 'Yes' THEN 'wet' ELSE 'dry' END AS kind
  FROM weather_days
  WHERE regexp_full_match(Date, '\\d{4}-\\d{2}-\\d{2}') AND TRY_CAST(Date AS DATE) IS NOT NULL AND RainToday IN ('Yes', 'No')
  GROUP BY ALL),
firsts AS (
  SELECT a.* FROM days a LEFT JOIN days b ON a.Location = b.Location AND a.kind = b.kind AND b.day = a.day - 1 WHERE b.day IS NULL),
lasts AS (
  SELECT a.* FROM days a LEFT JOIN days b ON a.Location = b.Location AND a.kind = b.kind AND b.day = a.day + 1 WHERE b.day IS NULL),
runs AS (
  SELECT f.Location, f.kind, f.day AS first_day, min(l.day) AS last_day
  FROM firsts f JOIN lasts l ON f.Location = l.Location AND f.kind = l.kind AND l.day >= f.day GROUP BY ALL)
SELECT Location, kind, CAST(last_day - first_day + 1 AS INTEGER) AS days, first_day, last_day
FROM runs QUALIFY row_number() OVER (PARTITION BY Location, kind ORDER BY last_day - first_day DESC, first_day) = 1
"""
