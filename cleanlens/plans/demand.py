"""Where cabs will be wanted, and where idle ones should go.

Both jobs read the cleaned trips and count them per zone and hour first, so what
is joined afterwards has the size of the zone table times the hours, not of the trips.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cleanlens.functions.scalars import ratio
from cleanlens.plans.taxi_cleaning import TAXI_CLEAN_SQL, clean_trips
from cleanlens.sources.files import read_table, read_zones, table_path

FIRST_DAY, DAYS = date(2023, 12, 4), 28
HISTORY_DAYS, LEVEL_DAYS = 364, 84  # whole weeks, so that every hour of the week occurs equally often
# How many trips it takes before a zone's own habits count as much as those of all zones.
PROFILE_TRIPS, LEVEL_TRIPS = 500.0, 50.0


def hour_of_week(hour_start: Column) -> Column:
    return F.weekday(hour_start) * 24 + F.hour(hour_start)


def zone_demand_forecast(clean: DataFrame, first_day: date = FIRST_DAY, days: int = DAYS) -> DataFrame:
    """Expected and actual pickups per zone and hour, for ``days`` days from ``first_day``.

    A zone's forecast is its level, the trips it has had per week lately, spread over
    the hours of the week as in the year before. Where a zone has few trips, both lean on
    the figures of all zones: the zone's share of the year's trips, and the common weekly
    profile. Only trips picked up before ``first_day`` enter a forecast. Zones without
    such a trip have no rows.
    """
    start = F.lit(first_day).cast("timestamp_ntz")
    hourly = clean.where("pulocationid is not null and tpep_pickup_datetime is not null")
    hour_start = F.date_trunc("HOUR", "tpep_pickup_datetime").cast("timestamp_ntz").alias("hour_start")
    hourly = hourly.groupBy("pulocationid", hour_start).agg(F.count("*").alias("trips"))

    def trips_since(days_before: int) -> Column:
        since = F.lit(first_day - timedelta(days=days_before)).cast("timestamp_ntz")
        return F.coalesce(F.sum(F.when(F.col("hour_start") >= since, F.col("trips"))), F.lit(0))

    slots = hourly.where(F.col("hour_start") < start).groupBy("pulocationid", hour_of_week(F.col("hour_start")).alias("slot"))
    slots = slots.agg(trips_since(HISTORY_DAYS).alias("year"), trips_since(LEVEL_DAYS).alias("lately"))
    # One row per zone, then one per hour of the week: windows over all of them stay small.
    everywhere = Window.partitionBy()
    zones = slots.groupBy("pulocationid").agg(F.sum("year").alias("zone_year"), F.sum("lately").alias("zone_lately"))
    usual = F.sum("zone_lately").over(everywhere) * ratio("zone_year", F.sum("zone_year").over(everywhere))
    zones = zones.withColumn("usual", F.coalesce(usual, F.lit(0.0)))
    level = F.col("usual") * (F.col("zone_lately") + LEVEL_TRIPS) / (F.col("usual") + LEVEL_TRIPS)
    zones = zones.select("pulocationid", "zone_year", (level * 7 / LEVEL_DAYS).alias("weekly"))
    common = slots.groupBy("slot").agg(F.sum("year").alias("slot_year"))
    common = common.select("slot", ratio("slot_year", F.sum("slot_year").over(everywhere)).alias("common"))

    last = F.lit(first_day + timedelta(days=days)).cast("timestamp_ntz") - F.expr("INTERVAL 1 HOUR")
    hours = zones.withColumn("hour_start", F.explode(F.sequence(start, last, F.expr("INTERVAL 1 HOUR"))))
    hours = hours.withColumn("slot", hour_of_week(F.col("hour_start")))
    hours = hours.join(common, "slot", "left").join(slots.drop("lately"), ["pulocationid", "slot"], "left")
    actual = hourly.where(F.col("hour_start").between(start, last))
    hours = hours.join(actual, ["pulocationid", "hour_start"], "left")
    share = (F.coalesce("year", F.lit(0)) + PROFILE_TRIPS * F.coalesce("common", F.lit(0.0))) / (F.col("zone_year") + PROFILE_TRIPS)
    return hours.select(
        "pulocationid", "hour_start", F.coalesce("trips", F.lit(0)).alias("trips"), (F.col("weekly") * share).alias("forecast")
    )


def zone_places(zones: DataFrame) -> DataFrame:
    """Area centroid (x, y) of the shape in each row of the zone table, as location_id, x, y.

    ``geometry`` is WKT. All parts of a multipolygon count together, and holes count
    against their part. Rows with another or no shape, or one without area, are left out.
    """
    text = F.regexp_replace(F.upper("geometry"), r"\s+", " ")
    inner = F.regexp_extract(text, r"^ ?(?:MULTI)?POLYGON(?: ?[ZM]+)? ?(\(.*\)) ?$", 1)
    parts = F.split(inner, r"\) ?\) ?, ?\( ?\(")
    rings = zones.select(F.col("LocationID").cast("int").alias("location_id"), F.xxhash64("geometry").alias("shape"), F.explode(parts).alias("part"))
    rings = rings.select("location_id", "shape", F.posexplode(F.split("part", r"\) ?, ?\(")).alias("ring", "points"))
    points = F.transform(F.split(F.translate("points", "()", ""), ","), lambda p: F.transform(F.slice(F.split(F.trim(p), " "), 1, 2), lambda v: v.try_cast("double")))
    rings = rings.select("location_id", "shape", "ring", points.alias("points"))

    # Twice the signed area and its moments, from the ring's first point on, which keeps the digits.
    def from_first(p: Column, axis: int) -> Column:
        return p[axis] - F.col("points")[0][axis]

    def add(sums: Column, i: Column) -> Column:
        a, b = F.col("points")[i - 1], F.col("points")[i]
        ax, ay, bx, by = from_first(a, 0), from_first(a, 1), from_first(b, 0), from_first(b, 1)
        cross = ax * by - bx * ay
        return F.struct((sums["area"] + cross).alias("area"), (sums["x"] + (ax + bx) * cross).alias("x"), (sums["y"] + (ay + by) * cross).alias("y"))

    zero = F.struct(*[F.lit(0.0).alias(name) for name in ("area", "x", "y")])
    rings = rings.where("size(points) > 2").withColumn("sums", F.aggregate(F.sequence(F.lit(1), F.size("points") - 1), zero, add))
    weight = F.abs("sums.area") * F.when(F.col("ring") == 0, 1).otherwise(-1)
    centre = {axis: F.col("points")[0][k] + F.col(f"sums.{axis}") / (3 * F.col("sums.area")) for k, axis in enumerate("xy")}
    rings = rings.where("sums.area != 0").select("location_id", "shape", weight.alias("weight"), *[c.alias(axis) for axis, c in centre.items()])
    places = rings.groupBy("location_id", "shape").agg(
        F.sum("weight").alias("area"), *[F.try_divide(F.sum(F.col("weight") * F.col(axis)), F.sum("weight")).alias(axis) for axis in "xy"]
    )
    return places.where("area > 0").select("location_id", "x", "y")


def repositioning_plan(clean: DataFrame, zones: DataFrame) -> DataFrame:
    """For each zone that gains cabs in an hour, the nearest zone that loses cabs in it.

    One row per day type, hour and zone with more dropoffs than pickups; pickups and
    dropoffs each count at their own time. Ties go to the smallest zone id. Zones
    are compared within a day type and hour, at most one zone table with itself.
    """
    sides = F.array(
        F.struct(F.col("tpep_pickup_datetime").alias("at"), F.col("pulocationid").alias("location_id"), F.lit(-1).alias("cabs")),
        F.struct(F.col("tpep_dropoff_datetime").alias("at"), F.col("dolocationid").alias("location_id"), F.lit(1).alias("cabs")),
    )
    day_type = F.when(F.weekday("at") >= 5, "Weekend").otherwise("Weekday").alias("day_type")
    gains = clean.select(F.inline(sides)).groupBy(day_type, F.hour("at").alias("hour"), "location_id").agg(F.sum("cabs").alias("gain"))
    # A zone with several shapes has several places here; the closest one counts.
    placed = gains.join(F.broadcast(zone_places(zones)), "location_id")
    wanting = placed.where("gain < 0").select(
        "day_type", "hour", F.col("location_id").alias("to"), (-F.col("gain")).alias("needed"), F.col("x").alias("to_x"), F.col("y").alias("to_y")
    )
    pairs = placed.where("gain > 0").join(wanting, ["day_type", "hour"], "left")
    distance = F.sqrt(F.pow(F.col("x") - F.col("to_x"), 2) + F.pow(F.col("y") - F.col("to_y"), 2))
    nearest = F.min(F.when(F.col("to").isNotNull(), F.struct(distance.alias("distance"), "to", "needed")))
    plan = pairs.groupBy("day_type", "hour", "location_id").agg(F.first("gain").alias("idle_cabs"), nearest.alias("nearest"))
    return plan.select(
        "day_type", "hour", "location_id", "idle_cabs", F.col("nearest.to").alias("to_location_id"),
        F.col("nearest.needed").alias("cabs_needed"), "nearest.distance",
    )


def fleet_allocation(clean: DataFrame) -> DataFrame:
    """Cabs that each zone must hold at the start of each date, so that every pickup finds one.

    Cabs move only with passengers: a trip takes one at its pickup and leaves one at its
    dropoff, each counted on the date of its own time; at the same instant dropoffs come
    first. The cabs needed are the largest lead that pickups ever have over dropoffs.
    Moves are summed per instant, then put in order within each hour and after that hour
    by hour, so a busy zone never sorts its trips.
    """
    moves = F.array(
        F.struct(F.col("pulocationid").alias("location_id"), F.col("tpep_pickup_datetime").alias("at"), F.lit(1).alias("out"), F.lit(0).alias("back")),
        F.struct(F.col("dolocationid").alias("location_id"), F.col("tpep_dropoff_datetime").alias("at"), F.lit(0).alias("out"), F.lit(1).alias("back")),
    )
    instants = clean.select(F.inline(moves)).groupBy("location_id", "at").agg(F.sum("out").alias("out"), F.sum("back").alias("back"))
    instants = instants.withColumn("date", F.to_date("at")).withColumn("hour", F.hour("at"))
    lead = F.sum(F.col("out") - F.col("back"))
    hours = instants.withColumn("lead", lead.over(Window.partitionBy("location_id", "date", "hour").orderBy("at")))
    hours = hours.groupBy("location_id", "date", "hour").agg(F.sum("out").alias("out"), F.sum("back").alias("back"), F.max("lead").alias("lead"))
    earlier = Window.partitionBy("location_id", "date").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.withColumn("lead", F.col("lead") + F.coalesce(lead.over(earlier), F.lit(0)))
    days = hours.groupBy("date", "location_id").agg(
        F.sum("out").alias("pickups"), F.sum("back").alias("dropoffs"), F.greatest(F.max("lead"), F.lit(0)).alias("cabs_at_start")
    )
    return days.withColumn("cabs_at_end", F.col("cabs_at_start") + F.col("dropoffs") - F.col("pickups"))


def zone_demand_forecast_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zone_demand_forecast(clean_trips(read_table(spark, tables_dir, "taxi_trips")))


def repositioning_plan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repositioning_plan(clean_trips(read_table(spark, tables_dir, "taxi_trips")), read_zones(spark, table_path(tables_dir, "taxi_zones")))


def fleet_allocation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fleet_allocation(clean_trips(read_table(spark, tables_dir, "taxi_trips")))


# Reference SQL (DuckDB) over a view named taxi_trips: one running sum over all single moves of a zone and date.
FLEET_ALLOCATION_SQL = f"""
WITH clean AS ({TAXI_CLEAN_SQL}),
moves AS (
  SELECT pulocationid AS location_id, tpep_pickup_datetime AS t, 1 AS step FROM clean
  UNION ALL SELECT dolocationid, tpep_dropoff_datetime, -1 FROM clean),
leads AS (
  SELECT *, CAST(t AS DATE) AS date,
         sum(step) OVER (PARTITION BY location_id, CAST(t AS DATE) ORDER BY t, step ROWS UNBOUNDED PRECEDING) AS lead FROM moves)
SELECT date, location_id, count_if(step = 1) AS pickups, count_if(step = -1) AS dropoffs,
       greatest(max(lead), 0) AS cabs_at_start, greatest(max(lead), 0) - sum(step) AS cabs_at_end
FROM leads GROUP BY date, location_id
"""
