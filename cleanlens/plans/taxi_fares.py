"""Trips whose fare doesn't fit what was driven."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cleanlens.operators.cleaning import broadcast_if_few
from cleanlens.plans.taxi_cleaning import clean_trips, paid_trips
from cleanlens.sources.files import read_table

RATE, ZONE = "ratecodeid", "pulocationid"
X, Z, Y = "trip_distance", "trip_duration", "fare_amount"
COLUMNS = ("tpep_pickup_datetime", "tpep_dropoff_datetime", ZONE, "dolocationid", RATE, X, Z, Y)
NEARLY_ALIKE = 1e-10  # distance and duration that vary together to this degree count as one measure


def fare_models(paid: DataFrame) -> DataFrame:
    """Least-squares fit of the fare by distance and duration, with one constant per pickup zone, for each rate code.

    One row per rate code and zone: the zone's means, the slopes that its rate code has
    everywhere, and ``squares``, the squared errors of all trips of the rate code. Taking
    the zone's means off every value removes the constants, so sums of squares and products
    per zone are all that the fit needs; they are added up before they are shuffled.
    """
    names = {"xx": (X, X), "xz": (X, Z), "zz": (Z, Z), "xy": (X, Y), "zy": (Z, Y), "yy": (Y, Y)}
    sums = [(F.covar_pop(a, b) * F.count("*")).alias(name) for name, (a, b) in names.items()]
    zones = paid.groupBy(RATE, ZONE).agg(F.count("*").alias("n"), F.avg(X).alias("mean_x"), F.avg(Z).alias("mean_z"), F.avg(Y).alias("mean_y"), *sums)
    rates = zones.groupBy(F.col(RATE).alias("rate")).agg(F.sum("n").alias("trips"), *[F.sum(name).alias(name) for name in names])
    xx, xz, zz, xy, zy = (F.col(name) for name in ("xx", "xz", "zz", "xy", "zy"))
    both = xx * zz - xz * xz
    # Where one measure says all that the other does, or doesn't vary, the distance alone or the duration alone fits as well.
    apart = both > NEARLY_ALIKE * xx * zz
    by_x = F.when(apart, F.try_divide(xy * zz - zy * xz, both)).when(xx > 0, F.try_divide(xy, xx)).otherwise(0.0)
    by_z = F.when(apart, F.try_divide(zy * xx - xy * xz, both)).when(xx > 0, 0.0).otherwise(F.coalesce(F.try_divide(zy, zz), F.lit(0.0)))
    rates = rates.withColumn("by_x", by_x).withColumn("by_z", by_z)
    squares = F.greatest(F.col("yy") - F.col("by_x") * xy - F.col("by_z") * zy, F.lit(0.0))
    rates = rates.select("rate", "trips", "by_x", "by_z", squares.alias("squares"))
    return zones.drop(*names, "n").join(rates, F.col(RATE).eqNullSafe(F.col("rate")))


def fare_anomalies(paid: DataFrame, times: float = 3.0) -> DataFrame:
    """Trips whose fare is off by more than ``times`` the typical error, the root mean square over all trips.

    Repeated trips count as often as they stand there. A trip without another of its rate
    code and zone is fitted exactly.
    """
    models = fare_models(paid).persist()  # one row per rate code and zone, used twice
    overall = models.select("rate", "trips", "squares").distinct().agg(F.sqrt(F.try_divide(F.sum("squares"), F.sum("trips"))).alias("typical"))
    models = models.withColumnRenamed(ZONE, "zone").drop(RATE, "trips", "squares").crossJoin(F.broadcast(overall))
    trips = paid.select(*COLUMNS).join(broadcast_if_few(models), F.col(RATE).eqNullSafe(F.col("rate")) & F.col(ZONE).eqNullSafe(F.col("zone")))
    expected = F.col("mean_y") + F.col("by_x") * (F.col(X) - F.col("mean_x")) + F.col("by_z") * (F.col(Z) - F.col("mean_z"))
    trips = trips.withColumn("expected_fare", expected)
    return trips.where(F.abs(F.col(Y) - F.col("expected_fare")) > times * F.col("typical")).select(*COLUMNS, "expected_fare")


def fare_anomalies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fare_anomalies(paid_trips(clean_trips(read_table(spark, tables_dir, "taxi_trips"))))
