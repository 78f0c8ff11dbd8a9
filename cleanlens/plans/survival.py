"""How patients fare: chances of survival, and how long treatments last.

Both read the cleaned patient records of ``patients.clean_patients``.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cleanlens.functions.scalars import days_between
from cleanlens.plans.patients import load_patients
from cleanlens.session import shared_dir
from cleanlens.sources.files import table_path

FOLDS = 5
FEATURES = 1024  # hashed values that the model tells apart
LABELS = (
    "gender", "country", "cancer_stage", "family_history", "smoking_status", "hypertension",
    "asthma", "cirrhosis", "other_cancer", "treatment_type",
)
BANDS = {"age": 10, "bmi": 5, "cholesterol_level": 40}  # numbers count by bands of this width


def described(patients: DataFrame) -> Column:
    """What a record says apart from its id, its outcome and its dates, as texts like ``age=6``; a missing value says so."""
    parts = {name: F.col(name) for name in LABELS} | {name: F.floor(F.col(name) / width) for name, width in BANDS.items()}
    return F.array(*[F.concat(F.lit(f"{name}="), F.coalesce(c.cast("string"), F.lit(""))) for name, c in parts.items()])


def survival_model(patients: DataFrame, folds: int = FOLDS) -> DataFrame:
    """Chance of survival of every patient with a known outcome, as id, survived and survival_probability.

    The ids are dealt into folds. Each fold is estimated by a logistic regression fitted
    on the others, so no estimate comes from a model that saw a record of the same id.
    The penalty drops values that tell little. Where the other folds hold one outcome
    only, or none, the estimate is that outcome or one half.
    """
    shared_dir(patients.sparkSession)
    known = patients.where("survived in (0, 1)").withColumn("said", described(patients))
    known = known.select("id", "survived", F.pmod(F.xxhash64("id"), F.lit(folds)).alias("fold"), "said")
    known = HashingTF(numFeatures=FEATURES, binary=True, inputCol="said", outputCol="features").transform(known).drop("said")
    # Every fit reads the table some dozen times; afterwards the checkpoint serves.
    known = known.checkpoint()
    cached = known.persist()
    counts = {row["fold"]: (row["n"], row["ones"]) for row in cached.groupBy("fold").agg(F.count("*").alias("n"), F.sum("survived").alias("ones")).collect()}

    def estimates(fold: int) -> DataFrame:
        n, ones = (sum(counts[other][k] for other in counts if other != fold) for k in (0, 1))
        chance = F.lit(ones / n if n else 0.5)
        rest = known.where(F.col("fold") == fold)
        if 0 < ones < n:
            fitter = LogisticRegression(labelCol="survived", regParam=0.01, elasticNetParam=0.9, tol=1e-9, maxIter=100)
            rest, chance = fitter.fit(cached.where(F.col("fold") != fold)).transform(rest), vector_to_array("probability")[1]
        return rest.select("id", "survived", chance.alias("survival_probability"))

    with ThreadPoolExecutor(folds) as pool:
        found = list(pool.map(estimates, sorted(counts) or [0]))
    cached.unpersist()
    return reduce(DataFrame.unionAll, found)


def treatment_curve(patients: DataFrame) -> DataFrame:
    """Per treatment type, the share still under treatment after each number of days on which a treatment ended.

    The product-limit estimate: a treatment without an end date counts as at risk up to the
    latest date on record, then drops out without having ended. Treatments that end before
    their diagnosis are left out. The windows run over one row per type and number of days.
    """
    spans = patients.groupBy("treatment_type", "diagnosis_date", "end_treatment_date").agg(F.count("*").alias("n"))
    latest = spans.agg(F.max(F.greatest("diagnosis_date", "end_treatment_date")).alias("latest"))
    lasted = days_between("diagnosis_date", F.coalesce("end_treatment_date", "latest"))
    spans = spans.crossJoin(F.broadcast(latest)).withColumn("days", lasted).where("days >= 0")
    ended = F.coalesce(F.sum(F.when(F.col("end_treatment_date").isNotNull(), F.col("n"))), F.lit(0))
    per_day = spans.groupBy("treatment_type", "days").agg(F.sum("n").alias("n"), ended.alias("ended"))
    along = Window.partitionBy("treatment_type").orderBy("days")
    at_risk = F.sum("n").over(along.rowsBetween(0, Window.unboundedFollowing))
    ends = per_day.withColumn("at_risk", at_risk).where("ended > 0")
    still = F.product(1 - F.col("ended") / F.col("at_risk")).over(along.rowsBetween(Window.unboundedPreceding, 0))
    return ends.select("treatment_type", "days", "at_risk", "ended", still.alias("still_treated"))


def survival_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return survival_model(load_patients(spark, table_path(tables_dir, "patient_records")))


def treatment_curve_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return treatment_curve(load_patients(spark, table_path(tables_dir, "patient_records")))


# Reference SQL (DuckDB) for ``treatment_curve`` over a view named patients with the cleaned records.
TREATMENT_CURVE_SQL = """
WITH latest AS (SELECT max(greatest(diagnosis_date, end_treatment_date)) AS latest FROM patients),
spans AS (
  SELECT treatment_type, coalesce(end_treatment_date, latest) - diagnosis_date AS days, end_treatment_date IS NOT NULL AS ended
  FROM patients, latest WHERE coalesce(end_treatment_date, latest) >= diagnosis_date),
ends AS (SELECT treatment_type, days, count(*) AS ended FROM spans WHERE ended GROUP BY ALL),
risk AS (
  SELECT e.*, (SELECT count(*) FROM spans s WHERE s.treatment_type IS NOT DISTINCT FROM e.treatment_type AND s.days >= e.days) AS at_risk
  FROM ends e)
SELECT treatment_type, CAST(days AS INTEGER) AS days, at_risk, ended,
       product(1 - ended / at_risk) OVER (PARTITION BY treatment_type ORDER BY days) AS still_treated
FROM risk
"""
