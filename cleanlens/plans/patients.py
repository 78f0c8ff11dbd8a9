"""Lung-cancer patient cohort analyses.

Input: patient records, every column text as read from CSV. Cleaning removes
rows equal in every raw column first (exact text), then types numbers and
dates; unreadable text becomes NULL. Ids may still repeat across different
rows afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cleanlens.functions.scalars import days_between, parse_date, parse_number, round_half_up, to_int_lenient, yes_no_flag
from cleanlens.operators.profiling import null_profile
from cleanlens.operators.ranking import top_k
from cleanlens.sources.files import read_text_or_parquet, table_path

INT_COLUMNS = ("id", "cholesterol_level", "hypertension", "asthma", "cirrhosis", "other_cancer", "survived")
DOUBLE_COLUMNS = ("age", "bmi")
DATE_COLUMNS = ("diagnosis_date", "end_treatment_date")
COLUMNS = (
    "id", "age", "gender", "country", "diagnosis_date", "cancer_stage", "family_history",
    "smoking_status", "bmi", "cholesterol_level", "hypertension", "asthma", "cirrhosis",
    "other_cancer", "treatment_type", "end_treatment_date", "survived",
)


def clean_patients(raw: DataFrame) -> DataFrame:
    """Deduplicate the raw text rows, then type the columns."""
    text = raw.select(*[F.col(c).cast("string").alias(c) for c in COLUMNS]).dropDuplicates()
    typed = {}
    for c in COLUMNS:
        if c in INT_COLUMNS:
            typed[c] = to_int_lenient(c)
        elif c in DOUBLE_COLUMNS:
            typed[c] = parse_number(c)
        elif c in DATE_COLUMNS:
            typed[c] = parse_date(c, "yyyy-MM-dd")
        elif c == "family_history":
            typed[c] = yes_no_flag(c)
        else:
            typed[c] = F.col(c)
    return text.select(*[typed[c].alias(c) for c in COLUMNS])


def load_patients(spark: SparkSession, path: str) -> DataFrame:
    """Patient records from a CSV (every column text) or Parquet table, cleaned."""
    return clean_patients(read_text_or_parquet(spark, path))


def treatment_duration(patients: DataFrame) -> DataFrame:
    """Mean signed days from diagnosis to end of treatment per treatment type, longest first."""
    per_type = patients.groupBy("treatment_type").agg(
        F.avg(days_between("diagnosis_date", "end_treatment_date")).alias("avg_treatment_duration_days")
    )
    # One row per treatment type: a small, aggregated table.
    w = Window.orderBy(F.col("avg_treatment_duration_days").desc_nulls_last(), F.col("treatment_type").asc_nulls_last())
    return per_type.withColumn("rank", F.row_number().over(w).cast("int"))


def survival_by_smoking(patients: DataFrame) -> DataFrame:
    """Patients and survival rate per smoking status, ranked by rate."""
    per_status = patients.groupBy("smoking_status").agg(
        F.count(F.lit(1)).alias("patients"),
        F.avg("survived").alias("survival_rate"),
    )
    w = Window.orderBy(F.col("survival_rate").desc_nulls_last(), F.col("smoking_status").asc_nulls_last())
    return per_status.withColumn("rank", F.row_number().over(w).cast("int"))


def best_survival_group(patients: DataFrame) -> DataFrame:
    """The smoking status ranked first by survival rate."""
    return survival_by_smoking(patients).filter(F.col("rank") == 1).select("smoking_status", "survival_rate")


def stage_iv_countries(patients: DataFrame, n: int = 3) -> DataFrame:
    """Countries with the highest rounded share of Stage IV diagnoses."""
    per_country = patients.groupBy("country").agg(
        F.count(F.lit(1)).alias("total_patients"),
        F.count_if(F.col("cancer_stage") == "Stage IV").alias("stage_iv_patients"),
    ).withColumn(
        "stage_iv_pct",
        round_half_up(F.col("stage_iv_patients") * F.lit(100.0) / F.col("total_patients"), 2),
    )
    order = [
        F.col("stage_iv_pct").desc_nulls_last(),
        F.col("stage_iv_patients").desc(),
        F.col("country").asc_nulls_last(),
    ]
    ranked = top_k(per_country, order, n)
    return ranked.select(F.col("rank").cast("int"), "country", "total_patients", "stage_iv_patients", "stage_iv_pct")


def high_risk_survivors(patients: DataFrame) -> DataFrame:
    """Size, mean age and hypertension percentage of the high-risk surviving cohort."""
    cohort = (
        (F.col("gender") == "Male")
        & F.col("cancer_stage").isin("Stage III", "Stage IV")
        & (F.col("family_history") == 1)
        & (F.col("smoking_status") == "Current Smoker")
        & (F.col("bmi") > 30)
        & (F.col("survived") == 1)
    )
    return patients.filter(F.coalesce(cohort, F.lit(False))).agg(
        F.count(F.lit(1)).alias("cohort_size"),
        F.avg("age").alias("average_age"),
        (F.avg("hypertension") * F.lit(100.0)).alias("hypertension_pct"),
    )


def survival_by_stage_and_treatment(patients: DataFrame) -> DataFrame:
    """Per (cancer_stage, treatment_type): patients, survival rate and mean treatment days."""
    return patients.groupBy("cancer_stage", "treatment_type").agg(
        F.count(F.lit(1)).alias("patients"),
        F.avg("survived").alias("survival_rate"),
        F.avg(days_between("diagnosis_date", "end_treatment_date")).alias("avg_treatment_duration_days"),
    )


def patients_null_profile(patients: DataFrame) -> DataFrame:
    """NULL count and percentage of every cleaned column."""
    return null_profile(patients, with_rank=False)


def patients_report(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """Loads and cleans once (checkpointed to the shared folder), then answers five questions."""
    from cleanlens.session import shared_dir

    shared_dir(spark)
    patients = load_patients(spark, path).checkpoint(eager=True)
    return {
        "treatment_duration": treatment_duration(patients),
        "survival_by_smoking": survival_by_smoking(patients),
        "best_survival_group": best_survival_group(patients),
        "stage_iv_countries": stage_iv_countries(patients),
        "high_risk_survivors": high_risk_survivors(patients),
    }


def _patients(spark, tables_dir):
    return load_patients(spark, table_path(tables_dir, "patient_records"))


def clean_job(spark, tables_dir):
    return _patients(spark, tables_dir)


def treatment_duration_job(spark, tables_dir):
    return treatment_duration(_patients(spark, tables_dir))


def survival_by_smoking_job(spark, tables_dir):
    return survival_by_smoking(_patients(spark, tables_dir))


def best_survival_group_job(spark, tables_dir):
    return best_survival_group(_patients(spark, tables_dir))


def stage_iv_countries_job(spark, tables_dir):
    return stage_iv_countries(_patients(spark, tables_dir))


def high_risk_survivors_job(spark, tables_dir):
    return high_risk_survivors(_patients(spark, tables_dir))


def survival_by_stage_and_treatment_job(spark, tables_dir):
    return survival_by_stage_and_treatment(_patients(spark, tables_dir))


def null_profile_job(spark, tables_dir):
    return patients_null_profile(_patients(spark, tables_dir))


# Reference SQL (DuckDB) over a view named patient_records.
def _int_sql(c: str) -> str:
    return f"TRY_CAST(trunc(TRY_CAST({c} AS DOUBLE)) AS INTEGER)"


def _clean_sql() -> str:
    parts = []
    for c in COLUMNS:
        if c in INT_COLUMNS:
            e = _int_sql(c)
        elif c in DOUBLE_COLUMNS:
            e = f"CASE WHEN isfinite(TRY_CAST({c} AS DOUBLE)) THEN TRY_CAST({c} AS DOUBLE) END"
        elif c in DATE_COLUMNS:
            e = (
                f"CASE WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') "
                f"THEN TRY_CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) END"
            )
        elif c == "family_history":
            e = (
                "CASE WHEN lower(trim(family_history)) = 'yes' THEN 1 "
                "WHEN lower(trim(family_history)) = 'no' THEN 0 ELSE " + _int_sql(c) + " END"
            )
        else:
            e = c
        parts.append(f"{e} AS {c}")
    cols = ", ".join(COLUMNS)
    return (
        "SELECT " + ",\n       ".join(parts)
        + f"\nFROM (SELECT DISTINCT {cols} FROM patient_records)"
    )


PATIENTS_CLEAN_SQL = _clean_sql()
_WITH = f"WITH p AS ({PATIENTS_CLEAN_SQL})\n"

TREATMENT_DURATION_SQL = _WITH + """
SELECT treatment_type, avg_treatment_duration_days,
       CAST(row_number() OVER (ORDER BY avg_treatment_duration_days DESC NULLS LAST, treatment_type ASC NULLS LAST) AS INTEGER) AS rank
FROM (SELECT treatment_type, AVG(end_treatment_date - diagnosis_date) AS avg_treatment_duration_days
      FROM p GROUP BY treatment_type)
"""

SURVIVAL_BY_SMOKING_SQL = _WITH + """
SELECT smoking_status, patients, survival_rate,
       CAST(row_number() OVER (ORDER BY survival_rate DESC NULLS LAST, smoking_status ASC NULLS LAST) AS INTEGER) AS rank
FROM (SELECT smoking_status, CAST(COUNT(*) AS BIGINT) AS patients, AVG(survived) AS survival_rate
      FROM p GROUP BY smoking_status)
"""

BEST_SURVIVAL_GROUP_SQL = _WITH + """
SELECT smoking_status, AVG(survived) AS survival_rate FROM p GROUP BY smoking_status
ORDER BY survival_rate DESC NULLS LAST, smoking_status ASC NULLS LAST LIMIT 1
"""

STAGE_IV_COUNTRIES_SQL = _WITH + """
SELECT CAST(row_number() OVER (ORDER BY stage_iv_pct DESC NULLS LAST, stage_iv_patients DESC, country ASC NULLS LAST) AS INTEGER) AS rank,
       country, total_patients, stage_iv_patients, stage_iv_pct
FROM (SELECT country, CAST(COUNT(*) AS BIGINT) AS total_patients,
             CAST(count_if(cancer_stage = 'Stage IV') AS BIGINT) AS stage_iv_patients,
             CAST(round(CAST(100.0 * count_if(cancer_stage = 'Stage IV') / COUNT(*) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS stage_iv_pct
      FROM p GROUP BY country)
ORDER BY rank LIMIT 3
"""

HIGH_RISK_SURVIVORS_SQL = _WITH + """
SELECT CAST(COUNT(*) AS BIGINT) AS cohort_size, AVG(age) AS average_age, AVG(hypertension) * 100.0 AS hypertension_pct
FROM p
WHERE gender = 'Male' AND cancer_stage IN ('Stage III', 'Stage IV') AND family_history = 1
  AND smoking_status = 'Current Smoker' AND bmi > 30 AND survived = 1
"""

PATIENTS_NULL_PROFILE_SQL = _WITH + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(count_if({c} IS NULL) AS BIGINT) AS null_count, "
    f"100.0 * count_if({c} IS NULL) / COUNT(*) AS null_pct FROM p"
    for c in COLUMNS
)

SURVIVAL_BY_STAGE_AND_TREATMENT_SQL = _WITH + """
SELECT cancer_stage, treatment_type, CAST(COUNT(*) AS BIGINT) AS patients, AVG(survived) AS survival_rate,
       AVG(end_treatment_date - diagnosis_date) AS avg_treatment_duration_days
FROM p GROUP BY cancer_stage, treatment_type
"""
