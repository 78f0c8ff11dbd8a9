"""Chances of survival and treatment curves."""

import math
from datetime import date, timedelta

import duckdb
import pytest
from pyspark.sql import functions as F

from cleanlens.plans import patients, survival
from tests.oracle import close


@pytest.fixture(scope="module")
def clean(spark, sf001):
    return patients.load_patients(spark, f"{sf001}/patient_records.parquet").checkpoint()


def ranking_quality(rows):
    """Chance that a survivor has a higher estimate than someone who died, ties counting half."""
    by_estimate = sorted(rows, key=lambda r: r["survival_probability"])
    ranks, at = {}, 0
    while at < len(by_estimate):
        same = [r for r in by_estimate[at:] if r["survival_probability"] == by_estimate[at]["survival_probability"]]
        ranks[same[0]["survival_probability"]] = at + (len(same) + 1) / 2
        at += len(same)
    ones = [r for r in rows if r["survived"] == 1]
    total = sum(ranks[r["survival_probability"]] for r in ones) - len(ones) * (len(ones) + 1) / 2
    return total / (len(ones) * (len(rows) - len(ones)))


def test_unseen_patients_are_ranked_well(clean):
    rows = survival.survival_model(clean).collect()
    assert sorted((r["id"], r["survived"]) for r in rows) == sorted(tuple(r) for r in clean.where("survived in (0, 1)").select("id", "survived").collect())
    assert all(0 <= r["survival_probability"] <= 1 for r in rows) and len(rows) >= 2000
    assert ranking_quality(rows) >= 0.58


def test_an_outcome_never_reaches_its_own_estimate(clean):
    one = clean.where("survived = 1").agg(F.min("id")).first()[0]
    changed = clean.withColumn("survived", F.when(F.col("id") == one, 1 - F.col("survived")).otherwise(F.col("survived")))
    before, after = (
        sorted(r["survival_probability"] for r in survival.survival_model(table).where(F.col("id") == one).collect())
        for table in (clean, changed.repartition(5))
    )
    assert before and all(math.isclose(a, b, rel_tol=1e-6) for a, b in zip(before, after, strict=True))


def test_few_patients_or_one_outcome(clean):
    assert survival.survival_model(clean.limit(0)).count() == 0
    alone = survival.survival_model(clean.where("survived = 1").limit(1)).collect()
    assert [r["survival_probability"] for r in alone] == [0.5]
    assert {r["survival_probability"] for r in survival.survival_model(clean.where("survived = 1").limit(40)).collect()} == {1.0}


def test_treatment_curve_by_hand(spark):
    start = date(2020, 1, 1)
    rows = [("Surgery", start, start + timedelta(days=d)) for d in (10, 20, 20)]
    rows += [("Surgery", start + timedelta(days=85), None), ("Surgery", start, start - timedelta(days=1)), ("Surgery", None, start + timedelta(days=100))]
    rows += [(None, start, start), (None, start + timedelta(days=100), None)]
    table = spark.createDataFrame(rows, "treatment_type string, diagnosis_date date, end_treatment_date date")
    found = sorted((tuple(r) for r in survival.treatment_curve(table).collect()), key=str)
    assert found == [("Surgery", 10, 4, 1, 0.75), ("Surgery", 20, 2, 2, 0.0), (None, 0, 2, 1, 0.5)]
    assert survival.treatment_curve(table.limit(0)).count() == 0


def test_treatment_curve_matches_sql(clean):
    con = duckdb.connect()
    con.register("patients", clean.toArrow())
    want = sorted(con.execute(survival.TREATMENT_CURVE_SQL).fetchall(), key=str)
    found = sorted((tuple(r) for r in survival.treatment_curve(clean).collect()), key=str)
    assert len(found) == len(want) and all(close(a, b) for a, b in zip(found, want))
