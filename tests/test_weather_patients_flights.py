import pytest

from cleanlens.plans import flights, patients, weather
from tests.conftest import data_root
from tests.oracle import assert_matches

CASES = [
    (weather.load_job, weather.WEATHER_LOAD_SQL),
    (weather.rain_tomorrow_days_job, weather.RAIN_TOMORROW_DAYS_SQL),
    (weather.dry_day_sunshine_job, weather.DRY_DAY_SUNSHINE_SQL),
    (weather.max_temp_3pm_job, weather.MAX_TEMP_3PM_SQL),
    (weather.humidity_before_rain_job, weather.HUMIDITY_BEFORE_RAIN_SQL),
    (weather.cloudy_wind_job, weather.CLOUDY_WIND_SQL),
    (weather.null_profile_job, weather.WEATHER_NULL_PROFILE_SQL),
    (patients.clean_job, patients.PATIENTS_CLEAN_SQL),
    (patients.treatment_duration_job, patients.TREATMENT_DURATION_SQL),
    (patients.survival_by_smoking_job, patients.SURVIVAL_BY_SMOKING_SQL),
    (patients.best_survival_group_job, patients.BEST_SURVIVAL_GROUP_SQL),
    (patients.stage_iv_countries_job, patients.STAGE_IV_COUNTRIES_SQL),
    (patients.high_risk_survivors_job, patients.HIGH_RISK_SURVIVORS_SQL),
    (patients.null_profile_job, patients.PATIENTS_NULL_PROFILE_SQL),
    (flights.clean_job, flights.FLIGHTS_CLEAN_SQL),
    (flights.early_arrivals_job, flights.EARLY_ARRIVALS_SQL),
    (flights.long_delay_share_job, flights.LONG_DELAY_SHARE_SQL),
    (flights.morning_airtime_job, flights.MORNING_AIRTIME_SQL),
    (flights.max_delay_on_time_departure_job, flights.MAX_DELAY_ON_TIME_DEPARTURE_SQL),
    (flights.delay_describe_job, flights.DELAY_DESCRIBE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[f"{c[0].__module__.split('.')[-1]}.{c[0].__name__}" for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_sql(spark, job, sql, which):
    tables = f"{data_root()}/{which}"
    assert_matches(job(spark, tables), tables, sql)


def test_long_haul_median_is_an_observed_value_near_the_middle(spark):
    tables = f"{data_root()}/odd"
    fl = flights.load_flights(spark, f"{tables}/flight_records.parquet")
    row = flights.long_haul_departure(fl).first()
    values = sorted(r.DEP_TIME for r in fl.filter("DISTANCE > 2000 AND DEP_TIME IS NOT NULL").collect())
    assert row.n_flights == fl.filter("DISTANCE > 2000").count()
    assert row.median_dep_time_hours in values
    n = len(values)
    ranks = [i + 1 for i, v in enumerate(values) if v == row.median_dep_time_hours]
    assert any(abs(r - 0.5 * n) <= 0.0001 * n + 1 for r in ranks)
    assert row.mean_dep_time_hours == pytest.approx(sum(values) / n)


def test_hhmm_formatting(spark):
    df = spark.createDataFrame([(9.5,), (0.375,), (23.999,), (None,)], "h double")
    from cleanlens.functions import hours_to_hhmm

    got = [r[0] for r in df.select(hours_to_hhmm("h")).collect()]
    assert got == ["09:30", "00:22", "24:00", None]


def test_long_delay_share_example(spark):
    df = spark.createDataFrame([(61.0,), (60.0,), (None,)], "ARR_DELAY double")
    r = flights.long_delay_share(df).first()
    assert (r.flights_with_arr_delay, r.long_delays, r.share) == (2, 1, 0.5)


def test_patient_cleaning_edge_cases(spark):
    cols = ", ".join(f"{c} string" for c in patients.COLUMNS)
    # A made-up patient record for the test, with variants of it.
    base = ["1", "64.0", "Male", "X", "2020-01-31", "Stage IV", " Yes ", "Current Smoker", "31.5",
            "200", "1.0", "0", "0", "0", "Chemo", "2020-03-01", "1"]
    dup = list(base)
    odd_row = list(base)
    odd_row[1] = "unknown"
    odd_row[4] = "2020-02-30"
    odd_row[6] = "maybe"
    lower = list(base)
    lower[6] = "yes"
    raw = spark.createDataFrame([base, dup, odd_row, lower], cols)
    out = patients.clean_patients(raw).orderBy("age", "family_history").collect()
    assert len(out) == 3
    assert out[0].age is None and out[0].diagnosis_date is None and out[0].family_history is None
    assert out[1].family_history == 1 and out[1].hypertension == 1
    cohort = patients.high_risk_survivors(patients.clean_patients(raw)).first()
    assert cohort.cohort_size == 2 and cohort.average_age == 64.0 and cohort.hypertension_pct == 100.0


def test_weather_from_csv(spark, scratch_dir):
    cols = list(weather.COLUMNS)
    # A made-up observation for the test.
    row = ["2020-01-01", "Here", "NA", "25.1", "0", "NA", "8.5", "W", "40", "N", "S", "10", "12", "70", "55",
           "1010", "1008", "7", "NaN", "20.0", "24.4", "No", "Yes"]
    path = f"{scratch_dir}/weather.csv"
    with open(path, "w") as fh:
        fh.write(",".join(cols) + "\n" + ",".join(row) + "\n")
    got = weather.load_weather(spark, path).first()
    assert got.MinTemp is None and got.MaxTemp == 25.1 and got.Cloud9am == 7 and got.Cloud3pm is None
    assert weather.dry_day_sunshine(weather.load_weather(spark, path)).first().avg_sunshine == 8.5
