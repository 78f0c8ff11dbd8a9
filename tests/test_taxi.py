import pytest

from cleanlens.plans import taxi, taxi_cleaning, taxi_sql
from cleanlens.plans.taxi_cleaning import clean_trips
from tests.conftest import data_root, plan_nodes
from tests.oracle import assert_matches

CASES = [
    (taxi.clean_job, taxi_cleaning.TAXI_CLEAN_SQL),
    (taxi.paid_trips_job, taxi_cleaning.TAXI_PAID_TRIPS_SQL),
    (taxi.overview_job, taxi_sql.TAXI_OVERVIEW_SQL),
    (taxi.null_profile_job, taxi_sql.TAXI_NULL_PROFILE_SQL),
    (taxi.negative_counts_job, taxi_sql.TAXI_NEGATIVE_COUNTS_SQL),
    (taxi.negative_fare_audit_job, taxi_sql.TAXI_NEGATIVE_FARE_AUDIT_SQL),
    (taxi.duplicate_rows_job, taxi_sql.TAXI_DUPLICATE_ROWS_SQL),
    (taxi.late_rows_by_file_job, taxi_sql.TAXI_LATE_ROWS_BY_FILE_SQL),
    (taxi.trips_with_zones_job, taxi_sql.TAXI_TRIPS_WITH_ZONES_SQL),
    (taxi.describe_measures_job, taxi_sql.TAXI_DESCRIBE_MEASURES_SQL),
    (taxi.passenger_count_distribution_job, taxi_sql.TAXI_PASSENGER_COUNT_DISTRIBUTION_SQL),
    (taxi.ratecode_distribution_job, taxi_sql.TAXI_RATECODE_DISTRIBUTION_SQL),
    (taxi.financial_profile_job, taxi_sql.TAXI_FINANCIAL_PROFILE_SQL),
    (taxi.hourly_pickups_job, taxi_sql.TAXI_HOURLY_PICKUPS_SQL),
    (taxi.busiest_hour_job, taxi_sql.TAXI_BUSIEST_HOUR_SQL),
    (taxi.scaled_peak_hours_job, taxi_sql.TAXI_SCALED_PEAK_HOURS_SQL),
    (taxi.weekday_pickups_job, taxi_sql.TAXI_WEEKDAY_PICKUPS_SQL),
    (taxi.monthly_pickups_job, taxi_sql.TAXI_MONTHLY_PICKUPS_SQL),
    (taxi.weekday_weekend_hourly_job, taxi_sql.TAXI_WEEKDAY_WEEKEND_HOURLY_SQL),
    (taxi.passenger_heatmap_job, taxi_sql.TAXI_PASSENGER_HEATMAP_SQL),
    (taxi.top_zones_job, taxi_sql.TAXI_TOP_ZONES_SQL),
    (taxi.night_zones_job, taxi_sql.TAXI_NIGHT_ZONES_SQL),
    (taxi.top_zone_hourly_job, taxi_sql.TAXI_TOP_ZONE_HOURLY_SQL),
    (taxi.zone_flow_ratio_job, taxi_sql.TAXI_ZONE_FLOW_RATIO_SQL),
    (taxi.zone_passengers_job, taxi_sql.TAXI_ZONE_PASSENGERS_SQL),
    (taxi.zone_trip_counts_job, taxi_sql.TAXI_ZONE_TRIP_COUNTS_SQL),
    (taxi.zone_profile_job, taxi_sql.TAXI_ZONE_PROFILE_SQL),
    (taxi.surcharge_prevalence_job, taxi_sql.TAXI_SURCHARGE_PREVALENCE_SQL),
    (taxi.surcharge_by_hour_job, taxi_sql.TAXI_SURCHARGE_BY_HOUR_SQL),
    (taxi.surcharge_by_zone_job, taxi_sql.TAXI_SURCHARGE_BY_ZONE_SQL),
    (taxi.payment_mix_job, taxi_sql.TAXI_PAYMENT_MIX_SQL),
    (taxi.monthly_revenue_job, taxi_sql.TAXI_PAID_MONTHLY_REVENUE_SQL),
    (taxi.quarterly_share_job, taxi_sql.TAXI_QUARTERLY_SHARE_SQL),
    (taxi.night_day_revenue_job, taxi_sql.TAXI_NIGHT_DAY_REVENUE_SQL),
    (taxi.correlations_job, taxi_sql.TAXI_CORRELATIONS_SQL),
    (taxi.fare_box_stats_job, taxi_sql.TAXI_FARE_BOX_STATS_SQL),
    (taxi.slow_routes_job, taxi_sql.TAXI_SLOW_ROUTES_SQL),
    (taxi.tip_percentage_job, taxi_sql.TAXI_TIP_PERCENTAGE_SQL),
    (taxi.tip_cohorts_job, taxi_sql.TAXI_TIP_COHORTS_SQL),
    (taxi.fare_per_passenger_mile_job, taxi_sql.TAXI_FARE_PER_PASSENGER_MILE_SQL),
    (taxi.fare_per_mile_by_hour_job, taxi_sql.TAXI_FARE_PER_MILE_BY_HOUR_SQL),
    (taxi.fare_per_mile_by_day_job, taxi_sql.TAXI_FARE_PER_MILE_BY_DAY_SQL),
    (taxi.vendor_hourly_fare_job, taxi_sql.TAXI_VENDOR_HOURLY_FARE_SQL),
    (taxi.vendor_tier_fare_job, taxi_sql.TAXI_VENDOR_TIER_FARE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_sql(spark, job, sql, which):
    tables = f"{data_root()}/{which}"
    assert_matches(job(spark, tables), tables, sql, rel=1e-7)


ADDED = [
    ("taxi", "borough_flows_job", "TAXI_BOROUGH_FLOWS_SQL"),
    ("flights", "airline_delays_job", "AIRLINE_DELAYS_SQL"),
    ("weather", "location_rainfall_job", "LOCATION_RAINFALL_SQL"),
    ("flights", "route_delays_job", "ROUTE_DELAYS_SQL"),
    ("patients", "survival_by_stage_and_treatment_job", "SURVIVAL_BY_STAGE_AND_TREATMENT_SQL"),
    ("taxi", "trip_duration_distribution_job", "TAXI_TRIP_DURATION_DISTRIBUTION_SQL"),
    ("taxi", "tip_by_payment_and_borough_job", "TAXI_TIP_BY_PAYMENT_AND_BOROUGH_SQL"),
    ("taxi", "cabs_in_use_job", "TAXI_CABS_IN_USE_SQL"),
    ("flights", "monthly_punctuality_job", "MONTHLY_PUNCTUALITY_SQL"),
]


@pytest.mark.parametrize("module,job,sql", ADDED, ids=[a[1] for a in ADDED])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_added_queries_match_sql(spark, module, job, sql, which):
    from cleanlens.plans import flights, patients, weather

    mods = {
        "taxi": (taxi, taxi_sql),
        "flights": (flights, flights),
        "weather": (weather, weather),
        "patients": (patients, patients),
    }
    code, sqlmod = mods[module]
    tables = f"{data_root()}/{which}"
    assert_matches(getattr(code, job)(spark, tables), tables, getattr(sqlmod, sql), rel=1e-7)


def test_statistics_of_common_groups_are_joined_without_a_shuffle_of_the_trips(spark):
    raw = spark.read.parquet(f"{data_root()}/sf0.001/taxi_trips.parquet")
    for clean in (clean_trips(raw), clean_trips(raw, per="source_file")):
        joins = [n.simpleString(1000) for n in plan_nodes(clean._jdf.queryExecution().optimizedPlan()) if n.nodeName() == "Join"]
        assert joins and all("strategy=broadcast" in j for j in joins)
