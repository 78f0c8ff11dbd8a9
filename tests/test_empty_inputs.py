"""Answers on empty inputs follow the stated rules (0 for counts and revenue, NULL elsewhere)."""

import inspect

from cleanlens.plans import adoption, flights, orders, patients, taxi, weather
from cleanlens.plans.taxi_cleaning import clean_trips, paid_trips
from tests.conftest import data_root


def _empty(spark, name):
    return spark.read.parquet(f"{data_root()}/sf0.01/{name}.parquet").limit(0)


def test_taxi_answers_on_empty_trips(spark):
    raw = _empty(spark, "taxi_trips")
    zones = spark.read.parquet(f"{data_root()}/sf0.01/taxi_zones.parquet")
    clean = clean_trips(raw)
    paid = paid_trips(clean)
    assert clean.count() == 0
    for name in (n[:-4] for n in dir(taxi) if n.endswith("_job")):
        fn = getattr(taxi, name, None)
        if fn is None:
            continue
        params = list(inspect.signature(fn).parameters)
        first = {"paid": paid, "raw": raw}.get(params[0], clean)
        fn(*([first, zones] if "zones" in params else [first])).collect()
    assert [tuple(r) for r in taxi.busiest_hour(clean).collect()] == [(0, 0)]
    assert [tuple(r) for r in taxi.night_day_revenue(paid).collect()] == [("Night", 0.0, None), ("Day", 0.0, None)]
    assert {r.trips for r in taxi.weekday_pickups(clean).collect()} == {None}
    assert {r.trips for r in taxi.monthly_pickups(clean).collect()} == {0}
    assert taxi.zone_trip_counts(clean, zones).filter("trip_count <> 0").count() == 0


def test_other_answers_on_empty_tables(spark):
    lines = orders.parse_order_lines(_empty(spark, "order_lines"))
    assert orders.total_revenue(lines).first()[0] == 0.0
    assert orders.most_ordered_item(lines).count() == 0
    w = weather.type_weather(_empty(spark, "weather_days"))
    assert tuple(weather.cloudy_wind(w).first()) == (None, None)
    assert weather.rain_tomorrow_days(w).first()[0] == 0
    p = patients.clean_patients(_empty(spark, "patient_records"))
    assert patients.best_survival_group(p).count() == 0
    assert tuple(patients.high_risk_survivors(p).first()) == (0, None, None)
    f = flights.clean_flights(_empty(spark, "flight_records"))
    assert tuple(flights.long_haul_departure(f).first()) == (0, None, None, None, None)
    assert tuple(flights.long_delay_share(f).first()) == (0, 0, None)
    a = _empty(spark, "tool_adoption")
    assert tuple(adoption.overview(a).first()) == (0, 10, [], 0)
    assert adoption.star_schema(adoption.clean_survey(a))["fact_adoption"].count() == 0
