"""Connections between flights, by hand and against all pairs."""

from datetime import date

import duckdb

from cleanlens.plans import flights
from tests.oracle import close

# Made-up flights: date, airline, from, to, decimal departure and arrival time with delays in minutes.
COLUMNS = "FL_DATE date, AIRLINE string, ORIGIN string, DEST string, DEP_TIME double, DEP_DELAY double, ARR_TIME double, ARR_DELAY double, AIR_TIME double, DISTANCE double"


def flight(origin, dest, leaves, late, arrives, later, day=1):
    return (date(2024, 3, day), "AA", origin, dest, leaves, late, arrives, later, 60.0, 300.0)


def test_minutes_wrap_at_midnight(spark):
    # Planned for 23:50, left 20 minutes later; planned for 00:40, arrived at 01:00 on the next day.
    rows = spark.createDataFrame([flight("A", "B", 0 + 10 / 60, 20.0, 1.0, 20.0)], COLUMNS)
    start = (date(2024, 3, 1) - date(1970, 1, 1)).days * 1440
    row = flights.timetable(rows).first()
    assert tuple(row)[2:] == (start + 1430, start + 1450, start + 1480, start + 1500)


def test_connections_by_hand(spark):
    rows = [
        flight("A", "H", 8.0, 0.0, 10.0, 40.0),  # planned for 09:20, arrived at 10:00
        flight("H", "B", 10.0, 0.0, 11.0, 0.0),  # 40 minutes after the plan, none after the arrival: missed
        flight("H", "C", 12.0, 10.0, 13.0, 0.0),  # 150 minutes after the plan: reached
        flight("H", "D", 12.5, 0.0, 13.5, 0.0),  # 190 minutes after the plan: too late to connect
        flight("H", "A", 11.0, 0.0, 12.0, 0.0),  # back to where the first came from
        flight("H", "A", 11.0, 0.0, 12.0, 0.0),
        (None, *flight("H", "B", 10.5, 0.0, 11.0, 0.0)[1:]),
    ]
    found = {r["airport"]: tuple(r)[1:] for r in flights.missed_connections(spark.createDataFrame(rows, COLUMNS)).collect()}
    assert found == {"H": (2, 1, 0.5)} | dict.fromkeys("ABCD", (0, 0, None))
    assert flights.missed_connections(spark.createDataFrame([], COLUMNS)).count() == 0


def test_connections_match_all_pairs(spark, sf001):
    typed = flights.load_flights(spark, f"{sf001}/flight_records.parquet")
    con = duckdb.connect()
    con.register("timetable", flights.timetable(typed).toArrow())
    want = sorted(con.execute(flights.MISSED_CONNECTIONS_SQL).fetchall())
    found = sorted(tuple(r) for r in flights.missed_connections(typed).collect())
    assert sum(r[1] for r in want) > 20 and len(found) == len(want) and all(close(a, b) for a, b in zip(found, want))
