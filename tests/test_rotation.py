"""Hand-worked cases of delays carried over by an aircraft, and of gaps between polls."""

from __future__ import annotations

import datetime as dt

from flightwx.operators.polls import missed_polls
from flightwx.operators.rotation import delay_propagation, delay_root_causes

LEGS = ("report_id long, fetched_at timestamp, registration string, flight_iata string, flight_status string, departure_iata string, "
        "arrival_iata string, departure_delay double, arrival_delay double, departure_scheduled timestamp, departure_actual timestamp, "
        "arrival_scheduled timestamp, arrival_actual timestamp")


def at(hour, minute=0):
    return dt.datetime(2024, 4, 10, hour, minute)


def leg(i, plane, code, a, b, delay, dep, arr, arrived):
    return (i, at(23), plane, code, "landed", a, b, delay, 5.0, dep, dep, arr, arrived)


def test_delay_carried_over(spark):
    # Made-up legs. X2 leaves AAA at 10:00, 40 minutes late; its aircraft arrived there at 10:25.
    rows = [leg(1, "p1 ", "X1", "BBB", "AAA", 0.0, at(7), at(9), at(10, 25)),
            leg(2, "P1", "X2", "AAA", "CCC", 40.0, at(10), at(12), at(12, 30)),
            leg(3, "P1", "X3", "CCC", "BBB", 10.0, at(12), at(14), at(14)),      # X2 is due at 12:00, not before
            leg(4, "P2", "X4", "AAA", "AAA", 30.0, at(15), at(14), at(14, 30)),  # only itself before it
            leg(5, None, "X5", "AAA", "BBB", 30.0, at(15), at(16), at(16))]
    got = {r.flight_iata: (r.previous_flight_iata, r.carried_minutes) for r in delay_propagation(spark.createDataFrame(rows, LEGS)).collect()}
    assert got == {"X2": ("X1", 25.0), "X3": (None, None), "X4": (None, None)}


def test_missed_polls(spark):
    # Made-up polls: good at 0:00, bad at 4:00, nothing from 6:00 to 12:00, good at 12:00, bad at 15:00.
    polls = spark.createDataFrame([("AAA", at(0), True), ("AAA", at(4), False), ("AAA", at(12), True), ("AAA", at(15), False), ("BBB", at(1), True)],
                                  "airport_iata string, fetched_at timestamp, is_valid boolean")
    none = spark.createDataFrame([], "lat double, lon double, fetched_at timestamp, is_valid boolean")
    got = sorted((r.airport_iata, r.gap_start, r.gap_end, r.n_windows, r.n_failed) for r in missed_polls(polls, none).collect())
    assert got == [("AAA", at(3), at(12), 3, 1), ("AAA", at(15), at(18), 1, 1)]


def test_delays_traced_to_their_beginning(spark):
    # Made-up legs. Each flight of P1 but the first leaves late because the one before it came late; 30, 20 and 50
    # minutes are carried over. P2's two flights are each the other's previous one, as their times are wrong.
    rows = [leg(1, "P1", "X1", "AAA", "BBB", 0.0, at(6), at(7), at(8, 30)),
            leg(2, "P1", "X2", "BBB", "CCC", 45.0, at(8), at(9), at(10, 20)),
            leg(3, "P1", "X3", "CCC", "DDD", 20.0, at(10), at(11), at(12, 50)),
            leg(4, "P1", "X4", "DDD", "EEE", 60.0, at(12), at(13), at(13)),
            leg(5, "P1", "X5", "EEE", "AAA", 9.0, at(15), at(16), at(16)),
            leg(6, "P2", "Y1", "AAA", "BBB", 30.0, at(10), at(9), at(12)),
            leg(7, "P2", "Y2", "BBB", "AAA", 30.0, at(10), at(9), at(12))]
    got = [tuple(r) for r in delay_root_causes(spark.createDataFrame(rows, LEGS)).collect()]
    assert got == [("X1", "AAA", at(6), "P1", 5.0, 3, 3, 30.0 + 20.0 + 20.0)]


def test_long_chains_branches_and_no_legs(spark):
    # A made-up aircraft that is half an hour late on twenty flights in a row, one every hour.
    day = dt.timedelta(hours=1)
    rows = [leg(i, "P1", f"X{i}", f"A{i}", f"A{i + 1}", 30.0 if i else 0.0, at(0) + i * day, at(0, 50) + i * day, at(1, 30) + i * day) for i in range(21)]
    rows.append(leg(99, "P1", "Z", "A20", "QQQ", 10.0, at(20, 5), at(21), at(21)))
    got = [tuple(r)[5:] for r in delay_root_causes(spark.createDataFrame(rows, LEGS)).collect()]
    assert got == [(21, 20, 20 * 30.0 + 10.0)]
    assert delay_root_causes(spark.createDataFrame([], LEGS)).count() == 0
