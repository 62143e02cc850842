"""Weather spells, shifts in the usual delay and trips under several codes; all rows are made up."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import numpy as np

from flightwx.operators.codeshares import codeshare_trips
from flightwx.operators.shifts import cuts, delay_level_shifts
from flightwx.operators.spells import weather_spells


def at(day: int, hour: int) -> dt.datetime:
    return dt.datetime(2024, 4, day, hour)


def test_spells_end_with_other_weather_or_a_missing_slot(spark):
    # Scheduled departures belong to the slot four hours before: 4 o'clock to 0, 8 and 9 to 3, 12 to 6, 18 to 12.
    weather = [(1.0, 2.0, at(10, h), w) for h, w in ((0, "Rain"), (3, "Rain"), (6, None), (9, None), (15, None), (18, "Rain"))]
    latest = [("AAA", at(10, 4), "landed", 10.0), ("AAA", at(10, 8), "Cancelled ", None), ("AAA", at(10, 9), "landed", 30.0), ("AAA", at(10, 12), "landed", 50.0),
              ("AAA", at(10, 18), "landed", 6.0), ("BBB", at(10, 4), "landed", 99.0), ("AAA", None, "landed", 99.0)]
    found = weather_spells(spark.createDataFrame(latest, "departure_iata string, departure_scheduled timestamp, flight_status string, departure_delay double"),
                           spark.createDataFrame(weather, "lat double, lon double, dt_txt timestamp, weather_main string"),
                           spark.createDataFrame([("AAA", 1.0, 2.0), ("CCC", 5.0, 5.0)], "iata string, lat double, lon double")).collect()
    assert sorted((r.spell_start.hour, r.spell_end.day, r.spell_end.hour, r.weather_main, r.n_flights, r.n_cancelled, r.avg_delay, r.avg_delay_after) for r in found) == [
        (0, 10, 6, "Rain", 3, 1, 20.0, 28.0), (6, 10, 12, None, 1, 0, 50.0, 6.0), (15, 10, 18, None, 0, 0, None, None), (18, 10, 21, "Rain", 0, 0, None, None)]


def plain_cuts(values: np.ndarray, shortest: int, penalty: float) -> list[int]:
    """All ways to cut, the best first."""
    n, ways = len(values), []
    for count in range(n // shortest):
        for at_ in itertools.combinations(range(shortest, n - shortest + 1), count):
            edges = [0, *at_, n]
            if all(b - a >= shortest for a, b in itertools.pairwise(edges)):
                ways.append((round(sum(((values[a:b] - values[a:b].mean()) ** 2).sum() for a, b in itertools.pairwise(edges)) + penalty * count, 6), count, list(at_)))
    return min(ways)[2]


def test_cuts_are_the_best_of_all():
    r = np.random.RandomState(3)
    for i in range(12):
        values = np.round(r.standard_normal(30) * 2 + np.repeat(r.randint(0, 9, 3), 10), i % 3)
        penalty = 3 * np.log(30) * np.mean(np.diff(values) ** 2) / 2
        assert cuts(values) == plain_cuts(values, 7, penalty)
    assert cuts(np.zeros(40)) == [] and cuts(np.arange(27.0)) == []


def test_a_planted_shift_is_found_and_steady_routes_give_none(spark):
    r, rows = random.Random(1), []
    for day in range(60):
        start = dt.datetime(2024, 1, 1, 9) + dt.timedelta(days=day)
        for route, airline, level in (("AAA", "X1", 10 + 25 * (day >= 40)), ("BBB", "X2", 12), (None, None, 90 * (day % 2))):
            rows += [(route, "ZZZ", airline, start, level + r.gauss(0, 2)) for _ in range(3)]
    found = delay_level_shifts(spark.createDataFrame(rows, "departure_iata string, arrival_iata string, airline_iata string, departure_scheduled timestamp, departure_delay double")).collect()
    assert sorted((x.kind, x.departure_iata, x.airline_iata, x.shift_date) for x in found) == [("airline", None, "X1", dt.date(2024, 2, 10)), ("route", "AAA", None, dt.date(2024, 2, 10))]
    assert all(abs(x.level_before - 10) < 1 and abs(x.level_after - 35) < 1 for x in found)


def test_codes_joined_by_a_chain_are_one_trip(spark):
    day = dt.date(2024, 4, 10)
    reports = [(1, at(10, 1), day, "c3", "b2 ", "AAA", 5.0), (2, at(10, 2), day, "A1", "B2", "AAA", 7.0), (3, at(10, 2), day, "D4", "c3", "AAA", 9.0), (4, at(10, 9), day, "E5", " ", "AAA", 1.0),
               (5, at(10, 9), day, "A1", None, "BBB", 2.0), (6, at(10, 9), None, "A1", "E5", "AAA", 3.0), (7, at(10, 9), day, None, "E5", "AAA", 3.0), (8, at(10, 9), day, "A1", "E5", None, 3.0)]
    full = spark.createDataFrame(reports, "report_id long, fetched_at timestamp, flight_date date, flight_iata string, codeshared_iata string, departure_iata string, departure_delay double").selectExpr(
        "*", "'ZZZ' as arrival_iata", "'landed' as flight_status", "fetched_at as departure_scheduled", "0D as arrival_delay")
    found = {(r.departure_iata, r.trip_code): (r.n_codes, r.n_reports, r.departure_delay) for r in codeshare_trips(full.where("flight_date is not null")).collect()}
    assert found == {("AAA", "A1"): (4, 3, 9.0), ("AAA", "E5"): (1, 1, 1.0), ("BBB", "A1"): (1, 1, 2.0)}
