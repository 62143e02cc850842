"""Flight cleaning on hand-worked rows: the completion filter, deduplication with the latest
fetch winning, the fixed four-hour shift and the three-hour slot."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from flightwx.operators.flights import clean_flights, latest_flight_status
from flightwx.schemas import FLIGHT_SNAPSHOT_SCHEMA

D = dt.date(2024, 4, 10)


def _t(hhmm: str | None, day: int = 10):
    if hhmm is None:
        return None
    h, m = map(int, hhmm.split(":"))
    return dt.datetime(2024, 4, day, h, m)


def snapshot(fetched, flight, status, dep_s, dep_a, arr_s, arr_a, delay=None, airline="Airline One"):
    row = {c: None for c in FLIGHT_SNAPSHOT_SCHEMA.names}
    row.update(flight_date=D, flight_status=status, flight_iata=flight, departure_iata="AAA", arrival_iata="BBB",
               departure_scheduled=_t(dep_s), departure_actual=_t(dep_a), arrival_scheduled=_t(arr_s),
               arrival_actual=_t(arr_a), departure_delay=delay, airline_name=airline,
               fetched_at=_t(fetched), source_file="flights/AAA/real_time_flights_20240410150000.csv")
    return tuple(row[c] for c in FLIGHT_SNAPSHOT_SCHEMA.names)


# Invented snapshots for the cleaning rules; expected slot is the UTC_time_interval.
ROWS = [
    ("15:00", "XA1", "landed", "10:30", "10:42", "13:00", "13:05"),    # older copy of the next row
    ("18:00", "XA1", "landed", "10:30", "10:42", "13:00", "13:05"),    # survivor: slot 06:00
    ("21:00", "XA1", "landed", "10:30", "10:42", "13:00", "13:07"),    # revised actual: a new trip
    ("15:00", "XA2", "active", "10:30", "10:42", "13:00", "13:05"),    # active is dropped
    ("15:00", "XA3", "landed", "10:30", "10:42", "13:00", None),       # one missing actual drops it
    ("15:00", "XA4", "landed", "10:30", None, "13:00", "13:05"),
    ("15:00", "XA5", None, "10:30", "10:42", "13:00", "13:05"),        # NULL status is dropped
    ("15:00", "XA6", "diverted", "07:00", "07:10", "09:00", "09:40"),  # slot start inclusive: 03:00
    ("15:00", "XA7", "landed", "03:59", "04:05", "06:00", "06:01"),    # crosses midnight: 04-09 21:00
    ("15:00", None, "landed", "12:59", "13:05", "14:00", "14:10"),     # NULL keys are equal ...
    ("18:00", None, "landed", "12:59", "13:05", "14:00", "14:10"),     # ... the later one wins: 06:00
    ("18:00", "XB9", "Active", "10:30", "10:42", "13:00", "13:05"),    # case-sensitive test keeps it
    ("18:00", "XB8", "active ", "10:30", "10:42", "13:00", "13:05"),   # so does a trailing space
]


@pytest.fixture(scope="module")
def cleaned(spark):
    raw = spark.createDataFrame([snapshot(*r) for r in ROWS], FLIGHT_SNAPSHOT_SCHEMA)
    return clean_flights(raw).collect()


def test_kept_trips_and_slots(cleaned):
    got = sorted((r.flight_iata or "", r.arrival_actual, r.UTC_time_interval) for r in cleaned)
    want = sorted([
        ("XA1", _t("13:05"), _t("06:00")),
        ("XA1", _t("13:07"), _t("06:00")),
        ("XA6", _t("09:40"), _t("03:00")),
        ("XA7", _t("06:01"), _t("21:00", day=9)),
        ("", _t("14:10"), _t("06:00")),
        ("XB9", _t("13:05"), _t("06:00")),
        ("XB8", _t("13:05"), _t("06:00")),
    ])
    assert got == want


def test_shift_is_exactly_four_hours(cleaned):
    for r in cleaned:
        assert r.UTC_timezone == r.departure_scheduled - dt.timedelta(hours=4)


def test_output_columns(cleaned):
    assert list(cleaned[0].asDict()) == [
        "flight_iata", "departure_scheduled", "departure_actual", "departure_delay", "arrival_scheduled",
        "arrival_actual", "arrival_delay", "flight_status", "departure_iata", "departure_airport",
        "departure_timezone", "arrival_iata", "arrival_airport", "arrival_timezone", "airline_iata",
        "airline_name", "UTC_timezone", "UTC_time_interval"]


def test_latest_fetch_wins_then_smallest_row(spark):
    rows = [
        snapshot("15:00", "XC1", "landed", "10:30", "10:42", "13:00", "13:05", delay=5.0),
        snapshot("18:00", "XC1", "landed", "10:30", "10:42", "13:00", "13:05", delay=9.0),
        snapshot("18:00", "XC1", "landed", "10:30", "10:42", "13:00", "13:05", delay=7.0),
        snapshot("18:00", "XC1", "landed", "10:30", "10:42", "13:00", "13:05", delay=None),
    ]
    out = clean_flights(spark.createDataFrame(rows, FLIGHT_SNAPSHOT_SCHEMA)).collect()
    assert [r.departure_delay for r in out] == [7.0]


def test_cleaning_is_idempotent_and_survives_repartitioning(spark, sf0001):
    from flightwx.sources.tables import flight_snapshots

    raw = flight_snapshots(spark, sf0001)
    once = clean_flights(raw)
    shuffled = clean_flights(raw.repartition(7, F.rand(seed=3)))
    cols = once.columns
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, shuffled.select(*cols).collect()), key=repr)
    again = clean_flights(once.withColumn("fetched_at", F.lit(None).cast("timestamp"))
                          .select(*once.columns[:16], "fetched_at")).select(*cols)
    assert sorted(map(tuple, again.collect()), key=repr) == sorted(map(tuple, once.collect()), key=repr)


def test_latest_status_keeps_every_status(spark):
    rows = [
        snapshot("15:00", "XD1", "scheduled", "10:30", None, "13:00", None),
        snapshot("18:00", "XD1", "cancelled", "10:30", None, "13:00", None),
        snapshot("12:00", "XD2", "active", "10:30", "10:31", "13:00", None),
    ]
    out = latest_flight_status(spark.createDataFrame(rows, FLIGHT_SNAPSHOT_SCHEMA)).collect()
    assert sorted((r.flight_iata, r.flight_status) for r in out) == [("XD1", "cancelled"), ("XD2", "active")]


def test_dropping_tracking_columns_keeps_the_clean_columns(spark, sf0001):
    from flightwx.operators.flights import drop_tracking_columns
    from flightwx.schemas import CLEAN_FEED_COLUMNS
    from flightwx.sources.tables import flight_snapshots

    kept = drop_tracking_columns(flight_snapshots(spark, sf0001)).columns
    assert sorted(kept) == sorted([*CLEAN_FEED_COLUMNS, "fetched_at", "source_file"])
