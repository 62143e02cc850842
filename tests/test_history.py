"""Status timelines when one flight holds most of the rows: the timeline
must equal a brute-force walk over each flight's ordered polls, however the rows split."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from flightwx.operators.history import flight_status_timeline, status_transition_counts
from flightwx.schemas import FLIGHT_SNAPSHOT_SCHEMA

T0 = dt.datetime(2024, 4, 1)


def _row(code, poll, status):
    r = {c: None for c in FLIGHT_SNAPSHOT_SCHEMA.names}
    r.update(flight_date=T0.date(), flight_iata=code, departure_iata=None if code is None else "AAA",
             departure_scheduled=None if code is None else T0, flight_status=status,
             fetched_at=T0 + dt.timedelta(minutes=poll), source_file="flights/AAA/x.csv")
    return tuple(r[c] for c in FLIGHT_SNAPSHOT_SCHEMA.names)


def _rows():
    # Made-up polls: one hot flight (all-NULL key) with 400 polls cycling through statuses,
    # repeats and mixed case, plus a few small flights.
    cycle = ["scheduled", "Scheduled ", "active", "active", None, "landed", "LANDED", "cancelled"]
    rows = [_row(None, p, cycle[p % len(cycle)]) for p in range(400)]
    rows += [_row(None, 17, "active")] * 3
    for i in range(5):
        rows += [_row(f"XQ{i}", p, s) for p, s in enumerate(["scheduled", "active", "active", "landed"][: i + 1])]
    return rows


def _brute(rows):
    idx = FLIGHT_SNAPSHOT_SCHEMA.names
    pts = {}
    for r in rows:
        d = dict(zip(idx, r))
        key = (d["flight_iata"], d["departure_iata"], d["departure_scheduled"])
        st = d["flight_status"].strip().lower() if d["flight_status"] is not None else None
        pts.setdefault(key, set()).add((d["fetched_at"], st))
    out = []
    for key, ps in pts.items():
        prev, first = None, True
        for t, st in sorted(ps, key=lambda x: (x[0], x[1] is None, x[1] or "")):
            if first or st != prev:
                out.append((*key, t, st, None if first else prev))
            prev, first = st, False
    return out


@pytest.mark.parametrize("partitions", ["1", "37"])
def test_timeline_equals_brute_force_with_a_hot_flight(spark, partitions):
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        rows = _rows()
        df = spark.createDataFrame(rows, FLIGHT_SNAPSHOT_SCHEMA).repartition(9)
        got = sorted((tuple(r) for r in flight_status_timeline(df).collect()), key=repr)
        want = sorted(_brute(rows), key=repr)
        assert got == want
        counts = {(r.previous_status, r.status): r.n for r in status_transition_counts(df).collect()}
        want_counts = {}
        firsts = {w[:3] for w in want}
        seen = set()
        for w in sorted(want, key=lambda x: (repr(x[:3]), x[3])):
            if w[:3] in seen:
                want_counts[(w[5], w[4])] = want_counts.get((w[5], w[4]), 0) + 1
            seen.add(w[:3])
        assert counts == want_counts and len(firsts) == 6
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


def test_timeline_does_not_depend_on_reused_exchanges(spark):
    # Made-up polls over several days; the status before a day's first poll is carried over midnight.
    rows = [_row("XQ1", 1000 * i, s) for i, s in enumerate(["scheduled", "scheduled", "active", None, None, "landed"])]
    df = spark.createDataFrame(rows + _rows(), FLIGHT_SNAPSHOT_SCHEMA)
    want = sorted(_brute(rows + _rows()), key=repr)
    for reuse in ("true", "false"):
        spark.conf.set("spark.sql.exchange.reuse", reuse)
        try:
            assert sorted((tuple(r) for r in flight_status_timeline(df.repartition(5)).collect()), key=repr) == want
        finally:
            spark.conf.unset("spark.sql.exchange.reuse")


def test_polls_of_one_flight_spread_over_tasks(spark):
    # Made up: 60 days with two polls each, of which the second always brings another status.
    rows = [_row("XQ1", 1440 * day + minute, s) for day in range(60) for minute, s in ((0, "active"), (5, "landed"))]
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        changes = flight_status_timeline(spark.createDataFrame(rows, FLIGHT_SNAPSHOT_SCHEMA))
        tasks = changes.select("status", F.spark_partition_id().alias("task")).filter("status = 'landed'").groupBy("task").count().collect()
        assert sum(t["count"] for t in tasks) == 60 and len(tasks) >= 4
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
