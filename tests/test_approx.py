"""Approximate reports against brute force: every returned quantile is one of the group's
delays within the allowed rank window, and distinct-count estimates stay within bounds."""

from __future__ import annotations

import math
from collections import defaultdict

from flightwx.plans import pipelines as P
from flightwx.plans import reports


def _rank_ok(values, q, v):
    """True when ``v`` is one of the sorted ``values`` at a 1-based position r with
    |r - ceil(q * n)| <= 0.01 * n + 1."""
    n = len(values)
    target = math.ceil(q * n)
    slack = 0.01 * n + 1
    return any(x == v and abs(r - target) <= slack for r, x in enumerate(values, start=1))


def _groups(rows, keys):
    g = defaultdict(list)
    for r in rows:
        if r.departure_delay is not None:
            g[tuple(getattr(r, k) for k in keys)].append(r.departure_delay)
    return {k: sorted(v) for k, v in g.items()}


def test_route_quantiles_within_rank_window(spark, sf001):
    keys = ["departure_iata", "arrival_iata"]
    exact = _groups(P.clean(spark, sf001).select(*keys, "departure_delay").collect(), keys)
    got = reports.approx_route_delay_quantiles(spark, sf001).collect()
    assert {tuple(getattr(r, k) for k in keys) for r in got} == set(exact)
    for r in got:
        vals = exact[tuple(getattr(r, k) for k in keys)]
        assert r.n_delays == len(vals)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(vals, q, v), (r, q)


def test_weather_quantiles_within_rank_window(spark, sf001):
    exact = _groups(P.joined(spark, sf001).select("weather_main", "departure_delay").collect(), ["weather_main"])
    got = reports.approx_weather_delay_quantiles(spark, sf001).collect()
    assert {(r.weather_main,) for r in got} == set(exact)
    for r in got:
        vals = exact[(r.weather_main,)]
        assert r.n_delays == len(vals)
        assert _rank_ok(vals, 0.5, r.p50) and _rank_ok(vals, 0.9, r.p90)


def test_daily_distinct_flights_within_error(spark, sf001):
    exact = defaultdict(set)
    groups = set()
    for r in P.snapshots(spark, sf001).select("departure_iata", "flight_date", "flight_iata").collect():
        groups.add((r.departure_iata, r.flight_date))
        if r.flight_iata is not None:
            exact[(r.departure_iata, r.flight_date)].add(r.flight_iata)
    got = reports.approx_daily_distinct_flights(spark, sf001).collect()
    assert {(r.departure_iata, r.flight_date) for r in got} == groups
    within5 = 0
    for r in got:
        n = len(exact[(r.departure_iata, r.flight_date)])
        assert abs(r.approx_flights - n) <= 0.10 * n
        within5 += abs(r.approx_flights - n) <= 0.05 * n
    assert within5 >= 0.95 * len(got)
