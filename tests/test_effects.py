"""Weather effects compared like for like and with their certainty, and stray coordinates; all rows are made up."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest

from flightwx.operators.analytics import weather_delay_uplift
from flightwx.operators.effects import weather_delay_like_for_like, weather_uplift_range
from flightwx.operators.nearby import EARTH, nearest_sites

JOINED = "departure_iata string, arrival_iata string, departure_scheduled timestamp, weather_main string, departure_delay double"


def flights(airport: str | None, hour: int, weather: str | None, delay: float | None, n: int = 1) -> list[tuple]:
    return [(airport, "ZZZ", dt.datetime(2024, 4, 1 + i % 9, hour, 5), weather, delay) for i in range(n)]


def test_weather_without_an_effect_shows_none_like_for_like(spark):
    # It rains mostly at the airport whose flights are late anyway.
    rows = flights("BUSY", 8, "Rain", 40.0, 8) + flights("BUSY", 8, "Clear", 40.0, 2) + flights("CALM", 8, "Rain", 4.0, 1) + flights("CALM", 8, "Clear", 4.0, 9)
    rows += flights("CALM", 9, "Snow", 90.0) + flights(None, 7, None, 6.0, 2) + flights(None, 7, "Clear", 3.0) + flights("CALM", 8, "Mist", None)
    joined = spark.createDataFrame(rows, JOINED)
    plain = {r.weather_main: r.uplift_pct for r in weather_delay_uplift(joined).collect()}
    fair = {r.weather_main: tuple(r)[1:] for r in weather_delay_like_for_like(joined).collect()}
    assert plain["Rain"] > 200
    assert fair == {"Rain": (2, 9, 36.0, 36.0, 0.0, 0.0), None: (1, 2, 6.0, 3.0, 3.0, 100.0)}


def test_uplift_ranges_match_a_plain_resampling(spark):
    r = random.Random(2)
    rows = [x for w, n, mean in (("Clear", 900, 20), ("Rain", 300, 30), ("Snow", 60, 50), (None, 150, 10)) for _ in range(n) for x in flights("A", 1, w, float(round(r.expovariate(1 / mean))))]
    found = {x.weather_main: x for x in weather_uplift_range(spark.createDataFrame(rows, JOINED)).collect()}
    again = {x.weather_main: x for x in weather_uplift_range(spark.createDataFrame(rows[::-1], JOINED).repartition(5)).collect()}
    assert found == again and set(found) == {"Rain", "Snow", None}
    assert found["Snow"].n_delays == 60 and found["Snow"].low_pct is None and found["Snow"].uplift_pct is not None
    kinds, delays = np.array([str(x[3]) for x in rows]), np.array([x[4] for x in rows])
    draws = np.random.RandomState(0).randint(0, len(rows), (6000, len(rows)))
    for weather in ("Rain", None):
        mean = lambda own: np.array([delays[d][kinds[d] == own].mean() for d in draws])
        uplifts = 100 * (mean(str(weather)) / mean("Clear") - 1)
        assert 0.01 < (uplifts < found[weather].low_pct).mean() < 0.05 and 0.01 < (uplifts > found[weather].high_pct).mean() < 0.05


def km(a: tuple, b: tuple) -> float:
    (lat1, lon1), (lat2, lon2) = (map(math.radians, p) for p in (a, b))
    return 2 * EARTH * math.asin(math.sqrt(math.sin((lat1 - lat2) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon1 - lon2) / 2) ** 2))


def test_points_go_to_the_nearest_site_within_reach(spark):
    r = random.Random(1)
    sites = [(round(r.uniform(-90, 90), 2), round(r.uniform(-180, 180), 2)) for _ in range(60)] + [(89.97, 10.0), (-89.99, 0.0), (0.0, 179.99), (0.0, -179.98), (50.0, 8.0), (50.02, 8.0)]
    points = sites + [(lat + r.gauss(0, 0.08), lon + r.gauss(0, 0.08)) for lat, lon in sites for _ in range(6)] + [(89.95, -170.0), (0.0, -180.0), (50.01, 8.0)]
    points = [(max(-90.0, min(90.0, lat)), (lon + 180) % 360 - 180) for lat, lon in points]
    found = {(x.lat, x.lon): (x.site_lat, x.site_lon) for x in nearest_sites(spark.createDataFrame(points, "lat double, lon double"), spark.createDataFrame(sites, "lat double, lon double")).collect()}
    want = {p: min((km(p, s), *s) for s in sites) for p in points}
    assert {p: pytest.approx(w[1:]) for p, w in want.items() if w[0] <= 10} == found
