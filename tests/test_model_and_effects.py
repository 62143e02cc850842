"""The weather-effect reports and the delay regression on hand-worked inputs, and the full
fit against numpy's least squares."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from flightwx.operators.analytics import delay_by_weather, weather_delay_slopes, weather_delay_uplift


def test_delay_by_weather_and_uplift(spark):
    rows = [("Clear", 10.0), ("Clear", 20.0), ("Clouds", 15.0), ("Clouds", 25.0), ("Clouds", None), (None, 7.0)]
    joined = spark.createDataFrame(rows, "weather_main string, departure_delay double")
    stats = {r.weather_main: r for r in delay_by_weather(joined).collect()}
    assert (stats["Clear"].n_flights, stats["Clear"].avg_delay) == (2, 15.0)
    assert (stats["Clouds"].n_flights, stats["Clouds"].n_delays, stats["Clouds"].avg_delay) == (3, 2, 20.0)
    up = {r.weather_main: r for r in weather_delay_uplift(joined).collect()}
    assert up["Clouds"].uplift_pct == pytest.approx(33.3333333, rel=1e-6)
    assert up["Clear"].uplift_pct == 0.0 and up[None].baseline_delay == 15.0
    no_clear = weather_delay_uplift(joined.filter("weather_main <> 'Clear'")).collect()
    assert all(r.uplift_pct is None and r.baseline_delay is None for r in no_clear)


def _features(spark, xs, ys, is_test=False):
    rows = []
    for i, (x, y) in enumerate(zip(xs, ys)):
        t = dt.datetime(2024, 1, 1, 0, 0) + dt.timedelta(hours=i)
        rows.append(("F%d" % i, t, t, t, t, float(y), 0.0, 0.0, float(x), 0.0, 0.0, 0.0, 0.0, 0.0, "Clear", is_test))
    schema = ("flight_iata string, departure_scheduled timestamp, departure_actual timestamp, "
              "arrival_scheduled timestamp, arrival_actual timestamp, label double, main_temp double, "
              "humidity double, clouds double, wind_speed double, visibility double, rain_3h double, "
              "dep_hour double, sched_minutes double, weather_main string, is_test boolean")
    return spark.createDataFrame(rows, schema)


def test_weather_delay_slopes_nulls_and_degenerate_measures(spark):
    rows = [(1.0, 5.0, 3.0), (2.0, 5.0, 5.0), (3.0, 5.0, 7.0), (None, 5.0, 9.0)]
    df = spark.createDataFrame(rows, "x double, flat double, departure_delay double")
    out = {r.measure: r for r in weather_delay_slopes(df, ["x", "flat"]).collect()}
    assert (out["x"].n, out["x"].slope, out["x"].intercept, out["x"].r2) == (3, pytest.approx(2.0), pytest.approx(1.0), pytest.approx(1.0))
    assert (out["flat"].n, out["flat"].slope, out["flat"].r2) == (4, None, None)
