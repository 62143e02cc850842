"""Predictions over time: flights that haven't left yet, week-by-week backtests and boosted trees."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from flightwx.operators.forecasts import predict_upcoming_delays
from flightwx.schemas import FLIGHT_SNAPSHOT_SCHEMA, FORECAST_ROW_SCHEMA
from flightwx.sources import tables


def at(day: int, hour: int, minute: int = 0) -> dt.datetime:
    return dt.datetime(2024, 4, day, hour, minute)


def row(schema, **values) -> tuple:
    return tuple(values.get(c) for c in schema.names)


def test_upcoming_flights_use_the_newest_forecast_known_then(spark):
    def flight(code, **own):
        base = dict(flight_iata=code, flight_status="scheduled", departure_iata="AAA", arrival_iata="BBB", departure_scheduled=at(10, 14), arrival_scheduled=at(10, 16), fetched_at=at(9, 12))
        return row(FLIGHT_SNAPSHOT_SCHEMA, **base | own)

    def forecast(fetched, clouds, **own):
        base = dict(dt_txt=at(10, 9), lat=1.5, lon=2.5, fetched_at=fetched, clouds=clouds, main_temp=0.0, humidity=0.0, wind_speed=0.0, visibility=0.0, rain_3h=0.0, weather_main="Rain")
        return row(FORECAST_ROW_SCHEMA, **base | own)

    flights = [flight("X1"), flight("X2", flight_status=" Scheduled "), flight("X3", flight_status="landed"), flight("X4", fetched_at=at(8, 0)), flight("X5", departure_iata=None),
               flight("X6", departure_scheduled=None), flight("X7", fetched_at=at(9, 18)), flight("X8", arrival_scheduled=None)]
    known = [forecast(at(9, 6), 10.0), forecast(at(9, 12), 40.0), forecast(at(9, 12), 20.0), forecast(at(9, 15), None), forecast(at(9, 11), 99.0, lat=1.6), forecast(at(9, 11), 99.0, dt_txt=None)]
    sites = spark.createDataFrame([("AAA", 1.5, 2.5)], "iata string, lat double, lon double")
    fitted = spark.createDataFrame([("intercept", 5.0), ("clouds", 2.0), ("dep_hour", 1.0), ("sched_minutes", 0.1), ("weather_main=Rain", 0.5)], "term string, coefficient double")
    found = {r.flight_iata: (r.forecast_at, r.weather_main, r.predicted_delay) for r in predict_upcoming_delays(
        spark.createDataFrame(flights, FLIGHT_SNAPSHOT_SCHEMA), spark.createDataFrame(known, FORECAST_ROW_SCHEMA), sites, fitted).collect()}
    best = (at(9, 12), "Rain", pytest.approx(5 + 2 * 20 + 14 + 12 + 0.5))
    none = (None, None, None)
    assert found == {"X1": best, "X2": best, "X4": none, "X5": none, "X6": none, "X7": (at(9, 15), "Rain", None), "X8": (at(9, 12), "Rain", None)}
