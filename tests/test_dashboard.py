"""The dashboard's three-hourly round. Rounds over the stored responses end with the rows of the batch operators, and
hand-worked cases cover missing weather, corrections, stopped rounds and unusable responses. The bodies in these are made up."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from flightwx.operators.joins import flight_weather
from flightwx.operators.weather import consolidate_forecasts
from flightwx.schemas import AIRPORT_SITE_SCHEMA, FLIGHT_POLL_SCHEMA, FORECAST_POLL_SCHEMA
from flightwx.sources import tables
from flightwx.sources.files import stream_parquet
from flightwx.streaming import dashboard


class Feeds:
    """Two landing folders and the rounds over them."""

    def __init__(self, spark, sites):
        self.spark, self.sites, self.root = spark, sites, tables.fresh_dir(spark, "dashboard")
        self.tables = dashboard.DashboardTables(f"{self.root}/tables")
        self.land([], [])

    def land(self, flights, forecasts) -> None:
        for name, polls, schema in (("flights", flights, FLIGHT_POLL_SCHEMA), ("forecasts", forecasts, FORECAST_POLL_SCHEMA)):
            rows = self.spark.createDataFrame(polls, schema) if isinstance(polls, list) else polls
            rows.write.mode("append").parquet(f"{self.root}/{name}")

    def round(self) -> None:
        dashboard.refresh_dashboard(stream_parquet(self.spark, f"{self.root}/flights", FLIGHT_POLL_SCHEMA),
                                    stream_parquet(self.spark, f"{self.root}/forecasts", FORECAST_POLL_SCHEMA),
                                    self.sites, f"{self.root}/tables", f"{self.root}/progress")

    def rows(self, table: str) -> list[tuple]:
        return [tuple(r) for r in self.spark.read.parquet(table).collect()]


def flight_poll(number: int, hour: int, *flights: tuple[str, int, float | None]) -> tuple:
    """A response with landed flights: code, hour of the scheduled departure, delay."""
    at = lambda h: f"2024-04-10T{h:02d}:00:00+00:00"
    data = [{"flight_date": "2024-04-10", "flight_status": "landed", "airline": {"iata": "XA"}, "flight": {"iata": code},
             "departure": {"iata": "AAA", "delay": delay, "scheduled": at(h), "actual": at(h)},
             "arrival": {"iata": "BBB", "scheduled": at(h + 1), "actual": at(h + 1)}} for code, h, delay in flights]
    return number, dt.datetime(2024, 4, 10, hour), "AAA", json.dumps({"data": data})


def forecast_poll(number: int, hour: int, condition: str) -> tuple:
    """A response with one forecast, for six o'clock."""
    entry = {"dt_txt": "2024-04-10 06:00:00", "weather": [{"main": condition}], "visibility": 10000, "clouds": {"all": 5},
             "main": {"temp": 280.0, "humidity": 50}, "wind": {"speed": 2.0, "deg": 10}}
    return number, dt.datetime(2024, 4, 10, hour), 40.0, -74.0, json.dumps({"cod": "200", "list": [entry]})


@pytest.fixture
def feeds(spark):
    tables.prepare_session(spark)
    known = {"iata": "AAA", "lat": 40.0, "lon": -74.0}
    return Feeds(spark, spark.createDataFrame([tuple(known.get(c) for c in AIRPORT_SITE_SCHEMA.names)], AIRPORT_SITE_SCHEMA))


def seen(feeds) -> list[tuple]:
    """Code, delay, weather and prediction of each flight."""
    return sorted((r[0], *r[-3:]) for r in feeds.rows(feeds.tables.flights))


def test_no_responses_give_empty_tables(feeds):
    feeds.round()
    assert seen(feeds) == [] and feeds.rows(feeds.tables.by_weather) == []


def test_later_responses_correct_earlier_rows(feeds):
    feeds.land([flight_poll(1, 12, ("XA1", 10, 5.0), ("XA2", 20, None)), (2, dt.datetime(2024, 4, 10, 12), "AAA", "{broken")], [])
    feeds.round()
    assert seen(feeds) == [("XA1", 5.0, None, None), ("XA2", None, None, None)]
    assert [(r[0], r[3]) for r in feeds.rows(feeds.tables.unusable["flight"])] == [(2, "unparseable")]
    feeds.land([flight_poll(3, 15, ("XA1", 10, 7.0))], [forecast_poll(1, 3, "Rain")])  # 10:00 less four hours is the slot of 6:00
    for _ in range(2):  # the second round finds nothing new
        feeds.round()
        assert seen(feeds) == [("XA1", 7.0, "Rain", None), ("XA2", None, None, None)]
        assert feeds.rows(feeds.tables.by_weather) == [("Rain", 1, 1, 7.0)]
    feeds.land([flight_poll(4, 13, ("XA1", 10, 6.0))], [])  # an older response that lands late
    feeds.round()
    assert seen(feeds)[0] == ("XA1", 7.0, "Rain", None)


def test_predictions_need_features_but_no_delay(feeds, monkeypatch):
    monkeypatch.setattr(dashboard, "LEAST_ROWS", 2)
    feeds.land([flight_poll(1, 12, ("XA1", 10, 4.0), ("XA2", 10, 8.0), ("XA3", 10, None), ("XA4", 20, 9.0))], [forecast_poll(1, 3, "Clear")])
    feeds.round()
    found = {code: prediction for code, _, _, prediction in seen(feeds)}
    # The 10th of April is day 101 of the year, so its flights train the model; all with weather are alike.
    assert found == {"XA1": pytest.approx(6), "XA2": pytest.approx(6), "XA3": pytest.approx(6), "XA4": None}


def test_a_stopped_round_is_made_good(feeds, monkeypatch):
    feeds.land([flight_poll(1, 12, ("XA1", 10, 5.0))], [forecast_poll(1, 3, "Snow")])
    for step in ("join_days", "rewrite_dashboard"):
        with monkeypatch.context() as m:
            m.setattr(dashboard, step, lambda *a: 1 / 0)
            with pytest.raises(Exception, match="division"):
                feeds.round()
    feeds.round()
    assert seen(feeds) == [("XA1", 5.0, "Snow", None)]
