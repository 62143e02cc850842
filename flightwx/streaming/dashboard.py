"""The three-hourly round behind the dashboard, from newly stored responses of both feeds to the
tables that it shows.

Responses are taken in once. Slot weather, clean flights and their join are brought up to date for the days that
the new rows touch. Every round then fits the delay model anew and rewrites the dashboard's tables, as a new model
changes every prediction. Each step can be repeated: a round that was stopped is made good by the next one, and
a round without new responses leaves all tables with the same rows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightwx.operators import model
from flightwx.operators.analytics import delay_by_weather, delay_trend
from flightwx.operators.flights import clean_flights
from flightwx.operators.joins import join_flight_weather
from flightwx.operators.weather import consolidate_forecasts
from flightwx.schemas import (
    CLEAN_FLIGHT_COLUMNS,
    FLIGHT_SNAPSHOT_SCHEMA,
    FORECAST_ROW_SCHEMA,
    SLOT_WEATHER_COLUMNS,
    WEATHER_VALUE_COLUMNS,
)
from flightwx.sources.files import overwrite_partitions, overwrite_table
from flightwx.sources.payloads import (
    flatten_flights,
    flatten_forecasts,
    parse_flight_payloads,
    parse_forecast_payloads,
    unusable_payloads,
)
from flightwx.streaming.jobs import FlightWeatherTables, upsert_clean_flights_batch, upsert_slot_weather_batch
from flightwx.streaming.runner import partition_filter, read_if_exists, run_batches, write_batch_folder

#: Training rows that a model needs before its predictions are shown.
LEAST_ROWS = 100
FLIGHT_COLUMNS = ["flight_iata", "departure_scheduled", "departure_actual", "arrival_scheduled", "arrival_actual",
                  "departure_iata", "arrival_iata", "airline_iata", "departure_delay", "weather_main", "predicted_delay"]


class DashboardTables(FlightWeatherTables):
    """Folders of the maintained tables, of those that the dashboard reads, and of unusable responses."""

    def __init__(self, root: str):
        super().__init__(root)
        r = root.rstrip("/")
        self.flights = f"{r}/dashboard/flights"
        self.trend = f"{r}/dashboard/delay_trend"
        self.by_weather = f"{r}/dashboard/delay_by_weather"
        self.by_route = f"{r}/dashboard/prediction_by_route"
        self.model = f"{r}/dashboard/delay_model"
        self.unusable = {feed: f"{r}/unusable_{feed}_responses" for feed in ("flight", "forecast")}


def _clean(spark: SparkSession, t: DashboardTables) -> DataFrame:
    found = read_if_exists(spark, t.clean)
    return clean_flights(spark.createDataFrame([], FLIGHT_SNAPSHOT_SCHEMA)).withColumn("slot_day", F.lit(None).cast("date")) if found is None else found


def _slot_weather(spark: SparkSession, t: DashboardTables) -> DataFrame:
    found = read_if_exists(spark, t.slot_weather)
    return consolidate_forecasts(spark.createDataFrame([], FORECAST_ROW_SCHEMA)).withColumn("slot_day", F.lit(None).cast("date")) if found is None else found


def _with_weather(clean: DataFrame, weather: DataFrame, sites: DataFrame) -> DataFrame:
    """Every clean flight with the weather of its departure site and slot, NULL without any."""
    flights = clean.select(*CLEAN_FLIGHT_COLUMNS, "slot_day")
    return join_flight_weather(flights, weather.select(*SLOT_WEATHER_COLUMNS), sites, how="left")


def join_days(spark: SparkSession, t: DashboardTables, sites: DataFrame, days: list) -> None:
    """Join the flights of ``days`` to their weather anew. A flight and its weather share a slot and so a day."""
    if days:
        touched = partition_filter("slot_day", days)
        overwrite_partitions(_with_weather(_clean(spark, t).filter(touched), _slot_weather(spark, t).filter(touched), sites), t.joined, ["slot_day"])


def rewrite_dashboard(spark: SparkSession, t: DashboardTables, sites: DataFrame) -> None:
    """Fit the model on all joined flights and rewrite the tables that the dashboard reads.

    * ``flights``: every clean flight with its weather and predicted delay. The prediction is NULL where a feature is
      unknown, and everywhere while the model has fewer than ``LEAST_ROWS`` training rows.
    * ``delay_trend``: delays per day, route and airline; ``delay_by_weather``: per condition, of flights with weather.
    * ``prediction_by_route``: observed and predicted delay of the flights for which both can be told.
    * ``delay_model``: the fitted coefficients, which ``plans.model_jobs`` can score with."""
    joined = read_if_exists(spark, t.joined)
    if joined is None:
        joined = _with_weather(_clean(spark, t), _slot_weather(spark, t), sites)
    fitted = model.fit_delay_model(model.delay_features(joined))
    overwrite_table(fitted.coalesce(1), t.model)
    enough = fitted.first()["n_train"] >= LEAST_ROWS

    def predicted(features: DataFrame) -> DataFrame:
        return features.withColumn("predicted_delay", model.predicted_delay(fitted, features) if enough else F.lit(None).cast("double"))

    route = ["departure_iata", "arrival_iata"]
    flights = predicted(model.flight_features(joined, keep=[*route, "airline_iata"])).withColumnRenamed("label", "departure_delay")
    overwrite_table(flights.select(*FLIGHT_COLUMNS), t.flights)
    overwrite_table(delay_trend(joined, by=[*route, "airline_iata"]), t.trend)
    overwrite_table(delay_by_weather(joined.dropna("all", subset=WEATHER_VALUE_COLUMNS)), t.by_weather)
    overwrite_table(model.prediction_by_route(predicted(model.delay_features(joined, keep=route))), t.by_route)


def refresh_dashboard(flight_polls: DataFrame, forecast_polls: DataFrame, sites: DataFrame, tables_root: str, checkpoint: str) -> None:
    """One round: take in the responses stored since the last one (two streams of polls), forecasts first, and rewrite
    the dashboard's tables (see :class:`DashboardTables`).

    Unusable responses are set aside by ``poll_id`` and reason. Later responses correct earlier rows, so the result
    doesn't depend on how responses are split into rounds. ``checkpoint`` is a folder for both streams' progress."""
    spark, t = sites.sparkSession, DashboardTables(tables_root)

    def take_in(feed: str, parse: Callable, flatten: Callable, upsert: Callable[[DataFrame, int], list]) -> Callable[[DataFrame, int], None]:
        def batch_fn(batch: DataFrame, batch_id: int) -> None:
            parsed = parse(batch).persist()
            write_batch_folder(unusable_payloads(parsed, feed), t.unusable[feed], batch_id)
            days = upsert(flatten(parsed), batch_id)
            parsed.unpersist()
            join_days(spark, t, sites, days)
        return batch_fn

    c = checkpoint.rstrip("/")
    run_batches(forecast_polls, take_in("forecast", parse_forecast_payloads, flatten_forecasts,
                                        lambda rows, i: upsert_slot_weather_batch(rows, i, t.forecast_sums, t.slot_weather)), f"{c}/forecasts")
    run_batches(flight_polls, take_in("flight", parse_flight_payloads, flatten_flights,
                                      lambda rows, i: upsert_clean_flights_batch(rows, i, t.clean)), f"{c}/flights")
    rewrite_dashboard(spark, t, sites)
