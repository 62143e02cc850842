"""The shared stages every report is built from: clean flights, consolidated slot weather,
flights joined to weather, and the newest snapshot per flight. Each takes the folder that
holds the stored tables and returns a lazy DataFrame, so Catalyst sees (and prunes) the
whole plan of the report that uses it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightwx.operators.flights import clean_flights, latest_flight_status
from flightwx.operators.joins import flight_weather
from flightwx.operators.weather import consolidate_forecasts
from flightwx.sources import tables


def clean(spark: SparkSession, root: str, zone: str | None = None) -> DataFrame:
    tables.prepare_session(spark)
    return clean_flights(tables.flight_snapshots(spark, root), zone=zone)


def slot_weather(spark: SparkSession, root: str) -> DataFrame:
    tables.prepare_session(spark)
    return consolidate_forecasts(tables.forecast_rows(spark, root))


def sites(spark: SparkSession, root: str) -> DataFrame:
    return tables.airport_sites(spark, root)


def joined(spark: SparkSession, root: str, zone: str | None = None) -> DataFrame:
    """Clean flights with the consolidated weather of their departure site and slot."""
    return flight_weather(clean(spark, root, zone=zone), slot_weather(spark, root), sites(spark, root))


def latest(spark: SparkSession, root: str) -> DataFrame:
    tables.prepare_session(spark)
    return latest_flight_status(tables.flight_snapshots(spark, root))


def snapshots(spark: SparkSession, root: str) -> DataFrame:
    tables.prepare_session(spark)
    return tables.flight_snapshots(spark, root)


def forecasts(spark: SparkSession, root: str) -> DataFrame:
    tables.prepare_session(spark)
    return tables.forecast_rows(spark, root)
