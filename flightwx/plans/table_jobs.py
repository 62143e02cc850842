"""Jobs that write tables: landing flattened rows as CSV, setting invalid rows aside, compacting the raw histories,
backfilling clean flights for a date range and building the dashboard mart. Each writes to
the folder it is given (by default a new folder under the session's shared checkpoint
folder) and returns the written table read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightwx.functions.columns import wall_clock_date
from flightwx.operators import quality
from flightwx.operators.flights import clean_flights
from flightwx.operators.nearby import nearest_sites
from flightwx.operators.weather import consolidate_forecasts
from flightwx.plans import pipelines as P
from flightwx.plans.payload_jobs import flight_rows, forecast_rows
from flightwx.schemas import (
    CLEAN_FLIGHT_COLUMNS,
    FLIGHT_FEED_COLUMNS,
    FLIGHT_FEED_SCHEMA,
    FLIGHT_SNAPSHOT_COLUMNS,
    FORECAST_FEED_COLUMNS,
    FORECAST_FEED_SCHEMA,
    FORECAST_ROW_COLUMNS,
    SITE_KEY,
    WEATHER_VALUE_COLUMNS,
)
from flightwx.sources import files, tables


def _target(spark: SparkSession, target: str | None, name: str) -> str:
    return target or tables.fresh_dir(spark, name)


def land_flight_snapshots(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Land flattened flight rows as headered CSV, one folder per poll stamp (appending), and
    read the landed files back with the declared 31-column schema plus ``snapshot``."""
    path = _target(spark, target, "landed_flights")
    files.land_snapshots(flight_rows(spark, root), path, FLIGHT_FEED_COLUMNS)
    return files.read_landed(spark, path, FLIGHT_FEED_SCHEMA)


def land_forecast_rows(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Land flattened forecast rows as headered CSV, one folder per poll stamp, and read back."""
    path = _target(spark, target, "landed_forecasts")
    files.land_snapshots(forecast_rows(spark, root), path, FORECAST_FEED_COLUMNS)
    return files.read_landed(spark, path, FORECAST_FEED_SCHEMA)


def compact_flight_history(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Rewrite the raw flight history without exact repeats, partitioned by flight date;
    only the dates present are replaced, so a rerun leaves the same rows."""
    path = _target(spark, target, "flight_history")
    files.overwrite_partitions(P.snapshots(spark, root).distinct(), path, ["flight_date"])
    return spark.read.parquet(path).select(*FLIGHT_SNAPSHOT_COLUMNS)


def compact_forecast_history(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Rewrite the raw forecast history without exact repeats, partitioned by fetch date."""
    path = _target(spark, target, "forecast_history")
    rows = P.forecasts(spark, root).distinct().withColumn("fetch_date", F.to_date("fetched_at"))
    files.overwrite_partitions(rows, path, ["fetch_date"])
    return spark.read.parquet(path).select(*FORECAST_ROW_COLUMNS)


def backfill_clean_flights(spark: SparkSession, root: str, start: str | None = None, end: str | None = None,
                           target: str | None = None) -> DataFrame:
    """Clean the snapshots of flight dates ``start``..``end`` (inclusive) on their own and
    make those dates' partitions of a table partitioned by flight date hold exactly these
    rows (a date left without clean rows is emptied). Without a range, the whole span of
    flight dates in the snapshots is backfilled. The cleaned rows are checkpointed once, so
    the write and the list of dates they cover read the same rows."""
    raw = P.snapshots(spark, root)
    if start is None or end is None:
        span = raw.agg(F.min("flight_date").alias("lo"), F.max("flight_date").alias("hi")).first()
        start, end = start or span["lo"], end or span["hi"]
    in_range = raw.filter(F.col("flight_date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    rows = clean_flights(in_range, keep=["flight_date"]).checkpoint(eager=True)
    path = _target(spark, target, "clean_flights_by_date")
    files.replace_partitions(rows, path, "flight_date", start, end)
    return rows


def build_delay_mart(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Flights with weather, plus ``dep_date`` (scheduled departure's wall-clock date),
    written as a table partitioned by ``dep_date``; a rewrite replaces the whole table."""
    rows = P.joined(spark, root).withColumn("dep_date", wall_clock_date("departure_scheduled"))
    path = _target(spark, target, "delay_mart")
    files.overwrite_table(rows, path, ["dep_date"])
    return spark.read.parquet(path).select(*CLEAN_FLIGHT_COLUMNS, *WEATHER_VALUE_COLUMNS, "dep_date")


def quarantine_flight_snapshots(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write valid flight snapshots and those that break a rule to the two sides of one table;
    returns the latter, each with the first rule it breaks."""
    return _set_aside(quality.flag_flight_snapshots(P.snapshots(spark, root), P.sites(spark, root)),
                      _target(spark, target, "checked_flights"))


def quarantine_forecast_rows(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write valid forecast rows and those that break a rule to the two sides of one table;
    returns the latter, each with the first rule it breaks."""
    return _set_aside(quality.flag_forecast_rows(P.forecasts(spark, root), P.sites(spark, root)),
                      _target(spark, target, "checked_forecasts"))


def nearest_site_slot_weather(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Slot weather from all forecasts, those polled at a slightly wrong coordinate given to the nearest airport site.
    Forecasts that belong to no site are set aside in the written table. ``n_moved`` counts those from another coordinate."""
    raw, sites = P.forecasts(spark, root), P.sites(spark, root)
    reason = F.when(F.col("site_lat").isNull(), F.lit("no site near"))
    placed = raw.join(nearest_sites(raw, sites), SITE_KEY, "left").withColumn("reason", reason)
    path = _target(spark, target, "forecasts_by_site")
    files.write_sides(placed, path)
    kept = files.read_side(spark, path, placed.schema, set_aside=False)
    moved = (F.col("lat") != F.col("site_lat")) | (F.col("lon") != F.col("site_lon"))
    rows = kept.withColumn("moved", moved).drop(*SITE_KEY).withColumnsRenamed({"site_lat": "lat", "site_lon": "lon"})
    return consolidate_forecasts(rows, counts=[F.count("*").alias("n_forecasts"), F.count_if("moved").alias("n_moved")])


def _set_aside(flagged: DataFrame, path: str) -> DataFrame:
    files.write_sides(flagged, path)
    return files.read_side(flagged.sparkSession, path, flagged.schema, set_aside=True)
