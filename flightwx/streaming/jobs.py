"""Incremental jobs over landed files.

* **Ingest**: landed files to a columnar history table, one folder per batch, with consumed files
  archived.
* **Runs**: the files of each run, or of each three-hour window, are cleaned or consolidated on their own and appended.
* **Recompute touched days**: each batch's rows are kept in a history, by day and batch. Every day that
  they touch is recomputed from all its history rows and replaced. Results are then independent of how
  files are split into runs, a replayed batch changes nothing, and a table whose replacement
  was cut short is whole again after the replay. A batch reads and rewrites only the days it touches."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from flightwx.functions.aggregates import delay_stats
from flightwx.functions.columns import file_stamp_time, normalized_status, time_slot
from flightwx.operators.flights import clean_flights, completed_flights, first_per_group, latest_then_smallest, select_flight_columns
from flightwx.operators.history import LIVE_COLUMNS
from flightwx.operators.joins import flight_weather
from flightwx.operators.silences import first_silences, overdue, report_stretches, single_reports
from flightwx.operators.weather import add_forecast_sums, consolidate_forecasts, forecast_sums, weather_from_sums, weather_versions, with_slot
from flightwx.schemas import (
    CLEAN_FLIGHT_COLUMNS,
    FLIGHT_KEY,
    FLIGHT_SNAPSHOT_COLUMNS,
    FLIGHT_TRIP_KEY,
    SITE_KEY,
    SLOT_WEATHER_COLUMNS,
    WEATHER_VALUE_COLUMNS,
)
from flightwx.sources.files import folder_names, overwrite_partitions, stream_csv
from flightwx.sources.payloads import (
    flatten_flights,
    flatten_forecasts,
    parse_flight_payloads,
    parse_forecast_payloads,
    unusable_payloads,
)
from flightwx.streaming.runner import (
    batch_name,
    distinct_values,
    materialize,
    partition_filter,
    read_if_exists,
    run_batches,
    write_batch_folder,
)

def run_start(source_file="source_file") -> Column:
    """Start of the epoch-aligned three-hour window holding a file's name stamp."""
    return time_slot(file_stamp_time(source_file))


def _day(ts) -> Column:
    """Partition value of a time: its UTC calendar date (a date column, so the folder names
    read back with the same type)."""
    return F.to_date(ts)


# Ingest --------------------------------------------------------------------------------------

def ingest_files(stream: DataFrame, history: str, checkpoint: str, archive: tuple[str, str] | None = None) -> StreamingQuery:
    """Append every newly landed row to a Parquet history table (see ``read_batch_table``), each
    file exactly once: a batch replayed after a crash replaces its own folder, and the source
    checkpoint means no file is read twice. archive: as in ``run_batches``."""
    return run_batches(stream, lambda batch, batch_id: write_batch_folder(batch, history, batch_id), checkpoint, archive=archive)


def ingest_new_files(spark: SparkSession, path: str, schema: T.StructType, target: str, checkpoint: str,
                     archive: str | None = None) -> StreamingQuery:
    """Consume each file landed under ``path`` once into the Parquet history ``target``
    (declared schema, no inference), archiving consumed files to ``archive`` when given.
    With no new files the run does nothing."""
    return ingest_files(stream_csv(spark, path, schema), target, checkpoint, (path, archive) if archive else None)


# One run per schedule -------------------------------------------------------------------------

def incremental_flights(stream: DataFrame, target: str, checkpoint: str, archive: tuple[str, str] | None = None) -> StreamingQuery:
    """The three-hourly flight job: each run (one trigger) cleans the files landed since the
    previous run and appends the result; deduplication covers one run, so a flight completed in two runs
    is appended by both. The run's rows go to ``target/batch_id=<id>`` (replaced on replay).
    archive: as in ``run_batches``."""
    def batch_fn(batch: DataFrame, batch_id: int) -> None:
        write_batch_folder(clean_flights(batch), target, batch_id)
    return run_batches(stream, batch_fn, checkpoint, archive=archive)


def incremental_forecasts(stream: DataFrame, target: str, checkpoint: str, archive: tuple[str, str] | None = None) -> StreamingQuery:
    """The three-hourly forecast job: each run consolidates the files landed since the
    previous run to one row per site and slot and appends them."""
    def batch_fn(batch: DataFrame, batch_id: int) -> None:
        write_batch_folder(consolidate_forecasts(batch), target, batch_id)
    return run_batches(stream, batch_fn, checkpoint, archive=archive)


def window_runs(stream: DataFrame, start: Column, compute: Callable[[DataFrame], DataFrame], history: str, target: str,
                checkpoint: str, archive: tuple[str, str] | None = None, needed: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> StreamingQuery:
    """One result per three-hour window of landed files, however many triggers they arrive in. ``start`` gives a
    row's window, ``compute`` the result of rows with ``run_start`` and its partition ``run``. What ``compute`` needs of
    the rows, by ``needed``, is kept in ``history``; a window that gets more files is computed anew from all of them,
    other windows aren't touched."""
    def batch_fn(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("run_start", start).withColumn("run", F.date_format("run_start", "yyyyMMdd'T'HH"))
        recompute_touched(needed(rows), batch_id, history, target, "run", compute)
    return run_batches(stream, batch_fn, checkpoint, archive=archive)


def _to_clean(rows: DataFrame) -> DataFrame:
    """The rows and columns from which :func:`clean_flights` makes the clean flights of a window."""
    return completed_flights(select_flight_columns(rows, keep=["fetched_at", "run_start", "run"]))


def flight_runs(stream: DataFrame, target: str, checkpoint: str, archive: tuple[str, str] | None = None) -> StreamingQuery:
    """Clean flights of each three-hour window of polls on its own, with ``run_start`` and ``fetched_at``."""
    return window_runs(stream, time_slot("fetched_at"), lambda rows: clean_flights(rows, by=["run_start", "run"], keep=["fetched_at"]),
                       f"{target.rstrip('/')}_history", target, checkpoint, archive, _to_clean)


def forecast_runs(stream: DataFrame, target: str, checkpoint: str, archive: tuple[str, str] | None = None) -> StreamingQuery:
    """Slot weather of each three-hour window of polls on its own, with ``run_start``."""
    return window_runs(stream, time_slot("fetched_at"), lambda rows: consolidate_forecasts(rows, by=["run_start", "run", *SITE_KEY]),
                       f"{target.rstrip('/')}_history", target, checkpoint, archive)


def incremental_clean_flights(stream: DataFrame, history: str, target: str, checkpoint: str) -> StreamingQuery:
    """As :func:`flight_runs`, with windows by the stamp in ``source_file``."""
    return window_runs(stream, run_start(), lambda rows: clean_flights(rows, by=["run_start", "run"]), history, target, checkpoint, needed=_to_clean)


def incremental_slot_weather(stream: DataFrame, history: str, target: str, checkpoint: str) -> StreamingQuery:
    """As :func:`forecast_runs`, with windows by the stamp in ``source_file``."""
    return window_runs(stream, run_start(), lambda rows: consolidate_forecasts(rows, by=["run_start", "run", *SITE_KEY]), history, target, checkpoint)


# Recompute touched partitions ----------------------------------------------------------------

def recompute_touched(batch: DataFrame, batch_id: int, history: str, target: str, part: str,
                      compute: Callable[[DataFrame], DataFrame]) -> list:
    """Keep ``batch`` (which carries the partition column ``part``) in ``history``, recompute
    ``compute`` over every history row of the partitions the batch touches, and replace those
    partitions of ``target``. Returns the touched partition values."""
    spark = batch.sparkSession
    named = batch.withColumn("batch_id", F.lit(batch_name(spark, batch_id)))
    seen = Observation()
    overwrite_partitions(named, history, [part, "batch_id"], (seen, F.collect_set(part).alias("values"), F.count_if(F.col(part).isNull()).alias("nulls")))
    touched = [*seen.get["values"], *([None] if seen.get["nulls"] else [])]
    if not touched:
        return touched
    days = [f"{history.rstrip('/')}/{part}={'__HIVE_DEFAULT_PARTITION__' if day is None else day}" for day in touched]
    rows = spark.read.schema(named.schema).option("basePath", history).parquet(*days)
    overwrite_partitions(compute(rows.drop("batch_id")), target, [part])
    return touched


def _to_consolidate(stream: DataFrame) -> DataFrame:
    """The rows and columns of a stream of forecasts from which slot weather is made. Chosen before the stream is cut into
    batches, as Spark then doesn't parse the others: a batch itself comes with all columns of its stream."""
    return with_slot(stream.select(*SLOT_WEATHER_COLUMNS))


def _to_merge(stream: DataFrame) -> DataFrame:
    """As :func:`_to_consolidate`, for clean flights of a stream of snapshots."""
    return completed_flights(select_flight_columns(stream, keep=["fetched_at"]))


def upsert_slot_weather_batch(batch: DataFrame, batch_id: int, sums: str, target: str) -> list:
    """Bring the slot weather of the days a batch touches up to date; returns these days.

    ``sums`` holds for each slot day a generation of ``forecast_sums`` per batch that touched it, each with all
    forecasts until then. A batch adds its own rows to the newest one before it, so it never reads old
    forecasts again, and a replayed batch makes the same generation once more."""
    spark = batch.sparkSession
    own = materialize(forecast_sums(batch).withColumn("slot_day", _day("dt_txt")))
    days = distinct_values(own, "slot_day")
    if not days:
        return days
    name = batch_name(spark, batch_id)
    made = {day: folder_names(spark, f"{sums.rstrip('/')}/slot_day={day}") for day in days}
    earlier = [g for gs in made.values() for g in gs if g.endswith(f"_{name}")]
    last = max((g for gs in made.values() for g in gs), default="generation=000000000")
    generation = earlier[0] if earlier else f"generation={int(last.split('=')[1][:9]) + 1:09d}_{name}"
    newest = [f"{sums.rstrip('/')}/slot_day={day}/{max(g for g in gs if g < generation)}" for day, gs in made.items() if any(g < generation for g in gs)]
    rows = own
    if newest:
        rows = own.unionByName(spark.read.schema(own.schema).option("basePath", sums).parquet(*newest).select(*own.columns))
    added = add_forecast_sums(rows, by=[*SITE_KEY, "slot_day"]).withColumn("generation", F.lit(generation.split("=")[1]))
    added = materialize(added)
    overwrite_partitions(added, sums, ["slot_day", "generation"])
    overwrite_partitions(weather_from_sums(added, keep=["slot_day"]), target, ["slot_day"])
    return days


def upsert_slot_weather(stream: DataFrame, sums: str, target: str, checkpoint: str) -> StreamingQuery:
    return run_batches(_to_consolidate(stream), lambda b, i: upsert_slot_weather_batch(b, i, sums, target), checkpoint)


def slot_weather_history(stream: DataFrame, sums: str, target: str, checkpoint: str) -> StreamingQuery:
    """Keep every version of the slot weather in ``target`` (see ``weather_versions``), by slot day.

    Each run adds its forecasts' sums to ``sums`` and makes the versions of the days it touches from the sums there,
    so it never reads old forecasts again. Forecasts that landed late count from when they were fetched."""
    def batch_fn(batch: DataFrame, batch_id: int) -> None:
        own = forecast_sums(batch.withColumn("run_start", time_slot("fetched_at")), by=[*SITE_KEY, "run_start"])
        recompute_touched(own.withColumn("slot_day", _day("dt_txt")), batch_id, sums, target, "slot_day",
                          lambda rows: weather_versions(rows, keep=["slot_day"]))
    return run_batches(stream, batch_fn, checkpoint)


# Flights gone silent -------------------------------------------------------------------------

def overdue_flights(stream: DataFrame, tables_root: str, checkpoint: str) -> StreamingQuery:
    """Raise an alert for each flight that the feed stops reporting before it has ended.

    Per flight only the stretches of time are kept in which it was reported without a long silence. The table
    ``unfinished`` holds the flights whose first stretch ended without their end being known, which are few. After
    each batch it is held against the newest poll of any flight, so a silence is noticed without news of the
    flight itself. ``alerts`` gets one folder per batch with the alerts not raised before; a replayed batch makes the same folder.
    :func:`read_overdue` gives all silences as they are known now, with alerts corrected by late news."""
    r = tables_root.rstrip("/")

    def batch_fn(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        reported = report_stretches(single_reports(batch)).withColumn("dep_day", _day("departure_scheduled"))
        recompute_touched(reported, batch_id, f"{r}/stretches", f"{r}/unfinished", "dep_day", lambda rows: first_silences(rows, keep=["dep_day"]))
        own = spark.read.schema(reported.schema.add("batch_id", "string")).parquet(f"{r}/stretches").filter(F.col("batch_id") == batch_name(spark, batch_id))
        write_batch_folder(own.agg(F.max("until").alias("fetched_at")), f"{r}/newest_poll", batch_id)
        alerts = read_overdue(spark, r).drop("seen_again_at")
        raised = read_if_exists(spark, f"{r}/alerts")
        if raised is not None:
            same = [alerts[c].eqNullSafe(raised[c]) for c in (*FLIGHT_KEY, "last_seen_at")]
            alerts = alerts.join(raised.filter(F.col("batch_id") != batch_name(spark, batch_id)), same, "left_anti")
        write_batch_folder(materialize(alerts), f"{r}/alerts", batch_id)
    return run_batches(stream, batch_fn, checkpoint)


def read_overdue(spark: SparkSession, tables_root: str) -> DataFrame:
    """Flights that were ever overdue, with their first silence, by all snapshots so far."""
    r = tables_root.rstrip("/")
    newest = spark.read.parquet(f"{r}/newest_poll").agg(F.max("fetched_at")).first()[0]
    return overdue(spark.read.parquet(f"{r}/unfinished"), newest)


# Merge by key --------------------------------------------------------------------------------

def merge_by_key(candidates: DataFrame, batch_id: int, target: str, part: str, keys: Sequence[str],
                 order: Sequence[Column]) -> list:
    """Keep in ``target``, per key, the first row under ``order`` of all batches so far. Each batch's own
    first rows stay in ``<target>_history``, from which the touched days are made anew."""
    def best(rows: DataFrame) -> DataFrame:
        return first_per_group(rows, keys, order)
    return recompute_touched(best(candidates), batch_id, f"{target.rstrip('/')}_history", target, part, best)


def upsert_clean_flights_batch(batch: DataFrame, batch_id: int, target: str) -> list:
    """Merge a batch's clean flights into ``target`` (partitioned by slot day); a stored
    row is replaced only by one fetched later (ties as in batch cleaning)."""
    cand = clean_flights(batch, keep=["fetched_at"]).withColumn("slot_day", _day("UTC_time_interval"))
    return merge_by_key(cand, batch_id, target, "slot_day", FLIGHT_TRIP_KEY, latest_then_smallest(CLEAN_FLIGHT_COLUMNS[:16]))


def upsert_clean_flights(stream: DataFrame, target: str, checkpoint: str) -> StreamingQuery:
    return run_batches(_to_merge(stream), lambda b, i: upsert_clean_flights_batch(b, i, target), checkpoint)


def upsert_latest_flight_status(stream: DataFrame, target: str, checkpoint: str) -> StreamingQuery:
    """Keep the newest snapshot of every flight; an older snapshot landing late never
    replaces a newer one."""
    def batch_fn(batch: DataFrame, batch_id: int) -> None:
        cand = batch.select(*FLIGHT_SNAPSHOT_COLUMNS).withColumn("dep_day", _day("departure_scheduled"))
        merge_by_key(cand, batch_id, target, "dep_day", FLIGHT_KEY, latest_then_smallest(FLIGHT_SNAPSHOT_COLUMNS))
    return run_batches(stream, batch_fn, checkpoint)


def stream_live_positions(stream: DataFrame, target: str, checkpoint: str) -> StreamingQuery:
    """Keep the latest reported position of every flight with live telemetry."""
    order = ([F.col("live_update_time").desc(), F.col("fetched_at").desc_nulls_last()]
             + [F.col(c).asc_nulls_last() for c in LIVE_COLUMNS])

    def batch_fn(batch: DataFrame, batch_id: int) -> None:
        cand = (batch.filter(F.col("live_update_time").isNotNull()).select(*LIVE_COLUMNS)
                     .withColumn("dep_day", _day("departure_scheduled")))
        merge_by_key(cand, batch_id, target, "dep_day", FLIGHT_KEY, order)
    return run_batches(stream, batch_fn, checkpoint)


# Views kept current ------------------------------------------------------------------------

def stream_status_counts(stream: DataFrame, target: str, checkpoint: str) -> StreamingQuery:
    """Snapshots per three-hour fetch window and normalised status. A stateful aggregation
    with no watermark, so late rows still count in their own window; the state holds one
    counter per window and status, and each run replaces the small result table."""
    counts = (stream.groupBy(time_slot("fetched_at").alias("window_start"),
                             normalized_status("flight_status").alias("status"))
                    .agg(F.count(F.lit(1)).alias("n")))
    q = (counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
               .foreachBatch(lambda b, i: b.write.mode("overwrite").parquet(target))
               .trigger(availableNow=True).start())
    q.awaitTermination()
    return q


class FlightWeatherTables:
    """Folders of the continuously maintained flight-weather tables: clean flights, sums of
    forecasts, slot weather, the joined rows and per-day partial delay sums, all partitioned
    by slot day."""

    def __init__(self, root: str):
        r = root.rstrip("/")
        self.clean = f"{r}/clean_flights"
        self.forecast_sums = f"{r}/forecast_sums"
        self.slot_weather = f"{r}/slot_weather"
        self.joined = f"{r}/flight_weather"
        self.partials = f"{r}/delay_by_weather_days"
        self.slot_departures = f"{r}/slot_departures"


def refresh_joined_days(spark: SparkSession, t: FlightWeatherTables, sites: DataFrame, days: list) -> None:
    """Recompute the joined rows and the per-day delay sums of ``days`` from the current clean
    flights and slot weather. A flight and its weather share a slot and so a slot day."""
    if not days:
        return
    clean = read_if_exists(spark, t.clean)
    weather = read_if_exists(spark, t.slot_weather)
    if clean is None or weather is None:
        return
    c = clean.filter(partition_filter("slot_day", days)).select(*CLEAN_FLIGHT_COLUMNS)
    w = weather.filter(partition_filter("slot_day", days)).select(*SLOT_WEATHER_COLUMNS)
    joined = materialize(flight_weather(c, w, sites).withColumn("slot_day", _day("UTC_time_interval")))
    overwrite_partitions(joined, t.joined, ["slot_day"])
    partial = joined.groupBy("slot_day", "weather_main").agg(
        F.count(F.lit(1)).alias("n_flights"), F.count("departure_delay").alias("n_delays"),
        F.sum("departure_delay").alias("sum_delay"))
    overwrite_partitions(partial, t.partials, ["slot_day"])


def flight_weather_streams(flights: DataFrame, forecasts: DataFrame, sites: DataFrame, tables_root: str,
                           flight_checkpoint: str, forecast_checkpoint: str) -> tuple[StreamingQuery, StreamingQuery]:
    """Run one round of both feeds: forecasts first (slot weather of touched days), then
    flights (merged clean flights), refreshing the joined rows of every touched day after
    each batch. Later forecasts correct the weather of flights already joined."""
    t = FlightWeatherTables(tables_root)
    spark = flights.sparkSession

    def forecast_batch(batch: DataFrame, batch_id: int) -> None:
        days = upsert_slot_weather_batch(batch, batch_id, t.forecast_sums, t.slot_weather)
        refresh_joined_days(spark, t, sites, days)

    def flight_batch(batch: DataFrame, batch_id: int) -> None:
        days = upsert_clean_flights_batch(batch, batch_id, t.clean)
        refresh_joined_days(spark, t, sites, days)

    qf = run_batches(_to_consolidate(forecasts), forecast_batch, forecast_checkpoint)
    ql = run_batches(_to_merge(flights), flight_batch, flight_checkpoint)
    return ql, qf


def stream_slot_departures(stream: DataFrame, tables_root: str, checkpoint: str) -> StreamingQuery:
    """Completed departures per airport and slot, each flight counted once as in the clean
    table: merge the batch into the clean flights, then recompute the touched slot days."""
    t = FlightWeatherTables(tables_root)
    spark = stream.sparkSession

    def batch_fn(batch: DataFrame, batch_id: int) -> None:
        days = upsert_clean_flights_batch(batch, batch_id, t.clean)
        if not days:
            return
        c = spark.read.parquet(t.clean).filter(partition_filter("slot_day", days))
        per = c.groupBy("slot_day", "departure_iata", "UTC_time_interval").agg(*delay_stats("departure_delay"))
        overwrite_partitions(per, t.slot_departures, ["slot_day"])
    return run_batches(_to_merge(stream), batch_fn, checkpoint)


def read_joined(spark: SparkSession, tables_root: str) -> DataFrame:
    return spark.read.parquet(FlightWeatherTables(tables_root).joined).select(*CLEAN_FLIGHT_COLUMNS, *WEATHER_VALUE_COLUMNS)


def read_delay_by_weather(spark: SparkSession, tables_root: str) -> DataFrame:
    """The delay-by-weather view from the per-day partial sums (one row per day and
    condition, so this final step reads a calendar-sized table)."""
    p = spark.read.parquet(FlightWeatherTables(tables_root).partials)
    return p.groupBy("weather_main").agg(
        F.sum("n_flights").alias("n_flights"), F.sum("n_delays").alias("n_delays"),
        F.try_divide(F.sum("sum_delay"), F.sum("n_delays")).alias("avg_delay"))


def read_slot_departures(spark: SparkSession, tables_root: str) -> DataFrame:
    p = spark.read.parquet(FlightWeatherTables(tables_root).slot_departures)
    return p.select("departure_iata", "UTC_time_interval", "n_flights", "n_delays", "avg_delay")


# Payload streams -----------------------------------------------------------------------------

def stream_flatten_payloads(stream: DataFrame, feed: str, rows_table: str, quarantine_table: str,
                            checkpoint: str) -> StreamingQuery:
    """Flatten stored responses as they arrive: typed rows to ``rows_table`` and unusable
    responses (by ``poll_id``) to ``quarantine_table``, one folder per batch id each."""
    parse, flatten = ((parse_flight_payloads, flatten_flights) if feed == "flight"
                      else (parse_forecast_payloads, flatten_forecasts))

    def batch_fn(batch: DataFrame, batch_id: int) -> None:
        parsed = parse(batch).persist()
        write_batch_folder(flatten(parsed), rows_table, batch_id)
        write_batch_folder(unusable_payloads(parsed, feed), quarantine_table, batch_id)
        parsed.unpersist()
    return run_batches(stream, batch_fn, checkpoint)


def read_batch_table(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(table).drop("batch_id")
