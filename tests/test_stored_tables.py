"""Stored tables keep their rows whatever a later job runs into."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from flightwx.functions.columns import local_to_utc
from flightwx.operators.history import forecast_drift_by_lead
from flightwx.schemas import FLIGHT_FEED_SCHEMA, FORECAST_FEED_SCHEMA, FORECAST_ROW_SCHEMA
from flightwx.sources import files
from flightwx.sources.tables import fresh_dir
from flightwx.streaming import jobs
from flightwx.streaming.runner import read_if_exists

SCHEMA = "n int, day string"


def test_a_new_checkpoint_adds_to_a_table(spark):
    landing, target = fresh_dir(spark, "landing"), fresh_dir(spark, "history")
    for run in range(2):
        spark.createDataFrame([(run, "a"), (run, "b")], SCHEMA).write.options(**files.CSV_OPTIONS).csv(f"{landing}/{run}")
        schema = spark.createDataFrame([], SCHEMA).schema
        for _ in range(2):  # the second time there is nothing new
            jobs.ingest_new_files(spark, f"{landing}/{run}", schema, target, f"{landing}-{run}")
    assert sorted(r.n for r in jobs.read_batch_table(spark, target).collect()) == [0, 0, 1, 1]


def test_landed_flights_are_ingested_with_their_poll_time(spark, sf0001):
    landing, target = fresh_dir(spark, "landing"), fresh_dir(spark, "history")
    rows = spark.read.parquet(f"{sf0001}/flight_snapshots.parquet").limit(50).select(*FLIGHT_FEED_SCHEMA.names, "fetched_at").cache()
    files.land_snapshots(rows, landing, FLIGHT_FEED_SCHEMA.names)
    jobs.ingest_files(files.stream_flights(spark, landing), target, fresh_dir(spark, "checkpoint"))
    got = jobs.read_batch_table(spark, target)
    assert got.where("source_file is null").count() == 0
    second = F.date_trunc("second", "fetched_at")
    assert sorted(map(str, got.select(second, "flight_iata").collect())) == sorted(map(str, rows.select(second, "flight_iata").collect()))


def test_forecast_files_name_their_site(spark):
    landing, target = fresh_dir(spark, "landing"), fresh_dir(spark, "history")
    row = spark.createDataFrame([[None] * len(FORECAST_FEED_SCHEMA)], FORECAST_FEED_SCHEMA).withColumn("main_temp", F.lit(280.0))
    row.write.options(**files.CSV_OPTIONS).csv(f"{landing}/1.36_-103.99/snapshot=20240301000000")
    jobs.ingest_files(files.stream_forecasts(spark, landing), target, fresh_dir(spark, "checkpoint"))
    assert [(r.lat, r.lon, r.fetched_at) for r in jobs.read_batch_table(spark, target).collect()] == [(1.36, -103.99, dt.datetime(2024, 3, 1))]


def test_only_a_missing_table_counts_as_none(spark):
    path = fresh_dir(spark, "table")
    assert read_if_exists(spark, path) is None
    os.makedirs(path.removeprefix("file:"))
    assert read_if_exists(spark, path) is None
    with open(f"{path.removeprefix('file:')}/part-0.parquet", "w") as f:
        f.write("made up for the test: not a Parquet file")
    with pytest.raises(Exception, match="(?i)parquet|footer"):
        read_if_exists(spark, path).count()


def test_partitions_get_few_files(spark):
    path = fresh_dir(spark, "table")
    rows = spark.range(20_000).select("id", (F.col("id") % 5).alias("day")).repartition(64)
    files.overwrite_partitions(rows, path, ["day"])
    assert spark.read.parquet(path).select(F.input_file_name()).distinct().count() <= 10


def test_a_reordered_header_is_refused(spark):
    path = fresh_dir(spark, "landing")
    spark.createDataFrame([("a", 1)], "day string, n int").write.options(**files.CSV_OPTIONS).csv(path)
    with pytest.raises(Exception, match="(?i)header"):
        files.scan_csv(spark, path, spark.createDataFrame([], SCHEMA).schema).collect()


def test_local_times(spark):
    cases = [("UTC", "2024-03-31 02:30:00", "2024-03-31 02:30:00"), ("Singapore", "2024-03-31 02:30:00", "2024-03-30 18:30:00"), ("Nowhere/Land", "2024-03-31 02:30:00", None),
             (None, "2024-03-31 02:30:00", None), ("Europe/Berlin", "2024-03-31 02:30:00", "2024-03-31 01:30:00"), ("Europe/Berlin", "2024-10-27 02:30:00", "2024-10-27 00:30:00")]
    got = spark.createDataFrame(cases, "zone string, t string, want string").select(local_to_utc(F.to_timestamp("t"), "zone").cast("string").alias("got"), "want").collect()
    assert [r.got for r in got] == [r.want for r in got]


def test_lead_time_counts_fractions_of_a_second(spark):
    slot = dt.datetime(2024, 3, 1, 3)
    rows = [(1.0, 2.0, slot, dt.datetime(2024, 3, 1, 0, 0, 0, 500_000), 280.0, "Rain")]
    raw = spark.createDataFrame(rows, "lat double, lon double, dt_txt timestamp, fetched_at timestamp, main_temp double, weather_main string")
    full = raw.select("*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in FORECAST_ROW_SCHEMA if f.name not in raw.columns])
    assert [r.lead_hours for r in forecast_drift_by_lead(full).collect()] == [0]


def test_a_merged_table_is_whole_again_after_a_lost_write(spark):
    # Made-up rows: the table loses its day, as when a write stops halfway; the next batch brings it back.
    target, schema = fresh_dir(spark, "merged"), "k string, v int, day string"
    order = [F.col("v").desc()]
    jobs.merge_by_key(spark.createDataFrame([("a", 1, "x"), ("b", 5, "x")], schema), 0, target, "day", ["k"], order)
    files.overwrite_table(spark.createDataFrame([], schema), target, ["day"])
    for _ in range(2):  # the second time is a replay
        jobs.merge_by_key(spark.createDataFrame([("a", 2, "x"), ("b", 4, "x"), ("c", 1, None)], schema), 1, target, "day", ["k"], order)
    assert sorted((r.k, r.v) for r in spark.read.parquet(target).collect()) == [("a", 2), ("b", 5), ("c", 1)]
