"""Landed files and written tables: CSV round trips with awkward values, append-only landing,
scans that recover the poll time, and the partitioned table jobs."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from flightwx.functions.columns import snapshot_time
from flightwx.plans import table_jobs
from flightwx.schemas import FORECAST_FEED_COLUMNS, FORECAST_FEED_SCHEMA, FORECAST_ROW_SCHEMA
from flightwx.sources import files, tables
from tests.rows import assert_same_rows


def _forecast(i, fetched, text):
    row = {c: None for c in FORECAST_ROW_SCHEMA.names}
    row.update(dt_txt=dt.datetime(2024, 4, 10, 3 * i, 0, 0, 123456), main_temp=280.0 + i, weather_main=text,
               weather_description="line one\nline \"two\", three", weather_icon=" 10d ", fetched_at=fetched,
               lat=40.0, lon=-74.0, source_file=f"forecasts/x/5_days_3_hour_forecast_{fetched:%Y%m%d%H%M%S}.csv")
    return tuple(row[c] for c in FORECAST_ROW_SCHEMA.names)


def test_land_append_and_read_back(spark):
    path = tables.fresh_dir(spark, "landing")
    t1, t2 = dt.datetime(2024, 4, 10, 0, 0), dt.datetime(2024, 4, 10, 3, 0)
    # Made-up rows with commas, quotes, a newline, padding spaces and non-ASCII text.
    first = spark.createDataFrame([_forecast(0, t1, "Clear"), _forecast(1, t1, "Bruma ñ")], FORECAST_ROW_SCHEMA)
    files.land_snapshots(first, path, FORECAST_FEED_COLUMNS)
    second = spark.createDataFrame([_forecast(2, t2, "Rain")], FORECAST_ROW_SCHEMA)
    files.land_snapshots(second, path, FORECAST_FEED_COLUMNS)
    folders = sorted(f for f in os.listdir(path) if f.startswith("snapshot="))
    assert folders == ["snapshot=20240410000000", "snapshot=20240410030000"]
    back = files.read_landed(spark, path, FORECAST_FEED_SCHEMA)
    want = first.unionByName(second).select(*FORECAST_FEED_COLUMNS, F.date_format("fetched_at", "yyyyMMddHHmmss").alias("snapshot"))
    assert_same_rows([tuple(r) for r in back.collect()], [tuple(r) for r in want.collect()])
    scanned = files.scan_forecasts(spark, path).select("weather_main", "fetched_at").collect()
    assert sorted((r.weather_main, r.fetched_at) for r in scanned) == [("Bruma ñ", t1), ("Clear", t1), ("Rain", t2)]


def test_snapshot_time_reads_folder_and_file_stamps(spark):
    df = spark.createDataFrame([("a/snapshot=20240410030000/part-0.csv",), ("flights/AAA/real_time_flights_20240229180749.csv",),
                                ("no/stamp.csv",), ("bad_20241399999999.csv",)], "p string")
    got = [r[0] for r in df.select(snapshot_time("p")).collect()]
    assert got == [dt.datetime(2024, 4, 10, 3, 0), dt.datetime(2024, 2, 29, 18, 7, 49), None, None]


def test_compact_is_idempotent(spark, sf0001):
    target = tables.fresh_dir(spark, "compact")
    once = sorted(map(tuple, table_jobs.compact_flight_history(spark, sf0001, target).collect()), key=repr)
    twice = sorted(map(tuple, table_jobs.compact_flight_history(spark, sf0001, target).collect()), key=repr)
    distinct = sorted(map(tuple, tables.flight_snapshots(spark, sf0001).distinct().collect()), key=repr)
    assert once == twice == distinct


def test_backfill_replaces_only_its_dates(spark, sf0001):
    target = tables.fresh_dir(spark, "backfill")
    full = table_jobs.backfill_clean_flights(spark, sf0001, target=target)
    days = sorted(r[0] for r in full.select("flight_date").distinct().collect())
    lo, hi = days[2], days[4]
    part = table_jobs.backfill_clean_flights(spark, sf0001, str(lo), str(hi), target=target)
    stored = spark.read.parquet(target)
    assert stored.count() == full.count()
    assert stored.filter(F.col("flight_date").between(lo, hi)).count() == part.count()
    assert part.filter(~F.col("flight_date").between(lo, hi)).count() == 0


def test_delay_mart_rewrite_replaces(spark, sf0001):
    target = tables.fresh_dir(spark, "mart")
    a = table_jobs.build_delay_mart(spark, sf0001, target).count()
    b = table_jobs.build_delay_mart(spark, sf0001, target).count()
    assert a == b == table_jobs.P.joined(spark, sf0001).count()


def test_scan_flights_recovers_poll_time(spark, sf0001):
    target = tables.fresh_dir(spark, "landed_flights")
    landed = table_jobs.land_flight_snapshots(spark, sf0001, target)
    scanned = files.scan_flights(spark, target)
    assert scanned.count() == landed.count()
    stamps = scanned.select(F.date_format("fetched_at", "yyyyMMddHHmmss").alias("s"), "source_file").collect()
    assert all(r.s is not None and f"snapshot={r.s}/" in r.source_file for r in stamps)


def test_replace_partitions_empties_dates_left_without_rows(spark):
    target = tables.fresh_dir(spark, "replace_partitions")
    d = [dt.date(2024, 3, i) for i in (1, 2, 3, 4)]
    schema = "x int, flight_date date"
    files.overwrite_partitions(spark.createDataFrame([(1, d[0]), (2, d[1]), (3, d[2]), (4, d[3])], schema),
                               target, ["flight_date"])
    # The range 03-02..03-03 now has rows for 03-02 only: 03-03 must be emptied, 03-01 and 03-04 kept.
    files.replace_partitions(spark.createDataFrame([(20, d[1])], schema), target, "flight_date", "2024-03-02", "2024-03-03")
    got = sorted(tuple(r) for r in spark.read.parquet(target).collect())
    assert got == [(1, d[0]), (4, d[3]), (20, d[1])]
    files.replace_partitions(spark.createDataFrame([(20, d[1])], schema), target, "flight_date", "2024-03-02", "2024-03-03")
    assert sorted(tuple(r) for r in spark.read.parquet(target).collect()) == got
