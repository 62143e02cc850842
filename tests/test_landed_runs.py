"""Scheduled runs over landed files: consumed files are archived by the run that appends them, and each
three-hour window has one result. All polls are made up."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from flightwx.schemas import CLEAN_FEED_COLUMNS, FLIGHT_FEED_SCHEMA
from flightwx.sources import files
from flightwx.sources.tables import fresh_dir
from flightwx.streaming import jobs


def land(spark, landing: str, hour: int, minute: int, delay: float, code: str = "XA1") -> None:
    """One poll in which a flight has landed with ``delay``."""
    t = dt.datetime(2024, 4, 10, 1, 30)
    known = {"flight_iata": code, "flight_status": "landed", "departure_delay": delay}
    known |= {c: t for c in ("departure_scheduled", "departure_actual", "arrival_scheduled", "arrival_actual")}
    row = spark.createDataFrame([tuple(known.get(c) for c in FLIGHT_FEED_SCHEMA.names)], FLIGHT_FEED_SCHEMA)
    files.land_snapshots(row.withColumn("fetched_at", F.lit(dt.datetime(2024, 4, 10, hour, minute))), landing, FLIGHT_FEED_SCHEMA.names)


def land_active(spark, landing: str) -> None:
    """One poll in which no flight has landed."""
    row = spark.createDataFrame([tuple("active" if c == "flight_status" else None for c in FLIGHT_FEED_SCHEMA.names)], FLIGHT_FEED_SCHEMA)
    files.land_snapshots(row.withColumn("fetched_at", F.lit(dt.datetime(2024, 4, 10, 3))), landing, FLIGHT_FEED_SCHEMA.names)


def csv_files(folder: str) -> list[str]:
    return sorted(f for _, _, names in os.walk(folder) for f in names if f.endswith(".csv"))


@pytest.fixture
def folders(spark):
    return [fresh_dir(spark, name) for name in ("landing", "table", "checkpoint", "archive")]


@pytest.mark.parametrize("job", [jobs.ingest_files, jobs.incremental_flights, jobs.flight_runs])
def test_one_run_archives_all_that_it_appended(spark, folders, job):
    landing, target, checkpoint, archive = folders
    for n in (1, 2):
        land(spark, landing, 3 * n, 0, 5.0, f"XA{n}")
        landed = csv_files(landing)
        job(files.stream_flights(spark, landing), target, checkpoint, archive=(landing, archive))
        assert landed and not csv_files(landing)
        assert len(csv_files(archive)) == n and spark.read.parquet(target).count() == n
    job(files.stream_flights(spark, landing), target, checkpoint, archive=(landing, archive))
    assert spark.read.parquet(target).count() == 2


def test_files_stay_until_their_rows_are_appended(spark, folders, monkeypatch):
    landing, target, checkpoint, archive = folders
    land(spark, landing, 3, 0, 5.0)
    with monkeypatch.context() as m:
        m.setattr(jobs, "clean_flights", lambda *a, **k: 1 / 0)
        with pytest.raises(Exception, match="division"):
            jobs.incremental_flights(files.stream_flights(spark, landing), target, checkpoint, (landing, archive))
    assert csv_files(landing) and not csv_files(archive)
    with monkeypatch.context() as m:  # stopped after the append, before the files are moved
        m.setattr("flightwx.streaming.runner.archive_files", lambda *a: None)
        jobs.incremental_flights(files.stream_flights(spark, landing), target, checkpoint, (landing, archive))
    assert csv_files(landing)
    jobs.incremental_flights(files.stream_flights(spark, landing), target, checkpoint, (landing, archive))
    assert not csv_files(landing) and csv_files(archive) and spark.read.parquet(target).count() == 1


def test_a_window_in_two_triggers_gives_one_result(spark, folders):
    landing, target, checkpoint, archive = folders
    for hour, minute, delay in [(12, 0, 5.0), (12, 30, 7.0), (15, 0, 9.0)]:
        land(spark, landing, hour, minute, delay)
        jobs.flight_runs(files.stream_flights(spark, landing), target, checkpoint, (landing, archive))
    found = sorted((r.run_start.hour, r.departure_delay) for r in spark.read.parquet(target).collect())
    assert found == [(12, 7.0), (15, 9.0)]


@pytest.mark.parametrize("job", [jobs.incremental_flights, jobs.flight_runs])
def test_a_run_without_completed_flights(spark, folders, job):
    landing, target, checkpoint, archive = folders
    land_active(spark, landing)
    job(files.stream_flights(spark, landing), target, checkpoint, (landing, archive))
    assert csv_files(archive) and not csv_files(landing)
    land(spark, landing, 6, 0, 5.0)
    job(files.stream_flights(spark, landing), target, checkpoint, (landing, archive))
    assert spark.read.parquet(target).count() == 1


def test_an_upsert_without_completed_flights(spark, folders):
    landing, target, checkpoint, _ = folders
    land_active(spark, landing)
    jobs.upsert_clean_flights(files.stream_flights(spark, landing), target, checkpoint)
    land(spark, landing, 6, 0, 5.0)
    jobs.upsert_clean_flights(files.stream_flights(spark, landing), target, checkpoint)
    assert spark.read.parquet(target).count() == 1


def test_polls_are_landed_by_several_tasks(spark, folders):
    landing = folders[0]
    polls = spark.range(1, 40).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in FLIGHT_FEED_SCHEMA], F.timestamp_seconds("id").alias("fetched_at"))
    files.land_snapshots(polls.coalesce(1), landing, FLIGHT_FEED_SCHEMA.names)
    landed = csv_files(landing)
    assert len(landed) == 39 and len({name[:10] for name in landed}) > 1


def test_a_poll_lands_as_one_file(spark, folders):
    landing = folders[0]
    land(spark, landing, 3, 0, 5.0)
    (poll,) = [names for folder, _, names in os.walk(landing) if "snapshot=" in folder]
    assert len(poll) == 1


def test_a_window_keeps_only_completed_flights(spark, folders):
    landing, target, checkpoint, history = folders
    land_active(spark, landing)
    land(spark, landing, 3, 30, 5.0)
    jobs.incremental_clean_flights(files.stream_flights(spark, landing), history, target, checkpoint)
    kept = spark.read.parquet(history)
    assert kept.count() == 1 and "live_latitude" not in kept.columns
    assert spark.read.parquet(target).count() == 1


def no_copy(df):
    raise AssertionError("rows are copied before they are written")


def test_an_upsert_writes_its_rows_without_a_copy(spark, folders, monkeypatch):
    landing, target, checkpoint, _ = folders
    monkeypatch.setattr(jobs, "materialize", no_copy)
    for minute, delay in ((30, 7.0), (0, 5.0)):
        land(spark, landing, 3, minute, delay)
        jobs.upsert_latest_flight_status(files.stream_flights(spark, landing), target, checkpoint)
    assert [r.departure_delay for r in spark.read.parquet(target).collect()] == [7.0]


def test_a_stream_is_parsed_only_as_far_as_its_job_needs(spark, folders, monkeypatch):
    landing, target, checkpoint, _ = folders
    land(spark, landing, 3, 0, 5.0)
    land_active(spark, landing)
    seen = []
    monkeypatch.setattr(jobs, "upsert_clean_flights_batch", lambda batch, *a: seen.append((batch.columns, batch.count())))
    jobs.upsert_clean_flights(files.stream_flights(spark, landing), target, checkpoint)
    ((columns, n),) = seen
    assert n == 1 and columns == [*CLEAN_FEED_COLUMNS, "fetched_at"]
