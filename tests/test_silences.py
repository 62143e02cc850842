"""Overdue flights and versions of the slot weather, against hand-worked and brute-force results.
All flights and forecasts are made up."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from flightwx.operators.weather import consolidate_forecasts
from flightwx.schemas import FLIGHT_SNAPSHOT_SCHEMA, FORECAST_ROW_SCHEMA, SITE_KEY, WEATHER_VALUE_COLUMNS
from flightwx.sources.files import stream_parquet
from flightwx.sources.tables import fresh_dir
from flightwx.streaming import jobs
from tests.rows import assert_same_rows

START = dt.datetime(2024, 4, 10)


def after(hours: float) -> dt.datetime:
    return START + dt.timedelta(hours=hours)


def land(spark, folder: str, name: str, schema, rows: list[dict]) -> None:
    spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema).coalesce(1).write.parquet(f"{folder}/{name}")


def reports(code: str | None, *seen: tuple[float, str | None]) -> list[dict]:
    return [{"flight_date": START.date(), "flight_iata": code, "departure_iata": "AAA", "departure_scheduled": START, "flight_status": status,
             "fetched_at": after(hours), "source_file": "made-up"} for hours, status in seen]


def test_overdue_flights(spark):
    landing, tables, checkpoint = (fresh_dir(spark, n) for n in ("landing", "overdue", "checkpoint"))

    def run() -> dict:
        jobs.overdue_flights(stream_parquet(spark, landing, FLIGHT_SNAPSHOT_SCHEMA), tables, checkpoint)
        return {r.flight_iata: (r.last_seen_at, r.overdue_at, r.seen_again_at) for r in jobs.read_overdue(spark, tables).collect()}

    def alerts() -> list:
        return sorted((r.flight_iata or "", r.last_seen_at) for r in spark.read.parquet(f"{tables}/alerts").collect())

    land(spark, landing, "a", FLIGHT_SNAPSHOT_SCHEMA, [
        *reports("X1", (0, "active"), (12, "active"), (12, " Landed ")),  # twelve hours are not too long
        *reports("X2", (0, "scheduled"), (1, "active")),
        *reports("X3", (0, "active"), (5, "CANCELLED")),
        *reports(None, (0, None))])
    assert run() == {}  # the newest poll is exactly twelve hours after the last news of the flight without a code
    land(spark, landing, "b", FLIGHT_SNAPSHOT_SCHEMA, reports("X4", (14, "active")))
    silent = {"X2": (after(1), after(13), None), None: (after(0), after(12), None)}
    assert run() == silent  # without news of either flight
    assert alerts() == [("", after(0)), ("X2", after(1))]
    assert run() == silent and len(alerts()) == 2
    # Late news: X2 was seen at 10:00 and again a day later; the flight without a code had landed.
    land(spark, landing, "c", FLIGHT_SNAPSHOT_SCHEMA, [*reports("X2", (34, "landed"), (10, "active")), *reports(None, (3, "landed")), *reports("X4", (15, "landed"))])
    assert run() == {"X2": (after(10), after(22), after(34))}
    assert alerts() == [("", after(0)), ("X2", after(1)), ("X2", after(10))]


def test_slot_weather_history_equals_consolidation_at_each_time(spark):
    landing, sums, target, checkpoint = (fresh_dir(spark, n) for n in ("landing", "sums", "versions", "checkpoint"))
    rows = [{"lat": 1.0, "lon": 2.0 + i % 2, "dt_txt": after(48 + 24 * (i % 3 == 0)) if i % 11 else None, "fetched_at": after(i * 7 % 30 + 0.5),
             "main_temp": 280.25 + i * i % 13, "wind_gust": None if i % 5 else 3.1, "weather_main": ("Rain", "Clear", None)[i * i % 3],
             "source_file": "made-up"} for i in range(40)]
    for name, part in (("late", rows[20:]), ("early", rows[:20])):
        land(spark, landing, name, FORECAST_ROW_SCHEMA, part)
        jobs.slot_weather_history(stream_parquet(spark, landing, FORECAST_ROW_SCHEMA), sums, target, checkpoint)
    found = spark.read.parquet(target)
    raw = spark.read.schema(FORECAST_ROW_SCHEMA).parquet(f"{landing}/late", f"{landing}/early").filter("dt_txt is not null")
    columns = [*SITE_KEY, "dt_txt", "n_forecasts", *WEATHER_VALUE_COLUMNS]
    ends = sorted({r.valid_from for r in found.collect()})
    assert ends == [after(3 * k) for k in range(1, 11)]
    for end in ends:
        known = consolidate_forecasts(raw.filter(F.col("fetched_at") < F.lit(end)), counts=[F.count("*").alias("n_forecasts")])
        then = found.filter((F.col("valid_from") <= F.lit(end)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(end))))
        assert_same_rows(then.select(*columns).collect(), known.select(*columns).collect())
