"""Forecast consolidation on hand-worked slots, and the equivalence of the one-pass form with
the means table joined to per-column top values."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from flightwx.operators.weather import (
    consolidate_forecasts,
    join_slot_summaries,
    slot_means,
    slot_value_counts,
    top_value_per_slot,
)
from flightwx.schemas import FORECAST_ROW_SCHEMA, SLOT_WEATHER_COLUMNS, WEATHER_CATEGORIES
from flightwx.sources import tables
from flightwx.sources.tables import forecast_rows
from flightwx.streaming import jobs
from tests.rows import assert_same_rows


def _slot(h):
    return None if h is None else dt.datetime(2024, 4, 10, h, 0)


def forecast(slot_hour, temp, deg, main, lat=40.0, lon=-74.0):
    row = {c: None for c in FORECAST_ROW_SCHEMA.names}
    row.update(dt_txt=_slot(slot_hour), main_temp=temp, wind_deg=deg, weather_main=main, lat=lat, lon=lon,
               fetched_at=dt.datetime(2024, 4, 9, 0, 0), source_file="forecasts/40.00_-74.00/x_20240409000000.csv")
    return tuple(row[c] for c in FORECAST_ROW_SCHEMA.names)


# Invented forecasts: (slot hour, main_temp, wind_deg, weather_main).
ROWS = [
    (3, 280.00, 350.0, "Rain"), (3, 280.01, 10.0, "Clear"),           # half-up, linear mean, tie to smallest
    (6, 281.0, 90.0, None), (6, None, 90.0, None), (6, 283.0, 91.0, "Rain"),  # mean skips NULL, mode counts it
    (9, None, 0.0, None), (9, None, 0.0, "Snow"),                     # NULL loses a tie
    (None, 290.0, 45.0, "Clear"),                                     # no slot: dropped
    (12, -0.005, 1.0, "Mist"), (12, -0.005, 1.0, "Mist"),             # negative halves round away from zero
]


@pytest.fixture(scope="module")
def slots(spark):
    df = spark.createDataFrame([forecast(*r) for r in ROWS], FORECAST_ROW_SCHEMA)
    return {r.dt_txt.hour: r for r in consolidate_forecasts(df).collect()}


def test_hand_worked_slots(slots):
    assert set(slots) == {3, 6, 9, 12}
    assert (slots[3].main_temp, slots[3].wind_deg, slots[3].weather_main) == (280.01, 180.0, "Clear")
    assert (slots[6].main_temp, slots[6].wind_deg, slots[6].weather_main) == (282.0, 90.33, None)
    assert (slots[9].main_temp, slots[9].wind_deg, slots[9].weather_main) == (None, 0.0, "Snow")
    assert slots[12].main_temp == -0.01


def test_output_columns(spark):
    df = spark.createDataFrame([forecast(*ROWS[0])], FORECAST_ROW_SCHEMA)
    assert consolidate_forecasts(df).columns == SLOT_WEATHER_COLUMNS


def test_one_pass_equals_means_joined_with_top_values(spark, sf0001):
    spark.conf.set("spark.sql.objectHashAggregate.sortBased.fallbackThreshold", "2")
    try:
        raw = forecast_rows(spark, sf0001)
        one_pass = consolidate_forecasts(raw)
        tops = [top_value_per_slot(slot_value_counts(raw.filter("dt_txt IS NOT NULL"), c)).withColumnRenamed("value", c)
                for c in WEATHER_CATEGORIES]
        joined = join_slot_summaries(slot_means(raw), *tops).select(*SLOT_WEATHER_COLUMNS)
        assert sorted(map(tuple, one_pass.collect()), key=str) == sorted(map(tuple, joined.collect()), key=str)
    finally:
        spark.conf.unset("spark.sql.objectHashAggregate.sortBased.fallbackThreshold")


def test_added_up_forecasts_equal_consolidating_them_together(spark, sf0001):
    raw = tables.forecast_rows(spark, sf0001)
    sums, target = tables.fresh_dir(spark, "sums"), tables.fresh_dir(spark, "slots")
    parts = [raw.where(F.pmod(F.hash("source_file"), F.lit(3)) == i) for i in range(3)]
    for batch in (0, 1, 1, 2, 2):  # some batches come again, as after a crash
        jobs.upsert_slot_weather_batch(parts[batch], batch, sums, target)
    want = consolidate_forecasts(raw)
    assert_same_rows([tuple(r) for r in spark.read.parquet(target).select(*want.columns).collect()], [tuple(r) for r in want.collect()])
