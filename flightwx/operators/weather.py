"""Forecast operators: reduce overlapping forecasts to one row per site and slot, and the
per-slot views used to inspect them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightwx.functions.aggregates import (
    mode_counting_null,
    most_frequent,
    rounded_mean,
    rounded_quotient,
    summed_counts,
    value_counts,
    whole_units,
)
from flightwx.functions.columns import SLOT_HOURS
from flightwx.operators.flights import first_per_group, latest_then_smallest
from flightwx.schemas import (
    FORECAST_ROW_COLUMNS,
    SITE_KEY,
    WEATHER_CATEGORIES,
    WEATHER_MEASURES,
)


def with_slot(df: DataFrame) -> DataFrame:
    """Forecast rows that name a slot: a NULL ``dt_txt`` cannot be placed and is dropped."""
    return df.filter(F.col("dt_txt").isNotNull())


def slot_means(df: DataFrame, by: Sequence[str] = SITE_KEY) -> DataFrame:
    """Rounded mean of the 16 measures per ``by`` and ``dt_txt``. Wind direction is averaged
    linearly (350 and 10 average to 180); NULLs are skipped and repeats count each time."""
    return with_slot(df).groupBy(*by, "dt_txt").agg(*[rounded_mean(c).alias(c) for c in WEATHER_MEASURES])


def slot_modes(df: DataFrame, by: Sequence[str] = SITE_KEY) -> DataFrame:
    """Most frequent value of each categorical column per slot, NULL counted as a value."""
    return with_slot(df).groupBy(*by, "dt_txt").agg(
        *[mode_counting_null(c).alias(c) for c in WEATHER_CATEGORIES])


def consolidate_forecasts(raw: DataFrame, by: Sequence[str] = SITE_KEY, counts: Sequence[Column] = ()) -> DataFrame:
    """Overlapping forecasts to one row per site and slot: 16 rounded means and 4 modes, after
    any other aggregates in ``counts``.

    One scan and one aggregation (one shuffle on site and slot, combined map-side) computes
    the means and the modes together; the groups are small and many, so no key is hot."""
    return with_slot(raw).groupBy(*by, "dt_txt").agg(
        *counts,
        *[rounded_mean(c).alias(c) for c in WEATHER_MEASURES],
        *[mode_counting_null(c).alias(c) for c in WEATHER_CATEGORIES],
    )


def forecast_sums(raw: DataFrame, by: Sequence[str] = SITE_KEY) -> DataFrame:
    """What has to be kept of forecasts to consolidate them together with later ones: per site and slot
    the number of rows, the sum and number of each measure's values, and how often each condition occurs."""
    measures = [F.struct(F.coalesce(F.sum(whole_units(c)), F.lit(0)).alias("total"), F.count(c).alias("n")).alias(c) for c in WEATHER_MEASURES]
    return with_slot(raw).groupBy(*by, "dt_txt").agg(F.count("*").alias("n_forecasts"), *measures, *[value_counts(c).alias(c) for c in WEATHER_CATEGORIES])


def add_forecast_sums(sums: DataFrame, by: Sequence[str] = SITE_KEY) -> DataFrame:
    """Several rows of :func:`forecast_sums` for a site and slot added up to one."""
    measures = [F.struct(F.sum(f"{c}.total").alias("total"), F.sum(f"{c}.n").alias("n")).alias(c) for c in WEATHER_MEASURES]
    return sums.groupBy(*by, "dt_txt").agg(F.sum("n_forecasts").alias("n_forecasts"), *measures, *[summed_counts(F.col(c)).alias(c) for c in WEATHER_CATEGORIES])


def weather_from_sums(sums: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The slot weather that :func:`consolidate_forecasts` gives for the forecasts behind ``sums``."""
    return sums.select(*keep, *SITE_KEY, "dt_txt", *[rounded_quotient(F.col(f"{c}.total"), F.col(f"{c}.n")).alias(c) for c in WEATHER_MEASURES],
                       *[most_frequent(F.col(c)).alias(c) for c in WEATHER_CATEGORIES])


def weather_versions(sums: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """What the slot weather was at each time. ``sums``: rows of :func:`forecast_sums` by site and ``run_start``, the
    three-hour window in which the forecasts came; there may be several for one window.

    Each window with forecasts for a site and slot makes a version from all forecasts up to then, ``valid_from``
    the window's end to the next version's. A slot is forecast for a few days, so it has a few dozen versions."""
    own = add_forecast_sums(sums, by=[*SITE_KEY, "run_start", *keep])
    runs = Window.partitionBy(*SITE_KEY, "dt_txt").orderBy("run_start")
    so_far = runs.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    end = F.col("run_start") + F.make_dt_interval(hours=F.lit(SLOT_HOURS))
    versions = own.select(
        *SITE_KEY, "dt_txt", *keep, end.alias("valid_from"), F.lead(end).over(runs).alias("valid_to"), F.sum("n_forecasts").over(so_far).alias("n_forecasts"),
        *[F.struct(F.sum(f"{c}.total").over(so_far).alias("total"), F.sum(f"{c}.n").over(so_far).alias("n")).alias(c) for c in WEATHER_MEASURES],
        *[summed_counts(F.col(c), so_far).alias(c) for c in WEATHER_CATEGORIES])
    return weather_from_sums(versions, keep=[*keep, "valid_from", "valid_to", "n_forecasts"])


def slot_value_counts(df: DataFrame, column: str = "weather_main", by: Sequence[str] = SITE_KEY) -> DataFrame:
    """How often each value of ``column`` is predicted per site and slot. NULL is a value,
    and a NULL ``dt_txt`` is its own slot; repeated rows count each time."""
    return (df.groupBy(*by, "dt_txt", F.col(column).alias("value"))
              .agg(F.count(F.lit(1)).alias("value_count")))


def top_value_per_slot(counts: DataFrame, by: Sequence[str] = SITE_KEY) -> DataFrame:
    """The highest-count value of ``slot_value_counts`` per slot; a tie goes to the smallest
    non-NULL value. Agrees with the mode used by :func:`consolidate_forecasts`."""
    w = Window.partitionBy(*by, "dt_txt").orderBy(F.col("value_count").desc(), F.col("value").asc_nulls_last())
    return (counts.withColumn("_pick", F.row_number().over(w))
                  .filter(F.col("_pick") == 1).drop("_pick", "value_count"))


def join_slot_summaries(means: DataFrame, *modes: DataFrame, by: Sequence[str] = SITE_KEY) -> DataFrame:
    """Inner equi-join of slot means with per-column mode tables on site and slot."""
    out = means
    for m in modes:
        out = out.join(m, [*by, "dt_txt"], "inner")
    return out


def latest_forecast_per_slot(raw: DataFrame) -> DataFrame:
    """The most recent forecast for each site and slot; ties go to the row smallest in all
    25 columns, NULLs last."""
    return first_per_group(with_slot(raw), [*SITE_KEY, "dt_txt"], latest_then_smallest(FORECAST_ROW_COLUMNS))


def forecasts_at(df: DataFrame, sites) -> DataFrame:
    """Forecast rows polled at a coordinate: ``sites`` is one ``(lat, lon)`` pair (exact match)
    or a DataFrame with ``lat`` and ``lon`` columns (semi-joined)."""
    if isinstance(sites, DataFrame):
        s = sites.select(*SITE_KEY).distinct()
        return df.join(s, SITE_KEY, "left_semi").select(*df.columns)
    lat, lon = sites
    return df.filter((F.col("lat") == F.lit(float(lat))) & (F.col("lon") == F.lit(float(lon))))
