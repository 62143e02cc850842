"""Gaps in what the collectors brought."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightwx.functions.columns import SLOT_HOURS, time_slot

TARGET = ["feed", "airport_iata", "lat", "lon"]


def missed_polls(flights: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Per target (an airport or a coordinate), the longest stretches of three-hour windows without a
    usable response, between the target's first response and its last. Takes parsed responses.

    Responses are counted per window first. Each usable window opens a group that ends before the
    next one; what follows the usable window in its group is the gap."""
    none = F.lit(None)
    both = flights.select(F.lit("flight").alias("feed"), "airport_iata", none.cast("double").alias("lat"),
                          none.cast("double").alias("lon"), "fetched_at", "is_valid").unionByName(
        forecasts.select(F.lit("forecast").alias("feed"), none.cast("string").alias("airport_iata"), "lat", "lon", "fetched_at", "is_valid"))
    windows = both.groupBy(*TARGET, time_slot("fetched_at").alias("start")).agg(
        F.max("is_valid").alias("usable"), F.count_if(~F.col("is_valid")).alias("n_failed"))
    by_time = Window.partitionBy(*TARGET).orderBy("start")
    groups = windows.withColumn("group", F.count_if("usable").over(by_time)).groupBy(*TARGET, "group").agg(
        F.min("start").alias("from"), F.max("start").alias("to"), F.max("usable").alias("usable"),
        F.coalesce(F.sum(F.when(~F.col("usable"), F.col("n_failed"))), F.lit(0)).alias("n_failed"))
    width = F.make_dt_interval(F.lit(0), F.lit(SLOT_HOURS))
    gaps = groups.select(
        *TARGET, F.when(F.col("usable"), F.col("from") + width).otherwise(F.col("from")).alias("gap_start"),
        F.coalesce(F.lead("from").over(Window.partitionBy(*TARGET).orderBy("group")), F.col("to") + width).alias("gap_end"), "n_failed")
    n = (F.unix_seconds("gap_end") - F.unix_seconds("gap_start")) / (SLOT_HOURS * 3600)
    return gaps.filter("gap_start < gap_end").select(*TARGET, "gap_start", "gap_end", n.cast("bigint").alias("n_windows"), "n_failed")
