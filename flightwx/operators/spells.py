"""Unbroken spells of one kind of weather at an airport, and the flights around them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightwx.functions.aggregates import count_if
from flightwx.functions.columns import normalized_status, shift_fixed_offset, time_slot
from flightwx.schemas import SITE_KEY

def weather_spells(latest: DataFrame, weather: DataFrame, sites: DataFrame, after: int = 4) -> DataFrame:
    """One row per airport and longest run of slots with the same ``weather_main`` (NULL equal to NULL), each slot
    following the last at once. ``n_flights``, ``n_cancelled`` and ``avg_delay`` cover the flights in the spell's slots,
    ``avg_delay_after`` those of the ``after`` slots behind it, whatever their weather. Means are NULL without a delay.

    Flights are summed per airport and slot first, so both joins meet one row per slot."""
    hours = lambda n: F.make_dt_interval(F.lit(0), n, F.lit(0), F.lit(0))
    in_time = Window.partitionBy("iata").orderBy("dt_txt")
    same = F.lag("weather_main").over(in_time).eqNullSafe(F.col("weather_main")) & (F.lag("dt_txt").over(in_time) + hours(F.lit(3)) == F.col("dt_txt"))
    slots = (weather.join(sites.select("iata", *SITE_KEY), SITE_KEY).select("iata", "dt_txt", "weather_main")
             .withColumn("start", F.when(F.coalesce(same, F.lit(False)), F.lit(None)).otherwise(F.col("dt_txt")))
             .withColumn("spell_start", F.last("start", ignorenulls=True).over(in_time)))
    flights = latest.groupBy(F.col("departure_iata").alias("iata"), time_slot(shift_fixed_offset("departure_scheduled")).alias("dt_txt")).agg(
        F.count("*").alias("n"), count_if(normalized_status("flight_status") == "cancelled").alias("cancelled"), F.sum("departure_delay").alias("delay"), F.count("departure_delay").alias("delays"))
    key = ["iata", "spell_start"]
    spells = slots.join(flights, ["iata", "dt_txt"], "left").groupBy(*key).agg(
        F.first("weather_main").alias("weather_main"), (F.max("dt_txt") + hours(F.lit(3))).alias("spell_end"), F.coalesce(F.sum("n"), F.lit(0)).alias("n_flights"),
        F.coalesce(F.sum("cancelled"), F.lit(0)).alias("n_cancelled"), F.try_divide(F.sum("delay"), F.sum("delays")).alias("avg_delay"))
    later = spells.withColumn("dt_txt", F.explode(F.transform(F.sequence(F.lit(0), F.lit(after - 1)), lambda i: F.col("spell_end") + hours(3 * i))))
    return later.join(flights, ["iata", "dt_txt"], "left").groupBy("iata", "weather_main", "spell_start", "spell_end", "n_flights", "n_cancelled", "avg_delay").agg(
        F.try_divide(F.sum("delay"), F.sum("delays")).alias("avg_delay_after"))
