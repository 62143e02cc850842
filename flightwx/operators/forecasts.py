"""Predictions for flights that haven't left yet, from what was known at the time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightwx.functions.columns import minutes_between, normalized_status, shift_fixed_offset, time_slot
from flightwx.operators.flights import first_per_group, latest_then_smallest
from flightwx.operators.model import predicted_delay
from flightwx.operators.weather import with_slot
from flightwx.schemas import FORECAST_ROW_COLUMNS, SITE_KEY


def newest_known_forecast(flights: DataFrame, forecasts: DataFrame, values: Sequence[str]) -> DataFrame:
    """``flights`` (``lat``, ``lon``, ``slot``, ``fetched_at``) with ``values`` and the fetch time (``forecast_at``) of the
    newest forecast for their site and slot that isn't newer than ``fetched_at``; NULL without one. Ties go to
    the row smallest in all forecast columns, NULLs last.

    Both sides are lined up by time in one window, so no flight is compared with every forecast of its slot."""
    key = [*SITE_KEY, "slot"]
    placed = F.col("lat").isNotNull() & F.col("lon").isNotNull() & F.col("slot").isNotNull()
    polled = first_per_group(with_slot(forecasts), [*SITE_KEY, "dt_txt", "fetched_at"], latest_then_smallest(FORECAST_ROW_COLUMNS))
    polled = polled.select(*SITE_KEY, F.col("dt_txt").alias("slot"), "fetched_at", F.lit(False).alias("is_flight"), F.struct(F.col("fetched_at").alias("forecast_at"), *values).alias("forecast"))
    both = flights.where(placed).withColumn("is_flight", F.lit(True)).unionByName(polled, allowMissingColumns=True)
    before = Window.partitionBy(*key).orderBy("fetched_at", "is_flight").rowsBetween(Window.unboundedPreceding, 0)
    known = both.withColumn("known", F.last("forecast", ignorenulls=True).over(before)).where("is_flight")
    return known.select(*flights.columns, "known.*").unionByName(flights.where(~placed), allowMissingColumns=True)


def predict_upcoming_delays(latest: DataFrame, forecasts: DataFrame, sites: DataFrame, model: DataFrame) -> DataFrame:
    """Predicted departure delay of each flight whose newest snapshot says that it is scheduled. The weather is
    the newest forecast that was known when the snapshot was fetched; later ones are never used. The
    prediction is NULL without a forecast or if a feature is unknown."""
    site = sites.select(F.col("iata").alias("departure_iata"), *SITE_KEY)
    flights = (latest.where(normalized_status("flight_status") == "scheduled")
               .select("flight_iata", "departure_iata", "departure_scheduled", "arrival_iata", "arrival_scheduled", "fetched_at",
                       time_slot(shift_fixed_offset("departure_scheduled")).alias("slot"))
               .join(site, "departure_iata", "left"))
    known = newest_known_forecast(flights, forecasts, ["main_temp", "humidity", "clouds", "wind_speed", "visibility", "rain_3h", "weather_main"])
    features = known.withColumns({"dep_hour": F.hour("departure_scheduled").cast("double"), "sched_minutes": minutes_between("arrival_scheduled", "departure_scheduled")})
    return features.select("flight_iata", "departure_iata", "departure_scheduled", "arrival_iata", "fetched_at", "forecast_at", "weather_main",
                           predicted_delay(model, features).alias("predicted_delay"))
