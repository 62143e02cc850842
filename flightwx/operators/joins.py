"""Joining flights to the weather of their departure (or arrival) airport and slot."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightwx.schemas import CLEAN_FLIGHT_COLUMNS, SITE_KEY, WEATHER_VALUE_COLUMNS


def site_slot_weather(weather: DataFrame, sites: DataFrame) -> DataFrame:
    """Slot weather keyed by airport code: each site's consolidated rows, matched on the
    site's exact coordinate. ``sites`` is the fixed airport list; the weather is
    reduced to one row per site and slot before it meets the flights."""
    s = sites.select("iata", *SITE_KEY)
    return weather.join(s, SITE_KEY, "inner").drop(*SITE_KEY)


def join_flight_weather(flights: DataFrame, weather: DataFrame, sites: DataFrame,
                        how: str = "inner", airport: str = "departure_iata",
                        slot: str = "UTC_time_interval") -> DataFrame:
    """Give each flight the consolidated weather of ``airport``'s site in slot ``slot``.

    Site and slot are unique in the consolidated weather and codes are unique in the airport
    list, so a flight meets at most one weather row and never repeats. The flights are the
    large side; the weather is at most one row per site and slot.

    Adaptive execution measures both sides once their first stages have run and broadcasts the
    weather when it is under the broadcast threshold; past it, this is a shuffle join."""
    sw = site_slot_weather(weather, sites)
    sw = sw.select(F.col("iata").alias("_w_iata"), F.col("dt_txt").alias("_w_slot"), *WEATHER_VALUE_COLUMNS)
    cond = (flights[airport] == sw["_w_iata"]) & (flights[slot] == sw["_w_slot"])
    return flights.join(sw, cond, how).drop("_w_iata", "_w_slot")


def flight_weather(clean: DataFrame, weather: DataFrame, sites: DataFrame) -> DataFrame:
    """Clean flights with the weather of their departure site and slot (inner join):
    the 18 flight columns followed by the 20 weather values."""
    joined = join_flight_weather(clean, weather, sites)
    return joined.select(*CLEAN_FLIGHT_COLUMNS, *WEATHER_VALUE_COLUMNS)
