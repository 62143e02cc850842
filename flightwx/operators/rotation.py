"""Flights seen through their aircraft: delay carried over from the arrival before, and when flights
now in the air should arrive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightwx.functions.columns import local_to_utc, minutes_between, normalized_status
from flightwx.operators.flights import completed_flights, first_per_group
from flightwx.schemas import FLIGHT_KEY
from flightwx.sources.tables import computed_once

EARTH_RADIUS_KM = 6371.0


def flown_legs(legs: DataFrame) -> DataFrame:
    """The newest report of each completed flight whose aircraft is known, as ``aircraft``."""
    newest = first_per_group(completed_flights(legs), FLIGHT_KEY, [F.col("fetched_at").desc(), F.col("report_id").desc()])
    return newest.withColumn("aircraft", F.upper(F.trim("registration"))).filter(F.col("aircraft").isNotNull())


def carried_delays(flights: DataFrame) -> DataFrame:
    """For each delayed flight of :func:`flown_legs`, the previous arrival of its aircraft at the same airport,
    and how many minutes of the delay that arrival explains: those by which it came after the flight's
    scheduled departure, at most the delay itself.

    Arrivals and departures of an aircraft at an airport are put in one order of time, in which each
    departure looks back at the last arrival. So no flight meets all others of its aircraft."""
    arrival = F.struct("report_id", "flight_iata", "arrival_delay", "arrival_actual")
    arrivals = flights.filter(F.col("arrival_iata").isNotNull() & F.col("arrival_scheduled").isNotNull()).select(
        "aircraft", F.col("arrival_iata").alias("airport"), F.col("arrival_scheduled").alias("at"),
        F.lit(1).alias("kind"), arrival.alias("arrival"))
    departures = flights.filter(F.col("departure_delay") > 0).select(
        "aircraft", F.col("departure_iata").alias("airport"), F.col("departure_scheduled").alias("at"),
        F.lit(0).alias("kind"), *FLIGHT_KEY, "departure_delay", "report_id")
    # A departure comes before arrivals scheduled for the same minute, which are not earlier than it.
    before = (Window.partitionBy("aircraft", "airport").orderBy("at", "kind", "arrival.arrival_actual", "arrival.report_id")
              .rowsBetween(Window.unboundedPreceding, -1))
    events = departures.unionByName(arrivals, allowMissingColumns=True)
    events = events.withColumn("earlier", F.last("arrival", ignorenulls=True).over(before))
    # A flight back to its own airport may come last before itself; then the arrival before it counts.
    pair = F.when(F.col("kind") == 1, F.struct("arrival", "earlier"))
    events = events.withColumn("pair", F.last(pair, ignorenulls=True).over(before)).filter("kind = 0")
    own = F.col("pair.arrival.report_id") == F.col("report_id")
    previous = F.when(own, F.col("pair.earlier")).otherwise(F.col("pair.arrival"))
    out = events.withColumn("previous", F.when(F.col("airport").isNotNull() & F.col("at").isNotNull(), previous))
    late = minutes_between("previous.arrival_actual", "departure_scheduled")
    carried = F.when(late.isNotNull(), F.greatest(F.lit(0.0), F.least(late, F.col("departure_delay"))))
    return out.select("report_id", F.col("previous.report_id").alias("previous_report_id"), *FLIGHT_KEY, "aircraft", "departure_delay",
                      F.col("previous.flight_iata").alias("previous_flight_iata"),
                      F.col("previous.arrival_delay").alias("previous_arrival_delay"), carried.alias("carried_minutes"))


def delay_propagation(legs: DataFrame) -> DataFrame:
    """How much of each delayed flight's delay its aircraft brought along. Flights without an aircraft are left out."""
    return carried_delays(flown_legs(legs)).drop("report_id", "previous_report_id")


def delay_root_causes(legs: DataFrame) -> DataFrame:
    """For each flight where a delay began that its aircraft carried on: the flights that inherited some of it,
    the longest chain of them, and the minutes they inherited. A flight inherits from the beginning of its chain at
    most what the weakest link in between let through.

    Chains are followed by doubling: each round joins the stretch known so far with the next one of the same
    length, so a chain of a thousand flights takes ten rounds. Flights whose links run in a circle have no beginning."""
    flights = computed_once(flown_legs(legs))
    links = computed_once(carried_delays(flights).filter("carried_minutes > 0").select(
        F.col("report_id").alias("flight"), F.col("previous_report_id").alias("origin"), F.lit(1).cast("long").alias("links"),
        F.col("carried_minutes").alias("inherited")))
    inner = links.select(F.col("flight").alias("origin"), F.lit(True).alias("open"))
    chains = computed_once(links.join(inner, "origin", "left").withColumn("open", F.coalesce("open", F.lit(False))))
    n_open, before = chains.filter("open").count(), None
    while n_open and n_open != before:  # every round ends some chains, until only circles are left
        further = chains.select(F.col("flight").alias("origin"), F.col("origin").alias("next"), F.col("links").alias("more"),
                                F.col("inherited").alias("passed"), F.col("open").alias("still_open"))
        longer = chains.filter("open").join(further, "origin").select(
            "flight", F.col("next").alias("origin"), (F.col("links") + F.col("more")).alias("links"),
            F.least("inherited", "passed").alias("inherited"), F.col("still_open").alias("open"))
        chains = computed_once(chains.filter("not open").unionByName(longer))
        n_open, before = chains.filter("open").count(), n_open
    sums = chains.filter("not open").groupBy(F.col("origin").alias("report_id")).agg(
        F.count("*").alias("n_flights"), F.max("links").alias("longest_chain"), F.sum("inherited").alias("inherited_minutes"))
    return flights.join(sums, "report_id").select(*FLIGHT_KEY, "aircraft", "arrival_delay", "n_flights", "longest_chain", "inherited_minutes")


def great_circle_km(lat1, lon1, lat2, lon2) -> Column:
    """Distance over a sphere between two points given in degrees."""
    a, b = F.radians(lat1), F.radians(lat2)
    h = F.pow(F.sin((b - a) / 2), 2) + F.cos(a) * F.cos(b) * F.pow(F.sin((F.radians(lon2) - F.radians(lon1)) / 2), 2)
    return F.when(h.isNotNull(), 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0)))))


def airborne_arrival_estimates(latest: DataFrame, sites: DataFrame) -> DataFrame:
    """For each flight whose newest snapshot has it in the air with a position: the distance left, the
    minutes that takes at its present speed, and how late it then arrives (negative: early)."""
    flying = latest.filter(
        (normalized_status("flight_status") == "active") & F.col("live_update_time").isNotNull()
        & F.col("live_latitude").isNotNull() & F.col("live_longitude").isNotNull()
        & ~F.coalesce("live_is_ground", F.lit(False)))
    to = sites.select(F.col("iata").alias("arrival_iata"), "lat", "lon", "timezone")
    km = great_circle_km(F.col("live_latitude"), F.col("live_longitude"), F.col("lat"), F.col("lon"))
    speed = F.col("live_speed_horizontal")
    due = local_to_utc("arrival_scheduled", "timezone")
    out = flying.join(to, "arrival_iata", "left").withColumn("distance_km", km)
    out = out.withColumn("minutes_left", F.when(speed > 0, 60 * F.col("distance_km") / speed))
    return out.select(*FLIGHT_KEY, "arrival_iata", "live_update_time", "distance_km", "minutes_left",
                      (minutes_between("live_update_time", due) + F.col("minutes_left")).alias("late_minutes"))
