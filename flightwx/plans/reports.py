"""Batch reports over the stored tables, one function per report. Each takes the Spark
session and the folder holding the tables and returns a lazy DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightwx.operators import analytics, codeshares, effects, flights, history, polls, rotation, shifts, spells, weather
from flightwx.plans import pipelines as P
from flightwx.sources import payloads, tables


# Clean flights and their weather ------------------------------------------------------------

def clean_flights_report(spark: SparkSession, root: str) -> DataFrame:
    """Completed flights, one row per trip, with the shifted UTC time and its slot."""
    return P.clean(spark, root)


def consolidated_weather(spark: SparkSession, root: str) -> DataFrame:
    """One consolidated weather row per site and three-hour slot."""
    return P.slot_weather(spark, root)


def flight_weather(spark: SparkSession, root: str) -> DataFrame:
    """Each clean flight with the weather of its departure site and slot."""
    return P.joined(spark, root)


def flight_weather_local_time(spark: SparkSession, root: str) -> DataFrame:
    """As :func:`flight_weather`, slotting flights by their zone-correct UTC departure."""
    return P.joined(spark, root, zone="departure_timezone")


def clean_flights_local_time(spark: SparkSession, root: str) -> DataFrame:
    """Clean flights whose UTC time reads the schedule as local time in the departure zone."""
    return P.clean(spark, root, zone="departure_timezone")


def flight_status_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """How often time-interval mapping places a completed flight in a slot with a forecast for its
    airport, for the fixed four-hour shift and for the zone-correct conversion."""
    return analytics.slot_mapping_accuracy(P.clean(spark, root), P.forecasts(spark, root), P.sites(spark, root))


def sorted_clean_flights(spark: SparkSession, root: str) -> DataFrame:
    """Clean flights in a global order by flight code, then scheduled departure (NULLs first)."""
    return flights.order_flights(P.clean(spark, root))


def flights_without_weather(spark: SparkSession, root: str) -> DataFrame:
    """Clean flights the weather join drops, with the reason (no site, or no slot weather)."""
    return analytics.flights_without_weather(P.clean(spark, root), P.slot_weather(spark, root), P.sites(spark, root))


def slot_match_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of clean flights whose departure site and slot have consolidated weather."""
    return analytics.slot_match_rate(P.clean(spark, root), P.slot_weather(spark, root), P.sites(spark, root))


def departures_per_slot(spark: SparkSession, root: str) -> DataFrame:
    """Completed departures and delay per airport and slot, with the slot's prevailing condition."""
    return analytics.departures_per_slot(P.clean(spark, root), P.slot_weather(spark, root), P.sites(spark, root))


# Delay statistics ----------------------------------------------------------------------------

def delay_by_weather(spark: SparkSession, root: str) -> DataFrame:
    """Average departure delay per weather condition (the wait-by-weather view)."""
    return analytics.delay_by_weather(P.joined(spark, root))


def delay_by_route(spark: SparkSession, root: str) -> DataFrame:
    """Departure delay statistics per route."""
    return analytics.delay_by_route(P.clean(spark, root))


def delay_by_airline(spark: SparkSession, root: str) -> DataFrame:
    """Departure delay statistics per airline code and name as stored."""
    return analytics.delay_by_airline(P.clean(spark, root))


def delay_trend_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily departure delay statistics per route and airline."""
    return analytics.delay_trend(P.clean(spark, root), by=["departure_iata", "arrival_iata", "airline_iata"])


def delay_by_departure_airport(spark: SparkSession, root: str) -> DataFrame:
    """Departure delay statistics per departure airport, with the flights delayed."""
    return analytics.delay_by_departure_airport(P.clean(spark, root))


def delay_by_hour_of_day(spark: SparkSession, root: str) -> DataFrame:
    """Departure delay statistics per scheduled hour of day."""
    return analytics.delay_by_hour_of_day(P.clean(spark, root))


def delay_by_weekday_hour(spark: SparkSession, root: str) -> DataFrame:
    """Departure delay statistics per ISO weekday and scheduled hour."""
    return analytics.delay_by_weekday_hour(P.clean(spark, root))


def route_delay_rolling_7day(spark: SparkSession, root: str) -> DataFrame:
    """Per route and day, that day's flights and the mean delay over the seven days ending on it."""
    return analytics.route_delay_rolling(P.clean(spark, root), days=7)


def top_delayed_routes(spark: SparkSession, root: str) -> DataFrame:
    """The ten routes with the highest mean delay among routes with at least 20 flights."""
    return analytics.top_delayed_routes(P.clean(spark, root), k=10, min_flights=20)


def arrival_delay_recovery(spark: SparkSession, root: str) -> DataFrame:
    """Per route, the delay made up or lost in the air (arrival minus departure delay)."""
    return analytics.arrival_delay_recovery(P.clean(spark, root))


def block_time_by_route(spark: SparkSession, root: str) -> DataFrame:
    """Scheduled and actual gate-to-gate minutes per route, times read in each airport's zone."""
    return analytics.block_time_by_route(P.clean(spark, root), P.sites(spark, root))


def weather_delay_uplift(spark: SparkSession, root: str) -> DataFrame:
    """Percent by which each condition's mean delay exceeds the mean in clear weather."""
    return analytics.weather_delay_uplift(P.joined(spark, root), baseline="Clear")


def delay_by_cloud_band(spark: SparkSession, root: str) -> DataFrame:
    """Departure delay statistics per 20-percent band of forecast cloud cover."""
    return analytics.delay_by_cloud_band(P.joined(spark, root))


def delay_by_route_and_weather(spark: SparkSession, root: str) -> DataFrame:
    """Departure delay statistics per route and weather condition."""
    return analytics.delay_by(P.joined(spark, root), ["departure_iata", "arrival_iata", "weather_main"])


def delay_by_airline_and_weather(spark: SparkSession, root: str) -> DataFrame:
    """Departure delay statistics per airline and weather condition."""
    return analytics.delay_by(P.joined(spark, root), ["airline_iata", "weather_main"])


def delay_histogram_by_weather(spark: SparkSession, root: str) -> DataFrame:
    """Known departure delays in 15-minute buckets per weather condition."""
    return analytics.delay_histogram(P.joined(spark, root), bucket=15.0)


def delay_by_arrival_weather(spark: SparkSession, root: str) -> DataFrame:
    """Arrival delay statistics per condition at the arrival airport in the arrival slot."""
    return analytics.delay_by_arrival_weather(P.clean(spark, root), P.slot_weather(spark, root), P.sites(spark, root))


def cancellation_rate_by_weather(spark: SparkSession, root: str) -> DataFrame:
    """Share of flights (newest snapshot each) cancelled per departure-slot condition."""
    return analytics.cancellation_rate_by_weather(P.latest(spark, root), P.slot_weather(spark, root), P.sites(spark, root))


def weather_delay_slopes(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares line of departure delay on each weather measure."""
    return analytics.weather_delay_slopes(P.joined(spark, root))


def approx_route_delay_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile departure delay per route."""
    return analytics.approx_delay_quantiles(P.clean(spark, root), ["departure_iata", "arrival_iata"],
                                            [0.5, 0.9, 0.99], ["p50", "p90", "p99"])


def approx_weather_delay_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile departure delay per condition."""
    return analytics.approx_delay_quantiles(P.joined(spark, root), ["weather_main"], [0.5, 0.9], ["p50", "p90"])


def approx_daily_distinct_flights(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct flight codes per departure airport and flight date."""
    return analytics.approx_daily_distinct_flights(P.snapshots(spark, root))


def on_time_performance(spark: SparkSession, root: str) -> DataFrame:
    """Departure on-time rate (within 15 minutes, among known delays) per airline."""
    return analytics.on_time_performance(P.clean(spark, root))


def route_weather_sensitivity(spark: SparkSession, root: str) -> DataFrame:
    """Per route, mean departure delay in wet against dry slot weather, and the difference."""
    return analytics.route_weather_sensitivity(P.joined(spark, root))


def daily_airport_weather_delays(spark: SparkSession, root: str) -> DataFrame:
    """Per departure airport and day, delay statistics beside the day's weather summary."""
    daily = history.daily_site_weather(P.slot_weather(spark, root), P.sites(spark, root))
    return analytics.daily_airport_weather_delays(P.clean(spark, root), daily)


# Flight status ------------------------------------------------------------------------------

def latest_flight_status(spark: SparkSession, root: str) -> DataFrame:
    """The newest snapshot of every flight, whatever its status."""
    return P.latest(spark, root)


def status_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Flights per departure airport and final status, each counted once."""
    return analytics.status_breakdown(P.latest(spark, root))


def airport_daily_status(spark: SparkSession, root: str) -> DataFrame:
    """Flights per departure airport, day and normalised final status."""
    return analytics.airport_daily_status(P.latest(spark, root))


def airline_daily_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Per airline and day: flights seen, cancelled, completed, and mean delays."""
    return analytics.airline_daily_scorecard(P.latest(spark, root), P.clean(spark, root))


def flight_status_lookup(spark: SparkSession, root: str, code: str | None = None, date: str | None = None) -> DataFrame:
    """Newest snapshot of flight ``code`` on ``date``; without them, of every flight that has
    a code and a date to be looked up by."""
    latest = P.latest(spark, root)
    if code is not None:
        return flights.lookup_flight_status(latest, (code, date))
    return latest.filter(F.col("flight_iata").isNotNull() & F.col("flight_date").isNotNull())


def departures_from(spark: SparkSession, root: str, airports=None) -> DataFrame:
    """Snapshots departing from ``airports`` (a list of codes); by default from every
    airport in the airport list, as the collector polls them one at a time."""
    if airports is None:
        airports = P.sites(spark, root).select("iata")
    return flights.departures_from(P.snapshots(spark, root), airports)


def flight_status_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Per flight, the polls at which its normalised status changed."""
    return history.flight_status_timeline(P.snapshots(spark, root))


def status_transition_counts(spark: SparkSession, root: str) -> DataFrame:
    """How often flights move from one status to another between polls."""
    return history.status_transition_counts(P.snapshots(spark, root))


def status_consistency(spark: SparkSession, root: str) -> DataFrame:
    """How often a snapshot's reported status agrees with what its actual times imply."""
    return history.status_consistency(P.snapshots(spark, root))


def snapshots_per_flight(spark: SparkSession, root: str) -> DataFrame:
    """Per flight: snapshots, distinct polls, first and last sighting."""
    return history.snapshots_per_flight(P.snapshots(spark, root))


def latest_live_positions(spark: SparkSession, root: str) -> DataFrame:
    """The most recent live position of every flight with telemetry."""
    return history.latest_live_positions(P.snapshots(spark, root))


def airborne_count_per_poll(spark: SparkSession, root: str) -> DataFrame:
    """Per poll: snapshots, airborne flights and flights with live positions."""
    return history.airborne_count_per_poll(P.snapshots(spark, root))


def route_network_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per airport: distinct destinations, origins, airlines and departing flight codes."""
    return history.route_network_summary(P.snapshots(spark, root))


def delay_estimate_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Per airline, how flights' reported departure delays changed from first to last report."""
    return history.delay_estimate_revisions(P.snapshots(spark, root))


# Landed files and data quality -------------------------------------------------------------

def snapshot_file_times(spark: SparkSession, root: str) -> DataFrame:
    """Per landed flight file: the stamp in its name against its rows' fetch times."""
    return history.file_times(P.snapshots(spark, root))


def late_landed_files(spark: SparkSession, root: str) -> DataFrame:
    """Landed files of either feed stamped more than three hours after their newest row."""
    return history.late_landed_files(P.snapshots(spark, root), P.forecasts(spark, root))


def exact_duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    """Flight snapshot rows occurring more than once, with their number of copies."""
    return history.exact_duplicate_rows(P.snapshots(spark, root))


def unknown_airport_codes(spark: SparkSession, root: str) -> DataFrame:
    """Airport codes used in snapshots that are not in the airport list."""
    return history.unknown_airport_codes(P.snapshots(spark, root), P.sites(spark, root))


def delay_propagation(spark: SparkSession, root: str) -> DataFrame:
    """Per delayed flight, how much of its delay carries over from its aircraft's previous arrival."""
    tables.prepare_session(spark)
    return rotation.delay_propagation(tables.read_table(spark, root, "aircraft_legs"))


def delay_root_causes(spark: SparkSession, root: str) -> DataFrame:
    """Per flight where a carried-over delay began, the flights that inherited it and what it cost them."""
    tables.prepare_session(spark)
    return rotation.delay_root_causes(tables.read_table(spark, root, "aircraft_legs"))


def airborne_arrival_estimates(spark: SparkSession, root: str) -> DataFrame:
    """Per flight now in the air, when it should arrive by its position and speed, and how late."""
    return rotation.airborne_arrival_estimates(P.latest(spark, root), P.sites(spark, root))


def missed_polls(spark: SparkSession, root: str) -> DataFrame:
    """Stretches in which a collector brought no usable response for an airport or coordinate."""
    tables.prepare_session(spark)
    return polls.missed_polls(payloads.parse_flight_payloads(tables.flight_polls(spark, root)),
                              payloads.parse_forecast_payloads(tables.forecast_polls(spark, root)))


# Forecasts -----------------------------------------------------------------------------------

def slot_value_counts(spark: SparkSession, root: str, column: str = "weather_main") -> DataFrame:
    """How often each value of a categorical forecast column is predicted per site and slot."""
    return weather.slot_value_counts(P.forecasts(spark, root), column)


def forecasts_at_site(spark: SparkSession, root: str, lat: float | None = None, lon: float | None = None) -> DataFrame:
    """Forecast rows polled at ``(lat, lon)``; by default at any airport site's coordinate."""
    where = (lat, lon) if lat is not None else P.sites(spark, root)
    return weather.forecasts_at(P.forecasts(spark, root), where)


def latest_forecast_per_slot(spark: SparkSession, root: str) -> DataFrame:
    """The most recent forecast for each site and slot."""
    return weather.latest_forecast_per_slot(P.forecasts(spark, root))


def forecast_revision_spread(spark: SparkSession, root: str) -> DataFrame:
    """How much the overlapping forecasts of one site and slot disagree."""
    return history.forecast_revision_spread(P.forecasts(spark, root))


def forecast_drift_by_lead(spark: SparkSession, root: str) -> DataFrame:
    """How far earlier forecasts stray from the final one, by lead time."""
    return history.forecast_drift_by_lead(P.forecasts(spark, root))


def unmatched_forecast_sites(spark: SparkSession, root: str) -> DataFrame:
    """Forecast coordinates matching no airport site, with their rows and polls."""
    return history.unmatched_forecast_sites(P.forecasts(spark, root), P.sites(spark, root))


def slot_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per airport site and day, the slots with any forecast."""
    return history.slot_coverage(P.forecasts(spark, root), P.sites(spark, root))


def daily_site_weather(spark: SparkSession, root: str) -> DataFrame:
    """Daily weather per airport from consolidated slots: temperature, rain, gust, condition."""
    return history.daily_site_weather(P.slot_weather(spark, root), P.sites(spark, root))


# Fair comparisons and events -----------------------------------------------------------------

def weather_delay_like_for_like(spark: SparkSession, root: str) -> DataFrame:
    """How much longer delays are per condition than in clear weather on the same route at the same hour."""
    return effects.weather_delay_like_for_like(P.joined(spark, root))


def weather_uplift_range(spark: SparkSession, root: str) -> DataFrame:
    """The percentage by which each condition lengthens delays, with its 95 percent range."""
    return effects.weather_uplift_range(tables.computed_once(P.joined(spark, root).select("weather_main", "departure_delay")))


def delay_level_shifts(spark: SparkSession, root: str) -> DataFrame:
    """Days on which the usual delay of a route or an airline moves to a new level."""
    return shifts.delay_level_shifts(P.clean(spark, root))


def weather_spells(spark: SparkSession, root: str) -> DataFrame:
    """Each unbroken spell of one kind of weather at an airport, with the flights in it and the delays after it."""
    return spells.weather_spells(P.latest(spark, root), P.slot_weather(spark, root), P.sites(spark, root))


def codeshare_trips(spark: SparkSession, root: str) -> DataFrame:
    """One row per trip, under however many flight codes it is sold."""
    tables.prepare_session(spark)
    return codeshares.codeshare_trips(tables.read_table(spark, root, "shared_flights"))
