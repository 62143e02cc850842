"""Views over the raw snapshot history: how flights were seen across polls, status changes,
live positions, and per-file and per-poll bookkeeping. Forecast-history views are here too."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightwx.functions.aggregates import count_if, mode_counting_null
from flightwx.functions.columns import file_stamp_time, local_to_utc, normalized_status, seconds_between
from flightwx.operators.flights import first_per_group
from flightwx.schemas import FLIGHT_KEY, FLIGHT_SNAPSHOT_COLUMNS, SITE_KEY

LIVE_COLUMNS = [
    "flight_iata", "departure_iata", "departure_scheduled", "live_update_time", "live_latitude",
    "live_longitude", "live_altitude", "live_speed_horizontal", "live_speed_vertical",
    "live_is_ground", "flight_status", "fetched_at",
]


def status_timeline(raw: DataFrame) -> DataFrame:
    """Per flight, the polls at which its normalised status changed, with the status before;
    ``_first`` marks each flight's first poll.

    A flight's polls are split by UTC day, so one with very many polls spreads over several
    tasks. Within a day a window gives the status before; a day's first poll takes it from the
    last poll of the flight's day before, out of a table with one row per flight and day. Both
    parts depend on the rows alone, not on how Spark deals them out."""
    group = [*FLIGHT_KEY, "_day"]
    points = raw.select(*FLIGHT_KEY, F.to_date("fetched_at").alias("_day"), "fetched_at",
                        normalized_status("flight_status").alias("status"))
    within = Window.partitionBy(*group).orderBy(F.col("fetched_at").asc_nulls_last(), F.col("status").asc_nulls_last())
    later = points.distinct().select(
        *FLIGHT_KEY, "fetched_at", "status", F.lag("status").over(within).alias("previous_status"),
        F.lit(False).alias("_first"), F.row_number().over(within).alias("_pos")).filter("_pos > 1").drop("_pos")

    poll = F.struct("fetched_at", F.col("status").isNull().alias("no_status"), "status")  # NULL sorts last
    days = points.groupBy(*group).agg(F.min(poll).alias("_from"), F.max(poll).alias("_to"))
    across = Window.partitionBy(*FLIGHT_KEY).orderBy(F.col("_day").asc_nulls_last())
    opening = days.select(
        *FLIGHT_KEY, "_from.fetched_at", "_from.status", F.lag("_to.status").over(across).alias("previous_status"),
        (F.row_number().over(across) == 1).alias("_first"))
    return opening.unionByName(later).filter(F.col("_first") | ~F.col("status").eqNullSafe(F.col("previous_status")))


def flight_status_timeline(raw: DataFrame) -> DataFrame:
    return status_timeline(raw).drop("_first")


def status_transition_counts(raw: DataFrame) -> DataFrame:
    """How often a status change from one value to another occurs (NULL is a value)."""
    return (status_timeline(raw).filter(~F.col("_first"))
            .groupBy("previous_status", "status").agg(F.count(F.lit(1)).alias("n")))


def status_consistency(raw: DataFrame) -> DataFrame:
    """Per reported status (scheduled, active, landed after trimming and lower-casing): the
    snapshots, and those whose actual times imply the same status at poll time.

    Feed times are local wall-clock values; each actual time is read in its own airport's
    zone (the snapshot's zone columns) before it is compared with the poll time. The implied
    status is ``landed`` once the arrival has happened, ``active`` once the departure has,
    and ``scheduled`` before that."""
    status = normalized_status("flight_status")
    dep = local_to_utc("departure_actual", "departure_timezone")
    arr = local_to_utc("arrival_actual", "arrival_timezone")
    at = F.col("fetched_at")
    implied = (F.when(arr <= at, F.lit("landed")).when(dep <= at, F.lit("active")).otherwise(F.lit("scheduled")))
    s = raw.filter(status.isin("scheduled", "active", "landed") & at.isNotNull())
    return s.groupBy(status.alias("status")).agg(
        F.count(F.lit(1)).alias("n_snapshots"),
        count_if(implied == status).alias("n_consistent"),
    ).withColumn("consistency", F.col("n_consistent") / F.col("n_snapshots"))


def snapshots_per_flight(raw: DataFrame) -> DataFrame:
    return raw.groupBy(*FLIGHT_KEY).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("fetched_at").alias("n_polls"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"))


def latest_live_positions(raw: DataFrame) -> DataFrame:
    """Most recent live position per flight: latest ``live_update_time``, then latest
    ``fetched_at``, then the row smallest in the output columns (NULLs last)."""
    live = raw.filter(F.col("live_update_time").isNotNull()).select(*LIVE_COLUMNS)
    order = ([F.col("live_update_time").desc(), F.col("fetched_at").desc_nulls_last()]
             + [F.col(c).asc_nulls_last() for c in LIVE_COLUMNS])
    return first_per_group(live, FLIGHT_KEY, order)


def exact_duplicate_rows(raw: DataFrame) -> DataFrame:
    """Rows occurring more than once, identical in every column (NULL equal to NULL)."""
    return (raw.groupBy(*FLIGHT_SNAPSHOT_COLUMNS).agg(F.count(F.lit(1)).alias("n_copies"))
               .filter(F.col("n_copies") >= 2))


def file_times(df: DataFrame) -> DataFrame:
    """Per landed file: the stamp in its name, its rows, and the range of their fetch times."""
    per = df.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"))
    return per.select(
        "source_file", file_stamp_time("source_file").alias("file_time"), "n_rows",
        "first_fetched_at", "last_fetched_at",
        seconds_between(file_stamp_time("source_file"), F.col("last_fetched_at")).alias("lag_seconds"))


def late_landed_files(flights: DataFrame, forecasts: DataFrame, max_lag_seconds: int = 3 * 3600) -> DataFrame:
    """Files of either feed whose name stamp is more than ``max_lag_seconds`` after the
    newest fetch time of their rows."""
    def one(df: DataFrame, feed: str) -> DataFrame:
        return (file_times(df.select("source_file", "fetched_at"))
                .select(F.lit(feed).alias("feed"), "source_file", "file_time", "last_fetched_at", "lag_seconds"))
    both = one(flights, "flight").unionByName(one(forecasts, "forecast"))
    return both.filter(F.col("lag_seconds") > max_lag_seconds)


def airborne_count_per_poll(raw: DataFrame) -> DataFrame:
    return raw.groupBy("source_file", "fetched_at").agg(
        F.count(F.lit(1)).alias("n_rows"),
        count_if(normalized_status("flight_status") == F.lit("active")).alias("n_active"),
        F.count("live_update_time").alias("n_live"))


def route_network_summary(raw: DataFrame) -> DataFrame:
    """Per airport code: distinct destinations served, origins arriving, airlines in either
    role, and flight codes departing. Each snapshot is split into its two roles first."""
    roles = raw.select(F.explode(F.array(
        F.struct(F.col("departure_iata").alias("iata"), F.lit("dep").alias("role"),
                 F.col("arrival_iata").alias("other"), "airline_iata", "flight_iata"),
        F.struct(F.col("arrival_iata").alias("iata"), F.lit("arr").alias("role"),
                 F.col("departure_iata").alias("other"), "airline_iata", F.lit(None).cast("string").alias("flight_iata")),
    )).alias("r")).select("r.*").filter(F.col("iata").isNotNull()).distinct()
    dep, arr = F.col("role") == F.lit("dep"), F.col("role") == F.lit("arr")
    return roles.groupBy("iata").agg(
        F.count_distinct(F.when(dep, F.col("other"))).alias("n_destinations"),
        F.count_distinct(F.when(arr, F.col("other"))).alias("n_origins"),
        F.count_distinct("airline_iata").alias("n_airlines"),
        F.count_distinct(F.when(dep, F.col("flight_iata"))).alias("n_flight_codes"))


def delay_estimate_revisions(raw: DataFrame) -> DataFrame:
    """Per airline (of each flight's last report), flights whose departure delay was reported
    at least twice and the mean change from first to last report."""
    d = raw.filter(F.col("departure_delay").isNotNull())
    order_key = F.struct("fetched_at", "departure_delay")
    per_flight = d.groupBy(*FLIGHT_KEY).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min_by("departure_delay", order_key).alias("_first"),
        F.max_by("departure_delay", order_key).alias("_last"),
        F.max_by("airline_iata", F.struct("fetched_at", "departure_delay", "airline_iata")).alias("airline_iata"))
    return (per_flight.filter(F.col("_n") >= 2).groupBy("airline_iata")
            .agg(F.count(F.lit(1)).alias("n_flights"), F.avg(F.col("_last") - F.col("_first")).alias("avg_revision")))


def unknown_airport_codes(raw: DataFrame, sites: DataFrame) -> DataFrame:
    """Codes used as departure or arrival airport that are not in the airport list.

    Uses are counted per (role, code) first; only that small table meets the airport list."""
    uses = raw.select(F.explode(F.array(
        F.struct(F.lit("departure").alias("role"), F.col("departure_iata").alias("code")),
        F.struct(F.lit("arrival").alias("role"), F.col("arrival_iata").alias("code")),
    )).alias("u")).select("u.*").filter(F.col("code").isNotNull())
    counted = uses.groupBy("role", "code").agg(F.count(F.lit(1)).alias("n_rows"))
    known = sites.select(F.col("iata").alias("code")).distinct()
    return counted.join(known, "code", "left_anti").select("role", "code", "n_rows")


def forecast_revision_spread(raw: DataFrame) -> DataFrame:
    f = raw.filter(F.col("dt_txt").isNotNull())
    return f.groupBy(*SITE_KEY, "dt_txt").agg(
        F.count(F.lit(1)).alias("n_forecasts"),
        F.count_distinct("fetched_at").alias("n_polls"),
        F.min("main_temp").alias("min_temp"),
        F.max("main_temp").alias("max_temp"),
        (F.max("main_temp") - F.min("main_temp")).alias("temp_range"),
        F.count_distinct("weather_main").alias("n_conditions"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"))


def forecast_drift_by_lead(raw: DataFrame) -> DataFrame:
    """How far each forecast strays from the final (latest) forecast of its slot, by lead
    time in three-hour steps.

    No window runs over the raw rows, so a slot holding a flood of copies never lands whole
    in one task. The final forecast per slot comes from the partial-limit pick; the rows are
    collapsed map-side to weighted (slot, lead, temperature, condition) combinations; the
    two meet on the slot key, and the sums are weighted."""
    from flightwx.operators.weather import latest_forecast_per_slot

    slot = [*SITE_KEY, "dt_txt"]
    final = latest_forecast_per_slot(raw).select(
        *slot, F.col("main_temp").alias("_final_temp"), F.col("weather_main").alias("_final_main"))
    lead = (F.floor((F.unix_micros("dt_txt") - F.unix_micros("fetched_at")) / F.lit(3 * 3_600_000_000)) * F.lit(3)).cast("bigint")
    combos = (raw.filter(F.col("dt_txt").isNotNull())
                 .groupBy(*slot, lead.alias("lead_hours"), "main_temp", "weather_main")
                 .agg(F.count(F.lit(1)).alias("_w")))
    g = combos.join(final, slot, "inner")
    diff = F.abs(F.col("main_temp") - F.col("_final_temp"))
    w = F.col("_w")
    agree = F.when(F.col("weather_main").eqNullSafe(F.col("_final_main")), w).otherwise(F.lit(0))
    return g.groupBy("lead_hours").agg(
        F.sum(F.when(diff.isNotNull(), w).otherwise(F.lit(0))).alias("n"),
        F.try_divide(F.sum(diff * w), F.sum(F.when(diff.isNotNull(), w))).alias("mean_abs_temp_diff"),
        (F.sum(agree) / F.sum(w)).alias("condition_agreement"))


def unmatched_forecast_sites(raw: DataFrame, sites: DataFrame) -> DataFrame:
    per = raw.groupBy(*SITE_KEY).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("fetched_at").alias("n_polls"))
    known = sites.select(*SITE_KEY).distinct()
    return per.join(known, SITE_KEY, "left_anti")


def slot_coverage(raw: DataFrame, sites: DataFrame) -> DataFrame:
    """Per site and UTC day, distinct forecast slots and rows. Rows are counted per
    coordinate and day before they meet the (small) airport list."""
    per = (raw.filter(F.col("dt_txt").isNotNull())
              .groupBy(*SITE_KEY, F.to_date("dt_txt").alias("day"))
              .agg(F.count_distinct("dt_txt").alias("n_slots"), F.count(F.lit(1)).alias("n_rows")))
    s = sites.select("iata", *SITE_KEY)
    return per.join(s, SITE_KEY, "inner").select("iata", "day", "n_slots", "n_rows")


def daily_site_weather(weather: DataFrame, sites: DataFrame) -> DataFrame:
    """Daily summary per airport from consolidated slots: slot count, mean temperature,
    total rain, strongest gust and the prevailing condition (NULL counted, ties to the
    smallest value)."""
    per = weather.groupBy(*SITE_KEY, F.to_date("dt_txt").alias("day")).agg(
        F.count(F.lit(1)).alias("n_slots"),
        F.avg("main_temp").alias("mean_temp"),
        F.sum("rain_3h").alias("total_rain"),
        F.max("wind_gust").alias("max_gust"),
        mode_counting_null("weather_main").alias("prevailing"))
    s = sites.select("iata", *SITE_KEY)
    return per.join(s, SITE_KEY, "inner").select("iata", "day", "n_slots", "mean_temp", "total_rain", "max_gust", "prevailing")
