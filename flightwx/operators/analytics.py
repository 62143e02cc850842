"""Delay reports over clean flights and flights joined to weather. Every report is one
partial-then-final aggregation (or a short chain of them) keyed by its grouping columns;
NULL keys form their own group, and a NULL delay is unknown rather than zero."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightwx.functions.aggregates import count_if, delay_stats
from flightwx.functions.columns import (
    local_to_utc,
    minutes_between,
    normalized_status,
    shift_fixed_offset,
    time_slot,
    wall_clock_date,
)
from flightwx.operators.joins import join_flight_weather, site_slot_weather
from flightwx.schemas import CLEAN_FLIGHT_COLUMNS, SITE_KEY


def delay_by(df: DataFrame, keys: Sequence, delay: str = "departure_delay") -> DataFrame:
    """Delay statistics (``n_flights``, ``n_delays``, ``avg_delay``) per ``keys``."""
    return df.groupBy(*keys).agg(*delay_stats(delay))


def delay_by_route(clean: DataFrame, delay: str = "departure_delay") -> DataFrame:
    return delay_by(clean, ["departure_iata", "arrival_iata"], delay)


def delay_by_airline(clean: DataFrame, delay: str = "departure_delay") -> DataFrame:
    """Per airline code and name exactly as stored (case and trailing spaces count)."""
    return delay_by(clean, ["airline_iata", "airline_name"], delay)


def delay_by_weather(joined: DataFrame, delay: str = "departure_delay") -> DataFrame:
    return delay_by(joined, ["weather_main"], delay)


def delay_trend(clean: DataFrame, by: Sequence[str] = (), delay: str = "departure_delay") -> DataFrame:
    """Daily delay statistics (``day`` is the scheduled departure's wall-clock date)."""
    return delay_by(clean.withColumn("day", wall_clock_date("departure_scheduled")), ["day", *by], delay)


def delay_by_departure_airport(clean: DataFrame) -> DataFrame:
    """Per departure airport: flights with a positive delay, then the delay statistics."""
    return clean.groupBy("departure_iata").agg(
        count_if(F.col("departure_delay") > 0).alias("n_delayed"), *delay_stats("departure_delay"))


def delay_by_hour_of_day(clean: DataFrame) -> DataFrame:
    return delay_by(clean, [F.hour("departure_scheduled").alias("hour")])


def delay_by_weekday_hour(clean: DataFrame) -> DataFrame:
    """Per ISO weekday (1 Monday to 7 Sunday) and hour of the scheduled departure."""
    ts = F.col("departure_scheduled")
    weekday = ((F.dayofweek(ts) + F.lit(5)) % F.lit(7) + F.lit(1)).alias("weekday")
    return delay_by(clean, [weekday, F.hour(ts).alias("hour")])


def route_delay_rolling(clean: DataFrame, days: int = 7) -> DataFrame:
    """Per route and day with flights: that day's counts, and the flights and mean delay over
    the ``days`` calendar days ending on it.

    Daily sums are computed first, so the window runs over one row per route and day; a busy
    route adds days, not rows, to its window partition."""
    route = ["departure_iata", "arrival_iata"]
    daily = (clean.withColumn("day", wall_clock_date("departure_scheduled"))
                  .filter(F.col("day").isNotNull())
                  .groupBy(*route, "day")
                  .agg(F.count(F.lit(1)).alias("n_flights"),
                       F.count("departure_delay").alias("n_delays"),
                       F.sum("departure_delay").alias("_sum_delay")))
    w = (Window.partitionBy(*route).orderBy(F.unix_date("day"))
               .rangeBetween(-(days - 1), 0))
    return daily.select(
        *route, "day", "n_flights", "n_delays",
        F.sum("n_flights").over(w).alias("window_flights"),
        F.try_divide(F.sum("_sum_delay").over(w), F.sum("n_delays").over(w)).alias("window_avg_delay"),
    )


def top_delayed_routes(clean: DataFrame, k: int = 10, min_flights: int = 20) -> DataFrame:
    """The ``k`` routes with the highest mean delay among routes with at least ``min_flights``.

    The top-k is a per-partition top-k followed by a merge of ``k`` rows per partition, so
    no step sees every route at once."""
    stats = (clean.filter(F.col("departure_iata").isNotNull() & F.col("arrival_iata").isNotNull())
                  .groupBy("departure_iata", "arrival_iata").agg(*delay_stats("departure_delay"))
                  .filter((F.col("n_flights") >= min_flights) & F.col("avg_delay").isNotNull()))
    order = [F.col("avg_delay").desc(), F.col("n_flights").desc(),
             F.col("departure_iata").asc(), F.col("arrival_iata").asc()]
    top = stats.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                      "departure_iata", "arrival_iata", "n_flights", "n_delays", "avg_delay")


def arrival_delay_recovery(clean: DataFrame) -> DataFrame:
    """Per route, over flights with both delays: means of each and of their difference."""
    both = clean.filter(F.col("departure_delay").isNotNull() & F.col("arrival_delay").isNotNull())
    return both.groupBy("departure_iata", "arrival_iata").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("departure_delay").alias("avg_departure_delay"),
        F.avg("arrival_delay").alias("avg_arrival_delay"),
        F.avg(F.col("arrival_delay") - F.col("departure_delay")).alias("avg_gain"),
    )


def block_time_by_route(clean: DataFrame, sites: DataFrame) -> DataFrame:
    """Scheduled and actual gate-to-gate minutes per route, each time read as local time in
    its own airport's zone. Routes with no measurable flight are left out."""
    zones = sites.select("iata", "timezone")
    dz = zones.select(F.col("iata").alias("_dep"), F.col("timezone").alias("_dep_tz"))
    az = zones.select(F.col("iata").alias("_arr"), F.col("timezone").alias("_arr_tz"))
    f = (clean.join(dz, clean["departure_iata"] == dz["_dep"], "left")
              .join(az, clean["arrival_iata"] == az["_arr"], "left"))
    sched = minutes_between(local_to_utc("arrival_scheduled", "_arr_tz"),
                            local_to_utc("departure_scheduled", "_dep_tz"))
    actual = minutes_between(local_to_utc("arrival_actual", "_arr_tz"),
                             local_to_utc("departure_actual", "_dep_tz"))
    out = f.groupBy("departure_iata", "arrival_iata").agg(
        F.count(F.lit(1)).alias("n_flights"),
        F.avg(sched).alias("avg_scheduled_minutes"),
        F.avg(actual).alias("avg_actual_minutes"),
        F.count(sched).alias("_n_sched"), F.count(actual).alias("_n_actual"))
    return out.filter((F.col("_n_sched") + F.col("_n_actual")) > 0).drop("_n_sched", "_n_actual")


def departures_per_slot(clean: DataFrame, weather: DataFrame, sites: DataFrame) -> DataFrame:
    """Per departure airport and slot: delay statistics and the slot's consolidated
    condition (NULL when none). Flights are aggregated before the weather lookup, so the
    join sees one row per airport and slot."""
    per_slot = delay_by(clean, ["departure_iata", "UTC_time_interval"])
    sw = site_slot_weather(weather, sites).select(
        F.col("iata").alias("_w_iata"), F.col("dt_txt").alias("_w_slot"), "weather_main")
    cond = (per_slot["departure_iata"] == sw["_w_iata"]) & (per_slot["UTC_time_interval"] == sw["_w_slot"])
    return per_slot.join(sw, cond, "left").drop("_w_iata", "_w_slot")


def flights_without_weather(clean: DataFrame, weather: DataFrame, sites: DataFrame) -> DataFrame:
    """Clean flights the flight-weather join drops, with the reason: ``no_site`` (unknown or
    NULL departure airport) or ``no_slot`` (the site has no consolidated row for the slot)."""
    codes = sites.select(F.col("iata").alias("_site")).distinct()
    flagged = clean.join(codes, clean["departure_iata"] == codes["_site"], "left")
    sw = site_slot_weather(weather, sites).select(
        F.col("iata").alias("_w_iata"), F.col("dt_txt").alias("_w_slot"), F.lit(True).alias("_matched"))
    cond = (flagged["departure_iata"] == sw["_w_iata"]) & (flagged["UTC_time_interval"] == sw["_w_slot"])
    reason = (F.when(F.col("_site").isNull(), F.lit("no_site"))
               .when(F.col("_matched").isNull(), F.lit("no_slot")))
    return (flagged.join(sw, cond, "left").withColumn("reason", reason)
                   .filter(F.col("reason").isNotNull()).select(*CLEAN_FLIGHT_COLUMNS, "reason"))


def slot_match_rate(clean: DataFrame, weather: DataFrame, sites: DataFrame) -> DataFrame:
    """One row: clean flights, those the weather join keeps, and their ratio (NULL if none).

    A left join with a match marker counts both in a single pass over the flights."""
    sw = site_slot_weather(weather, sites).select(
        F.col("iata").alias("_w_iata"), F.col("dt_txt").alias("_w_slot"), F.lit(1).alias("_matched"))
    cond = (clean["departure_iata"] == sw["_w_iata"]) & (clean["UTC_time_interval"] == sw["_w_slot"])
    return clean.join(sw, cond, "left").agg(
        F.count(F.lit(1)).alias("n_flights"), F.count("_matched").alias("n_matched"),
    ).select("n_flights", "n_matched",
             F.try_divide(F.col("n_matched").cast("double"), F.col("n_flights").cast("double")).alias("match_rate"))


def slot_mapping_accuracy(clean: DataFrame, forecasts: DataFrame, sites: DataFrame) -> DataFrame:
    """Per time-interval mapping (the fixed four-hour shift, and the zone-correct conversion):
    clean flights, those whose slot has a forecast for their own departure airport, and their
    share. Flights are counted per airport and slot before they meet the forecasts."""
    slots = (forecasts.filter(F.col("dt_txt").isNotNull()).select(*SITE_KEY, "dt_txt").distinct()
             .join(sites.select("iata", *SITE_KEY), SITE_KEY)
             .select(F.col("iata").alias("departure_iata"), F.col("dt_txt").alias("slot"), F.lit(True).alias("_hit")).distinct())
    local = time_slot(local_to_utc("departure_scheduled", "departure_timezone"))
    mappings = F.inline(F.array(F.struct(F.lit("fixed_offset").alias("mapping"), F.col("UTC_time_interval").alias("slot")),
                                F.struct(F.lit("local_zone").alias("mapping"), local.alias("slot"))))
    counts = clean.select("departure_iata", mappings).groupBy("departure_iata", "mapping", "slot").agg(F.count(F.lit(1)).alias("_n"))
    hit = F.when(F.col("_hit"), F.col("_n")).otherwise(F.lit(0))
    return (counts.join(slots, ["departure_iata", "slot"], "left").groupBy("mapping")
            .agg(F.sum("_n").alias("n_flights"), F.sum(hit).alias("n_mapped"))
            .withColumn("accuracy", F.col("n_mapped") / F.col("n_flights")))


def weather_delay_uplift(joined: DataFrame, baseline: str = "Clear", delay: str = "departure_delay") -> DataFrame:
    """Percent by which each condition's mean delay exceeds the ``baseline`` condition's,
    from unrounded means; NULL without a baseline, with a NULL mean or a zero baseline.

    The per-condition table has one row per distinct condition (a handful), so the baseline
    is attached with an unpartitioned window over that small table, not over flights."""
    per = joined.groupBy("weather_main").agg(F.avg(delay).alias("avg_delay"))
    base = F.max(F.when(F.col("weather_main") == F.lit(baseline), F.col("avg_delay"))).over(Window.partitionBy())
    out = per.withColumn("baseline_delay", base)
    pct = F.when(F.col("baseline_delay") != 0,
                 F.lit(100.0) * (F.col("avg_delay") / F.col("baseline_delay") - F.lit(1.0)))
    return out.withColumn("uplift_pct", pct).select("weather_main", "avg_delay", "baseline_delay", "uplift_pct")


def delay_by_cloud_band(joined: DataFrame, width: float = 20.0) -> DataFrame:
    """Per band of cloud cover (``width`` percent wide, 100 folded into the top band)."""
    band = F.when(F.col("clouds") == 100, F.lit(100.0 - width)).otherwise(F.lit(width) * F.floor(F.col("clouds") / F.lit(width)))
    return delay_by(joined, [band.cast("double").alias("band_start")])


def delay_histogram(joined: DataFrame, bucket: float = 15.0, by: Sequence[str] = ("weather_main",)) -> DataFrame:
    """Counts of known delays in ``bucket``-minute buckets per ``by``; no bucket is capped."""
    d = joined.filter(F.col("departure_delay").isNotNull())
    start = (F.lit(bucket) * F.floor(F.col("departure_delay") / F.lit(bucket))).cast("double")
    return d.groupBy(*by, start.alias("bucket_start")).agg(F.count(F.lit(1)).alias("n"))


def cancellation_rate_by_weather(latest: DataFrame, weather: DataFrame, sites: DataFrame) -> DataFrame:
    """Share of flights (newest snapshot each) cancelled per departure-slot condition."""
    slotted = latest.withColumn("_slot", time_slot(shift_fixed_offset("departure_scheduled")))
    joined = join_flight_weather(slotted, weather, sites, slot="_slot")
    cancelled = normalized_status("flight_status") == F.lit("cancelled")
    return joined.groupBy("weather_main").agg(
        F.count(F.lit(1)).alias("n_flights"), count_if(cancelled).alias("n_cancelled")
    ).withColumn("cancel_rate", F.col("n_cancelled") / F.col("n_flights"))


def delay_by_arrival_weather(clean: DataFrame, weather: DataFrame, sites: DataFrame) -> DataFrame:
    """Arrival delay per condition at the arrival airport in the (shifted) arrival slot."""
    slotted = clean.withColumn("_arrival_slot", time_slot(shift_fixed_offset("arrival_scheduled")))
    joined = join_flight_weather(slotted, weather, sites, airport="arrival_iata", slot="_arrival_slot")
    return delay_by(joined, ["weather_main"], "arrival_delay")


def status_breakdown(latest: DataFrame, by: Sequence[str] = ("departure_iata",)) -> DataFrame:
    """Flights per ``by`` and status as stored, each flight counted once at its newest snapshot."""
    return latest.groupBy(*by, "flight_status").agg(F.count(F.lit(1)).alias("n_flights"))


def airport_daily_status(latest: DataFrame) -> DataFrame:
    """Per departure airport and day, flights by normalised final status."""
    return latest.groupBy(
        "departure_iata", wall_clock_date("departure_scheduled").alias("day"),
        normalized_status("flight_status").alias("status"),
    ).agg(F.count(F.lit(1)).alias("n_flights"))


def airline_daily_scorecard(latest: DataFrame, clean: DataFrame) -> DataFrame:
    """Per airline and day of the newest snapshots: flights seen and cancelled, with the
    completed flights and their mean delays from the clean table (NULL keys match NULL)."""
    seen = latest.groupBy("airline_iata", wall_clock_date("departure_scheduled").alias("day")).agg(
        F.count(F.lit(1)).alias("n_seen"),
        count_if(normalized_status("flight_status") == F.lit("cancelled")).alias("n_cancelled"))
    done = clean.groupBy(F.col("airline_iata").alias("_a"), wall_clock_date("departure_scheduled").alias("_d")).agg(
        F.count(F.lit(1)).alias("_n_completed"),
        F.avg("departure_delay").alias("avg_departure_delay"),
        F.avg("arrival_delay").alias("avg_arrival_delay"))
    cond = seen["airline_iata"].eqNullSafe(done["_a"]) & seen["day"].eqNullSafe(done["_d"])
    return seen.join(done, cond, "left").select(
        "airline_iata", "day", "n_seen", "n_cancelled",
        F.coalesce(F.col("_n_completed"), F.lit(0)).alias("n_completed"),
        "avg_departure_delay", "avg_arrival_delay")


def on_time_performance(clean: DataFrame, by: Sequence[str] = ("airline_iata",), threshold: float = 15.0) -> DataFrame:
    """Per ``by``: flights, those with a known departure delay, those departing within
    ``threshold`` minutes of schedule, and that share of the known ones (NULL if none)."""
    d = F.col("departure_delay")
    return clean.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_flights"), F.count(d).alias("n_known"),
        count_if(d <= threshold).alias("n_on_time"),
    ).withColumn("on_time_rate", F.try_divide(F.col("n_on_time").cast("double"), F.col("n_known").cast("double")))


# Conditions grouped for the wet/dry comparison; other values (Mist, NULL) are in neither.
WET_CONDITIONS = ["Rain", "Drizzle", "Thunderstorm", "Snow"]
DRY_CONDITIONS = ["Clear", "Clouds"]


def route_weather_sensitivity(joined: DataFrame) -> DataFrame:
    """Per route: known departure delays and their mean in wet and in dry slot weather, and
    the wet mean minus the dry mean (NULL unless both are known)."""
    d, w = F.col("departure_delay"), F.col("weather_main")
    wet, dry = F.when(w.isin(WET_CONDITIONS), d), F.when(w.isin(DRY_CONDITIONS), d)
    out = joined.groupBy("departure_iata", "arrival_iata").agg(
        F.count(wet).alias("n_wet"), F.avg(wet).alias("avg_wet_delay"),
        F.count(dry).alias("n_dry"), F.avg(dry).alias("avg_dry_delay"))
    return out.withColumn("wet_minus_dry", F.col("avg_wet_delay") - F.col("avg_dry_delay"))


def daily_airport_weather_delays(clean: DataFrame, daily_weather: DataFrame) -> DataFrame:
    """Per departure airport and UTC day of the departure slot: delay statistics beside that
    day's weather summary for the airport (NULL when it has none). Both sides are reduced to
    one row per airport and day before they meet."""
    per_day = clean.groupBy("departure_iata", F.to_date("UTC_time_interval").alias("day")).agg(*delay_stats())
    w = daily_weather.select(F.col("iata").alias("_w_iata"), F.col("day").alias("_w_day"),
                             "prevailing", "mean_temp", "total_rain", "max_gust")
    cond = (per_day["departure_iata"] == w["_w_iata"]) & (per_day["day"] == w["_w_day"])
    return per_day.join(w, cond, "left").drop("_w_iata", "_w_day")


def approx_delay_quantiles(df: DataFrame, keys: Sequence[str], probs: Sequence[float],
                           names: Sequence[str], accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of known delays per ``keys`` with a mergeable sketch (rank error
    at most ``1/accuracy`` of the group), plus the exact count of known delays."""
    d = df.filter(F.col("departure_delay").isNotNull())
    q = F.percentile_approx("departure_delay", list(probs), accuracy)
    out = d.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_delays"), q.alias("_q"))
    return out.select(*keys, "n_delays", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def approx_daily_distinct_flights(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct flight codes per departure airport and flight date (HyperLogLog++)."""
    return raw.groupBy("departure_iata", "flight_date").agg(
        F.approx_count_distinct("flight_iata", rsd).alias("approx_flights"))


WEATHER_SLOPE_MEASURES = ["main_temp", "humidity", "clouds", "wind_speed", "wind_gust", "visibility", "pop",
                          "rain_3h", "pressure"]


def weather_delay_slopes(df: DataFrame, measures: Sequence[str] = WEATHER_SLOPE_MEASURES,
                         y: str = "departure_delay") -> DataFrame:
    """Weather-based delay trends: the least-squares line of ``y`` on each measure over rows
    where both are known: ``n``,
    ``slope``, ``intercept`` and ``r2``. One pass computes every measure's moments; the
    result is unpivoted afterwards, so the rows are not multiplied by the measure count."""
    aggs: list[Column] = []
    for m in measures:
        both = F.col(y).isNotNull() & F.col(m).isNotNull()
        xm, ym = F.when(both, F.col(m)), F.when(both, F.col(y))
        aggs += [F.count(xm).alias(f"{m}__n"), F.covar_pop(xm, ym).alias(f"{m}__cxy"),
                 F.var_pop(xm).alias(f"{m}__vx"), F.var_pop(ym).alias(f"{m}__vy"),
                 F.avg(xm).alias(f"{m}__mx"), F.avg(ym).alias(f"{m}__my")]
    moments = df.agg(*aggs)
    rows = []
    for m in measures:
        n, cxy, vx, vy, mx, my = (F.col(f"{m}__{s}") for s in ("n", "cxy", "vx", "vy", "mx", "my"))
        ok = (n >= 2) & (vx != 0)
        slope = F.when(ok, cxy / vx)
        rows.append(F.struct(
            F.lit(m).alias("measure"), n.alias("n"), slope.alias("slope"),
            F.when(ok, my - cxy / vx * mx).alias("intercept"),
            F.when(ok & (vy != 0), cxy * cxy / (vx * vy)).alias("r2")))
    return moments.select(F.explode(F.array(*rows)).alias("_r")).select("_r.*")
