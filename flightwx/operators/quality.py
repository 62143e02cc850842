"""Row validation: each rule is a boolean column, and a row's reason is the first rule it
breaks. The airport list is small and fixed, and every rule is evaluated in one pass
over the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightwx.functions.columns import local_to_utc, normalized_status, on_slot_grid
from flightwx.schemas import FLIGHT_SNAPSHOT_COLUMNS, FORECAST_ROW_COLUMNS, SITE_KEY

# Status values the flight feed documents, compared after trimming and lower-casing.
KNOWN_STATUSES = ["scheduled", "active", "landed", "cancelled", "incident", "diverted"]


def first_failed_rule(rules: list[tuple[str, object]]):
    """CASE over ``(reason, broken)`` pairs in order; NULL when no rule is broken."""
    expr = None
    for reason, broken in rules:
        expr = (F.when(broken, F.lit(reason)) if expr is None
                else expr.when(broken, F.lit(reason)))
    return expr


def flag_flight_snapshots(raw: DataFrame, sites: DataFrame) -> DataFrame:
    """All snapshots with a ``reason`` column: the first rule broken, or NULL when valid."""
    zones = sites.select("iata", "timezone").distinct()
    dz = zones.select(F.col("iata").alias("_dep"), F.col("timezone").alias("_dep_tz"))
    az = zones.select(F.col("iata").alias("_arr"), F.col("timezone").alias("_arr_tz"))
    f = (raw.join(dz, raw["departure_iata"] == dz["_dep"], "left")
            .join(az, raw["arrival_iata"] == az["_arr"], "left"))
    dep_instant = local_to_utc("departure_actual", "_dep_tz")
    arr_instant = local_to_utc("arrival_actual", "_arr_tz")
    rules = [
        ("missing_key", F.col("flight_iata").isNull() | F.col("departure_iata").isNull()
                        | F.col("departure_scheduled").isNull()),
        ("unknown_airport", F.col("_dep").isNull() | (F.col("arrival_iata").isNotNull() & F.col("_arr").isNull())),
        ("bad_status", F.col("flight_status").isNotNull()
                       & ~normalized_status("flight_status").isin(KNOWN_STATUSES)),
        ("arrival_before_departure", F.col("departure_actual").isNotNull() & F.col("arrival_actual").isNotNull()
                                     & (arr_instant < dep_instant)),
    ]
    return f.select(*FLIGHT_SNAPSHOT_COLUMNS, first_failed_rule(rules).alias("reason"))


def flag_forecast_rows(raw: DataFrame, sites: DataFrame) -> DataFrame:
    """All forecast rows with a ``reason`` column: the first rule broken, or NULL when valid."""
    known = sites.select(*SITE_KEY).distinct().withColumn("_site", F.lit(True))
    f = raw.join(known, SITE_KEY, "left")

    def outside(c, lo=None, hi=None):
        x = F.col(c)
        cond = F.lit(False)
        if lo is not None:
            cond = cond | (x < lo)
        if hi is not None:
            cond = cond | (x > hi)
        return F.coalesce(cond, F.lit(False))

    out_of_range = (outside("humidity", 0, 100) | outside("clouds", 0, 100) | outside("pop", 0, 1)
                    | outside("wind_speed", 0) | outside("wind_gust", 0) | outside("rain_3h", 0)
                    | outside("visibility", 0))
    rules = [
        ("missing_slot", F.col("dt_txt").isNull()),
        ("unknown_site", F.col("_site").isNull()),
        ("out_of_range", out_of_range),
        ("off_grid", ~on_slot_grid("dt_txt")),
    ]
    return f.select(*FORECAST_ROW_COLUMNS, first_failed_rule(rules).alias("reason"))
