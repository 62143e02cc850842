"""Flights that the feed stops reporting before they have ended."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightwx.functions.columns import normalized_status
from flightwx.schemas import FLIGHT_KEY

#: Statuses after which no news of a flight is expected.
ENDED = ("landed", "cancelled", "diverted", "incident")
#: Hours without news from which a flight that hasn't ended counts as overdue.
SILENCE_HOURS = 12


def _later(time: Column) -> Column:
    return time + F.make_dt_interval(hours=F.lit(SILENCE_HOURS))


def single_reports(snapshots: DataFrame) -> DataFrame:
    """Each time at which a flight was reported, as a stretch of its own: ``since``, ``until``, and ``ended_at`` if
    it had ended by then."""
    ended = F.max(normalized_status("flight_status").isin(*ENDED))
    times = snapshots.groupBy(*FLIGHT_KEY, "fetched_at").agg(F.coalesce(ended, F.lit(False)).alias("ended"))
    return times.select(*FLIGHT_KEY, F.col("fetched_at").alias("since"), F.col("fetched_at").alias("until"), F.when(F.col("ended"), F.col("fetched_at")).alias("ended_at"))


def report_stretches(stretches: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Stretches of a flight with no long silence between them joined to one. Since joined stretches can be joined
    again with others, reports may come in any order and in any number of parts."""
    flight = Window.partitionBy(*FLIGHT_KEY, *keep).orderBy("since", "until")
    reached = F.max("until").over(flight.rowsBetween(Window.unboundedPreceding, -1))
    silent = stretches.withColumn("silent", F.coalesce(F.col("since") > _later(reached), F.lit(False)).cast("int"))
    return (silent.withColumn("stretch", F.sum("silent").over(flight)).groupBy(*FLIGHT_KEY, *keep, "stretch")
            .agg(F.min("since").alias("since"), F.max("until").alias("until"), F.min("ended_at").alias("ended_at")).drop("stretch"))


def first_silences(stretches: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Flights that hadn't ended when their first stretch did: ``last_seen_at``, and ``seen_again_at`` if another
    stretch follows."""
    parts = F.array_sort(F.collect_list(F.struct("since", "until")))
    flights = report_stretches(stretches, keep).groupBy(*FLIGHT_KEY, *keep).agg(parts.alias("parts"), F.min("ended_at").alias("ended_at"))
    return (flights.select(*FLIGHT_KEY, *keep, F.get("parts", 0)["until"].alias("last_seen_at"), F.get("parts", 1)["since"].alias("seen_again_at"), "ended_at")
            .filter("ended_at is null or ended_at > last_seen_at").drop("ended_at"))


def overdue(silences: DataFrame, now: dt.datetime) -> DataFrame:
    """Those of :func:`first_silences` that lasted, or have lasted until ``now``, for more than ``SILENCE_HOURS``."""
    due = _later(F.col("last_seen_at"))
    return silences.filter(F.coalesce("seen_again_at", F.lit(now)) > due).select(*FLIGHT_KEY, "last_seen_at", due.alias("overdue_at"), "seen_again_at")
