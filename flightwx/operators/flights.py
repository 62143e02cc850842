"""Flight snapshot operators: projection, completion filter, deduplication, time columns,
and the newest-snapshot-per-flight view."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightwx.functions.columns import local_to_utc, shift_fixed_offset, time_slot
from flightwx.schemas import (
    CLEAN_FEED_COLUMNS,
    CLEAN_FLIGHT_COLUMNS,
    FLIGHT_KEY,
    FLIGHT_SNAPSHOT_COLUMNS,
    FLIGHT_TRIP_KEY,
    TRACKING_COLUMNS,
)


def first_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep one row per ``keys`` (NULL equal to NULL): the first under ``order``.

    ``row_number() = 1`` lets Spark insert a partial group limit before the shuffle, so each
    map task sends at most one row per key; a key holding a large share of the rows is
    reduced where it sits instead of arriving whole in one task."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_pick", F.row_number().over(w)).filter(F.col("_pick") == 1).drop("_pick")


def latest_then_smallest(columns: Sequence[str], latest: str = "fetched_at") -> list[Column]:
    """Ordering that puts the latest ``latest`` first, then the row smallest in ``columns``
    taken in order with NULLs last; exact repeats tie and collapse to one row."""
    return [F.col(latest).desc_nulls_last()] + [F.col(c).asc_nulls_last() for c in columns]


def drop_tracking_columns(df: DataFrame) -> DataFrame:
    """Drop the 15 telemetry and bookkeeping columns cleaning does not keep."""
    return df.drop(*TRACKING_COLUMNS)


def select_flight_columns(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The 16 clean flight columns in their fixed order, plus any ``keep`` extras."""
    return df.select(*CLEAN_FEED_COLUMNS, *keep)


def completed_flights(df: DataFrame) -> DataFrame:
    """Flights with both actual times and a status other than exactly ``'active'``.

    The status test is case- and space-sensitive and a NULL status is dropped."""
    return df.filter(
        F.col("departure_actual").isNotNull()
        & F.col("arrival_actual").isNotNull()
        & (F.col("flight_status") != F.lit("active"))
    )


def dedupe_flights(df: DataFrame, columns: Sequence[str] = CLEAN_FEED_COLUMNS, by: Sequence[str] = ()) -> DataFrame:
    """One row per trip key (within each ``by`` group); the survivor has the latest
    ``fetched_at``, then is smallest in ``columns`` taken in order (NULLs last)."""
    return first_per_group(df, [*by, *FLIGHT_TRIP_KEY], latest_then_smallest(columns))


def add_utc_slot(df: DataFrame, zone: str | None = None, offset_hours: int = -4) -> DataFrame:
    """Add ``UTC_timezone`` and ``UTC_time_interval`` (its three-hour slot).

    By default ``UTC_timezone`` is the scheduled departure shifted by a fixed ``offset_hours``.
    With ``zone`` (a column name holding an IANA zone) the scheduled wall-clock time is read
    as local time there and converted to UTC with daylight saving."""
    utc = (local_to_utc("departure_scheduled", zone) if zone
           else shift_fixed_offset("departure_scheduled", offset_hours))
    return (df.withColumn("UTC_timezone", utc)
              .withColumn("UTC_time_interval", time_slot("UTC_timezone")))


def clean_flights(raw: DataFrame, zone: str | None = None, keep: Sequence[str] = (),
                  by: Sequence[str] = ()) -> DataFrame:
    """Raw snapshots to the 18-column clean-flight table: completed flights only, one row per
    trip, with the shifted UTC time and its three-hour slot. ``by`` columns (such as a run)
    split the deduplication and lead the output; ``keep`` columns ride along after it (and
    break ties after the feed columns, so the survivor is always the same row).

    The filter runs before the shuffle and only the needed columns are read, so a Parquet
    scan prunes the other columns and pushes the NOT NULL tests down."""
    extra = [c for c in ("fetched_at", *keep, *by) if c not in CLEAN_FEED_COLUMNS]
    extra = list(dict.fromkeys(extra))
    carried = [c for c in keep if c not in CLEAN_FEED_COLUMNS and c != "fetched_at" and c not in by]
    cleaned = dedupe_flights(completed_flights(select_flight_columns(raw, keep=extra)),
                             columns=[*CLEAN_FEED_COLUMNS, *carried], by=by)
    return add_utc_slot(cleaned, zone=zone).select(*by, *CLEAN_FLIGHT_COLUMNS, *[c for c in keep if c not in by])


def latest_flight_status(raw: DataFrame) -> DataFrame:
    """Newest snapshot of every flight (code, origin, scheduled departure), whatever its
    status; ties on ``fetched_at`` go to the row smallest in all columns, NULLs last."""
    return first_per_group(raw, FLIGHT_KEY, latest_then_smallest(FLIGHT_SNAPSHOT_COLUMNS))


def order_flights(df: DataFrame, by: Sequence[str] = ("flight_iata", "departure_scheduled")) -> DataFrame:
    """Global ascending sort, NULLs first (a range-partitioned sort, no single-task step)."""
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in by])


def departures_from(df: DataFrame, airports) -> DataFrame:
    """Snapshots whose ``departure_iata`` equals one of ``airports`` exactly; NULL never matches.

    ``airports`` is a list of codes or a one-column DataFrame of codes (semi-joined)."""
    if isinstance(airports, DataFrame):
        codes = airports.select(F.col(airports.columns[0]).alias("_code")).distinct()
        return df.join(codes, df["departure_iata"] == codes["_code"], "left_semi")
    return df.filter(F.col("departure_iata").isin(list(airports)))


def lookup_flight_status(latest: DataFrame, requests) -> DataFrame:
    """Newest snapshots for requested flights: rows of ``latest`` whose ``flight_iata``
    equals a requested code exactly and whose ``flight_date`` equals its date.

    ``requests`` is one ``(code, date)`` pair or a DataFrame with columns ``code`` and ``date``
    (semi-joined, so a batch of lookups is one join rather than one job per flight)."""
    if isinstance(requests, DataFrame):
        r = requests.select(F.col("code").alias("_code"), F.col("date").cast("date").alias("_date"))
        cond = (latest["flight_iata"] == r["_code"]) & (latest["flight_date"] == r["_date"])
        return latest.join(r, cond, "left_semi")
    code, date = requests
    return latest.filter((F.col("flight_iata") == F.lit(code))
                         & (F.col("flight_date") == F.lit(date).cast("date")))
