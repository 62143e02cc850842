"""Scalar column functions. All are built-in Spark expressions, so they stay inside
whole-stage code generation; none of them needs a Python UDF."""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

SLOT_HOURS = 3


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def shift_fixed_offset(ts, hours: int = -4) -> Column:
    """Move a timestamp by a fixed number of hours, ignoring any zone rules.

    Cleaning uses -4 hours: scheduled departure minus exactly four hours."""
    return _col(ts) + F.make_dt_interval(F.lit(0), F.lit(hours), F.lit(0), F.lit(0))


@lru_cache(maxsize=1)
def _known_zones() -> tuple[str, ...]:
    """Zone names known to the Java runtime, which does the conversion."""
    zones = SparkSession.active()._jvm.java.time.ZoneId.getAvailableZoneIds()
    return tuple(sorted(zones))


def local_to_utc(ts, zone) -> Column:
    """Read a wall-clock timestamp as local time in an IANA ``zone`` and return the UTC instant.

    Daylight saving applies: a time in a spring gap moves forward by the gap and a repeated
    autumn hour takes the earlier instant (Spark's ``to_utc_timestamp`` rules). A NULL zone or
    a name that is not a known zone gives NULL instead of failing the job; the check
    is a hash-set lookup, so it stays inside generated code."""
    z = _col(zone)
    known = z.isin(*_known_zones())
    return F.when(known, F.to_utc_timestamp(_col(ts), F.when(known, z).otherwise(F.lit("UTC"))))


def time_slot(ts, hours: int = SLOT_HOURS) -> Column:
    """Start of the epoch-aligned ``hours``-wide slot holding ``ts``; NULL stays NULL.

    Uses floor division, so times before 1970 fall into the slot that starts before them."""
    width = hours * 3600
    return F.timestamp_seconds(F.floor(F.unix_seconds(_col(ts)) / F.lit(width)) * F.lit(width))


def on_slot_grid(ts, hours: int = SLOT_HOURS) -> Column:
    """True when ``ts`` is exactly the start of an epoch-aligned slot."""
    return F.unix_micros(_col(ts)) % F.lit(hours * 3600 * 1_000_000) == F.lit(0)


def wall_clock_date(ts) -> Column:
    """Calendar date of a timestamp's stored wall-clock value (the session zone is UTC)."""
    return F.to_date(_col(ts))


def normalized_status(status) -> Column:
    """Status trimmed of spaces and lower-cased; NULL stays NULL."""
    return F.lower(F.trim(_col(status)))


def primary_condition(weather) -> Column:
    """First entry of a forecast's ``weather`` array, NULL when the array is empty."""
    return F.get(_col(weather), 0)


def value_or_zero(m, key: str) -> Column:
    """Value of ``key`` in a map; 0 when the key (or the whole map) is absent, NULL when the value is JSON null."""
    mm = _col(m)
    return F.when(F.coalesce(F.map_contains_key(mm, F.lit(key)), F.lit(False)),
                  F.try_element_at(mm, F.lit(key)).try_cast("double")).otherwise(F.lit(0.0))


def snapshot_stamp(ts) -> Column:
    """The 14-digit poll stamp ``yyyyMMddHHmmss`` (UTC) used in landed file and folder names."""
    return F.date_format(_col(ts), "yyyyMMddHHmmss")


def file_stamp_time(path) -> Column:
    """Poll time stamped in a landed file name: the 14 digits right before ``.csv``, read as
    ``yyyyMMddHHmmss`` in UTC. NULL when absent or not a valid time."""
    digits = F.regexp_extract(_col(path), r"(\d{14})\.csv$", 1)
    return F.when(digits != F.lit(""), F.try_to_timestamp(digits, F.lit("yyyyMMddHHmmss")))


def folder_stamp(path, name: str = "snapshot") -> Column:
    """Value of a ``name=<value>`` folder in a path, NULL when there is none."""
    v = F.regexp_extract(_col(path), rf"/{name}=([^/]+)/", 1)
    return F.when(v != F.lit(""), v)


def snapshot_time(path) -> Column:
    """Inverse of :func:`snapshot_stamp`: the poll time stamped in a landed path, from a
    ``snapshot=<14 digits>`` folder or from the 14 digits before ``.csv`` in the file name."""
    p = _col(path)
    folder = F.regexp_extract(p, r"/snapshot=(\d{14})(/|$)", 1)
    name = F.regexp_extract(p, r"(\d{14})\.csv$", 1)
    digits = F.when(folder != F.lit(""), folder).when(name != F.lit(""), name)
    return F.try_to_timestamp(digits, F.lit("yyyyMMddHHmmss"))


def seconds_between(later, earlier) -> Column:
    """Whole seconds from ``earlier`` to ``later``; NULL if either is NULL."""
    return F.unix_seconds(_col(later)) - F.unix_seconds(_col(earlier))


def minutes_between(later, earlier) -> Column:
    """Minutes (fractional) from ``earlier`` to ``later``; NULL if either is NULL."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(60_000_000.0)
