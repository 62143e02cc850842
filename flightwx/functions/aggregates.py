"""Aggregate expressions shared by the reports. All are partial-aggregation friendly:
Spark combines them map-side before the shuffle, so a hot group is reduced on every
executor before its few partial rows meet in one task."""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def delay_stats(delay="departure_delay") -> list[Column]:
    """``n_flights`` (rows), ``n_delays`` (non-NULL delays) and ``avg_delay`` (their mean).

    A NULL delay is unknown, not zero: it counts as a flight but not in the mean."""
    d = _col(delay)
    return [
        F.count(F.lit(1)).alias("n_flights"),
        F.count(d).alias("n_delays"),
        F.avg(d).alias("avg_delay"),
    ]


# Values are summed as whole millionths: exact for inputs with up to six decimals.
_MICRO = 1_000_000


def whole_units(c) -> Column:
    """A value as a whole number of millionths."""
    return F.floor(_col(c) * F.lit(float(_MICRO)) + F.lit(0.5))


def rounded_mean(c, scale: int = 2) -> Column:
    """Mean of the non-NULL values, exact, rounded half away from zero to ``scale`` places.

    Each value is taken as a whole number of millionths (exact for values with up to six
    decimals, such as the two-decimal forecast measures) and summed as a ``bigint``, so the
    aggregation buffer is fixed-width and combines map-side. NULL when there are no values."""
    return rounded_quotient(F.sum(whole_units(c)), F.count(_col(c)), scale)


def rounded_quotient(total: Column, n: Column, scale: int = 2) -> Column:
    """``total`` millionths divided by ``n``, rounded half away from zero, in integer arithmetic:
    ``floor((2|S| + n*u) / (2*n*u))`` units ``u`` of the last kept place, with the sign of ``S``."""
    unit = _MICRO // (10 ** scale)
    num = F.abs(total) * F.lit(2) + n * F.lit(unit)
    den = n * F.lit(2 * unit)
    kept = (num - F.pmod(num, den)) / den
    return F.when(n > 0, F.signum(total) * kept / F.lit(float(10 ** scale)))


def tagged(c) -> Column:
    """A value that orders NULL after all others: ``'0' || value``, and ``'1'`` for NULL."""
    return F.coalesce(F.concat(F.lit("0"), _col(c)), F.lit("1"))


def untagged(top: Column) -> Column:
    return F.when(top != F.lit("1"), F.substring(top, 2, 1 << 30))


def mode_counting_null(c) -> Column:
    """Most frequent value with NULL counted as a value; a tie for the top count goes to the
    smallest non-NULL value in binary string order, so NULL wins only outright.

    Built-in ``mode`` skips NULLs, so each value is tagged. Tagged values order exactly as the
    rule wants under ``mode``'s deterministic (lowest value wins) tie-break."""
    return untagged(F.mode(tagged(c), deterministic=True))


def value_counts(c) -> Column:
    """A map from each value (tagged) to how often it occurs, for groups of few rows."""
    values = F.collect_list(tagged(c))
    return F.map_from_entries(F.transform(F.array_distinct(values), lambda v: F.struct(v, F.size(F.filter(values, lambda x: x == v)).cast("long"))))


def summed_counts(counts: Column, over: WindowSpec | None = None) -> Column:
    """The sum of such maps, in a group or ``over`` a window."""
    add = lambda _, a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))
    maps = F.collect_list(counts)
    return F.aggregate(maps if over is None else maps.over(over), F.create_map().cast("map<string,bigint>"), lambda total, more: F.map_zip_with(total, more, add))


def most_frequent(counts: Column) -> Column:
    """The mode by such a map, with ties as in :func:`mode_counting_null`."""
    most = F.array_max(F.map_values(counts))
    return untagged(F.array_min(F.map_keys(F.map_filter(counts, lambda _, n: n == most))))


def count_if(cond: Column) -> Column:
    """Number of rows where ``cond`` is true (NULL counts as false)."""
    return F.count(F.when(cond, F.lit(1)))
