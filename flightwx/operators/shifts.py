"""Days on which the usual delay of a route or an airline moves to a new level."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightwx.functions.columns import wall_clock_date

CODES = ["departure_iata", "arrival_iata", "airline_iata"]


def cuts(values: np.ndarray, shortest: int = 7, least: int = 28) -> list[int]:
    """Where to cut a series into stretches of at least ``shortest`` values, so that the squared distances from the
    stretches' means plus a penalty for each cut are least. Ties take the fewest cuts, then the earliest. The
    penalty follows from how much neighbouring values differ; a series of fewer than ``least`` values isn't cut."""
    n = len(values)
    if n < least:
        return []
    penalty = 3 * math.log(n) * float(np.mean(np.diff(values) ** 2)) / 2
    x = values - values.mean()
    total, squares = np.concatenate([[0.0], np.cumsum(x)]), np.concatenate([[0.0], np.cumsum(x * x)])
    equal = 1e-9 * max(squares[-1], 1e-9)  # sums that differ by less differ by rounding
    best: list[tuple[float, list[int]] | None] = [(-penalty, [])] + [None] * n
    cost = np.full(n + 1, np.inf)
    cost[0] = -penalty
    for end in range(shortest, n + 1):
        start = np.arange(end - shortest + 1)
        spread = squares[end] - squares[start] - (total[end] - total[start]) ** 2 / (end - start)
        whole = cost[start] + spread + penalty
        if np.isfinite(whole.min()):
            tied = [[*best[i][1], int(i)] for i in np.flatnonzero(whole <= whole.min() + equal)]
            best[end] = float(whole.min()), min(tied, key=lambda c: (len(c), c))
            cost[end] = best[end][0]
    return best[n][1][1:]


def _shifts(series: pd.DataFrame) -> pd.DataFrame:
    series = series.sort_values("day")
    values = series["level"].to_numpy()
    at = cuts(values)
    edges = [0, *at, len(values)]
    means = [values[a:b].mean() for a, b in zip(edges, edges[1:], strict=False)]
    out = series.iloc[at][["kind", *CODES, "day"]].rename(columns={"day": "shift_date"})
    return out.assign(level_before=means[:-1], level_after=means[1:])


def delay_level_shifts(clean: DataFrame) -> DataFrame:
    """The days on which the mean daily departure delay of a route (``kind`` ``route``) or an airline (``airline``) moves to a
    new level, with the levels before and after. Steady series have no row; flights without the codes are left out.

    Flights become one row per series and day before a series is looked at, so a group is as long as its calendar."""
    known = clean.where(F.col("departure_delay").isNotNull() & F.col("departure_scheduled").isNotNull()).withColumn("day", wall_clock_date("departure_scheduled"))
    level = F.avg("departure_delay").alias("level")
    none = lambda c: F.lit(None).cast("string").alias(c)
    routes = known.dropna(subset=CODES[:2]).groupBy(*CODES[:2], "day").agg(level).select(F.lit("route").alias("kind"), *CODES[:2], none("airline_iata"), "day", "level")
    airlines = known.dropna(subset=CODES[2:]).groupBy("airline_iata", "day").agg(level).select(F.lit("airline").alias("kind"), none(CODES[0]), none(CODES[1]), "airline_iata", "day", "level")
    return routes.union(airlines).groupBy("kind", *CODES).applyInPandas(
        _shifts, "kind string, departure_iata string, arrival_iata string, airline_iata string, shift_date date, level_before double, level_after double")
