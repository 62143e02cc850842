"""How much weather lengthens delays, made fair and with a measure of certainty."""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightwx.operators.analytics import weather_delay_uplift


def weather_delay_like_for_like(joined: DataFrame, baseline: str = "Clear", delay: str = "departure_delay") -> DataFrame:
    """How much longer delays are in each condition than in ``baseline`` weather on the same route at the same
    hour. Bad weather is more frequent at some airports and hours, which have delays of their own; so each flight is
    set against the mean ``baseline`` delay of its own cell (route and hour), and cells without one don't count.

    Flights are summed per cell and condition before anything is compared."""
    cell = ["departure_iata", "arrival_iata", "hour"]
    sums = (joined.where(F.col(delay).isNotNull()).groupBy("departure_iata", "arrival_iata", F.hour("departure_scheduled").alias("hour"), "weather_main")
            .agg(F.count("*").alias("n"), F.sum(delay).alias("total")))
    is_base = F.coalesce(F.col("weather_main") == baseline, F.lit(False))
    base = F.max(F.when(is_base, F.col("total") / F.col("n"))).over(Window.partitionBy(*cell))
    compared = sums.withColumn("base", base).where(~is_base & F.col("base").isNotNull())
    out = compared.groupBy("weather_main").agg(
        F.count("*").alias("n_cells"), F.sum("n").alias("n_flights"), (F.sum("total") / F.sum("n")).alias("avg_delay"),
        (F.sum(F.col("n") * F.col("base")) / F.sum("n")).alias("clear_delay"))
    return out.select("*", (F.col("avg_delay") - F.col("clear_delay")).alias("extra_minutes"),
                      F.when(F.col("clear_delay") != 0, 100 * (F.col("avg_delay") / F.col("clear_delay") - 1)).alias("uplift_pct"))


def _resampled_means(draws: int):
    """Of one condition, given as delays and how often each occurs: the mean delay of each resample."""
    def means(group: pd.DataFrame) -> pd.DataFrame:
        condition = group["weather_main"].iloc[0]
        random = np.random.Generator(np.random.PCG64(zlib.crc32(str(condition).encode())))
        total, n = np.zeros(draws), np.zeros(draws)
        for delay, count in group[["delay", "n"]].sort_values("delay").itertuples(index=False):
            times = random.poisson(count, draws)
            total, n = total + delay * times, n + times
        with np.errstate(invalid="ignore"):
            return pd.DataFrame({"weather_main": [condition], "means": [(total / n).tolist()]})

    return means


def weather_uplift_range(joined: DataFrame, baseline: str = "Clear", delay: str = "departure_delay", draws: int = 4000, least: int = 100) -> DataFrame:
    """The percentage by which each condition lengthens delays over ``baseline`` weather, with the range that
    holds the middle 95 percent of ``draws`` resamples; none with fewer than ``least`` delays on either side.

    Delays are whole minutes, so flights are first counted by condition and delay. A value that occurs n times is
    drawn a Poisson number of times with mean n, which resamples all flights without touching each. The draws depend
    only on the condition, so the same flights always give the same range."""
    counted = joined.where(F.col(delay).isNotNull()).groupBy("weather_main", F.col(delay).alias("delay")).agg(F.count("*").alias("n"))
    means = counted.groupBy("weather_main").applyInPandas(_resampled_means(draws), "weather_main string, means array<double>")
    sizes = counted.groupBy("weather_main").agg(F.sum("n").alias("n_delays"))
    known = (weather_delay_uplift(joined.where(F.col(delay).isNotNull()), baseline, delay).select(F.col("weather_main").alias("condition"), "uplift_pct")
             .join(sizes, F.col("condition").eqNullSafe(F.col("weather_main"))).drop("weather_main")
             .join(means, F.col("condition").eqNullSafe(F.col("weather_main"))).drop("weather_main"))
    own = F.coalesce(F.col("condition") == baseline, F.lit(False))
    everywhere = Window.partitionBy()  # one row per condition
    compared = known.withColumns({"base": F.max(F.when(own, F.col("means"))).over(everywhere), "n_base": F.max(F.when(own, F.col("n_delays"))).over(everywhere)}).where(~own)
    uplifts = F.array_sort(F.filter(F.zip_with("means", "base", lambda m, b: F.when(b != 0, 100 * (m / b - 1))), lambda u: u.isNotNull() & ~F.isnan(u)))
    enough = (F.col("n_delays") >= least) & (F.col("n_base") >= least) & F.col("uplift_pct").isNotNull()
    at = lambda share: F.when(enough, F.get("uplifts", F.round((F.size("uplifts") - 1) * share).cast("int")))
    return compared.withColumn("uplifts", uplifts).select(F.col("condition").alias("weather_main"), "n_delays", "uplift_pct", at(0.025).alias("low_pct"), at(0.975).alias("high_pct"))
