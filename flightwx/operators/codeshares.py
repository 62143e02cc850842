"""One trip that is sold under several flight codes."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PLACE = ["flight_date", "departure_iata"]


def flight_code(code: str) -> Column:
    """A flight code without spaces around it, in capitals; an empty one is NULL."""
    return F.nullif(F.upper(F.trim(code)), F.lit(""))


def _trips(pairs: pd.DataFrame) -> pd.DataFrame:
    """Codes of one airport and day with the smallest code they are joined to by a chain of pairs."""
    above: dict[str, str] = {}

    def top(code: str) -> str:
        while above.setdefault(code, code) != code:
            above[code] = code = above[above[code]]
        return code

    for one, other in zip(pairs["code"], pairs["other"], strict=True):
        low, high = sorted((top(one), top(other or one)))
        above[high] = low
    codes = sorted(above)
    trips = pd.DataFrame({"code": codes, "trip_code": [top(c) for c in codes]})
    trips["n_codes"] = trips.groupby("trip_code")["code"].transform("size")
    return trips.assign(**{c: pairs[c].iloc[0] for c in PLACE})


def codeshare_trips(reports: DataFrame) -> DataFrame:
    """One row per trip: its smallest code, the number of its codes and reports, and what its newest report says.

    Codes of one date and departure airport belong together if a report names both, or a chain of reports joins
    them. Reports without a code or an airport are left out. Only the different pairs of codes of an airport's day
    are brought together, a few for each flight, however many reports there are."""
    known = reports.withColumns({"code": flight_code("flight_iata"), "other": flight_code("codeshared_iata")}).where(F.col("code").isNotNull() & F.col("departure_iata").isNotNull())
    trips = known.select(*PLACE, "code", "other").distinct().groupBy(*PLACE).applyInPandas(_trips, "code string, trip_code string, n_codes long, flight_date date, departure_iata string")
    says = ["arrival_iata", "flight_status", "departure_scheduled", "departure_delay", "arrival_delay"]
    newest = F.max_by(F.struct(*says), F.struct("fetched_at", "report_id")).alias("newest")
    return known.join(trips, [*PLACE, "code"]).groupBy(*PLACE, "trip_code").agg(F.first("n_codes").alias("n_codes"), F.count("*").alias("n_reports"), newest).select(
        *PLACE, "trip_code", "n_codes", "n_reports", "newest.*")
