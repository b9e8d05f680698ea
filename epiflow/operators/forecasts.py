"""Forecasts of new cases.

Each province's cases follow a damped trend: the growth between its last two weeks
goes on, but less every day.  How fast it fades is chosen per province by a
back-test on its own past, which includes no trend at all, so that a restless
series falls back on its recent mean.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiflow.functions.time import day_number, parse_day
from epiflow.operators.cases import current_history

#: Shares of the growth that stay each day, for the back-test to choose from.
DAMPINGS = (0.0, 0.5, 0.8, 0.9)


def damped_trend(known: np.ndarray, damping: float, days: int) -> np.ndarray:
    """Values of the next ``days`` days, from the mean of the last week and its growth over the week before."""
    level = known[-7:].mean()
    growth = np.log((max(level, 0) + 1) / (max(known[-14:-7].mean(), 0) + 1)) / 7 if len(known) >= 14 else 0.0
    total = growth * np.cumsum(damping ** np.arange(1, days + 1)) if damping else np.zeros(days)
    return np.maximum((level + 1) * np.exp(np.clip(total, -3, 3)) - 1, 0)


def forecast(known: np.ndarray, days: int) -> np.ndarray:
    """The next ``days`` values of a series, with the damping that did best one and two weeks before its end."""
    def error(damping: float) -> float:
        cuts = [cut for cut in (len(known) - 7, len(known) - 14) if cut >= 14]
        return sum(np.abs(damped_trend(known[:cut], damping, len(known) - cut) - known[cut:]).sum() for cut in cuts)

    return damped_trend(known, min(DAMPINGS, key=error), days)


def _province_forecast(days: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def of_province(rows: pd.DataFrame) -> pd.DataFrame:
        cutoff = rows["cutoff"].iloc[0]
        known = rows[rows["day"] <= cutoff].sort_values("day")["confirmedIncr"].to_numpy(float)
        after = np.arange(cutoff + 1, cutoff + 1 + (days if len(known) else 0))
        ahead = pd.DataFrame({"day": after}).merge(rows[["day", "confirmedIncr"]], how="left", on="day")
        return pd.DataFrame({"locationId": rows["locationId"].iloc[0], "day": ahead["day"], "actual": ahead["confirmedIncr"].astype("Int64"),
                             "forecast": forecast(known, days) if len(known) else 0.0})

    return of_province


def new_case_forecast(records: DataFrame, cutoff: str | None = None, days: int = 14) -> DataFrame:
    """Each province's new cases on the ``days`` days after ``cutoff``, forecast and ``actual`` (null without a row).

    ``cutoff`` is a day as ``yyyyMMdd``, by default ``days`` before the newest one.
    Forecasts read no row dated later.  Provinces without a row up to then have none.
    """
    current = current_history(records, valid_days_only=True).select(
        "locationId", day_number(parse_day("dateId", "yyyyMMdd")).alias("day"), "confirmedIncr")
    last = current.agg(F.max("day") - days).scalar() if cutoff is None else day_number(parse_day(F.lit(cutoff), "yyyyMMdd"))
    # A province has one row per day here.
    found = current.withColumn("cutoff", last).groupBy("locationId").applyInPandas(
        _province_forecast(days), "locationId bigint, day int, actual bigint, forecast double")
    return found.select("locationId", F.date_format(F.date_from_unix_date("day"), "yyyyMMdd").alias("dateId"), "actual", "forecast")
