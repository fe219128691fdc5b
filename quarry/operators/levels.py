"""Lasting changes in how often something happens."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import materialize, ship_library

WEEK = 7
TOGETHER = 500  # keys that a task looks at together, about


def level_starts(counts: np.ndarray, min_days: int, penalty: np.ndarray) -> np.ndarray:
    """True where a new level begins, for daily ``counts`` with a row per series.

    Of all divisions of a series into levels of at least ``min_days`` days, it is the one under which counts
    that vary around one mean per level are likeliest, when every change costs the series' ``penalty``."""
    series, n = np.arange(len(counts)), counts.shape[1]
    total = np.pad(np.cumsum(counts, axis=1), ((0, 0), (1, 0)))
    cost, start = np.full(total.shape, np.inf), np.zeros(total.shape, dtype=int)
    cost[:, 0] = -penalty
    for end in range(min_days, n + 1):
        begin = np.arange(end - min_days + 1)
        happened = total[:, end, None] - total[:, begin]
        costs = cost[:, begin] - 2 * happened * np.log(np.maximum(happened, 1) / (end - begin))
        start[:, end] = costs.argmin(axis=1)
        cost[:, end] = costs[series, start[:, end]] + penalty
    begins, end = np.zeros(counts.shape, dtype=bool), np.full(len(counts), n)
    while end.any():
        end = start[series, end]
        begins[series, end] = True
    return begins


def unevenness(counts: np.ndarray) -> np.ndarray:
    """How much more days a week apart differ than chance alone makes them, at least 1. Weekends don't
    count as unevenness, and a lasting change hardly does."""
    apart = (counts[:, WEEK:] - counts[:, :-WEEK]).astype(float)
    return np.maximum(1, (apart ** 2).mean(axis=1) / (2 * counts.mean(axis=1)))


def level_shifts(logs: DataFrame, key: str = "url", min_days: int = 28) -> DataFrame:
    """(key, changed_on, daily_before, daily_after): the dates from which requests per day stayed on
    another level for at least ``min_days`` days (a week or more), with the means of the levels before
    and after.

    Days without requests count as 0 between the first and the last date of the table. Requests
    without a key or time take no part. Requests are counted per key and date before keys are looked at,
    so a key has no more rows than there are dates. Keys with too few requests to show any change are
    left out before, and the others are looked at some hundred at a time."""
    ship_library(logs)
    known = logs.filter(F.col(key).isNotNull() & F.col("ts").isNotNull())
    daily = materialize(known.groupBy(key, F.to_date("ts").alias("date")).agg(F.count(F.lit(1)).alias("requests")))
    first, last = daily.agg(F.min("date"), F.max("date")).first()
    days = (last - first).days + 1 if first else 1
    penalty = 4 * math.log(days)

    def shifts(group: pd.DataFrame) -> pd.DataFrame:
        names, row = np.unique(group[key].to_numpy(dtype=object), return_inverse=True)
        counts = np.zeros((len(names), days), dtype=np.int64)
        counts[row, group["day"]] = group["requests"]
        name, start = np.nonzero(level_starts(counts, min_days, penalty * unevenness(counts)))
        total = np.pad(np.cumsum(counts, axis=1), ((0, 0), (1, 0)))
        end = np.where(np.append(name[1:], -1) == name, np.append(start[1:], days), days)
        mean = (total[name, end] - total[name, start]) / (end - start)
        new = np.flatnonzero(start)
        return pd.DataFrame({key: names[name[new]], "day": start[new], "daily_before": mean[new - 1], "daily_after": mean[new]})

    # All requests of a key within one level's shortest time would gain the most from a division.
    gain = 2 * F.sum("requests") * math.log(max(1.0, days / min_days))
    telling = materialize(daily.groupBy(key).agg(gain.alias("gain")).filter(F.col("gain") > penalty))
    part = F.pmod(F.xxhash64(key), F.lit(1 + telling.count() // TOGETHER)).alias("part")
    series = daily.join(telling, key, "left_semi").select(part, key, F.datediff("date", F.lit(first)).alias("day"), "requests")
    found = series.groupBy("part").applyInPandas(shifts, f"`{key}` string, day int, daily_before double, daily_after double")
    return found.select(key, F.date_add(F.lit(first), F.col("day")).alias("changed_on"), "daily_before", "daily_after")
