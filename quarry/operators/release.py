"""Tables released so that nobody in them can be singled out."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import materialize, ship_library

TASK_ROWS = 100_000  # people whom one task divides by itself


def _halves(people: DataFrame, traits: dict[str, int], k: int) -> DataFrame:
    """Cuts every group of ``people`` in two, in the trait in which it is spread widest and at the value
    nearest its middle. Adds ``cut``, null where no cut leaves ``k`` people on both sides."""
    group, found = Window.partitionBy("group"), []
    for i, (trait, values) in enumerate(traits.items()):
        counts = people.groupBy("group", F.col(trait).alias("value")).count()
        left = F.sum("count").over(group.orderBy(F.asc_nulls_first("value")))
        smaller = F.least("left", F.col("all") - F.col("left"))
        found.append(
            counts.select("group", "value", left.alias("left"), F.sum("count").over(group).alias("all"),
                          (F.count(F.lit(1)).over(group) / values).alias("spread"))
            .filter(smaller >= k).groupBy("group").agg(F.first("spread").alias("spread"), F.max_by(F.struct("value"), smaller).alias("at"))
            .select("group", "spread", F.lit(i).alias("trait"),
                    *(F.col("at.value").alias(t) if t == trait else F.lit(None).cast(people.schema[t].dataType).alias(t) for t in traits)))
    best = reduce(DataFrame.union, found).groupBy("group").agg(
        F.max_by(F.struct("trait", *traits), F.struct("spread", "trait")).alias("cut"))
    cut = people.join(best, "group", "left")
    side = F.lit(None).cast("boolean")
    for i, trait in enumerate(traits):
        up_to = F.coalesce(F.col(trait).isNull() | (F.col(trait) <= F.col(f"cut.{trait}")), F.lit(False))
        side = F.when(F.col("cut.trait") == i, up_to).otherwise(side)
    return cut.withColumn("left", side)


def _divide(codes: np.ndarray, spreads: np.ndarray, k: int) -> np.ndarray:
    """Numbers the groups into which people can be cut, by the rule of ``_halves``."""
    part, waiting, done = np.zeros(len(codes), dtype=np.int32), [np.arange(len(codes))], 0
    while waiting:
        group, best = waiting.pop(), None
        for trait, values in enumerate(spreads):
            ordered = np.sort(codes[group, trait])
            ends = np.flatnonzero(ordered[1:] != ordered[:-1]) + 1
            spread, ends = (len(ends) + 1) / values, ends[(ends >= k) & (ends <= len(group) - k)]
            if len(ends) and (best is None or spread > best[0]):
                best = spread, trait, ordered[ends[np.abs(2 * ends - len(group)).argmin()] - 1]
        if best is None:
            part[group], done = done, done + 1
        else:
            left = codes[group, best[1]] <= best[2]
            waiting += [group[left], group[~left]]
    return part


def k_anonymous(people: DataFrame, traits: list[str], keep: list[str], k: int = 10, task_rows: int = TASK_ROWS) -> DataFrame:
    """The columns ``keep`` of every row, and for each trait the smallest and largest value in the row's
    group, as ``<trait>_from`` and ``<trait>_to``. No other column is released.

    Groups have at least ``k`` rows and don't overlap, and none could be cut further. Null counts as
    the smallest value of a trait. Fewer than ``k`` rows in all release nothing. Groups of more than
    ``task_rows`` rows are cut in rounds across all tasks, smaller ones by one task each."""
    ship_library(people)
    counted = people.agg(*(F.count_distinct(F.struct(t)).alias(t) for t in traits)).first()
    values = {t: max(counted[t], 1) for t in traits}
    rest = materialize(people.select(*traits, F.struct(*keep).alias("kept"), F.lit("").alias("group")))
    types = ", ".join(f"{name} {dtype}" for name, dtype in rest.dtypes)
    finished = []

    def divide(group: pd.DataFrame) -> pd.DataFrame:
        codes = np.stack([pd.factorize(group[t], sort=True)[0] for t in traits], axis=1)  # null is -1
        return group.assign(part=_divide(codes, np.array([values[t] for t in traits]), k))

    while not rest.isEmpty():
        sizes = rest.groupBy("group").agg((F.count(F.lit(1)) > task_rows).alias("large"))
        sized = rest.join(sizes, "group")
        small = sized.filter("NOT large").select(*rest.columns)
        finished.append(small.groupBy("group").applyInPandas(divide, f"{types}, part int"))
        halves = materialize(_halves(sized.filter("large").select(*rest.columns), values, k))
        finished.append(halves.filter("cut IS NULL").select(*rest.columns, F.lit(0).alias("part")))
        rest = halves.filter("cut IS NOT NULL").withColumn("group", F.concat("group", F.when(F.col("left"), "l").otherwise("r"))).select(*rest.columns)
    if not finished:
        finished = [rest.withColumn("part", F.lit(0))]
    grouped = materialize(reduce(DataFrame.unionByName, finished))
    ranges = grouped.groupBy("group", "part").agg(
        F.count(F.lit(1)).alias("n"), *(f(F.struct(t))[t].alias(f"{t}_{end}") for t in traits for end, f in (("from", F.min), ("to", F.max))))
    return (grouped.join(ranges.filter(F.col("n") >= k), ["group", "part"])
            .select(*(f"{t}_{end}" for t in traits for end in ("from", "to")), "kept.*"))
