"""Contiguous shards of minimal largest size over groups that stay together.

Documents with equal texts form a group. Groups are ordered by the hash of their text and
cut into contiguous shards: a binary search finds the smallest capacity for which greedily
filled shards suffice, and the cuts are made there. The order is summarized in a fixed
number of equal steps of the hash range, a thousand per shard, so the search needs only that
summary and a shard exceeds the optimum by at most a thousandth. Everything that touches rows
is a DataFrame expression.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.batches import stored

STEPS_PER_SHARD = 1024
_SLICES = 1024


def smallest_cuts(sizes: list[int], shards: int) -> list[int]:
    """First positions of the second and later shards, for the smallest largest shard."""
    sums = [0, *accumulate(sizes)]

    def cuts(capacity: int) -> list[int]:
        found, start = [], 0
        while (start := bisect_right(sums, sums[start] + capacity) - 1) < len(sizes):
            found.append(start)
        return found

    low, high = max(sizes, default=0), sums[-1]
    while low < high:
        middle = (low + high) // 2
        if len(cuts(middle)) < shards:
            high = middle
        else:
            low = middle + 1
    return cuts(low)


def shard(rows: DataFrame, size: Column, group: list[Column], shards: int, key: str = "doc_id") -> DataFrame:
    """(key, size, group columns, ``shard`` from 0 to ``shards`` - 1, ``slot``) for every row.

    Rows whose ``group`` values are equal share a shard, whatever their number. Slots number
    the rows of a shard from 0 without gaps. Their order is the hash of the row, so that no
    task has to number a whole shard or group. Repeated rows get slots of their own. Trailing
    shards stay empty when there are fewer groups than shards."""
    steps = 1 << (shards * STEPS_PER_SHARD - 1).bit_length()
    names = [f"group_{i}" for i in range(len(group))]
    columns = [F.col(key).alias("key"), size.cast("bigint").alias("size"), *(g.alias(n) for g, n in zip(group, names))]
    thin = stored(rows.select(*columns).select(
        "*", F.shiftrightunsigned(F.xxhash64(*names), 64 - steps.bit_length() + 1).alias("step"),
        F.pmod(F.xxhash64("key", F.lit(1)), F.lit(_SLICES)).alias("slice")))

    filled = sorted((r.step, r.size) for r in thin.groupBy("step").agg(F.sum("size").alias("size")).collect())
    starts = [filled[i][0] for i in smallest_cuts([s for _, s in filled], shards)]
    number = F.size(F.filter(F.array(*map(F.lit, starts)).cast("array<bigint>"), lambda c: c <= F.col("step"))) if starts else F.lit(0)
    placed = thin.withColumn("shard", number.cast("int"))

    cells = placed.groupBy("shard", "slice").agg(F.count(F.lit(1)).alias("n"))
    ahead = F.sum("n").over(Window.partitionBy("shard").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1))
    offsets = cells.select("shard", "slice", F.coalesce(ahead, F.lit(0)).alias("ahead"))
    inside = F.row_number().over(Window.partitionBy("shard", "slice").orderBy("key", "size", *names)) - 1
    return (placed.withColumn("inside", inside).join(offsets, ["shard", "slice"])
            .select(F.col("key").alias(key), "size", *names, "shard", (F.col("ahead") + F.col("inside")).alias("slot")))


def sharded_documents(spark: SparkSession, root: str, shards: int = 40) -> DataFrame:
    """A shard and a slot for every document, shards near equal in bytes, copies together. A
    document takes its UTF-8 bytes and 16 bytes of framing."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    size = F.octet_length("text") + 16
    groups = [F.crc32(F.col("text").cast("binary")), F.xxhash64("text"), F.octet_length("text")]
    return shard(docs, size, groups, shards).select(
        "doc_id", "size", F.col("group_0").alias("text_crc32"), F.lit("bytes").alias("law"), "shard",
        F.col("slot").cast("bigint").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
