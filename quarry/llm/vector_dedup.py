"""Near-duplicate vectors through a pivot-permutation index.

Directions drawn at random serve as pivots, and every vector is described by the beginning of its
permutation of pivots, nearest first. They are seen from the middle of the table's vectors: embeddings
often share a direction, and from the origin all of them would have the same nearest pivots. Vectors at
a small angle have nearly the same nearest pivots, so those that share two of them are candidates:
each vector stands in the inverted list of every two of its nearest pivots. Pivots don't gather
where vectors do, so a dense group is found as well as a lone pair. How many pivots describe a vector
is tried out on a sample of the table: enough for pairs right at the required cosine. The vectors of a list are compared exactly, in double
precision, and a pair in several lists counts in the first alone. Lists that are too long for one
comparison are cut into blocks that are compared with each other, so a dense spot spreads over many
tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.batches import derive, drawn, ship_library, stored
from quarry.llm.components import components

COSINE = 0.9
RECALL = 0.98  # share of the pairs right at the required cosine that have two common pivots
MOST_NEAREST = 16  # pivots that describe a vector, at most
SAMPLE = 2_000  # vectors from which the middle and the number of pivots are found
BLOCK = 2_048  # vectors compared with each other at a time


def unit_vectors(column: pa.Array) -> list[np.ndarray | None]:
    """Vectors of length one in double precision; None for a vector that is null, zero, empty or
    has a component that is null or not finite."""
    out: list[np.ndarray | None] = []
    for value in column:
        v = None if value.as_py() is None else value.values.to_numpy(zero_copy_only=False).astype(float)
        if v is None or not len(v) or not np.isfinite(v).all() or not v.any():
            out.append(None)
            continue
        v = v / np.abs(v).max()
        out.append(v / np.sqrt(v @ v))
    return out


def _nearest(units: np.ndarray, middle: np.ndarray, pivots: np.ndarray, count: int) -> np.ndarray:
    return np.argsort(-((units - middle) @ pivots.T), axis=1, kind="stable")[:, :count]


def choose_pivots(n: int, sample: np.ndarray, cosine: float, seed: int = 7) -> tuple[np.ndarray, np.ndarray, int]:
    """The middle of ``sample`` (unit vectors), pivots for ``n`` vectors like these, and how many of them
    describe a vector. There are as many as the square root of ``n``, so lists stay short as the table
    grows, or fewer if no number of nearest ones suffices. Partners at ``cosine``, drawn for the sample,
    tell how many are needed."""
    rng = np.random.default_rng(seed)
    middle, one = sample.mean(axis=0), np.resize(sample, (SAMPLE, sample.shape[1]))
    turn = rng.normal(size=one.shape)
    turn -= (turn * one).sum(axis=1, keepdims=True) * one
    turn /= np.maximum(np.linalg.norm(turn, axis=1, keepdims=True), 1e-9)
    other = cosine * one + np.sqrt(max(0.0, 1 - cosine * cosine)) * turn
    count = max(8, int(np.ceil(np.sqrt(n))))
    while True:
        pivots = rng.normal(size=(count, sample.shape[1]))
        pivots /= np.linalg.norm(pivots, axis=1, keepdims=True)
        a, b = (_nearest(x, middle, pivots, MOST_NEAREST) for x in (one, other))
        same = a[:, :, None] == b[:, None]
        for nearest in range(2, min(MOST_NEAREST, count) + 1):
            if count <= 2 or (same[:, :nearest, :nearest].sum(axis=(1, 2)) >= 2).mean() >= RECALL:
                return middle, pivots, nearest
        count = max(2, count // 2)


def _entries(vectors: DataFrame, cosine: float, number: str) -> DataFrame:
    """(list, id, vector, pivots): every vector once per two of its nearest pivots."""
    lengths = vectors.groupBy(F.size("vector").alias("length")).count().filter("length > 0").collect()
    sample = [u for u in unit_vectors(drawn(vectors, SAMPLE, "id").orderBy("id").select("vector").toArrow().column(0).combine_chunks())
              if u is not None]
    found = {}
    for r in lengths:
        like = [u for u in sample if len(u) == r["length"]][:SAMPLE] or [np.eye(r["length"])[0]]
        found[r["length"]] = choose_pivots(r["count"], np.stack(like), cosine)
    pivots = vectors.sparkSession.sparkContext.broadcast(found)

    def describe(batch: pa.RecordBatch) -> list[pa.Array]:
        all_units = unit_vectors(batch.column(1))
        near: list[list[int] | None] = [None] * len(all_units)
        for d in {len(u) for u in all_units if u is not None}:
            at = [i for i, u in enumerate(all_units) if u is not None and len(u) == d]
            for i, order in zip(at, _nearest(np.stack([all_units[i] for i in at]), *pivots.value[d])):
                near[i] = sorted(order.tolist())
        lists = [None if p is None else [len(u) << 48 | a << 24 | b for a, b in combinations(p, 2)] for p, u in zip(near, all_units)]
        packed = [None if u is None else v.values.to_numpy(zero_copy_only=False).astype(number).tobytes()
                  for u, v in zip(all_units, batch.column(1))]
        return [pa.array(packed, pa.binary()), pa.array(near, pa.list_(pa.int32())), pa.array(lists, pa.list_(pa.int64()))]

    described = derive(vectors.withColumnRenamed("vector", "raw"), "vector binary, pivots array<int>, lists array<bigint>", describe, ["id"])
    return described.filter("vector IS NOT NULL").select(F.explode("lists").alias("list"), "id", "vector", "pivots")


def _compare(ids: np.ndarray, units: np.ndarray, pivots: np.ndarray, block: np.ndarray, key: int,
             cosine: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids with links, the id each is connected to, and how many of the links count here."""
    close = units @ units.T >= cosine
    close &= ids[:, None] != ids[None]
    if block.min() != block.max():  # two blocks: each was compared with itself elsewhere
        close &= block[:, None] != block[None]
    linked = np.flatnonzero(close.any(axis=1))
    close = close[np.ix_(linked, linked)]
    kinds, kind = np.unique(pivots[linked], axis=0, return_inverse=True)
    second = key & 0xFFFFFF  # a pair counts where the list has its two first common pivots
    before, place = np.unique(kinds, return_inverse=True)
    has = np.zeros((len(kinds), len(before)), dtype=np.float32)
    np.put_along_axis(has, place.reshape(kinds.shape), 1, axis=1)
    has = has[:, before < second]
    first = has @ has.T <= 1
    counts = (close & first[kind.ravel()][:, kind.ravel()]).sum(axis=1)
    label = np.arange(len(linked))
    while True:
        lower = np.minimum(label, np.where(close, label[None], len(linked)).min(axis=1, initial=len(linked)))
        lower = lower[lower]
        if (lower == label).all():
            return ids[linked], ids[linked][label], counts
        label = lower


def near_duplicates(table: DataFrame, key: str = "vec_id", vector: str = "embedding", cosine: float = COSINE,
                    block: int = BLOCK) -> DataFrame:
    """(key, n_links, component_id, kept) for every row of ``table``.

    ``n_links`` counts the other vectors found at a cosine of at least ``cosine``, component_id is
    the smallest key reachable by links, itself included, and ``kept`` marks the row that has it.
    No pair below ``cosine`` links; the few without two common pivots are missed. Vectors that are
    null, zero or have a null or non-finite component link with nothing, nor do vectors of different
    lengths or without a key. Rows that repeat a key count as one vector, the greatest."""
    ship_library(table)
    source = table.select(F.col(key).alias("id"), F.col(vector).alias("vector"))
    vectors = stored(source.dropna(subset=["id"]).groupBy("id").agg(F.max("vector").alias("vector")))
    number = "f4" if table.schema[vector].dataType == T.ArrayType(T.FloatType(), table.schema[vector].dataType.containsNull) else "f8"
    entries = _entries(vectors, cosine, number)
    long = entries.groupBy("list").count().filter(F.col("count") > block).select(
        "list", F.ceil(F.col("count") / block).cast("int").alias("blocks"))
    mine = F.pmod(F.xxhash64("id"), "blocks").cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    cells = (entries.join(long, "list", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1))).withColumn("block", mine)
             .select("*", other.alias("other")).withColumn("low", F.least("block", "other"))
             .withColumn("high", F.greatest("block", "other")).select("list", "low", "high", "block", "id", "vector", "pivots"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, at = [], None

        def flush() -> Iterator[pa.RecordBatch]:
            cell = pa.Table.from_batches(held)
            if cell.num_rows > 1:
                units = np.frombuffer(b"".join(cell.column("vector").to_pylist()), number).reshape(cell.num_rows, -1).astype(float)
                units /= np.abs(units).max(axis=1, keepdims=True)
                units /= np.sqrt((units * units).sum(axis=1, keepdims=True))
                pivots = cell.column("pivots").combine_chunks().flatten().to_numpy().reshape(cell.num_rows, -1)
                found = _compare(cell.column("id").to_numpy(), units, pivots, cell.column("block").to_numpy(), at[0], cosine)
                yield pa.RecordBatch.from_arrays([pa.array(f.astype(np.int64)) for f in found], names=["a", "b", "n"])

        for batch in batches:
            keys = np.stack([batch.column(c).to_numpy().astype(np.int64) for c in ("list", "low", "high")], axis=1)
            starts = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]).any(axis=1)))
            for start, end in zip(starts.tolist(), [*starts[1:].tolist(), len(keys)]):
                here = tuple(keys[start].tolist())
                if here != at and held:
                    yield from flush()
                    held = []
                at = here
                held.append(batch.slice(start, end - start))
        if held:
            yield from flush()

    grouped = cells.repartition("list", "low", "high").sortWithinPartitions("list", "low", "high")
    found = stored(grouped.mapInArrow(search, "a bigint, b bigint, n bigint"))
    links = found.groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("n_links"))
    groups = components(found)
    smallest = groups.groupBy("component").agg(F.min("id").alias("component_id"))
    return (source.select("id").join(links, "id", "left").join(groups.join(smallest, "component").drop("component"), "id", "left")
            .select(F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(key) == F.col("component_id"), F.lit(True))))


def embedding_components(spark: SparkSession, root: str) -> DataFrame:
    """Links and component of every embedding, at a cosine of 0.9."""
    return near_duplicates(spark.read.parquet(f"{root}/embeddings.parquet"))
