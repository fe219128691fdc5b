"""Merkle manifest of a dataset: one root for all rows, and for every row a path that proves it.

Rows are leaves. The leaves of a group form a tree in which every eight neighbours become one node,
and the roots of the groups form another tree in the same way. A change of any row changes the root,
and a row with its path recomputes the root without any other row.

Trees grow by appending. A task appends the nodes of one aligned block from left to right. Each
node carries a partial witness, which every later completion of its siblings extends by one step.
The roots of the blocks are then appended in turn, so a tree of any size takes a few rounds and no
task ever holds more than one block.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.batches import ship_library, stored

WIDTH = 8  # children of a node
LEVELS = 4  # levels that one task completes
BLOCK = WIDTH**LEVELS
PATH = "array<struct<at: int, siblings: binary>>"


def digest_text(digest: Column | str) -> Column:
    return F.lower(F.hex(digest))


def leaf_digest(fields: list[Column]) -> Column:
    """Digest of a row: every field as its length in UTF-8 bytes, a colon and its text, or `-` when
    null, so that no two different rows read alike."""
    texts = [f.cast("string") for f in fields]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.unhex(F.sha2(F.concat(*parts), 256))


def recomputed_root(digest: Column | str, path: Column | str) -> Column:
    """The root to which ``path`` leads from a leaf with this digest."""
    def climb(below: Column, step: Column) -> Column:
        left = F.substring(step["siblings"], F.lit(1), step["at"] * 32)
        right = F.substring(step["siblings"], step["at"] * 32 + 1, F.octet_length(step["siblings"]))
        return F.unhex(F.sha2(digest_text(F.concat(left, below, right)), 256))

    return F.aggregate(path, F.col(digest) if isinstance(digest, str) else digest, climb)


def siblings_digest(path: Column | str) -> Column:
    """One digest for all siblings on a path, from the leaf upwards and from left to right."""
    joined = F.aggregate(path, F.lit(b""), lambda all_, step: F.concat(all_, step["siblings"]))
    return F.unhex(F.sha2(digest_text(joined), 256))


class Frontier:
    """The open right edge of a tree: per height, the finished nodes that still await siblings, each
    with the witnesses of the leaves below it."""

    def __init__(self, levels: int):
        self.open: list[list[tuple[bytes, list[list]]]] = [[] for _ in range(levels + 1)]

    def append(self, digest: bytes, witnesses: list[list], height: int = 0) -> None:
        self.open[height].append((digest, witnesses))
        if len(self.open[height]) == WIDTH and height + 1 < len(self.open):
            self._complete(height)

    def _complete(self, height: int) -> None:
        run, self.open[height] = self.open[height], []
        digests = [digest for digest, _ in run]
        for at, (_, witnesses) in enumerate(run):
            step = (at, b"".join(digests[:at] + digests[at + 1:]))
            for witness in witnesses:
                witness.append(step)
        parent = hashlib.sha256(b"".join(digests).hex().encode()).digest()
        self.append(parent, [w for _, witnesses in run for w in witnesses], height + 1)

    def close(self) -> bytes:
        """Completes what is open, from the bottom up, and returns the top node."""
        for height in range(len(self.open) - 1):
            if self.open[height]:
                self._complete(height)
        return self.open[-1][0][0]


def _levels(size: int) -> int:
    """Levels above ``size`` nodes until one remains, at most those of a block."""
    return next(level for level in range(LEVELS + 1) if WIDTH**level >= min(size, BLOCK))


def _append_block(table: pa.Table) -> pa.Table:
    """One row per run of siblings, with what their witnesses have in common."""
    table = table.sort_by("position").combine_chunks()
    digests, size = table.column("digest").to_pylist(), table.column("size")[0].as_py()
    frontier, witnesses = Frontier(_levels(size)), [[] for _ in digests]
    for digest, witness in zip(digests, witnesses):
        frontier.append(digest, [witness])
    top = frontier.close()
    starts = range(0, len(digests), WIDTH)
    members = pa.StructArray.from_arrays([table.column(c).combine_chunks() for c in ("row", "digest")], ["row", "digest"])
    path = pa.list_(pa.struct([("at", pa.int32()), ("siblings", pa.binary())]))
    block = table.column("position")[0].as_py() // BLOCK
    return pa.table({
        "tree": table.column("tree").slice(0, len(starts)), "block": pa.array([block] * len(starts), pa.int64()),
        "run": pa.array(range(len(starts)), pa.int32()), "size": table.column("size").slice(0, len(starts)),
        "members": pa.ListArray.from_arrays(pa.array([*starts, len(digests)], pa.int32()), members),
        "path": pa.array([[{"at": at, "siblings": s} for at, s in witnesses[i][1:]] for i in starts], path),
        "top": pa.array([top] * len(starts), pa.binary())})


def _numbered(nodes: DataFrame) -> DataFrame:
    """(tree, position, size, digest, row): places from 0 in each tree, in order of ``place``, and the
    number of its nodes. Rows are sorted across tasks; only counts per task and tree are added up."""
    sorted_ = stored(nodes.orderBy("tree", "place", "digest").select(
        "tree", "digest", "row", F.spark_partition_id().alias("slice"), F.monotonically_increasing_id().alias("id")))
    counts = sorted_.groupBy("tree", "slice").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n"))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1))
    shifts = counts.select("tree", "slice", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"),
                           F.sum("n").over(tree).alias("size"))
    return sorted_.join(shifts, ["tree", "slice"]).select(
        "tree", (F.col("id") + F.col("shift")).alias("position"), "size", "digest", "row")


def _grow(nodes: DataFrame, last: bool) -> DataFrame:
    """(row, digest, path, subroot, root) for every node. Unless this is the ``last`` tree, the roots
    of all trees are appended to one more."""
    types = {f.name: f.dataType.simpleString() for f in nodes.schema.fields}
    runs = stored(nodes.groupBy("tree", F.expr(f"position div {BLOCK}")).applyInArrow(
        _append_block, f"tree {types['tree']}, block bigint, run int, size bigint, "
                       f"members array<struct<row: {types['row']}, digest: binary>>, path {PATH}, top binary"))
    tops = runs.filter("run = 0").select(
        "tree", F.col("block").alias("position"), F.ceil(F.col("size") / BLOCK).alias("size"),
        F.col("top").alias("digest"), F.struct("tree", "block").alias("row"))
    nothing = F.array().cast(PATH)
    if not tops.filter("size > 1").isEmpty():
        above = _grow(tops, last)
    elif last:
        above = tops.select("row", nothing.alias("path"), F.col("digest").alias("subroot"), F.col("digest").alias("root"))
    else:
        roots = tops.select(F.struct(F.lit(0).alias("all")).alias("tree"), F.col("tree").alias("place"), "digest", "row")
        above = _grow(_numbered(roots), True).withColumn("subroot", F.col("digest"))
    above = above.select("row.tree", "row.block", F.col("path").alias("above"), "subroot", "root")
    nodes = runs.join(above, ["tree", "block"]).select("*", F.posexplode("members").alias("at", "member"))
    others = F.filter("members", lambda m, i: i != F.col("at"))
    siblings = F.aggregate(others, F.lit(b""), lambda all_, m: F.concat(all_, m["digest"]))
    own = F.when(F.col("size") > 1, F.array(F.struct("at", siblings.alias("siblings")))).otherwise(F.array()).cast(PATH)
    return nodes.select("member.row", "member.digest", F.concat(own, "path", "above").alias("path"), "subroot", "root")


def manifest(rows: DataFrame, digest: Column, group: str, order: str, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of every row, then ``leaf`` (its digest), ``path``, ``subroot`` (of its
    group) and ``root`` (of all rows), digests in binary form.

    The leaves of a group ascend by ``order``, null first; equal values, by digest. Groups ascend by
    value, null first, in the order of their UTF-8 bytes. Repeated rows are leaves of their own. A
    group of one row has that leaf as its root. An empty table gives an empty manifest."""
    ship_library(rows)
    leaves = rows.select(F.struct(F.col(group).alias("group")).alias("tree"), F.col(order).alias("place"),
                         digest.alias("digest"), F.struct(*keep).alias("row"))
    leaves = stored(leaves)  # sorting reads its input twice, and this spares a second look at whole rows
    return _grow(_numbered(leaves), False).select("row.*", F.col("digest").alias("leaf"), "path", "subroot", "root")
