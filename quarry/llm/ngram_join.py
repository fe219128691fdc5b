"""Exact similarity join of documents on their word n-grams, partitioned vertically.

Two documents link when the Jaccard similarity of their n-gram sets reaches a threshold. The
global order of n-grams is cut into fragments. Every fragment counts on its own in how many
distinct sets each of its n-grams occurs, and only n-grams of two sets or more go on. A set
that shares less of itself than the threshold can link with nothing and drops out here, which
leaves the near copies. An n-gram that very many sets share, such as one of a common licence
text, would fill a fragment on its own; its entries are spread over all fragments.

The rest are compared through their rarest n-grams: linked sets have one in common among the
first few, in order of frequency. Of the sets that have such an n-gram in common, each is
compared with the most typical one first. Only where that leaves them in separate components
are pairs compared, and of those only pairs whose parities of n-grams per fragment differ little: texts
that were put together from the same passages in other selections drop out there. Near copies share
many rare n-grams, but all that have the same most typical set are compared together, so a pair comes
up about once. The overlap of a pair is counted fragment by fragment and summed. So no link that could
connect two components is left out.

Links never leave a component. To count them, the sets of each component are compared with each
other in blocks of bounded size, every pair once, and only the counts leave the task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.batches import derive, ship_library, stored
from quarry.llm.components import components
from quarry.llm.packing import changes, joined, pack
from quarry.llm.shingles import mix64, shingle_sets

WIDTH = 5
PERCENT = 80
FRAGMENT_NGRAMS = 1 << 20  # n-grams that one task counts at a time: 8 MB of hashes
_SEEN = 8  # sets of one batch that share an n-gram before the batch reports it as frequent
_PIECES = 4  # fragments in which the overlap of a pair is counted
BLOCK_SETS, BLOCK_NGRAMS = 512, 1 << 20  # of one component that are compared with each other at a time
_COLUMNS = 4_096  # n-grams whose occurrences in a block are multiplied at a time
_PROFILE = 32  # 64-bit words of parities that bound the overlap of a pair


def _set_ids(ngrams: np.ndarray, starts: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(ngrams) + 1, dtype=np.uint64)
    np.cumsum(mix64(ngrams), out=sums[1:])
    return mix64(sums[starts[1:]] - sums[starts[:-1]] + np.diff(starts).astype(np.uint64))


def _unpack(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Set, set size and n-gram of every entry."""
    counts = joined(table, "counts", "u4")
    return (np.repeat(joined(table, "sets", "u8"), counts), np.repeat(joined(table, "sizes", "u4"), counts),
            joined(table, "ngrams", "u8"))


def _parities(ngrams: np.ndarray) -> bytes:
    """Whether each of 2,048 fragments holds an odd number of the n-grams, as bits. Where this differs
    between two sets, so do their n-grams."""
    counts = np.bincount((ngrams >> np.uint64(53)).astype(np.int64), minlength=64 * _PROFILE)
    return np.packbits(counts.astype(np.uint8) & 1).tobytes()


_PACKED = "part int, sets binary, sizes binary, counts binary, ngrams binary"


def _first_copies(sets: np.ndarray) -> np.ndarray:
    """True where a set of the batch comes up for the first time."""
    first = np.zeros(len(sets), dtype=bool)
    first[np.unique(sets, return_index=True)[1]] = True
    return first


def _often(ngrams: np.ndarray, starts: np.ndarray, sets: np.ndarray) -> pa.Array:
    """The n-grams that many distinct sets of the batch share, as a list in the first row."""
    ordered = np.sort(ngrams[np.repeat(_first_copies(sets), np.diff(starts))])
    begins = changes(ordered)
    times = np.diff(np.append(begins, len(ordered)))
    often = times >= max(_SEEN, len(sets) >> 10)
    found = pa.StructArray.from_arrays([pa.array(ordered[begins[often]].view(np.int64)), pa.array(times[often])], ["ngram", "times"])
    ends = np.full(len(sets) + 1, len(found), dtype=np.int32)
    ends[0] = 0
    return pa.ListArray.from_arrays(pa.array(ends), found)


def _frequent(sized: DataFrame, total: int) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams that would fill a good part of a fragment, ascending, and how often each was
    reported. Each holds over a millionth of all entries, so there are at most 2**20."""
    most = max(FRAGMENT_NGRAMS >> 2, total >> 20)
    found = (sized.select(F.explode("often").alias("found")).groupBy("found.ngram").agg(F.sum("found.times").alias("times"))
             .filter(F.col("times") > most).toArrow())
    ngrams, times = (found.column(c).to_numpy() for c in ("ngram", "times"))
    order = np.argsort(ngrams.view(np.uint64))
    return ngrams.view(np.uint64)[order], np.minimum(times[order], 2**32 - 1).astype(np.uint32)


def _reported(ngrams: np.ndarray, frequent: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """How often each n-gram was reported as frequent; 0 for the others."""
    listed, times = frequent
    if len(listed) == 0:
        return np.zeros(len(ngrams), dtype=np.uint32)
    place = np.minimum(np.searchsorted(listed, ngrams), len(listed) - 1)
    return np.where(listed[place] == ngrams, times[place], np.uint32(0))


def _shared(docs: DataFrame, text: str, width: int, percent: int, total: int,
            frequent: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """(id, n, shared, prefix, profile, pieces) for each distinct n-gram set of which at least
    ``percent`` occurs in other sets too."""
    known = docs.sparkSession.sparkContext.broadcast(frequent)
    fragments = 1 + total // FRAGMENT_NGRAMS
    groups = 1 + fragments // 4

    def cut(batch: pa.RecordBatch) -> list[pa.Array]:
        ngrams, starts = shingle_sets(batch.column(0), width)
        sets, sizes = _set_ids(ngrams, starts), np.diff(starts)
        first = _first_copies(sets)  # copies within the batch count once
        ngrams, row = ngrams[np.repeat(first, sizes)], np.repeat(np.arange(len(sets), dtype=np.int32), np.where(first, sizes, 0))
        place = np.where(_reported(ngrams, known.value) > 0, mix64(ngrams ^ sets[row]), ngrams)
        fragment = (((place >> np.uint64(32)) * np.uint64(fragments)) >> np.uint64(32)).astype(np.min_scalar_type(fragments))
        order = np.argsort(fragment, kind="stable")
        row = row[order]
        return pack(fragment[order], sets[row], sizes[row].astype(np.uint32), ngrams[order])

    def count(table: pa.Table) -> pa.Table:
        sets, sizes, ngrams = _unpack(table)
        order = np.argsort(ngrams)
        times = np.diff(np.append(changes(ngrams[order]), len(order)))
        repeated = order[(np.repeat(times, times) > 1) | (_reported(ngrams[order], known.value) > 0)]
        sets, sizes, ngrams = sets[repeated], sizes[repeated], ngrams[repeated]
        order = np.lexsort((sets, ngrams))
        order = order[changes(ngrams[order], sets[order])]  # copies in other batches
        begins = changes(ngrams[order])
        frequency = np.diff(np.append(begins, len(order)))
        reported = _reported(ngrams[order], known.value)  # these are in other fragments too
        frequency = np.where(reported > 0, reported, np.repeat(frequency, frequency).astype(np.uint32))
        order, frequency = order[frequency > 1], frequency[frequency > 1]
        part = sets[order] % np.uint64(groups)
        again = np.lexsort((sets[order], part))
        order = order[again]
        arrays = pack(part[again], sets[order], sizes[order], ngrams[order], frequency[again])
        return pa.Table.from_arrays(arrays, names=["part", "sets", "sizes", "counts", "ngrams", "frequencies"])

    def select(table: pa.Table) -> pa.Table:
        sets, sizes, ngrams = _unpack(table)
        order = np.lexsort((ngrams, joined(table, "frequencies", "u4"), sets))
        sets, sizes, ngrams = sets[order], sizes[order], ngrams[order]
        begins = changes(sets)
        rows = []
        for start, end in zip(begins.tolist(), [*begins[1:].tolist(), len(sets)]):
            n, shared = int(sizes[start]), end - start
            if 100 * shared < percent * n:
                continue
            # Rarest first, a linked set has one of these; those of no other set come before.
            prefix = ngrams[start:end][: max(0, n - -(-percent * n // 100) + 1 - (n - shared))]
            ordered = np.sort(ngrams[start:end])
            cuts = np.searchsorted(ordered >> np.uint64(62), np.arange(1, _PIECES))
            rows.append({"id": int(sets[start].view(np.int64)), "n": n, "shared": shared, "prefix": prefix.view(np.int64),
                         "profile": _parities(ordered),
                         "pieces": [p.tobytes() for p in np.split(ordered, cuts)]})
        return pa.Table.from_pylist(rows, pa.schema([
            ("id", pa.int64()), ("n", pa.int32()), ("shared", pa.int32()), ("prefix", pa.list_(pa.int64())),
            ("profile", pa.binary()), ("pieces", pa.list_(pa.binary()))]))

    packed = derive(docs.select(text), _PACKED, cut, [])
    counted = packed.groupBy("part").applyInArrow(count, f"{_PACKED}, frequencies binary")
    return counted.groupBy("part").applyInArrow(
        select, "id bigint, n int, shared int, prefix array<bigint>, profile binary, pieces array<binary>")


def _overlaps(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``pairs`` (a, b) with ``overlap``, counted per fragment and summed."""
    pieces = sets.select("id", F.posexplode("pieces").alias("piece", "ngrams"))
    left, right = (pieces.select(F.col("id").alias(s), "piece", F.col("ngrams").alias(f"of_{s}")) for s in "ab")

    def count(batch: pa.RecordBatch) -> list[pa.Array]:
        both = zip(batch.column("of_a").to_pylist(), batch.column("of_b").to_pylist())
        return [pa.array([len(np.intersect1d(np.frombuffer(x, "u8"), np.frombuffer(y, "u8"), assume_unique=True))
                          for x, y in both], pa.int64())]

    partial = derive(pairs.join(left, "a").join(right, ["b", "piece"]), "overlap bigint", count, ["a", "b"])
    return partial.groupBy("a", "b").agg(F.sum("overlap").alias("overlap"))


def _enough(overlap: Column, n_a: Column, n_b: Column, percent: int) -> Column:
    return 100 * overlap >= percent * (n_a.cast("bigint") + n_b - overlap)


def _links(sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect every two sets connected by links at all."""
    about = F.struct((F.col("shared") / F.col("n")).alias("typical"), "id", "n", "shared")
    tokens = sets.select(F.explode("prefix").alias("token"), about.alias("set"))
    groups = (tokens.groupBy("token").agg(F.max("set").alias("hub"), F.count(F.lit(1)).alias("size"),
                                          F.sum(F.xxhash64("set.id").cast("decimal(38,0)")).alias("members"))
              .filter("size > 1")
              .groupBy("size", "members").agg(F.min(F.struct("token", "hub")).alias("group"))  # same sets: once
              .select("group.token", "group.hub"))
    members = stored(tokens.join(groups, "token"))
    smaller = F.least("hub.shared", "set.shared")
    star = (members.filter(F.col("hub.id") != F.col("set.id"))
            .filter(_enough(smaller, F.col("hub.n"), F.col("set.n"), percent))
            .select(F.least("hub.id", "set.id").alias("a"), F.greatest("hub.id", "set.id").alias("b")).distinct())
    first = stored(_linked(star, sets, percent))

    found = components(first)
    placed = (members.select("token", F.col("hub.id").alias("hub"), F.col("set.id").alias("id"))
              .join(found, "id", "left").withColumn("component", F.coalesce("component", "id")))
    split = placed.groupBy("token").agg(F.min("component").alias("x"), F.max("component").alias("y")).filter("x <> y")
    open_ = placed.join(split.select("token"), "token").select("hub", "id", "component").distinct()
    return first.union(_linked(_candidates(open_, sets, percent), sets, percent))


def _candidates(groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of sets with the same hub in ``groups`` (hub, id, component) that are in different
    components and whose parities allow a link.

    A large group is compared in blocks. The sets of its largest component have blocks of their own,
    which are not compared with each other."""
    members = stored(groups.join(sets.select("id", "n", "shared", "profile"), "id"))
    most = F.max(F.struct("size", "component"))
    blocks = (members.groupBy("hub", "component").agg(F.count(F.lit(1)).alias("size"))
              .groupBy("hub").agg(F.sum("size").alias("size"), most.alias("most"))
              .withColumn("most", F.when(F.col("size") > BLOCK_SETS, F.col("most")))
              .withColumn("in_most", F.coalesce("most.size", F.lit(0)))
              .select("hub", F.col("most.component").alias("largest"), F.ceil(F.col("in_most") / BLOCK_SETS).alias("more"),
                      F.ceil((F.col("size") - F.col("in_most")) / BLOCK_SETS).alias("blocks")))
    main = F.col("component").eqNullSafe(F.col("largest"))
    place = F.pmod(F.xxhash64("id"), F.when(main, F.col("more")).otherwise(F.col("blocks")))
    others = F.col("blocks") - 1 + F.when(main, 0).otherwise(F.col("more"))
    cells = (members.join(blocks, "hub").withColumn("block", place + F.when(main, F.col("blocks")).otherwise(0))
             .select("*", F.explode(F.sequence(F.lit(0).cast("bigint"), others)).alias("other"))
             .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
             .select("hub", "low", "high", "block", "id", "component", "n", "shared", "profile"))

    def compare(cell: pa.Table) -> pa.Table:
        ids, component, n, shared, block = (cell.column(c).to_numpy() for c in ("id", "component", "n", "shared", "block"))
        odd = np.unpackbits(joined(cell, "profile", "u1")).reshape(len(ids), -1).astype(np.float32)
        count = odd.sum(axis=1)
        differing = count[:, None] + count[None] - 2 * (odd @ odd.T)
        bound = (shared[:, None] + shared[None] - differing) // 2
        close = 100 * bound >= percent * (n[:, None].astype(np.int64) + n[None] - bound)
        close &= (component[:, None] != component[None]) & (ids[:, None] < ids[None])
        if block.min() != block.max():  # two blocks: each was compared with itself elsewhere
            close &= block[:, None] != block[None]
        a, b = np.nonzero(close)
        return pa.table({"a": ids[a], "b": ids[b]})

    return cells.groupBy("hub", "low", "high").applyInArrow(compare, "a bigint, b bigint").distinct()


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    n_a, n_b = (sets.select(F.col("id").alias(s), F.col("n").alias(f"n_{s}")) for s in "ab")
    return (_overlaps(pairs, sets).join(n_a, "a").join(n_b, "b")
            .filter(_enough(F.col("overlap"), F.col("n_a"), F.col("n_b"), percent)).select("a", "b"))


def _link_counts(found: DataFrame, sets: DataFrame, copies: DataFrame, percent: int) -> DataFrame:
    """(id, others): how many rows with another set each set of a component (``found``) links with.
    ``copies`` has the number of rows of every set."""
    members = stored(found.join(sets.select("id", "n", "pieces"), "id").join(copies, "id"))
    blocks = members.groupBy("component").agg(F.ceil(F.greatest(
        F.count(F.lit(1)) / BLOCK_SETS, F.sum("n") / BLOCK_NGRAMS)).cast("int").alias("blocks"))
    cells = (members.join(blocks, "component").withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
             .select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
             .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
             .select("component", "low", "high", "block", "id", "n", "copies", "pieces"))

    def count(cell: pa.Table) -> pa.Table:
        n, copies, block = (cell.column(c).to_numpy() for c in ("n", "copies", "block"))
        each = [np.frombuffer(b"".join(p), "u8") for p in cell.column("pieces").to_pylist()]
        ngrams, row = np.concatenate(each), np.repeat(np.arange(len(each)), [len(e) for e in each])
        order = np.argsort(ngrams)
        begins = changes(ngrams[order])
        times = np.diff(np.append(begins, len(order)))
        shared = np.repeat(times, times) > 1
        row = row[order][shared]
        column = np.repeat(np.arange((times > 1).sum()), times[times > 1])
        overlap = np.zeros((len(each), len(each)))
        for start in range(0, int(column[-1]) + 1 if len(column) else 0, _COLUMNS):
            here = slice(*np.searchsorted(column, [start, start + _COLUMNS]))
            has = np.zeros((len(each), int(column[here][-1]) - start + 1), dtype=np.float32)
            has[row[here], column[here] - start] = 1
            overlap += has @ has.T
        close = 100 * overlap >= percent * (n[:, None].astype(np.int64) + n[None] - overlap)
        np.fill_diagonal(close, False)
        if block.min() != block.max():  # two blocks: each was compared with itself elsewhere
            close &= block[:, None] != block[None]
        return pa.table({"id": cell.column("id"), "others": pa.array([int(copies[c].sum()) for c in close], pa.int64())})

    counted = cells.groupBy("component", "low", "high").applyInArrow(count, "id bigint, others bigint")
    return counted.groupBy("id").agg(F.sum("others").alias("others"))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = WIDTH,
                    percent: int = PERCENT, count_links: bool = True) -> DataFrame:
    """(key, n_shingles, component_id, n_links) for every row of ``docs``, without ``n_links`` if
    ``count_links`` is false.

    ``n_shingles`` is the number of distinct ``width``-word shingles; a text with fewer words
    is one shingle as a whole, and one without words, or null, has none and links with nothing.
    Rows link when 100 times the shingles they share is at least ``percent`` times those of
    both. ``n_links`` counts the other rows that a row links with, exact copies and rows that
    repeat its key included; ``component_id`` is the smallest key reachable by links, the own one included.
    Repeated rows and rows that repeat a key each get a row. A null key takes the component's
    smallest key, or null when it stands alone. Words are compared without the case of A-Z.
    Sets are told apart by 64-bit hashes."""
    ship_library(docs)
    source = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))

    def measure(batch: pa.RecordBatch) -> list[pa.Array]:
        ngrams, starts = shingle_sets(batch.column(1), width)
        sizes = np.diff(starts)
        sets = _set_ids(ngrams, starts)
        ids = pa.array(sets.view(np.int64), mask=sizes == 0)
        return [pa.array(sizes.astype(np.int64)), ids, _often(ngrams, starts, sets)]

    sized = stored(derive(source, "n_shingles bigint, id bigint, often array<struct<ngram: bigint, times: bigint>>",
                          measure, ["key"]))
    total = sized.agg(F.sum("n_shingles")).first()[0] or 0
    sets = stored(_shared(source, "text", width, percent, total, _frequent(sized, total)))
    found = components(_links(sets, percent))

    placed = sized.drop("often").join(found, "id", "left").withColumn("component", F.coalesce("component", "id"))
    smallest = placed.filter("component IS NOT NULL").groupBy("component").agg(F.min("key").alias("smallest"))
    links = []
    if count_links:
        copies = sized.filter("id IS NOT NULL").groupBy("id").agg(F.count(F.lit(1)).alias("copies"))
        counts = copies.join(_link_counts(found, sets, copies, percent), "id", "left").select(
            "id", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links")).filter("n_links > 0")
        placed = placed.join(stored(counts), "id", "left")
        links = [F.coalesce("n_links", F.lit(0)).alias("n_links")]
    return placed.join(smallest, "component", "left").select(
        F.col("key").alias(key), "n_shingles", *links, F.coalesce("smallest", "key").alias("component_id"))


def document_components(spark: SparkSession, root: str) -> DataFrame:
    """The links and the near-duplicate component of every document: five words, similarity 0.8."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet"))
