"""Perplexity from a class-based n-gram model after Brown.

A word's probability is that of its class after the class of the word before, times that of the
word within its class. Every word gets a class by the exchange rule: the one in which it raises the
likelihood of the class bigrams most.

The most frequent words are exchanged until none moves. The other frequent words, a bounded number
that every task knows, join the class that suits all their occurrences, in sweeps. Rare words, of which
there may be billions, stay in tables, one row per part of the hash range, with their counts; there
they get their classes from the neighbours they have anywhere in the corpus. Each batch of documents
asks these tables once for every rare word in it. So no task handles all occurrences of a frequent
word, nor all words.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.batches import derive, ship_library, stored
from quarry.llm.packing import binary, changes, joined
from quarry.llm.shingles import word_hashes

WORDS = 512  # words that are exchanged until none moves
CLASSES = 40  # at most 250: a class is stored in a byte
FREQUENT = 1 << 17  # frequent words that every task knows, at most
SWEEPS = 2  # over the frequent words
PART_BYTES = 32 << 20  # text whose words one task counts
_PRIOR = 10.0  # weight of the class frequencies in a transition
_UNIT = 1 << 10  # gains are summed as whole numbers, so that their order doesn't count


@dataclass(frozen=True)
class Vocabulary:
    """Frequent words by ascending hash, with their counts and classes. After the classes come a code
    for words without one and a code for the end of a text."""

    words: np.ndarray
    counts: np.ndarray
    classes: np.ndarray
    size: int

    def places(self, hashes: np.ndarray) -> np.ndarray:
        """The place of every word, -1 for those that are not frequent."""
        if not len(self.words):
            return np.full(len(hashes), -1)
        place = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        return np.where(self.words[place] == hashes, place, -1)

    def codes(self, places: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """The classes of all words, with the end of each text after its last word."""
        found = np.append(self.classes, self.size)[places]
        return np.insert(found, starts[1:], self.size + 1)


def exchange_classes(bigrams: np.ndarray, words: int, classes: int, sweeps: int = 5) -> np.ndarray:
    """Assigns the first ``words`` codes of a bigram count matrix to ``classes`` classes, the most
    frequent first into one each; the other codes keep a class of their own."""
    total = bigrams.sum(axis=0)
    order = np.argsort(-total[:words], kind="stable")
    of = np.zeros(len(bigrams), dtype=np.int64)
    of[order] = np.arange(words) % classes
    of[words:] = classes + np.arange(len(bigrams) - words)
    n = classes + len(bigrams) - words
    entropy = lambda x: x * np.log(np.maximum(x, 1))
    for _ in range(sweeps):
        moved = 0
        onto = np.eye(n)[of]
        pairs = onto.T @ bigrams @ onto
        for w in order.tolist():
            own = of[w]
            follows = np.bincount(of, bigrams[w], n)  # classes after w
            leads = np.bincount(of, bigrams[:, w], n)
            self_ = bigrams[w, w]
            follows[own] -= self_
            leads[own] -= self_
            pairs[own] -= follows
            pairs[:, own] -= leads
            pairs[own, own] -= self_
            rows, columns = pairs.sum(axis=1), pairs.sum(axis=0)
            gain = (entropy(pairs + follows) - entropy(pairs)).sum(axis=1) + (entropy(pairs.T + leads) - entropy(pairs.T)).sum(axis=1)
            both = np.diag(pairs)  # the pair of the class with itself takes both changes
            gain += (entropy(both + follows + leads + self_) - entropy(both + follows) - entropy(both + leads) + entropy(both))
            gain -= entropy(rows + follows.sum() + self_) - entropy(rows) + entropy(columns + leads.sum() + self_) - entropy(columns)
            best = int(np.argmax(gain[:classes]))
            best = best if gain[best] > gain[own] + 1e-9 else own
            moved += best != own
            of[w] = best
            pairs[best] += follows
            pairs[:, best] += leads
            pairs[best, best] += self_
        if not moved:
            break
    return of


def _part(words: np.ndarray, parts: int) -> np.ndarray:
    """The part of the hash range that each word belongs to; ascending for ascending words."""
    return (((words >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)).astype(np.int32)


def _count(training: DataFrame, parts: int) -> DataFrame:
    """Per part of the hash range its distinct words, ascending, with their counts, the number of its
    tokens and words, and how many words need each number of bits for their count. A batch of texts
    sends every word once, however frequent it is."""
    def cut(batch: pa.RecordBatch) -> list[pa.Array]:
        words, times = np.unique(word_hashes(batch.column("text"))[0], return_counts=True)
        part = _part(words, parts)
        begins = changes(part)
        ends = np.append(begins, len(part))
        return [pa.array(part[begins]), binary(words, ends), binary(times, ends)]

    def add(table: pa.Table) -> pa.Table:
        words, times = joined(table, "words", "u8"), joined(table, "counts", "i8")
        order = np.argsort(words)
        begins = changes(words[order])
        counts = np.add.reduceat(times[order], begins)
        return pa.table({"part": table.column("part")[:1], "words": pa.array([words[order][begins].tobytes()], pa.binary()),
                         "counts": pa.array([counts.tobytes()], pa.binary()), "tokens": [int(counts.sum())],
                         "distinct_words": [len(counts)], "bits": [np.bincount(_bits(counts), minlength=64)]})

    packed = derive(training.select("text"), "part int, words binary, counts binary", cut, [])
    return stored(packed.groupBy("part").applyInArrow(
        add, "part int, words binary, counts binary, tokens bigint, distinct_words bigint, bits array<bigint>"))


def _bits(counts: np.ndarray) -> np.ndarray:
    return np.frexp(counts)[1]


def _frequent(counted: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent words, ascending by hash, and their counts: as many as there are whose counts
    need a certain number of bits or more, up to ``most``."""
    sizes = counted.select(F.posexplode("bits").alias("bits", "n")).groupBy("bits").agg(F.sum("n").alias("n")).collect()
    below, words = 64, 0
    for r in sorted(sizes, reverse=True):
        words += r["n"]
        if words > most:
            break
        below = r["bits"]

    def select(batch: pa.RecordBatch) -> list[pa.Array]:
        words, counts = joined(batch, "words", "u8"), joined(batch, "counts", "i8")
        kept = _bits(counts) >= below
        return [pa.array(words[kept].view(np.int64)), pa.array(counts[kept])]

    found = derive(counted.select("words", "counts"), "word bigint, n bigint", select, []).toArrow()
    words = found.column("word").to_numpy().view(np.uint64)
    order = np.argsort(words)
    return words[order], found.column("n").to_numpy()[order]


def _pairs(sequences: DataFrame, size: int, codes) -> np.ndarray:
    """Counts of neighbouring codes below ``size`` over all texts; ``codes`` finds them in a batch. Each
    task sends its sums."""
    def count(batches):
        total = np.zeros(size * size, dtype=np.int64)
        for batch in batches:
            found = codes(batch).astype(np.int64)
            if len(found):
                total += np.bincount(np.roll(found, 1) * size + found, minlength=size * size)
        yield pa.RecordBatch.from_pydict({"first": np.arange(size, dtype=np.int32), "counts": list(total.reshape(size, size))})

    rows = (sequences.mapInArrow(count, "first int, counts array<bigint>")
            .select("first", F.posexplode("counts").alias("second", "n")).filter("n > 0")
            .groupBy("first", "second").agg(F.sum("n").alias("n")).collect())
    total = np.zeros((size, size))
    for r in rows:
        total[r["first"], r["second"]] = r["n"]
    return total


def _gains(pairs: np.ndarray, classes: int) -> np.ndarray:
    """What one neighbour adds to the likelihood if a word is in each class: first by the code before
    the word, then by the code after it."""
    smooth = pairs + 0.1
    share = np.log(smooth / smooth.sum(axis=1, keepdims=True)) - np.log(smooth.sum(axis=0) / smooth.sum())
    return np.concatenate([share[:, :classes], share.T[:, :classes]])


def _sweep(training: DataFrame, known: Vocabulary, free: np.ndarray, pairs: np.ndarray) -> Vocabulary:
    """Moves the ``free`` ones of the frequent words to their best classes, given those of all others."""
    ship, size = training.sparkSession.sparkContext.broadcast((known, free)), known.size
    gains = _gains(pairs, size)

    def add(batches):
        known, free = ship.value
        around = np.zeros((len(known.words) + 1, 2 * (size + 2)), dtype=np.int32)
        for batch in batches:
            hashes, starts = word_hashes(batch.column("text"))
            places = known.places(hashes)
            codes, places = known.codes(places, starts), np.insert(places, starts[1:], -1)
            for shift, side in ((1, 0), (-1, size + 2)):
                np.add.at(around.reshape(-1), places * around.shape[1] + np.roll(codes, shift) + side, 1)
        for chosen in np.array_split(np.flatnonzero(free), 1 + len(free) // 10_000):
            sums = np.rint(around[chosen] @ gains * _UNIT).astype(np.int64)
            yield pa.RecordBatch.from_pydict({"place": chosen.astype(np.int32), "gains": list(sums)})

    each = [F.sum(F.get("gains", F.lit(i))) for i in range(size)]
    best = training.select("text").mapInArrow(add, "place int, gains array<bigint>").groupBy("place").agg(F.array(*each).alias("gains"))
    found = best.select("place", (F.array_position("gains", F.array_max("gains")) - 1).cast("int").alias("class")).toArrow()
    classes = known.classes.copy()
    classes[found.column("place").to_numpy()] = found.column("class").to_numpy()
    return Vocabulary(known.words, known.counts, classes, size)


def _rare_words(training: DataFrame, counted: DataFrame, known: Vocabulary, pairs: np.ndarray, parts: int) -> DataFrame:
    """(part, words, counts, classes, tokens, types): the words that are not frequent with their classes,
    and the tokens and words of each class among them."""
    ship, size = training.sparkSession.sparkContext.broadcast(known), known.size
    gains = _gains(pairs, size)

    def cut(batch: pa.RecordBatch) -> list[pa.Array]:
        hashes, starts = word_hashes(batch.column("text"))
        places = ship.value.places(hashes)
        codes = ship.value.codes(places, starts)
        at = np.flatnonzero(places < 0)
        token = at + np.searchsorted(starts[1:], at, side="right")  # ends stand between the texts
        around = np.stack([codes[token - 1], codes[token + 1]], axis=1).astype(np.uint8)
        part = _part(hashes[at], parts)
        order = np.argsort(part, kind="stable")
        begins = changes(part[order])
        ends = np.append(begins, len(order))
        return [pa.array(part[order][begins]), binary(hashes[at][order], ends), binary(around[order].view(np.uint16).ravel(), ends)]

    def choose(seen: pa.Table, counted: pa.Table) -> pa.Table:
        words, counts = joined(counted, "words", "u8"), joined(counted, "counts", "i8")
        place = np.searchsorted(words, joined(seen, "words", "u8"))
        around = joined(seen, "around", "u1").reshape(-1, 2)
        rare = np.unique(place)
        sums = np.zeros((len(rare), size))
        for start in range(0, len(rare), 10_000):  # bounds the table of neighbours
            end = min(start + 10_000, len(rare))
            here = np.flatnonzero((place >= rare[start]) & (place <= rare[end - 1]))
            row, width = np.searchsorted(rare[start:end], place[here]), 2 * (size + 2)
            cells = np.concatenate([row * width + around[here, 0], row * width + size + 2 + around[here, 1]])
            sums[start:end] = np.bincount(cells, minlength=(end - start) * width).reshape(-1, width) @ gains
        classes = sums.argmax(axis=1).astype(np.uint8)
        return pa.table({"part": counted.column("part")[:1], "words": [words[rare].tobytes()], "counts": [counts[rare].tobytes()],
                         "classes": [classes.tobytes()], "tokens": [np.bincount(classes, counts[rare], size).astype(np.int64)],
                         "types": [np.bincount(classes, minlength=size)]})

    seen = derive(training.select("text"), "part int, words binary, around binary", cut, [])
    return stored(seen.groupBy("part").cogroup(counted.select("part", "words", "counts").groupBy("part")).applyInArrow(
        choose, "part int, words binary, counts binary, classes binary, tokens array<bigint>, types array<bigint>"))


def _resolved(rows: DataFrame, known: Vocabulary, rare: DataFrame, parts: int) -> DataFrame:
    """(key, learn, n_known, logs, codes) for every text of ``rows``: its words seen in training, the sum
    of their log10(count + 1), and the classes of its tokens in order, the end included."""
    ship, unseen = rows.sparkSession.sparkContext.broadcast(known), known.size

    def measure(batch: pa.RecordBatch) -> list[pa.Array]:
        hashes, starts = word_hashes(batch.column("text"))
        places = ship.value.places(hashes)
        codes = ship.value.codes(places, starts).astype(np.uint8)
        row, frequent, at = np.repeat(np.arange(len(starts) - 1), np.diff(starts)), places >= 0, np.flatnonzero(places < 0)
        logs = np.log10(np.append(ship.value.counts, 0)[places] + 1.0)
        ids = batch.column("id").to_numpy()
        return [pa.array(np.full(len(ids), ids[0] if len(ids) else 0)), pa.array(np.bincount(row, frequent, len(ids)).astype(np.int64)),
                pa.array(np.bincount(row, logs, len(ids)).astype(float)), binary(codes, starts + np.arange(len(starts))),
                binary(hashes[at], np.searchsorted(at, starts))]

    def ask(batch: pa.RecordBatch) -> list[pa.Array]:
        each = [np.frombuffer(r, np.uint64) for r in batch.column("rare").to_pylist()]
        homes = np.repeat(batch.column("home").to_numpy(), [len(e) for e in each])
        words = np.concatenate(each)
        order = np.lexsort((words, homes))
        order = order[changes(homes[order], words[order])]  # every word once, by part
        part = _part(words[order], parts)
        begins = changes(homes[order], part)
        return [pa.array(part[begins]), pa.array(homes[order][begins]), binary(words[order], np.append(begins, len(order)))]

    def answer(asked: pa.Table, table: pa.Table) -> pa.Table:
        words, counts, classes = (joined(table, c, d) for c, d in (("words", "u8"), ("counts", "i8"), ("classes", "u1")))
        each = [np.frombuffer(w, np.uint64) for w in asked.column("asked").to_pylist()]
        found = []
        for wanted in each:
            place = np.minimum(np.searchsorted(words, wanted), max(0, len(words) - 1))
            hit = words[place] == wanted if len(words) else np.zeros(len(wanted), bool)
            found.append((wanted[hit].tobytes(), counts[place[hit]].tobytes(), classes[place[hit]].tobytes()))
        return pa.table({"home": asked.column("home"), **{c: pa.array([f[i] for f in found], pa.binary())
                                                          for i, c in enumerate(("words", "counts", "classes"))}})

    def fill(texts: pa.Table, answers: pa.Table) -> pa.Table:
        words, counts, classes = (joined(answers, c, d) for c, d in (("words", "u8"), ("counts", "i8"), ("classes", "u1")))
        order = np.argsort(words)
        words, logs, classes = np.append(words[order], 0), np.log10(np.append(counts[order], 0) + 1.0), np.append(classes[order], unseen)
        codes, more, known_ = [], [], []
        for own, rare_ in zip(texts.column("codes").to_pylist(), texts.column("rare").to_pylist()):
            own, rare_ = np.frombuffer(own, np.uint8).copy(), np.frombuffer(rare_, np.uint64)
            place = np.searchsorted(words[:-1], rare_)
            place = np.where(words[place] == rare_, place, len(words) - 1)
            own[own == unseen] = classes[place]
            codes.append(own.tobytes())
            more.append(logs[place].sum())
            known_.append(int((place < len(words) - 1).sum()))
        return pa.table({"key": texts.column("key"), "learn": texts.column("learn"),
                         "n_known": texts.column("n_known").to_numpy() + np.array(known_, np.int64),
                         "logs": texts.column("logs").to_numpy() + np.array(more), "codes": pa.array(codes, pa.binary())})

    measured = stored(derive(rows.withColumn("id", F.monotonically_increasing_id()),
                             "home bigint, n_known bigint, logs double, codes binary, rare binary", measure, ["key", "learn"]))
    asked = derive(measured.filter("length(rare) > 0").select("home", "rare"), "part int, home bigint, asked binary", ask, [])
    answers = asked.groupBy("part").cogroup(rare.select("part", "words", "counts", "classes").groupBy("part")).applyInArrow(
        answer, "home bigint, words binary, counts binary, classes binary")
    schema = T.StructType([*(rows.schema[c] for c in ("key", "learn")), *T.StructType.fromDDL("n_known bigint, logs double, codes binary").fields])
    return stored(measured.groupBy("home").cogroup(answers.groupBy("home")).applyInArrow(fill, schema))


def _transitions(pairs: np.ndarray, tokens: np.ndarray, types: np.ndarray, ends: int) -> np.ndarray:
    """For every two codes the log10 of the transition less that of the second one's size. Every class
    has room for one word that was never seen; such a word may be in any class."""
    size = len(tokens)
    seen = np.append(np.arange(size), size + 1)  # classes and the end
    pairs = pairs[np.ix_(seen, seen)]
    share = (pairs.sum(axis=0) + 1) / (pairs.sum() + len(seen))
    step = (pairs + _PRIOR * share) / (pairs.sum(axis=1, keepdims=True) + _PRIOR)
    room = np.append(1 / (tokens + types + 1), 0)
    guess = share * room / (share * room).sum()
    step = np.insert(step, size, guess @ step, axis=0)
    unseen = step @ room
    return np.log10(np.insert(step[:, :] / np.append(tokens + types + 1, ends + 1), size, unseen, axis=1))


def score(docs: DataFrame, learn: Column, key: str = "doc_id", text: str = "text", classes: int = CLASSES,
          frequent_words: int = FREQUENT) -> DataFrame:
    """(key, learn, n_tokens, n_known, train_tokens, base_score, score) for every row of ``docs``.

    The rows for which ``learn`` holds train the model. Tokens are the words of the text without
    the case of A-Z, and one end. ``n_known`` counts those seen in training. ``base_score`` is the
    log10 probability under smoothed word frequencies, ``score`` that under the class model. Null
    texts count as empty and have the end alone. Repeated rows count each in training and score
    the same. At most ``frequent_words`` words are sent to every task."""
    ship_library(docs)
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"))
    training = rows.filter("learn")
    size = training.agg(F.sum(F.octet_length("text")).alias("bytes"), F.count(F.lit(1)).alias("ends")).first()
    ends, parts = size.ends, 1 + (size.bytes or 0) // PART_BYTES
    counted = _count(training, parts)
    totals = counted.agg(F.sum("tokens").alias("tokens"), F.sum("distinct_words").alias("words")).first()
    n, v = (totals.tokens or 0) + ends, (totals.words or 0) + (ends > 0)

    words, times = _frequent(counted, frequent_words)
    top = np.sort(np.argsort(-times, kind="stable")[:WORDS])
    first = Vocabulary(words[top], times[top], np.arange(len(top)), len(top))
    bigrams = _pairs(training.select("text"), len(top) + 2, lambda batch: _batch_codes(batch, first))
    exchanged = exchange_classes(bigrams, len(top), classes)
    onto = np.eye(classes + 2)[exchanged]
    pairs = onto.T @ bigrams @ onto
    of = np.full(len(words), classes)
    of[top] = exchanged[:len(top)]
    known, free = Vocabulary(words, times, of, classes), np.ones(len(words), bool)
    free[top] = False
    for _ in range(SWEEPS if free.any() else 0):
        known = _sweep(training, known, free, pairs)
        pairs = _pairs(training.select("text"), classes + 2, lambda batch, known=known: _batch_codes(batch, known))

    rare = _rare_words(training, counted, known, pairs, parts)
    sums = {r["class"]: r for r in rare.select(F.posexplode(F.arrays_zip("tokens", "types")).alias("class", "n")).groupBy("class")
            .agg(F.sum("n.tokens").alias("tokens"), F.sum("n.types").alias("types")).collect()}
    tokens, types = (np.array([sums[c][name] if c in sums else 0 for c in range(classes)]) for name in ("tokens", "types"))
    tokens = tokens + np.bincount(known.classes, known.counts, classes)[:classes]
    types = types + np.bincount(known.classes, minlength=classes)[:classes]

    resolved = _resolved(rows, known, rare, parts)
    pairs = _pairs(resolved.filter("learn").select("codes"), classes + 2, lambda batch: joined(batch, "codes", "u1"))
    steps = _transitions(pairs, tokens, types, ends)

    def add(batch: pa.RecordBatch) -> list[pa.Array]:
        each = [np.frombuffer(c, np.uint8) for c in batch.column("codes").to_pylist()]
        return [pa.array([len(c) for c in each], pa.int64()), pa.array([steps[np.roll(c, 1), c].sum() for c in each], pa.float64())]

    logs = F.col("logs") + float(np.log10(ends + 1))
    return derive(resolved, "n_tokens bigint, class_sum double", add, ["key", "learn", "n_known", "logs"]).select(
        F.col("key").alias(key), "learn", "n_tokens", (F.col("n_known") + int(ends > 0)).alias("n_known"),
        F.lit(int(n)).cast("bigint").alias("train_tokens"), (logs - F.col("n_tokens") * float(np.log10(n + v + 1))).alias("base_score"),
        (logs + F.col("class_sum")).alias("score"))


def _batch_codes(batch: pa.RecordBatch, known: Vocabulary) -> np.ndarray:
    hashes, starts = word_hashes(batch.column("text"))
    return known.codes(known.places(hashes), starts)


def scored_documents(spark: SparkSession, root: str) -> DataFrame:
    """The log10 probability of every document. A seventh of the documents, by the checksum of
    their id, is held out of the training."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    return score(docs, ~held_out).select(
        "doc_id", (~F.col("learn")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
