"""Toxicity scores from a classifier that identity terms cannot sway.

A logistic regression on the words of a text is trained on labelled documents. Where a
labelled text names a group of people, the term is swapped for the others of its set, and the
training penalises every change of score that the swap causes. A group that is often insulted
in the labelled texts therefore does not make a neutral mention of it look toxic.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.batches import derive, stored
from quarry.llm.shingles import word_hashes

# Terms that can stand for each other in a sentence, one set per line.
IDENTITY_TERMS = (
    ("christians", "muslims", "jews", "hindus", "buddhists", "atheists"),
    ("christian", "muslim", "jewish", "hindu", "buddhist", "atheist"),
    ("women", "men"), ("woman", "man"),
    ("gay", "lesbian", "straight", "bisexual", "transgender"),
    ("black", "white", "asian", "latino"),
    ("immigrants", "refugees", "foreigners", "locals"),
    ("frauen", "männer"), ("christen", "muslime", "juden"),
    ("femmes", "hommes"), ("chrétiens", "musulmans", "juifs"),
    ("mujeres", "hombres"), ("cristianos", "musulmanes", "judíos"),
)
TRAINING_ROWS = 10_000  # labelled documents that the classifier is fitted on, at most
FEATURES = 512  # words with a weight, the most telling ones; identity terms come on top
PIECE = 2 << 20  # bytes of text whose words are held at a time
_SWAP_PENALTY = 10.0
_RIDGE = 1.0


def _hash(words: list[str]) -> np.ndarray:
    return word_hashes(pa.array(words), string.punctuation)[0]


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of known words (ascending hashes) and the score of a text without any."""

    words: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, column: pa.Array) -> np.ndarray:
        """The probability that each text is toxic; empty and null texts get that of the bias."""
        if len(column) > 1 and column.nbytes > PIECE:  # bounds the memory that the words take
            middle = len(column) // 2
            return np.concatenate([self.scores(column[:middle]), self.scores(column[middle:])])
        words, starts = word_hashes(column, string.punctuation)
        total = np.full(len(column), self.bias)
        if len(self.words):
            place = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
            hits = np.flatnonzero(self.words[place] == words)
            row = np.searchsorted(starts, hits, side="right") - 1
            seen = np.unique(row * len(self.words) + place[hits])
            np.add.at(total, seen // len(self.words), self.weights[seen % len(self.words)])
        return 1 / (1 + np.exp(-total))


def fit(texts: list[np.ndarray], toxic: np.ndarray, swap_penalty: float = _SWAP_PENALTY,
        features: int = FEATURES) -> ToxicityModel:
    """Fits the classifier on the distinct word hashes of labelled texts. Without both labels
    the model is the smoothed share of toxic texts."""
    toxic = np.asarray(toxic, dtype=float)
    n, positive = len(toxic), float(toxic.sum())
    share = (positive + 0.5) / (n + 2)
    prior = float(np.log(share / (1 - share)))
    groups = [_hash(list(terms)) for terms in IDENTITY_TERMS]
    if positive in (0, n):
        return ToxicityModel(np.empty(0, np.uint64), np.empty(0), prior)

    words = np.concatenate(texts)
    row = np.repeat(np.arange(n), [len(t) for t in texts])
    known, column = np.unique(words, return_inverse=True)
    seen, seen_toxic = np.bincount(column), np.bincount(column, weights=toxic[row])
    expected = seen * positive / n
    z = (seen_toxic - expected) / np.sqrt(expected * (1 - positive / n) + 1)
    strong = np.argsort(-np.abs(z), kind="stable")[:features]
    strong = strong[(np.abs(z[strong]) > 3) & (seen[strong] > 2)]
    identity = np.flatnonzero(np.isin(known, np.concatenate(groups)))
    kept = np.union1d(strong, identity)

    vocabulary = known[kept]
    position = np.full(len(known), -1)
    position[kept] = np.arange(len(kept))
    inside = position[column] >= 0
    x = np.zeros((n, len(kept) + 1), dtype=np.float32)
    x[:, -1] = 1
    x[row[inside], position[column[inside]]] = 1

    penalty = np.diag(np.append(np.full(len(kept), _RIDGE), 1e-6))
    for group in groups:  # a swap moves a text from one term's column to another's
        places = {int(h): int(i) for i, h in enumerate(vocabulary) if h in group}
        for mine, i in places.items():
            texts_with = float(x[:, i].sum())
            for other in group.tolist():
                if other != mine:
                    change = np.zeros(len(kept) + 1)
                    change[i] = 1
                    if other in places:
                        change[places[other]] = -1
                    penalty += swap_penalty * texts_with / (len(group) - 1) * np.outer(change, change)

    w = np.append(np.zeros(len(kept)), prior)
    for _ in range(15):  # Newton's method
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - toxic) + penalty @ w
        curve = (x * (p * (1 - p)).astype(np.float32)[:, None]).T @ x + penalty
        step = np.linalg.solve(curve.astype(float), slope)
        w -= step * min(1.0, 5 / max(1e-9, float(np.abs(step).max())))
        if np.abs(step).max() < 1e-4:
            break
    return ToxicityModel(vocabulary, w[:-1], float(w[-1]))


def _distinct_words(column: pa.Array) -> list[np.ndarray]:
    """The distinct word hashes of every text."""
    if len(column) > 1 and column.nbytes > PIECE:
        middle = len(column) // 2
        return _distinct_words(column[:middle]) + _distinct_words(column[middle:])
    words, starts = word_hashes(column, string.punctuation)
    return [np.unique(words[a:b]).view(np.int64) for a, b in zip(starts[:-1], starts[1:])]


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS, key: str = "doc_id",
          text: str = "text", label: str = "toxic") -> ToxicityModel:
    """Fits the classifier on at most ``rows`` labelled documents, drawn by the hash of their
    key. Rows without a key or label teach nothing."""
    chosen = (labels.select(F.col(key).alias("key"), F.col(label).cast("int").alias("toxic")).dropna()
              .orderBy(F.xxhash64("key"), "key", "toxic").limit(rows))

    def distinct_words(batch: pa.RecordBatch) -> list[pa.Array]:
        return [pa.array(_distinct_words(batch.column(1)), pa.list_(pa.int64()))]

    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(F.broadcast(chosen), "key")
    found = stored(derive(texts.select("toxic", "text"), "words array<bigint>", distinct_words, ["toxic"]).distinct())
    known = F.broadcast(_telling_words(found))
    place = found.select("toxic", F.xxhash64("toxic", "words").alias("text"), F.explode_outer("words").alias("word"))
    rows_ = place.join(known, "word", "left").groupBy("text", "toxic").agg(F.array_sort(F.collect_list("known")).alias("words")).collect()
    rows_.sort(key=lambda r: (r.words, r.toxic, r.text))
    return fit([np.array(r.words, np.int64).view(np.uint64) for r in rows_], np.array([r.toxic for r in rows_]))


def _telling_words(found: DataFrame) -> DataFrame:
    """(word, known): the words that differ most in frequency between toxic and other texts, and all
    identity terms. However long the texts are, only these leave the tasks."""
    n, positive = found.agg(F.count(F.lit(1)), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    expected = F.col("seen") * (positive / max(n, 1))
    z = F.abs((F.col("seen_toxic") - expected) / F.sqrt(expected * (1 - positive / max(n, 1)) + 1))
    strong = (found.select("toxic", F.explode("words").alias("word")).groupBy("word")
              .agg(F.count(F.lit(1)).alias("seen"), F.sum("toxic").alias("seen_toxic")).filter("seen > 2")
              .orderBy(z.desc(), "word").limit(FEATURES).select("word"))
    terms = _hash([term for terms in IDENTITY_TERMS for term in terms]).view(np.int64).tolist()
    identity = found.sparkSession.createDataFrame([(t,) for t in terms], "word bigint")
    return strong.union(identity).distinct().withColumn("known", F.col("word"))


def score(docs: DataFrame, model: ToxicityModel, keep: list[str], text: str = "text") -> DataFrame:
    """The columns ``keep`` of ``docs`` and ``score``, the probability that the text is toxic. Repeated
    rows score the same. A kept column must not be called ``score``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # at most a few hundred words

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        return [pa.array(shared.value.scores(batch.column(batch.schema.get_field_index(text))), pa.float64())]

    return derive(docs.select(*dict.fromkeys([*keep, text])), "score double", compute, keep)


def scored_documents(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score for every document. A fifth of the labelled documents, by the checksum
    of their id, is held out of the training."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    labels = spark.read.parquet(f"{root}/labels.parquet").filter(~held_out)
    return score(docs, train(docs, labels), ["doc_id"]).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
