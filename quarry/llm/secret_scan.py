"""Secrets in texts: fixed patterns, and a character network over every other candidate.

The patterns find assignments to names such as ``password``, cloud access keys and long
hexadecimal strings. Every other run of token characters that holds a digit or is longer than
nearly all words is a candidate for a small convolutional network, which reads the characters of the
run and of its surroundings. Where a pattern covers part of a run, the rest is still a candidate.
The network is trained on labelled findings: those of the patterns in a bounded sample of the
documents, other candidates there, and examples written from the public formats of keys and of
harmless values. Its scores are calibrated on findings kept aside, and the threshold is the
highest that still finds the required share of them.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.batches import derive, texts

KINDS = ("assign", "access", "hex", "model")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_RUN = re.compile(r"[A-Za-z0-9+/_.=-]{8,}")
_CANDIDATE = re.compile(r"(?=.*[0-9]).{8,}|(?=.*[A-Za-z]{16}).+")
# Not taken for harmless in training, even if no pattern finds it.
_LIKE_A_KEY = re.compile(r"(?=.*[0-9])(?=.*[A-Z])(?=.*[a-z])[^.]{20,}")

TRAINING_ROWS = 2_000  # documents that labelled findings are taken from, at most
RECALL = 0.95
_BEFORE, _VALUE, _AFTER = 24, 48, 8
_ALPHABET = "abcdefghijklmnopqrstuvwxyz0123456789=:\"'/+-_.@ "
_WIDTH, _FILTERS = 5, 24

Span = tuple[str, int, int]


def pattern_spans(text: str) -> list[Span]:
    """(kind, start, end) of the findings of the fixed patterns, in code points, ordered by
    start and then by kind."""
    found = [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6] if "=" in text or ":" in text else []
    found += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def candidates(text: str, taken: list[Span]) -> list[tuple[int, int]]:
    """What the spans of ``taken``, in order of start, leave of the runs of token characters: pieces
    of eight characters or more with a digit, and those with 16 letters in a row."""
    found, i, covered = [], 0, 0
    for run in _RUN.finditer(text):
        start, end = run.span()
        while start < end:
            while i < len(taken) and taken[i][1] <= start:
                covered = max(covered, taken[i][2])
                i += 1
            start = max(start, covered)
            stop = min(end, taken[i][1]) if i < len(taken) else end
            if start < stop and _CANDIDATE.fullmatch(text, start, stop):
                found.append((start, stop))
            start = max(start, stop)
    return found


_CODES = np.full(128, len(_ALPHABET), dtype=np.int64)
_CODES[[ord(c) for c in _ALPHABET]] = np.arange(len(_ALPHABET))
_CODES[65:91] = _CODES[97:123]
_UPPER = len(_ALPHABET) + 1
_INPUTS = len(_ALPHABET) + 2


def windows(text: str, start: int, end: int) -> list[str]:
    """The value with its surroundings, in pieces of equal length that cover all of it."""
    before = text[max(0, start - _BEFORE):start].rjust(_BEFORE)
    after = text[end:end + _AFTER].ljust(_AFTER)
    return [before + text[i:min(end, i + _VALUE)].ljust(_VALUE) + after for i in range(start, end, _VALUE)]


def _encode(pieces: list[str]) -> np.ndarray:
    """Characters as one-hot rows, with a flag for capitals, unfolded for the convolution."""
    raw = np.array([[min(ord(c), 127) for c in p] for p in pieces], dtype=np.int64)
    x = np.zeros((*raw.shape, _INPUTS), dtype=np.float32)
    np.put_along_axis(x, _CODES[raw][..., None], 1, axis=2)
    x[..., _UPPER] = (raw >= 65) & (raw <= 90)
    unfolded = np.lib.stride_tricks.sliding_window_view(x, _WIDTH, axis=1)
    return unfolded.reshape(len(pieces), raw.shape[1] - _WIDTH + 1, -1)


_REGIONS = (slice(0, _BEFORE - 2), slice(_BEFORE - 2, None))  # around the value's first character


@dataclass
class SecretModel:
    """One convolution, the mean and the largest response before and in the value, one output."""

    filters: np.ndarray
    shift: np.ndarray
    output: np.ndarray
    bias: float
    scale: float = 1.0
    offset: float = 0.0
    threshold: float = 0.5

    def _forward(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(x @ self.filters + self.shift, 0)
        pooled = [f(hidden[:, r], axis=1) for r in _REGIONS for f in (np.max, np.mean)]
        return hidden, np.concatenate(pooled, axis=1)

    def logits(self, pieces: list[str]) -> np.ndarray:
        parts = [self._forward(_encode(pieces[i:i + 256]))[1] @ self.output + self.bias
                 for i in range(0, len(pieces), 256)]
        return np.concatenate(parts) if parts else np.empty(0)

    def probabilities(self, pieces: list[str]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.scale * self.logits(pieces) + self.offset, -50, 50)))

    def spans(self, text: str, taken: list[Span]) -> list[Span]:
        """The candidates of ``text`` whose most suspicious piece reaches the threshold."""
        runs = candidates(text, taken)
        pieces = [windows(text, *r) for r in runs]
        p = self.probabilities([w for ws in pieces for w in ws])
        ends = np.cumsum([len(ws) for ws in pieces], dtype=int)
        return [("model", *r) for r, end, ws in zip(runs, ends, pieces) if p[end - len(ws):end].max() >= self.threshold]


def fit(examples: list[str], secret: np.ndarray, recall: float = RECALL, rounds: int = 8, seed: int = 3) -> SecretModel:
    """Trains on four fifths of the examples (windows), then calibrates the scores and sets
    the threshold on the rest."""
    rng = np.random.default_rng(seed)
    secret = np.asarray(secret, dtype=np.float32)
    order = rng.permutation(len(examples))
    aside, used = order[::5], np.setdiff1d(order, order[::5])
    size = _WIDTH * _INPUTS
    model = SecretModel(rng.normal(0, 0.15, (size, _FILTERS)).astype(np.float32), np.zeros(_FILTERS, np.float32),
                        rng.normal(0, 0.2, 4 * _FILTERS).astype(np.float32), 0.0)
    moments = [[np.zeros_like(p), np.zeros_like(p)] for p in (model.filters, model.shift, model.output, np.zeros(1))]
    step = 0
    for _ in range(rounds):
        for batch in np.array_split(rng.permutation(used), max(1, len(used) // 64)):
            x = _encode([examples[i] for i in batch])
            hidden, pooled = model._forward(x)
            error = (1 / (1 + np.exp(-np.clip(pooled @ model.output + model.bias, -30, 30))) - secret[batch]) / len(batch)
            back = error[:, None] * model.output
            grad = np.zeros_like(hidden)
            for i, region in enumerate(_REGIONS):
                part = hidden[:, region]
                top, mean = (back[:, (2 * i + j) * _FILTERS:(2 * i + j + 1) * _FILTERS] for j in (0, 1))
                at = part.argmax(axis=1)[:, None]
                inner = np.repeat(mean[:, None] / part.shape[1], part.shape[1], axis=1)
                np.put_along_axis(inner, at, np.take_along_axis(inner, at, 1) + top[:, None], axis=1)
                grad[:, region] = inner
            grad *= hidden > 0
            gradients = [x.reshape(-1, size).T @ grad.reshape(-1, _FILTERS), grad.sum((0, 1)), pooled.T @ error,
                         np.array([error.sum()])]
            step += 1
            moves = []
            for (m, v), g in zip(moments, gradients):  # Adam
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                moves.append(0.005 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8))
            model.filters -= moves[0].astype(np.float32)
            model.shift -= moves[1].astype(np.float32)
            model.output -= moves[2].astype(np.float32)
            model.bias -= float(moves[3][0])
    _calibrate(model, model.logits([examples[i] for i in aside]), secret[aside], recall)
    return model


def _calibrate(model: SecretModel, logits: np.ndarray, secret: np.ndarray, recall: float) -> None:
    """Platt scaling, then the highest threshold that keeps ``recall`` of the secrets."""
    target = np.where(secret > 0, (secret.sum() + 1) / (secret.sum() + 2), 1 / (len(secret) - secret.sum() + 2))
    x = np.stack([logits, np.ones(len(logits))], axis=1)
    w = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(2), x.T @ (p - target) + 1e-2 * (w - [1, 0]))
    model.scale, model.offset = float(w[0]), float(w[1])
    found = np.sort(1 / (1 + np.exp(-np.clip(x[secret > 0] @ w, -50, 50))))
    model.threshold = float(found[int((1 - recall) * len(found))]) if len(found) else 1.0


def written_examples(count: int = 1_500, seed: int = 11) -> tuple[list[str], list[int]]:
    """Windows around made-up keys and around harmless values, in equal parts."""
    rng = np.random.default_rng(seed)
    draw = lambda alphabet, n: "".join(rng.choice(list(alphabet), n))
    digits, lower = "0123456789", "abcdefghijklmnopqrstuvwxyz"
    mixed = digits + lower + lower.upper()
    number = lambda: int(rng.integers(1, 255))
    spoken = lambda syllables: "".join(draw("bcdfghklmnprstvwz", 1) + draw("aeiou", 1) + draw("aeiounrstl", int(rng.integers(2)))
                                       for _ in range(syllables))
    secrets = (lambda: draw("0123456789abcdef", int(rng.choice([20, 32, 40, 64]))), lambda: draw(mixed, int(rng.integers(20, 64))),
               lambda: draw(mixed + "+/", int(rng.integers(24, 60))) + "=", lambda: "ghp_" + draw(mixed, 36),
               lambda: "sk_live_" + draw(mixed, 24), lambda: draw(lower.upper() + digits, 24), lambda: "xoxb-" + draw(digits, 12) + "-" + draw(mixed, 24),
               lambda: draw(lower + lower.upper(), int(rng.integers(20, 48))), lambda: draw(lower, int(rng.integers(20, 48))),
               lambda: draw(lower.upper(), int(rng.integers(20, 48))))
    harmless = (lambda: draw(digits, int(rng.integers(8, 20))), lambda: f"{number()}.{number()}.{number()}.{number()}",
                lambda: f"20{draw('012', 1)}{draw(digits, 1)}-{draw('01', 1)}{draw('12', 1)}-{draw('012', 1)}{draw(digits, 1)}",
                lambda: draw(lower, int(rng.integers(5, 12))) + str(number()), lambda: f"{draw(lower, 6)}{number()}.example.com",
                lambda: f"{draw(lower, 7)}/{draw(lower, 5)}/{number()}.html", lambda: f"{draw(lower, 5)}-{draw(lower, 6)}-{number()}",
                lambda: f"{draw(digits, 3)}-{draw(digits, 4)}", lambda: f"{draw(lower, 6)}.{number()}", lambda: f"v{number()}.{number()}.{number()}-beta",
                lambda: spoken(rng.integers(8, 14)), lambda: "".join(spoken(3).title() for _ in range(4)), lambda: "-".join(spoken(3) for _ in range(4)))

    def words() -> str:
        """Prose of random words; now and then in capitals or with a mark after every word."""
        mark = rng.choice(["", "", "", ",", "!!", " |", "...", "##"])
        prose = " ".join(draw(lower, int(rng.integers(1, 9))) + mark for _ in range(6))
        return prose.upper() if rng.random() < 0.25 else prose

    names = ("key", "auth", "credential", "bearer", "pwd", "access", "private_key", "client")
    examples, labels = [], []
    for i in range(count):
        secret = i % 2
        value = (secrets if secret else harmless)[i // 2 % len(secrets if secret else harmless)]()
        named = f" {rng.choice(names)}{rng.choice(['=', ': ', ' = '])}" if rng.random() < 0.7 else f" AKIA{draw(lower.upper() + digits, 16)}/"
        lead = words() + (named if secret and rng.random() < 0.5 else " ")
        piece = windows(lead + value + " " + words(), len(lead), len(lead) + len(value))
        examples += piece
        labels += [secret] * len(piece)
    return examples, labels


def train(docs: DataFrame, rows: int = TRAINING_ROWS, text: str = "text") -> SecretModel:
    """Fits the network on the labelled findings of at most ``rows`` documents, those with the
    smallest text hashes, and on written examples."""
    def findings(batch: pa.RecordBatch) -> list[pa.Array]:
        out = []
        for value in texts(batch, "text"):
            taken = pattern_spans(value)
            values = [(s, e, 1) for kind, s, e in taken if kind != "assign"] + [(*r, 0) for r in candidates(value, taken) if not _LIKE_A_KEY.fullmatch(value, *r)]
            out.append([f"{label}{w}" for s, e, label in values for w in windows(value, s, e)])
        return [pa.array(out, pa.list_(pa.string()))]

    hashed = docs.select(F.xxhash64(text).alias("rank"), F.col(text).alias("text")).dropna()
    share = hashed.select("rank").distinct().orderBy("rank").limit(rows)
    found = derive(hashed.join(F.broadcast(share), "rank"), "found array<string>", findings, []).select(
        F.explode("found").alias("w")).distinct().orderBy(F.xxhash64("w")).limit(4 * rows).collect()
    examples, labels = written_examples()
    return fit(examples + [r.w[1:] for r in found], np.array(labels + [int(r.w[0]) for r in found]))


def redact(text: str, spans: list[Span]) -> str:
    """``text`` with every stretch covered by spans replaced by the first one's kind in brackets."""
    out, at, i = [], 0, 0
    while i < len(spans):
        kind, start, end = spans[i]
        i += 1
        while i < len(spans) and spans[i][1] < end:
            end = max(end, spans[i][2])
            i += 1
        out += [text[at:start], f"[{kind}]"]
        at = end
    return "".join([*out, text[at:]])


def scan(docs: DataFrame, model: SecretModel, keep: list[str], text: str = "text", redacted: bool = False) -> DataFrame:
    """The columns ``keep`` of ``docs`` and ``found``, the spans (kind, start, end) of every
    secret in code points, ordered by start and kind, or with ``redacted`` the column
    ``clean``, the text without them. Null counts as empty and holds no secrets; with
    ``redacted`` it stays null. Repeated rows are each scanned. A kept column must not be called
    ``found`` or ``clean``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a few thousand weights
    spans_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        values = texts(batch, text)
        found = []
        for value in values:
            spans = pattern_spans(value)
            spans += shared.value.spans(value, spans)
            found.append(sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]))))
        if redacted:
            null = batch.column(batch.schema.get_field_index(text)).is_null().to_numpy(zero_copy_only=False)
            return [pa.array([redact(v, s) for v, s in zip(values, found)], pa.string(), mask=null)]
        return [pa.array([[dict(zip(("kind", "start", "end"), s)) for s in spans] for spans in found], spans_type)]

    fields = "clean string" if redacted else "found array<struct<kind: string, start: int, end: int>>"
    return derive(docs.select(*dict.fromkeys([*keep, text])), fields, compute, keep)


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets per kind in every document, with a digest of the pattern findings and all spans."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    found = scan(docs, train(docs), ["doc_id"])
    of = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("bigint")
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    patterns = F.filter("found", lambda s: s["kind"] != "model")
    return found.select("doc_id", of("assign").alias("n_assign"), of("access").alias("n_access"), of("hex").alias("n_hex"),
                        F.sha2(joined(patterns).cast("binary"), 256).alias("base_sha256"), joined(F.col("found")).alias("spans"),
                        of("model").alias("n_model"))
