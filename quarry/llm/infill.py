"""Fill-in-the-middle examples: texts whose middle part moves to the end, between markers.

A text is cut at two places between units, a unit being a run of ASCII letters or any other single
character. The places are found without splitting the text: its UTF-8 bytes are read as 64-bit
words, arithmetic on whole words marks the bytes that end a unit, and the marks are counted per
word. A search in the running counts gives the word of the wanted unit, and byte-wise prefix
counts within that word give the byte.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.batches import derive

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN = 10  # texts in a hundred that stay as they are
SUFFIX_FIRST = 20  # of the others, those in a hundred that start with the suffix

_ONES = np.uint64(0x0101010101010101)
_HIGH = np.uint64(0x8080808080808080)
_ONE, _SEVEN, _EIGHT, _TOP = (np.uint64(n) for n in (1, 7, 8, 56))


def _each(byte: int) -> np.uint64:
    return np.uint64(byte * 0x0101010101010101)


class Units:
    """Where the units of a UTF-8 text end."""

    def __init__(self, text: bytes):
        padded = text + bytes(-len(text) % 8)
        words = np.frombuffer(padded, dtype="<u8")
        lower = (words | _each(0x20)) & _each(0x7F)
        # The sums reach the high bit of a byte from 'a' on, and from the character after 'z' on.
        letters = (lower + _each(0x80 - ord("a"))) & ~(lower + _each(0x80 - ord("z") - 1)) & ~words & _HIGH
        inner = words & ~(words << _ONE) & _HIGH  # continuation bytes, 10xxxxxx
        ends = ~(self._next(inner) | (letters & self._next(letters))) & _HIGH
        if len(text) % 8:
            ends[-1] &= np.uint64((1 << len(text) % 8 * 8) - 1)
        self.ends = ends
        self.counts = np.cumsum(np.bitwise_count(ends), dtype=np.int64)

    @staticmethod
    def _next(marks: np.ndarray) -> np.ndarray:
        """For every byte the mark of the byte after it."""
        moved = marks >> _EIGHT
        moved[:-1] |= marks[1:] << _TOP
        return moved

    def __len__(self) -> int:
        return int(self.counts[-1]) if len(self.counts) else 0

    def end(self, unit: int) -> int:
        """Bytes up to the end of the ``unit``-th unit, counted from 1; 0 for 0."""
        if not unit:
            return 0
        word = int(np.searchsorted(self.counts, unit))
        rank = unit - (int(self.counts[word - 1]) if word else 0)
        with np.errstate(over="ignore"):
            up_to = (self.ends[word] >> _SEVEN) * _ONES  # per byte, the marks up to it
            reached = ((up_to | _HIGH) - _each(rank)) & _HIGH
        return word * 8 + 9 - int(np.bitwise_count(reached))


def _characters(text: bytes) -> int:
    return int(np.count_nonzero((np.frombuffer(text, np.uint8) & 0xC0) != 0x80))


def rearranged(text: bytes, key: str) -> tuple[int, str, bytes, int | None, int | None]:
    """Units, form, rearranged text and the characters of prefix and middle. The numbers that decide
    come from a digest of ``key``, so a repeated run gives the same examples."""
    digest = hashlib.sha256(key.encode()).digest()
    one, two, plain, first = (int.from_bytes(digest[i:i + 4], "big") for i in (0, 4, 8, 12))
    units = Units(text)
    n = len(units)
    if not text or any(m.encode() in text for m in (PREFIX, SUFFIX, MIDDLE)) or plain % 100 >= 100 - PLAIN:
        return n, "plain", text, None, None
    low, high = (units.end(u) for u in sorted((one % (n + 1), two % (n + 1))))
    prefix, middle, suffix = text[:low], text[low:high], text[high:]
    p, s, m = (marker.encode() for marker in (PREFIX, SUFFIX, MIDDLE))
    if first % 100 < SUFFIX_FIRST:
        return n, "spm", s + suffix + p + prefix + m + middle, _characters(prefix), _characters(middle)
    return n, "psm", p + prefix + s + suffix + m + middle, _characters(prefix), _characters(middle)


def fill_in_middle(docs: DataFrame, keep: list[str], key: str = "doc_id", text: str = "text", seed: int = 1) -> DataFrame:
    """The columns ``keep``, then ``n`` (units), ``form``, ``output`` (the example), ``prefix_chars``
    and ``middle_chars``.

    Form psm has prefix, suffix and middle in this order, spm the suffix first. A text that is empty,
    null or contains a marker stays plain, and so does one in ten. Draws depend on ``seed`` and the
    key alone: rows that repeat a key are cut at the same draws, and null counts as an empty key."""
    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        keys, texts = batch.column("_key").to_pylist(), batch.column("_text").to_pylist()
        found = [rearranged(t or b"", f"{seed}:{k or ''}") for k, t in zip(keys, texts)]
        n, form, output, prefix, middle = zip(*found) if found else ([],) * 5
        return [pa.array(n, pa.int64()), pa.array(form, pa.string()), pa.array(output, pa.binary()),
                pa.array(prefix, pa.int64()), pa.array(middle, pa.int64())]

    kept = [F.col(c).alias(f"kept_{i}") for i, c in enumerate(keep)]
    rows = docs.select(*kept, F.col(key).cast("string").alias("_key"), F.col(text).cast("binary").alias("_text"))
    fields = "n bigint, form string, output binary, prefix_chars bigint, middle_chars bigint"
    examples = derive(rows, fields, compute, [f"kept_{i}" for i in range(len(keep))])
    return examples.select(*(F.col(f"kept_{i}").alias(c) for i, c in enumerate(keep)), "n", "form",
                           F.col("output").cast("string").alias("output"), "prefix_chars", "middle_chars")


def restored(output: str = "output", form: str = "form") -> Column:
    """The text from which an example was made. No marker is part of it, so an example that is not
    plain has exactly three."""
    parts = F.split(output, "|".join((PREFIX, SUFFIX, MIDDLE)))
    return (F.when(F.col(form) == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(F.col(form) == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(F.col(output)))


def document_examples(spark: SparkSession, root: str) -> DataFrame:
    """Size and digests of the example made of every document, and of the text restored from it."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return fill_in_middle(docs, ["doc_id"]).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(), 256).alias("restored_sha256"))
