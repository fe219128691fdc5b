"""Byte-level BPE encoding and decoding as a tree reduction.

Encoded texts form a monoid: the ids of two neighbouring pieces of text can be joined
into the ids of the whole by re-encoding a small window around the seam. A text is halved
down to short leaves, the leaves are encoded, and the halves are joined on the way up.

The window is found without guessing. Between a visible character and a blank, and between a letter
or digit and a punctuation mark, the split pattern always ends a match, whatever stands further left or
right: no alternative of the pattern crosses such a place, and only blanks look ahead. So the ids
left of the last such place in the left half, and right of the first one in the right half,
cannot change. The search for such a place doubles its reach until it finds one, up to the
whole half. A text without any such place is encoded as a whole, since no part of it could be kept.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession

from quarry.llm.batches import derive, texts

# The split pattern published with the vocabulary.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_50k.tiktoken"
LEAF_CHARS = 4096
# Letters and marks that every version of Unicode agrees on: ASCII, kana and common Chinese characters.
_SEAM = re.compile(r"\S(?=[ \t\n\r])|[0-9A-Za-z\u3041-\u3096\u30A1-\u30FA\u4E00-\u9FA5](?=[.,;:!?(){}、。，；：！？])")
_OUTPUTS = {"n_tokens": "bigint", "token_ids": "array<int>", "ids_sha256": "string",
            "decoded": "binary", "decoded_sha256": "string"}


class TreeCodec:
    """Encodes text to ids and ids to bytes. ``ranks`` is the content of a rank file:
    one base64 token and its rank per line."""

    def __init__(self, ranks: bytes, leaf_chars: int = LEAF_CHARS):
        lines = (line.split() for line in ranks.splitlines() if line)
        merges = {base64.b64decode(token): int(rank) for token, rank in lines}
        self._encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=merges, special_tokens={})
        self._leaf = max(1, leaf_chars)

    def _ids(self, text: str) -> np.ndarray:
        return self._encoding.encode_to_numpy(text, disallowed_special=())

    def encode(self, text: str) -> np.ndarray:
        if len(text) <= self._leaf or not _SEAM.search(text):
            return self._ids(text)
        middle = len(text) // 2
        left, right = text[:middle], text[middle:]
        return self._join(left, self.encode(left), right, self.encode(right))

    def _join(self, left: str, left_ids: np.ndarray, right: str, right_ids: np.ndarray) -> np.ndarray:
        tail, head = left[_last_seam(left):], right[:_first_seam(right)]
        stable_left = left_ids[: len(left_ids) - len(self._ids(tail))]
        stable_right = right_ids[len(self._ids(head)):]
        return np.concatenate([stable_left, self._ids(tail + head), stable_right])

    def decode(self, ids: np.ndarray) -> bytes:
        if len(ids) <= self._leaf:
            return self._encoding.decode_bytes(ids.tolist())
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])


def _last_seam(text: str) -> int:
    """The last place in ``text`` where a match always ends; 0 without one."""
    reach = 64
    while True:
        start = max(0, len(text) - reach)
        found = [m.end() for m in _SEAM.finditer(text, start)]
        if found or start == 0:
            return found[-1] if found else 0
        reach *= 2


def _first_seam(text: str) -> int:
    """The first place in ``text`` where a match always ends; the end without one."""
    found = _SEAM.search(text)
    return found.end() if found else len(text)


@lru_cache(maxsize=2)
def _codec(ranks: bytes, leaf_chars: int) -> TreeCodec:
    return TreeCodec(ranks, leaf_chars)


def read_ranks(folder: str | None = None, name: str = RANKS_FILE) -> bytes:
    """The rank file of a tokenizer folder, by default the one named by TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def tokenize(docs: DataFrame, ranks: bytes, keep: list[str], text: str = "text",
             outputs: tuple[str, ...] = ("n_tokens", "token_ids"), leaf_chars: int = LEAF_CHARS) -> DataFrame:
    """The columns ``keep`` of ``docs`` and, per row, the ``outputs`` asked for:

    n_tokens, token_ids, ids_sha256 (of the ids as little-endian unsigned 32-bit integers),
    decoded (the ids decoded again) and decoded_sha256.

    A null text counts as empty and has no ids; repeated rows are encoded each by itself. The
    vocabulary (under 1 MB) is read once and travels with the tasks, so executors need no
    copy of the file."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def compute(batch: pa.RecordBatch) -> list:
        codec = _codec(shared.value, leaf_chars)
        columns: dict[str, list] = {name: [] for name in outputs}
        for value in texts(batch, text):
            ids = codec.encode(value)
            decoded = codec.decode(ids) if {"decoded", "decoded_sha256"} & columns.keys() else b""
            row = {"n_tokens": lambda: len(ids), "token_ids": lambda: ids.astype("int32"),
                   "ids_sha256": lambda: hashlib.sha256(ids.astype("<u4").tobytes()).hexdigest(),
                   "decoded": lambda: decoded, "decoded_sha256": lambda: hashlib.sha256(decoded).hexdigest()}
            for name, values in columns.items():
                values.append(row[name]())
        types = {"bigint": pa.int64(), "array<int>": pa.list_(pa.int32()), "string": pa.string(),
                 "binary": pa.binary()}
        return [pa.array(columns[name], types[_OUTPUTS[name]]) for name in outputs]

    fields = ", ".join(f"{name} {_OUTPUTS[name]}" for name in outputs)
    return derive(docs.select(*dict.fromkeys([*keep, text])), fields, compute, keep)


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token count, digest of the ids and digest of the decoded bytes of every document."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return tokenize(docs, read_ranks(), ["doc_id"], outputs=("n_tokens", "ids_sha256", "decoded_sha256"))
