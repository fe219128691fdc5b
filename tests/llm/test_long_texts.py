"""Secrets, toxicity and tokens where texts are long or leave few places to cut. All keys and insults
are made up for the tests."""

import random
import string
import time

import numpy as np
import pyarrow as pa
import pytest

from quarry.llm import bpe, secret_scan, toxicity
from quarry.llm.shingles import word_hashes

LETTERS, DIGITS = string.ascii_letters, string.digits


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(5)
    prose = [" ".join("".join(rng.choice(["ba", "re", "ti", "on", "mel", "sk"]) for _ in range(rng.randrange(1, 5))) for _ in range(80))
             for _ in range(200)]
    return secret_scan.train(spark.createDataFrame([(t,) for t in prose], "text string")), prose


@pytest.mark.parametrize("lead,alphabet,length", [("", LETTERS + DIGITS, 36), ("", LETTERS, 36), ("AKIA", LETTERS + DIGITS, 40)])
def test_keys_are_found_in_whole_texts(model, lead, alphabet, length):
    scanner, prose = model
    rng, found = random.Random(6), 0
    for _ in range(200):
        key = "".join(rng.choice(alphabet) for _ in range(length))
        before = f"AKIA{''.join(rng.choice(string.ascii_uppercase) for _ in range(16))}/" if lead else ""
        words = rng.choice(prose).split(" ")
        text = " ".join([*words[:30], before + key, *words[30:]])
        spans = secret_scan.pattern_spans(text)
        spans = sorted(spans + scanner.spans(text, spans), key=lambda s: s[1])
        found += key[4:] not in secret_scan.redact(text, spans)
    assert found >= 0.9 * 200


def test_prose_holds_no_keys(model):
    scanner, prose = model
    assert sum(bool(scanner.spans(text, [])) for text in prose) <= 0.02 * len(prose)


def _plain_candidates(text, taken):
    """Tries every position of every run."""
    free = [c in LETTERS + DIGITS + "+/_.=-" for c in text]
    runs, start = [], None
    for i, ok in enumerate([*free, False]):
        if ok and start is None:
            start = i
        if not ok and start is not None:
            runs, start = [*runs, (start, i)] if i - start >= 8 else runs, None
    out = []
    for a, b in runs:
        left = [i for i in range(a, b) if not any(s <= i < e for _, s, e in taken)]
        pieces = [[]]
        for i in left:
            pieces = [*pieces, [i]] if pieces[-1] and i != pieces[-1][-1] + 1 else [*pieces[:-1], [*pieces[-1], i]]
        for piece in filter(None, pieces):
            value = text[piece[0]:piece[-1] + 1]
            letters = max(map(len, "".join(c if c in LETTERS else " " for c in value).split()), default=0)
            if (len(value) >= 8 and any(c in DIGITS for c in value)) or letters >= 16:
                out.append((piece[0], piece[-1] + 1))
    return out


def test_candidates_are_what_patterns_leave():
    rng = random.Random(7)
    for _ in range(500):
        text = "".join(rng.choice(["a", "b1", "x" * 9, " ", "/", "Q" * 17, "77"]) for _ in range(40))
        taken = sorted((("hex", s, s + rng.randrange(1, 20)) for s in rng.sample(range(len(text)), 4)), key=lambda s: s[1])
        assert secret_scan.candidates(text, taken) == _plain_candidates(text, taken)


def test_long_checksum_lists_take_seconds():
    rng = random.Random(8)
    text = "\n".join("".join(rng.choice("0123456789abcdef") for _ in range(40)) + "  file.txt" for _ in range(40_000))
    start = time.perf_counter()
    assert secret_scan.candidates(text, secret_scan.pattern_spans(text)) == []
    assert time.perf_counter() - start < 10


@pytest.mark.parametrize("leaf", [2, 5, 40])
def test_joins_at_every_kind_of_place(leaf):
    codec, rng = bpe.TreeCodec(bpe.read_ranks(), leaf), random.Random(leaf)
    for _ in range(300):
        text = "".join(rng.choice(["a", "it's", "'s", " ", "  ", "\n", ".", "，", "。", "中文", "かな", "7", "é", "_", " ", "😀", "'ll("]) for _ in range(30))
        assert codec.encode(text).tolist() == codec._ids(text).tolist()


def test_chinese_takes_about_as_long_as_plain_encoding():
    rng = random.Random(9)
    text = "".join(chr(rng.randrange(0x4E00, 0x9FA0)) if rng.random() < 0.93 else "，" for _ in range(200_000))
    codec, times = bpe.TreeCodec(bpe.read_ranks()), {}
    for encode in (codec._ids, codec.encode) * 3:
        start = time.perf_counter()
        encode(text)
        times.setdefault(encode, []).append(time.perf_counter() - start)
    assert min(times[codec.encode]) < 2 * min(times[codec._ids]) + 0.05


def test_training_sends_few_words_and_loses_none_that_matter(spark):
    rng = random.Random(10)
    words = [f"w{i}" for i in range(3_000)]
    rows = [(i, " ".join(rng.sample(words, 60) + (["grobnik", "muslims"] if i % 4 == 0 else ["women"] if i % 9 == 0 else [])), int(i % 4 == 0))
            for i in range(600)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(None, "x"), (9_999, None)], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows] + [(9_999, 0)], "doc_id bigint, toxic int")
    got = toxicity.train(docs, labels)
    hashed = [np.unique(word_hashes(pa.array([t]), string.punctuation)[0]) for _, t, _ in rows] + [np.empty(0, np.uint64)]
    want = toxicity.fit(hashed, np.array([y for *_, y in rows] + [0]))
    assert got.words.tolist() == want.words.tolist() and np.allclose(got.weights, want.weights, atol=1e-3)
