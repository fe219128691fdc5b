"""Merkle manifests, fill-in-the-middle examples and fingerprints on small rows built here."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from quarry.llm import infill, merkle
from quarry.llm.fingerprint import edited_paragraphs, fingerprint, likeness


def _hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _plain_tree(nodes):
    """Root of a list of digests, and per node its siblings from the bottom up."""
    paths, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        upper, covered = [], []
        for start in range(0, len(nodes), 8):
            run = nodes[start:start + 8]
            for i in range(len(run)):
                for leaf in below[start + i]:
                    paths[leaf] += run[:i] + run[i + 1:]
            upper.append(_hash(*run))
            covered.append([leaf for part in below[start:start + 8] for leaf in part])
        nodes, below = upper, covered
    return nodes[0], paths


def test_manifest_against_a_plain_tree(spark):
    rng = random.Random(2)
    rows = [(i, "large", f"text {i}") for i in range(4_200)] + [(i, rng.choice(["é", "z", None]), None) for i in range(9_000, 9_100)]
    rows += [(1, "lone", "x"), (None, "z", "no id"), (7, "z", "twice"), (7, "z", "twice")]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "id bigint, kind string, path string").withColumn("tree", F.lit(1)).repartition(5)
    digest = merkle.leaf_digest([F.col("id"), F.col("kind"), F.col("path")])
    proofs = merkle.manifest(table, digest, "kind", "id", ["id", "kind", "tree"])
    got = proofs.select("id", "kind", *(merkle.digest_text(c).alias(c) for c in ("leaf", "subroot", "root")),
                        merkle.digest_text(merkle.siblings_digest("path")).alias("siblings"),
                        merkle.digest_text(merkle.recomputed_root("leaf", "path")).alias("again"),
                        merkle.digest_text(merkle.recomputed_root(merkle.leaf_digest([F.lit("other")]), "path")).alias("wrong")).collect()

    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    groups = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        groups.setdefault(row[1], []).append((row, _hash(*map(field, row))))
    order = sorted(groups, key=lambda k: (k is not None, (k or "").encode()))
    trees = {kind: _plain_tree([leaf for _, leaf in groups[kind]]) for kind in order}
    root, tops = _plain_tree([trees[kind][0] for kind in order])
    want = sorted((str(row[0]), str(kind), leaf, trees[kind][0], root, _hash(*path, *top))
                  for kind, top in zip(order, tops) for (row, leaf), path in zip(groups[kind], trees[kind][1]))
    assert sorted((str(r.id), str(r.kind), r.leaf, r.subroot, r.root, r.siblings) for r in got) == want
    assert all(r.again == root and r.wrong != root for r in got)


def test_manifest_of_one_row_and_of_none(spark):
    one = spark.createDataFrame([(1, None)], "id bigint, kind string")
    proof = merkle.manifest(one, merkle.leaf_digest([F.col("id")]), "kind", "id", ["id"])
    row = proof.first()
    assert row.leaf == row.subroot == row.root and row.path == []
    assert merkle.manifest(one.limit(0), merkle.leaf_digest([F.col("id")]), "kind", "id", ["id"]).count() == 0


UNITS = re.compile("[A-Za-z]+|[^A-Za-z]", re.S)


def test_unit_ends_against_a_pattern():
    rng = random.Random(4)
    for _ in range(400):
        text = "".join(rng.choice("abzAZ@[`{ \n\x00é中😀") for _ in range(rng.randrange(40)))
        units, ends = infill.Units(text.encode()), [0]
        for unit in UNITS.findall(text):
            ends.append(ends[-1] + len(unit.encode()))
        assert len(units) == len(ends) - 1
        assert [units.end(i) for i in range(len(ends))] == ends


def test_examples_restore_their_texts(spark):
    rng = random.Random(5)
    texts = ["".join(rng.choice(["word", " ", "é", "\n", "<", "P", ">", "中"]) for _ in range(rng.randrange(60))) for _ in range(600)]
    texts += [None, "", "has <S> inside", "letters" * 50_000, "€" * 100_001]
    table = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(None, "no key", "x"), (3, texts[3], "x")],
                                  "doc_id bigint, text string, output string")
    made = infill.fill_in_middle(table, ["doc_id", "text", "output"]).toDF(
        "doc_id", "text", "mine", "n", "form", "output", "prefix_chars", "middle_chars")
    rows = made.withColumn("back", infill.restored()).collect()
    assert len(rows) == len(texts) + 2 and {r.form for r in rows} == {"plain", "psm", "spm"}
    for r in rows:
        text = r.text or ""
        assert r.back == text and r.n == len(UNITS.findall(text)) and r.mine == "x"
        if not text or re.search("<[PSM]>", text):
            assert r.form == "plain"
        if r.form == "psm":
            prefix, suffix, middle = re.fullmatch("<P>(.*)<S>(.*)<M>(.*)", r.output, re.S).groups()
            assert (prefix + middle + suffix, len(prefix), len(middle)) == (text, r.prefix_chars, r.middle_chars)
            assert len(UNITS.findall(prefix)) + len(UNITS.findall(middle)) + len(UNITS.findall(suffix)) == r.n
    assert infill.fill_in_middle(table.limit(0), ["doc_id"]).count() == 0


@pytest.fixture(scope="module")
def prints(spark):
    rng = random.Random(6)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(5))
    lines = [" ".join(word() for _ in range(12)) for _ in range(60)]
    long = " ".join(word() for _ in range(400))
    chinese = "".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(600))
    pairs = {"equal": ("\n".join(lines), "\n".join(lines)), "line": ("\n".join(lines), "\n".join([*lines[:30], "new", *lines[31:]])),
             "front": (long, "one more " + long), "other": (long, " ".join(word() for _ in range(400))),
             "chinese": (chinese, chinese[:300] + "改" + chinese[300:]), "blank": ("a b", "a  b"), "empty": (None, ""),
             "one empty": ("", "text"), "repeated": ("same line\n" * 99 + "a", "same line\n" * 99 + "b")}
    table = spark.createDataFrame([(k, a, b) for k, (a, b) in pairs.items()], "name string, a string, b string")
    both = table.select("name", fingerprint("a").alias("a"), fingerprint("b").alias("b"))
    return {r.name: r for r in both.select("*", likeness("a", "b").alias("near"), edited_paragraphs("a", "b").alias("edited")).collect()}


def test_roots_tell_equal_texts(prints):
    equal = {name for name, r in prints.items() if r.a.split(" ")[0] == r.b.split(" ")[0]}
    assert equal == {"equal", "empty"} == {name for name, r in prints.items() if r.a == r.b}
    assert prints["equal"].near == prints["empty"].near == 1 and prints["equal"].edited == []


def test_likeness_follows_the_edit(prints):
    assert all(prints[name].near > 0.9 for name in ("line", "front", "chinese", "repeated"))
    assert prints["other"].near < 0.05 and prints["one empty"].near == 0


def test_differing_branches_locate_the_edit(prints):
    edited, paragraphs = prints["line"].edited, len(re.findall("[:,]", prints["line"].a))
    assert 1 <= len(edited) <= 6 and edited == list(range(edited[0], edited[-1] + 1))
    assert 0.3 * paragraphs < edited[0] < 0.7 * paragraphs
    assert len(prints["front"].edited) <= 1 and len(prints["other"].edited) > 30
