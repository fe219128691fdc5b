"""Archives, vectors, shards and mixes on small rows built here."""

import hashlib
import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quarry.llm import mixing, sharding, vector_dedup, warc
from quarry.session import fresh_path

PAGES = "page_id bigint, url string, html string, payload string"


def test_archives_round_trip(spark):
    big = "ä<p>" * 400
    pages = [(1, "http://a/ é\r\nX: y", big, ""), (2, None, big, ""), (3, "http://b", big, ""), (4, "http://c", "small", ""),
             (5, "http://d", "small", ""), (6, "http://e", None, ""), (7, "http://f", "", ""), (8, "http://g", "z\r\n\r\n" * 30_000, "")]
    pages += [(i, f"http://h/{i}", f"page {i} " * 200, "") for i in range(20, 60)]
    table = spark.createDataFrame(pages, PAGES).repartition(4)
    folder = fresh_path(spark, "warc_test")
    manifest = warc.write_archives(table, folder, file_bytes=2_000)
    got = {r.page_id: r for r in warc.read_archives(manifest, folder).collect()}
    for key, _, html, _ in pages:
        payload = (html or "").encode()
        r = got[key]
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", 3) if key in (1, 2) else ("response", None))
        assert r.payload is None if key in (1, 2) else bytes(r.payload) == payload
    again = warc.write_archives(table.repartition(2), fresh_path(spark, "warc_test"), file_bytes=2_000)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, manifest.collect())) and manifest.count() > 5
    nothing = warc.write_archives(table.limit(0), fresh_path(spark, "warc_test"))
    assert nothing.count() == 0


def test_archive_files_end_by_compressed_size(spark):
    rng = random.Random(4)
    pages = [(i, f"http://a/{i}", rng.randbytes(rng.choice([50, 400, 4_000])).hex(), "") for i in range(3_000)]
    manifest = warc.write_archives(spark.createDataFrame(pages, PAGES), fresh_path(spark, "warc_test"), file_bytes=500_000)
    files = sorted(manifest.collect(), key=lambda r: r.file)
    assert len(files) > 5 and all(450_000 < r.bytes < 550_000 for r in files[:-1]) and files[-1].bytes < 550_000
    assert all(a.first_record <= a.last_record < b.first_record for a, b in zip(files, files[1:]))


def test_repeated_pages_have_records_of_their_own_and_none_may_be_missing(spark):
    rows = [(1, "http://a", "x" * 2_000, "")] * 3 + [(1, "http://a", "other", ""), (0, "http://b", "x" * 2_000, "")]
    folder = fresh_path(spark, "warc_test")
    manifest = warc.write_archives(spark.createDataFrame(rows, PAGES), folder)
    store, base = warc._store(folder)
    ids, refers = [], []
    for name in [r.file for r in manifest.collect()]:
        with store.open_input_stream(f"{base}/{name}", compression=None) as file:
            for fields, *_ in warc.records(warc._inflated(file)):
                ids.append(fields["WARC-Record-ID"])
                refers += [fields["WARC-Refers-To"]] if "WARC-Refers-To" in fields else []
    assert len(set(ids)) == 5 and len(refers) == 1 and set(refers) < set(ids)
    with pytest.raises(Exception, match="records in the manifest"):
        warc.read_archives(manifest.withColumn("records", F.col("records") + 1), folder).count()


def test_vectors_against_all_pairs(spark):
    rng = np.random.default_rng(3)
    centers = rng.normal(size=(150, 16))
    vectors = [c + rng.normal(size=16) * 0.1 for c in centers for _ in range(3)] + [centers[0] * 2] * 40
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(1000, None), (1001, [0.0] * 16), (1002, [float("nan")] * 16), (1003, [None] * 16), (1004, []), (1005, [1.0])]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    got = {r.vec_id: r for r in vector_dedup.near_duplicates(table, block=25).collect()}
    units = np.array(vectors) / np.linalg.norm(vectors, axis=1)[:, None]
    true = units @ units.T >= 0.9
    np.fill_diagonal(true, False)
    found = np.array([got[i].n_links for i in range(len(vectors))])
    assert (found <= true.sum(axis=1)).all() and found.sum() >= 0.9 * true.sum() > 0
    assert all(got[k].n_links == 0 and got[k].component_id == k and got[k].kept for k in range(1000, 1006))
    assert vector_dedup.near_duplicates(table.limit(0)).count() == 0


def _at_cosine(rng, units, cosine):
    """For every unit vector another one at the given cosine."""
    turn = rng.normal(size=units.shape)
    turn -= (turn * units).sum(axis=1, keepdims=True) * units
    return cosine * units + np.sqrt(1 - cosine**2) * turn / np.linalg.norm(turn, axis=1, keepdims=True)


def _units(rng, n):
    vectors = rng.normal(size=(n, 64))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_links_within_a_large_group_of_noisy_copies(spark):
    rng = np.random.default_rng(8)
    group = _at_cosine(rng, np.repeat(_units(rng, 1), 2_000, axis=0), 0.96)
    vectors = np.concatenate([group, _units(rng, 4_000)])
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id bigint, embedding array<double>")
    links = (vectors @ vectors.T >= 0.9).sum() - len(vectors)
    found = sum(r.n_links for r in vector_dedup.near_duplicates(table).collect())
    assert 0.95 * links <= found <= links


@pytest.mark.parametrize("n", [2_000, 40_000])
def test_links_right_at_the_cosine_in_small_and_large_tables(spark, n):
    rng = np.random.default_rng(9)
    vectors = _units(rng, n)
    cosines = rng.uniform(0.9001, 0.92, (n // 4, 1))
    vectors[:n // 4] = _at_cosine(rng, vectors[-(n // 4):], cosines)
    rows = pa.table({"vec_id": np.arange(n), "embedding": list(vectors.astype(np.float32))})
    found = sum(r.n_links for r in vector_dedup.near_duplicates(spark.createDataFrame(rows)).select("n_links").collect())
    assert 0.95 * 2 * (n // 4) <= found <= 2 * (n // 4)


@pytest.mark.parametrize("shared", [0.5, 0.7])
def test_vectors_with_a_common_direction_spread_over_the_lists(spark, shared):
    """At these mean cosines, the compared share of all pairs falls as the table grows."""
    rng, shares = np.random.default_rng(10), []
    for n in (3_000, 30_000):
        vectors = np.sqrt(shared) * _units(rng, 1) + np.sqrt(1 - shared) * _units(rng, n)
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        vectors[:n // 4] = _at_cosine(rng, vectors[-(n // 4):], rng.uniform(0.9001, 0.92, (n // 4, 1)))
        table = spark.createDataFrame(pa.table({"vec_id": np.arange(n), "embedding": list(vectors.astype(np.float32))}))
        entries = vector_dedup._entries(table.toDF("id", "vector"), 0.9, "f4").groupBy("list").count()
        shares.append(entries.agg(F.sum(F.col("count") * F.col("count"))).first()[0] / n**2)
        if n == 3_000:
            links = int((vectors @ vectors.T >= 0.9).sum()) - n
            found = sum(r.n_links for r in vector_dedup.near_duplicates(table).select("n_links").collect())
            assert 0.95 * links <= found <= links + 2
    assert shares[1] < 0.6 * shares[0] and shares[1] < 0.3


def test_rows_that_repeat_an_id_are_one_vector(spark):
    table = spark.createDataFrame([(1, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [0.0, 3.0]), (2, [1.0, 0.1])], "vec_id bigint, embedding array<double>")
    got = [tuple(r) for r in vector_dedup.near_duplicates(table).collect()]
    assert sorted(got) == [(1, 1, 1, True)] * 2 + [(2, 1, 1, False)] * 2


def test_cuts_are_optimal():
    rng = random.Random(5)
    for _ in range(60):
        sizes = [rng.randrange(1, 30) for _ in range(rng.randrange(1, 9))]
        shards = rng.randrange(1, 5)
        largest = lambda cuts: max(sum(sizes[a:b]) for a, b in zip([0, *cuts], [*cuts, len(sizes)]))
        best = min(largest(c) for k in range(shards) for c in combinations(range(1, len(sizes)), k))
        cuts = sharding.smallest_cuts(sizes, shards)
        assert len(cuts) < shards and largest(cuts) == best
    assert sharding.smallest_cuts([], 3) == []


DOCS = "doc_id bigint, text string, source string, size string, shard string"


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(6)
    rows = [(i, "copy" if i % 3 == 0 else "word " * rng.randrange(1, 60), rng.choice(["a", "b", "b", "b", None, "é"]), "", "")
            for i in range(900)]
    rows += [(None, None, "tiny", "", ""), (901, "", "a", "", ""), (7, "word", "a", "", ""), (7, "word", "a", "", "")]
    return spark.createDataFrame(rows, DOCS).repartition(5)


def test_shards_keep_groups_and_number_slots(docs):
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 16
    got = sharding.shard(docs, size, [F.coalesce("text", F.lit(""))], 7).collect()
    assert len(got) == 904
    slots, homes, sums = {}, {}, {}
    for r in got:
        slots.setdefault(r.shard, []).append(r.slot)
        homes.setdefault(r.group_0, set()).add(r.shard)
        sums[r.shard] = sums.get(r.shard, 0) + r.size
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and set(slots) <= set(range(7))
    copies = sum(r.size for r in got if r.size == 4 + 16)  # the largest group, which stays whole
    assert max(sums.values()) <= max(copies, (sum(sums.values()) - copies) / 6 * 1.1) + 400
    assert all(len(h) == 1 for h in homes.values())
    assert sharding.shard(docs.limit(0), size, [F.col("text")], 7).count() == 0


def test_mix_reaches_targets_and_repeats(docs):
    mixed = mixing.mix(docs, mixing.word_count(), mixing.text_quality())
    rows = mixed.collect()
    assert len(rows) == 904 and sorted(map(str, rows)) == sorted(map(str, mixing.mix(
        docs.repartition(2), mixing.word_count(), mixing.text_quality()).collect()))
    total = sum(r["size"] for r in rows)
    by = {}
    for r in rows:
        by.setdefault(r.source, []).append(r)
        assert r.taken == r["size"] * r.copies and r.copies <= 3
    assert sum(rs[0].target for rs in by.values()) == pytest.approx(total)
    for rs in by.values():
        assert rs[0].target <= 3 * rs[0].source_size + 1e-6
        assert abs(sum(r.taken for r in rs) - rs[0].target) <= max(r["size"] for r in rs) / 2 + 1
    weights = {s: w for s, w in zip(["a", "b", "tiny", "é", None], (5, 2, 1, 5, 2))}
    free = {s: rs[0].target / weights[s] for s, rs in by.items() if rs[0].target < 3 * rs[0].source_size - 1e-6}
    assert max(free.values()) == pytest.approx(min(free.values()))
    assert mixing.mix(docs.limit(0), mixing.word_count(), mixing.text_quality()).count() == 0
