import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from quarry.functions.translit import transliterate
from quarry.operators import synth as ops
from quarry.plans import synth
from quarry.sources.lookup import CITIES_FILE, lookup_list, read_lookup
from quarry.sources.tables import read_table, with_row_id
from tests.oracle import assert_same_rows, duck

CASES = [
    (synth.sample_lookup, synth.SAMPLE_LOOKUP_SQL),
    (synth.derive_emails, synth.DERIVE_EMAILS_SQL),
    (synth.read_lookup, synth.READ_LOOKUP_SQL),
    (synth.generate_users, synth.GENERATE_USERS_SQL),
    (synth.inject_nulls, synth.INJECT_NULLS_SQL),
    (synth.generate_web_logs, synth.GENERATE_WEB_LOGS_SQL),
    (synth.transliterate_columns, synth.TRANSLITERATE_COLUMNS_SQL),
    (synth.upper_long_words, synth.UPPER_LONG_WORDS_SQL),
]


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, request, which, fn, sql):
    root = request.getfixturevalue(which)
    assert_same_rows(fn(spark, root), duck(root), sql)


def test_transliteration_rules(spark):
    df = spark.createDataFrame([("Щука",), ("Ёлка-Съезд",), ("ЪЬъь",), ("",), (None,), ("Жанна 2",)], "v string")
    got = [r[0] for r in df.select(transliterate("v")).collect()]
    assert got == ["Shchuka", "Elka-Sezd", "ЪЬ", "", None, "Zhanna 2"]


def test_words_example(spark):
    docs = spark.createDataFrame([(1, "fig plum cherry tea"), (2, None), (3, ""), (4, "straße x Ab")],
                                 "doc_id long, text string")
    got = [tuple(r) for r in synth.words_op(docs).orderBy("doc_id", "position").collect()]
    assert got == [(1, 1, "PLUM"), (1, 2, "CHERRY"), (4, 0, "STRASSE X")]


def test_lookup_index_is_dense(spark, sf001):
    lookup = synth.read_lookup(spark, sf001)
    stats = lookup.groupBy("file").agg(F.count("*").alias("n"), F.countDistinct("idx").alias("d"),
                                       F.min("idx").alias("lo"), F.max("idx").alias("hi")).collect()
    for r in stats:
        assert r.n == r.d and r.lo == 0 and r.hi == r.n - 1
    con = duck(sf001)
    want = sorted(con.execute(f"SELECT file, {synth._TRIM_WS} FROM lookup_lines").fetchall())
    assert sorted(tuple(r) for r in lookup.select("file", "value").collect()) == want


def test_lookup_index_same_across_partitionings(spark, sf001):
    lines = read_table(spark, sf001, "lookup_lines")
    a = read_lookup(lines).collect()
    b = read_lookup(lines.repartition(5)).collect()
    assert a and sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_sample_lookup(spark, sf001):
    out = synth.sample_lookup(spark, sf001)
    requests = read_table(spark, sf001, "web_requests")
    assert out.drop("city").exceptAll(requests).count() == 0
    assert requests.exceptAll(out.drop("city")).count() == 0
    cities = lookup_list(synth._lookup(spark, sf001), CITIES_FILE)
    total, lines = out.count(), cities.count()
    weights = {r.value: r.k for r in cities.groupBy("value").agg(F.count("*").alias("k")).collect()}
    shares = {r.city: r.n for r in out.groupBy("city").agg(F.count("*").alias("n")).collect()}
    assert set(shares) <= set(weights)
    for value, k in weights.items():
        p = k / lines
        assert abs(shares.get(value, 0) / total - p) <= 4 * math.sqrt(p * (1 - p) / total)
    # The same seed picks the same cities whatever the partitioning.
    rows = with_row_id(requests, "_row")
    again = ops.sample_lookup(rows.repartition(7), cities, synth.SEED, "_row").drop("_row")
    assert out.exceptAll(again).count() == 0


def test_generate_users(spark, sf001):
    lookup = synth._lookup(spark, sf001)
    as_of = dt.date(2024, 7, 31)
    users = ops.generate_users(spark, lookup, 500, 7, as_of)
    rows = users.collect()
    assert len(rows) == 501 and sum(r.is_sentinel for r in rows) == 1
    plain = [r for r in rows if not r.is_sentinel]
    assert sorted(r.id for r in plain) == list(range(500))
    assert all(18 <= r.age <= 95 and 10000 <= r.salary <= 150000 for r in plain)
    assert all(1 <= (as_of - r.registration_date).days <= 365 for r in plain)
    assert all(v is not None for r in rows for v in r)
    names = {r.value for r in lookup.filter("file = 'names.txt'").collect()}
    assert all(r.name in names for r in plain)
    latin = dict(lookup.filter("file = 'names.txt'").select("value", transliterate("value")).collect())
    assert all(r.email.startswith(latin[r.name] + str(r.id) + "@") for r in plain)
    assert all(any(r.email.endswith(d) for d in ops.DEFAULT_DOMAINS) for r in plain)
    again = ops.generate_users(spark, read_lookup(read_table(spark, sf001, "lookup_lines").repartition(3)),
                               500, 7, as_of)
    assert users.exceptAll(again).count() == 0


def test_inject_nulls(spark, sf001):
    lookup = synth._lookup(spark, sf001)
    users = ops.generate_users(spark, lookup, 300, 3, dt.date(2024, 1, 1))
    nulled = ops.inject_nulls(users, 3)
    rows = nulled.collect()
    assert len(rows) == 301
    null_cells = sum(v is None for r in rows for v in r)
    assert 1 <= null_cells <= math.floor(0.05 * 301)
    assert all(r.id is not None for r in rows)
    assert all(v is not None for r in rows if r.is_sentinel for v in r)
    assert nulled.exceptAll(ops.inject_nulls(users.repartition(4), 3)).count() == 0


def test_derive_emails(spark, sf001):
    out = synth.derive_emails(spark, sf001).collect()
    assert out and all(any(r.email.endswith(d) for d in ops.DEFAULT_DOMAINS) for r in out)
    assert all(not r.file_name.__contains__("safe") for r in out)


def test_web_logs_ranges_and_partitioning(spark):
    logs = ops.generate_web_logs(spark, 2000, 5, dt.datetime(2024, 3, 1, 12, 0, 0))
    rows = logs.collect()
    assert len(rows) == 2000
    assert all(dt.datetime(2024, 1, 1) <= r.ts <= dt.datetime(2024, 3, 1, 12) for r in rows)
    assert {r.method for r in rows} == set(ops.WEB_METHODS)
    assert {r.response_code for r in rows} == set(ops.WEB_STATUS_CODES)
    assert all(100 <= r.response_size <= 10000 for r in rows)
    assert all(all(0 <= int(o) <= 255 for o in r.ip.split(".")) for r in rows)
    assert all(1 <= len(r.url.split("/")) - 1 <= 3 for r in rows)
    again = ops.generate_web_logs(spark, 2000, 5, dt.datetime(2024, 3, 1, 12, 0, 0)).repartition(3)
    assert logs.exceptAll(again).isEmpty()


def test_lookup_from_text_files(spark, tmp_path):
    from quarry.sources.lookup import read_lookup_files

    # Made-up lookup files: a repeated value, a trailing carriage return, an empty line.
    (tmp_path / "names.txt").write_text("Анна\nАнна\r\n  Иван-Петр \n\n", encoding="utf-8")
    (tmp_path / "cities.txt").write_text("Тверь\n", encoding="utf-8")
    lines = read_lookup_files(spark, {"names.txt": str(tmp_path / "names.txt"),
                                      "cities.txt": str(tmp_path / "cities.txt")})
    got = sorted((r.file, r.idx, r.value) for r in read_lookup(lines).collect())
    assert got == [("cities.txt", 0, "Тверь"), ("names.txt", 0, ""), ("names.txt", 1, "Анна"),
                   ("names.txt", 2, "Анна"), ("names.txt", 3, "Иван-Петр")]


def test_transliterate_columns_keeps_other_columns(spark):
    from quarry.functions.translit import transliterate_columns

    df = spark.createDataFrame([(1, "Юлия", "Щёкино")], "id int, name string, city string")
    assert tuple(transliterate_columns(df, ["name"]).first()) == (1, "Yuliya", "Щёкино")
    assert tuple(transliterate_columns(df, ["name", "city"], {"Ю": "Iu", "Щ": "Sc"}).first()) == (1, "Iuлия", "Scёкино")


def test_transliteration_examples(spark):
    df = spark.createDataFrame([("Любомира",), ("Меланья",), ("Ёжик Хомяков",)], "v string")
    assert [r[0] for r in df.select(transliterate("v")).collect()] == ["Lyubomira", "Melanya", "Ezhik Khomyakov"]
