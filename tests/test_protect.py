import base64
import datetime as dt
import hashlib
import hmac

import pytest
from pyspark.sql import functions as F

from quarry.functions.fernet import generate_key
from quarry.operators import protect as ops
from quarry.plans import snapshots as jobs
from quarry.session import fresh_path
from quarry.sources.lookup import read_lookup
from quarry.sources.snapshots import SnapshotStore, write_snapshot
from quarry.sources.tables import USER_CELLS, read_table

CELLS = ", ".join(f"{c} string" for c in USER_CELLS)


def _users(spark, rows):
    return spark.createDataFrame(rows, CELLS)


# Made-up user rows for the tests.
ROWS = [("0", "Анна", "Anna0@mail.example", "Тверь", "30", "50000", "2024-01-02"),
        ("1", "Олег, \"Олежка\"", None, "Омск", " 41", "60000", "2024-02-03"),
        ("1", "Олег, \"Олежка\"", None, "Омск", " 41", "60000", "2024-02-03"),
        ("id", "name", "email", "city", "age", "salary", "registration_date")]


def test_mask_is_one_pass(spark):
    df = _users(spark, [("99", "Ab", None, "x", "1", "2", "3")])
    got = ops.mask_columns(df, USER_CELLS, {"9": "-G9", "-": "?", "a": "b", "b": "c", "n": "N"}).first()
    assert got.id == "-G9-G9" and got.name == "bc" and got.email == "NoNe"


def test_default_mask_changes_every_letter(spark):
    got = ops.mask_columns(_users(spark, ROWS[:1]), USER_CELLS).first()
    assert got.name != "анна" and all(ch not in got.name for ch in "анна")
    assert len(set(ops.DEFAULT_MASK.values())) == len(ops.DEFAULT_MASK)


def _check_token(token: str, key: str, text: str) -> None:
    raw = base64.urlsafe_b64decode(token)
    signing = base64.urlsafe_b64decode(key)[:16]
    assert raw[0] == 0x80
    assert hmac.compare_digest(raw[-32:], hmac.new(signing, raw[:-32], hashlib.sha256).digest())
    padded = (len(text.encode()) // 16 + 1) * 16
    assert len(raw) == 1 + 8 + 16 + padded + 32


def test_fernet_round_trip(spark):
    key = generate_key()
    df = _users(spark, ROWS)
    tokens = ops.encrypt_columns(df, USER_CELLS, key)
    rows = tokens.collect()
    for original, row in zip(ROWS, rows):
        for text, token in zip(original, row):
            _check_token(token, key, "None" if text is None else text)
    assert rows[1].name != rows[2].name
    back = ops.decrypt_columns(tokens, USER_CELLS, key)
    want = [tuple("None" if v is None else v for v in r) for r in ROWS]
    assert sorted(map(tuple, back.collect())) == sorted(want)


def test_wrong_key_fails(spark):
    tokens = ops.encrypt_columns(_users(spark, ROWS[:1]), USER_CELLS, generate_key())
    with pytest.raises(Exception, match="failed verification"):
        ops.decrypt_columns(tokens, USER_CELLS, generate_key()).collect()


def test_tampered_token_fails(spark):
    key = generate_key()
    token = ops.encrypt_columns(_users(spark, ROWS[:1]), USER_CELLS, key).first().name
    raw = bytearray(base64.urlsafe_b64decode(token))
    raw[30] ^= 1
    bad = spark.createDataFrame([(base64.urlsafe_b64encode(bytes(raw)).decode(),)], "name string")
    with pytest.raises(Exception, match="failed verification"):
        ops.decrypt_columns(bad, ["name"], key).collect()


def test_encrypt_table_round_trip(spark, sf001):
    key = generate_key()
    rows = read_table(spark, sf001, "user_rows").filter(~F.col("file_name").contains("safe"))
    back = jobs.decrypt_columns(spark, sf001, key)
    want = rows.select("file_name", *[F.coalesce(c, F.lit("None")).alias(c) for c in USER_CELLS])
    assert back.exceptAll(want).isEmpty() and want.exceptAll(back).isEmpty()


def test_select_example(spark):
    names = spark.createDataFrame([(n,) for n in [
        "2024-06-05-dev.csv", "2024-07-31-dev.csv", "2024-06-03-dev.csv", "2024-07-30-dev.csv",
        "2024-07-31-dev_safe.csv", "backup-dev.csv", "2024-02-30-dev.csv", "2024-09-01-dev.csv",
        "2024-07-31-dev.csv"]], "file_name string")
    got = ops.select_unprotected_snapshots(names, dt.date(2024, 8, 2)).collect()
    assert sorted(r.file_name for r in got) == ["2024-06-05-dev.csv", "2024-07-31-dev.csv", "2024-09-01-dev.csv"]


def _store(spark):
    return SnapshotStore(spark, fresh_path(spark, "test_store"))


def test_write_snapshot_appends(spark):
    store = _store(spark)
    day = dt.date(2024, 7, 31)
    once = write_snapshot(store, _users(spark, ROWS), day, False)
    assert sorted(map(tuple, once.collect())) == sorted(ROWS)
    twice = write_snapshot(store, _users(spark, ROWS), day, False)
    assert sorted(map(tuple, twice.collect())) == sorted(ROWS + ROWS)
    with pytest.raises(ValueError):
        write_snapshot(store, _users(spark, []), day, False)
    assert twice.count() == 8
    assert store.names() == ["2024-07-31-dev.csv"]
    write_snapshot(store, _users(spark, ROWS[:1]), day, True)
    assert store.names() == ["2024-07-31-dev.csv", "2024-07-31-dev_safe.csv"]


def test_sweep(spark):
    store = _store(spark)
    for day in ["2024-07-31", "2024-07-29", "2024-07-30", "2024-05-01"]:
        store.append(_users(spark, ROWS), f"{day}-dev.csv")
    store.append(_users(spark, ROWS[:1]), "2024-07-29-dev_safe.csv")
    key = generate_key()
    swept = jobs.protect_snapshots(store, dt.date(2024, 8, 2), key, 60)
    assert {(r.source, r.target) for r in swept.collect()} == {("2024-07-31-dev.csv", "2024-07-31-dev_safe.csv")}
    assert swept.count() == len(ROWS)
    back = ops.decrypt_columns(swept, USER_CELLS, key).select(*USER_CELLS)
    assert sorted(map(tuple, back.collect())) == sorted(tuple(v or "" for v in r) for r in ROWS)
    assert "2024-07-31-dev.csv" in store.names()
    copy = store.path("2024-07-31-dev_safe.csv")
    part = [f for f in store.files("2024-07-31-dev_safe.csv")][0]
    with open(f"{copy}/{part}".replace("file:", ""), encoding="utf-8") as fh:
        assert fh.readline().strip() == ",".join(USER_CELLS)
    assert jobs.protect_snapshots(store, dt.date(2024, 8, 2), key, 60).isEmpty()
    assert store.read(["2024-07-29-dev_safe.csv"]).count() == 1


def test_sweep_retires_sources_on_request(spark):
    store = _store(spark)
    store.append(_users(spark, ROWS), "2024-07-31-dev.csv")
    jobs.protect_snapshots(store, dt.date(2024, 8, 2), generate_key(), 60, delete_source=True)
    assert store.names() == ["2024-07-31-dev_safe.csv"]


def test_daily_job(spark, sf001):
    store = _store(spark)
    lookup = read_lookup(read_table(spark, sf001, "lookup_lines"))
    with pytest.raises(ValueError):
        jobs.user_snapshot_job(store, lookup, 5, 1, dt.date(2024, 8, 1), protect="rot13")
    assert store.names() == []
    rows = jobs.user_snapshot_job(store, lookup, 20, 1, dt.date(2024, 8, 1), nulls=True)
    assert rows.count() == 21 and rows.columns == list(USER_CELLS)
    masked = jobs.user_snapshot_job(store, lookup, 20, 1, dt.date(2024, 8, 1), protect="mask")
    assert masked.count() == 21 and masked.filter(F.col("name").isNull()).isEmpty()
    assert store.names() == ["2024-08-01-dev.csv", "2024-08-01-dev_safe.csv"]
    again = jobs.user_snapshot_job(store, lookup, 20, 1, dt.date(2024, 8, 1), nulls=True, sweep=True, key=generate_key())
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, rows.collect()))
    assert store.read(["2024-08-01-dev.csv"]).count() == 42


def test_names_with_spaces_and_signs_survive(spark):
    store = _store(spark)
    name = "2024-07-31-dev copy+1%.csv"
    store.append(_users(spark, ROWS[:2]), name)
    assert store.names() == [name]
    assert {r.file_name for r in store.read([name]).collect()} == {name}
    swept = jobs.protect_snapshots(store, dt.date(2024, 8, 2), generate_key(), 60)
    assert {(r.source, r.target) for r in swept.collect()} == {(name, "2024-07-31-dev copy+1%_safe.csv")}


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("fn,sql", [
    (jobs.select_unprotected_snapshots, jobs.SELECT_UNPROTECTED_SNAPSHOTS_SQL),
    (jobs.mask_columns, jobs.MASK_COLUMNS_SQL),
    (jobs.snapshot_inventory, jobs.SNAPSHOT_INVENTORY_SQL),
    (jobs.decrypt_columns, jobs.DECRYPT_COLUMNS_SQL),
], ids=["select_unprotected_snapshots", "mask_columns", "snapshot_inventory", "decrypt_columns"])
def test_matches_duckdb(spark, request, which, fn, sql):
    from tests.oracle import assert_same_rows, duck

    root = request.getfixturevalue(which)
    assert_same_rows(fn(spark, root), duck(root), sql)


def test_same_multiset(spark):
    a = spark.createDataFrame([("x", None), ("x", None), ("y", "1")], "a string, b string")
    assert jobs.same_multiset(a, a.orderBy("b"))
    assert not jobs.same_multiset(a, a.limit(2))
    assert not jobs.same_multiset(a, a.union(a.filter("a = 'y'")))


def test_token_checks_as_columns(spark):
    from quarry.functions.fernet import decrypt_token, token_is_valid

    key = generate_key()
    tokens = ops.encrypt_columns(_users(spark, ROWS[:2]), USER_CELLS, key)
    checked = tokens.select(token_is_valid(F.col("name"), key).alias("ok"),
                            token_is_valid(F.col("name"), generate_key()).alias("other"),
                            decrypt_token(F.col("name"), key).alias("text")).collect()
    assert [(r.ok, r.other, r.text) for r in checked] == [(True, False, ROWS[0][1]), (True, False, ROWS[1][1])]
    junk = spark.createDataFrame([("not a token!",)], "t string")
    assert junk.select(token_is_valid(F.col("t"), key)).first()[0] is False


def test_sweep_copies_an_empty_snapshot(spark):
    from quarry.sources.csv import write_csv
    from quarry.sources.snapshots import CELL_SCHEMA

    store = _store(spark)
    write_csv(spark.createDataFrame([], CELL_SCHEMA), store.path("2024-07-31-dev.csv"))
    store.append(_users(spark, ROWS[:1]), "2024-07-29-dev.csv")
    swept = jobs.protect_snapshots(store, dt.date(2024, 8, 2), generate_key(), 60)
    assert swept.count() == 1
    assert store.names() == ["2024-07-29-dev.csv", "2024-07-29-dev_safe.csv",
                             "2024-07-31-dev.csv", "2024-07-31-dev_safe.csv"]
    assert store.read(["2024-07-31-dev_safe.csv"]).isEmpty()


def test_key_rotation_replaces_all_or_nothing(spark):
    old, new = generate_key(), generate_key()
    store = SnapshotStore(spark, fresh_path(spark, "rotation"))
    store.append(ops.encrypt_columns(_users(spark, ROWS), USER_CELLS, old), "2024-01-01-dev_safe.csv")
    store.append(ops.encrypt_columns(_users(spark, ROWS), USER_CELLS, new), "2024-01-02-dev_safe.csv")
    before = sorted(map(tuple, store.read(store.names()).collect()))
    with pytest.raises(Exception, match="failed verification"):
        jobs.rotate_snapshot_key(store, old, new)
    assert sorted(map(tuple, store.read(store.names()).collect())) == before
    got = jobs.rotate_snapshot_key(store, old, new, ["2024-01-01-dev_safe.csv"])
    texts = ops.decrypt_columns(got, USER_CELLS, new).select(*USER_CELLS)
    assert jobs.same_multiset(texts, _users(spark, [tuple(c or "None" for c in r) for r in ROWS]))


def test_loading_sorts_rows(spark):
    from quarry.operators.users import sorted_users

    good = ("1", "Анна", "", None, "+30", "-5", "2024-02-29")
    rows = [good, USER_CELLS, *[(*good[:i], bad, *good[i + 1:]) for i, bad in
                                [(0, None), (0, "1\n"), (4, " 30"), (5, "3000000000"), (6, "2023-02-29"), (6, "2024-2-9")]]]
    got = sorted_users(spark.createDataFrame([("2024-01-01-dev.csv", *r) for r in rows], f"file_name string, {CELLS}")).collect()
    assert [r.outcome for r in got] == ["accepted", "header", *["quarantined"] * 6]
    assert tuple(got[0].user) == (1, "Анна", None, None, 30, -5, dt.date(2024, 2, 29))
    with pytest.raises(FileNotFoundError):
        jobs.load_user_snapshots(SnapshotStore(spark, fresh_path(spark, "absent")))


def _single_file_store(spark, tmp_path, name):
    """A store whose only snapshot is one CSV file with a header, as other tools write it."""
    (tmp_path / name).write_text(",".join(USER_CELLS) + '\n7,"Анна, мл.",,Тула,30,1,2024-01-01\n', encoding="utf-8")
    return SnapshotStore(spark, str(tmp_path))


def test_appending_to_a_single_file_keeps_its_rows(spark, tmp_path):
    name = "2024-08-01-dev.csv"
    store = _single_file_store(spark, tmp_path, name)
    earlier = ("7", "Анна, мл.", None, "Тула", "30", "1", "2024-01-01")
    for times in (1, 2):
        got = write_snapshot(store, _users(spark, ROWS), dt.date(2024, 8, 1), protected=False)
        assert jobs.same_multiset(got, _users(spark, [earlier, *ROWS * times]))
    assert store.names() == [name] and store.single_files() == set() and not any((tmp_path / "_staging").iterdir())


def test_failed_append_leaves_a_single_file_as_it_was(spark, tmp_path):
    name = "2024-08-01-dev.csv"
    store = _single_file_store(spark, tmp_path, name)
    before = (tmp_path / name).read_bytes()
    broken = _users(spark, ROWS).withColumn("city", F.raise_error(F.lit("no city today")).cast("string"))
    with pytest.raises(Exception, match="no city today"):
        store.append(broken, name)
    assert (tmp_path / name).read_bytes() == before and store.read([name]).count() == 1
    assert not any((tmp_path / "_staging").iterdir())


def test_daily_job_extends_a_single_file(spark, sf001, tmp_path):
    lookup = read_lookup(read_table(spark, sf001, "lookup_lines"))
    store = _single_file_store(spark, tmp_path, "2024-08-01-dev.csv")
    rows = jobs.user_snapshot_job(store, lookup, 20, 1, dt.date(2024, 8, 1))
    assert rows.count() == 21 and store.read(["2024-08-01-dev.csv"]).count() == 22
