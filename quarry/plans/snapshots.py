"""Snapshot jobs: the protection sweep, the daily user-snapshot run, and entry points for
the protection queries over the snapshot table."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.fernet import generate_key, split_key
from quarry.operators import protect as ops
from quarry.operators import synth
from quarry.operators.release import k_anonymous
from quarry.operators.users import sorted_users
from quarry.session import fresh_path
from quarry.sources import fs
from quarry.sources.lookup import read_lookup
from quarry.sources.csv import write_csv
from quarry.sources.snapshots import CELL_SCHEMA, SnapshotStore, snapshot_name
from quarry.sources.tables import USER_CELLS, read_table

SWEEP_COLUMNS = ("source", "target", *USER_CELLS)
PROTECT_MODES = ("none", "mask", "encrypt")


class SweepError(RuntimeError):
    """A protected copy did not verify; its source was left untouched."""


def same_multiset(a: DataFrame, b: DataFrame) -> bool:
    """True when ``a`` and ``b`` hold the same rows the same number of times. One
    aggregation of signed counts per distinct row; repeated rows combine map-side."""
    cols = a.columns
    signed = (a.select(*cols, F.lit(1).alias("_w"))
              .unionByName(b.select(*cols, F.lit(-1).alias("_w"))))
    return signed.groupBy(*cols).agg(F.sum("_w").alias("_n")).filter(F.col("_n") != 0).isEmpty()


def _empty_sweep(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], ", ".join(f"{c} string" for c in SWEEP_COLUMNS))


def protect_snapshots(store: SnapshotStore, as_of: dt.date, key: str, days: int = 60,
                      delete_source: bool = False) -> DataFrame:
    """Encrypts every cell of the recent odd-day unprotected snapshots into protected
    copies named '<stem>_safe.csv', each with the header line.

    Steps: choose the snapshots (``select_unprotected_snapshots``) whose copy does not
    exist yet; encrypt all of them in one job into a staging folder (a null cell is
    taken as ''); verify the copies by decrypting them and comparing with the sources as
    multisets, which also checks row counts; publish each copy by renaming it into the
    store, never over an existing snapshot; and, when asked, retire the sources. If any
    step fails the staging folder is removed and the sources are untouched. A second run
    with the same ``as_of`` finds every copy present and does nothing.

    A store that does not exist raises. Returns the swept rows: source, target and the seven
    tokens.
    """
    spark = store.spark
    if not fs.exists(spark, store.root):
        raise FileNotFoundError(store.root)
    listing = store.listing()
    chosen = (ops.select_unprotected_snapshots(listing, as_of, days)
              .withColumn("target", ops.protected_name("file_name"))
              .join(listing.withColumnRenamed("file_name", "target"), "target", "left_anti"))
    pairs = {r.file_name: r.target for r in chosen.select("file_name", "target").collect()}
    if not pairs:
        return _empty_sweep(spark)
    sources = store.read(sorted(pairs))
    target_of = F.create_map(*[F.lit(x) for kv in pairs.items() for x in kv])
    tokens = ops.encrypt_columns(sources, USER_CELLS, key, null_as="").withColumn(
        "target", F.element_at(target_of, F.col("file_name")))
    staging, empty_staging = store.staging(), store.staging()
    try:
        written = store.write_many(tokens.drop("file_name"), "target", staging)
        # A source with a header and no rows still gets a copy: the header alone.
        for i, name in enumerate(sorted(set(pairs.values()) - set(written))):
            written[name] = f"{empty_staging}/{i}"
            write_csv(spark.createDataFrame([], CELL_SCHEMA), written[name], USER_CELLS)
        copies = store.read_partitioned(staging, "target")
        restored = ops.decrypt_columns(copies, USER_CELLS, key).select("target", *USER_CELLS)
        expected = sources.select(F.element_at(target_of, F.col("file_name")).alias("target"),
                                  *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in USER_CELLS])
        if set(written) != set(pairs.values()) or not same_multiset(restored, expected):
            raise SweepError("protected copies do not match their sources")
        published = []
        for source, target in sorted(pairs.items()):
            if fs.rename(spark, written[target], store.path(target)):
                published.append((source, target))
        if delete_source:
            for source, _ in published:
                store.retire(source)
    finally:
        fs.remove_own(spark, staging)
        fs.remove_own(spark, empty_staging)
    if not published:
        return _empty_sweep(spark)
    source_of = F.create_map(*[F.lit(x) for s, t in published for x in (t, s)])
    out = store.read([t for _, t in published])
    return out.select(F.element_at(source_of, F.col("file_name")).alias("source"),
                      F.col("file_name").alias("target"), *USER_CELLS)


def user_snapshot_job(store: SnapshotStore, lookup: DataFrame, n: int, seed: int, as_of: dt.date,
                      nulls: bool = False, protect: str = "none", sweep: bool = False,
                      key: str | None = None, mask: dict[str, str] | None = None,
                      sentinel: synth.Sentinel = synth.Sentinel()) -> DataFrame:
    """The daily run: generate ``n`` users and the sentinel, optionally null about 5% of
    cells, optionally mask or encrypt every cell, optionally sweep older snapshots, then
    append the rows to the day's snapshot. Returns the rows this run appended, read back.

    An unknown ``protect`` mode is rejected before anything is written, and so is encryption
    or a sweep without ``key``: nobody could read the result.
    """
    if protect not in PROTECT_MODES:
        raise ValueError(f"protect must be one of {PROTECT_MODES}, not {protect!r}")
    if key is None and (sweep or protect == "encrypt"):
        raise ValueError("encryption and the sweep need a key")
    spark = store.spark
    users = synth.generate_users(spark, lookup, n, seed, as_of, sentinel=sentinel)
    if nulls:
        users = synth.inject_nulls(users, seed, counts=(n + 1, n))
    cells = users.select(*[F.col(c).cast("string").alias(c) for c in USER_CELLS])
    if protect == "mask":
        cells = ops.mask_columns(cells, USER_CELLS, mask)
    elif protect == "encrypt":
        cells = ops.encrypt_columns(cells, USER_CELLS, key)
    if sweep and key is not None:
        fs.mkdirs(spark, store.root)
        protect_snapshots(store, as_of, key, 60)
    name = snapshot_name(as_of, protect != "none")
    new_files = store.append(cells, name)
    return store.read_files(new_files)


def rotate_snapshot_key(store: SnapshotStore, old_key: str, new_key: str,
                        names: list[str] | None = None) -> DataFrame:
    """Re-encrypts the protected snapshots (or those in ``names``) under a new key and returns
    their rows, read back.

    All new copies are written to staging and verified first; a token that does not verify
    under the old key fails the job with the store as it was. Then each new copy takes the
    place of the old one, which moves to ``_replaced/<run>``. The library deletes no data of
    yours: remove that folder once nobody needs the old key."""
    spark = store.spark
    if not fs.exists(spark, store.root):
        raise FileNotFoundError(store.root)
    if split_key(old_key)[0] == split_key(new_key)[0]:
        raise ValueError("the new key must sign differently from the old one")
    names = [n for n in store.names() if "safe" in n] if names is None else names
    old = store.read(names)
    staging = store.staging()
    try:
        written = store.write_many(ops.rotate_key(old, USER_CELLS, old_key, new_key), "file_name", staging)
        copies = store.read_partitioned(staging, "file_name") if written else old
        restored = ops.decrypt_columns(copies, USER_CELLS, new_key if written else old_key)
        if not same_multiset(restored, ops.decrypt_columns(old, USER_CELLS, old_key)):
            raise SweepError("the new copies do not match the stored snapshots")
        aside = f"{store.root}/_replaced/{uuid.uuid4().hex}"
        fs.mkdirs(spark, aside)
        for name, path in sorted(written.items()):
            if not (fs.rename(spark, store.path(name), f"{aside}/{name}") and fs.rename(spark, path, store.path(name))):
                raise SweepError(f"{name} could not be replaced; its old copy is in {store.root} or {aside}")
    finally:
        fs.remove_own(spark, staging)
    return store.read(names)


def load_user_snapshots(store: SnapshotStore) -> DataFrame:
    """Loads every unprotected snapshot of the store, folders and single CSV files alike, into
    one typed user table and returns that table as written.

    Rows that do not convert are written in the same pass, below ``outcome=quarantined``, with their
    file name and cells; header lines stored as data are dropped. A store that does not exist raises."""
    spark = store.spark
    if not fs.exists(spark, store.root):
        raise FileNotFoundError(store.root)
    rows = sorted_users(store.read([n for n in store.names() if "safe" not in n])).filter("outcome <> 'header'")
    kept = F.when(F.col("outcome") == "quarantined", F.struct(*USER_CELLS)).alias("cells")
    rows = rows.select("file_name", "snapshot_date", "user", kept, "outcome")
    folder = fresh_path(spark, "user_snapshots")
    rows.write.partitionBy("outcome").parquet(folder)
    loaded = spark.read.schema(rows.schema).parquet(folder).filter("outcome = 'accepted'")
    return loaded.select("file_name", "snapshot_date", "user.*")


def _plain_rows(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "user_rows").filter(~F.col("file_name").contains("safe"))


def newest_snapshot_date(rows: DataFrame) -> dt.date | None:
    """The latest date among unprotected snapshot names: the day the daily job last wrote
    plain data, used as the run date of registered runs."""
    plain = rows.filter(~F.col("file_name").contains("safe"))
    return plain.agg(F.max(ops.snapshot_date("file_name"))).first()[0]


def mask_columns(spark: SparkSession, root: str) -> DataFrame:
    return ops.mask_columns(_plain_rows(spark, root), USER_CELLS)


def encrypt_columns(spark: SparkSession, root: str, key: str) -> DataFrame:
    return ops.encrypt_columns(_plain_rows(spark, root), USER_CELLS, key)


def decrypt_columns(spark: SparkSession, root: str, key: str | None = None) -> DataFrame:
    """Encrypts the unprotected snapshot rows and decrypts them again with the same key."""
    key = key or generate_key()
    tokens = ops.encrypt_columns(_plain_rows(spark, root), USER_CELLS, key)
    return ops.decrypt_columns(tokens, USER_CELLS, key)


def select_unprotected_snapshots(spark: SparkSession, root: str, as_of: dt.date | None = None,
                                 days: int = 60) -> DataFrame:
    rows = read_table(spark, root, "user_rows")
    as_of = as_of or newest_snapshot_date(rows) or dt.date.today()
    return ops.select_unprotected_snapshots(rows, as_of, days)


def k_anonymous_users(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Releases the salaries of all stored users with their city, age and registration date as ranges
    that at least ``k`` people share; returns the released table as written."""
    users = sorted_users(_plain_rows(spark, root)).filter("outcome = 'accepted'").select("user.*")
    people = users.withColumnRenamed("registration_date", "registered")
    released = k_anonymous(people, ["city", "age", "registered"], ["salary"], k)
    path = fresh_path(spark, "released_users")
    released.write.parquet(path)
    return spark.read.schema(released.schema).parquet(path)


def snapshot_inventory(spark: SparkSession, root: str) -> DataFrame:
    return ops.snapshot_inventory(read_table(spark, root, "user_rows"))


def lookup_for(spark: SparkSession, root: str) -> DataFrame:
    return read_lookup(read_table(spark, root, "lookup_lines"))


_DATED = """(SELECT file_name, CASE WHEN regexp_matches(substr(file_name, 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
  THEN TRY_CAST(substr(file_name, 1, 10) AS DATE) END AS snapshot_date
  FROM (SELECT DISTINCT file_name FROM user_rows))"""
SELECT_UNPROTECTED_SNAPSHOTS_SQL = f"""
WITH d AS {_DATED},
a AS (SELECT max(snapshot_date) AS as_of FROM d WHERE NOT contains(file_name, 'safe'))
SELECT file_name, snapshot_date FROM d, a
WHERE snapshot_date > as_of - 60 AND day(snapshot_date) % 2 = 1 AND NOT contains(file_name, 'safe')"""


def _mask_sql(col: str) -> str:
    cases = " ".join(f"WHEN '{k.replace(chr(39), chr(39) * 2)}' THEN '{v.replace(chr(39), chr(39) * 2)}'"
                     for k, v in ops.DEFAULT_MASK.items())
    return (f"array_to_string(list_transform(string_split(lower(coalesce({col}, 'None')), ''), "
            f"lambda c: CASE c {cases} ELSE c END), '') AS {col}")


MASK_COLUMNS_SQL = f"""
SELECT file_name, {", ".join(_mask_sql(c) for c in USER_CELLS)}
FROM user_rows WHERE NOT contains(file_name, 'safe')"""
SNAPSHOT_INVENTORY_SQL = """
SELECT file_name, CASE WHEN regexp_matches(substr(file_name, 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
  THEN TRY_CAST(substr(file_name, 1, 10) AS DATE) END AS snapshot_date,
  contains(file_name, 'safe') AS protected, count(*) AS row_count
FROM user_rows GROUP BY file_name ORDER BY file_name"""
DECRYPT_COLUMNS_SQL = f"""
SELECT file_name, {", ".join(f"coalesce({c}, 'None') AS {c}" for c in USER_CELLS)}
FROM user_rows WHERE NOT contains(file_name, 'safe')"""
_WHOLE = "regexp_full_match({0}, '[+-]?[0-9]+') AND TRY_CAST({0} AS {1}) IS NOT NULL"
_DATE = "regexp_full_match({0}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND TRY_CAST({0} AS DATE) IS NOT NULL"
LOAD_USER_SNAPSHOTS_SQL = f"""
WITH cells AS (SELECT file_name, {", ".join(f"nullif({c}, '') AS {c}" for c in USER_CELLS)}
  FROM user_rows WHERE NOT contains(file_name, 'safe'))
SELECT file_name, CASE WHEN {_DATE.format("substr(file_name, 1, 10)")} THEN TRY_CAST(substr(file_name, 1, 10) AS DATE) END
    AS snapshot_date,
  TRY_CAST(id AS BIGINT) AS id, name, email, city, TRY_CAST(age AS INTEGER) AS age, TRY_CAST(salary AS INTEGER) AS salary,
  TRY_CAST(registration_date AS DATE) AS registration_date
FROM cells WHERE {_WHOLE.format("id", "BIGINT")} AND (age IS NULL OR {_WHOLE.format("age", "INTEGER")})
  AND (salary IS NULL OR {_WHOLE.format("salary", "INTEGER")})
  AND (registration_date IS NULL OR {_DATE.format("registration_date")})"""
