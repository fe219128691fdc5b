"""Behaviour that must not depend on file layout, optimizer settings or empty input."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quarry.functions.fernet import generate_key
from quarry.operators.movies import avg_budget_by_genre_from_tables
from quarry.plans import access_log, inserts, snapshots, synth
from quarry.plans.sql import sql_over_views
from quarry.session import fresh_path
from quarry.sources.lookup import read_lookup
from quarry.sources.snapshots import CELL_SCHEMA, SnapshotStore
from quarry.sources.tables import SCHEMAS, read_table


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_index_is_dense_without_exchange_reuse(spark, reuse):
    before = spark.conf.get("spark.sql.exchange.reuse")
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        lines = spark.range(400_000).select(F.lit("f").alias("file"), (F.col("id") % 1000).cast("string").alias("line"))
        got = read_lookup(lines).agg(F.count("*"), F.countDistinct("idx"), F.min("idx"), F.max("idx")).first()
    finally:
        spark.conf.set("spark.sql.exchange.reuse", before)
    assert tuple(got) == (400_000, 400_000, 0, 399_999)


def _empty_tables(spark, *names):
    root = fresh_path(spark, "empty")
    for name in names:
        spark.createDataFrame([], SCHEMAS[name]).write.parquet(f"{root}/{name}.parquet")
    return root


def test_empty_tables_load_as_empty(spark):
    root = _empty_tables(spark, "access_lines", "insert_rows")
    for load in (access_log.access_log_records, inserts.table_from_rows, inserts.full_names, inserts.course_scores_load):
        assert load(spark, root).count() == 0


def test_results_of_two_folders_stay_readable(spark, sf0001, odd):
    first = inserts.table_from_rows(spark, sf0001)
    second = inserts.table_from_rows(spark, odd)
    assert second.count() >= 0 and first.count() > 0


def test_draws_do_not_depend_on_files(spark, sf0001):
    root = fresh_path(spark, "rewritten")
    for name, files in (("web_requests", 3), ("lookup_lines", 1)):
        read_table(spark, sf0001, name).repartition(files).write.parquet(f"{root}/{name}.parquet")
    a, b = synth.sample_lookup(spark, sf0001), synth.sample_lookup(spark, root)
    assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_sweep_takes_single_files_and_needs_a_folder(spark):
    store = SnapshotStore(spark, fresh_path(spark, "single"))
    key = generate_key()
    with pytest.raises(FileNotFoundError):
        snapshots.protect_snapshots(store, dt.date(2024, 8, 2), key)
    with pytest.raises(ValueError):
        snapshots.user_snapshot_job(store, None, 1, 1, dt.date(2024, 8, 1), protect="encrypt")
    row = spark.createDataFrame([tuple("1234567")], CELL_SCHEMA)
    store.append(row, "2024-07-29-dev.csv")
    path = store.path("2024-07-31-dev.csv").removeprefix("file:")
    with open(path, "w", encoding="utf-8") as file:
        file.write(",".join(CELL_SCHEMA.names) + "\n1,2,3,4,5,6,7\n")
    swept = snapshots.protect_snapshots(store, dt.date(2024, 8, 2), key)
    assert {r.source for r in swept.collect()} == {"2024-07-29-dev.csv", "2024-07-31-dev.csv"}


def test_small_budgets_average_exactly(spark):
    movies = spark.createDataFrame([(1, "g", 0.000000123), (2, "g", 0.000000125)], "movie_id long, genre string, budget double")
    cast = spark.createDataFrame([(1, 1), (2, 1)], "movie_id long, actor_id long")
    actors = spark.createDataFrame([(1,)], "actor_id long")
    assert avg_budget_by_genre_from_tables(movies, cast, actors).first().avg_budget == pytest.approx(1.24e-7, rel=1e-9)


def test_sql_aggregates_over_named_tables(spark, sf0001):
    got = sql_over_views(spark, {"books": read_table(spark, sf0001, "books")},
                         "SELECT genre, count(*) AS n FROM books GROUP BY genre")
    assert {r.genre: r.n for r in got.collect()} == {
        r.genre: r["count"] for r in read_table(spark, sf0001, "books").groupBy("genre").count().collect()}
