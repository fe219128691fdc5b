"""What the report jobs leave on disk, and what they leave alone."""

import pytest

from quarry.operators import books as book_ops
from quarry.operators import movies as movie_ops
from quarry.operators import traffic as traffic_ops
from quarry.operators import weather as weather_ops
from quarry.plans import books, movies, traffic, weather
from quarry.plans.snapshots import same_multiset
from quarry.plans.sql import sql_over_views
from quarry.sources.tables import read_table, with_row_id


def _expected(spark, root):
    table = lambda name: read_table(spark, root, name)
    return {
        books: (books.books_report_job, book_ops.books_report(table("books"), table("authors"), year=2000, k=5)),
        movies: (movies.movies_report_job, {
            "movies_per_genre": movies.movies_per_genre(spark, root), "busiest_actor": movies.busiest_actor(spark, root),
            "avg_budget_by_genre": movies.avg_budget_by_genre(spark, root), "same_country_casts": movies.same_country_casts(spark, root)}),
        traffic: (traffic.web_traffic_report_job, traffic_ops.traffic_report(table("web_requests"), 10, 404)),
        weather: (weather.weather_report_job, weather_ops.weather_report(table("weather_readings"), 2023)),
    }


@pytest.mark.parametrize("plan", [books, movies, traffic, weather], ids=lambda m: m.__name__.split(".")[-1])
def test_written_results_hold_the_report(spark, sf001, monkeypatch, tmp_path, plan):
    monkeypatch.setattr(plan, "fresh_path", lambda *_: str(tmp_path / "report"))
    job, expected = _expected(spark, sf001)[plan]
    counts = {r["result"]: r.row_count for r in job(spark, sf001).collect()}
    for name, want in expected.items():
        written = spark.read.parquet(str(tmp_path / "report" / name))
        assert written.columns == want.columns and written.count() == counts[name]
        assert same_multiset(written, want)


def test_named_views_of_the_caller_stay(spark):
    one, two = spark.range(1), spark.range(2)
    one.createOrReplaceTempView("mine")
    got = sql_over_views(spark, {"mine": two, "passing": two}, "SELECT mine.id FROM mine JOIN passing USING (id)")
    assert got.count() == 2 and spark.table("mine").count() == 1
    assert not spark.catalog.tableExists("passing")
    spark.catalog.dropTempView("mine")


def test_many_copies_of_a_row_get_an_identity_each(spark):
    rows = spark.createDataFrame([("a", None)] * 3 + [("b", 1)], "x string, y int").unionAll(spark.range(25_000).selectExpr("'c'", "2"))
    got = with_row_id(rows)
    assert got.count() == 25_004 == got.select("row_id").distinct().count()
    assert {r.row_id for r in got.filter("x = 'a'").collect()} == {f"a|<null>|{i}" for i in (1, 2, 3)}
