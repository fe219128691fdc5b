import pytest
from pyspark.sql import functions as F

from quarry.operators import movies as movie_ops
from quarry.operators import traffic as traffic_ops
from quarry.plans import movies, traffic
from quarry.sources.tables import read_table
from tests.oracle import duck


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_approx_unique_ips_within_error(spark, request, which):
    root = request.getfixturevalue(which)
    exact = duck(root).execute("SELECT count(DISTINCT ip) FROM web_requests").fetchone()[0]
    est = traffic.approx_unique_ips(spark, root).first().approx_unique_ips
    assert abs(est - exact) <= 3 * 0.05 * exact
    assert traffic.approx_unique_ips(spark, root).schema["approx_unique_ips"].dataType.typeName() == "long"


def test_approx_unique_ips_of_nothing(spark):
    empty = spark.createDataFrame([], "ip string")
    assert traffic_ops.approx_unique_ips(empty).first()[0] == 0


def test_preview(spark, sf001):
    table = read_table(spark, sf001, "movies")
    any5 = movies.preview_rows(spark, sf001).collect()
    assert len(any5) == 5 and len({r.movie_id for r in any5}) == 5
    assert table.intersectAll(spark.createDataFrame(any5, table.schema)).count() == 5
    first = movies.preview_rows(spark, sf001, 7, ["budget", "release_date"]).collect()
    want = (table.orderBy(F.asc_nulls_last("budget"), F.asc_nulls_last("release_date"), "movie_id")
            .limit(7).collect())
    assert first == want
    assert len(movie_ops.preview(table.limit(3), 5).collect()) == 3


def test_best_product_and_day_of_nothing(spark):
    from quarry.operators.sales import best_product_and_day, sales_report

    empty = spark.createDataFrame([], "product_name string, quantity int, price int, date date")
    assert [tuple(r) for r in best_product_and_day(empty).collect()] == [(None, None, None, None)]
    assert sales_report(empty).isEmpty()


def test_sales_ties_go_to_smallest_key(spark):
    import datetime as dt

    from quarry.operators.sales import best_product_and_day

    # Made-up sale lines with equal revenues.
    rows = [("b", 2, 5, dt.date(2024, 1, 2)), ("a", 1, 10, dt.date(2024, 1, 3)),
            (None, 100, 100, dt.date(2024, 1, 1)), ("c", None, 3, None)]
    df = spark.createDataFrame(rows, "product_name string, quantity int, price int, date date")
    assert tuple(best_product_and_day(df).first()) == ("a", 10, dt.date(2024, 1, 1), 10000)
