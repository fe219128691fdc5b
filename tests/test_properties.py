"""Properties that hold whatever the data: results do not depend on partitioning, plans
keep their intended shape, and parsers agree with plain-Python versions of their rules."""

import re
import string

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from quarry.functions.text import integer_literal, nth_field, strip_white_space
from quarry.operators import access_report, books, movies, sales, traffic, weather
from quarry.plans import access_log
from quarry.plans import books as book_plans
from quarry.plans import traffic as traffic_plans
from quarry.plans import weather as weather_plans
from quarry.sources.tables import read_table

SINGLE = [
    ("web_requests", traffic.top_ips), ("web_requests", traffic.requests_by_method),
    ("web_requests", traffic.response_size_by_day), ("web_requests", traffic.unique_ips),
    ("web_requests", traffic.web_top_urls),
    ("product_sales", sales.sales_by_product), ("product_sales", sales.best_product_and_day),
    ("weather_readings", weather.hottest_days), ("weather_readings", weather.wettest_station_per_year),
    ("weather_readings", weather.monthly_avg_temperature),
    ("access_lines", access_report.access_log_report), ("access_lines", access_report.top_url),
    ("access_lines", access_report.access_log_bytes_by_day),
]


@pytest.mark.parametrize("table,op", SINGLE, ids=[f"{t}-{op.__name__}" for t, op in SINGLE])
def test_same_result_whatever_the_partitioning(spark, odd, table, op):
    df = read_table(spark, odd, table)
    a, b = op(df), op(df.repartition(7, df.columns[0]))
    assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_joins_same_result_whatever_the_partitioning(spark, odd):
    b, a = read_table(spark, odd, "books"), read_table(spark, odd, "authors")
    for op in (books.top_authors_by_revenue, books.books_per_genre, books.avg_price_by_author):
        x, y = op(b, a), op(b.repartition(5), a.repartition(3))
        assert x.exceptAll(y).isEmpty() and y.exceptAll(x).isEmpty()
    m, ma, ac = (read_table(spark, odd, t) for t in ("movies", "movie_actors", "actors"))
    for op in (movies.same_country_casts, movies.avg_budget_by_genre, movies.busiest_actor):
        x = op(movies.movie_cast(m, ma, ac))
        y = op(movies.movie_cast(m.repartition(4), ma.repartition(6), ac))
        assert x.exceptAll(y).isEmpty() and y.exceptAll(x).isEmpty()


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("fn", [traffic_plans.top_ips, traffic_plans.web_top_urls, book_plans.top_authors_by_revenue,
                                weather_plans.hottest_days, weather_plans.wettest_station, access_log.top_url],
                         ids=lambda f: f.__name__)
def test_top_k_is_planned_as_a_bounded_sort(spark, sf001, fn):
    assert "TakeOrderedAndProject" in _plan(fn(spark, sf001))


def test_filters_reach_the_scan(spark, sf001):
    assert "PushedFilters: [IsNotNull(response_code), EqualTo(response_code,404)]" in _plan(
        traffic_plans.count_status(spark, sf001))
    assert "GreaterThanOrEqual(date,2023-01-01), LessThan(date,2024-01-01)" in _plan(
        weather_plans.wettest_station(spark, sf001))


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(traffic_plans.top_ips(spark, sf001))
    assert "ReadSchema: struct<ip:string,url:string>" in plan


# Made-up text: ASCII letters, digits, signs, several kinds of white space and a few
# non-ASCII letters.
ALPHABET = string.ascii_letters[:6] + string.digits + "+-. \t\r\n\x0b\x0c  　ёЖ\"[]"


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.text(alphabet=ALPHABET, max_size=30), min_size=50, max_size=200))
def test_text_rules_match_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    cols = [strip_white_space("t").alias("stripped"), integer_literal("t").alias("n"),
            *[nth_field("t", i).alias(f"f{i}") for i in (1, 2, 6)]]
    got = df.select("t", *cols).collect()
    for row in got:
        t = row.t
        assert row.stripped == t.strip(" \t\r\n\x0b\x0c\x1c\x1d\x1e\x1f\x85  　")
        text = t.strip(" \t\r\n\x0b\x0c\x1c\x1d\x1e\x1f\x85  　")
        want = int(text) if re.fullmatch(r"[+-]?[0-9]+", text) and -2**63 <= int(text) < 2**63 else None
        assert row.n == want, t
        fields = re.findall(r"[^ \t]+", t)
        for i in (1, 2, 6):
            assert row[f"f{i}"] == (fields[i - 1] if len(fields) >= i else ""), t


def test_hot_keys_keep_results_whole(spark):
    import collections

    from quarry.sources import inserts

    # Made-up rows where one id and one IP hold a third of all rows.
    rows = [("de_course", "7" if i % 3 == 0 else str(1000 + i), f"n{i}", str(i % 100)) for i in range(3000)]
    df = spark.createDataFrame(rows, "target string, id string, name string, score string").repartition(6)
    checked = {r.reason: r.n for r in inserts.course_rows(df).groupBy("reason").count()
               .withColumnRenamed("count", "n").collect()}
    assert checked == {"duplicate id": 1000, None: 2000}
    counts = inserts.constraint_violations(df).first()
    assert (counts.row_total, counts.duplicate_ids, counts.bad_id) == (3000, 1, 0)

    ips = ["10.0.0.1" if i % 3 == 0 else f"10.1.{i % 50}.{i % 7}" for i in range(3000)]
    logs = spark.createDataFrame([(ip, f"/p{i % 5}") for i, ip in enumerate(ips)], "ip string, url string")
    want = sorted(collections.Counter(ips).items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    assert [tuple(r) for r in traffic.top_ips(logs.repartition(5)).collect()] == want


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_film_aggregates_before_joins_equal_the_cast_versions(spark, request, which):
    root = request.getfixturevalue(which)
    m, ma, ac = (read_table(spark, root, t) for t in ("movies", "movie_actors", "actors"))
    cast = movies.movie_cast(m, ma, ac)
    a, b = movies.busiest_actor_from_tables(m, ma, ac, 5), movies.busiest_actor(cast, 5)
    assert a.collect() == b.collect()
    x = {r.genre: r.avg_budget for r in movies.avg_budget_by_genre_from_tables(m, ma, ac).collect()}
    y = {r.genre: r.avg_budget for r in movies.avg_budget_by_genre(cast).collect()}
    assert x.keys() == y.keys()
    assert all((x[g] is None and y[g] is None) or abs(x[g] - y[g]) <= 1e-9 * abs(y[g]) for g in x)
