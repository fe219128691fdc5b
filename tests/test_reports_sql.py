"""Each query against the same result computed by DuckDB, on the regular tables and on
the small copy with nulls, repeated rows and repeated keys."""

import pytest

from quarry.plans import books, movies, sales, traffic, weather
from tests.oracle import assert_same_rows, duck

CASES = [
    (traffic.traffic_with_date, traffic.TRAFFIC_WITH_DATE_SQL, False),
    (traffic.top_ips, traffic.TOP_IPS_SQL, True),
    (traffic.requests_by_method, traffic.REQUESTS_BY_METHOD_SQL, False),
    (traffic.count_status, traffic.COUNT_STATUS_SQL, False),
    (traffic.response_size_by_day, traffic.RESPONSE_SIZE_BY_DAY_SQL, True),
    (traffic.unique_ips, traffic.UNIQUE_IPS_SQL, False),
    (traffic.web_top_urls, traffic.WEB_TOP_URLS_SQL, True),
    (traffic.web_traffic_report_job, traffic.WEB_TRAFFIC_REPORT_JOB_SQL, False),
    (traffic.error_share_by_day, traffic.ERROR_SHARE_BY_DAY_SQL, True),
    (traffic.requests_by_hour, traffic.REQUESTS_BY_HOUR_SQL, True),
    (traffic.web_sessions, traffic.WEB_SESSIONS_SQL, False),
    (sales.unify_product_names, sales.UNIFY_PRODUCT_NAMES_SQL, False),
    (movies.top_films_by_genre, movies.TOP_FILMS_BY_GENRE_SQL, False),
    (sales.sales_by_month, sales.SALES_BY_MONTH_SQL, True),
    (sales.sales_lines, sales.SALES_LINES_SQL, False),
    (sales.sales_by_product, sales.SALES_BY_PRODUCT_SQL, False),
    (sales.sales_by_date, sales.SALES_BY_DATE_SQL, False),
    (sales.best_product_and_day, sales.BEST_PRODUCT_AND_DAY_SQL, False),
    (sales.sales_report_job, sales.SALES_REPORT_JOB_SQL, False),
    (books.books_with_authors, books.BOOKS_WITH_AUTHORS_SQL, False),
    (books.top_authors_by_revenue, books.TOP_AUTHORS_BY_REVENUE_SQL, True),
    (books.books_per_genre, books.BOOKS_PER_GENRE_SQL, False),
    (books.avg_price_by_author, books.AVG_PRICE_BY_AUTHOR_SQL, True),
    (books.books_published_after, books.BOOKS_PUBLISHED_AFTER_SQL, True),
    (books.books_report_job, books.BOOKS_REPORT_JOB_SQL, False),
    (movies.movie_cast, movies.MOVIE_CAST_SQL, False),
    (movies.movies_per_genre, movies.MOVIES_PER_GENRE_SQL, True),
    (movies.busiest_actor, movies.BUSIEST_ACTOR_SQL, True),
    (movies.avg_budget_by_genre, movies.AVG_BUDGET_BY_GENRE_SQL, False),
    (movies.same_country_casts, movies.SAME_COUNTRY_CASTS_SQL, False),
    (movies.movies_report_job, movies.MOVIES_REPORT_JOB_SQL, False),
    (weather.hottest_days, weather.HOTTEST_DAYS_SQL, True),
    (weather.wettest_station, weather.WETTEST_STATION_SQL, True),
    (weather.wettest_station_per_year, weather.WETTEST_STATION_PER_YEAR_SQL, False),
    (weather.monthly_avg_temperature, weather.MONTHLY_AVG_TEMPERATURE_SQL, True),
    (weather.weather_report_job, weather.WEATHER_REPORT_JOB_SQL, False),
]


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("fn,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, request, which, fn, sql, ordered):
    root = request.getfixturevalue(which)
    assert_same_rows(fn(spark, root), duck(root), sql, ordered=ordered, rel=1e-7)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_traffic_report_parts(spark, request, which):
    from quarry.operators.traffic import traffic_report
    from quarry.sources.tables import read_table

    root = request.getfixturevalue(which)
    parts = traffic_report(read_table(spark, root, "web_requests"))
    con = duck(root)
    assert_same_rows(parts["top_ips"], con, traffic.TOP_IPS_SQL, ordered=True)
    assert_same_rows(parts["requests_by_method"], con, traffic.REQUESTS_BY_METHOD_SQL)
    assert_same_rows(parts["count_status"], con, traffic.COUNT_STATUS_SQL)
    assert_same_rows(parts["response_size_by_day"], con, traffic.RESPONSE_SIZE_BY_DAY_SQL, ordered=True)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_books_report_parts(spark, request, which):
    from quarry.operators.books import books_report
    from quarry.sources.tables import read_table

    root = request.getfixturevalue(which)
    parts = books_report(read_table(spark, root, "books"), read_table(spark, root, "authors"))
    con = duck(root)
    assert_same_rows(parts["top_authors_by_revenue"], con, books.TOP_AUTHORS_BY_REVENUE_SQL, ordered=True)
    assert_same_rows(parts["avg_price_by_author"], con, books.AVG_PRICE_BY_AUTHOR_SQL, rel=1e-7)
    assert_same_rows(parts["books_per_genre"], con, books.BOOKS_PER_GENRE_SQL)
