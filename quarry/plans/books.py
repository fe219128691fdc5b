"""Entry points for the book queries and the books report job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import books as ops
from quarry.operators.names import similar_names
from quarry.plans.outputs import row_counts, write_outputs
from quarry.session import fresh_path
from quarry.sources.tables import read_table


def _tables(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, root, "books"), read_table(spark, root, "authors")


def books_with_authors(spark: SparkSession, root: str) -> DataFrame:
    return ops.books_with_authors(*_tables(spark, root))


def top_authors_by_revenue(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    return ops.top_authors_by_revenue(*_tables(spark, root), k=k)


def books_per_genre(spark: SparkSession, root: str) -> DataFrame:
    return ops.books_per_genre(*_tables(spark, root))


def avg_price_by_author(spark: SparkSession, root: str) -> DataFrame:
    return ops.avg_price_by_author(*_tables(spark, root))


def books_published_after(spark: SparkSession, root: str, year: int = 2000) -> DataFrame:
    return ops.books_published_after(*_tables(spark, root), year=year)


def books_report_job(spark: SparkSession, root: str) -> DataFrame:
    """The books job: writes the four book results as named outputs and returns the row
    count of each."""
    results = ops.books_report(*_tables(spark, root), year=2000, k=5)
    return row_counts(spark, write_outputs(results, fresh_path(spark, "books_report")))


def similar_author_names(spark: SparkSession, root: str) -> DataFrame:
    """Author names at most two edits apart, so that double entries of one author can be merged."""
    return similar_names(read_table(spark, root, "authors")).withColumnsRenamed({"rows_a": "authors_a", "rows_b": "authors_b"})


_JOINED = """(SELECT b.author_id, b.book_id, b.title, b.genre, b.price, b.publish_date, a.name
  FROM books b JOIN authors a ON b.author_id = a.author_id)"""
BOOKS_WITH_AUTHORS_SQL = f"SELECT * FROM {_JOINED}"
TOP_AUTHORS_BY_REVENUE_SQL = f"""
SELECT author_id, name, CAST(sum(CAST(price AS DECIMAL(38,9))) AS DOUBLE) AS revenue
FROM {_JOINED} GROUP BY author_id, name
ORDER BY revenue DESC NULLS LAST, author_id LIMIT 5"""
BOOKS_PER_GENRE_SQL = f"SELECT genre, count(*) AS book_count FROM {_JOINED} GROUP BY genre"
AVG_PRICE_BY_AUTHOR_SQL = f"""
SELECT author_id, name, avg(price) AS avg_price FROM {_JOINED}
GROUP BY author_id, name ORDER BY avg_price DESC NULLS LAST, author_id"""
BOOKS_PUBLISHED_AFTER_SQL = f"""
SELECT * FROM {_JOINED} WHERE year(publish_date) > 2000
ORDER BY price DESC NULLS LAST, book_id"""
BOOKS_REPORT_JOB_SQL = f"""
SELECT 'top_authors_by_revenue' AS result, count(*) AS row_count FROM ({TOP_AUTHORS_BY_REVENUE_SQL})
UNION ALL SELECT 'books_per_genre', count(*) FROM ({BOOKS_PER_GENRE_SQL})
UNION ALL SELECT 'avg_price_by_author', count(*) FROM ({AVG_PRICE_BY_AUTHOR_SQL})
UNION ALL SELECT 'books_published_after', count(*) FROM ({BOOKS_PUBLISHED_AFTER_SQL})"""
