"""Books and authors: revenue, genre counts, mean prices and recent titles.

All results are defined over ``books_with_authors`` (the inner join on author_id), but
the aggregates are computed before the join where that gives the same answer: books are
summed per author first, so the join sees one row per author instead of one per book,
and a few prolific authors cannot skew the join. Prices are summed as exact decimals so
rankings do not depend on the order in which partitions are added.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import materialize

BOOK_COLUMNS = ("author_id", "book_id", "title", "genre", "price", "publish_date", "name")
EXACT_MONEY = "decimal(38,9)"


def books_with_authors(books: DataFrame, authors: DataFrame) -> DataFrame:
    """Each book with its author's name, keeping one author_id; unmatched rows drop."""
    return books.join(authors, "author_id", "inner").select(*BOOK_COLUMNS)


def _known(books: DataFrame) -> DataFrame:
    return books.filter(F.col("author_id").isNotNull())


def author_price_totals(books: DataFrame, authors: DataFrame) -> DataFrame:
    """(author_id, name, price_sum, price_count) for every author with a book: the exact
    sum and the number of non-null prices, summed per author before the join."""
    per_author = _known(books).groupBy("author_id").agg(
        F.sum(F.col("price").cast(EXACT_MONEY)).alias("price_sum"),
        F.count("price").alias("price_count"))
    return per_author.join(authors.select("author_id", "name"), "author_id")


def rank_by_revenue(totals: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` largest revenues of ``author_price_totals``; all-null last, ties by id."""
    return (totals.select("author_id", "name", F.col("price_sum").cast("double").alias("revenue"))
            .orderBy(F.desc_nulls_last("revenue"), F.asc("author_id")).limit(k))


def rank_by_mean_price(totals: DataFrame) -> DataFrame:
    """Mean price per author of ``author_price_totals``, highest first, then by id."""
    avg = F.when(F.col("price_count") > 0, F.col("price_sum").cast("double") / F.col("price_count"))
    return (totals.select("author_id", "name", avg.alias("avg_price"))
            .orderBy(F.desc_nulls_last("avg_price"), F.asc("author_id")))


def top_authors_by_revenue(books: DataFrame, authors: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` authors with the largest sum of book prices, with their names.

    An author whose prices are all null has a null revenue and ranks last; ties go to
    the smaller author_id.
    """
    return rank_by_revenue(author_price_totals(books, authors), k)


def avg_price_by_author(books: DataFrame, authors: DataFrame) -> DataFrame:
    """Mean price per author with a book, highest first, then by author_id."""
    return rank_by_mean_price(author_price_totals(books, authors))


def books_per_genre(books: DataFrame, authors: DataFrame) -> DataFrame:
    """Books per exact genre among books whose author exists; null genre is a group.

    Books are first counted per (author, genre), then kept only for known authors with a
    semi join, then summed per genre.
    """
    per_pair = _known(books).groupBy("author_id", "genre").agg(F.count(F.lit(1)).alias("n"))
    known = per_pair.join(authors.select("author_id"), "author_id", "left_semi")
    return known.groupBy("genre").agg(F.sum("n").cast("bigint").alias("book_count"))


def books_published_after(books: DataFrame, authors: DataFrame, year: int = 2000) -> DataFrame:
    """Books of known authors published in a year after ``year``, dearest first.

    The year test is a range on the raw date, so it reaches the Parquet scan.
    """
    recent = books.filter(F.col("publish_date") >= F.make_date(F.lit(year + 1), F.lit(1), F.lit(1)))
    return (books_with_authors(recent, authors)
            .orderBy(F.desc_nulls_last("price"), F.asc("book_id")))


def books_report(books: DataFrame, authors: DataFrame, year: int = 2000, k: int = 5) -> dict[str, DataFrame]:
    """The four book results, by name. The per-author totals (one row per author) are
    materialized once and feed both author rankings."""
    totals = materialize(author_price_totals(books, authors))
    return {
        "top_authors_by_revenue": rank_by_revenue(totals, k),
        "books_per_genre": books_per_genre(books, authors),
        "avg_price_by_author": rank_by_mean_price(totals),
        "books_published_after": books_published_after(books, authors, year),
    }
