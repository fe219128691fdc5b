"""Shop sales: line totals, revenue per product and per day, best product and day.

A sale line is (product_name, quantity, price, date) with ``price`` the unit price.
Totals are 64-bit integers; a null factor gives a null total, which sums skip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import strip_white_space
from quarry.session import materialize


def line_total() -> F.Column:
    return F.col("quantity").cast("bigint") * F.col("price").cast("bigint")


def sales_lines(sales: DataFrame) -> DataFrame:
    """Every sale line with ``total = quantity * price``."""
    return sales.withColumn("total", line_total())


def _revenue(sales: DataFrame, key: str) -> DataFrame:
    return (sales.filter(F.col(key).isNotNull()).groupBy(key)
            .agg(F.coalesce(F.sum(line_total()), F.lit(0)).cast("bigint").alias("total")))


def sales_by_product(sales: DataFrame) -> DataFrame:
    """Revenue per exact product name; null names are dropped, all-null totals give 0."""
    return _revenue(sales, "product_name")


def sales_by_date(sales: DataFrame) -> DataFrame:
    """Revenue per sale date; null dates are dropped, all-null totals give 0."""
    return _revenue(sales, "date")


def revenue_by_product_and_date(sales: DataFrame) -> DataFrame:
    """Both revenue tables from one scan and one shuffle, with grouping sets.

    Returns ``kind`` ('product' or 'date'), ``product_name``, ``date`` and ``total``;
    null keys are dropped.
    """
    grouped = (sales.groupingSets([["product_name"], ["date"]], "product_name", "date")
               .agg(F.coalesce(F.sum(line_total()), F.lit(0)).cast("bigint").alias("total"),
                    F.grouping_id().alias("_gid")))
    # grouping_id has bit 1 set when product_name is rolled up, bit 0 for date.
    kind = F.when(F.col("_gid") == 1, F.lit("product")).otherwise(F.lit("date"))
    keyed = grouped.withColumn("kind", kind)
    return keyed.filter(
        ((F.col("kind") == "product") & F.col("product_name").isNotNull())
        | ((F.col("kind") == "date") & F.col("date").isNotNull())
    ).select("kind", "product_name", "date", "total")


def best_of(revenue: DataFrame) -> DataFrame:
    """One row with the best product and the best date of ``revenue_by_product_and_date``.

    The best key has the largest total; ties go to the smallest name and the earliest
    date. ``min`` over (-total, key) picks it in a single global aggregate, and a side
    with no keys gives nulls.
    """
    prod = F.min(F.when(F.col("kind") == "product",
                        F.struct((-F.col("total")).alias("neg"), F.col("product_name").alias("key"))))
    day = F.min(F.when(F.col("kind") == "date",
                       F.struct((-F.col("total")).alias("neg"), F.col("date").alias("key"))))
    best = revenue.agg(prod.alias("p"), day.alias("d"))
    return best.select(
        F.col("p.key").alias("best_product"), (-F.col("p.neg")).alias("best_product_total"),
        F.col("d.key").alias("best_date"), (-F.col("d.neg")).alias("best_date_total"))


def best_product_and_day(sales: DataFrame) -> DataFrame:
    """One row: the product and, independently, the day with the largest revenue."""
    return best_of(revenue_by_product_and_date(sales))


def sales_report(sales: DataFrame) -> DataFrame:
    """The whole sales report as (section, key, total) rows.

    Sections: 'product' per name, 'date' per yyyy-MM-dd, and one row each for
    'best_product' and 'best_date'. Both revenue tables come from one grouping-sets
    aggregate, materialized once (one row per product and per day) so that the detail
    and best rows do not each scan the sales again.
    """
    revenue = materialize(revenue_by_product_and_date(sales))
    detail = revenue.select(
        F.col("kind").alias("section"),
        F.when(F.col("kind") == "product", F.col("product_name"))
        .otherwise(F.date_format("date", "yyyy-MM-dd")).alias("key"),
        "total")
    best = best_of(revenue)
    best_rows = best.select(
        F.inline(F.array(
            F.struct(F.lit("best_product").alias("section"), F.col("best_product").alias("key"),
                     F.col("best_product_total").alias("total")),
            F.struct(F.lit("best_date").alias("section"),
                     F.date_format("best_date", "yyyy-MM-dd").alias("key"),
                     F.col("best_date_total").alias("total")))))
    return detail.unionByName(best_rows.filter(F.col("key").isNotNull()))


def sales_by_month(sales: DataFrame) -> DataFrame:
    """Revenue per calendar month as 'yyyy-MM'; null dates are dropped, all-null totals
    give 0. Months without sales do not appear."""
    return (sales.filter(F.col("date").isNotNull())
            .groupBy(F.date_format("date", "yyyy-MM").alias("month"))
            .agg(F.coalesce(F.sum(line_total()), F.lit(0)).cast("bigint").alias("total"))
            .orderBy("month"))


def unify_product_names(sales: DataFrame) -> DataFrame:
    """Adds ``clean_name``: one spelling for all names that differ only in case or in white
    space around them. It is the trimmed spelling found on most rows, ties going to the
    greatest; a null name stays null. Spellings are counted before anything is joined."""
    trimmed = strip_white_space("product_name")
    spellings = (sales.filter(F.col("product_name").isNotNull()).groupBy(trimmed.alias("spelling"))
                 .agg(F.count(F.lit(1)).alias("found")))
    chosen = (spellings.groupBy(F.lower("spelling").alias("_product"))
              .agg(F.max(F.struct("found", "spelling"))["spelling"].alias("clean_name")))
    return (sales.withColumn("_product", F.lower(trimmed)).join(chosen, "_product", "left")
            .select(*sales.columns, "clean_name"))
