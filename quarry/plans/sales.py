"""Entry points for the sales queries and the sales report job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import sales as ops
from quarry.operators.forecast import demand_forecast, forecast_errors
from quarry.plans.outputs import write_outputs
from quarry.session import fresh_path
from quarry.sources.tables import read_table


def _sales(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "product_sales")


def sales_lines(spark: SparkSession, root: str) -> DataFrame:
    return ops.sales_lines(_sales(spark, root))


def sales_by_product(spark: SparkSession, root: str) -> DataFrame:
    return ops.sales_by_product(_sales(spark, root))


def sales_by_date(spark: SparkSession, root: str) -> DataFrame:
    return ops.sales_by_date(_sales(spark, root))


def best_product_and_day(spark: SparkSession, root: str) -> DataFrame:
    return ops.best_product_and_day(_sales(spark, root))


def sales_by_month(spark: SparkSession, root: str) -> DataFrame:
    return ops.sales_by_month(_sales(spark, root))


def unify_product_names(spark: SparkSession, root: str) -> DataFrame:
    return ops.unify_product_names(_sales(spark, root))


def product_demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Forecasts the units of every product for the next four weeks, and for the last four from the sales
    before them. Writes the forecasts and, beside them, their error and that of repeating the four
    weeks before; returns the forecasts as written."""
    folder = fresh_path(spark, "demand_forecast")
    write_outputs({"forecasts": demand_forecast(ops.unify_product_names(_sales(spark, root)), "clean_name")}, folder)
    forecasts = spark.read.parquet(f"{folder}/forecasts")
    write_outputs({"errors": forecast_errors(forecasts)}, folder)
    return forecasts.select("clean_name", "actual_quantity", "tested_quantity", "next_quantity")


def sales_report_job(spark: SparkSession, root: str) -> DataFrame:
    """The sales job: writes the line totals and the (section, key, total) report as
    named outputs and returns the report as written."""
    sales = _sales(spark, root)
    paths = write_outputs({"sales_lines": ops.sales_lines(sales),
                           "sales_report": ops.sales_report(sales)},
                          fresh_path(spark, "sales_report"))
    return spark.read.parquet(paths["sales_report"])


_TOTAL = "CAST(quantity AS BIGINT) * CAST(price AS BIGINT)"
SALES_LINES_SQL = f"SELECT product_name, quantity, price, date, {_TOTAL} AS total FROM product_sales"
SALES_BY_PRODUCT_SQL = f"""
SELECT product_name, CAST(coalesce(sum({_TOTAL}), 0) AS BIGINT) AS total
FROM product_sales WHERE product_name IS NOT NULL GROUP BY product_name"""
SALES_BY_DATE_SQL = f"""
SELECT date, CAST(coalesce(sum({_TOTAL}), 0) AS BIGINT) AS total
FROM product_sales WHERE date IS NOT NULL GROUP BY date"""
BEST_PRODUCT_AND_DAY_SQL = f"""
SELECT p.product_name AS best_product, p.total AS best_product_total,
       d.date AS best_date, d.total AS best_date_total
FROM (SELECT 1 AS one) o
LEFT JOIN (SELECT * FROM ({SALES_BY_PRODUCT_SQL}) ORDER BY total DESC, product_name LIMIT 1) p ON true
LEFT JOIN (SELECT * FROM ({SALES_BY_DATE_SQL}) ORDER BY total DESC, date LIMIT 1) d ON true"""
SALES_REPORT_JOB_SQL = f"""
SELECT 'product' AS section, product_name AS key, total FROM ({SALES_BY_PRODUCT_SQL})
UNION ALL SELECT 'date', strftime(date, '%Y-%m-%d'), total FROM ({SALES_BY_DATE_SQL})
UNION ALL SELECT 'best_product', best_product, best_product_total FROM ({BEST_PRODUCT_AND_DAY_SQL})
  WHERE best_product IS NOT NULL
UNION ALL SELECT 'best_date', strftime(best_date, '%Y-%m-%d'), best_date_total
  FROM ({BEST_PRODUCT_AND_DAY_SQL}) WHERE best_date IS NOT NULL"""
SALES_BY_MONTH_SQL = f"""
SELECT strftime(date, '%Y-%m') AS month, CAST(coalesce(sum({_TOTAL}), 0) AS BIGINT) AS total
FROM product_sales WHERE date IS NOT NULL GROUP BY 1 ORDER BY 1"""
UNIFY_PRODUCT_NAMES_SQL = r"""
WITH named AS (SELECT *, regexp_replace(product_name,
  '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g') AS spelling FROM product_sales),
chosen AS (SELECT lower(spelling) AS product, spelling AS clean_name FROM named WHERE spelling IS NOT NULL
  GROUP BY spelling QUALIFY row_number() OVER (PARTITION BY lower(spelling) ORDER BY count(*) DESC, spelling DESC) = 1)
SELECT product_name, quantity, price, date, clean_name FROM named LEFT JOIN chosen ON lower(spelling) = product"""
