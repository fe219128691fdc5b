"""Entry points over whole tables: row counts and the CSV round trip."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import fresh_path
from quarry.sources.csv import read_csv, write_csv
from quarry.sources.tables import DOMAIN_TABLES, SCHEMAS, read_table

REQUEST_COLUMNS = ["ip", "ts", "method", "url", "response_code", "response_size"]


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, row_count) for each named table. Counting Parquet reads only the
    footers, so this does not scan the data."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("table_name"), "row_count") for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    return row_counts({name: read_table(spark, root, name) for name in DOMAIN_TABLES})


def csv_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Replaces a CSV folder with the request records (header, fixed column order) and
    reads it back with the table's schema."""
    path = fresh_path(spark, "csv_round_trip", "web_requests")
    write_csv(read_table(spark, root, "web_requests"), path, REQUEST_COLUMNS)
    return read_csv(spark, path, SCHEMAS["web_requests"])


TABLE_ROW_COUNTS_SQL = "\nUNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {name}" for name in DOMAIN_TABLES)
CSV_ROUND_TRIP_SQL = "SELECT ip, ts, method, url, response_code, response_size FROM web_requests"
