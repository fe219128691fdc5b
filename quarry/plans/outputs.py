"""Named outputs of multi-result jobs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_outputs(results: dict[str, DataFrame], folder: str) -> dict[str, str]:
    """Writes each result to ``<folder>/<name>`` as Parquet, replacing earlier output."""
    paths = {}
    for name, df in results.items():
        path = f"{folder}/{name}"
        df.write.mode("overwrite").parquet(path)
        paths[name] = path
    return paths


def row_counts(spark: SparkSession, paths: dict[str, str], column: str = "result") -> DataFrame:
    """(result, row_count) for written outputs; counts come from Parquet footers."""
    parts = [spark.read.parquet(path).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias(column), "row_count") for name, path in paths.items()]
    return reduce(DataFrame.unionByName, parts)
