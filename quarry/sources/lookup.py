"""Lookup lists: one value per line of a text file, repeats kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.index import dense_index
from quarry.functions.text import strip_white_space

NAMES_FILE = "names.txt"
CITIES_FILE = "cities.txt"


def read_lookup(lines: DataFrame) -> DataFrame:
    """(file, idx, value) for lookup lines given as (file, line): value is the line
    without leading and trailing Unicode white space, and idx is a dense 0-based index
    within each file. Empty lines give '' and repeated lines stay separate rows.

    Indexes follow the sorted values, so the same lines get the same indexes however the
    input is partitioned (equal values are interchangeable). The sort is a range
    partitioned shuffle, never one task per file, and its key ends with each line's scan
    position so that many copies of one value still spread over several partitions.
    """
    values = lines.select("file", strip_white_space("line").alias("value"),
                          F.monotonically_increasing_id().alias("_pos"))
    ordered = values.orderBy("file", "value", "_pos").drop("_pos")
    return dense_index(ordered, ["file"], "idx").select("file", "idx", "value")


def read_lookup_files(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Reads plain UTF-8 text files as lookup lines, named by the keys of ``paths``."""
    parts = [spark.read.text(path).select(F.lit(name).alias("file"), F.col("value").alias("line"))
             for name, path in paths.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def lookup_list(lookup: DataFrame, file: str) -> DataFrame:
    """(idx, value) of one file of ``read_lookup`` output."""
    return lookup.filter(F.col("file") == file).select("idx", "value")
