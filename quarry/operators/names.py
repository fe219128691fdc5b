"""Names that differ by a slip of the pen."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import strip_white_space
from quarry.session import materialize

KEY_LENGTH = 40  # characters of a key; only the beginning of longer names is varied


def similar_names(people: DataFrame, name: str = "name", max_edits: int = 2) -> DataFrame:
    """(name_a, name_b, edits, rows_a, rows_b): every pair of different names that ``max_edits`` inserted,
    deleted or replaced characters turn into each other, with the number of rows that have each.

    Names are compared in lower case and without white space around them; null names take no part.
    Two such names become equal when up to ``max_edits`` characters are deleted from each. So each name is
    filed under what remains after such deletions, and only names filed together are compared."""
    names = materialize(people.filter(F.col(name).isNotNull()).groupBy(F.lower(strip_white_space(name)).alias("name"))
                        .agg(F.count(F.lit(1)).alias("rows")))
    keys = names.select("name", "rows", F.left("name", F.lit(KEY_LENGTH + max_edits)).alias("key"))
    for _ in range(max_edits):
        keys = keys.select("name", "rows", "key", F.explode(F.sequence(F.lit(0), F.length("key"))).alias("at")).select(
            "name", "rows", F.when(F.col("at") == 0, F.col("key")).otherwise(F.concat(
                F.left("key", F.col("at") - 1), F.substring("key", F.col("at") + 1, F.length("key")))).alias("key"))
    filed = materialize(keys.select("name", "rows", F.xxhash64(F.left("key", F.lit(KEY_LENGTH))).alias("key")).distinct())
    a, b = (filed.select("key", F.col("name").alias(f"name_{side}"), F.col("rows").alias(f"rows_{side}")) for side in "ab")
    # A name has hundreds of keys, which the optimizer does not foresee: it would broadcast them all.
    pairs = a.hint("merge").join(b, "key").filter("name_a < name_b").drop("key").distinct()
    edits = F.levenshtein("name_a", "name_b", max_edits)
    return pairs.withColumn("edits", edits).filter(F.col("edits").between(1, max_edits)).select(
        "name_a", "name_b", "edits", "rows_a", "rows_b")
