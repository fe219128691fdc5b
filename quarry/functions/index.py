"""Dense 0-based row indexes without collecting data or sorting a whole group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import materialize


def dense_index(df: DataFrame, by: list[str], name: str = "idx") -> DataFrame:
    """Adds ``name``: 0..c-1 within each group of ``by``, every row once, in the order of ``df``.

    The rows are written to the shared folder once, with the partition and the place they have
    there. Sizes and places both come from that copy, so they agree whatever Spark recomputes.
    Rows are numbered inside each (group, partition) slice, and each slice is shifted by the
    sizes of those before it."""
    keyed = materialize(df.select("*", F.spark_partition_id().alias("_part"),
                                  F.monotonically_increasing_id().alias("_pos")))
    slice_key = [*by, "_part"]
    numbered = keyed.withColumn(
        "_within", F.row_number().over(Window.partitionBy(*slice_key).orderBy("_pos")) - 1)
    before = Window.partitionBy(*by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (keyed.groupBy(*slice_key).agg(F.count(F.lit(1)).alias("_size"))
               .select(*slice_key, F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset")))
    return numbered.join(offsets, slice_key).select(
        *df.columns, (F.col("_offset") + F.col("_within")).cast("bigint").alias(name))
