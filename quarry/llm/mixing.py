"""Mixing sources to target weights by weighted sampling without replacement.

Every document gets an exponential key scaled by its quality weight (Efraimidis and
Spirakis); a source's documents in key order are a weighted random order. A source whose
target exceeds its size first gives complete epochs, then the rest of the target is filled
from the front of that order. Everything is a DataFrame expression.

The order is never sorted as a whole: sizes are summed per source and slice of the key
range, the running sum over slices finds the slice in which the budget ends, and only that
slice is sorted. What remains is one threshold per source, so the full documents are read
once more and filtered in place, without a shuffle of their texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.batches import WORD, stored

SLICES = 4096
_ALL = (Window.unboundedPreceding, Window.unboundedFollowing)
_BEFORE = (Window.unboundedPreceding, -1)


def word_count(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def text_quality(text: str = "text") -> Column:
    """A weight from 0.05 to 1: the share of characters that are not markup symbols or
    digits. Null and empty texts weigh 0.05."""
    plain = F.length(F.translate(text, "#*$%&|<>0123456789", ""))
    return F.greatest(F.coalesce(F.try_divide(plain, F.length(text)), F.lit(0.0)), F.lit(0.05))


def source_targets(sizes: DataFrame, weights: tuple[int, ...], cap: float) -> DataFrame:
    """Adds ``target`` to (source, source_size): the total size shared by ``weights``, which
    go to the sources in code-point order, null last, and repeat. No target exceeds ``cap``
    times its source; what is above is shared again by weight.

    The common rate per unit of weight is found in one pass over the sources ordered by the
    rate at which each reaches its cap."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weight = F.element_at(F.array(*map(F.lit, weights)), (place - 1) % len(weights) + 1)
    limit = F.col("source_size") * F.lit(float(cap))
    full = Window.orderBy("full_at", "weight", F.col("source").asc_nulls_last())
    left = F.sum("source_size").over(Window.rowsBetween(*_ALL)) - F.coalesce(
        F.sum("limit").over(full.rowsBetween(*_BEFORE)), F.lit(0.0))
    open_weight = F.sum("weight").over(full.rowsBetween(0, Window.unboundedFollowing))
    rates = (sizes.withColumn("weight", weight).withColumn("limit", limit)
             .withColumn("full_at", F.col("limit") / F.col("weight"))
             .withColumn("rate", left / open_weight).withColumn("at", F.row_number().over(full)))
    rate = F.min(F.when(F.col("rate") <= F.col("full_at"), F.struct("at", "rate"))).over(Window.rowsBetween(*_ALL))
    return (rates.withColumn("common", rate["rate"])
            .select("source", "source_size", "mean_quality",
                    F.least("limit", F.coalesce(F.col("common") * F.col("weight"), "limit")).alias("target")))


def mix(docs: DataFrame, size: Column, quality: Column, source: str = "source", key: str = "doc_id",
        weights: tuple[int, ...] = (5, 2, 1), cap: float = 3, seed: int = 17) -> DataFrame:
    """Every row of ``docs`` with ``size``, ``source_size``, ``target`` (both of its source),
    ``copies`` (how often the mix takes it) and ``taken`` (``size`` times ``copies``); columns
    of ``docs`` with these names are replaced.

    The taken sizes of a source differ from its target by at most half a document. Draws
    depend on ``seed`` and the key alone, so reruns agree; rows with equal keys are told apart
    by size and, if that is equal too, share their fate. Null sources form one source. Rows of
    size 0 are taken with the epochs only. An empty table gives an empty result."""
    names = [c for c in docs.columns if c not in ("size", "source_size", "target", "copies", "taken")]
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(key)), 11) + 0.5) / float(1 << 53)
    draw = -F.log(uniform) / quality
    order = F.struct(draw.alias("draw"), F.col(key).alias("id"), size.alias("size"))
    thin = stored(docs.select(F.col(source).alias("source"), order.alias("order"), quality.alias("quality")))

    sizes = thin.groupBy("source").agg(F.sum("order.size").alias("source_size"), F.avg("quality").alias("mean_quality"))
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = stored(source_targets(sizes, weights, cap).withColumn("epochs", epochs)
                       .withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size")))

    slice_ = F.floor((1 - F.exp(-F.col("order.draw") * F.col("mean_quality"))) * SLICES)
    placed = (thin.join(plan.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
              .select("source", "order", "rest", slice_.alias("slice")))
    totals = placed.groupBy("source", "slice").agg(F.sum("order.size").alias("total"), F.first("rest").alias("rest"))
    before = F.coalesce(F.sum("total").over(Window.partitionBy("source").orderBy("slice").rowsBetween(*_BEFORE)), F.lit(0))
    last = (totals.withColumn("before", before).filter("before < rest AND before + total >= rest")
            .groupBy("source").agg(F.min(F.struct("slice", "before")).alias("last")))
    running = F.sum("order.size").over(Window.partitionBy("source").orderBy("order").rowsBetween(Window.unboundedPreceding, 0))
    ends = (placed.join(last.withColumnRenamed("source", "of"),
                        F.col("source").eqNullSafe(F.col("of")) & (F.col("slice") == F.col("last.slice")))
            .withColumn("end", F.col("last.before") + running)
            .groupBy("source").agg(
                F.max(F.when(F.col("end") - F.col("order.size") / 2 <= F.col("rest"), F.col("order"))).alias("upto"),
                F.min("order").alias("first")))
    bounds = plan.join(ends.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")), "left").select(
        F.col("source").alias("_of"), F.col("source_size").alias("_source_size"), F.col("target").alias("_target"),
        F.col("epochs").alias("_epochs"), F.col("upto").alias("_upto"), F.col("first").alias("_first"))

    chosen = F.coalesce(order <= F.col("_upto"), order < F.col("_first"), F.lit(False))
    copies = (F.col("_epochs") + F.when((F.col("_size") > 0) & chosen, 1).otherwise(0)).cast("int")
    return (docs.withColumn("_size", size).join(stored(bounds), F.col(source).eqNullSafe(F.col("_of")))
            .select(*names, F.col("_size").alias("size"), F.col("_source_size").alias("source_size"),
                    F.col("_target").alias("target"), copies.alias("copies"),
                    (F.col("_size") * copies).alias("taken")))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words the training mix takes of every document."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "source", "text")
    return mix(docs, word_count(), text_quality()).select("doc_id", "size", "source_size", "target", "taken", "copies")
