"""Actors who keep playing together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import materialize


def frequent_costars(cast: DataFrame, min_films: int = 3) -> DataFrame:
    """(actor_a, actor_b, films): every pair of actors with at least ``min_films`` films in common, the
    smaller id first. Repeated cast entries count once; entries without a film or actor take no part.

    Each actor's films are put in order, those with the smallest cast first. Two actors with that many
    common films also share one that isn't among the last ``min_films - 1`` of either, so only those films
    bring actors together, and films in which everybody plays hardly ever do. The films of a pair are
    then counted from the actor who has fewer."""
    entries = cast.select("movie_id", "actor_id").dropna().distinct()
    sizes = entries.groupBy("movie_id").agg(F.count(F.lit(1)).alias("actors"))
    films = F.count(F.lit(1)).over(Window.partitionBy("actor_id"))
    place = F.row_number().over(Window.partitionBy("actor_id").orderBy("actors", "movie_id"))
    placed = materialize(entries.join(sizes, "movie_id").withColumns({"films": films, "place": place})
                         .filter(F.col("films") >= min_films))
    telling = placed.filter(F.col("place") <= F.col("films") - min_films + 1).select(
        "movie_id", F.struct("films", "actor_id").alias("actor"))
    pairs = (telling.withColumnRenamed("actor", "few").join(telling.withColumnRenamed("actor", "many"), "movie_id")
             .filter("few < many").select(F.col("few.actor_id").alias("few"), F.col("many.actor_id").alias("many")).distinct())
    played = placed.select("movie_id", "actor_id")
    common = (pairs.join(played.withColumnRenamed("actor_id", "few"), "few")
              .join(played.withColumnRenamed("actor_id", "many"), ["many", "movie_id"]))
    return (common.groupBy(F.least("few", "many").alias("actor_a"), F.greatest("few", "many").alias("actor_b"))
            .agg(F.count(F.lit(1)).alias("films")).filter(F.col("films") >= min_films))
