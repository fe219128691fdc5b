"""Films, actors and the cast bridge: genre counts, busiest actor, budgets, casts.

The cast table is the bridge joined to both sides. Hot actors and hot films make
the bridge skewed on both join keys; the joins are left to adaptive execution, which
broadcasts a side when its measured size allows and splits skewed partitions otherwise.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import materialize

CAST_COLUMNS = ("movie_id", "title", "genre", "release_date", "budget",
                "actor_id", "name", "birth_date", "country")


def movie_cast(movies: DataFrame, movie_actors: DataFrame, actors: DataFrame) -> DataFrame:
    """One row per bridge row whose film and actor both exist."""
    return (movie_actors.join(movies, "movie_id").join(actors, "actor_id")
            .select(*CAST_COLUMNS))


def movies_per_genre(movies: DataFrame, k: int | None = None) -> DataFrame:
    """Films with a title per exact genre, largest first, then genre with null last."""
    out = (movies.groupBy("genre").agg(F.count("title").alias("num_movies"))
           .orderBy(F.desc("num_movies"), F.asc_nulls_last("genre")))
    return out if k is None else out.limit(k)


def busiest_actor(cast: DataFrame, k: int = 1) -> DataFrame:
    """The ``k`` actor names with most cast rows; namesakes merge, ties by name."""
    return (cast.groupBy("name").agg(F.count("movie_id").alias("num_movies"))
            .orderBy(F.desc("num_movies"), F.asc_nulls_last("name")).limit(k))


def avg_budget_by_genre(cast: DataFrame) -> DataFrame:
    """Mean budget per genre over cast rows: a film weighs once per cast row. The mean is
    taken over exact decimals, so it does not depend on how rows are partitioned."""
    return cast.groupBy("genre").agg(
        F.avg(F.col("budget").cast("decimal(38,9)")).cast("double").alias("avg_budget"))


def same_country_casts(cast: DataFrame, more_than: int = 1) -> DataFrame:
    """(title, country) groups with more than ``more_than`` cast rows."""
    return (cast.groupBy("title", "country")
            .agg(F.count("actor_id").alias("cnt"), F.count(F.lit(1)).alias("_rows"))
            .filter(F.col("_rows") > more_than).drop("_rows"))


def busiest_actor_from_tables(movies: DataFrame, movie_actors: DataFrame, actors: DataFrame,
                              k: int = 1) -> DataFrame:
    """``busiest_actor`` over the cast, computed with the bridge aggregated first: bridge
    rows of existing films are counted per actor before the join with actors, so a
    prolific actor is one partial row per partition and the join sees one row per actor.
    """
    per_actor = (movie_actors.filter(F.col("movie_id").isNotNull())
                 .join(movies.select("movie_id"), "movie_id", "left_semi")
                 .groupBy("actor_id").agg(F.count(F.lit(1)).alias("n")))
    named = per_actor.join(actors.select("actor_id", "name"), "actor_id")
    return (named.groupBy("name").agg(F.sum("n").cast("bigint").alias("num_movies"))
            .orderBy(F.desc("num_movies"), F.asc_nulls_last("name")).limit(k))


def avg_budget_by_genre_from_tables(movies: DataFrame, movie_actors: DataFrame,
                                    actors: DataFrame) -> DataFrame:
    """``avg_budget_by_genre`` over the cast, computed with the bridge aggregated first:
    cast rows are counted per film (for existing actors) and each film's budget weighs by
    its count, which is the mean over cast rows."""
    per_movie = (movie_actors.filter(F.col("actor_id").isNotNull())
                 .join(actors.select("actor_id"), "actor_id", "left_semi")
                 .groupBy("movie_id").agg(F.count(F.lit(1)).alias("n")))
    films = per_movie.join(movies.select("movie_id", "genre", "budget"), "movie_id")
    budget = F.col("budget").cast("decimal(24,9)")  # times a count of up to 13 digits, all 9 decimals stay
    weighted = F.sum(budget * F.col("n").cast("decimal(13,0)"))
    counted = F.sum(F.when(budget.isNotNull(), F.col("n")))
    return films.groupBy("genre").agg((weighted.cast("double") / counted).alias("avg_budget"))


def preview(df: DataFrame, n: int = 5, order_by: list[str] | None = None,
            tie_breaker: str | None = None) -> DataFrame:
    """``n`` rows for inspection: any rows, or the first ``n`` in the given order with
    nulls last and ``tie_breaker`` deciding ties. Planned as a top-k, not a full sort."""
    if not order_by:
        return df.limit(n)
    keys = [F.asc_nulls_last(c) for c in order_by]
    if tie_breaker:
        keys.append(F.asc_nulls_last(tie_breaker))
    return df.orderBy(*keys).limit(n)


def movies_report(cast: DataFrame, movies: DataFrame) -> dict[str, DataFrame]:
    """The four film results, by name, over a prepared cast table."""
    return {
        "movies_per_genre": movies_per_genre(movies),
        "busiest_actor": busiest_actor(cast, 1),
        "avg_budget_by_genre": avg_budget_by_genre(cast),
        "same_country_casts": same_country_casts(cast, 1),
    }


def actor_separation(cast: DataFrame, actors: DataFrame) -> DataFrame:
    """(actor_id, name, degrees): over how many shared films each actor of ``cast`` is linked
    to the one with the most films (ties: the smallest id); null where no chain leads there.

    The search goes outwards a film at a time. A film is looked at once, when the search
    first reaches it, and its bridge rows leave the table then, so all steps together read
    little more than the bridge. Each step is kept in the shared checkpoint folder."""
    bridge = materialize(cast.select("movie_id", "actor_id").distinct())
    front = materialize(bridge.groupBy("actor_id").agg(F.count(F.lit(1)).alias("films"))
                        .orderBy(F.desc("films"), "actor_id").limit(1).select("actor_id"))
    steps = [front.withColumn("degrees", F.lit(0))]
    rest = bridge
    while not front.isEmpty():
        films = materialize(rest.join(front, "actor_id", "left_semi").select("movie_id").distinct())
        front = materialize(rest.join(films, "movie_id", "left_semi").select("actor_id").distinct()
                            .join(front, "actor_id", "left_anti"))
        rest = materialize(rest.join(films, "movie_id", "left_anti"))
        steps.append(front.withColumn("degrees", F.lit(len(steps))))
    reached = reduce(DataFrame.unionByName, steps)
    return (bridge.select("actor_id").distinct().join(actors.select("actor_id", "name"), "actor_id")
            .join(reached, "actor_id", "left").select("actor_id", "name", "degrees"))
