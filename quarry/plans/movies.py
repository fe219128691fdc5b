"""Entry points for the film queries and the films report job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import costars
from quarry.operators import movies as ops
from quarry.plans.outputs import row_counts, write_outputs
from quarry.plans.sql import sql_over_views
from quarry.session import fresh_path
from quarry.sources.tables import read_table


def _cast(spark: SparkSession, root: str) -> DataFrame:
    return ops.movie_cast(read_table(spark, root, "movies"), read_table(spark, root, "movie_actors"),
                          read_table(spark, root, "actors"))


def movie_cast(spark: SparkSession, root: str) -> DataFrame:
    return _cast(spark, root)


def movies_per_genre(spark: SparkSession, root: str, k: int | None = None) -> DataFrame:
    return ops.movies_per_genre(read_table(spark, root, "movies"), k)


def _tables(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (read_table(spark, root, "movies"), read_table(spark, root, "movie_actors"),
            read_table(spark, root, "actors"))


def busiest_actor(spark: SparkSession, root: str, k: int = 1) -> DataFrame:
    return ops.busiest_actor_from_tables(*_tables(spark, root), k=k)


def avg_budget_by_genre(spark: SparkSession, root: str) -> DataFrame:
    return ops.avg_budget_by_genre_from_tables(*_tables(spark, root))


def same_country_casts(spark: SparkSession, root: str, more_than: int = 1) -> DataFrame:
    return ops.same_country_casts(_cast(spark, root), more_than)


def preview_rows(spark: SparkSession, root: str, n: int = 5,
                 order_by: list[str] | None = None) -> DataFrame:
    return ops.preview(read_table(spark, root, "movies"), n, order_by, tie_breaker="movie_id")


def actor_separation(spark: SparkSession, root: str) -> DataFrame:
    return ops.actor_separation(_cast(spark, root), read_table(spark, root, "actors"))


def frequent_costars(spark: SparkSession, root: str, min_films: int = 3) -> DataFrame:
    """Pairs of actors who played together in at least three films, for casting and recommendations."""
    return costars.frequent_costars(read_table(spark, root, "movie_actors"), min_films)


def top_films_by_genre(spark: SparkSession, root: str) -> DataFrame:
    """The three dearest films of every genre and the size of their cast, in SQL over the
    film tables and the cast table by name."""
    names = ("movies", "movie_actors", "actors")
    tables = dict(zip(names, _tables(spark, root))) | {"movie_cast": _cast(spark, root)}
    return sql_over_views(spark, tables, TOP_FILMS_BY_GENRE)


# The limit on the row number reaches the sort, which keeps three films per genre and task.
TOP_FILMS_BY_GENRE = """
WITH placed AS (SELECT genre, movie_id, title, budget,
    row_number() OVER (PARTITION BY genre ORDER BY budget DESC, movie_id) AS place
  FROM movies WHERE budget IS NOT NULL),
top AS (SELECT * FROM placed WHERE place <= 3)
SELECT top.genre, CAST(top.place AS INT) AS place, top.movie_id, top.title, top.budget,
  count(DISTINCT movie_cast.actor_id) AS cast_size
FROM top LEFT JOIN movie_cast ON movie_cast.movie_id = top.movie_id
GROUP BY top.genre, top.place, top.movie_id, top.title, top.budget"""


def movies_report_job(spark: SparkSession, root: str) -> DataFrame:
    """The films job: builds the cast table once as a written table (so the three cast
    results neither repeat the joins nor depend on executors that may be lost), exposes
    it to SQL as ``movie_cast``, writes the four results and returns their row counts."""
    folder = fresh_path(spark, "movies_report")
    _cast(spark, root).write.mode("overwrite").parquet(f"{folder}/_cast")
    cast = sql_over_views(spark, {"movie_cast": spark.read.parquet(f"{folder}/_cast")},
                          "SELECT * FROM movie_cast")
    results = ops.movies_report(cast, read_table(spark, root, "movies"))
    return row_counts(spark, write_outputs(results, folder))


MOVIE_CAST_SQL = """
SELECT m.movie_id, m.title, m.genre, m.release_date, m.budget,
       a.actor_id, a.name, a.birth_date, a.country
FROM movie_actors ma JOIN movies m ON ma.movie_id = m.movie_id
JOIN actors a ON ma.actor_id = a.actor_id"""
MOVIES_PER_GENRE_SQL = """
SELECT genre, count(title) AS num_movies FROM movies GROUP BY genre
ORDER BY num_movies DESC, genre NULLS LAST"""
BUSIEST_ACTOR_SQL = f"""
SELECT name, count(movie_id) AS num_movies FROM ({MOVIE_CAST_SQL}) GROUP BY name
ORDER BY num_movies DESC, name NULLS LAST LIMIT 1"""
AVG_BUDGET_BY_GENRE_SQL = f"""
SELECT genre, avg(budget) AS avg_budget FROM ({MOVIE_CAST_SQL}) GROUP BY genre"""
SAME_COUNTRY_CASTS_SQL = f"""
SELECT title, country, count(actor_id) AS cnt FROM ({MOVIE_CAST_SQL})
GROUP BY title, country HAVING count(*) > 1"""
FREQUENT_COSTARS_SQL = """
WITH entries AS (SELECT DISTINCT movie_id, actor_id FROM movie_actors WHERE movie_id IS NOT NULL)
SELECT a.actor_id AS actor_a, b.actor_id AS actor_b, count(*) AS films
FROM entries a JOIN entries b ON a.movie_id = b.movie_id AND a.actor_id < b.actor_id
GROUP BY 1, 2 HAVING count(*) >= 3"""
MOVIES_REPORT_JOB_SQL = f"""
SELECT 'movies_per_genre' AS result, count(*) AS row_count FROM ({MOVIES_PER_GENRE_SQL})
UNION ALL SELECT 'busiest_actor', count(*) FROM ({BUSIEST_ACTOR_SQL})
UNION ALL SELECT 'avg_budget_by_genre', count(*) FROM ({AVG_BUDGET_BY_GENRE_SQL})
UNION ALL SELECT 'same_country_casts', count(*) FROM ({SAME_COUNTRY_CASTS_SQL})"""
TOP_FILMS_BY_GENRE_SQL = f"""
SELECT m.genre, CAST((SELECT count(*) FROM movies o WHERE o.genre IS NOT DISTINCT FROM m.genre
    AND (o.budget > m.budget OR (o.budget = m.budget AND o.movie_id <= m.movie_id))) AS INTEGER) AS place,
  m.movie_id, m.title, m.budget,
  (SELECT count(DISTINCT c.actor_id) FROM ({MOVIE_CAST_SQL}) c WHERE c.movie_id = m.movie_id) AS cast_size
FROM movies m WHERE m.budget IS NOT NULL AND place <= 3"""
