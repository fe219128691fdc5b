"""The domain tables and their explicit schemas.

Every reader passes a schema, so nothing is inferred and a changed file fails loudly
instead of silently changing types. Tables are stored one Parquet dataset per name below
a root folder: ``<root>/<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions
from pyspark.sql import types as T

S, L, I, D, F, TS = (T.StringType(), T.LongType(), T.IntegerType(), T.DateType(),
                     T.DoubleType(), T.TimestampNTZType())


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


WEB_REQUESTS = _schema(("ip", S), ("ts", TS), ("method", S), ("url", S),
                       ("response_code", I), ("response_size", I))
ACCESS_LINES = _schema(("line", S))
PRODUCT_SALES = _schema(("product_name", S), ("quantity", I), ("price", I), ("date", D))
AUTHORS = _schema(("author_id", L), ("name", S))
BOOKS = _schema(("book_id", L), ("author_id", L), ("title", S), ("genre", S), ("price", F),
                ("publish_date", D))
MOVIES = _schema(("movie_id", L), ("title", S), ("genre", S), ("release_date", D), ("budget", F))
ACTORS = _schema(("actor_id", L), ("name", S), ("birth_date", D), ("country", S))
MOVIE_ACTORS = _schema(("movie_id", L), ("actor_id", L))
WEATHER_READINGS = _schema(("station_id", S), ("date", D), ("temperature", F), ("precipitation", F))
USER_CELLS = ("id", "name", "email", "city", "age", "salary", "registration_date")
USER_ROWS = _schema(("file_name", S), *[(c, S) for c in USER_CELLS])
LOOKUP_LINES = _schema(("file", S), ("line", S))
INSERT_ROWS = _schema(("target", S), ("id", S), ("name", S), ("score", S))

SCHEMAS: dict[str, T.StructType] = {
    "web_requests": WEB_REQUESTS,
    "access_lines": ACCESS_LINES,
    "product_sales": PRODUCT_SALES,
    "authors": AUTHORS,
    "books": BOOKS,
    "movies": MOVIES,
    "actors": ACTORS,
    "movie_actors": MOVIE_ACTORS,
    "weather_readings": WEATHER_READINGS,
    "user_rows": USER_ROWS,
    "lookup_lines": LOOKUP_LINES,
    "insert_rows": INSERT_ROWS,
}

# Shared tables that some jobs read besides the domain tables.
SCHEMAS["documents"] = _schema(("doc_id", L), ("text", S), ("lang", S), ("source", S),
                               ("n_chars", L))

DOMAIN_TABLES = ("web_requests", "access_lines", "product_sales", "authors", "books", "movies",
                 "actors", "movie_actors", "weather_readings", "user_rows", "lookup_lines",
                 "insert_rows")


COPIES_PER_PIECE = 10_000


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Reads table ``name`` below ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def with_row_id(df: DataFrame, column: str = "row_id") -> DataFrame:
    """Adds a text identity for each row that depends on the rows alone, not on the files or
    partitions they are in: the row's cells and the number of the copy among equal rows.

    Seeded draws key on it, so repeated rows still get independent picks. Equal rows are
    counted and then written out again, which combines them before the shuffle. A row with very
    many copies is dealt out in pieces of ``COPIES_PER_PIECE``, so that no task writes them all."""
    f = functions
    cells = [f.coalesce(f.col(c).cast("string"), f.lit("<null>")) for c in df.columns]
    copies = df.groupBy(*df.columns).agg(f.count(f.lit(1)).alias("_copies"))
    pieces = copies.select("*", f.explode(f.sequence(f.lit(1), "_copies", f.lit(COPIES_PER_PIECE).cast("bigint"))).alias("_first"))
    last = f.least("_copies", f.col("_first") + COPIES_PER_PIECE - 1)
    return (pieces.hint("rebalance").select(*df.columns, f.explode(f.sequence(f.col("_first"), last)).alias("_copy"))
            .select(*df.columns, f.concat_ws("|", *cells, f.col("_copy").cast("string")).alias(column)))
