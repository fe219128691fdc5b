"""Synthetic users from lookup lists, seeded so that any run reproduces them exactly.

Nothing is generated on the driver: ids come from ``spark.range``, every random value is
a seeded hash of (seed, purpose, row key) (see ``quarry.functions.draw``), and lookup
picks are joins on a dense index. The same inputs therefore give the same rows however
Spark partitions the work, and a lost task recomputes the same values.
"""

from __future__ import annotations

import datetime as dt
import math
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.draw import draw
from quarry.functions.translit import transliterate
from quarry.sources.lookup import CITIES_FILE, NAMES_FILE, lookup_list

# Email domains picked uniformly for generated users.
DEFAULT_DOMAINS = ("@mail.example", "@inbox.example", "@box.example", "@post.example")
USER_COLUMNS = ("id", "name", "email", "city", "age", "salary", "registration_date")
NULLABLE_COLUMNS = USER_COLUMNS[1:]
AGE_RANGE = (18, 95)
SALARY_RANGE = (10_000, 150_000)
REGISTRATION_DAYS = (1, 365)


@dataclass(frozen=True)
class Sentinel:
    """A fixed test record placed ahead of the generated users; its registration date
    defaults to the run date."""
    id: int = 99999
    name: str = "Тест"
    email: str = "test@example.com"
    city: str = "Тестоград"
    age: int = 99
    salary: int = 99
    registration_date: dt.date | None = field(default=None)


def _uniform_between(seed: int, purpose: str, key: Column, low: int, high: int) -> Column:
    return F.lit(low) + draw(seed, purpose, key, high - low + 1)


def sample_lookup(df: DataFrame, lookup: DataFrame, seed: int, key: Column | str,
                  column: str = "city", purpose: str | None = None) -> DataFrame:
    """Adds ``column``: for each row an independent uniform pick among the lines of
    ``lookup`` (idx, value), so a value on k of L lines is drawn with probability k/L.

    ``key`` must identify rows independently of partitioning and file layout, as that of
    ``quarry.sources.tables.with_row_id`` does.
    """
    size = lookup.count()
    if size == 0:
        raise ValueError("the lookup list is empty")
    key_col = F.col(key) if isinstance(key, str) else key
    picked = df.withColumn("_pick", draw(seed, purpose or column, key_col, size))
    side = lookup.select(F.col("idx").alias("_pick"), F.col("value").alias(column))
    return picked.join(side, "_pick").drop("_pick")


def with_sentinel_row(users: DataFrame, sentinel: Sentinel, as_of: dt.date) -> DataFrame:
    """Puts the sentinel record, flagged ``is_sentinel``, ahead of the users."""
    spark = users.sparkSession
    row = spark.createDataFrame(
        [(sentinel.id, sentinel.name, sentinel.email, sentinel.city, sentinel.age, sentinel.salary,
          sentinel.registration_date or as_of, True)],
        "id bigint, name string, email string, city string, age int, salary int, "
        "registration_date date, is_sentinel boolean")
    return row.unionByName(users)


def generate_users(spark: SparkSession, lookup: DataFrame, n: int, seed: int, as_of: dt.date,
                   domains: tuple[str, ...] = DEFAULT_DOMAINS,
                   sentinel: Sentinel = Sentinel()) -> DataFrame:
    """``n`` users with ids 0..n-1 and one sentinel row, from ``read_lookup`` output.

    name and city are independent uniform picks among the name and city lines; email is
    the transliterated name, the id and one of ``domains``; age is 18-95, salary
    10000-150000 and the registration 1-365 days before ``as_of``, all inclusive.
    Names are transliterated once per lookup line, not once per user.
    """
    names = lookup_list(lookup, NAMES_FILE)
    cities = lookup_list(lookup, CITIES_FILE)
    sizes = {r["file"]: r["count"] for r in lookup.groupBy("file").count().collect()}
    n_names, n_cities = sizes.get(NAMES_FILE, 0), sizes.get(CITIES_FILE, 0)
    if n_names == 0 or n_cities == 0:
        raise ValueError("both lookup lists must have lines")
    key = F.col("id").cast("string")
    ids = spark.range(n).select(
        F.col("id"),
        draw(seed, "name", key, n_names).alias("_name"),
        draw(seed, "city", key, n_cities).alias("_city"))
    name_side = names.select(F.col("idx").alias("_name"), F.col("value").alias("name"),
                             transliterate("value").alias("_latin"))
    city_side = cities.select(F.col("idx").alias("_city"), F.col("value").alias("city"))
    joined = ids.join(name_side, "_name").join(city_side, "_city")
    domain = F.element_at(F.array(*[F.lit(d) for d in domains]), (draw(seed, "domain", key, len(domains)) + 1).cast("int"))
    users = joined.select(
        F.col("id"),
        F.col("name"),
        F.concat(F.col("_latin"), key, domain).alias("email"),
        F.col("city"),
        _uniform_between(seed, "age", key, *AGE_RANGE).cast("int").alias("age"),
        _uniform_between(seed, "salary", key, *SALARY_RANGE).cast("int").alias("salary"),
        F.date_sub(F.lit(as_of), _uniform_between(seed, "registered", key, *REGISTRATION_DAYS).cast("int"))
        .alias("registration_date"),
        F.lit(False).alias("is_sentinel"))
    return with_sentinel_row(users, sentinel, as_of)


def inject_nulls(users: DataFrame, seed: int, fraction: float = 0.05,
                 columns: tuple[str, ...] = NULLABLE_COLUMNS,
                 counts: tuple[int, int] | None = None) -> DataFrame:
    """Nulls ``floor(fraction * rows)`` drawn cells, with replacement.

    Each draw picks a non-sentinel row (their ids must be 0..m-1, as generated) and one
    of ``columns``; ``id`` and the sentinel row are never touched. The drawn cells are
    gathered per row (at most ``len(columns)`` each) and joined to the users.
    ``counts`` = (all rows, non-sentinel rows) when known, as after ``generate_users``
    (n + 1, n); otherwise they are counted, which computes the users once more.
    """
    spark = users.sparkSession
    if counts is None:
        totals = users.agg(F.count(F.lit(1)).alias("rows"),
                           F.count_if(~F.col("is_sentinel")).alias("plain")).first()
        counts = (totals["rows"], totals["plain"])
    rows, plain = counts
    draws = math.floor(fraction * rows)
    if draws == 0 or plain == 0:
        return users
    key = F.col("id").cast("string")
    cells = (spark.range(draws)
             .select(draw(seed, "null-row", key, plain).alias("_row"),
                     draw(seed, "null-column", key, len(columns)).cast("int").alias("_col"))
             .groupBy("_row").agg(F.collect_set("_col").alias("_cols")))
    joined = users.join(cells, (users["id"] == cells["_row"]) & ~users["is_sentinel"], "left")
    out = []
    for name in users.columns:
        if name in columns:
            hit = F.coalesce(F.array_contains("_cols", columns.index(name)), F.lit(False))
            out.append(F.when(hit, F.lit(None)).otherwise(F.col(name)).alias(name))
        else:
            out.append(F.col(name))
    return joined.select(*out)


def derive_emails(rows: DataFrame, seed: int, key: Column | str,
                  domains: tuple[str, ...] = DEFAULT_DOMAINS) -> DataFrame:
    """Email = transliterated name, the id as stored, then a seeded pick of ``domains``."""
    key_col = F.col(key) if isinstance(key, str) else key
    domain = F.element_at(F.array(*[F.lit(d) for d in domains]),
                          (draw(seed, "domain", key_col, len(domains)) + 1).cast("int"))
    return rows.withColumn("email", F.concat(transliterate("name"), F.col("id"), domain))


# Request methods, response codes and URL path words of generated web logs.
WEB_METHODS = ("GET", "POST", "PUT", "DELETE")
WEB_STATUS_CODES = (200, 301, 404, 500)
URL_WORDS = ("account", "archive", "basket", "cart", "contact", "delivery", "docs", "feed",
             "gallery", "invoices", "news", "orders", "prices", "shop", "support", "terms")
RESPONSE_SIZE_RANGE = (100, 10_000)


def generate_web_logs(spark: SparkSession, n: int, seed: int, as_of: dt.datetime) -> DataFrame:
    """``n`` synthetic request records shaped like the request table.

    ip: four random octets; ts: a second between 1 January of ``as_of``'s year and
    ``as_of``; method: GET, POST, PUT or DELETE; url: '/' and one to three path words;
    response_code: 200, 301, 404 or 500; response_size: 100-10000 inclusive. All values
    are seeded draws keyed by the row number, so any run gives the same rows.
    """
    start = dt.datetime(as_of.year, 1, 1)
    span = max(int((as_of - start).total_seconds()), 0) + 1
    key = F.col("id").cast("string")

    def pick(purpose: str, values: tuple) -> Column:
        return F.element_at(F.array(*[F.lit(v) for v in values]),
                            (draw(seed, purpose, key, len(values)) + 1).cast("int"))

    segments = draw(seed, "url-length", key, 3)
    words = [F.when(segments >= i, pick(f"url-word-{i}", URL_WORDS)) for i in range(3)]
    return spark.range(n).select(
        F.concat_ws(".", *[draw(seed, f"ip-{i}", key, 256).cast("string") for i in range(4)]).alias("ip"),
        F.timestamp_add("SECOND", draw(seed, "time", key, span),
                        F.make_timestamp_ntz(F.lit(start.year), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0)))
        .alias("ts"),
        pick("method", WEB_METHODS).alias("method"),
        F.concat(F.lit("/"), F.concat_ws("/", *words)).alias("url"),
        pick("status", WEB_STATUS_CODES).cast("int").alias("response_code"),
        _uniform_between(seed, "size", key, *RESPONSE_SIZE_RANGE).cast("int").alias("response_size"))
