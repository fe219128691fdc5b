"""Entry points for lookups, transliteration, words and synthetic users.

Generators take their size from the data: the registered runs generate as many users as
the snapshot table holds, so their work grows with the tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.draw import draw_sql
from quarry.functions.text import strip_white_space
from quarry.functions.translit import RUSSIAN_TO_LATIN, transliterate
from quarry.operators import synth as ops
from quarry.operators.words import upper_long_words as words_op
from quarry.sources.lookup import CITIES_FILE, NAMES_FILE, lookup_list, read_lookup as lookup_op
from quarry.sources.tables import SCHEMAS, read_table, with_row_id

SEED = 20240731
AS_OF = dt.date(2024, 7, 31)


def _lookup(spark: SparkSession, root: str) -> DataFrame:
    return lookup_op(read_table(spark, root, "lookup_lines"))


def _user_count(spark: SparkSession, root: str) -> int:
    return read_table(spark, root, "user_rows").count()


def read_lookup(spark: SparkSession, root: str) -> DataFrame:
    return _lookup(spark, root)


def transliterate_columns(spark: SparkSession, root: str) -> DataFrame:
    names = read_table(spark, root, "lookup_lines").filter(F.col("file") == NAMES_FILE)
    return names.select(strip_white_space("line").alias("value")).select("value", transliterate("value").alias("latin"))


def upper_long_words(spark: SparkSession, root: str, longer_than: int = 3) -> DataFrame:
    return words_op(read_table(spark, root, "documents"), longer_than)


def sample_lookup(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """Every request record with a city drawn uniformly from the city lines."""
    requests = with_row_id(read_table(spark, root, "web_requests"), "_row")
    cities = lookup_list(_lookup(spark, root), CITIES_FILE)
    return ops.sample_lookup(requests, cities, seed, "_row", "city").drop("_row")


def generate_users(spark: SparkSession, root: str, seed: int = SEED, as_of: dt.date = AS_OF) -> DataFrame:
    return ops.generate_users(spark, _lookup(spark, root), _user_count(spark, root), seed, as_of)


def inject_nulls(spark: SparkSession, root: str, seed: int = SEED, as_of: dt.date = AS_OF) -> DataFrame:
    n = _user_count(spark, root)
    users = ops.generate_users(spark, _lookup(spark, root), n, seed, as_of)
    return ops.inject_nulls(users, seed, counts=(n + 1, n))


def generate_web_logs(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """As many synthetic request records as the request table holds, dated in the year of
    its latest request up to that request."""
    requests = read_table(spark, root, "web_requests")
    stats = requests.agg(F.count(F.lit(1)).alias("n"), F.max("ts").alias("last")).first()
    last = stats["last"] or dt.datetime(AS_OF.year, AS_OF.month, AS_OF.day)
    return ops.generate_web_logs(spark, stats["n"], seed, last.replace(microsecond=0))


def derive_emails(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """Emails for the users of unprotected snapshot files."""
    rows = with_row_id(read_table(spark, root, "user_rows"), "_row").filter(
        ~F.col("file_name").contains("safe") & F.col("id").isNotNull() & F.col("name").isNotNull())
    return ops.derive_emails(rows, seed, "_row").select("file_name", "id", "name", "email")


_TRIM_WS = (r"regexp_replace(line, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}"
            r"\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}"
            r"\x{205F}\x{3000}]+$', '', 'g')")
_LATIN_CASE = "CASE c " + " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in RUSSIAN_TO_LATIN.items()) + " ELSE c END"
TRANSLITERATE_COLUMNS_SQL = f"""
SELECT value, array_to_string(list_transform(string_split(value, ''), lambda c: {_LATIN_CASE}), '') AS latin
FROM (SELECT {_TRIM_WS} AS value FROM lookup_lines WHERE file = 'names.txt')"""
UPPER_LONG_WORDS_SQL = r"""
SELECT doc_id, CAST(position AS INTEGER) AS position, upper(replace(word, 'ß', 'SS')) AS word FROM (
  SELECT doc_id, generate_subscripts(w, 1) - 1 AS position, unnest(w) AS word
  FROM (SELECT doc_id, regexp_extract_all(text, '[^ \t\n\r\f\x{0B}]+') AS w FROM documents))
WHERE length(word) > 3"""


def _draw(purpose: str, m: int) -> str:
    return draw_sql(SEED, purpose, "CAST(id AS VARCHAR)", str(m))


def _pick(purpose: str, values: tuple) -> str:
    items = ", ".join(f"'{v}'" if isinstance(v, str) else str(v) for v in values)
    return f"[{items}][{_draw(purpose, len(values))} + 1]"


_LAST = "(SELECT date_trunc('second', max(ts)) FROM web_requests)"
GENERATE_WEB_LOGS_SQL = f"""
SELECT {" || '.' || ".join(f"CAST({_draw(f'ip-{i}', 256)} AS VARCHAR)" for i in range(4))} AS ip,
  CAST(date_trunc('year', {_LAST}) + to_seconds({draw_sql(SEED, 'time', "CAST(id AS VARCHAR)",
       f"(epoch({_LAST}) - epoch(date_trunc('year', {_LAST})))::BIGINT + 1")}) AS TIMESTAMP) AS ts,
  {_pick('method', ops.WEB_METHODS)} AS method,
  '/' || concat_ws('/', {", ".join(f"CASE WHEN {_draw('url-length', 3)} >= {i} THEN {_pick(f'url-word-{i}', ops.URL_WORDS)} END" for i in range(3))}) AS url,
  CAST({_pick('status', ops.WEB_STATUS_CODES)} AS INTEGER) AS response_code,
  CAST(100 + {_draw('size', 9901)} AS INTEGER) AS response_size
FROM (SELECT row_number() OVER () - 1 AS id FROM web_requests)"""


def _user_draw(purpose: str, m: str) -> str:
    return draw_sql(SEED, purpose, "CAST(id AS VARCHAR)", m)


_SENTINEL = ops.Sentinel()
_DOMAINS = ", ".join(f"'{d}'" for d in ops.DEFAULT_DOMAINS)
_LOOKUP = f"""(SELECT file, value, row_number() OVER (PARTITION BY file ORDER BY value) - 1 AS idx
  FROM (SELECT file, {_TRIM_WS} AS value FROM lookup_lines))"""
_N_NAMES = "(SELECT count(*) FROM lookup_lines WHERE file = 'names.txt')"
_N_CITIES = "(SELECT count(*) FROM lookup_lines WHERE file = 'cities.txt')"
_LATIN = _LATIN_CASE
def users_sql(as_of_sql: str) -> str:
    """``generate_users`` with the registered seed and n, as of ``as_of_sql``, in SQL."""
    return f"""
WITH lk AS {_LOOKUP},
ids AS (SELECT row_number() OVER () - 1 AS id FROM user_rows)
SELECT CAST(id AS BIGINT) AS id, nm.value AS name,
  array_to_string(list_transform(string_split(nm.value, ''), lambda c: {_LATIN}), '')
    || CAST(id AS VARCHAR) || [{_DOMAINS}][{_user_draw('domain', str(len(ops.DEFAULT_DOMAINS)))} + 1] AS email,
  ct.value AS city,
  CAST(18 + {_user_draw('age', '78')} AS INTEGER) AS age,
  CAST(10000 + {_user_draw('salary', '140001')} AS INTEGER) AS salary,
  CAST({as_of_sql} - CAST(1 + {_user_draw('registered', '365')} AS INTEGER) AS DATE) AS registration_date,
  false AS is_sentinel
FROM ids
JOIN lk nm ON nm.file = 'names.txt' AND nm.idx = {_user_draw('name', _N_NAMES)}
JOIN lk ct ON ct.file = 'cities.txt' AND ct.idx = {_user_draw('city', _N_CITIES)}
UNION ALL SELECT {_SENTINEL.id}, '{_SENTINEL.name}', '{_SENTINEL.email}', '{_SENTINEL.city}', {_SENTINEL.age},
  {_SENTINEL.salary}, CAST({as_of_sql} AS DATE), true"""


_NULLED_COLUMNS = ops.NULLABLE_COLUMNS


def nulled_users_sql(as_of_sql: str) -> str:
    """``inject_nulls`` over ``users_sql(as_of_sql)``, in SQL."""
    return f"""
WITH users AS ({users_sql(as_of_sql)}),
draws AS (SELECT DISTINCT {_user_draw('null-row', '(SELECT count(*) FROM user_rows)')} AS r,
                 {_user_draw('null-column', str(len(_NULLED_COLUMNS)))} AS c
          FROM (SELECT range AS id FROM range(CAST(floor(0.05 * ((SELECT count(*) FROM user_rows) + 1)) AS BIGINT))))
SELECT id, {", ".join(
    f"CASE WHEN NOT is_sentinel AND EXISTS (SELECT 1 FROM draws WHERE r = id AND c = {i}) THEN NULL ELSE {c} END AS {c}"
    for i, c in enumerate(_NULLED_COLUMNS))}, is_sentinel
FROM users"""


GENERATE_USERS_SQL = users_sql(f"DATE '{AS_OF}'")
INJECT_NULLS_SQL = nulled_users_sql(f"DATE '{AS_OF}'")
READ_LOOKUP_SQL = f"""
SELECT file, CAST(idx AS BIGINT) AS idx, value FROM {_LOOKUP}"""


def _row_key(table: str) -> str:
    # The row identity used for draws: every cell as text, and the number of the copy.
    columns = SCHEMAS[table].names
    cells = " || '|' || ".join(f"coalesce(CAST({c} AS VARCHAR), '<null>')" for c in columns)
    return f"{cells} || '|' || CAST(row_number() OVER (PARTITION BY {', '.join(columns)}) AS VARCHAR)"


SAMPLE_LOOKUP_SQL = f"""
WITH lk AS {_LOOKUP},
r AS (SELECT *, {_row_key('web_requests')} AS k FROM web_requests)
SELECT ip, ts, method, url, response_code, response_size, c.value AS city
FROM r JOIN lk c ON c.file = 'cities.txt' AND c.idx = {draw_sql(SEED, 'city', 'k', _N_CITIES)}"""
DERIVE_EMAILS_SQL = f"""
WITH r AS (SELECT *, {_row_key('user_rows')} AS k FROM user_rows)
SELECT file_name, id, name,
  array_to_string(list_transform(string_split(name, ''), lambda c: {_LATIN}), '') || id
    || [{_DOMAINS}][{draw_sql(SEED, 'domain', 'k', str(len(ops.DEFAULT_DOMAINS)))} + 1] AS email
FROM r WHERE NOT contains(file_name, 'safe') AND id IS NOT NULL AND name IS NOT NULL"""
