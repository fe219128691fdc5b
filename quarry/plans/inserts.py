"""Entry points that load insert scripts into typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import fresh_path
from quarry.sources import inserts as ops
from quarry.sources.tables import read_table

QUARANTINE_COLUMNS = ["target", "id_text", "name", "score_text", "reason"]


def _rows(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "insert_rows")


def _write_split(df: DataFrame, name: str, columns: list[str], by: list[str]) -> DataFrame:
    """Writes accepted and quarantined rows in one pass, partitioned by outcome, and returns
    the accepted ones. The schema is stated, so an empty table reads back as no rows."""
    rows = df.select(*columns, "outcome", *by)
    folder = fresh_path(df.sparkSession, "inserts", name)
    rows.write.partitionBy("outcome", *by).parquet(folder)
    return df.sparkSession.read.schema(rows.schema).parquet(folder).filter(F.col("outcome") == "accepted")


def table_from_rows(spark: SparkSession, root: str) -> DataFrame:
    """Converts the literals once, writing accepted rows and the quarantine together,
    and returns the accepted rows."""
    parsed = ops.parse_literals(_rows(spark, root))
    return _write_split(parsed, "typed", ["target", "id", "name", "score", "id_text", "score_text", "reason"],
                        []).select(*ops.TYPED_COLUMNS)


def constraint_violations(spark: SparkSession, root: str) -> DataFrame:
    return ops.constraint_violations(_rows(spark, root))


def full_names(spark: SparkSession, root: str) -> DataFrame:
    """Loads the three name tables keyed by id (quarantining invalid and repeated ids with
    the reason), then joins the written tables into full names."""
    keyed = ops.keyed_rows(_rows(spark, root), ops.NAME_TARGETS)
    accepted = _write_split(keyed, "names", ["id", "name", "id_text", "reason"], ["target"])
    tables = {t: accepted.filter(F.col("target") == t).select("id", F.col("name").alias(t))
              for t in ops.NAME_TARGETS}
    return ops.join_full_names(tables)


def course_scores_load(spark: SparkSession, root: str) -> DataFrame:
    """Writes the typed course table and its quarantine in one pass; returns the table."""
    checked = ops.course_rows(_rows(spark, root))
    return _write_split(checked, "course", ["id", "name", "score", "id_text", "score_text", "reason"],
                        []).select("id", "name", "score")


# White space with the Unicode White_Space property, for RE2.
_WS = r"[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def _int_sql(col: str, dtype: str) -> str:
    t = f"regexp_replace({col}, '^{_WS}+|{_WS}+$', '', 'g')"
    return f"(CASE WHEN regexp_matches({t}, '^[+-]?[0-9]+$') THEN TRY_CAST({t} AS {dtype}) END)"


_TYPED = f"""(SELECT target, id AS id_text, name, score AS score_text,
  {_int_sql('id', 'BIGINT')} AS id, {_int_sql('score', 'INTEGER')} AS score FROM insert_rows)"""
TABLE_FROM_ROWS_SQL = f"""
SELECT target, id, name, score FROM {_TYPED}
WHERE id IS NOT NULL AND (score_text IS NULL OR score IS NOT NULL)"""
CONSTRAINT_VIOLATIONS_SQL = f"""
WITH t AS {_TYPED},
dups AS (SELECT target, count(*) AS duplicate_ids FROM
         (SELECT target, id FROM t WHERE id IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1) GROUP BY 1)
SELECT t.target, count(*) AS row_total, count(*) FILTER (WHERE id IS NULL) AS bad_id,
       coalesce(any_value(d.duplicate_ids), 0) AS duplicate_ids,
       count(*) FILTER (WHERE id IS NOT NULL AND name IS NULL) AS null_name,
       count(*) FILTER (WHERE id IS NOT NULL AND t.target = 'de_course' AND score_text IS NULL) AS null_score,
       count(*) FILTER (WHERE id IS NOT NULL AND t.target = 'de_course' AND length(name) > 40) AS over_length
FROM t LEFT JOIN dups d ON t.target = d.target GROUP BY t.target"""
_KEYED = f"""(SELECT * FROM {_TYPED} t WHERE id IS NOT NULL
  AND (SELECT count(*) FROM {_TYPED} u WHERE u.target = t.target AND u.id = t.id) = 1)"""
FULL_NAMES_SQL = f"""
WITH k AS {_KEYED}
SELECT l.id, l.name || ' ' || f.name || ' ' || p.name AS full_name
FROM k l JOIN k f ON l.id = f.id AND f.target = 'first_name'
JOIN k p ON l.id = p.id AND p.target = 'patronymic'
WHERE l.target = 'last_name' ORDER BY full_name DESC NULLS FIRST"""
COURSE_SCORES_LOAD_SQL = f"""
WITH k AS {_KEYED}
SELECT id, name, score FROM k WHERE target = 'de_course' AND name IS NOT NULL
  AND length(name) <= 40 AND score IS NOT NULL"""
