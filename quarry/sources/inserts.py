"""Rows of SQL insert scripts, loaded the way a database would accept them.

Insert scripts hold literal rows ``(target, id, name, score)``, all as text. A database
converts the literals on insert and rejects rows that break the table's constraints.
Here the conversion and the checks are DataFrame expressions, and rejected rows are
kept as a quarantine with the reason instead of failing the load.

Key checks count rows per (target, id) with a map-side combining aggregate and join the
counts back; a heavily repeated id therefore costs one partial row per partition, and a
skewed join partition is split by adaptive execution.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import integer_literal

NAME_TARGETS = ("last_name", "first_name", "patronymic")
COURSE_TARGET = "de_course"
MAX_NAME_LENGTH = 40
TYPED_COLUMNS = ("target", "id", "name", "score")


def _typed(rows: DataFrame) -> DataFrame:
    return rows.select(
        "target",
        F.col("id").alias("id_text"),
        "name",
        F.col("score").alias("score_text"),
        integer_literal("id", "bigint").alias("id"),
        integer_literal("score", "int").alias("score"),
    )


def parse_literals(rows: DataFrame) -> DataFrame:
    """Every row with typed ``id`` and ``score``, ``outcome`` ('accepted' or
    'quarantine') and ``reason`` ('id' or 'score') for rows whose literals do not
    convert. Scores may be null; ids must be 64-bit integer literals."""
    typed = _typed(rows)
    reason = (F.when(F.col("id").isNull(), F.lit("id"))
              .when(F.col("score_text").isNotNull() & F.col("score").isNull(), F.lit("score")))
    return typed.withColumn("reason", reason).withColumn(
        "outcome", F.when(F.col("reason").isNull(), F.lit("accepted")).otherwise(F.lit("quarantine")))


def table_from_rows(rows: DataFrame) -> DataFrame:
    """The rows whose literals convert: target, id BIGINT, name, score INT."""
    return parse_literals(rows).filter(F.col("outcome") == "accepted").select(*TYPED_COLUMNS)


def literal_rejects(rows: DataFrame) -> DataFrame:
    """The rows whose literals do not convert, as given, with the reason."""
    return (parse_literals(rows).filter(F.col("outcome") == "quarantine")
            .select("target", F.col("id_text").alias("id"), "name", F.col("score_text").alias("score"),
                    "reason"))


def constraint_violations(rows: DataFrame) -> DataFrame:
    """Per target: rows, rows with a bad id literal, ids on more than one row, and rows
    with a null name; for the course table also null scores and names over 40 code
    points. Rows with a bad id count in ``bad_id`` only.

    One scan: rows are first combined per (target, id), then per target.
    """
    typed = _typed(rows)
    course = F.col("target") == F.lit(COURSE_TARGET)
    per_key = typed.groupBy("target", "id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("name").isNull()).alias("null_name"),
        F.count_if(course & F.col("score_text").isNull()).alias("null_score"),
        F.count_if(course & (F.length("name") > MAX_NAME_LENGTH)).alias("over_length"))
    valid = F.col("id").isNotNull()

    def valid_sum(c: str) -> Column:
        return F.coalesce(F.sum(F.when(valid, F.col(c))), F.lit(0)).cast("bigint").alias(c)

    return per_key.groupBy("target").agg(
        F.sum("n").cast("bigint").alias("row_total"),
        F.coalesce(F.sum(F.when(~valid, F.col("n"))), F.lit(0)).cast("bigint").alias("bad_id"),
        F.count_if(valid & (F.col("n") > 1)).cast("bigint").alias("duplicate_ids"),
        valid_sum("null_name"), valid_sum("null_score"), valid_sum("over_length"))


def keyed_rows(rows: DataFrame, targets: tuple[str, ...]) -> DataFrame:
    """Rows of ``targets`` checked against the primary key ``id`` of each target.

    Adds ``outcome`` and ``reason``: 'id' for an id that is not a 64-bit integer
    literal, 'duplicate id' for every row of an id found on several rows of its target.
    """
    typed = _typed(rows.filter(F.col("target").isin(*targets)))
    counts = (typed.filter(F.col("id").isNotNull()).groupBy("target", "id")
              .agg(F.count(F.lit(1)).alias("_copies")))
    checked = typed.join(counts, ["target", "id"], "left")
    reason = (F.when(F.col("id").isNull(), F.lit("id"))
              .when(F.col("_copies") > 1, F.lit("duplicate id")))
    return _with_outcome(checked.withColumn("reason", reason).drop("_copies"))


def _with_outcome(df: DataFrame) -> DataFrame:
    return df.withColumn("outcome", F.when(F.col("reason").isNull(), F.lit("accepted"))
                         .otherwise(F.lit("quarantine")))


def name_tables(rows: DataFrame) -> dict[str, DataFrame]:
    """The three person-name tables (id, name), keyed by id, from the accepted rows."""
    accepted = keyed_rows(rows, NAME_TARGETS).filter(F.col("outcome") == "accepted")
    return {t: accepted.filter(F.col("target") == t).select("id", F.col("name").alias(t))
            for t in NAME_TARGETS}


def join_full_names(tables: dict[str, DataFrame]) -> DataFrame:
    """id and "last first patronymic" for ids present in all three tables; null when a
    part is null. Descending binary order, nulls first."""
    joined = tables["last_name"].join(tables["first_name"], "id").join(tables["patronymic"], "id")
    full = F.concat(F.col("last_name"), F.lit(" "), F.col("first_name"), F.lit(" "), F.col("patronymic"))
    return joined.select("id", full.alias("full_name")).orderBy(F.desc_nulls_first("full_name"))


def full_names(rows: DataFrame) -> DataFrame:
    """Full names from insert rows, after the primary-key checks, in one shuffle.

    Rows with a valid id are grouped by id once; an id survives when each of the three
    targets has exactly one row for it, which is the primary-key rule of every table
    and the inner join of the three, and its parts are that row's names.
    """
    typed = _typed(rows.filter(F.col("target").isin(*NAME_TARGETS))).filter(F.col("id").isNotNull())
    per_id = typed.groupBy("id").agg(*[
        agg for t in NAME_TARGETS for agg in (
            F.count_if(F.col("target") == t).alias(f"_{t}_rows"),
            F.max(F.when(F.col("target") == t, F.col("name"))).alias(t))])
    single = F.lit(True)
    for t in NAME_TARGETS:
        single = single & (F.col(f"_{t}_rows") == 1)
    full = F.concat(F.col("last_name"), F.lit(" "), F.col("first_name"), F.lit(" "), F.col("patronymic"))
    return per_id.filter(single).select("id", full.alias("full_name")).orderBy(F.desc_nulls_first("full_name"))


def course_rows(rows: DataFrame) -> DataFrame:
    """Course rows with ``outcome`` and ``reason``: 'id', 'duplicate id', 'null name',
    'name too long', 'null score' or 'score'. A row is accepted when its id is a unique
    64-bit literal, its name is present with at most 40 code points (nothing trimmed),
    and its score is a 32-bit literal."""
    keyed = keyed_rows(rows, (COURSE_TARGET,))
    reason = (F.when(F.col("reason").isNotNull(), F.col("reason"))
              .when(F.col("name").isNull(), F.lit("null name"))
              .when(F.length("name") > MAX_NAME_LENGTH, F.lit("name too long"))
              .when(F.col("score_text").isNull(), F.lit("null score"))
              .when(F.col("score").isNull(), F.lit("score")))
    return _with_outcome(keyed.withColumn("reason", reason))


def course_scores(rows: DataFrame) -> DataFrame:
    """The accepted course rows: id, name, score."""
    return course_rows(rows).filter(F.col("outcome") == "accepted").select("id", "name", "score")
