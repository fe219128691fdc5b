"""Typed user rows from the text cells of snapshot files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.protect import snapshot_date
from quarry.sources.tables import USER_CELLS

TYPES = {"id": "bigint", "age": "int", "salary": "int", "registration_date": "date"}
# What a cell must look like before it is converted; nothing is trimmed.
FORMS = {"bigint": r"\A[+-]?[0-9]+\z", "int": r"\A[+-]?[0-9]+\z", "date": r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"}


def _typed(name: str) -> Column:
    dtype = TYPES.get(name)
    return F.col(name) if dtype is None else F.when(F.col(name).rlike(FORMS[dtype]), F.col(name).try_cast(dtype))


def sorted_users(rows: DataFrame) -> DataFrame:
    """``rows`` (file_name and the seven cells) with ``snapshot_date``, the typed cells as
    ``user`` and ``outcome``: 'header' for a header line stored as data, 'accepted' when the
    id is there and every cell converts or is empty, else 'quarantined'."""
    cells = rows.select("file_name", *[F.nullif(F.col(c), F.lit("")).alias(c) for c in USER_CELLS])
    typed = cells.select("*", F.struct(*[_typed(c).alias(c) for c in USER_CELLS]).alias("user"))
    header, converts = F.lit(True), F.col("id").isNotNull()
    for c in USER_CELLS:
        header &= F.col(c).eqNullSafe(F.lit(c))
        converts &= F.col(c).isNull() | F.col(f"user.{c}").isNotNull()
    outcome = F.when(header, "header").when(converts, "accepted").otherwise("quarantined")
    return typed.select("*", snapshot_date("file_name").alias("snapshot_date"), outcome.alias("outcome"))
