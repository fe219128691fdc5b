"""Columns computed by Python functions over Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.session import fresh_path, ship_library

# Separates words: ASCII space and the control characters from tab to carriage return.
BLANKS = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"


def stored(df: DataFrame) -> DataFrame:
    """Writes ``df`` to the cluster's shared folder and reads it back. This cuts the lineage, so
    lost executors cost no recomputation, and tells the optimizer the real size."""
    path = fresh_path(df.sparkSession, "interim")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def drawn(df: DataFrame, rows: int, key: str) -> DataFrame:
    """About ``rows`` rows of ``df``, at most twice as many: those whose keys have the lowest hashes. The
    bound follows from the number of rows, so nothing has to be sorted."""
    share = min(1.0, rows / max(1, df.count()))
    bound = min(int(share * 2**64) - 2**63, 2**63 - 1)
    return df.filter(F.xxhash64(key) <= F.lit(bound).cast("bigint")).limit(2 * rows)


def derive(df: DataFrame, fields: str, compute: Callable[[pa.RecordBatch], list], keep: list[str]) -> DataFrame:
    """The columns ``keep`` of ``df`` followed by ``fields`` (a DDL string), which
    ``compute`` returns for each Arrow batch of rows, one array per field. Batches are
    bounded by Spark's Arrow batch settings, so a task never holds a whole partition."""
    ship_library(df)
    added = T.StructType.fromDDL(fields)
    schema = T.StructType([*(df.schema[c] for c in keep), *added.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column(batch.schema.get_field_index(c)) for c in keep]
            yield pa.RecordBatch.from_arrays([*columns, *compute(batch)], names=schema.names)

    return df.mapInArrow(run, schema)


def texts(batch: pa.RecordBatch, column: str = "text") -> list[str]:
    """The texts of a batch; null counts as empty."""
    return [t or "" for t in batch.column(batch.schema.get_field_index(column)).to_pylist()]
