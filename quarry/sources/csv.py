"""CSV with a header, written and read so that text survives exactly.

Spark's defaults lose data in CSV: the writer trims surrounding spaces, backslash is the
escape character, timestamps keep milliseconds only, and on reading an empty quoted
field becomes null. These options keep every value: quotes are doubled, surrounding
spaces stay, timestamps keep microseconds, a null is written as an empty unquoted field
and an empty string as ``""``, and readers use a null marker that only an unquoted empty
field produces, so the two stay apart. Multi-line values need ``multiLine`` on read,
which makes each file one read task; writers produce one file per partition, so reading
stays parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
# Null marker for readers: unquoted empty fields read as this and then as null, while a
# quoted empty field stays ''. Text equal to it would also read as null, so it is made
# of control characters that the writer never produces on its own.
READ_NULL = "\u0000\u0001null\u0001\u0000"

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
}

READ_OPTIONS = {
    **WRITE_OPTIONS,
    "multiLine": "true",
    "mode": "FAILFAST",
    "nullValue": READ_NULL,
    "enforceSchema": "false",
}


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """Reads CSV with a header. With a schema, columns are matched by the header names and
    a file whose header does not match fails; without one, types are inferred from the
    data. A path that does not exist raises."""
    reader = spark.read.options(**READ_OPTIONS)
    if schema is None:
        reader = reader.option("inferSchema", "true")
    else:
        reader = reader.schema(schema)
    return reader.csv(path)


def write_csv(df: DataFrame, path: str, columns: list[str] | tuple[str, ...] | None = None,
              mode: str = "overwrite") -> None:
    """Writes ``df`` as CSV with a header in the given column order. ``overwrite``
    replaces the folder; ``append`` adds files next to the earlier ones."""
    out = df.select(*columns) if columns else df
    out.write.mode(mode).options(**WRITE_OPTIONS).csv(path)
