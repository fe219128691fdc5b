"""Entry points for the access-log queries and the access-log report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators import access_report as ops
from quarry.session import fresh_path
from quarry.sources import access_log as src
from quarry.sources.csv import read_csv, write_csv
from quarry.sources.tables import read_table

REPORT_SCHEMA = T.StructType([T.StructField("section", T.StringType()),
                              T.StructField("key", T.StringType()),
                              T.StructField("value", T.LongType())])


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "access_lines")


def parse_access_log(spark: SparkSession, root: str) -> DataFrame:
    return ops.parse_access_log(_lines(spark, root))


def _parsed(spark: SparkSession, root: str) -> DataFrame:
    """Every parsed line, written once and read back with its schema."""
    parsed = src.parse_records(_lines(spark, root)).drop("local_date")
    folder = fresh_path(spark, "access_log", "parsed")
    parsed.write.partitionBy("outcome").parquet(folder)
    return spark.read.schema(parsed.schema).parquet(folder)


def access_log_records(spark: SparkSession, root: str) -> DataFrame:
    """Parses the log once and writes every line to one table partitioned by outcome,
    so records and quarantine come from the same pass; returns the records."""
    return _parsed(spark, root).filter(F.col("outcome") == "record").select(*src.RECORD_COLUMNS)


def access_log_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """The quarantined lines with their reason."""
    return _parsed(spark, root).filter(F.col("outcome") == "quarantine").select("line", "reason")


def access_log_quarantine_by_reason(spark: SparkSession, root: str) -> DataFrame:
    return ops.access_log_quarantine_by_reason(_lines(spark, root))


def access_log_report(spark: SparkSession, root: str) -> DataFrame:
    """Writes the report as CSV, replacing the previous one, and returns it as written."""
    path = fresh_path(spark, "access_log", "report")
    write_csv(ops.access_log_report(_lines(spark, root)), path, ["section", "key", "value"])
    return read_csv(spark, path, REPORT_SCHEMA)


def top_url(spark: SparkSession, root: str, k: int = 1) -> DataFrame:
    return ops.top_url(_lines(spark, root), k)


def access_log_top_ips(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return ops.access_log_top_ips(_lines(spark, root), k)


def access_log_status_count(spark: SparkSession, root: str, code: int = 404) -> DataFrame:
    return ops.access_log_status_count(_lines(spark, root), code)


def access_log_bytes_by_day(spark: SparkSession, root: str) -> DataFrame:
    return ops.access_log_bytes_by_day(_lines(spark, root))


# Field n of a line: maximal runs of characters other than space and tab.
def _field(n: int) -> str:
    return f"coalesce(regexp_extract_all(line, '[^ \\t]+')[{n}], '')"


PARSE_ACCESS_LOG_SQL = f"""
SELECT {_field(1)} AS ip, substr({_field(6)}, 2) AS method, {_field(7)} AS url FROM access_lines"""
TOP_URL_SQL = f"""
SELECT {_field(7)} AS url, count(*) AS request_count FROM access_lines
GROUP BY 1 ORDER BY request_count DESC, url DESC LIMIT 1"""
ACCESS_LOG_TOP_IPS_SQL = f"""
SELECT {_field(1)} AS ip, count(*) AS request_count FROM access_lines
GROUP BY 1 ORDER BY request_count DESC, ip LIMIT 10"""
ACCESS_LOG_STATUS_COUNT_SQL = f"SELECT count(*) AS status_count FROM access_lines WHERE {_field(9)} = '404'"
ACCESS_LOG_REPORT_SQL = f"""
SELECT 'total_requests' AS section, '' AS key, count(*) AS value FROM access_lines
UNION ALL SELECT 'unique_ips', '', count(DISTINCT {_field(1)}) FROM access_lines
UNION ALL SELECT 'method', substr({_field(6)}, 2), count(*) FROM access_lines GROUP BY 2
UNION ALL SELECT 'top_url', url, request_count FROM ({TOP_URL_SQL})"""

_MONTHS = "['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec']"
_RECORD_RE = (r"^(\d{1,3})\.(\d{1,3})\.(\d{1,3})\.(\d{1,3}) \S+ \S+ "
              r"\[(\d{2})/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/(\d{4}):(\d{2}):(\d{2}):(\d{2}) "
              r"([+-])(\d{2})(\d{2})\] ""\"([^\\s\"]+) (\\S+) ([^\\s\"]+)\" (\\d{3}) (\\d+|-)(?: [\\s\\S]*)?$")
_PARTS = f"""(SELECT line, regexp_extract(line, '{_RECORD_RE}',
  ['a','b','c','d','dd','mon','yyyy','hh','mi','ss','sign','zh','zm','method','url','protocol','status','bytes']) AS m
  FROM access_lines)"""
_VALID = f"""(SELECT *, try_strptime(m.yyyy || '-' || m.mon || '-' || m.dd || ' ' || m.hh || ':' || m.mi || ':' || m.ss,
      '%Y-%b-%d %H:%M:%S') AS local_ts
  FROM {_PARTS}
  WHERE m.a <> '' AND CAST(m.a AS INT) <= 255 AND CAST(m.b AS INT) <= 255
    AND CAST(m.c AS INT) <= 255 AND CAST(m.d AS INT) <= 255
    AND CAST(m.zh AS INT) <= 23 AND CAST(m.zm AS INT) <= 59
    AND (m.bytes = '-' OR TRY_CAST(m.bytes AS BIGINT) IS NOT NULL))"""
ACCESS_LOG_RECORDS_SQL = f"""
SELECT m.a || '.' || m.b || '.' || m.c || '.' || m.d AS ip,
       CAST(local_ts - to_minutes((CASE WHEN m.sign = '-' THEN -1 ELSE 1 END)
            * (CAST(m.zh AS INT) * 60 + CAST(m.zm AS INT))) AS TIMESTAMP) AS ts,
       m.method AS method, m.url AS url, m.protocol AS protocol,
       CAST(m.status AS INTEGER) AS status,
       TRY_CAST(m.bytes AS BIGINT) AS bytes
FROM {_VALID} WHERE local_ts IS NOT NULL"""
ACCESS_LOG_BYTES_BY_DAY_SQL = f"""
SELECT CAST(local_ts AS DATE) AS date,
       CAST(sum(TRY_CAST(m.bytes AS BIGINT)) AS BIGINT) AS total_bytes
FROM {_VALID} WHERE local_ts IS NOT NULL GROUP BY 1"""
ACCESS_LOG_QUARANTINE_BY_REASON_SQL = f"""
SELECT reason, count(*) AS line_count FROM (
  SELECT CASE
    WHEN m.a = '' THEN 'format'
    WHEN NOT (CAST(m.a AS INT) <= 255 AND CAST(m.b AS INT) <= 255 AND CAST(m.c AS INT) <= 255
              AND CAST(m.d AS INT) <= 255) THEN 'ip'
    WHEN try_strptime(m.yyyy || '-' || m.mon || '-' || m.dd || ' ' || m.hh || ':' || m.mi || ':' || m.ss,
                      '%Y-%b-%d %H:%M:%S') IS NULL
         OR CAST(m.zh AS INT) > 23 OR CAST(m.zm AS INT) > 59 THEN 'time'
    WHEN m.bytes <> '-' AND TRY_CAST(m.bytes AS BIGINT) IS NULL THEN 'bytes'
  END AS reason
  FROM {_PARTS})
WHERE reason IS NOT NULL GROUP BY reason ORDER BY reason"""
