"""Reports over raw access-log lines.

The positional reports (total lines, distinct IPs, methods, top URL) count every line,
blank and malformed ones included. ``access_log_report`` computes all four from one
scan: a grouping-sets aggregate counts lines per IP, per method and per URL at once,
with map-side combining; that result (one row per distinct value, far fewer than lines)
is materialized once, and the four sections are small aggregates over it. Without the
materialization the optimizer pushes each section's filter below the aggregate and the
log would be scanned once per section.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import nth_field
from quarry.session import materialize
from quarry.sources.access_log import keep_outcome, log_fields, parse_records

REPORT_SECTIONS = ("total_requests", "unique_ips", "method", "top_url")


def parse_access_log(lines: DataFrame) -> DataFrame:
    """(ip, method, url) for every line, positional fields, '' when missing."""
    return log_fields(lines)


def field_counts(lines: DataFrame) -> DataFrame:
    """Lines per ip, per method and per url as (kind, key, n), in one aggregate."""
    fields = log_fields(lines)
    grouped = (fields.groupingSets([["ip"], ["method"], ["url"]], "ip", "method", "url")
               .agg(F.count(F.lit(1)).alias("n"), F.grouping_id().alias("_gid")))
    # grouping_id bits, high to low: ip, method, url rolled up.
    kind = (F.when(F.col("_gid") == 3, F.lit("ip"))
            .when(F.col("_gid") == 5, F.lit("method"))
            .otherwise(F.lit("url")))
    key = F.coalesce(F.col("ip"), F.col("method"), F.col("url"))
    return grouped.select(kind.alias("kind"), key.alias("key"), "n")


def report_from_counts(counts: DataFrame) -> DataFrame:
    """The (section, key, value) report from ``field_counts`` rows."""
    methods = counts.filter(F.col("kind") == "method")
    totals = methods.agg(F.sum("n").alias("value")).select(
        F.lit("total_requests").alias("section"), F.lit("").alias("key"),
        F.coalesce(F.col("value"), F.lit(0)).cast("bigint").alias("value"))
    ips = counts.filter(F.col("kind") == "ip").agg(F.count(F.lit(1)).alias("value")).select(
        F.lit("unique_ips").alias("section"), F.lit("").alias("key"), F.col("value").cast("bigint"))
    per_method = methods.select(F.lit("method").alias("section"), "key",
                                F.col("n").cast("bigint").alias("value"))
    # Largest count, then the greatest URL in binary order.
    top = (counts.filter(F.col("kind") == "url")
           .agg(F.max(F.struct("n", "key")).alias("t"))
           .filter(F.col("t").isNotNull())
           .select(F.lit("top_url").alias("section"), F.col("t.key").alias("key"),
                   F.col("t.n").cast("bigint").alias("value")))
    return totals.unionByName(ips).unionByName(per_method).unionByName(top)


def access_log_report(lines: DataFrame) -> DataFrame:
    """Total lines, distinct client IPs, lines per method and the most requested URL."""
    return report_from_counts(materialize(field_counts(lines)))


def top_url(lines: DataFrame, k: int = 1) -> DataFrame:
    """The ``k`` field-7 values on most lines; ties to the greatest URL."""
    return (log_fields(lines).groupBy("url").agg(F.count(F.lit(1)).alias("request_count"))
            .orderBy(F.desc("request_count"), F.desc("url")).limit(k))


def access_log_top_ips(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` field-1 values on most lines; ties by IP ascending."""
    return (log_fields(lines).groupBy("ip").agg(F.count(F.lit(1)).alias("request_count"))
            .orderBy(F.desc("request_count"), F.asc("ip")).limit(k))


def access_log_status_count(lines: DataFrame, code: int = 404, column: str = "line") -> DataFrame:
    """One row: lines whose field 9 is exactly the decimal text of ``code``."""
    return (lines.filter(nth_field(column, 9) == F.lit(str(code)))
            .agg(F.count(F.lit(1)).alias("status_count")))


def access_log_bytes_by_day(lines: DataFrame) -> DataFrame:
    """Bytes per day written in the time field of valid lines, in that line's own offset;
    '-' counts as nothing and a day with only '-' has a null total."""
    records = keep_outcome(parse_records(lines), "record", ["local_date", "bytes"])
    return (records.groupBy(F.col("local_date").alias("date"))
            .agg(F.sum("bytes").cast("bigint").alias("total_bytes")))


def access_log_quarantine_by_reason(lines: DataFrame) -> DataFrame:
    """Lines that are not valid records, counted per reason (format, ip, time, bytes)."""
    rejected = keep_outcome(parse_records(lines), "quarantine", ["reason"])
    return rejected.groupBy("reason").agg(F.count(F.lit(1)).alias("line_count")).orderBy("reason")
