"""Entry points that bring the streaming reports up to date with a folder of tables and
return the published result.

Each entry point reads its table as a stream, processes everything that has arrived
since its last run (progress and state live in a checkpoint below the session's shared
folder, keyed by the source path), publishes the report, and reads it back.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from quarry.operators.monitoring import failure_bursts, request_outcomes
from quarry.session import work_path
from quarry.sources.tables import SCHEMAS, table_path
from quarry.streaming import reports


def _places(spark: SparkSession, name: str, source: str) -> tuple[str, str]:
    tag = hashlib.sha1(source.encode("utf-8")).hexdigest()[:16]
    base = work_path(spark, "live_reports", name, tag)
    return f"{base}/table", f"{base}/checkpoint"


def _run(query) -> None:
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def stream_requests_by_method(spark: SparkSession, root: str) -> DataFrame:
    source = table_path(root, "web_requests")
    table, checkpoint = _places(spark, "requests_by_method", source)
    records = reports.read_stream(spark, source, SCHEMAS["web_requests"])
    _run(reports.publish_each_batch(reports.requests_by_method_stream(records), table, checkpoint))
    return reports.published(spark, table)


def stream_response_size_by_day(spark: SparkSession, root: str) -> DataFrame:
    source = table_path(root, "web_requests")
    table, checkpoint = _places(spark, "response_size_by_day", source)
    records = reports.read_stream(spark, source, SCHEMAS["web_requests"])
    _run(reports.publish_each_batch(reports.response_size_by_day_stream(records), table, checkpoint))
    return reports.published(spark, table).orderBy("date")


def stream_access_log_report(spark: SparkSession, root: str) -> DataFrame:
    source = table_path(root, "access_lines")
    table, checkpoint = _places(spark, "access_log_report", source)
    lines = reports.read_stream(spark, source, SCHEMAS["access_lines"])
    _run(reports.access_log_report_stream(lines, table, checkpoint))
    return reports.published(spark, table)


def stream_failure_bursts(spark: SparkSession, root: str) -> DataFrame:
    """Clients whose requests fail three times or more and then succeed. The stream's state counts
    outcomes per client and moment, so a late request still takes its place by time."""
    source = table_path(root, "web_requests")
    table, checkpoint = _places(spark, "failure_bursts", source)
    records = reports.read_stream(spark, source, SCHEMAS["web_requests"])
    _run(reports.publish_each_batch(request_outcomes(records), table, checkpoint, failure_bursts))
    return reports.published(spark, table)
