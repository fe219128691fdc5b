"""Entry points for the web-traffic queries and the traffic report job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import levels, monitoring
from quarry.operators import traffic as ops
from quarry.plans.outputs import row_counts, write_outputs
from quarry.plans.sql import sql_over_views
from quarry.session import fresh_path
from quarry.sources.tables import read_table


def _logs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "web_requests")


def traffic_with_date(spark: SparkSession, root: str) -> DataFrame:
    return ops.traffic_with_date(_logs(spark, root))


def top_ips(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return ops.top_ips(_logs(spark, root), k)


def requests_by_method(spark: SparkSession, root: str) -> DataFrame:
    return ops.requests_by_method(_logs(spark, root))


def count_status(spark: SparkSession, root: str, code: int = 404) -> DataFrame:
    return ops.count_status(_logs(spark, root), code)


def response_size_by_day(spark: SparkSession, root: str) -> DataFrame:
    return ops.response_size_by_day(_logs(spark, root))


def unique_ips(spark: SparkSession, root: str) -> DataFrame:
    return ops.unique_ips(_logs(spark, root))


def approx_unique_ips(spark: SparkSession, root: str, rsd: float = 0.05) -> DataFrame:
    return ops.approx_unique_ips(_logs(spark, root), rsd)


def web_top_urls(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return ops.web_top_urls(_logs(spark, root), k)


def error_share_by_day(spark: SparkSession, root: str) -> DataFrame:
    return ops.error_share_by_day(_logs(spark, root))


def requests_by_hour(spark: SparkSession, root: str) -> DataFrame:
    return ops.requests_by_hour(_logs(spark, root))


def web_sessions(spark: SparkSession, root: str) -> DataFrame:
    return ops.web_sessions(_logs(spark, root))


def peak_concurrent_visits(spark: SparkSession, root: str) -> DataFrame:
    return monitoring.peak_concurrent_visits(ops.web_sessions(_logs(spark, root)))


def url_templates(spark: SparkSession, root: str) -> DataFrame:
    return monitoring.url_templates(_logs(spark, root))


def traffic_level_shifts(spark: SparkSession, root: str) -> DataFrame:
    """Urls whose requests per day moved to another level for four weeks or more, and when: pages that
    were launched, linked, broken or given up."""
    return levels.level_shifts(_logs(spark, root))


def response_size_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Stores one summary of the response sizes per date and answers every period from those."""
    folder = fresh_path(spark, "response_sizes")
    monitoring.daily_size_summaries(_logs(spark, root)).write.parquet(folder)
    return monitoring.response_size_quantiles(spark.read.parquet(folder))


def web_traffic_report_job(spark: SparkSession, root: str) -> DataFrame:
    """The traffic job: dates the requests and exposes them to SQL as ``traffic``, then
    writes top IPs, requests per method, the 404 count and bytes per day as named
    outputs, all cut from one scan of the requests, and returns each one's row count."""
    traffic = sql_over_views(spark, {"traffic": ops.traffic_with_date(_logs(spark, root))},
                             "SELECT * FROM traffic")
    results = ops.traffic_report(traffic.drop("date"), 10, 404)
    paths = write_outputs(results, fresh_path(spark, "web_traffic_report"))
    return row_counts(spark, paths)


TRAFFIC_WITH_DATE_SQL = "SELECT *, CAST(ts AS DATE) AS date FROM web_requests"
TOP_IPS_SQL = """
SELECT ip, count(url) AS request_count FROM web_requests
GROUP BY ip ORDER BY request_count DESC, ip LIMIT 10"""
REQUESTS_BY_METHOD_SQL = """
SELECT method, count(method) AS method_count FROM web_requests GROUP BY method"""
COUNT_STATUS_SQL = "SELECT count(*) AS status_count FROM web_requests WHERE response_code = 404"
RESPONSE_SIZE_BY_DAY_SQL = """
SELECT CAST(ts AS DATE) AS date, CAST(sum(response_size) AS BIGINT) AS total_response_size
FROM web_requests GROUP BY 1 ORDER BY 1 NULLS FIRST"""
UNIQUE_IPS_SQL = "SELECT count(DISTINCT ip) AS unique_ips FROM web_requests"
WEB_TOP_URLS_SQL = """
SELECT url, count(*) AS request_count FROM web_requests WHERE url IS NOT NULL
GROUP BY url ORDER BY request_count DESC, url LIMIT 10"""
WEB_TRAFFIC_REPORT_JOB_SQL = f"""
SELECT 'top_ips' AS result, count(*) AS row_count FROM ({TOP_IPS_SQL})
UNION ALL SELECT 'requests_by_method', count(*) FROM ({REQUESTS_BY_METHOD_SQL})
UNION ALL SELECT 'count_status', 1
UNION ALL SELECT 'response_size_by_day', count(*) FROM ({RESPONSE_SIZE_BY_DAY_SQL})"""
ERROR_SHARE_BY_DAY_SQL = """
SELECT CAST(ts AS DATE) AS date, count(*) AS requests,
       count(*) FILTER (WHERE response_code >= 400 AND response_code < 500) AS client_errors,
       count(*) FILTER (WHERE response_code >= 500 AND response_code < 600) AS server_errors,
       (client_errors + server_errors) / requests AS error_share
FROM web_requests GROUP BY 1 ORDER BY 1 NULLS FIRST"""
REQUESTS_BY_HOUR_SQL = """
SELECT CAST(hour(ts) AS INTEGER) AS hour, count(*) AS request_count FROM web_requests
WHERE ts IS NOT NULL GROUP BY 1 ORDER BY 1"""
WEB_SESSIONS_SQL = """
WITH timed AS (SELECT *, lag(ts) OVER (PARTITION BY ip ORDER BY ts) AS before FROM web_requests WHERE ts IS NOT NULL),
placed AS (SELECT *, sum(CASE WHEN before IS NULL OR ts - before > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
  OVER (PARTITION BY ip ORDER BY ts RANGE UNBOUNDED PRECEDING) AS visit FROM timed),
edged AS (SELECT *, min(ts) OVER w AS first_ts, max(ts) OVER w AS last_ts FROM placed WINDOW w AS (PARTITION BY ip, visit))
SELECT ip, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS requests,
  count(*) FILTER (WHERE response_code >= 400) AS failed, CAST(coalesce(sum(response_size), 0) AS BIGINT) AS bytes,
  min(url) FILTER (WHERE ts = first_ts) AS entry_url, min(url) FILTER (WHERE ts = last_ts) AS exit_url
FROM edged GROUP BY ip, visit"""

PEAK_CONCURRENT_VISITS_SQL = f"""
WITH open AS (SELECT started_at, ended_at + INTERVAL 30 MINUTE AS until FROM ({WEB_SESSIONS_SQL})),
days AS (SELECT *, unnest(generate_series(CAST(started_at AS DATE), CAST(until AS DATE), INTERVAL 1 DAY)) AS midnight FROM open),
parts AS (SELECT CAST(midnight AS DATE) AS date, greatest(started_at, midnight) AS opens, until FROM days),
changes AS (SELECT date, opens AS moment, 0 AS ends, 1 AS change FROM parts
  UNION ALL SELECT date, until, 1, -1 FROM parts WHERE CAST(until AS DATE) = date),
counts AS (SELECT date, moment, ends, sum(change) OVER (PARTITION BY date ORDER BY moment, ends) AS visits FROM changes)
SELECT date, CAST(max(visits) AS BIGINT) AS peak_visits, arg_min(moment, (-visits, moment)) AS peak_at
FROM counts WHERE ends = 0 GROUP BY date"""
FAILURE_BURSTS_SQL = """
WITH requests AS (SELECT ip, ts, response_code >= 400 AS failed FROM web_requests WHERE ts IS NOT NULL AND response_code IS NOT NULL),
placed AS (SELECT *, coalesce(NOT lag(failed) OVER w OR ts - lag(ts) OVER w > INTERVAL 24 HOUR, true) AS starts
  FROM requests WINDOW w AS (PARTITION BY ip ORDER BY ts, failed DESC)),
runs AS (SELECT *, sum(CAST(starts AS INTEGER)) OVER (PARTITION BY ip ORDER BY ts, failed DESC ROWS UNBOUNDED PRECEDING) AS run
  FROM placed)
SELECT ip, min(ts) AS started_at, count(*) FILTER (WHERE failed) AS failures, max(ts) FILTER (WHERE NOT failed) AS succeeded_at
FROM runs GROUP BY ip, run HAVING count(*) FILTER (WHERE failed) >= 3 AND succeeded_at IS NOT NULL"""
