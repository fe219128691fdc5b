"""Web-traffic analyses over request records
(ip, ts, method, url, response_code, response_size).

Every aggregate is grouped on the raw key, so Spark combines map-side before the
shuffle: a client IP that sends a tenth of all requests becomes one partial row per
input partition rather than one hot reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import materialize


def traffic_with_date(logs: DataFrame) -> DataFrame:
    """Adds ``date``, the calendar date of the zone-less ``ts``, without any shift."""
    return logs.withColumn("date", F.to_date("ts"))


def top_ips(logs: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` IPs with the most requests that name a URL; ties by IP, binary order."""
    return (logs.groupBy("ip").agg(F.count("url").alias("request_count"))
            .orderBy(F.desc("request_count"), F.asc("ip")).limit(k))


def requests_by_method(logs: DataFrame) -> DataFrame:
    """Requests per exact method value; the null method is a group counting 0."""
    return logs.groupBy("method").agg(F.count("method").alias("method_count"))


def count_status(logs: DataFrame, code: int = 404) -> DataFrame:
    """One row: the number of requests answered with ``code``. The filter reaches the scan."""
    return (logs.filter(F.col("response_code") == F.lit(code))
            .agg(F.count(F.lit(1)).alias("status_count")))


def response_size_by_day(logs: DataFrame) -> DataFrame:
    """Bytes served per calendar date, null date first; null when a day has no sizes."""
    return (traffic_with_date(logs).groupBy("date")
            .agg(F.sum("response_size").cast("bigint").alias("total_response_size"))
            .orderBy(F.asc_nulls_first("date")))


def unique_ips(logs: DataFrame) -> DataFrame:
    """One row: the exact number of distinct IPs."""
    return logs.agg(F.count_distinct("ip").alias("unique_ips"))


def approx_unique_ips(logs: DataFrame, rsd: float = 0.05) -> DataFrame:
    """One row: a HyperLogLog++ estimate of distinct IPs with relative standard deviation
    ``rsd``. Sketches merge map-side, so the shuffle carries one sketch per partition."""
    return logs.agg(F.approx_count_distinct("ip", rsd).cast("bigint").alias("approx_unique_ips"))


def web_top_urls(logs: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most requested non-null URLs; ties by URL, binary order."""
    return (logs.filter(F.col("url").isNotNull()).groupBy("url")
            .agg(F.count(F.lit(1)).alias("request_count"))
            .orderBy(F.desc("request_count"), F.asc("url")).limit(k))


def traffic_summary(logs: DataFrame, code: int = 404) -> DataFrame:
    """Per-IP, per-method and per-day aggregates and the count of ``code`` answers, from
    one scan and one shuffle (grouping sets), as (kind, ip, method, date, url_count,
    method_count, size_sum, status_count). The result has one row per IP, method and day
    plus one total row, far fewer than requests."""
    dated = traffic_with_date(logs)
    grouped = dated.groupingSets([["ip"], ["method"], ["date"], []], "ip", "method", "date").agg(
        F.count("url").alias("url_count"),
        F.count("method").alias("method_count"),
        F.sum("response_size").cast("bigint").alias("size_sum"),
        F.count_if(F.col("response_code") == F.lit(code)).alias("status_count"),
        F.grouping_id().alias("_gid"))
    # grouping_id bits, high to low: ip, method, date rolled up.
    kind = (F.when(F.col("_gid") == 3, F.lit("ip")).when(F.col("_gid") == 5, F.lit("method"))
            .when(F.col("_gid") == 6, F.lit("date")).otherwise(F.lit("total")))
    return grouped.select(kind.alias("kind"), "ip", "method", "date", "url_count", "method_count",
                          "size_sum", "status_count")


def traffic_report(logs: DataFrame, k: int = 10, code: int = 404) -> dict[str, DataFrame]:
    """Top IPs, requests per method, the ``code`` count and bytes per day, by name, all
    cut from one materialized ``traffic_summary``."""
    summary = materialize(traffic_summary(logs, code))

    def part(kind: str) -> DataFrame:
        return summary.filter(F.col("kind") == kind)

    return {
        "top_ips": part("ip").select("ip", F.col("url_count").alias("request_count"))
        .orderBy(F.desc("request_count"), F.asc("ip")).limit(k),
        "requests_by_method": part("method").select("method", "method_count"),
        "count_status": part("total").agg(
            F.coalesce(F.sum("status_count"), F.lit(0)).cast("bigint").alias("status_count")),
        "response_size_by_day": part("date").select("date", F.col("size_sum").alias("total_response_size"))
        .orderBy(F.asc_nulls_first("date")),
    }


def error_share_by_day(logs: DataFrame) -> DataFrame:
    """Per calendar date: requests, client errors (4xx), server errors (5xx) and the share
    of requests that failed. Null codes count as requests, not as errors; rows with a null
    ts form the null date."""
    code = F.col("response_code")
    return (traffic_with_date(logs).groupBy("date").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if((code >= 400) & (code < 500)).alias("client_errors"),
        F.count_if((code >= 500) & (code < 600)).alias("server_errors"))
        .withColumn("error_share", (F.col("client_errors") + F.col("server_errors")) / F.col("requests"))
        .orderBy(F.asc_nulls_first("date")))


def requests_by_hour(logs: DataFrame) -> DataFrame:
    """Requests per hour of the day (0-23) over all dates; null ts are left out."""
    return (logs.filter(F.col("ts").isNotNull()).groupBy(F.hour("ts").alias("hour"))
            .agg(F.count(F.lit(1)).alias("request_count")).orderBy("hour"))


def web_sessions(logs: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Visits per client: runs of one IP's requests without a pause longer than the gap.

    Requests of one IP in the same slot of ``gap_minutes`` always belong together, so slots
    are aggregated first, which combines map-side. Only the slots are put in order per IP: a
    busy client has at most 48 rows a day there with the default gap, however many requests
    it sends. A visit's last slot gathers the whole visit from running values, so nothing has to be
    grouped again. Of several requests at a visit's first or last moment, the smallest URL counts;
    requests without a time are left out."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    first_url = F.min(F.struct(F.col("ts") - epoch, F.col("url").isNull(), "url"))["url"]
    last_url = F.min(F.struct(epoch - F.col("ts"), F.col("url").isNull(), "url"))["url"]
    slots = (logs.filter(F.col("ts").isNotNull())
             .groupBy("ip", F.window("ts", f"{gap_minutes} minutes").alias("slot"))
             .agg(F.min("ts").alias("started_at"), F.max("ts").alias("ended_at"),
                  F.count(F.lit(1)).alias("requests"), F.count_if(F.col("response_code") >= 400).alias("failed"),
                  F.sum("response_size").alias("bytes"), first_url.alias("entry_url"), last_url.alias("exit_url")))
    in_order = Window.partitionBy("ip").orderBy("started_at")
    pause = F.col("started_at") - F.lag("ended_at").over(in_order)
    begins = F.coalesce(pause > F.make_dt_interval(mins=F.lit(gap_minutes)), F.lit(True))
    counts = {"requests": F.col("requests"), "failed": F.col("failed"), "bytes": F.coalesce("bytes", F.lit(0))}
    so_far = {f"{c}_so_far": F.sum(value).over(in_order) for c, value in counts.items()}
    at_begin = lambda value: F.last(F.when(F.col("begins"), value), ignorenulls=True).over(in_order)
    placed = slots.withColumn("begins", begins).withColumns({"ends": F.lead("begins", 1, True).over(in_order), **so_far})
    return placed.select(
        "ip", "ends", at_begin(F.col("started_at")).alias("started_at"), "ended_at",
        *((F.col(f"{c}_so_far") - at_begin(F.col(f"{c}_so_far") - value)).alias(c) for c, value in counts.items()),
        at_begin(F.struct("entry_url"))["entry_url"].alias("entry_url"), "exit_url").filter("ends").drop("ends")
