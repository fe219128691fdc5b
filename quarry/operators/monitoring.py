"""What a web server's operators watch in the request records: bursts of failures, response sizes,
open visits and kinds of pages.

Each result is built from small summaries: a client that sends a tenth of all requests, or a page that
everybody asks for, is combined before it is shuffled and never handled whole by one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import materialize

SKETCH_ITEMS = 1024  # size of a quantile sketch; ranks are then right to about 0.3 %


def request_outcomes(logs: DataFrame) -> DataFrame:
    """(ip, ts, failures, successes): how many requests of a client failed, with a code of 400 or
    above, and succeeded at each moment. Rows without a time or code take no part."""
    code = F.col("response_code")
    return logs.filter(F.col("ts").isNotNull() & code.isNotNull()).groupBy("ip", "ts").agg(
        F.count_if(code >= 400).alias("failures"), F.count_if(code < 400).alias("successes"))


def failure_bursts(outcomes: DataFrame, min_failures: int = 3, timeout_hours: int = 24) -> DataFrame:
    """Runs of at least ``min_failures`` failed requests of one client, directly followed by a successful
    one, without a pause longer than the timeout. At equal times, failures come first.

    A client's requests are put in order hour by hour. Only the first and last run of an hour can go
    on in another one, so those and the finished bursts are all that is put in order per client."""
    limit = F.make_dt_interval(hours=F.lit(timeout_hours))
    hour = Window.partitionBy("ip", "hour").orderBy("ts")
    starts = (F.lag("successes").over(hour) > 0) | (F.col("ts") - F.lag("ts").over(hour) > limit)
    runs = (outcomes.withColumn("hour", F.date_trunc("hour", "ts"))
            .withColumn("starts", F.coalesce(starts, F.lit(False)).cast("int"))
            .withColumn("run", F.sum("starts").over(hour))
            .groupBy("ip", "hour", "run").agg(
                F.min("ts").alias("first_at"), F.max("ts").alias("last_at"), F.sum("failures").alias("failures"),
                F.min(F.when(F.col("failures") > 0, F.col("ts"))).alias("started_at"),
                F.max(F.when(F.col("successes") > 0, F.col("ts"))).alias("succeeded_at")))
    last = F.col("run") == F.max("run").over(Window.partitionBy("ip", "hour"))
    burst = (F.col("failures") >= min_failures) & F.col("succeeded_at").isNotNull()
    client = Window.partitionBy("ip").orderBy("first_at")
    before = F.lag("last_at").over(client)
    begins = ((F.col("run") > 0) | before.isNull() | F.lag("succeeded_at").over(client).isNotNull()
              | (F.col("first_at") - before > limit))
    return (runs.withColumn("last", last).filter((F.col("run") == 0) | F.col("last") | burst)
            .withColumn("begins", begins.cast("int")).withColumn("burst", F.sum("begins").over(client))
            .groupBy("ip", "burst").agg(F.min("started_at").alias("started_at"), F.sum("failures").alias("failures"),
                                        F.max("succeeded_at").alias("succeeded_at"))
            .filter(burst).drop("burst"))


def daily_size_summaries(logs: DataFrame) -> DataFrame:
    """(date, request_count, sizes): one quantile sketch of the response sizes per calendar date.
    Requests without a time or size take no part."""
    return (logs.filter(F.col("ts").isNotNull() & F.col("response_size").isNotNull()).groupBy(F.to_date("ts").alias("date"))
            .agg(F.count(F.lit(1)).alias("request_count"),
                 F.kll_sketch_agg_bigint(F.col("response_size").cast("bigint"), SKETCH_ITEMS).alias("sizes")))


def response_size_quantiles(summaries: DataFrame) -> DataFrame:
    """Requests, median and 95th percentile of response sizes per day, per month and overall, from
    ``daily_size_summaries`` alone."""
    periods = F.array(*(F.struct(F.lit(name).alias("period"), start.alias("start")) for name, start in (
        ("day", F.col("date")), ("month", F.trunc("date", "month")), ("all", F.lit(None).cast("date")))))
    merged = (summaries.select("*", F.inline(periods)).groupBy("period", "start")
              .agg(F.min("date").alias("first"), F.sum("request_count").alias("request_count"),
                   F.kll_merge_agg_bigint("sizes", SKETCH_ITEMS).alias("sizes")))
    quantile = lambda q: F.kll_sketch_get_quantile_bigint("sizes", F.lit(q)).cast("double")
    return merged.select("period", F.coalesce("start", "first").alias("start_date"), "request_count",
                         quantile(0.5).alias("median_size"), quantile(0.95).alias("p95_size"))


def peak_concurrent_visits(visits: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Per calendar date, the largest number of visits open at one moment, and the first such moment.

    A visit is open from its start until the gap after its last request has passed, both moments
    included, and counts on every date it touches. Starts and ends are summed per minute first, which
    tells how many visits were open before each minute and bounds how many could be open in it. Only in
    the minutes that may hold the peak of their date are the single moments put in order."""
    until = F.col("ended_at") + F.make_dt_interval(mins=F.lit(gap_minutes))
    days = F.explode(F.sequence(F.to_date("started_at"), F.to_date("until")))
    midnight = F.col("date").cast("timestamp_ntz")
    ends_today = F.to_date("until") == F.col("date")
    spans = materialize(visits.select("started_at", until.alias("until")))
    changes = (spans.select("started_at", "until", days.alias("date")).select("date", F.inline(F.array(
        F.struct(F.greatest("started_at", midnight).alias("at"), F.lit(False).alias("ends"), F.lit(1).alias("change")),
        F.struct(F.when(ends_today, F.col("until")).alias("at"), F.lit(True).alias("ends"), F.lit(-1).alias("change")))))
        .filter(F.col("at").isNotNull()).withColumn("minute", F.date_trunc("minute", "at")))
    earlier = Window.partitionBy("date").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    at_end = F.max(F.col("before") + F.col("change")).over(Window.partitionBy("date"))
    busy = (changes.groupBy("date", "minute").agg(F.sum("change").alias("change"), F.count_if(~F.col("ends")).alias("starts"))
            .withColumn("before", F.coalesce(F.sum("change").over(earlier), F.lit(0))).withColumn("at_end", at_end)
            .filter(F.col("before") + F.col("starts") >= F.col("at_end")).select("date", "minute", "before"))
    moments = (changes.join(F.broadcast(busy), ["date", "minute"])  # a few of the 1,440 minutes of each date
               .groupBy("date", "minute", "before", "at", "ends").agg(F.sum("change").alias("change")))
    so_far = F.sum("change").over(Window.partitionBy("date", "minute").orderBy("at", "ends"))
    opened = moments.withColumn("so_far", so_far).filter(~F.col("ends"))
    fewest = F.min(F.struct((-F.col("before") - F.col("so_far")).alias("visits"), "at"))
    return opened.groupBy("date").agg(fewest.alias("peak")).select(
        "date", (-F.col("peak.visits")).alias("peak_visits"), F.col("peak.at").alias("peak_at"))


def url_templates(logs: DataFrame, max_branches: int = 200) -> DataFrame:
    """Paths and requests per kind of page: a part of the path with more than ``max_branches``
    different values among the paths that agree so far becomes ``*``.

    Paths are counted first, then folded from left to right, one part per round. A group of no more
    than ``max_branches`` paths can't branch more than that, so it is finished at once, and rounds end
    with the last larger group."""
    path = F.regexp_extract("url", "^[^?#]*", 0)
    parts = (logs.filter(F.col("url").isNotNull()).groupBy(path.alias("path")).agg(F.count(F.lit(1)).alias("requests"))
             .select(F.split("path", "/").alias("parts"), F.lit("").alias("template"), "requests"))
    finished, depth = [], 0
    while True:
        part = F.get("parts", F.lit(depth))
        groups = (parts.groupBy("template", part.alias("part")).agg(F.count(F.lit(1)).alias("paths"))
                  .groupBy("template").agg(F.count(F.lit(1)).alias("branches"), F.sum("paths").alias("paths")))
        folded = F.concat("template", F.lit("/" if depth else ""), F.when(F.col("branches") > max_branches, "*").otherwise(part))
        rest = F.array_join(F.slice("parts", depth + 1, F.size("parts")), "/")
        small = F.col("paths") <= max_branches
        parts = materialize(parts.join(groups, "template").select(
            "parts", "requests", (small | (F.size("parts") == depth + 1)).alias("done"),
            F.when(small, F.concat("template", F.lit("/" if depth else ""), rest)).otherwise(folded).alias("template")))
        finished.append(parts.filter("done"))
        parts, depth = parts.filter("NOT done").drop("done"), depth + 1
        if parts.isEmpty():
            return reduce(DataFrame.union, finished).groupBy("template").agg(
                F.count(F.lit(1)).alias("path_count"), F.sum("requests").alias("request_count"))
