"""Reports kept current over arriving rows.

Each report is a streaming aggregation whose state lives in the query's checkpoint,
together with the progress through the source. Nothing is dropped for lateness: the
aggregates have no watermark, so a row counts whenever it arrives, and the state holds
one entry per key (method, day, or log field value). In complete output mode every
micro-batch hands the whole current result to ``foreachBatch``, which writes it as a new
version and announces that once it is complete, so readers (``published``) always find a
whole report. A batch replayed after a restart publishes the same result again, so a stop
and restart neither loses nor double-counts rows.

For large key sets (the access-log report keeps one entry per distinct IP and URL) use
the RocksDB state store: ``spark.sql.streaming.stateStore.providerClass`` =
``org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider``.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from quarry.operators.access_report import report_from_counts
from quarry.operators.traffic import traffic_with_date
from quarry.sources import fs
from quarry.sources.access_log import log_fields


def read_stream(spark: SparkSession, path: str, schema: StructType, files_per_batch: int | None = None) -> DataFrame:
    """Parquet files arriving under the folder ``path`` as a stream, in the order they
    appear. A micro-batch takes all files that wait, or at most ``files_per_batch``. A path
    naming a single ``.parquet`` file streams that file."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = path.rstrip("/")
    if path.endswith(".parquet"):
        # A one-name brace pattern: the stream source lists it like a folder of one file.
        folder, name = path.rsplit("/", 1)
        reader = reader.option("basePath", folder)
        path = f"{folder}/{{{name}}}"
    return reader.parquet(path)


def requests_by_method_stream(records: DataFrame) -> DataFrame:
    """Running request count per exact method; the null method counts 0."""
    return records.groupBy("method").agg(F.count("method").alias("method_count"))


def response_size_by_day_stream(records: DataFrame) -> DataFrame:
    """Running bytes per calendar date; late rows update their own date."""
    return (traffic_with_date(records).groupBy("date")
            .agg(F.sum("response_size").cast("bigint").alias("total_response_size")))


def log_field_counts_stream(lines: DataFrame) -> DataFrame:
    """Running line counts per ip, per method and per url value, as (kind, key, n)."""
    fields = log_fields(lines)
    tagged = fields.select(F.inline(F.array(
        F.struct(F.lit("ip").alias("kind"), F.col("ip").alias("key")),
        F.struct(F.lit("method").alias("kind"), F.col("method").alias("key")),
        F.struct(F.lit("url").alias("kind"), F.col("url").alias("key")))))
    return tagged.groupBy("kind", "key").agg(F.count(F.lit(1)).alias("n"))


def publish_each_batch(result: DataFrame, table: str, checkpoint: str,
                       shape: Callable[[DataFrame], DataFrame] = lambda df: df,
                       available_now: bool = True) -> StreamingQuery:
    """Starts ``result`` in complete mode; after every micro-batch ``shape`` turns the
    whole current result into a new version of the published table. The last two versions
    of this run stay, for readers that have just begun; older ones of this run are removed."""
    made: list[str] = []

    def publish(batch: DataFrame, batch_id: int) -> None:
        # The shaped result may read the batch several times; keep it for the write.
        spark, version = batch.sparkSession, f"{batch_id:012d}-{uuid.uuid4().hex}"
        batch.persist()
        try:
            shape(batch).write.parquet(f"{table}/{version}")
        finally:
            batch.unpersist()
        fs.touch(spark, f"{table}/_published/{version}")
        made.append(version)
        for old in made[:-2]:
            fs.remove_own(spark, f"{table}/_published/{old}")
            fs.remove_own(spark, f"{table}/{old}")
        del made[:-2]

    writer = (result.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
              .foreachBatch(publish))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def published(spark: SparkSession, table: str) -> DataFrame:
    """The newest complete version of a published report."""
    return spark.read.parquet(f"{table}/{fs.list_children(spark, f'{table}/_published', dirs=False)[-1]}")


def access_log_report_stream(lines: DataFrame, table: str, checkpoint: str,
                             available_now: bool = True) -> StreamingQuery:
    """Keeps the access-log report (section, key, value) published at ``table``."""
    return publish_each_batch(log_field_counts_stream(lines), table, checkpoint,
                              report_from_counts, available_now)
