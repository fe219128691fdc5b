"""Turns the documents table into tokenized training data, one operator per stage.

Each stage takes the documents that the one before it kept and writes its result to the shared
folder, so a stage that fails or loses executors starts again from its own input.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import bpe, mixing, ngram_join, secret_scan, toxicity
from quarry.llm.batches import stored
from quarry.session import fresh_path


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
COLUMNS = {"doc_id", "text", "lang", "source", "n_chars"}


def keeping_columns(stage: Stage) -> Stage:
    """Lets a stage work under names of its own: other columns of the documents have neutral names
    meanwhile, so that none is replaced or taken for one that an operator adds."""
    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        neutral = {c: f"other_{i}" for i, c in enumerate(docs.columns) if c not in COLUMNS}
        return stage(spark, docs.withColumnsRenamed(neutral), sf_dir).toDF(*docs.columns)

    return run_stage


@keeping_columns
def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the documents that score below 0.5."""
    model = toxicity.train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return toxicity.score(docs, model, docs.columns).filter("score < 0.5").select(*docs.columns)


@keeping_columns
def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies, the one with the smallest id.

    Ids may repeat or be null, so rows are told apart by their place in the stored files."""
    place = [F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row")]
    try:
        placed = docs.select("*", *place)
    except AnalysisException:  # not read from files
        placed = stored(docs).select("*", *place)
    keyed = placed.select(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_file", "_row").alias("row"), "text")
    first = ngram_join.near_duplicates(keyed, "row", count_links=False).filter("row = component_id").select("row._file", "row._row")
    return placed.join(first, ["_file", "_row"], "left_semi").select(*docs.columns)


@keeping_columns
def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces every secret by its kind; all documents stay."""
    clean = secret_scan.scan(docs, secret_scan.train(docs), docs.columns, redacted=True)
    return clean.withColumn("text", F.col("clean")).withColumn("n_chars", F.length("clean").cast("bigint")).select(*docs.columns)


@keeping_columns
def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes every source in its share; a document that the mix takes n times is there n times."""
    mixed = mixing.mix(docs, mixing.word_count(), mixing.text_quality())
    return mixed.select("*", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document, for training."""
    return bpe.tokenize(docs, bpe.read_ranks(), ["doc_id", "source"])


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("secrets", redact_secrets),
    ("source mix", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = fresh_path(spark, "corpus", name.replace(" ", "_"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
