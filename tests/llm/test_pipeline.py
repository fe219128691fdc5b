"""What each stage of the corpus pipeline keeps, and of which columns. Insults and credentials are made up."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from quarry.session import fresh_path

CLASHING = ["score", "clean", "_row", "_file", "Size", "copies", "target", "other_0"]


@pytest.fixture(scope="module")
def folder(spark):
    """Documents with near copies, insults and secrets, and labels for most of them."""
    rng = random.Random(8)
    words = [f"word{i}" for i in range(800)]
    texts = [" ".join(rng.choice(words) for _ in range(60)) for _ in range(240)]
    texts += [" ".join(["you filthy grobnik"] * 3 + rng.sample(words, 40)) for _ in range(60)]
    texts += [texts[0] + " once more", texts[0], "password = hunter2hunter2 " + texts[1][::-1], None, ""]
    rows = [(i, t, "en", f"source{i % 3}", len(t or "")) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    for i, c in enumerate(CLASHING):
        docs = docs.withColumn(c, F.concat(F.lit(f"{i}:"), F.col("doc_id").cast("string")))
    path = fresh_path(spark, "pipeline_test")
    docs.write.parquet(f"{path}/documents.parquet")
    labels = [(i, 1, int("grobnik" in (t or ""))) for i, t in enumerate(texts) if i % 7]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def _kept(spark, folder, stage):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    result = stage(spark, docs, folder)
    assert result.columns == docs.columns
    rows = result.collect()
    assert all(r[c] == f"{i}:{r.doc_id}" for r in rows for i, c in enumerate(CLASHING))
    return rows


def test_toxic_documents_go(spark, folder):
    kept = _kept(spark, folder, corpus_pipeline.drop_toxic)
    assert sum("grobnik" in (r.text or "") for r in kept) <= 3 and len(kept) >= 240


def test_one_near_copy_stays(spark, folder):
    kept = {r.doc_id for r in _kept(spark, folder, corpus_pipeline.drop_near_copies)}
    assert set(range(240)) <= kept and not {300, 301} & kept and {302, 303, 304} <= kept


def test_secrets_are_redacted(spark, folder):
    kept = _kept(spark, folder, corpus_pipeline.redact_secrets)
    assert len(kept) == 305 and not any("hunter2" in (r.text or "") for r in kept)
    assert all(r.text is None or r.n_chars == len(r.text) for r in kept)


def test_sources_are_mixed_by_weight(spark, folder):
    sizes = {}
    for r in _kept(spark, folder, corpus_pipeline.mix_sources):
        sizes[r.source] = sizes.get(r.source, 0) + len((r.text or "").split())
    shares = [sizes[f"source{i}"] / sum(sizes.values()) for i in range(3)]
    assert shares == pytest.approx([5 / 8, 2 / 8, 1 / 8], abs=0.02)
