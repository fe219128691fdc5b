"""Quality rules as a short-circuit cascade, in DataFrame expressions alone.

Every document is measured once: words, symbols, repeated lines and repeated passages. The
rules then run one after the other and stop at the first that rejects. Before that, a sample
shows what each rule costs and how much it rejects, and the rules are ordered by rejections
per cost. The order changes the time a run takes, never its result.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.batches import BLANKS, drawn, stored

WINDOW = 8
SAMPLE_ROWS = 2_000  # documents on which cost and selectivity are estimated
_BLANK_RUN = r"[\x20\x09-\x0D]+"


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` needs it."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(words: str) -> Column:
    """Words that lie in a window found twice or more, the first occurrence included."""
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    windows = _let(hashes, lambda h: F.transform(F.sequence(F.lit(1), F.size(h) - WINDOW + 1),
                                                 lambda i: F.xxhash64(F.slice(h, i, WINDOW))))

    def covered(w: Column) -> Column:
        ordered = F.array_sort(F.transform(w, lambda x, i: F.struct(x.alias("hash"), i.alias("at"))))
        again = _let(ordered, lambda o: F.filter(o, lambda x, i: F.coalesce(
            (F.get(o, i - 1)["hash"] == x["hash"]) | (F.get(o, i + 1)["hash"] == x["hash"]),
            F.get(o, i - 1)["hash"] == x["hash"], F.get(o, i + 1)["hash"] == x["hash"], F.lit(False))))
        places = F.array_sort(F.transform(again, lambda x: x["at"]))
        start = F.struct(F.lit(0).alias("total"), F.lit(-WINDOW).alias("last"))
        return F.aggregate(places, start, lambda s, at: F.struct(
            (s["total"] + F.least(F.lit(WINDOW), at - s["last"])).alias("total"), at.alias("last")), lambda s: s["total"])

    found = _let(windows, lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), covered(w)).otherwise(0))
    return F.when(F.size(words) > WINDOW, found).otherwise(0).cast("bigint")


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Adds to ``docs`` n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words; columns
    with these names are replaced. A null text measures like an empty one: zero throughout."""
    value = F.coalesce(F.col(text), F.lit(""))
    trimmed = F.btrim(value, F.lit(BLANKS))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, _BLANK_RUN))
    lines = F.filter(F.split(value, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    return (docs.withColumn("_words_of_text", words).withColumn("_lines_of_text", lines).withColumns({
        "n_words": F.size("_words_of_text").cast("bigint"),
        "word_chars": F.length(F.array_join("_words_of_text", "")).cast("bigint"),
        "n_symbols": F.regexp_count(value, F.lit(r"[#*$%&|<>]")).cast("bigint"),
        "n_dup_lines": (F.size("_lines_of_text") - F.size(F.array_distinct("_lines_of_text"))).cast("bigint"),
        "n_repeat_words": _repeated_words("_words_of_text"),
        "_n_lines_of_text": F.size("_lines_of_text"),
    }).drop("_words_of_text", "_lines_of_text"))


def rules(text: str = "text") -> dict[str, Column]:
    """What makes a measured document unfit, per rule."""
    letters = F.regexp_count(text, F.lit(r"\p{L}"))
    return {
        "markup": 10 * F.col("n_symbols") > F.col("n_words"),
        "repeated lines": 10 * F.col("n_dup_lines") > 3 * F.col("_n_lines_of_text"),
        "word length": ~F.col("word_chars").between(2 * F.col("n_words"), 15 * F.col("n_words")),
        "capitals": 2 * F.regexp_count(text, F.lit(r"\p{Lu}")) > letters,
        "few letters": 2 * letters < F.length(text),
    }


def cheapest_first(sample: DataFrame, conditions: dict[str, Column], rounds: int = 3) -> list[str]:
    """The rules by rejected rows per second, measured on ``sample``; ties by name. The time of a job
    that tests nothing is taken off, and the fastest of ``rounds`` runs counts."""
    def measured(condition: Column) -> tuple[float, int]:
        times = []
        for _ in range(rounds):
            began = time.perf_counter()
            rejected = sample.agg(F.count_if(condition)).first()[0]
            times.append(time.perf_counter() - began)
        return min(times), rejected

    overhead, _ = measured(F.lit(False))
    worth = {}
    for name, condition in conditions.items():
        seconds, rejected = measured(condition)
        worth[name] = rejected / max(seconds - overhead, 0.001)
    return sorted(worth, key=lambda name: (-worth[name], name))


def judge(docs: DataFrame, key: str = "doc_id", text: str = "text", sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``docs`` with the measures, ``base_failed`` (under 20 words, or over 30 % of them in
    repeated passages) and ``kept`` (no rule rejects). Empty and null texts fail. Repeated rows are each
    judged. Columns that have the name of a result are replaced."""
    conditions = rules(text)
    sample = stored(measure(stored(drawn(docs.select(key, text), sample_rows, key)), text))
    order = cheapest_first(sample, conditions)
    base_failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    rejected = F.when(F.col("base_failed"), True)
    for name in order:
        rejected = rejected.when(conditions[name], True)
    return (measure(docs, text).withColumn("base_failed", base_failed)
            .withColumn("kept", ~rejected.otherwise(False)).drop("_n_lines_of_text"))


def judged_documents(spark: SparkSession, root: str) -> DataFrame:
    """The measures and the verdict for every document."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return judge(docs).drop("text")
