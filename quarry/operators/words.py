"""Word-level text transformations over documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import words


def upper_long_words(docs: DataFrame, longer_than: int = 3, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """(doc_id, position, word) for every word longer than ``longer_than`` code points,
    upper-cased by full Unicode mapping ('ß' becomes 'SS'). ``position`` is the word's
    0-based index among all words of its document; whole texts are processed."""
    exploded = docs.select(id_col, F.posexplode(words(text_col)).alias("position", "word"))
    return (exploded.filter(F.length("word") > longer_than)
            .select(id_col, F.col("position").cast("int").alias("position"), F.upper("word").alias("word")))
