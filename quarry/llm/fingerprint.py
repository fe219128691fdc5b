"""Document fingerprints: a Merkle tree over the sections and paragraphs of a text.

A paragraph ends at a line break. Since many texts have long lines, it also ends after a pair of
words whose hash says so, on average every eight words: the places depend on nearby words alone, so an
edit moves none elsewhere. A section ends after a paragraph whose digest says so, every eight
paragraphs on average. A section's digest covers those of its paragraphs, and the root those of
the sections.

The fingerprint is one string that holds the tree, about a fifth as long as the text:

    root section:paragraph,paragraph section:paragraph

Equal roots mean equal texts. Otherwise, sections that occur on both sides are done with, and
the paragraphs of the others tell what was edited. The texts are not needed for that.
Everything is a column expression.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

PARAGRAPH = 8  # words in a paragraph without a line break, on average
SECTION = 8  # paragraphs in a section, on average

# A word with the blanks after it; a long run without a blank makes several words. The scripts that
# write no blanks between words begin with Thai in Unicode's order, where every character is a word.
_WORD = r"[\x21-\x{0DFF}]{1,24}\s*|\S\s*|\s+"


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _cut(items: Column, ends: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of every run of ``items``. A run ends where ``ends``, of the same length, is true, and
    at the last item."""
    def run(last: Column) -> Column:
        before = lambda i: F.coalesce(F.get(last, i - 1), F.lit(0))
        return F.transform(last, lambda end, i: use(F.slice(items, before(i) + 1, end - before(i))))

    places = F.transform(ends, lambda end, i: F.when(end | (i + 1 == F.size(items)), i + 1))
    return _with(F.filter(places, lambda p: p.isNotNull()), run)


def fingerprint(text: str) -> Column:
    """The fingerprint of the text in this column. Null counts as empty; an empty text has a root and
    no section."""
    def paragraphs(words: Column) -> Column:
        hashed = lambda w, i: F.pmod(F.xxhash64(F.get(words, i - 1), w), F.lit(PARAGRAPH)) == 0
        ends = F.transform(words, lambda w, i: F.contains(w, F.lit("\n")) | hashed(w, i))
        return _cut(words, ends, lambda run: F.sha2(F.array_join(run, ""), 256))

    def sections(digests: Column) -> Column:
        ends = F.transform(digests, lambda d: F.conv(F.left(d, F.lit(4)), 16, 10).cast("int") % SECTION == 0)
        short = lambda run: F.array_join(F.transform(run, lambda d: F.left(d, F.lit(6))), ",")
        return _cut(digests, ends, lambda run: F.struct(
            F.sha2(F.array_join(run, ""), 256).alias("digest"), short(run).alias("paragraphs")))

    def written(tree: Column) -> Column:
        root = F.left(F.sha2(F.array_join(F.transform(tree, lambda s: s["digest"]), ""), 256), F.lit(32))
        branches = F.transform(tree, lambda s: F.concat(F.left(s["digest"], F.lit(16)), F.lit(":"), s["paragraphs"]))
        return F.array_join(F.concat(F.array(root), branches), " ")

    words = F.regexp_extract_all(F.coalesce(F.col(text), F.lit("")), F.lit(_WORD), 0)
    return _with(_with(_with(words, paragraphs), sections), written)


def _paragraphs(fingerprint: Column) -> Column:
    return F.regexp_extract_all(fingerprint, F.lit("[:,]([0-9a-f]{6})"), 1)


def likeness(one: str, other: str) -> Column:
    """Share of paragraphs that two fingerprints have in common, from 0 to 1; 1 for equal texts. A
    paragraph counts as often as both have it, and order doesn't count."""
    sides = [F.transform(_paragraphs(F.col(c)), lambda p: F.struct(p.alias("digest"), F.lit(c == other).alias("other")))
             for c in (one, other)]

    def count(paragraphs: Column) -> Column:
        """Walks through both sides in order of digest; those of ``one`` come first and wait for a partner."""
        def step(state: Column, p: Column) -> Column:
            waiting = F.when(state["digest"] == p["digest"], state["waiting"]).otherwise(0)
            found = p["other"] & (waiting > 0)
            return F.struct(p["digest"].alias("digest"), (waiting + F.when(found, -1).when(p["other"], 0).otherwise(1)).alias("waiting"),
                            (state["common"] + found.cast("int")).alias("common"))

        start = F.struct(F.lit("").alias("digest"), F.lit(0).alias("waiting"), F.lit(0).alias("common"))
        return F.aggregate(F.array_sort(paragraphs), start, step, lambda s: 2 * s["common"] / F.greatest(F.size(paragraphs), F.lit(1)))

    return F.when(F.col(one) == F.col(other), 1.0).otherwise(_with(F.concat(*sides), count))


def edited_paragraphs(one: str, other: str) -> Column:
    """Numbers, from 1, of the paragraphs of ``one`` that ``other`` lacks. Only branches whose
    digests differ are searched."""
    branches = lambda c: F.filter(F.split(c, " "), lambda part, i: i > 0)
    a, b = F.col(one), F.col(other)
    differing = lambda x, y: _paragraphs(F.array_join(F.array_except(branches(x), branches(y)), " "))
    return _with(_paragraphs(a), lambda all_: F.array_sort(F.transform(
        F.array_except(differing(a, b), differing(b, a)), lambda p: F.array_position(all_, p).cast("int"))))
