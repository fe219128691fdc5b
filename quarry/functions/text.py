"""Text expressions: white-space trimming, character maps, integer literals, field splits."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property, as a Java regex class.
WHITE_SPACE = r"\p{IsWhite_Space}"

# Integer literal: optional sign and ASCII decimal digits, leading zeros allowed.
INTEGER_LITERAL = r"^[+-]?[0-9]+$"


def strip_white_space(col: Column | str) -> Column:
    """Removes leading and trailing Unicode white space (space, tab, CR, NBSP and others)."""
    return F.regexp_replace(col, rf"^{WHITE_SPACE}+|{WHITE_SPACE}+$", "")


def integer_literal(col: Column | str, dtype: str = "bigint") -> Column:
    """Parses a trimmed integer literal into ``dtype``; null when the text is not one or
    does not fit. '12O', '' and '1.0' are not integer literals."""
    text = strip_white_space(col)
    return F.when(text.rlike(INTEGER_LITERAL), text.try_cast(dtype))


def char_map_literal(mapping: Mapping[str, str]) -> Column:
    """A ``map<string,string>`` literal from a Python mapping of single characters."""
    pairs = []
    for key, value in mapping.items():
        pairs += [F.lit(key), F.lit(value)]
    return F.create_map(*pairs)


def map_characters(col: Column | str, mapping: Mapping[str, str] | Column) -> Column:
    """Replaces each character found in ``mapping`` by its value in one pass; other
    characters stay. Values may be longer or shorter than one character and are never
    substituted again. Null stays null."""
    m = mapping if isinstance(mapping, Column) else char_map_literal(mapping)
    chars = F.split(col, "")
    return F.array_join(F.transform(chars, lambda c: F.coalesce(F.try_element_at(m, c), c)), "")


def nth_field(col: Column | str, n: int) -> Column:
    """Field ``n`` (1-based) of a line whose fields are maximal runs of characters other
    than space and tab; the empty string when the line has fewer fields."""
    skip = "" if n == 1 else f"(?:[^ \\t]++[ \\t]++){{{n - 1}}}"
    return F.regexp_extract(col, f"^[ \\t]*+{skip}([^ \\t]++)", 1)


# Word separators: space, tab, line feed, carriage return, form feed and vertical tab.
WORD = "[^ \\t\\n\\r\\f\\x0B]+"


def words(col: Column | str) -> Column:
    """The words of a text as an array: maximal runs of non-separator characters."""
    return F.regexp_extract_all(col, F.lit(WORD), 0)
