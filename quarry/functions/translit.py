"""Russian Cyrillic to Latin transliteration, character by character, keeping case."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import char_map_literal, map_characters

# Lower-case Russian letters and their Latin spelling; the soft and hard signs vanish.
LOWER_RUSSIAN_TO_LATIN = {
    "а": "a", "б": "b", "в": "v", "г": "g", "д": "d", "е": "e", "ё": "e", "ж": "zh",
    "з": "z", "и": "i", "й": "y", "к": "k", "л": "l", "м": "m", "н": "n", "о": "o",
    "п": "p", "р": "r", "с": "s", "т": "t", "у": "u", "ф": "f", "х": "kh", "ц": "ts",
    "ч": "ch", "ш": "sh", "щ": "shch", "ы": "y", "э": "e", "ю": "yu", "я": "ya",
    "ь": "", "ъ": "",
}


def _with_capitals(lower: dict[str, str]) -> dict[str, str]:
    # A capital spells like its lower-case letter with the first Latin letter capitalised
    # (Щ gives Shch). Capital soft and hard signs have no spelling and pass unchanged.
    table = dict(lower)
    for letter, latin in lower.items():
        if latin:
            table[letter.upper()] = latin[0].upper() + latin[1:]
    return table


RUSSIAN_TO_LATIN = _with_capitals(LOWER_RUSSIAN_TO_LATIN)


def transliterate(col: Column | str, mapping: dict[str, str] | None = None) -> Column:
    """Latin spelling of ``col``; characters without a mapping pass unchanged."""
    return map_characters(col, char_map_literal(mapping or RUSSIAN_TO_LATIN))


def transliterate_columns(df: DataFrame, columns: list[str] | tuple[str, ...],
                          mapping: dict[str, str] | None = None) -> DataFrame:
    """``df`` with each of ``columns`` replaced by its Latin spelling."""
    return df.select(*[transliterate(c, mapping).alias(c) if c in columns else F.col(c) for c in df.columns])
