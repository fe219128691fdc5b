"""Cell protection for user snapshots: masking, Fernet encryption and decryption, and
the choice of snapshots that still need protecting."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.fernet import decrypt_bytes, encrypt_text, token_bytes
from quarry.functions.text import char_map_literal, map_characters

# Characters the default mask replaces: Latin and Russian lower-case letters, digits,
# punctuation and space.
MASK_ALPHABET = ("abcdefghijklmnopqrstuvwxyz" "абвгдеёжзийклмнопрстуфхцчшщъыьэюя" "0123456789"
                 " .,:;!?-_@'\"()[]/\\+*=#&%$")
# Symbols the replacement codes are made of.
MASK_SYMBOLS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789~^|<>{}`"


def _mask_code(i: int) -> str:
    # Three base-n digits of a number that grows with the position, so codes differ.
    n = len(MASK_SYMBOLS)
    v = 1000 + 97 * i
    return MASK_SYMBOLS[v // (n * n) % n] + MASK_SYMBOLS[v // n % n] + MASK_SYMBOLS[v % n]


# The default mask: each alphabet character becomes a three-symbol code chosen by its
# position. It hides text from casual reading; it is not encryption.
DEFAULT_MASK = {c: _mask_code(i) for i, c in enumerate(MASK_ALPHABET)}


def _cell_text(name: str, null_as: str) -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit(null_as))


def _replace(df: DataFrame, columns: tuple[str, ...] | list[str], fn) -> DataFrame:
    return df.select(*[fn(c).alias(c) if c in columns else F.col(c) for c in df.columns])


def mask_columns(df: DataFrame, columns: tuple[str, ...] | list[str],
                 mapping: dict[str, str] | None = None, null_as: str = "None") -> DataFrame:
    """Each cell's text (``null_as`` for null), lower-cased by Unicode rules, with every
    character found in ``mapping`` replaced in a single pass."""
    m = char_map_literal(mapping or DEFAULT_MASK)
    return _replace(df, columns, lambda c: map_characters(F.lower(_cell_text(c, null_as)), m))


def encrypt_columns(df: DataFrame, columns: tuple[str, ...] | list[str], key: str,
                    null_as: str = "None") -> DataFrame:
    """Each cell's text (``null_as`` for null) as a Fernet token under ``key``. Equal
    cells give different tokens; the key is visible in the query plan."""
    return _replace(df, columns, lambda c: encrypt_text(_cell_text(c, null_as), key))


def decrypt_columns(df: DataFrame, columns: tuple[str, ...] | list[str], key: str) -> DataFrame:
    """The texts inside Fernet-token cells; a token that does not verify, or is not
    base64 at all, fails the query. Tokens are decoded in a projection of their own so
    each is decoded once, not once per use in the checks."""
    fail = F.raise_error(F.lit("Fernet token failed verification")).cast("binary")
    decoded = _replace(df, columns, lambda c: F.when(
        F.col(c).isNotNull() & token_bytes(F.col(c)).isNull(), fail).otherwise(token_bytes(F.col(c))))
    return _replace(decoded, columns, lambda c: decrypt_bytes(F.col(c), key))


def snapshot_date(name: Column | str) -> Column:
    """The date in the first ten characters of a snapshot name (yyyy-MM-dd), else null."""
    prefix = F.substring(name, 1, 10)
    return F.when(prefix.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(prefix, "yyyy-MM-dd"))


def protected_name(name: Column | str) -> Column:
    """The protected copy's name: the final '.csv' becomes '_safe.csv'."""
    col = F.col(name) if isinstance(name, str) else name
    return F.when(col.endswith(".csv"), F.regexp_replace(col, r"\.csv$", "_safe.csv")) \
        .otherwise(F.concat(col, F.lit("_safe")))


def is_unprotected_recent(name: Column | str, as_of: dt.date, days: int = 60) -> Column:
    """True for names dated after ``as_of - days`` on an odd day of the month and not
    containing 'safe'. Undated names are false, never an error."""
    col = F.col(name) if isinstance(name, str) else name
    d = snapshot_date(col)
    return F.coalesce(
        (d > F.date_sub(F.lit(as_of), days)) & (F.dayofmonth(d) % 2 == 1) & ~col.contains("safe"),
        F.lit(False))


def select_unprotected_snapshots(names: DataFrame, as_of: dt.date, days: int = 60,
                                 column: str = "file_name") -> DataFrame:
    """(file_name, snapshot_date) of the distinct names that qualify for protection."""
    return (names.select(column).distinct().filter(is_unprotected_recent(column, as_of, days))
            .select(F.col(column).alias("file_name"), snapshot_date(column).alias("snapshot_date")))


def snapshot_inventory(rows: DataFrame, column: str = "file_name") -> DataFrame:
    """Per snapshot file: its date (null when the name has none), whether it is protected
    (the name contains 'safe'), and its number of data rows."""
    return (rows.groupBy(column).agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.col(column).alias("file_name"), snapshot_date(column).alias("snapshot_date"),
                    F.col(column).contains("safe").alias("protected"), "row_count")
            .orderBy("file_name"))


def rotate_key(df: DataFrame, columns: tuple[str, ...] | list[str], old_key: str, new_key: str) -> DataFrame:
    """The same texts as new tokens under ``new_key``. A cell that holds no token under
    ``old_key``, a null one included, fails the query."""
    tokens = _replace(df, columns, lambda c: F.coalesce(F.col(c), F.lit("")))
    return encrypt_columns(decrypt_columns(tokens, columns, old_key), columns, new_key)
