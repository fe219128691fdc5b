"""Seeded, partition-independent random draws.

``rand(seed)`` depends on how rows fall into partitions, so a re-run or a retried task
on a cluster can pick differently. A draw here is a pure function of the seed, a purpose
label and a row key: the first 15 hex digits of ``md5('<seed>:<purpose>:<key>')`` read as
an integer, modulo ``m``. Different purposes give independent draws for the same row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def draw(seed: int | str, purpose: str, key: Column | str, m: int | Column) -> Column:
    """An integer in ``[0, m)``, uniform up to a bias below 2**-40 for m under a million."""
    text = F.concat_ws(":", F.lit(str(seed)), F.lit(purpose), F.col(key) if isinstance(key, str) else key)
    bits = F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("bigint")
    modulus = m if isinstance(m, Column) else F.lit(int(m)).cast("bigint")
    return F.pmod(bits, modulus)


def draw_sql(seed: int | str, purpose: str, key_sql: str, m_sql: str) -> str:
    """The same draw as DuckDB SQL, for checking generated tables."""
    return (f"(('0x' || substr(md5('{seed}:{purpose}:' || ({key_sql})), 1, 15))::BIGINT "
            f"% ({m_sql}))")
