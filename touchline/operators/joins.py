"""Join helpers shared by the operators."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Every executor holds a broadcast table in memory, so larger ones are joined by shuffling.
BROADCAST_MAX_BYTES = 128 * 1024 * 1024


def table_bytes(df: DataFrame) -> int:
    """About how much memory the rows of ``df`` take: eight bytes a value and row, and the values as text."""
    texts = [F.coalesce(F.octet_length(F.col(f"`{name}`").cast("string")), F.lit(0)) for name in df.columns]
    row = reduce(lambda a, b: a + b, texts, F.lit(8 * (len(texts) + 1)).cast("bigint"))
    return df.agg(F.coalesce(F.sum(row), F.lit(0))).first()[0]


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Hint a broadcast of ``df`` only after checking that it takes up to ``max_bytes``.

    Beyond the bound the plain DataFrame is returned and Spark chooses a
    shuffle join (or a runtime broadcast under adaptive execution).
    """
    return F.broadcast(df) if table_bytes(df) <= max_bytes else df
