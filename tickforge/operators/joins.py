"""Joins against dimension tables whose size is checked before they are broadcast.

A dimension (the sector map, the stock dimension, a list of dates) is shipped whole to every
task only after one bounded pass over it proves both its row count and its data size small.
Otherwise the join stays a shuffle join, where adaptive execution still handles skewed keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest dimension shipped whole to every task: at most this many rows and this many bytes of
# column data (string bytes plus 8 bytes per other value), well inside executor memory.
MAX_BROADCAST_ROWS = 2_000_000
MAX_BROADCAST_BYTES = 64 * 1024 * 1024



def _value_bytes(df: DataFrame) -> F.Column:
    sizes = []
    for field in df.schema.fields:
        col = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (T.StringType, T.BinaryType)):
            sizes.append(F.coalesce(F.octet_length(col), F.lit(0)))
        else:
            sizes.append(F.lit(8))
    total = F.lit(0)
    for size in sizes:
        total = total + size
    return total.cast("long")


def has_at_most(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS,
                max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """True when ``df`` has at most ``max_rows`` rows and ``max_bytes`` bytes of column data.

    Reads at most ``max_rows + 1`` rows.  Measured on every call, since a table may have grown since the last one.
    """
    sample = df.limit(max_rows + 1)
    row = sample.agg(F.count(F.lit(1)).alias("n"), F.sum(_value_bytes(df)).alias("b")).first()
    return row["n"] <= max_rows and (row["b"] or 0) <= max_bytes


def sized_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS,
                    max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """``broadcast(df)`` when its measured size is within the bounds, otherwise ``df`` unchanged,
    so the join falls back to a shuffle join (with adaptive skew handling)."""
    return F.broadcast(df) if has_at_most(df, max_rows, max_bytes) else df
