"""Join helpers that broadcast a side only after checking its size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Bounds for a broadcast side. Lookups (zones, calendars, zone versions) and the file lists of a table stay
# far below them; a larger side is joined with a shuffle instead, where adaptive execution still decides.
BROADCAST_ROW_LIMIT = 2_000_000
BROADCAST_BYTE_LIMIT = 64 * 1024 * 1024


def _width(field: T.StructField) -> Column:
    """Approximate in-memory bytes of one value: its length for text and binary, a fixed width otherwise."""
    col = F.col(f"`{field.name}`")
    if isinstance(field.dataType, (T.StringType, T.BinaryType)):
        return F.coalesce(F.octet_length(col), F.lit(0)) + 8
    if isinstance(field.dataType, (T.ArrayType, T.MapType, T.StructType)):
        return F.coalesce(F.octet_length(F.to_json(col)), F.lit(0)) + 8
    return F.lit(16 if isinstance(field.dataType, T.DecimalType) else 8)


def small_side(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT, max_bytes: int = BROADCAST_BYTE_LIMIT) -> DataFrame:
    """``df`` with a broadcast hint when it holds at most ``max_rows`` rows and about ``max_bytes`` bytes.

    One aggregate with partial sums in every task measures both.
    """
    widths = [_width(f) for f in df.schema.fields] or [F.lit(0)]
    row_bytes = widths[0]
    for w in widths[1:]:
        row_bytes = row_bytes + w
    probe = df.agg(F.count("*").alias("n"), F.sum(row_bytes).alias("b")).first()
    fits = probe["n"] <= max_rows and (probe["b"] or 0) <= max_bytes
    return F.broadcast(df) if fits else df
