"""Broadcasts behind a size check, and stored steps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtlens.session import scratch_path

# Rows of a few numbers each that every executor can hold.
MOST_ROWS = 1_000_000
# Bytes of text that every executor can hold beside its work.
MOST_BYTES = 32 << 20


def small_side(df: DataFrame, most_rows: int = MOST_ROWS) -> DataFrame:
    """A stored table of narrow rows as a join side: broadcast if it has at most ``most_rows``, else shuffled."""
    return F.broadcast(df) if df.limit(most_rows + 1).count() <= most_rows else df


def small_texts(df: DataFrame, n_bytes: Column, most_bytes: int = MOST_BYTES) -> DataFrame:
    """A stored table with texts as a join side: broadcast if its texts have at most ``most_bytes``, else shuffled.

    ``n_bytes`` tells how many bytes of text a row holds.
    """
    return F.broadcast(df) if (df.agg(F.sum(n_bytes)).first()[0] or 0) <= most_bytes else df


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows as written to a new table: cuts the lineage like a checkpoint, but packs columns that repeat."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
