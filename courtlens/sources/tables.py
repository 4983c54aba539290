"""Readers for the stored input tables.

``root`` is a folder holding one Parquet dataset per table
(``<root>/<name>.parquet``).  Reads go through ``spark.read.parquet`` so
column pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtlens import schemas


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet``, a file or a folder of part files."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def roster_rows(spark: SparkSession, root: str) -> DataFrame:
    """Parsed bio-page rows, one per player and season (the roster CSV)."""
    return read_table(spark, root, "roster_rows").select(*schemas.ROSTER_COLUMNS)


def matchup_rows(spark: SparkSession, root: str) -> DataFrame:
    """Raw head-to-head rows, one per defender-file line."""
    return read_table(spark, root, "matchup_rows").select(*schemas.RAW_MATCHUP_COLUMNS)


def fetched_pages(spark: SparkSession, root: str) -> DataFrame:
    """One row per page fetch attempt, with the rendered page."""
    df = read_table(spark, root, "fetched_pages")
    return df.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.FETCHED_PAGES_SCHEMA.fields]
    )


def scrape_log(spark: SparkSession, root: str) -> DataFrame:
    """Scraper log lines, one row per line."""
    return read_table(spark, root, "scrape_log").select("log_name", "line_no", "line")
