"""Streaming queries: each runs its job over the stored tables as a landing folder.

The stored table is streamed as a file source, be it one file or a folder of
part files.  Each job runs twice on the same checkpoint, the second run
being a restart that must find nothing new, and the query returns what the
sink holds afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtlens.plans.aggregator import read_stats
from courtlens.session import scratch_path
from courtlens.sources import tables
from courtlens.streaming import jobs as J


def landing(root: str, table: str) -> str:
    """Pattern that matches the table's file or folder; a file source takes a single file only by pattern."""
    return f"{root.rstrip('/')}/{table}.parque[t]"


def stream_matchup_files(spark: SparkSession, root: str) -> DataFrame:
    """Newly landed raw rows converted into the matchups table, resumable without loss or repeats."""
    base = scratch_path(spark, "stream-matchups")
    for _ in range(2):
        rows = J.raw_stream(spark, landing(root, "matchup_rows"))
        J.stream_matchup_files(rows, f"{base}/sink", f"{base}/touched", f"{base}/checkpoint")
    return J.read_matchup_sink(spark, f"{base}/sink")


def stream_stats_recompute(spark: SparkSession, root: str) -> DataFrame:
    """Season stats kept current as raw rows stream in: only seasons that new rows touched are computed again."""
    base = scratch_path(spark, "stream-stats")
    for _ in range(2):
        rows = J.raw_stream(spark, landing(root, "matchup_rows"))
        J.stream_matchup_files(rows, f"{base}/sink", f"{base}/touched", f"{base}/checkpoint")
        J.recompute_touched_seasons(spark, f"{base}/touched", f"{base}/done", f"{base}/sink", tables.roster_rows(spark, root), f"{base}/final")
    return read_stats(spark, f"{base}/final")


def stream_defender_possessions(spark: SparkSession, root: str) -> DataFrame:
    """Running possession totals per defender and season, kept up to date as raw rows stream in."""
    base = scratch_path(spark, "stream-possessions")
    for _ in range(2):
        rows = J.raw_stream(spark, landing(root, "matchup_rows"))
        J.stream_defender_possessions(rows, f"{base}/sink", f"{base}/checkpoint")
    return J.read_defender_possessions(spark, f"{base}/sink")


def stream_page_attempts(spark: SparkSession, root: str) -> DataFrame:
    """Each run's kept head-to-head rows from page attempts consumed as they land."""
    base = scratch_path(spark, "stream-pages")
    for _ in range(2):
        pages = J.pages_stream(spark, landing(root, "fetched_pages"))
        J.stream_page_attempts(pages, f"{base}/parsed", f"{base}/quarantine", f"{base}/checkpoint")
    return J.kept_rows(spark, f"{base}/parsed")


def fetch_rate_windows(spark: SparkSession, root: str) -> DataFrame:
    """Fetch attempts, successes and errors per run in hourly event-time windows."""
    base = scratch_path(spark, "stream-rates")
    for _ in range(2):
        pages = J.pages_stream(spark, landing(root, "fetched_pages"))
        J.stream_fetch_rates(pages, f"{base}/sink", f"{base}/checkpoint")
    return J.read_fetch_rates(spark, f"{base}/sink")
