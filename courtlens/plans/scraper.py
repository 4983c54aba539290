"""Scraper queries and jobs: stored page fetches to rosters, raw rows and audits.

Where several branches read them, pages are parsed once per query and
checkpointed to the shared checkpoint folder, so the branches (attempt status,
head-to-head records, bio rosters) neither re-parse nor depend on a lineage
that includes the Python parse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtlens import schemas
from courtlens.operators import aggregate as A
from courtlens.operators import pages as P
from courtlens.plans import aggregator as AG
from courtlens.session import checkpoint_dir, scratch_path
from courtlens.sources import layers, sinks, tables


class ScrapeInputs:
    """The parsed pages of one job and the tables derived from them; ``kind`` leaves other pages unparsed."""

    def __init__(self, spark: SparkSession, pages: DataFrame, kind: str | None = None):
        checkpoint_dir(spark)
        self.parsed = P.parsed_pages(pages.where(F.col("kind") == kind) if kind else pages).checkpoint(eager=True)
        self.status = P.attempt_status(self.parsed)
        self.chosen = P.first_successful_attempt(self.status)
        self.records = P.head_to_head_records(self.parsed)
        self.roster = P.roster_from_bio(self.parsed)
        self.starts = P.run_starts(pages)

    def tagged(self) -> DataFrame:
        return P.tag_matchups(self.records, self.chosen, self.roster)


def _inputs(spark: SparkSession, root: str, kind: str | None = None) -> ScrapeInputs:
    return ScrapeInputs(spark, tables.fetched_pages(spark, root), kind)


def _parsed(spark: SparkSession, root: str, kind: str) -> DataFrame:
    """Parsed pages of one kind, for a query that reads them once; no other page is parsed."""
    return P.parsed_pages(tables.fetched_pages(spark, root).where(F.col("kind") == kind))


def bio_table_cells(spark: SparkSession, root: str) -> DataFrame:
    """Ordered cell slots of every row of the first table of each successful bio page."""
    return P.bio_table_cells(_parsed(spark, root, "bio"))


def roster_from_bio_pages(spark: SparkSession, root: str) -> DataFrame:
    """Each run's season bio page parsed into roster rows, stored by run and read back."""
    return _stored(spark, _inputs(spark, root, "bio").roster, ["run_id"], "run-rosters")


def _stored(spark: SparkSession, rows: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Rows as written to a new folder, in the parts that ``keys`` name."""
    path = scratch_path(spark, name)
    sinks.write_partitioned_parquet(rows, path, keys)
    return spark.read.schema(rows.schema).parquet(path).select(rows.columns)


def head_to_head_records(spark: SparkSession, root: str) -> DataFrame:
    """Typed rows of the first table of every head-to-head page."""
    return P.head_to_head_records(_parsed(spark, root, "head_to_head"))


def first_successful_attempt(spark: SparkSession, root: str) -> DataFrame:
    """Per run and defender page, the kept attempt or whether the scraper gave up."""
    return _inputs(spark, root).chosen


def matchups_from_head_to_head_pages(spark: SparkSession, root: str) -> DataFrame:
    """Each run's kept head-to-head table as raw matchup rows tagged with the defender."""
    return _inputs(spark, root).tagged()


def page_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Every fetch attempt whose page cannot be used, with the reason, as stored in a table of its own."""
    return _stored(spark, P.page_quarantine(_inputs(spark, root).status), ["run_id"], "page-quarantine")


def ingest_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per run and defender page: the ingest outcome, table shape and errors."""
    s = _inputs(spark, root)
    return P.ingest_audit(s.status, s.chosen, s.roster)


def roster_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Stored rosters, with seasons that have fetched bio pages overwritten by the newest listings."""
    s = _inputs(spark, root, "bio")
    return store_rosters(s, tables.roster_rows(spark, root), scratch_path(spark, "rosters"))


def roster_team_changes(spark: SparkSession, root: str) -> DataFrame:
    """Runs in which a player's bio-page team differs from the previous run that listed them."""
    s = _inputs(spark, root, "bio")
    return P.roster_team_changes(s.roster, s.starts)


def _scraped(spark: SparkSession, root: str, from_scratch: bool = True) -> dict[str, DataFrame]:
    """The scraper job over all stored tables, written to a new folder."""
    pages, raw, roster = tables.fetched_pages(spark, root), tables.matchup_rows(spark, root), tables.roster_rows(spark, root)
    return run_scraper(spark, pages, raw, roster, scratch_path(spark, "scrape"), from_scratch=from_scratch)


def scrape_season(spark: SparkSession, root: str) -> DataFrame:
    """The raw matchup layer after all stored fetches are applied to the stored rows and written."""
    return _scraped(spark, root)["raw"]


def resume_scrape(spark: SparkSession, root: str) -> DataFrame:
    """Outcome of every defender in every run, when each run fetches only defenders that are not stored yet."""
    return _scraped(spark, root, from_scratch=False)["audit"]


def refetch_changes(spark: SparkSession, root: str) -> DataFrame:
    """Opponents whose stored rows a refresh from the fetched pages would add, drop or change."""
    s = _inputs(spark, root, "head_to_head")
    return P.refetch_changes(tables.matchup_rows(spark, root), s.records, P.winning_fetches(s.chosen, s.starts))


def guarding_pairs_by_id(spark: SparkSession, root: str) -> DataFrame:
    """Who guarded whom by player id, from the links in the newest fetched tables."""
    s = _inputs(spark, root, "head_to_head")
    return P.guarding_pairs(P.head_to_head_records(s.parsed, linked=True), P.winning_fetches(s.chosen, s.starts))


def stats_after_scrape(spark: SparkSession, root: str) -> DataFrame:
    """Season stats for every season after the stored fetches are applied to rosters and raw rows.

    Only seasons that the fetches changed go through the updated layers and are
    written; the others come from the stored tables as they are.
    """
    pages, raw, roster = tables.fetched_pages(spark, root), tables.matchup_rows(spark, root), tables.roster_rows(spark, root)
    return run_stats_after_scrape(spark, pages, raw, roster, scratch_path(spark, "stats-after-scrape"))


def page_worklist(spark: SparkSession, root: str) -> DataFrame:
    """The fetch list: one bio URL per season, one head-to-head URL per rostered player."""
    return P.page_worklist(tables.roster_rows(spark, root))


def resume_worklist(spark: SparkSession, root: str, from_scratch: bool = False) -> DataFrame:
    """Roster players whose head-to-head file still has to be fetched."""
    return P.resume_worklist(
        tables.roster_rows(spark, root), tables.matchup_rows(spark, root), from_scratch
    )


def store_rosters(s: ScrapeInputs, stored: DataFrame, path: str, rosters: DataFrame | None = None) -> DataFrame:
    """Overwrite the rosters of seasons with a parsed bio page, no other; returns all seasons' rosters as stored.

    ``rosters`` are the new ones: by default the newest listing of each player.
    """
    seasons = s.roster.select("season").distinct()
    if rosters is None:
        rosters = P.roster_upsert(stored, s.roster, s.starts).join(seasons, "season", "left_semi").select(stored.columns)
    layers.replace_parts(rosters, seasons, path)
    return layers.laid_over(stored, path, ["season"])


def run_scraper(
    spark: SparkSession,
    pages: DataFrame,
    stored_raw: DataFrame,
    stored_roster: DataFrame,
    out_root: str,
    seasons: list[str] | None = None,
    from_scratch: bool = True,
) -> dict[str, DataFrame]:
    """The whole scraper job over stored fetches for the given seasons.

    * rosters: seasons with a parsed bio page are rewritten (``roster/``), no other;
    * raw rows: the file ``raw/season=<s>/slug=<id>`` is replaced only for defender
      pages with a newer kept table, which may have no rows; a page whose
      attempts all failed keeps its stored rows;
    * ``audit/`` gets one row per run and defender page; earlier runs' rows stay.

    Resume mode (``from_scratch=False``) is for runs that skip defenders already
    stored: of each other defender the oldest kept table is stored and never
    replaced, a season's roster is that of its last run, and the audit says for
    each run who was present (see ``operators.pages.resumed_outcomes``).

    Returns the layers as read back: raw, roster and audit, and ``changed``, the
    seasons that have new rows or a new roster.
    """
    if seasons:
        pages = pages.where(F.col("season").isin(list(seasons)))
    s = ScrapeInputs(spark, pages)
    root, parts = out_root.rstrip("/"), ["season", "slug"]
    winners = P.winning_fetches(s.chosen, s.starts, newest=from_scratch)
    if not from_scratch:
        winners = winners.join(stored_raw.select(*parts).distinct(), parts, "left_anti")
    winners = winners.checkpoint()
    fresh = P.rows_of_winners(s.tagged(), winners).checkpoint()
    layers.replace_parts(fresh, winners.select(*parts), f"{root}/raw", spread=True)
    rosters = None if from_scratch else P.last_rosters(s.roster, s.starts)
    roster = store_rosters(s, stored_roster, f"{root}/roster", rosters)
    audit = P.ingest_audit(s.status, s.chosen, s.roster)
    if not from_scratch:
        audit = P.resumed_outcomes(audit, stored_raw, winners, fresh, s.starts)
    sinks.write_partitioned_parquet(audit, f"{root}/audit", ["run_id"])
    return {
        "raw": layers.laid_over(stored_raw.select(*schemas.RAW_MATCHUP_COLUMNS), f"{root}/raw", parts, spread=True),
        "roster": roster,
        "audit": spark.read.schema(audit.schema).parquet(f"{root}/audit").select(audit.columns),
        "changed": winners.select("season").unionByName(s.roster.select("season")).distinct(),
    }


def run_stats_after_scrape(
    spark: SparkSession,
    pages: DataFrame,
    stored_raw: DataFrame,
    stored_roster: DataFrame,
    out_root: str,
) -> DataFrame:
    """Scrape, then recompute and rewrite the stats of only the seasons that changed.

    A season changed when a defender page got a newer kept table or a bio page
    was parsed for it; other seasons' stats files are left untouched.  Returns the
    stats of all seasons.
    """
    root = out_root.rstrip("/")
    result = run_scraper(spark, pages, stored_raw, stored_roster, f"{root}/layers")
    # One row per season: a bounded list.
    changed = [r["season"] for r in result["changed"].collect()]
    others = ~F.col("season").isin(changed)
    untouched = A.stats_table(A.players_table(stored_roster.where(others)), A.matchups_table(stored_raw.where(others)))
    if not changed:
        return untouched
    return untouched.unionByName(AG.run_aggregator(spark, result["roster"], result["raw"], f"{root}/final", changed))


PAGE_WORKLIST_SQL = """
SELECT DISTINCT season, 'bio' AS kind, CAST(NULL AS VARCHAR) AS slug,
       'https://stats.example/stats/players/bio/?Season=' || season || '&SeasonType=Regular%20Season' AS url
FROM roster_rows
UNION ALL
SELECT DISTINCT season, 'head_to_head' AS kind, player_url AS slug,
       'https://stats.example/stats/player/' || player_url || '/head-to-head/?Season=' || season
       || '&SeasonType=Regular%20Season' AS url
FROM roster_rows
"""

RESUME_WORKLIST_SQL = """
SELECT DISTINCT season, player_url,
       'https://stats.example/stats/player/' || player_url || '/head-to-head/?Season=' || season
       || '&SeasonType=Regular%20Season' AS url
FROM roster_rows r
WHERE NOT EXISTS (SELECT 1 FROM matchup_rows m WHERE m.slug = r.player_url AND m.season = r.season)
"""
