"""Queries on players over time, most of them over the layers as the fetched pages update them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtlens.operators import aggregate as A
from courtlens.operators import history as H
from courtlens.operators import pages as P
from courtlens.plans import logs
from courtlens.plans.scraper import ScrapeInputs
from courtlens.sources import tables


class Refreshed:
    """Rosters and raw rows after all fetched pages are applied to the stored ones, and the fetches that won."""

    def __init__(self, spark: SparkSession, root: str):
        pages = tables.fetched_pages(spark, root)
        s = ScrapeInputs(spark, pages)
        self.stored_raw, self.stored_roster = tables.matchup_rows(spark, root), tables.roster_rows(spark, root)
        self.raw = P.apply_fetches(self.stored_raw, s.tagged(), s.chosen, s.starts).checkpoint()
        self.roster = P.roster_upsert(self.stored_roster, s.roster, s.starts).checkpoint()
        self.winners = P.winning_fetches(s.chosen, s.starts).join(pages.select("fetch_id", "fetched_at"), "fetch_id")
        self.seasons = self.winners.select("season").unionByName(s.roster.select("season")).distinct()


def opponent_player_ids(spark: SparkSession, root: str) -> DataFrame:
    """Every stored matchup row with its opponent's player id, as far as the rosters tell it."""
    return H.opponent_ids(tables.matchup_rows(spark, root), tables.roster_rows(spark, root))


def points_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Forecast of each pair's points per 100 possessions from earlier seasons, beside what came of it."""
    return H.points_forecast(tables.matchup_rows(spark, root)).drop("plain")


def forecast_errors(spark: SparkSession, root: str) -> DataFrame:
    """Error of the points forecast in each season, beside that of a plain average."""
    return H.forecast_errors(H.points_forecast(tables.matchup_rows(spark, root)))


def stats_refresh_impact(spark: SparkSession, root: str) -> DataFrame:
    """Defenders whose season stats a refresh from the fetched pages moves, and whether their own rows did it."""
    r = Refreshed(spark, root)

    def touched(rows: DataFrame) -> DataFrame:
        return rows.join(F.broadcast(r.seasons), "season", "left_semi").select(rows.columns)

    stored, fresh = ((touched(roster), touched(raw)) for roster, raw in ((r.stored_roster, r.stored_raw), (r.roster, r.raw)))
    old, new = (A.stats_table(A.players_table(roster), A.matchups_table(raw)) for roster, raw in (stored, fresh))
    return H.refresh_impact(old, new, stored[1], fresh[1])


def file_freshness(spark: SparkSession, root: str) -> DataFrame:
    """When every defender's stored rows were fetched, and how far they lag behind the season's newest."""
    r = Refreshed(spark, root)
    # Log times carry no zone; they are in UTC, whatever the session's zone is.
    loaded = logs.scrape_log_outcomes(spark, root).where("outcome = 'loaded'").withColumn(
        "logged_at", F.from_utc_timestamp("logged_at", F.current_timezone())
    )
    return H.file_freshness(r.roster, r.raw, r.winners, loaded)


def team_stints(spark: SparkSession, root: str) -> DataFrame:
    """Players' stints of consecutive seasons with one team, and the possessions they guarded in each."""
    r = Refreshed(spark, root)
    return H.team_stints(r.roster, r.raw)
