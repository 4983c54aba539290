"""The whole aggregator and scraper jobs: what they write and what they leave alone.

Rosters, rows and pages here are made up for the test.
"""

import glob
import os

from courtlens import schemas
from courtlens.plans import aggregator as AG
from courtlens.plans import scraper as S
from tests.test_golden_season import MATCHUPS, SEASON, raw_df, raw_row, roster_df
from tests.test_pages import bio_page, bio_row, h2h_page, h2h_row, page


def read_lines(folder):
    out = []
    for f in sorted(glob.glob(os.path.join(folder, "*.csv"))):
        with open(f) as fh:
            out.append(fh.read().splitlines())
    return out


def test_aggregator_writes_season_csvs(spark, tmp_root):
    roster = roster_df(spark)
    raw = raw_df(spark, [raw_row(*m) for m in MATCHUPS])
    AG.run_aggregator(spark, roster, raw, tmp_root)
    stats_files = read_lines(os.path.join(tmp_root, "stats", f"season_key={SEASON}"))
    assert stats_files and all(lines[0] == ",".join(schemas.STATS_CSV_HEADERS) for lines in stats_files)
    rows = [line.split(",") for lines in stats_files for line in lines[1:]]
    di = next(r for r in rows if r[0] == "Di")
    assert di[3] == "" and di[13] == ""
    matchup_files = read_lines(os.path.join(tmp_root, "matchups", f"season_key={SEASON}"))
    assert matchup_files[0][0] == ",".join(schemas.MATCHUPS_CSV_HEADERS)
    assert sum(len(lines) - 1 for lines in matchup_files) == len(MATCHUPS)
    before = sorted(glob.glob(os.path.join(tmp_root, "stats", f"season_key={SEASON}", "*")))
    other = raw_df(spark, [raw_row(d, o, p, a, f, t, season="2001-02") for d, o, p, a, f, t in MATCHUPS])
    AG.run_aggregator(spark, roster_df(spark, season="2001-02"), other, tmp_root, seasons=["2001-02"])
    assert sorted(glob.glob(os.path.join(tmp_root, "stats", f"season_key={SEASON}", "*"))) == before
    back = AG.read_stats(spark, tmp_root)
    assert {r["season"] for r in back.collect()} == {SEASON, "2001-02"}


def test_scraper_replaces_only_fresh_defenders(spark, tmp_root):
    from decimal import Decimal

    pages = spark.createDataFrame(
        [
            page(1, 20, "bio", None, 1, bio_page([bio_row(100, "Def A", "AAA", 25, "6-3", 180)])),
            page(2, 20, "head_to_head", "100", 1, h2h_page([h2h_row("New")]), minutes=1),
            page(3, 20, "head_to_head", "101", 1, None, "made up failure", minutes=2),
        ],
        schemas.FETCHED_PAGES_SCHEMA,
    )
    stored = spark.createDataFrame(
        [("Old", 1, "1:00", Decimal("1.0"), 0, 0, 0, 0, 0, 0, 0, 0.0, 0, 0, 0.0, 0, 0, 0, "Def A", "2024-25", "100"),
         ("Keep", 1, "1:00", Decimal("1.0"), 0, 0, 0, 0, 0, 0, 0, 0.0, 0, 0, 0.0, 0, 0, 0, "Def B", "2024-25", "101")],
        schemas.RAW_MATCHUP_SCHEMA,
    )
    roster = spark.createDataFrame(
        [("100", "Def A", "OLD", 24, 75, 180, "2024-25"), ("9", "Other", "ZZZ", 30, 80, 200, "2023-24")],
        schemas.ROSTER_SCHEMA,
    )
    out = S.run_scraper(spark, pages, stored, roster, tmp_root)
    assert {(r["slug"], r["off_player"]) for r in out["raw"].collect()} == {("100", "New"), ("101", "Keep")}
    written = {os.path.basename(p) for p in glob.glob(os.path.join(tmp_root, "raw", "season=2024-25", "*"))}
    assert written == {"slug=100"}
    roster_seasons = {os.path.basename(p) for p in glob.glob(os.path.join(tmp_root, "roster", "season=*"))}
    assert roster_seasons == {"season=2024-25"}
    assert {r["team"] for r in out["roster"].where("season = '2024-25'").collect()} == {"AAA"}
    audit = {r["slug"]: r["outcome"] for r in spark.read.parquet(os.path.join(tmp_root, "audit")).collect()}
    assert audit == {"100": "loaded", "101": "failed"}
    resumed = S.run_scraper(spark, pages, stored, roster, os.path.join(tmp_root, "resume"), from_scratch=False)
    assert {(r["slug"], r["off_player"]) for r in resumed["raw"].collect()} == {("100", "Old"), ("101", "Keep")}


def test_seasons_without_new_pages_keep_their_stats(spark):
    from pyspark.sql import functions as F

    from tests.conftest import data_root

    root = data_root("sf0.001")
    paged = [r["season"] for r in spark.read.parquet(f"{root}/fetched_pages.parquet").select("season").distinct().collect()]
    after = S.stats_after_scrape(spark, root).where(~F.col("season").isin(paged))
    before = AG.stats(spark, root).where(~F.col("season").isin(paged))
    assert before.count() > 0
    assert after.exceptAll(before).count() == 0 and before.exceptAll(after).count() == 0
