"""Stored layers after scraper runs: refreshes, resumed runs, empty tables and comparisons before a refresh.

Pages, players and rows here are made up for the test.
"""

from decimal import Decimal

from pyspark.sql import functions as F

from courtlens import schemas
from courtlens.operators import pages as P
from courtlens.plans import scraper as S
from courtlens.sources.html import parse_first_table
from tests.test_pages import bio_page, bio_row, h2h_page, h2h_row, inputs, page

BIO = bio_page([bio_row(k, f"Def {k}", "AAA", 25, "6-3", 180) for k in (100, 101, 102)])


def stored_row(name, slug, poss="7.1", season="2024-25", pts=0):
    """A row like that of ``h2h_row``, as an earlier run stored it."""
    return (name, 2, "1:52", poss and Decimal(poss), pts, 7, 0, 1, 0, 0, 2, 0.0, 0, 2, 0.0, 0, 0, 0, f"Def {slug}", season, slug)


def stored(spark, *rows):
    return spark.createDataFrame(list(rows), schemas.RAW_MATCHUP_SCHEMA)


def pages(spark, *rows):
    return spark.createDataFrame(list(rows), schemas.FETCHED_PAGES_SCHEMA)


def by_slug(rows):
    return sorted((r["slug"], r["off_player"]) for r in rows.collect())


def no_roster(spark):
    return spark.createDataFrame([], schemas.ROSTER_SCHEMA)


def test_new_table_without_rows_leaves_none_stored(spark, tmp_root):
    base = stored(spark, stored_row("Old", "100"), stored_row("Old", "101"))
    first = pages(
        spark, page(1, 20, "bio", None, 1, BIO), page(2, 20, "head_to_head", "100", 1, h2h_page([h2h_row("New")]), minutes=1),
        page(3, 20, "head_to_head", "102", 1, h2h_page([h2h_row("Other")]), minutes=2),
    )
    out = S.run_scraper(spark, first, base, no_roster(spark), tmp_root)
    assert by_slug(out["raw"]) == [("100", "New"), ("101", "Old"), ("102", "Other")]
    # The next run finds an empty table for one defender and no page for another.
    second = pages(
        spark, page(11, 21, "bio", None, 1, BIO, minutes=60), page(12, 21, "head_to_head", "100", 1, h2h_page([]), minutes=61),
        page(13, 21, "head_to_head", "102", 1, None, "made up failure", minutes=62),
    )
    again = S.run_scraper(spark, second, base, no_roster(spark), tmp_root)
    assert by_slug(again["raw"]) == [("101", "Old"), ("102", "Other")]
    audit = {(r["run_id"], r["slug"]): r["outcome"] for r in again["audit"].collect()}
    assert audit[20, "100"] == audit[21, "100"] == "loaded" and audit[21, "102"] == "failed"


def test_resumed_runs_load_each_defender_once(spark, tmp_root):
    base = stored(spark, stored_row("Old", "100"), stored_row("Old", "100"))
    good = h2h_page([h2h_row("A"), h2h_row("B")])
    runs = pages(
        spark, page(1, 31, "bio", None, 1, BIO, minutes=60), page(2, 30, "bio", None, 1, BIO),
        # The larger run id started later; the first run fails for 101 and finds an empty table for 102.
        page(3, 30, "head_to_head", "100", 1, good, minutes=1), page(4, 30, "head_to_head", "101", 1, None, "made up failure", minutes=2),
        page(5, 30, "head_to_head", "102", 1, h2h_page([]), minutes=3),
        page(6, 31, "head_to_head", "101", 1, good, minutes=61), page(7, 31, "head_to_head", "102", 1, good, minutes=62),
        page(8, 32, "head_to_head", "101", 1, h2h_page([h2h_row("C")]), minutes=90), page(9, 32, "head_to_head", "103", 1, None, None, minutes=91),
    )
    out = S.run_scraper(spark, runs, base, no_roster(spark), tmp_root, from_scratch=False)
    audit = {(r["run_id"], r["slug"]): (r["outcome"], r["stored_rows"]) for r in out["audit"].collect()}
    assert audit == {
        (30, "100"): ("present", 2), (30, "101"): ("failed", 0), (30, "102"): ("loaded", 0),
        (31, "100"): ("present", 2), (31, "101"): ("loaded", 2), (31, "102"): ("present", 0),
        (32, "101"): ("present", 2), (32, "103"): ("failed", 0),
    }
    assert by_slug(out["raw"]) == [("100", "Old"), ("100", "Old"), ("101", "A"), ("101", "B")]


def test_refresh_changes_are_listed_by_opponent(spark):
    same, twice = h2h_row("Same"), h2h_row("Twice")
    s = inputs(spark, [
        page(1, 40, "head_to_head", "100", 1, h2h_page([same, twice, h2h_row("Added"), h2h_row("Moved", "8.0"), h2h_row("Blank", "")])),
        page(2, 40, "head_to_head", "101", 1, h2h_page([same])), page(3, 40, "head_to_head", "102", 1, None, "made up failure"),
        page(4, 40, "head_to_head", "103", 1, h2h_page([])),
    ])
    base = stored(
        spark, stored_row("Same", "100"), stored_row("Twice", "100"), stored_row("Twice", "100"), stored_row("Moved", "100"),
        stored_row("Blank", "100", None), stored_row("Added ", "100"), stored_row(None, "100", None), stored_row("Gone", "102"), stored_row("Gone", "103", "1.5"),
    )
    found = P.refetch_changes(base, s.records, P.winning_fetches(s.chosen, s.starts))
    assert {tuple(r)[1:] for r in found.collect()} == {
        ("100", "Twice", "changed", 2, 1, 14.2, 7.1), ("100", "Added", "added", 0, 1, None, 7.1), ("100", "Moved", "changed", 1, 1, 7.1, 8.0),
        ("100", "Added ", "dropped", 1, 0, 7.1, None), ("100", None, "dropped", 1, 0, None, None), ("103", "Gone", "dropped", 1, 0, 1.5, None),
    }


def test_pairs_by_id_ignore_names(spark):
    def linked(player, name, poss="1.0"):
        return h2h_row(name, poss).replace("/stats/player/9/", f"/stats/player/{player}/")

    table = h2h_page([
        linked(1, "Al"), linked(2, "Al"), linked(3, "Bo"), linked(3, "B. O.", "2.5"), linked(4, "No poss", ""),
        h2h_row("x").replace('<a href="/stats/player/9/">x</a>', "plain"), h2h_row("y").replace(' href="/stats/player/9/"', ""),
    ])
    s = inputs(spark, [page(1, 40, "head_to_head", "100", 1, table)])
    found = P.guarding_pairs(P.head_to_head_records(s.parsed, linked=True), P.winning_fetches(s.chosen, s.starts))
    assert {tuple(r)[2:] for r in found.collect()} == {("1", 1, 1.0, 0), ("2", 1, 1.0, 0), ("3", 2, 3.5, 0), ("4", 1, None, 0), (None, 2, 14.2, 0)}


def test_scripts_and_styles_are_no_cell_text():
    html = "<table><tr><td>a<script>var x = '<td>';</script>b</td><td><style>p {}</style></td><td>1 < 2<!-- no --></td></tr></table>"
    assert [cell[3] for cell in parse_first_table(html)[1][0]] == ["a b", None, "1 < 2"]


def test_rows_taken_whole_equal_rows_read_by_tags():
    rows = '<tr><th> A </th><td>1 &lt; 2</td></tr><tr><td><a href="/p/?a=1&amp;b=2">N&#39;o</a></td><td><a href=""> </a></td><td></td></tr><tr></tr>'
    want = [
        [("th", False, None, "A"), ("td", False, None, "1 < 2")],
        [("td", True, "/p/?a=1&b=2", "N'o"), ("td", True, "", None), ("td", False, None, None)], [],
    ]
    # Rows outside of the table don't count, and a row ends the one before it.
    for page in (f"{rows}<table>{rows}</table>{rows}", f"<table>{rows.replace('<tr>', '<TR>')}</table>"):
        assert parse_first_table(page) == (True, want)
    assert parse_first_table(f"<table><tr><td>open{rows}")[1] == [[("td", False, None, "open")], *want]


def test_only_changed_seasons_are_recomputed(spark, tmp_root):
    import os

    from courtlens.operators import aggregate as A
    from tests.test_golden_season import MATCHUPS, SEASON, raw_row, roster_df

    raw = spark.createDataFrame([raw_row(*m) for m in MATCHUPS] + [raw_row(*m, season="2024-25") for m in MATCHUPS], schemas.RAW_MATCHUP_SCHEMA)
    roster = roster_df(spark).unionByName(roster_df(spark, season="2024-25"))
    fetched = pages(spark, page(1, 20, "bio", None, 1, BIO), page(2, 20, "head_to_head", "100", 1, h2h_page([h2h_row("Def 101"), h2h_row("Def 102")]), minutes=1))
    after = S.run_stats_after_scrape(spark, fetched, raw, roster, tmp_root)
    before = A.stats_table(A.players_table(roster), A.matchups_table(raw)).where(F.col("season") == SEASON)
    kept = after.where(F.col("season") == SEASON)
    assert kept.exceptAll(before).count() == 0 and before.exceptAll(kept).count() == 0 and before.count() > 0
    assert [(r["player"], r["poss_total"]) for r in after.where(F.col("season") != SEASON).collect()] == [("Def 100", 14.2)]
    assert [x for x in os.listdir(f"{tmp_root}/final/stats") if x.startswith("season")] == ["season_key=2024-25"]
