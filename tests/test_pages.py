"""Rendered pages extract back to their rows; attempt rules pick the kept table.

All pages, names and errors here are made up for the test.
"""

import datetime as dt
from decimal import Decimal

from courtlens import schemas
from courtlens.operators import pages as P
from courtlens.plans.scraper import ScrapeInputs
from courtlens.sources.html import parse_first_table

H2H_HEAD = ["MATCHUP", "GP", "MATCHUP MIN", "PARTIAL  POSS", "PTS", "TEAMPTS", "AST", "TOV", "BLK",
            "FGM", "FGA", "FG%", "3PM", "3PA", "3P%", "FTM", "FTA", "SFL"]


def bio_page(rows, extra=""):
    head = "<tr><th>Player</th><th>Team</th><th>GP</th><th>Age</th><th>Height</th><th>Weight</th></tr>"
    body = "".join(rows)
    return f"<html><body><table><thead>{head}</thead><tbody>{body}</tbody></table>{extra}</body></html>"


def bio_row(pid, name, team, age, height, weight):
    return (f'<tr><td><a href="/stats/player/{pid}/">{name}</a></td><td><a href="/stats/team/x/">{team}</a></td>'
            f"<td>5</td><td>{age}</td><td>{height}</td><td>{weight}</td></tr>")


def h2h_page(rows, headers=H2H_HEAD, extra=""):
    head = "".join(f"<th>{h}</th>" for h in headers)
    body = "".join(rows)
    return (f"<html><body><table><thead><tr>{head}</tr></thead><tbody>{body}</tbody></table>{extra}"
            "</body></html>")


def h2h_row(name, poss="7.1", close=True):
    cells = [f'<a href="/stats/player/9/">{name}</a>', "2", "1:52", poss, "0", "7", "0", "1", "0",
             "0", "2", "0.0", "0", "2", "0.0", "0", "0", "0"]
    end = "</td>" if close else ""
    return "<tr>" + "".join(f"<td>{c}{end}" for c in cells) + "</tr>"


T0 = dt.datetime(2025, 1, 1, 9, 0, 0)


def page(fid, run, kind, slug, attempt, html, error=None, minutes=0, season="2024-25"):
    return (fid, run, season, kind, slug, attempt, T0 + dt.timedelta(minutes=minutes), html, error)


def inputs(spark, rows):
    return ScrapeInputs(spark, spark.createDataFrame(rows, schemas.FETCHED_PAGES_SCHEMA))


def test_cell_text_rules():
    html = ("<table><tr><td> <span> A </span>  <b></b> B&#39;s </td><td></td><td>x<td>y</tr>"
            "<tr><td><a>no link</a></td></tr></table><table><tr><td>second</td></tr></table>")
    found, rows = parse_first_table(html)
    assert found
    assert rows[0] == [("td", False, None, "A B's"), ("td", False, None, None),
                       ("td", False, None, "x"), ("td", False, None, "y")]
    assert rows[1] == [("td", True, None, "no link")]
    assert len(rows) == 2
    assert parse_first_table("<div>Loading&hellip;</div>") == (False, [])


def test_bio_rows(spark):
    rows = [
        bio_row(1, "Ava O&#39;Neil", "AAA", 25, "6-3", 180),
        bio_row(2, "<span class='n'>Bo</span>", "BBB", 26, "6-4", 200),
        '<tr><td><a>Cy</a></td><td><a href="/t/">CCC</a></td><td>1</td><td>27</td><td>6-6</td><td>210</td></tr>',
        bio_row(4, "Di", "DDD", 28, "6-7", "&mdash;"),
        '<tr><td><a href="/stats/player/5/">Ed</a></td><td></td><td>1</td><td>29</td><td>6-9</td><td>230</td></tr>',
        '<tr><td><a href="/stats/player/7/">Gus</a></td><td><a href="/t/"> </a></td><td>1</td><td>29</td>'
        '<td>6-9</td><td>230</td></tr>',
        bio_row(6, "Flo", "FFF", "30.0", "6-10", 250),
    ]
    s = inputs(spark, [page(1, 10, "bio", None, 1, bio_page(rows, "<table><tr><td>x</td></tr></table>"))])
    cells = {r["row_no"]: r["slots"] for r in P.bio_table_cells(s.parsed).collect()}
    assert cells[0] == []
    assert cells[1] == ["/stats/player/1/", "Ava O'Neil", "/stats/team/x/", "AAA", "5", "25", "6-3", "180"]
    assert cells[3][0] is None
    got = {r["player_url"]: r for r in s.roster.collect()}
    # A blank team cell without a link gives one slot instead of two, so that
    # row is too short and drops; an empty team link gives a null team.
    assert set(got) == {"1", "2", "7"}
    assert got["1"]["player"] == "Ava O'Neil" and got["1"]["height"] == 75
    assert got["2"]["player"] == "Bo"
    assert got["7"]["team"] is None and got["7"]["height"] == 81


def test_head_to_head_records_and_attempts(spark):
    good = h2h_page([h2h_row("Zed "), h2h_row("Yan", poss="", close=False)])
    bad_header = h2h_page([h2h_row("Q")], headers=["NAME"] + H2H_HEAD[1:])
    rows = [
        page(1, 10, "bio", None, 1, bio_page([bio_row(100, "Def A", "AAA", 25, "6-3", 180),
                                               bio_row(101, "Def B", "BBB", 25, "6-3", 180)])),
        # first try succeeds
        page(2, 10, "head_to_head", "100", 1, good),
        # fails, then succeeds
        page(3, 10, "head_to_head", "101", 1, None, "TimeoutException: made up"),
        page(4, 10, "head_to_head", "101", 2, good, minutes=1),
        # two successes: the first one is kept
        page(5, 10, "head_to_head", "102", 1, good),
        page(6, 10, "head_to_head", "102", 2, h2h_page([h2h_row("Other")])),
        # a page with a table but no MATCHUP header, and an empty page
        page(7, 10, "head_to_head", "103", 1, bad_header),
        page(8, 10, "head_to_head", "103", 2, None, None),
    ] + [
        # ten failures, then a success past the cap: gave up
        page(100 + i, 10, "head_to_head", "104", i, "<div>Loading&hellip;</div>", "No tables found")
        for i in range(1, 11)
    ] + [page(200, 10, "head_to_head", "104", 11, good)]
    s = inputs(spark, rows)
    rec = {(r["fetch_id"], r["row_no"]): r for r in s.records.collect()}
    # Cell text is trimmed, as every text piece of a cell is.
    assert rec[(2, 0)]["off_player"] == "Zed" and rec[(2, 0)]["partial_poss"] == Decimal("7.1")
    assert rec[(2, 1)]["partial_poss"] is None and rec[(2, 1)]["gp"] == 2
    assert all(k[0] != 7 for k in rec)
    chosen = {r["slug"]: r for r in s.chosen.collect()}
    assert chosen["100"]["chosen_attempt"] == 1
    assert chosen["101"]["chosen_attempt"] == 2 and chosen["101"]["failures"] == 1
    assert chosen["102"]["chosen_fetch_id"] == 5
    assert chosen["103"]["chosen_attempt"] is None and not chosen["103"]["gave_up"]
    assert chosen["104"]["chosen_attempt"] is None and chosen["104"]["gave_up"]
    assert chosen["104"]["attempts"] == 11
    tagged = s.tagged().collect()
    assert {(r["slug"], r["def_player"]) for r in tagged} == {("100", "Def A"), ("101", "Def B"), ("102", None)}
    assert len([r for r in tagged if r["slug"] == "102"]) == 2
    q = {r["fetch_id"]: r["reason"] for r in P.page_quarantine(s.status).collect()}
    assert q[3] == "fetch_error" and q[7] == "no_header" and q[8] == "empty" and q[101] == "no_table"
    audit = {r["slug"]: r for r in P.ingest_audit(s.status, s.chosen, s.roster).collect()}
    assert audit["100"]["outcome"] == "loaded" and audit["100"]["rows"] == 2 and audit["100"]["cols"] == 18
    assert audit["104"]["outcome"] == "gave_up" and audit["104"]["errors"] == 10
    assert audit["103"]["outcome"] == "failed"
    assert audit["101"]["last_error"] == "TimeoutException: made up"
    assert all(r["roster_size"] == 2 for r in audit.values())


def test_newer_run_replaces_only_its_defenders(spark):
    good = h2h_page([h2h_row("New")])
    rows = [
        page(1, 20, "bio", None, 1, bio_page([bio_row(100, "Def A", "AAA", 25, "6-3", 180)]), minutes=0),
        page(2, 20, "head_to_head", "100", 1, good, minutes=1),
        page(3, 20, "head_to_head", "101", 1, None, "made up failure", minutes=2),
    ]
    s = inputs(spark, rows)
    stored = spark.createDataFrame(
        [("Old", 1, "1:00", Decimal("1.0"), 0, 0, 0, 0, 0, 0, 0, 0.0, 0, 0, 0.0, 0, 0, 0, "Def A", "2024-25", "100"),
         ("Keep", 1, "1:00", Decimal("1.0"), 0, 0, 0, 0, 0, 0, 0, 0.0, 0, 0, 0.0, 0, 0, 0, "Def B", "2024-25", "101")],
        schemas.RAW_MATCHUP_SCHEMA,
    )
    out = {(r["slug"], r["off_player"]) for r in P.apply_fetches(stored, s.tagged(), s.chosen, s.starts).collect()}
    assert out == {("100", "New"), ("101", "Keep")}


def test_runs_upsert_roster_and_report_team_changes(spark):
    early = bio_page([bio_row(100, "Def A", "AAA", 25, "6-3", 180), bio_row(101, "Def B", "BBB", 25, "6-4", 190)])
    late = bio_page([bio_row(100, "Def A", "CCC", 25, "6-3", 181)])
    rows = [
        page(1, 50, "bio", None, 1, early, minutes=0),
        page(2, 50, "head_to_head", "100", 1, h2h_page([h2h_row("X")]), minutes=1),
        # A later run lists one player with a new team and fetches nothing.
        page(3, 51, "bio", None, 1, late, minutes=60),
    ]
    s = inputs(spark, rows)
    stored = spark.createDataFrame(
        [("100", "Def A", "OLD", 24, 75, 170, "2024-25"), ("9", "Other", "ZZZ", 30, 80, 200, "2023-24")],
        schemas.ROSTER_SCHEMA,
    )
    merged = {(r["season"], r["player_url"]): r for r in P.roster_upsert(stored, s.roster, s.starts).collect()}
    assert set(merged) == {("2024-25", "100"), ("2024-25", "101"), ("2023-24", "9")}
    assert merged[("2024-25", "100")]["team"] == "CCC" and merged[("2024-25", "100")]["weight"] == 181
    assert merged[("2024-25", "101")]["team"] == "BBB"
    changes = [tuple(r) for r in P.roster_team_changes(s.roster, s.starts).collect()]
    assert changes == [("2024-25", 51, "100", 50, "AAA", "CCC")]
    audit = {(r["run_id"], r["slug"]): r["outcome"] for r in P.ingest_audit(s.status, s.chosen, s.roster).collect()}
    assert audit == {(50, "100"): "loaded", (50, "101"): "not_fetched", (51, "100"): "not_fetched"}


def test_list_of_players_is_not_gathered_by_run(spark, capsys):
    s = inputs(spark, [page(1, 40, "bio", None, 1, bio_page([bio_row(100, "Def A", "AAA", 25, "6-3", 180)]))])
    capsys.readouterr()
    s.roster.explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
