"""File layers and streaming jobs: round trips, restarts and header checks.

Rows here are made up for the test, with odd values mixed in: a trailing space,
an apostrophe, a non-ASCII letter, nulls and a repeated row.
"""

import os
from decimal import Decimal

import pytest

from courtlens import schemas
from courtlens.operators import aggregate as A
from courtlens.plans import streams
from courtlens.plans.aggregator import read_stats
from courtlens.sources import tables
from courtlens.streaming import jobs as J
from tests.conftest import data_root


def row(off, defender, season, slug, poss="1.0", clock="1:00", fga=1):
    return (off, 1, clock, Decimal(poss) if poss is not None else None, 2, 5, 0, 0, 0, 1, fga, 50.0,
            0, 0, 0.0, 0, 0, 0, defender, season, slug)


ROWS = [
    row("Zed ", "Ava", "2019-20", "11"),
    row("O'Hara", "Ava", "2019-20", "11", poss="0.0"),
    row("Ström", "Bo", "2019-20", "12", clock="-"),
    row("Ström", "Bo", "2019-20", "12", clock="-"),
    row(None, None, "2020-21", "13", poss=None, clock=None, fga=None),
    row("Cy, Jr.", "Di", "2020-21", "14", clock="1:02:03"),
]


def raw(spark, rows=ROWS):
    return spark.createDataFrame(rows, schemas.RAW_MATCHUP_SCHEMA)


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def land(spark, rows, folder):
    """Add one new file of rows to the landing folder."""
    raw(spark, rows).coalesce(1).write.mode("append").parquet(folder)


def test_matchup_stream_resumes_without_loss_or_repeats(spark, tmp_root):
    landing = os.path.join(tmp_root, "landing")
    sink, touched, ck = (os.path.join(tmp_root, x) for x in ("sink", "touched", "ck"))
    land(spark, ROWS[:3], landing)
    J.stream_matchup_files(J.raw_stream(spark, landing), sink, touched, ck)
    land(spark, ROWS[3:], landing)
    J.stream_matchup_files(J.raw_stream(spark, landing), sink, touched, ck)
    J.stream_matchup_files(J.raw_stream(spark, landing), sink, touched, ck)
    got = J.read_matchup_sink(spark, sink)
    assert same_rows(got, A.matchups_table(raw(spark)))
    seasons = {r["season"] for r in spark.read.parquet(touched).collect()}
    assert seasons == {"2019-20", "2020-21"}


def test_possession_state_survives_restart(spark, tmp_root):
    landing = os.path.join(tmp_root, "landing")
    sink, ck = os.path.join(tmp_root, "sink"), os.path.join(tmp_root, "ck")
    land(spark, ROWS[:3], landing)
    J.stream_defender_possessions(J.raw_stream(spark, landing), sink, ck)
    land(spark, ROWS[3:] + [row("Zed ", "Ava", "2019-20", "11", poss="2.5")], landing)
    J.stream_defender_possessions(J.raw_stream(spark, landing), sink, ck)
    got = {(r["season"], r["def_player"]): (r["poss_total"], r["rows"])
           for r in J.read_defender_possessions(spark, sink).collect()}
    assert got == {("2019-20", "Ava"): (3.5, 3), ("2019-20", "Bo"): (2.0, 2), ("2020-21", "Di"): (1.0, 1)}


def test_csv_stream_rejects_other_headers(spark, tmp_root):
    landing = os.path.join(tmp_root, "csv")
    os.makedirs(landing)
    header = ",".join(schemas.RAW_CSV_HEADERS)
    with open(os.path.join(landing, "77.csv"), "w") as f:
        f.write(header + "\nZed,1,1:00,2.0,0,0,0,0,0,0,1,0.0,0,0,0.0,0,0,0,Ava,2019-20\n")
    sink, touched, ck = (os.path.join(tmp_root, x) for x in ("sink", "touched", "ck"))
    J.stream_matchup_files(J.raw_stream(spark, landing, fmt="csv"), sink, touched, ck)
    assert [r["offense_player"] for r in J.read_matchup_sink(spark, sink).collect()] == ["Zed"]
    bad = os.path.join(tmp_root, "csv_bad")
    os.makedirs(bad)
    with open(os.path.join(bad, "78.csv"), "w") as f:
        f.write(",".join(reversed(schemas.RAW_CSV_HEADERS)) + "\n2019-20,Ava,0,0,0,0,0.0,0,0,0.0,1,0,0,0,0,0,0,2.0,1:00,1,Zed\n")
    with pytest.raises(Exception):
        J.stream_matchup_files(J.raw_stream(spark, bad, fmt="csv"), sink + "2", touched + "2", ck + "2")


def test_union_by_name_keeps_repeats(spark):
    a = raw(spark, ROWS[:2])
    b = raw(spark, ROWS[:2]).select(*reversed(schemas.RAW_MATCHUP_COLUMNS))
    out = A.union_matchups(a, b)
    assert out.columns == schemas.RAW_MATCHUP_COLUMNS
    assert same_rows(out, raw(spark, ROWS[:2] + ROWS[:2]))


def test_touched_seasons_are_recomputed_also_after_a_stop(spark, tmp_root):
    from tests.test_golden_season import MATCHUPS, SEASON, raw_row, roster_df

    landing, sink, touched, done, out, ck = (os.path.join(tmp_root, x) for x in ("landing", "sink", "touched", "done", "final", "ck"))
    other = "2001-02"
    roster = roster_df(spark).unionByName(roster_df(spark, season=other))

    def land_matchups(rows):
        spark.createDataFrame(rows, schemas.RAW_MATCHUP_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        J.stream_matchup_files(J.raw_stream(spark, landing), sink, touched, ck)

    def recompute():
        return J.recompute_touched_seasons(spark, touched, done, sink, roster, out)

    def files(season):
        folder = os.path.join(out, "stats", f"season_key={season}")
        return {f: os.stat(os.path.join(folder, f)).st_mtime_ns for f in os.listdir(folder)}

    land_matchups([raw_row(*m) for m in MATCHUPS[:3]])
    land_matchups([raw_row(*m, season=other) for m in MATCHUPS])
    # Nothing was recomputed before the second batch came: both seasons are due.
    assert recompute() == [SEASON, other] and recompute() == []
    before = files(other)
    land_matchups([raw_row(*m) for m in MATCHUPS[3:]])
    assert recompute() == [SEASON]
    assert files(other) == before
    raw_rows = spark.createDataFrame([raw_row(*m, season=s) for s in (SEASON, other) for m in MATCHUPS], schemas.RAW_MATCHUP_SCHEMA)
    assert same_rows(read_stats(spark, out), A.stats_table(A.players_table(roster), A.matchups_table(raw_rows)))


def test_page_stream_keeps_lowest_success_whatever_the_arrival_order(spark, tmp_root):
    from tests.test_pages import bio_page, bio_row, h2h_page, h2h_row, page

    landing = os.path.join(tmp_root, "pages")
    parsed, quarantine, ck = (os.path.join(tmp_root, x) for x in ("parsed", "quarantine", "ck"))

    def land_pages(rows):
        spark.createDataFrame(rows, schemas.FETCHED_PAGES_SCHEMA).coalesce(1).write.mode("append").parquet(landing)

    # Attempt 3 succeeds and lands first; attempt 1 fails and attempt 2
    # succeeds later, with an earlier timestamp; the bio page comes last.
    land_pages([page(3, 30, "head_to_head", "100", 3, h2h_page([h2h_row("Third")]), minutes=9)])
    J.stream_page_attempts(J.pages_stream(spark, landing), parsed, quarantine, ck)
    land_pages([
        page(1, 30, "head_to_head", "100", 1, None, "made up failure", minutes=1),
        page(2, 30, "head_to_head", "100", 2, h2h_page([h2h_row("Second")]), minutes=2),
    ])
    J.stream_page_attempts(J.pages_stream(spark, landing), parsed, quarantine, ck)
    land_pages([page(4, 30, "bio", None, 1, bio_page([bio_row(100, "Def A", "AAA", 25, "6-3", 180)]))])
    J.stream_page_attempts(J.pages_stream(spark, landing), parsed, quarantine, ck)
    kept = J.kept_rows(spark, parsed).collect()
    assert [(r["off_player"], r["def_player"]) for r in kept] == [("Second", "Def A")]
    assert [r["fetch_id"] for r in spark.read.parquet(quarantine).collect()] == [1]


def test_page_stream_stores_every_parsed_row_once(spark, tmp_root):
    from tests.test_pages import h2h_page, h2h_row, page

    landing, parsed, quarantine, ck = (os.path.join(tmp_root, x) for x in ("pages", "parsed", "quarantine", "ck"))
    rows = [page(1, 30, "head_to_head", "100", 1, None, "made up failure"), page(2, 30, "head_to_head", "100", 2, h2h_page([h2h_row("A"), h2h_row("B")]))]
    spark.createDataFrame(rows, schemas.FETCHED_PAGES_SCHEMA).write.parquet(landing)
    J.stream_page_attempts(J.pages_stream(spark, landing), parsed, quarantine, ck)
    assert {r[0]: r[1] for r in spark.read.parquet(parsed).groupBy("success").count().collect()} == {"false": 1, "true": 3}
    assert [r["reason"] for r in spark.read.parquet(quarantine).collect()] == ["fetch_error"]


def test_fetch_rate_windows_count_late_attempts_in_their_own_hour(spark, tmp_root):
    from tests.test_pages import T0, h2h_page, h2h_row, page

    landing = os.path.join(tmp_root, "pages")
    sink, ck = os.path.join(tmp_root, "rates"), os.path.join(tmp_root, "ck")

    def land_pages(rows):
        spark.createDataFrame(rows, schemas.FETCHED_PAGES_SCHEMA).coalesce(1).write.mode("append").parquet(landing)

    good = h2h_page([h2h_row("A")])
    land_pages([page(1, 40, "head_to_head", "1", 1, good, minutes=5),
                page(2, 40, "head_to_head", "2", 1, None, "made up failure", minutes=70)])
    J.stream_fetch_rates(J.pages_stream(spark, landing), sink, ck)
    # Made-up late attempt: stamped three days before the others, landing last.
    land_pages([page(3, 40, "head_to_head", "3", 1, good, minutes=-3 * 24 * 60 + 10),
                page(4, 40, "head_to_head", "4", 1, good, minutes=20)])
    J.stream_fetch_rates(J.pages_stream(spark, landing), sink, ck)
    got = {r["window_start"]: (r["attempts"], r["successes"], r["errors"]) for r in J.read_fetch_rates(spark, sink).collect()}
    import datetime as dt

    hour = T0.replace(minute=0)
    assert got == {
        hour: (2, 2, 0),
        hour + dt.timedelta(hours=1): (1, 0, 1),
        hour - dt.timedelta(days=3): (1, 1, 0),
    }


def test_streams_read_a_table_stored_as_part_files(spark, tmp_root):
    root = data_root("sf0.001")
    tables.matchup_rows(spark, root).repartition(3).write.parquet(f"{tmp_root}/matchup_rows.parquet")
    one, many = (streams.stream_defender_possessions(spark, r) for r in (root, tmp_root))
    assert sorted(one.collect()) == sorted(many.collect())
