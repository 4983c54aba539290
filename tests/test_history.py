"""Ids, forecasts, refresh effects, file ages and stints on small tables made up for the test."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from courtlens import schemas
from courtlens.operators import history as H
from courtlens.plans import history as Q
from tests.conftest import data_root


def raw(spark, *rows):
    """Rows of (opponent, defender, season, slug, possessions, points)."""
    return spark.createDataFrame(
        [(o, 1, "1:00", p and Decimal(p), pts, 5, 0, 0, 0, 1, 1, 50.0, 0, 0, 0.0, 0, 0, 0, d, season, slug) for o, d, season, slug, p, pts in rows],
        schemas.RAW_MATCHUP_SCHEMA,
    )


def roster(spark, *rows):
    """Rows of (id, name, team, season)."""
    return spark.createDataFrame([(i, name, team, 25, 80, 200, season) for i, name, team, season in rows], schemas.ROSTER_SCHEMA)


def test_opponent_ids_never_name_the_defender(spark):
    names = roster(
        spark, ("1", "Al", "A", "2019-20"), ("1", "Al ", "A", "2019-20"), ("2", "Al", "A", "2020-21"), ("3", "Bo", "A", "2019-20"), ("4", "Bo", "A", "2019-20"),
        ("5", "Cy", "A", "2018-19"), ("6", "Cy", "A", "2017-18"), ("7", " ", "A", "2019-20"), ("8", None, "A", "2019-20"), ("9", "Di", "A", "2018-19"),
    )
    cases = {
        ("Al", "x"): ("1", "season"), (" Al", "x"): ("1", "season"), ("Al", "1"): ("2", "other_season"), ("Bo", "x"): (None, "ambiguous"),
        ("Bo", "3"): ("4", "season"), ("Bo", "4"): ("3", "season"), ("Cy", "x"): (None, "ambiguous"), ("Cy", "6"): ("5", "other_season"),
        ("Di", "9"): (None, "unknown"), ("Di", "x"): ("9", "other_season"), (None, "x"): (None, "unknown"), (" ", "x"): (None, "unknown"), ("al", "x"): (None, "unknown"),
    }
    rows = raw(spark, *[(o, "D", "2019-20", slug, "1.0", 1) for o, slug in cases])
    found = H.opponent_ids(rows.unionByName(rows.limit(1)), names)
    assert found.count() == len(cases) + 1
    assert {(r["off_player"], r["slug"]): (r["off_id"], r["id_source"]) for r in found.collect()} == cases


def test_opponent_ids_join_the_raw_rows_once(spark, capsys):
    names = roster(spark, ("1", "Al", "A", "2019-20"), ("2", "Bo", "A", None))
    found = H.opponent_ids(raw(spark, ("Al", "D", "2019-20", "x", "1.0", 1), ("Bo", "D", "2019-20", "x", "1.0", 1)), names)
    assert sorted((r["off_id"], r["id_source"]) for r in found.collect()) == [("1", "season"), ("2", "other_season")]
    found.explain("extended")
    optimized = capsys.readouterr().out.split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0]
    assert optimized.count("Join LeftOuter") == 1


def test_forecasts_use_earlier_seasons_only_and_beat_the_plain_rate(spark):
    root = data_root("sf0.001")
    rows = spark.read.parquet(f"{root}/matchup_rows.parquet")
    before = {(r[0], r[1], r[2]): r["forecast"] for r in H.points_forecast(rows).collect()}
    changed = rows.withColumn("pts", F.when(F.col("season") >= "2020-21", F.col("pts") * 7 + 3).otherwise(F.col("pts")))
    after = {(r[0], r[1], r[2]): r["forecast"] for r in H.points_forecast(changed).collect()}
    assert before.keys() == after.keys() and "2014-15" not in {k[0] for k in before}
    assert all(after[k] == pytest.approx(v, rel=1e-12) for k, v in before.items() if k[0] <= "2020-21")
    errors = Q.forecast_errors(spark, root).agg(F.sum(F.col("error")), F.sum("plain_error")).first()
    assert errors[0] < 0.95 * errors[1]


def test_refresh_impact_tells_own_rows_from_others(spark):
    kept = {"poss_total": 10.0, "height": None}

    def stats(**players):
        rows = [(name, "s", *({**dict.fromkeys(schemas.STATS_COLUMNS[2:], 1.0), **values}[c] for c in schemas.STATS_COLUMNS[2:])) for name, values in players.items()]
        return spark.createDataFrame(rows, ", ".join(f"{c} {'string' if c in ('player', 'season') else 'double'}" for c in schemas.STATS_COLUMNS))

    old = stats(same=kept, near={"poss_total": 10.0}, moved={"weight": 2.0}, lost=kept, blank={"height": None})
    new = stats(same=kept, near={"poss_total": 10.0 + 1e-10}, moved={"weight": 2.1}, come=kept, blank=kept).unionByName(stats(come=kept))
    rows = [("o", n, "s", "1", "1.0", 1) for n in ("same", "same", "moved", "lost", "blank")]
    found = H.refresh_impact(old, new, raw(spark, *rows), raw(spark, *rows[:1], *rows[2:3], *rows[4:]))
    assert {(r["player"], r["change"], r["own_rows_changed"], r["old_poss_total"], r["new_poss_total"]) for r in found.collect()} == {
        ("moved", "changed", False, 1.0, 1.0), ("lost", "dropped", True, 10.0, None), ("come", "added", False, None, 10.0), ("blank", "changed", False, 1.0, 10.0),
    }


def test_file_ages(spark):
    day = dt.datetime(2024, 1, 1)
    fetched = spark.createDataFrame([("s", "1", day + dt.timedelta(days=2)), ("s", "4", day)], "season string, slug string, fetched_at timestamp")
    logged = spark.createDataFrame([("s", "1", day + dt.timedelta(days=9)), ("s", "2", day), ("s", "2", day + dt.timedelta(hours=12))], "season string, slug string, logged_at timestamp")
    rows = raw(spark, ("o", "d", "s", "1", "1.0", 1), ("o", "d", "s", "2", "1.0", 1), ("o", "d", "s", "2", "1.0", 1), ("o", "d", "s", "3", "1.0", 1))
    found = H.file_freshness(roster(spark, ("1", "A", "A", "s"), ("4", "A", "A", "s")), rows, fetched, logged)
    assert {(r["slug"], r["rostered"], r["stored_rows"], r["lag_days"]) for r in found.collect()} == {("1", True, 1, 0.0), ("2", False, 2, 1.5), ("3", False, 1, None), ("4", True, 0, None)}


def test_stints_end_with_a_gap_or_another_team(spark):
    names = roster(
        spark, ("1", "Al", "A", "2000-01"), ("1", None, None, "1999-00"), ("1", "Zed", "B", "1999-00"), ("1", None, None, "2001-02"), ("1", None, "B", "2002-03"),
        ("1", "Al", None, "2005-06"), ("1", "Bo", None, "2006-07"), ("1", "Bo", "B", "2007-08"),
    )
    rows = raw(spark, ("o", "d", "2000-01", "1", "1.5", 1), ("o", "d", "2001-02", "1", "2.0", 1), ("o", "d", "2001-02", "1", None, 1), ("o", "d", "2007-08", "2", "9.0", 1))
    assert sorted(tuple(r) for r in H.team_stints(names, rows).collect()) == [
        ("1", 1, "Zed", "B", "1999-00", "1999-00", 1, None), ("1", 2, "Al", "A", "2000-01", "2001-02", 2, 3.5), ("1", 3, None, "B", "2002-03", "2002-03", 1, None),
        ("1", 4, "Bo", None, "2005-06", "2006-07", 2, None), ("1", 5, "Bo", "B", "2007-08", "2007-08", 1, None),
    ]


@pytest.mark.parametrize("query", [Q.opponent_player_ids, Q.stats_refresh_impact, Q.file_freshness, Q.team_stints], ids=lambda q: q.__name__)
def test_queries_run_on_odd_tables(spark, query):
    assert query(spark, data_root("odd")).count() > 0
