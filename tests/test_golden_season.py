"""A small invented season with known answers for the season profile.

Players, teams and numbers are made up for the test.  Expected values follow
from the profile's formulas: usage (2PA + 3PA + TOV + 0.44 FTA) / sqrt(POSS),
band shares, the entropy with epsilon 0.0001, the 100-possession gate and the
mean-rank percentiles.
"""

from decimal import Decimal

import pytest

from courtlens import schemas
from courtlens.operators import aggregate as A

SEASON = "2000-01"
ROSTER = [
    ("1", "Ava", "AAA", 25, 75, 180),
    ("2", "Bo", "AAA", 26, 76, 200),
    ("3", "Cy", "BBB", 27, 78, 210),
    ("4", "Di", "BBB", 28, 79, 220),
    ("5", "Ed", "CCC", 29, 81, 230),
    ("6", "Flo", "CCC", 30, 82, 250),
    ("7", "Gus", "CCC", 31, 70, 170),
]
IDS = {"Ava": "1", "Bo": "2", "Cy": "3", "Di": "4", "Ed": "5", "Hal": "8"}
# defender, opponent, possessions, FGA, FTA, TOV; other counts are 0, clock 1:00.
MATCHUPS = [
    ("Ava", "Bo", "25.0", 4, 0, 1),
    ("Ava", "Cy", "25.0", 8, 0, 2),
    ("Ava", "Di", "25.0", 3, 5, 0),
    ("Ava", "Flo", "25.0", 5, 0, 0),
    ("Bo", "Flo", "120.0", 20, 10, 3),
    ("Bo", "Gus", "0.0", 1, 0, 0),
    ("Cy", "Flo", "120.0", 10, 0, 2),
    ("Cy", "Zed", "30.0", 6, 0, 0),
    ("Di", "Ava", "99.9", 12, 0, 3),
    ("Di", "Ed", "0.0", 1, 2, 0),
    ("Ed", "Zed", "150.0", 9, 0, 1),
    ("Hal", "Ava", "50.0", 5, 0, 0),
    ("Hal", "Ed", "60.0", 7, 0, 1),
]


def raw_row(defender, opponent, poss, fga, fta, tov, season=SEASON, slug=None):
    return (
        opponent, 1, "1:00", Decimal(poss), 0, 0, 0, tov, 0, 0, fga, 0.0, 0, 0, 0.0, 0, fta, 0,
        defender, season, slug if slug is not None else IDS.get(defender, "9"),
    )


def roster_df(spark, rows=ROSTER, season=SEASON):
    return spark.createDataFrame([r + (season,) for r in rows], schemas.ROSTER_SCHEMA)


def raw_df(spark, rows):
    return spark.createDataFrame(rows, schemas.RAW_MATCHUP_SCHEMA)


def profile(spark, roster, raw):
    players = A.players_table(roster)
    matchups = A.matchups_table(raw)
    return {(r["player"], r["season"]): r.asDict() for r in A.stats_table(players, matchups).collect()}


def usage(spark, roster, raw):
    players = A.players_table(roster)
    t = A.adjusted_usage_table(players, A.offense_totals(A.matchups_table(raw)))
    return {r["player"]: r["adj_usg"] for r in t.collect()}


def test_adjusted_usage(spark):
    got = usage(spark, roster_df(spark), raw_df(spark, [raw_row(*m) for m in MATCHUPS]))
    want = {"Ava": 1.633538, "Bo": 1.0, "Cy": 2.0, "Di": 1.04, "Ed": 1.275503, "Flo": 2.727470}
    for name, value in want.items():
        assert got[name] == pytest.approx(value, abs=1e-6)
    assert got["Gus"] is None


def test_profile(spark):
    got = profile(spark, roster_df(spark), raw_df(spark, [raw_row(*m) for m in MATCHUPS]))
    assert set(got) == {("Ava", SEASON), ("Bo", SEASON), ("Cy", SEASON), ("Di", SEASON)}
    ava = got[("Ava", SEASON)]
    assert ava["poss_total"] == 100.0 and ava["poss_counted"] == 100.0
    assert (ava["poss_lte75"], ava["poss_lte78"], ava["poss_lte81"], ava["poss_gte82"]) == (0, 50, 25, 25)
    assert ava["adj_usg_rank"] == 0.5 and ava["versatility_score_rank"] == 1.0
    assert ava["height"] == pytest.approx(78.75) and ava["weight"] == pytest.approx(220)
    for name, total in (("Bo", 120.0), ("Cy", 150.0)):
        r = got[(name, SEASON)]
        assert r["poss_total"] == total and r["poss_counted"] == 120.0
        assert r["poss_gte82"] == 120.0 and r["freq_gte82"] == 1.0
        assert r["adj_usg_rank"] == 0.875 and r["versatility_score_rank"] == 0.375
        assert r["height"] == 82 and r["weight"] == 250
    di = got[("Di", SEASON)]
    assert di["poss_total"] == pytest.approx(99.9) and di["poss_lte75"] == pytest.approx(99.9)
    assert di["adj_usg_rank"] is None and di["versatility_score_rank"] is None
    assert di["height"] == 75 and di["weight"] == 180


def test_scores_before_ranking(spark):
    players = A.players_table(roster_df(spark))
    matchups = A.matchups_table(raw_df(spark, [raw_row(*m) for m in MATCHUPS]))
    m = A.season_metrics(players, matchups)
    got = {r["defense_player"]: r for r in m.collect()}
    assert got["Ava"]["usage_score"] == pytest.approx(1.691867580, abs=1e-9)
    assert got["Ava"]["versatility_score"] == pytest.approx(1.039420821, abs=1e-9)
    assert got["Bo"]["versatility_score"] == pytest.approx(-0.000099995, abs=1e-9)
    # Hal is not on the roster but still ranks: usage 0.25, versatility 0.75.
    assert got["Hal"]["adj_usg_rank"] == 0.25 and got["Hal"]["versatility_score_rank"] == 0.75
    assert "Ed" not in got or got["Ed"]["poss_counted"] == 0


def test_repeated_roster_name_counts_k_squared(spark):
    roster = roster_df(spark, ROSTER + [("60", "Flo", "DDD", 30, 82, 250)])
    got = profile(spark, roster, raw_df(spark, [raw_row(*m) for m in MATCHUPS]))
    # Each row against Flo counts 2 * 2 = 4 times; the total over all rows does not.
    assert got[("Bo", SEASON)]["poss_counted"] == 480.0
    assert got[("Bo", SEASON)]["poss_total"] == 120.0
    assert got[("Ava", SEASON)]["poss_lte78"] == 50.0 and got[("Ava", SEASON)]["poss_gte82"] == 100.0


def test_exactly_one_hundred_possessions_qualify(spark):
    rows = [raw_row(*m) for m in MATCHUPS] + [raw_row("Gus", "Bo", "0.1", 0, 0, 0, slug="7")] * 1000
    got = profile(spark, roster_df(spark), raw_df(spark, rows))
    gus = got[("Gus", SEASON)]
    assert gus["poss_counted"] == 100.0
    assert gus["adj_usg_rank"] is not None and gus["versatility_score_rank"] is not None


def test_null_defender_and_other_season(spark):
    rows = [raw_row(*m) for m in MATCHUPS]
    base = profile(spark, roster_df(spark), raw_df(spark, rows))
    extra = [raw_row(None, "Bo", "40.0", 2, 0, 0, slug="9")]
    other = [raw_row(d, o, p, a, f, t, season="2001-02") for d, o, p, a, f, t in MATCHUPS[:6]]
    roster = roster_df(spark).unionByName(roster_df(spark, season="2001-02"))
    both = profile(spark, roster, raw_df(spark, rows + extra + other))
    assert {k: v for k, v in both.items() if k[1] == SEASON} == base
    assert any(k[1] == "2001-02" for k in both)


def test_clock_to_seconds(spark):
    from pyspark.sql import functions as F

    from courtlens.functions.columns import clock_to_seconds

    cases = ["0:00", "16:56", "125:07", "1:02:03", "12", "-", None]
    df = spark.createDataFrame([(c,) for c in cases], "t string")
    got = [r[0] for r in df.select(clock_to_seconds(F.col("t"))).collect()]
    assert got == [0, 1016, 7507, 62, None, None, None]


def test_height_slug_and_int_parsers(spark):
    from pyspark.sql import functions as F

    from courtlens.functions.columns import height_to_inches, slug_from_href, strict_int

    df = spark.createDataFrame([("6-7", "/stats/player/7/", "25"), ("7-0", "/stats/player/7", "25.0"),
                                ("6", "7", "")], "h string, u string, n string")
    got = df.select(height_to_inches("h"), slug_from_href("u"), strict_int(F.col("n"))).collect()
    assert [tuple(r) for r in got] == [(79, "7", 25), (84, "player", None), (None, None, None)]


def test_percentile_ties(spark):
    from courtlens.functions.ranking import average_percentile

    df = spark.createDataFrame([("s", i, v) for i, v in enumerate([10.0, 20.0, 20.0, 30.0, None])],
                               "g string, i int, v double")
    for buckets in (1, 4):
        got = {r["i"]: r["p"] for r in average_percentile(df, ["g"], "v", "p", buckets=buckets).collect()}
        assert got == {0: 0.25, 1: 0.625, 2: 0.625, 3: 1.0, 4: None}
