"""Laws of the season profile and checks of its physical plan."""

import pytest

from courtlens.operators import aggregate as A
from courtlens.plans import aggregator as AG
from courtlens.sources import tables
from tests.conftest import data_root

BANDS = ["lte75", "lte78", "lte81", "gte82"]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_band_laws_and_rank_ranges(spark, scale):
    rows = AG.stats(spark, data_root(scale)).collect()
    assert rows
    for r in rows:
        assert sum(r[f"poss_{b}"] for b in BANDS) == pytest.approx(r["poss_counted"], abs=1e-6)
        assert sum(r[f"freq_{b}"] for b in BANDS) == pytest.approx(1.0, abs=1e-9)
        for rank in ("adj_usg_rank", "versatility_score_rank"):
            if r["poss_counted"] < 100:
                assert r[rank] is None
            elif r[rank] is not None:
                assert 0 < r[rank] <= 1


def test_usage_rank_null_exactly_when_masked(spark):
    m = {(r["season"], r["defense_player"]): r for r in AG.usage_percentile(spark, data_root("odd")).collect()}
    s = {(r["season"], r["defense_player"]): r for r in AG.opponent_usage_score(spark, data_root("odd")).collect()}
    assert set(m) == set(s)
    for k, r in s.items():
        assert (r["usage_score"] is None) == (m[k]["adj_usg_rank"] is None)


def test_partitioning_does_not_change_results(spark):
    root = data_root("sf0.001")
    players = A.players_table(tables.roster_rows(spark, root))
    raw = tables.matchup_rows(spark, root)
    a = A.stats_table(players, A.matchups_table(raw.repartition(1)))
    b = A.stats_table(players.repartition(5), A.matchups_table(raw.repartition(7, "slug")))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_stats_plan_stays_in_the_jvm_and_prunes_columns(spark):
    plan = AG.stats(spark, data_root("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_node not in plan
    # Every window is partitioned (no window sees a whole table).  A window
    # prints its expressions, then its partition keys (if any), then its sort
    # keys (if any); an unpartitioned ordered window shows sort keys second.
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert windows
    for line in windows:
        lists = line.split("Window [", 1)[1].split("], [")
        assert len(lists) >= 2
        assert " ASC" not in lists[1] and " DESC" not in lists[1]
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scans
    for line in scans:
        read_schema = line.split("ReadSchema: struct<", 1)[1]
        assert "fg_pct" not in read_schema and "teampts" not in read_schema
