"""Aggregator queries against their SQL statements on the stored tables."""

import pytest

from courtlens.plans import aggregator as Q
from tests.conftest import data_root
from tests.oracle import assert_same

CASES = [
    (Q.players_table, Q.PLAYERS_TABLE_SQL),
    (Q.matchups_table, Q.MATCHUPS_TABLE_SQL),
    (Q.offense_season_totals, Q.OFFENSE_SEASON_TOTALS_SQL),
    (Q.adjusted_usage, Q.ADJUSTED_USAGE_SQL),
    (Q.defender_total_possessions, Q.DEFENDER_TOTAL_POSSESSIONS_SQL),
    (Q.enriched_matchups, Q.ENRICHED_MATCHUPS_SQL),
    (Q.opponent_usage_score, Q.OPPONENT_USAGE_SCORE_SQL),
    (Q.height_band_possessions, Q.HEIGHT_BAND_POSSESSIONS_SQL),
    (Q.versatility_entropy, Q.VERSATILITY_ENTROPY_SQL),
    (Q.usage_percentile, Q.USAGE_PERCENTILE_SQL),
    (Q.versatility_percentile, Q.VERSATILITY_PERCENTILE_SQL),
    (Q.opponent_size_means, Q.OPPONENT_SIZE_MEANS_SQL),
    (Q.stats, Q.STATS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, scale, query, sql):
    root = data_root(scale)
    assert_same(query(spark, root), root, sql)
