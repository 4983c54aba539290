"""Report and data-quality queries against their SQL statements on the stored tables."""

import pytest

from courtlens.plans import reports as Q
from tests.conftest import data_root
from tests.oracle import assert_same

CASES = [
    (Q.career_defender_summary, Q.CAREER_DEFENDER_SUMMARY_SQL),
    (Q.rank_change_between_seasons, Q.RANK_CHANGE_BETWEEN_SEASONS_SQL),
    (Q.team_defense_profile, Q.TEAM_DEFENSE_PROFILE_SQL),
    (Q.top_usage_defenders, Q.TOP_USAGE_DEFENDERS_SQL),
    (Q.top_versatile_defenders, Q.TOP_VERSATILE_DEFENDERS_SQL),
    (Q.most_guarded_opponents, Q.MOST_GUARDED_OPPONENTS_SQL),
    (Q.band_matchup_matrix, Q.BAND_MATCHUP_MATRIX_SQL),
    (Q.reciprocal_matchups, Q.RECIPROCAL_MATCHUPS_SQL),
    (Q.defender_points_allowed, Q.DEFENDER_POINTS_ALLOWED_SQL),
    (Q.defender_pace, Q.DEFENDER_PACE_SQL),
    (Q.opponent_usage_histogram, Q.OPPONENT_USAGE_HISTOGRAM_SQL),
    (Q.short_table_flags, Q.SHORT_TABLE_FLAGS_SQL),
    (Q.roster_name_collisions, Q.ROSTER_NAME_COLLISIONS_SQL),
    (Q.unrostered_names, Q.UNROSTERED_NAMES_SQL),
    (Q.raw_row_validation, Q.RAW_ROW_VALIDATION_SQL),
    (Q.repeated_matchup_rows, Q.REPEATED_MATCHUP_ROWS_SQL),
    (Q.season_summary, Q.SEASON_SUMMARY_SQL),
    (Q.opponent_profile, Q.OPPONENT_PROFILE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, scale, query, sql):
    root = data_root(scale)
    assert_same(query(spark, root), root, sql)
