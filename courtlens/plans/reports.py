"""Report and data-quality queries over the stored tables.

Each query takes ``(spark, root)`` and returns a DataFrame; ``*_SQL`` states
the same result in plain SQL for an independent check on DuckDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtlens.operators import aggregate as A
from courtlens.operators import quality as QL
from courtlens.operators import reports as R
from courtlens.plans import aggregator as AG
from courtlens.session import scratch_path
from courtlens.sources import sinks, tables

# Width of the adjusted-usage histogram bins.
USAGE_BIN_WIDTH = 0.25


def career_defender_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per defender id across all seasons: seasons, possessions, weighted opponent usage and height."""
    players = A.players_table(tables.roster_rows(spark, root))
    return R.career_summary(tables.matchup_rows(spark, root), players)


def rank_change_between_seasons(spark: SparkSession, root: str) -> DataFrame:
    """How each defender's usage percentile moved from the previous season."""
    return R.rank_changes(AG.usage_percentile(spark, root))


def team_defense_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per team and season: weighted opponent usage, height and band shares of its defenders."""
    roster = tables.roster_rows(spark, root)
    return R.team_profile(A.players_table(roster), AG.matchups_table(spark, root), roster)


def top_usage_defenders(spark: SparkSession, root: str) -> DataFrame:
    """Per season, the ten rostered defenders who guarded the most heavily used opponents."""
    players = A.players_table(tables.roster_rows(spark, root))
    return R.top_rostered(AG.defender_metrics_table(spark, root), players, "usage_score")


def top_versatile_defenders(spark: SparkSession, root: str) -> DataFrame:
    """Per season, the ten rostered defenders whose opponents spread most evenly over height bands."""
    players = A.players_table(tables.roster_rows(spark, root))
    return R.top_rostered(AG.defender_metrics_table(spark, root), players, "versatility_score")


def most_guarded_opponents(spark: SparkSession, root: str) -> DataFrame:
    """Per season, the ten opponents guarded for the most possessions."""
    return R.most_guarded(tables.matchup_rows(spark, root))


def band_matchup_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Per season, possessions between defender and opponent height bands."""
    roster = tables.roster_rows(spark, root)
    return R.band_matrix(A.players_table(roster), AG.matchups_table(spark, root), roster)


def reciprocal_matchups(spark: SparkSession, root: str) -> DataFrame:
    """Per season, pairs of players who guarded each other, with possessions both ways."""
    return R.reciprocal(tables.matchup_rows(spark, root))


def defender_points_allowed(spark: SparkSession, root: str) -> DataFrame:
    """Opponents' points per 100 guarded possessions and field-goal percentage allowed."""
    return R.points_allowed(tables.matchup_rows(spark, root))


def defender_pace(spark: SparkSession, root: str) -> DataFrame:
    """Seconds guarded per possession per defender, to spot clock or possession errors."""
    return R.pace(tables.matchup_rows(spark, root))


def opponent_usage_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Per season, rostered players' adjusted usage in fixed-width bins."""
    u = AG.adjusted_usage(spark, root).where(F.col("adj_usg").isNotNull())
    w = F.lit(USAGE_BIN_WIDTH)
    low = w * F.floor(F.col("adj_usg") / w)
    return (
        u.withColumn("bin_low", low.cast("double"))
        .groupBy("season", "bin_low")
        .agg(F.count(F.lit(1)).alias("players"))
        .select("season", "bin_low", (F.col("bin_low") + w).alias("bin_high"), "players")
    )


def opponent_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per rostered opponent: usage, possessions guarded, defenders faced and the main defender."""
    players = A.players_table(tables.roster_rows(spark, root))
    return R.opponent_profile(players, AG.matchups_table(spark, root))


def short_table_flags(spark: SparkSession, root: str) -> DataFrame:
    """Flag defender files under 50 rows as possibly cut short; advisory only."""
    return QL.short_table_flags(tables.matchup_rows(spark, root))


def roster_name_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Names that several player ids carry in one season."""
    return QL.roster_name_collisions(tables.roster_rows(spark, root))


def unrostered_names(spark: SparkSession, root: str) -> DataFrame:
    """Matchup names with no roster row that season, with the rows and possessions they lose."""
    return QL.unrostered_names(tables.matchup_rows(spark, root), tables.roster_rows(spark, root))


def raw_row_validation(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows that break the source's invariants, with the reasons, as quarantined when the layer was stored."""
    checked = QL.checked_rows(tables.matchup_rows(spark, root))
    _, failing = sinks.write_checked(checked, scratch_path(spark, "checked-rows"))
    return failing.select("season", "slug", "off_player", "def_player", "matchup_min", "reasons")


def clean_matchup_layer(spark: SparkSession, root: str) -> DataFrame:
    """The raw layer ready for aggregation: no repeated loads, trimmed names, and failing rows in quarantine."""
    cleaned = QL.clean_matchup_rows(tables.matchup_rows(spark, root))
    return sinks.write_checked(cleaned, scratch_path(spark, "clean-rows"))[0]


def repeated_matchup_rows(spark: SparkSession, root: str) -> DataFrame:
    """Opponents listed more than once in one defender file."""
    return QL.repeated_matchup_rows(tables.matchup_rows(spark, root))


def season_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per season, the size of the raw layer."""
    return QL.season_summary(tables.matchup_rows(spark, root))


def _with(sql: str) -> str:
    return "WITH " + AG._BASE_CTES + sql


CAREER_DEFENDER_SUMMARY_SQL = """
WITH """ + AG._BASE_CTES + """,
ms AS (
  SELECT off_player AS offense_player, def_player AS defense_player, season, partial_poss AS poss, slug
  FROM matchup_rows
),
er AS (
  SELECT ms.slug, ms.poss, o.adj_usg, o.height_in
  FROM ms
  JOIN roster_rows ri ON ri.season = ms.season AND ri.player = ms.offense_player
  JOIN opp o ON o.season = ms.season AND o.player = ms.offense_player
  WHERE ms.poss > 0
),
agg AS (
  SELECT slug, sum(poss) AS pc, sum(adj_usg * CAST(poss AS DOUBLE)) AS u, sum(height_in * poss) AS h
  FROM er GROUP BY slug
),
tt AS (
  SELECT slug, count(DISTINCT season) AS seasons, sum(partial_poss) AS pt FROM matchup_rows GROUP BY slug
)
SELECT tt.slug, tt.seasons, CAST(tt.pt AS DOUBLE) AS poss_total,
       CAST(coalesce(agg.pc, 0) AS DOUBLE) AS poss_counted,
       CASE WHEN coalesce(agg.pc, 0) <> 0 THEN agg.u / CAST(agg.pc AS DOUBLE) END AS usage,
       CASE WHEN coalesce(agg.pc, 0) <> 0 THEN CAST(agg.h AS DOUBLE) / CAST(agg.pc AS DOUBLE) END AS height
FROM tt LEFT JOIN agg ON tt.slug = agg.slug
"""

RANK_CHANGE_BETWEEN_SEASONS_SQL = _with("""
, rk AS (
  SELECT season, defense_player, adj_usg_rank, CAST(substr(season, 1, 4) AS INTEGER) AS y
  FROM ranked WHERE adj_usg_rank IS NOT NULL
)
SELECT c.season, c.defense_player, p.adj_usg_rank AS prev_rank, c.adj_usg_rank AS rank,
       c.adj_usg_rank - p.adj_usg_rank AS change
FROM rk c JOIN rk p ON p.defense_player = c.defense_player AND p.y + 1 = c.y
""")

_SINGLE_ROWS = """
, dr AS (SELECT DISTINCT * FROM roster_rows WHERE player IS NOT NULL),
single AS (
  SELECT season, player, any_value(team) AS team, any_value(height) AS height
  FROM dr GROUP BY season, player HAVING count(*) = 1
)
"""

TEAM_DEFENSE_PROFILE_SQL = _with(_SINGLE_ROWS + """
, te AS (
  SELECT e.*, s.team FROM enr e JOIN single s ON s.season = e.season AND s.player = e.defense_player
  WHERE s.team IS NOT NULL
),
g AS (
  SELECT season, team, count(DISTINCT defense_player) AS defenders, sum(poss) AS pc,
         sum(adj_usg * CAST(poss AS DOUBLE)) AS u, sum(height_in * poss) AS h,
         sum(CASE WHEN height_in <= 75 THEN poss ELSE 0 END) AS p75,
         sum(CASE WHEN height_in > 75 AND height_in <= 78 THEN poss ELSE 0 END) AS p78,
         sum(CASE WHEN height_in > 78 AND height_in <= 81 THEN poss ELSE 0 END) AS p81,
         sum(CASE WHEN height_in > 81 THEN poss ELSE 0 END) AS p82
  FROM te GROUP BY season, team
)
SELECT season, team, defenders, CAST(pc AS DOUBLE) AS poss_counted, u / CAST(pc AS DOUBLE) AS usage,
       CAST(h AS DOUBLE) / CAST(pc AS DOUBLE) AS height,
       CAST(p75 AS DOUBLE) / CAST(pc AS DOUBLE) AS freq_lte75,
       CAST(p78 AS DOUBLE) / CAST(pc AS DOUBLE) AS freq_lte78,
       CAST(p81 AS DOUBLE) / CAST(pc AS DOUBLE) AS freq_lte81,
       CAST(p82 AS DOUBLE) / CAST(pc AS DOUBLE) AS freq_gte82
FROM g
""")

TOP_USAGE_DEFENDERS_SQL = _with("""
, c AS (
  SELECT season, defense_player, usage_score, poss_counted FROM met4 x
  WHERE usage_score IS NOT NULL
    AND EXISTS (SELECT 1 FROM roster_rows r WHERE r.season = x.season AND r.player = x.defense_player)
),
o AS (
  SELECT *, row_number() OVER (PARTITION BY season ORDER BY usage_score DESC, defense_player ASC) AS position
  FROM c
)
SELECT season, CAST(position AS INTEGER) AS position, defense_player, usage_score, poss_counted
FROM o WHERE position <= 10
""")

TOP_VERSATILE_DEFENDERS_SQL = _with("""
, c AS (
  SELECT season, defense_player, versatility_score, poss_counted FROM met4 x
  WHERE versatility_score IS NOT NULL
    AND EXISTS (SELECT 1 FROM roster_rows r WHERE r.season = x.season AND r.player = x.defense_player)
),
o AS (
  SELECT *, row_number() OVER (PARTITION BY season ORDER BY versatility_score DESC, defense_player ASC) AS position
  FROM c
)
SELECT season, CAST(position AS INTEGER) AS position, defense_player, versatility_score, poss_counted
FROM o WHERE position <= 10
""")

MOST_GUARDED_OPPONENTS_SQL = """
WITH g AS (
  SELECT season, off_player, CAST(sum(partial_poss) AS DOUBLE) AS poss, count(DISTINCT def_player) AS defenders
  FROM matchup_rows WHERE off_player IS NOT NULL GROUP BY season, off_player
),
o AS (
  SELECT *, row_number() OVER (PARTITION BY season ORDER BY poss DESC NULLS LAST, off_player ASC) AS position FROM g
)
SELECT season, CAST(position AS INTEGER) AS position, off_player, poss, defenders FROM o WHERE position <= 10
"""

BAND_MATCHUP_MATRIX_SQL = _with(_SINGLE_ROWS + """
, b AS (
  SELECT e.season,
         CASE WHEN s.height <= 75 THEN 'lte75' WHEN s.height <= 78 THEN 'lte78'
              WHEN s.height <= 81 THEN 'lte81' WHEN s.height > 81 THEN 'gte82' END AS def_band,
         CASE WHEN e.height_in <= 75 THEN 'lte75' WHEN e.height_in <= 78 THEN 'lte78'
              WHEN e.height_in <= 81 THEN 'lte81' WHEN e.height_in > 81 THEN 'gte82' END AS off_band,
         e.poss
  FROM enr e JOIN single s ON s.season = e.season AND s.player = e.defense_player
),
g AS (
  SELECT season, def_band, off_band, sum(poss) AS p FROM b
  WHERE def_band IS NOT NULL AND off_band IS NOT NULL GROUP BY season, def_band, off_band HAVING sum(poss) > 0
)
SELECT season, def_band, off_band, CAST(p AS DOUBLE) AS poss,
       CAST(p AS DOUBLE) / CAST(sum(p) OVER (PARTITION BY season) AS DOUBLE) AS share
FROM g
""")

RECIPROCAL_MATCHUPS_SQL = """
WITH e AS (
  SELECT season, def_player AS a, off_player AS b, sum(partial_poss) AS p, max(partial_poss) > 0 AS pos
  FROM matchup_rows
  WHERE def_player IS NOT NULL AND off_player IS NOT NULL AND def_player <> off_player
  GROUP BY season, def_player, off_player
)
SELECT x.season, x.a AS player_1, x.b AS player_2, CAST(x.p AS DOUBLE) AS poss_1_on_2,
       CAST(y.p AS DOUBLE) AS poss_2_on_1
FROM e x JOIN e y ON x.season = y.season AND x.a = y.b AND x.b = y.a
WHERE x.a < x.b AND x.pos AND y.pos
"""

DEFENDER_POINTS_ALLOWED_SQL = """
WITH g AS (
  SELECT season, def_player, sum(partial_poss) AS p, CAST(sum(pts) AS BIGINT) AS pts,
         sum(fgm) AS fgm, sum(fga) AS fga
  FROM matchup_rows WHERE def_player IS NOT NULL GROUP BY season, def_player
)
SELECT season, def_player, CAST(p AS DOUBLE) AS poss, pts,
       CASE WHEN p <> 0 THEN CAST(100 * pts AS DOUBLE) / CAST(p AS DOUBLE) END AS pts_per_100,
       CASE WHEN fga <> 0 THEN CAST(fgm AS DOUBLE) / CAST(fga AS DOUBLE) END AS fg_pct
FROM g
"""

DEFENDER_PACE_SQL = """
WITH p AS (
  SELECT *, string_split(matchup_min, ':') AS parts FROM matchup_rows WHERE def_player IS NOT NULL
),
s AS (
  SELECT season, def_player, partial_poss,
         CASE WHEN len(parts) >= 2 AND regexp_full_match(parts[1], '[0-9]+')
                   AND regexp_full_match(parts[2], '[0-9]+')
              THEN 60 * CAST(parts[1] AS BIGINT) + CAST(parts[2] AS BIGINT) END AS secs
  FROM p
),
g AS (
  SELECT season, def_player, CAST(coalesce(sum(secs), 0) AS BIGINT) AS secs,
         sum(CASE WHEN secs IS NOT NULL THEN partial_poss END) AS p,
         count(*) FILTER (WHERE secs IS NULL) AS bad_clock_rows
  FROM s GROUP BY season, def_player
)
SELECT season, def_player, secs, CAST(p AS DOUBLE) AS poss,
       CASE WHEN p <> 0 THEN CAST(secs AS DOUBLE) / CAST(p AS DOUBLE) END AS secs_per_poss, bad_clock_rows
FROM g
"""

OPPONENT_USAGE_HISTOGRAM_SQL = _with("""
, a AS (
  SELECT r.season, u.adj_usg FROM roster_rows r JOIN usage u ON r.season = u.season AND r.player = u.player
  WHERE u.adj_usg IS NOT NULL
)
SELECT season, 0.25 * floor(adj_usg / 0.25) AS bin_low, 0.25 * floor(adj_usg / 0.25) + 0.25 AS bin_high,
       count(*) AS players
FROM a GROUP BY season, 0.25 * floor(adj_usg / 0.25)
""")

SHORT_TABLE_FLAGS_SQL = """
SELECT season, slug, count(*) AS rows, count(*) < 50 AS possibly_short FROM matchup_rows GROUP BY season, slug
"""

ROSTER_NAME_COLLISIONS_SQL = """
SELECT season, player, list_sort(list(DISTINCT player_url)) AS ids, count(DISTINCT player_url) AS id_count,
       count(*) AS roster_rows
FROM roster_rows WHERE player IS NOT NULL GROUP BY season, player HAVING count(DISTINCT player_url) >= 2
"""

UNROSTERED_NAMES_SQL = """
WITH n AS (
  SELECT season, 'offense' AS role, off_player AS name, partial_poss FROM matchup_rows
  UNION ALL
  SELECT season, 'defense' AS role, def_player AS name, partial_poss FROM matchup_rows
)
SELECT season, role, name, count(*) AS rows, CAST(sum(partial_poss) AS DOUBLE) AS poss
FROM n
WHERE name IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM roster_rows r WHERE r.season = n.season AND r.player = n.name)
GROUP BY season, role, name
"""

RAW_ROW_VALIDATION_SQL = """
WITH p AS (SELECT *, string_split(matchup_min, ':') AS parts FROM matchup_rows),
c AS (
  SELECT season, slug, off_player, def_player, matchup_min,
    list_filter([
      CASE WHEN gp IS NULL OR partial_poss IS NULL OR pts IS NULL OR teampts IS NULL OR ast IS NULL
                OR tov IS NULL OR blk IS NULL OR fgm IS NULL OR fga IS NULL OR fg3m IS NULL
                OR fg3a IS NULL OR ftm IS NULL OR fta IS NULL OR sfl IS NULL THEN 'null_count' END,
      CASE WHEN coalesce(gp < 0, false) OR coalesce(partial_poss < 0, false) OR coalesce(pts < 0, false)
                OR coalesce(teampts < 0, false) OR coalesce(ast < 0, false) OR coalesce(tov < 0, false)
                OR coalesce(blk < 0, false) OR coalesce(fgm < 0, false) OR coalesce(fga < 0, false)
                OR coalesce(fg3m < 0, false) OR coalesce(fg3a < 0, false) OR coalesce(ftm < 0, false)
                OR coalesce(fta < 0, false) OR coalesce(sfl < 0, false) THEN 'negative' END,
      CASE WHEN fgm > fga THEN 'fgm_gt_fga' END,
      CASE WHEN fg3m > fg3a THEN 'fg3m_gt_fg3a' END,
      CASE WHEN fg3a > fga THEN 'fg3a_gt_fga' END,
      CASE WHEN ftm > fta THEN 'ftm_gt_fta' END,
      CASE WHEN pts <> 2 * fgm + fg3m + ftm THEN 'pts_mismatch' END,
      CASE WHEN off_player = def_player THEN 'self_matchup' END,
      CASE WHEN NOT coalesce(len(parts) >= 2 AND regexp_full_match(parts[1], '[0-9]+')
                AND regexp_full_match(parts[2], '[0-9]+'), false) THEN 'bad_clock' END,
      CASE WHEN def_player IS NULL THEN 'null_defender' END,
      CASE WHEN off_player IS NULL THEN 'null_opponent' END
    ], lambda x: x IS NOT NULL) AS reasons
  FROM p
)
SELECT * FROM c WHERE len(reasons) > 0
"""

REPEATED_MATCHUP_ROWS_SQL = """
WITH d AS (
  SELECT season, slug, off_player, count(*) AS copies FROM matchup_rows
  GROUP BY off_player, gp, matchup_min, partial_poss, pts, teampts, ast, tov, blk, fgm, fga, fg_pct,
           fg3m, fg3a, fg3_pct, ftm, fta, sfl, def_player, season, slug
)
SELECT season, slug, off_player, CAST(sum(copies) AS BIGINT) AS rows, count(*) AS distinct_rows,
       count(*) = 1 AS identical
FROM d GROUP BY season, slug, off_player HAVING sum(copies) > 1
"""

SEASON_SUMMARY_SQL = """
WITH d AS (
  SELECT season, def_player FROM matchup_rows WHERE def_player IS NOT NULL
  GROUP BY season, def_player HAVING sum(partial_poss) >= 100
)
SELECT m.season, count(DISTINCT slug) AS files, count(*) AS rows, count(DISTINCT off_player) AS opponents,
       count(*) FILTER (WHERE partial_poss = 0) AS zero_poss_rows,
       coalesce(max(dd.n), 0) AS defenders_100
FROM matchup_rows m
LEFT JOIN (SELECT season, count(*) AS n FROM d GROUP BY season) dd ON dd.season = m.season
GROUP BY m.season
"""

OPPONENT_PROFILE_SQL = _with("""
, pr AS (
  SELECT season, offense_player, defense_player, sum(poss) AS p
  FROM m WHERE offense_player IS NOT NULL AND defense_player IS NOT NULL
  GROUP BY season, offense_player, defense_player
),
rk AS (
  SELECT *, row_number() OVER (PARTITION BY season, offense_player
                               ORDER BY coalesce(p, 0) DESC, defense_player ASC) AS r,
         count(*) OVER (PARTITION BY season, offense_player) AS defenders
  FROM pr
),
tt AS (
  SELECT season, offense_player, count(*) AS rows, sum(poss) AS t
  FROM m WHERE offense_player IS NOT NULL GROUP BY season, offense_player
)
SELECT u.season, u.player, u.adj_usg, CAST(tt.t AS DOUBLE) AS poss_guarded, tt.rows,
       coalesce(rk.defenders, 0) AS defenders, rk.defense_player AS top_defender,
       CASE WHEN tt.t <> 0 THEN CAST(coalesce(rk.p, 0) AS DOUBLE) / CAST(tt.t AS DOUBLE) END AS top_share
FROM usage u
JOIN tt ON tt.season = u.season AND tt.offense_player = u.player
LEFT JOIN rk ON rk.season = u.season AND rk.offense_player = u.player AND rk.r = 1
""")
