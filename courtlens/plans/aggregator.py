"""Aggregator queries: the players, matchups and stats tables and their parts.

Each query takes ``(spark, root)``, where ``root`` holds the stored tables, and
returns a DataFrame.  The ``*_SQL`` constants state the same results in plain
SQL over the stored tables; the tests run them on DuckDB as an independent
check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtlens import schemas
from courtlens.functions.ranking import average_percentile, materialize
from courtlens.operators import aggregate as A
from courtlens.session import scratch_path
from courtlens.sources import sinks, tables


def _inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    players = A.players_table(tables.roster_rows(spark, root))
    matchups = A.matchups_table(tables.matchup_rows(spark, root))
    return players, matchups


def players_table(spark: SparkSession, root: str) -> DataFrame:
    """Season player table: roster rows renamed and ordered as the players output."""
    return A.players_table(tables.roster_rows(spark, root))


def matchups_table(spark: SparkSession, root: str) -> DataFrame:
    """Raw head-to-head rows as the matchups table (seconds, two-point split, renames)."""
    return A.matchups_table(tables.matchup_rows(spark, root))


def offense_season_totals(spark: SparkSession, root: str) -> DataFrame:
    """Each opponent's guarded box-score sums per season over all matchup rows."""
    t = A.offense_totals(matchups_table(spark, root))
    return t.select(
        "season", "offense_player", "rows", F.col("secs").cast("bigint").alias("secs"),
        F.col("poss").cast("double").alias("poss"), *A.COUNT_SUMS,
    )


def adjusted_usage(spark: SparkSession, root: str) -> DataFrame:
    """Adjusted usage of every rostered player as an opponent, with height and weight."""
    players, matchups = _inputs(spark, root)
    return A.adjusted_usage_table(players, A.offense_totals(matchups))


def defender_total_possessions(spark: SparkSession, root: str) -> DataFrame:
    """Total possessions each defender guarded in a season, over every matchup row."""
    t = A.defender_totals(matchups_table(spark, root))
    return t.select(
        "season", F.col("defense_player").alias("def_player"),
        F.col("poss_total").cast("double").alias("poss_total"), "rows",
    )


def enriched_matchups(spark: SparkSession, root: str) -> DataFrame:
    """Positive-possession matchup rows with the opponent's usage, height and weight."""
    players, matchups = _inputs(spark, root)
    return A.enriched_matchups(matchups, players)


def defender_metrics_table(spark: SparkSession, root: str) -> DataFrame:
    """Per (season, defender name) metrics over enriched rows, before ranking."""
    players, matchups = _inputs(spark, root)
    dim = A.opponent_dimension(players, A.offense_totals(matchups))
    return A.defender_metrics(A.enriched_rows(matchups, dim))


def opponent_usage_score(spark: SparkSession, root: str) -> DataFrame:
    """Possession-weighted opponent usage per defender, masked below 100 counted possessions."""
    return defender_metrics_table(spark, root).select("season", "defense_player", "poss_counted", "usage_score")


def height_band_possessions(spark: SparkSession, root: str) -> DataFrame:
    """Possessions and shares each defender spent against the four opponent height bands."""
    return defender_metrics_table(spark, root).select(
        "season", "defense_player", "poss_lte75", "poss_lte78", "poss_lte81", "poss_gte82",
        "poss_counted", "freq_lte75", "freq_lte78", "freq_lte81", "freq_gte82",
    )


def versatility_entropy(spark: SparkSession, root: str) -> DataFrame:
    """Entropy of each defender's band shares; the score is masked below 100 possessions."""
    return defender_metrics_table(spark, root).select("season", "defense_player", "entropy", "versatility_score")


def usage_percentile(spark: SparkSession, root: str) -> DataFrame:
    """Ascending mean-rank percentile of the masked usage score within each season."""
    m = defender_metrics_table(spark, root).select("season", "defense_player", "usage_score")
    return average_percentile(m, ["season"], "usage_score", "adj_usg_rank").select(
        "season", "defense_player", "adj_usg_rank"
    )


def versatility_percentile(spark: SparkSession, root: str) -> DataFrame:
    """Ascending mean-rank percentile of the masked versatility score within each season."""
    m = defender_metrics_table(spark, root).select("season", "defense_player", "versatility_score")
    return average_percentile(m, ["season"], "versatility_score", "versatility_score_rank").select(
        "season", "defense_player", "versatility_score_rank"
    )


def opponent_size_means(spark: SparkSession, root: str) -> DataFrame:
    """Possession-weighted mean height and weight of the opponents each defender guarded."""
    return defender_metrics_table(spark, root).select("season", "defense_player", "height", "weight")


def stats(spark: SparkSession, root: str) -> DataFrame:
    """The per-defender season profile, computed from the stored tables."""
    players, matchups = _inputs(spark, root)
    return A.stats_table(players, matchups)


STATS_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType() if c in ("player", "season") else T.DoubleType())
     for c in schemas.STATS_COLUMNS]
)


def run_aggregator(
    spark: SparkSession,
    roster: DataFrame,
    raw: DataFrame,
    out_root: str,
    seasons: list[str] | None = None,
) -> DataFrame:
    """The whole aggregator job for one or more seasons.

    Writes ``players``, ``matchups`` and ``stats`` under ``out_root`` as one CSV
    folder per season with the project's headers (``POSS`` and ``poss`` in the
    stats file, masked ranks as empty fields), and ``bad_clocks``, the raw rows
    whose clock does not parse.  Only seasons present in the input, or named in
    ``seasons``, are replaced.  Returns the stats rows as written.
    """
    if seasons:
        roster = roster.where(F.col("season").isin(list(seasons)))
        raw = raw.where(F.col("season").isin(list(seasons)))
    players = A.players_table(roster)
    matchups = A.matchups_table(raw)
    stats_df = materialize(A.stats_table(players, matchups))
    root = out_root.rstrip("/")
    sinks.write_season_csv(players, f"{root}/players", seasons=seasons)
    sinks.write_season_csv(matchups, f"{root}/matchups", schemas.MATCHUPS_CSV_HEADERS, seasons)
    sinks.write_season_csv(stats_df, f"{root}/stats", schemas.STATS_CSV_HEADERS, seasons)
    sinks.write_season_csv(A.bad_clock_rows(raw), f"{root}/bad_clocks", seasons=seasons)
    return read_stats(spark, root)


def read_stats(spark: SparkSession, out_root: str) -> DataFrame:
    """Read written stats CSV folders back under the engine's column names."""
    return sinks.read_season_csv(spark, f"{out_root.rstrip('/')}/stats", STATS_SCHEMA)


def aggregate_seasons(spark: SparkSession, root: str) -> DataFrame:
    """Whole aggregator job over every stored season, written to a fresh folder and read back."""
    out = scratch_path(spark, "aggregate-seasons")
    return run_aggregator(
        spark, tables.roster_rows(spark, root), tables.matchup_rows(spark, root), out
    )


# --- The same results as SQL over the stored tables --------------------------

# Common table expressions over the stored tables: matchups (m), opponent
# totals (tot), name multiplicities (names), usage per rostered name (usage),
# the enriched rows with every copy (enr) and the per-defender metrics (met).
_BASE_CTES = """
m AS (
  SELECT off_player AS offense_player, def_player AS defense_player, season,
         partial_poss AS poss, fgm - fg3m AS fg2m, fga - fg3a AS fg2a, fg3m, fg3a,
         ftm, fta, ast, tov
  FROM matchup_rows
),
tot AS (
  SELECT season, offense_player, sum(poss) AS poss, sum(fg2a) AS fg2a, sum(fg3a) AS fg3a,
         sum(tov) AS tov, sum(fta) AS fta
  FROM m WHERE offense_player IS NOT NULL GROUP BY season, offense_player
),
names AS (
  SELECT DISTINCT season, player FROM roster_rows WHERE player IS NOT NULL
),
usage AS (
  SELECT t.season, t.offense_player AS player,
         CASE WHEN t.poss = 0 THEN NULL
              ELSE (CAST(t.fg2a + t.fg3a + t.tov AS DOUBLE) + 0.44::DOUBLE * CAST(t.fta AS DOUBLE))
                   / sqrt(CAST(t.poss AS DOUBLE)) END AS adj_usg
  FROM tot t JOIN names n ON t.season = n.season AND t.offense_player = n.player
),
opp AS (
  SELECT r.season, r.player, u.adj_usg, r.height AS height_in, r.weight AS weight_lb
  FROM roster_rows r JOIN usage u ON r.season = u.season AND r.player = u.player
),
enr AS (
  SELECT m.offense_player, m.defense_player, m.season, m.poss, o.adj_usg, o.height_in, o.weight_lb
  FROM m
  JOIN roster_rows ri ON ri.season = m.season AND ri.player = m.offense_player
  JOIN opp o ON o.season = m.season AND o.player = m.offense_player
  WHERE m.poss > 0
),
met AS (
  SELECT season, defense_player,
         sum(poss) AS pc,
         sum(adj_usg * CAST(poss AS DOUBLE)) AS usg,
         count(*) - count(adj_usg) AS usg_nulls,
         sum(CASE WHEN height_in <= 75 THEN poss ELSE 0 END) AS p75,
         sum(CASE WHEN height_in > 75 AND height_in <= 78 THEN poss ELSE 0 END) AS p78,
         sum(CASE WHEN height_in > 78 AND height_in <= 81 THEN poss ELSE 0 END) AS p81,
         sum(CASE WHEN height_in > 81 THEN poss ELSE 0 END) AS p82,
         sum(height_in * poss) AS hs, sum(weight_lb * poss) AS ws
  FROM enr WHERE defense_player IS NOT NULL GROUP BY season, defense_player
),
met2 AS (
  SELECT season, defense_player, CAST(pc AS DOUBLE) AS poss_counted,
         CAST(p75 AS DOUBLE) AS poss_lte75, CAST(p78 AS DOUBLE) AS poss_lte78,
         CAST(p81 AS DOUBLE) AS poss_lte81, CAST(p82 AS DOUBLE) AS poss_gte82,
         CAST(p75 AS DOUBLE) / CAST(pc AS DOUBLE) AS freq_lte75,
         CAST(p78 AS DOUBLE) / CAST(pc AS DOUBLE) AS freq_lte78,
         CAST(p81 AS DOUBLE) / CAST(pc AS DOUBLE) AS freq_lte81,
         CAST(p82 AS DOUBLE) / CAST(pc AS DOUBLE) AS freq_gte82,
         CASE WHEN pc >= 100 AND usg_nulls = 0 THEN round(usg / CAST(pc AS DOUBLE), 9) END AS usage_score,
         CAST(hs AS DOUBLE) / CAST(pc AS DOUBLE) AS height,
         CAST(ws AS DOUBLE) / CAST(pc AS DOUBLE) AS weight
  FROM met
),
met3 AS (
  SELECT *,
         -(freq_lte75 * ln(freq_lte75 + 0.0001) + freq_lte78 * ln(freq_lte78 + 0.0001)
           + freq_lte81 * ln(freq_lte81 + 0.0001) + freq_gte82 * ln(freq_gte82 + 0.0001)) AS entropy
  FROM met2
),
met4 AS (
  SELECT *, CASE WHEN poss_counted >= 100 THEN round(entropy, 9) END AS versatility_score FROM met3
),
ranked AS (
  SELECT *,
         CASE WHEN usage_score IS NOT NULL THEN
           ((rank() OVER (PARTITION BY season ORDER BY usage_score ASC NULLS LAST) - 1)
            + (count(*) OVER (PARTITION BY season, usage_score) + 1) / 2.0)
           / count(usage_score) OVER (PARTITION BY season) END AS adj_usg_rank,
         CASE WHEN versatility_score IS NOT NULL THEN
           ((rank() OVER (PARTITION BY season ORDER BY versatility_score ASC NULLS LAST) - 1)
            + (count(*) OVER (PARTITION BY season, versatility_score) + 1) / 2.0)
           / count(versatility_score) OVER (PARTITION BY season) END AS versatility_score_rank
  FROM met4
)
"""

PLAYERS_TABLE_SQL = """
SELECT player, player_url AS slug, season, team, age, height AS height_in, weight AS weight_lb
FROM roster_rows
"""

MATCHUPS_TABLE_SQL = """
WITH p AS (SELECT *, string_split(matchup_min, ':') AS parts FROM matchup_rows)
SELECT off_player AS offense_player, def_player AS defense_player, season,
       CASE WHEN len(parts) >= 2 AND regexp_full_match(parts[1], '[0-9]+')
                 AND regexp_full_match(parts[2], '[0-9]+')
            THEN CAST(60 * CAST(parts[1] AS BIGINT) + CAST(parts[2] AS BIGINT) AS INTEGER) END AS secs,
       partial_poss AS poss, fgm - fg3m AS fg2m, fga - fg3a AS fg2a, fg3m, fg3a, ftm, fta, ast, tov
FROM p
"""

OFFENSE_SEASON_TOTALS_SQL = (
    "WITH mt AS (" + MATCHUPS_TABLE_SQL + """)
SELECT season, offense_player, count(*) AS rows, CAST(sum(secs) AS BIGINT) AS secs,
       CAST(sum(poss) AS DOUBLE) AS poss,
       CAST(sum(fg2m) AS BIGINT) AS fg2m, CAST(sum(fg2a) AS BIGINT) AS fg2a,
       CAST(sum(fg3m) AS BIGINT) AS fg3m, CAST(sum(fg3a) AS BIGINT) AS fg3a,
       CAST(sum(ftm) AS BIGINT) AS ftm, CAST(sum(fta) AS BIGINT) AS fta,
       CAST(sum(ast) AS BIGINT) AS ast, CAST(sum(tov) AS BIGINT) AS tov
FROM mt WHERE offense_player IS NOT NULL GROUP BY season, offense_player
"""
)

ADJUSTED_USAGE_SQL = "WITH " + _BASE_CTES + """
SELECT r.season, r.player, r.player_url, u.adj_usg, r.height AS height_in, r.weight AS weight_lb
FROM roster_rows r JOIN usage u ON r.season = u.season AND r.player = u.player
"""

DEFENDER_TOTAL_POSSESSIONS_SQL = """
SELECT season, def_player, CAST(sum(partial_poss) AS DOUBLE) AS poss_total, count(*) AS rows
FROM matchup_rows WHERE def_player IS NOT NULL GROUP BY season, def_player
"""

ENRICHED_MATCHUPS_SQL = "WITH " + _BASE_CTES + """
SELECT offense_player, defense_player, season, poss, adj_usg, height_in, weight_lb FROM enr
"""

OPPONENT_USAGE_SCORE_SQL = "WITH " + _BASE_CTES + """
SELECT season, defense_player, poss_counted, usage_score FROM met4
"""

HEIGHT_BAND_POSSESSIONS_SQL = "WITH " + _BASE_CTES + """
SELECT season, defense_player, poss_lte75, poss_lte78, poss_lte81, poss_gte82, poss_counted,
       freq_lte75, freq_lte78, freq_lte81, freq_gte82
FROM met4
"""

VERSATILITY_ENTROPY_SQL = "WITH " + _BASE_CTES + """
SELECT season, defense_player, entropy, versatility_score FROM met4
"""

USAGE_PERCENTILE_SQL = "WITH " + _BASE_CTES + """
SELECT season, defense_player, adj_usg_rank FROM ranked
"""

VERSATILITY_PERCENTILE_SQL = "WITH " + _BASE_CTES + """
SELECT season, defense_player, versatility_score_rank FROM ranked
"""

OPPONENT_SIZE_MEANS_SQL = "WITH " + _BASE_CTES + """
SELECT season, defense_player, height, weight FROM met4
"""

STATS_SQL = "WITH " + _BASE_CTES + """,
dt AS (
  SELECT season, def_player, sum(partial_poss) AS poss_total
  FROM matchup_rows WHERE def_player IS NOT NULL GROUP BY season, def_player
)
SELECT r.player, r.season, CAST(dt.poss_total AS DOUBLE) AS poss_total, k.adj_usg_rank,
       k.freq_gte82, k.freq_lte78, k.freq_lte81, k.freq_lte75,
       k.poss_lte78, k.poss_lte81, k.poss_lte75, k.poss_gte82, k.poss_counted,
       k.versatility_score_rank, k.height, k.weight
FROM roster_rows r
JOIN dt ON dt.season = r.season AND dt.def_player = r.player
JOIN ranked k ON k.season = r.season AND k.defense_player = r.player
"""

AGGREGATE_SEASONS_SQL = STATS_SQL
