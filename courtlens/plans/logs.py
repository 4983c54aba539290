"""Queries over the scraper's log lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtlens.operators import logs as L
from courtlens.sources import tables


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return L.parse_lines(tables.scrape_log(spark, root))


def scrape_log_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """One outcome per player per run (loaded, present, gave up) with errors and shapes."""
    return L.outcomes(_lines(spark, root)).drop("ordinal")


def run_throughput(spark: SparkSession, root: str) -> DataFrame:
    """Per scraper run: roster size, players loaded, seconds per player, rows per second."""
    return L.run_throughput(_lines(spark, root))


def retry_time_lost(spark: SparkSession, root: str) -> DataFrame:
    """Players whose fetch failed at least once in a run: attempts and seconds lost."""
    return L.retry_time_lost(_lines(spark, root))


def log_file_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Logged row counts per defender against the rows now stored."""
    return L.log_file_reconcile(L.outcomes(_lines(spark, root)), tables.matchup_rows(spark, root))


_LINES_CTE = r"""
p AS (
  SELECT log_name, line_no,
         regexp_extract(line, '^(\w+) : (\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2},\d{3}) : (.*)$', 1) AS level,
         strptime(regexp_extract(line, '^(\w+) : (\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2},\d{3}) : (.*)$', 2),
                  '%Y-%m-%d %H:%M:%S,%g') AS logged_at,
         regexp_extract(line, '^(\w+) : (\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2},\d{3}) : (.*)$', 3) AS message
  FROM scrape_log
),
c AS (
  SELECT *,
    CASE WHEN level <> 'ERROR' AND regexp_matches(message, '^SUCCESS : (.*) = \((\d+), (\d+)\) = (.*)\.csv$') THEN 'loaded'
         WHEN level <> 'ERROR' AND regexp_matches(message, '^SUCCESS : (.*) - (.*)\.csv already exists$') THEN 'present'
         WHEN level = 'ERROR' AND regexp_matches(message, '^Unable to parse (.*)$') THEN 'gave_up' END AS outcome
  FROM p
),
o AS (
  SELECT *,
    CASE outcome
      WHEN 'loaded' THEN regexp_extract(message, '^SUCCESS : (.*) = \((\d+), (\d+)\) = (.*)\.csv$', 1)
      WHEN 'present' THEN regexp_extract(message, '^SUCCESS : (.*) - (.*)\.csv already exists$', 1)
      WHEN 'gave_up' THEN regexp_extract(message, '^Unable to parse (.*)$', 1) END AS player,
    CASE outcome
      WHEN 'loaded' THEN regexp_extract(message, '^SUCCESS : (.*) = \((\d+), (\d+)\) = (.*)\.csv$', 4)
      WHEN 'present' THEN regexp_extract(message, '^SUCCESS : (.*) - (.*)\.csv already exists$', 2) END AS slug,
    CASE WHEN outcome = 'loaded' THEN CAST(regexp_extract(message, '^SUCCESS : (.*) = \((\d+), (\d+)\) = (.*)\.csv$', 2) AS BIGINT) END AS rows,
    CASE WHEN outcome = 'loaded' THEN CAST(regexp_extract(message, '^SUCCESS : (.*) = \((\d+), (\d+)\) = (.*)\.csv$', 3) AS BIGINT) END AS cols,
    coalesce(sum(CASE WHEN outcome IS NOT NULL THEN 1 ELSE 0 END)
      OVER (PARTITION BY log_name ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS ordinal
  FROM c
),
outs AS (
  SELECT o.log_name, o.line_no, split_part(o.log_name, '_', 1) AS season, o.player, o.slug, o.outcome,
         o.rows, o.cols,
         (SELECT count(*) FROM o e
           WHERE e.log_name = o.log_name AND e.ordinal = o.ordinal AND e.level = 'ERROR'
             AND e.outcome IS NULL AND e.message <> 'Trying again...'
             AND starts_with(e.message, o.player || ' = ')) AS errors,
         o.logged_at, o.ordinal
  FROM o WHERE o.outcome IS NOT NULL
),
bio AS (
  SELECT log_name, arg_min(logged_at, line_no) AS bio_at,
         CAST(regexp_extract(arg_min(message, line_no), '^Bio = \((\d+), (\d+)\)$', 1) AS BIGINT) AS roster_size
  FROM p WHERE regexp_matches(message, '^Bio = \((\d+), (\d+)\)$') GROUP BY log_name
)
"""

SCRAPE_LOG_OUTCOMES_SQL = "WITH " + _LINES_CTE + """
SELECT log_name, line_no, season, player, slug, outcome, rows, cols, errors, logged_at FROM outs
"""

RUN_THROUGHPUT_SQL = "WITH " + _LINES_CTE + """,
f AS (SELECT log_name, arg_min(logged_at, line_no) AS started_at FROM p GROUP BY log_name),
l AS (
  SELECT log_name, count(*) AS loaded, sum(rows) AS rows_loaded, arg_max(logged_at, line_no) AS last_at
  FROM outs WHERE outcome = 'loaded' GROUP BY log_name
),
j AS (
  SELECT f.log_name, f.started_at, b.roster_size,
         epoch_us(b.bio_at) - epoch_us(f.started_at) AS roster_us,
         coalesce(l.loaded, 0) AS loaded, l.rows_loaded,
         (epoch_us(l.last_at) - epoch_us(b.bio_at)) / 1e6 AS span_secs
  FROM f LEFT JOIN bio b ON b.log_name = f.log_name LEFT JOIN l ON l.log_name = f.log_name
)
SELECT log_name, started_at, roster_size, roster_us / 1e6 AS roster_secs, loaded,
       CAST(rows_loaded AS BIGINT) AS rows_loaded, span_secs,
       CASE WHEN loaded <> 0 THEN span_secs / loaded END AS secs_per_player,
       CASE WHEN span_secs <> 0 THEN rows_loaded / span_secs END AS rows_per_sec
FROM j
"""

RETRY_TIME_LOST_SQL = "WITH " + _LINES_CTE + """
SELECT x.log_name, x.line_no, x.player, x.outcome,
       x.errors + CASE WHEN x.outcome = 'loaded' THEN 1 ELSE 0 END AS attempts,
       (epoch_us(x.logged_at) - epoch_us(coalesce(pr.logged_at, b.bio_at))) / 1e6 AS secs
FROM outs x
LEFT JOIN outs pr ON pr.log_name = x.log_name AND pr.ordinal + 1 = x.ordinal
LEFT JOIN bio b ON b.log_name = x.log_name
WHERE x.errors >= 1
"""

LOG_FILE_RECONCILE_SQL = "WITH " + _LINES_CTE + """,
d AS (
  SELECT season, slug, count(*) AS copies FROM matchup_rows
  GROUP BY off_player, gp, matchup_min, partial_poss, pts, teampts, ast, tov, blk, fgm, fga, fg_pct,
           fg3m, fg3a, fg3_pct, ftm, fta, sfl, def_player, season, slug
),
st AS (SELECT season, slug, sum(copies) AS stored_rows, count(*) AS distinct_stored FROM d GROUP BY season, slug)
SELECT x.log_name, x.line_no, x.season, x.slug, x.rows AS logged_rows,
       CAST(coalesce(st.stored_rows, 0) AS BIGINT) AS stored_rows,
       coalesce(st.distinct_stored, 0) AS distinct_stored,
       CASE WHEN coalesce(st.stored_rows, 0) = x.rows THEN 'match'
            WHEN coalesce(st.stored_rows, 0) = 0 THEN 'missing'
            WHEN st.stored_rows > x.rows THEN 'extra' ELSE 'fewer' END AS status
FROM outs x LEFT JOIN st ON st.season = x.season AND st.slug = x.slug
WHERE x.outcome = 'loaded'
"""
