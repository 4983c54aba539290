"""Scraper log lines turned into tables of outcomes and run timings.

A log line reads ``LEVEL : YYYY-MM-DD HH:MM:SS,mmm : message``.  Outcome lines
are ``SUCCESS : <name> = (<rows>, <cols>) = <id>.csv`` (loaded),
``SUCCESS : <name> - <id>.csv already exists`` (present) and the error
``Unable to parse <name>`` (gave up).  Errors for a player are the lines
``<name> = <error>`` between the previous outcome line and theirs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtlens.functions.ranking import running_count

LINE_RE = r"^(\w+) : (\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2},\d{3}) : (.*)$"
LOADED_RE = r"^SUCCESS : (.*) = \((\d+), (\d+)\) = (.*)\.csv$"
PRESENT_RE = r"^SUCCESS : (.*) - (.*)\.csv already exists$"
GAVE_UP_RE = r"^Unable to parse (.*)$"
BIO_RE = r"^Bio = \((\d+), (\d+)\)$"
RETRY_MESSAGE = "Trying again..."


def parse_lines(log: DataFrame) -> DataFrame:
    """Split each line into level, time (milliseconds kept) and message, and classify it."""
    msg = F.regexp_extract("line", LINE_RE, 3)
    parsed = log.select(
        "log_name",
        "line_no",
        F.regexp_extract("line", LINE_RE, 1).alias("level"),
        F.try_to_timestamp(F.regexp_extract("line", LINE_RE, 2), F.lit("yyyy-MM-dd HH:mm:ss,SSS")).alias("logged_at"),
        msg.alias("message"),
    )
    m = F.col("message")
    is_error = F.col("level") == "ERROR"
    outcome = (
        F.when((F.col("level") != "ERROR") & m.rlike(LOADED_RE), F.lit("loaded"))
        .when((F.col("level") != "ERROR") & m.rlike(PRESENT_RE), F.lit("present"))
        .when(is_error & m.rlike(GAVE_UP_RE), F.lit("gave_up"))
    )
    player = (
        F.when(outcome == "loaded", F.regexp_extract(m, LOADED_RE, 1))
        .when(outcome == "present", F.regexp_extract(m, PRESENT_RE, 1))
        .when(outcome == "gave_up", F.regexp_extract(m, GAVE_UP_RE, 1))
    )
    slug = (
        F.when(outcome == "loaded", F.regexp_extract(m, LOADED_RE, 4))
        .when(outcome == "present", F.regexp_extract(m, PRESENT_RE, 2))
    )
    return parsed.select(
        "*",
        outcome.alias("outcome"),
        player.alias("player"),
        slug.alias("slug"),
        F.when(outcome == "loaded", F.regexp_extract(m, LOADED_RE, 2).cast("bigint")).alias("rows"),
        F.when(outcome == "loaded", F.regexp_extract(m, LOADED_RE, 3).cast("bigint")).alias("cols"),
        (is_error & outcome.isNull() & (m != RETRY_MESSAGE)).alias("is_error_line"),
        (m.rlike(BIO_RE)).alias("is_bio"),
    )


def _seconds_between(later: F.Column, earlier: F.Column) -> F.Column:
    return (F.unix_micros(later) - F.unix_micros(earlier)).cast("double") / F.lit(1e6)


def with_ordinals(lines: DataFrame) -> DataFrame:
    """Add ``ordinal``: how many outcome lines precede each line in its log."""
    return running_count(lines, ["log_name"], "line_no", F.col("outcome").isNotNull(), "ordinal")


def outcomes(lines: DataFrame) -> DataFrame:
    """One row per outcome line with the player's errors since the previous outcome."""
    ordered = with_ordinals(lines)
    out = ordered.where(F.col("outcome").isNotNull())
    errs = ordered.where(F.col("is_error_line")).select("log_name", "ordinal", F.col("message").alias("_err"))
    counts = (
        out.select("log_name", "line_no", "ordinal", "player")
        .join(errs, ["log_name", "ordinal"])
        .where(F.startswith(F.col("_err"), F.concat(F.col("player"), F.lit(" = "))))
        .groupBy("log_name", "line_no")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return out.join(counts, ["log_name", "line_no"], "left").select(
        "log_name",
        "line_no",
        F.substring_index("log_name", "_", 1).alias("season"),
        "player",
        "slug",
        "outcome",
        "rows",
        "cols",
        F.coalesce("_n", F.lit(0)).cast("bigint").alias("errors"),
        "logged_at",
        "ordinal",
    )


def bio_lines(lines: DataFrame) -> DataFrame:
    """The first ``Bio = (r, c)`` line of each log."""
    return lines.where(F.col("is_bio")).groupBy("log_name").agg(
        F.min(F.struct("line_no", "logged_at", "message")).alias("_b")
    ).select(
        "log_name",
        F.col("_b.logged_at").alias("bio_at"),
        F.regexp_extract(F.col("_b.message"), BIO_RE, 1).cast("bigint").alias("roster_size"),
    )


def run_throughput(lines: DataFrame) -> DataFrame:
    """Per log: roster size, players loaded, seconds per player and rows per second."""
    firsts = lines.groupBy("log_name").agg(F.min(F.struct("line_no", "logged_at"))["logged_at"].alias("started_at"))
    loaded = lines.where(F.col("outcome") == "loaded").groupBy("log_name").agg(
        F.count(F.lit(1)).alias("loaded"),
        F.sum("rows").alias("rows_loaded"),
        F.max(F.struct("line_no", "logged_at"))["logged_at"].alias("_last"),
    )
    j = firsts.join(bio_lines(lines), "log_name", "left").join(loaded, "log_name", "left")
    span = _seconds_between(F.col("_last"), F.col("bio_at"))
    n = F.coalesce("loaded", F.lit(0)).cast("bigint")
    return j.select(
        "log_name",
        "started_at",
        "roster_size",
        _seconds_between(F.col("bio_at"), F.col("started_at")).alias("roster_secs"),
        n.alias("loaded"),
        F.col("rows_loaded").cast("bigint").alias("rows_loaded"),
        span.alias("span_secs"),
        F.when(n != 0, span / n.cast("double")).alias("secs_per_player"),
        F.when(span != 0, F.col("rows_loaded").cast("double") / span).alias("rows_per_sec"),
    )


def retry_time_lost(lines: DataFrame) -> DataFrame:
    """Players whose fetch failed at least once: attempts and seconds spent before the outcome."""
    outs = outcomes(lines)
    prev = outs.select("log_name", (F.col("ordinal") + 1).alias("ordinal"), F.col("logged_at").alias("_prev"))
    hit = outs.where(F.col("errors") >= 1)
    j = hit.join(prev, ["log_name", "ordinal"], "left").join(bio_lines(lines), "log_name", "left")
    start = F.coalesce(F.col("_prev"), F.col("bio_at"))
    return j.select(
        "log_name",
        "line_no",
        "player",
        "outcome",
        (F.col("errors") + F.when(F.col("outcome") == "loaded", 1).otherwise(0)).cast("bigint").alias("attempts"),
        _seconds_between(F.col("logged_at"), start).alias("secs"),
    )


def log_file_reconcile(outs: DataFrame, raw: DataFrame) -> DataFrame:
    """Compare each logged row count with the rows now stored for that season and defender."""
    exact = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_c"))
    stored = exact.groupBy("season", "slug").agg(
        F.sum("_c").alias("stored_rows"), F.count(F.lit(1)).alias("distinct_stored")
    )
    loaded = outs.where(F.col("outcome") == "loaded")
    j = loaded.join(stored, ["season", "slug"], "left")
    s = F.coalesce("stored_rows", F.lit(0)).cast("bigint")
    status = (
        F.when(s == F.col("rows"), F.lit("match"))
        .when(s == 0, F.lit("missing"))
        .when(s > F.col("rows"), F.lit("extra"))
        .otherwise(F.lit("fewer"))
    )
    return j.select(
        "log_name", "line_no", "season", "slug",
        F.col("rows").alias("logged_rows"),
        s.alias("stored_rows"),
        F.coalesce("distinct_stored", F.lit(0)).cast("bigint").alias("distinct_stored"),
        status.alias("status"),
    )
