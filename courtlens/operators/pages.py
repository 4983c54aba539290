"""The scraper side: from stored page fetches to rosters and raw matchup rows.

A fetch attempt is one row of the pages table.  A bio attempt succeeds when
its page has a table; a head-to-head attempt succeeds when its first table has
a ``MATCHUP`` header cell, whatever the fetch error says.  Within one run and
defender page only the lowest-numbered success among the first ten attempts
is kept.  Runs are ordered by their start: the time of their lowest-numbered
bio attempt, else their earliest fetch; ties go to the larger run id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtlens import schemas
from courtlens.functions import columns as C
from courtlens.sources import html as H

# Attempts a page gets before the scraper gives up on it.
MAX_ATTEMPTS = 10
# Zero-based slots of a bio-table row holding id link, name, team, age,
# height and weight.
BIO_SLOTS = {"href": 0, "player": 1, "team": 3, "age": 5, "height": 6, "weight": 7}
BIO_MIN_SLOTS = 8
# Fetch list URL templates; %s takes the season, or the player id and season.
BIO_URL = "https://stats.example/stats/players/bio/?Season=%s&SeasonType=Regular%%20Season"
HEAD_TO_HEAD_URL = (
    "https://stats.example/stats/player/%s/head-to-head/?Season=%s&SeasonType=Regular%%20Season"
)

_DEC1 = r"^[+-]?[0-9]+(\.[0-9])?$"


PAGE_COLUMNS = ["fetch_id", "run_id", "season", "kind", "slug", "attempt", "fetched_at", "error"]


def parsed_pages(pages: DataFrame) -> DataFrame:
    """Rows of each attempt's first table, carrying the attempt's columns and success flag."""
    meta = pages.withColumn("html_null", F.col("html").isNull())
    rows = H.table_rows(meta, PAGE_COLUMNS + ["html_null"])
    has_matchup = F.coalesce(F.array_contains(F.col("header"), "MATCHUP"), F.lit(False))
    success = F.when(F.col("kind") == "bio", F.col("has_table")).otherwise(F.col("has_table") & has_matchup)
    return rows.withColumn("has_matchup", has_matchup).withColumn("success", success)


def attempt_status(parsed: DataFrame) -> DataFrame:
    """One row per fetch attempt with its success flag and its table's shape."""
    return parsed.where(F.col("is_first")).select(
        *PAGE_COLUMNS, "html_null", "has_table", "has_matchup", "success", "body_rows", "header_cells"
    )


def run_starts(pages: DataFrame) -> DataFrame:
    """Start time of every run: its lowest-numbered bio attempt, else its earliest fetch."""
    return pages.groupBy("run_id").agg(
        F.coalesce(
            F.min(F.when(F.col("kind") == "bio", F.struct("attempt", "fetch_id", "fetched_at")))["fetched_at"],
            F.min("fetched_at"),
        ).alias("run_start")
    )


def bio_table_cells(parsed: DataFrame) -> DataFrame:
    """For each row of the first table of each successful bio page, its ordered slots."""
    return parsed.where((F.col("kind") == "bio") & F.col("has_table") & F.col("row_no").isNotNull()).select(
        "fetch_id", "row_no", H.td_slots().alias("slots")
    )


def chosen_bio_attempts(parsed: DataFrame) -> DataFrame:
    """Per run, the first bio attempt whose page has a table."""
    bio = attempt_status(parsed).where((F.col("kind") == "bio") & F.col("has_table"))
    return bio.groupBy("run_id").agg(F.min(F.struct("attempt", "fetch_id"))["fetch_id"].alias("fetch_id"))


def roster_from_bio(parsed: DataFrame) -> DataFrame:
    """Parsed roster rows per run: id, name, team, age, height in inches, weight."""
    # One row per run; sent to the rows, since a run's list of players would all meet in one task.
    chosen = chosen_bio_attempts(parsed)
    cells = (
        parsed.where((F.col("kind") == "bio") & F.col("row_no").isNotNull())
        .join(F.broadcast(chosen), ["run_id", "fetch_id"], "left_semi")
        .select("run_id", "season", H.td_slots().alias("slots"))
    )
    s = F.col("slots")

    def slot(i: int):
        return F.try_element_at(s, F.lit(i + 1))

    rows = cells.where(F.size(s) >= BIO_MIN_SLOTS).select(
        "run_id",
        "season",
        C.slug_from_href(slot(BIO_SLOTS["href"])).alias("player_url"),
        slot(BIO_SLOTS["player"]).alias("player"),
        slot(BIO_SLOTS["team"]).alias("team"),
        C.strict_int(slot(BIO_SLOTS["age"])).alias("age"),
        C.height_to_inches(slot(BIO_SLOTS["height"])).alias("height"),
        C.strict_int(slot(BIO_SLOTS["weight"])).alias("weight"),
    )
    return rows.dropna(subset=["player_url", "age", "height", "weight"])


def head_to_head_records(parsed: DataFrame, linked: bool = False) -> DataFrame:
    """Typed rows of the first table of every head-to-head page with a MATCHUP header.

    The parser has already bound body cells to header names (``record``, in
    ``RECORD_HEADERS`` order).  Numbers parse strictly: blank or malformed
    cells are null, and a possession count with more than one decimal is
    malformed rather than rounded.  ``linked`` adds ``opponent_id``, the player
    id in the opponent's link.
    """
    body = parsed.where(
        (F.col("kind") == "head_to_head") & F.col("has_matchup") & F.col("body_no").isNotNull()
    )
    cols = []
    for i, header in enumerate(H.RECORD_HEADERS):
        name = schemas.PAGE_HEADER_TO_COLUMN[header]
        text = F.col("record")[i]
        dtype = schemas.RAW_MATCHUP_SCHEMA[name].dataType
        if isinstance(dtype, T.StringType):
            v = text
        elif isinstance(dtype, T.DecimalType):
            v = F.when(text.rlike(_DEC1), text.try_cast(dtype))
        else:
            v = text.try_cast(dtype)
        cols.append(v.alias(name))
    if linked:
        cols.append(C.slug_from_href("record_href").alias("opponent_id"))
    return body.select("fetch_id", F.col("body_no").alias("row_no"), *cols)


def first_successful_attempt(status: DataFrame, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """Per run and defender page: the kept attempt, the attempt count and whether the scraper gave up."""
    h2h = status.where(F.col("kind") == "head_to_head")
    counted = F.col("attempt") <= max_attempts
    chosen = F.min(F.when(F.col("success") & counted, F.struct("attempt", "fetch_id")))
    g = h2h.groupBy("run_id", "season", "slug").agg(
        chosen.alias("_c"),
        F.count(F.lit(1)).alias("attempts"),
        F.count_if((~F.col("success")) & counted).alias("failures"),
    )
    return g.select(
        "run_id", "season", "slug",
        F.col("_c")["attempt"].alias("chosen_attempt"),
        F.col("_c")["fetch_id"].alias("chosen_fetch_id"),
        "attempts",
        "failures",
        (F.col("_c").isNull() & (F.col("failures") >= max_attempts)).alias("gave_up"),
    )


def tag_matchups(records: DataFrame, chosen: DataFrame, roster: DataFrame) -> DataFrame:
    """Kept head-to-head rows tagged with the defender's name from the same run's roster and the season."""
    kept = chosen.where(F.col("chosen_fetch_id").isNotNull()).select(
        "run_id", "season", "slug", F.col("chosen_fetch_id").alias("fetch_id")
    )
    rows = records.join(kept, "fetch_id")
    names = roster.select("run_id", F.col("player_url").alias("slug"), F.col("player").alias("def_player"))
    tagged = rows.join(names, ["run_id", "slug"], "left")
    return tagged.select("run_id", *schemas.RAW_MATCHUP_COLUMNS)


def page_quarantine(status: DataFrame) -> DataFrame:
    """Every attempt that is not a success, with the reason it cannot be used."""
    reason = (
        F.when(F.col("html_null") & F.col("error").isNotNull(), F.lit("fetch_error"))
        .when(F.col("html_null"), F.lit("empty"))
        .when(~F.col("has_table"), F.lit("no_table"))
        .otherwise(F.lit("no_header"))
    )
    return status.where(~F.col("success")).select(
        "fetch_id", "run_id", "season", "kind", "slug", "attempt", reason.alias("reason"), "error"
    )


def ingest_audit(status: DataFrame, chosen: DataFrame, roster: DataFrame) -> DataFrame:
    """Per run and defender page: outcome, table shape, errors, last error and roster size."""
    rostered = roster.select("run_id", "season", F.col("player_url").alias("slug")).distinct()
    sizes = roster.groupBy("run_id").agg(F.count(F.lit(1)).alias("roster_size"))
    h2h = status.where(F.col("kind") == "head_to_head")
    last_err = h2h.where(~F.col("success")).groupBy("run_id", "season", "slug").agg(
        F.max(F.struct("attempt", "fetch_id", "error"))["error"].alias("last_error")
    )
    shapes = status.select(
        F.col("fetch_id").alias("chosen_fetch_id"),
        F.col("body_rows").alias("_rows"),
        F.col("header_cells").cast("bigint").alias("_cols"),
    )
    keys = rostered.unionByName(chosen.select("run_id", "season", "slug")).distinct()
    audit = (
        keys.join(chosen, ["run_id", "season", "slug"], "left")
        .join(shapes, "chosen_fetch_id", "left")
        .join(last_err, ["run_id", "season", "slug"], "left")
        .join(sizes, "run_id", "left")
    )
    loaded = F.col("chosen_attempt").isNotNull()
    outcome = (
        F.when(loaded, F.lit("loaded"))
        .when(F.col("gave_up"), F.lit("gave_up"))
        .when(F.col("attempts") > 0, F.lit("failed"))
        .otherwise(F.lit("not_fetched"))
    )
    return audit.select(
        "run_id", "season", "slug",
        outcome.alias("outcome"),
        F.when(loaded, F.col("_rows")).alias("rows"),
        F.when(loaded, F.col("_cols")).alias("cols"),
        F.coalesce(F.col("failures"), F.lit(0)).alias("errors"),
        "last_error",
        F.coalesce(F.col("roster_size"), F.lit(0)).alias("roster_size"),
    )


def latest_listing(roster: DataFrame, starts: DataFrame) -> DataFrame:
    """Per (season, player id), the parsed run with the latest start that lists the id."""
    runs = roster.select("run_id", "season", "player_url").distinct().join(starts, "run_id")
    best = runs.groupBy("season", "player_url").agg(
        F.max(F.struct("run_start", "run_id"))["run_id"].alias("run_id")
    )
    return best


def roster_upsert(stored: DataFrame, roster: DataFrame, starts: DataFrame) -> DataFrame:
    """Stored roster, with each season that has parsed bio pages replaced by the newest listings."""
    fresh_seasons = roster.select("season").distinct()
    kept = stored.join(fresh_seasons, "season", "left_anti")
    best = latest_listing(roster, starts)
    newest = roster.join(best, ["season", "player_url", "run_id"], "left_semi")
    return kept.select(*schemas.ROSTER_COLUMNS).unionByName(newest.select(*schemas.ROSTER_COLUMNS))


def roster_team_changes(roster: DataFrame, starts: DataFrame) -> DataFrame:
    """Runs in which a player's listed team differs from the previous run that listed them."""
    per_run = roster.groupBy("season", "run_id", "player_url").agg(F.min("team").alias("team")).join(starts, "run_id")
    # Ordered per player id: the number of runs listing one player is small.
    w = Window.partitionBy("season", "player_url").orderBy("run_start", "run_id")
    lagged = per_run.select(
        "season", "run_id", "player_url", "team",
        F.lag("run_id").over(w).alias("prev_run_id"),
        F.lag("team").over(w).alias("old_team"),
    )
    return lagged.where(F.col("prev_run_id").isNotNull() & ~F.col("team").eqNullSafe(F.col("old_team"))).select(
        "season", "run_id", "player_url", "prev_run_id", "old_team", F.col("team").alias("new_team")
    )


def winning_fetches(chosen: DataFrame, starts: DataFrame, newest: bool = True) -> DataFrame:
    """Per season and defender page, the kept fetch of the newest run that has one (or of the oldest).

    Of runs that started together, the newest is the one with the larger id.
    Columns: season, slug, run_start, run_id, fetch_id.
    """
    best = F.max if newest else F.min
    runs = chosen.where(F.col("chosen_fetch_id").isNotNull() & F.col("slug").isNotNull()).join(starts, "run_id")
    return runs.groupBy("season", "slug").agg(
        best(F.struct("run_start", "run_id", F.col("chosen_fetch_id").alias("fetch_id"))).alias("w")
    ).select("season", "slug", "w.*")


def rows_of_winners(tagged: DataFrame, winners: DataFrame) -> DataFrame:
    """Tagged rows of the winning fetches, as raw rows."""
    return tagged.join(winners, ["season", "slug", "run_id"], "left_semi").select(*schemas.RAW_MATCHUP_COLUMNS)


def apply_fetches(stored: DataFrame, tagged: DataFrame, chosen: DataFrame, starts: DataFrame) -> DataFrame:
    """The raw layer after all runs: a defender's rows are replaced only by a newer kept table."""
    winners = winning_fetches(chosen, starts)
    kept = stored.join(winners.select("season", "slug"), ["season", "slug"], "left_anti")
    return kept.select(*schemas.RAW_MATCHUP_COLUMNS).unionByName(rows_of_winners(tagged, winners))


def resumed_outcomes(audit: DataFrame, stored: DataFrame, winners: DataFrame, loaded: DataFrame, starts: DataFrame) -> DataFrame:
    """What became of every defender in every run, when runs fetch only defenders that are not stored yet.

    ``stored`` is the raw layer before the first run, ``winners`` the oldest kept
    fetch of each defender, ``loaded`` its rows.  A defender is loaded once, by that
    run; it is ``present`` in all runs after it, and in all runs if stored before.
    ``stored_rows`` counts the defender's rows after the run.
    """
    by = ["season", "slug"]
    before = stored.groupBy(*by).agg(F.count("*").alias("_before"))
    new = winners.join(loaded.groupBy(*by).agg(F.count("*").alias("_new")), by, "left").select(
        *by, F.struct("run_start", "run_id").alias("_winner"), F.coalesce("_new", F.lit(0)).alias("_new")
    )
    runs = audit.where(F.col("slug").isNotNull()).join(starts, "run_id").join(before, by, "left").join(new, by, "left")
    run = F.struct("run_start", "run_id")
    here = F.col("_before").isNotNull() | F.coalesce(run > F.col("_winner"), F.lit(False))
    rows = F.when(run >= F.col("_winner"), F.col("_new")).otherwise(0)
    return runs.select(
        "run_id", *by, F.when(here, "present").otherwise(F.col("outcome")).alias("outcome"),
        F.coalesce("_before", rows, F.lit(0)).cast("bigint").alias("stored_rows"),
    )


def last_rosters(roster: DataFrame, starts: DataFrame) -> DataFrame:
    """Each season's roster as its newest run with a parsed bio page lists it."""
    newest = roster.select("run_id", "season").distinct().join(starts, "run_id").groupBy("season").agg(
        F.max(F.struct("run_start", "run_id"))["run_id"].alias("run_id")
    )
    return roster.join(newest, ["season", "run_id"], "left_semi").select(*schemas.ROSTER_COLUMNS)


# Columns of a head-to-head page's table.
PAGE_TABLE = list(schemas.PAGE_HEADER_TO_COLUMN.values())


def refetch_changes(stored: DataFrame, records: DataFrame, winners: DataFrame) -> DataFrame:
    """Opponents whose rows a refresh would add, drop or change, for defenders that have rows and a new table.

    Rows are compared as multisets over the page's columns: equal rows are
    counted on both sides, and an opponent differs where any count does.
    """
    by = ["season", "slug"]
    known = stored.select(*by).distinct().join(winners, by)
    old = stored.join(known.select(*by), by, "left_semi").select(*by, *PAGE_TABLE, F.lit(1).alias("_old"), F.lit(0).alias("_new"))
    new = records.join(known.select(*by, "fetch_id"), "fetch_id").select(*by, *PAGE_TABLE, F.lit(0).alias("_old"), F.lit(1).alias("_new"))
    counted = old.unionByName(new).groupBy(*by, *PAGE_TABLE).agg(F.sum("_old").alias("_old"), F.sum("_new").alias("_new"))

    def poss(count: str) -> F.Column:
        return F.sum(F.when(F.col(count) > 0, C.tenths("partial_poss") * F.col(count)))

    opponents = counted.groupBy(*by, "off_player").agg(
        F.max((F.col("_old") != F.col("_new")).cast("int")).alias("_differs"), F.sum("_old").alias("stored_rows"), F.sum("_new").alias("new_rows"),
        poss("_old").alias("_p_old"), poss("_new").alias("_p_new"),
    ).where("_differs = 1")
    change = F.when(F.col("stored_rows") == 0, "added").when(F.col("new_rows") == 0, "dropped").otherwise("changed")
    return opponents.select(
        *by, "off_player", change.alias("change"), "stored_rows", "new_rows",
        C.from_tenths("_p_old").alias("stored_poss"), C.from_tenths("_p_new").alias("new_poss"),
    )


def guarding_pairs(records: DataFrame, winners: DataFrame) -> DataFrame:
    """Who guarded whom by player id, from the links in the winning tables; an opponent without one counts under null."""
    rows = records.join(winners.select("season", "slug", "fetch_id"), "fetch_id")
    return rows.groupBy("season", "slug", "opponent_id").agg(
        F.count("*").alias("rows"), F.sum(C.tenths("partial_poss")).alias("_p"), F.sum("pts").alias("pts")
    ).select("season", "slug", "opponent_id", "rows", C.from_tenths("_p").alias("poss"), "pts")


def page_worklist(roster: DataFrame) -> DataFrame:
    """One bio URL per season and one head-to-head URL per rostered player and season."""
    bio = roster.select("season").distinct().select(
        "season", F.lit("bio").alias("kind"), F.lit(None).cast("string").alias("slug"),
        F.format_string(BIO_URL, F.col("season")).alias("url"),
    )
    players = roster.select("season", F.col("player_url").alias("slug")).distinct().select(
        "season", F.lit("head_to_head").alias("kind"), "slug",
        F.format_string(HEAD_TO_HEAD_URL, F.col("slug"), F.col("season")).alias("url"),
    )
    return bio.unionByName(players)


def resume_worklist(roster: DataFrame, raw: DataFrame, from_scratch: bool = False) -> DataFrame:
    """Roster players whose head-to-head file still has to be fetched (everyone when from scratch)."""
    players = roster.select("season", "player_url").distinct()
    if not from_scratch:
        stored = raw.select("season", F.col("slug").alias("player_url")).distinct()
        players = players.join(stored, ["season", "player_url"], "left_anti")
    return players.select(
        "season", "player_url",
        F.format_string(HEAD_TO_HEAD_URL, F.col("player_url"), F.col("season")).alias("url"),
    )
