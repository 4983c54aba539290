"""Players over time: their ids, teams and files, forecasts, and what a refresh does to their stats."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtlens import schemas
from courtlens.functions import columns as C
from courtlens.operators.quality import WHITE_SPACE

# Possessions that a forecast adds to a player's own, at the average rate: an opponent's
# scoring tells more about the next season than what a defender allowed.
SHRINK_OPPONENT = 100.0
SHRINK_DEFENDER = 400.0
# Two numbers of a player's stats differ if they are further apart than this, relative to the larger.
SAME = 1e-9


def _name(name: str) -> Column:
    return F.nullif(F.btrim(F.col(name), F.lit(WHITE_SPACE)), F.lit(""))


def _ids_of(named: DataFrame, by: list[str], prefix: str) -> DataFrame:
    """Number of ids with a name, and the least and largest of them: enough to leave out one id."""
    return named.select(*by, "player_url").distinct().groupBy(*by).agg(
        F.struct(F.count("*").alias("n"), F.min("player_url").alias("low"), F.max("player_url").alias("high")).alias(prefix)
    )


def _other_id(ids: Column) -> tuple[Column, Column]:
    """The only id of a name besides the row's slug, if there is one, and whether there is any."""
    own = F.col("slug")
    low, high = own.eqNullSafe(ids["low"]), own.eqNullSafe(ids["high"])
    one = F.when((ids["n"] == 1) & ~low, ids["low"]).when((ids["n"] == 2) & low, ids["high"]).when((ids["n"] == 2) & high, ids["low"])
    return one, ids.isNotNull() & ~((ids["n"] == 1) & low)


def opponent_ids(raw: DataFrame, roster: DataFrame) -> DataFrame:
    """Every raw row with its opponent's id (``off_id``) and where it was found (``id_source``).

    Names match without the white space around them.  The season's roster comes
    first, then all rosters together; the defender's own id is never a candidate.
    A name with several candidates is ambiguous and gets no id.
    """
    named = roster.select("season", _name("player").alias("_name"), "player_url").where("_name is not null and player_url is not null")
    # One entry per name, with its seasons inside, so that the raw rows are joined and moved only once.
    seasons = _ids_of(named, ["season", "_name"], "_season").groupBy("_name").agg(
        F.map_from_entries(F.collect_list(F.when(F.col("season").isNotNull(), F.struct("season", "_season")))).alias("_seasons")
    )
    names = _ids_of(named, ["_name"], "_all").join(seasons, "_name")
    rows = raw.withColumn("_name", _name("off_player")).join(names, "_name", "left")
    (here, any_here), (ever, any_ever) = _other_id(F.try_element_at("_seasons", F.col("season"))), _other_id(F.col("_all"))
    source = (
        F.when(here.isNotNull(), "season").when(any_here, "ambiguous")
        .when(ever.isNotNull(), "other_season").when(any_ever, "ambiguous").otherwise("unknown")
    )
    off_id = F.when(here.isNotNull(), here).when(~any_here, ever)
    return rows.select(*schemas.RAW_MATCHUP_COLUMNS, off_id.alias("off_id"), source.alias("id_source"))


def points_forecast(raw: DataFrame) -> DataFrame:
    """Points per 100 possessions of each pair in each season but the first, beside a forecast from earlier seasons.

    The forecast is the rate of all earlier rows plus what the opponent scored and
    the defender allowed above it, each drawn towards zero where they played
    little.  ``plain`` is the rate alone.
    """
    used = raw.where("partial_poss > 0 and pts is not null and off_player is not null and def_player is not null")
    pairs = used.groupBy("season", "def_player", "off_player").agg(F.sum(C.tenths("partial_poss")).alias("_t"), F.sum("pts").alias("_pts"))
    pairs = pairs.select("season", "def_player", "off_player", C.from_tenths("_t").alias("poss"), (100.0 * F.col("_pts")).alias("points"))
    seasons = pairs.select(F.col("season").alias("later")).distinct()

    def earlier(*by: str) -> DataFrame:
        """Sums over all seasons before each, for every name that has any; one row for each name and season at most is repeated."""
        sums = pairs.groupBy("season", *by).agg(F.sum("poss").alias("poss"), F.sum("points").alias("points"))
        return sums.join(F.broadcast(seasons), F.col("season") < F.col("later")).groupBy(F.col("later").alias("season"), *by).agg(
            F.sum("poss").alias("_poss"), F.sum("points").alias("_points")
        )

    out = pairs.join(earlier().select("season", (F.col("_points") / F.col("_poss")).alias("plain")), "season")
    forecast = F.col("plain")
    for name, shrink in (("off_player", SHRINK_OPPONENT), ("def_player", SHRINK_DEFENDER)):
        own = earlier(name).withColumnsRenamed({"_poss": f"_poss_{name}", "_points": f"_points_{name}"})
        out = out.join(own, ["season", name], "left")
        poss = F.col(f"_poss_{name}")
        forecast = forecast + F.coalesce((F.col(f"_points_{name}") - F.col("plain") * poss) / (poss + shrink), F.lit(0.0))
    return out.select("season", "def_player", "off_player", "poss", (F.col("points") / F.col("poss")).alias("actual"), forecast.alias("forecast"), "plain")


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Per season, the mean squared error of the forecast and of the plain one, weighted by possessions."""

    def error(column: str) -> Column:
        return F.sum(F.col("poss") * F.pow(F.col("actual") - F.col(column), 2)) / F.sum("poss")

    return forecasts.groupBy("season").agg(F.count("*").alias("pairs"), error("forecast").alias("error"), error("plain").alias("plain_error"))


def refresh_impact(old: DataFrame, new: DataFrame, old_raw: DataFrame, new_raw: DataFrame) -> DataFrame:
    """Players whose stats a refresh moves, and whether their own raw rows changed.

    Takes stats and raw rows before and after.  Raw rows are compared as multisets.
    """
    by = ["season", "player"]
    numbers = [c for c in schemas.STATS_COLUMNS if c not in by]
    sides = [df.groupBy(*by).agg(F.first(F.struct(*numbers)).alias(side)) for df, side in ((old, "old"), (new, "new"))]

    def differs(c: str) -> Column:
        a, b = F.col(f"old.{c}"), F.col(f"new.{c}")
        apart = F.abs(a - b) > SAME * F.greatest(F.abs(a), F.abs(b))
        return F.coalesce(apart, a.isNull() != b.isNull())

    moved = F.col("old").isNull() | F.col("new").isNull()
    for c in numbers:
        moved = moved | differs(c)
    rows = old_raw.withColumn("_n", F.lit(1)).unionByName(new_raw.withColumn("_n", F.lit(-1)))
    changed = rows.groupBy(*schemas.RAW_MATCHUP_COLUMNS).agg(F.sum("_n").alias("_n")).where("_n != 0 and def_player is not null")
    own = changed.select("season", F.col("def_player").alias("player")).distinct().withColumn("own_rows_changed", F.lit(True))
    shown = [F.col(f"{side}.{c}").alias(f"{side}_{c}") for c in ("poss_total", "adj_usg_rank", "versatility_score_rank") for side in ("old", "new")]
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "dropped").otherwise("changed")
    return sides[0].join(sides[1], by, "full").where(moved).join(own, by, "left").select(
        *by, change.alias("change"), F.coalesce("own_rows_changed", F.lit(False)).alias("own_rows_changed"), *shown
    )


def file_freshness(roster: DataFrame, raw: DataFrame, fetched: DataFrame, logged: DataFrame) -> DataFrame:
    """For every defender file, when its rows were fetched and how many days before the season's newest.

    ``fetched`` has season, slug and fetched_at of the fetches whose rows are
    stored, ``logged`` those of loads that only the scraper's logs tell of.
    """
    by = ["season", "slug"]
    rostered = roster.select("season", F.col("player_url").alias("slug")).where("slug is not null").distinct().withColumn("rostered", F.lit(True))
    stored = raw.where("slug is not null").groupBy(*by).agg(F.count("*").alias("stored_rows"))
    files = rostered.join(stored, by, "full")
    loads = files.join(fetched.select(*by, "fetched_at"), by, "left").join(logged.groupBy(*by).agg(F.max("logged_at").alias("logged_at")), by, "left")
    loads = loads.select(
        *by, F.coalesce("rostered", F.lit(False)).alias("rostered"), F.coalesce("stored_rows", F.lit(0)).alias("stored_rows"),
        F.when(F.col("stored_rows") > 0, F.coalesce("fetched_at", "logged_at")).alias("loaded_at"),
    )
    newest = loads.groupBy("season").agg(F.max("loaded_at").alias("_newest"))
    lag = (F.unix_micros("_newest") - F.unix_micros("loaded_at")) / F.lit(86400e6)
    return loads.join(newest, "season").select(*by, "rostered", "stored_rows", "loaded_at", lag.alias("lag_days"))


def team_stints(roster: DataFrame, raw: DataFrame) -> DataFrame:
    """Each player's runs of consecutive seasons with one team, and the possessions they guarded in each.

    A season without a team keeps that of the season just before.  A player has
    one row a season here, so ordering them takes few rows in a task.
    """
    year = C.season_start_year("season")
    listed = roster.groupBy("player_url", "season").agg(F.min("team").alias("team"), F.min("player").alias("player")).withColumn("year", year)
    poss = raw.groupBy(F.col("slug").alias("player_url"), "season").agg(F.sum(C.tenths("partial_poss")).alias("tenths"))
    listed = listed.join(poss, ["player_url", "season"], "left")
    career = Window.partitionBy("player_url").orderBy("year", "season")
    gap = F.coalesce((F.col("year") - F.lag("year").over(career) != 1).cast("int"), F.lit(1))
    runs = listed.withColumn("gap", gap).withColumn("run", F.sum("gap").over(career))
    runs = runs.withColumn("team", F.last("team", ignorenulls=True).over(Window.partitionBy("player_url", "run").orderBy("year", "season")))
    moved = (F.col("gap") == 1) | ~F.col("team").eqNullSafe(F.lag("team").over(career))
    stints = runs.withColumn("moved", moved.cast("int")).withColumn("stint", F.sum("moved").over(career).cast("int"))
    return stints.groupBy("player_url", "stint").agg(
        F.max(F.when(F.col("player").isNotNull(), F.struct("year", "player")))["player"].alias("player"), F.first("team").alias("team"),
        F.min("season").alias("first_season"), F.max("season").alias("last_season"), F.count("*").alias("seasons"), C.from_tenths(F.sum("tenths")).alias("poss"),
    )
