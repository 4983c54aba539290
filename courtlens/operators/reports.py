"""Reports built on the matchups table and the defender metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtlens import schemas
from courtlens.functions import columns as C
from courtlens.functions.ranking import top_k
from courtlens.operators import aggregate as A


def single_roster_rows(roster: DataFrame) -> DataFrame:
    """Names carried by exactly one distinct roster row in a season (identical repeats are one row)."""
    distinct_rows = roster.where(F.col("player").isNotNull()).distinct()
    others = [c for c in roster.columns if c not in ("season", "player")]
    return (
        distinct_rows.groupBy("season", "player")
        .agg(F.count(F.lit(1)).alias("_n"), *[F.first(c).alias(c) for c in others])
        .where(F.col("_n") == 1)
        .drop("_n")
    )


def career_summary(raw: DataFrame, players: DataFrame) -> DataFrame:
    """Per defender id (file slug) across seasons: seasons, possessions, weighted usage and height."""
    totals = raw.groupBy("slug").agg(
        F.countDistinct("season").alias("seasons"),
        F.sum("partial_poss").alias("_poss_total"),
    )
    matchups = A.matchups_table(raw, keep=("slug",))
    dim = A.opponent_dimension(players, A.offense_totals(matchups))
    enriched = A.enriched_rows(matchups, dim)
    k = F.col("mult")
    counted = enriched.groupBy("slug").agg(
        F.sum(F.col("poss") * k).alias("_pc"),
        F.sum(F.col("adj_usg") * F.col("poss").cast("double") * k.cast("double")).alias("_u"),
        F.sum(F.col("height_in") * F.col("poss") * k).alias("_h"),
    )
    joined = totals.join(counted, "slug", "left")
    pc = F.coalesce(F.col("_pc"), F.lit(0).cast("decimal(38,1)"))
    return joined.select(
        "slug",
        "seasons",
        F.col("_poss_total").cast("double").alias("poss_total"),
        pc.cast("double").alias("poss_counted"),
        F.when(pc != 0, F.col("_u") / pc.cast("double")).alias("usage"),
        F.when(pc != 0, C.ratio(F.col("_h"), pc)).alias("height"),
    )


def rank_changes(ranks: DataFrame) -> DataFrame:
    """How each defender's usage percentile moved from the previous season (first year - 1)."""
    r = ranks.where(F.col("adj_usg_rank").isNotNull()).withColumn(
        "_year", C.season_start_year("season")
    )
    prev = r.select(
        F.col("defense_player"),
        (F.col("_year") + 1).alias("_year"),
        F.col("adj_usg_rank").alias("prev_rank"),
    )
    return r.join(prev, ["defense_player", "_year"]).select(
        "season",
        "defense_player",
        "prev_rank",
        F.col("adj_usg_rank").alias("rank"),
        (F.col("adj_usg_rank") - F.col("prev_rank")).alias("change"),
    )


def team_profile(players: DataFrame, matchups: DataFrame, roster: DataFrame) -> DataFrame:
    """Per team and season: weighted opponent usage, height and band shares of its defenders."""
    teams = single_roster_rows(roster).where(F.col("team").isNotNull()).select(
        "season", F.col("player").alias("defense_player"), "team"
    )
    dim = A.opponent_dimension(players, A.offense_totals(matchups))
    enriched = A.enriched_rows(matchups, dim).join(teams, ["season", "defense_player"])
    k = F.col("mult")
    p = F.col("poss") * k
    band = C.height_band("height_in")
    g = enriched.groupBy("season", "team").agg(
        F.countDistinct("defense_player").alias("defenders"),
        F.sum(p).alias("_pc"),
        F.sum(F.col("adj_usg") * F.col("poss").cast("double") * k.cast("double")).alias("_u"),
        F.sum(F.col("height_in") * p).alias("_h"),
        *[F.coalesce(F.sum(F.when(band == b, p)), F.lit(0)).alias(f"_p_{b}") for b in schemas.BANDS],
    )
    pc = F.col("_pc")
    return g.select(
        "season",
        "team",
        "defenders",
        pc.cast("double").alias("poss_counted"),
        (F.col("_u") / pc.cast("double")).alias("usage"),
        C.ratio(F.col("_h"), pc).alias("height"),
        *[C.ratio(F.col(f"_p_{b}"), pc).alias(f"freq_{b}") for b in schemas.BANDS],
    )


def top_rostered(metrics: DataFrame, players: DataFrame, score: str, k: int = 10) -> DataFrame:
    """The ``k`` rostered defenders per season with the highest non-null ``score``."""
    names = players.where(F.col("player").isNotNull()).select(
        "season", F.col("player").alias("defense_player")
    ).distinct()
    cands = metrics.where(F.col(score).isNotNull()).join(names, ["season", "defense_player"], "left_semi")
    ranked = top_k(
        cands.select("season", "defense_player", score, "poss_counted"),
        ["season"],
        [F.col(score).desc(), F.col("defense_player").asc()],
        k,
        slice_cols=["defense_player"],
    )
    return ranked.select(
        "season", F.col("position").cast("int").alias("position"), "defense_player", score, "poss_counted"
    )


def most_guarded(raw: DataFrame, k: int = 10) -> DataFrame:
    """Per season, the ``k`` opponents guarded for the most possessions, with their defender counts."""
    named = raw.where(F.col("off_player").isNotNull())
    poss = named.groupBy("season", "off_player").agg(F.sum("partial_poss").alias("_poss"))
    # Distinct defenders per opponent: collapse to (opponent, defender) pairs
    # first, so a heavily guarded opponent is pre-aggregated before counting.
    defenders = (
        named.where(F.col("def_player").isNotNull())
        .select("season", "off_player", "def_player")
        .distinct()
        .groupBy("season", "off_player")
        .agg(F.count(F.lit(1)).alias("defenders"))
    )
    joined = poss.join(defenders, ["season", "off_player"], "left").select(
        "season", "off_player", F.col("_poss").cast("double").alias("poss"),
        F.coalesce("defenders", F.lit(0)).alias("defenders"),
    )
    ranked = top_k(
        joined, ["season"], [F.col("poss").desc_nulls_last(), F.col("off_player").asc()], k,
        slice_cols=["off_player"],
    )
    return ranked.select(
        "season", F.col("position").cast("int").alias("position"), "off_player", "poss", "defenders"
    )


def band_matrix(players: DataFrame, matchups: DataFrame, roster: DataFrame) -> DataFrame:
    """Per season, possessions between each defender height band and each opponent height band."""
    def_bands = single_roster_rows(roster).select(
        "season",
        F.col("player").alias("defense_player"),
        C.height_band("height").alias("def_band"),
    ).where(F.col("def_band").isNotNull())
    dim = A.opponent_dimension(players, A.offense_totals(matchups))
    enriched = A.enriched_rows(matchups, dim).join(def_bands, ["season", "defense_player"])
    g = (
        enriched.withColumn("off_band", C.height_band("height_in"))
        .where(F.col("off_band").isNotNull())
        .groupBy("season", "def_band", "off_band")
        .agg(F.sum(F.col("poss") * F.col("mult")).alias("_p"))
        .where(F.col("_p") > 0)
    )
    # At most 16 cells per season, so the season window is tiny.
    total = F.sum("_p").over(Window.partitionBy("season"))
    return g.select(
        "season", "def_band", "off_band", F.col("_p").cast("double").alias("poss"),
        C.ratio(F.col("_p"), total).alias("share"),
    )


def reciprocal(raw: DataFrame) -> DataFrame:
    """Per season, pairs of players who each guarded the other, with possessions both ways."""
    edges = (
        raw.where(
            F.col("def_player").isNotNull()
            & F.col("off_player").isNotNull()
            & (F.col("def_player") != F.col("off_player"))
        )
        .groupBy("season", "def_player", "off_player")
        .agg(
            F.sum("partial_poss").alias("_p"),
            F.max((F.col("partial_poss") > 0).cast("int")).alias("_pos"),
        )
        .where(F.col("_pos") == 1)
    )
    one = edges.where(F.col("def_player") < F.col("off_player")).select(
        "season", F.col("def_player").alias("player_1"), F.col("off_player").alias("player_2"),
        F.col("_p").alias("_p12"),
    )
    two = edges.where(F.col("def_player") > F.col("off_player")).select(
        "season", F.col("off_player").alias("player_1"), F.col("def_player").alias("player_2"),
        F.col("_p").alias("_p21"),
    )
    return one.join(two, ["season", "player_1", "player_2"]).select(
        "season", "player_1", "player_2",
        F.col("_p12").cast("double").alias("poss_1_on_2"),
        F.col("_p21").cast("double").alias("poss_2_on_1"),
    )


def points_allowed(raw: DataFrame) -> DataFrame:
    """Per defender and season: opponents' points per 100 possessions and field-goal percentage."""
    g = (
        raw.where(F.col("def_player").isNotNull())
        .groupBy("season", "def_player")
        .agg(
            F.sum("partial_poss").alias("_p"),
            F.sum(F.col("pts").cast("bigint")).alias("pts"),
            F.sum(F.col("fgm").cast("bigint")).alias("_fgm"),
            F.sum(F.col("fga").cast("bigint")).alias("_fga"),
        )
    )
    return g.select(
        "season",
        "def_player",
        F.col("_p").cast("double").alias("poss"),
        "pts",
        F.when(F.col("_p") != 0, C.ratio(F.lit(100) * F.col("pts"), F.col("_p"))).alias("pts_per_100"),
        F.when(F.col("_fga") != 0, C.ratio(F.col("_fgm"), F.col("_fga"))).alias("fg_pct"),
    )


def pace(raw: DataFrame) -> DataFrame:
    """Seconds guarded per possession for each defender, over rows whose clock parses."""
    secs = C.clock_to_seconds("matchup_min")
    g = (
        raw.where(F.col("def_player").isNotNull())
        .withColumn("_s", secs)
        .groupBy("season", "def_player")
        .agg(
            F.coalesce(F.sum(F.col("_s").cast("bigint")), F.lit(0).cast("bigint")).alias("secs"),
            F.sum(F.when(F.col("_s").isNotNull(), F.col("partial_poss"))).alias("_p"),
            F.count_if(F.col("_s").isNull()).alias("bad_clock_rows"),
        )
    )
    return g.select(
        "season",
        "def_player",
        "secs",
        F.col("_p").cast("double").alias("poss"),
        F.when(F.col("_p") != 0, C.ratio(F.col("secs"), F.col("_p"))).alias("secs_per_poss"),
        "bad_clock_rows",
    )


def opponent_profile(players: DataFrame, matchups: DataFrame) -> DataFrame:
    """Per rostered opponent and season: usage, possessions guarded, defenders faced and the main defender.

    ``top_defender`` guarded the opponent for the most possessions (ties go to
    the smaller name); ``top_share`` is their part of ``poss_guarded``.  Pairs
    are summed first, so a heavily guarded opponent is pre-aggregated before
    the per-opponent step, and the main defender is picked by an aggregate,
    not a window.
    """
    named = matchups.where(F.col("offense_player").isNotNull())
    pairs = (
        named.where(F.col("defense_player").isNotNull())
        .groupBy("season", "offense_player", "defense_player")
        .agg(F.sum(C.tenths("poss")).alias("_p"))
    )
    top = pairs.groupBy("season", "offense_player").agg(
        F.count(F.lit(1)).alias("defenders"),
        F.min(F.struct((-F.coalesce("_p", F.lit(0))).alias("_np"), F.col("defense_player").alias("_d"))).alias("_top"),
    )
    totals = named.groupBy("season", "offense_player").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(C.tenths("poss")).alias("_t"),
    )
    usage = A.name_usage(players, A.offense_totals(matchups)).withColumnRenamed("player", "offense_player")
    out = usage.join(totals, ["season", "offense_player"]).join(top, ["season", "offense_player"], "left")
    return out.select(
        "season",
        F.col("offense_player").alias("player"),
        "adj_usg",
        C.from_tenths("_t").alias("poss_guarded"),
        "rows",
        F.coalesce("defenders", F.lit(0)).cast("bigint").alias("defenders"),
        F.col("_top._d").alias("top_defender"),
        F.when(F.col("_t") != 0, C.ratio(-F.col("_top._np"), F.col("_t"))).alias("top_share"),
    )
