"""The aggregator: players, matchups and the per-defender season profile.

Three row sets feed the profile and must not be mixed:

* opponent usage and a defender's total possessions use *all* matchup rows,
  zero-possession rows and repeats included;
* defender metrics use *enriched* rows: rows with positive possessions whose
  opponent is on the season roster, carrying the opponent's usage and size;
* the output has one row per *roster row* whose name defended.

Joins go by exact player name within a season, as opponents carry no id.  A
name held by k roster rows counts each of that opponent's rows k * k times
(once per pair of roster rows), which the enrichment expresses as a
multiplicity instead of materialising the copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtlens import schemas
from courtlens.functions import columns as C
from courtlens.functions.ranking import materialize, percentile_table

COUNT_SUMS = ["fg2m", "fg2a", "fg3m", "fg3a", "ftm", "fta", "ast", "tov"]


def players_table(roster: DataFrame) -> DataFrame:
    """Roster rows renamed and ordered as the players output; values and nulls unchanged."""
    return roster.select(
        "player",
        F.col("player_url").alias("slug"),
        "season",
        "team",
        "age",
        F.col("height").alias("height_in"),
        F.col("weight").alias("weight_lb"),
    )


def two_point_split(raw: DataFrame) -> DataFrame:
    """Add two-point makes and attempts: field goals minus threes."""
    return raw.withColumns(
        {"fg2m": F.col("fgm") - F.col("fg3m"), "fg2a": F.col("fga") - F.col("fg3a")}
    )


def matchups_table(raw: DataFrame, strict: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """Raw head-to-head rows as the matchups table.

    One row per raw row: no filter and no de-duplication.  The clock becomes
    seconds (null when it does not parse); with ``strict`` a clock that does
    not parse fails the job instead.  ``keep`` appends raw columns (such as
    ``slug`` or ``pts``) for jobs that need them downstream.
    """
    secs = C.clock_to_seconds("matchup_min")
    if strict:
        secs = F.when(
            secs.isNull(),
            F.raise_error(F.concat(F.lit("unparsable clock: "), F.coalesce("matchup_min", F.lit("null")))),
        ).otherwise(secs)
    return two_point_split(raw).select(
        F.col("off_player").alias("offense_player"),
        F.col("def_player").alias("defense_player"),
        "season",
        secs.cast("int").alias("secs"),
        F.col("partial_poss").alias("poss"),
        "fg2m", "fg2a", "fg3m", "fg3a", "ftm", "fta", "ast", "tov",
        *keep,
    )


def bad_clock_rows(raw: DataFrame) -> DataFrame:
    """Raw rows whose clock text does not parse to seconds."""
    return raw.where(C.clock_to_seconds("matchup_min").isNull())


def union_matchups(*frames: DataFrame) -> DataFrame:
    """Stack batches of raw rows by column name (UNION ALL: repeats stay).

    Batches read from files with different column layouts line up by name;
    a batch missing a column fails instead of shifting values.
    """
    out = frames[0].select(*schemas.RAW_MATCHUP_COLUMNS)
    for f in frames[1:]:
        out = out.unionByName(f.select(*schemas.RAW_MATCHUP_COLUMNS))
    return out


def offense_totals(matchups: DataFrame) -> DataFrame:
    """Per (season, opponent name): guarded box-score sums over all rows.

    Possessions are summed exactly, as whole tenths, and returned as a double.
    """
    return (
        matchups.where(F.col("offense_player").isNotNull())
        .groupBy("season", "offense_player")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum("secs").alias("secs"),
            F.sum(C.tenths("poss")).alias("poss_tenths"),
            *[F.sum(F.col(c).cast("bigint")).alias(c) for c in COUNT_SUMS],
        )
        .withColumn("poss", C.from_tenths("poss_tenths"))
        .drop("poss_tenths")
    )


def defender_totals(matchups: DataFrame) -> DataFrame:
    """Per (season, defender name): exact possession sum and row count over all rows."""
    return (
        matchups.where(F.col("defense_player").isNotNull())
        .groupBy("season", "defense_player")
        .agg(F.sum(C.tenths("poss")).alias("_t"), F.count(F.lit(1)).alias("rows"))
        .select("season", "defense_player", C.from_tenths("_t").alias("poss_total"), "rows")
    )


def name_usage(players: DataFrame, totals: DataFrame) -> DataFrame:
    """Adjusted usage per rostered (season, name), from that name's season totals."""
    names = players.where(F.col("player").isNotNull()).select("season", "player").distinct()
    joined = totals.join(
        names,
        (totals["season"] == names["season"]) & (totals["offense_player"] == names["player"]),
    )
    return joined.select(
        totals["season"],
        totals["offense_player"].alias("player"),
        C.adjusted_usage(F.col("fg2a"), F.col("fg3a"), F.col("tov"), F.col("fta"), F.col("poss")).alias("adj_usg"),
    )


def adjusted_usage_table(players: DataFrame, totals: DataFrame) -> DataFrame:
    """One row per roster row whose name was guarded that season, with usage, height and weight."""
    usage = name_usage(players, totals)
    return players.join(usage, ["season", "player"]).select(
        "season", "player", F.col("slug").alias("player_url"), "adj_usg", "height_in", "weight_lb"
    )


def opponent_dimension(players: DataFrame, totals: DataFrame) -> DataFrame:
    """Enrichment side: per rostered opponent name, one row per roster row j.

    ``mult`` is the number of roster rows carrying the name: each matchup row
    pairs with every (i, j) pair of them, and ``adj_usg`` is the same for all i.
    """
    named = players.where(F.col("player").isNotNull())
    counts = named.groupBy("season", "player").agg(F.count(F.lit(1)).cast("int").alias("mult"))
    usage = name_usage(players, totals)
    return (
        named.select("season", "player", "height_in", "weight_lb")
        .join(counts, ["season", "player"])
        .join(usage, ["season", "player"])
        .select(
            "season",
            F.col("player").alias("offense_player"),
            "adj_usg",
            "height_in",
            "weight_lb",
            "mult",
        )
    )


def enriched_rows(matchups: DataFrame, dimension: DataFrame) -> DataFrame:
    """Matchup rows with positive possessions joined to the opponent dimension.

    Usage was computed before this filter, over all rows (zero possessions
    included); the filter is applied here only.  Each output row stands for
    ``mult`` identical enriched rows.
    """
    positive = matchups.where(F.col("poss") > 0)
    return positive.join(dimension, ["season", "offense_player"])


def enriched_matchups(matchups: DataFrame, players: DataFrame) -> DataFrame:
    """Enriched rows with every copy written out (k * k rows for a name on k roster rows)."""
    dim = opponent_dimension(players, offense_totals(matchups))
    rows = enriched_rows(matchups, dim)
    return rows.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("mult")))).select(
        "offense_player", "defense_player", "season", "poss", "adj_usg", "height_in", "weight_lb"
    )


def defender_metrics(enriched: DataFrame, minimum: float = C.MIN_POSSESSIONS) -> DataFrame:
    """Per (season, defender name) over enriched rows, all in one aggregation.

    Possession sums are exact (whole tenths in ``long``), turned into doubles
    after summing; each mean divides once.  ``usage_score`` and
    ``versatility_score`` are rounded to nine places and blanked below
    ``minimum`` counted possessions.
    """
    k = F.col("mult").cast("bigint")
    p = C.tenths("poss") * k
    band = C.height_band("height_in")
    aggs = [
        F.sum(p).alias("_poss"),
        F.sum(F.col("adj_usg") * F.col("poss").cast("double") * k.cast("double")).alias("_usg"),
        F.max(F.col("adj_usg").isNull().cast("int")).alias("_usg_null"),
        F.sum(F.col("height_in").cast("bigint") * p).alias("_h"),
        F.sum(F.col("weight_lb").cast("bigint") * p).alias("_w"),
        F.max(F.col("height_in").isNull().cast("int")).alias("_h_null"),
        F.max(F.col("weight_lb").isNull().cast("int")).alias("_w_null"),
    ] + [
        F.coalesce(F.sum(F.when(band == b, p)), F.lit(0).cast("bigint")).alias(f"_poss_{b}")
        for b in schemas.BANDS
    ]
    g = (
        enriched.where(F.col("defense_player").isNotNull())
        .groupBy("season", "defense_player")
        .agg(*aggs)
    )
    poss = C.from_tenths("_poss")
    freqs = {b: C.ratio(C.from_tenths(f"_poss_{b}"), poss) for b in schemas.BANDS}
    usage = F.when(F.col("_usg_null") == 0, F.col("_usg") / poss)
    ent = C.entropy([freqs[b] for b in schemas.BANDS])
    return g.select(
        "season",
        "defense_player",
        poss.alias("poss_counted"),
        *[C.from_tenths(f"_poss_{b}").alias(f"poss_{b}") for b in schemas.BANDS],
        *[freqs[b].alias(f"freq_{b}") for b in schemas.BANDS],
        usage.alias("usage_raw"),
        C.min_sample_mask(F.round(usage, C.SCORE_DECIMALS), poss, minimum).alias("usage_score"),
        ent.alias("entropy"),
        C.min_sample_mask(F.round(ent, C.SCORE_DECIMALS), poss, minimum).alias("versatility_score"),
        F.when(F.col("_h_null") == 0, C.ratio(C.from_tenths("_h"), poss)).alias("height"),
        F.when(F.col("_w_null") == 0, C.ratio(C.from_tenths("_w"), poss)).alias("weight"),
    )


def ranked_metrics(metrics: DataFrame) -> DataFrame:
    """Add the usage and versatility percentiles, per season over all defenders.

    Both scores are ranked in one pass: stacked as (season, score name) groups,
    ranked, then joined back by (season, value) once per score.
    """
    stacked = metrics.select(
        "season",
        F.explode(
            F.array(
                F.struct(F.lit("usage").alias("metric"), F.col("usage_score").alias("value")),
                F.struct(F.lit("versatility").alias("metric"), F.col("versatility_score").alias("value")),
            )
        ).alias("_s"),
    ).select("season", "_s.metric", "_s.value")
    table = percentile_table(stacked, ["season", "metric"], "value", "pct")
    out = metrics
    for metric, score, rank in (
        ("usage", "usage_score", "adj_usg_rank"),
        ("versatility", "versatility_score", "versatility_score_rank"),
    ):
        t = table.where(F.col("metric") == metric).select(
            "season", F.col("value").alias(score), F.col("pct").alias(rank)
        )
        out = out.join(t, ["season", score], "left")
    return out


def season_metrics(players: DataFrame, matchups: DataFrame) -> DataFrame:
    """Defender metrics for every defender name (rostered or not), with ranks."""
    dim = opponent_dimension(players, offense_totals(matchups))
    return ranked_metrics(materialize(defender_metrics(enriched_rows(matchups, dim))))


def stats_table(players: DataFrame, matchups: DataFrame) -> DataFrame:
    """The season profile: one row per roster row whose name has enriched rows.

    Ranks are taken before the roster join, so an unrostered defender counts
    in a season's percentiles without appearing in the output.
    """
    metrics = season_metrics(players, matchups)
    totals = defender_totals(matchups)
    named = players.where(F.col("player").isNotNull()).select("season", "player")
    out = (
        named.join(
            totals.withColumnRenamed("defense_player", "player").drop("rows"), ["season", "player"]
        )
        .join(metrics.withColumnRenamed("defense_player", "player"), ["season", "player"])
    )
    return out.select(
        "player",
        "season",
        F.col("poss_total").cast("double").alias("poss_total"),
        "adj_usg_rank",
        "freq_gte82",
        "freq_lte78",
        "freq_lte81",
        "freq_lte75",
        "poss_lte78",
        "poss_lte81",
        "poss_lte75",
        "poss_gte82",
        "poss_counted",
        "versatility_score_rank",
        "height",
        "weight",
    )
