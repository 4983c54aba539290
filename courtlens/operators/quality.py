"""Checks and audits of the raw layers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtlens import schemas
from courtlens.functions import columns as C

# All characters that Unicode counts as white space.
WHITE_SPACE = "".join(map(chr, [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))
# Files with fewer rows than this may have been cut short by a partial page load.
MIN_TABLE_ROWS = 50


def short_table_flags(raw: DataFrame, min_rows: int = MIN_TABLE_ROWS) -> DataFrame:
    """Row count per defender file and an advisory flag; no row is removed anywhere."""
    return raw.groupBy("season", "slug").agg(F.count(F.lit(1)).alias("rows")).select(
        "season", "slug", "rows", (F.col("rows") < min_rows).alias("possibly_short")
    )


def roster_name_collisions(roster: DataFrame) -> DataFrame:
    """Names that two or more player ids carry in one season; joins by name conflate them."""
    ids = (
        roster.where(F.col("player").isNotNull())
        .groupBy("season", "player", "player_url")
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    return (
        ids.groupBy("season", "player")
        .agg(
            F.array_sort(F.collect_list(F.col("player_url"))).alias("ids"),
            F.count("player_url").alias("id_count"),
            F.sum("_rows").alias("roster_rows"),
            F.count(F.lit(1)).alias("_groups"),
        )
        .where(F.col("id_count") >= 2)
        .select(
            "season", "player",
            F.filter("ids", lambda x: x.isNotNull()).alias("ids"),
            "id_count", "roster_rows",
        )
    )


def unrostered_names(raw: DataFrame, roster: DataFrame) -> DataFrame:
    """Opponent and defender names with no roster row that season, and what they lose."""
    offense = raw.select("season", F.lit("offense").alias("role"), F.col("off_player").alias("name"), "partial_poss")
    defense = raw.select("season", F.lit("defense").alias("role"), F.col("def_player").alias("name"), "partial_poss")
    per_name = (
        offense.unionByName(defense)
        .where(F.col("name").isNotNull())
        .groupBy("season", "role", "name")
        .agg(F.count(F.lit(1)).alias("rows"), F.sum("partial_poss").alias("_p"))
    )
    names = roster.where(F.col("player").isNotNull()).select("season", F.col("player").alias("name")).distinct()
    return per_name.join(names, ["season", "name"], "left_anti").select(
        "season", "role", "name", "rows", F.col("_p").cast("double").alias("poss")
    )


def _any(conds) -> F.Column:
    out = None
    for c in conds:
        c = F.coalesce(c, F.lit(False))
        out = c if out is None else (out | c)
    return out


def validation_reasons(raw: DataFrame) -> F.Column:
    """The ordered list of invariants a raw row breaks; empty for a clean row."""
    counts = [F.col(c) for c in schemas.RAW_COUNT_COLUMNS]
    col = F.col
    checks = [
        ("null_count", _any([c.isNull() for c in counts])),
        ("negative", _any([c < 0 for c in counts])),
        ("fgm_gt_fga", col("fgm") > col("fga")),
        ("fg3m_gt_fg3a", col("fg3m") > col("fg3a")),
        ("fg3a_gt_fga", col("fg3a") > col("fga")),
        ("ftm_gt_fta", col("ftm") > col("fta")),
        ("pts_mismatch", col("pts") != 2 * col("fgm").cast("bigint") + col("fg3m") + col("ftm")),
        ("self_matchup", col("off_player") == col("def_player")),
        ("bad_clock", C.clock_to_seconds("matchup_min").isNull()),
        ("null_defender", col("def_player").isNull()),
        ("null_opponent", col("off_player").isNull()),
    ]
    tags = [F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks]
    return F.filter(F.array(*tags), lambda x: x.isNotNull())


def checked_rows(raw: DataFrame) -> DataFrame:
    """Raw rows with ``reasons``, the invariants that each breaks."""
    return raw.withColumn("reasons", validation_reasons(raw))


def clean_matchup_rows(raw: DataFrame) -> DataFrame:
    """Checked rows of the layer without repeated loads and spaces around names.

    Names lose white space at both ends (an empty name becomes null), then rows
    that are equal in all columns count once.  Different rows of one opponent all
    stay, as two opponents can share a name.  Cleaning clean rows changes nothing.
    """
    names = {c: F.nullif(F.btrim(F.col(c), F.lit(WHITE_SPACE)), F.lit("")) for c in ("off_player", "def_player")}
    return checked_rows(raw.withColumns(names).dropDuplicates())


def repeated_matchup_rows(raw: DataFrame) -> DataFrame:
    """Opponents listed more than once in one defender file, and whether the copies are identical."""
    # Collapse identical rows first (nulls equal), then count copies and variants.
    exact = raw.groupBy(*schemas.RAW_MATCHUP_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        exact.groupBy("season", "slug", "off_player")
        .agg(F.sum("_copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
        .where(F.col("rows") > 1)
        .select("season", "slug", "off_player", "rows", "distinct_rows",
                (F.col("distinct_rows") == 1).alias("identical"))
    )


def season_summary(raw: DataFrame, minimum: float = C.MIN_POSSESSIONS) -> DataFrame:
    """Per season: files, rows, opponents, zero-possession rows and defenders past the gate."""
    base = raw.groupBy("season").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("partial_poss") == 0).alias("zero_poss_rows"),
    )
    files = raw.select("season", "slug").distinct().groupBy("season").agg(F.count(F.lit(1)).alias("files"))
    opponents = (
        raw.where(F.col("off_player").isNotNull()).select("season", "off_player").distinct()
        .groupBy("season").agg(F.count(F.lit(1)).alias("opponents"))
    )
    gate = (
        raw.where(F.col("def_player").isNotNull())
        .groupBy("season", "def_player").agg(F.sum("partial_poss").alias("_p"))
        .where(F.col("_p") >= minimum)
        .groupBy("season").agg(F.count(F.lit(1)).alias("defenders_100"))
    )
    return (
        base.join(files, "season", "left")
        .join(opponents, "season", "left")
        .join(gate, "season", "left")
        .select(
            "season",
            F.coalesce("files", F.lit(0)).cast("bigint").alias("files"),
            "rows",
            F.coalesce("opponents", F.lit(0)).cast("bigint").alias("opponents"),
            "zero_poss_rows",
            F.coalesce("defenders_100", F.lit(0)).cast("bigint").alias("defenders_100"),
        )
    )
