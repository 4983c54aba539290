"""Guarding graphs: connected components and possession-weighted PageRank.

Both are iterative DataFrame jobs: each round is a join of the edge table with
the current per-node values and a grouped aggregate, and each round's result is
checkpointed to the shared checkpoint folder so the plan stays one round deep
and a lost executor recomputes at most one round.  Edges are dealt out once and
stay where they are, with 64-bit ids for names; a round moves only what it tells
the nodes.  Two names of a season have equal ids with odds of 1 in 2**64.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtlens.functions.ranking import dealt_by

DAMPING = 0.85
# PageRank stops once no rank moves by more than this fraction of itself; the
# error left is then at most about damping / (1 - damping) times that (under
# 1e-7 relative).
PAGERANK_TOL = 1e-8
# Power-iteration steps chained between two checkpoints and convergence checks.
STEPS_PER_CHECKPOINT = 4


def nodes(raw: DataFrame) -> DataFrame:
    """Every non-null name appearing as opponent or defender, per season."""
    off = raw.select("season", F.col("off_player").alias("name"))
    dfn = raw.select("season", F.col("def_player").alias("name"))
    return off.unionByName(dfn).where(F.col("name").isNotNull()).distinct()


def node_id(name: str) -> Column:
    """64-bit id of a name in its season."""
    return F.xxhash64("season", name)


def guarded(raw: DataFrame) -> DataFrame:
    """Rows with positive possessions between two different names."""
    return raw.where(
        (F.col("partial_poss") > 0) & F.col("def_player").isNotNull() & F.col("off_player").isNotNull()
        & (F.col("def_player") != F.col("off_player"))
    )


def undirected_edges(raw: DataFrame) -> DataFrame:
    """Distinct undirected edges (a, b) between ids, both directions listed, dealt out by ``a``."""
    e = guarded(raw).select(node_id("def_player").alias("a"), node_id("off_player").alias("b"))
    return dealt_by(e.unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b"))), "a").distinct()


def spread_labels(edges: DataFrame, labels: DataFrame, by: list[str]) -> DataFrame:
    """Give every node the smallest label of its connected group.

    ``edges``, a stored table, has columns a and b (each edge in both directions),
    ``labels`` has name and label, both besides the columns ``by`` that keep graphs apart.
    Each round a node takes the smallest label among itself and its neighbours,
    then the label of its label, which halves chain lengths; it ends when no
    label changes.
    """
    while True:
        offered = edges.join(labels.withColumnRenamed("name", "a"), [*by, "a"]).select(
            *by, F.col("b").alias("name"), "label", F.lit(None).cast(labels.schema["label"].dataType).alias("_old")
        )
        own = labels.select(*by, "name", "label", F.col("label").alias("_old"))
        best = (
            own.unionByName(offered)
            .groupBy(*by, "name")
            .agg(F.min("label").alias("label"), F.min("_old").alias("_old"))
        )
        jumped = best.join(
            best.select(*by, F.col("name").alias("label"), F.col("label").alias("_ll")),
            [*by, "label"],
            "left",
        ).select(
            *by, "name", F.least("label", F.coalesce("_ll", "label")).alias("label"), "_old"
        ).withColumn("_changed", F.col("label") != F.col("_old")).checkpoint(eager=True)
        labels = jumped.select(*by, "name", "label")
        if jumped.where("_changed").isEmpty():
            return labels


def connected_components(raw: DataFrame) -> DataFrame:
    """Per season and name: the smallest name of its connected group and the group's size."""
    names = nodes(raw).select("season", "name", node_id("name").alias("id")).checkpoint(eager=True)
    edges = undirected_edges(raw).persist()
    labels = spread_labels(edges, names.select(F.col("id").alias("name"), F.col("id").alias("label")), [])
    edges.unpersist()
    named = names.join(labels.select(F.col("name").alias("id"), "label"), "id").checkpoint(eager=True)
    groups = named.groupBy("label").agg(F.min("name").alias("component"), F.count(F.lit(1)).alias("size"))
    return named.join(groups, "label").select("season", "name", "component", "size")


def pagerank(
    raw: DataFrame,
    damping: float = DAMPING,
    tol: float = PAGERANK_TOL,
) -> DataFrame:
    """Per season, PageRank over defender -> opponent edges weighted by possessions.

    With probability ``damping`` a walker follows an out-edge in proportion to
    its weight, else jumps to a uniform node of the season; a node without
    out-edges jumps uniformly.  Ranks sum to 1 per season.
    """
    node = nodes(raw).select("season", "name", node_id("name").alias("id")).checkpoint(eager=True)
    rows = guarded(raw).select(node_id("def_player").alias("src"), node_id("off_player").alias("dst"), "partial_poss")
    w = dealt_by(rows, "src").groupBy("src", "dst").agg(F.sum("partial_poss").alias("_w"))
    # All out-edges of a node: at most one for each opponent of the season.
    out = F.sum("_w").over(Window.partitionBy("src"))
    edges = w.select("src", "dst", (F.col("_w").cast("double") / out.cast("double")).alias("p")).persist()
    sizes = node.groupBy("season").agg(F.count(F.lit(1)).cast("double").alias("_n"))
    has_out = edges.select(F.col("src").alias("id"), F.lit(True).alias("_has_out")).distinct()
    # The rank table carries each node's facts (season size, whether it has
    # out-edges), so a step needs no join back to the node table.
    ranks = (
        node.join(sizes, "season")
        .join(has_out, "id", "left")
        .select("season", "id", "_n", F.coalesce("_has_out", F.lit(False)).alias("_has_out"), (F.lit(1.0) / F.col("_n")).alias("rank"))
        .checkpoint(eager=True)
    )
    while True:
        previous = ranks
        for _ in range(STEPS_PER_CHECKPOINT):
            ranks = _pagerank_step(ranks, edges, damping)
        ranks = ranks.checkpoint(eager=True)
        delta = (
            ranks.join(previous.select("id", F.col("rank").alias("_old")), "id")
            .agg(F.max(F.abs(F.col("rank") - F.col("_old")) / F.col("rank")).alias("d"))
            .first()["d"]
        )
        if delta is None or delta < tol:
            edges.unpersist()
            return node.join(ranks.select("id", "rank"), "id").select("season", "name", "rank")


def _pagerank_step(ranks: DataFrame, edges: DataFrame, damping: float) -> DataFrame:
    """One power-iteration step over (season, id, _n, _has_out, rank)."""
    flow = (
        edges.join(ranks.select(F.col("id").alias("src"), "rank"), "src")
        .groupBy(F.col("dst").alias("id"))
        .agg(F.sum(F.col("rank") * F.col("p")).alias("_in"))
    )
    dangling = ranks.where(~F.col("_has_out")).groupBy("season").agg(F.sum("rank").alias("_d"))
    return (
        ranks.drop("rank")
        .join(flow, "id", "left")
        .join(dangling, "season", "left")
        .select(
            "season",
            "id",
            "_n",
            "_has_out",
            (
                F.lit(damping) * F.coalesce("_in", F.lit(0.0))
                + (F.lit(damping) * F.coalesce("_d", F.lit(0.0)) + F.lit(1.0 - damping)) / F.col("_n")
            ).alias("rank"),
        )
    )
