"""Groups of sets that links connect, when sets that may link share a key.

All sets of a key are first compared with one pivot.  Sets that are then still in
different groups are compared in blocks of bounded size, so that no link is lost, no
task holds a whole group, and a large group doesn't turn into all its pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtlens.operators.graph import spread_labels

# Shingles in a block of sets, about, and those that a small set counts for, so that a block has at most 2000 sets.
BLOCK = 500_000
SMALL_SET = 250

# From names, groups and sorted hashes of sets, and the places of two blocks among them, the pairs of names
# that connect what links between the blocks do.
BlockLinks = Callable[[np.ndarray, np.ndarray, list[np.ndarray], np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]

# From two functions that give a side's bounds (least and most: its sizes, rank, rest), whether sets of both sides may link.
MayLink = Callable[[Callable[[str], Column], Callable[[str], Column]], Column]


def _compared_blocks(links_of: BlockLinks) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Links (a, b) between two blocks; takes rows (x, y, block, set_id, group, hashes), those of blocks x and y on end."""
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        for (x, y), members in groupby(rows, lambda row: row[:2]):
            _, _, block, names, groups, hashes = zip(*members, strict=True)
            block, names, groups = map(np.array, (block, names, groups))
            links = links_of(names, groups, [np.frombuffer(h, np.uint64) for h in hashes], np.flatnonzero(block == x), np.flatnonzero(block == y))
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in links], ["a", "b"])

    return run


def connected(links: DataFrame) -> DataFrame:
    """Rows (set_id, group) for all ends of links; ``group`` is the least set_id they connect."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().checkpoint()
    names = both.select(F.col("a").alias("name")).distinct().withColumn("label", F.col("name"))
    return spread_labels(both, names, []).select(F.col("name").alias("set_id"), F.col("label").alias("group"))


def in_group(rows: DataFrame, groups: DataFrame, column: str = "set_id") -> DataFrame:
    """Rows with ``group``: that of the set, or its own name."""
    return rows.join(groups.withColumnRenamed("set_id", column), column, "left").withColumn("group", F.coalesce("group", column))


def in_group_ends(links: DataFrame, groups: DataFrame) -> DataFrame:
    """Links between sets as links between their groups."""
    for side in ("a", "b"):
        links = in_group(links, groups, side).drop(side).withColumnRenamed("group", side)
    return links.select("a", "b").where("a != b").checkpoint()


def links_between_blocks(rows: DataFrame, groups: DataFrame, sets: DataFrame, sizes: DataFrame, links_of: BlockLinks, may_link: MayLink | None = None) -> DataFrame:
    """Links (a, b) among sets that share a key and are in different groups.

    ``rows`` has key, sets (how many have the key), pivot and set_id, ``sizes``
    set_id and n.  A set's block is named for the group of its largest key's pivot.  Sets that resemble
    one another mostly have that in common, so few blocks meet, and once each,
    however many keys their sets share.  Sets that found no link yet have blocks
    apart from the others, which are mostly of one group.  With ``may_link``, rows
    also have n, rank and rest, and a set only meets blocks that it lets.
    """
    rows = in_group(rows, groups)
    apart = rows.groupBy("key").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low != high").select("key")
    rows = rows.join(apart, "key").checkpoint()
    anchors = rows.groupBy("set_id").agg(F.max(F.struct("sets", "pivot"))["pivot"].alias("pivot"), F.first("group").alias("own"))
    anchors = in_group(anchors, groups, "pivot").join(sizes, "set_id").select(
        "set_id", "n", F.col("own").alias("group"), F.col("group").alias("anchor"), (F.col("own") == F.col("set_id")).alias("alone")
    ).checkpoint()
    name = ["anchor", "alone"]
    if may_link:
        # Sets of much different sizes never link.
        anchors, name = anchors.withColumn("class", F.floor(4 * F.log2("n"))), [*name, "class"]
    parts = anchors.groupBy(*name).agg(F.ceil(F.sum(F.greatest("n", F.lit(SMALL_SET))) / BLOCK).alias("parts"))
    placed = anchors.join(parts, name).select(
        "set_id", "group", F.xxhash64(*name, F.pmod(F.xxhash64("set_id"), "parts")).alias("block")
    ).checkpoint()
    bounds = [F.min("n").alias("least"), *[F.max(c).alias(to) for c, to in (("n", "most"), ("rank", "rank"), ("rest", "rest"))]] if may_link else []
    present = rows.drop("group").join(placed, "set_id")
    blocks = present.groupBy("key", "block").agg(F.min("group").alias("low"), F.max("group").alias("high"), *bounds)
    # A set goes only where a block holds something it may link with, so most of a block's sets stay at home.
    one, other = present.alias("one"), blocks.alias("other")
    size = {"least": "n", "most": "n"}
    allowed = may_link(lambda c: F.col(f"one.{size.get(c, c)}"), lambda c: F.col(f"other.{c}")) if may_link else F.lit(True)
    apart = (F.col("one.group") != F.col("other.low")) | (F.col("one.group") != F.col("other.high"))
    sent = one.join(other, "key").where(allowed & apart).select(
        F.least("one.block", "other.block").alias("x"), F.greatest("one.block", "other.block").alias("y"), F.col("one.block").alias("block"), "set_id", "one.group"
    ).distinct().checkpoint()
    # Links take sets from both blocks.
    meeting = sent.groupBy("x", "y").agg(F.min("block").alias("low"), F.max("block").alias("high")).where("low = x and high = y").select("x", "y")
    return (
        sent.join(meeting, ["x", "y"], "left_semi").join(sets, "set_id").select("x", "y", "block", "set_id", "group", "hashes")
        .repartition("x", "y").sortWithinPartitions("x", "y").mapInArrow(_compared_blocks(links_of), "a long, b long").checkpoint()
    )


def connect_keyed(rows: DataFrame, links: DataFrame, sets: DataFrame, sizes: DataFrame, links_of: BlockLinks, may_link: MayLink | None = None) -> DataFrame:
    """Rows (set_id, group) for sets that link with others, from the links with pivots and what blocks add to them.

    ``rows`` are as in ``links_between_blocks``, without the pivots themselves.
    """
    groups = connected(links).checkpoint()
    between = connected(in_group_ends(links_between_blocks(rows, groups, sets, sizes, links_of, may_link), groups)).checkpoint()
    # Groups that later links join take a common name.
    joined = in_group(groups.toDF("linked", "set_id"), between).select(F.col("linked").alias("set_id"), "group")
    return joined.unionByName(between.join(groups, "set_id", "left_anti"))
