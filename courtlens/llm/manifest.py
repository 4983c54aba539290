"""Merkle manifest of a dataset: one digest for all rows, and a short proof for each.

Rows of one tree (a source) are numbered by name and hashed in runs of 16, level
by level, until one node is left.  Nodes are kept in an append log, in the order
in which they are completed (postorder).  A node's place in that log follows from
the sizes of the subtrees before it alone, so siblings are addressed by
arithmetic and no node stores a link.

Aligned blocks of 256 rows are subtrees of their own: each is built by itself and
appends its nodes without waiting for another.  The blocks' top nodes are the
rows of the next round.  A block's log is thus contiguous, and its proofs need
only what lies above its top node.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from courtlens.llm.joins import small_side
from courtlens.session import checkpoint_dir

FANOUT = 16
# Levels that one block completes, and so many rows it has.
LEVELS = 2
BLOCK = FANOUT**LEVELS
# Characters of a digest, in lowercase hexadecimal.
DIGEST = 64
# More levels than any table needs.
HIGHEST = 15


def completed(level: int, end: np.ndarray) -> np.ndarray:
    """Place in the log, from 0, of the nodes on ``level`` whose subtrees end before the rows ``end``.

    Up to the node's own level every started run is complete; above it only runs
    that ended earlier are.
    """
    lower = sum(-(-end // FANOUT**k) for k in range(level + 1))
    return lower + sum((end - 1) // FANOUT**k for k in range(level + 1, HIGHEST + 1)) - 1


def ends(level: int, rows: int) -> np.ndarray:
    """Row before which each node's subtree ends, for all nodes on ``level`` of a tree of ``rows``."""
    size = FANOUT**level
    return np.minimum(np.arange(1, -(-rows // size) + 1) * size, rows)


def height(rows: int, only: bool) -> int:
    """Levels above the rows of a block; the only block of its tree stops at one node."""
    if not only:
        return LEVELS
    return next(k for k in range(LEVELS + 1) if rows <= FANOUT**k)


def block_log(rows: list[str], only: bool) -> str:
    """All nodes of a block in the order of their completion, from its rows' digests."""
    top = height(len(rows), only)
    nodes = "".join(rows).encode()
    log = np.empty((int(completed(top, np.array([len(rows)]))[0]) + 1, DIGEST), np.uint8)
    for level in range(top + 1):
        if level:
            run = FANOUT * DIGEST
            nodes = b"".join(sha256(nodes[k : k + run]).hexdigest().encode() for k in range(0, len(nodes), run))
        log[completed(level, ends(level, len(rows)))] = np.frombuffer(nodes, np.uint8).reshape(-1, DIGEST)
    return log.tobytes().decode()


def block_paths(log: str, rows: int, only: bool, above: list[str]) -> list[list[str]]:
    """For each row its siblings on every level up to the root, as texts before and after its own node.

    ``above`` holds those of the block's top node.
    """
    nodes, paths = np.frombuffer(log.encode(), np.uint8).reshape(-1, DIGEST), [above]
    for level in reversed(range(height(rows, only))):
        places = completed(level, ends(level, rows))
        text, run = nodes[places].tobytes().decode(), FANOUT * DIGEST
        paths = [
            [text[k // FANOUT * run : k * DIGEST], text[(k + 1) * DIGEST : (k // FANOUT + 1) * run], *paths[k // FANOUT]]
            for k in range(len(places))
        ]
    return paths


def fold(digest: str, path: list[str]) -> str:
    """Root that follows from a row's digest and its siblings."""
    for before, after in zip(path[::2], path[1::2], strict=True):
        digest = sha256((before + digest + after).encode()).hexdigest()
    return digest


@F.arrow_udf(T.StringType())
def _block_log(rows: pa.Array, only: pa.Array) -> pa.Array:
    return pa.array([block_log(*x) for x in zip(rows.to_pylist(), only.to_pylist(), strict=True)], pa.string())


@F.arrow_udf(T.ArrayType(T.ArrayType(T.StringType())))
def _block_paths(log: pa.Array, rows: pa.Array, only: pa.Array, above: pa.Array) -> pa.Array:
    blocks = zip(*(x.to_pylist() for x in (log, rows, only, above)), strict=True)
    return pa.array([block_paths(*x) for x in blocks], pa.list_(pa.list_(pa.string())))


@F.arrow_udf(T.ArrayType(T.StructType().add("proof_sha256", "string").add("folded_root", "string")))
def _block_proofs(log: pa.Array, rows: pa.Array, only: pa.Array, above: pa.Array, presented: pa.Array) -> pa.Array:
    out = []
    for digests, *block in zip(*(x.to_pylist() for x in (presented, log, rows, only, above)), strict=True):
        paths = block_paths(*block)
        out.append([
            {"proof_sha256": sha256("".join(path).encode()).hexdigest(), "folded_root": fold(digest, path)}
            for digest, path in zip(digests, paths, strict=True)
        ])
    kind = pa.struct([("proof_sha256", pa.string()), ("folded_root", pa.string())])
    return pa.array(out, pa.list_(kind))


@F.arrow_udf(T.ArrayType(T.StructType().add("position", "long").add("level", "integer").add("digest", "string")))
def _block_entries(log: pa.Array, rows: pa.Array, only: pa.Array, block: pa.Array, leaves: pa.Array, turn: pa.Array) -> pa.Array:
    out = []
    for text, count, alone, number, total, k in zip(*(x.to_pylist() for x in (log, rows, only, block, leaves, turn)), strict=True):
        entries = []
        # The rows of later rounds are top nodes that the round before has listed.
        for level in range(1 if k else 0, height(count, alone) + 1):
            whole = LEVELS * k + level
            first = number * BLOCK // FANOUT**level
            local = completed(level, ends(level, count))
            end = np.minimum((np.arange(len(local)) + first + 1) * FANOUT**whole, total)
            entries += [
                {"position": at, "level": whole, "digest": text[place * DIGEST : (place + 1) * DIGEST]}
                for at, place in zip(completed(whole, end).tolist(), local.tolist(), strict=True)
            ]
        out.append(entries)
    return pa.array(out, pa.list_(pa.struct([("position", pa.int64()), ("level", pa.int32()), ("digest", pa.string())])))


def row_digest(*columns: Column) -> Column:
    """Digest of a row: of each value's size in bytes, a colon and the value on end; null counts as ``-``."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def numbered(rows: DataFrame) -> DataFrame:
    """Rows with ``place``, their number from 0 within their tree by name (null first), and ``total``, the tree's size.

    Takes tree, name, digest and further columns; equal names are ordered by
    digest.  Rows are sorted in ranges, so a large tree is spread over tasks.
    """
    spark = rows.sparkSession
    checkpoint_dir(spark)
    order = ["tree", "name", "digest"]
    slots = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = rows.repartitionByRange(slots, *order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id())
    # Upper bits of such an id name the partition, lower ones count its rows.
    ordered = ordered.withColumn("part", F.shiftrightunsigned("at", 33)).checkpoint()
    parts = ordered.groupBy("tree", "part").agg(F.count("*").alias("rows"), F.min("at").alias("first"))
    tree = Window.partitionBy("tree")
    starts = parts.select(
        "tree", "part", (F.sum("rows").over(tree.orderBy("part")) - F.col("rows") - F.col("first")).alias("shift"), F.sum("rows").over(tree).alias("total")
    )
    return ordered.join(small_side(starts.checkpoint()), ["tree", "part"]).withColumn("place", F.col("at") + F.col("shift")).drop("at", "part", "shift")


def in_blocks(rows: DataFrame) -> DataFrame:
    """One row for each aligned block: tree, block, leaves (size of the whole tree), only, items (its rows) and log."""
    items = [c for c in rows.columns if c not in ("tree", "total", "leaves")]
    grouped = rows.groupBy("tree", F.floor(F.col("place") / BLOCK).alias("block")).agg(
        F.first("total").alias("total"), F.first("leaves").alias("leaves"), F.array_sort(F.collect_list(F.struct("place", *[c for c in items if c != "place"]))).alias("items")
    )
    only = F.col("total") <= BLOCK
    return grouped.withColumn("only", only).withColumn("log", _block_log(F.col("items.digest"), only)).checkpoint()


def build(rows: DataFrame) -> list[DataFrame]:
    """Blocks of every round, from the rows (see ``numbered``) to the roots."""
    rounds = [in_blocks(numbered(rows).withColumn("leaves", F.col("total")))]
    most = rounds[0].agg(F.max("total")).first()[0] or 0
    while most > BLOCK:
        tops = rounds[-1].where(~F.col("only")).select(
            "tree", "leaves", F.col("block").alias("place"), F.ceil(F.col("total") / BLOCK).alias("total"), top_node().alias("digest")
        )
        rounds.append(in_blocks(tops))
        most = -(-most // BLOCK)
    return rounds


def top_node() -> Column:
    """A block's last completed node."""
    return F.substring("log", -DIGEST, DIGEST)


def roots(rounds: list[DataFrame]) -> DataFrame:
    """Rows (tree, digest): the root of every tree."""
    found = [blocks.where("only").select("tree", top_node().alias("digest")) for blocks in rounds]
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out


def log_entries(rounds: list[DataFrame]) -> DataFrame:
    """The whole log as a table (tree, position, level, digest), for single proofs (see ``sibling_positions``)."""
    out = None
    for k, blocks in enumerate(rounds):
        entries = _block_entries("log", F.size("items"), "only", "block", "leaves", F.lit(k))
        listed = blocks.select("tree", F.explode(entries).alias("e")).select("tree", "e.*")
        out = listed if out is None else out.unionByName(listed)
    return out


def sibling_positions(place: int, total: int) -> list[tuple[list[int], list[int]]]:
    """Positions in its tree's log of the siblings of a row, before and after its node, on each level."""
    out, level = [], 0
    while -(-total // FANOUT**level) > 1:
        node = place // FANOUT**level
        first = node // FANOUT * FANOUT
        run = completed(level, ends(level, total)[first : first + FANOUT]).tolist()
        out.append((run[: node - first], run[node - first + 1 :]))
        level += 1
    return out


def with_paths(rounds: list[DataFrame], above: DataFrame) -> DataFrame:
    """The first round's blocks with ``above``: the siblings of their top nodes (``path``) and what else ``above`` says of the tree.

    ``above`` has one row (tree, above) for each tree.
    """
    inner = None
    for k, blocks in reversed(list(enumerate(rounds))):
        placed = blocks.where("only").join(above, "tree")
        if inner is not None:
            placed = placed.unionByName(blocks.where(~F.col("only")).join(inner, ["tree", "block"]))
        if not k:
            return placed
        paths = _block_paths("log", F.size("items"), "only", "above.path")
        inner = placed.select("tree", "above", F.explode(F.arrays_zip(F.col("items.place").alias("block"), paths.alias("path"))).alias("x")).select(
            "tree", "x.block", F.col("above").withField("path", F.col("x.path")).alias("above")
        )


def proven_rows(rows: DataFrame) -> DataFrame:
    """Each row's proof in a forest whose trees' roots are hashed, by tree, into one root.

    Takes tree (not null), name, digest and ``presented``, the digest of the row
    as it is shown to whoever checks it.  Returns name, digest, subroot (its
    tree's root), root, proof_sha256 (digest of all siblings up to the root) and
    folded_root, which equals root if the presented row is the original.  Equal
    rows have places of their own.  An empty table gives no rows.
    """
    forest = build(rows)
    trees = build(roots(forest).select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest"))
    whole = roots(trees).select("tree", F.struct(F.array().cast("array<string>").alias("path"), F.col("digest").alias("root")).alias("above"))
    tops = with_paths(trees, whole)
    paths = _block_paths("log", F.size("items"), "only", "above.path")
    above = tops.select("above.root", F.explode(F.arrays_zip("items", paths.alias("path"))).alias("x")).select(
        F.col("x.items.name").alias("tree"), F.struct(F.col("x.path").alias("path"), "root", F.col("x.items.digest").alias("subroot")).alias("above")
    )
    proofs = _block_proofs("log", F.size("items"), "only", "above.path", "items.presented")
    return with_paths(forest, above.checkpoint()).select(
        "above.subroot", "above.root", F.explode(F.arrays_zip("items", proofs.alias("proof"))).alias("x")
    ).select("x.items.name", "x.items.digest", "subroot", "root", "x.proof.*")


def tree_name(source: Column) -> Column:
    """Name of a source's tree; null has one too, before all others."""
    return F.coalesce(F.concat(F.lit("="), source), F.lit("-"))
