"""Near-duplicate groups by an exact n-gram Jaccard join.

A document is the set of its distinct 5-word shingles; two link when the sets'
Jaccard similarity is at least 0.75, and groups are what links connect.

If two sets are that similar, the first quarter of either one's shingles (its
prefix), in any order shared by all, holds a shingle of the other.  The order is
rare first: the shingles that most sets have, a list of bounded size, come last.  So
most prefixes consist of shingles that no other set has, and these never reach the
join.  Sets that meet on a prefix shingle are compared only if their sizes and the
shingle's places in both still allow enough overlap, once for each pair.

Large groups don't turn into all their pairs: sets with equal shingles count as
one, all sets of a shingle are compared with one pivot, and sets that are then still
apart are compared in blocks, so no link is lost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from courtlens.llm.joins import small_side, stored
from courtlens.llm.set_groups import connect_keyed
from courtlens.llm.words import NOT_SPACE, blocks, find_words, mixed, sequence_hash, windows
from courtlens.session import checkpoint_dir

SHINGLE = 5
# Two sets link when 100 * intersection >= PERCENT * union.
PERCENT = 75
# Shingles that come last in the order, and the share of a block's texts that have such a one.
FREQUENT = 100_000
FREQUENT_SHARE = 1 / 200
# All other shingles with hashes below this take part in the join, about a third of a set: so much tells
# which sets share too little with all others.
LOW = np.uint64(2**64 // 3)
# Cells of the tables that count what the sets of two blocks share.
CELLS = 4_000_000


def shingle_sets(texts: pa.LargeStringArray) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a text of fewer words is one shingle."""
    words = find_words(texts, NOT_SPACE)
    starts, hashes = windows(words, SHINGLE)
    cuts = np.searchsorted(starts, words.first)
    out = []
    for k in range(len(texts)):
        a, b = words.first[k], words.first[k + 1]
        if 0 < b - a < SHINGLE:
            out.append(np.array([sequence_hash(words.hashes[a:b]) + np.uint64(b - a)]))
        else:
            out.append(np.unique(hashes[cuts[k] : cuts[k + 1]]))
    return out


def set_id(hashes: np.ndarray) -> int:
    """64-bit name of a set: equal for equal sets, and different for others but for odds of 1 in 2**64."""
    return int(mixed(mixed(hashes + np.uint64(1)).sum(keepdims=True) + np.uint64(len(hashes)))[0].view(np.int64))


def prefix_size(n: int) -> int:
    """So many shingles of a set of ``n``, of which a similar set has at least one."""
    return n - -(-PERCENT * n // 100) + 1


@F.arrow_udf(T.StructType().add("n_shingles", "long").add("set_id", "long"))
def set_of(text: pa.Array) -> pa.Array:
    """Size and name of a text's shingle set; without words 0 and null."""
    sets = [s for block in blocks(text) for s in shingle_sets(block)]
    names = pa.array([set_id(s) if len(s) else None for s in sets], pa.int64())
    return pa.StructArray.from_arrays([pa.array([len(s) for s in sets], pa.int64()), names], ["n_shingles", "set_id"])


def _frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (key, sets): shingles that many different sets of a block have."""
    for batch in batches:
        for block in blocks(batch.column(0)):
            sets = {set_id(s): s for s in shingle_sets(block)}
            keys, uses = np.unique(np.concatenate([np.zeros(0, np.uint64), *sets.values()]), return_counts=True)
            many = uses >= max(3, len(sets) * FREQUENT_SHARE)
            yield pa.RecordBatch.from_arrays([pa.array(keys[many].view(np.int64)), pa.array(uses[many])], ["key", "sets"])


def frequent_shingles(docs: DataFrame) -> np.ndarray:
    """At most ``FREQUENT`` shingles, from those that fewer sets have to those that most have."""
    counted = docs.select("text").mapInArrow(_frequent, "key long, sets long").groupBy("key").agg(F.sum("sets").alias("sets"))
    found = counted.orderBy(F.desc("sets"), "key").limit(FREQUENT).toArrow()
    return found["key"].to_numpy().view(np.uint64)[::-1]


def _prefixes(frequent: np.ndarray):
    order = np.argsort(frequent)
    known = frequent[order]

    def prefix(hashes: np.ndarray) -> np.ndarray:
        """A set's first shingles: by hash, the frequent ones last and by their number of sets.

        All below ``LOW`` are among them, and at least as many as a prefix needs.
        """
        at = np.minimum(np.searchsorted(known, hashes), max(len(known) - 1, 0))
        last = known[at] == hashes if len(known) else np.zeros(len(hashes), bool)
        size, rare = prefix_size(len(hashes)), hashes[~last]
        size = max(size, int(np.searchsorted(rare, LOW)))
        return rare[:size] if len(rare) >= size else np.concatenate([rare, frequent[np.sort(order[at[last]])]])[:size]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows (key, set_id, n, place, low) of each set's first shingles; equal sets of a task are listed once.

        ``low`` is their number if all are below ``LOW``, else 0.
        """
        seen = set()
        for batch in batches:
            for block in blocks(batch.column(0)):
                sets = {set_id(s): s for s in shingle_sets(block) if len(s)}
                names = [name for name in sets if name not in seen]
                seen.update(names)
                if names:
                    keys = [prefix(sets[name]) for name in names]
                    counts = [len(k) for k in keys]
                    columns = [
                        np.concatenate(keys).view(np.int64), np.repeat(names, counts), np.repeat([len(sets[name]) for name in names], counts),
                        np.concatenate([np.arange(1, k + 1) for k in counts]), np.repeat([len(k) if k.max() < LOW else 0 for k in keys], counts),
                    ]
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["key", "set_id", "n", "place", "low"])

    return run


def prefixes(docs: DataFrame) -> DataFrame:
    """Rows (key, set_id, n, rank, rest) of prefix shingles that at least two sets have.

    ``n`` is the set's size, ``rank`` tells how many of its shingles up to this one
    other sets have too, and ``rest`` how many come after it.  Sets that have too
    few such shingles to link with any other are left out.
    """
    slots = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = docs.select("text").mapInArrow(_prefixes(frequent_shingles(docs)), "key long, set_id long, n long, place long, low long").repartition(slots, "key")
    # All columns are used on both sides of the join, so that both read one shuffle of the prefixes.
    shared = (
        found.groupBy("key").agg(F.min("set_id").alias("a"), F.max("set_id").alias("b"), F.max("n").alias("n"), F.max("place").alias("place"), F.max("low").alias("low"))
        .where("a != b and n > 0 and place > 0 and low >= 0").select("key")
    )
    rows = found.join(shared.hint("shuffle_hash"), "key").dropDuplicates(["key", "set_id"])
    one = Window.partitionBy("set_id")
    ranked = rows.withColumns({"rank": F.row_number().over(one.orderBy("place")), "all": F.count("*").over(one)})
    # What a set can share at most: of its shingles below LOW those that others have, and all above.  A set
    # that links with one of any size shares three quarters of its own.
    able = (F.col("low") == 0) | (100 * (F.col("all") + F.col("n") - F.col("low")) >= PERCENT * F.col("n"))
    return ranked.where(able).select("key", "set_id", "n", "rank", (F.col("n") - F.col("place")).alias("rest"))


def may_link(one: Callable[[str], Column], other: Callable[[str], Column]) -> Column:
    """Length, positional and suffix filter for two sets, or two blocks of sets, that share a shingle.

    What they share lies before the shingle, is it, or lies after it; neither
    part can be larger than in the set that has less there.  Shingles that no
    other set has can't be shared.  Both arguments give a bound by its name:
    ``least`` and ``most`` (sizes), ``rank`` and ``rest``.
    """
    needed = PERCENT * (one("least") + other("least")) / (100 + PERCENT)
    parts = F.least(one("rank"), other("rank")) + F.least(one("rest"), other("rest"))
    return F.least(parts, one("most"), other("most")) >= needed - 1e-6


def similar(shared: np.ndarray, n: np.ndarray, other_n: np.ndarray) -> np.ndarray:
    return 100 * shared >= PERCENT * (n + other_n - shared)


@F.arrow_udf(T.BooleanType())
def _similar(left: pa.Array, right: pa.Array) -> pa.Array:
    out = []
    for a, b in zip(left, right, strict=True):
        a, b = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
        out.append(similar(len(np.intersect1d(a, b, assume_unique=True)), len(a), len(b)))
    return pa.array(out, pa.bool_())


def incidence(sets: list[np.ndarray], shingles: np.ndarray) -> np.ndarray:
    """Table with 1 where a set (row) has one of the sorted ``shingles`` (column)."""
    hashes, row = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    column = np.searchsorted(shingles, hashes) % len(shingles)
    has = shingles[column] == hashes
    table = np.zeros((len(sets), len(shingles)), np.float32)
    table[row[has], column[has]] = 1
    return table


def shared_counts(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many shingles each set on the left shares with each on the right."""
    if len(left) == len(right) == 1:
        return np.array([[len(np.intersect1d(left[0], right[0], assume_unique=True))]])
    both = np.intersect1d(np.concatenate(left), np.concatenate(right))
    counts = np.zeros((len(left), len(right)), np.int64)
    width = max(1, CELLS // (len(left) + len(right)))
    for at in range(0, len(both), width):
        some = both[at : at + width]
        counts += (incidence(left, some) @ incidence(right, some).T).astype(np.int64)
    return counts


def least_connected(names: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``names`` the least one that links between places ``a`` and ``b`` reach."""
    while True:
        low, before = np.minimum(names[a], names[b]), names
        names = names.copy()
        np.minimum.at(names, a, low)
        np.minimum.at(names, b, low)
        if (names == before).all():
            return names


def block_links(names: np.ndarray, groups: np.ndarray, sets: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of names that connect what links between two blocks of sets (given by places) do."""
    sizes = np.array([len(s) for s in sets])
    shared = shared_counts([sets[k] for k in left], [sets[k] for k in right])
    a, b = np.nonzero(similar(shared, sizes[left][:, None], sizes[right]) & (groups[left][:, None] != groups[right]))
    least = least_connected(names, left[a], right[b])
    return names[least != names], least[least != names]


def _stored_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch.column(0)):
            sets = [s for s in shingle_sets(block) if len(s)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([set_id(s) for s in sets], pa.int64()), pa.array([s.tobytes() for s in sets], pa.binary())], ["set_id", "hashes"]
            )


def connect_sets(docs: DataFrame, members: DataFrame) -> DataFrame:
    """Rows (set_id, group) for sets that link with another; ``group`` is the least set_id of those connected.

    ``docs`` has doc_id and text, ``members`` row_id and set_id.
    """
    found = stored(prefixes(docs), "prefixes")
    sizes = found.groupBy("key").agg(F.count("*").alias("sets"))
    # A set that meets others on most shingles is the likeliest original: edited copies have rare shingles of their own.
    met = found.join(sizes, "key").groupBy("set_id").agg(F.sum("sets").alias("met"), F.max("n").alias("n")).checkpoint()
    first = F.max(F.struct("met", "set_id", "n", "rank", "rest")).alias("first")
    pivots = found.join(small_side(met.select("set_id", "met")), "set_id").groupBy("key").agg(F.count("*").alias("sets"), first)
    size = {"least": "n", "most": "n"}
    near = may_link(lambda c: F.col(size.get(c, c)), lambda c: F.col(f"first.{size.get(c, c)}"))
    rows = stored(
        found.join(pivots, "key").where("set_id != first.set_id").select("key", "sets", F.col("first.set_id").alias("pivot"), "set_id", "n", "rank", "rest", near.alias("near")),
        "shared-prefixes",
    )
    chosen = met.join(members.groupBy("set_id").agg(F.min("row_id").alias("row_id")), "set_id").select("row_id").checkpoint()
    sets = (
        docs.select("text", row_id().alias("row_id")).join(small_side(chosen), "row_id", "left_semi").select("text")
        .mapInArrow(_stored_sets, "set_id long, hashes binary").dropDuplicates(["set_id"]).checkpoint()
    )
    links = (
        rows.where("near").select(F.col("pivot").alias("a"), F.col("set_id").alias("b")).distinct()
        .join(sets.toDF("a", "left"), "a").join(sets.toDF("b", "right"), "b").where(_similar("left", "right")).select("a", "b").checkpoint()
    )
    return connect_keyed(rows, links, sets, met.select("set_id", "n"), block_links, may_link)


def row_id() -> Column:
    """64-bit name of a row's doc_id and text together; ids may be null or name several texts."""
    return F.xxhash64("doc_id", "text")


def set_members(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, row_id, n_shingles and set_id."""
    checkpoint_dir(docs.sparkSession)
    return docs.select("doc_id", row_id().alias("row_id"), set_of("text").alias("_s")).select("doc_id", "row_id", "_s.*").checkpoint()


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, n_shingles (size of its shingle set) and component_id.

    ``component_id`` is the least doc_id that links reach, the document's own
    included.  Null texts and texts without words have no shingles and link with
    nothing.  Rows that repeat a doc_id each get a row.
    """
    docs = docs.select("doc_id", "text")
    members = set_members(docs)
    filled = members.where("set_id is not null")
    first = filled.groupBy("set_id").agg(F.min("doc_id").alias("first_id"))
    named = first.join(connect_sets(docs, filled), "set_id", "left").withColumn("group", F.coalesce("group", "set_id"))
    least = named.groupBy("group").agg(F.min("first_id").alias("component_id"))
    named = named.join(least, "group").select("set_id", "component_id")
    return members.join(named, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def first_of_each_group(docs: DataFrame) -> DataFrame:
    """Rows (row_id, copies): the first document of each group of near duplicates, and how many rows are equal to it.

    First is the least doc_id, null being last, and then the least row_id.  Texts
    without words are groups of their own, but rows equal in doc_id and text are one document.
    """
    docs = docs.select("doc_id", "text")
    members = set_members(docs)
    rows = members.groupBy("doc_id", "row_id", "set_id").agg(F.count("*").alias("copies"))
    filled = rows.where("set_id is not null")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_id", "copies")
    first = filled.groupBy("set_id").agg(F.min(order).alias("first")).join(connect_sets(docs, filled), "set_id", "left")
    grouped = first.groupBy(F.coalesce("group", "set_id").alias("group")).agg(F.min("first").alias("first"))
    return grouped.select("first.row_id", "first.copies").unionByName(rows.where("set_id is null").select("row_id", "copies"))
