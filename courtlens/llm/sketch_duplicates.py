"""Near duplicates found by HyperMinHash sketches and confirmed on full shingle sets.

A document is the set of its distinct 5-word shingles; two link when the sets'
Jaccard similarity is at least 0.85, and groups are what links connect.

A sketch has 128 registers.  Each keeps the least hash of its bucket as a count of
leading zeros and ten mantissa bits, so it takes two bytes.  An empty bucket
borrows the register of another one, by a fixed order of its own, so small sets
work like large ones.  Two sets agree in a register about as often as they are
similar; sets that agree in all registers of a band are candidates.  With 25 bands
of five, a pair that links has no common band with odds below one in a million.

Candidates are first compared by their sketches, corrected for registers that
agree by chance, and then on their full sets.  All members of a band are compared
with one pivot.  Where members of different groups are left, blocks of sets are
compared with each other, so no link between candidates is lost and no task holds
a whole group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtlens.llm.joins import small_side
from courtlens.llm.near_duplicates import least_connected, row_id, set_id, set_members, shared_counts, shingle_sets
from courtlens.llm.set_groups import connect_keyed, in_group
from courtlens.llm.words import blocks

# Two sets link when 100 * intersection >= PERCENT * union.
PERCENT = 85
BUCKET_BITS = 7
REGISTERS = 1 << BUCKET_BITS
MANTISSA_BITS = 10
# Registers in a band, and bands.
WIDTH = 5
BANDS = REGISTERS // WIDTH
# Estimates are off by 0.03 (standard deviation); pairs estimated below this, six times as far from the limit, can't link.
LEAST_ESTIMATE = 0.66

_BOUNDS = np.arange(REGISTERS, dtype=np.uint64) << np.uint64(64 - BUCKET_BITS)
# For each bucket the order in which it looks for one to borrow from.
_BORROWED = np.argsort(np.random.default_rng(11).random((REGISTERS, REGISTERS)), axis=1).argsort(axis=1)


def sketch(hashes: np.ndarray) -> np.ndarray:
    """Registers of a set, from its sorted hashes; it has at least one."""
    first = np.append(np.searchsorted(hashes, _BOUNDS), len(hashes))
    filled = first[:-1] < first[1:]
    least = (hashes[first[:-1][filled]] << np.uint64(BUCKET_BITS)).astype(np.float64)
    # A float's exponent says how many leading zeros there are, and its upper mantissa bits follow.
    cells = (least.view(np.int64) >> (52 - MANTISSA_BITS)) - (1023 << MANTISSA_BITS)
    out = np.empty(REGISTERS, np.uint16)
    out[filled] = np.clip(cells, 0, 65535)
    out[~filled] = out[filled][_BORROWED[~filled][:, filled].argmin(axis=1)]
    return out


def zeros_chance(sizes: np.ndarray) -> np.ndarray:
    """For sets of these sizes (rows), the odds that a register counts 0, 1, 2 ... leading zeros (columns)."""
    in_bucket = np.maximum(sizes / REGISTERS, 1)[:, None]
    above = (1 - 2.0 ** -np.arange(64 - BUCKET_BITS + 1)) ** in_bucket
    return np.diff(above, axis=1)


def estimate(agreeing: np.ndarray, by_chance: np.ndarray) -> np.ndarray:
    """Jaccard similarity from the share of registers that agree, without those that would by chance."""
    return (agreeing - by_chance) / (1 - by_chance)


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (set_id, n, registers); equal sets of a task are listed once."""
    seen = set()
    for batch in batches:
        for block in blocks(batch.column(0)):
            rows = []
            for hashes in shingle_sets(block):
                name = set_id(hashes)
                if len(hashes) and name not in seen:
                    seen.add(name)
                    rows.append((name, len(hashes), sketch(hashes).tobytes()))
            if rows:
                columns = [pa.array(c, kind) for c, kind in zip(zip(*rows), (pa.int64(), pa.int64(), pa.binary()), strict=True)]
                yield pa.RecordBatch.from_arrays(columns, ["set_id", "n", "registers"])


@F.arrow_udf(T.BooleanType())
def _may_link(left: pa.Array, right: pa.Array, n: pa.Array, other_n: pa.Array) -> pa.Array:
    """Whether sketches allow a link, for pairs of sketches and sizes."""
    a, b = (np.array([np.frombuffer(x.as_buffer(), np.uint16) for x in side]).reshape(-1, REGISTERS) for side in (left, right))
    chances = [zeros_chance(x.to_numpy(zero_copy_only=False)) for x in (n, other_n)]
    by_chance = (chances[0] * chances[1]).sum(axis=1) / (1 << MANTISSA_BITS)
    return pa.array(estimate((a == b).mean(axis=1), by_chance) >= LEAST_ESTIMATE)


def similar(shared: np.ndarray, n: np.ndarray, other_n: np.ndarray) -> np.ndarray:
    return 100 * shared >= PERCENT * (n + other_n - shared)


@F.arrow_udf(T.BooleanType())
def _linked(left: pa.Array, right: pa.Array) -> pa.Array:
    """Whether full sets link."""
    out = []
    for a, b in zip(left, right, strict=True):
        a, b = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
        out.append(bool(similar(len(np.intersect1d(a, b, assume_unique=True)), len(a), len(b))))
    return pa.array(out, pa.bool_())


def _stored_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch.column(0)):
            sets = [s for s in shingle_sets(block) if len(s)]
            columns = [pa.array([set_id(s) for s in sets], pa.int64()), pa.array([s.tobytes() for s in sets], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["set_id", "hashes"])


def block_links(names: np.ndarray, groups: np.ndarray, sets: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of names that connect what links between two blocks of sets (given by places) do."""
    sizes = np.array([len(s) for s in sets])
    registers, chances = np.array([sketch(s) for s in sets]), zeros_chance(sizes)
    agreeing = np.array([(registers[k] == registers[right]).mean(axis=1) for k in left])
    may = estimate(agreeing, chances[left] @ chances[right].T / (1 << MANTISSA_BITS)) >= LEAST_ESTIMATE
    may &= groups[left][:, None] != groups[right]
    left, right = left[may.any(axis=1)], right[may.any(axis=0)]
    if not len(left):
        return names[:0], names[:0]
    shared = shared_counts([sets[k] for k in left], [sets[k] for k in right])
    a, b = np.nonzero(similar(shared, sizes[left][:, None], sizes[right]))
    least = least_connected(names, left[a], right[b])
    return names[least != names], least[least != names]


def connect_sets(docs: DataFrame, members: DataFrame) -> DataFrame:
    """Rows (set_id, group) for sets that link with others.

    ``docs`` has doc_id and text, ``members`` row_id and set_id of those with words.
    """
    sketches = docs.select("text").mapInArrow(_sketches, "set_id long, n long, registers binary").dropDuplicates(["set_id"]).checkpoint()
    band = F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda k: F.xxhash64(k, F.col("registers").substr(2 * WIDTH * k + 1, F.lit(2 * WIDTH))))
    banded = sketches.select("set_id", F.explode(band).alias("key"))
    sizes = banded.groupBy("key").agg(F.count("*").alias("sets")).where("sets > 1")
    rows = banded.join(sizes, "key").checkpoint()

    # A set that shares its bands with most others is the likeliest original, and so the pivot in all of them.
    met = rows.groupBy("set_id").agg(F.sum("sets").alias("met")).checkpoint()
    pivots = rows.join(met, "set_id").groupBy("key").agg(F.max(F.struct("met", "set_id"))["set_id"].alias("pivot"))
    rows = rows.join(pivots, "key").where("set_id != pivot").checkpoint()
    kept = met.select("set_id").join(members.groupBy("set_id").agg(F.min("row_id").alias("row_id")), "set_id").select("row_id").checkpoint()
    sets = (
        docs.select("text", row_id().alias("row_id")).join(small_side(kept), "row_id", "left_semi").select("text")
        .mapInArrow(_stored_sets, "set_id long, hashes binary").dropDuplicates(["set_id"]).checkpoint()
    )
    pairs = rows.select(F.col("pivot").alias("a"), F.col("set_id").alias("b")).distinct()
    for side in ("a", "b"):
        pairs = pairs.join(sketches.toDF(side, f"n_{side}", f"registers_{side}"), side)
    pairs = pairs.where(_may_link("registers_a", "registers_b", "n_a", "n_b")).select("a", "b")
    for side in ("a", "b"):
        pairs = pairs.join(sets.toDF(side, f"hashes_{side}"), side)
    links = pairs.where(_linked("hashes_a", "hashes_b")).select("a", "b").checkpoint()
    return connect_keyed(rows, links, sets, sketches.select("set_id", "n"), block_links)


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
    named = in_group(first, connect_sets(docs, filled)).checkpoint()
    least = named.groupBy("group").agg(F.min("first_id").alias("component_id"))
    named = named.join(least, "group").select("set_id", "component_id")
    return members.join(named, "set_id", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
