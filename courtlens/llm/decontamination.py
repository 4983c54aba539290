"""Which documents repeat passages of a benchmark.

Winnowing picks fingerprints: of the hashes of all 5-word sequences, the
smallest in every sliding stretch of a 13-word window.  Two texts that share 13
consecutive words pick the same fingerprint from them, so a join on fingerprints
finds every such pair.  The hits are then extended over the documents' words
with the items' windows, which also settles chance matches.  Items with fewer
words than a window have no such stretch; each is its own fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtlens.llm.joins import small_side, small_texts
from courtlens.llm.words import ALPHANUMERIC, Words, blocks, find_words, sequence_hash, windows
from courtlens.session import checkpoint_dir

WINDOW = 13
HASHED_WORDS = 5


def winnow(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of each fingerprint: the least 5-word hash of every 13-word window."""
    starts, hashes = windows(words, HASHED_WORDS)
    owner, span = words.text_of()[starts], WINDOW - HASHED_WORDS + 1
    if len(hashes) < span:
        return owner[:0], hashes[:0]
    least, width = hashes, 1
    while width < span:
        step = min(width, span - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    whole = owner[: len(least)] == owner[span - 1 :]
    owner, least = owner[: len(least)][whole], least[whole]
    changed = np.ones(len(least), bool)
    changed[1:] = (least[1:] != least[:-1]) | (owner[1:] != owner[:-1])
    return owner[changed], least[changed]


def fingerprints(texts: DataFrame, id_name: str, short: list[int]) -> DataFrame:
    """Rows (``id_name``, mark) of all fingerprints of column ``text``.

    For each length in ``short``, every run of so many words is one as well.
    """

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, at = batch.column(0).to_numpy(zero_copy_only=False), 0
            for block in blocks(batch.column(1)):
                words = find_words(block, ALPHANUMERIC)
                found = [winnow(words)]
                for length in short:
                    starts, hashes = windows(words, length)
                    found.append((words.text_of()[starts], hashes + np.uint64(length)))
                owner, marks = (np.concatenate(x) for x in zip(*found, strict=True))
                yield pa.RecordBatch.from_arrays([pa.array(ids[at + owner]), pa.array(marks.view(np.int64))], [id_name, "mark"])
                at += len(block)

    return texts.select(id_name, "text").mapInArrow(pick, f"{id_name} long, mark long")


@F.arrow_udf(T.LongType())
def word_count(text: pa.Array) -> pa.Array:
    """Number of words of each text; 0 for null."""
    counts = [np.diff(find_words(block, ALPHANUMERIC).first) for block in blocks(text)]
    return pa.array(np.concatenate([np.zeros(0, np.int64), *counts]))


@F.arrow_udf(T.StructType().add("n_words", "long").add("n_hit", "long").add("items", T.ArrayType(T.StringType())))
def _extend(text: pa.Array, items: pa.Array) -> pa.Array:
    candidates, out = items.to_pylist(), []
    for block in blocks(text):
        words = find_words(block, ALPHANUMERIC)
        for k in range(len(block)):
            own = words.hashes[words.first[k] : words.first[k + 1]]
            near = candidates[len(out)] or []
            out.append({"n_words": len(own)} | (_matches(own, near) if near else {"n_hit": 0, "items": []}))
    return pa.array(out, pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string()))]))


def _matches(own: np.ndarray, items: list[dict]) -> dict:
    """Words of a document inside any occurrence of an item's windows, and the items that occur."""
    hit, found, runs = np.zeros(len(own) + 1, np.int64), set(), {}
    alone = lambda hashes: Words(hashes, np.array([0, len(hashes)]), hashes, hashes)
    texts = find_words(pa.array([x["text"] for x in items], pa.large_string()), ALPHANUMERIC)
    for k, item in enumerate(items):
        wanted = texts.hashes[texts.first[k] : texts.first[k + 1]]
        length = min(WINDOW, len(wanted))
        if length not in runs:
            runs[length] = windows(alone(own), length)
        starts, hashes = runs[length]
        places = starts[np.isin(hashes, windows(alone(wanted), length)[1])]
        if len(places):
            found.add(item["item_id"])
            np.add.at(hit, places, 1)
            np.add.at(hit, places + length, -1)
    return {"n_hit": int((np.cumsum(hit[:-1]) > 0).sum()), "items": sorted(found)}


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, out: str = "overlap") -> DataFrame:
    """``docs`` with a column ``out``: ``struct<n_words, n_hit, items>``.

    ``n_hit`` counts the words inside any occurrence of an item's window of 13
    words (or of a whole item that has fewer), ``items`` lists the ids of the
    items found, in order as strings.  Null texts have no words; items without
    id or words never occur; repeated rows of either side are judged alike.
    """
    checkpoint_dir(docs.sparkSession)
    items = (
        benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text")
        .where(F.col("item_id").isNotNull() & (word_count("text") > 0)).distinct()
        .withColumn("item_key", F.xxhash64("item_id", "text")).withColumn("size", word_count("text")).checkpoint()
    )
    short = sorted(row["size"] for row in items.where(F.col("size") < WINDOW).select("size").distinct().collect())
    whole = F.arrow_udf(_whole, "long")
    marks = fingerprints(items.where(F.col("size") >= WINDOW), "item_key", []).unionByName(
        items.where(F.col("size") < WINDOW).select("item_key", whole("text").alias("mark"))
    ).distinct().checkpoint()
    texts = docs.select(F.xxhash64("text").alias("text_key"), "text")
    pairs = (
        fingerprints(texts, "text_key", short).join(small_side(marks), "mark")
        .select("text_key", "item_key").distinct()
        .join(small_texts(items.select("item_key", "item_id", "text"), F.octet_length("text")), "item_key")
        .groupBy("text_key").agg(F.collect_list(F.struct("item_id", "text")).alias("_items"), F.sum(F.octet_length("text")).alias("_bytes")).checkpoint()
    )
    kept = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row")
    joined = docs.select(kept, F.xxhash64("text").alias("text_key")).join(small_texts(pairs, F.col("_bytes")), "text_key", "left")
    return joined.select("_row.*", _extend("_row.text", "_items").alias(out))


def _whole(text: pa.Array) -> pa.Array:
    """The fingerprint of an item shorter than a window."""
    out = []
    for block in blocks(text):
        words = find_words(block, ALPHANUMERIC)
        for a, b in zip(words.first, words.first[1:]):
            out.append((sequence_hash(words.hashes[a:b]) + np.uint64(b - a)).astype(np.int64))
    return pa.array(out, pa.int64())


def is_contaminated(n_hit, n_words):
    """A document counts as contaminated when at least a twentieth of its words are hit."""
    return (n_hit > 0) & (20 * n_hit >= n_words)
