"""Alignment of two tokenizers: which tokens of one cover the same bytes as which of the other.

Both read the text after one added space.  Tokens are placed by their bytes; for
each token's start, ``merge_asof`` finds the other side's token that covers it.  Of
two tokens that overlap the later one starts inside the other, so both directions
together give all overlaps (links).  Where tokens of both sides end alike, the text
can be cut into groups that mean the same on either side.

How often a pair of token ids is linked is counted over all documents.  Links are
kept by blocks of texts: what a block sends to the count and gets back is one row
for each pair of ids in it, however often its texts hold the pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtlens.llm.bpe_codec import codec_of
from courtlens.llm.words import blocks
from courtlens.session import scratch_path


class Tokens(NamedTuple):
    """Tokens of a block of texts: id, number of the text, and bytes from the block's start on."""

    ids: np.ndarray
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray


def placed(ids: list[np.ndarray], lengths: np.ndarray) -> Tokens:
    flat = np.concatenate([np.zeros(0, np.int64), *ids])
    end = np.cumsum(lengths[flat])
    return Tokens(flat, np.repeat(np.arange(len(ids)), [len(x) for x in ids]), end - lengths[flat], end)


class Links(NamedTuple):
    """Overlapping tokens as places in both sides, and each token's group."""

    a: np.ndarray
    b: np.ndarray
    group_a: np.ndarray
    group_b: np.ndarray


def covering(tokens: Tokens, others: Tokens) -> np.ndarray:
    """For each token the place of the other side's token, in the same text, that covers its start."""
    left, right = (pd.DataFrame({"start": t.start, "text": t.text}) for t in (tokens, others))
    right["place"] = np.arange(len(right))
    return pd.merge_asof(left, right, on="start", by="text")["place"].to_numpy(np.int64)


def align(a: Tokens, b: Tokens) -> Links:
    """All overlaps between tokens of the same texts, each once, and the groups between common ends."""
    over_a, over_b = covering(a, b), covering(b, a)
    later = a.start[over_b] != b.start
    ends = np.intersect1d(a.end, b.end, assume_unique=True)
    return Links(
        np.concatenate([np.arange(len(a.ids)), over_b[later]]), np.concatenate([over_a, np.flatnonzero(later)]),
        np.searchsorted(ends, a.end), np.searchsorted(ends, b.end),
    )


class Aligner:
    """A byte-level BPE vocabulary (its JSON) and a sentencepiece model that adds a leading space."""

    def __init__(self, vocabulary: str, model: bytes):
        import sentencepiece

        self.codec = codec_of(vocabulary)
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = self.pieces.get_piece_size()
        names = [self.pieces.id_to_piece(k) for k in range(size)]
        self.bytes_of = [
            bytes([int(name[3:5], 16)]) if self.pieces.is_byte(k) else name.replace("▁", " ").encode() for k, name in enumerate(names)
        ]
        self.lengths = np.array([len(x) for x in self.bytes_of])

    def encode(self, texts: list[str]) -> tuple[Tokens, Tokens]:
        """Tokens of both sides; none for empty texts and those that either side doesn't give back byte by byte."""
        sides = [], []
        for text, pieces in zip(texts, self.pieces.encode(texts, num_threads=1), strict=True):
            whole = f" {text}".encode()
            ids = self.codec.encode_plain(whole, special=False) if text else []
            same = b"".join(map(self.bytes_of.__getitem__, pieces)) == whole == b"".join(map(self.codec.bytes_of.__getitem__, ids))
            for side, found in zip(sides, (ids, pieces), strict=True):
                side.append(np.array(found if same else [], np.int64))
        return placed(sides[0], self.codec.lengths), placed(sides[1], self.lengths)


_aligners: dict[tuple, Aligner] = {}


def aligner_of(vocabulary: str, model: bytes) -> Aligner:
    """The worker process's one aligner for two vocabularies."""
    key = hash(vocabulary), hash(model)
    if key not in _aligners:
        _aligners.clear()
        _aligners[key] = Aligner(vocabulary, model)
    return _aligners[key]


def group_texts(a: Tokens, b: Tokens, links: Links, texts: int) -> list[bytes]:
    """Each text's groups, as ``a1,a2|b1;a3|b2,b3``: ids of both sides in order."""
    side = np.concatenate([2 * links.group_a, 2 * links.group_b + 1])
    order = np.argsort(side, kind="stable")
    side, ids, text = side[order], np.concatenate([a.ids, b.ids])[order], np.concatenate([a.text, b.text])[order]
    if not len(ids):
        return [b""] * texts
    step = np.where(side[1:] == side[:-1], 0, np.where(side[1:] // 2 == side[:-1] // 2, 1, 2))
    marks = pa.array([",", "|", ";", ""]).take(pa.array(np.append(np.where(text[1:] == text[:-1], step, 3), 3)))
    parts = pc.binary_join_element_wise(pa.array(ids).cast(pa.string()), marks, "").cast(pa.large_binary())
    data, ends = parts.buffers()[2].to_pybytes(), np.frombuffer(parts.buffers()[1], np.int64)
    bounds = ends[np.searchsorted(text, np.arange(texts + 1))]
    return [data[x:y] for x, y in zip(bounds, bounds[1:])]


def per_text(values: np.ndarray, text: np.ndarray, texts: int) -> np.ndarray:
    """Sum of whole numbers for each text; ``text`` ascends."""
    sums = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return np.diff(sums[np.searchsorted(text, np.arange(texts + 1))])


# A block of texts: what is known of each, its pairs of ids with the number of texts that hold them, and
# for each text and pair how many links they have.
TEXT_COLUMNS = {"doc_id": "long", "n_a": "long", "n_b": "long", "n_groups": "long", "n_links": "long", "groups_sha256": "string"}
BLOCK = (
    f"texts array<struct<{', '.join(f'{k}: {v}' for k, v in TEXT_COLUMNS.items())}>>, "
    "pairs array<struct<a: int, b: int, held: int>>, text array<int>, pair array<int>, links array<int>"
)
# Blocks in a row group of the stored table.  Rows are megabytes large, and a reader unpacks up to a whole group at once.
GROUP_BLOCKS = 4


def aligned_block(aligner: Aligner, ids: list, texts: list[str]) -> dict:
    a, b = aligner.encode(texts)
    links, size = align(a, b), len(texts)
    groups = group_texts(a, b, links, size)
    n_a, n_b = np.bincount(a.text, minlength=size), np.bincount(b.text, minlength=size)
    firsts = np.flatnonzero(np.diff(links.group_a, prepend=-1))
    n_groups, n_links = np.bincount(a.text[firsts], minlength=size), np.bincount(a.text[links.a], minlength=size)
    width = len(aligner.lengths)
    # One number for text and pair of ids; there are fewer than 2**32 pairs, and a block has far fewer than 2**31 texts.
    coded, times = np.unique((a.text[links.a] << 32) + a.ids[links.a] * width + b.ids[links.b], return_counts=True)
    pairs, pair, held = np.unique(coded & 0xFFFFFFFF, return_inverse=True, return_counts=True)
    return {
        "texts": [
            dict(zip(TEXT_COLUMNS, (*row, sha256(g).hexdigest() if g else ""), strict=True))
            for g, *row in zip(groups, ids, *(x.tolist() for x in (n_a, n_b, n_groups, n_links)), strict=True)
        ],
        "pairs": pa.StructArray.from_arrays([pa.array(x, pa.int32()) for x in (pairs // width, pairs % width, held)], ["a", "b", "held"]),
        "text": coded >> 32, "pair": pair, "links": times,
    }


def aligned_blocks(docs: DataFrame, vocabulary: str, model: bytes) -> DataFrame:
    """One row ``BLOCK`` for each block of texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = aligner_of(vocabulary, model)
        for batch in batches:
            at = 0
            for block in blocks(batch.column("text")):
                row = aligned_block(aligner, batch.column("doc_id")[at : at + len(block)].to_pylist(), block.to_pylist())
                at += len(block)
                kinds = {"texts": pa.struct([(k, pa.int64() if v == "long" else pa.string()) for k, v in TEXT_COLUMNS.items()])}
                columns = [_one_list(values, kinds.get(name, pa.int32())) for name, values in row.items()]
                yield pa.RecordBatch.from_arrays(columns, list(row))

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, BLOCK)


def _one_list(values, kind: pa.DataType) -> pa.ListArray:
    items = values if isinstance(values, pa.Array) else pa.array(values, kind)
    return pa.ListArray.from_arrays(pa.array([0, len(items)], pa.int32()), items)


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of texts with the sums over their links."""
    for batch in batches:
        for k in range(len(batch)):
            texts, text, pair, links, weights = (batch.column(c)[k].values for c in ("texts", "text", "pair", "links", "weights"))
            text, pair, links = (x.to_numpy(zero_copy_only=False).astype(np.int64) for x in (text, pair, links))
            count, best = (weights.field(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("count", "best")) if weights else (np.zeros(0, np.int64),) * 2
            sums = [pa.array(per_text(links * of[pair], text, len(texts))) for of in (best, count)]
            yield pa.RecordBatch.from_arrays([*texts.flatten(), *sums], [*TEXT_COLUMNS, "n_best", "count_sum"])


def aligned_documents(docs: DataFrame, vocabulary: str, model: bytes) -> DataFrame:
    """Per document: doc_id, n_a, n_b, n_groups, n_links, groups_sha256, n_best and count_sum.

    ``count_sum`` adds up, over a document's links, how many documents hold the
    link's pair of ids; ``n_best`` counts links whose pair is held most often of
    all with the same first id, ties included.  Null and empty texts, and texts
    that a tokenizer changes, have no tokens: zeros and an empty string.  Rows
    that repeat a doc_id count as documents of their own.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "alignment")
    aligned_blocks(docs, vocabulary, model).withColumn("block", F.monotonically_increasing_id()).write.option("parquet.block.row.count.limit", GROUP_BLOCKS).parquet(path)
    stored = spark.read.parquet(path)
    listed = stored.select("block", F.posexplode("pairs").alias("place", "p")).select("block", "place", "p.*")
    counts = listed.groupBy("a", "b").agg(F.sum("held").alias("count")).checkpoint()
    most = counts.groupBy("a").agg(F.max("count").alias("most"))
    rated = counts.join(most, "a").select("a", "b", "count", (F.col("count") == F.col("most")).cast("int").alias("best"))
    weights = listed.join(rated, ["a", "b"]).groupBy("block").agg(F.array_sort(F.collect_list(F.struct("place", "count", "best"))).alias("weights"))
    columns = ", ".join(f"{k} {v}" for k, v in TEXT_COLUMNS.items())
    return stored.drop("pairs").join(weights, "block", "left").mapInArrow(_summed, f"{columns}, n_best long, count_sum long")


def token_links(text: Column, vocabulary: str, model: bytes) -> Column:
    """Column ``array<struct<a, b>>``: overlapping tokens of each text, as places in its tokens on both sides, in order."""

    @F.arrow_udf("array<struct<a: int, b: int>>")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        aligner = aligner_of(vocabulary, model)
        for batch in batches:
            out = []
            for block in blocks(batch):
                a, b = aligner.encode(block.to_pylist())
                links = align(a, b)
                order = np.lexsort([links.b, links.a])
                first, second, text = links.a[order], links.b[order], a.text[links.a[order]]
                starts = [np.searchsorted(side.text, np.arange(len(block))) for side in (a, b)]
                rows = pa.StructArray.from_arrays(
                    [pa.array(x - at[text], pa.int32()) for x, at in zip((first, second), starts, strict=True)], ["a", "b"]
                )
                out.append(pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(len(block) + 1)), pa.int32()), rows))
            yield pa.concat_arrays(out) if out else pa.array([], pa.list_(pa.struct([("a", pa.int32()), ("b", pa.int32())])))

    return run(text)
