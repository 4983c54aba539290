"""Rule statistics of documents, and an isolation forest that finds odd ones.

Every text gets the statistics that quality rules look at.  An isolation forest
splits them at random; documents that few splits set apart are anomalous.  The
trees are grown on a bounded random sample of documents, all documents are
scored, and the threshold is set where labelled good documents are hardly ever
rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtlens.llm.joins import small_side
from courtlens.llm.words import NOT_SPACE, blocks, find_words, mixed, span_hashes, utf8, windows
from courtlens.session import checkpoint_dir

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_marks")
TREES = 128
ROWS_PER_TREE = 256
# Share of documents labelled as good that may be rejected, at most.
GOOD_REJECTED = 0.005

_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_CAPITAL = np.isin(np.arange(256), range(65, 91))
_MARK = np.isin(np.arange(256), [*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)])


@F.arrow_udf(T.StructType([T.StructField(name, T.LongType()) for name in COUNTS]))
def rule_counts(text: pa.Array) -> pa.Array:
    """Counts for quality rules, all 0 for null: words (runs without white space), their characters,
    symbols, lines with a word that repeat an earlier line, words in repeated 3-word windows, capitals
    A-Z and ASCII punctuation."""
    parts = [_counts(block) for block in blocks(text)]
    return pa.StructArray.from_arrays(
        [pa.array(np.concatenate([np.zeros(0, np.int64), *x])) for x in zip(*parts, strict=True)] or [pa.array([], pa.int64())] * len(COUNTS),
        list(COUNTS),
    )


def _per_text(places: np.ndarray, texts: int) -> np.ndarray:
    return np.bincount(places, minlength=texts).astype(np.int64)


def _counts(texts: pa.LargeStringArray) -> list[np.ndarray]:
    data, bounds = utf8(texts)
    words = find_words(texts, NOT_SPACE, fold=False)
    n = len(texts)
    owner = words.text_of()

    def total(chosen: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(chosen)])
        return sums[bounds[1:]] - sums[bounds[:-1]]

    # Lines that hold a word; a line ends at \n or with its text.
    breaks = np.append(np.flatnonzero(data == 10), len(data))
    starts = np.unique(np.concatenate([bounds[:-1], breaks[:-1] + 1]))
    starts = starts[starts < len(data)]
    ends = np.minimum(breaks[np.searchsorted(breaks, starts)], bounds[np.searchsorted(bounds, starts, side="right")])
    filled = np.searchsorted(words.start, starts) < np.searchsorted(words.start, ends)
    starts, ends = starts[filled], ends[filled]
    line_owner = np.searchsorted(bounds, starts, side="right") - 1
    lines = mixed(span_hashes(data, starts, ends, fold=False) + line_owner.astype(np.uint64))
    _, first = np.unique(lines, return_index=True)
    repeated = np.ones(len(lines), bool)
    repeated[first] = False

    at, runs = windows(words, 3)
    _, same, count = np.unique(mixed(runs + owner[at].astype(np.uint64)), return_inverse=True, return_counts=True)
    twice = at[count[same] > 1]
    covered = np.zeros(len(owner), bool)
    for k in range(3):
        covered[twice + k] = True
    return [
        np.diff(words.first).astype(np.int64), total(NOT_SPACE[data] & ((data & 0xC0) != 0x80)), total(_SYMBOL[data]),
        _per_text(line_owner[repeated], n), _per_text(owner[covered], n), total(_CAPITAL[data]), total(_MARK[data]),
    ]


def fails_rules(n_words, n_repeat_words):
    """The fixed rule: under 50 words, or over half of the words in repeated 3-word windows."""
    return (n_words < 50) | (100 * n_repeat_words > 50 * n_words)


def traits(table: pa.RecordBatch | pa.Table) -> np.ndarray:
    """What the forest sees: size and shares, one row for each document."""
    n_words, chars, symbols, lines, repeats, capitals, marks = (np.asarray(table[name], float) for name in COUNTS)
    words, chars = np.maximum(n_words, 1), np.maximum(chars, 1)
    return np.column_stack([np.log1p(n_words), chars / words, symbols / words, np.log1p(lines), repeats / words, capitals / chars, marks / chars])


class Forest:
    """Isolation trees, each as arrays over the nodes of a full binary tree."""

    def __init__(self, rows: np.ndarray, trees: int = TREES, rows_per_tree: int = ROWS_PER_TREE, seed: int = 5):
        rng = np.random.default_rng(seed)
        self.size = max(1, min(rows_per_tree, len(rows)))
        self.depth = max(1, int(np.ceil(np.log2(max(2, self.size)))))
        self.column = np.zeros((trees, 2**self.depth), np.int64)
        self.cut = np.full((trees, 2**self.depth), np.inf)
        self.length = np.zeros((trees, 2 ** (self.depth + 1)))
        for tree in range(trees):
            if len(rows):
                self._grow(tree, 1, 0, rows[rng.choice(len(rows), self.size, replace=False)], rng)

    def _grow(self, tree: int, node: int, depth: int, rows: np.ndarray, rng: np.random.Generator) -> None:
        spread = np.flatnonzero(np.ptp(rows, axis=0) > 0) if len(rows) > 1 else []
        if depth == self.depth or not len(spread):
            # A leaf: all nodes below, down to the last level, carry its path length.
            level = self.depth - depth
            self.length[tree, node << level : (node + 1) << level] = depth + _usual_path(len(rows))
            return
        column = int(rng.choice(spread))
        cut = rng.uniform(rows[:, column].min(), rows[:, column].max())
        self.column[tree, node], self.cut[tree, node] = column, cut
        left = rows[:, column] <= cut
        self._grow(tree, 2 * node, depth + 1, rows[left], rng)
        self._grow(tree, 2 * node + 1, depth + 1, rows[~left], rng)

    def anomaly(self, rows: np.ndarray) -> np.ndarray:
        """Between 0 and 1 for each row; higher for rows with shorter paths."""
        total = np.zeros(len(rows))
        for column, cut, length in zip(self.column, self.cut, self.length, strict=True):
            node = np.ones(len(rows), np.int64)
            for _ in range(self.depth):
                node = 2 * node + (rows[np.arange(len(rows)), column[node]] > cut[node])
            total += length[node]
        return 2.0 ** (-total / len(self.cut) / max(_usual_path(self.size), 1e-9))


def _usual_path(rows: int) -> float:
    """Mean path length of an unsuccessful search among so many rows."""
    return 0.0 if rows < 2 else 1.0 if rows == 2 else 2 * (np.log(rows - 1) + 0.5772156649) - 2 * (rows - 1) / rows


def judged_documents(docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000) -> DataFrame:
    """Per document: doc_id, the counts, ``base_failed``, ``anomaly`` and ``kept``.

    ``labels`` has doc_id and ``quality`` (1: good).  Without labelled good
    documents, or when the forest can't tell good from bad, only the fixed rule
    rejects.  ``sample_rows`` bounds the random sample the trees are grown on.
    """
    checkpoint_dir(docs.sparkSession)
    counts = docs.select("doc_id", rule_counts("text").alias("_c")).select("doc_id", "_c.*").checkpoint()
    sample = counts.orderBy(F.xxhash64("doc_id", "n_words")).limit(sample_rows).select(*COUNTS).toArrow()
    forest = Forest(traits(sample))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(forest.anomaly(traits(batch)))], [*batch.schema.names, "anomaly"])

    scored = counts.mapInArrow(score, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in counts.schema) + ", anomaly double").checkpoint()
    good = labels.where(F.col("quality") == 1).select("doc_id").distinct().checkpoint()
    limit = scored.join(small_side(good), "doc_id", "left_semi").where(~fails_rules(F.col("n_words"), F.col("n_repeat_words"))).agg(
        F.percentile_approx("anomaly", 1 - GOOD_REJECTED, 10_000)
    ).first()[0]
    failed = fails_rules(F.col("n_words"), F.col("n_repeat_words"))
    return scored.select(
        "*", failed.alias("base_failed"), (~failed & (F.col("anomaly") <= (2.0 if limit is None else limit))).alias("kept")
    )
