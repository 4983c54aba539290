"""Quality by perplexity under a language model of trusted text.

An interpolated modified Kneser-Ney model over symbols (letters, and classes of
other bytes) is trained on all trusted documents.  Its counts are sharded over
the cluster by symbol sequence and joined into one table of log-probabilities.
There are only ``SYMBOLS ** ORDER`` sequences, so the table keeps its size
however large the corpus is, and every document's perplexity is looked up where
its text is.  A document is kept if its perplexity is below a high quantile of
the trusted documents in its language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtlens.llm.joins import small_side
from courtlens.llm.words import blocks, utf8
from courtlens.session import checkpoint_dir

ORDER = 4
# Trusted documents of a language below its perplexity limit.
QUANTILE = 0.995

# White space, letters, digits, punctuation, other ASCII, then classes of the bytes of other characters.
SYMBOLS = 40
_SYMBOL = np.full(256, 29, np.int32)
_SYMBOL[[32, *range(9, 14)]] = 0
_SYMBOL[97:123] = _SYMBOL[65:91] = np.arange(1, 27)
_SYMBOL[48:58] = 27
_SYMBOL[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = 28
_SYMBOL[128:] = 30 + np.arange(128) % 10


def sequences(texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
    """Number of each symbol's sequence (it and the ``ORDER - 1`` before it), and where texts begin.

    Before a text stands white space.
    """
    data, bounds = utf8(texts)
    symbols = _SYMBOL[data]
    codes, place = symbols.copy(), np.arange(len(data)) - np.repeat(bounds[:-1], np.diff(bounds))
    for back in range(1, ORDER):
        before = np.concatenate([np.zeros(min(back, len(data)), np.int32), symbols[:-back]])
        codes += np.where(place >= back, before, 0) * SYMBOLS**back
    return codes, bounds


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(SYMBOLS**ORDER, np.int64)
    for batch in batches:
        for block in blocks(batch.column(0)):
            codes, count = np.unique(sequences(block)[0], return_counts=True)
            total[codes] += count
    codes = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(codes), pa.array(total[codes])], ["sequence", "uses"])


def log_probabilities(codes: np.ndarray, uses: np.ndarray) -> np.ndarray:
    """Natural log-probability of the last symbol of every sequence, given those before it."""
    counts = np.zeros(SYMBOLS**ORDER)
    counts[codes] = uses
    levels = [counts.reshape(-1, SYMBOLS)]
    for _ in range(ORDER - 1):
        # Shorter sequences count by how many different symbols stand before them.
        levels.append((levels[-1] > 0).reshape(SYMBOLS, -1).sum(axis=0).reshape(-1, SYMBOLS).astype(float))
    chance = np.full((1, SYMBOLS), 1 / SYMBOLS)
    for level in reversed(levels):
        once, twice, thrice, more = ((level == k).sum() for k in (1, 2, 3, 4))
        base = once / (once + 2 * twice) if once else 0.5
        steps = [1 - 2 * base * twice / max(once, 1), 2 - 3 * base * thrice / max(twice, 1), 3 - 4 * base * more / max(thrice, 1)]
        cut = np.array([0, *np.clip(steps, 0.1, [0.9, 1.8, 2.7])])[np.minimum(level, 3).astype(int)]
        lower = np.tile(chance.reshape(-1, SYMBOLS), (len(level) // len(chance), 1))
        total = level.sum(axis=1, keepdims=True)
        chance = np.where(total > 0, (level - cut + cut.sum(axis=1, keepdims=True) * lower) / np.maximum(total, 1), lower)
    return np.log(chance.ravel()).astype(np.float32)


def train(trusted: DataFrame) -> np.ndarray:
    """Table of log-probabilities from column ``text`` of all trusted documents."""
    counts = trusted.select("text").mapInArrow(_count, "sequence long, uses long").groupBy("sequence").agg(F.sum("uses").alias("uses"))
    found = counts.toArrow()
    return log_probabilities(found["sequence"].to_numpy(), found["uses"].to_numpy())


def perplexity(text: Column | str, table: np.ndarray) -> Column:
    """Perplexity per symbol of each whole text; null for null and empty texts."""

    @F.arrow_udf("double")
    def look_up(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            out = []
            for block in blocks(batch):
                codes, bounds = sequences(block)
                sums = np.concatenate([[0.0], np.cumsum(table[codes], dtype=float)])
                sizes = np.diff(bounds)
                mean = (sums[bounds[1:]] - sums[bounds[:-1]]) / np.maximum(sizes, 1)
                out.append(pa.array(np.exp(-mean), mask=sizes == 0))
            yield pa.concat_arrays(out) if out else pa.array([], pa.float64())

    return look_up(text)


def perplexity_verdicts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document: doc_id, lang, perplexity, the language's ``limit`` and ``kept``.

    Trusted are documents with ``quality`` 1 in ``labels`` (doc_id, quality).
    Null languages form one of their own.  Null and empty texts are not kept; a
    language without trusted documents has the limit of all of them together,
    and without any trusted document all other texts are kept.
    """
    checkpoint_dir(docs.sparkSession)
    docs = docs.select("doc_id", "text", "lang")
    good = small_side(labels.where(F.col("quality") == 1).select("doc_id").distinct().checkpoint())
    table = train(docs.join(good, "doc_id", "left_semi"))
    scored = docs.select("doc_id", "lang", perplexity("text", table).alias("perplexity")).checkpoint()
    trusted = scored.join(good, "doc_id", "left_semi").where("perplexity is not null")
    quantile = F.percentile_approx("perplexity", QUANTILE, 10_000)
    limits = trusted.groupBy("lang").agg(quantile.alias("own")).withColumnRenamed("lang", "of")
    overall = trusted.agg(quantile).first()[0]
    limit = F.coalesce("own", F.lit(overall).cast("double"), F.lit(float("inf")))
    return scored.join(limits, F.col("lang").eqNullSafe(F.col("of")), "left").select(
        "doc_id", "lang", "perplexity", limit.alias("limit"), F.coalesce(F.col("perplexity") <= limit, F.lit(False)).alias("kept")
    )
