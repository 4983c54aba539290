"""Language identification with a small convolutional network over bytes.

Filters of several widths slide over fixed-length byte windows, each keeps its
strongest response (max pooling), and a softmax layer turns these into
languages.  The network is trained in numpy on a bounded, evenly drawn sample of
labelled texts; it is then applied to all windows of every text, and a text's
result is the mean over its windows, weighted by their length.

The network has to choose one of its languages for every text.  Whether a text is
in that language at all is judged by how usual its byte sequences are there.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtlens.llm.words import blocks, utf8

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
# Texts to learn from, for each language at most, and windows cut from each.
TEXTS_PER_LANGUAGE = 256
WINDOWS_PER_TEXT = 4
# A long text is learnt from so many pieces of so many characters each.
PIECES = 8
PIECE = 2048
EPOCHS = 12
WINDOWS_AT_A_TIME = 64
# Numbers for runs of three bytes; labelled texts of which one in HELD only sets the limit.
RUNS = 1 << 16
HELD = 4
# Added to every length, so that a few odd runs don't decide on a short text.
EXTRA_RUNS = 50
# Held-out texts of known languages that may fall below the limit.
LOST = 0.005

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class Network(NamedTuple):
    languages: list[str]
    filters: list[np.ndarray]  # for each width: (width, 256, FILTERS)
    output: np.ndarray  # (features + 1, languages), the last row being the bias

    def features(self, data: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Strongest response of each filter in each window, and where it was."""
        pooled, places = [], []
        for table in self.filters:
            span = data.shape[1] - len(table) + 1
            response = table[0][data[:, :span]]
            for k in range(1, len(table)):
                response += table[k][data[:, k : k + span]]
            places.append(response)
            pooled.append(response.max(axis=1))
        return np.maximum(np.concatenate(pooled, axis=1), 0), places

    def probabilities(self, data: np.ndarray) -> np.ndarray:
        return softmax(self.features(data)[0] @ self.output[:-1] + self.output[-1])


def softmax(scores: np.ndarray) -> np.ndarray:
    scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return scores / scores.sum(axis=1, keepdims=True)


def train(texts: list[tuple[str, str]], seed: int = 7) -> Network:
    """Fit the network on (text, language) pairs with Adam."""
    rng = np.random.default_rng(seed)
    languages = sorted({language for _, language in texts})
    rows, labels = [], []
    for text, language in sorted(texts):
        data = _LOWER[np.frombuffer(text.encode(), np.uint8)]
        for _ in range(WINDOWS_PER_TEXT if len(data) else 0):
            # Short cuts teach the network short texts, which end in zeros.
            size = int(rng.integers(8, WINDOW + 1))
            at = int(rng.integers(0, max(1, len(data) - size + 1)))
            row = np.zeros(WINDOW, np.uint8)
            cut = data[at : at + size]
            row[: len(cut)] = cut
            rows.append(row)
            labels.append(languages.index(language))
    filters = [rng.normal(0, 0.1, (width, 256, FILTERS)).astype(np.float32) for width in WIDTHS]
    output = rng.normal(0, 0.1, (len(WIDTHS) * FILTERS + 1, len(languages))).astype(np.float32)
    network = Network(languages, filters, output)
    if len(languages) < 2:
        return network
    data, wanted = np.array(rows), np.eye(len(languages), dtype=np.float32)[labels]
    weights = [*filters, output]
    slopes, squares, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    for epoch in range(EPOCHS):
        order = rng.permutation(len(data))
        for at in range(0, len(order), WINDOWS_AT_A_TIME):
            pick = order[at : at + WINDOWS_AT_A_TIME]
            step += 1
            pull = _gradients(network, data[pick], wanted[pick])
            rate = 0.01 * (1 - epoch / EPOCHS) * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
            for weight, slope, square, g in zip(weights, slopes, squares, pull, strict=True):
                slope += 0.1 * (g - slope)
                square += 0.001 * (g * g - square)
                weight -= rate * slope / (np.sqrt(square) + 1e-7)
    return network


def _gradients(network: Network, data: np.ndarray, wanted: np.ndarray) -> list[np.ndarray]:
    features, responses = network.features(data)
    error = (softmax(features @ network.output[:-1] + network.output[-1]) - wanted) / len(data)
    back = (error @ network.output[:-1].T) * (features > 0)
    out = []
    rows, columns = np.arange(len(data))[:, None], np.arange(FILTERS)
    for k, (table, response) in enumerate(zip(network.filters, responses, strict=True)):
        pull, place = np.zeros_like(table), response.argmax(axis=1)
        for offset in range(len(table)):
            np.add.at(pull[offset], (data[rows, place + offset], columns), back[:, k * FILTERS : (k + 1) * FILTERS])
        out.append(pull)
    return [*out, np.concatenate([features.T @ error, error.sum(axis=0, keepdims=True)])]


def labelled_sample(docs: DataFrame, per_language: int = TEXTS_PER_LANGUAGE) -> list[tuple[str, str]]:
    """At most ``per_language`` (text, language) pairs of each language, spread evenly by hash.

    The first pass reads ids and languages only and keeps one id for each slot
    of a language; the second fetches the texts of those, of long ones ``PIECES``
    pieces spread over the text.
    """
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(per_language))
    chosen = (
        docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
        .groupBy("lang", slot.alias("slot")).agg(F.min("doc_id").alias("doc_id"))
        .select("doc_id").distinct()
    )
    ids = [row.doc_id for row in chosen.collect()]
    rows = docs.where(F.col("doc_id").isin(ids) & F.col("lang").isNotNull() & F.col("text").isNotNull())
    size = F.length("text")
    pieces = [F.substr("text", (size * k / PIECES).cast("int") + 1, F.lit(PIECE)) for k in range(PIECES)]
    short = F.when(size <= PIECES * PIECE, F.col("text")).otherwise(F.concat(*pieces))
    return [(row.text, row.lang) for row in rows.select(short.alias("text"), "lang").distinct().collect()]


def language_of(text: Column, network: Network) -> Column:
    """Column ``struct<lang, score>``: the likeliest language and its mean probability.

    Null texts and texts without a letter are ``und`` with score 0, as is every
    text when there was no language to learn.
    """
    if not network.languages:
        return F.struct(F.lit("und").alias("lang"), F.lit(0.0).alias("score"))

    @F.arrow_udf("struct<lang: string, score: double>")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            means = [_mean_probabilities(network, block) for block in blocks(batch)]
            mean = np.concatenate(means) if means else np.zeros((0, len(network.languages)))
            names = pa.array(network.languages).take(pa.array(mean.argmax(axis=1)))
            yield pa.StructArray.from_arrays([names, pa.array(np.minimum(mean.max(axis=1, initial=0), 1.0))], ["lang", "score"])

    found = predict(text)
    return F.when(text.rlike(r"\p{L}"), found).otherwise(
        F.struct(F.lit("und").alias("lang"), F.lit(0.0).alias("score"))
    )


def _mean_probabilities(network: Network, texts: pa.LargeStringArray) -> np.ndarray:
    data, bounds = utf8(texts)
    sizes = np.diff(bounds)
    counts = np.maximum(1, -(-sizes // WINDOW))
    first = np.concatenate([[0], np.cumsum(counts)])
    owner = np.repeat(np.arange(len(texts)), counts)
    starts = bounds[owner] + (np.arange(first[-1]) - first[owner]) * WINDOW
    lengths = np.clip(bounds[owner + 1] - starts, 0, WINDOW)
    padded = np.concatenate([_LOWER[data], np.zeros(WINDOW, np.uint8)])
    total = np.empty((len(starts), len(network.languages)))
    for at in range(0, len(starts), WINDOWS_AT_A_TIME):
        some = slice(at, at + WINDOWS_AT_A_TIME)
        rows = padded[starts[some, None] + np.arange(WINDOW)]
        rows[np.arange(WINDOW) >= lengths[some, None]] = 0
        total[some] = network.probabilities(rows)
    weights = np.maximum(lengths, 1)[:, None]
    return np.add.reduceat(total * weights, first[:-1]) / np.add.reduceat(weights, first[:-1])


class Usage(NamedTuple):
    """How usual runs of three bytes are in each language, and the least value of texts in a known one."""

    languages: list[str]
    chances: np.ndarray  # (languages, RUNS): log-probabilities
    usual: np.ndarray  # for each language, their mean in its texts
    limit: float

    def weigh(self, texts: pa.LargeStringArray) -> np.ndarray:
        """For each text and language how far the text's mean log-probability is from the usual one."""
        runs, owner = byte_runs(texts)
        sizes = np.bincount(owner, minlength=len(texts))
        sums = [np.bincount(owner, chances[runs] - usual, len(texts)) for chances, usual in zip(self.chances, self.usual, strict=True)]
        return np.stack(sums, axis=1) / (sizes + EXTRA_RUNS)[:, None]


def byte_runs(texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
    """Number of each run of three bytes inside a text, and the text it is in."""
    data, bounds = utf8(texts)
    data, owner = _LOWER[data].astype(np.uint32), np.repeat(np.arange(len(texts)), np.diff(bounds))
    inside = owner[2:] == owner[:-2]
    codes = (data[:-2] << 16 | data[1:-1] << 8 | data[2:]) * np.uint32(0x9E3779B1) >> np.uint32(16)
    return codes[inside], owner[2:][inside]


def learn_usage(texts: list[tuple[str, str]]) -> Usage:
    """Fit on (text, language) pairs.

    The limit lies between held-out texts as their own language sees them and as
    the other languages do, to which they are texts of an unknown one.  A single
    language has their letters in random order for comparison.
    """
    texts = sorted(texts)
    languages = sorted({language for _, language in texts})
    chances, usual, held = [], [], []
    for language in languages:
        own = [text for text, of in texts if of == language]
        held.append(pa.array(own[::HELD], pa.large_string()))
        learnt = [text for k, text in enumerate(own) if k % HELD] or own
        counts = np.bincount(byte_runs(pa.array(learnt, pa.large_string()))[0], minlength=RUNS) + 0.1
        chances.append(np.log(counts / counts.sum()).astype(np.float32))
        runs = byte_runs(held[-1])[0]
        usual.append(float(chances[-1][runs].mean()) if len(runs) else 0.0)
    usage = Usage(languages, np.array(chances), np.array(usual), -np.inf)
    if not languages:
        return usage
    values = [usage.weigh(some) for some in held]
    known = np.quantile(np.concatenate([v[:, k] for k, v in enumerate(values)]), LOST)
    if len(languages) == 1:
        rng = random.Random(7)
        junk = ["".join(rng.sample(text, len(text))) for text in held[0].to_pylist()]
        strange = usage.weigh(pa.array(junk, pa.large_string()))
    else:
        strange = np.concatenate([np.delete(v, k, axis=1).max(axis=1) for k, v in enumerate(values)])
    return usage._replace(limit=float(min(known, (known + np.median(strange)) / 2)))


def reads_as_known(text: Column, network: Network, usage: Usage) -> Column:
    """Whether a text has letters and reads like the learnt language that the network names for it.

    One Python step does both, so that a task needs one worker process.
    """
    if not usage.languages:
        return F.lit(False)
    place = np.array([usage.languages.index(name) for name in network.languages])

    @F.arrow_udf("boolean")
    def judge(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            usual = [np.zeros(0, bool)]
            for block in blocks(batch):
                named = place[_mean_probabilities(network, block).argmax(axis=1)]
                usual.append(usage.weigh(block)[np.arange(len(block)), named] >= usage.limit)
            yield pa.array(np.concatenate(usual))

    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False)) & judge(text)
