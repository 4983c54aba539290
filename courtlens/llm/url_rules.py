"""Block and allow rules for urls, looked up in cascades of Bloom filters.

A cascade answers exactly whether a key of a known universe is listed.  Its first
filter holds the listed keys; the second the keys of the universe that the first
lets through wrongly; the third the listed keys that the second holds wrongly;
and so on until no mistake is left.  So pages are judged where they are, without
a join, by filters of about two bytes for each listed key.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtlens.llm.words import mixed
from courtlens.session import checkpoint_dir

BITS_PER_KEY = 12
HASHES = 6
# Listed keys whose filters the driver and every executor can surely hold (about 150 MB).
MOST_LISTED = 100_000_000

BLOCK, ALLOW, SUSPECT = "block", "allow", "suspect"


class Filter(NamedTuple):
    """Bloom filter: 64-bit words of bits; ``salt`` makes the filters of a cascade independent."""

    bits: np.ndarray
    salt: int

    def holds(self, keys: np.ndarray) -> np.ndarray:
        found = np.ones(len(keys), bool)
        for word, bit in places(keys, len(self.bits), self.salt):
            found &= (self.bits[word] & bit) != 0
        return found


def places(keys: np.ndarray, words: int, salt: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each hash function, the word and the bit in it of every key."""
    for k in range(HASHES):
        spot = mixed(keys.view(np.uint64) + np.uint64((salt * HASHES + k + 1) * 0x9E3779B97F4A7C15 % 2**64))
        yield ((spot >> np.uint64(6)) % np.uint64(words)).astype(np.int64), np.uint64(1) << (spot & np.uint64(63))


def in_cascade(cascade: list[Filter], keys: np.ndarray) -> np.ndarray:
    """Whether each key is listed; exact for keys of the cascade's universe."""
    listed, open_ = np.zeros(len(keys), bool), np.arange(len(keys))
    for depth, level in enumerate(cascade):
        held = level.holds(keys[open_])
        # The first filter that lacks a key decides; after the last one, what that one holds counts.
        listed[open_[~held]] = depth % 2 == 1
        open_ = open_[held]
        listed[open_] = depth % 2 == 0
    return listed


def build_filter(keys: DataFrame, count: int, salt: int) -> Filter:
    """Bloom filter of column ``key``; its bits are set and merged on the executors."""
    words = max(1, -(-count * BITS_PER_KEY // 64))

    def set_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.concatenate(x) for x in zip(*places(batch.column(0).to_numpy(zero_copy_only=False), words, salt), strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(found[0]), pa.array(found[1].view(np.int64))], ["word", "bits"])

    merged = keys.select("key").mapInArrow(set_bits, "word long, bits long").groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    bits = np.zeros(words, np.uint64)
    bits[merged["word"].to_numpy()] = merged["bits"].to_numpy().view(np.uint64)
    return Filter(bits, salt)


def build_cascade(listed: DataFrame, universe: DataFrame) -> list[Filter]:
    """Cascade that tells the keys in ``listed`` from all others in ``universe`` (columns ``key``)."""
    marked = (
        universe.select("key", F.lit(0).alias("listed")).unionByName(listed.select("key", F.lit(1).alias("listed")))
        .where("key is not null").groupBy("key").agg(F.max("listed").alias("listed")).checkpoint()
    )
    inside, outside = marked.where("listed = 1"), marked.where("listed = 0")
    cascade: list[Filter] = []
    while count := inside.count():
        if count > MOST_LISTED:
            raise ValueError(f"{count} listed keys are too many for filters on every executor")
        level = build_filter(inside, count, len(cascade))
        cascade.append(level)
        inside, outside = outside.where(_test("key", lambda keys, level=level: level.holds(keys))).checkpoint(), inside
    return cascade


def _test(column: str, test) -> Column:
    @F.arrow_udf("boolean")
    def passes(keys: pa.Array) -> pa.Array:
        return pa.array(test(keys.to_numpy(zero_copy_only=False)))

    return passes(column)


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_candidates(host: Column, path: Column, labels: int, folders: int) -> Column:
    """All rules that would fit a url, longest first, of at most so many host labels and path folders.

    A rule is a host and a path that ends in ``/``, as in ``example.org/en/``.
    """
    parts, steps = F.split(host, r"\.", -1), F.split(path, "/", -1)
    hosts = F.transform(
        F.sequence(F.lit(1), F.least(F.size(parts), F.lit(labels))), lambda k: F.array_join(F.slice(parts, -k, k), ".")
    )
    depth = F.least(F.size(steps) - 1, F.lit(folders))
    paths = F.when(depth > 0, F.transform(F.sequence(F.lit(1), F.greatest(depth, F.lit(1))), lambda k: F.concat(F.array_join(F.slice(steps, 1, k), "/"), F.lit("/"))))
    both = F.flatten(F.transform(hosts, lambda h: F.transform(F.coalesce(paths, F.array().cast("array<string>")), lambda p: F.concat(h, p))))
    longest_first = F.array_sort(F.transform(both, lambda rule: F.struct((-F.length(rule)).alias("size"), rule.alias("rule"))))
    return F.when(host != "", longest_first["rule"]).otherwise(F.array().cast("array<string>"))


def url_verdicts(pages: DataFrame, rules: list[tuple[str, str]], suspects: DataFrame) -> DataFrame:
    """Per page: page_id, host, path, ``rule`` (the longest that fits, or null) and ``verdict``.

    ``rules`` are pairs of verdict and rule; a rule holds for its host and all
    subdomains where the path starts with the rule's.  Where none fits, pages of
    hosts in ``suspects`` (column ``host``) are blocked and others allowed.  If
    a rule is both blocked and allowed, it allows.
    """
    checkpoint_dir(pages.sparkSession)
    spark = pages.sparkSession
    if wrong := [rule for _, rule in rules if "/" not in rule or not rule.endswith("/")]:
        raise ValueError(f"rules must be a host and a path that ends in a slash: {wrong}")
    labels = max([1, *(rule.split("/")[0].count(".") + 1 for _, rule in rules)])
    folders = max([1, *(rule.count("/") for _, rule in rules)])
    split = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    keyed = split.withColumn("fits", rule_candidates(F.col("host"), F.col("path"), labels, folders)).withColumn(
        "keys", F.transform("fits", lambda rule: F.xxhash64(rule))
    )
    universe = keyed.select(F.explode("keys").alias("key")).distinct().checkpoint()
    table = spark.createDataFrame(rules, "verdict string, rule string").withColumn("key", F.xxhash64("rule"))
    cascades = {
        verdict: build_cascade(table.where(F.col("verdict") == verdict), universe) for verdict in (BLOCK, ALLOW)
    }
    hosts = build_cascade(suspects.select(F.xxhash64("host").alias("key")), split.select(F.xxhash64("host").alias("key")))

    @F.arrow_udf("array<string>")
    def verdicts(keys: pa.Array) -> pa.Array:
        flat = keys.flatten().to_numpy(zero_copy_only=False)
        out = np.full(len(flat), None, object)
        for verdict, cascade in cascades.items():
            out[in_cascade(cascade, flat)] = verdict
        sizes = [0 if not x.is_valid else len(x) for x in keys]
        return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), pa.array(out, pa.string()))

    judged = keyed.withColumn("found", F.filter(F.arrays_zip("fits", verdicts("keys").alias("verdict")), lambda x: x["verdict"].isNotNull()))
    first = F.get("found", F.lit(0))
    suspect = _test("host_key", lambda keys: in_cascade(hosts, keys))
    return judged.withColumn("host_key", F.xxhash64("host")).select(
        "page_id", "host", "path", first["fits"].alias("rule"),
        F.coalesce(first["verdict"], F.when(suspect, BLOCK).otherwise(ALLOW)).alias("verdict"),
    )


# Words in host names that mark pages nobody wants to train on.
SUSPECT_WORDS = ("adult", "casino", "cheap", "escort", "gambling", "pills", "poker", "porn", "spam", "torrent", "viagra", "xxx")


def suspect_hosts(pages: DataFrame, words: tuple[str, ...] = SUSPECT_WORDS) -> DataFrame:
    """Distinct hosts of ``pages`` with one of ``words`` in a part of their name between dots and hyphens."""
    host = url_host(F.col("url"))
    return pages.select(host.alias("host")).where(F.arrays_overlap(F.split("host", "[.-]"), F.array(*map(F.lit, words)))).distinct()
