"""Near duplicates by sketches against all pairs, with edited copies, small sets, large groups and odd texts."""

import random

import numpy as np
import pytest

from courtlens.llm import queries, set_groups
from courtlens.llm.sketch_duplicates import estimate, sketch, zeros_chance
from tests.llm import brute


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return words


def texts():
    """Invented texts: originals with copies of all degrees, a large group of edited copies, and odd ones."""
    rng = random.Random(5)
    out = [None, "", " \n", "one", "ONE", "one two", "a b c d e", "a b c d e f", "\x00 \xa0"]
    for size in (6, 9, 30, 120, 400):
        for _ in range(8):
            words = [f"w{rng.randrange(3000)}" for _ in range(size)]
            out += [" ".join(edited(rng, words, k)) for k in (0, 0, 1, 1, 2, 3)]
            out += [" ".join(words[: size - k]) for k in (1, 3)] + [" ".join(words).upper()]
    page = [f"p{k}" for k in range(200)]
    out += [" ".join(edited(rng, page, rng.randrange(6))) for _ in range(250)]
    rng.shuffle(out)
    return dict(enumerate(out, 10))


@pytest.mark.parametrize("block", [2000, 500_000])
def test_groups_equal_all_pairs(spark, tmp_path, monkeypatch, block):
    monkeypatch.setattr(set_groups, "BLOCK", block)
    rows = texts()
    spark.createDataFrame([(k, t, 1, "x") for k, t in rows.items()], "doc_id long, text string, set_id int, key string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {row[0]: tuple(row)[1:] for row in queries.sketched_duplicates(spark, str(tmp_path)).collect()}
    expected = brute.near_duplicates(rows, 85)
    assert got == {key: (size, group, key == group) for key, (size, group) in expected.items()}


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert queries.sketched_duplicates(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize("size", [7, 60, 2000])
def test_estimates_are_close_to_the_similarity(size):
    rng, errors = np.random.default_rng(size), []
    for _ in range(60):
        shared, own, other = (np.unique(rng.integers(0, 2**64, n, np.uint64)) for n in (size, size // 7, size // 7))
        a, b = np.union1d(shared, own), np.union1d(shared, other)
        chance = (zeros_chance(np.array([len(a)])) * zeros_chance(np.array([len(b)]))).sum() / 1024
        errors.append(estimate((sketch(a) == sketch(b)).mean(), chance) - size / (size + 2 * (size // 7)))
    assert abs(np.mean(errors)) < 0.03 and np.std(errors) < 0.06


def test_unrelated_sets_agree_by_chance_as_often_as_expected():
    rng = np.random.default_rng(1)
    sketches = np.array([sketch(np.sort(rng.integers(0, 2**64, 1000, np.uint64))) for _ in range(400)])
    share = np.mean([(sketches[k] == sketches[k + 1 :]).mean() for k in range(399)])
    chance = (zeros_chance(np.array([1000])) ** 2).sum() / 1024
    assert 0.6 < share / chance < 1.6


def test_sets_are_sent_only_to_blocks_that_may_link_with_them(spark):
    # Sets 10 and 11 are of one block; each shares a key with one set of another block.
    shared = {1: (10, 20), 2: (11, 30)}
    pivots = {10: 10, 11: 10, 20: 20, 30: 30}
    rows = spark.createDataFrame([(k, 2, pivots[s], s) for k, members in shared.items() for s in members], "key long, sets long, pivot long, set_id long")
    groups = spark.createDataFrame([(10, 5), (11, 5)], "set_id long, group long")
    sets = spark.createDataFrame([(s, bytearray(8)) for s in pivots], "set_id long, hashes binary")
    sizes = spark.createDataFrame([(s, 1) for s in pivots], "set_id long, n long")

    def received(names, groups, sets, left, right):
        return names, np.full(len(names), names.sum())

    found = set_groups.links_between_blocks(rows, groups, sets, sizes, received).collect()
    assert sorted((r.a, r.b) for r in found) == [(10, 30), (11, 41), (20, 30), (30, 41)]
