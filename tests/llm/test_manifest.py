"""The Merkle manifest against a plain tree, for small and large trees and odd rows."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from courtlens.llm import manifest, queries
from tests.llm import brute


def documents():
    """Invented rows: one source with several blocks, small ones, a lone row, odd texts and a null source."""
    rng = random.Random(7)
    sizes = {"large": 700, "edge": 256, "more": 257, "run": 16, "next": 17, "one": 1, None: 3, "É": 2, "": 1}
    keys = rng.sample(range(-50, 100_000), sum(sizes.values()))
    sources = [source for source, size in sizes.items() for _ in range(size)]
    texts = [None, "", "Text A-Z", "É und Ü", "x" * 50_000, "\x00 line\n", "same", "SAME"]
    return [
        (key, source, rng.choice(["en", None]), rng.choice([None, 5]), rng.choice(texts), "extra") for key, source in zip(keys, sources, strict=True)
    ]


ROWS = documents()
SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, digest string"


def test_proofs_equal_those_of_a_plain_tree(spark, tmp_path):
    spark.createDataFrame(ROWS, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    got = {row[0]: tuple(row)[1:] for row in queries.proven_documents(spark, str(tmp_path)).collect()}
    assert got == brute.proofs([row[:5] for row in ROWS])
    for key, row in got.items():
        text = next(r[4] for r in ROWS if r[0] == key) or ""
        assert row[-1] == (zlib.crc32(str(key).encode()) % 5 != 0 or text == text.translate(brute.LOWER))


def test_empty_table_and_repeated_rows(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/empty/documents.parquet")
    assert queries.proven_documents(spark, f"{tmp_path}/empty").collect() == []
    rows = [(None, None, None, None, None, "x")] * 20 + [(4, "a", "en", 1, "b", "x")] * 3
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/same/documents.parquet")
    got = queries.proven_documents(spark, f"{tmp_path}/same").collect()
    assert len(got) == 23 and all(row["verified"] for row in got)


@pytest.mark.parametrize("rows", [1, 2, 16, 17, 255, 256, 257, 273, 5000])
def test_nodes_are_numbered_in_the_order_of_completion(rows):
    """A plain walk through the tree completes nodes in the order that the formula gives."""
    levels = next(k for k in range(9) if rows <= 16**k)
    walked = []

    def walk(level, node):
        for child in range(16 * node, 16 * node + 16):
            if level and child * 16 ** (level - 1) < rows:
                walk(level - 1, child)
        walked.append((level, node))

    walk(levels, 0)
    found = {(level, node): at for level in range(levels + 1) for node, at in enumerate(manifest.completed(level, manifest.ends(level, rows)).tolist())}
    assert [found[x] for x in walked] == list(range(len(walked)))


def test_single_proof_by_positions_in_the_log(spark):
    """One row's proof, read from the stored log by the positions of its siblings alone."""
    leaves = [brute.digest(str(k)) for k in range(5000)]
    rows = spark.createDataFrame([("t", k, d) for k, d in enumerate(leaves)] + [("u", 0, leaves[0])], "tree string, name long, digest string")
    rounds = manifest.build(rows)
    log = {(r["tree"], r["position"]): r["digest"] for r in manifest.log_entries(rounds).collect()}
    positions = sorted(at for tree, at in log if tree == "t")
    assert positions == list(range(len(positions)))
    roots = {r["tree"]: r["digest"] for r in manifest.roots(rounds).collect()}
    assert roots["u"] == leaves[0] == log["u", 0]
    for place in (0, 255, 256, 4095, 4096, 4999):
        path = ["".join(log["t", at] for at in side) for pair in manifest.sibling_positions(place, 5000) for side in pair]
        assert manifest.fold(leaves[place], path) == roots["t"]


def test_row_digest_tells_null_from_its_sign(spark):
    found = spark.createDataFrame([(None,), ("-",), ("",)], "x string").select(manifest.row_digest(F.col("x"))).collect()
    assert [row[0] for row in found] == [brute.digest("-"), brute.digest("1:-"), brute.digest("0:")]
    assert np.array_equal(manifest.ends(1, 17), [16, 17])
