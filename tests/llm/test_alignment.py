"""Token alignment against all pairs of tokens, on small and odd texts."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from courtlens.llm import alignment, bpe_codec, queries
from tests.llm import brute

PARTS = [
    "a", "the ", "ing", " ", "  ", "\n", "é", "漢字", "🙂", "12", "'s", "<|endoftext|>", "<s>", "</s>", "<0x41>", "\xa0", "....", "\r\n", "unbelievable ", "\t", "​", "ﬁ",
]


def texts():
    rng = random.Random(3)
    made = ["".join(rng.choices(PARTS, k=rng.randint(1, 40))) for _ in range(150)]
    return dict(enumerate([*made, None, "", " ", "▁ is a space to one side only", made[0], made[0], "the " * 300]))


@pytest.fixture(scope="module")
def aligner():
    return alignment.Aligner(queries.vocabulary("byte_bpe_50k.json").decode(), queries.vocabulary("piece_bpe_32k.model"))


def test_alignment_equals_all_pairs(spark, tmp_path, aligner):
    tokenizers = pytest.importorskip("tokenizers")
    library = tokenizers.Tokenizer.from_str(queries.vocabulary("byte_bpe_50k.json").decode())
    library.encode_special_tokens = True
    rows = texts()
    spark.createDataFrame([(k, t, "x", 1) for k, t in rows.items()], "doc_id long, text string, block string, pair int").write.parquet(f"{tmp_path}/documents.parquet")
    got = {row[0]: tuple(row)[1:] for row in queries.aligned_documents(spark, str(tmp_path)).collect()}
    expected = brute.alignments(
        rows, lambda t: [(k, aligner.codec.bytes_of[k]) for k in library.encode(t, add_special_tokens=False).ids],
        lambda t: [(k, aligner.bytes_of[k]) for k in aligner.pieces.encode(t)],
    )
    assert got == expected
    assert [got[k][0] for k in (150, 151, 153)] == [0, 0, 0] and got[152][0] > 0


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert queries.aligned_documents(spark, str(tmp_path)).collect() == []


def test_stored_blocks_are_read_a_few_at_a_time(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(alignment, "scratch_path", lambda spark, name: f"{tmp_path}/{name}")
    # Each text is a block of its own.
    docs = spark.createDataFrame([(k, "the end " * 70_000) for k in range(6)], "doc_id long, text string").coalesce(1)
    found = alignment.aligned_documents(docs, queries.vocabulary("byte_bpe_50k.json").decode(), queries.vocabulary("piece_bpe_32k.model"))
    assert found.count() == 6
    files = [pq.ParquetFile(f).metadata for f in Path(tmp_path, "alignment").glob("*.parquet")]
    sizes = [f.row_group(k).num_rows for f in files for k in range(f.num_row_groups)]
    assert sum(sizes) == 6 and max(sizes) <= 4


def test_links_name_places_in_each_text(spark, aligner):
    rows = {k: t for k, t in texts().items() if k % 9 == 0}
    docs = spark.createDataFrame(list(rows.items()), "doc_id long, text string")
    column = alignment.token_links(docs["text"], queries.vocabulary("byte_bpe_50k.json").decode(), queries.vocabulary("piece_bpe_32k.model"))
    for key, links in docs.select("doc_id", column).collect():
        a, b = aligner.encode([rows[key] or ""])
        pairs = [(i, j) for i in range(len(a.ids)) for j in range(len(b.ids)) if a.start[i] < b.end[j] and b.start[j] < a.end[i]]
        assert [tuple(x) for x in links] == pairs


@pytest.mark.parametrize("blank", [" ", "\n", " \n　"])
@pytest.mark.parametrize("after", ["", "x", "<|endoftext|>", " x"])
def test_very_long_white_space_is_encoded_like_the_library_does(blank, after):
    tokenizers = pytest.importorskip("tokenizers")
    vocabulary = queries.vocabulary("byte_bpe_50k.json").decode()
    text = f"one{blank * (700_000 // len(blank))}{after}"
    assert bpe_codec.Codec(vocabulary).encode([text.encode()])[0].tolist() == tokenizers.Tokenizer.from_str(vocabulary).encode(text, add_special_tokens=False).ids
