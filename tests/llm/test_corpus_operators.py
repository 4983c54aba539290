"""Corpus operators against plain versions, on small tables with odd rows."""

import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from courtlens.llm import bpe_codec, joins, language_id, license_rules, license_scan, near_duplicates, queries, set_groups, token_counts, url_rules
from tests.llm import brute

WORDS = {
    "en": "the river and house of green stones where birds were seen by people from far away towns every spring".split(),
    "fr": "le fleuve et une maison avec des pierres vertes où les oiseaux étaient vus par des gens chaque été".split(),
}
# Made-up insults that mark toxic texts in these tests.
INSULTS = ["zorgling", "blathead"]


def sentence(rng, lang, size):
    return " ".join(rng.choice(WORDS[lang]) + rng.choice(["", "", "", "s", "en", "o", "ix"]) for _ in range(size))


def make_documents():
    """Invented documents: ordinary and toxic ones, copies, edited copies, benchmark passages and odd texts."""
    rng = random.Random(4)
    texts = [(sentence(rng, lang, rng.randint(20, 90)), lang) for lang in ("en", "fr") for _ in range(90)]
    toxic = []
    for k in range(0, 180, 6):
        words = texts[k][0].split()
        for at in range(0, len(words), 7):
            words[at] = rng.choice(INSULTS)
        texts[k] = (" ".join(words), texts[k][1])
        toxic.append(k)
    items = [(k, sentence(rng, "en", 30)) for k in range(4)] + [(4, "Seven words are too few for windows"), (5, None), (6, ""), (0, "other text under an id that repeats, in so many words as it takes")]
    long = sentence(rng, "en", 30_000)
    edited = texts[1][0].split()
    edited[-1] = "changed"
    texts += [
        (None, "en"), ("", "en"), (" \n\t ", None), ("Short", "en"), ("short", "fr"), ("?!", None), ("\x00\x1f", "en"), (long, "en"), (long + " end", "en"),
        (texts[1][0], "en"), (texts[1][0].upper(), "en"), (" ".join(edited), "en"), ("x " + items[0][1] + " y", "en"),
        (f"{sentence(rng, 'en', 400)} {items[1][1]}", "en"), (f"so: {items[4][1].upper()}!", "en"),
        ("Licensed under the GNU General Public License, version 2 or any later version. MIT License; CC BY cc-by", "en"),
        ("one line\none line\n\n\nother\none line\n", "en"), ("字" * 3000, None), ("a\xa0b é É <|endoftext|> 🙂 ##", None), ("same words same words same words " * 12, "en"),
    ]
    docs = [(k, text, lang, "source", "extra", 0.5) for k, (text, lang) in enumerate(texts)]
    labels = [(k, int(len((texts[k][0] or "").split()) > 5), int(k in toxic)) for k in range(180)] + [(3, None, None), (10_000, 1, 0)]
    return docs, labels, items


DOCUMENTS, LABELS, ITEMS = make_documents()
PAGES = [
    (1, "http://a.EXAMPLE.net/en/1"), (2, "https://example.net"), (3, "https://x.example.com/de/?q"), (4, "ftp://b.org/fr/#a"), (5, None), (6, "no url"),
    (7, "http://cheap-pills.example.org/x"), (8, "http://notexample.net/en/"), (9, "http://h/a://b/c"), (10, "http://"), (10, "http://net/"), (11, "http://a.net?x/y"),
]


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    """Tables with extra columns named like results."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(DOCUMENTS, "doc_id long, text string, lang string, source string, n_words string, score double").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(ITEMS, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([(*p, "rule") for p in PAGES], "page_id long, url string, rule string").write.parquet(f"{folder}/pages.parquet")
    return folder


@pytest.fixture(scope="module")
def empty(spark, root, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for name in ("documents", "labels", "benchmark", "pages"):
        spark.read.parquet(f"{root}/{name}.parquet").limit(0).write.parquet(f"{folder}/{name}.parquet")
    return folder


TEXTS = {row[0]: row[1] for row in DOCUMENTS}


def compare(rows, columns, expected):
    got = {row["doc_id"]: tuple(row[c] for c in columns) for row in rows}
    assert got == {key: expected(text) for key, text in TEXTS.items()}


def test_encoding_equals_the_library(spark, root):
    tokenizers = pytest.importorskip("tokenizers")
    library = tokenizers.Tokenizer.from_str(queries.vocabulary("byte_bpe_50k.json").decode())

    def expected(text):
        ids = library.encode(text or "", add_special_tokens=False).ids
        return len(ids), brute.digest(",".join(map(str, ids))), brute.digest(library.decode(ids, skip_special_tokens=False))

    compare(queries.encoded_documents(spark, root).collect(), ["n_tokens", "ids_sha256", "decoded_sha256"], expected)


def test_encoded_texts_go_out_block_by_block():
    texts = pa.array(["one river and one house " * 30_000] * 3 + [None, "end"])
    out = list(bpe_codec.round_trips(iter([texts, texts[:0]]), queries.vocabulary("byte_bpe_50k.json").decode()))
    assert [len(x) for x in out] == [1, 1, 3]
    assert pa.concat_arrays(out).field("decoded").to_pylist() == [t or "" for t in texts.to_pylist()]


def test_joins_of_tiny_chunks_are_repaired(monkeypatch):
    monkeypatch.setattr(bpe_codec, "MEAN_CHUNK", 16)
    monkeypatch.setattr(bpe_codec, "LEAST_CHUNK", 3)
    codec, rng = bpe_codec.Codec(queries.vocabulary("byte_bpe_50k.json").decode()), random.Random(2)
    parts = ["a", "the", "ing", " ", "  ", "\n", "é", "漢", "🙂", "12", "'s", "<|endoftext|>", "<|endof", "text|>", "\xa0", "....", "\r\n"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 60))).encode() for _ in range(3000)]
    for text, ids in zip(texts, codec.encode(texts), strict=True):
        assert ids.tolist() == codec.encode_plain(text).tolist()
        assert codec.decode(ids).encode() == text


def test_token_counts_equal_the_library(spark, root, monkeypatch):
    sentencepiece = pytest.importorskip("sentencepiece")
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    count = lambda text: len(library.encode(text or ""))
    compare(
        queries.counted_documents(spark, root).collect(), ["n_bytes", "n_tokens", "over_limit"],
        lambda text: (len((text or "").encode()), count(text), count(text) > 4096),
    )
    monkeypatch.setattr(token_counts, "CHUNK", 7)
    transducer, rng = token_counts.Transducer(token_counts.read_pieces(queries.vocabulary("piece_bpe_32k.model"))), random.Random(3)
    parts = ["a", "b", "the", "ing", " ", "  ", "\n", "é", "漢", "🙂", "▁", "12", "<s>", "<0x0A>", "\x00", "====", "    "]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 25)))
        assert token_counts.count_text(transducer, text) == count(text)


def test_license_mentions(spark, root):
    rows = queries.licensed_documents(spark, root).collect()
    compare(rows, ["n_words", "n_base", "first_word", "last_word", "base_labels"], brute.license_names)
    labels = {row["doc_id"]: row["labels"] for row in rows}
    assert labels[next(k for k, t in TEXTS.items() if t and t.startswith("Licensed"))] == "cc-by,gpl,gpl-2.0-or-later,mit"


def shortest_matches(pattern):
    """The shortest text for each way through a license pattern's alternatives."""
    pattern = re.sub(r"\.\{0,\d+\}\?", "x", pattern).replace(r"\S+", "x")
    pattern = re.sub(r"\[(.)[^]]*\]", r"\1", pattern)
    group = re.search(r"\(\?:([^()]*)\)(\??)", pattern)
    if not group:
        return [re.sub(r".\?", "", pattern)]
    ways = [""] if group[2] else group[1].split("|")
    return [text for way in ways for text in shortest_matches(pattern[: group.start()] + way + pattern[group.end() :])]


def test_every_license_rule_can_be_reached(spark):
    assert len(license_rules.RULES) > 200
    texts = [(pattern, text) for _, _, _, pattern in license_rules.RULES for text in shortest_matches(pattern)]
    assert all(re.fullmatch(pattern, text) for pattern, text in texts)
    found = license_scan.license_mentions(spark.createDataFrame([(text, text) for _, text in texts], "doc_id string, text string"))
    assert [row["doc_id"] for row in found.where("score = 0 or size(labels) = 0").collect()] == []


def test_near_duplicates_equal_all_pairs(spark, root):
    expected = brute.near_duplicates(TEXTS)
    rows = queries.near_duplicate_documents(spark, root).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == expected


def test_shared_counts_in_narrow_tables(monkeypatch):
    monkeypatch.setattr(near_duplicates, "CELLS", 60)
    rng = np.random.default_rng(5)
    left, right = ([np.unique(rng.integers(0, 90, rng.integers(1, 60))).astype(np.uint64) for _ in range(k)] for k in (7, 5))
    assert near_duplicates.shared_counts(left, right).tolist() == [[len(set(a) & set(b)) for b in right] for a in left]


@pytest.mark.parametrize("frequent, block", [(0, 500_000), (30, 500_000), (100_000, 1000)])
def test_edited_copies_of_one_original(spark, monkeypatch, frequent, block):
    monkeypatch.setattr(near_duplicates, "FREQUENT", frequent)
    monkeypatch.setattr(set_groups, "BLOCK", block)
    rng, words = random.Random(9), [f"w{k}" for k in range(60)]
    texts = {0: " ".join(words)}
    for key in range(1, 60):
        edited = list(words)
        for at in rng.sample(range(60), rng.randint(0, 3)):
            edited[at] = f"e{key}-{at}"
        texts[key] = " ".join(edited)
    rows = near_duplicates.near_duplicate_groups(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == brute.near_duplicates(texts)


def test_pages_of_one_template_do_not_link(spark):
    template = " ".join(f"t{k}" for k in range(604))
    texts = {page: template + "".join(f" p{page}-{k}" for k in range(400)) for page in range(20)}
    rows = near_duplicates.near_duplicate_groups(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == {page: (1000, page) for page in texts}


def test_perplexity_keeps_trusted_documents(spark, root):
    rows = {row["doc_id"]: row for row in queries.documents_by_perplexity(spark, root).collect()}
    assert sum(rows[key]["kept"] for key in range(180)) >= 170
    junk = next(key for key, text in TEXTS.items() if text and text.startswith("字"))
    assert not rows[junk]["kept"] and rows[180]["perplexity"] is None


def test_url_rules(spark, root):
    rows = queries.filtered_pages(spark, root).collect()
    expected = []
    for page, url in PAGES:
        host, path, rule, verdict = brute.url_rule(url, queries.URL_RULES)
        expected.append((page, host, path, rule, verdict or ("block" if "pills" in host else "allow")))
    assert sorted(map(tuple, rows), key=str) == sorted(expected, key=str)


def test_cascade_is_exact_over_its_universe(spark):
    keys = spark.range(20_000).select(F.xxhash64("id").alias("key"), (F.col("id") % 7 == 0).alias("listed")).cache()
    cascade = url_rules.build_cascade(keys.where("listed"), keys)
    table = keys.toArrow()
    assert (url_rules.in_cascade(cascade, table["key"].to_numpy()) == table["listed"].to_numpy()).all()
    assert len(cascade) > 1


def test_languages_of_held_out_texts(spark, root):
    rows = queries.document_languages(spark, root).collect()
    lang = {row[0]: row[2] for row in DOCUMENTS}
    held = [row for row in rows if row["held_out"] and row["doc_id"] < 180]
    assert sum(row["lang_pred"] == lang[row["doc_id"]] for row in held) >= 0.95 * len(held)
    for row in rows:
        assert (row["lang_pred"] == "und") == (not any(c.isalpha() for c in TEXTS[row["doc_id"]] or ""))


def test_nothing_to_learn_from():
    assert language_id.train([]).languages == []


def test_benchmark_overlap(spark, root):
    rows = queries.contaminated_documents(spark, root).collect()
    compare(rows, ["n_words", "n_hit", "n_items", "items_sha256", "contaminated"], lambda text: brute.overlap(text, ITEMS))
    assert sum(row["contaminated"] for row in rows) >= 3


def test_rule_counts(spark, root):
    rows = queries.documents_by_rules(spark, root).collect()
    compare(rows, ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"], brute.rule_counts)
    assert not any(row["kept"] and row["base_failed"] for row in rows)


def test_pipeline_drops_what_its_stages_reject(spark, root):
    docs = queries.read(spark, root, "documents")
    twice = docs.unionByName(docs.where("doc_id < 3"))
    kept = {row["doc_id"] for row in corpus_pipeline.keep_one_of_each_group(spark, twice, root).collect()}
    assert kept == {key for key, (_, group) in brute.near_duplicates(TEXTS).items() if key == group}
    clean = corpus_pipeline.drop_contaminated(spark, docs, root)
    assert clean.columns == docs.columns
    assert {row["doc_id"] for row in clean.collect()} == {key for key, text in TEXTS.items() if not brute.overlap(text, ITEMS)[4]}
    done = corpus_pipeline.run(spark, root)
    assert done.where("not exact").isEmpty() and 100 < done.count() < len(TEXTS)


def test_documents_without_an_id_of_their_own_stay(spark, root):
    rng = random.Random(12)
    first, second, third, fourth, fifth = (sentence(rng, "en", 40) for _ in range(5))
    rows = [
        (1, first), (2, first + " end"), (2, second), (3, third), (3, fourth), (3, fourth),
        (None, third + " end"), (None, fifth), (None, fifth + " end"), (None, "alone"), (4, " "), (5, " "),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(row) for row in corpus_pipeline.keep_one_of_each_group(spark, docs, root).collect()]
    without_id = {text for key, text in kept if key is None}
    assert sorted(row for row in kept if row[0]) == sorted([(1, first), (2, second), (3, third), (3, fourth), (4, " "), (5, " ")])
    assert len(kept) == 8 and "alone" in without_id and without_id & {fifth, fifth + " end"}


def test_unknown_languages_and_letter_junk_go(spark, root):
    rng = random.Random(8)
    german = "der Fluss und ein Haus mit grünen Steinen wo Vögel jeden Frühling von Leuten aus weit entfernten Städten gesehen wurden".split()
    # Made-up texts: one language that no document is labelled with, and random letters.
    strange = [" ".join(rng.choices(german, k=40)) for _ in range(20)]
    strange += [" ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(40)) for _ in range(20)]
    docs = queries.read(spark, root, "documents").select("doc_id", "text", "lang").where("doc_id < 180")
    more = spark.createDataFrame([(1000 + k, text, None) for k, text in enumerate(strange)], "doc_id long, text string, lang string")
    for known in (docs, docs.where("lang = 'en'")):
        kept = [row["doc_id"] for row in corpus_pipeline.keep_known_languages(spark, known.unionByName(more), root).collect()]
        assert max(kept) < 1000 and len(kept) >= 0.95 * known.count()


def test_language_sample_takes_pieces_of_long_texts(spark):
    # Invented text: numbers, so that every piece shows where it comes from.
    long = " ".join(map(str, range(100_000)))
    rows = [(1, long, "en"), (2, "short text", "en"), (3, None, "en"), (4, "no language", None)]
    sample = dict((text, lang) for text, lang in language_id.labelled_sample(spark.createDataFrame(rows, "doc_id long, text string, lang string")))
    pieces = next(text for text in sample if text != "short text")
    assert len(sample) == 2 and len(pieces) == language_id.PIECES * language_id.PIECE
    for k in range(language_id.PIECES):
        at = int(len(long) * k / language_id.PIECES)
        assert pieces[k * language_id.PIECE :][: language_id.PIECE] == long[at : at + language_id.PIECE]


def test_texts_are_sent_whole_only_within_a_size(spark):
    table = spark.createDataFrame([(1, "x" * 100), (2, None)], "k long, text string")
    for most, sent in ((100, True), (99, False)):
        side = joins.small_texts(table, F.octet_length("text"), most)
        assert ("broadcast" in side._jdf.queryExecution().logical().toString().lower()) == sent
