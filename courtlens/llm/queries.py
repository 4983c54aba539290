"""Each operator over whole tables.

All take ``(spark, root)``, where ``root`` holds ``<table>.parquet``, and return
one row for each row of their table.  Vocabulary files are found in the folder
that the environment variable TOKENIZER_DIR names on the driver.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtlens.llm import (
    alignment, bpe_codec, decontamination, language_id, license_scan, manifest, near_duplicates, perplexity, quality_rules, sketch_duplicates, token_counts,
    url_rules,
)


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def vocabulary(name: str, folder: str | None = None) -> bytes:
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()


def remainder(divisor: int) -> Column:
    """crc32 of the doc_id as text, modulo ``divisor``: the fold a document belongs to."""
    return F.crc32(F.col("doc_id").cast("string")) % divisor


def joined(items: Column) -> Column:
    return F.concat_ws(",", items)


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Byte-level BPE of every document: number of tokens, and digests of the ids and of the decoded text."""
    return encoding_digests(read(spark, root, "documents"), vocabulary("byte_bpe_50k.json").decode())


def encoding_digests(docs: DataFrame, rules: str) -> DataFrame:
    coded = docs.select("doc_id", bpe_codec.bpe_round_trip(F.col("text"), rules).alias("coded")).select("doc_id", "coded.*")
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(joined(F.col("ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def licensed_documents(spark: SparkSession, root: str) -> DataFrame:
    """License names and notices of every document."""
    found = license_scan.license_mentions(read(spark, root, "documents"))
    names = F.array_distinct("places.label")
    return found.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min("places.start").cast("long").alias("first_word"), F.array_max("places.start").cast("long").alias("last_word"),
        joined(F.array_sort(names)).alias("base_labels"), joined(F.array_sort(F.array_union(names, "labels"))).alias("labels"), "score",
    )


def counted_documents(spark: SparkSession, root: str, limit: int = 4096) -> DataFrame:
    """Size of every document in bytes and in tokens, and whether it has more than ``limit`` tokens."""
    tokens = token_counts.token_count(F.col("text"), vocabulary("piece_bpe_32k.model"))
    counted = read(spark, root, "documents").select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), tokens.alias("n_tokens")
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Group of near duplicates of every document."""
    return near_duplicates.near_duplicate_groups(read(spark, root, "documents"))


def documents_by_perplexity(spark: SparkSession, root: str) -> DataFrame:
    """Perplexity of every document under a model of documents labelled as good, and whether it is kept."""
    return perplexity.perplexity_verdicts(read(spark, root, "documents"), read(spark, root, "labels"))


# Rules for whole domains and for language folders in them.
URL_RULES = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/")]


def filtered_pages(spark: SparkSession, root: str) -> DataFrame:
    """Rule and verdict for the url of every page."""
    pages = read(spark, root, "pages")
    return url_rules.url_verdicts(pages, URL_RULES, url_rules.suspect_hosts(pages))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learnt from those outside the held-out fold."""
    docs, held = read(spark, root, "documents"), remainder(4) == 2
    network = language_id.train(language_id.labelled_sample(docs.where(~held)))
    found = docs.select("doc_id", held.alias("held_out"), language_id.language_of(F.col("text"), network).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages in every document."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    found = decontamination.benchmark_overlap(docs, read(spark, root, "benchmark")).select("doc_id", "overlap.*")
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(joined(F.col("items")).cast("binary"), 256).alias("items_sha256"),
        decontamination.is_contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"),
    )


def documents_by_rules(spark: SparkSession, root: str) -> DataFrame:
    """Rule statistics of every document, and whether rules and the isolation forest keep it."""
    judged = quality_rules.judged_documents(read(spark, root, "documents"), read(spark, root, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "anomaly")


# A-Z and a-z: what the manifest query changes in some texts to show that proofs notice it.
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def proven_documents(spark: SparkSession, root: str) -> DataFrame:
    """Merkle proof of every document; those of one fold in five are presented in small letters and so fail."""
    docs = read(spark, root, "documents")
    columns = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    small = F.translate("text", CAPITALS, SMALL)
    original = manifest.row_digest(*columns, F.col("text"))
    presented = F.when(remainder(5) == 0, manifest.row_digest(*columns, small)).otherwise(original)
    rows = docs.select(manifest.tree_name(F.col("source")).alias("tree"), F.col("doc_id").alias("name"), original.alias("digest"), presented.alias("presented"))
    return manifest.proven_rows(rows).select(
        F.col("name").alias("doc_id"), F.col("digest").alias("leaf"), "subroot", "root", "proof_sha256", "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )


def aligned_documents(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of a byte-level and of a piece vocabulary overlap in every document."""
    found = alignment.aligned_documents(read(spark, root, "documents"), vocabulary("byte_bpe_50k.json").decode(), vocabulary("piece_bpe_32k.model"))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def sketched_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Group of close copies of every document, and whether it is the one to keep."""
    found = sketch_duplicates.near_duplicate_groups(read(spark, root, "documents"))
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
