"""Prepare a text corpus for training: filter, deduplicate, decontaminate and encode.

``run`` takes the table ``documents`` below a folder through all stages.  Each
stage gets what the one before it kept; all but the last return documents as
they came, and the last returns their tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtlens.llm import bpe_codec, decontamination, language_id, near_duplicates, toxicity
from courtlens.llm.joins import small_side
from courtlens.llm.queries import read, vocabulary
from courtlens.session import scratch_path

# Documents at least this likely to be toxic go.
TOXIC = 0.7


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the toxicity models, learnt from the labelled ones among them, don't reject."""
    model = toxicity.train(docs, read(spark, root, "labels"))
    return docs.where(toxicity.toxicity("text", model) < TOXIC)


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents written in a language that the labelled ones teach; other languages, letter junk and texts without letters go."""
    sample = language_id.labelled_sample(docs)
    return docs.where(language_id.reads_as_known(F.col("text"), language_id.train(sample), language_id.learn_usage(sample)))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates, that with the least doc_id; ids may be missing or repeat."""
    first = near_duplicates.first_of_each_group(docs).withColumnRenamed("row_id", "_row_id").checkpoint()
    single = small_side(first.where("copies = 1").select("_row_id"))
    repeated = small_side(first.where("copies > 1").select("_row_id"))
    named = docs.withColumn("_row_id", near_duplicates.row_id())
    return named.join(single, "_row_id", "left_semi").select(docs.columns).unionByName(
        named.join(repeated, "_row_id", "left_semi").dropDuplicates(["_row_id"]).select(docs.columns)
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents of which less than a twentieth repeats passages of the benchmark."""
    found = decontamination.benchmark_overlap(docs, read(spark, root, "benchmark"), "_overlap")
    repeats = decontamination.is_contaminated(F.col("_overlap.n_hit"), F.col("_overlap.n_words"))
    return found.where(~repeats).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its text."""
    rules = vocabulary("byte_bpe_50k.json").decode()
    coded = docs.select("doc_id", "text", bpe_codec.bpe_round_trip(F.col("text"), rules).alias("_coded"))
    same = F.col("_coded.decoded") == F.coalesce("text", F.lit(""))
    return coded.select("doc_id", F.size("_coded.ids").cast("long").alias("n_tokens"), "_coded.ids", same.alias("exact"))


STAGES = [
    ("toxicity", drop_toxic),
    ("language identification", keep_known_languages),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_contaminated),
    ("token encoding", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of all documents that every stage keeps; each stage's result is stored for the next one."""
    docs = read(spark, root, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
