"""License names and notices in texts, by ordered signature rules.

Texts are brought to lower-case words with single spaces between them.  Only
texts that hold one of a few anchor words are looked at closely; there a rule's
regular expression runs if its own keyword occurs.  Detections are resolved by
priority: one that lies inside another of the same or a higher rank is dropped,
so ``gpl-3.0-or-later`` hides the ``gpl-3.0`` and the ``gpl`` in it.

All of it is built-in column functions, so no text leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtlens.llm.license_rules import ANCHORS, NAMES, RULES

# How sure a detection of each rank makes us.
CERTAINTY = (1.0, 0.8, 0.5)


def plain_words(text: Column) -> Column:
    """Words (ASCII digits and letters, and all other characters) in lower case, each with a space before it
    and one after the last; empty for null and for texts without a word."""
    words = F.trim(F.regexp_replace(F.lower(text), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " "))
    return F.when(F.coalesce(words, F.lit("")) == "", F.lit("")).otherwise(F.concat(F.lit(" "), words, F.lit(" ")))


def spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" ")))


def occurrences(words: Column, pattern: Column) -> Column:
    """Array of ``struct<start, end>``: the words that each match of ``pattern`` covers, from 0 on.

    The pattern starts with the space before its first word and ends before a space.
    """
    between = F.split(words, pattern, -1)
    matches = F.regexp_extract_all(words, pattern, F.lit(0))
    sizes = F.arrays_zip(F.transform(between, spaces).alias("gap"), F.transform(matches, spaces).alias("size"))
    empty = F.array().cast("array<struct<start:int,end:int>>")
    return F.aggregate(
        F.filter(sizes, lambda x: x["size"].isNotNull()),
        F.struct(F.lit(0).alias("at"), empty.alias("found")),
        lambda state, x: F.struct(
            (state["at"] + x["gap"] + x["size"]).alias("at"),
            F.array_append(
                state["found"],
                F.struct((state["at"] + x["gap"]).alias("start"), (state["at"] + x["gap"] + x["size"]).alias("end")),
            ).alias("found"),
        ),
        lambda state: state["found"],
    )


def name_places(words: Column) -> Column:
    """Places of the plain license names: ``array<struct<label, start, end>>``."""
    none = F.array().cast("array<struct<label:string,start:int,end:int>>")

    def places(name: str, label: str) -> Column:
        found = occurrences(words, F.lit(f" {name}(?= )"))
        named = F.transform(found, lambda x: F.struct(F.lit(label).alias("label"), x["start"].alias("start"), x["end"].alias("end")))
        return F.when(words.contains(f" {name} "), named).otherwise(none)

    return F.flatten(F.array(*[places(name, label) for name, label in NAMES.items()]))


def rule_labels(words: Column) -> Column:
    """``struct<labels, rank>``: labels of the detections that no other one hides, and the best rank among them."""
    rules = F.array(*[
        F.struct(F.lit(rank).alias("rank"), F.lit(label).alias("label"), F.lit(f" {keyword}").alias("keyword"), F.lit(f" {pattern}(?= )").alias("pattern"))
        for rank, label, keyword, pattern in RULES
    ])
    due = F.filter(rules, lambda rule: F.contains(words, rule["keyword"]))
    found = F.flatten(F.transform(due, lambda rule: F.transform(
        occurrences(words, rule["pattern"]),
        lambda x: F.struct(x["start"].alias("start"), (-x["end"]).alias("end"), rule["rank"].alias("rank"), rule["label"].alias("label")),
    )))
    # In this order everything that could hide a detection stands before it; reach[r] is how far
    # the detections of rank r or better have come.
    start = F.struct(*[F.lit(0).alias(f"reach{r}") for r in range(3)], F.array().cast("array<string>").alias("labels"), F.lit(3).alias("rank"))

    def resolve(state: Column, x: Column) -> Column:
        end = -x["end"]
        reach = F.when(x["rank"] == 0, state["reach0"]).when(x["rank"] == 1, state["reach1"]).otherwise(state["reach2"])
        stays = reach < end
        return F.struct(
            *[F.when(x["rank"] <= r, F.greatest(state[f"reach{r}"], end)).otherwise(state[f"reach{r}"]).alias(f"reach{r}") for r in range(3)],
            F.when(stays, F.array_union(state["labels"], F.array(x["label"]))).otherwise(state["labels"]).alias("labels"),
            F.when(stays, F.least(state["rank"], x["rank"])).otherwise(state["rank"]).alias("rank"),
        )

    return F.aggregate(F.array_sort(found), start, resolve, lambda state: F.struct(state["labels"].alias("labels"), state["rank"].alias("rank")))


def license_mentions(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, n_words, ``places`` of plain license names, ``labels`` of the rules, and ``score``.

    ``score`` (0 to 1) tells how specific the best detection is.  Null texts and
    texts without words have no mention.
    """
    words = docs.select("doc_id", plain_words(F.col("text")).alias("words"))
    anchored = F.lit(False)
    for anchor in ANCHORS:
        anchored = anchored | F.col("words").contains(f" {anchor}")
    counted = words.select("doc_id", F.greatest(spaces(F.col("words")) - 1, F.lit(0)).cast("long").alias("n_words"), F.when(anchored, F.col("words")).alias("words"))
    found = counted.select(
        "doc_id", "n_words",
        F.when(F.col("words").isNotNull(), name_places(F.col("words"))).alias("places"),
        F.when(F.col("words").isNotNull(), rule_labels(F.col("words"))).alias("found"),
    )
    score = F.when(F.col("found.rank") == 0, CERTAINTY[0]).when(F.col("found.rank") == 1, CERTAINTY[1]).when(F.col("found.rank") == 2, CERTAINTY[2])
    return found.select(
        "doc_id", "n_words",
        F.coalesce("places", F.array().cast("array<struct<label:string,start:int,end:int>>")).alias("places"),
        F.coalesce("found.labels", F.array().cast("array<string>")).alias("labels"),
        F.coalesce(score, F.when(F.size("places") > 0, CERTAINTY[2]), F.lit(0.0)).alias("score"),
    )
