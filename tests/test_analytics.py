"""Analytical queries against brute-force versions computed with pandas and numpy."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from courtlens.operators import graph as G
from tests.oracle import duckdb_rows

ROOT_SCALES = ["sf0.001", "odd"]


def raw_pandas(root):
    cols, rows = duckdb_rows(root, "SELECT * FROM matchup_rows")
    df = pd.DataFrame(rows, columns=cols)
    df["partial_poss"] = df["partial_poss"].astype(float)
    return df


def test_edges_stay_where_they_are(spark):
    raw = spark.createDataFrame([("2020-21", "a", "b", 3.0), ("2020-21", "b", "c", 1.0)], "season string, off_player string, def_player string, partial_poss double")
    edges = G.undirected_edges(raw).persist()
    labels = edges.select("a", F.col("a").alias("label")).distinct().checkpoint()
    told = edges.join(labels.hint("merge"), "a")
    assert told.count() == 4
    plan = told._jdf.queryExecution().sparkPlan().toString() + told._jdf.queryExecution().executedPlan().toString()
    edges.unpersist()
    # Only the labels move to join.
    assert plan.count("ENSURE_REQUIREMENTS") == 1
