"""Distributed ranking helpers.

A percentile or top-k "per season" written as one window partitioned by the
season puts a whole season into one task.  The helpers here keep every task
bounded: ties are collapsed before anything is ordered, percentiles use
range buckets with prefix offsets, and top-k runs in two phases.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

def materialize(df: DataFrame) -> DataFrame:
    """Compute a small intermediate once and cut its lineage.

    Several branches of a plan read it; without this each branch would re-run
    the whole subtree, and every later step would re-analyse a long plan.  The
    rows go to the shared checkpoint folder (``spark.checkpoint.dir``), so a
    lost executor does not lose them.
    """
    from courtlens.session import checkpoint_dir

    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def dealt_by(df: DataFrame, *keys: str) -> DataFrame:
    """The rows dealt out by ``keys``, so that joins and groups by these move them no more once the result is persisted."""
    slots = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(slots, *keys)


# Number of range buckets a group's distinct values are cut into.  Each bucket
# is ordered in its own task, so a season with n distinct values needs tasks of
# about n / PERCENTILE_BUCKETS rows.
PERCENTILE_BUCKETS = 1024
# Number of hash slices the first top-k phase splits each group into.
TOP_K_SLICES = 64


def percentile_table(
    df: DataFrame,
    group_cols: list[str],
    value_col: str,
    out_col: str,
    buckets: int = PERCENTILE_BUCKETS,
) -> DataFrame:
    """Distinct (group, value) pairs with the mean-rank percentile of the value in its group.

    For a non-null value with ``L`` values below it and ``E`` values equal to it
    (itself included) among the group's ``N`` non-null values, the percentile
    is ``(L + (E + 1) / 2) / N``: tied values share their mean rank.  Nulls are
    not counted in ``N`` and get no row.

    Plan: values are first collapsed to (group, value, count), so a value held
    by a third of all rows is one row.  Approximate quantiles cut each group's
    distinct values into at most ``buckets`` ranges; bucket totals give each
    bucket's offset (a table of at most groups x buckets rows), and a window
    over (group, bucket) orders only one bucket per task.  The result is exact:
    the quantiles only decide where buckets split.
    """
    keys = [F.col(c) for c in group_cols]
    v = F.col(value_col)
    counted = (
        df.where(v.isNotNull())
        .groupBy(*keys, v.alias("_v"))
        .agg(F.count(F.lit(1)).alias("_e"))
    )
    if buckets > 1:
        fractions = [i / buckets for i in range(1, buckets)]
        # One row per group with an array of at most buckets - 1 cut points.
        cuts = counted.groupBy(*keys).agg(
            F.percentile_approx("_v", fractions, 2 * buckets).alias("_cuts")
        )
        counted = counted.join(cuts, group_cols).withColumn(
            "_b", F.size(F.filter("_cuts", lambda c: c < F.col("_v")))
        ).drop("_cuts")
    else:
        counted = counted.withColumn("_b", F.lit(0))
    # Bucket totals and in-bucket sums both read the bucketed counts.
    counted = materialize(counted)

    bucket_keys = group_cols + ["_b"]
    totals = counted.groupBy(*bucket_keys).agg(F.sum("_e").alias("_bt"))
    by_group = Window.partitionBy(*group_cols)
    offsets = totals.select(
        *bucket_keys,
        F.coalesce(
            F.sum("_bt").over(by_group.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_off"),
        F.sum("_bt").over(by_group).alias("_n"),
    )
    in_bucket = Window.partitionBy(*bucket_keys).orderBy("_v").rowsBetween(
        Window.unboundedPreceding, -1
    )
    local = counted.withColumn("_below", F.coalesce(F.sum("_e").over(in_bucket), F.lit(0)))
    num = (F.col("_off") + F.col("_below")).cast("double") + (F.col("_e") + F.lit(1)).cast("double") / F.lit(2.0)
    return local.join(offsets, bucket_keys).select(
        *group_cols,
        F.col("_v").alias(value_col),
        (num / F.col("_n").cast("double")).alias(out_col),
    )


def average_percentile(
    df: DataFrame,
    group_cols: list[str],
    value_col: str,
    out_col: str,
    buckets: int = PERCENTILE_BUCKETS,
) -> DataFrame:
    """Add ``out_col``, the mean-rank percentile of ``value_col`` within each group (see ``percentile_table``)."""
    ranked = percentile_table(df, group_cols, value_col, out_col, buckets).withColumnRenamed(value_col, "_v")
    cond = [df[c] == ranked[c] for c in group_cols] + [df[value_col] == ranked["_v"]]
    return df.join(ranked, cond, "left").select(df["*"], ranked[out_col])


def top_k(
    df: DataFrame,
    group_cols: list[str],
    order: list[Column],
    k: int,
    position_col: str = "position",
    slice_cols: list[str] | None = None,
    slices: int = TOP_K_SLICES,
) -> DataFrame:
    """Keep the first ``k`` rows of each group under ``order``, numbered from 1.

    ``order`` must be a total order (end it with a unique tie-breaker).  Phase
    one keeps the top ``k`` of each (group, hash slice of ``slice_cols``), so no
    task sees more than a slice of a group; phase two orders at most
    ``slices * k`` rows per group.
    """
    slice_cols = slice_cols or [c for c in df.columns if c not in group_cols]
    sliced = df.withColumn(
        "_slice", F.pmod(F.xxhash64(*[F.col(c) for c in slice_cols]), F.lit(slices))
    )
    first = (
        sliced.withColumn(
            "_r", F.row_number().over(Window.partitionBy(*group_cols, "_slice").orderBy(*order))
        )
        .where(F.col("_r") <= k)
        .drop("_r", "_slice")
    )
    return (
        first.withColumn(
            position_col, F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
        )
        .where(F.col(position_col) <= k)
    )


# Rows of an ordered group that one task sums up in ``running_count``.
RUNNING_BUCKET_ROWS = 65536


def running_count(
    df: DataFrame,
    group_cols: list[str],
    order_col: str,
    flag: Column,
    out_col: str,
    bucket_rows: int = RUNNING_BUCKET_ROWS,
) -> DataFrame:
    """Add ``out_col``: within each group, how many earlier rows (smaller ``order_col``) have ``flag``.

    ``order_col`` is a non-negative integer (a line number).  Rows are cut into
    fixed ranges of ``bucket_rows`` order values; per-range flag totals give
    each range's offset, and a window over (group, range) sums only one range
    per task, so a very long group never lands in a single task.
    """
    b = F.floor(F.col(order_col) / F.lit(bucket_rows)).cast("bigint")
    tagged = df.withColumn("_rb", b).withColumn("_rf", F.coalesce(flag.cast("bigint"), F.lit(0)))
    keys = group_cols + ["_rb"]
    totals = tagged.groupBy(*keys).agg(F.sum("_rf").alias("_rt"))
    offsets = totals.select(
        *keys,
        F.coalesce(
            F.sum("_rt").over(
                Window.partitionBy(*group_cols).orderBy("_rb").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_ro"),
    )
    local = tagged.withColumn(
        "_rl",
        F.coalesce(
            F.sum("_rf").over(
                Window.partitionBy(*keys).orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    )
    return local.join(offsets, keys).withColumn(out_col, F.col("_ro") + F.col("_rl")).drop(
        "_rb", "_rf", "_ro", "_rl"
    )
