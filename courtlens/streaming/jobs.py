"""Structured Streaming jobs over landing folders of raw rows and page fetches.

Every job keeps its progress in a checkpoint folder and runs with the
``availableNow`` trigger: it processes what has landed, stops, and on the
next start resumes where it stopped.  Sinks are either Spark's exactly-once
file sink, or ``foreachBatch`` writes that overwrite a folder named by the
batch id, so a batch replayed after a failure replaces its own output.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtlens import schemas
from courtlens.functions.ranking import materialize
from courtlens.operators import aggregate as A
from courtlens.operators import pages as P
from courtlens.sources import layers, sinks

BATCH_KEY = "batch_id"


def raw_stream(spark: SparkSession, source: str, fmt: str = "parquet", glob: str | None = None) -> DataFrame:
    """Stream raw matchup rows from newly landed files, with the raw schema declared.

    ``fmt="csv"`` reads the source's header names and rejects a file whose
    header differs from them (``enforceSchema`` off); ``slug`` then comes from
    the file name.
    """
    reader = spark.readStream
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if fmt == "csv":
        csv_schema = T.StructType(
            [T.StructField(h, f.dataType) for h, f in zip(schemas.RAW_CSV_HEADERS, schemas.RAW_MATCHUP_SCHEMA.fields)]
        )
        df = (
            reader.schema(csv_schema)
            .option("header", "true")
            .option("enforceSchema", "false")
            .option("mode", "FAILFAST")
            .csv(source)
        )
        renamed = [F.col(f"`{h}`").alias(c) for h, c in zip(schemas.RAW_CSV_HEADERS, schemas.RAW_MATCHUP_COLUMNS)]
        slug = F.regexp_extract(F.col("_metadata.file_path"), r"/([^/]+)\.csv$", 1)
        return df.select(*renamed, slug.alias("slug"))
    return reader.schema(schemas.RAW_MATCHUP_SCHEMA).parquet(source)


def pages_stream(spark: SparkSession, source: str, glob: str | None = None) -> DataFrame:
    """Stream page fetch attempts from newly landed files."""
    reader = spark.readStream
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.schema(schemas.FETCHED_PAGES_SCHEMA).parquet(source)


def _run(writer, checkpoint: str) -> None:
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def _overwrite_batch(df: DataFrame, path: str, batch_id: int, partition_cols: list[str]) -> None:
    (
        df.withColumn(BATCH_KEY, F.lit(batch_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols, BATCH_KEY)
        .parquet(path)
    )


def stream_matchup_files(rows: DataFrame, sink: str, touched: str, checkpoint: str) -> None:
    """Convert landed raw rows into the matchups table, appended to a season-partitioned sink.

    Each batch is written under ``season_key=<season>/batch_id=<id>``; a batch
    replayed after a stop overwrites only its own folders, so nothing is lost
    or counted twice.  The seasons each batch touched go to ``touched`` for a
    batch stats recompute.
    """
    matchups = A.matchups_table(rows)

    def write(batch: DataFrame, batch_id: int) -> None:
        out = batch.withColumn("season_key", F.col("season"))
        _overwrite_batch(out, sink, batch_id, ["season_key"])
        _overwrite_batch(batch.select("season").distinct(), touched, batch_id, [])

    _run(matchups.writeStream.foreachBatch(write), checkpoint)


def read_matchup_sink(spark: SparkSession, sink: str, seasons: list[str] | None = None) -> DataFrame:
    """Streamed matchups; with ``seasons`` only their folders are read."""
    rows = spark.read.parquet(sink)
    if seasons is not None:
        rows = rows.where(F.col("season_key").cast("string").isin(seasons) & F.col("season").isin(seasons))
    return rows.select(*schemas.MATCHUPS_COLUMNS)


def stream_defender_possessions(rows: DataFrame, sink: str, checkpoint: str) -> None:
    """Running possession totals per (season, defender), kept in checkpointed state.

    The aggregate runs in update mode; each batch's changed totals are merged
    into the sink's previous version and written as a new version folder.
    """
    totals = (
        rows.where(F.col("def_player").isNotNull())
        .groupBy("season", "def_player")
        .agg(F.sum("partial_poss").alias("poss_total"), F.count(F.lit(1)).alias("rows"))
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        target = f"{sink.rstrip('/')}/version={batch_id}"
        previous = latest_version(spark, sink, before=batch_id)
        merged = batch
        if previous is not None:
            merged = previous.join(batch.select("season", "def_player"), ["season", "def_player"], "left_anti") \
                .unionByName(batch)
        merged.write.mode("overwrite").parquet(target)

    _run(totals.writeStream.outputMode("update").foreachBatch(write), checkpoint)


def read_if_any(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None where nothing has been written yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        # Any other failure must not pass for that.
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def latest_version(spark: SparkSession, sink: str, before: int | None = None) -> DataFrame | None:
    """The newest complete version folder of a versioned sink (optionally older than ``before``)."""
    stored = read_if_any(spark, sink)
    if stored is None:
        return None
    versions = stored.select("version").distinct()
    if before is not None:
        versions = versions.where(F.col("version") < before)
    # At most one row per micro-batch ever run: a bounded list.
    latest = versions.agg(F.max("version")).first()[0]
    if latest is None:
        return None
    return spark.read.parquet(f"{sink.rstrip('/')}/version={latest}")


def read_defender_possessions(spark: SparkSession, sink: str) -> DataFrame:
    df = latest_version(spark, sink)
    return df.select(
        "season", "def_player", F.col("poss_total").cast("double").alias("poss_total"), "rows"
    )


def stream_page_attempts(pages: DataFrame, parsed_sink: str, quarantine: str, checkpoint: str) -> None:
    """Parse landed fetch attempts once; keep the rows of usable pages, quarantine the rest.

    Arrival order does not matter: every successful attempt's rows are kept
    with their attempt number, and ``kept_rows`` later picks the lowest-numbered
    success per page.  Bio rows are kept too, so tagging can use a bio page
    that arrives after the defender pages.  Parsed rows go to ``<sink>/success=<true or false>``
    as they are read, and the quarantine is made from the few columns it needs there: a
    season's list of players is too long for one task to read its rows again from a cache.
    """
    parsed = P.parsed_pages(pages)

    def write(batch: DataFrame, batch_id: int) -> None:
        _overwrite_batch(batch, parsed_sink, batch_id, ["success"])
        stored = _read_parsed(batch.sparkSession, parsed_sink, batch.schema).where(F.col(BATCH_KEY) == batch_id)
        _overwrite_batch(P.page_quarantine(P.attempt_status(stored)), quarantine, batch_id, [])

    _run(parsed.writeStream.foreachBatch(write), checkpoint)


def _read_parsed(spark: SparkSession, parsed_sink: str, schema: T.StructType | None = None) -> DataFrame:
    """Parsed rows of all batches; ``success`` is text in the folders' names."""
    reader = spark.read
    if schema is not None:
        stored = [T.StructField(f.name, T.StringType()) if f.name == "success" else f for f in schema.fields]
        reader = reader.schema(T.StructType([*stored, T.StructField(BATCH_KEY, T.LongType())]))
    return reader.parquet(parsed_sink).withColumn("success", F.col("success").cast("boolean"))


def kept_rows(spark: SparkSession, parsed_sink: str) -> DataFrame:
    """Each run's kept head-to-head rows from everything parsed so far, tagged with the defender."""
    parsed = _read_parsed(spark, parsed_sink).where("success").drop(BATCH_KEY)
    status = P.attempt_status(parsed)
    chosen = P.first_successful_attempt(status)
    records = P.head_to_head_records(parsed)
    roster = P.roster_from_bio(parsed)
    return P.tag_matchups(records, chosen, roster)


def stream_fetch_rates(pages: DataFrame, sink: str, checkpoint: str) -> None:
    """Attempts, successes and errors per run and hourly event-time window.

    No watermark: a late attempt, even days behind, updates its own window.
    The state is one row per (run, hour); each batch's updated windows are
    merged into the previous version of the sink.
    """
    status = P.attempt_status(P.parsed_pages(pages))
    counts = status.groupBy("run_id", F.window("fetched_at", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("success")).alias("successes"),
        F.count_if(F.col("error").isNotNull()).alias("errors"),
    ).select("run_id", F.col("w.start").alias("window_start"), "attempts", "successes", "errors")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        previous = latest_version(spark, sink, before=batch_id)
        merged = batch
        if previous is not None:
            merged = previous.join(batch.select("run_id", "window_start"), ["run_id", "window_start"], "left_anti") \
                .unionByName(batch)
        merged.write.mode("overwrite").parquet(f"{sink.rstrip('/')}/version={batch_id}")

    _run(counts.writeStream.outputMode("update").foreachBatch(write), checkpoint)


def read_fetch_rates(spark: SparkSession, sink: str) -> DataFrame:
    return latest_version(spark, sink).select("run_id", "window_start", "attempts", "successes", "errors")


def pending_seasons(spark: SparkSession, touched: str, done: str) -> DataFrame:
    """Seasons (season, batch_id) whose newest batch came after their last recompute, in text and number."""
    seen = spark.read.parquet(touched).groupBy("season").agg(F.max(BATCH_KEY).cast("bigint").alias(BATCH_KEY))
    finished = read_if_any(spark, done)
    if finished is None:
        return seen
    finished = layers.read_layer(spark, done, seen.schema).withColumnRenamed(BATCH_KEY, "_done")
    return seen.join(finished, "season", "left").where(F.col("_done").isNull() | (F.col(BATCH_KEY) > F.col("_done"))).drop("_done")


def recompute_touched_seasons(
    spark: SparkSession, touched: str, done: str, matchup_sink: str, roster: DataFrame, out_root: str
) -> list[str]:
    """Recompute and rewrite the stats of exactly the seasons with rows that no stats cover yet.

    The list of such seasons is durable: batches note the seasons they touch, and
    ``done`` notes for each season up to which batch its written stats reach.  It is
    updated after the write, so a stop at any time only repeats work.  Other
    seasons' files stay as they are.  Returns the recomputed seasons.
    """
    # One row per season: a bounded list.
    pending = pending_seasons(spark, touched, done).collect()
    seasons = sorted(row["season"] for row in pending)
    if seasons:
        players = A.players_table(roster.where(F.col("season").isin(seasons)))
        stats = materialize(A.stats_table(players, read_matchup_sink(spark, matchup_sink, seasons)))
        sinks.write_season_csv(stats, f"{out_root.rstrip('/')}/stats", schemas.STATS_CSV_HEADERS, seasons)
        covered = spark.createDataFrame(pending, f"season string, {BATCH_KEY} bigint")
        layers.replace_parts(covered, covered.select("season"), done)
    return seasons
