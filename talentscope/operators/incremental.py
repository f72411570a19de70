"""Incremental monthly scoring: process newly delivered shards and upsert user-month scores.

State lives in a folder with three Parquet tables:

``contrib/shard=S/month=M``
    each processed shard's AI activity per (username, repo_name) and created month.
    A shard's contribution is written with dynamic partition overwrite, so processing a
    shard again replaces exactly its own rows: reprocessing never double counts.
``user_monthly/month=M``
    the maintained result, one row per (username, month); after each run the months the
    new shards touched are recomputed from ``contrib`` and overwritten.
``done``
    the shards recorded as processed, appended only after both writes succeeded.

A stop at any point leaves either an unrecorded shard (reprocessed next run, harmlessly)
or a recorded one whose writes are complete.  Late rows update their created month,
whichever shard delivered them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from talentscope.config import DEFAULT_CONFIG, ScoringConfig
from talentscope.operators.scoring import enriched_events
from talentscope.sources.archive import scan_monthly_archive

_CONTRIB_SCHEMA = ("username string, repo_name string, event_count bigint, score double, "
                   "shard string, month string")


def _read_if_present(spark: SparkSession, schema: str, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing has been written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return None


def _done_shards(spark: SparkSession, state_dir: str) -> set[str]:
    done = _read_if_present(spark, "shard string", os.path.join(state_dir, "done"))
    return set() if done is None else {r["shard"] for r in done.collect()}


def pending_shards(spark: SparkSession, archive_path: str, state_dir: str,
                   config: ScoringConfig = DEFAULT_CONFIG) -> list[str]:
    """Delivered shards in the scoring range not yet recorded as processed, ascending."""
    raw = scan_monthly_archive(spark, archive_path)
    shards = [r["shard"] for r in raw.where(F.col("shard").between(config.month_start, config.month_end))
              .select("shard").distinct().collect()]
    done = _done_shards(spark, state_dir)
    return sorted(s for s in shards if s not in done)


def process_shards(spark: SparkSession, archive_path: str, state_dir: str, shards: list[str],
                   config: ScoringConfig = DEFAULT_CONFIG, stop_before_record: bool = False) -> None:
    """Score ``shards``, replace their contributions, refresh the months they touch, record them.

    ``stop_before_record`` ends the run after the data writes, as a stop would.
    """
    if not shards:
        return
    raw = scan_monthly_archive(spark, archive_path).where(F.col("shard").isin(*shards))
    ev = enriched_events(raw, config).where(
        F.col("username").isNotNull() & F.col("created_at").isNotNull())
    contrib = ev.groupBy("shard", "month", "username", "repo_name").agg(
        F.count(F.lit(1)).alias("event_count"), F.sum("event_score").alias("score"))
    contrib_path = os.path.join(state_dir, "contrib")
    (contrib.hint("rebalance", F.col("shard"), F.col("month")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("shard", "month")
     .parquet(contrib_path))
    touched = [r["month"] for r in spark.read.schema(_CONTRIB_SCHEMA).parquet(contrib_path)
               .where(F.col("shard").isin(*shards)).select("month").distinct().collect()]
    if touched:
        all_contrib = (spark.read.schema(_CONTRIB_SCHEMA).parquet(contrib_path)
                       .where(F.col("month").isin(*touched)))
        monthly = all_contrib.groupBy("username", "month").agg(
            F.sum("score").alias("monthly_score"),
            F.sum("event_count").alias("event_count"),
            F.count_distinct("repo_name").alias("repo_count"))
        (monthly.hint("rebalance", F.col("month")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("month")
         .parquet(os.path.join(state_dir, "user_monthly")))
    if stop_before_record:
        return
    spark.createDataFrame([(s,) for s in shards], "shard string").write.mode("append").parquet(
        os.path.join(state_dir, "done"))


def refresh_monthly_scores(spark: SparkSession, archive_path: str, state_dir: str,
                           max_shards: int | None = None,
                           config: ScoringConfig = DEFAULT_CONFIG) -> list[str]:
    """Process pending shards in ascending order (at most ``max_shards``); returns them."""
    todo = pending_shards(spark, archive_path, state_dir, config)
    if max_shards is not None:
        todo = todo[:max_shards]
    process_shards(spark, archive_path, state_dir, todo, config)
    return todo


def read_user_monthly(spark: SparkSession, state_dir: str) -> DataFrame:
    """The maintained per-(username, month) table."""
    schema = "username string, monthly_score double, event_count bigint, repo_count bigint, month string"
    df = _read_if_present(spark, schema, os.path.join(state_dir, "user_monthly"))
    if df is None:
        df = spark.createDataFrame([], schema)
    return df.select("username", "month", "monthly_score", "event_count", "repo_count")
