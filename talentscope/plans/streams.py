"""Streaming jobs run to completion over a data folder: each consumes everything that has
arrived (``availableNow``), then returns its sink read back as a batch DataFrame.

Outputs and checkpoints go under ``out_dir`` (default: a fresh folder under the shared
checkpoint root).  Calling a job again with the same ``out_dir`` resumes from its
checkpoint and processes only files that arrived since.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from talentscope.config import DEFAULT_CONFIG, ScoringConfig
from talentscope.plans.archive_jobs import DEDUP_ARCHIVE_EVENTS_SQL
from talentscope.plans.scoring import AI_EVENTS_CTE
from talentscope.plans.trends import _TAGS_CTE
from talentscope.plans.users import USER_MONTHLY_SCORES_SQL
from talentscope.session import scratch_path
from talentscope.sources.archive import (ARCHIVE_COLUMNS, RAW_LINES_SCHEMA, scan_monthly_archive,
                                         table_path)
from talentscope.streaming import jobs as J


def _dirs(spark, name, out_dir):
    out = out_dir or scratch_path(spark, name)
    return os.path.join(out, "sink"), os.path.join(out, "checkpoint")


def _archive(spark, base_dir):
    return J.archive_stream(spark, table_path(base_dir, "archive_events"))


def streaming_scored_events(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                            config: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    sink, ckpt = _dirs(spark, "streaming_scored_events", out_dir)
    J.start_scored_events(_archive(spark, base_dir), sink, ckpt, config=config)
    return spark.read.parquet(sink).select(*J.STREAM_SCORED_COLUMNS)


def streaming_dedup_events(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    sink, ckpt = _dirs(spark, "streaming_dedup_events", out_dir)
    J.start_dedup_events(_archive(spark, base_dir), sink, ckpt)
    return scan_monthly_archive(spark, sink).select(*ARCHIVE_COLUMNS)


def streaming_user_monthly_scores(spark: SparkSession, base_dir: str,
                                  out_dir: str | None = None, config: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    sink, ckpt = _dirs(spark, "streaming_user_monthly_scores", out_dir)
    J.start_user_monthly_scores(_archive(spark, base_dir), sink, ckpt, config=config)
    return J.read_user_monthly_scores(spark, sink)


def streaming_hourly_category_counts(spark: SparkSession, base_dir: str,
                                     out_dir: str | None = None, config: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    sink, ckpt = _dirs(spark, "streaming_hourly_category_counts", out_dir)
    J.start_hourly_category_counts(_archive(spark, base_dir), sink, ckpt, config=config)
    return J.read_hourly_category_counts(spark, sink)


def streaming_late_event_watermark(spark: SparkSession, base_dir: str,
                                   out_dir: str | None = None, config: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    sink, ckpt = _dirs(spark, "streaming_late_event_watermark", out_dir)
    J.start_late_event_watermark(_archive(spark, base_dir), sink, ckpt, config=config)
    return spark.read.parquet(sink)


def streaming_raw_ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or scratch_path(spark, "streaming_raw_ingest")
    lines = J.file_stream(spark, table_path(base_dir, "raw_lines"), RAW_LINES_SCHEMA)
    accepted = os.path.join(out, "accepted")
    J.start_raw_ingest(lines, accepted, os.path.join(out, "quarantine"),
                       os.path.join(out, "checkpoint"))
    return J.read_ingested(spark, accepted)


# Reference SQL (DuckDB): the final sink content equals these batch results.
STREAMING_SCORED_EVENTS_SQL = f"""WITH {AI_EVENTS_CTE}
SELECT event_id, username, event_type, repo_name, created_at, shard, event_score FROM ai"""

STREAMING_DEDUP_EVENTS_SQL = DEDUP_ARCHIVE_EVENTS_SQL

STREAMING_USER_MONTHLY_SCORES_SQL = USER_MONTHLY_SCORES_SQL

STREAMING_HOURLY_CATEGORY_COUNTS_SQL = f"""WITH {AI_EVENTS_CTE}, {_TAGS_CTE}
SELECT make_timestamp(epoch_us(created_at) - epoch_us(created_at) % 3600000000) AS hour_start,
       category_id, count(*) AS event_count, count(DISTINCT username) AS user_count,
       sum(event_score) AS total_score
FROM tags WHERE created_at IS NOT NULL GROUP BY 1, 2"""
