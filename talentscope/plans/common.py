"""Shared building blocks of the query jobs: the tables of a data folder and the AI events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from talentscope.config import DEFAULT_CONFIG, ScoringConfig
from talentscope.operators.scoring import enriched_events
from talentscope.sources.archive import read_archive, read_table


def archive(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_archive(spark, base_dir)


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_table(spark, base_dir, name)


def ai_events(spark: SparkSession, base_dir: str, config: ScoringConfig = DEFAULT_CONFIG,
              extra: dict | None = None) -> DataFrame:
    """The enriched AI events of the archive in ``base_dir`` (plus ``extra`` raw fields)."""
    return enriched_events(read_archive(spark, base_dir), config, extra)
