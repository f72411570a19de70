"""Select AI events from the archive and score them.

An event is kept when its shard lies in the configured month range and its repository
name, lower-cased, contains a taxonomy keyword.  Its score is the event-type weight times
the multiplier of the first repository tier whose keyword the name contains.

The plan is one narrow stage per file split: ``FileScan -> Filter -> Project``.  The
shard range reaches the scan as a partition or row-group filter, only the leaf fields the
caller uses are read, and no row enters Python.  Only :func:`scored_events` sorts;
rollups should start from :func:`enriched_events`, which is unsorted.
"""

from __future__ import annotations

import dataclasses

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentscope.config import DEFAULT_CONFIG, ScoringConfig
from talentscope.functions import keywords as K
from talentscope.functions.timekeys import utc_month

SCORED_COLUMNS = ["username", "event_type", "repo_name", "created_at", "event_score"]

ENRICHED_COLUMNS = [
    "event_id", "username", "event_type", "repo_name", "created_at", "shard", "month",
    "actor_id", "repo_id", "repo_key", "event_weight", "repo_tier", "repo_multiplier",
    "event_score",
]


def filter_month_range(df: DataFrame, start: str = DEFAULT_CONFIG.month_start,
                       end: str = DEFAULT_CONFIG.month_end, column: str = "shard") -> DataFrame:
    """Keep shards in the inclusive ``[start, end]`` range (compared as ``yyyyMM`` strings)."""
    return df.where(F.col(column).between(start, end))


def normalize_repo_name(df: DataFrame, name_column: str = "repo_name") -> DataFrame:
    """Add ``repo_key``: the lower-cased name used for matching (the name keeps its case)."""
    return df.withColumn("repo_key", F.lower(F.col(name_column)))


def filter_literal_keyword(df: DataFrame, keyword: str = "llama.cpp") -> DataFrame:
    """Keep rows whose ``repo_key`` contains ``keyword`` literally (dots are not wildcards)."""
    return df.where(F.col("repo_key").contains(keyword))


def filter_keyword_taxonomy(df: DataFrame, config: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Keep rows whose ``repo_key`` contains a keyword of a technology group (groups 1 to 17).

    The standalone keyword, group 0, is :func:`filter_literal_keyword`'s.
    """
    groups = tuple(g for g in config.taxonomy if g.group_id != 0)
    return df.where(K.is_ai_name(F.col("repo_key"), dataclasses.replace(config, taxonomy=groups)))


def event_type_weight(df: DataFrame, config: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Add ``event_weight`` from the exact, case-sensitive event type."""
    return df.withColumn("event_weight", K.event_weight(F.col("event_type"), config))


def repo_tier_multiplier(df: DataFrame, config: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Add ``repo_tier`` (first matching tier, else the base tier) and ``repo_multiplier``."""
    return (df.withColumn("repo_tier", K.repo_tier(F.col("repo_key"), config))
              .withColumn("repo_multiplier", K.tier_multiplier(F.col("repo_tier"), config)))


def event_score(df: DataFrame) -> DataFrame:
    """Add ``event_score`` = weight x multiplier (a multiple of 0.5 between 1 and 150)."""
    return df.withColumn("event_score", F.col("event_weight") * F.col("repo_multiplier"))


def filter_ai_events(raw: DataFrame, config: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Archive rows in range whose lower-cased repository name contains a keyword.

    A null name fails.  Rows keep all their columns, so the result is a subset of the
    archive; duplicates stay.
    """
    in_range = F.col("shard").between(config.month_start, config.month_end)
    return raw.where(in_range & K.is_ai_name(F.lower(F.col("repo.name")), config))


def project_event_fields(ai_raw: DataFrame, extra: dict | None = None) -> DataFrame:
    """Flatten the nested archive row into the event fields the scoring uses.

    ``extra`` maps further output names to columns of the raw row (e.g. ``org.id``).
    """
    extra_cols = [F.col(src).alias(name) for name, src in (extra or {}).items()]
    return ai_raw.select(
        F.col("event_id"),
        F.col("actor.login").alias("username"),
        F.col("type").alias("event_type"),
        F.col("repo.name").alias("repo_name"),
        F.col("created_at"),
        F.col("shard"),
        F.col("actor.id").alias("actor_id"),
        F.col("repo.id").alias("repo_id"),
        *extra_cols,
    )


def score_events(events: DataFrame, config: ScoringConfig = DEFAULT_CONFIG,
                 name_column: str = "repo_name") -> DataFrame:
    """Add ``repo_key``, ``event_weight``, ``repo_tier``, ``repo_multiplier``, ``event_score``."""
    return (normalize_repo_name(events, name_column)
            .transform(event_type_weight, config)
            .transform(repo_tier_multiplier, config)
            .transform(event_score))


def enriched_events(raw: DataFrame, config: ScoringConfig = DEFAULT_CONFIG,
                    extra: dict | None = None) -> DataFrame:
    """AI events with ids, shard, UTC month and every intermediate scoring column; unsorted.

    The shared base of all rollups.  ``month`` is the UTC month of ``created_at`` and may
    differ from ``shard`` for rows delivered late.
    """
    events = project_event_fields(filter_ai_events(raw, config), extra)
    events = events.withColumn("month", utc_month(F.col("created_at")))
    return score_events(events, config).select(*ENRICHED_COLUMNS, *(extra or {}))


def order_by_event_time(df: DataFrame) -> DataFrame:
    """Global ascending sort on ``created_at`` with nulls first; ties are left unordered."""
    return df.orderBy(F.col("created_at").asc_nulls_first())


def scored_events(raw: DataFrame, config: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """The five-column scored event list, ordered by event time."""
    return order_by_event_time(enriched_events(raw, config).select(*SCORED_COLUMNS))
