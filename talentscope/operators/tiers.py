"""Tier views over time: activity per repository tier, event-type mix, user tiers by month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from talentscope.config import DEFAULT_CONFIG, ScoringConfig
from talentscope.functions import keywords as K
from talentscope.functions.timekeys import month_index


def tier_monthly_activity(events: DataFrame) -> DataFrame:
    """Events, users, repositories and score per (UTC month, repository tier)."""
    return (events.where(F.col("created_at").isNotNull())
            .groupBy("month", "repo_tier").agg(
                F.count(F.lit(1)).alias("event_count"),
                F.count_distinct("username").alias("user_count"),
                F.count_distinct("repo_name").alias("repo_count"),
                F.sum("event_score").alias("total_score"),
            ))


def event_type_mix_monthly(events: DataFrame, config: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per (month, exact event type): weight applied, events, score and share of the month."""
    per_type = (events.where(F.col("created_at").isNotNull())
                .groupBy("month", "event_type").agg(
                    F.count(F.lit(1)).alias("event_count"),
                    F.sum("event_score").alias("total_score"),
                ))
    w = Window.partitionBy("month")
    return per_type.select(
        "month", "event_type", K.event_weight(F.col("event_type"), config).alias("event_weight"),
        "event_count", "total_score",
        (F.col("event_count") / F.sum("event_count").over(w)).alias("share_of_events"))


def user_tier_by_month(events: DataFrame, config: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each user's highest tier per active month, the previous month's tier, and newness."""
    um = (events.where(F.col("username").isNotNull() & F.col("created_at").isNotNull())
          .groupBy("username", "month")
          .agg(F.min(K.tier_rank(F.col("repo_tier"), config)).alias("_rank")))
    um = um.withColumn("_idx", month_index(F.col("month")))
    prev = um.select("username", (F.col("_idx") + 1).alias("_idx"),
                     F.col("_rank").alias("_prev_rank"))
    w = Window.partitionBy("username")
    return (um.join(prev, ["username", "_idx"], "left").select(
        "username", "month",
        K.tier_from_rank(F.col("_rank"), config).alias("month_tier"),
        F.coalesce(K.tier_from_rank(F.col("_prev_rank"), config), F.lit("NONE")).alias("prev_tier"),
        (F.col("_idx") == F.min("_idx").over(w)).alias("is_new"),
    ))


def monthly_tier_counts(tier_by_month: DataFrame, monthly: DataFrame) -> DataFrame:
    """Users, new users and their monthly score per (month, month tier)."""
    j = tier_by_month.join(monthly.select("username", "month", "monthly_score"),
                           ["username", "month"], "left")
    return j.groupBy("month", "month_tier").agg(
        F.count(F.lit(1)).alias("user_count"),
        F.count_if(F.col("is_new")).alias("new_users"),
        F.sum("monthly_score").alias("monthly_score"),
    )


def tier_transitions(tier_by_month: DataFrame) -> DataFrame:
    """Users moving between tiers from one calendar month to the next."""
    return tier_by_month.groupBy("month", "prev_tier", "month_tier").agg(
        F.count(F.lit(1)).alias("user_count"))
