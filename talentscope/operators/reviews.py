"""Manual review verdicts: the standing verdict per repository and how the filter agrees."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentscope.config import DEFAULT_CONFIG, ScoringConfig
from talentscope.functions import keywords as K
from talentscope.operators.ranking import top_k_per_group


def review_verdict_latest(reviews: DataFrame) -> DataFrame:
    """Standing verdict per repository: latest review; at equal times not_ai > unsure > ai."""
    r = reviews.withColumn("_v", F.lower(F.trim(F.col("verdict"))))
    prio = (F.when(F.col("_v") == "not_ai", 3).when(F.col("_v") == "unsure", 2)
             .when(F.col("_v") == "ai", 1).otherwise(0))
    best = F.max(F.struct(F.col("reviewed_at"), prio.alias("_p"), F.col("_v")))
    return r.groupBy("repo_id").agg(
        best.alias("_b"),
        F.count(F.lit(1)).alias("review_count"),
        (F.count_distinct("_v") > 1).alias("disagreement"),
    ).select("repo_id", F.col("_b._v").alias("verdict"),
             F.col("_b.reviewed_at").alias("reviewed_at"), "review_count", "disagreement")


def drop_rejected_repos(events: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Events minus those on repositories whose standing verdict is ``not_ai``."""
    rejected = verdicts.where(F.col("verdict") == "not_ai").select("repo_id")
    return events.join(rejected, "repo_id", "left_anti")


def filter_review_agreement(repo_names: DataFrame, verdicts: DataFrame,
                            config: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Repositories per (tier, kept by the filter, verdict) among ``ai``/``not_ai`` verdicts.

    ``repo_names`` holds ``repo_id`` and the ``name`` to classify.
    """
    v = verdicts.where(F.col("verdict").isin("ai", "not_ai")).select("repo_id", "verdict")
    j = repo_names.join(v, "repo_id")
    key = F.lower(F.col("name"))
    j = j.select("repo_id", "verdict",
                 F.coalesce(K.is_ai_name(key, config), F.lit(False)).alias("kept"),
                 K.repo_tier(key, config).alias("repo_tier"))
    return j.groupBy("repo_tier", "kept", "verdict").agg(F.count(F.lit(1)).alias("repo_count"))


def review_queue(repo_scores: DataFrame, reviews: DataFrame, k: int = 25) -> DataFrame:
    """Per tier, the ``k`` busiest repositories that nobody has reviewed yet."""
    reviewed = reviews.select("repo_id").distinct()
    todo = repo_scores.join(reviewed, "repo_id", "left_anti")
    top = top_k_per_group(todo, ["repo_tier"],
                          [F.col("event_count").desc(), F.col("repo_id").asc()], k)
    return top.select("repo_tier", F.col("rank").cast("int"), "repo_id", "latest_name",
                      "event_count", "total_score")
