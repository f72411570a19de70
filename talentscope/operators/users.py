"""Per-user rollups of enriched AI events.

All of them aggregate with partial (map-side) aggregation before the shuffle, so a hot
account such as a busy CI bot contributes one partial row per map task, not all of its
events.  Windows are only ever partitioned by a user over already-aggregated rows whose
count per user is bounded by the calendar (months, sessions), never over raw events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from talentscope.config import DEFAULT_CONFIG, ScoringConfig
from talentscope.functions.timekeys import month_index
from talentscope.operators.ranking import competition_rank_desc, top_k_per_group


def _with_user(events: DataFrame) -> DataFrame:
    return events.where(F.col("username").isNotNull())


def user_scores(events: DataFrame) -> DataFrame:
    """One row per username: total score, events, repositories, active months, first/last seen."""
    return (_with_user(events).groupBy("username").agg(
        F.sum("event_score").alias("total_score"),
        F.count(F.lit(1)).alias("event_count"),
        F.count_distinct("repo_name").alias("repo_count"),
        F.count_distinct("month").alias("active_months"),
        F.min("created_at").alias("first_seen"),
        F.max("created_at").alias("last_seen"),
    ))


def user_tiers(events: DataFrame, min_events: int = 1,
               config: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each user's tier: the highest repository tier with at least ``min_events`` events."""
    names = config.tier_order()
    counts = [F.count_if(F.col("repo_tier") == F.lit(n)).alias(f"{n.lower()}_events")
              for n in names]
    agg = _with_user(events).groupBy("username").agg(*counts)
    tier = None
    for t in config.tiers:
        cond = F.col(f"{t.name.lower()}_events") >= F.lit(min_events)
        tier = F.when(cond, F.lit(t.name)) if tier is None else tier.when(cond, F.lit(t.name))
    tier = F.lit(config.base_tier) if tier is None else tier.otherwise(F.lit(config.base_tier))
    return agg.select("username", tier.alias("user_tier"),
                      *[F.col(f"{n.lower()}_events") for n in names])


def user_monthly_scores(events: DataFrame) -> DataFrame:
    """One row per active (username, UTC month of created_at); idle months have no row."""
    return (_with_user(events).where(F.col("created_at").isNotNull())
            .groupBy("username", "month").agg(
                F.sum("event_score").alias("monthly_score"),
                F.count(F.lit(1)).alias("event_count"),
                F.count_distinct("repo_name").alias("repo_count"),
            ))


def monthly_leaderboard(monthly: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` users of each month by monthly score; ties by username (binary order)."""
    top = top_k_per_group(monthly, ["month"],
                          [F.col("monthly_score").desc(), F.col("username").asc()], k)
    return top.select("month", F.col("rank").cast("int"), "username", "monthly_score",
                      "event_count")


def user_scores_by_actor(events: DataFrame) -> DataFrame:
    """One row per account id, so renamed logins count as one person."""
    latest = F.max(F.when(F.col("username").isNotNull() & F.col("created_at").isNotNull(),
                          F.struct("created_at", "username")))
    return (events.where(F.col("actor_id").isNotNull()).groupBy("actor_id").agg(
        latest.alias("_latest"),
        F.count_distinct("username").alias("logins_seen"),
        F.sum("event_score").alias("total_score"),
        F.count(F.lit(1)).alias("event_count"),
        F.count_distinct("repo_id").alias("repo_count"),
        F.min("created_at").alias("first_seen"),
        F.max("created_at").alias("last_seen"),
    ).select("actor_id", F.col("_latest.username").alias("latest_login"), "logins_seen",
             "total_score", "event_count", "repo_count", "first_seen", "last_seen"))


def user_repo_contributions(events: DataFrame) -> DataFrame:
    """One row per (username, repo_name): volume, score, distinct event types and span."""
    return (_with_user(events).groupBy("username", "repo_name").agg(
        F.count(F.lit(1)).alias("event_count"),
        F.sum("event_score").alias("total_score"),
        F.count_distinct("event_type").alias("event_types"),
        F.min("created_at").alias("first_seen"),
        F.max("created_at").alias("last_seen"),
    ))


def user_score_percentiles(scores: DataFrame) -> DataFrame:
    """Competition rank of every user by total score, with percentile positions."""
    ranked = competition_rank_desc(scores.select("username", "total_score"), "total_score",
                                   "score_rank")
    n = scores.agg(F.count(F.lit(1)).alias("_n"))
    return (ranked.crossJoin(F.broadcast(n)).select(
        "username", "total_score", "score_rank",
        F.when(F.col("_n") <= 1, F.lit(0.0))
         .otherwise((F.col("score_rank") - 1) / (F.col("_n") - 1)).alias("percent_rank"),
        (F.col("score_rank") / F.col("_n")).alias("top_percent"),
    ))


def user_active_streaks(monthly: DataFrame) -> DataFrame:
    """Longest run of consecutive active months per user, and the run ending last."""
    m = monthly.select("username", "month").withColumn("_idx", month_index(F.col("month")))
    w = Window.partitionBy("username").orderBy("_idx")
    runs = (m.withColumn("_grp", F.col("_idx") - F.row_number().over(w))
             .groupBy("username", "_grp").agg(
                 F.count(F.lit(1)).alias("_len"),
                 F.min("_idx").alias("_start_idx"),
                 F.min("month").alias("_start"),
                 F.max("month").alias("_end"),
             ))
    return runs.groupBy("username").agg(
        F.sum("_len").alias("active_months"),
        F.max(F.struct(F.col("_len"), (-F.col("_start_idx")).alias("_neg"),
                       F.col("_start"), F.col("_end"))).alias("_best"),
        F.max(F.struct(F.col("_end"), F.col("_len"))).alias("_last"),
    ).select(
        "username", F.col("active_months").cast("long"),
        F.col("_best._len").cast("long").alias("longest_streak"),
        F.col("_best._start").alias("streak_start"),
        F.col("_best._end").alias("streak_end"),
        F.col("_last._len").cast("long").alias("current_streak"),
    )


def rising_users(monthly: DataFrame, k: int = 20) -> DataFrame:
    """Per month, the ``k`` users whose score grew most over the previous calendar month."""
    cur = monthly.select("username", "month", "monthly_score",
                         month_index(F.col("month")).alias("_idx"))
    prev = monthly.select("username", (month_index(F.col("month")) + 1).alias("_idx"),
                          F.col("monthly_score").alias("prev_score"))
    joined = (cur.join(prev, ["username", "_idx"], "left")
                 .withColumn("prev_score", F.coalesce(F.col("prev_score"), F.lit(0.0)))
                 .withColumn("delta", F.col("monthly_score") - F.col("prev_score")))
    top = top_k_per_group(joined, ["month"], [F.col("delta").desc(), F.col("username").asc()], k)
    return top.select("month", F.col("rank").cast("int"), "username", "monthly_score",
                      "prev_score", "delta")


def user_sessions(events: DataFrame, gap_seconds: int = 1800,
                  chunk_seconds: int = 3600) -> DataFrame:
    """Split each user's events into sessions separated by more than ``gap_seconds``.

    Sessionizing a user in one window would put all of a hot account's events in one
    task.  Instead events are first sessionized within (user, time chunk), which bounds
    the rows per window partition; the chunk-local sessions (at most one per gap per
    chunk) are then stitched per user with the same gap rule and merged.
    """
    gap_us = gap_seconds * 1_000_000
    ev = (_with_user(events).where(F.col("created_at").isNotNull())
          .select("username", "repo_name", "event_score",
                  F.unix_micros("created_at").alias("_us")))
    ev = ev.withColumn("_chunk", F.floor(F.col("_us") / F.lit(chunk_seconds * 1_000_000)))
    w1 = Window.partitionBy("username", "_chunk").orderBy("_us")
    ev = ev.withColumn("_new", F.when(
        F.col("_us") - F.lag("_us").over(w1) <= gap_us, 0).otherwise(1))
    w1c = w1.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ev = ev.withColumn("_local", F.sum("_new").over(w1c))
    local_key = ["username", "_chunk", "_local"]
    by_repo = ev.groupBy(*local_key, "repo_name").agg(
        F.min("_us").alias("_s"), F.max("_us").alias("_e"),
        F.count(F.lit(1)).alias("_n"), F.sum("event_score").alias("_score"))
    local = by_repo.groupBy(*local_key).agg(F.min("_s").alias("_s"), F.max("_e").alias("_e"))
    w2 = Window.partitionBy("username").orderBy("_s", "_e")
    local = local.withColumn("_new", F.when(
        F.col("_s") - F.max("_e").over(w2.rowsBetween(Window.unboundedPreceding, -1)) <= gap_us,
        0).otherwise(1))
    local = local.withColumn(
        "session_index",
        F.sum("_new").over(w2.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    # The session number goes back to the repositories' rows, so a session that never ends
    # is counted by partial aggregates and never held in one row.
    numbered = by_repo.join(local.select(*local_key, "session_index"), local_key)
    return numbered.groupBy("username", "session_index").agg(
        F.timestamp_micros(F.min("_s")).alias("session_start"),
        F.timestamp_micros(F.max("_e")).alias("session_end"),
        F.sum("_n").alias("event_count"),
        F.sum("_score").alias("total_score"),
        F.countDistinct("repo_name").alias("repo_count"),
    ).select("username", F.col("session_index").cast("long"), "session_start", "session_end",
             F.col("event_count").cast("long"), "total_score", "repo_count")


def user_first_ai_repo(events: DataFrame) -> DataFrame:
    """Each user's entry point: the repository of their earliest AI event and its tier.

    Ties at the same instant go to the smaller repository name; rows without a time are
    left out.  A struct minimum keeps this a partially aggregated ``groupBy``.
    """
    first = F.min(F.struct("created_at", "repo_name", "repo_tier", "event_type", "month"))
    return (_with_user(events).where(F.col("created_at").isNotNull())
            .groupBy("username").agg(first.alias("_f"), F.count(F.lit(1)).alias("event_count"))
            .select("username", F.col("_f.repo_name").alias("first_repo"),
                    F.col("_f.repo_tier").alias("first_repo_tier"),
                    F.col("_f.event_type").alias("first_event_type"),
                    F.col("_f.created_at").alias("first_seen"),
                    F.col("_f.month").alias("first_month"), "event_count"))
