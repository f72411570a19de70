"""Activity over calendar time: daily and rolling active users, heatmap, cohorts, bots.

Distinct-user counts over trailing windows are computed from distinct (user, day) pairs,
each expanded to the days whose trailing window it falls in; this replaces a per-day
scan of raw events with a bounded (at most 28x) expansion of an already deduplicated set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from talentscope.config import DEFAULT_CONFIG, ScoringConfig
from talentscope.functions.text import is_bot_login
from talentscope.functions.timekeys import month_index, utc_date, utc_hour, utc_weekday


def daily_active_users(events: DataFrame) -> DataFrame:
    """Distinct users, events, repositories and score per UTC day."""
    return (events.where(F.col("created_at").isNotNull())
            .groupBy(utc_date(F.col("created_at")).alias("day")).agg(
                F.count_distinct("username").alias("active_users"),
                F.count(F.lit(1)).alias("events"),
                F.count_distinct("repo_name").alias("repos"),
                F.sum("event_score").alias("total_score"),
            ))


def rolling_active_users(events: DataFrame, windows: tuple[int, ...] = (1, 7, 28)) -> DataFrame:
    """Distinct users active in the trailing 1/7/28 days, for every day of the covered span."""
    longest = max(windows)
    user_days = (events.where(F.col("username").isNotNull() & F.col("created_at").isNotNull())
                 .select("username", utc_date(F.col("created_at")).alias("_d")).distinct())
    spread = user_days.select(
        "username", F.explode(F.sequence(F.lit(0), F.lit(longest - 1))).alias("_off"), "_d")
    spread = spread.select("username", "_off", F.date_add("_d", F.col("_off")).alias("day"))
    per_user_day = spread.groupBy("day", "username").agg(F.min("_off").alias("_off"))
    counts = per_user_day.groupBy("day").agg(*[
        F.count_if(F.col("_off") < w).alias(f"active_{w}d") for w in windows])
    span = user_days.agg(F.min("_d").alias("_lo"), F.max("_d").alias("_hi"))
    days = span.select(F.explode(F.sequence("_lo", "_hi")).alias("day"))
    out = days.join(counts, "day", "left")
    return out.select("day", *[F.coalesce(F.col(f"active_{w}d"), F.lit(0)).cast("long")
                               .alias(f"active_{w}d") for w in windows])


def activity_heatmap(events: DataFrame) -> DataFrame:
    """Events, users and score for each of the 168 (UTC weekday, hour) cells, zeros included."""
    agg = (events.where(F.col("created_at").isNotNull())
           .groupBy(utc_weekday(F.col("created_at")).alias("weekday"),
                    utc_hour(F.col("created_at")).alias("hour")).agg(
               F.count(F.lit(1)).alias("events"),
               F.count_distinct("username").alias("users"),
               F.sum("event_score").alias("total_score"),
           ))
    spark = events.sparkSession
    grid = (spark.range(1, 8).select(F.col("id").cast("int").alias("weekday"))
            .crossJoin(spark.range(0, 24).select(F.col("id").cast("int").alias("hour"))))
    return (grid.join(agg, ["weekday", "hour"], "left").select(
        "weekday", "hour",
        F.coalesce("events", F.lit(0)).cast("long").alias("events"),
        F.coalesce("users", F.lit(0)).cast("long").alias("users"),
        F.coalesce("total_score", F.lit(0.0)).alias("total_score")))


def bot_activity_share(events: DataFrame) -> DataFrame:
    """Per UTC month: events and score overall and from bot accounts, bot and human users."""
    bot = is_bot_login(F.col("username"))
    return (events.where(F.col("created_at").isNotNull()).groupBy("month").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(bot).alias("bot_events"),
        F.sum("event_score").alias("total_score"),
        F.coalesce(F.sum(F.when(bot, F.col("event_score"))), F.lit(0.0)).alias("bot_score"),
        F.count_distinct(F.when(bot, F.col("username"))).alias("bot_users"),
        F.count_distinct(F.when(~bot, F.col("username"))).alias("human_users"),
    ).select("month", "events", "bot_events", "total_score", "bot_score",
             (F.col("bot_score") / F.col("total_score")).alias("bot_score_share"),
             "bot_users", "human_users"))


def _first_month(monthly: DataFrame) -> DataFrame:
    w = Window.partitionBy("username")
    return monthly.withColumn("_first", F.min("month").over(w))


def new_users_monthly(monthly: DataFrame) -> DataFrame:
    """Active, new and returning users per month, and the score the newcomers bring."""
    m = _first_month(monthly)
    is_new = F.col("month") == F.col("_first")
    return m.groupBy("month").agg(
        F.count(F.lit(1)).alias("active_users"),
        F.count_if(is_new).alias("new_users"),
        F.count_if(~is_new).alias("returning_users"),
        F.coalesce(F.sum(F.when(is_new, F.col("monthly_score"))), F.lit(0.0))
         .alias("new_user_score"),
    )


def cohort_retention(monthly: DataFrame) -> DataFrame:
    """Share of each first-month cohort active at each age in calendar months."""
    m = _first_month(monthly).select(
        "username", F.col("_first").alias("cohort"),
        (month_index(F.col("month")) - month_index(F.col("_first"))).cast("int").alias("age"))
    sizes = m.where(F.col("age") == 0).groupBy("cohort").agg(
        F.count(F.lit(1)).alias("cohort_size"))
    active = m.groupBy("cohort", "age").agg(F.count(F.lit(1)).alias("active_users"))
    return (active.join(sizes, "cohort").select(
        "cohort", "age", "cohort_size", "active_users",
        (F.col("active_users") / F.col("cohort_size")).alias("retention")))


def approx_distinct_users_monthly(events: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog estimate of distinct users per month, with the exact event count."""
    return (events.where(F.col("username").isNotNull() & F.col("created_at").isNotNull())
            .groupBy("month").agg(
                F.approx_count_distinct("username", rsd).alias("approx_users"),
                F.count(F.lit(1)).alias("exact_events")))


def approx_user_score_quantiles(monthly: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p90/p99 of users' monthly scores, per month (bounded-memory sketch)."""
    q = F.percentile_approx("monthly_score", [0.5, 0.9, 0.99], accuracy)
    return monthly.groupBy("month").agg(F.count(F.lit(1)).alias("users"), q.alias("_q")).select(
        "month", "users", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"))


def talent_dashboard_monthly(monthly: DataFrame, tier_by_month: DataFrame,
                             category_monthly: DataFrame, leaderboard: DataFrame,
                             config: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per month: active and new users, events, score, users of the top tier, top group and user."""
    base = (monthly.join(tier_by_month.select("username", "month", "month_tier", "is_new"),
                         ["username", "month"], "left")
            .groupBy("month").agg(
                F.count(F.lit(1)).alias("active_users"),
                F.count_if(F.col("is_new")).alias("new_users"),
                F.sum("event_count").alias("events"),
                F.sum("monthly_score").alias("total_score"),
                F.count_if(F.col("month_tier") == config.tiers[0].name).alias("elite_users"),
            ))
    top_cat = category_monthly.groupBy("month").agg(
        F.max(F.struct(F.col("total_score"), (-F.col("category_id")).alias("_neg"),
                       F.col("category"))).alias("_c")
    ).select("month", F.col("_c.category").alias("top_category"))
    top_user = leaderboard.where(F.col("rank") == 1).select(
        "month", F.col("username").alias("top_user"))
    return (base.join(top_cat, "month", "left").join(top_user, "month", "left")
            .select("month", "active_users", "new_users", F.col("events").cast("long"),
                    "total_score", "elite_users", "top_category", "top_user"))
