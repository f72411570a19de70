"""The published talent tables: who did how much AI work in each month, and where they were then."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from talentscope.config import DEFAULT_CONFIG, ScoringConfig
from talentscope.functions import keywords as K
from talentscope.functions.text import is_bot_login
from talentscope.functions.timekeys import add_months_key, utc_month
from talentscope.operators.profiles import UNKNOWN, resolve_locations
from talentscope.operators.reviews import drop_rejected_repos


def monthly_talent(archive: DataFrame, repos: DataFrame, verdicts: DataFrame, profiles: DataFrame,
                   config: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Login, highest tier, score and events of every account and month, without bots.

    Repositories are classified by their current name; those judged not to be about AI are left out.
    Events are summed for each account, month and repository before anything is joined to them, so a
    busy bot or repository is a few rows by then.
    """
    weight = K.event_weight(F.col("type"), config)
    named = F.when(F.col("actor.login").isNotNull(), F.struct("created_at", F.col("actor.login").alias("login")))
    work = (archive.where(F.col("shard").between(config.month_start, config.month_end)
                          & F.col("actor.id").isNotNull() & F.col("created_at").isNotNull())
            .groupBy(F.col("actor.id").alias("actor_id"), utc_month(F.col("created_at")).alias("month"),
                     F.col("repo.id").alias("repo_id"), F.col("repo.name").alias("name"))
            .agg(F.sum(weight).alias("weight"), F.count("*").alias("events"), F.max(named).alias("latest")))
    current = repos.select("repo_id", "full_name")
    work = work.join(current, "repo_id", "left").withColumn("key", F.lower(F.coalesce("full_name", "name")))
    tier = K.repo_tier(F.col("key"), config)
    work = drop_rejected_repos(work.where(K.is_ai_name(F.col("key"), config)), verdicts).withColumn("tier", tier)
    talent = work.groupBy("actor_id", "month").agg(
        F.max("latest").alias("latest"), F.min(K.tier_rank(F.col("tier"), config)).alias("rank"),
        F.sum(F.col("weight") * K.tier_multiplier(F.col("tier"), config)).alias("monthly_score"),
        F.sum("events").alias("event_count"))
    bots = (archive.where(is_bot_login(F.col("actor.login"))).select(F.col("actor.id").alias("actor_id"))
            .unionByName(profiles.where("account_type = 'Bot'").select("actor_id")).where("actor_id IS NOT NULL").distinct())
    return talent.join(bots, "actor_id", "left_anti").select(
        "actor_id", "month", F.col("latest.login").alias("login"), K.tier_from_rank(F.col("rank"), config).alias("month_tier"),
        "monthly_score", "event_count")


def as_of_month(talent: DataFrame, profiles: DataFrame, place_names: DataFrame, countries: DataFrame) -> DataFrame:
    """Add the ``company`` and ``country`` of each account at the end of each month.

    They come from the latest snapshot taken before the month's end, or from the first one if all are
    later.  Each snapshot holds for a span of time, so a month meets exactly one of an account.
    """
    at = Window.partitionBy("actor_id").orderBy("snapshot_at")
    spans = (profiles.select("actor_id", "snapshot_at", "company", "location").dropDuplicates(["actor_id", "snapshot_at"])
             .withColumn("first", F.row_number().over(at) == 1).withColumn("next", F.lead("snapshot_at").over(at))
             .withColumn("snapshot", F.struct("actor_id", "snapshot_at")))
    places = resolve_locations(spans.select("snapshot", "location"), place_names, countries, key_col="snapshot")
    spans = spans.join(places.select("snapshot", "country"), "snapshot").drop("snapshot", "location")
    following = F.to_timestamp(F.concat(add_months_key(F.col("month"), 1), F.lit("01+00:00")), "yyyyMMddXXX")
    holds = ((F.col("t.actor_id") == F.col("s.actor_id")) & (F.col("first") | (F.col("snapshot_at") < F.col("end")))
             & (F.col("next").isNull() | (F.col("next") >= F.col("end"))))
    return (talent.withColumn("end", following).alias("t").join(spans.alias("s"), holds, "left")
            .select(*[F.col(f"t.{c}") for c in talent.columns], "company", F.coalesce("country", F.lit(UNKNOWN)).alias("country")))


def talent_map(talent: DataFrame) -> DataFrame:
    """Users and score of each month and country."""
    return talent.groupBy("month", "country").agg(F.count("*").alias("user_count"), F.sum("monthly_score").alias("total_score"))


def talent_dashboard(talent: DataFrame) -> DataFrame:
    """Users and score of each month and tier."""
    return talent.groupBy("month", "month_tier").agg(F.count("*").alias("user_count"), F.sum("monthly_score").alias("total_score"))


def check_totals(talent: DataFrame, *views: DataFrame) -> None:
    """Raise an error unless every view has the talent table's users and score in each month."""
    totals = lambda df, users: df.groupBy("month").agg(users.alias("users"), F.sum("score").alias("score"))
    want = totals(talent.select("month", F.col("monthly_score").alias("score")), F.count("*"))
    for view in views:
        got = totals(view.select("month", "user_count", F.col("total_score").alias("score")), F.sum("user_count"))
        wrong = want.alias("w").join(got.alias("g"), "month", "full").where(
            ~F.col("w.users").eqNullSafe(F.col("g.users")) | ~F.col("w.score").eqNullSafe(F.col("g.score")))
        if row := wrong.select("month").first():
            raise ValueError(f"totals of month {row.month} differ from the talent table's")
