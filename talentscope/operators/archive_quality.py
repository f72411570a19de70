"""Archive hygiene: repeated deliveries, late rows, per-shard quality, identity histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from talentscope.config import DEFAULT_CONFIG, ScoringConfig
from talentscope.functions.text import is_bot_login
from talentscope.functions.timekeys import month_index, utc_month
from talentscope.sources.archive import ARCHIVE_COLUMNS


def dedup_archive_events(raw: DataFrame) -> DataFrame:
    """One row per distinct ``event_id``; copies are identical, so any copy serves.

    Copies of an event share their shard, so the shuffle key is ``(shard, event_id)``:
    the same volume as keying on the id alone, but it keeps each output partition inside
    one shard for the partitioned write that usually follows.
    """
    return raw.dropDuplicates(["shard", "event_id"]).select(*ARCHIVE_COLUMNS)


def late_arrivals(raw: DataFrame) -> DataFrame:
    """Rows whose UTC event month differs from their delivery shard, with the month offset."""
    ev_month = utc_month(F.col("created_at"))
    return (raw.where(F.col("created_at").isNotNull())
            .select("event_id", "shard", ev_month.alias("event_month"), "created_at")
            .where(F.col("event_month") != F.col("shard"))
            .select("event_id", "shard", "event_month",
                    (month_index(F.col("shard")) - month_index(F.col("event_month")))
                    .cast("int").alias("months_late"),
                    "created_at"))


def archive_quality_by_shard(raw: DataFrame, config: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per-shard counts of rows, duplicates, nulls, late rows, unweighted types and bot rows."""
    weighted = [name for name, _ in config.weights]
    late = F.col("created_at").isNotNull() & (utc_month(F.col("created_at")) != F.col("shard"))
    return raw.groupBy("shard").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("event_id").alias("distinct_events"),
        F.count_if(F.col("type").isNull()).alias("null_type"),
        F.count_if(F.col("actor").isNull()).alias("null_actor"),
        F.count_if(F.col("actor.login").isNull()).alias("null_login"),
        F.count_if(F.col("repo.name").isNull()).alias("null_repo_name"),
        F.count_if(F.col("created_at").isNull()).alias("null_created_at"),
        F.count_if(F.col("payload").isNull()).alias("null_payload"),
        F.count_if(late).alias("late_rows"),
        F.count_if(F.col("type").isNotNull() & ~F.col("type").isin(*weighted)).alias("unweighted_type"),
        F.count_if(is_bot_login(F.col("actor.login"))).alias("bot_rows"),
    ).select("shard", "rows", "distinct_events",
             (F.col("rows") - F.col("distinct_events")).alias("duplicate_rows"),
             "null_type", "null_actor", "null_login", "null_repo_name", "null_created_at",
             "null_payload", "late_rows", "unweighted_type", "bot_rows")


def actor_login_history(raw: DataFrame, profiles: DataFrame) -> DataFrame:
    """Every (account id, login) seen in events or profile snapshots, with first/last sighting."""
    ev = (raw.where(F.col("actor.id").isNotNull() & F.col("actor.login").isNotNull())
          .groupBy(F.col("actor.id").alias("actor_id"), F.col("actor.login").alias("login"))
          .agg(F.min("created_at").alias("_f1"), F.max("created_at").alias("_l1"),
               F.count(F.lit(1)).alias("event_sightings")))
    pr = (profiles.where(F.col("actor_id").isNotNull() & F.col("login").isNotNull())
          .groupBy("actor_id", "login")
          .agg(F.min("snapshot_at").alias("_f2"), F.max("snapshot_at").alias("_l2"),
               F.count(F.lit(1)).alias("profile_sightings")))
    j = ev.join(pr, ["actor_id", "login"], "full_outer").select(
        "actor_id", "login",
        F.least("_f1", "_f2").alias("first_seen"),
        F.greatest("_l1", "_l2").alias("last_seen"),
        F.coalesce("event_sightings", F.lit(0)).cast("long").alias("event_sightings"),
        F.coalesce("profile_sightings", F.lit(0)).cast("long").alias("profile_sightings"))
    w = Window.partitionBy("actor_id")
    latest = F.max(F.struct(F.col("last_seen").isNotNull().alias("_t"), F.col("last_seen"),
                            F.col("login"))).over(w)
    wl = Window.partitionBy("actor_id", F.lower(F.col("login")))
    return j.select(
        "actor_id", "login", "first_seen", "last_seen", "event_sightings", "profile_sightings",
        (latest["login"] == F.col("login")).alias("is_latest"),
        F.count(F.lit(1)).over(wl).alias("case_variants"))


def repo_name_history(raw: DataFrame, repos: DataFrame) -> DataFrame:
    """Every (repository id, name) seen in the archive, beside the current name."""
    seen = (raw.where(F.col("repo.name").isNotNull())
            .groupBy(F.col("repo.id").alias("repo_id"), F.col("repo.name").alias("repo_name"))
            .agg(F.min("created_at").alias("first_seen"), F.max("created_at").alias("last_seen"),
                 F.count(F.lit(1)).alias("event_count")))
    cur = repos.select("repo_id", F.col("full_name").alias("current_name"))
    return seen.join(cur, "repo_id", "left").select(
        "repo_id", "repo_name", "current_name", "first_seen", "last_seen", "event_count",
        F.coalesce(F.col("repo_name") == F.col("current_name"), F.lit(False)).alias("is_current"))
