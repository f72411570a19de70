"""Classify repository names and audit the keyword taxonomy.

Per-keyword work (matched keyword lists, hit counts) runs on *distinct* names, not on
events: names are reduced first, every keyword test runs once per name, and per-name
statistics are joined back.  The keyword dimension itself is the configuration (177
rows), so it is broadcast.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from talentscope.config import DEFAULT_CONFIG, ScoringConfig
from talentscope.functions import keywords as K
from talentscope.functions.text import is_bot_login
from talentscope.operators.scoring import score_events


def keyword_dimension(spark: SparkSession, config: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per filter keyword: group id and whether it is a tier keyword."""
    groups = config.keyword_groups()
    tier_kws = config.tier_keywords()
    rows = [(kw, groups[kw], kw in tier_kws) for kw in config.all_keywords()]
    schema = T.StructType([
        T.StructField("keyword", T.StringType(), False),
        T.StructField("group_id", T.IntegerType(), False),
        T.StructField("is_tier_keyword", T.BooleanType(), False),
    ])
    return spark.createDataFrame(rows, schema)


def classify_names(names: DataFrame, config: ScoringConfig = DEFAULT_CONFIG,
                   name_col: str = "repo_name") -> DataFrame:
    """Add ``repo_key``, ``is_ai``, ``repo_tier``, ``repo_multiplier`` and ``matched_keywords``."""
    key = F.lower(F.col(name_col))
    return (names.withColumn("repo_key", key)
            .withColumn("matched_keywords", K.matched_keywords(F.col("repo_key"), config))
            .withColumn("is_ai", F.size("matched_keywords") > 0)
            .withColumn("repo_tier", K.repo_tier(F.col("repo_key"), config))
            .withColumn("repo_multiplier", K.tier_multiplier(F.col("repo_tier"), config)))


def repo_name_classification(raw: DataFrame, config: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per distinct non-null repository name of the archive (all shards)."""
    names = (raw.where(F.col("repo.name").isNotNull())
             .groupBy(F.col("repo.name").alias("repo_name"))
             .agg(F.count(F.lit(1)).alias("event_count")))
    return classify_names(names, config).select(
        "repo_name", "repo_key", "is_ai", "repo_tier", "repo_multiplier", "matched_keywords",
        "event_count")


def keyword_hit_counts(events: DataFrame, config: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Events, names, users and score admitted by each keyword; keywords without hits included."""
    per_name_user = events.groupBy("repo_name", "username").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("event_score").alias("_s"))
    name_kw = (events.select("repo_name").distinct()
               .select("repo_name", F.explode(K.matched_keywords(F.lower(F.col("repo_name")), config))
                       .alias("keyword")))
    hits = per_name_user.join(name_kw, "repo_name").groupBy("keyword").agg(
        F.sum("_n").alias("event_count"),
        F.count_distinct("repo_name").alias("repo_count"),
        F.count_distinct("username").alias("user_count"),
        F.sum("_s").alias("total_score"),
    )
    dim = keyword_dimension(events.sparkSession, config)
    return dim.join(hits, "keyword", "left").select(
        "keyword", "group_id", "is_tier_keyword",
        F.coalesce("event_count", F.lit(0)).cast("long").alias("event_count"),
        F.coalesce("repo_count", F.lit(0)).cast("long").alias("repo_count"),
        F.coalesce("user_count", F.lit(0)).cast("long").alias("user_count"),
        F.coalesce("total_score", F.lit(0.0)).alias("total_score"))


def _standalone_pattern(keywords) -> str:
    # Some keyword occurrence with neither neighbour a letter or digit.  The alternation
    # lists every keyword (longest first) so a contained keyword never hides a longer one.
    alts = "|".join(re.escape(k) for k in sorted(set(keywords), key=lambda k: (-len(k), k)))
    return f"(?<![a-z0-9])(?:{alts})(?![a-z0-9])"


def standalone_keyword(key: Column, config: ScoringConfig = DEFAULT_CONFIG) -> Column:
    """True when some keyword occurs in ``key`` with no letter or digit right before or after it."""
    return key.rlike(_standalone_pattern(config.all_keywords()))


def false_positive_candidates(events: DataFrame, config: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Kept names whose every keyword occurrence is embedded in a longer word."""
    per_name = events.groupBy("repo_name").agg(
        F.count(F.lit(1)).alias("event_count"), F.sum("event_score").alias("total_score"))
    key = F.lower(F.col("repo_name"))
    standalone = key.rlike(_standalone_pattern(config.all_keywords()))
    return (per_name.where(~standalone)
            .select("repo_name", K.matched_keywords(key, config).alias("matched_keywords"),
                    "event_count", "total_score"))


def rescore_by_current_name(raw_in_range: DataFrame, repos: DataFrame,
                            config: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Apply the filter and scoring to each repository's current name instead of the stored one."""
    current = repos.select(F.col("repo_id").alias("_rid"), F.col("full_name").alias("_full"))
    ev = raw_in_range.select(
        "event_id", F.col("actor.login").alias("username"), F.col("type").alias("event_type"),
        F.col("repo.id").alias("repo_id"), F.col("repo.name").alias("original_name"),
        "created_at")
    j = ev.join(current, ev["repo_id"] == current["_rid"], "left")
    j = j.withColumn("current_name", F.coalesce(F.col("_full"), F.col("original_name")))
    kept = j.where(K.is_ai_name(F.lower(F.col("current_name")), config))
    scored = score_events(kept, config, name_column="current_name")
    return scored.select("event_id", "username", "event_type", "repo_id", "original_name",
                         "current_name", "created_at", "repo_tier", "event_score")


def keyword_first_seen(events: DataFrame, config: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """First UTC month in which each keyword admitted an event, and that month's activity.

    Keywords without any event are left out.  Per-keyword work runs on distinct
    (name, month) pairs, never on raw events.
    """
    name_month = (events.where(F.col("created_at").isNotNull())
                  .groupBy("repo_name", "month").agg(F.count(F.lit(1)).alias("_n"),
                                                     F.sum("event_score").alias("_s")))
    kw = (name_month.select("repo_name").distinct()
          .select("repo_name", F.explode(K.matched_keywords(F.lower(F.col("repo_name")), config))
                  .alias("keyword")))
    hits = name_month.join(kw, "repo_name")
    first = hits.groupBy("keyword").agg(F.min("month").alias("first_month"))
    return (hits.join(first, "keyword").where(F.col("month") == F.col("first_month"))
            .groupBy("keyword", "first_month").agg(
                F.sum("_n").alias("first_month_events"),
                F.count_distinct("repo_name").alias("first_month_repos"),
                F.sum("_s").alias("first_month_score")))


def taxonomy_change_impact(raw: DataFrame, base: ScoringConfig, revised: ScoringConfig, months: tuple[str, str]) -> DataFrame:
    """Repository names that ``revised`` admits, drops or puts into another tier than ``base``.

    Rows of the shards in ``months`` are summed for each name first, in one pass over the archive, so
    both configurations are tested on names, not on events.  ``NONE`` is the tier of a dropped name.
    """
    configs = {"base": base, "revised": revised}
    rows = raw.where(F.col("shard").between(*months) & F.col("repo.name").isNotNull())
    per_user = rows.groupBy(F.col("repo.name").alias("repo_name"), F.col("actor.login").alias("login")).agg(
        F.count("*").alias("n"), *[F.sum(K.event_weight(F.col("type"), c)).alias(f"{k}_weight") for k, c in configs.items()])
    names = per_user.groupBy("repo_name").agg(F.sum("n").alias("event_count"), F.count("login").alias("user_count"),
                                              *[F.sum(f"{k}_weight").alias(f"{k}_weight") for k in configs])
    key = F.lower("repo_name")
    for k, c in configs.items():
        names = names.withColumn(f"{k}_tier", F.when(K.is_ai_name(key, c), K.repo_tier(key, c)).otherwise("NONE"))
    scores = [F.when(F.col(f"{k}_tier") == "NONE", 0.0).otherwise(
        F.col(f"{k}_weight") * K.tier_multiplier(F.col(f"{k}_tier"), c)).alias(f"{k}_score") for k, c in configs.items()]
    return names.where("base_tier <> revised_tier").select(
        "repo_name", "base_tier", "revised_tier", "event_count", "user_count", *scores)


def missing_keyword_candidates(raw: DataFrame, verdicts: DataFrame, config: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Words of dropped repository names, and how much more AI users are drawn to them than others.

    ``lift`` compares the share of AI users among a word's users with that among all users of dropped
    names.  Users and repositories are counted as rows of their own for each word, so a frequent word
    is spread over tasks.
    """
    seen = (raw.where(F.col("shard").between(config.month_start, config.month_end) & F.col("repo.name").isNotNull()
                      & F.col("actor.login").isNotNull() & ~is_bot_login(F.col("actor.login")))
            .select(F.col("repo.id").alias("repo_id"), F.lower("repo.name").alias("key"), F.col("actor.login").alias("login"))
            .distinct().withColumn("kept", K.is_ai_name(F.col("key"), config)))
    fans = seen.groupBy("login").agg(F.max("kept").cast("int").alias("fan"))
    dropped = seen.where(~F.col("kept"))
    share = (dropped.select("login").distinct().join(fans, "login").agg(F.avg("fan")).first()[0]) or None
    words = dropped.withColumn("word", F.explode(F.array_distinct(F.regexp_extract_all(
        F.regexp_replace("key", "^[^/]*/", ""), F.lit("([a-z0-9]+)"), F.lit(1)))))
    users = (words.select("word", "login").distinct().join(fans, "login").groupBy("word")
             .agg(F.count("*").alias("user_count"), F.sum("fan").alias("ai_user_count")))
    judged = lambda v: F.count_if(F.col("verdict") == v)
    repos = (words.select("word", "repo_id").distinct().join(verdicts.select("repo_id", "verdict"), "repo_id", "left").groupBy("word")
             .agg(F.count("repo_id").alias("repo_count"), judged("ai").alias("judged_ai"), judged("not_ai").alias("judged_not_ai")))
    return users.join(repos, "word").select(
        "word", "repo_count", "user_count", "ai_user_count",
        (F.col("ai_user_count") / F.col("user_count") / F.lit(share).cast("double")).alias("lift"), "judged_ai", "judged_not_ai")
