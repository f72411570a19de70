"""Repository, owner and organization views of AI activity, including payload-derived counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from talentscope.config import DEFAULT_CONFIG, ScoringConfig
from talentscope.functions import keywords as K
from talentscope.functions.text import is_bot_login
from talentscope.operators.ranking import top_k_per_group
from talentscope.session import checkpoint_root


def repo_scores(events: DataFrame, config: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per repository id: events, users, names seen, score, span, and the latest name's tier."""
    latest = F.max(F.when(F.col("created_at").isNotNull(),
                          F.struct("created_at", "repo_name")))
    agg = events.groupBy("repo_id").agg(
        latest.alias("_latest"),
        F.max("repo_name").alias("_max_name"),
        F.count(F.lit(1)).alias("event_count"),
        F.count_distinct("username").alias("user_count"),
        F.count_distinct("repo_name").alias("names_seen"),
        F.sum("event_score").alias("total_score"),
        F.min("created_at").alias("first_seen"),
        F.max("created_at").alias("last_seen"),
    )
    name = F.coalesce(F.col("_latest.repo_name"), F.col("_max_name"))
    return agg.select(
        "repo_id", name.alias("latest_name"),
        K.repo_tier(F.lower(name), config).alias("repo_tier"),
        "event_count", "user_count", "names_seen", "total_score", "first_seen", "last_seen")


def top_repos_monthly(events: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` repository names with the most score in each UTC month."""
    per = (events.where(F.col("created_at").isNotNull())
           .groupBy("month", "repo_name").agg(
               F.sum("event_score").alias("total_score"),
               F.count(F.lit(1)).alias("event_count"),
               F.count_distinct("username").alias("user_count")))
    top = top_k_per_group(per, ["month"], [F.col("total_score").desc(), F.col("repo_name").asc()], k)
    return top.select("month", F.col("rank").cast("int"), "repo_name", "total_score",
                      "event_count", "user_count")


def emerging_repos(events: DataFrame, recent: tuple[str, str], prior: tuple[str, str], k: int = 50) -> DataFrame:
    """Names whose score rose most from the ``prior`` months to the ``recent`` months."""
    ev = events.where(F.col("created_at").isNotNull())
    is_recent = F.col("month").between(*recent)
    is_prior = F.col("month").between(*prior)
    per = (ev.where(is_recent | is_prior).groupBy("repo_name").agg(
        F.coalesce(F.sum(F.when(is_prior, F.col("event_score"))), F.lit(0.0)).alias("prior_score"),
        F.coalesce(F.sum(F.when(is_recent, F.col("event_score"))), F.lit(0.0)).alias("recent_score"),
        F.count_distinct(F.when(is_recent, F.col("username"))).alias("recent_users"),
    ).where(F.col("recent_score") > 0)
     .withColumn("growth", F.col("recent_score") - F.col("prior_score")))
    # One global top-k: a single window partition holds at most k rows per map task
    # thanks to the partial group limit.
    top = top_k_per_group(per.withColumn("_all", F.lit(0)), ["_all"],
                          [F.col("growth").desc(), F.col("repo_name").asc()], k)
    return top.select(F.col("rank").cast("int"), "repo_name", "prior_score", "recent_score",
                      "growth", "recent_users")


def repo_star_growth(events: DataFrame) -> DataFrame:
    """Stars (watch events) per repository name and month, with running totals."""
    per = (events.where((F.col("event_type") == "WatchEvent") & F.col("created_at").isNotNull())
           .groupBy("repo_name", "month").agg(
               F.count(F.lit(1)).alias("stars"),
               F.count_distinct("username").alias("stargazers")))
    w = (Window.partitionBy("repo_name").orderBy("month")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return per.withColumn("cumulative_stars", F.sum("stars").over(w).cast("long"))


def owner_scores(events: DataFrame, config: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per lower-cased owner (text before the first '/'): repositories, events, users, score, top tier."""
    owner = F.substring_index(F.col("repo_key"), "/", 1)
    return events.groupBy(owner.alias("owner")).agg(
        F.count_distinct("repo_key").alias("repo_count"),
        F.count(F.lit(1)).alias("event_count"),
        F.count_distinct("username").alias("user_count"),
        F.sum("event_score").alias("total_score"),
        F.min(K.tier_rank(F.col("repo_tier"), config)).alias("_r"),
    ).select("owner", "repo_count", "event_count", "user_count", "total_score",
             K.tier_from_rank(F.col("_r"), config).alias("top_tier"))


def org_talent_scores(events: DataFrame) -> DataFrame:
    """Per organization id (events need ``org_id`` and ``org_login``): reach, volume, bot share."""
    ev = events.where(F.col("org_id").isNotNull())
    # Greatest created_at with nulls last, ties to the greatest login: struct max over
    # (has_time, created_at, login) puts rows without a time below every timed row.
    latest = F.max(F.struct(F.col("created_at").isNotNull().alias("_t"),
                            F.col("created_at"), F.col("org_login")))
    return ev.groupBy("org_id").agg(
        latest.alias("_l"),
        F.count_distinct("repo_id").alias("repo_count"),
        F.count_distinct("actor_id").alias("user_count"),
        F.count(F.lit(1)).alias("event_count"),
        F.count_if(is_bot_login(F.col("username"))).alias("bot_events"),
        F.sum("event_score").alias("total_score"),
    ).select("org_id", F.col("_l.org_login").alias("org_login"), "repo_count", "user_count",
             "event_count", "bot_events", "total_score")


def release_cadence(events: DataFrame, recent: tuple[str, str]) -> DataFrame:
    """Releases per repository name: count, span, mean days between, releases in the ``recent`` months."""
    rel = (events.where((F.col("event_type") == "ReleaseEvent") & F.col("created_at").isNotNull())
           .dropDuplicates(["event_id"]))
    agg = rel.groupBy("repo_name").agg(
        F.count(F.lit(1)).alias("release_count"),
        F.min("created_at").alias("first_release"),
        F.max("created_at").alias("last_release"),
        F.count_if(F.col("month").between(*recent)).alias("releases_last_90d"),
    )
    span_days = (F.unix_micros("last_release") - F.unix_micros("first_release")) / F.lit(86_400e6)
    return agg.select(
        "repo_name", "release_count", "first_release", "last_release",
        F.when(F.col("release_count") > 1, span_days / (F.col("release_count") - 1))
         .alias("mean_days_between"),
        "releases_last_90d")


_PUSH_PAYLOAD = T.StructType([
    T.StructField("size", T.LongType()),
    T.StructField("distinct_size", T.LongType()),
])

_PR_PAYLOAD = T.StructType([
    T.StructField("action", T.StringType()),
    T.StructField("pull_request", T.StructType([
        T.StructField("merged", T.BooleanType()),
        T.StructField("additions", T.LongType()),
        T.StructField("deletions", T.LongType()),
    ])),
])


def push_commit_volume(events: DataFrame) -> DataFrame:
    """Pushes, commits and distinct commits per (user, month) from push payloads."""
    push = (events.where((F.col("event_type") == "PushEvent") & F.col("username").isNotNull()
                         & F.col("created_at").isNotNull())
            # Parsed first, so that copies are dropped by shuffling a few numbers instead of payloads.
            .select("event_id", "username", "month", "repo_name", F.from_json("payload", _PUSH_PAYLOAD).alias("_p"))
            .dropDuplicates(["event_id"]))
    return push.groupBy("username", "month").agg(
        F.count(F.lit(1)).alias("pushes"),
        F.coalesce(F.sum("_p.size"), F.lit(0)).cast("long").alias("commits"),
        F.coalesce(F.sum("_p.distinct_size"), F.lit(0)).cast("long").alias("distinct_commits"),
        F.count_distinct("repo_name").alias("repo_count"),
    )


def merged_pull_requests(events: DataFrame) -> DataFrame:
    """Pull request events, opened, merged and closed-unmerged per user, with merged line counts."""
    pr = (events.where((F.col("event_type") == "PullRequestEvent") & F.col("username").isNotNull())
          .select("event_id", "username", F.from_json("payload", _PR_PAYLOAD).alias("_p"))
          .dropDuplicates(["event_id"]))
    action = F.col("_p.action")
    merged_flag = F.col("_p.pull_request.merged")
    is_merged = (action == "closed") & (merged_flag == F.lit(True))
    is_closed_unmerged = (action == "closed") & F.coalesce(~merged_flag, F.lit(True))
    return pr.groupBy("username").agg(
        F.count(F.lit(1)).alias("pr_events"),
        F.count_if(action == "opened").alias("opened"),
        F.count_if(is_merged).alias("merged"),
        F.count_if(is_closed_unmerged).alias("closed_unmerged"),
        F.coalesce(F.sum(F.when(is_merged, F.coalesce("_p.pull_request.additions", F.lit(0)))),
                   F.lit(0)).cast("long").alias("additions"),
        F.coalesce(F.sum(F.when(is_merged, F.coalesce("_p.pull_request.deletions", F.lit(0)))),
                   F.lit(0)).cast("long").alias("deletions"),
    )


def resolve_fork_roots(repos: DataFrame, max_iterations: int = 64) -> DataFrame:
    """``(repo_id, root_id)`` for every repository, following ``parent_id`` to the top.

    Pointer doubling: each round replaces a repository's pointer by its pointer's pointer,
    so chains of length L resolve in about log2(L) joins over the repository table.  A
    parent without a row ends the chain.  Lineage is cut every round with a reliable
    checkpoint so long chains do not grow the plan.
    """
    checkpoint_root(repos.sparkSession)
    ids = repos.select("repo_id").distinct()
    ptr = (repos.select("repo_id", "parent_id")
           .join(ids.withColumnRenamed("repo_id", "parent_id").withColumn("_ok", F.lit(True)),
                 "parent_id", "left")
           .select("repo_id", F.when(F.col("_ok"), F.col("parent_id"))
                   .otherwise(F.col("repo_id")).alias("ptr")))
    for _ in range(max_iterations):
        nxt = ptr.alias("a").join(ptr.alias("b"), F.col("a.ptr") == F.col("b.repo_id"), "left").select(
            F.col("a.repo_id").alias("repo_id"),
            F.coalesce(F.col("b.ptr"), F.col("a.ptr")).alias("ptr"))
        nxt = nxt.checkpoint()
        changed = nxt.alias("n").join(ptr.alias("p"), "repo_id").where(
            F.col("n.ptr") != F.col("p.ptr")).limit(1).count()
        ptr = nxt
        if changed == 0:
            return ptr.withColumnRenamed("ptr", "root_id")
    raise RuntimeError(f"fork chains did not end within {max_iterations} rounds; do forks name each other as parents?")


def fork_root_attribution(events: DataFrame, repos: DataFrame) -> DataFrame:
    """Credit AI activity on forks to the root repository of each fork chain."""
    roots = resolve_fork_roots(repos)
    names = repos.select(F.col("repo_id").alias("root_id"), F.col("full_name").alias("root_name"))
    # Summed for each repository first, so that a popular one joins as a single row.
    per_repo = events.groupBy("repo_id").agg(F.count("*").alias("_n"), F.sum("event_score").alias("_score"))
    per_repo = (per_repo.join(roots, "repo_id", "left")
                .withColumn("root_id", F.coalesce(F.col("root_id"), F.col("repo_id"))))
    agg = per_repo.groupBy("root_id").agg(
        F.count("repo_id").alias("repos_in_tree"),
        F.sum("_n").alias("event_count"),
        F.sum(F.when(F.col("repo_id") != F.col("root_id"), F.col("_n")).otherwise(0)).alias("fork_events"),
        F.sum("_score").alias("total_score"),
    )
    return agg.join(names, "root_id", "left").select(
        "root_id", "root_name", "repos_in_tree", "event_count", "fork_events", "total_score")



def repo_language_mix(events: DataFrame, repos: DataFrame) -> DataFrame:
    """Per (UTC month, main repository language): events, users, score and share of the month.

    The language comes from the repository table by id; repositories without a row or a
    language count under ``UNKNOWN``.
    """
    lang = repos.select("repo_id", F.coalesce("language", F.lit("UNKNOWN")).alias("language"))
    per_user = (events.where(F.col("created_at").isNotNull()).groupBy("month", "repo_id", "username")
                .agg(F.count("*").alias("_n"), F.sum("event_score").alias("_score")).join(lang, "repo_id", "left")
                .withColumn("language", F.coalesce("language", F.lit("UNKNOWN"))))
    per = per_user.groupBy("month", "language").agg(
        F.sum("_n").alias("event_count"),
        F.count_distinct("username").alias("user_count"),
        F.sum("_score").alias("total_score"))
    w = Window.partitionBy("month")
    return per.withColumn("score_share", F.col("total_score") / F.sum("total_score").over(w))
