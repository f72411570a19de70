"""How people relate through repositories and organizations: shared members, early arrivals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from talentscope.functions.text import is_bot_login
from talentscope.operators.ranking import competition_rank_desc


def shared_members(members: DataFrame, group: str, member: str, block: int = 1000) -> DataFrame:
    """``(a, b, shared)`` for every two groups with a common member, ``a < b``.

    ``members`` has distinct pairs of both columns.  A member of many groups would give one task all
    pairs of them.  Its groups are therefore cut into blocks of about ``block``, and each block meets
    all its groups in a join key of its own.
    """
    m = members.select(F.col(group).alias("g"), F.col(member).alias("m"))
    blocks = m.groupBy("m").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks")).where("blocks > 1")
    m = m.join(blocks, "m", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    own = m.select("m", F.col("g").alias("a"), F.pmod(F.xxhash64("g"), "blocks").cast("int").alias("block"))
    every = m.select("m", F.col("g").alias("b"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    return own.join(every, ["m", "block"]).where("a < b").groupBy("a", "b").agg(F.count("*").alias("shared"))


def org_member_overlap(events: DataFrame) -> DataFrame:
    """Organizations that share contributors, most first.

    ``events`` need ``org_id`` and ``org_login``.  Starring and forking don't make a contributor, and
    bots are left out.
    """
    ev = events.where(F.col("org_id").isNotNull() & F.col("actor_id").isNotNull())
    bots = events.where(is_bot_login(F.col("username"))).select("actor_id").distinct()
    active = ~F.coalesce(F.col("event_type").isin("WatchEvent", "ForkEvent"), F.lit(False))
    members = ev.where(active).select("org_id", "actor_id").distinct().join(bots, "actor_id", "left_anti")
    latest = F.max(F.struct(F.col("created_at").isNotNull(), "created_at", "org_login"))
    orgs = ev.groupBy("org_id").agg(latest["org_login"].alias("login")).join(
        members.groupBy("org_id").agg(F.count("*").alias("contributors")), "org_id")
    side = lambda s: orgs.select(F.col("org_id").alias(s), F.col("login").alias(f"login_{s}"),
                                 F.col("contributors").alias(f"contributors_{s}"))
    pairs = shared_members(members, "org_id", "actor_id").join(side("a"), "a").join(side("b"), "b")
    ranked = competition_rank_desc(pairs, "shared", "position")
    return ranked.select(
        F.col("a").alias("org_a"), F.col("b").alias("org_b"), "login_a", "login_b", "contributors_a", "contributors_b",
        F.col("shared").alias("shared_contributors"),
        (F.col("shared") / (F.col("contributors_a") + F.col("contributors_b") - F.col("shared"))).alias("jaccard"), "position")


def early_adopters(contributions: DataFrame) -> DataFrame:
    """How many of the people met on AI repositories arrived later than the user.

    ``contributions`` has one row for each ``username`` and ``repo_name`` with ``first_seen``.  People
    who arrive at the same instant don't follow each other.  A repository's arrivals are counted for
    each hour first, so that no task has to order all people of a popular one.
    """
    arrivals = (contributions.where(F.col("first_seen").isNotNull() & F.col("username").isNotNull()
                                    & ~is_bot_login(F.col("username")))
                .select("username", F.col("repo_name").alias("repo"), F.unix_micros("first_seen").alias("at"))
                .withColumn("hour", F.floor(F.col("at") / F.lit(3_600_000_000))))
    hours = arrivals.groupBy("repo", "hour").agg(F.count("*").alias("arrived"))
    whole = Window.partitionBy("repo")
    hours = hours.select("repo", "hour", F.sum("arrived").over(whole).alias("people"),
                         F.sum("arrived").over(whole.orderBy("hour").rowsBetween(Window.unboundedPreceding, 0)).alias("until"))
    latest_first = Window.partitionBy("repo", "hour").orderBy(F.col("at").desc())
    placed = arrivals.withColumn("later", F.rank().over(latest_first) - 1).join(hours, ["repo", "hour"])
    return (placed.where("people > 1").groupBy("username")
            .agg(F.count("*").alias("repo_count"), F.sum(F.col("people") - 1).alias("others"),
                 F.sum(F.col("people") - F.col("until") + F.col("later")).alias("followers"))
            .withColumn("lead_share", F.col("followers") / F.col("others")))
