"""What draws people to repositories: newcomers around releases, and stars that look bought."""

from __future__ import annotations

import itertools
import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from talentscope.config import DEFAULT_CONFIG, ScoringConfig
from talentscope.functions.text import is_bot_login
from talentscope.functions.timekeys import add_months_key, utc_date
from talentscope.session import checkpoint_root

DAY, HOUR = 86_400_000_000, 3_600_000_000  # in microseconds


def without_bots(events: DataFrame) -> DataFrame:
    """Events of known accounts that never used a bot's login."""
    bots = events.where(is_bot_login(F.col("username"))).select("actor_id").distinct()
    return events.where(F.col("actor_id").isNotNull()).join(bots, "actor_id", "left_anti")


def release_newcomers(events: DataFrame, days: int = 28, config: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Accounts that first came to a repository in the ``days`` before and after each release.

    ``events`` are AI events with ``payload``.  A count is null if its days reach outside the
    configured months.  Newcomers at the very instant of the release count on neither side.

    Each release asks four times how many had arrived by an instant.  Arrivals are summed by hour
    first, so that a popular repository is counted hour by hour in many tasks.
    """
    events = events.where(F.col("repo_id").isNotNull() & F.col("created_at").isNotNull())
    arrivals = (without_bots(events).groupBy("repo_id", "actor_id").agg(F.min(F.unix_micros("created_at")).alias("at"))
                .select("repo_id", "at", F.lit(1).alias("arrived"), F.lit(None).cast("long").alias("event_id"),
                        F.lit(None).cast("string").alias("side"), F.lit(0).alias("sign")))
    releases = events.where(F.col("event_type") == "ReleaseEvent").dropDuplicates(["event_id"])
    at, span = F.unix_micros("created_at"), days * DAY
    ask = lambda side, sign, by: F.struct(by.alias("at"), F.lit(side).alias("side"), F.lit(sign).alias("sign"))
    asked = (releases.select("event_id", "repo_id", F.explode(F.array(
        ask("after", 1, at + span), ask("after", -1, at), ask("before", 1, at - 1), ask("before", -1, at - span - 1))).alias("q"))
             .select("repo_id", "q.at", F.lit(0).alias("arrived"), "event_id", "q.side", "q.sign"))
    points = arrivals.unionByName(asked).withColumn("hour", F.floor(F.col("at") / HOUR))
    earlier = Window.partitionBy("repo_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = (points.groupBy("repo_id", "hour").agg(F.sum("arrived").alias("n"))
             .select("repo_id", "hour", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("earlier")))
    so_far = F.sum("arrived").over(Window.partitionBy("repo_id", "hour").orderBy("at"))  # ties included
    by = (points.withColumn("so_far", so_far).where("event_id IS NOT NULL").join(hours, ["repo_id", "hour"])
          .withColumn("n", F.col("sign") * (F.col("earlier") + F.col("so_far"))))
    side = lambda s: F.sum(F.when(F.col("side") == s, F.col("n"))).alias(s)
    counts = by.groupBy("event_id").agg(side("before"), side("after"))
    start = lambda month: F.unix_micros(F.to_timestamp(F.concat(month, F.lit("01+00:00")), "yyyyMMddXXX"))
    first, end = start(F.lit(config.month_start)), start(add_months_key(F.lit(config.month_end), 1))
    payload = F.try_parse_json("payload")
    tag = F.when(F.schema_of_variant(F.try_variant_get(payload, "$.release.tag_name", "variant")) == "STRING",
                 F.try_variant_get(payload, "$.release.tag_name", "string"))
    return releases.join(counts, "event_id").select(
        "event_id", "repo_id", "repo_name", tag.alias("tag_name"), F.col("created_at").alias("released_at"),
        F.when(at - span >= first, F.col("before")).alias("newcomers_before"),
        F.when(at + span <= end, F.col("after")).alias("newcomers_after"))


def stars_in_step(stars: DataFrame, repos: int = 2, days: int = 15, block: int = 1000) -> DataFrame:
    """Stars of accounts that gave at least ``repos`` of them together with some other account.

    ``stars`` has one row for each ``actor_id`` and ``repo_id``, with ``at`` in microseconds.  Two stars
    of a repository are together if at most ``days`` lie between them.  Returns ``actor_id``, ``repo_id``.

    Accounts are never paired.  Every choice of ``repos`` repositories of an account is a point whose
    coordinates are its times.  Points within a cell as wide as ``days`` are in step with each other.
    Only a point alone in its cell has to look at the cells around it, each of which few such points
    share, so the work grows with the points, however popular a repository is.  An account's choices
    are dealt to several tasks if it has more than ``block`` stars.

    Choices grow with a power of an account's stars.  An account with more choices than there are stars
    on its repositories is compared with the accounts behind those stars instead.
    """
    checkpoint_root(stars.sparkSession)
    stars = stars.checkpoint()
    width = days * DAY
    on_repo = stars.groupBy("repo_id").agg(F.count("*").alias("others"))
    sizes = (stars.join(on_repo, "repo_id").groupBy("actor_id").agg(F.count("*").alias("n"), F.sum("others").alias("others"))
             .where(F.col("n") >= repos))
    choices = math.prod([(F.col("n") - i) / (i + 1) for i in range(repos)], start=F.lit(1.0))
    sizes = sizes.select("actor_id", "n", (choices > F.col("others")).alias("busy")).checkpoint()
    busy = stars.join(sizes.where("busy"), "actor_id").select("actor_id", "repo_id", "at")
    together = (busy.join(stars.toDF("other", "repo_id", "then"), "repo_id")
                .where((F.col("actor_id") != F.col("other")) & (F.abs(F.col("at") - F.col("then")) <= width))
                .groupBy("actor_id", "other").agg(F.collect_list("repo_id").alias("repos")).where(F.size("repos") >= repos)
                .select(F.explode(F.array("actor_id", "other")).alias("actor_id"), "repos"))
    sizes = sizes.where("NOT busy")
    sized = stars.join(sizes, "actor_id").withColumn("blocks", F.ceil(F.col("n") / block).cast("int"))
    every = sized.select("actor_id", F.col("repo_id").alias("next"), F.col("at").alias("then"),
                         F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    points = sized.select("actor_id", "blocks", F.array("repo_id").alias("repos"), F.array("at").alias("ats"))
    for _ in range(repos - 1):
        points = (points.withColumn("block", F.pmod(F.xxhash64("repos"), "blocks").cast("int")).join(every, ["actor_id", "block"])
                  .where(F.col("next") > F.element_at("repos", -1))
                  .select("actor_id", "blocks", F.array_append("repos", F.col("next")).alias("repos"),
                          F.array_append("ats", F.col("then")).alias("ats")))
    cell = F.transform("ats", lambda t: F.floor(t / F.lit(width + 1)))
    points = points.select("actor_id", "repos", "ats", cell.alias("cell")).checkpoint()
    cells = points.groupBy("repos", "cell").agg(F.count("*").alias("n"), F.min("actor_id").alias("actor_id"), F.min("ats").alias("ats"))
    crowded = points.join(cells.where("n > 1").select("repos", "cell"), ["repos", "cell"], "left_semi")
    around = [F.array(*map(F.lit, o)) for o in itertools.product((-1, 0, 1), repeat=repos) if any(o)]
    alone = (cells.where("n = 1").select("repos", "actor_id", F.col("ats").alias("own"), "cell", F.explode(F.array(*around)).alias("step"))
             .withColumn("cell", F.zip_with("cell", "step", lambda c, s: c + s)).drop("step"))
    near = F.forall(F.zip_with("own", "ats", lambda a, b: F.abs(a - b) <= width), lambda x: x)
    met = alone.join(points.select("repos", "cell", "ats"), ["repos", "cell"]).where(near)
    return (crowded.select("actor_id", "repos").unionByName(met.select("actor_id", "repos")).unionByName(together)
            .select("actor_id", F.explode("repos").alias("repo_id")).distinct())


def star_campaigns(archive: DataFrame, names: DataFrame, repos: int = 2, days: int = 15,
                   config: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Stars of each repository in ``names``, and how many of them look bought.

    ``names`` has ``repo_id`` and ``repo_name``.  Throwaway accounts only star and fork, all on one day.
    Other suspects star several repositories in step with some other account (:func:`stars_in_step`).
    A person's star is their first one, whatever they or the repository are called.
    """
    rows = archive.where(F.col("shard").between(config.month_start, config.month_end) & F.col("created_at").isNotNull()).select(
        F.col("actor.id").alias("actor_id"), F.col("repo.id").alias("repo_id"), "type", "created_at").where(
        "actor_id IS NOT NULL AND repo_id IS NOT NULL")
    stars = rows.where("type = 'WatchEvent'").groupBy("actor_id", "repo_id").agg(F.min(F.unix_micros("created_at")).alias("at"))
    only_stars = F.coalesce(F.col("type").isin("WatchEvent", "ForkEvent"), F.lit(False))
    day = utc_date(F.col("created_at"))
    throwaway = (rows.groupBy("actor_id").agg(F.min(only_stars).alias("only"), F.min(day).alias("first"), F.max(day).alias("last"))
                 .where("only AND first = last").select("actor_id", F.lit(True).alias("throwaway")))
    in_step = stars_in_step(stars, repos, days).withColumn("in_step", F.lit(True))
    judged = (stars.join(throwaway, "actor_id", "left").join(in_step, ["actor_id", "repo_id"], "left")
              .fillna(False, ["throwaway", "in_step"]))
    counts = judged.groupBy("repo_id").agg(
        F.count("*").alias("stars"), F.count_if("throwaway").alias("throwaway_stars"), F.count_if("in_step").alias("in_step_stars"),
        F.count_if(F.col("throwaway") | F.col("in_step")).alias("suspect_stars"))
    return names.join(counts, "repo_id").select("repo_id", "repo_name", "stars", "throwaway_stars", "in_step_stars", "suspect_stars",
                                                (F.col("suspect_stars") / F.col("stars")).alias("suspect_share"))
