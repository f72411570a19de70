"""One table behind all dashboard filters, with subtotals that count every person once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talentscope.config import DEFAULT_CONFIG, ScoringConfig
from talentscope.functions import keywords as K

ALL = "ALL"


def _either(column: str) -> Column:
    """One row for the column's own value, and one for the total over all its values."""
    return F.explode(F.array(F.col(column), F.lit(ALL)))


def talent_cube(events: DataFrame, people: DataFrame, config: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """People, events and score for each mix of month, country, tier and technology group, or ``ALL``.

    ``people`` has one row a ``username`` with ``country`` and ``user_tier``.  Events are first summed
    for each person, month and repository name, which decides the groups.  A person has a single row
    for every month and group, totals included, so people are counted as rows and never held as a
    set.  An event in several groups counts once in their total.
    """
    work = (events.where(F.col("username").isNotNull() & F.col("created_at").isNotNull())
            .groupBy("username", "month", "repo_key").agg(F.count("*").alias("n"), F.sum("event_score").alias("score")))
    groups = F.transform(K.matched_group_ids(F.col("repo_key"), config), lambda g: K.group_name(g, config))
    sums = [F.sum("n").alias("n"), F.sum("score").alias("score")]
    own = (work.withColumn("category", F.explode(F.concat(F.array_distinct(groups), F.array(F.lit(ALL)))))
           .groupBy("username", "month", "category").agg(*sums)
           .withColumn("month", _either("month")).groupBy("username", "month", "category").agg(*sums))
    mixes = (own.join(people.select("username", "country", "user_tier"), "username")
             .groupBy("month", "country", "user_tier", "category").agg(F.count("*").alias("users"), *sums))
    return (mixes.withColumn("country", _either("country")).withColumn("user_tier", _either("user_tier"))
            .groupBy("month", "country", "user_tier", "category")
            .agg(F.sum("users").alias("user_count"), F.sum("n").alias("event_count"), F.sum("score").alias("total_score")))
