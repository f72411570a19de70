"""People and their accounts: shared members, early arrivals, bots, changed keywords. Small rows are made up."""

from __future__ import annotations

import itertools
import random
from collections import Counter

from pyspark.sql import functions as F

from talentscope.operators import classification as C
from talentscope.operators.people import early_adopters, shared_members
from talentscope.plans import scoring
from talentscope.plans.common import archive
from talentscope.config import DEFAULT_CONFIG
from tests.conftest import data_dir, spark_rows


def test_members_of_many_groups_are_split_without_loss(spark):
    r = random.Random(1)
    members = {(g, m) for m in range(20) for g in r.sample(range(40), r.randint(1, 6))} | {(g, 99) for g in range(40)}
    table_ = spark.createDataFrame(sorted(members), "g long, m long")
    want = Counter()
    for m in {m for _, m in members}:
        want.update(itertools.combinations(sorted(g for g, n in members if n == m), 2))
    got = shared_members(table_, "g", "m", block=4).collect()
    assert {(x.a, x.b): x.shared for x in got} == want and len(got) == len(want)


def test_followers_come_strictly_later(spark):
    at = {("ann", "r"): "01 10:00:00", ("bob", "r"): "01 10:00:00", ("cat", "r"): "01 10:00:01", ("dan", "r"): "03 09:00:00",
          ("ann", "s"): "05 00:00:00", ("x[bot]", "s"): "06 00:00:00", ("eve", "r"): None}
    rows = spark.createDataFrame([(u, r, t and f"2024-01-{t}") for (u, r), t in at.items()], "username string, repo_name string, t string")
    got = early_adopters(rows.withColumn("first_seen", F.to_timestamp("t"))).collect()
    assert {r.username: (r.repo_count, r.others, r.followers) for r in got} == {
        "ann": (1, 3, 2), "bob": (1, 3, 2), "cat": (1, 3, 1), "dan": (1, 3, 0)}


def test_swapped_configurations_swap_the_columns(spark):
    events, months = archive(spark, data_dir("odd")), ("202101", "202605")
    impact = lambda a, b: C.taxonomy_change_impact(events, a, b, months)
    assert impact(DEFAULT_CONFIG, DEFAULT_CONFIG).collect() == []
    there, back = impact(DEFAULT_CONFIG, scoring.PROPOSED), impact(scoring.PROPOSED, DEFAULT_CONFIG)
    assert spark_rows(there) == spark_rows(back.select("repo_name", "revised_tier", "base_tier", "event_count", "user_count",
                                                       "revised_score", "base_score"))
