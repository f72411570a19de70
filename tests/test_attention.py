"""Newcomers around releases and stars given in step, on made-up rows."""

from __future__ import annotations

import itertools
import pathlib
import random
import urllib.parse

from pyspark.sql import functions as F

from talentscope.operators.attention import DAY, release_newcomers, stars_in_step
from talentscope.plans import repositories
from tests.conftest import data_dir, duck_for, duck_rows, spark_rows


def _in_step(stars: dict, repos: int, days: int) -> set:
    found = set()
    for a, b in itertools.permutations({a for a, _ in stars}, 2):
        together = [r for (x, r), t in stars.items() if x == a and (b, r) in stars and abs(t - stars[b, r]) <= days * DAY]
        if len(together) >= repos:
            found |= {(a, r) for r in together}
    return found


def test_stars_in_step_equal_comparing_all_accounts(spark):
    r = random.Random(3)
    for repos, seed in itertools.product((1, 2, 3), range(2)):
        stars = {(a, p): r.randrange(0, 60) * DAY + r.choice([0, 0, 1]) for a in range(25) for p in r.sample(range(9), r.randint(1, 5))}
        stars |= {(99, p): r.randrange(0, 60) * DAY for p in range(9)}
        rows = spark.createDataFrame([(a, p, t) for (a, p), t in stars.items()], "actor_id long, repo_id long, at long")
        got = stars_in_step(rows, repos, days=5, block=3).collect()
        assert {tuple(x) for x in got} == _in_step(stars, repos, 5) and len(got) == len({tuple(x) for x in got}), (repos, seed)


def test_a_popular_repository_gives_no_more_points(spark):
    """Everybody stars the same two repositories within a day: one point each, and all are in step."""
    rows = spark.range(20_000).select(F.col("id").alias("actor_id"), F.explode(F.array(F.lit(1).cast("long"), F.lit(2).cast("long"))).alias("repo_id"),
                                      (F.col("id") * 1000).alias("at"))
    assert stars_in_step(rows).count() == 40_000


def test_an_account_with_very_many_stars_stores_no_choices_of_them(spark):
    """4000 stars have 8 million choices of two; a few other stars on their repositories are all that matters."""
    folder = pathlib.Path(urllib.parse.urlparse(spark.sparkContext.getCheckpointDir()).path)
    stored = lambda: sum(p.stat().st_size for p in folder.rglob("*") if p.is_file())
    rows = [(0, r, r * DAY) for r in range(4000)] + [(1, 7, 7 * DAY), (1, 8, 9 * DAY), (2, 7, 7 * DAY), (2, 300, 0), (3, 50, 50 * DAY), (3, 60, 60 * DAY)]
    before = stored()
    got = stars_in_step(spark.createDataFrame(rows, "actor_id long, repo_id long, at long")).collect()
    assert {tuple(r) for r in got} == {(0, 7), (0, 8), (0, 50), (0, 60), (1, 7), (1, 8), (3, 50), (3, 60)} and len(got) == 8
    assert stored() - before < 10_000_000


def test_stars_on_a_larger_archive(spark):
    folder = data_dir("sf0.1")
    df = repositories.star_campaigns(spark, folder)
    got = spark_rows(df)
    assert got == duck_rows(duck_for(folder), repositories.STAR_CAMPAIGNS_SQL, df.columns)
    assert sum(r[df.columns.index("in_step_stars")] for r in got) > 0


def test_newcomers_at_the_edges_of_the_four_weeks(spark):
    at = [("ann", 1, "2024-03-01 00:00:00"), ("ann", 1, "2024-03-30 00:00:00"),  # exactly 28 days before; later rows don't count
          ("bob", 2, "2024-02-29 23:59:59"), ("cat", 3, "2024-03-29 00:00:00"),  # a second too early; at the very instant
          ("dan", 4, "2024-04-26 00:00:00"), ("eve", 5, "2024-04-26 00:00:01"),  # exactly 28 days after; a second too late
          ("x[bot]", 6, "2024-03-30 00:00:00"), (None, None, "2024-03-30 00:00:00")]
    rows = [(i, u, a, "PushEvent", 7, "o/llm", t, None) for i, (u, a, t) in enumerate(at)]
    release = lambda i, t, payload: (i, "x[bot]", 6, "ReleaseEvent", 7, "o/llm", t, payload)
    rows += [release(50, "2024-03-29 00:00:00", '{"release": {"tag_name": "v1"}}')] * 2
    rows += [release(51, "2021-01-10 00:00:00", '{"release": {"tag_name": 3}}'), release(52, "2026-03-20 00:00:00", "broken")]
    events = spark.createDataFrame(rows, "event_id long, username string, actor_id long, event_type string, repo_id long, repo_name string, "
                                         "t string, payload string").withColumn("created_at", F.to_timestamp("t"))
    got = {r.event_id: (r.tag_name, r.newcomers_before, r.newcomers_after) for r in release_newcomers(events).collect()}
    assert got == {50: ("v1", 1, 1), 51: (None, None, 0), 52: (None, 0, None)}
