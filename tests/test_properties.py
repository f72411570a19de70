"""Property checks on generated inputs: sessionization, score invariants, calendar keys."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from talentscope.functions import keywords as K
from talentscope.functions.timekeys import add_months_key, utc_month
from talentscope.operators import users as U
from talentscope.plans import scoring
from tests.conftest import data_dir

UTC = dt.timezone.utc


def _sessions_brute(rows, gap=1800):
    by_user = {}
    for user, t, repo, score in rows:
        by_user.setdefault(user, []).append((t, repo, score))
    out = set()
    for user, evs in by_user.items():
        evs.sort()
        idx, start, prev, cnt, tot, repos = 0, None, None, 0, 0.0, set()
        for t, repo, score in evs:
            if prev is None or (t - prev).total_seconds() > gap:
                if prev is not None:
                    out.add((user, idx, start, prev, cnt, tot, len(repos)))
                idx, start, cnt, tot, repos = idx + 1, t, 0, 0.0, set()
            cnt, tot, prev = cnt + 1, tot + score, t
            repos.add(repo)
        out.add((user, idx, start, prev, cnt, tot, len(repos)))
    return out


def test_sessions_across_chunk_boundaries(spark):
    rng = random.Random(7)
    base = dt.datetime(2024, 3, 1, tzinfo=UTC)
    rows = []
    # Generated activity: gaps cluster around the 30-minute threshold and hour boundaries.
    for user in ("hot", "a", "b"):
        t = base + dt.timedelta(seconds=rng.randint(0, 7200))
        for _ in range(400 if user == "hot" else 60):
            t += dt.timedelta(seconds=rng.choice([0, 1, 60, 1799, 1800, 1801, 3599, 3600, 7300]))
            rows.append((user, t, f"r{rng.randint(0, 4)}", float(rng.choice([1, 2, 3.5]))))
    df = spark.createDataFrame(rows, "username string, created_at timestamp, repo_name string, "
                                     "event_score double")
    got = {tuple(r) for r in U.user_sessions(df, chunk_seconds=600).collect()}
    got = {(u, i, s.astimezone(UTC), e.astimezone(UTC), c, t, n) for u, i, s, e, c, t, n in got}
    assert got == _sessions_brute(rows)


def test_scores_are_half_multiples_in_range_and_case_blind(spark):
    ev = scoring.enriched_events(spark, data_dir("sf0.01"))
    bad = ev.where((F.col("event_score") < 1) | (F.col("event_score") > 150)
                   | (F.col("event_score") * 2 != F.floor(F.col("event_score") * 2))).count()
    assert bad == 0
    upper = ev.withColumn("repo_key", F.lower(F.upper("repo_name")))
    same = upper.where(K.repo_tier(F.col("repo_key")) != F.col("repo_tier")).count()
    assert same == 0


def test_monthly_scores_add_up_to_totals(spark):
    ev = scoring.enriched_events(spark, data_dir("sf0.01"))
    totals = {r.username: r.total_score for r in U.user_scores(ev).collect()}
    monthly = {}
    for r in U.user_monthly_scores(ev).collect():
        monthly[r.username] = monthly.get(r.username, 0.0) + r.monthly_score
    null_time_users = {r.username for r in ev.where(F.col("created_at").isNull()).collect()}
    for user, total in totals.items():
        if user not in null_time_users:
            assert abs(monthly[user] - total) < 1e-9


def test_month_keys_ignore_session_time_zone(spark):
    instants = [dt.datetime(2021, 1, 31, 23, 30, tzinfo=UTC), dt.datetime(2021, 2, 1, 0, 30, tzinfo=UTC)]
    df = spark.createDataFrame([(t,) for t in instants], "t timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        west = [r.m for r in df.select(utc_month(F.col("t")).alias("m")).collect()]
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        east = [r.m for r in df.select(utc_month(F.col("t")).alias("m")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert west == east == ["202101", "202102"]
    rolled = spark.range(1).select(add_months_key(F.lit("202012"), 1).alias("a"),
                                   add_months_key(F.lit("202101"), -1).alias("b")).collect()[0]
    assert (rolled.a, rolled.b) == ("202101", "202012")
