"""Graph, similarity, approximate and learned jobs against brute-force Python versions."""

from __future__ import annotations

import collections
import itertools
import math

import numpy as np
from pyspark.sql import functions as F

from talentscope.functions import keywords as K
from talentscope.operators import graph, similarity
from talentscope.operators import users as U
from talentscope.operators.reviews import review_verdict_latest
from talentscope.plans import repositories, trends
from talentscope.plans.common import ai_events, table
from tests.conftest import data_dir


def _sets(memb_rows):
    sets = collections.defaultdict(set)
    for r in memb_rows:
        sets[r["username"]].add(r["repo_name"])
    return sets


def test_pagerank_matches_power_iteration(spark):
    ev = ai_events(spark, data_dir("sf0.001"))
    edges = [(r.username, r.repo_name, r.w) for r in graph.user_repo_weights(ev).collect()]
    nodes = sorted({("u", u) for u, _, _ in edges} | {("r", r) for _, r, _ in edges})
    idx = {n: i for i, n in enumerate(nodes)}
    m = np.zeros((len(nodes), len(nodes)))
    for u, r, w in edges:
        m[idx[("u", u)], idx[("r", r)]] += w
        m[idx[("r", r)], idx[("u", u)]] += w
    p = m / m.sum(axis=1, keepdims=True)
    x = np.full(len(nodes), 1 / len(nodes))
    for _ in range(2000):
        x = 0.15 / len(nodes) + 0.85 * p.T @ x
    got = {r.username: (r.rank_score, r.position) for r in graph.contributor_rank(ev).collect()}
    users = [n[1] for n in nodes if n[0] == "u"]
    ref = {u: x[idx[("u", u)]] for u in users}
    assert set(got) == set(users)
    for u in users:
        assert abs(got[u][0] - ref[u]) < 1e-9
        assert got[u][1] == 1 + sum(ref[v] > ref[u] + 1e-12 for v in users)


def test_pagerank_settles_within_forty_rounds(spark):
    """A long chain of users and repositories, on which scores travel slowly."""
    edges = spark.createDataFrame([(f"u{i:03d}", f"r{j:03d}", 1.0 + i % 3) for i in range(60) for j in (i, i + 1)],
                                  "username string, repo_name string, w double")
    ranks = graph.weighted_pagerank(edges, max_iter=40).collect()
    assert len(ranks) == 121 and abs(sum(r.rank_score for r in ranks) - 1) < 1e-9


def test_components_match_union_find(spark):
    ev = ai_events(spark, data_dir("sf0.01"))
    rows = ev.select("username", "repo_name").distinct().collect()
    parent = {}

    def find(a):
        while parent.setdefault(a, a) != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a

    by_user = collections.defaultdict(list)
    for r in rows:
        find(r.repo_name)
        if r.username is not None and not r.username.lower().endswith("[bot]"):
            by_user[r.username].append(r.repo_name)
    for repos in by_user.values():
        for a in repos[1:]:
            parent[find(a)] = find(repos[0])
    comp = collections.defaultdict(list)
    for name in parent:
        comp[find(name)].append(name)
    want = {n: (min(c), len(c)) for c in comp.values() for n in c}
    got = {r.repo_name: (r.component_id, r.component_size)
           for r in graph.repo_communities(ev).collect()}
    assert got == want


def _brute_top_k(sets, k=10):
    by_repo = collections.defaultdict(set)
    for u, rs in sets.items():
        for r in rs:
            by_repo[r].add(u)
    out = {}
    for u in sets:
        cands = set().union(*(by_repo[r] for r in sets[u])) - {u}
        scored = sorted((-len(sets[u] & sets[v]) / len(sets[u] | sets[v]), -len(sets[u] & sets[v]), v)
                        for v in cands)
        out[u] = [(v, -sh, -j) for j, sh, v in scored[:k]]
    return out


def test_exact_similarity_with_and_without_heavy_path(spark):
    memb = similarity.human_repo_memberships(ai_events(spark, data_dir("sf0.01"))).cache()
    want = _brute_top_k(_sets(memb.collect()))
    for threshold in (1000, 2):
        got = collections.defaultdict(list)
        for r in similarity.jaccard_top_k(memb, heavy_threshold=threshold).collect():
            got[r.username].append((r.rank, r.neighbour, r.shared_repos, round(r.jaccard, 12)))
        for u, ref in want.items():
            assert [g[1:] for g in sorted(got[u])] == [(v, s, round(j, 12)) for v, s, j in ref]


def test_minhash_neighbours_meet_error_and_recall(spark):
    memb = similarity.human_repo_memberships(ai_events(spark, data_dir("sf0.01"))).cache()
    sets = _sets(memb.collect())
    got = similarity.minhash_neighbours(memb).collect()
    for r in got:
        a, b = sets[r.username], sets[r.neighbour]
        true = len(a & b) / len(a | b)
        assert true >= 0.4 and abs(r.est_jaccard - true) <= 0.1
    reported = collections.defaultdict(list)
    for r in got:
        reported[r.username].append((r.neighbour, r.est_jaccard))
    eligible = [u for u in sets if len(sets[u]) >= 3]
    high = [(u, v) for u, v in itertools.permutations(eligible, 2)
            if len(sets[u] & sets[v]) / len(sets[u] | sets[v]) >= 0.6]
    found = sum(v in dict(reported[u]) or len(reported[u]) >= 10 for u, v in high)
    assert found >= 0.9 * len(high)


def test_approximate_counts_within_bounds(spark):
    folder = data_dir("sf0.01")
    ev = ai_events(spark, folder)
    approx = {r.month: r.approx_users for r in trends.approx_distinct_users_monthly(spark, folder).collect()}
    exact = {r.month: r.n for r in ev.where(F.col("username").isNotNull() & F.col("created_at").isNotNull())
             .groupBy("month").agg(F.count_distinct("username").alias("n")).collect()}
    errs = [abs(approx[m] - exact[m]) / exact[m] for m in exact]
    assert max(errs) <= 0.10 and sum(e <= 0.05 for e in errs) >= 0.95 * len(errs)
    monthly = collections.defaultdict(list)
    for r in U.user_monthly_scores(ev).collect():
        monthly[r.month].append(r.monthly_score)
    for r in trends.approx_user_score_quantiles(spark, folder).collect():
        values = sorted(monthly[r.month])
        n = len(values)
        assert r.users == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert positions and min(abs(p - target) for p in positions) <= 0.01 * n + 1


def test_classifier_beats_keywords_on_held_out(spark):
    folder = data_dir("sf0.1")
    pred = repositories.ai_repo_classifier(spark, folder)
    v = (review_verdict_latest(table(spark, folder, "repo_reviews"))
         .where(F.col("verdict").isin("ai", "not_ai")))
    rows = (pred.join(v, "repo_id").where(F.pmod("repo_id", F.lit(5)) == 0)
            .select("p_ai", "predicted", (F.col("verdict") == "ai").alias("y"),
                    F.coalesce(K.is_ai_name(F.lower("full_name")), F.lit(False)).alias("kw"))
            .collect())
    pos = [r.p_ai for r in rows if r.y]
    neg = [r.p_ai for r in rows if not r.y]
    auc = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg) / (len(pos) * len(neg))
    acc = sum(r.predicted == r.y for r in rows) / len(rows)
    kw_acc = sum(r.kw == r.y for r in rows) / len(rows)
    assert auc >= 0.85 and acc >= kw_acc
    assert pred.count() == table(spark, folder, "repos").count()


def test_personas_and_forecast_cover_every_user_once(spark):
    from talentscope.plans import users as jobs

    folder = data_dir("sf0.01")
    users = {r.username for r in U.user_scores(ai_events(spark, folder)).collect()}
    clusters = jobs.user_clusters(spark, folder).collect()
    assert sorted(r.username for r in clusters) == sorted(users)
    sizes = collections.Counter(r.cluster_id for r in clusters)
    assert all(r.cluster_size == sizes[r.cluster_id] for r in clusters)
    assert all(r.persona is not None for r in clusters)
    forecast = jobs.next_month_activity_forecast(spark, folder).collect()
    assert sorted(r.username for r in forecast) == sorted(users)
    assert all(r.predicted_score >= 0 for r in forecast)
    assert len({(r.last_month, r.forecast_month) for r in forecast}) == 1


def test_watermarked_hours_match_batch_when_nothing_is_late(spark):
    from talentscope.functions.timekeys import utc_hour_start
    from talentscope.plans import streams

    folder = data_dir("sf0.01")
    got = {r.hour_start: (r.event_count, r.total_score)
           for r in streams.streaming_late_event_watermark(spark, folder).collect()}
    ev = ai_events(spark, folder).where(F.col("created_at").isNotNull())
    want = {r.h: (r.n, r.s) for r in ev.groupBy(utc_hour_start(F.col("created_at")).alias("h"))
            .agg(F.count(F.lit(1)).alias("n"), F.sum("event_score").alias("s")).collect()}
    # One micro-batch holds everything, so no row is late; hours not yet past the final
    # watermark are simply not emitted.
    assert got and set(got) <= set(want)
    assert all(got[h] == want[h] for h in got)


def test_crowded_minhash_buckets_lose_no_neighbours(spark):
    # Invented users: groups of similar sets whose buckets overflow at once.
    rng = np.random.default_rng(5)
    sets = {}
    for g in range(6):
        core = [f"g{g}/r{i}" for i in range(12)]
        for u in range(25):
            kept = rng.permutation(12)[:10]
            sets[f"u{g:02d}-{u:02d}"] = {core[i] for i in kept} | {f"own/{g}-{u}"}
    memb = spark.createDataFrame([(u, r) for u, s in sets.items() for r in s], "username string, repo_name string")
    got = {(r.username, r.neighbour) for r in similarity.minhash_neighbours(memb, k=200, max_bucket=4).collect()}
    near = [(a, b) for a, b in itertools.permutations(sets, 2) if len(sets[a] & sets[b]) >= 0.6 * len(sets[a] | sets[b])]
    assert len(near) > 1000 and sum(p in got for p in near) >= 0.95 * len(near)


def test_similarity_of_many_users_in_few_repositories(spark):
    """Hundreds of users with the same few sets: every one still gets its ten best neighbours."""
    groups = {"a": {"r/1", "r/2", "r/3"}, "b": {"r/1", "r/2", "r/4"}, "c": {"r/5"}}
    users = {f"{g}{i:03d}": repos for g, repos in groups.items() for i in range({"a": 300, "b": 4, "c": 1}[g])}
    memb = spark.createDataFrame([(u, r) for u, repos in users.items() for r in repos], "username string, repo_name string")
    got = {(r.username, r["rank"]): (r.neighbour, r.shared_repos, r.jaccard)
           for r in similarity.jaccard_top_k(memb, heavy_threshold=50).collect()}
    assert len(got) == 304 * 10
    assert [got["a000", i][0] for i in (1, 10)] == ["a001", "a010"]
    assert [got["a299", i][0] for i in (1, 10)] == ["a000", "a009"]
    assert [got["b001", i] for i in (1, 3, 4, 10)] == [("b000", 3, 1.0), ("b003", 3, 1.0), ("a000", 2, 0.5), ("a006", 2, 0.5)]


def test_similarity_within_popular_repositories(spark):
    """Thousands of different sets in the same two repositories: too many to make a row of each pair."""
    users = [(f"u{i:04d}", {"r/a", "r/b", f"two/{i // 2}", f"own/{i}"}) for i in range(6000)]
    memb = spark.createDataFrame([(u, r) for u, repos in users for r in repos], "username string, repo_name string")
    got = {(r.username, r["rank"]): (r.neighbour, r.shared_repos, r.jaccard) for r in similarity.jaccard_top_k(memb).collect()}
    assert len(got) == 60_000
    assert got["u2001", 1] == ("u2000", 3, 0.6) and got["u2001", 2] == ("u0000", 2, 1 / 3) and got["u2001", 10] == ("u0008", 2, 1 / 3)


def _counted(df, column, reads):
    """``df`` with a column that counts how often its rows are computed."""
    def read(value):
        reads.add(1)
        return value
    return df.withColumn(column, F.udf(read, df.schema[column].dataType).asNondeterministic()(column))
