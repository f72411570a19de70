"""Graph views of AI activity: contributor centrality and repository communities.

Both are iterative DataFrame jobs over an edge table.  Each round is a join of the edges
with per-node values and a partially aggregated ``groupBy``, so a hub (a very busy
repository) contributes pre-aggregated partial results rather than all of its edges to
one task.  Lineage is cut with reliable ``checkpoint()`` to the shared checkpoint folder,
so a lost executor recomputes at most a few rounds.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentscope.functions.text import is_bot_login
from talentscope.operators.ranking import competition_rank_desc
from talentscope.session import checkpoint_root

USER, REPO = 0, 1


def user_repo_weights(events: DataFrame) -> DataFrame:
    """Edges ``(username, repo_name, w)``: the summed score of a user's rows on a repository, if positive."""
    return (events.where(F.col("username").isNotNull() & F.col("repo_name").isNotNull())
            .groupBy("username", "repo_name").agg(F.sum("event_score").alias("w")).where("w > 0"))


def weighted_pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-10,
                      max_iter: int = 150, check_every: int = 4) -> DataFrame:
    """PageRank of an undirected weighted bipartite graph ``(username, repo_name, w)``.

    Nodes are ``(kind, name)`` with kind 0 for users and 1 for repositories; each node
    spreads its score over its edges in proportion to their weight.  Iterates until the users'
    scores are within ``tol`` (L1) of the fixed point.  Returns ``(kind, name, rank_score)``; scores sum to 1.

    Edges only run between users and repositories, so a round works out the repositories' scores from
    the users' and then the users' from these new ones.  This takes half the rounds of updating all
    nodes at once.  The edges stay dealt by the node they start from, so a round shuffles sums only.
    As the graph is undirected, such a round shrinks errors by real factors from 0 to ``damping**2``.
    Chebyshev steps, which also use the scores before the last, then need a third of the rounds.
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    edges, parts = edges.checkpoint(), int(spark.conf.get("spark.sql.shuffle.partitions"))

    def shares(source: str, target: str) -> DataFrame:
        total = edges.groupBy(source).agg(F.sum("w").alias("total"))
        share = edges.join(total, source).select(source, target, (F.col("w") / F.col("total")).alias("p")).checkpoint()
        return share.repartition(parts, source).persist(StorageLevel.DISK_ONLY)

    from_users, from_repos = shares("username", "repo_name"), shares("repo_name", "username")
    users = edges.select("username").distinct()
    n = users.count() + edges.select("repo_name").distinct().count()

    def passed_on(scores: DataFrame, share: DataFrame, source: str, target: str) -> DataFrame:
        # Every node has an edge of positive weight, so the sums cover all nodes.
        received = F.sum(F.col("score") * F.col("p"))
        return share.join(scores, source).groupBy(target).agg(
            (F.lit((1.0 - damping) / n) + F.lit(damping) * received).alias("score"))

    start = F.lit(1.0 / max(n, 1))
    scores = users.select("username", start.alias("score"), start.alias("older"))
    largest = damping ** 2
    step, spread, weight = 2 / (2 - largest), largest / (2 - largest), 1.0
    for done in range(1, max_iter + 1):
        if n == 0:
            break
        passed = passed_on(passed_on(scores, from_users, "username", "repo_name"), from_repos, "repo_name", "username")
        change = F.col("passed") - F.col("score")
        scores = passed.withColumnRenamed("score", "passed").join(scores, "username").select(
            "username", (F.lit(weight) * (F.lit(step) * change + F.col("score") - F.col("older")) + F.col("older")).alias("score"),
            F.col("score").alias("older"), F.abs(change).alias("change")).checkpoint()
        weight = 1 / (1 - spread ** 2 * (weight / 4 if done > 1 else 1 / 2))
        # The distance to the fixed point is at most the change of a plain round over 1 - largest.
        if done % check_every == 0 and scores.agg(F.sum("change")).first()[0] < tol * (1 - largest):
            break
    else:
        raise RuntimeError(f"scores still change after {max_iter} rounds")
    scores = scores.select("username", "score")
    repos = scores.limit(0) if n == 0 else passed_on(scores, from_users, "username", "repo_name")
    node = lambda df, kind: df.toDF("name", "rank_score").select(F.lit(kind).alias("kind"), "name", "rank_score")
    ranks = node(scores, USER).unionByName(node(repos, REPO)).checkpoint()
    for share in (from_users, from_repos):
        share.unpersist()
    return ranks


def contributor_rank(events: DataFrame) -> DataFrame:
    """User nodes of the weighted user-repository graph with their PageRank and position."""
    ranks = weighted_pagerank(user_repo_weights(events))
    nodes = ranks.count()  # scores average 1 / nodes, so equal ones are told by their ratio to it
    users = ranks.where(F.col("kind") == USER).select(
        F.col("name").alias("username"), "rank_score",
        F.round(F.col("rank_score") * nodes, 10).alias("_rounded"))
    ranked = competition_rank_desc(users, "_rounded", "position")
    return ranked.select("username", "rank_score", "position")


def _symmetric(e: DataFrame) -> DataFrame:
    return (e.unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v")))
             .where(F.col("u") != F.col("v")).distinct())


def _large_star(e: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the least node of its closed neighbourhood."""
    m = e.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return e.where(F.col("v") > F.col("u")).join(m, "u").select(
        F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(e: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the least of them."""
    low = e.where(F.col("v") <= F.col("u"))
    m = low.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    moved = low.join(m, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(m.select("u", F.col("m").alias("v")))


def connected_components(edges: DataFrame, nodes: DataFrame, max_rounds: int = 200) -> DataFrame:
    """``(node, label)``: the least node of each node's connected component.

    Alternates large-star and small-star steps until the edge set stops changing, which
    takes O(log n) rounds; each step is a partial aggregate and a join, so a hub's edges
    are spread over tasks rather than collected.  Lineage is cut after every step.
    """
    checkpoint_root(edges.sparkSession)
    e = _symmetric(edges.select(F.col("u"), F.col("v"))).checkpoint()
    for _ in range(max_rounds):
        large = _symmetric(_large_star(e)).checkpoint()
        small = _symmetric(_small_star(large)).checkpoint()
        changed = (small.join(e, ["u", "v"], "left_anti").limit(1).count()
                   + e.join(small, ["u", "v"], "left_anti").limit(1).count())
        e = small
        if changed == 0:
            break
    else:
        raise RuntimeError(f"components still change after {max_rounds} rounds")
    label = e.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("label"))
    return (nodes.select(F.col("node").alias("u")).join(label, "u", "left")
            .select(F.col("u").alias("node"), F.coalesce("label", F.col("u")).alias("label")))


def repo_communities(events: DataFrame) -> DataFrame:
    """Connected components of repositories linked through shared non-bot users.

    Users and repositories are nodes of one graph; repository nodes are prefixed so that
    they sort before user nodes, which makes each component's least node its least
    repository name (binary order).  Repositories touched only by bots or null users are
    single-node components.
    """
    repo_node = F.concat(F.lit("0|"), F.col("repo_name"))
    user_node = F.concat(F.lit("1|"), F.col("username"))
    repos = (events.where(F.col("repo_name").isNotNull())
             .select(repo_node.alias("node")).distinct())
    links = (events.where(F.col("username").isNotNull() & F.col("repo_name").isNotNull()
                          & ~is_bot_login(F.col("username")))
             .select(user_node.alias("u"), repo_node.alias("v")).distinct())
    labels = connected_components(links, repos)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(
        F.expr("substring(node, 3)").alias("repo_name"),
        F.expr("substring(label, 3)").alias("component_id"), "component_size")
