"""User similarity by the Jaccard index of the sets of AI repositories they work on.

Exact top-k (:func:`jaccard_top_k`)
    Repositories are put in order, the rarest first.  What two users share then begins with one
    repository and lies in the *tails* of both: their repositories from that one on.  A popular
    repository has many members but few different tails, and of all users with the same tail only
    the ``k + 1`` with the smallest sets can be among anybody's best.  So tails are compared, once
    for each size of set, and the users of a tail get what was found for it.  A pair that also
    shares a rarer repository is underrated there and gets its true value at that one.

    Tails of a user add up to the square of its repositories, so the few users with very many are
    compared with everybody they share a repository with instead.

Approximate neighbours (:func:`minhash_neighbours`)
    Users with identical sets are collapsed into classes, and MinHash signatures from
    ``xxhash64`` (one seed per hash) over the distinct sets are cut into bands; sets
    agreeing on all rows of a band share a bucket.  Small buckets pair all their sets;
    oversized buckets are split with more MinHash rows rather than truncated.  Candidate
    set pairs are then scored exactly, so the reported estimate is the true Jaccard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talentscope.functions.text import is_bot_login
from talentscope.operators.ranking import top_k_per_group
from talentscope.session import checkpoint_root


def _best(name: str = "neighbour") -> list[Column]:
    """Order of neighbours: most similar first."""
    return [F.col("jaccard").desc(), F.col("shared_repos").desc(), F.col(name).asc()]


def human_repo_memberships(events: DataFrame) -> DataFrame:
    """Distinct ``(username, repo_name)`` of non-null, non-bot users."""
    return (events.where(F.col("username").isNotNull() & F.col("repo_name").isNotNull()
                         & ~is_bot_login(F.col("username")))
            .select("username", "repo_name").distinct())


def _sets(memb: DataFrame) -> DataFrame:
    return memb.groupBy("username").agg(F.collect_set("repo_name").alias("_set"),
                                        F.count(F.lit(1)).alias("_n"))


def _score_pairs(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    su = sets.select(F.col("username"), F.col("_set").alias("_su"), F.col("_n").alias("_nu"))
    sv = sets.select(F.col("username").alias("neighbour"), F.col("_set").alias("_sv"),
                     F.col("_n").alias("_nv"))
    j = pairs.join(su, "username").join(sv, "neighbour")
    shared = F.size(F.array_intersect("_su", "_sv")).cast("long")
    return j.select("username", "neighbour", shared.alias("shared_repos"),
                    (shared / (F.col("_nu") + F.col("_nv") - shared)).alias("jaccard"))


def _classes(sets: DataFrame) -> DataFrame:
    """``(username, _cls, _n)``: users with identical sets share the class named by the first of them."""
    keyed = sets.select("username", "_n", F.md5(F.to_json(F.array_sort("_set"))).alias("_key"))
    return keyed.join(keyed.groupBy("_key").agg(F.min("username").alias("_cls")), "_key").drop("_key")


def _members_top(members: DataFrame, similar: DataFrame, k: int) -> DataFrame:
    """Each user's ``k`` best neighbours from the similar classes ``(_cls, _other, shared_repos, jaccard)``.

    All members of a class see the same neighbours but for themselves, so ``k + 1`` are chosen for
    the class before they are joined with its members.
    """
    first = top_k_per_group(members, ["_cls"], [F.col("username").asc()], k + 1, rank_col="_pos")
    own = first.select("_cls", F.col("username").alias("neighbour"), F.col("_n").alias("shared_repos"),
                       F.lit(1.0).alias("jaccard"))
    nearest = top_k_per_group(similar, ["_cls"], _best("_other"), k, rank_col="_near").drop("_near")
    other = nearest.join(first.select(F.col("_cls").alias("_other"), F.col("username").alias("neighbour")), "_other")
    best = top_k_per_group(own.unionByName(other.drop("_other")), ["_cls"], _best(), k + 1, rank_col="_place")
    pairs = members.select("username", "_cls").join(best.drop("_place"), "_cls")
    return _top(pairs.where(F.col("username") != F.col("neighbour")).drop("_cls"), k)


def _top(scored: DataFrame, k: int) -> DataFrame:
    return top_k_per_group(scored, ["username"], _best(), k)


def _compared_with_all(memb: DataFrame, heavy_threshold: int) -> DataFrame:
    """Similarity of users with more than ``heavy_threshold`` repositories and all others, both ways."""
    heavy = memb.where(F.col("_n") > heavy_threshold)
    other = memb.select("repo", F.col("username").alias("neighbour"), F.col("_n").alias("_nv"))
    pairs = (heavy.join(other, "repo").where(F.col("username") != F.col("neighbour"))
             .groupBy("username", "neighbour", "_n", "_nv").agg(F.count(F.lit(1)).alias("shared_repos"))
             .withColumn("jaccard", F.col("shared_repos") / (F.col("_n") + F.col("_nv") - F.col("shared_repos"))))
    back = pairs.where(F.col("_nv") <= heavy_threshold).select(
        F.col("neighbour").alias("username"), F.col("username").alias("neighbour"), "shared_repos", "jaccard")
    return pairs.select(back.columns).unionByName(back)


def _nearest_of_tails(tails: DataFrame, k: int, block: int = 500) -> DataFrame:
    """``(tail, _n, near)``: the ``k + 1`` users most similar to a user of ``_n`` repositories with that tail.

    The tails of one repository are compared in blocks, so that a popular one is spread over tasks.
    """
    parts = int(tails.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    first = F.element_at("tail", 1).alias("repo")
    asked = tails.select(first, "tail", "_n").distinct()
    known = top_k_per_group(tails, ["tail"], [F.col("_n").asc(), F.col("username").asc()], k + 1, rank_col="_pos").select(
        first, F.struct("tail", "_n", "username").alias("user"))
    blocks = lambda df, name: df.groupBy("repo").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias(name))
    counts = blocks(asked, "_rows").join(blocks(known, "_columns"), "repo")
    dealt = lambda by, n: F.pmod(F.xxhash64(*by), F.col(n)).cast("int")
    asked = asked.join(counts, "repo").select("repo", "tail", "_n", dealt(["tail", "_n"], "_rows").alias("_row"))
    known = (known.join(counts, "repo").withColumn("_column", dealt(["user.username"], "_columns"))
             .groupBy("repo", "_rows", "_column").agg(F.collect_list("user").alias("users"))
             .select("repo", "users", F.explode(F.sequence(F.lit(0), F.col("_rows") - 1)).alias("_row")))
    shared = F.transform("users", lambda u: F.struct(
        F.size(F.array_intersect(F.col("tail"), u["tail"])).cast("long").alias("s"), u["_n"].alias("n"), u["username"].alias("u")))
    rated = F.transform(shared, lambda x: F.struct(  # negative, so that the best come first
        (-x["s"] / (F.col("_n") + x["n"] - x["s"])).alias("jaccard"), (-x["s"]).alias("shared_repos"), x["u"].alias("neighbour")))
    best = lambda found: F.slice(F.array_sort(found), 1, k + 1)
    near = (asked.repartition(parts, "repo", "_row").join(known.repartition(parts, "repo", "_row"), ["repo", "_row"])
            .select("tail", "_n", best(rated).alias("near")))
    return near.groupBy("tail", "_n").agg(best(F.flatten(F.collect_list("near"))).alias("near"))


def jaccard_top_k(memb: DataFrame, k: int = 10, heavy_threshold: int = 1000) -> DataFrame:
    """Exact ``k`` most similar users of each user: ``(username, rank, neighbour, shared_repos, jaccard)``.

    Users with more than ``heavy_threshold`` repositories are compared with everybody.
    """
    checkpoint_root(memb.sparkSession)
    memb = memb.checkpoint()
    members = memb.groupBy("repo_name").agg(F.count(F.lit(1)).alias("_k")).where("_k > 1")
    order = members.orderBy("_k", "repo_name").select("repo_name", F.monotonically_increasing_id().alias("repo")).checkpoint()
    sizes = memb.groupBy("username").agg(F.count(F.lit(1)).alias("_n"))
    memb = memb.join(order, "repo_name").join(sizes, "username").select("username", "repo", "_n").checkpoint()

    light = memb.where(F.col("_n") <= heavy_threshold).groupBy("username", "_n").agg(F.array_sort(F.collect_list("repo")).alias("_all"))
    tails = light.select("username", "_n", F.explode(F.transform(
        "_all", lambda _, i: F.slice("_all", i + 1, F.size("_all")))).alias("tail")).checkpoint()
    found = (tails.join(_nearest_of_tails(tails, k), ["tail", "_n"]).select("username", F.explode("near").alias("v"))
             .select("username", "v.neighbour", (-F.col("v.shared_repos")).alias("shared_repos"), (-F.col("v.jaccard")).alias("jaccard"))
             .where(F.col("username") != F.col("neighbour")))
    scored = (found.unionByName(_compared_with_all(memb, heavy_threshold)).repartition("username")
              .groupBy("username", "neighbour").agg(F.max("shared_repos").alias("shared_repos"), F.max("jaccard").alias("jaccard")))
    return _top(scored, k).select("username", F.col("rank").cast("int"), "neighbour", "shared_repos", "jaccard")


def _minhash(memb: DataFrame, seeds: list[int]) -> DataFrame:
    """Per user, the minimum ``xxhash64(seed, repo)`` for each seed (one MinHash row each)."""
    return memb.groupBy("username").agg(*[
        F.min(F.xxhash64(F.lit(seed), F.col("repo_name"))).alias(f"_h{seed}") for seed in seeds])


def _bucket_pairs(buckets: DataFrame) -> DataFrame:
    """All pairs within each ``(band, bucket)`` (callers keep buckets small)."""
    other = buckets.select("band", "bucket", F.col("username").alias("neighbour"))
    return (buckets.join(other, ["band", "bucket"])
            .where(F.col("username") < F.col("neighbour")).select("username", "neighbour"))


def minhash_neighbours(memb: DataFrame, min_repos: int = 3, bands: int = 20, rows: int = 3,
                       min_jaccard: float = 0.4, k: int = 10, max_bucket: int = 256,
                       split_rows: int = 4, max_splits: int = 3) -> DataFrame:
    """Approximate neighbours among users with at least ``min_repos`` repositories.

    Users with identical repository sets form a class, and only classes are paired.  LSH runs over the distinct sets only: a band bucket of at most ``max_bucket``
    sets pairs all of them.  The sets of a larger one are dealt to smaller buckets by each of
    ``split_rows`` further MinHash rows, up to ``max_splits`` times; a pair stays together if it
    agrees on one of them.  Sets that still share a large bucket after that are alike in most of
    their repositories and are all paired.
    """
    sets = _sets(memb).where(F.col("_n") >= min_repos)
    checkpoint_root(memb.sparkSession)
    members = _classes(sets).checkpoint()
    reps = members.where(F.col("username") == F.col("_cls")).select("username")
    rep_memb = memb.join(reps, "username")

    seeds = list(range(bands * rows))
    sig = _minhash(rep_memb, seeds)
    buckets = sig.select("username", F.explode(F.array(*[
        F.struct(F.lit(b).alias("band"),
                 F.xxhash64(*[F.col(f"_h{b * rows + j}") for j in range(rows)]).alias("bucket"))
        for b in range(bands)])).alias("_b")).select("username", "_b.band", "_b.bucket")

    pair_parts = []
    next_seed = len(seeds)
    for _ in range(max_splits + 1):
        # Each level reads its buckets twice; a checkpoint keeps the plan from doubling.
        buckets = buckets.checkpoint()
        size = buckets.groupBy("band", "bucket").agg(F.count(F.lit(1)).alias("_size"))
        sized = buckets.join(size, ["band", "bucket"])
        pair_parts.append(_bucket_pairs(sized.where(F.col("_size") <= max_bucket)
                                        .select("username", "band", "bucket")))
        big = sized.where(F.col("_size") > max_bucket).select("username", "band", "bucket")
        if big.limit(1).count() == 0:
            break
        # A similar pair may differ in one further MinHash row, hardly in all of several, so each
        # set goes into one smaller bucket for each new row.
        new_seeds = list(range(next_seed, next_seed + split_rows))
        next_seed += split_rows
        extra = _minhash(rep_memb.join(big.select("username").distinct(), "username"), new_seeds)
        buckets = big.join(extra, "username").select("username", "band", F.explode(F.array(*[
            F.xxhash64("bucket", F.lit(x), F.col(f"_h{x}")) for x in new_seeds])).alias("bucket"))
    else:
        pair_parts.append(_bucket_pairs(buckets))

    rep_pairs = pair_parts[0]
    for part in pair_parts[1:]:
        rep_pairs = rep_pairs.unionByName(part)
    rep_pairs = rep_pairs.distinct()
    rep_sets = sets.join(reps, "username")
    scored = _score_pairs(rep_pairs.unionByName(rep_pairs.select(
        F.col("neighbour").alias("username"), F.col("username").alias("neighbour"))), rep_sets)
    similar = scored.where(F.col("jaccard") >= min_jaccard).withColumnsRenamed({"username": "_cls", "neighbour": "_other"})
    top = _members_top(members, similar, k)
    return top.select("username", "neighbour", F.col("jaccard").alias("est_jaccard"))
