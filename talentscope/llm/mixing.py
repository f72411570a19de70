"""Mixing sources to target weights when documents can belong to several sources.

Documents are summed by the set of sources they belong to.  A min-cost flow sends words from
these sets to the sources' quotas: the first use of a word is free, each further use costs more
than the one before, so repetition is spread as evenly as the quotas allow.  Only these sums
pass through the driver.  The documents themselves are then chosen in a seeded order, by one
look-up of their hash in the flow's cut points.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talentscope.llm.common import pack, running_totals, unpack


def source_targets(sizes: dict, weights: tuple = (5, 2, 1), share: float = 1.5,
                   most: float = 2.0) -> dict:
    """Words wanted of each source.

    Sources take the ``weights`` in turn (by code point, null last) and share ``share`` times all
    words by them.  No source gives more than ``most`` times its own; the rest is shared again.
    """
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    budget, targets, open_ = share * sum(sizes.values()), {}, list(names)
    while open_:
        unit = budget / sum(weight[s] for s in open_)
        full = [s for s in open_ if unit * weight[s] > most * sizes[s]]
        for s in full or open_:
            targets[s] = most * sizes[s] if full else unit * weight[s]
        budget -= sum(targets[s] for s in full)
        open_ = [s for s in open_ if s not in full] if full else []
    return targets


def min_cost_flow(capacity: dict[tuple, float], quotas: dict, uses: int) -> dict:
    """Words sent from each set of sources to each source: ``{(set, source): words}``.

    Each word can be used ``uses`` times at rising cost.  As the cost lies on the sets alone,
    cheapest paths come first when all first uses are filled before any second one.  Quotas are
    met as far as the words allow.
    """
    flow = {(p, s): 0.0 for p in capacity for s in p if s in quotas}
    serves: dict = {s: [p for p in capacity if s in p] for s in quotas}
    used, need = dict.fromkeys(capacity, 0.0), dict(quotas)
    tiny = 1e-9 * max([1.0, *capacity.values()])

    def path(start, limit: int) -> list[tuple]:
        """Steps (source, set) to free words; each next source gives way in the set before."""
        reached, queue = {start: []}, [start]
        for s in queue:
            for p in serves[s]:
                steps = [*reached[s], (s, p)]
                if limit * capacity[p] - used[p] > tiny:
                    return steps
                for other in p:
                    if other not in reached and flow.get((p, other), 0) > tiny:
                        reached[other] = steps
                        queue.append(other)
        return []

    for limit in range(1, uses + 1):
        for s in quotas:
            while need[s] > tiny and (steps := path(s, limit)):
                last = steps[-1][1]
                moved = [(p, after) for (_, p), (after, _) in zip(steps, steps[1:], strict=False)]
                amount = min([need[s], limit * capacity[last] - used[last], *[flow[m] for m in moved]])
                for taker, p in steps:
                    flow[p, taker] += amount
                for m in moved:
                    flow[m] -= amount
                used[last] += amount
                need[s] -= amount
    return {k: v for k, v in flow.items() if v > tiny}


def _plan(flow: dict, capacity: dict[tuple, float], uses: int) -> list[tuple]:
    """Rows ``(set, cuts, takers)``: who uses the words between two cuts of the set's order.

    The uses of a set's words are laid end to end, once round for each use, and dealt to the
    sources one after the other.
    """
    rows = []
    for p, words in capacity.items():
        ends, at = [], 0.0
        for s in [s for s in p if (p, s) in flow]:
            ends.append((at, at := at + flow[p, s], s))
        cuts = sorted({x % words for a, b, _ in ends for x in (a, b)} - {0.0}) if words else []
        middles = [(a + b) / 2 for a, b in zip([0.0, *cuts], [*cuts, words], strict=True)]
        takers = [[s for k in range(uses) for a, b, s in ends if a <= m + k * words < b] for m in middles]
        rows.append((list(p), cuts, takers))
    return rows


def mix_sources(docs: DataFrame, sources: Column, size: Column, id_column: str,
                quotas: Callable[[dict], dict], uses: int = 2, seed: int = 0,
                max_sets: int = 20_000) -> DataFrame:
    """Choose how often, and for which source, each document goes into the mix.

    ``sources`` is the array of sources a document belongs to (null may be one of them), ``size``
    its words (null: 0).  ``quotas`` gets the words available to each source and returns the words
    wanted.  Returns the input columns and ``used_for``: an array with a source for each use, at
    most ``uses``, empty if the document is left out.  The sum for each source is within one
    document of its quota wherever the words suffice.  The choice depends on id and ``seed``
    only, so reruns agree and rows that share an id share their fate.  Rows without any source
    are left out.  More than ``max_sets`` different sets of sources raise an error, as their sums
    are gathered for the flow.
    """
    spark, text = docs.sparkSession, "array<string>"
    members = F.coalesce(F.array_sort(F.array_distinct(sources)).cast(text), F.array().cast(text))
    rows = pack(docs, members=members, set=F.to_json(F.struct(members.alias("s"))),
                weight=F.coalesce(size.cast("long"), F.lit(0)),
                order=F.xxhash64(F.col(f"`{id_column}`"), F.lit(seed)))
    placed = running_totals(rows.select("set", "order", "weight"), ["set", "order"], "mix")
    names = (placed.groupBy("set").agg(F.sum("weight").alias("words"))
             .withColumn("members", F.from_json("set", "s array<string>")["s"]))
    sets = names.limit(max_sets + 1).collect()
    if len(sets) > max_sets:
        raise ValueError(f"more than {max_sets} different sets of sources")
    capacity = {tuple(r.members): float(r.words) for r in sorted(sets, key=lambda r: r.set)}
    available: dict = {}
    for p, words in capacity.items():
        for s in p:
            available[s] = available.get(s, 0) + words
    flow = min_cost_flow(capacity, quotas(available), uses)
    key = {tuple(r.members): r.set for r in sets}
    plan = spark.createDataFrame([(key[tuple(p)], cuts, takers) for p, cuts, takers in _plan(flow, capacity, uses)],
                                 "set string, cuts array<double>, takers array<array<string>>")
    # A cut between words becomes the hash of the first document whose middle lies beyond it.
    starts = placed.groupBy("set").agg(F.min("before").alias("start"))
    middle = F.col("before") - F.col("start") + F.col("weight") / 2
    hashes = (placed.join(F.broadcast(starts), "set")
              .join(F.broadcast(plan.select("set", F.posexplode("cuts").alias("i", "cut"))), "set")
              .groupBy("set", "i").agg(F.min(F.when(middle >= F.col("cut"), F.col("order"))).alias("from"))
              .groupBy("set").agg(F.collect_list("from").alias("from")))
    plan = plan.select("set", "takers").join(hashes, "set", "left")
    passed = F.size(F.filter(F.coalesce("from", F.array().cast("array<bigint>")), lambda h: h <= F.col("order")))
    return unpack(rows.join(F.broadcast(plan), "set", "left"),
                  used_for=F.coalesce(F.get("takers", passed), F.array().cast(text)))
