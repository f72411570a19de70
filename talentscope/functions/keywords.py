"""Compile keyword configuration into built-in Spark column expressions.

Matching is an unanchored, case-sensitive substring test against an already lower-cased
name.  Everything stays inside Catalyst: one ``rlike`` per keyword set, with the
alternation factored into a prefix trie so that the JVM regex engine tests each
character position against a handful of first letters instead of every keyword.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from talentscope.config import DEFAULT_CONFIG, ScoringConfig


def minimal_keywords(keywords: Iterable[str]) -> list[str]:
    """Drop keywords that contain another keyword: they never change an any-match test."""
    kws = sorted(set(keywords))
    return [k for k in kws if not any(o != k and o in k for o in kws)]


def trie_pattern(keywords: Iterable[str]) -> str:
    """A Java-compatible regex matching any of ``keywords`` as a literal substring.

    The alternation is factored by common prefixes, e.g. ``lang(?:chain|flow|graph)``.
    Keywords are reduced with :func:`minimal_keywords` first, so no keyword is a prefix of
    another and every trie leaf ends exactly one keyword.
    """
    words = minimal_keywords(keywords)
    if not words:
        raise ValueError("an empty keyword list has no pattern; use F.lit(False)")

    def node(ws: list[str]) -> str:
        if len(ws) == 1:
            return re.escape(ws[0])
        # Longest common prefix of the branch.
        prefix = ws[0]
        for w in ws[1:]:
            while not w.startswith(prefix):
                prefix = prefix[:-1]
        if prefix:
            return re.escape(prefix) + node([w[len(prefix):] for w in ws])
        by_first: dict[str, list[str]] = {}
        for w in ws:
            by_first.setdefault(w[0], []).append(w)
        branches = [node(group) for _, group in sorted(by_first.items())]
        return "(?:" + "|".join(branches) + ")"

    return node(words)


def contains_any(key: Column, keywords: Iterable[str]) -> Column:
    """True when ``key`` contains any keyword; null when ``key`` is null."""
    words = minimal_keywords(keywords)
    if not words:
        return F.lit(False)
    if len(words) == 1:
        return key.contains(words[0])
    return key.rlike(trie_pattern(words))


def is_ai_name(key: Column, config: ScoringConfig = DEFAULT_CONFIG) -> Column:
    """The keyword filter on a lower-cased repository name (null name -> null, i.e. dropped)."""
    return contains_any(key, config.all_keywords())


def event_weight(event_type: Column, config: ScoringConfig = DEFAULT_CONFIG) -> Column:
    """Integer weight of an event type; exact comparison, unknown and null types get the default."""
    expr = None
    for name, weight in config.weights:
        cond = event_type == F.lit(name)
        expr = F.when(cond, F.lit(weight)) if expr is None else expr.when(cond, F.lit(weight))
    default = F.lit(config.default_weight)
    return (default if expr is None else expr.otherwise(default)).cast("int")


def repo_tier(key: Column, config: ScoringConfig = DEFAULT_CONFIG) -> Column:
    """Name of the first tier whose keyword the lower-cased name contains, else the base tier."""
    expr = None
    for tier in config.tiers:
        cond = contains_any(key, tier.keywords)
        expr = F.when(cond, F.lit(tier.name)) if expr is None else expr.when(cond, F.lit(tier.name))
    base = F.lit(config.base_tier)
    return base if expr is None else expr.otherwise(base)


def tier_multiplier(tier_name: Column, config: ScoringConfig = DEFAULT_CONFIG) -> Column:
    """Multiplier of a tier name produced by :func:`repo_tier` (a cheap string lookup)."""
    expr = None
    for tier in config.tiers:
        cond = tier_name == F.lit(tier.name)
        val = F.lit(float(tier.multiplier))
        expr = F.when(cond, val) if expr is None else expr.when(cond, val)
    base = F.lit(float(config.base_multiplier))
    return (base if expr is None else expr.otherwise(base)).cast("double")


def tier_rank(tier_name: Column, config: ScoringConfig = DEFAULT_CONFIG) -> Column:
    """0 for the highest tier, increasing downwards; the base tier ranks last."""
    order = config.tier_order()
    expr = None
    for i, name in enumerate(order):
        cond = tier_name == F.lit(name)
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr.otherwise(F.lit(len(order)))


def tier_from_rank(rank: Column, config: ScoringConfig = DEFAULT_CONFIG) -> Column:
    """Inverse of :func:`tier_rank`; a null rank gives null."""
    expr = None
    for i, name in enumerate(config.tier_order()):
        cond = rank == F.lit(i)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def matched_keywords(key: Column, config: ScoringConfig = DEFAULT_CONFIG) -> Column:
    """Sorted array of every filter keyword the lower-cased name contains (empty if none)."""
    kws = sorted(config.all_keywords())
    return F.array_compact(F.array(*[F.when(key.contains(k), F.lit(k)) for k in kws]))


def matched_group_ids(key: Column, config: ScoringConfig = DEFAULT_CONFIG) -> Column:
    """Ascending array of taxonomy group ids with at least one keyword in the name."""
    return F.array_compact(F.array(*[
        F.when(contains_any(key, g.keywords), F.lit(g.group_id))
        for g in sorted(config.taxonomy, key=lambda g: g.group_id)
    ]))


def group_name(group_id: Column, config: ScoringConfig = DEFAULT_CONFIG) -> Column:
    """Name of a taxonomy group id."""
    expr = None
    for g in config.taxonomy:
        cond = group_id == F.lit(g.group_id)
        expr = F.when(cond, F.lit(g.name)) if expr is None else expr.when(cond, F.lit(g.name))
    return expr
