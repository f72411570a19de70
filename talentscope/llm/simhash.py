"""Near duplicates by SimHash: texts whose fingerprints differ in a few bits.

A fingerprint sums up the word shingles of a text in 64 bits; similar texts get similar bits.
All fingerprints within a few bits of each other are found with BK-trees, in which a child hangs
under its parent by its Hamming distance, so a search follows only the distances within reach.
Trees are built on shards that fit a task: two fingerprints that differ in at most r bits agree
on at least one of r + 1 blocks of bits, so each block's value names a shard.  Shards with too
many members are cut again by the remaining bits, which bounds every tree whatever the data.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talentscope.llm.common import pack, store, unpack
from talentscope.operators.graph import connected_components

HASH_SEED = 42


def simhash(text: str | None, shingle: int) -> int:
    """64-bit fingerprint of a text as a signed integer; 0 without words.

    A-Z are lower-cased and words end at ASCII white space.  A bit is set if it is set in over
    half of the shingles' XXH64 hashes; a text of fewer words is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, 1 << 16):  # bounds the memory for very long texts
        part = words[at:at + (1 << 16) + shingle - 1]
        runs = [part[i:] for i in range(shingle)] if len(words) >= shingle else [[b" ".join(words)]]
        hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(s), HASH_SEED) for s in zip(*runs, strict=False)),
                             np.uint64)
        for i in range(0, len(hashes), 255):  # sums of eight bits at once stay below a byte's 256
            h = hashes[i:i + 255]
            for k in range(8):
                lanes = ((h >> np.uint64(k)) & np.uint64(0x0101010101010101)).sum()
                ones[k::8] += np.frombuffer(lanes.tobytes(), np.uint8)
    return int(np.packbits(ones * 2 > n, bitorder="little").view(np.int64)[0])


def fingerprints(text: Column, shingle: int) -> Column:
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle) for t in texts], dtype="int64")

    return of(text)


def tree_links(values: list[int], radius: int) -> Iterator[tuple[int, int]]:
    """Links that join all ``values`` within ``radius`` bits of each other, directly or by others.

    Each value searches the BK-tree of the values before it and is then hung into it.  A link
    between values that earlier links have joined already is left out.
    """
    parent = {v: v for v in values}

    def find(v: int) -> int:
        while parent[v] != v:
            parent[v] = v = parent[parent[v]]
        return v

    root: tuple[int, dict] | None = None
    for v in values:
        stack = [root] if root else []
        while stack:
            other, children = stack.pop()
            d = (v ^ other).bit_count()
            if d <= radius and (a := find(v)) != (b := find(other)):
                parent[a] = b
                yield v, other
            stack += [children[x] for x in range(d - radius, d + radius + 1) if x in children]
        node = root
        while node:
            d = (v ^ node[0]).bit_count()
            if d not in node[1]:
                node[1][d] = (v, {})
            elif d:
                node = node[1][d]
                continue
            break
        root = root or (v, {})


def _submasks(mask: int, parts: int) -> list[int]:
    """``mask`` with one of ``parts`` equal blocks of its free bits added, as signed integers."""
    free = [b for b in range(64) if not mask >> b & 1]
    masks = [mask | sum(1 << int(b) for b in block) for block in np.array_split(free, parts)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def fingerprint_links(prints: DataFrame, radius: int, most: int = 2000) -> DataFrame:
    """Links ``(u, v)`` that join the distinct values ``fingerprint`` within ``radius`` bits.

    Shards hold at most ``most`` values.  Each cut leaves fewer free bits, so it takes a few
    rounds at most.
    """
    spark = prints.sparkSession

    @F.pandas_udf("array<struct<u:long,v:long>>")
    def search(shards: pd.Series) -> pd.Series:
        return pd.Series([[{"u": u, "v": v} for u, v in tree_links(sorted(map(int, s)), radius)] for s in shards])

    found, masks = None, [0]
    rows = prints.select("fingerprint", F.lit(0).cast("long").alias("mask"))
    while masks:
        below = {m: _submasks(m & (1 << 64) - 1, radius + 1) for m in masks}
        cuts = F.create_map(*[x for m, sub in below.items()
                              for x in (F.lit(m).cast("long"), F.array(*[F.lit(s).cast("long") for s in sub]))])
        rows = rows.select("fingerprint", F.explode(cuts[F.col("mask")]).alias("mask"))
        rows = rows.withColumn("value", F.col("fingerprint").bitwiseAND(F.col("mask")))
        sizes = rows.groupBy("mask", "value").agg(F.count("*").alias("members")).where("members > 1")
        rows = store(rows.join(sizes, ["mask", "value"]), "simhash-shards")
        links = (rows.where(F.col("members") <= most).groupBy("mask", "value")
                 .agg(F.collect_list("fingerprint").alias("shard"))
                 .select(F.inline(search("shard"))))
        found = links if found is None else found.unionByName(links)
        rows = rows.where(F.col("members") > most).select("fingerprint", "mask")
        masks = [r.mask for r in rows.select("mask").distinct().collect()]
    return found.distinct()


def near_duplicates(docs: DataFrame, id_column: str, text_column: str, shingle: int = 3,
                    radius: int = 2, keep: list[str] | None = None) -> DataFrame:
    """Group rows whose fingerprints are linked by steps of at most ``radius`` bits.

    Returns the columns ``keep`` (default: all) with ``fingerprint`` (16 hex digits),
    ``component_id`` (least id of the group) and ``first`` (true for one row of each group: that
    of the least id, whichever of several equal ones).  Null and empty texts have fingerprint
    zero and form a group like any other.  Null ids count as greater than all others.
    """
    keep = docs.columns if keep is None else keep
    rows = pack(docs.select(*[F.col(f"`{c}`") for c in keep], F.col(f"`{id_column}`").alias("_id of row"),
                            fingerprints(F.col(f"`{text_column}`"), shingle).alias("_fingerprint of row")))
    inner = F.col("row")
    rows = rows.select(inner.dropFields("`_id of row`", "`_fingerprint of row`").alias("row"),
                       inner["_id of row"].alias("id"), inner["_fingerprint of row"].alias("fingerprint"),
                       F.monotonically_increasing_id().alias("uid"))
    rows = store(rows, "simhash-rows")
    first = F.min(F.struct(F.col("id").isNull().alias("none"), "id", "uid")).alias("first")
    classes = store(rows.groupBy("fingerprint").agg(first), "simhash-classes")
    links = fingerprint_links(classes, radius).checkpoint()
    nodes = links.select(F.explode(F.array("u", "v")).alias("node")).distinct()
    labels = connected_components(links, nodes).withColumnRenamed("node", "fingerprint")
    labelled = classes.join(labels, "fingerprint", "left").withColumn("label", F.coalesce("label", "fingerprint"))
    groups = labelled.groupBy("label").agg(F.min("first").alias("first"))
    members = labelled.select("fingerprint", "label").join(groups, "label").drop("label")
    joined = rows.join(members, "fingerprint")
    return unpack(joined, fingerprint=F.lower(F.lpad(F.hex("fingerprint"), 16, "0")),
                  component_id=F.col("first.id"), first=F.col("uid") == F.col("first.uid"))
