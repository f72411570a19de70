"""Near-duplicate vectors by sorted projection passes.

Each pass hashes a vector to the signs of random projections and sorts all vectors by these bits.
Vectors with a small angle between them mostly agree on the leading bits, so they meet among the
next few hundred rows of some pass.  There a short sketch of further bits tells which are worth
comparing, and their cosine is computed.  Links of all passes join vectors into components.  Within
a component every pair is then compared exactly, in blocks, so dense groups whose members do not all
meet in a window still get complete link counts.

Where a label's vectors point in similar directions, signs hardly tell them apart.  So projections
start from the label's mean, and a label gets more passes the closer its vectors lie to it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talentscope.llm.common import pack, store, unpack
from talentscope.operators.graph import connected_components

BITS, WORDS = 48, 4  # bits of a pass's sort key; 64-bit words of the sketch


def _similarity(spread: Column, least: float) -> Column:
    """Cosine, seen from the label's mean, of two vectors at the least cosine.

    ``spread`` is the mean squared distance from it.  Vectors so close that most of them are linked
    need no finer sight than 0.5.
    """
    return F.greatest(1 - (1 - least) / F.greatest(spread, F.lit(1e-9)), F.lit(0.5))


def passes_needed(vectors: Column, spread: Column, least: float, window: int, missed: float) -> Column:
    """Passes after which a pair at the least cosine has stayed apart with probability ``missed``.

    A pair meets in a pass if it agrees on as many bits as leave ``window`` vectors together; a
    tenth of the meetings is set aside for pairs parted by a task's edge.
    """
    same_bit = 1 - F.acos(_similarity(spread, least)) / math.pi
    meets = 0.9 * F.pow(same_bit, F.greatest(F.log2(vectors / window), F.lit(0.0)))
    return F.greatest(F.ceil(math.log(missed) / F.log(1 - meets)), F.lit(2)).cast("int")


def _differing_bits(spread: Column, least: float) -> Column:
    """Sketch bits in which linked vectors may differ, also those closer to the mean than most."""
    share = F.acos(_similarity(0.8 * spread, least)) / math.pi
    return (64 * WORDS * share + 4.5 * F.sqrt(64 * WORDS * share * (1 - share))).cast("int")


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The least row that each of ``n`` rows is joined with by the pairs ``a``, ``b``."""
    root = np.arange(n)
    while True:
        least, new = np.minimum(root[a], root[b]), root.copy()
        np.minimum.at(new, a, least)
        np.minimum.at(new, b, least)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _neighbours(batches: Iterator[pa.RecordBatch], least: float, window: int) -> Iterator[pa.RecordBatch]:
    """Links between sorted rows at most ``window`` apart, as one link to the first row joined."""
    held: tuple | None = None
    for batch in batches:
        n = batch.num_rows
        if not n:
            continue
        column = lambda name: batch.column(name).to_numpy()
        lists = lambda name: batch.column(name).flatten().to_numpy().reshape(n, -1)
        rows = (np.stack([column("pass"), column("label")], 1), column("id"), lists("unit"), lists("sketch").view(np.uint64), column("bits"))
        group, ids, unit, sketch, bits = rows if held is None else (np.concatenate(x) for x in zip(held, rows, strict=True))
        a, b = [np.arange(0)], [np.arange(0)]
        for step in range(1, min(window, len(ids) - 1) + 1):
            apart = np.bitwise_count(sketch[:-step] ^ sketch[step:]).sum(1, dtype=np.int64)
            at = np.flatnonzero((apart <= bits[step:]) & (group[:-step] == group[step:]).all(1))
            at = at[np.einsum("ij,ij->i", unit[at], unit[at + step]) >= least]
            a.append(at)
            b.append(at + step)
            if step % 64 == 0:  # what is joined already is held as one link a row
                root = _roots(len(ids), np.concatenate(a), np.concatenate(b))
                a, b = [np.flatnonzero(root != np.arange(len(ids)))], [root[root != np.arange(len(ids))]]
        held = tuple(x[-window:] for x in (group, ids, unit, sketch, bits))
        root = _roots(len(ids), np.concatenate(a), np.concatenate(b))
        joined = np.flatnonzero(root != np.arange(len(ids)))
        yield pa.RecordBatch.from_arrays([pa.array(ids[joined]), pa.array(ids[root[joined]])], ["u", "v"])


def _count_links(members: DataFrame, least: float, block: int) -> DataFrame:
    """``(id, others)``: copies of all other vectors of the component within reach.

    ``members`` has id, component, unit, copies.  Large components are cut into blocks, of which
    each two meet in one group of rows; small ones share groups.
    """
    sizes = members.groupBy("component").agg(F.count("*").alias("size"))
    total = sizes.agg(F.sum("size")).first()[0] or 1
    blocks = F.ceil(F.col("size") / block)
    own = F.pmod(F.xxhash64("id"), blocks).cast("int")
    placed = (members.join(sizes, "component").withColumn("own", own)
              .withColumn("other", F.explode(F.sequence(F.lit(0), (blocks - 1).cast("int"))))
              .withColumn("place", F.when(F.col("size") > block, F.xxhash64("component"))
                          .otherwise(F.pmod(F.xxhash64("component"), F.lit(-(-total // block)))))
              .withColumn("large", F.col("size") > block)
              .withColumn("first", F.least("own", "other")).withColumn("second", F.greatest("own", "other")))

    def count(rows: pd.DataFrame) -> pd.DataFrame:
        unit, component = np.stack(rows.unit.to_numpy()), rows.component.to_numpy()
        copies, own = rows.copies.to_numpy(), rows.own.to_numpy()
        across = rows["first"].iloc[0] != rows["second"].iloc[0]
        found = np.zeros(len(rows), np.int64)
        for at in range(0, len(rows), block):
            part = slice(at, at + block)
            near = (unit[part] @ unit.T >= least) & (component[part, None] == component)
            if across:
                near &= own[part, None] != own
            near[np.arange(near.shape[0]), np.arange(at, at + near.shape[0])] = False
            found[part] = near @ copies
        return pd.DataFrame({"id": rows.id, "others": found})

    return (placed.groupBy("large", "place", "first", "second").applyInPandas(count, "id long, others long")
            .groupBy("id").agg(F.sum("others").alias("others")))


def near_vectors(table: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                 label_column: str = "label", least: float = 0.98, window: int = 512,
                 missed: float = 1e-5, block: int = 512, seed: int = 0) -> DataFrame:
    """Link vectors of equal label whose cosine, in double precision, is at least ``least``.

    Returns the input columns with ``n_links`` (linked other vectors), ``component_id`` (least id
    reachable by links) and ``kept`` (whether that is the row's own).  Equal vectors are compared
    once and counted with their copies.  Rows with a null label, and vectors that are null, zero or
    hold a null or non-finite number, link with nothing.  Shorter vectors count as filled up with
    zeros.  Ids are integers; rows sharing one count as separate vectors in one component.
    """
    spark, vector = table.sparkSession, F.col(f"`{vector_column}`").cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    usable = (vector.isNotNull() & F.col(f"`{label_column}`").isNotNull() & finite
              & F.exists(vector, lambda x: x != 0))
    rows = pack(table, id=F.col(f"`{id_column}`").cast("long"), label=F.when(usable, F.xxhash64(f"`{label_column}`")),
                vector=F.when(usable, vector))
    classes = store(rows.where("vector is not null and id is not null").groupBy("label", "vector")
                    .agg(F.min("id").alias("id"), F.count("*").alias("copies")), "vectors")
    length = classes.agg(F.max(F.size("vector"))).first()[0] or 1

    @F.pandas_udf("array<double>")
    def normalized(vectors: pd.Series) -> pd.Series:
        x = np.stack([np.pad(v, (0, length - len(v))) for v in vectors])
        x = x / np.abs(x).max(1, keepdims=True)  # keeps squares of very small and large numbers finite
        return pd.Series(list(x / np.sqrt((x * x).sum(1, keepdims=True))))

    units = store(classes.select("id", "label", "copies", normalized("vector").alias("unit")), "unit-vectors")
    means = (units.select("label", F.posexplode("unit").alias("i", "x")).groupBy("label", "i").agg(F.avg("x").alias("x"), F.count("*").alias("n"))
             .groupBy("label").agg(F.array_sort(F.collect_list(F.struct("i", "x")))["x"].alias("mean"), F.first("n").alias("n"),
                                   (1 - F.sum(F.col("x") * F.col("x"))).alias("spread")))
    means = store(means.select("label", "mean", passes_needed(F.col("n"), F.col("spread"), least, window, missed).alias("passes"),
                               _differing_bits(F.col("spread"), least).alias("bits")), "label-means")
    most = means.agg(F.max("passes")).first()[0] or 0

    @F.pandas_udf("keys array<long>, sketch array<long>")
    def project(vectors: pd.Series, centres: pd.Series, passes: pd.Series) -> pd.DataFrame:
        x = np.stack(vectors.to_list()) - np.stack(centres.to_list())
        signs = lambda rows, turn, bits: rows @ np.random.default_rng([seed, turn]).standard_normal((length, bits)) > 0
        weights = 1 << np.arange(BITS - 1, -1, -1, dtype=np.int64)
        keys = np.stack([signs(x, p, BITS) @ weights for p in range(passes.max())], 1)
        sketch = np.packbits(signs(x, most, 64 * WORDS), axis=1).view(np.int64)
        return pd.DataFrame({"keys": [k[:p] for k, p in zip(keys, passes, strict=True)], "sketch": list(sketch)})

    order = ["pass", "label", "key", "id"]
    hashed = units.join(means, "label").withColumn("p", project("unit", "mean", "passes"))
    sorted_ = (hashed.select("id", "label", "unit", "bits", "p.sketch", F.posexplode("p.keys").alias("pass", "key"))
               .repartitionByRange(*order).sortWithinPartitions(*order))
    links = sorted_.mapInArrow(lambda b: _neighbours(b, least, window), "u long, v long").distinct().checkpoint()
    nodes = links.select(F.explode(F.array("u", "v")).alias("node")).distinct()
    components = connected_components(links, nodes).select(F.col("node").alias("id"), F.col("label").alias("component"))
    members = store(units.select("id", "unit", "copies").join(components, "id"), "vector-groups")
    counts = _count_links(members, least, block)
    found = (classes.join(members.select("id", "component"), "id", "left").join(counts, "id", "left")
             .select("label", "vector", F.coalesce("component", "id").alias("component"),
                     (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("links")))
    joined = rows.join(found, ["label", "vector"], "left")
    component = F.coalesce("component", "id")
    return unpack(joined, n_links=F.coalesce("links", F.lit(0)).cast("long"), component_id=component,
                  kept=component.eqNullSafe(F.col("id")))
