"""Shards that can be skipped by several metadata columns at once.

A table sorted by one column can be pruned by that column only.  Here each chosen column is
cut into value ranges of about equal row counts, the range numbers are the coordinates of a
cell, and rows are laid out along the Hilbert curve through the cells.  Rows close on the
curve are close in every column, so a file cut from the curve has narrow minimum-maximum
statistics in all of them.
"""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from talentscope.llm.common import numbered, pack, unpack


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position on the Hilbert curve of each row of ``cells`` (n x dimensions, below 2**bits)."""
    x = [c.astype(np.int64) for c in np.asarray(cells).T]
    for b in range(bits - 1, 0, -1):
        bit, low = 1 << b, (1 << b) - 1
        for i in range(len(x)):
            flip = (x[i] & bit) != 0
            swap = np.where(flip, 0, (x[0] ^ x[i]) & low)
            x[0] = x[0] ^ np.where(flip, low, swap)
            x[i] = x[i] ^ swap
    for i in range(1, len(x)):
        x[i] = x[i] ^ x[i - 1]
    turn = np.zeros_like(x[0])
    for b in range(bits - 1, 0, -1):
        turn ^= np.where((x[-1] >> b) & 1 == 1, (1 << b) - 1, 0)
    index = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for c in x:
            index = (index << 1) | (((c ^ turn) >> b) & 1)
    return index


def _as_number(df: DataFrame, column: str) -> Column:
    """A double that rises with the column; text counts by the bytes after its common start."""
    kind, col = df.schema[column].dataType, F.col(f"`{column}`")
    if isinstance(kind, T.NumericType):
        return col.cast("double")
    if isinstance(kind, (T.DateType, T.TimestampType)):
        return F.unix_micros(col.cast("timestamp")).cast("double")
    if isinstance(kind, T.BooleanType):
        return col.cast("int").cast("double")
    if not isinstance(kind, T.StringType):
        raise TypeError(f"{column} is a {kind.simpleString()}; shards need numbers, times or text")
    least, most = df.agg(F.min(col), F.max(col)).first()
    shared = len(os.path.commonprefix([(least or "").encode(), (most or "").encode()]))
    part = F.rpad(F.substring(F.encode(col, "UTF-8"), shared + 1, 6), 6, F.lit(b"\0"))
    return F.conv(F.hex(part), 16, 10).cast("double")


def _starts(placed: DataFrame, shards: int) -> list[int]:
    """Position of each shard's first row; a row belongs to the shard that its middle lies in.

    The weights of whole ranges show in which range a shard starts; only these are added up row by row.
    """
    parts = sorted(placed.groupBy("part").agg(F.min("position"), F.sum("weight")).collect())
    total, before, holders, cut = sum(r[2] for r in parts), 0, {}, 1
    for part, _, weight in parts:
        while cut < shards and (before + weight) * shards >= total * cut:
            holders[cut], cut = (part, before), cut + 1
        before += weight
    if not holders:
        return [0] * shards
    offset = F.create_map(*[F.lit(x) for h in set(holders.values()) for x in h])
    earlier = Window.partitionBy("part").orderBy("position").rowsBetween(Window.unboundedPreceding, -1)
    rows = (placed.where(F.col("part").isin([p for p, _ in holders.values()])).select("part", "position", "weight")
            .withColumn("before", offset[F.col("part")] + F.coalesce(F.sum("weight").over(earlier), F.lit(0))))
    middle = (F.col("before") * 2 + F.col("weight")) * shards
    found = rows.agg(*[F.coalesce(F.min(F.when((F.col("part") == p) & (middle >= 2 * total * c), F.col("position"))),
                                  F.max(F.when(F.col("part") == p, F.col("position"))) + 1)
                       for c, (p, _) in holders.items()]).first()
    return [0, *found]


def hilbert_shards(docs: DataFrame, columns: list[str], id_column: str, size: Column,
                   shards: int = 8, bits: int = 5) -> DataFrame:
    """Lay ``docs`` along a Hilbert curve over ``columns`` and cut it into ``shards`` runs.

    ``size`` (null counts as 1) is a row's weight; runs get equal shares of it, as near as whole
    rows allow.  Returns the input columns with ``curve_index`` (long), ``shard`` (int, from 0)
    and ``slot`` (long, from 0 without gaps within the shard, in curve order).  Null values
    have a value range of their own, the first.  Rows of one cell follow each other by id and
    a hash of the row, so a rerun gives the same layout; repeated rows stay side by side.  An
    empty table gives no rows.
    """
    numbers = [_as_number(docs, c) for c in columns]
    cuts = docs.agg(*[F.percentile_approx(n, [i / (2**bits - 1) for i in range(1, 2**bits - 1)], 10_000)
                      for n in numbers]).first()
    bounds = [np.array(c or [], float) for c in cuts]  # a frequent value takes the room of several ranges

    @F.pandas_udf("long")
    def curve(values: pd.DataFrame) -> pd.Series:
        cells = [np.where(values.iloc[:, i].isna(), 0, 1 + np.searchsorted(b, values.iloc[:, i].fillna(0)))
                 for i, b in enumerate(bounds)]
        return pd.Series(hilbert_index(np.stack(cells, 1), bits))

    rows = pack(docs, curve_index=curve(F.struct(*[n.alias(f"c{i}") for i, n in enumerate(numbers)])),
                id=F.col(f"`{id_column}`"), tie=F.xxhash64(*[F.col(f"`{c}`") for c in columns]),
                weight=F.coalesce(size.cast("long"), F.lit(1)))
    placed = numbered(rows, ["curve_index", "id", "tie"], "shards")
    starts = F.array(*[F.lit(p).cast("long") for p in _starts(placed, shards)])
    placed = placed.withColumn("shard", F.size(F.filter(starts, lambda p: p <= F.col("position"))) - 1)
    return unpack(placed, curve_index=F.col("curve_index"), shard=F.col("shard"),
                  slot=F.col("position") - F.get(starts, F.col("shard")))
