"""Helpers shared by the corpus operators: shared-storage tables, packed rows, running totals.

Operators accept tables with any further columns.  They carry an input row as one struct
(:func:`pack`), so their own working columns cannot clash with the caller's, and put their
results beside the original columns at the end (:func:`unpack`).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talentscope.session import scratch_path

#: Bytes that separate words: space, tab, line feed, vertical tab, form feed, return.
WORD = r"[^\x20\x09-\x0D]+"

#: Rows of keys and numbers that executors may all hold; each takes some 50 to 100 bytes.
BROADCAST_ROWS = 2_000_000


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the cluster's shared checkpoint folder and read it back.

    Later steps then start from files that survive the loss of an executor.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def send_if_few(df: DataFrame, most: int = BROADCAST_ROWS) -> DataFrame:
    """The stored keys ``df``, sent to every executor if they are few.

    A table of long texts that is joined with them then stays where it lies; beyond ``most`` rows
    Spark chooses the join.
    """
    return F.broadcast(df) if df.count() <= most else df


def pack(df: DataFrame, **columns: Column) -> DataFrame:
    """One struct ``row`` with every column of ``df``, and working columns beside it."""
    return df.select(F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("row"),
                     *[c.alias(n) for n, c in columns.items()])


def unpack(df: DataFrame, **results: Column) -> DataFrame:
    """The packed columns and ``results``, which replace input columns of the same name."""
    taken = {n.lower() for n in results}
    kept = [c for c in df.schema["row"].dataType.names if c.lower() not in taken]
    ready = df.select("row", *[c.alias(n) for n, c in results.items()])
    return ready.select(*[F.col("row").getField(c).alias(c) for c in kept], *results)


def _number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    part, rows, total = TaskContext.get().partitionId(), 0, 0
    for b in batches:
        weight = b.column("weight").to_numpy(zero_copy_only=False)
        sums = np.cumsum(weight, dtype=np.int64)
        more = [np.full(len(weight), part, np.int64), rows + np.arange(len(weight)),
                total + sums - weight]
        yield pa.RecordBatch.from_arrays([*b.columns, *map(pa.array, more)],
                                         [*b.schema.names, "part", "position", "before"])
        rows += len(weight)
        total += int(sums[-1]) if len(sums) else 0


def running_totals(df: DataFrame, order: list[str], name: str) -> DataFrame:
    """Sort all rows by ``order``; add ``position`` (from 0) and ``before``.

    ``df`` has a column ``weight`` (long); ``before`` is the weight of all earlier rows.
    ``order`` should be a total order up to equal rows.  The rows are dealt to tasks by value
    ranges, numbered there as a stream, and written once; only one count and sum for each
    partition passes through the driver.  Equal leading keys spread over several tasks.
    """
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    schema = df.limit(0).withColumns({n: F.lit(0).cast("long") for n in ("part", "position", "before")}).schema
    stored = store(ranged.mapInArrow(_number, schema), name)
    parts = sorted(stored.groupBy("part").agg(F.count("*"), F.sum("weight")).collect())
    offsets, rows, total = [], 0, 0
    for part, n, weight in parts:
        offsets.append((part, rows, total))
        rows, total = rows + n, total + weight
    shifts = df.sparkSession.createDataFrame(offsets, "part long, _rows long, _total long")
    return (stored.join(F.broadcast(shifts), "part")
            .withColumns({"position": F.col("position") + F.col("_rows"),
                          "before": F.col("before") + F.col("_total")})
            .drop("part", "_rows", "_total"))


def numbered(df: DataFrame, order: list[str], name: str) -> DataFrame:
    """Sort all rows by ``order`` and write them once; add ``position`` (from 0) and ``part``.

    Rows are dealt to tasks by value ranges and numbered where they are written, so nothing but one
    count for each range (``part``) passes through the driver.  ``order`` should be a total order up
    to equal rows.
    """
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    stored = store(ranged.withColumn("position", F.monotonically_increasing_id()), name)
    part = F.shiftright("position", 33)  # the id's upper bits number the range, the lower ones its rows
    offsets, total = [], 0
    for p, n in sorted(stored.groupBy(part.alias("part")).agg(F.count("*")).collect()):
        offsets.append((p, total - (p << 33)))
        total += n
    shifts = df.sparkSession.createDataFrame(offsets, "part long, _shift long")
    return (stored.withColumn("part", part).join(F.broadcast(shifts), "part")
            .withColumn("position", F.col("position") + F.col("_shift")).drop("_shift"))
