"""Removal of line runs that were seen before, by a suffix array over line ids.

Every line starts a suffix of its document, which counts up to the line that completes the wanted
number of words.  Prefix doubling sorts these suffixes across the cluster: first by their leading
``PACKED`` lines, then by twice as many in each round, for which it sorts pairs of earlier ranks.
Suffixes that agree in all their lines then stand together in the array, as an interval whose common
prefix is a repeated run.  The first of an interval is the earliest copy; the others are deleted.
Most suffixes soon differ from all others and leave the array, as does any that continues with one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from talentscope.llm.common import pack, store, unpack

#: Lines that name a suffix before the first doubling.
PACKED = 4
KEY = ["rank", "shift", "next"]


def _suffixes(batches: Iterator[pa.RecordBatch], least_words: int) -> Iterator[pa.RecordBatch]:
    """A row for each non-blank line: where its suffix stands and ends, and a hash of its first lines.

    ``at`` numbers the lines so that the next line of a document has the next number.
    """
    at = TaskContext.get().partitionId() << 40
    for batch in batches:
        owners, parts = [], []
        for row, text in enumerate(batch.column("text")):
            lines = text.as_py().encode("utf-8", "replace").split(b"\n")
            words = np.fromiter((len(x.split()) for x in lines), np.int64, len(lines))
            number = np.flatnonzero(words)
            n = len(number)
            ids = np.fromiter((xxhash.xxh64_intdigest(lines[i].strip(b" ")) for i in number), np.uint64, n)
            sums = np.concatenate([[0], np.cumsum(words[number])])
            stop, here = np.searchsorted(sums, sums[:-1] + least_words), np.arange(n)
            whole, span = stop <= n, np.minimum(stop, n) - here
            names = np.fromiter((xxhash.xxh64_intdigest(ids[i:i + min(s, PACKED)].tobytes())
                                 for i, s in enumerate(span.tolist())), np.uint64, n)
            owners.append(np.full(n, row))
            parts.append((at + here, number, number[here + span - 1], span, whole, names.view(np.int64)))
            at += n
        if parts:
            owner = pa.array(np.concatenate(owners))
            columns = [pa.array(np.concatenate(c)) for c in zip(*parts, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("id").take(owner), batch.column("twin").take(owner), *columns],
                                             ["id", "twin", "at", "line", "end", "span", "whole", "rank"])


def _intervals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number sorted suffixes by the first one of equal key; leave out those that equal no other."""
    part, position, start, previous = TaskContext.get().partitionId(), 0, 0, None
    first = (0, 0)
    for batch in batches:
        n = batch.num_rows
        if not n:
            continue
        keys = np.stack([batch.column(k).to_numpy(zero_copy_only=False).astype(np.int64) for k in KEY])
        new = np.append(previous is None or (keys[:, 0] != previous).any(), (keys[:, 1:] != keys[:, :-1]).any(axis=0))
        # The leading suffix of each row's interval in this batch; -1 if the interval began before.
        lead = np.maximum.accumulate(np.where(new, np.arange(n), -1))
        own = [batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("twin", "line")]
        firsts = [np.where(lead < 0, old, c[lead]) for old, c in zip(first, own, strict=True)]
        starts = np.where(lead < 0, start, position + lead)
        # The outer rows of a batch may continue in a neighbouring one, so they stay.
        kept = ~(new & np.append(new[1:], False)) | (starts == 0)
        more = [np.full(n, part), position + np.arange(n), starts, *firsts]
        yield pa.RecordBatch.from_arrays([*batch.columns, *[pa.array(c.astype(np.int64)) for c in more]],
                                         [*batch.schema.names, "part", "position", "start", "first_twin", "first_line"]).filter(pa.array(kept))
        position, start, previous, first = position + n, int(starts[-1]), keys[:, -1], tuple(int(c[-1]) for c in firsts)


def _ranked(suffixes: DataFrame) -> DataFrame:
    """Sort suffixes by their key; ``rank`` then tells intervals of equal keys apart.

    An interval may spread over several tasks.  Its later parts take over rank and first suffix
    from the part before, for which one row of each partition passes through the driver.
    """
    order = [*map(F.col, KEY), F.col("id").asc_nulls_last(), F.col("twin").asc(), F.col("line").asc()]
    added = {c: F.lit(0).cast("long") for c in ("part", "position", "start", "first_twin", "first_line")}
    found = store(suffixes.repartitionByRange(*order).sortWithinPartitions(*order)
                  .mapInArrow(_intervals, suffixes.limit(0).withColumns(added).schema), "suffix-array")
    ends = found.groupBy("part").agg(F.min(F.struct("position", *KEY)).alias("low"),
                                     F.max(F.struct("position", *KEY, "start", "first_twin", "first_line")).alias("high"))
    heads, key, open_ = [], None, None
    for r in sorted(ends.collect(), key=lambda r: r.part):
        low, high = tuple(r.low[1:]), tuple(r.high[1:4])
        if low == key:
            heads.append((r.part, *open_))
        if low != key or high != low:
            key, open_ = high, ((r.part << 40) + r.high.start, r.high.first_twin, r.high.first_line)
    heads = found.sparkSession.createDataFrame(heads, "part long, _rank long, _twin long, _line long")
    joined = found.join(F.broadcast(heads), "part", "left")

    def headed(name: str, own: Column) -> Column:
        return F.when((F.col("start") == 0) & F.col(name).isNotNull(), F.col(name)).otherwise(own)

    return joined.select("id", "twin", "at", "line", "end", "span", "whole",
                         headed("_rank", F.shiftleft("part", 40) + F.col("start")).alias("rank"),
                         headed("_twin", F.col("first_twin")).alias("first_twin"),
                         headed("_line", F.col("first_line")).alias("first_line"))


def repeated_runs(rows: DataFrame, least_words: int) -> DataFrame:
    """``(id, twin, line, end)`` of each later copy of a run of lines with ``least_words`` words.

    ``rows`` has ``id``, ``text`` and a hash ``twin`` of both; rows equal in these are one document.
    """
    schema = rows.select("id", "twin").limit(0).withColumns({
        "at": F.lit(0).cast("long"), "line": F.lit(0).cast("long"), "end": F.lit(0).cast("long"),
        "span": F.lit(0).cast("long"), "whole": F.lit(True), "rank": F.lit(0).cast("long")}).schema
    named = store(rows.select("id", "twin", "text").mapInArrow(lambda b: _suffixes(b, least_words), schema), "suffixes")
    none = F.lit(0).cast("long")
    ranked, length = _ranked(named.withColumns({"shift": none, "next": none})), PACKED
    while (ranked.where("whole").agg(F.max("span")).first()[0] or 0) > length:
        # Two overlapping stretches of this length name the whole prefix of up to twice as many lines.
        here = ranked.drop("first_twin", "first_line").withColumn("shift", F.greatest(none, F.least(F.col("span") - length, F.lit(length))))
        later = ranked.select((F.col("at")).alias("_at"), F.col("rank").alias("next"))
        longer = here.where("shift > 0").join(later, F.col("at") + F.col("shift") == F.col("_at")).drop("_at")
        ranked = _ranked(here.where("shift = 0").withColumn("next", none).unionByName(longer))
        length *= 2
    copy = (F.col("twin") != F.col("first_twin")) | (F.col("line") != F.col("first_line"))
    return ranked.where(F.col("whole") & copy).select("id", "twin", "line", "end")


CUT = T.StructType([T.StructField("text", T.StringType()), T.StructField("removed", T.ArrayType(T.IntegerType()))])


@F.pandas_udf(CUT)
def _without(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.DataFrame:
    """Texts without the non-blank lines of the given runs, and the numbers of these lines."""
    kept, removed = [], []
    for text, first, last in zip(texts, starts, ends, strict=True):
        if text is None:
            kept.append(None)
            removed.append([])
            continue
        lines = text.split("\n")
        depth = np.zeros(len(lines) + 1, np.int64)
        np.add.at(depth, np.asarray(first), 1)
        np.add.at(depth, np.asarray(last) + 1, -1)
        gone = {i for i in np.flatnonzero(np.cumsum(depth[:-1])).tolist() if lines[i].encode("utf-8", "replace").split()}
        kept.append("\n".join(x for i, x in enumerate(lines) if i not in gone))
        removed.append(sorted(gone))
    return pd.DataFrame({"text": kept, "removed": removed})


def drop_repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                        least_words: int = 50) -> DataFrame:
    """Delete later copies of line runs that hold at least ``least_words`` words.

    The first copy, by id and then by a hash of the text, stays; so do shorter repetitions.  Lines
    are compared without outer spaces; blank ones neither end a run nor are deleted.  Returns the
    input columns, ``text_column`` without the deleted lines, and ``removed_lines`` (their numbers
    from 0, ascending).  Rows equal in id and text count as one document; a null id comes last.
    Null texts stay null.
    """
    id_, text = F.col(f"`{id_column}`"), F.col(f"`{text_column}`")
    rows = pack(docs, id=id_, twin=F.xxhash64(id_, text), text=text)
    runs = (repeated_runs(rows.where("text is not null"), least_words).groupBy("id", "twin")
            .agg(F.collect_set(F.struct("line", "end")).alias("runs"))
            .select(F.col("id").alias("_id"), F.col("twin").alias("_twin"), "runs"))
    joined = rows.join(runs, F.col("id").eqNullSafe(F.col("_id")) & (F.col("twin") == F.col("_twin")), "left")
    changed = F.col("runs").isNotNull()
    cut = joined.withColumn("cut", _without(F.when(changed, F.col("text")), F.col("runs.line"), F.col("runs.end")))
    return unpack(cut, **{text_column: F.when(changed, F.col("cut.text")).otherwise(F.col("text")),
                          "removed_lines": F.col("cut.removed")})
