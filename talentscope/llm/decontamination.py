"""Documents that repeat passages of an evaluation benchmark, with some words replaced.

Fixed masks are laid over runs of words; each hashes only some of the positions, so a replaced
word at an ignored position does not hide a match.  Hashes shared by a document and a benchmark
item propose an alignment, and the words around it are compared one by one.  Everything runs as
built-in DataFrame functions.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talentscope.llm.common import BROADCAST_ROWS, send_if_few, store

#: Which words of a run count (1) and which may differ (0), with the lengths of the items that a mask
#: is for.  However a fifth of an item's words is replaced, one of its masks fits between them.
MASKS = {"1": (1, 1), "11": (2, 2), "111": (3, 3), "1111": (4, 11), "11011": (5, 11), "11101": (5, 11),
         "10111": (5, 11), "11111": (12, math.inf), "111011": (12, math.inf)}


def _word_hashes(text: Column) -> Column:
    """Hashes of the lower-cased words (letters and digits) of a text."""
    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")
    return F.transform(words, lambda w: F.xxhash64(w))


def _seeds(rows: DataFrame, key: str, masks: list[str]) -> DataFrame:
    """``(key, count, at, mask, seed)``: the masks' hashes at every word of the arrays ``words``.

    ``mask`` is the place in ``masks``, ``count`` the number of words.  Masks that reach over the last
    word hash the words that are left, which equals no hash of a whole mask.  The words are dealt to
    rows before they are hashed, as Spark compiles expressions over rows but not those over arrays.
    """
    hashes = [F.xxhash64(F.lit(int(mask, 2)), *[F.get("words", F.col("at") + k) for k, c in enumerate(mask) if c == "1"])
              for mask in masks]
    placed = rows.select(key, "words", F.posexplode("words").alias("at", "word"))
    return placed.select(key, F.size("words").alias("count"), "at", F.posexplode(F.array(*hashes)).alias("mask", "seed"))


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id",
                       text_column: str = "text", item_column: str = "item_id", item_text: str = "text",
                       compared: int = 25, agreement: float = 0.8,
                       broadcast_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Pairs of document and benchmark item with a shared passage.

    A passage is shared if, word for word, at least ``agreement`` of some ``compared`` consecutive
    words of the item (of all its words, if it has fewer) stand in the same order and distance in
    the document.  Returns ``id_column``, ``item_column``, ``agreement`` (the best share) and
    ``first_word`` (where the item's first word stands or would stand in the document), one row for
    each pair.  Rows sharing an id count as one document; null texts and items without words match
    nothing.  No shared passage is missed; as the masks allow for a fifth of replaced words, an
    ``agreement`` under 0.8 raises an error.
    """
    if agreement < 0.8:
        raise ValueError("agreement must be at least 0.8")
    items = benchmark.select(F.col(f"`{item_column}`").alias("item"), _word_hashes(F.col(f"`{item_text}`")).alias("words"))
    texts = docs.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{text_column}`").alias("text"))
    masks, length = list(MASKS), F.least("count", F.lit(compared))
    fits = [(F.col("mask") == n) & (length >= least) & (length <= most) & (F.col("at") + len(mask) <= F.col("count"))
            for n, (mask, (least, most)) in enumerate(MASKS.items())]
    known = store(_seeds(items, "item", masks).where(reduce(or_, fits))
                  .select("item", "seed", "mask", F.col("at").alias("item_at")).distinct(), "benchmark-seeds")
    sizes = {masks[r["mask"]]: r["count"] for r in known.groupBy("mask").count().collect()}
    known = known.drop("mask")
    if sum(sizes.values()) <= broadcast_rows:  # a row takes some 50 bytes; larger benchmarks are shuffled
        known = F.broadcast(known)
    hits = (_seeds(texts.select("id", _word_hashes(F.col("text")).alias("words")), "id", sorted(sizes) or masks[:1])
            .join(known, "seed").select("id", "item", (F.col("at") - F.col("item_at")).alias("shift")).distinct())
    hits = send_if_few(store(hits, "benchmark-hits"), broadcast_rows)
    # Written with the words in question only: the comparison below looks at them many times, and
    # Spark would otherwise fold the splitting of the whole text into every look.
    start = F.greatest("shift", F.lit(0))
    aligned = store(texts.join(hits, texts.id.eqNullSafe(hits.id)).select(hits.id, "item", "shift", "text")
                    .join(items.withColumnRenamed("words", "wanted"), "item")
                    .select("id", "item", "shift", "wanted",
                            F.slice(_word_hashes(F.col("text")), start + 1, F.size("wanted")).alias("words")),
                    "benchmark-passages")
    place = lambda j: F.col("shift") + j - start
    same = F.transform("wanted", lambda w, j: F.coalesce(
        (place(j) >= 0) & (w == F.get("words", F.greatest(place(j), F.lit(0)))), F.lit(False)).cast("int"))
    length = F.least(F.size("wanted"), F.lit(compared))
    best = F.array_max(F.transform(
        F.sequence(F.lit(1), F.size("wanted") - length + 1),
        lambda i: F.aggregate(F.slice("same", i, length), F.lit(0), lambda a, x: a + x)))
    scored = aligned.withColumn("same", same).select("id", "item", "shift", (best / length).alias("agreement"))
    return (scored.where(F.col("agreement") >= agreement).groupBy("id", "item")
            .agg(F.max(F.struct("agreement", -F.col("shift"))).alias("best"))
            .select(F.col("id").alias(id_column), F.col("item").alias(item_column), "best.agreement",
                    (-F.col("best.col2")).alias("first_word")))
