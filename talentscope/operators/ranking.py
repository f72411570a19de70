"""Ranking helpers that stay distributed.

* :func:`top_k_per_group` keeps the first ``k`` rows of each group under a total order.
  ``row_number() ... <= k`` lets Catalyst insert a partial group limit before the
  shuffle, so a hot group sends at most ``k`` rows per map task, never all of its rows.
* :func:`competition_rank_desc` gives every row ``1 + the number of rows with a strictly
  greater value`` without a global window (which would pull every row into one task).
  Rows are first reduced to distinct values with counts, the values are cut into value
  ranges by approximate quantiles, prefix sums run per range, and a handful of range
  offsets (bounded by ``buckets``) are broadcast back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group_cols: list[str], order_cols: list[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """Rows ranked ``1..k`` within each group by ``order_cols`` (which must be a total order)."""
    w = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return (df.withColumn(rank_col, F.row_number().over(w))
              .where(F.col(rank_col) <= k))


def competition_rank_desc(df: DataFrame, value_col: str, rank_col: str = "rank",
                          buckets: int = 64) -> DataFrame:
    """Add ``rank_col``: 1 + the number of rows whose ``value_col`` is strictly greater.

    Equal values share a rank and the next rank skips (1, 2, 2, 4).  Null values get a
    null rank.
    """
    counts = (df.where(F.col(value_col).isNotNull())
                .groupBy(value_col).agg(F.count(F.lit(1)).alias("_n")))
    probs = [i / buckets for i in range(1, buckets)]
    bounds_row = counts.agg(
        F.percentile_approx(F.col(value_col).cast("double"), probs, 10_000).alias("b")
    ).collect()[0]
    bounds = sorted(set(bounds_row["b"] or []))
    # Bucket 0 holds the largest values: bucket = number of bounds >= value.
    bucket = F.lit(0)
    for b in bounds:
        bucket = bucket + F.when(F.col(value_col).cast("double") <= F.lit(b), 1).otherwise(0)
    counts = counts.withColumn("_bucket", bucket.cast("int"))
    w_local = (Window.partitionBy("_bucket").orderBy(F.col(value_col).desc())
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    counts = counts.withColumn("_cum", F.sum("_n").over(w_local))
    totals = counts.groupBy("_bucket").agg(F.sum("_n").alias("_tot"))
    w_off = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_off", F.coalesce(F.sum("_tot").over(w_off), F.lit(0)))
    ranked = (counts.join(F.broadcast(offsets.select("_bucket", "_off")), "_bucket")
                    .select(value_col, (F.col("_off") + F.col("_cum") - F.col("_n") + 1)
                            .cast("long").alias(rank_col)))
    return df.join(ranked, value_col, "left")
