"""Partitioned Parquet writers for the archive layout and the scored-event export.

Writes are partitioned by ``shard`` and use dynamic partition overwrite, so a rerun
replaces exactly the shards it produces and leaves every other shard untouched.  Rows
are range-partitioned on ``(shard, created_at)`` before writing: a large shard is spread
over several tasks (never one task per shard), and each output file is time-ordered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TASK_BYTES = 256 << 20


def write_tasks(df: DataFrame) -> int:
    """Tasks for writing ``df``: one for every 256 MB by Spark's own estimate, at least one a core."""
    size = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    return max(df.sparkSession.sparkContext.defaultParallelism, min(-(-size // TASK_BYTES), 100_000))


def write_sharded(df: DataFrame, path: str, fmt: str = "parquet", order_col: str = "created_at",
                  max_records_per_file: int = 5_000_000, partitions: int | None = None, new: bool = False) -> None:
    """Write ``df`` partitioned by ``shard``, each file ordered by ``order_col``.

    Only the shards present in ``df`` are replaced at ``path``.  With ``new``, ``path`` must not exist,
    and Spark marks it when the write is complete.
    """
    n = partitions or write_tasks(df)
    ordered = (df.repartitionByRange(n, F.col("shard"), F.col(order_col).asc_nulls_first())
                 .sortWithinPartitions(F.col("shard"), F.col(order_col).asc_nulls_first()))
    writer = ordered.write if new else ordered.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer = writer.option("maxRecordsPerFile", max_records_per_file).partitionBy("shard")
    if fmt == "parquet":
        writer.parquet(path)
    elif fmt == "csv":
        writer.option("header", True).csv(path)
    else:
        raise ValueError(f"unsupported format {fmt!r}")


def export_scored_events(enriched: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write the five scored columns plus ``shard`` (the delivery shard) as a sharded table."""
    cols = ["username", "event_type", "repo_name", "created_at", "event_score", "shard"]
    write_sharded(enriched.select(*cols), path, fmt)


def compact_shards(raw: DataFrame, path: str, max_records_per_file: int = 20_000_000) -> None:
    """Rewrite an archive into few large, time-ordered files per shard at a new ``path``.

    The source is only read; the new copy becomes visible when Spark's job commit
    completes, so a stop midway leaves the source intact and readable.
    """
    write_sharded(raw, path, order_col="created_at", max_records_per_file=max_records_per_file)
