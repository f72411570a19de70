"""Structured Streaming versions of the scoring, dedup, rollup and ingest jobs.

Every query reads files incrementally with a fixed schema, keeps its progress (and any
state) in a checkpoint folder, and writes to an exactly-once sink:

* append-only results go to the Parquet file sink, whose commit log makes a restarted
  query neither lose nor repeat a file's rows;
* continuously updated aggregates are written per micro-batch with ``foreachBatch``
  into ``batch_id=N`` partitions (a retried batch overwrites its own partition), and the
  current table is the newest row per key across batches.

Run a query with ``trigger(availableNow=True)`` to consume what has arrived and stop; run
it again with the same checkpoint to resume from where it stopped.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from talentscope.config import DEFAULT_CONFIG, ScoringConfig
from talentscope.functions.timekeys import utc_hour_start
from talentscope.operators.categories import repo_category_tags
from talentscope.operators.scoring import enriched_events
from talentscope.sources import raw_json
from talentscope.sources.archive import ARCHIVE_COLUMNS, ARCHIVE_SCHEMA


def file_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None):
    """A file-source stream over a folder, or over a single Parquet file (its folder, filtered)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if os.path.isfile(path):
        reader = reader.option("pathGlobFilter", os.path.basename(path))
        path = os.path.dirname(path)
    return reader.parquet(path)


def archive_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None):
    return file_stream(spark, path, ARCHIVE_SCHEMA, max_files_per_trigger)


_STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_DEFAULT_PROVIDER = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
_ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def prefer_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (off the JVM heap) unless another store was chosen.

    The provider is recorded in a query's checkpoint when the query first starts, so a
    restarted query keeps the store it began with.
    """
    if spark.conf.get(_STATE_PROVIDER_KEY, _DEFAULT_PROVIDER) == _DEFAULT_PROVIDER:
        spark.conf.set(_STATE_PROVIDER_KEY, _ROCKSDB_PROVIDER)


def _run(writer, available_now: bool = True) -> StreamingQuery:
    if available_now:
        writer = writer.trigger(availableNow=True)
    q = writer.start()
    if available_now:
        q.awaitTermination()
    return q


# --- append-only queries -------------------------------------------------------------

STREAM_SCORED_COLUMNS = ["event_id", "username", "event_type", "repo_name", "created_at", "shard",
                         "event_score"]


def start_scored_events(stream: DataFrame, sink: str, checkpoint: str,
                        config: ScoringConfig = DEFAULT_CONFIG, available_now: bool = True):
    """Score the archive stream and append scored rows to a Parquet sink (stateless)."""
    scored = enriched_events(stream, config).select(*STREAM_SCORED_COLUMNS)
    w = scored.writeStream.format("parquet").option("checkpointLocation", checkpoint)
    return _run(w.option("path", sink), available_now)


def start_dedup_events(stream: DataFrame, sink: str, checkpoint: str, available_now: bool = True):
    """Emit the first copy of each event id; ids seen in earlier batches are remembered in state.

    The state holds every id seen, so the query is exact whatever the delay between
    copies; it is kept in RocksDB (see :func:`prefer_rocksdb_state`).
    """
    prefer_rocksdb_state(stream.sparkSession)
    dedup = stream.dropDuplicates(["event_id"]).select(*ARCHIVE_COLUMNS)
    w = (dedup.writeStream.format("parquet").partitionBy("shard")
         .option("checkpointLocation", checkpoint).option("path", sink))
    return _run(w, available_now)


def start_raw_ingest(lines: DataFrame, accepted_sink: str, quarantine_sink: str,
                     checkpoint: str, available_now: bool = True):
    """Validate JSON lines as they arrive; accepted rows by shard, rejects to a quarantine.

    Both outputs are Parquet tables fed from one parse per micro-batch through
    ``foreachBatch``; each batch is written to its own ``batch_id`` partitions with
    dynamic overwrite, so a retried batch replaces its own output only.
    """
    parsed = raw_json.parse_raw_lines(lines)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        for sink, rows, part in ((accepted_sink, raw_json.accepted_lines(batch), "shard"),
                                 (quarantine_sink, raw_json.rejected_lines(batch), None)):
            rows = rows.withColumn("batch_id", F.lit(batch_id))
            cols = [part, "batch_id"] if part else ["batch_id"]
            (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy(*cols).parquet(sink))
        batch.unpersist()

    w = parsed.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _run(w, available_now)


def read_ingested(spark: SparkSession, accepted_sink: str) -> DataFrame:
    return raw_json.read_accepted(spark, accepted_sink)


# --- continuously updated aggregates --------------------------------------------------

def _upsert_batches(agg: DataFrame, sink: str, checkpoint: str, available_now: bool):
    prefer_rocksdb_state(agg.sparkSession)
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(sink))

    w = (agg.writeStream.outputMode("update").foreachBatch(write)
         .option("checkpointLocation", checkpoint))
    return _run(w, available_now)


def latest_rows(spark: SparkSession, sink: str, keys: list[str]) -> DataFrame:
    """The current aggregate table: for each key, the row of the newest batch that updated it."""
    df = spark.read.parquet(sink)
    w = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn", "batch_id")


def start_user_monthly_scores(stream: DataFrame, sink: str, checkpoint: str,
                              config: ScoringConfig = DEFAULT_CONFIG, available_now: bool = True):
    """Stateful score and events per (user, month, repository); late rows update their month.

    A row for each repository keeps the state of a busy account in many small values;
    :func:`read_user_monthly_scores` sums them up.
    """
    ev = (enriched_events(stream, config)
          .where(F.col("username").isNotNull() & F.col("created_at").isNotNull()))
    agg = ev.groupBy("username", "month", "repo_name").agg(
        F.sum("event_score").alias("score"), F.count(F.lit(1)).alias("events"))
    return _upsert_batches(agg, sink, checkpoint, available_now)


def read_user_monthly_scores(spark: SparkSession, sink: str) -> DataFrame:
    return latest_rows(spark, sink, ["username", "month", "repo_name"]).groupBy("username", "month").agg(
        F.sum("score").alias("monthly_score"), F.sum("events").alias("event_count"),
        F.count("repo_name").alias("repo_count"))


def start_hourly_category_counts(stream: DataFrame, sink: str, checkpoint: str,
                                 config: ScoringConfig = DEFAULT_CONFIG, available_now: bool = True):
    """Stateful counts per (UTC hour, taxonomy group, user); every row counts however late."""
    tags = repo_category_tags(enriched_events(stream, config), config).where(
        F.col("created_at").isNotNull())
    agg = tags.groupBy(utc_hour_start(F.col("created_at")).alias("hour_start"), "category_id", "username").agg(
        F.count(F.lit(1)).alias("events"), F.sum("event_score").alias("score"))
    return _upsert_batches(agg, sink, checkpoint, available_now)


def read_hourly_category_counts(spark: SparkSession, sink: str) -> DataFrame:
    users = latest_rows(spark, sink, ["hour_start", "category_id", "username"])
    return users.groupBy("hour_start", F.col("category_id").cast("int").alias("category_id")).agg(
        F.sum("events").alias("event_count"), F.count("username").alias("user_count"),
        F.sum("score").alias("total_score"))


def start_late_event_watermark(stream: DataFrame, sink: str, checkpoint: str,
                               delay: str = "2 hours", config: ScoringConfig = DEFAULT_CONFIG,
                               available_now: bool = True):
    """Hourly AI counts finalized once the event-time watermark passes the hour.

    Rows older than the watermark when they arrive are dropped; each hour is written
    once, in append mode, when it can no longer change.
    """
    prefer_rocksdb_state(stream.sparkSession)
    ev = enriched_events(stream, config).where(F.col("created_at").isNotNull())
    agg = (ev.withWatermark("created_at", delay)
           .groupBy(F.window("created_at", "1 hour").alias("w"))
           .agg(F.count(F.lit(1)).alias("event_count"),
                F.approx_count_distinct("username").alias("approx_users"),
                F.sum("event_score").alias("total_score"))
           .select(F.col("w.start").alias("hour_start"), "event_count", "approx_users",
                   "total_score"))
    w = (agg.writeStream.outputMode("append").format("parquet")
         .option("checkpointLocation", checkpoint).option("path", sink))
    return _run(w, available_now)

