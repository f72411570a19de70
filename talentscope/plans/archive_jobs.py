"""Archive maintenance jobs: deduplication, compaction, raw ingest, quality and identity history."""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentscope.config import DEFAULT_CONFIG, ScoringConfig
from talentscope.operators import archive_quality as Q
from talentscope.operators import deliveries as D
from talentscope.operators import erasure
from talentscope.operators.payloads import payload_formats
from talentscope.plans.common import archive, table
from talentscope.session import scratch_path
from talentscope.sources import raw_json, sinks
from talentscope.sources.archive import ARCHIVE_COLUMNS, scan_monthly_archive


def dedup_archive_events(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per event id, written as a shard-partitioned archive and read back."""
    out = out_dir or scratch_path(spark, "dedup_archive_events")
    sinks.write_sharded(Q.dedup_archive_events(archive(spark, base_dir)), out)
    return scan_monthly_archive(spark, out).select(*ARCHIVE_COLUMNS)


def compact_archive_shards(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The archive rewritten as few large time-ordered files per shard, read back."""
    out = out_dir or scratch_path(spark, "compact_archive_shards")
    sinks.compact_shards(archive(spark, base_dir), out)
    return scan_monthly_archive(spark, out).select(*ARCHIVE_COLUMNS)


def ingest_raw_archive(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fetched JSON lines turned into the sharded archive layout; rejects quarantined."""
    out = out_dir or scratch_path(spark, "ingest_raw_archive")
    raw_json.ingest_raw_archive(table(spark, base_dir, "raw_lines"), out)
    return raw_json.read_ingested_outcome(spark, out, "accepted")


def ingest_fetched_files(spark: SparkSession, json_path: str, out_dir: str) -> DataFrame:
    """Ingest fetched newline-delimited JSON files (plain or gzip) into the archive layout."""
    raw_json.ingest_raw_archive(raw_json.read_fetched_files(spark, json_path), out_dir)
    return raw_json.read_ingested_outcome(spark, out_dir, "accepted")


def archive_delivery_merge(spark: SparkSession, base_dir: str, out_dir: str | None = None, runs: int = 3) -> DataFrame:
    """The archive with the events of all fetched files, merged in ``runs`` deliveries.

    The files are dealt to the runs by a hash of their name; any other grouping gives the same
    archive.
    """
    out = out_dir or scratch_path(spark, "archive_delivery_merge")
    events, lines = archive(spark, base_dir), table(spark, base_dir, "raw_lines")
    for run in range(runs):
        D.merge_delivery(events, lines.where(F.pmod(F.xxhash64("file"), F.lit(runs)) == run), out)
    return D.merged_archive(events, out)


def archive_fetch_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hours missing from the fetched files."""
    return D.fetch_gaps(table(spark, base_dir, "raw_lines"))


def payload_format_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which fields the payloads of each event type carry, and from when to when."""
    return payload_formats(archive(spark, base_dir))


def personal_data_erasure(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                          ids: tuple[int, ...] = (20417, 33102)) -> DataFrame:
    """The archive after the accounts ``ids`` were erased from it and from its companion tables."""
    out, events = out_dir or scratch_path(spark, "personal_data_erasure"), archive(spark, base_dir)
    companions = {name: table(spark, base_dir, name) for name in ("profiles", "raw_lines", "repos")}
    erasure.erase_people({"archive_events": events, **companions}, list(ids), out)
    return erasure.archive_after_erasure(events, out)


def late_arrivals(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.late_arrivals(archive(spark, base_dir))


def archive_quality_by_shard(spark: SparkSession, base_dir: str, config: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    return Q.archive_quality_by_shard(archive(spark, base_dir), config=config)


def actor_login_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.actor_login_history(archive(spark, base_dir), table(spark, base_dir, "profiles"))


def repo_name_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.repo_name_history(archive(spark, base_dir), table(spark, base_dir, "repos"))


# Reference SQL (DuckDB), used by the tests to check the jobs above.

def _utc_month(col: str) -> str:
    return f"strftime(make_timestamp(epoch_us({col})), '%Y%m')"


def _midx(col: str) -> str:
    return f"(CAST(substr({col}, 1, 4) AS INTEGER) * 12 + CAST(substr({col}, 5, 2) AS INTEGER))"


LATE_ARRIVALS_SQL = f"""
SELECT event_id, shard, {_utc_month('created_at')} AS event_month,
       CAST({_midx('shard')} - {_midx(_utc_month('created_at'))} AS INTEGER) AS months_late, created_at
FROM archive_events
WHERE created_at IS NOT NULL AND {_utc_month('created_at')} <> shard"""

ARCHIVE_QUALITY_BY_SHARD_SQL = f"""
SELECT shard, count(*) AS rows, count(DISTINCT event_id) AS distinct_events,
       count(*) - count(DISTINCT event_id) AS duplicate_rows,
       count_if("type" IS NULL) AS null_type, count_if(actor IS NULL) AS null_actor,
       count_if(actor.login IS NULL) AS null_login, count_if(repo.name IS NULL) AS null_repo_name,
       count_if(created_at IS NULL) AS null_created_at, count_if(payload IS NULL) AS null_payload,
       count_if(created_at IS NOT NULL AND {_utc_month('created_at')} <> shard) AS late_rows,
       count_if("type" IS NOT NULL AND "type" NOT IN ('ReleaseEvent', 'PullRequestReviewEvent',
                'DeploymentEvent', 'PullRequestEvent', 'CheckRunEvent', 'PushEvent', 'WorkflowRunEvent',
                'MemberEvent', 'IssuesEvent', 'IssueCommentEvent', 'ForkEvent', 'WatchEvent')) AS unweighted_type,
       count_if(lower(actor.login) LIKE '%[bot]') AS bot_rows
FROM archive_events GROUP BY shard"""

ACTOR_LOGIN_HISTORY_SQL = """
WITH s AS (
  SELECT actor.id AS actor_id, actor.login AS login, created_at AS t, 1 AS e, 0 AS p FROM archive_events
  WHERE actor.id IS NOT NULL AND actor.login IS NOT NULL
  UNION ALL
  SELECT actor_id, login, snapshot_at, 0, 1 FROM profiles WHERE actor_id IS NOT NULL AND login IS NOT NULL),
g AS (SELECT actor_id, login, min(t) AS first_seen, max(t) AS last_seen,
             CAST(sum(e) AS BIGINT) AS event_sightings, CAST(sum(p) AS BIGINT) AS profile_sightings
      FROM s GROUP BY actor_id, login)
SELECT actor_id, login, first_seen, last_seen, event_sightings, profile_sightings,
       login = max({'h': last_seen IS NOT NULL, 't': last_seen, 'l': login}) OVER (PARTITION BY actor_id).l AS is_latest,
       count(*) OVER (PARTITION BY actor_id, lower(login)) AS case_variants
FROM g"""

REPO_NAME_HISTORY_SQL = """
SELECT e.repo_id, e.repo_name, r.full_name AS current_name, e.first_seen, e.last_seen, e.event_count,
       coalesce(e.repo_name = r.full_name, false) AS is_current
FROM (SELECT repo.id AS repo_id, repo.name AS repo_name, min(created_at) AS first_seen,
             max(created_at) AS last_seen, count(*) AS event_count
      FROM archive_events WHERE repo.name IS NOT NULL GROUP BY 1, 2) e
LEFT JOIN repos r ON r.repo_id = e.repo_id"""

DEDUP_ARCHIVE_EVENTS_SQL = """SELECT DISTINCT ON (event_id) * FROM archive_events"""

COMPACT_ARCHIVE_SHARDS_SQL = """SELECT * FROM archive_events"""
