"""Writers, ingest, incremental refresh and streaming restarts, checked by round trips."""

from __future__ import annotations

import collections
import glob
import json
import os
import re
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from talentscope.operators import incremental
from talentscope.operators import users as U
from talentscope.plans import archive_jobs, scoring, streams
from talentscope.plans.common import ai_events, table
from talentscope.sources import raw_json
from talentscope.sources.archive import ARCHIVE_SCHEMA
from talentscope.sources.versions import newest_run
from tests.conftest import data_dir, normalize_rows, spark_rows

SF = "sf0.01"


def test_export_rerun_replaces_only_its_shards(spark):
    out = tempfile.mkdtemp(prefix="export-")
    # A shard the export never produces must survive the export.
    spark.createDataFrame([("x", "PushEvent", "a/b", None, 1.0, "209901")],
                          "username string, event_type string, repo_name string, "
                          "created_at timestamp, event_score double, shard string") \
        .write.mode("append").partitionBy("shard").parquet(out)
    first = spark_rows(scoring.export_scored_events(spark, data_dir(SF), out))
    second = spark_rows(scoring.export_scored_events(spark, data_dir(SF), out))
    assert first == second
    shards = {os.path.basename(p) for p in glob.glob(os.path.join(out, "shard=*"))}
    assert "shard=209901" in shards
    assert all("202101" <= s[6:] <= "202603" for s in shards - {"shard=209901"})
    expected = len(scoring.scored_events(spark, data_dir(SF)).collect())
    assert len(first) == expected + 1
    for path in glob.glob(os.path.join(out, "shard=2*", "*.parquet")):
        times = pq.read_table(path, columns=["created_at"]).column(0).to_pylist()
        present = [t for t in times if t is not None]
        assert present == sorted(present)


_TS = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}:\d{2})$")


def _accepted_by_python(lines):
    import datetime as dt

    out = set()
    for file, line_no, line in lines:
        try:
            obj = json.loads(line)
        except (ValueError, TypeError):
            continue
        if not isinstance(obj, dict) or not line.strip().endswith("}"):
            continue
        ident, created = obj.get("id"), obj.get("created_at")
        if not (isinstance(ident, str) and ident.isdigit()):
            continue
        if not (isinstance(created, str) and _TS.match(created)):
            continue
        try:
            when = dt.datetime.fromisoformat(created.replace("Z", "+00:00"))
        except ValueError:
            continue
        when = when.astimezone(dt.timezone.utc)
        out.add((file, line_no, int(ident), when.strftime("%Y%m")))
    return out


def test_ingest_matches_python_rules_and_reruns(spark):
    folder = data_dir(SF)
    lines = [(r.file, r.line_no, r.line) for r in table(spark, folder, "raw_lines").collect()]
    want = _accepted_by_python(lines)
    out = tempfile.mkdtemp(prefix="ingest-")
    got = archive_jobs.ingest_raw_archive(spark, folder, out)
    rows = {(r.source_file, r.line_no, r.event_id, r.shard) for r in got.collect()}
    assert rows == want
    accepted = got.count()
    quarantine = raw_json.read_ingested_outcome(spark, out, "quarantine")
    assert quarantine.where("reason IS NULL OR line IS NULL").count() == 0
    assert quarantine.count() + accepted == len(lines)
    again = archive_jobs.ingest_raw_archive(spark, folder, out)
    assert again.count() == accepted


def _split_archive(spark, folder, parts):
    """Copy the archive into ``parts`` files by shard, so files can arrive one by one."""
    src = spark.read.schema(ARCHIVE_SCHEMA).parquet(os.path.join(folder, "archive_events.parquet"))
    shards = sorted(r.shard for r in src.select("shard").distinct().collect())
    out = tempfile.mkdtemp(prefix="arrivals-")
    chunk = (len(shards) + parts - 1) // parts
    paths = []
    for i in range(parts):
        part = src.where(F.col("shard").isin(*shards[i * chunk:(i + 1) * chunk]))
        path = os.path.join(out, f"part-{i:03d}")
        part.coalesce(1).write.parquet(path)
        paths.append(glob.glob(os.path.join(path, "*.parquet"))[0])
    return paths


def test_streaming_scoring_survives_restart(spark):
    from talentscope.streaming import jobs as J

    files = _split_archive(spark, data_dir(SF), 3)
    arrivals = tempfile.mkdtemp(prefix="landing-")
    work = tempfile.mkdtemp(prefix="stream-")
    sink, ckpt = os.path.join(work, "sink"), os.path.join(work, "ckpt")
    agg_sink, agg_ckpt = os.path.join(work, "agg"), os.path.join(work, "agg_ckpt")
    for i, f in enumerate(files):
        os.link(f, os.path.join(arrivals, f"arrival-{i}.parquet"))
        # Each run stops after consuming what has arrived; the next resumes from the checkpoint.
        J.start_scored_events(J.archive_stream(spark, arrivals, 1), sink, ckpt)
        J.start_user_monthly_scores(J.archive_stream(spark, arrivals, 1), agg_sink, agg_ckpt)
    J.start_scored_events(J.archive_stream(spark, arrivals, 1), sink, ckpt)
    got = spark_rows(spark.read.parquet(sink).select(*J.STREAM_SCORED_COLUMNS))
    want = spark_rows(ai_events(spark, data_dir(SF)).select(*J.STREAM_SCORED_COLUMNS))
    assert got == want
    monthly = spark_rows(J.read_user_monthly_scores(spark, agg_sink))
    assert monthly == spark_rows(U.user_monthly_scores(ai_events(spark, data_dir(SF))))


def test_streaming_dedup_matches_batch(spark):
    got = spark_rows(streams.streaming_dedup_events(spark, data_dir(SF)))
    want = spark_rows(archive_jobs.dedup_archive_events(spark, data_dir(SF)))
    assert got == want


def test_incremental_refresh_resumes_after_stop(spark):
    folder = data_dir(SF)
    path = os.path.join(folder, "archive_events.parquet")
    state = tempfile.mkdtemp(prefix="refresh-")
    first = incremental.pending_shards(spark, path, state)[:20]
    incremental.process_shards(spark, path, state, first[:10])
    # A stop after writing but before recording: the next run must not double count.
    incremental.process_shards(spark, path, state, first[10:20], stop_before_record=True)
    while incremental.refresh_monthly_scores(spark, path, state, max_shards=30):
        pass
    incremental.process_shards(spark, path, state, first[:3])  # already done: no change
    got = spark_rows(incremental.read_user_monthly(spark, state))
    assert got == spark_rows(U.user_monthly_scores(ai_events(spark, folder)))


def test_compaction_keeps_every_row(spark):
    folder = data_dir(SF)
    got = spark_rows(archive_jobs.compact_archive_shards(spark, folder))
    want = spark_rows(spark.read.schema(ARCHIVE_SCHEMA).parquet(
        os.path.join(folder, "archive_events.parquet")))
    assert got == want


def test_extract_is_the_kept_subset(spark):
    folder = data_dir(SF)
    got = scoring.ai_event_extract(spark, folder)
    assert got.count() == scoring.scored_events(spark, folder).count()
    shards = {r.shard for r in got.select("shard").distinct().collect()}
    assert all("202101" <= s <= "202603" for s in shards)
    counts = collections.Counter(normalize_rows(got.collect()))
    raw = collections.Counter(normalize_rows(spark.read.schema(ARCHIVE_SCHEMA).parquet(
        os.path.join(folder, "archive_events.parquet")).collect()))
    assert all(raw[r] >= n for r, n in counts.items())


def test_streaming_raw_ingest_matches_batch(spark):
    folder = data_dir(SF)
    got = spark_rows(streams.streaming_raw_ingest(spark, folder))
    want = spark_rows(archive_jobs.ingest_raw_archive(spark, folder, tempfile.mkdtemp(prefix="ing-")))
    assert got == want


def test_profile_merge_ignores_order_batching_and_repeats(spark):
    from talentscope.operators import profiles as P

    profiles = table(spark, data_dir(SF), "profiles")
    one = tempfile.mkdtemp(prefix="current-one-")
    P.merge_into_current(one, profiles)
    many = tempfile.mkdtemp(prefix="current-many-")
    slices = [profiles.where(F.pmod(F.xxhash64("snapshot_at"), F.lit(4)) == i) for i in range(4)]
    for part in reversed(slices):
        P.merge_into_current(many, part)
    P.merge_into_current(many, slices[0])  # a repeated batch changes nothing
    a = spark_rows(P.current_profile_view(P.read_current(spark, one)))
    b = spark_rows(P.current_profile_view(P.read_current(spark, many)))
    assert a == b


def test_profile_merge_stopped_midway_keeps_every_account(spark):
    from talentscope.operators import profiles as P

    profiles = table(spark, data_dir(SF), "profiles")
    half = F.pmod(F.xxhash64("snapshot_at"), F.lit(2))
    path, whole = tempfile.mkdtemp(prefix="current-stop-"), tempfile.mkdtemp(prefix="current-whole-")
    rows = lambda p: spark_rows(P.current_profile_view(P.read_current(spark, p)))
    P.merge_into_current(path, profiles.where(half == 0))
    before = rows(path)

    P.merge_into_current(path, profiles.where(half == 1))
    os.remove(os.path.join(newest_run(spark, path).removeprefix("file:"), "_SUCCESS"))  # as if stopped before its end
    assert rows(path) == before
    P.merge_into_current(path, profiles.where(half == 1))
    P.merge_into_current(whole, profiles)
    assert rows(path) == rows(whole)


def test_sessions_by_hand(spark):
    """Made-up events: a gap of exactly 30 minutes goes on, one second more starts a new session."""
    events = spark.sql("""
        SELECT username, repo_name, CAST(score AS double) AS event_score, CAST(at AS timestamp) AS created_at
        FROM VALUES ('ann', 'x/a', 1, '2024-01-01 10:40:00'), ('ann', 'x/b', 2, '2024-01-01 11:10:00'),
                    ('ann', 'x/a', 4, '2024-01-01 11:20:00'), ('ann', 'x/a', 1, '2024-01-01 11:50:01'),
                    ('ann', 'x/a', 1, '2024-01-01 11:50:01'), ('ann', 'x/c', 9, NULL),
                    (NULL, 'x/a', 1, '2024-01-01 10:00:00'), ('bob', 'x/a', 3, '2024-01-01 11:00:00')
        AS t(username, repo_name, score, at)""")
    got = [(r.username, r.session_index, str(r.session_start)[11:], str(r.session_end)[11:], r.event_count,
            r.total_score, r.repo_count) for r in
           U.user_sessions(events).withColumn("session_start", F.col("session_start").cast("string"))
           .withColumn("session_end", F.col("session_end").cast("string")).collect()]
    assert sorted(got) == [("ann", 1, "10:40:00", "11:20:00", 3, 7.0, 2),
                           ("ann", 2, "11:50:01", "11:50:01", 2, 2.0, 1),
                           ("bob", 1, "11:00:00", "11:00:00", 1, 3.0, 1)]
