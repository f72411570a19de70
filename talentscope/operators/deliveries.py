"""Merge delivered events into an archive that is too large to rewrite.

The archive itself is only read.  Events it lacks are kept beside it, in the same layout, and every
merge settles them anew from all deliveries, so that a merge costs as much as what was delivered
since the archive was last rebuilt, not as much as the archive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from talentscope.operators.archive_quality import dedup_archive_events
from talentscope.sources import raw_json, sinks
from talentscope.sources.archive import ARCHIVE_COLUMNS, scan_monthly_archive
from talentscope.sources.versions import newest_run, next_run


def events_to_add(archive: DataFrame, accepted: DataFrame) -> DataFrame:
    """Accepted lines whose event the archive lacks: one for each event id.

    Of several lines of an event the one with the smallest file and line number counts, whichever
    was delivered first.  Event ids rise with time, so the archive is only searched in their range.
    """
    first = F.min_by(F.struct(*[c for c in ARCHIVE_COLUMNS if c != "event_id"]), F.struct("source_file", "line_no"))
    events = accepted.groupBy("event_id").agg(first.alias("e")).select("event_id", "e.*")
    low, high = accepted.agg(F.min("event_id"), F.max("event_id")).first()
    known = archive.where(F.col("event_id").between(low, high)).select("event_id")
    return events.join(known, "event_id", "left_anti").select(*ARCHIVE_COLUMNS)


def merge_delivery(archive: DataFrame, lines: DataFrame, path: str) -> None:
    """Ingest fetched lines and merge their events into the additions kept at ``path``.

    ``deliveries`` under ``path`` keeps every file's lines, rejected ones with their reason;
    ``additions`` the events the archive lacks, by shard.  A late event joins the month it happened
    in.  After a stop at any point the last additions are still read, and merging the same lines
    again completes them.
    """
    spark = lines.sparkSession
    raw_json.ingest_raw_archive(lines, f"{path}/deliveries")
    accepted = raw_json.read_delivered(spark, f"{path}/deliveries").where("outcome = 'accepted'")
    sinks.write_sharded(events_to_add(archive, accepted), next_run(spark, f"{path}/additions"), new=True)


def merged_archive(archive: DataFrame, path: str) -> DataFrame:
    """The archive with the additions at ``path``: one row for each event id."""
    additions = scan_monthly_archive(archive.sparkSession, newest_run(archive.sparkSession, f"{path}/additions"))
    return dedup_archive_events(archive).unionByName(additions.select(*ARCHIVE_COLUMNS))


def fetch_gaps(lines: DataFrame) -> DataFrame:
    """Runs of hours without a usable line, between the first and the last hour that has one.

    A file's name ends in its UTC hour, as in ``node01/2024-05-02-7.json.gz``.  ``broken_hours`` are
    those with a file of which no line is accepted.  The window sees one row for each hour.
    """
    name = r"(\d{4}-\d{2}-\d{2})-(\d{1,2})\.json\.gz$"
    day = F.try_to_date(F.regexp_extract("source_file", name, 1), "yyyy-MM-dd")
    hour = F.unix_date(day).cast("long") * 24 + F.regexp_extract("source_file", name, 2).try_cast("int")
    hours = (raw_json.parse_raw_lines(lines).groupBy(hour.alias("hour")).agg(F.max(F.col("reason").isNull()).cast("int").alias("covered"))
             .where("hour IS NOT NULL"))
    # Each covered hour starts a stretch, to which the broken hours after it belong.
    stretches = (hours.withColumn("stretch", F.sum("covered").over(Window.orderBy("hour"))).groupBy("stretch")
                 .agg(F.min("hour").alias("start"), F.count_if(F.col("covered") == 0).alias("broken_hours")).where("stretch > 0")
                 .withColumn("end", F.lead("start").over(Window.orderBy("start"))))
    moment = lambda hours: F.timestamp_seconds(hours * 3600)
    return stretches.where("end > start + 1").select(
        moment(F.col("start") + 1).alias("gap_start"), moment(F.col("end")).alias("gap_end"),
        (F.col("end") - F.col("start") - 1).alias("hours"), "broken_hours")
