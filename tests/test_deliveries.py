"""Deliveries of fetched files: corrected and repeated files, any order, stops midway. Lines are made up."""

from __future__ import annotations

import json
import os

import pytest

from talentscope.operators import deliveries as D
from talentscope.operators import talent_tables
from talentscope.plans import talent
from talentscope.plans.common import archive, table
from talentscope.sources import raw_json
from talentscope.sources.archive import ARCHIVE_SCHEMA
from talentscope.sources.versions import newest_run, read_published
from tests.conftest import data_dir, duck_for, duck_rows, spark_rows

SCHEMA = "file string, line_no bigint, line string"


def event(ident: int, at: str = "2024-05-02T10:00:00Z", **more) -> str:
    return json.dumps({"id": str(ident), "type": "PushEvent", "created_at": at, **more})


def ingested(spark, path) -> tuple[list, list]:
    accepted = raw_json.read_ingested_outcome(spark, path, "accepted").collect()
    rejected = raw_json.read_ingested_outcome(spark, path, "quarantine").collect()
    return sorted((r.source_file, r.event_id) for r in accepted), sorted((r.source_file, r.line_no) for r in rejected)


def test_json_white_space_around_a_line_is_no_fault(spark):
    lines = spark.createDataFrame([("f", 1, event(1) + "\r"), ("f", 2, "\t" + event(2)), ("f", 3, event(3) + "\x0b")], SCHEMA)
    assert [r.reason for r in raw_json.parse_raw_lines(lines).orderBy("line_no").collect()] == [None, None, "not a JSON object"]


def test_newest_delivery_of_a_file_counts(spark, tmp_path):
    deliver = lambda rows: raw_json.ingest_raw_archive(spark.createDataFrame(rows, SCHEMA), str(tmp_path / "d"))
    a, b = [("a", 1, event(1)), ("a", 2, "cut off")], [("b", 1, event(2))]
    deliver(a)
    deliver([*a, *b])  # grouped in another way
    assert ingested(spark, str(tmp_path / "d")) == ([("a", 1), ("b", 2)], [("a", 2)])
    deliver([("a", 1, event(1)), ("a", 2, event(3))])  # corrected
    assert ingested(spark, str(tmp_path / "d")) == ([("a", 1), ("a", 3), ("b", 2)], [])


ARCHIVED = [(5, "WatchEvent", None, None, None, None, True, None, "202401")] * 2
LINES = {"a": [("a", 1, event(7, actor={"id": 1, "login": "x"}, org=None, repo={"name": "o/r"}, public=True, payload={"k": 1})),
               ("a", 2, event(5)), ("a", 3, "junk")],
         "b": [("b", 1, event(7, public=False)), ("b", 2, event(8, "2023-12-31T23:30:00-01:00"))],
         "c": [("c", 1, event(9, "2023-12-05T00:00:00Z")), ("c", 1, event(9, "2023-12-05T00:00:00Z"))]}


def test_merge_depends_on_neither_order_nor_grouping(spark, tmp_path):
    base = spark.createDataFrame(ARCHIVED, ARCHIVE_SCHEMA)
    results = []
    for i, order in enumerate([("a", "b", "c"), ("c", "b", "a"), ("b", "b", "ac", "b")]):
        for files in order:
            D.merge_delivery(base, spark.createDataFrame([r for f in files for r in LINES[f]], SCHEMA), str(tmp_path / str(i)))
        results.append(spark_rows(D.merged_archive(base, str(tmp_path / str(i)))))
    whole = str(tmp_path / "whole")
    D.merge_delivery(base, spark.createDataFrame([r for rows in LINES.values() for r in rows], SCHEMA), whole)
    merged = D.merged_archive(base, whole)
    assert all(r == spark_rows(merged) for r in results)
    rows = {r.event_id: r for r in merged.collect()}
    assert {i: r["shard"] for i, r in rows.items()} == {5: "202401", 7: "202405", 8: "202401", 9: "202312"}
    assert merged.count() == 4 and rows[5].type == "WatchEvent"
    assert rows[7].asDict(True)["actor"] == {"id": 1, "login": "x", "display_login": None, "url": None}
    assert rows[7].org is None and rows[7].repo.name == "o/r" and rows[7].public and json.loads(rows[7].payload) == {"k": 1}
    assert os.path.isdir(newest_run(spark, f"{whole}/additions").removeprefix("file:") + "/shard=202312")


def test_stop_midway_neither_loses_nor_doubles(spark, tmp_path, monkeypatch):
    base, path = spark.createDataFrame(ARCHIVED, ARCHIVE_SCHEMA), str(tmp_path)
    D.merge_delivery(base, spark.createDataFrame(LINES["a"], SCHEMA), path)
    before = spark_rows(D.merged_archive(base, path))
    with monkeypatch.context() as patch:
        patch.setattr(D.sinks, "write_sharded", lambda *_, **__: (_ for _ in ()).throw(OSError("stopped")))
        with pytest.raises(OSError):
            D.merge_delivery(base, spark.createDataFrame(LINES["b"], SCHEMA), path)
    assert spark_rows(D.merged_archive(base, path)) == before
    D.merge_delivery(base, spark.createDataFrame(LINES["b"], SCHEMA), path)
    assert sorted(r.event_id for r in D.merged_archive(base, path).collect()) == [5, 7, 8]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_talent_tables_equal_reference_sql(spark, tmp_path, scale, monkeypatch):
    folder, out = data_dir(scale), str(tmp_path / "out")
    got = talent.talent_tables_build(spark, folder, out)
    D.merged_archive(archive(spark, folder), f"{out}/archive").write.parquet(str(tmp_path / "merged"))
    con = duck_for(folder)
    con.sql(f"CREATE VIEW merged_events AS SELECT * FROM read_parquet('{tmp_path}/merged/*.parquet')")
    want = spark_rows(got)
    assert want == duck_rows(con, talent.TALENT_TABLE_SQL, got.columns)
    users = read_published(spark, out, "map").groupBy().sum("user_count").first()[0]
    assert users == len(want) == read_published(spark, out, "dashboard").groupBy().sum("user_count").first()[0]
    if scale == "odd":  # a build that fails leaves the last tables
        monkeypatch.setattr(talent_tables, "talent_map", lambda t: talent_tables.talent_dashboard(t).limit(0))
        with pytest.raises(ValueError, match="totals"):
            talent.talent_tables_build(spark, folder, out)
        assert spark_rows(read_published(spark, out, "talent")) == want
    assert table(spark, folder, "raw_lines").count() == raw_json.read_delivered(spark, f"{out}/archive/deliveries").count()


def test_gaps_and_covered_hours_fill_the_span(spark):
    hours = {"n1/2024-02-28-22": event(1), "n2/2024-02-28-22": "junk", "n1/2024-02-28-23": "junk", "n1/2024-02-29-3": event(2),
             "n1/2024-02-29-4": event(3), "n1/2024-02-29-5": "junk", "n1/2024-02-29-6": event(4), "n1/2024-02-28-1": "junk",
             "n1/2024-03-01-9": "junk", "n1/notes": event(5)}
    lines = spark.createDataFrame([(f"{h}.json.gz", 1, line) for h, line in hours.items()] * 2, SCHEMA)
    got = D.fetch_gaps(lines).selectExpr("cast(gap_start as string)", "cast(gap_end as string)", "hours", "broken_hours").collect()
    assert sorted(map(tuple, got)) == [("2024-02-28 23:00:00", "2024-02-29 03:00:00", 4, 1), ("2024-02-29 05:00:00", "2024-02-29 06:00:00", 1, 1)]
    assert D.fetch_gaps(lines.limit(0)).collect() == []
