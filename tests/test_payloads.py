"""Fields of payloads, and logins within them. All names and texts are made up for the tests."""

from __future__ import annotations

import json
import re

import duckdb
import pytest
from pyspark.sql import functions as F

from talentscope.functions import jsontext
from talentscope.operators import erasure as E
from talentscope.operators.payloads import payload_formats
from talentscope.plans import archive_jobs
from talentscope.plans.common import archive, table
from talentscope.sources.archive import ARCHIVE_SCHEMA
from tests.conftest import data_dir, spark_rows


def test_kinds_of_values():
    text = '{"a": [1, {"b": null}], "c": {"d": true, "e": "x"}, "f": []}'
    assert jsontext.kinds(text) == [("", "object"), ("a", "array"), ("a[]", "number"), ("a[]", "object"), ("a[].b", "null"),
                                    ("c", "object"), ("c.d", "boolean"), ("c.e", "string"), ("f", "array")]
    for broken in ("", "{", "{} {}", "NaN", '{"a": Infinity}', "[" * 100_000, "'a'"):
        assert jsontext.kinds(broken) == [("", "invalid")]
    assert jsontext.kinds("9" * 5000) == [("", "number")]


def test_only_string_values_change():
    word = re.compile(r"\bann\b")
    text = '{"ann" : "hi\\nann", "n": 1.10, "l": ["ann", "\\u0061nn", "hannah \\"ann\\""], "e": "\\ud83d\\ude00 ü"}'
    got = jsontext.replace_in_strings(text, word, "X")
    assert got == '{"ann" : "hi\\nX", "n": 1.10, "l": ["X", "X", "hannah \\"X\\""], "e": "\\ud83d\\ude00 ü"}'
    assert jsontext.replace_in_strings('{"ann": ann', word, "X") == '{"X": X'


def test_formats_with_their_months(spark):
    rows = [(1, "A", "202101", '{"x": 1}'), (1, "A", "202101", '{"x": 1}'), (2, "A", "202102", "{}"), (3, "A", "202103", '{"x": 2}'),
            (4, "A", "202104", "{}"), (5, "A", "202102", None), (6, None, "202101", "oops")]
    got = payload_formats(spark.createDataFrame(rows, "event_id long, type string, shard string, payload string")).collect()
    assert sorted(map(tuple, got), key=str) == sorted([
        ("A", "", "object", 4, "202101", "202104", 1.0), ("A", "x", "number", 2, "202101", "202103", 2 / 3),
        (None, "", "invalid", 1, "202101", "202101", 1.0)], key=str)


def test_formats_match_another_json_reader(spark):
    """DuckDB walks the same payloads; its paths differ in how they write lists."""
    folder = data_dir("sf0.01")
    con = duckdb.connect()
    want = con.sql(f"""SELECT "type", count(DISTINCT event_id) FROM read_parquet('{folder}/archive_events.parquet')
        WHERE json_type(TRY_CAST(payload AS JSON), '$.commits[0].sha') = 'VARCHAR' GROUP BY 1""").fetchall()
    got = archive_jobs.payload_format_changes(spark, folder).where("path = 'commits[].sha' AND kind = 'string'")
    assert want and {(r.event_type, r.event_count) for r in got.collect()} == set(want)


def _event(i, actor, payload="{}", repo="o/x", org=None, shard="202101"):
    return (i, "PushEvent", actor and (actor[0], actor[1], None, None), (1, repo, f"https://h/{repo}"), org and (2, org), payload, True, None, shard)


@pytest.fixture()
def stored(spark):
    events = [_event(1, (7, "Ann-1")), _event(2, (7, "ann2")), _event(3, (None, "ANN2")), _event(4, (8, "ann2")), _event(4, (8, "ann2")),
              _event(5, (9, "bob"), '{"ann2": "by\\nANN2, not ann2x or x-ann2"}', "Ann-1/tool", "ann-1", "202102"),
              _event(6, (9, "bob"), "cut off: \"ann2", shard="202103"), _event(7, None, None, shard="202104"),
              _event(8, (9, "bob"), '{"t": "\\u00fc"}', shard="202105"), _event(9, (7, "Ann-1"), shard="202106")]
    line = lambda actor, text: json.dumps({"id": "1", "actor": actor, "text": text})
    lines = [("f", 1, line({"id": 7, "login": "Ann-1"}, "")), ("f", 2, line({"id": 9, "login": "bob"}, "thanks, ann2")), ("f", 3, None)]
    profiles = table(spark, data_dir("odd"), "profiles").limit(3).withColumn("actor_id", F.lit(9).cast("long"))
    hers = profiles.limit(1).withColumns({"actor_id": F.lit(7).cast("long"), "login": F.lit("annie")})
    repos = table(spark, data_dir("odd"), "repos").limit(2).withColumns({"full_name": F.lit("annie/x"), "topics": F.array(F.lit("annie"), F.lit("y"))})
    return {"archive_events": spark.createDataFrame(events, ARCHIVE_SCHEMA), "profiles": profiles.unionByName(hers),
            "raw_lines": spark.createDataFrame(lines, "file string, line_no long, line string"), "repos": repos}


def test_people_are_erased_everywhere(spark, stored, tmp_path):
    path = str(tmp_path / "erased")
    E.erase_people(stored, [7], path)
    after = E.archive_after_erasure(stored["archive_events"], path)
    rows = {r.event_id: r for r in after.collect()}
    assert sorted(r.event_id for r in after.collect()) == [4, 4, 5, 6, 7, 8]
    assert (rows[5].repo.name, rows[5].repo.url, rows[5].org.login) == ("erased/tool", "https://h/erased/tool", "erased")
    assert json.loads(rows[5].payload) == {"ann2": "by\nerased, not ann2x or x-ann2"}
    assert rows[6].payload == 'cut off: "erased' and rows[7].payload is None and rows[8].payload == '{"t": "\\u00fc"}'
    read = lambda name: E.read_published(spark, path, name)
    assert {r.shard for r in read("replaced_months").collect()} == {"202101", "202102", "202103", "202106"}
    assert {r.actor_id for r in read("profiles").collect()} == {9}
    lines = {r.line_no: r.line for r in read("raw_lines").collect()}
    assert set(lines) == {2, 3} and json.loads(lines[2])["text"] == "thanks, erased"
    assert {(r.full_name, *r.topics) for r in read("repos").collect()} == {("erased/x", "erased", "y")}
    # Erasing again changes nothing, later erasures keep earlier ones, and deliveries don't bring anybody back.
    E.erase_people({"archive_events": after, **{n: read(n) for n in ("profiles", "raw_lines", "repos")}}, [7], str(tmp_path / "again"))
    assert spark_rows(E.archive_after_erasure(after, str(tmp_path / "again"))) == spark_rows(after)
    E.erase_people(stored, [12345], path)
    assert spark_rows(E.archive_after_erasure(stored["archive_events"], path)) == spark_rows(after) and E.erased_ids(spark, path) == [7, 12345]
    assert {r.line_no for r in E.deliverable_lines(stored["raw_lines"], path).collect()} == {2, 3}


def test_nothing_is_published_while_traces_are_left(spark, stored, tmp_path, monkeypatch):
    path = str(tmp_path / "erased")
    E.erase_people(stored, [12345], path)
    before = spark_rows(E.archive_after_erasure(stored["archive_events"], path))
    assert before == spark_rows(stored["archive_events"])
    monkeypatch.setattr(E, "erase_from_lines", lambda lines, people: lines)
    with pytest.raises(ValueError, match="raw_lines"):
        E.erase_people(stored, [7], path)
    assert spark_rows(E.archive_after_erasure(stored["archive_events"], path)) == before


def test_erasure_matches_a_plain_loop(spark):
    folder, ids = data_dir("sf0.01"), {20417, 33102}
    rows = archive(spark, folder).collect()
    logins = {r.actor.login for r in rows if r.actor and r.actor.id in ids} | {
        r.login for r in table(spark, folder, "profiles").collect() if r.actor_id in ids}
    word = re.compile("(?<![a-z0-9_-])(" + "|".join(re.escape(x) for x in sorted(filter(None, logins), key=len, reverse=True)) + ")(?![a-z0-9_-])", re.I)
    assert any(logins)

    def mask(value):
        if isinstance(value, str):
            return word.sub("erased", value)
        if isinstance(value, list):
            return [mask(v) for v in value]
        return {k: mask(v) for k, v in value.items()} if isinstance(value, dict) else value

    def payload(text):
        try:
            return json.dumps(mask(json.loads(text)), sort_keys=True)
        except (TypeError, ValueError):
            return mask(text)

    small = {x.lower() for x in logins if x}
    gone = lambda a: a and (a.id in ids or (a.id is None and (a.login or "").lower() in small))
    flat = lambda r, f, p: (r.event_id, r.repo and f(r.repo.name), r.repo and f(r.repo.url), r.org and f(r.org.login), p(r.payload), r.shard)
    plain = lambda text: text and (json.dumps(json.loads(text), sort_keys=True) if text.startswith("{") else text)
    want = sorted((flat(r, mask, payload) for r in rows if not gone(r.actor)), key=repr)
    got = sorted((flat(r, lambda x: x, plain) for r in archive_jobs.personal_data_erasure(spark, folder).collect()), key=repr)
    assert got == want
