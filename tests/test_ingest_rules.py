"""Acceptance rules of the JSON line validator on invented lines."""

from __future__ import annotations

from talentscope.sources import raw_json

# Invented fetched lines; each exercises one acceptance rule.
LINES = [
    ("f", 1, '{"id": "11", "type": "PushEvent", "actor": {"id": 5, "login": "u_a"}, '
             '"repo": {"id": 7, "name": "ollama/ollama"}, "created_at": "2021-01-31T23:59:59Z"}'),
    ("f", 2, '{"id": "12", "type": "PushEvent", "repo": {"id": 7, "name": "a/b"}, '
             '"payload": {"size": 2, "commits": [{"sha": "x"}]}, "extra_field": 1, '
             '"created_at": "2021-02-01T00:30:00+01:00"}'),
    ("f", 3, '{"id": "13", "type": "PushEvent", "repo": {"id": 7, "name": "a/b"}}'),
    ("f", 4, '{"id": "14", "type": "PushEvent", "created_at": "yesterday"}'),
    ("f", 5, '{"id": "15", "type": "PushEvent", "actor": {"id": 5, "lo'),
    ("f", 6, '{"id": 16, "created_at": "2021-01-01T00:00:00Z"}'),
    ("f", 7, '[]'),
    ("f", 8, ''),
    ("f", 9, '{"id": "17", "created_at": ""}'),
    ("f", 10, '{"id": "18", "created_at": "2021-13-01T00:00:00Z"}'),
]


def test_acceptance_rules(spark):
    lines = spark.createDataFrame(LINES, "file string, line_no bigint, line string")
    parsed = {r.line_no: r for r in raw_json.parse_raw_lines(lines).collect()}
    accepted = {n for n, r in parsed.items() if r.reason is None}
    assert accepted == {1, 2}
    assert parsed[1].shard == "202101" and parsed[1].actor.login == "u_a"
    # The offset is applied before taking the UTC month.
    assert parsed[2].shard == "202101" and parsed[2].actor is None
    assert parsed[2].payload == '{"commits":[{"sha":"x"}],"size":2}'
    assert parsed[3].reason == "missing created_at"
    assert parsed[4].reason == "unparseable created_at"
    assert parsed[5].reason == "not a JSON object"
    assert parsed[6].reason == "bad id"
    assert parsed[7].reason == "not a JSON object" and parsed[8].reason == "not a JSON object"
    assert parsed[9].reason == "missing created_at"
    assert parsed[10].reason == "unparseable created_at"


def test_fetched_files_plain_and_gzip(spark):
    import gzip
    import os
    import tempfile

    from talentscope.plans import archive_jobs

    src = tempfile.mkdtemp(prefix="fetched-")
    good = [line for _, _, line in LINES[:2]]
    with open(os.path.join(src, "2021-01-31-23.json"), "w") as f:
        f.write("\n".join(good + [LINES[4][2]]) + "\n")
    with gzip.open(os.path.join(src, "2021-02-01-0.json.gz"), "wt") as f:
        f.write("\n".join([LINES[2][2], good[0]]) + "\n")
    out = tempfile.mkdtemp(prefix="fetched-out-")
    got = archive_jobs.ingest_fetched_files(spark, src, out).collect()
    by_file = {(os.path.basename(r.source_file), r.line_no) for r in got}
    assert by_file == {("2021-01-31-23.json", 1), ("2021-01-31-23.json", 2),
                       ("2021-02-01-0.json.gz", 2)}
    quarantine = raw_json.read_ingested_outcome(spark, out, "quarantine").collect()
    assert sorted(r.reason for r in quarantine) == ["missing created_at", "not a JSON object"]


def test_one_object_and_nothing_else(spark):
    good = LINES[0][2]
    lines = [good, " " + good + " ", good + good, good + " junk}", good + "," + good, good + "],[" + good,
             good + '},"x":{' + good, good + ',"x":' + good, good.replace('"11"', '"12345678901234567890"')]
    table = spark.createDataFrame([("f", i, t) for i, t in enumerate(lines)], "file string, line_no bigint, line string")
    reasons = {r.line_no: r.reason for r in raw_json.parse_raw_lines(table).collect()}
    assert reasons == {0: None, 1: None, **dict.fromkeys(range(2, 8), "not a JSON object"), 8: "bad id"}


def test_deliveries_of_one_month_stay_side_by_side(spark):
    import tempfile

    out = tempfile.mkdtemp(prefix="deliveries-")
    january, late = LINES[0][2], LINES[0][2].replace('"11"', '"99"')

    def ingest(file, lines):
        rows = [(file, i, t) for i, t in enumerate(lines)]
        raw_json.ingest_raw_archive(spark.createDataFrame(rows, "file string, line_no bigint, line string"), out)
        accepted = raw_json.read_ingested_outcome(spark, out, "accepted").collect()
        rejected = raw_json.read_ingested_outcome(spark, out, "quarantine").collect()
        return sorted((r.source_file, r.event_id) for r in accepted), sorted(r.source_file for r in rejected)

    assert ingest("h0", [january, "junk"]) == ([("h0", 11)], ["h0"])
    both = ([("h0", 11), ("h1", 99)], ["h0", "h1"])
    assert ingest("h1", [late, "junk"]) == both
    assert ingest("h1", [late, "junk"]) == both
