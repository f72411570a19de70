"""Physical-plan properties the jobs rely on at scale."""

from __future__ import annotations

from talentscope.plans import scoring, users
from tests.conftest import data_dir


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_scoring_scan_is_pruned_and_stays_in_the_jvm(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    df = scoring.scored_events(spark, data_dir("sf0.01"))
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(shard), IsNotNull(repo.name), GreaterThanOrEqual(shard,202101)" in text
    assert "LessThanOrEqual(shard,202603)" in text
    scan = [line for line in text.splitlines() if "FileScan parquet" in line][0]
    read_schema = scan[scan.index("ReadSchema:"):]
    assert read_schema.startswith(
        "ReadSchema: struct<type:string,actor:struct<login:string>,repo:struct<name:string>,"
        "created_at:timestamp,shard:string>")
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_scoring_uses_one_range_exchange(spark):
    text = _plan(scoring.scored_events(spark, data_dir("sf0.01")))
    assert text.count("Exchange") == 1 and "rangepartitioning" in text


def test_top_k_limits_before_the_shuffle(spark):
    text = _plan(users.monthly_leaderboard(spark, data_dir("sf0.01")))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_user_rollup_aggregates_partially(spark):
    text = _plan(users.user_scores(spark, data_dir("sf0.01")))
    assert "partial_sum" in text and "EvalPython" not in text


def test_partitioned_archive_prunes_shards_and_scores_alike(spark):
    import os
    import tempfile

    from talentscope.sources.archive import ARCHIVE_SCHEMA
    from tests.conftest import spark_rows

    flat = data_dir("sf0.01")
    folder = tempfile.mkdtemp(prefix="sharded-")
    (spark.read.schema(ARCHIVE_SCHEMA).parquet(os.path.join(flat, "archive_events.parquet"))
     .write.partitionBy("shard").parquet(os.path.join(folder, "archive_events")))
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    df = scoring.scored_events(spark, folder)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(shard" in text and "202101" in text
    assert spark_rows(df) == spark_rows(scoring.scored_events(spark, flat))
