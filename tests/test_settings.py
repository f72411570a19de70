"""Jobs with other months, tiers and keywords than the defaults, from Python and the command line."""

from __future__ import annotations

import inspect
import json
import os
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from talentscope.__main__ import main
from talentscope.config import DEFAULT_CONFIG, KeywordGroup, ScoringConfig, Tier
from talentscope.plans import repositories, scoring, talent, trends, users
from talentscope.sources.archive import read_archive
from tests.conftest import data_dir, spark_rows

YEAR = replace(DEFAULT_CONFIG, month_start="202401", month_end="202412")


@pytest.fixture(scope="module")
def one_year(spark, tmp_path_factory):
    """A data folder whose archive holds only the shards of 2024."""
    full, folder = data_dir("sf0.001"), str(tmp_path_factory.mktemp("year"))
    for name in os.listdir(full):
        if name != "archive_events.parquet":
            os.symlink(os.path.join(full, name), os.path.join(folder, name))
    rows = read_archive(spark, full).where(F.col("shard").between("202401", "202412"))
    rows.write.parquet(os.path.join(folder, "archive_events.parquet"))
    return folder


@pytest.mark.parametrize("job", [
    users.user_scores, users.monthly_leaderboard, trends.category_monthly_activity, trends.talent_dashboard_monthly,
    repositories.repo_scores, repositories.fork_root_attribution, repositories.repo_language_mix, scoring.keyword_hit_counts,
    scoring.rescore_by_current_repo_name, talent.company_talent_summary, talent.hireable_talent_pool], ids=lambda j: j.__name__)
def test_months_are_a_setting_of_each_job(spark, one_year, job):
    got = spark_rows(job(spark, data_dir("sf0.001"), config=YEAR))
    assert got == spark_rows(job(spark, one_year))
    assert got != spark_rows(job(spark, data_dir("sf0.001")))


def test_tiers_and_keywords_are_settings(spark):
    config = ScoringConfig(tiers=(Tier("CORE", 7.0, ("llama",)),), base_tier="REST", base_multiplier=2.0,
                           taxonomy=(KeywordGroup(1, "models", ("llama", "whisper")), KeywordGroup(2, "speech", ("whisper",))),
                           weights=(("PushEvent", 3),), default_weight=1)
    archive = read_archive(spark, data_dir("sf0.01")).select("shard", "type", "actor.login", "repo.name").collect()
    want: dict = {}
    for r in archive:
        name = (r.name or "").lower()
        if "202101" <= r.shard <= "202603" and r.login is not None and ("llama" in name or "whisper" in name):
            want[r.login] = want.get(r.login, 0) + (3 if r.type == "PushEvent" else 1) * (7 if "llama" in name else 2)
    folder = data_dir("sf0.01")
    assert want and {r.username: r.total_score for r in users.user_scores(spark, folder, config).collect()} == want
    assert {r.user_tier for r in users.user_tiers(spark, folder, config).collect()} == {"CORE", "REST"}
    assert {r.category for r in trends.category_monthly_activity(spark, folder, config).collect()} == {"models", "speech"}
    assert {"core", "rest"} < set(talent.company_talent_summary(spark, folder, config).columns)


def test_every_scoring_job_takes_settings():
    jobs = [f for m in (scoring, users, trends, repositories, talent) for n, f in vars(m).items()
            if inspect.isfunction(f) and f.__module__ == m.__name__ and "ai_events" in f.__code__.co_names]
    assert len(jobs) > 50
    assert [f.__name__ for f in jobs if "config" not in inspect.signature(f).parameters] == []


def test_settings_are_read_from_json():
    text = json.dumps({"month_end": "202402", "weights": {"PushEvent": 2}, "tiers": [{"name": "A", "multiplier": 3.0, "keywords": ["llm"]}],
                       "taxonomy": [{"group_id": 4, "name": "g", "keywords": ["llm", "gpt"]}]})
    config = ScoringConfig.from_json(text)
    assert config == ScoringConfig(month_end="202402", weights=(("PushEvent", 2),), tiers=(Tier("A", 3.0, ("llm",)),),
                                   taxonomy=(KeywordGroup(4, "g", ("llm", "gpt")),))
    assert config.last_months(3) == ("202312", "202402") and config.last_months(3, before=3) == ("202309", "202311")
    for wrong in ('{"keywords": []}', '{"month_end": "2024-02"}', '{"month_start": "202413"}'):
        with pytest.raises(ValueError):
            ScoringConfig.from_json(wrong)


def test_command_line_takes_months_and_a_file(spark, tmp_path):
    settings = tmp_path / "settings.json"
    settings.write_text('{"default_weight": 5}')
    main(["users.user_scores", data_dir("sf0.001"), str(tmp_path / "out"), "--config", str(settings), "--months", "202401", "202412"])
    want = users.user_scores(spark, data_dir("sf0.001"), replace(YEAR, default_weight=5))
    assert spark_rows(spark.read.parquet(str(tmp_path / "out"))) == spark_rows(want)
    with pytest.raises(SystemExit):
        main(["archive_jobs.late_arrivals", data_dir("sf0.001"), str(tmp_path / "no"), "--months", "202401", "202412"])
