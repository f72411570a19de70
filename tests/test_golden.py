"""Hand-derived results on small invented archives, with literals independent of the config."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from talentscope import config
from talentscope.operators import classification, users
from talentscope.operators import scoring as S
from talentscope.plans import scoring
from talentscope.sources.archive import ARCHIVE_SCHEMA

UTC = dt.timezone.utc


def ts(*a):
    return dt.datetime(*a, tzinfo=UTC)


# Invented archive rows: (shard, type, login, repository, created_at).
GOLDEN = [
    ("202101", "ReleaseEvent", "u_a", "vllm-project/vllm", ts(2021, 1, 1)),
    ("202101", "PullRequestReviewEvent", "u_a", "langchain-ai/langgraph", ts(2021, 1, 15, 12)),
    ("202102", "PushEvent", "u_a", "huggingface/transformers", ts(2021, 2, 1)),
    ("202102", "PushEvent", "u_a", "huggingface/transformers", ts(2021, 2, 1)),
    ("202101", "WatchEvent", "u_b", "ollama/ollama", ts(2021, 1, 15, 12)),
    ("202101", "IssuesEvent", "u_b", "acme/llama.cpp", ts(2021, 1, 31, 23, 59, 59)),
    ("202101", "PushEvent", "u_b", "acme/llamaxcpp", ts(2021, 1, 20)),
    ("202501", "PullRequestEvent", "u_c", "deepseek-ai/DeepSeek-R1", ts(2025, 1, 21)),
    ("202501", "ForkEvent", "u_c", "deepseek-ai/DeepSeek-V3", ts(2025, 1, 22)),
    ("202603", "CreateEvent", "u_d", "acme/mcp-server-demo", ts(2026, 3, 31, 23, 59, 59)),
    ("202603", "WatchEvent", "u_d", "qdrant/qdrant", ts(2026, 4, 1, 0, 0, 1)),
    ("202604", "ReleaseEvent", "u_d", "vllm-project/vllm", ts(2026, 4, 2)),
    ("202012", "ReleaseEvent", "u_d", "vllm-project/vllm", ts(2020, 12, 31, 23, 59, 59)),
    ("202306", "DeploymentEvent", "u_e", "acme/ctrl-panel", ts(2023, 6, 1)),
    ("202306", "MemberEvent", "u_e", "acme/cursor-pagination", ts(2023, 6, 2)),
    ("202306", "CheckRunEvent", "ci[bot]", "qdrant/qdrant", ts(2023, 6, 3)),
    ("202306", "WorkflowRunEvent", "ci[bot]", "qdrant/qdrant", ts(2023, 6, 4)),
    ("202306", "IssueCommentEvent", None, "acme/modify-headers", ts(2023, 6, 5)),
    ("202306", None, "u_f", "unslothai/unsloth", ts(2023, 6, 6)),
    ("202306", "pushevent", "u_f", "qdrant/qdrant", ts(2023, 6, 7)),
    ("202306", "PushEvent", "u_f", None, ts(2023, 6, 8)),
]


def write_archive(spark, rows, folder):
    data = []
    for i, (shard, typ, login, name, created) in enumerate(rows):
        actor = None if login is None else (1000 + i, login, login, None)
        data.append((i + 1, typ, actor, (500 + i, name, None), None, None, True, created, shard))
    spark.createDataFrame(data, ARCHIVE_SCHEMA).coalesce(1).write.parquet(
        os.path.join(folder, "archive_events.parquet"))


@pytest.fixture(scope="module")
def golden_dir(spark):
    folder = tempfile.mkdtemp(prefix="golden-")
    write_archive(spark, GOLDEN, folder)
    return folder


def test_configuration_sizes():
    assert len(config.EVENT_WEIGHTS) == 12
    assert [len(t.keywords) for t in config.TIERS] == [14, 11, 10, 9]
    assert [t.multiplier for t in config.TIERS] == [5.0, 3.5, 2.0, 1.5]
    kws = config.DEFAULT_CONFIG.all_keywords()
    assert len(kws) == 177 and "llama.cpp" in kws
    assert config.DEFAULT_CONFIG.tier_keywords() <= set(kws)
    assert len(config.TAXONOMY) == 18


def test_scored_events_golden(spark, golden_dir):
    rows = scoring.scored_events(spark, golden_dir).collect()
    assert len(rows) == 17
    assert sum(r.event_score for r in rows) == 500.5
    scores = {(r.username, r.repo_name, r.event_type): r.event_score for r in rows}
    assert scores[("u_a", "vllm-project/vllm", "ReleaseEvent")] == 150.0
    assert scores[("u_a", "langchain-ai/langgraph", "PullRequestReviewEvent")] == 87.5
    assert scores[("u_c", "deepseek-ai/DeepSeek-R1", "PullRequestEvent")] == 100.0
    assert scores[("u_e", "acme/ctrl-panel", "DeploymentEvent")] == 50.0
    assert scores[(None, "acme/modify-headers", "IssueCommentEvent")] == 14.0
    assert scores[("u_f", "unslothai/unsloth", None)] == 5.0
    assert scores[("u_f", "qdrant/qdrant", "pushevent")] == 1.0
    assert scores[("u_d", "acme/mcp-server-demo", "CreateEvent")] == 3.5
    times = [r.created_at for r in rows]
    assert times == sorted(times)


def test_null_time_sorts_first(spark):
    folder = tempfile.mkdtemp(prefix="golden-null-")
    write_archive(spark, GOLDEN + [("202101", "ReleaseEvent", "u_a", "vllm-project/vllm", None)], folder)
    rows = scoring.scored_events(spark, folder).collect()
    assert rows[0].created_at is None and len(rows) == 18


def test_user_rollups_golden(spark, golden_dir):
    ev = scoring.enriched_events(spark, golden_dir)
    got = {r.username: (r.total_score, r.event_count, r.repo_count, r.active_months)
           for r in users.user_scores(ev).collect()}
    assert got == {
        "u_a": (277.5, 4, 3, 2), "u_b": (6.5, 2, 2, 1), "u_c": (102.0, 2, 2, 1),
        "u_d": (4.5, 2, 2, 2), "u_e": (65.0, 2, 2, 1), "u_f": (6.0, 2, 2, 1),
        "ci[bot]": (25.0, 2, 1, 1),
    }
    tiers = {r.username: r.user_tier for r in users.user_tiers(ev).collect()}
    assert tiers == {"u_a": "ELITE", "u_b": "VIBE", "u_c": "ELITE", "u_d": "AGENTIC",
                     "u_e": "BUILDER", "u_f": "ELITE", "ci[bot]": "BASE"}
    monthly = {(r.username, r.month): r.monthly_score
               for r in users.user_monthly_scores(ev).collect()}
    assert monthly[("u_a", "202101")] == 237.5 and monthly[("u_a", "202102")] == 40.0
    assert monthly[("u_d", "202603")] == 3.5 and monthly[("u_d", "202604")] == 1.0


# Invented repository names with the keyword hits, multiplier and groups derived by hand.
NAMES = [
    ("vllm-project/vllm", True, 5.0, [9]),
    ("langchain-ai/langgraph", True, 3.5, [2]),
    ("huggingface/transformers", True, 2.0, [1]),
    ("ollama/ollama", True, 1.5, [12]),
    ("acme/llama.cpp", True, 1.0, [0]),
    ("acme/dotfiles", False, 1.0, []),
    ("deepseek-ai/DeepSeek-R1", True, 5.0, [4, 6]),
    ("deepseek-ai/DeepSeek-V3", True, 1.0, [6]),
    ("acme/llamaxcpp", False, 1.0, []),
    ("acme/ctrl-panel", True, 2.0, [8]),
    ("QwenLM/Qwen3", True, 1.0, [7]),
    ("run-llama/llama_index", False, 1.0, []),
    ("acme/tomb-raider", True, 1.5, [3]),
    ("acme/diagnostics", True, 1.0, [2]),
    ("acme/text-summarizer", True, 1.0, [10]),
    ("acme/TransformerLens", False, 1.0, []),
    ("acme/trulens", False, 1.0, []),
    ("acme/ollama-llama.cpp", True, 1.5, [0, 12]),
    ("acme/ollama-ragas-dspy-grpo", True, 5.0, [2, 4, 10, 12]),
]


def test_false_positive_candidates_examples(spark):
    df = spark.createDataFrame(
        [("acme/ctrl-panel", 2.0), ("acme/tomb-raider", 1.5), ("acme/vllm-bench", 5.0),
         ("acme/ollama-ctrl", 1.5)], "repo_name string, event_score double")
    got = {r.repo_name: r.matched_keywords
           for r in classification.false_positive_candidates(df).collect()}
    assert got == {"acme/ctrl-panel": ["trl"], "acme/tomb-raider": ["aider"]}


def test_step_operators_compose_like_the_filter(spark):
    names = spark.createDataFrame([(n,) for n, *_ in NAMES], "repo_name string")
    keyed = S.normalize_repo_name(names)
    literal = {r.repo_name for r in S.filter_literal_keyword(keyed).collect()}
    assert literal == {"acme/llama.cpp", "acme/ollama-llama.cpp"}
    kept = {r.repo_name for r in S.filter_keyword_taxonomy(keyed).collect()}
    assert "acme/llama.cpp" not in kept  # only the standalone keyword admits it
    assert kept | literal == {n for n, k, *_ in NAMES if k}
