"""Stages of the corpus pipeline on unusual tables. All texts are made up."""

from __future__ import annotations

import random
from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import corpus_pipeline
from talentscope.llm import mixing
from talentscope.session import checkpoint_root

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_texts_with_letters_stay_when_no_language_is_labelled(spark):
    texts = ["some words", "été", "", " 12 + 3 ", None, "語"]
    docs = spark.createDataFrame([(i, t, None, "a", 1) for i, t in enumerate(texts)], SCHEMA)
    assert sorted(r.doc_id for r in corpus_pipeline.known_language(spark, docs, "").collect()) == [0, 1, 5]


def test_clean_texts_stay_when_they_share_an_id_with_a_benchmark_copy(spark, tmp_path):
    item = "one two three four five six seven eight nine ten eleven twelve"
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(None, f"so {item} end"), (None, "clean a"), (7, item), (7, "clean b"), (8, "clean c"), (9, None)]
    docs = spark.createDataFrame([(i, t, "en", "a", 1) for i, t in rows], SCHEMA)
    got = corpus_pipeline.without_benchmark(spark, docs, str(tmp_path))
    assert got.columns == docs.columns
    assert sorted((r.text or "") for r in got.collect()) == ["", "clean a", "clean b", "clean c"]


def test_sources_meet_their_targets_when_documents_share_an_id(spark):
    docs = spark.createDataFrame([(None, f"{s}{i} two three", "en", s, 1) for s in "abc" for i in range(300)], SCHEMA)
    taken = Counter()
    for r in corpus_pipeline.mixed_sources(spark, docs, "").collect():
        taken[r.source] += 3
    want = mixing.source_targets(dict.fromkeys("abc", 900))
    assert all(abs(taken[s] - want[s]) <= 6 for s in want)


def test_one_near_duplicate_stays_with_its_own_columns(spark):
    text = "one two three four five six seven eight nine ten"
    rows = [(3, text, "a"), (1, text.upper(), "b"), (None, text, "c"), (2, "something else altogether here", "d"), (4, None, "e"), (5, "", "f")]
    docs = spark.createDataFrame([(i, t, f, f, f) for i, t, f in rows], "doc_id long, text string, first string, fingerprint string, row string")
    got = corpus_pipeline.one_of_each(spark, docs, "")
    assert got.columns == docs.columns
    assert sorted(tuple(r)[2:] for r in got.collect()) == [("b",) * 3, ("d",) * 3, ("e",) * 3]


def test_one_of_equal_documents_stays(spark):
    rows = [(i, t, "en", "a", 1) for i, t in [(1, "some words"), (None, "other words here"), (None, None), (2, "some words")]] * 3
    got = corpus_pipeline.one_of_each(spark, spark.createDataFrame(rows, SCHEMA), "")
    assert sorted((r.doc_id or 0, r.text or "") for r in got.collect()) == [(0, ""), (0, "other words here"), (1, "some words")]


def test_near_duplicates_are_dropped_without_storing_texts(spark):
    folder, made = Path(urlparse(checkpoint_root(spark)).path), random.Random(5)
    rows = [(i, " ".join(made.randbytes(8).hex() for _ in range(5000)), "en", "a", 1) for i in range(50)]
    before = set(folder.rglob("*.parquet"))
    assert corpus_pipeline.one_of_each(spark, spark.createDataFrame(rows, SCHEMA), "").count() == 50
    stored = sum(f.stat().st_size for f in folder.rglob("*.parquet") if f.is_file() and f not in before)
    assert 0 < stored < sum(len(r[1]) for r in rows) / 10


def test_documents_are_not_shuffled_to_drop_a_few(spark, tmp_path, capsys):
    spark.createDataFrame([(1, "an item of some words")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame([(1, "see an item of some words", "en", "a", 1), (2, "clean", "en", "a", 1)], SCHEMA)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the few were too many for Spark's own choice
    try:
        got = corpus_pipeline.without_benchmark(spark, docs, str(tmp_path))
        got.explain()
        assert "hashpartitioning" not in capsys.readouterr().out
        assert [r.doc_id for r in got.collect()] == [2]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_stages_take_empty_tables(spark, tmp_path):
    spark.createDataFrame([(1, "an item of some words")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, spark.createDataFrame([], SCHEMA), str(tmp_path)).collect() == []


def test_run_keeps_clean_documents_and_shards_them(spark, tmp_path):
    item = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda my"
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    clean = [(i, " ".join(f"word{i * j % 97}x{j}" for j in range(20)), "en", "ab"[i % 2], i) for i in range(40)]
    rows = [*clean, (90, clean[0][1], "en", "a", 1), (91, f"see {item} there", "en", "a", 1), (92, "12 34", "en", "a", 1)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    got = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in got} <= {r[0] for r in clean} and {r["shard"] for r in got} == set(range(8))
    assert len({r.doc_id for r in got}) >= 35  # the mix may leave some out
