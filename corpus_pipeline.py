"""A training corpus from raw documents, in five stages.

Each stage takes ``(spark, docs, folder)`` and returns what goes on; :func:`run` writes every
stage's result under the shared checkpoint folder and starts the next one from these files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from talentscope.llm import decontamination, language, mixing, sharding, simhash
from talentscope.llm.common import pack, send_if_few, store
from talentscope.llm.queries import word_count


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in which a language can be told: those with any letters, labelled or not."""
    net, names = language.train(docs, "text", "lang", "doc_id")
    if not names:  # no label to learn from
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language.language_of(F.col("text"), net, names)["language"]
    return docs.where(found != language.UNKNOWN)


def _hashes(*columns: str) -> tuple[Column, Column]:
    """128 bits that tell rows apart by their contents, as ids can be null or repeated."""
    return F.xxhash64(*columns), F.xxhash64(F.lit(1), *columns)


def _key(*columns: str) -> Column:
    return F.struct(*_hashes(*columns))


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the least id.

    Texts that are null or hold no word form a group like any other.  The groups are worked out on
    keys, so the documents themselves are moved once and no copy of them is stored.
    """
    low, high = _hashes("doc_id", "text")
    key = ["low", "high"]  # plain numbers, so the join below uses the shuffle that drops equal documents
    rows = pack(docs, low=low, high=high, id=F.col("doc_id"), text=F.col("text"))
    found = simhash.near_duplicates(rows, "id", "text", shingle=3, radius=2, keep=key).where("first")
    return rows.select(*key, "row").dropDuplicates(key).join(found.select(*key), key, "left_semi").select("row.*")


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of the benchmark; null texts hold none.

    A benchmark item is a passage however short it is, so an item of one word takes every document
    with that word.
    """
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    rows = pack(docs, key=_key("text"), text=F.col("text"))  # equal texts hold the same passages
    found = decontamination.benchmark_overlaps(rows, benchmark, "key").select(F.col("key").alias("found")).distinct()
    found = send_if_few(store(found, "benchmark-keys"))
    return rows.join(found, rows.key == found.found, "left_anti").select("row.*")


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix uses them; a document used twice is two rows.

    Each is chosen by its id and text, so documents that share an id don't share their fate.
    """
    rows = pack(docs, key=_key("doc_id", "text"))
    mixed = mixing.mix_sources(rows, F.array("row.source"), word_count("row.text"), "key", mixing.source_targets)
    return mixed.withColumn("use", F.explode("used_for")).select("row.*")


def sharded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with their shard and place, for writing files that can be skipped by metadata.

    Null metadata come first, and a null text weighs one byte.
    """
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 1
    return sharding.hilbert_shards(docs, ["source", "lang", "n_chars"], "doc_id", size, shards=8)


STAGES = [("language", known_language), ("near duplicates", one_of_each), ("benchmark", without_benchmark),
          ("mix", mixed_sources), ("shards", sharded)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, folder), f"corpus-{name.replace(' ', '-')}")
    return docs
