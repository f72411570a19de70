"""The corpus operators applied to the tables of a data folder.

Each function takes ``(spark, folder)``; the folder holds ``documents.parquet`` and the other
corpus tables.  They run over whole tables and return one row for each input row unless said
otherwise.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from talentscope.llm import (decontamination, embeddings, language, likelihood, lines, merkle, mixing,
                             secrets, sharding, simhash, toxicity, urls, whitening)
from talentscope.llm.common import WORD, store


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Eight shards of near equal bytes, cut from a curve through source, language and length."""
    docs = _table(spark, folder, "documents")
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 1
    placed = sharding.hilbert_shards(docs, ["source", "lang", "n_chars"], "doc_id", size, shards=8)
    return placed.select("doc_id", size.cast("long").alias("size"), F.crc32("text").alias("text_crc32"),
                         F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "curve_index")


def word_count(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a weighted mix of the sources takes."""
    docs = store(_table(spark, folder, "documents").select("doc_id", "source", word_count().alias("size")), "document-sizes")
    totals = docs.groupBy("source").agg(F.sum("size").alias("source_size")).collect()
    sizes = {r.source: r.source_size for r in totals}
    targets = mixing.source_targets(sizes)
    wanted = spark.createDataFrame([(s, sizes[s], float(t)) for s, t in targets.items()],
                                   "source string, source_size long, target double")
    mixed = mixing.mix_sources(docs, F.array("source"), F.col("size"), "doc_id",
                               lambda _: targets)
    return (mixed.join(F.broadcast(wanted), mixed.source.eqNullSafe(wanted.source))
            .select("doc_id", "size", "source_size", "target",
                    (F.size("used_for") * F.col("size")).alias("taken")))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose three-word-shingle fingerprints differ in two bits at most."""
    docs = _table(spark, folder, "documents")
    return simhash.near_duplicates(docs, "doc_id", "text", shingle=3, radius=2, keep=["doc_id"])


def _remainder(modulus: int) -> Column:
    """The part of the documents that a row falls into: a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % modulus


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document; the network learns from two thirds of the labelled rows."""
    docs = _table(spark, folder, "documents")
    net, names = language.train(docs.where(_remainder(3) != 1), "text", "lang", "doc_id")
    return (docs.withColumn("found", language.language_of(F.col("text"), net, names))
            .select("doc_id", (_remainder(3) == 1).alias("held_out"),
                    F.col("found.language").alias("lang_pred"), F.col("found.score").alias("score")))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document with its offending spans; learned from two thirds of the labels."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    chain = toxicity.train(docs, labels.where(_remainder(3) != 1), "text", "doc_id", "toxic")
    found = docs.withColumn("found", toxicity.toxicity_of(F.col("text"), chain))
    return found.select("doc_id", (_remainder(3) == 1).alias("held_out"), F.col("found.score").alias("score"),
                        (F.col("found.score") >= 0.7).cast("int").alias("predicted"),
                        F.col("found.spans").alias("spans"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents holding a passage of the benchmark, one row for each document and item."""
    return decontamination.benchmark_overlaps(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings of equal label with cosine 0.98 or more: link counts and components."""
    found = embeddings.near_vectors(_table(spark, folder, "embeddings"), least=0.98)
    return found.select("vec_id", "n_links", "component_id", "kept")


URL_RULES = [urls.Rule("allow", "com", "/"), urls.Rule("block", "example.com", "/en/"),
             urls.Rule("allow", "www.example.com", "/en/"), urls.Rule("block", "net", "/es/"),
             urls.Rule("block", "net", "/fr/")]


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by the rules above and by the aliases that the pages declare."""
    pages = _table(spark, folder, "pages")
    found = urls.judge_urls(pages.select("page_id", "url"), URL_RULES, urls.declared_links(pages))
    return found.select("page_id", "host", "path", "rule", "verdict", "alias_of")


def scored_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of each document, learned from nine tenths of them.

    The subword vocabulary is read from the folder named by TOKENIZER_DIR.
    """
    pieces = likelihood.read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    found = likelihood.text_likelihood(_table(spark, folder, "documents"), "doc_id", "text", _remainder(10) != 0, pieces)
    return found.select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                        "base_score", "score")


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without later copies of line runs of 50 words or more."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return lines.drop_repeated_lines(docs, "doc_id", "text", least_words=50)


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The four components of greatest variance of every embedding, each of variance one."""
    return whitening.whiten(_table(spark, folder, "embeddings"), "embedding", ["vec_id"], components=4)


def _listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Passwords, keys and other random strings in each document, and how many have a known form."""
    docs = _table(spark, folder, "documents").select("doc_id", secrets.secrets_of(F.col("text")).alias("found"))
    of = lambda *kinds: F.filter("found", lambda s: s.kind.isin(*kinds))
    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in secrets.KNOWN]
    return docs.select("doc_id", *counts, F.sha2(_listed(of(*secrets.KNOWN)), 256).alias("base_sha256"), _listed(F.col("found")).alias("spans"))


def proven_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Prove every document against the dataset's root after the texts of a third were lower-cased.

    The root a changed document leads to differs, unless its text had no capital letter.
    """
    docs = _table(spark, folder, "documents")
    digest = lambda text: merkle.row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)
    changed = F.when(_remainder(3) == 0, F.translate("text", urls.CAPITALS, urls.SMALL)).otherwise(F.col("text"))
    docs = docs.select("doc_id", "lang", digest(F.col("text")).alias("original"), digest(changed).alias("present"))
    proofs = merkle.merkle_proofs(docs, F.col("original"), F.col("lang"), F.col("doc_id"), ["doc_id", "present"])
    siblings = F.array_join(F.flatten(F.transform("path", lambda step: step.others)), "")
    return (proofs.withColumn("folded_root", merkle.fold(F.col("present"), F.col("path")))
            .select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), "folded_root",
                    (F.col("folded_root") == F.col("root")).alias("verified")))
