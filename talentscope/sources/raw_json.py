"""Validate fetched newline-delimited JSON event lines and keep them by delivery.

Each line is parsed once into a Spark ``VARIANT`` (``try_parse_json``), so malformed text
yields null instead of failing the job, and every field is then read with typed
``try_variant_get`` calls inside the JVM.  A line is accepted when it is one complete
JSON object whose ``id`` is a string of decimal digits and whose ``created_at`` is an
ISO-8601 date-time with seconds and a ``Z`` or ``+hh:mm``/``-hh:mm`` offset.  Every other
line goes to the quarantine with its file, line number and a reason.

A delivery is a set of lines ingested at once.  Each is written to a folder of its own, and a file's
lines count as its newest delivery has them.  So neither the order of deliveries nor their grouping
matters, delivering a file again changes nothing, and a corrected file replaces its old lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from talentscope.functions.timekeys import utc_month
from talentscope.sources.archive import ACTOR_TYPE, ARCHIVE_SCHEMA, ORG_TYPE, REPO_TYPE
from talentscope.sources.versions import finished_runs, next_run

ACCEPTED_COLUMNS = [
    "source_file", "line_no", "event_id", "type", "actor_id", "actor_login", "repo_id",
    "repo_name", "org_login", "payload", "created_at", "shard",
]
REJECTED_COLUMNS = ["source_file", "line_no", "reason", "line"]
ACCEPTED_SCHEMA = ("source_file string, line_no bigint, event_id bigint, type string, actor_id bigint, "
                   "actor_login string, repo_id bigint, repo_name string, org_login string, "
                   "payload string, created_at timestamp, shard string")


DELIVERED_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()), T.StructField("line_no", T.LongType()), *ARCHIVE_SCHEMA.fields,
    T.StructField("reason", T.StringType()), T.StructField("line", T.StringType()),
    T.StructField("outcome", T.StringType()), T.StructField("run", T.StringType())])


def read_accepted(spark, path: str):
    """The accepted table written by the streaming ingest, with ``shard`` kept a string."""
    return spark.read.schema(ACCEPTED_SCHEMA).parquet(path).select(*ACCEPTED_COLUMNS)


_TS_SHAPE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}:\d{2})$"
_TS_FORMAT = "yyyy-MM-dd'T'HH:mm:ssXXX"


def _object(value: Column, name: str, kind: T.StructType) -> Column:
    """An object's known fields; null if it is missing or no object."""
    found = F.variant_get(value, f"$.{name}", "variant")
    fields = [F.try_variant_get(value, f"$.{name}.{f.name}", f.dataType.simpleString()).alias(f.name) for f in kind.fields]
    return F.when(F.schema_of_variant(found).startswith("OBJECT"), F.struct(*fields))


def parse_raw_lines(lines: DataFrame) -> DataFrame:
    """All lines with their parsed fields and a ``reason`` (null when the line is accepted)."""
    v = F.col("_v")
    trimmed = F.btrim(F.col("line"), F.lit(" \t\r\n"))
    ts_text = F.try_variant_get(v, "$.created_at", "string")
    id_kind = F.schema_of_variant(F.variant_get(v, "$.id", "variant"))
    id_text = F.try_variant_get(v, "$.id", "string")
    created = F.try_to_timestamp(ts_text, F.lit(_TS_FORMAT))
    payload = F.variant_get(v, "$.payload", "variant")
    # The parser ignores what follows the first value.  Closing the line in brackets and in
    # braces makes any such rest malformed, except for further list elements.
    line = F.col("line")
    listed = F.try_parse_json(F.concat(F.lit("["), line, F.lit("]")))
    alone = (F.try_parse_json(F.concat(F.lit('{"line":'), line, F.lit("}"))).isNotNull()
             & F.try_variant_get(listed, "$[1]", "variant").isNull())
    parsed = lines.select(
        F.col("file").alias("source_file"), "line_no", "line",
        F.when(listed.isNotNull() & alone, F.try_variant_get(listed, "$[0]", "variant")).alias("_v"))
    reason = (
        F.when(v.isNull() | ~trimmed.startswith("{") | ~trimmed.endswith("}"), "not a JSON object")
        .when(~F.schema_of_variant(v).startswith("OBJECT"), "not a JSON object")
        .when(id_text.isNull() | (F.coalesce(id_kind, F.lit("")) != "STRING")
              | ~id_text.rlike(r"^[0-9]+$") | id_text.try_cast("bigint").isNull(), "bad id")
        .when(ts_text.isNull() | (ts_text == ""), "missing created_at")
        .when(~ts_text.rlike(_TS_SHAPE) | created.isNull(), "unparseable created_at")
    )
    return parsed.select(
        "source_file", "line_no", "line", reason.alias("reason"),
        F.when(reason.isNull(), id_text.try_cast("bigint")).alias("event_id"),
        F.try_variant_get(v, "$.type", "string").alias("type"),
        _object(v, "actor", ACTOR_TYPE).alias("actor"), _object(v, "repo", REPO_TYPE).alias("repo"),
        _object(v, "org", ORG_TYPE).alias("org"),
        F.try_variant_get(v, "$.public", "boolean").alias("public"),
        F.when(payload.isNotNull() & ~F.is_variant_null(payload), F.to_json(payload)).alias("payload"),
        created.alias("created_at"),
        utc_month(created).alias("shard"),
    )


def accepted_lines(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNull()).select(
        "source_file", "line_no", "event_id", "type", F.col("actor.id").alias("actor_id"), F.col("actor.login").alias("actor_login"),
        F.col("repo.id").alias("repo_id"), F.col("repo.name").alias("repo_name"), F.col("org.login").alias("org_login"),
        "payload", "created_at", "shard")


def rejected_lines(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select(*REJECTED_COLUMNS)


def ingest_raw_archive(lines: DataFrame, path: str) -> None:
    """Parse the lines of one delivery and add them to the deliveries at ``path``, in a single pass.

    Accepted lines are written in the archive layout by ``shard``, rejected ones with their reason
    and text.  A delivery that stops midway does not count and can be repeated.
    """
    accepted = F.col("reason").isNull()
    out = parse_raw_lines(lines).select(
        *[c for c in DELIVERED_SCHEMA.names if c not in ("shard", "line", "outcome", "run")],
        F.when(~accepted, F.col("line")).alias("line"),
        F.when(accepted, F.lit("accepted")).otherwise(F.lit("quarantine")).alias("outcome"),
        F.when(accepted, F.col("shard")).alias("shard"))
    # Rebalancing splits a large month over several tasks and joins small ones.
    (out.hint("rebalance", F.col("outcome"), F.col("shard")).write.partitionBy("outcome", "shard")
     .parquet(next_run(lines.sparkSession, path)))


def read_delivered(spark: SparkSession, path: str) -> DataFrame:
    """Every delivered line, parsed, as the newest finished delivery of its file has it."""
    runs = finished_runs(spark, path)
    if not runs:
        return spark.createDataFrame([], DELIVERED_SCHEMA)
    rows = spark.read.schema(DELIVERED_SCHEMA).option("basePath", path).parquet(*runs)
    if len(runs) == 1:
        return rows
    return rows.join(rows.groupBy("source_file").agg(F.max("run").alias("run")), ["source_file", "run"])


def read_ingested_outcome(spark: SparkSession, path: str, outcome: str) -> DataFrame:
    """``accepted`` lines with flat event fields, or those in ``quarantine`` with their reasons."""
    rows = read_delivered(spark, path).where(F.col("outcome") == outcome)
    return accepted_lines(rows) if outcome == "accepted" else rejected_lines(rows)


def read_fetched_files(spark, path: str):
    """Fetched newline-delimited JSON files (plain or ``.gz``) as ``(file, line_no, line)``.

    A gzip file is one split; a plain file may be split, and its splits are read in
    offset order, so the ids Spark assigns increase with the position in the file and
    ``row_number`` over them per file gives 1-based line numbers.
    """
    lines = (spark.read.option("lineSep", "\n").text(path)
             .select(F.input_file_name().alias("file"), F.col("value").alias("line"),
                     F.monotonically_increasing_id().alias("_pos")))
    w = Window.partitionBy("file").orderBy("_pos")
    return lines.select("file", F.row_number().over(w).cast("long").alias("line_no"), "line")
