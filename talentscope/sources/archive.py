"""Readers for the event archive and its companion tables, with fixed schemas.

Schemas are declared, never inferred: the archive is read as one table over every
monthly shard, whether it is stored as a single Parquet dataset with a ``shard`` column
or as ``shard=yyyyMM`` partition directories (``shard`` is declared a string so partition
discovery never turns it into an integer).  Filters on ``shard`` then prune partitions or
row groups, and nested-field pruning keeps scans to the leaf columns a job uses.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ACTOR_TYPE = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("login", T.StringType()),
    T.StructField("display_login", T.StringType()),
    T.StructField("url", T.StringType()),
])
REPO_TYPE = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("url", T.StringType()),
])
ORG_TYPE = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("login", T.StringType()),
])

ARCHIVE_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("type", T.StringType()),
    T.StructField("actor", ACTOR_TYPE),
    T.StructField("repo", REPO_TYPE),
    T.StructField("org", ORG_TYPE),
    T.StructField("payload", T.StringType()),
    T.StructField("public", T.BooleanType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("shard", T.StringType()),
])
ARCHIVE_COLUMNS = [f.name for f in ARCHIVE_SCHEMA.fields]

RAW_LINES_SCHEMA = T.StructType([
    T.StructField("file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

PROFILES_SCHEMA = T.StructType([
    T.StructField("actor_id", T.LongType()),
    T.StructField("login", T.StringType()),
    T.StructField("account_type", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("company", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("bio", T.StringType()),
    T.StructField("followers", T.LongType()),
    T.StructField("public_repos", T.IntegerType()),
    T.StructField("hireable", T.BooleanType()),
    T.StructField("account_created_at", T.TimestampType()),
    T.StructField("snapshot_at", T.TimestampType()),
])

REPOS_SCHEMA = T.StructType([
    T.StructField("repo_id", T.LongType()),
    T.StructField("full_name", T.StringType()),
    T.StructField("owner_id", T.LongType()),
    T.StructField("description", T.StringType()),
    T.StructField("language", T.StringType()),
    T.StructField("topics", T.ArrayType(T.StringType())),
    T.StructField("stargazers", T.LongType()),
    T.StructField("forks", T.LongType()),
    T.StructField("is_fork", T.BooleanType()),
    T.StructField("parent_id", T.LongType()),
    T.StructField("license", T.StringType()),
    T.StructField("archived", T.BooleanType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("pushed_at", T.TimestampType()),
])

REVIEWS_SCHEMA = T.StructType([
    T.StructField("repo_id", T.LongType()),
    T.StructField("reviewer", T.StringType()),
    T.StructField("verdict", T.StringType()),
    T.StructField("note", T.StringType()),
    T.StructField("reviewed_at", T.TimestampType()),
])

COUNTRIES_SCHEMA = T.StructType([
    T.StructField("country_code", T.StringType()),
    T.StructField("country_name", T.StringType()),
    T.StructField("region", T.StringType()),
])

PLACE_NAMES_SCHEMA = T.StructType([
    T.StructField("alias", T.StringType()),
    T.StructField("country_code", T.StringType()),
])

SCHEMAS = {
    "archive_events": ARCHIVE_SCHEMA,
    "raw_lines": RAW_LINES_SCHEMA,
    "profiles": PROFILES_SCHEMA,
    "repos": REPOS_SCHEMA,
    "repo_reviews": REVIEWS_SCHEMA,
    "countries": COUNTRIES_SCHEMA,
    "place_names": PLACE_NAMES_SCHEMA,
}


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under a data folder: ``<base>/<name>.parquet`` or ``<base>/<name>``."""
    candidate = os.path.join(base_dir, f"{name}.parquet")
    if "://" in base_dir or os.path.exists(candidate):
        return candidate
    return os.path.join(base_dir, name)


def _read_first(spark: SparkSession, schema, base_dir: str, name: str) -> DataFrame:
    path = table_path(base_dir, name)
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        # On remote storage the existence check is left to Spark: try ``<name>/`` next.
        if path.endswith(".parquet"):
            return spark.read.schema(schema).parquet(os.path.join(base_dir, name))
        raise


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one of the known tables with its declared schema."""
    return _read_first(spark, SCHEMAS[name], base_dir, name)


def scan_monthly_archive(spark: SparkSession, path: str) -> DataFrame:
    """All monthly shards of an archive as one table (nine columns, ``shard`` a string)."""
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(path)


def read_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    return _read_first(spark, ARCHIVE_SCHEMA, base_dir, "archive_events")
