"""Tables whose every write makes a new folder, which counts once Spark has finished it.

A stopped write leaves a folder without Spark's ``_SUCCESS`` file.  Readers pass over it, so they see
the last finished state, and the write can be repeated.  Old folders stay until the table's owner
removes them.  One job may write to a table at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def finished_runs(spark: SparkSession, path: str) -> list[str]:
    """The finished folders of a table, oldest first; none if the table does not exist."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/run=*/_SUCCESS")
    files = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern)
    return sorted((str(f.getPath().getParent().toString()) for f in files or []), key=lambda p: p.rsplit("/", 1)[1])


def next_run(spark: SparkSession, path: str) -> str:
    """The folder for the next write to a table."""
    runs = finished_runs(spark, path)
    number = int(runs[-1].rsplit("run=", 1)[1].split("-")[0]) + 1 if runs else 1
    return f"{path.rstrip('/')}/run={number:08d}-{uuid.uuid4().hex[:8]}"


def newest_run(spark: SparkSession, path: str) -> str:
    """The folder that holds a table's current state."""
    runs = finished_runs(spark, path)
    if not runs:
        raise ValueError(f"nothing has been written to {path}")
    return runs[-1]


def publish(spark: SparkSession, path: str, tables: dict[str, Callable[[dict[str, DataFrame]], DataFrame]],
            check: Callable[[dict[str, DataFrame]], None], partitions: dict[str, str]) -> None:
    """Write several tables and publish them together, or none of them.

    Each table is made from those written before it.  ``check`` gets them all and raises an error if
    they must not be published.  Until the last step, which writes one small list of folders, readers
    see what was published before.  ``partitions`` names the column that a table is partitioned by.
    """
    written, rows = {}, []
    for name, make in tables.items():
        df, column, folder = make(written), partitions.get(name), next_run(spark, f"{path}/{name}")
        (df.hint("rebalance", F.col(column)).write.partitionBy(column) if column else df.write).parquet(folder)
        written[name] = spark.read.schema(df.schema).parquet(folder).select(*df.columns)
        rows.append((name, folder, df.schema.json()))
    check(written)
    spark.createDataFrame(rows, "name string, folder string, schema string").coalesce(1).write.parquet(next_run(spark, f"{path}/published"))


def read_published(spark: SparkSession, path: str, name: str) -> DataFrame:
    """A table as it was last published."""
    row = spark.read.parquet(newest_run(spark, f"{path}/published")).where(F.col("name") == name).first()
    schema = T.StructType.fromJson(json.loads(row.schema))
    return spark.read.schema(schema).parquet(row.folder).select(*schema.names)
