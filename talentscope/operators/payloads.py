"""Which fields the payloads of events carry, and since when."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from talentscope.functions import jsontext

FIELDS = T.ArrayType(T.StructType([T.StructField("path", T.StringType()), T.StructField("kind", T.StringType())]))


@pandas_udf(FIELDS)
def _fields(payloads: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for texts in payloads:
        yield texts.map(lambda t: None if t is None else [{"path": p, "kind": k} for p, k in jsontext.kinds(t)])


def payload_formats(archive: DataFrame) -> DataFrame:
    """One row for each event type, path and kind of value: how many events have it, from when to when.

    ``presence`` is their share among the type's events with a payload in these months.  Repeated rows
    count once.  Payloads are reduced to the list of their fields before anything is shuffled, and
    events with equal fields are counted together, so a busy type is a few rows for each month.
    """
    fields = archive.select("event_id", F.col("type").alias("event_type"), "shard", _fields("payload").alias("fields"))
    shapes = (fields.where("fields IS NOT NULL").groupBy("event_id").agg(F.max(F.struct("shard", "event_type", "fields")).alias("e"))
              .select("e.*").groupBy("event_type", "shard", "fields").agg(F.count("*").alias("events")))
    found = (shapes.select("event_type", "shard", "events", F.inline("fields")).groupBy("event_type", "path", "kind")
             .agg(F.sum("events").alias("event_count"), F.min("shard").alias("first_shard"), F.max("shard").alias("last_shard")))
    # Sums over a type's months up to the last one, less those before the first.
    months = shapes.groupBy("event_type", "shard").agg(F.sum("events").alias("n"))
    months = months.withColumn("until", F.sum("n").over(Window.partitionBy("event_type").orderBy("shard")))
    first = months.select(F.col("event_type").alias("t1"), F.col("shard").alias("first_shard"), (F.col("until") - F.col("n")).alias("before"))
    last = months.select(F.col("event_type").alias("t2"), F.col("shard").alias("last_shard"), "until")
    return (found.join(first.withColumnRenamed("first_shard", "s1"), F.col("event_type").eqNullSafe(F.col("t1")) & (F.col("first_shard") == F.col("s1")))
            .join(last.withColumnRenamed("last_shard", "s2"), F.col("event_type").eqNullSafe(F.col("t2")) & (F.col("last_shard") == F.col("s2")))
            .select("event_type", "path", "kind", "event_count", "first_shard", "last_shard",
                    (F.col("event_count") / (F.col("until") - F.col("before"))).alias("presence")))
