"""Search for people by their own words in AI work: an index, and answers read from it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from talentscope.functions.text import nfc
from talentscope.operators.attention import without_bots
from talentscope.operators.ranking import top_k_per_group
from talentscope.operators.users import user_scores_by_actor
from talentscope.sources.versions import publish, read_published


def words(text: Column) -> Column:
    """Runs of letters, combining marks and digits in the composed, lower-cased text."""
    composed = F.coalesce(nfc(F.when(text.rlike(r"[^\x00-\x7F]"), text)), text)
    return F.regexp_extract_all(F.lower(composed), F.lit(r"[\p{L}\p{M}\p{Nd}]+"), F.lit(0))


def _written(payload: Column) -> Column:
    """What the acting account wrote, as far as an event's payload tells: one text, parts on lines."""
    event = F.try_parse_json(payload)

    def text(value: Column, path: str) -> Column:
        found = F.try_variant_get(value, path, "variant")
        return F.when(F.schema_of_variant(found) == "STRING", F.try_variant_get(value, path, "string"))

    commits = F.transform(F.try_variant_get(event, "$.commits", "array<variant>"), lambda c: text(c, "$.message"))
    opened = text(event, "$.action") == "opened"
    return F.concat_ws("\n", commits, text(event, "$.comment.body"), text(event, "$.release.name"),
                       F.when(opened, text(event, "$.pull_request.title")), F.when(opened, text(event, "$.issue.title")))


def build_index(events: DataFrame, path: str) -> None:
    """Write a search index over the texts of people's AI events (with ``payload``) to ``path``.

    ``postings`` has one row for each word and person, ordered by word, so a search reads few files'
    row groups; ``people`` their logins and word counts; ``totals`` the number of people with words and
    their mean word count.  Words are summed for each person before they are shuffled.
    """
    texts = (without_bots(events).select("event_id", "actor_id", _written(F.col("payload")).alias("text")).where("text != ''")
             .dropDuplicates(["event_id"]))
    counted = texts.select("actor_id", F.explode(words(F.col("text"))).alias("word")).groupBy("word", "actor_id").agg(F.count("*").alias("times"))
    publish(events.sparkSession, path, {
        "counts": lambda _: counted,
        "people": lambda made: (made["counts"].groupBy("actor_id").agg(F.sum("times").alias("length"))
                                .join(user_scores_by_actor(events).select("actor_id", F.col("latest_login").alias("login")), "actor_id")),
        "postings": lambda made: (made["counts"].join(made["people"].select("actor_id", "length"), "actor_id")
                                  .repartitionByRange("word", "actor_id").sortWithinPartitions("word", "actor_id")),
        "totals": lambda made: made["people"].agg(F.count("*").alias("people"), F.avg("length").alias("mean_length")),
    }, lambda _: None, {})


def search_people(spark: SparkSession, path: str, searches: list[str], k: int = 20) -> DataFrame:
    """The ``k`` people whose words fit each search best, answered from the index at ``path``.

    Scores follow BM25 (k1 = 1.2, b = 0.75): rare words count for more, and repeating a word, or
    writing much, for less and less.  Equal scores go by account id.
    """
    asked = (spark.createDataFrame([(s,) for s in dict.fromkeys(searches)], "search string")
             .select("search", F.explode(F.array_distinct(words(F.col("search")))).alias("word")))
    wanted = [r.word for r in asked.select("word").distinct().collect()]
    postings = read_published(spark, path, "postings").where(F.col("word").isin(wanted))
    having = postings.groupBy("word").agg(F.count("*").alias("n"))
    people, mean_length = read_published(spark, path, "totals").first()
    rarity = F.log(1 + (people - F.col("n") + 0.5) / (F.col("n") + 0.5))
    weight = 2.2 * F.col("times") / (F.col("times") + 0.3 + 0.9 * F.col("length") / F.lit(mean_length))
    scores = (postings.join(F.broadcast(having), "word").join(F.broadcast(asked), "word")
              .groupBy("search", "actor_id").agg(F.round(F.sum(rarity * weight), 6).alias("score")).where("score > 0"))
    top = top_k_per_group(scores, ["search"], [F.col("score").desc(), F.col("actor_id").asc()], k, "position")
    return (read_published(spark, path, "people").join(F.broadcast(top), "actor_id")
            .select("search", "position", "actor_id", "login", "score"))
