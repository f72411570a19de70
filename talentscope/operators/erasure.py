"""Erase people from all stored tables: their rows go, and their logins are masked in the rest.

The archive is too large to rewrite, so only months with a trace of the people are.  They and the
companion tables are written beside the archive and published together, once no trace is left in
them.  The ids of erased people stay on record, for later runs and deliveries.  Old files are not
touched: their owner removes them once the published state is in use.
"""

from __future__ import annotations

import re
from functools import reduce
from operator import or_

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from talentscope.functions import jsontext
from talentscope.sources.versions import finished_runs, publish, read_published

MASK = "erased"


class People:
    """The people to erase, as column expressions: whose a row is, and texts without their logins.

    Logins match in any case and only as whole words of letters, digits, ``-`` and ``_``.
    """

    def __init__(self, ids: list[int], logins: list[str]):
        self.ids, self.logins = ids, sorted({x.lower() for x in logins if x}, key=lambda x: (-len(x), x))
        self.any = "(?i)(?:" + "|".join(map(re.escape, self.logins)) + ")"
        self.word = f"(?i)(?<![a-z0-9_-]){self.any[4:]}(?![a-z0-9_-])"

    def owns(self, actor_id: Column, login: Column) -> Column:
        """True for rows of these people: by id, or by login where the id is missing."""
        return F.coalesce(F.when(actor_id.isNotNull(), actor_id.isin(self.ids)).otherwise(F.lower(login).isin(self.logins)), F.lit(False))

    def masked(self, text: Column) -> Column:
        return F.regexp_replace(text, F.lit(self.word), F.lit(MASK)) if self.logins else text

    def masked_json(self, text: Column) -> Column:
        """A JSON text with the logins masked in its string values; other texts count as one string.

        Only texts that hold a login, or escaped characters that could spell one, pass through Python.
        """
        if not self.logins:
            return text
        word = re.compile(self.word, re.ASCII)

        @pandas_udf("string")
        def mask(texts: pd.Series) -> pd.Series:
            return texts.map(lambda t: None if t is None else jsontext.replace_in_strings(t, word, MASK))

        suspect = text.rlike(self.any) | text.contains("\\u")
        return F.coalesce(mask(F.when(suspect, text)), text)


def find_people(archive: DataFrame, profiles: DataFrame, ids: list[int]) -> People:
    """The people with these account ids, with every login they were seen under."""
    seen = (archive.select(F.col("actor.id").alias("id"), F.col("actor.login").alias("login"))
            .unionByName(profiles.select(F.col("actor_id").alias("id"), "login")))
    logins = seen.where(F.col("id").isin(ids) & (F.col("login") != "")).select("login").distinct()
    return People(ids, [r.login for r in logins.collect()])


def _change(df: DataFrame, changes: dict[str, Column]) -> DataFrame:
    return df.select(*[changes.get(c, F.col(c)).alias(c) for c in df.columns])


def _archive_changes(people: People) -> dict[str, Column]:
    field = lambda of, name: F.col(of).withField(name, people.masked(F.col(f"{of}.{name}")))
    repo = field("repo", "name").withField("url", people.masked(F.col("repo.url")))
    return {"repo": repo, "org": field("org", "login"), "payload": people.masked_json(F.col("payload"))}


def _repo_changes(people: People) -> dict[str, Column]:
    return {"full_name": people.masked(F.col("full_name")), "description": people.masked(F.col("description")),
            "topics": F.transform("topics", people.masked)}


def erase_from_archive(archive: DataFrame, people: People) -> DataFrame:
    """Archive rows of everybody else, with the people's logins masked; repeated rows stay."""
    return _change(archive.where(~people.owns(F.col("actor.id"), F.col("actor.login"))), _archive_changes(people))


def _line_actor() -> list[Column]:
    """Id and login of a fetched line's account; nulls if the line is broken."""
    event = F.try_parse_json("line")
    return [F.try_variant_get(event, "$.actor.id", "bigint"), F.try_variant_get(event, "$.actor.login", "string")]


def erase_from_lines(lines: DataFrame, people: People) -> DataFrame:
    """Fetched lines of everybody else, with the people's logins masked."""
    return _change(lines.where(~people.owns(*_line_actor())), {"line": people.masked_json(F.col("line"))})


def erase_from_profiles(profiles: DataFrame, people: People) -> DataFrame:
    return profiles.where(~F.col("actor_id").isin(people.ids))


def erase_from_repos(repos: DataFrame, people: People) -> DataFrame:
    return _change(repos, _repo_changes(people))


def _changed(df: DataFrame, changes: dict[str, Column]) -> Column:
    return reduce(or_, [~F.col(c).eqNullSafe(new) for c, new in changes.items()])


def months_with_traces(archive: DataFrame, people: People) -> DataFrame:
    """The distinct ``shard`` of rows that erasing would remove or change."""
    owned = people.owns(F.col("actor.id"), F.col("actor.login"))
    return archive.where(owned | _changed(archive, _archive_changes(people))).select("shard").distinct()


def check_no_traces(written: dict[str, DataFrame], people: People) -> None:
    """Raise an error if erasing again would remove or change any written row."""
    left_in_lines = people.owns(*_line_actor()) | _changed(written["raw_lines"], {"line": people.masked_json(F.col("line"))})
    left = {
        "archive_months": not months_with_traces(written["archive_months"], people).isEmpty(),
        "raw_lines": not written["raw_lines"].where(left_in_lines).isEmpty(),
        "profiles": not written["profiles"].where(F.col("actor_id").isin(people.ids)).isEmpty(),
        "repos": not written["repos"].where(_changed(written["repos"], _repo_changes(people))).isEmpty()}
    if any(left.values()):
        raise ValueError(f"traces left in {[name for name, found in left.items() if found]}")


def erased_ids(spark: SparkSession, path: str) -> list[int]:
    """Account ids erased so far, as published at ``path``."""
    if not finished_runs(spark, f"{path}/published"):
        return []
    return sorted(r.actor_id for r in read_published(spark, path, "erased_people").collect())


def erase_people(tables: dict[str, DataFrame], ids: list[int], path: str) -> None:
    """Erase accounts from the archive and its companion tables, and publish the result at ``path``.

    ``tables`` holds ``archive_events``, ``profiles``, ``raw_lines`` and ``repos``.  People erased by
    earlier runs are erased again, so ``tables`` may be the original ones or those published before.
    A run that stops, or finds a trace left, publishes nothing.
    """
    archive = tables["archive_events"]
    spark = archive.sparkSession
    ids = sorted({*ids, *erased_ids(spark, path)})
    people = find_people(archive, tables["profiles"], ids)
    months = [r.shard for r in months_with_traces(archive, people).collect()]
    publish(spark, path, {
        "archive_months": lambda _: erase_from_archive(archive.where(F.col("shard").isin(months)), people),
        "replaced_months": lambda _: spark.createDataFrame([(m,) for m in months], "shard string"),
        "profiles": lambda _: erase_from_profiles(tables["profiles"], people),
        "raw_lines": lambda _: erase_from_lines(tables["raw_lines"], people),
        "repos": lambda _: erase_from_repos(tables["repos"], people),
        "erased_people": lambda _: spark.createDataFrame([(i,) for i in ids], "actor_id long"),
    }, lambda written: check_no_traces(written, people), {"archive_months": "shard"})


def archive_after_erasure(archive: DataFrame, path: str) -> DataFrame:
    """The archive with the months that :func:`erase_people` replaced."""
    spark = archive.sparkSession
    months = [r.shard for r in read_published(spark, path, "replaced_months").collect()]
    return archive.where(~F.col("shard").isin(months)).unionByName(read_published(spark, path, "archive_months"))


def deliverable_lines(lines: DataFrame, path: str) -> DataFrame:
    """Newly fetched lines without those of people erased at ``path``, to be ingested in their place.

    Their logins are no longer stored, so they are learned from the delivery itself.
    """
    ids = erased_ids(lines.sparkSession, path)
    actor_id, login = _line_actor()
    actor = lines.select(F.struct(actor_id.alias("id"), login.alias("login")).alias("actor"))
    return erase_from_lines(lines, find_people(actor, lines.sparkSession.createDataFrame([], "actor_id long, login string"), ids))
