"""Account profiles: current snapshot, change history, location and employer resolution.

Lookups (``place_names``, ``countries``) are joined with a size check: they are broadcast
only while their row count stays under a bound, and joined by shuffle beyond it.  Users
are matched to profiles by case-insensitive login through one aggregated row per login
key, so the join is one-to-one and never multiplies event-derived rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from talentscope.config import DEFAULT_CONFIG, ScoringConfig
from talentscope.functions.text import normalize_company, normalize_place
from talentscope.sources.versions import finished_runs, newest_run, next_run

UNKNOWN = "UNKNOWN"
BROADCAST_ROW_LIMIT = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df`` unchanged."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def latest_snapshots(profiles: DataFrame) -> DataFrame:
    """One row per account: the snapshot with the greatest ``snapshot_at``, plus snapshot_count.

    Max-by-struct is an ordinary aggregate with partial aggregation, so an account with
    many snapshots never needs its snapshots sorted together.
    """
    cols = [c for c in profiles.columns if c not in ("actor_id", "snapshot_at")]
    best = F.max(F.struct(F.col("snapshot_at"), *[F.col(c) for c in cols]))
    return profiles.where(F.col("actor_id").isNotNull()).groupBy("actor_id").agg(
        best.alias("_b"), F.count_distinct("snapshot_at").alias("snapshot_count")
    ).select("actor_id", *[F.col(f"_b.{c}").alias(c) for c in cols],
             F.col("_b.snapshot_at").alias("snapshot_at"), "snapshot_count")


def merge_current_profiles(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge a batch of snapshots into a current-profile table keyed by ``actor_id``.

    The result keeps, per account, the newest snapshot and the count of distinct
    snapshot times.  It is order- and batch-independent because it is computed from the
    union of the current rows' history summary and the batch: the kept row is a max and
    the distinct snapshot times are carried as a set.
    """
    snap_cols = [c for c in batch.columns if c != "actor_id"]
    b = batch.where(F.col("actor_id").isNotNull()).groupBy("actor_id").agg(
        F.max(F.struct(*[F.col(c) for c in ["snapshot_at"] + [c for c in snap_cols if c != "snapshot_at"]]))
        .alias("_b"),
        F.collect_set("snapshot_at").alias("snapshot_times"))
    if current is not None:
        c = current.select("actor_id", F.struct(
            *[F.col(c) for c in ["snapshot_at"] + [c for c in snap_cols if c != "snapshot_at"]]
        ).alias("_b"), "snapshot_times")
        b = b.unionByName(c).groupBy("actor_id").agg(
            F.max("_b").alias("_b"),
            F.array_distinct(F.flatten(F.collect_list("snapshot_times"))).alias("snapshot_times"))
    return b.select("actor_id", *[F.col(f"_b.{c}").alias(c) for c in snap_cols], "snapshot_times")


def merge_into_current(table_path: str, batch: DataFrame) -> None:
    """Merge a batch of snapshots into the current-profile table stored at ``table_path``.

    The merged table, one row an account, is written to a new folder.  A merge that stops midway
    changes nothing and can be run again.
    """
    spark = batch.sparkSession
    current = read_current(spark, table_path) if finished_runs(spark, table_path) else None
    merge_current_profiles(current, batch).write.parquet(next_run(spark, table_path))


def read_current(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.parquet(newest_run(spark, table_path))


def current_profile_view(merged: DataFrame) -> DataFrame:
    """The published current-profile columns of a merged table."""
    return merged.select(
        "actor_id", "login", "account_type", "name", "company", "location", "bio", "followers",
        "public_repos", "hireable", "account_created_at", "snapshot_at",
        F.size("snapshot_times").cast("long").alias("snapshot_count"))


def profile_history_scd2(profiles: DataFrame) -> DataFrame:
    """Versions of (login, company, location) per account with validity intervals."""
    snaps = (profiles.where(F.col("actor_id").isNotNull())
             .select("actor_id", "snapshot_at", "login", "company", "location").distinct())
    w = Window.partitionBy("actor_id").orderBy("snapshot_at")
    prev = F.struct(F.lag("login").over(w), F.lag("company").over(w), F.lag("location").over(w))
    cur = F.struct(F.col("login"), F.col("company"), F.col("location"))
    changed = F.when(F.row_number().over(w) == 1, True).otherwise(~prev.eqNullSafe(cur))
    starts = snaps.withColumn("_chg", changed).where(F.col("_chg"))
    wv = Window.partitionBy("actor_id").orderBy("snapshot_at")
    return starts.select(
        "actor_id", F.row_number().over(wv).cast("long").alias("version"),
        "login", "company", "location",
        F.col("snapshot_at").alias("valid_from"),
        F.lead("snapshot_at").over(wv).alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())


def resolve_locations(located: DataFrame, place_names: DataFrame, countries: DataFrame,
                      key_col: str = "actor_id") -> DataFrame:
    """Resolve free-text ``location`` to country code, country name and region.

    The whole normalized text is tried first, then each comma-separated part from the
    left; the first alias hit wins.  No hit gives ``UNKNOWN`` everywhere.  ``located``
    needs ``key_col`` (unique) and ``location``.
    """
    norm = located.select(key_col, normalize_place(F.col("location")).alias("_loc"))
    parts = F.concat(F.array(F.col("_loc")),
                     F.transform(F.split(F.col("_loc"), ","), lambda p: F.trim(p)))
    cands = (norm.where(F.col("_loc").isNotNull())
             .select(key_col, F.posexplode(parts).alias("_pos", "alias")))
    places = broadcast_if_small(place_names.select("alias", "country_code"))
    hits = cands.join(places, "alias").groupBy(key_col).agg(
        F.min(F.struct("_pos", "country_code")).alias("_h"))
    ctry = broadcast_if_small(countries)
    res = (located.join(hits.select(key_col, F.col("_h.country_code").alias("country_code")),
                        key_col, "left")
           .join(ctry, "country_code", "left"))
    return res.select(
        *located.columns,
        F.coalesce("country_code", F.lit(UNKNOWN)).alias("country_code"),
        F.coalesce("country_name", F.lit(UNKNOWN)).alias("country"),
        F.coalesce("region", F.lit(UNKNOWN)).alias("region"))


def location_country_resolution(profiles: DataFrame, place_names: DataFrame,
                                countries: DataFrame) -> DataFrame:
    """Each account's latest location resolved to country and region."""
    latest = latest_snapshots(profiles).select("actor_id", "login", "location")
    return resolve_locations(latest, place_names, countries).select(
        "actor_id", "login", "location", "country_code", "country", "region")


def snapshot_by_login(profiles: DataFrame) -> DataFrame:
    """Per lower-cased login: the snapshot with the greatest time (ties: smaller actor id)."""
    best = F.max(F.struct(F.col("snapshot_at"), (-F.col("actor_id")).alias("_neg"),
                          F.col("actor_id"), F.col("company"), F.col("location"),
                          F.col("followers"), F.col("hireable")))
    return (profiles.where(F.col("login").isNotNull())
            .groupBy(F.lower(F.col("login")).alias("_login_key")).agg(best.alias("_b"))
            .select("_login_key", *[F.col(f"_b.{c}").alias(c) for c in
                                    ("actor_id", "company", "location", "followers", "hireable")]))


def match_users_to_profiles(users: DataFrame, profiles: DataFrame, place_names: DataFrame,
                            countries: DataFrame) -> DataFrame:
    """Add the matched snapshot's actor_id, company, followers, hireable, country and region.

    ``users`` must have one row per ``username``.  Unmatched users get null profile fields
    and ``UNKNOWN`` country and region.
    """
    snaps = snapshot_by_login(profiles)
    snaps = resolve_locations(snaps, place_names, countries, key_col="_login_key")
    j = users.join(snaps, F.lower(users["username"]) == snaps["_login_key"], "left")
    return j.select(
        *users.columns, "actor_id", "company", "followers", "hireable",
        F.coalesce("country", F.lit(UNKNOWN)).alias("country"),
        F.coalesce("region", F.lit(UNKNOWN)).alias("region"))


def company_talent_summary(users: DataFrame, config: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per normalized company: users, users per tier and total score.

    ``users`` carries ``username``, ``user_tier``, ``total_score`` and matched ``company``.
    """
    u = users.withColumn("_company", normalize_company(F.col("company"))).where(
        F.col("_company").isNotNull())
    return u.groupBy(F.col("_company").alias("company")).agg(
        F.count(F.lit(1)).alias("user_count"),
        *[F.count_if(F.col("user_tier") == t).alias(t.lower())
          for t in config.tier_order()],
        F.sum("total_score").alias("total_score"))


def talent_moves(profiles: DataFrame, scores: DataFrame, place_names: DataFrame, countries: DataFrame) -> DataFrame:
    """Flows of people between employers and between countries, read from successive snapshots.

    ``scores`` has ``actor_id`` and ``total_score`` of the accounts that count; those with a snapshot
    of another type than ``User`` are left out.  Snapshots without a known place are passed over.
    """
    people = profiles.groupBy("actor_id").agg(F.bool_and(F.col("account_type") == "User").alias("user")).where("user")
    snaps = (profiles.select("actor_id", "snapshot_at", "company", "location").dropDuplicates(["actor_id", "snapshot_at"])
             .join(people.select("actor_id"), "actor_id").join(scores.select("actor_id", "total_score"), "actor_id")
             .withColumn("snapshot", F.struct("actor_id", "snapshot_at")))
    located = resolve_locations(snaps.select("snapshot", "location"), place_names, countries, key_col="snapshot")
    places = (snaps.join(located.select("snapshot", "country"), "snapshot")
              .select("actor_id", "snapshot_at", "total_score", F.explode(F.create_map(
                  F.lit("company"), normalize_company(F.col("company")), F.lit("country"), F.col("country"))).alias("kind", "place"))
              .where((F.col("place") != "") & (F.col("place") != UNKNOWN)))
    before = F.lag("place").over(Window.partitionBy("actor_id", "kind").orderBy("snapshot_at"))
    moves = places.withColumn("from_place", before).where("from_place <> place")
    return (moves.groupBy("kind", "from_place", F.col("place").alias("to_place"), "actor_id")
            .agg(F.count("*").alias("moves"), F.first("total_score").alias("score")).groupBy("kind", "from_place", "to_place")
            .agg(F.sum("moves").alias("moves"), F.count("*").alias("movers"), F.sum("score").alias("mover_score")))
