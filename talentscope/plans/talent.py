"""Profile, location and employer jobs: who the engaged users are and where they work and live."""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentscope.config import DEFAULT_CONFIG as cfg
from talentscope.config import ScoringConfig
from talentscope.operators import categories as G
from talentscope.operators import profiles as P
from talentscope.operators import talent_tables as M
from talentscope.operators import users as U
from talentscope.operators.cube import talent_cube as cube
from talentscope.operators.ranking import top_k_per_group
from talentscope.operators.reviews import review_verdict_latest
from talentscope.plans.archive_jobs import archive_delivery_merge
from talentscope.plans.common import ai_events, table
from talentscope.plans.scoring import AI_EVENTS_CTE, _keyword_filter, _multiplier_case, _tier_case, _weight_case
from talentscope.plans.trends import _PROFILE_CTE, _TAGS_CTE
from talentscope.session import scratch_path
from talentscope.sources.versions import publish, read_published


def _lookups(spark, base_dir):
    return (table(spark, base_dir, "profiles"), table(spark, base_dir, "place_names"),
            table(spark, base_dir, "countries"))


def location_country_resolution(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.location_country_resolution(*_lookups(spark, base_dir))


def _located_user_scores(spark, base_dir, ev=None, config=cfg):
    ev = ev if ev is not None else ai_events(spark, base_dir, config)
    return P.match_users_to_profiles(U.user_scores(ev), *_lookups(spark, base_dir))


def activity_by_location(spark: SparkSession, base_dir: str, config: ScoringConfig = cfg) -> DataFrame:
    users = _located_user_scores(spark, base_dir, config=config)
    return users.groupBy("region", "country").agg(
        F.count(F.lit(1)).alias("user_count"), F.sum("total_score").alias("total_score"))


def user_profile_enriched(spark: SparkSession, base_dir: str, config: ScoringConfig = cfg) -> DataFrame:
    """One talent record per user: score, tier, main group, matched profile and country."""
    ev = ai_events(spark, base_dir, config)
    scores = U.user_scores(ev)
    tiers = U.user_tiers(ev, config=config).select("username", "user_tier")
    primary = G.user_primary_category(
        G.category_user_profile(G.repo_category_tags(ev, config=config), scores)
    ).select("username", "primary_category")
    base = (scores.select("username", "total_score", "event_count", "active_months")
            .join(tiers, "username", "left").join(primary, "username", "left"))
    m = P.match_users_to_profiles(base, *_lookups(spark, base_dir))
    return m.select("username", "actor_id", "total_score", "event_count", "active_months",
                    "user_tier", "primary_category", "company", "followers", "hireable",
                    "country", "region")


def country_tier_distribution(spark: SparkSession, base_dir: str, config: ScoringConfig = cfg) -> DataFrame:
    u = user_profile_enriched(spark, base_dir, config=config)
    return u.groupBy("country", "user_tier").agg(
        F.first("region").alias("region"), F.count(F.lit(1)).alias("user_count"),
        F.sum("total_score").alias("total_score"))


def region_monthly_trend(spark: SparkSession, base_dir: str, config: ScoringConfig = cfg) -> DataFrame:
    ev = ai_events(spark, base_dir, config)
    regions = _located_user_scores(spark, base_dir, ev, config=config).select("username", "region")
    monthly = U.user_monthly_scores(ev).join(regions, "username", "left")
    return monthly.groupBy("month", "region").agg(
        F.count(F.lit(1)).alias("user_count"), F.sum("monthly_score").alias("monthly_score"),
        F.sum("event_count").alias("event_count"))


def top_users_by_country(spark: SparkSession, base_dir: str, k: int = 10, config: ScoringConfig = cfg) -> DataFrame:
    u = user_profile_enriched(spark, base_dir, config=config).where(F.col("country") != P.UNKNOWN)
    top = top_k_per_group(u, ["country"], [F.col("total_score").desc(), F.col("username").asc()], k)
    return top.select("country", F.col("rank").cast("int"), "username", "total_score", "user_tier")


def country_category_matrix(spark: SparkSession, base_dir: str, config: ScoringConfig = cfg) -> DataFrame:
    ev = ai_events(spark, base_dir, config)
    scores = U.user_scores(ev)
    prof = G.category_user_profile(G.repo_category_tags(ev, config=config), scores)
    countries = P.match_users_to_profiles(scores.select("username"), *_lookups(spark, base_dir))
    j = prof.join(countries.select("username", "country"), "username", "left")
    return j.groupBy("country", "category_id").agg(
        F.first("category").alias("category"), F.count(F.lit(1)).alias("user_count"),
        F.sum("total_score").alias("total_score"))


def hireable_talent_pool(spark: SparkSession, base_dir: str, config: ScoringConfig = cfg, tiers: int = 3) -> DataFrame:
    """People of the highest ``tiers`` tiers whose profile says hireable."""
    u = user_profile_enriched(spark, base_dir, config=config)
    return u.where(F.col("user_tier").isin(*config.tier_order()[:tiers])
                   & (F.col("hireable") == F.lit(True))).select(
        "username", "user_tier", "total_score", "primary_category", "country", "company")


def company_talent_summary(spark: SparkSession, base_dir: str, config: ScoringConfig = cfg) -> DataFrame:
    ev = ai_events(spark, base_dir, config)
    users = (U.user_tiers(ev, config=config).select("username", "user_tier")
             .join(U.user_scores(ev).select("username", "total_score"), "username", "left"))
    matched = P.match_users_to_profiles(users, *_lookups(spark, base_dir))
    return P.company_talent_summary(matched, config)


def profile_history_scd2(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.profile_history_scd2(table(spark, base_dir, "profiles"))


def current_profiles_upsert(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                            batches: int = 3) -> DataFrame:
    """Maintain the current-profile table by merging the snapshots in several batches.

    The snapshots are split into ``batches`` deterministic slices by a hash of
    (actor_id, snapshot_at), so batches arrive in no particular time order, and merged one
    after another into a table with one row an account.
    """
    out = out_dir or scratch_path(spark, "current_profiles")
    profiles = table(spark, base_dir, "profiles")
    slice_of = F.pmod(F.xxhash64("actor_id", "snapshot_at"), F.lit(batches))
    for i in range(batches):
        P.merge_into_current(out, profiles.where(slice_of == i))
    return P.current_profile_view(P.read_current(spark, out))


def talent_moves(spark: SparkSession, base_dir: str, config: ScoringConfig = cfg) -> DataFrame:
    """Where people in AI work move: flows between employers and between countries."""
    profiles, place_names, countries = _lookups(spark, base_dir)
    return P.talent_moves(profiles, U.user_scores_by_actor(ai_events(spark, base_dir, config)), place_names, countries)


def talent_cube(spark: SparkSession, base_dir: str, config: ScoringConfig = cfg) -> DataFrame:
    """People, events and score for each mix of month, country, tier and group, with subtotals."""
    ev = ai_events(spark, base_dir, config)
    people = P.match_users_to_profiles(U.user_tiers(ev, config=config).select("username", "user_tier"), *_lookups(spark, base_dir))
    return cube(ev, people, config=config)


def talent_tables_build(spark: SparkSession, base_dir: str, out_dir: str | None = None, config: ScoringConfig = cfg) -> DataFrame:
    """From fetched files to published tables: talent by month, and its map and dashboard.

    Merges the files into the archive, scores it, and publishes the three tables under ``out_dir``
    once their totals agree.  Returns the talent table as published.
    """
    out = out_dir or scratch_path(spark, "talent_tables")
    merged = archive_delivery_merge(spark, base_dir, f"{out}/archive", runs=1)
    profiles, place_names, countries = _lookups(spark, base_dir)
    verdicts = review_verdict_latest(table(spark, base_dir, "repo_reviews"))
    talent = M.as_of_month(M.monthly_talent(merged, table(spark, base_dir, "repos"), verdicts, profiles, config=config),
                           profiles, place_names, countries)
    publish(spark, out, {"talent": lambda _: talent, "map": lambda made: M.talent_map(made["talent"]),
                         "dashboard": lambda made: M.talent_dashboard(made["talent"])},
            lambda made: M.check_totals(made["talent"], made["map"], made["dashboard"]), {"talent": "month"})
    return read_published(spark, out, "talent")


# Reference SQL (DuckDB), used by the tests to check the jobs above.

_NORM = "trim(regexp_replace(lower(nfc_normalize({c})), '\\s+', ' ', 'g'))"

LOCATION_COUNTRY_RESOLUTION_SQL = f"""
WITH latest AS (SELECT actor_id, max({{'t': snapshot_at, 'l': login, 'loc': location}}) AS b
                FROM profiles GROUP BY actor_id),
n AS (SELECT actor_id, b.l AS login, b.loc AS location, {_NORM.format(c='b.loc')} AS loc FROM latest),
c AS (SELECT actor_id, 0 AS pos, loc AS alias FROM n WHERE loc IS NOT NULL
      UNION ALL
      SELECT actor_id, generate_subscripts(string_split(loc, ','), 1) AS pos,
             trim(unnest(string_split(loc, ','))) AS alias
      FROM n WHERE loc IS NOT NULL),
hit AS (SELECT actor_id, arg_min(p.country_code, c.pos) AS country_code
        FROM c JOIN place_names p ON p.alias = c.alias GROUP BY actor_id)
SELECT n.actor_id, n.login, n.location, coalesce(k.country_code, 'UNKNOWN') AS country_code,
       coalesce(k.country_name, 'UNKNOWN') AS country, coalesce(k.region, 'UNKNOWN') AS region
FROM n LEFT JOIN hit USING (actor_id) LEFT JOIN countries k ON k.country_code = hit.country_code"""

PROFILE_HISTORY_SCD2_SQL = """
WITH s AS (SELECT DISTINCT actor_id, snapshot_at, login, company, location FROM profiles),
c AS (SELECT *, row_number() OVER w = 1
                OR login IS DISTINCT FROM lag(login) OVER w
                OR company IS DISTINCT FROM lag(company) OVER w
                OR location IS DISTINCT FROM lag(location) OVER w AS chg
      FROM s WINDOW w AS (PARTITION BY actor_id ORDER BY snapshot_at)),
v AS (SELECT * FROM c WHERE chg)
SELECT actor_id, row_number() OVER w AS version, login, company, location, snapshot_at AS valid_from,
       lead(snapshot_at) OVER w AS valid_to, lead(snapshot_at) OVER w IS NULL AS is_current
FROM v WINDOW w AS (PARTITION BY actor_id ORDER BY snapshot_at)"""

CURRENT_PROFILES_UPSERT_SQL = """
SELECT actor_id, b.login, b.account_type, b.name, b.company, b.location, b.bio, b.followers,
       b.public_repos, b.hireable, b.account_created_at, b.snapshot_at, snapshot_count
FROM (SELECT actor_id, max({'snapshot_at': snapshot_at, 'login': login, 'account_type': account_type,
             'name': name, 'company': company, 'location': location, 'bio': bio, 'followers': followers,
             'public_repos': public_repos, 'hireable': hireable,
             'account_created_at': account_created_at}) AS b,
             count(DISTINCT snapshot_at) AS snapshot_count
      FROM profiles GROUP BY actor_id) t"""

# Users matched to their profile snapshot by case-insensitive login, with resolved places.
_MATCH_CTES = f"""snap AS (
  SELECT lower(login) AS lk,
         max({{'t': snapshot_at, 'neg': -actor_id, 'actor_id': actor_id, 'company': company,
               'location': location, 'followers': followers, 'hireable': hireable}}) AS b
  FROM profiles WHERE login IS NOT NULL GROUP BY lower(login)),
sn AS (SELECT lk, b.actor_id AS actor_id, b.company AS company, b.followers AS followers,
              b.hireable AS hireable, {_NORM.format(c='b.location')} AS loc FROM snap),
cand AS (SELECT lk, 0 AS pos, loc AS alias FROM sn WHERE loc IS NOT NULL
         UNION ALL
         SELECT lk, generate_subscripts(string_split(loc, ','), 1), trim(unnest(string_split(loc, ',')))
         FROM sn WHERE loc IS NOT NULL),
hit AS (SELECT lk, arg_min(p.country_code, cand.pos) AS cc FROM cand
        JOIN place_names p ON p.alias = cand.alias GROUP BY lk),
place AS (SELECT sn.lk, sn.actor_id, sn.company, sn.followers, sn.hireable,
                 coalesce(k.country_name, 'UNKNOWN') AS country, coalesce(k.region, 'UNKNOWN') AS region
          FROM sn LEFT JOIN hit USING (lk) LEFT JOIN countries k ON k.country_code = hit.cc)"""

_USER_BASE_CTES = """us AS (SELECT username, sum(event_score) AS total_score, count(*) AS event_count,
                  count(DISTINCT month) AS active_months
           FROM ai WHERE username IS NOT NULL GROUP BY username),
ut AS (SELECT username, CASE WHEN count_if(repo_tier = 'ELITE') > 0 THEN 'ELITE'
                             WHEN count_if(repo_tier = 'AGENTIC') > 0 THEN 'AGENTIC'
                             WHEN count_if(repo_tier = 'BUILDER') > 0 THEN 'BUILDER'
                             WHEN count_if(repo_tier = 'VIBE') > 0 THEN 'VIBE' ELSE 'BASE' END AS user_tier
       FROM ai WHERE username IS NOT NULL GROUP BY username),
located AS (SELECT us.*, ut.user_tier, pl.actor_id, pl.company, pl.followers, pl.hireable,
                   coalesce(pl.country, 'UNKNOWN') AS country, coalesce(pl.region, 'UNKNOWN') AS region
            FROM us JOIN ut USING (username) LEFT JOIN place pl ON pl.lk = lower(us.username))"""


def _with_ai():
    return f"WITH {AI_EVENTS_CTE}, {_MATCH_CTES}, {_USER_BASE_CTES}"


ACTIVITY_BY_LOCATION_SQL = f"""{_with_ai()}
SELECT region, country, count(*) AS user_count, sum(total_score) AS total_score
FROM located GROUP BY region, country"""

COUNTRY_TIER_DISTRIBUTION_SQL = f"""{_with_ai()}
SELECT country, user_tier, any_value(region) AS region, count(*) AS user_count,
       sum(total_score) AS total_score
FROM located GROUP BY country, user_tier"""

REGION_MONTHLY_TREND_SQL = f"""{_with_ai()},
um AS (SELECT username, month, sum(event_score) AS monthly_score, count(*) AS event_count
       FROM ai WHERE username IS NOT NULL AND created_at IS NOT NULL GROUP BY username, month)
SELECT um.month, l.region, count(*) AS user_count, sum(um.monthly_score) AS monthly_score,
       sum(um.event_count) AS event_count
FROM um JOIN located l USING (username) GROUP BY um.month, l.region"""

TOP_USERS_BY_COUNTRY_SQL = f"""{_with_ai()}
SELECT country, CAST(rank AS INTEGER) AS rank, username, total_score, user_tier FROM (
  SELECT *, row_number() OVER (PARTITION BY country ORDER BY total_score DESC, username) AS rank
  FROM located WHERE country <> 'UNKNOWN') WHERE rank <= 10"""

COMPANY_TALENT_SUMMARY_SQL = f"""{_with_ai()},
c AS (SELECT *, nullif(regexp_replace(regexp_replace(regexp_replace(
                 trim(lower(nfc_normalize(company))), '^@', ''), ' (inc|ltd)\\.?$', ''), '\\s+', '', 'g'), '')
                 AS norm
      FROM located)
SELECT norm AS company, count(*) AS user_count, count_if(user_tier = 'ELITE') AS elite,
       count_if(user_tier = 'AGENTIC') AS agentic, count_if(user_tier = 'BUILDER') AS builder,
       count_if(user_tier = 'VIBE') AS vibe, count_if(user_tier = 'BASE') AS base,
       sum(total_score) AS total_score
FROM c WHERE norm IS NOT NULL GROUP BY norm"""


def _primary_ctes() -> str:
    return f"""{_TAGS_CTE}, {_PROFILE_CTE.replace('us AS (', 'us2 AS (', 1)},
prim AS (SELECT username, arg_max(category, total_score * 1000 - category_id) AS primary_category
         FROM prof GROUP BY username)"""


USER_PROFILE_ENRICHED_SQL = f"""{_with_ai()}, {_primary_ctes()}
SELECT l.username, l.actor_id, l.total_score, l.event_count, l.active_months, l.user_tier,
       p.primary_category, l.company, l.followers, l.hireable, l.country, l.region
FROM located l LEFT JOIN prim p USING (username)"""

HIREABLE_TALENT_POOL_SQL = f"""{_with_ai()}, {_primary_ctes()}
SELECT l.username, l.user_tier, l.total_score, p.primary_category, l.country, l.company
FROM located l LEFT JOIN prim p USING (username)
WHERE l.user_tier IN ('ELITE', 'AGENTIC', 'BUILDER') AND l.hireable"""

COUNTRY_CATEGORY_MATRIX_SQL = f"""{_with_ai()}, {_primary_ctes()}
SELECT l.country, p.category_id, any_value(p.category) AS category, count(*) AS user_count,
       sum(p.total_score) AS total_score
FROM prof p JOIN located l USING (username) GROUP BY l.country, p.category_id"""


TALENT_CUBE_SQL = f"""{_with_ai()}, {_TAGS_CTE},
ev AS (SELECT username, month, event_score, 'ALL' AS category FROM ai WHERE created_at IS NOT NULL
       UNION ALL SELECT username, month, event_score, category FROM tags WHERE created_at IS NOT NULL)
SELECT coalesce(ev.month, 'ALL') AS month, coalesce(l.country, 'ALL') AS country, coalesce(l.user_tier, 'ALL') AS user_tier,
       ev.category, count(DISTINCT ev.username) AS user_count, count(*) AS event_count, sum(ev.event_score) AS total_score
FROM ev JOIN located l USING (username)
GROUP BY ev.category, CUBE (ev.month, l.country, l.user_tier)"""

#: The published talent table, over the merged archive as ``merged_events``.
TALENT_TABLE_SQL = f"""
WITH scored AS (
  SELECT e.*, lower(coalesce(r.full_name, e.repo.name)) AS key FROM merged_events e LEFT JOIN repos r ON r.repo_id = e.repo.id
  WHERE e.shard BETWEEN '{cfg.month_start}' AND '{cfg.month_end}' AND e.actor.id IS NOT NULL AND e.created_at IS NOT NULL),
verdict AS (SELECT repo_id, arg_max(lower(trim(verdict)), {{'t': reviewed_at, 'p': CASE lower(trim(verdict))
              WHEN 'not_ai' THEN 3 WHEN 'unsure' THEN 2 WHEN 'ai' THEN 1 ELSE 0 END}}) AS v FROM repo_reviews GROUP BY repo_id),
bots AS (SELECT actor_id FROM profiles WHERE account_type = 'Bot'
         UNION SELECT actor.id FROM merged_events WHERE lower(actor.login) LIKE '%[bot]' AND actor.id IS NOT NULL),
t AS (SELECT actor.id AS actor_id, strftime(make_timestamp(epoch_us(created_at)), '%Y%m') AS month, created_at, actor.login AS login,
             {_tier_case('key')} AS tier, {_weight_case('"type"')} AS weight
      FROM scored WHERE {_keyword_filter('key')} AND actor.id NOT IN (SELECT actor_id FROM bots)
        AND coalesce(repo.id NOT IN (SELECT repo_id FROM verdict WHERE v = 'not_ai'), true)),
g AS (SELECT actor_id, month, max({{'t': created_at, 'l': login}}) FILTER (WHERE login IS NOT NULL).l AS login,
             min(list_position(['ELITE', 'AGENTIC', 'BUILDER', 'VIBE', 'BASE'], tier)) AS best,
             sum(weight * {_multiplier_case('tier')}) AS monthly_score, count(*) AS event_count,
             strptime(month || '01+00', '%Y%m%d%z') + INTERVAL 1 MONTH AS month_end FROM t GROUP BY actor_id, month),
s AS (SELECT DISTINCT actor_id, snapshot_at, company, location FROM profiles),
p AS (SELECT g.actor_id, g.month, coalesce(max({{'t': snapshot_at, 'c': company, 'l': location}}) FILTER (WHERE snapshot_at < month_end),
             min({{'t': snapshot_at, 'c': company, 'l': location}})) AS s FROM g JOIN s USING (actor_id) GROUP BY g.actor_id, g.month),
n AS (SELECT actor_id, month, s.c AS company, {_NORM.format(c='s.l')} AS loc FROM p),
c AS (SELECT actor_id, month, 0 AS pos, loc AS alias FROM n WHERE loc IS NOT NULL
      UNION ALL SELECT actor_id, month, generate_subscripts(string_split(loc, ','), 1), trim(unnest(string_split(loc, ',')))
      FROM n WHERE loc IS NOT NULL),
hit AS (SELECT actor_id, month, arg_min(x.country_code, c.pos) AS cc FROM c JOIN place_names x ON x.alias = c.alias GROUP BY ALL)
SELECT g.actor_id, g.month, g.login, ['ELITE', 'AGENTIC', 'BUILDER', 'VIBE', 'BASE'][best] AS month_tier, monthly_score,
       event_count, n.company, coalesce(k.country_name, 'UNKNOWN') AS country
FROM g LEFT JOIN n USING (actor_id, month) LEFT JOIN hit USING (actor_id, month) LEFT JOIN countries k ON k.country_code = hit.cc"""

TALENT_MOVES_SQL = f"""WITH {AI_EVENTS_CTE},
us AS (SELECT actor_id, sum(event_score) AS score FROM ai WHERE actor_id IS NOT NULL GROUP BY actor_id),
s AS (SELECT DISTINCT actor_id, snapshot_at, company, location FROM profiles
      WHERE actor_id IN (SELECT actor_id FROM profiles GROUP BY actor_id HAVING bool_and(account_type = 'User'))),
n AS (SELECT *, {_NORM.format(c='location')} AS loc FROM s),
c AS (SELECT actor_id, snapshot_at, 0 AS pos, loc AS alias FROM n WHERE loc IS NOT NULL
      UNION ALL SELECT actor_id, snapshot_at, generate_subscripts(string_split(loc, ','), 1), trim(unnest(string_split(loc, ',')))
      FROM n WHERE loc IS NOT NULL),
p AS (SELECT actor_id, snapshot_at, 'country' AS kind, k.country_name AS place
      FROM (SELECT actor_id, snapshot_at, arg_min(x.country_code, c.pos) AS cc FROM c JOIN place_names x ON x.alias = c.alias GROUP BY ALL)
      JOIN countries k ON k.country_code = cc
      UNION ALL SELECT actor_id, snapshot_at, 'company', nullif(regexp_replace(regexp_replace(regexp_replace(
        trim(lower(nfc_normalize(company))), '^@', ''), ' (inc|ltd)\\.?$', ''), '\\s+', '', 'g'), '') FROM s),
m AS (SELECT *, lag(place) OVER (PARTITION BY actor_id, kind ORDER BY snapshot_at) AS before FROM p WHERE place IS NOT NULL),
f AS (SELECT kind, before, place, actor_id, count(*) AS n FROM m WHERE before <> place GROUP BY ALL)
SELECT kind, before AS from_place, place AS to_place, sum(n) AS moves, count(*) AS movers, sum(score) AS mover_score
FROM f JOIN us USING (actor_id) GROUP BY ALL"""
