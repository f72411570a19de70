"""Jobs over calendar time and the taxonomy: groups, tiers, activity, cohorts, dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from talentscope.config import DEFAULT_CONFIG as cfg
from talentscope.config import ScoringConfig
from talentscope.operators import activity as A
from talentscope.operators import categories as G
from talentscope.operators import tiers as T
from talentscope.operators import users as U
from talentscope.plans.common import ai_events
from talentscope.plans.scoring import AI_EVENTS_CTE


def repo_category_tags(spark: SparkSession, base_dir: str, config: ScoringConfig = cfg) -> DataFrame:
    return G.repo_category_tags(ai_events(spark, base_dir, config), config).select(
        "event_id", "username", "event_type", "repo_name", "created_at", "event_score",
        "category_id", "category")


def category_monthly_activity(spark: SparkSession, base_dir: str, config: ScoringConfig = cfg) -> DataFrame:
    return G.category_monthly_activity(ai_events(spark, base_dir, config), config)


def _profile(spark, base_dir, config=cfg):
    ev = ai_events(spark, base_dir, config)
    return G.category_user_profile(G.repo_category_tags(ev, config=config), U.user_scores(ev))


def category_user_profile(spark: SparkSession, base_dir: str, config: ScoringConfig = cfg) -> DataFrame:
    return _profile(spark, base_dir, config=config)


def user_primary_category(spark: SparkSession, base_dir: str, config: ScoringConfig = cfg) -> DataFrame:
    return G.user_primary_category(_profile(spark, base_dir, config=config))


def category_cooccurrence(spark: SparkSession, base_dir: str, config: ScoringConfig = cfg) -> DataFrame:
    return G.category_cooccurrence(_profile(spark, base_dir, config=config))


def category_growth(spark: SparkSession, base_dir: str, config: ScoringConfig = cfg) -> DataFrame:
    return G.category_growth(G.category_monthly_activity(ai_events(spark, base_dir, config), config))


def tier_monthly_activity(spark: SparkSession, base_dir: str, config: ScoringConfig = cfg) -> DataFrame:
    return T.tier_monthly_activity(ai_events(spark, base_dir, config))


def event_type_mix_monthly(spark: SparkSession, base_dir: str, config: ScoringConfig = cfg) -> DataFrame:
    return T.event_type_mix_monthly(ai_events(spark, base_dir, config), config=config)


def user_tier_by_month(spark: SparkSession, base_dir: str, config: ScoringConfig = cfg) -> DataFrame:
    return T.user_tier_by_month(ai_events(spark, base_dir, config), config=config)


def monthly_tier_counts(spark: SparkSession, base_dir: str, config: ScoringConfig = cfg) -> DataFrame:
    ev = ai_events(spark, base_dir, config)
    return T.monthly_tier_counts(T.user_tier_by_month(ev, config=config), U.user_monthly_scores(ev))


def tier_transitions(spark: SparkSession, base_dir: str, config: ScoringConfig = cfg) -> DataFrame:
    return T.tier_transitions(T.user_tier_by_month(ai_events(spark, base_dir, config), config=config))


def daily_active_users(spark: SparkSession, base_dir: str, config: ScoringConfig = cfg) -> DataFrame:
    return A.daily_active_users(ai_events(spark, base_dir, config))


def rolling_28d_active_users(spark: SparkSession, base_dir: str, config: ScoringConfig = cfg) -> DataFrame:
    return A.rolling_active_users(ai_events(spark, base_dir, config))


def activity_heatmap(spark: SparkSession, base_dir: str, config: ScoringConfig = cfg) -> DataFrame:
    return A.activity_heatmap(ai_events(spark, base_dir, config))


def bot_activity_share(spark: SparkSession, base_dir: str, config: ScoringConfig = cfg) -> DataFrame:
    return A.bot_activity_share(ai_events(spark, base_dir, config))


def new_users_monthly(spark: SparkSession, base_dir: str, config: ScoringConfig = cfg) -> DataFrame:
    return A.new_users_monthly(U.user_monthly_scores(ai_events(spark, base_dir, config)))


def cohort_retention(spark: SparkSession, base_dir: str, config: ScoringConfig = cfg) -> DataFrame:
    return A.cohort_retention(U.user_monthly_scores(ai_events(spark, base_dir, config)))


def approx_distinct_users_monthly(spark: SparkSession, base_dir: str, config: ScoringConfig = cfg) -> DataFrame:
    return A.approx_distinct_users_monthly(ai_events(spark, base_dir, config))


def approx_user_score_quantiles(spark: SparkSession, base_dir: str, config: ScoringConfig = cfg) -> DataFrame:
    return A.approx_user_score_quantiles(U.user_monthly_scores(ai_events(spark, base_dir, config)))


def talent_dashboard_monthly(spark: SparkSession, base_dir: str, config: ScoringConfig = cfg) -> DataFrame:
    ev = ai_events(spark, base_dir, config)
    monthly = U.user_monthly_scores(ev)
    return A.talent_dashboard_monthly(
        monthly, T.user_tier_by_month(ev, config=config),
        G.category_monthly_activity(ev, config),
        U.monthly_leaderboard(monthly), config)


# Reference SQL (DuckDB), used by the tests to check the jobs above.

def _group_values() -> str:
    rows = []
    for g in cfg.taxonomy:
        pattern = "|".join(k.replace(".", "\\.") for k in g.keywords)
        rows.append(f"({g.group_id}, '{g.name}', '{pattern}')")
    return ", ".join(rows)


_TAGS_CTE = f"""grp AS (SELECT * FROM (VALUES {_group_values()}) v(category_id, category, pattern)),
tags AS (SELECT ai.*, CAST(grp.category_id AS INTEGER) AS category_id, grp.category
         FROM ai JOIN grp ON regexp_matches(ai.repo_key, grp.pattern))"""

_UM_CTE = """um AS (SELECT username, month, sum(event_score) AS monthly_score, count(*) AS event_count,
                  count(DISTINCT repo_name) AS repo_count
           FROM ai WHERE username IS NOT NULL AND created_at IS NOT NULL GROUP BY username, month)"""

_PROFILE_CTE = """us AS (SELECT username, sum(event_score) AS total_score FROM ai
           WHERE username IS NOT NULL GROUP BY username),
prof AS (SELECT t.username, t.category_id, any_value(t.category) AS category, count(*) AS event_count,
                sum(t.event_score) AS total_score
         FROM tags t WHERE t.username IS NOT NULL GROUP BY t.username, t.category_id)"""


def _midx(col: str) -> str:
    return f"(CAST(substr({col}, 1, 4) AS INTEGER) * 12 + CAST(substr({col}, 5, 2) AS INTEGER) - 1)"


_TIER_RANK = ("CASE {c} WHEN 'ELITE' THEN 0 WHEN 'AGENTIC' THEN 1 WHEN 'BUILDER' THEN 2 "
              "WHEN 'VIBE' THEN 3 ELSE 4 END")
_TIER_NAME = ("CASE {c} WHEN 0 THEN 'ELITE' WHEN 1 THEN 'AGENTIC' WHEN 2 THEN 'BUILDER' "
              "WHEN 3 THEN 'VIBE' WHEN 4 THEN 'BASE' END")

_TBM_CTE = f"""tr AS (SELECT username, month, {_midx('month')} AS idx,
                  min({_TIER_RANK.format(c='repo_tier')}) AS r
           FROM ai WHERE username IS NOT NULL AND created_at IS NOT NULL GROUP BY username, month),
tbm AS (SELECT a.username, a.month, {_TIER_NAME.format(c='a.r')} AS month_tier,
               coalesce({_TIER_NAME.format(c='b.r')}, 'NONE') AS prev_tier,
               a.idx = min(a.idx) OVER (PARTITION BY a.username) AS is_new
        FROM tr a LEFT JOIN tr b ON a.username = b.username AND b.idx = a.idx - 1)"""

REPO_CATEGORY_TAGS_SQL = f"""WITH {AI_EVENTS_CTE}, {_TAGS_CTE}
SELECT event_id, username, event_type, repo_name, created_at, event_score, category_id, category
FROM tags"""

CATEGORY_MONTHLY_ACTIVITY_SQL = f"""WITH {AI_EVENTS_CTE}, {_TAGS_CTE}
SELECT month, category_id, any_value(category) AS category, count(*) AS event_count,
       count(DISTINCT username) AS user_count, sum(event_score) AS total_score
FROM tags WHERE created_at IS NOT NULL GROUP BY month, category_id"""

CATEGORY_USER_PROFILE_SQL = f"""WITH {AI_EVENTS_CTE}, {_TAGS_CTE}, {_PROFILE_CTE}
SELECT p.username, p.category_id, p.category, p.event_count, p.total_score,
       p.total_score / us.total_score AS share
FROM prof p JOIN us USING (username)"""

USER_PRIMARY_CATEGORY_SQL = f"""WITH {AI_EVENTS_CTE}, {_TAGS_CTE}, {_PROFILE_CTE}
SELECT username, CAST(arg_max(category_id, total_score * 1000 - category_id) AS INTEGER) AS primary_category_id,
       arg_max(category, total_score * 1000 - category_id) AS primary_category,
       max(total_score) AS primary_score, count(*) AS category_count
FROM prof GROUP BY username"""

CATEGORY_COOCCURRENCE_SQL = f"""WITH {AI_EVENTS_CTE}, {_TAGS_CTE}, {_PROFILE_CTE},
cu AS (SELECT category_id, count(*) AS n FROM prof GROUP BY category_id),
pairs AS (SELECT a.category_id AS category_a, b.category_id AS category_b, count(*) AS shared_users
          FROM prof a JOIN prof b ON a.username = b.username AND a.category_id < b.category_id
          GROUP BY 1, 2)
SELECT category_a, category_b, shared_users, ca.n AS users_a, cb.n AS users_b,
       shared_users / (ca.n + cb.n - shared_users) AS jaccard
FROM pairs JOIN cu ca ON ca.category_id = category_a JOIN cu cb ON cb.category_id = category_b"""

CATEGORY_GROWTH_SQL = f"""WITH {AI_EVENTS_CTE}, {_TAGS_CTE},
cm AS (SELECT month, category_id, count(DISTINCT username) AS user_count,
              sum(event_score) AS total_score, {_midx('month')} AS idx
       FROM tags WHERE created_at IS NOT NULL GROUP BY month, category_id)
SELECT a.month, a.category_id, a.total_score, b.total_score AS prev_score,
       a.total_score / b.total_score - 1 AS growth, a.user_count,
       a.user_count / NULLIF(b.user_count, 0) - 1 AS users_growth,
       a.total_score + coalesce(b.total_score, 0) + coalesce(c.total_score, 0) AS rolling_3m_score
FROM cm a LEFT JOIN cm b ON a.category_id = b.category_id AND b.idx = a.idx - 1
LEFT JOIN cm c ON a.category_id = c.category_id AND c.idx = a.idx - 2"""

TIER_MONTHLY_ACTIVITY_SQL = f"""WITH {AI_EVENTS_CTE}
SELECT month, repo_tier, count(*) AS event_count, count(DISTINCT username) AS user_count,
       count(DISTINCT repo_name) AS repo_count, sum(event_score) AS total_score
FROM ai WHERE created_at IS NOT NULL GROUP BY month, repo_tier"""

EVENT_TYPE_MIX_MONTHLY_SQL = f"""WITH {AI_EVENTS_CTE},
t AS (SELECT month, event_type, any_value(event_weight) AS event_weight, count(*) AS event_count,
             sum(event_score) AS total_score
      FROM ai WHERE created_at IS NOT NULL GROUP BY month, event_type)
SELECT *, event_count / sum(event_count) OVER (PARTITION BY month) AS share_of_events FROM t"""

USER_TIER_BY_MONTH_SQL = f"""WITH {AI_EVENTS_CTE}, {_TBM_CTE}
SELECT username, month, month_tier, prev_tier, is_new FROM tbm"""

MONTHLY_TIER_COUNTS_SQL = f"""WITH {AI_EVENTS_CTE}, {_TBM_CTE}, {_UM_CTE}
SELECT t.month, t.month_tier, count(*) AS user_count, count_if(t.is_new) AS new_users,
       sum(um.monthly_score) AS monthly_score
FROM tbm t JOIN um USING (username, month) GROUP BY t.month, t.month_tier"""

TIER_TRANSITIONS_SQL = f"""WITH {AI_EVENTS_CTE}, {_TBM_CTE}
SELECT month, prev_tier, month_tier, count(*) AS user_count FROM tbm
GROUP BY month, prev_tier, month_tier"""

DAILY_ACTIVE_USERS_SQL = f"""WITH {AI_EVENTS_CTE}
SELECT CAST(make_timestamp(epoch_us(created_at)) AS DATE) AS day,
       count(DISTINCT username) AS active_users, count(*) AS events,
       count(DISTINCT repo_name) AS repos, sum(event_score) AS total_score
FROM ai WHERE created_at IS NOT NULL GROUP BY 1"""

ROLLING_28D_ACTIVE_USERS_SQL = f"""WITH {AI_EVENTS_CTE},
ud AS (SELECT DISTINCT username, CAST(make_timestamp(epoch_us(created_at)) AS DATE) AS d
       FROM ai WHERE username IS NOT NULL AND created_at IS NOT NULL),
days AS (SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS day FROM ud)
SELECT day,
       (SELECT count(DISTINCT username) FROM ud WHERE d = day) AS active_1d,
       (SELECT count(DISTINCT username) FROM ud WHERE d BETWEEN day - 6 AND day) AS active_7d,
       (SELECT count(DISTINCT username) FROM ud WHERE d BETWEEN day - 27 AND day) AS active_28d
FROM days"""

ACTIVITY_HEATMAP_SQL = f"""WITH {AI_EVENTS_CTE},
h AS (SELECT isodow(make_timestamp(epoch_us(created_at))) AS weekday,
             hour(make_timestamp(epoch_us(created_at))) AS hour,
             count(*) AS events, count(DISTINCT username) AS users, sum(event_score) AS total_score
      FROM ai WHERE created_at IS NOT NULL GROUP BY 1, 2),
grid AS (SELECT w AS weekday, hh AS hour FROM range(1, 8) t(w), range(0, 24) s(hh))
SELECT CAST(g.weekday AS INTEGER) AS weekday, CAST(g.hour AS INTEGER) AS hour,
       coalesce(events, 0) AS events, coalesce(users, 0) AS users,
       coalesce(total_score, 0.0) AS total_score
FROM grid g LEFT JOIN h ON g.weekday = h.weekday AND g.hour = h.hour"""

BOT_ACTIVITY_SHARE_SQL = f"""WITH {AI_EVENTS_CTE},
b AS (SELECT *, lower(username) LIKE '%[bot]' AS is_bot FROM ai WHERE created_at IS NOT NULL)
SELECT month, count(*) AS events, count_if(is_bot) AS bot_events, sum(event_score) AS total_score,
       coalesce(sum(CASE WHEN is_bot THEN event_score END), 0.0) AS bot_score,
       coalesce(sum(CASE WHEN is_bot THEN event_score END), 0.0) / sum(event_score) AS bot_score_share,
       count(DISTINCT CASE WHEN is_bot THEN username END) AS bot_users,
       count(DISTINCT CASE WHEN NOT is_bot THEN username END) AS human_users
FROM b GROUP BY month"""

NEW_USERS_MONTHLY_SQL = f"""WITH {AI_EVENTS_CTE}, {_UM_CTE},
f AS (SELECT *, min(month) OVER (PARTITION BY username) AS first_month FROM um)
SELECT month, count(*) AS active_users, count_if(month = first_month) AS new_users,
       count_if(month <> first_month) AS returning_users,
       coalesce(sum(CASE WHEN month = first_month THEN monthly_score END), 0.0) AS new_user_score
FROM f GROUP BY month"""

COHORT_RETENTION_SQL = f"""WITH {AI_EVENTS_CTE}, {_UM_CTE},
f AS (SELECT username, min(month) OVER (PARTITION BY username) AS cohort, month FROM um),
a AS (SELECT cohort, CAST({_midx('month')} - {_midx('cohort')} AS INTEGER) AS age, count(*) AS active_users
      FROM f GROUP BY 1, 2),
s AS (SELECT cohort, count(DISTINCT username) AS cohort_size FROM f GROUP BY cohort)
SELECT a.cohort, a.age, s.cohort_size, a.active_users, a.active_users / s.cohort_size AS retention
FROM a JOIN s USING (cohort)"""

APPROX_DISTINCT_USERS_MONTHLY_EXACT_SQL = f"""WITH {AI_EVENTS_CTE}
SELECT month, count(DISTINCT username) AS exact_users, count(*) AS exact_events
FROM ai WHERE username IS NOT NULL AND created_at IS NOT NULL GROUP BY month"""

TALENT_DASHBOARD_MONTHLY_SQL = f"""WITH {AI_EVENTS_CTE}, {_TAGS_CTE}, {_UM_CTE}, {_TBM_CTE},
cm AS (SELECT month, category_id, any_value(category) AS category, sum(event_score) AS total_score
       FROM tags WHERE created_at IS NOT NULL GROUP BY month, category_id),
topc AS (SELECT month, arg_max(category, total_score * 1000 - category_id) AS top_category
         FROM cm GROUP BY month),
topu AS (SELECT month, arg_min(username, rk) AS top_user FROM (
           SELECT month, username, row_number() OVER (PARTITION BY month ORDER BY monthly_score DESC, username) AS rk
           FROM um) GROUP BY month),
base AS (SELECT um.month, count(*) AS active_users, count_if(t.is_new) AS new_users,
                CAST(sum(um.event_count) AS BIGINT) AS events, sum(um.monthly_score) AS total_score,
                count_if(t.month_tier = 'ELITE') AS elite_users
         FROM um JOIN tbm t USING (username, month) GROUP BY um.month)
SELECT base.*, topc.top_category, topu.top_user
FROM base LEFT JOIN topc USING (month) LEFT JOIN topu USING (month)"""
