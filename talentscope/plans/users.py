"""Per-user jobs: scores, tiers, monthly scores, leaderboards, streaks, sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentscope.config import DEFAULT_CONFIG, ScoringConfig
from talentscope.operators import categories, graph, models, search, similarity
from talentscope.operators import incremental as I
from talentscope.operators import users as U
from talentscope.operators.profiles import latest_snapshots
from talentscope.operators.people import early_adopters as early
from talentscope.plans.common import ai_events
from talentscope.plans.scoring import AI_EVENTS_CTE, AI_EVENTS_RAW_CTE
from talentscope.session import checkpoint_root, scratch_path
from talentscope.sources.archive import read_archive, read_table, table_path


def user_scores(spark: SparkSession, base_dir: str, config: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    return U.user_scores(ai_events(spark, base_dir, config))


def user_tiers(spark: SparkSession, base_dir: str, config: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    return U.user_tiers(ai_events(spark, base_dir, config), config=config)


def user_monthly_scores(spark: SparkSession, base_dir: str, config: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    return U.user_monthly_scores(ai_events(spark, base_dir, config))


def monthly_leaderboard(spark: SparkSession, base_dir: str, config: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    return U.monthly_leaderboard(U.user_monthly_scores(ai_events(spark, base_dir, config)))


def user_scores_by_actor(spark: SparkSession, base_dir: str, config: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    return U.user_scores_by_actor(ai_events(spark, base_dir, config))


def user_repo_contributions(spark: SparkSession, base_dir: str, config: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    return U.user_repo_contributions(ai_events(spark, base_dir, config))


def bot_account_detection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts that behave like bots, whatever they call themselves."""
    checkpoint_root(spark)
    latest = latest_snapshots(read_table(spark, base_dir, "profiles"))
    return models.bot_account_detection(read_archive(spark, base_dir), latest)


def early_adopters(spark: SparkSession, base_dir: str, config: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """People who tend to reach AI repositories before others do."""
    return early(U.user_repo_contributions(ai_events(spark, base_dir, config)))


def user_score_percentiles(spark: SparkSession, base_dir: str, config: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    return U.user_score_percentiles(U.user_scores(ai_events(spark, base_dir, config)))


def user_active_streaks(spark: SparkSession, base_dir: str, config: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    return U.user_active_streaks(U.user_monthly_scores(ai_events(spark, base_dir, config)))


def user_sessions(spark: SparkSession, base_dir: str, config: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    return U.user_sessions(ai_events(spark, base_dir, config))


def rising_users(spark: SparkSession, base_dir: str, config: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    return U.rising_users(U.user_monthly_scores(ai_events(spark, base_dir, config)))


def talent_search(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                  searches: tuple[str, ...] = ("vector search", "speech model", "deploy cloud edge"),
                  config: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Index what people write in AI work, and find those whose words fit each search best."""
    out = out_dir or scratch_path(spark, "talent_search")
    search.build_index(ai_events(spark, base_dir, extra={"payload": "payload"}, config=config), out)
    return search.search_people(spark, out, list(searches))


# Reference SQL (DuckDB), used by the tests to check the jobs above.

_USER_MONTHLY_CTE = """um AS (
  SELECT username, month, sum(event_score) AS monthly_score, count(*) AS event_count,
         count(DISTINCT repo_name) AS repo_count
  FROM ai WHERE username IS NOT NULL AND created_at IS NOT NULL GROUP BY username, month)"""

USER_SCORES_SQL = f"""WITH {AI_EVENTS_CTE}
SELECT username, sum(event_score) AS total_score, count(*) AS event_count,
       count(DISTINCT repo_name) AS repo_count, count(DISTINCT month) AS active_months,
       min(created_at) AS first_seen, max(created_at) AS last_seen
FROM ai WHERE username IS NOT NULL GROUP BY username"""

USER_TIERS_SQL = f"""WITH {AI_EVENTS_CTE}
SELECT username,
       CASE WHEN count_if(repo_tier = 'ELITE') > 0 THEN 'ELITE'
            WHEN count_if(repo_tier = 'AGENTIC') > 0 THEN 'AGENTIC'
            WHEN count_if(repo_tier = 'BUILDER') > 0 THEN 'BUILDER'
            WHEN count_if(repo_tier = 'VIBE') > 0 THEN 'VIBE' ELSE 'BASE' END AS user_tier,
       count_if(repo_tier = 'ELITE') AS elite_events, count_if(repo_tier = 'AGENTIC') AS agentic_events,
       count_if(repo_tier = 'BUILDER') AS builder_events, count_if(repo_tier = 'VIBE') AS vibe_events,
       count_if(repo_tier = 'BASE') AS base_events
FROM ai WHERE username IS NOT NULL GROUP BY username"""

USER_MONTHLY_SCORES_SQL = f"""WITH {AI_EVENTS_CTE}, {_USER_MONTHLY_CTE}
SELECT * FROM um"""

MONTHLY_LEADERBOARD_SQL = f"""WITH {AI_EVENTS_CTE}, {_USER_MONTHLY_CTE}
SELECT month, CAST(rank AS INTEGER) AS rank, username, monthly_score, event_count FROM (
  SELECT *, row_number() OVER (PARTITION BY month ORDER BY monthly_score DESC, username) AS rank
  FROM um) t WHERE rank <= 10"""

USER_SCORES_BY_ACTOR_SQL = f"""WITH {AI_EVENTS_CTE}
SELECT actor_id,
       max(CASE WHEN username IS NOT NULL AND created_at IS NOT NULL
                THEN {{'t': created_at, 'u': username}} END).u AS latest_login,
       count(DISTINCT username) AS logins_seen, sum(event_score) AS total_score,
       count(*) AS event_count, count(DISTINCT repo_id) AS repo_count,
       min(created_at) AS first_seen, max(created_at) AS last_seen
FROM ai WHERE actor_id IS NOT NULL GROUP BY actor_id"""

USER_REPO_CONTRIBUTIONS_SQL = f"""WITH {AI_EVENTS_CTE}
SELECT username, repo_name, count(*) AS event_count, sum(event_score) AS total_score,
       count(DISTINCT event_type) AS event_types, min(created_at) AS first_seen,
       max(created_at) AS last_seen
FROM ai WHERE username IS NOT NULL GROUP BY username, repo_name"""

EARLY_ADOPTERS_SQL = f"""WITH {AI_EVENTS_CTE},
c AS (SELECT username, repo_name, min(created_at) AS t FROM ai WHERE username IS NOT NULL AND NOT lower(username) LIKE '%[bot]'
      GROUP BY username, repo_name HAVING min(created_at) IS NOT NULL)
SELECT a.username, count(DISTINCT a.repo_name) AS repo_count, count(*) AS others, count_if(b.t > a.t) AS followers,
       count_if(b.t > a.t) / count(*) AS lead_share
FROM c a JOIN c b ON a.repo_name = b.repo_name AND a.username <> b.username GROUP BY a.username"""

USER_SCORE_PERCENTILES_SQL = f"""WITH {AI_EVENTS_CTE},
us AS (SELECT username, sum(event_score) AS total_score FROM ai
       WHERE username IS NOT NULL GROUP BY username)
SELECT username, total_score, CAST(rank() OVER (ORDER BY total_score DESC) AS BIGINT) AS score_rank,
       CASE WHEN count(*) OVER () = 1 THEN 0.0
            ELSE (rank() OVER (ORDER BY total_score DESC) - 1) / (count(*) OVER () - 1) END AS percent_rank,
       rank() OVER (ORDER BY total_score DESC) / count(*) OVER () AS top_percent
FROM us"""

RISING_USERS_SQL = f"""WITH {AI_EVENTS_CTE}, {_USER_MONTHLY_CTE},
j AS (SELECT a.username, a.month, a.monthly_score, coalesce(b.monthly_score, 0.0) AS prev_score
      FROM um a LEFT JOIN um b ON a.username = b.username
       AND strftime(CAST(strptime(a.month, '%Y%m') - INTERVAL 1 MONTH AS DATE), '%Y%m') = b.month)
SELECT month, CAST(rank AS INTEGER) AS rank, username, monthly_score, prev_score, delta FROM (
  SELECT *, monthly_score - prev_score AS delta,
         row_number() OVER (PARTITION BY month ORDER BY monthly_score - prev_score DESC, username) AS rank
  FROM j) t WHERE rank <= 20"""

USER_ACTIVE_STREAKS_SQL = f"""WITH {AI_EVENTS_CTE}, {_USER_MONTHLY_CTE},
m AS (SELECT username, month, CAST(substr(month, 1, 4) AS INTEGER) * 12 + CAST(substr(month, 5, 2) AS INTEGER) AS idx FROM um),
g AS (SELECT *, idx - row_number() OVER (PARTITION BY username ORDER BY idx) AS grp FROM m),
r AS (SELECT username, grp, count(*) AS len, min(idx) AS s_idx, min(month) AS s, max(month) AS e
      FROM g GROUP BY username, grp)
SELECT username, sum(len) AS active_months,
       arg_max(len, len * 100000 - s_idx) AS longest_streak,
       arg_max(s, len * 100000 - s_idx) AS streak_start,
       arg_max(e, len * 100000 - s_idx) AS streak_end,
       arg_max(len, e) AS current_streak
FROM r GROUP BY username"""

USER_SESSIONS_SQL = f"""WITH {AI_EVENTS_CTE},
e AS (SELECT username, repo_name, event_score, created_at FROM ai
      WHERE username IS NOT NULL AND created_at IS NOT NULL),
f AS (SELECT *, CASE WHEN epoch_us(created_at) - lag(epoch_us(created_at)) OVER w <= 1800000000
                     THEN 0 ELSE 1 END AS new_s
      FROM e WINDOW w AS (PARTITION BY username ORDER BY created_at)),
s AS (SELECT *, sum(new_s) OVER (PARTITION BY username ORDER BY created_at, new_s DESC
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_index FROM f)
SELECT username, CAST(session_index AS BIGINT) AS session_index, min(created_at) AS session_start,
       max(created_at) AS session_end, count(*) AS event_count, sum(event_score) AS total_score,
       count(DISTINCT repo_name) AS repo_count
FROM s GROUP BY username, session_index"""


def monthly_scoring_refresh(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                            shards_per_run: int = 24, config: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Incremental monthly scoring, run delivery by delivery until no shard is pending.

    Each run picks up to ``shards_per_run`` unprocessed shards in ascending order, as a
    scheduled job would after each delivery, and upserts the user-month table.
    """
    state = out_dir or scratch_path(spark, "monthly_scoring_refresh")
    path = table_path(base_dir, "archive_events")
    while I.refresh_monthly_scores(spark, path, state, max_shards=shards_per_run, config=config):
        pass
    return I.read_user_monthly(spark, state)


def contributor_rank(spark: SparkSession, base_dir: str, config: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Users ranked by PageRank in the weighted user-repository graph of AI activity."""
    return graph.contributor_rank(ai_events(spark, base_dir, config))


def repo_communities(spark: SparkSession, base_dir: str, config: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """AI repositories grouped into components linked by shared human contributors."""
    return graph.repo_communities(ai_events(spark, base_dir, config))


def user_similarity_topk(spark: SparkSession, base_dir: str, config: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each human user's ten most similar users by Jaccard of their AI repository sets."""
    return similarity.jaccard_top_k(similarity.human_repo_memberships(ai_events(spark, base_dir, config)))


def similar_users_approx(spark: SparkSession, base_dir: str, config: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """MinHash-banded neighbours for users with at least three AI repositories."""
    return similarity.minhash_neighbours(similarity.human_repo_memberships(ai_events(spark, base_dir, config)))


def user_clusters(spark: SparkSession, base_dir: str, config: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Engagement personas: k-means over each user's technology-group profile and volume."""
    ev = ai_events(spark, base_dir, config)
    scores = U.user_scores(ev)
    profile = categories.category_user_profile(categories.repo_category_tags(ev, config=config), scores)
    return models.user_personas(profile, scores, config=config)


def next_month_activity_forecast(spark: SparkSession, base_dir: str, config: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each user's forecast AI score for the month after the data ends.

    Events dated after the configured months are left out, as one would lengthen everyone's history.
    """
    monthly = U.user_monthly_scores(ai_events(spark, base_dir, config))
    return models.forecast_next_month(monthly.where(F.col("month") <= config.month_end))


def user_first_ai_repo(spark: SparkSession, base_dir: str, config: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each user's first AI repository, its tier and when they arrived."""
    return U.user_first_ai_repo(ai_events(spark, base_dir, config))


USER_FIRST_AI_REPO_SQL = f"""WITH {AI_EVENTS_CTE},
f AS (SELECT username, min({{'t': created_at, 'r': repo_name, 'tier': repo_tier, 'e': event_type,
                             'm': month}}) AS f, count(*) AS event_count
      FROM ai WHERE username IS NOT NULL AND created_at IS NOT NULL GROUP BY username)
SELECT username, f.r AS first_repo, f.tier AS first_repo_tier, f.e AS first_event_type,
       f.t AS first_seen, f.m AS first_month, event_count FROM f"""

MONTHLY_SCORING_REFRESH_SQL = USER_MONTHLY_SCORES_SQL

# All-pairs statement of the same result; only suitable for small test tables.
USER_SIMILARITY_TOPK_SQL = f"""WITH {AI_EVENTS_CTE},
m AS (SELECT DISTINCT username, repo_name FROM ai
      WHERE username IS NOT NULL AND NOT lower(username) LIKE '%[bot]'),
n AS (SELECT username, count(*) AS c FROM m GROUP BY username),
p AS (SELECT a.username, b.username AS neighbour, count(*) AS shared FROM m a
      JOIN m b ON a.repo_name = b.repo_name AND a.username <> b.username GROUP BY 1, 2),
j AS (SELECT p.*, p.shared / (na.c + nb.c - p.shared) AS jaccard FROM p
      JOIN n na ON na.username = p.username JOIN n nb ON nb.username = p.neighbour)
SELECT username, CAST(rank AS INTEGER) AS rank, neighbour, shared AS shared_repos, jaccard FROM (
  SELECT *, row_number() OVER (PARTITION BY username ORDER BY jaccard DESC, shared DESC, neighbour) AS rank
  FROM j) WHERE rank <= 10"""

TALENT_SEARCH_SQL = f"""WITH {AI_EVENTS_RAW_CTE},
bots AS (SELECT DISTINCT actor_id FROM ai WHERE lower(username) LIKE '%[bot]' AND actor_id IS NOT NULL),
e AS (SELECT DISTINCT ON (event_id) actor_id, TRY_CAST(payload AS JSON) AS p FROM ai
      WHERE actor_id IS NOT NULL AND actor_id NOT IN (SELECT actor_id FROM bots)),
t AS (SELECT actor_id, concat_ws(' ', array_to_string(json_extract_string(p, '$.commits[*].message'), ' '), p->>'$.comment.body', p->>'$.release.name',
        CASE WHEN p->>'$.action' = 'opened' THEN concat_ws(' ', p->>'$.pull_request.title', p->>'$.issue.title') END) AS text FROM e),
w AS (SELECT actor_id, unnest(regexp_extract_all(lower(nfc_normalize(text)), '[\\p{{L}}\\p{{M}}\\p{{Nd}}]+')) AS word FROM t),
f AS (SELECT actor_id, word, count(*) AS f FROM w GROUP BY 1, 2),
l AS (SELECT actor_id, sum(f) AS l FROM f GROUP BY 1),
s AS (SELECT search, unnest(string_split(search, ' ')) AS word FROM (VALUES ('vector search'), ('speech model'), ('deploy cloud edge')) v(search)),
n AS (SELECT word, count(*) AS n FROM f GROUP BY 1), m AS (SELECT count(*) AS c, avg(l) AS m FROM l),
r AS (SELECT search, actor_id, round(sum(ln(1 + (c - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * l / m)), 6) AS score
      FROM s JOIN f USING (word) JOIN n USING (word) JOIN l USING (actor_id), m GROUP BY 1, 2),
g AS (SELECT actor_id, max({{'t': created_at, 'u': username}}) FILTER (username IS NOT NULL AND created_at IS NOT NULL).u AS login FROM ai GROUP BY 1)
SELECT search, CAST(row_number() OVER (PARTITION BY search ORDER BY score DESC, actor_id) AS INTEGER) AS position, actor_id, login, score
FROM r JOIN g USING (actor_id) WHERE score > 0 QUALIFY position <= 20"""
