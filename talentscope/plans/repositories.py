"""Repository, owner, organization and review jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentscope.config import DEFAULT_CONFIG, ScoringConfig
from talentscope.operators import attention, models
from talentscope.operators import repos as R
from talentscope.operators import reviews as V
from talentscope.operators import scoring as S
from talentscope.operators.people import org_member_overlap as org_overlap
from talentscope.plans.common import ai_events, archive, table
from talentscope.plans.scoring import (AI_EVENTS_CTE, AI_EVENTS_RAW_CTE, _keyword_filter,
                                      _multiplier_case, _tier_case, _weight_case)
from talentscope.session import checkpoint_root


def repo_scores(spark: SparkSession, base_dir: str, config: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    return R.repo_scores(ai_events(spark, base_dir, config), config=config)


def top_repos_monthly(spark: SparkSession, base_dir: str, config: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    return R.top_repos_monthly(ai_events(spark, base_dir, config))


def emerging_repos(spark: SparkSession, base_dir: str, config: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    return R.emerging_repos(ai_events(spark, base_dir, config), config.last_months(3), config.last_months(3, before=3))


def repo_star_growth(spark: SparkSession, base_dir: str, config: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    return R.repo_star_growth(ai_events(spark, base_dir, config))


def owner_scores(spark: SparkSession, base_dir: str, config: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    return R.owner_scores(ai_events(spark, base_dir, config), config=config)


def org_talent_scores(spark: SparkSession, base_dir: str, config: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    ev = ai_events(spark, base_dir, extra={"org_id": "org.id", "org_login": "org.login"}, config=config)
    return R.org_talent_scores(ev)


def org_member_overlap(spark: SparkSession, base_dir: str, config: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Organizations whose AI repositories share human contributors."""
    return org_overlap(ai_events(spark, base_dir, extra={"org_id": "org.id", "org_login": "org.login"}, config=config))


def release_newcomers(spark: SparkSession, base_dir: str, config: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Newcomers to AI repositories in the four weeks before and after each release."""
    return attention.release_newcomers(ai_events(spark, base_dir, extra={"payload": "payload"}, config=config), config=config)


def star_campaigns(spark: SparkSession, base_dir: str, config: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """AI repositories with the number of their stars that look bought."""
    scores = R.repo_scores(ai_events(spark, base_dir, config), config)
    names = scores.select("repo_id", F.col("latest_name").alias("repo_name"))
    return attention.star_campaigns(archive(spark, base_dir), names, config=config)


def release_cadence(spark: SparkSession, base_dir: str, config: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    return R.release_cadence(ai_events(spark, base_dir, config), config.last_months(3))


def push_commit_volume(spark: SparkSession, base_dir: str, config: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    return R.push_commit_volume(ai_events(spark, base_dir, extra={"payload": "payload"}, config=config))


def merged_pull_requests(spark: SparkSession, base_dir: str, config: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    return R.merged_pull_requests(ai_events(spark, base_dir, extra={"payload": "payload"}, config=config))


def fork_root_attribution(spark: SparkSession, base_dir: str, config: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    return R.fork_root_attribution(ai_events(spark, base_dir, config), table(spark, base_dir, "repos"))


def review_verdict_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    return V.review_verdict_latest(table(spark, base_dir, "repo_reviews"))


def scored_events_review_filtered(spark: SparkSession, base_dir: str, config: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    verdicts = V.review_verdict_latest(table(spark, base_dir, "repo_reviews"))
    kept = V.drop_rejected_repos(ai_events(spark, base_dir, config), verdicts)
    return S.order_by_event_time(kept.select(*S.SCORED_COLUMNS))


def filter_review_agreement(spark: SparkSession, base_dir: str, config: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    raw = archive(spark, base_dir)
    seen = (raw.where(F.col("repo.id").isNotNull())
            .groupBy(F.col("repo.id").alias("repo_id"))
            .agg(F.max("repo.name").alias("_seen")))
    repos = table(spark, base_dir, "repos").select("repo_id", "full_name")
    names = seen.join(repos, "repo_id", "left").select(
        "repo_id", F.coalesce("full_name", "_seen").alias("name"))
    verdicts = V.review_verdict_latest(table(spark, base_dir, "repo_reviews"))
    return V.filter_review_agreement(names, verdicts, config=config)


def review_queue(spark: SparkSession, base_dir: str, config: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    return V.review_queue(R.repo_scores(ai_events(spark, base_dir, config), config=config),
                          table(spark, base_dir, "repo_reviews"))


def ai_repo_classifier(spark: SparkSession, base_dir: str, config: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Probability that each repository is about AI, learned from standing review verdicts.

    Trained on labelled repositories whose id is not a multiple of 5; those multiples are
    held out for evaluation.  Features never include the verdicts themselves.
    """
    raw = archive(spark, base_dir)
    seen = (raw.where(F.col("repo.id").isNotNull() & F.col("repo.name").isNotNull())
            .groupBy(F.col("repo.id").alias("repo_id"))
            .agg(F.collect_set("repo.name").alias("names")))
    repos = table(spark, base_dir, "repos")
    checkpoint_root(spark)
    feats = models.repo_features(repos, seen, config=config).checkpoint()  # read for training and for the result
    verdicts = V.review_verdict_latest(table(spark, base_dir, "repo_reviews"))
    labels = (verdicts.where(F.col("verdict").isin("ai", "not_ai"))
              .select("repo_id", (F.col("verdict") == "ai").cast("double").alias("label")))
    model = models.train_repo_classifier(feats, labels)
    return models.repo_ai_probability(model, feats)


# Reference SQL (DuckDB), used by the tests to check the jobs above.

_TIER_RANK = ("CASE {c} WHEN 'ELITE' THEN 0 WHEN 'AGENTIC' THEN 1 WHEN 'BUILDER' THEN 2 "
              "WHEN 'VIBE' THEN 3 ELSE 4 END")
_TIER_NAME = ("CASE {c} WHEN 0 THEN 'ELITE' WHEN 1 THEN 'AGENTIC' WHEN 2 THEN 'BUILDER' "
              "WHEN 3 THEN 'VIBE' WHEN 4 THEN 'BASE' END")

_REPO_SCORES_BODY = f"""rs AS (
  SELECT repo_id, coalesce(max(CASE WHEN created_at IS NOT NULL THEN {{'t': created_at, 'n': repo_name}} END).n,
                           max(repo_name)) AS latest_name,
         count(*) AS event_count, count(DISTINCT username) AS user_count,
         count(DISTINCT repo_name) AS names_seen, sum(event_score) AS total_score,
         min(created_at) AS first_seen, max(created_at) AS last_seen
  FROM ai GROUP BY repo_id)"""

REPO_SCORES_SQL = f"""WITH {AI_EVENTS_CTE}, {_REPO_SCORES_BODY}
SELECT repo_id, latest_name, {_tier_case('lower(latest_name)')} AS repo_tier, event_count, user_count,
       names_seen, total_score, first_seen, last_seen FROM rs"""

TOP_REPOS_MONTHLY_SQL = f"""WITH {AI_EVENTS_CTE},
m AS (SELECT month, repo_name, sum(event_score) AS total_score, count(*) AS event_count,
             count(DISTINCT username) AS user_count
      FROM ai WHERE created_at IS NOT NULL GROUP BY month, repo_name)
SELECT month, CAST(rank AS INTEGER) AS rank, repo_name, total_score, event_count, user_count FROM (
  SELECT *, row_number() OVER (PARTITION BY month ORDER BY total_score DESC, repo_name) AS rank FROM m)
WHERE rank <= 10"""

EMERGING_REPOS_SQL = f"""WITH {AI_EVENTS_CTE},
g AS (SELECT repo_name,
             coalesce(sum(CASE WHEN month BETWEEN '202510' AND '202512' THEN event_score END), 0.0) AS prior_score,
             coalesce(sum(CASE WHEN month BETWEEN '202601' AND '202603' THEN event_score END), 0.0) AS recent_score,
             count(DISTINCT CASE WHEN month BETWEEN '202601' AND '202603' THEN username END) AS recent_users
      FROM ai WHERE created_at IS NOT NULL GROUP BY repo_name)
SELECT CAST(rank AS INTEGER) AS rank, repo_name, prior_score, recent_score, growth, recent_users FROM (
  SELECT *, recent_score - prior_score AS growth,
         row_number() OVER (ORDER BY recent_score - prior_score DESC, repo_name) AS rank
  FROM g WHERE recent_score > 0) WHERE rank <= 50"""

REPO_STAR_GROWTH_SQL = f"""WITH {AI_EVENTS_CTE},
s AS (SELECT repo_name, month, count(*) AS stars, count(DISTINCT username) AS stargazers
      FROM ai WHERE event_type = 'WatchEvent' AND created_at IS NOT NULL GROUP BY repo_name, month)
SELECT *, CAST(sum(stars) OVER (PARTITION BY repo_name ORDER BY month) AS BIGINT) AS cumulative_stars FROM s"""

OWNER_SCORES_SQL = f"""WITH {AI_EVENTS_CTE}
SELECT split_part(repo_key, '/', 1) AS owner, count(DISTINCT repo_key) AS repo_count,
       count(*) AS event_count, count(DISTINCT username) AS user_count, sum(event_score) AS total_score,
       {_TIER_NAME.format(c='min(' + _TIER_RANK.format(c='repo_tier') + ')')} AS top_tier
FROM ai GROUP BY 1"""

ORG_TALENT_SCORES_SQL = f"""WITH {AI_EVENTS_RAW_CTE}
SELECT org_id, max({{'h': created_at IS NOT NULL, 't': created_at, 'l': org_login}}).l AS org_login,
       count(DISTINCT repo_id) AS repo_count, count(DISTINCT actor_id) AS user_count,
       count(*) AS event_count, count_if(lower(username) LIKE '%[bot]') AS bot_events,
       sum(event_score) AS total_score
FROM ai WHERE org_id IS NOT NULL GROUP BY org_id"""

ORG_MEMBER_OVERLAP_SQL = f"""WITH {AI_EVENTS_RAW_CTE},
bots AS (SELECT DISTINCT actor_id FROM ai WHERE lower(username) LIKE '%[bot]' AND actor_id IS NOT NULL),
m AS (SELECT DISTINCT org_id, actor_id FROM ai WHERE org_id IS NOT NULL AND actor_id IS NOT NULL
      AND coalesce(event_type NOT IN ('WatchEvent', 'ForkEvent'), true) AND actor_id NOT IN (SELECT actor_id FROM bots)),
o AS (SELECT org_id, max({{'h': created_at IS NOT NULL, 't': created_at, 'l': org_login}}).l AS login FROM ai WHERE org_id IS NOT NULL GROUP BY org_id),
n AS (SELECT org_id, count(*) AS n FROM m GROUP BY org_id),
p AS (SELECT a.org_id AS org_a, b.org_id AS org_b, count(*) AS shared FROM m a JOIN m b ON a.actor_id = b.actor_id AND a.org_id < b.org_id GROUP BY 1, 2)
SELECT org_a, org_b, oa.login AS login_a, ob.login AS login_b, na.n AS contributors_a, nb.n AS contributors_b,
       shared AS shared_contributors, shared / (na.n + nb.n - shared) AS jaccard, rank() OVER (ORDER BY shared DESC) AS position
FROM p JOIN o oa ON oa.org_id = org_a JOIN o ob ON ob.org_id = org_b JOIN n na ON na.org_id = org_a JOIN n nb ON nb.org_id = org_b"""

RELEASE_NEWCOMERS_SQL = f"""WITH {AI_EVENTS_RAW_CTE},
bots AS (SELECT DISTINCT actor_id FROM ai WHERE lower(username) LIKE '%[bot]' AND actor_id IS NOT NULL),
a AS (SELECT repo_id, actor_id, min(created_at) AS t FROM ai WHERE actor_id IS NOT NULL AND created_at IS NOT NULL
      AND actor_id NOT IN (SELECT actor_id FROM bots) GROUP BY 1, 2),
r AS (SELECT DISTINCT ON (event_id) * FROM ai WHERE event_type = 'ReleaseEvent' AND repo_id IS NOT NULL AND created_at IS NOT NULL)
SELECT event_id, r.repo_id, any_value(repo_name) AS repo_name, any_value(json_extract_string(TRY_CAST(payload AS JSON), '$.release.tag_name')) AS tag_name,
       created_at AS released_at,
       CASE WHEN created_at - INTERVAL 672 HOUR >= TIMESTAMPTZ '2021-01-01 00:00:00+00'
            THEN count_if(t < created_at AND t >= created_at - INTERVAL 672 HOUR) END AS newcomers_before,
       CASE WHEN created_at + INTERVAL 672 HOUR <= TIMESTAMPTZ '2026-04-01 00:00:00+00'
            THEN count_if(t > created_at AND t <= created_at + INTERVAL 672 HOUR) END AS newcomers_after
FROM r LEFT JOIN a ON a.repo_id = r.repo_id GROUP BY event_id, r.repo_id, created_at"""

STAR_CAMPAIGNS_SQL = f"""WITH {AI_EVENTS_CTE},
e AS (SELECT actor.id AS a, repo.id AS r, "type" AS k, epoch_us(created_at) AS t FROM archive_events WHERE shard BETWEEN '202101' AND '202603'
      AND actor.id IS NOT NULL AND repo.id IS NOT NULL AND created_at IS NOT NULL),
s AS (SELECT a, r, min(t) AS t FROM e WHERE k = 'WatchEvent' GROUP BY 1, 2),
w AS (SELECT a FROM e GROUP BY a HAVING bool_and(coalesce(k IN ('WatchEvent', 'ForkEvent'), false)) AND min(t // 86400000000) = max(t // 86400000000)),
m AS (SELECT x.a, y.a AS b, x.r FROM s x JOIN s y ON x.r = y.r AND x.a <> y.a AND abs(x.t - y.t) <= 15 * 86400000000),
p AS (SELECT a, b FROM m GROUP BY 1, 2 HAVING count(*) >= 2),
i AS (SELECT DISTINCT a, r FROM m SEMI JOIN p USING (a, b)),
n AS (SELECT repo_id, coalesce(max({{'t': created_at, 'n': repo_name}}) FILTER (created_at IS NOT NULL).n, max(repo_name)) AS repo_name
      FROM ai WHERE repo_id IS NOT NULL GROUP BY 1),
j AS (SELECT s.r, s.a IN (SELECT a FROM w) AS w, i.a IS NOT NULL AS i FROM s LEFT JOIN i ON i.a = s.a AND i.r = s.r)
SELECT repo_id, repo_name, count(*) AS stars, count_if(w) AS throwaway_stars, count_if(i) AS in_step_stars,
       count_if(w OR i) AS suspect_stars, count_if(w OR i) / count(*) AS suspect_share
FROM j JOIN n ON n.repo_id = j.r GROUP BY repo_id, repo_name"""

RELEASE_CADENCE_SQL = f"""WITH {AI_EVENTS_CTE},
r AS (SELECT DISTINCT ON (event_id) * FROM ai WHERE event_type = 'ReleaseEvent' AND created_at IS NOT NULL)
SELECT repo_name, count(*) AS release_count, min(created_at) AS first_release, max(created_at) AS last_release,
       CASE WHEN count(*) > 1 THEN (epoch_us(max(created_at)) - epoch_us(min(created_at))) / 86400e6 / (count(*) - 1) END
         AS mean_days_between,
       count_if(created_at >= TIMESTAMPTZ '2026-01-01 00:00:00+00' AND created_at < TIMESTAMPTZ '2026-04-01 00:00:00+00')
         AS releases_last_90d
FROM r GROUP BY repo_name"""

PUSH_COMMIT_VOLUME_SQL = f"""WITH {AI_EVENTS_RAW_CTE},
p AS (SELECT DISTINCT ON (event_id) * FROM ai
      WHERE event_type = 'PushEvent' AND username IS NOT NULL AND created_at IS NOT NULL)
SELECT username, month, count(*) AS pushes,
       CAST(coalesce(sum(TRY_CAST(json_extract(TRY_CAST(payload AS JSON), '$.size') AS BIGINT)), 0) AS BIGINT) AS commits,
       CAST(coalesce(sum(TRY_CAST(json_extract(TRY_CAST(payload AS JSON), '$.distinct_size') AS BIGINT)), 0) AS BIGINT) AS distinct_commits,
       count(DISTINCT repo_name) AS repo_count
FROM p GROUP BY username, month"""

REVIEW_VERDICT_LATEST_SQL = """
WITH r AS (SELECT *, lower(trim(verdict)) AS v FROM repo_reviews)
SELECT repo_id,
       max({'t': reviewed_at, 'p': CASE v WHEN 'not_ai' THEN 3 WHEN 'unsure' THEN 2 WHEN 'ai' THEN 1 ELSE 0 END, 'v': v}).v AS verdict,
       max(reviewed_at) AS reviewed_at, count(*) AS review_count, count(DISTINCT v) > 1 AS disagreement
FROM r GROUP BY repo_id"""

SCORED_EVENTS_REVIEW_FILTERED_SQL = f"""WITH {AI_EVENTS_CTE}, rv AS ({REVIEW_VERDICT_LATEST_SQL})
SELECT username, event_type, repo_name, created_at, event_score FROM ai
WHERE repo_id NOT IN (SELECT repo_id FROM rv WHERE verdict = 'not_ai') OR repo_id IS NULL
ORDER BY created_at NULLS FIRST"""

REVIEW_QUEUE_SQL = f"""WITH {AI_EVENTS_CTE}, {_REPO_SCORES_BODY},
q AS (SELECT repo_id, latest_name, {_tier_case('lower(latest_name)')} AS repo_tier, event_count, total_score
      FROM rs WHERE repo_id NOT IN (SELECT repo_id FROM repo_reviews))
SELECT repo_tier, CAST(rank AS INTEGER) AS rank, repo_id, latest_name, event_count, total_score FROM (
  SELECT *, row_number() OVER (PARTITION BY repo_tier ORDER BY event_count DESC, repo_id) AS rank FROM q)
WHERE rank <= 25"""

MERGED_PULL_REQUESTS_SQL = f"""WITH {AI_EVENTS_RAW_CTE},
p AS (SELECT DISTINCT ON (event_id) *, TRY_CAST(payload AS JSON) AS j FROM ai
      WHERE event_type = 'PullRequestEvent' AND username IS NOT NULL),
q AS (SELECT username, json_extract_string(j, '$.action') AS action,
             TRY_CAST(json_extract(j, '$.pull_request.merged') AS BOOLEAN) AS merged,
             TRY_CAST(json_extract(j, '$.pull_request.additions') AS BIGINT) AS additions,
             TRY_CAST(json_extract(j, '$.pull_request.deletions') AS BIGINT) AS deletions FROM p)
SELECT username, count(*) AS pr_events, count_if(coalesce(action = 'opened', false)) AS opened,
       count_if(coalesce(action = 'closed' AND merged, false)) AS merged,
       count_if(coalesce(action = 'closed' AND coalesce(NOT merged, true), false)) AS closed_unmerged,
       CAST(coalesce(sum(CASE WHEN action = 'closed' AND merged THEN coalesce(additions, 0) END), 0) AS BIGINT) AS additions,
       CAST(coalesce(sum(CASE WHEN action = 'closed' AND merged THEN coalesce(deletions, 0) END), 0) AS BIGINT) AS deletions
FROM q GROUP BY username"""

FORK_ROOT_ATTRIBUTION_SQL = f"""WITH RECURSIVE {AI_EVENTS_CTE},
ids AS (SELECT repo_id, parent_id, full_name FROM repos),
walk(repo_id, cur, depth) AS (
  SELECT repo_id, repo_id, 0 FROM ids
  UNION ALL
  SELECT w.repo_id, i.parent_id, w.depth + 1 FROM walk w JOIN ids i ON i.repo_id = w.cur
  WHERE i.parent_id IS NOT NULL AND i.parent_id IN (SELECT repo_id FROM ids)),
roots AS (SELECT repo_id, arg_max(cur, depth) AS root_id FROM walk GROUP BY repo_id),
e AS (SELECT ai.*, coalesce(r.root_id, ai.repo_id) AS root_id FROM ai LEFT JOIN roots r USING (repo_id))
SELECT e.root_id, any_value(i.full_name) AS root_name, count(DISTINCT e.repo_id) AS repos_in_tree,
       count(*) AS event_count, count_if(e.repo_id <> e.root_id) AS fork_events, sum(e.event_score) AS total_score
FROM e LEFT JOIN ids i ON i.repo_id = e.root_id GROUP BY e.root_id"""

FILTER_REVIEW_AGREEMENT_SQL = f"""WITH rv AS ({REVIEW_VERDICT_LATEST_SQL}),
seen AS (SELECT repo.id AS repo_id, max(repo.name) AS seen_name FROM archive_events
         WHERE repo.id IS NOT NULL GROUP BY repo.id),
n AS (SELECT s.repo_id, lower(coalesce(r.full_name, s.seen_name)) AS k, rv.verdict
      FROM seen s JOIN rv USING (repo_id) LEFT JOIN repos r USING (repo_id)
      WHERE rv.verdict IN ('ai', 'not_ai'))
SELECT {_tier_case('k')} AS repo_tier, coalesce({_keyword_filter('k')}, false) AS kept, verdict,
       count(*) AS repo_count
FROM n GROUP BY 1, 2, 3"""

RESCORE_BY_CURRENT_REPO_NAME_SQL = f"""
WITH e AS (SELECT a.event_id, a.actor.login AS username, a."type" AS event_type, a.repo.id AS repo_id,
                  a.repo.name AS original_name, coalesce(r.full_name, a.repo.name) AS current_name,
                  a.created_at
           FROM archive_events a LEFT JOIN repos r ON r.repo_id = a.repo.id
           WHERE a.shard BETWEEN '202101' AND '202603'),
k AS (SELECT *, lower(current_name) AS key FROM e)
SELECT event_id, username, event_type, repo_id, original_name, current_name, created_at,
       {_tier_case('key')} AS repo_tier,
       CAST({_weight_case('event_type')} AS DOUBLE) * {_multiplier_case(_tier_case('key'))} AS event_score
FROM k WHERE {_keyword_filter('key')}"""


def repo_language_mix(spark: SparkSession, base_dir: str, config: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Monthly AI activity by main repository language."""
    return R.repo_language_mix(ai_events(spark, base_dir, config), table(spark, base_dir, "repos"))


REPO_LANGUAGE_MIX_SQL = f"""WITH {AI_EVENTS_CTE},
m AS (SELECT ai.month, coalesce(r.language, 'UNKNOWN') AS language, count(*) AS event_count,
             count(DISTINCT ai.username) AS user_count, sum(ai.event_score) AS total_score
      FROM ai LEFT JOIN repos r ON r.repo_id = ai.repo_id
      WHERE ai.created_at IS NOT NULL GROUP BY 1, 2)
SELECT *, total_score / sum(total_score) OVER (PARTITION BY month) AS score_share FROM m"""
