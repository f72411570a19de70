"""Jobs that select, score, extract and export AI events.

Each job takes ``(spark, base_dir)``, where ``base_dir`` holds the input tables, and
returns a DataFrame.  Jobs that score take a ``config`` with other months, keywords or tiers.  Jobs that write tables take an optional output folder; without one
they write under the session's shared checkpoint folder and return the table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from talentscope.config import DEFAULT_CONFIG as cfg
from talentscope.config import ScoringConfig
from talentscope.operators import classification as C
from talentscope.operators import scoring as S
from talentscope.operators.reviews import review_verdict_latest
from talentscope.plans.common import ai_events, archive, table
from talentscope.session import scratch_path
from talentscope.sources import sinks
from talentscope.sources.archive import ARCHIVE_COLUMNS, scan_monthly_archive


def scored_events(spark: SparkSession, base_dir: str, config: ScoringConfig = cfg) -> DataFrame:
    """Every AI event of the configured months with its score, ordered by event time."""
    return S.scored_events(archive(spark, base_dir), config=config)


def enriched_events(spark: SparkSession, base_dir: str, config: ScoringConfig = cfg) -> DataFrame:
    """AI events with ids and intermediate scoring columns, unsorted."""
    return ai_events(spark, base_dir, config)


def ai_event_extract(spark: SparkSession, base_dir: str, out_dir: str | None = None, config: ScoringConfig = cfg) -> DataFrame:
    """The complete raw rows of AI events, written as a shard-partitioned archive subset."""
    out = out_dir or scratch_path(spark, "ai_event_extract")
    sinks.write_sharded(S.filter_ai_events(archive(spark, base_dir), config=config), out)
    return scan_monthly_archive(spark, out).select(*ARCHIVE_COLUMNS)


def export_scored_events(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                         fmt: str = "parquet", config: ScoringConfig = cfg) -> DataFrame:
    """Scored events written as a shard-partitioned table; reruns replace only their shards."""
    out = out_dir or scratch_path(spark, "export_scored_events")
    sinks.export_scored_events(ai_events(spark, base_dir, config), out, fmt)
    reader = spark.read.schema(
        "username string, event_type string, repo_name string, created_at timestamp, "
        "event_score double, shard string")
    df = reader.parquet(out) if fmt == "parquet" else reader.option("header", True).csv(out)
    return df.select("username", "event_type", "repo_name", "created_at", "event_score", "shard")


def repo_name_classification(spark: SparkSession, base_dir: str, config: ScoringConfig = cfg) -> DataFrame:
    """Every distinct repository name classified once: kept, tier, multiplier, keywords."""
    return C.repo_name_classification(archive(spark, base_dir), config=config)


def keyword_hit_counts(spark: SparkSession, base_dir: str, config: ScoringConfig = cfg) -> DataFrame:
    """Events, repositories, users and score admitted by each keyword."""
    return C.keyword_hit_counts(ai_events(spark, base_dir, config), config=config)


def false_positive_candidates(spark: SparkSession, base_dir: str, config: ScoringConfig = cfg) -> DataFrame:
    """Kept names whose every keyword hit is embedded in a longer word."""
    return C.false_positive_candidates(ai_events(spark, base_dir, config), config=config)


def rescore_by_current_repo_name(spark: SparkSession, base_dir: str, config: ScoringConfig = cfg) -> DataFrame:
    """AI events scored under each repository's current name."""
    raw = S.filter_month_range(archive(spark, base_dir), config.month_start, config.month_end)
    return C.rescore_by_current_name(raw, table(spark, base_dir, "repos"), config=config)


#: Spellings the filter misses, and two keywords that mostly match other projects.
PROPOSED = cfg.changed(remove=("mochi", "phoenix"), add=(
    ("transformerlens", 4, "ELITE"), ("llama_index", 2, "BUILDER"), ("open_webui", 12, "VIBE"), ("trulens", 10, None)))


def taxonomy_change_impact(spark: SparkSession, base_dir: str, base: ScoringConfig = cfg, revised: ScoringConfig = PROPOSED,
                           months: tuple[str, str] = ("202101", "202605")) -> DataFrame:
    """Repository names that changed keywords or tiers would admit, drop or re-tier."""
    return C.taxonomy_change_impact(archive(spark, base_dir), base, revised, months)


def missing_keyword_candidates(spark: SparkSession, base_dir: str, config: ScoringConfig = cfg) -> DataFrame:
    """Words of dropped repository names that draw AI users."""
    return C.missing_keyword_candidates(archive(spark, base_dir), review_verdict_latest(table(spark, base_dir, "repo_reviews")), config=config)


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB, tables registered as views under their names).  It states the
# same rules independently of the Spark plan, with plain keyword alternations, and is used
# by the tests to check the jobs above.
# ---------------------------------------------------------------------------------------

def _alternation(words) -> str:
    return "|".join(w.replace(".", "\\.") for w in words)


def _weight_case(column: str) -> str:
    whens = " ".join(f"WHEN '{t}' THEN {w}" for t, w in cfg.weights)
    return f"CASE {column} {whens} ELSE {cfg.default_weight} END"


def _tier_case(key: str, cfg: ScoringConfig = cfg) -> str:
    whens = " ".join(f"WHEN regexp_matches({key}, '{_alternation(t.keywords)}') THEN '{t.name}'"
                     for t in cfg.tiers)
    return f"CASE {whens} ELSE '{cfg.base_tier}' END"


def _multiplier_case(tier: str, cfg: ScoringConfig = cfg) -> str:
    whens = " ".join(f"WHEN '{t.name}' THEN {t.multiplier}" for t in cfg.tiers)
    return f"CAST(CASE {tier} {whens} ELSE {cfg.base_multiplier} END AS DOUBLE)"


def _keyword_filter(key: str, cfg: ScoringConfig = cfg) -> str:
    return f"regexp_matches({key}, '{_alternation(cfg.all_keywords())}')"


# UTC yyyyMM of a TIMESTAMPTZ column, independent of the DuckDB session time zone.
def _utc_month(col: str) -> str:
    return f"strftime(make_timestamp(epoch_us({col})), '%Y%m')"


def _ai_cte(extra: str = "") -> str:
    """The enriched AI events as a CTE named ``ai`` (``extra``: more raw select items)."""
    return f"""ai AS (
  SELECT *, {_multiplier_case('repo_tier')} AS repo_multiplier,
         event_weight * {_multiplier_case('repo_tier')} AS event_score
  FROM (
    SELECT event_id, actor.login AS username, "type" AS event_type, repo.name AS repo_name,
           created_at, shard, {_utc_month('created_at')} AS month,
           actor.id AS actor_id, repo.id AS repo_id, lower(repo.name) AS repo_key,
           CAST({_weight_case('"type"')} AS INTEGER) AS event_weight,
           {_tier_case('lower(repo.name)')} AS repo_tier{extra}
    FROM archive_events
    WHERE shard BETWEEN '202101' AND '202603' AND {_keyword_filter('lower(repo.name)')}
  ) t
)"""


AI_EVENTS_CTE = _ai_cte()
AI_EVENTS_RAW_CTE = _ai_cte(", org.id AS org_id, org.login AS org_login, payload")

ENRICHED_EVENTS_SQL = f"""WITH {AI_EVENTS_CTE}
SELECT event_id, username, event_type, repo_name, created_at, shard, month, actor_id, repo_id,
       repo_key, event_weight, repo_tier, repo_multiplier, event_score FROM ai"""

SCORED_EVENTS_SQL = f"""WITH {AI_EVENTS_CTE}
SELECT username, event_type, repo_name, created_at, event_score FROM ai
ORDER BY created_at ASC NULLS FIRST"""


def _keyword_values() -> str:
    groups, tiers = cfg.keyword_groups(), cfg.tier_keywords()
    return ", ".join(f"('{k}', {groups[k]}, {str(k in tiers).lower()})" for k in cfg.all_keywords())


def _keyword_list() -> str:
    return "[" + ", ".join(f"'{k}'" for k in cfg.all_keywords()) + "]"


REPO_NAME_CLASSIFICATION_SQL = f"""
SELECT repo_name, repo_key, {_keyword_filter('repo_key')} AS is_ai,
       {_tier_case('repo_key')} AS repo_tier, {_multiplier_case(_tier_case('repo_key'))} AS repo_multiplier,
       list_sort(list_filter({_keyword_list()}, lambda k: contains(repo_key, k))) AS matched_keywords,
       event_count
FROM (SELECT repo.name AS repo_name, lower(repo.name) AS repo_key, count(*) AS event_count
      FROM archive_events WHERE repo.name IS NOT NULL GROUP BY repo.name) t"""

KEYWORD_HIT_COUNTS_SQL = f"""WITH {AI_EVENTS_CTE},
kw AS (SELECT * FROM (VALUES {_keyword_values()}) v(keyword, group_id, is_tier_keyword)),
hits AS (SELECT kw.keyword, count(*) AS event_count, count(DISTINCT ai.repo_name) AS repo_count,
                count(DISTINCT ai.username) AS user_count, sum(ai.event_score) AS total_score
         FROM ai JOIN kw ON contains(ai.repo_key, kw.keyword) GROUP BY kw.keyword)
SELECT kw.keyword, CAST(kw.group_id AS INTEGER) AS group_id, kw.is_tier_keyword,
       CAST(coalesce(event_count, 0) AS BIGINT) AS event_count,
       CAST(coalesce(repo_count, 0) AS BIGINT) AS repo_count,
       CAST(coalesce(user_count, 0) AS BIGINT) AS user_count,
       coalesce(total_score, 0.0) AS total_score
FROM kw LEFT JOIN hits USING (keyword)"""

def _all_keywords():
    return cfg.all_keywords()


FALSE_POSITIVE_CANDIDATES_SQL = f"""WITH {AI_EVENTS_CTE},
n AS (SELECT repo_name, repo_key, count(*) AS event_count, sum(event_score) AS total_score
      FROM ai GROUP BY repo_name, repo_key)
SELECT repo_name, list_sort(list_filter({_keyword_list()}, lambda k: contains(repo_key, k))) AS matched_keywords,
       event_count, total_score
FROM n WHERE NOT regexp_matches(repo_key, '(^|[^a-z0-9])({_alternation(sorted(_all_keywords(), key=lambda k: (-len(k), k)))})($|[^a-z0-9])')"""


def keyword_first_seen(spark: SparkSession, base_dir: str, config: ScoringConfig = cfg) -> DataFrame:
    """First month each taxonomy keyword admitted AI activity, to date emerging technology."""
    return C.keyword_first_seen(ai_events(spark, base_dir, config), config=config)


KEYWORD_FIRST_SEEN_SQL = f"""WITH {AI_EVENTS_CTE},
kw AS (SELECT unnest({_keyword_list()}) AS keyword),
h AS (SELECT kw.keyword, ai.month, ai.repo_name, ai.event_score FROM ai
      JOIN kw ON contains(ai.repo_key, kw.keyword) WHERE ai.created_at IS NOT NULL),
f AS (SELECT keyword, min(month) AS first_month FROM h GROUP BY keyword)
SELECT h.keyword, f.first_month, count(*) AS first_month_events,
       count(DISTINCT h.repo_name) AS first_month_repos, sum(h.event_score) AS first_month_score
FROM h JOIN f ON h.keyword = f.keyword AND h.month = f.first_month GROUP BY h.keyword, f.first_month"""

AI_EVENT_EXTRACT_SQL = f"""
SELECT * FROM archive_events
WHERE shard BETWEEN '202101' AND '202603' AND {_keyword_filter('lower(repo.name)')}"""

EXPORT_SCORED_EVENTS_SQL = f"""WITH {AI_EVENTS_CTE}
SELECT username, event_type, repo_name, created_at, event_score, shard FROM ai"""


def _change_case(config: ScoringConfig) -> str:
    return f"CASE WHEN {_keyword_filter('lower(repo_name)', config)} THEN {_tier_case('lower(repo_name)', config)} ELSE 'NONE' END"


TAXONOMY_CHANGE_IMPACT_SQL = f"""
WITH n AS (SELECT repo.name AS repo_name, count(*) AS event_count, count(DISTINCT actor.login) AS user_count,
                  sum({_weight_case('"type"')}) AS weight
           FROM archive_events WHERE shard BETWEEN '202101' AND '202605' AND repo.name IS NOT NULL GROUP BY 1),
t AS (SELECT *, {_change_case(cfg)} AS base_tier, {_change_case(PROPOSED)} AS revised_tier FROM n)
SELECT repo_name, base_tier, revised_tier, event_count, user_count,
       CASE WHEN base_tier = 'NONE' THEN 0.0 ELSE weight * {_multiplier_case('base_tier')} END AS base_score,
       CASE WHEN revised_tier = 'NONE' THEN 0.0 ELSE weight * {_multiplier_case('revised_tier')} END AS revised_score
FROM t WHERE base_tier <> revised_tier"""

MISSING_KEYWORD_CANDIDATES_SQL = f"""
WITH e AS (SELECT DISTINCT repo.id AS repo_id, lower(repo.name) AS key, actor.login AS login, {_keyword_filter('lower(repo.name)')} AS kept
           FROM archive_events WHERE shard BETWEEN '202101' AND '202603' AND repo.name IS NOT NULL AND actor.login IS NOT NULL
             AND NOT lower(actor.login) LIKE '%[bot]'),
fan AS (SELECT DISTINCT login FROM e WHERE kept),
d AS (SELECT *, login IN (SELECT login FROM fan) AS ai FROM e WHERE NOT kept),
w AS (SELECT *, unnest(list_distinct(regexp_extract_all(regexp_replace(key, '^[^/]*/', ''), '[a-z0-9]+'))) AS word FROM d),
v AS (SELECT repo_id, arg_max(lower(trim(verdict)), {{'t': reviewed_at, 'p': CASE lower(trim(verdict))
        WHEN 'not_ai' THEN 3 WHEN 'unsure' THEN 2 WHEN 'ai' THEN 1 ELSE 0 END}}) AS verdict FROM repo_reviews GROUP BY repo_id)
SELECT word, count(DISTINCT w.repo_id) AS repo_count, count(DISTINCT login) AS user_count,
       count(DISTINCT login) FILTER (WHERE ai) AS ai_user_count,
       count(DISTINCT login) FILTER (WHERE ai) / count(DISTINCT login)
         / nullif((SELECT count(DISTINCT login) FILTER (WHERE ai) / count(DISTINCT login) FROM d), 0) AS lift,
       count(DISTINCT w.repo_id) FILTER (WHERE verdict = 'ai') AS judged_ai,
       count(DISTINCT w.repo_id) FILTER (WHERE verdict = 'not_ai') AS judged_not_ai
FROM w LEFT JOIN v USING (repo_id) GROUP BY word"""
