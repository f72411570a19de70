"""Every job with a reference SQL statement returns the same rows as DuckDB on the same tables."""

from __future__ import annotations

import pytest

from talentscope.plans import archive_jobs, repositories, scoring, streams, talent, trends, users
from tests.conftest import data_dir, duck_for, duck_rows, spark_rows

CASES = {
    "scored_events": (scoring.scored_events, scoring.SCORED_EVENTS_SQL),
    "enriched_events": (scoring.enriched_events, scoring.ENRICHED_EVENTS_SQL),
    "repo_name_classification": (scoring.repo_name_classification,
                                 scoring.REPO_NAME_CLASSIFICATION_SQL),
    "keyword_hit_counts": (scoring.keyword_hit_counts, scoring.KEYWORD_HIT_COUNTS_SQL),
    "user_scores": (users.user_scores, users.USER_SCORES_SQL),
    "user_tiers": (users.user_tiers, users.USER_TIERS_SQL),
    "user_monthly_scores": (users.user_monthly_scores, users.USER_MONTHLY_SCORES_SQL),
    "monthly_leaderboard": (users.monthly_leaderboard, users.MONTHLY_LEADERBOARD_SQL),
    "user_scores_by_actor": (users.user_scores_by_actor, users.USER_SCORES_BY_ACTOR_SQL),
    "user_repo_contributions": (users.user_repo_contributions, users.USER_REPO_CONTRIBUTIONS_SQL),
    "user_score_percentiles": (users.user_score_percentiles, users.USER_SCORE_PERCENTILES_SQL),
    "rising_users": (users.rising_users, users.RISING_USERS_SQL),
    "user_active_streaks": (users.user_active_streaks, users.USER_ACTIVE_STREAKS_SQL),
    "user_sessions": (users.user_sessions, users.USER_SESSIONS_SQL),
    "repo_category_tags": (trends.repo_category_tags, trends.REPO_CATEGORY_TAGS_SQL),
    "category_monthly_activity": (trends.category_monthly_activity,
                                  trends.CATEGORY_MONTHLY_ACTIVITY_SQL),
    "category_user_profile": (trends.category_user_profile, trends.CATEGORY_USER_PROFILE_SQL),
    "user_primary_category": (trends.user_primary_category, trends.USER_PRIMARY_CATEGORY_SQL),
    "category_cooccurrence": (trends.category_cooccurrence, trends.CATEGORY_COOCCURRENCE_SQL),
    "category_growth": (trends.category_growth, trends.CATEGORY_GROWTH_SQL),
    "tier_monthly_activity": (trends.tier_monthly_activity, trends.TIER_MONTHLY_ACTIVITY_SQL),
    "event_type_mix_monthly": (trends.event_type_mix_monthly, trends.EVENT_TYPE_MIX_MONTHLY_SQL),
    "user_tier_by_month": (trends.user_tier_by_month, trends.USER_TIER_BY_MONTH_SQL),
    "monthly_tier_counts": (trends.monthly_tier_counts, trends.MONTHLY_TIER_COUNTS_SQL),
    "tier_transitions": (trends.tier_transitions, trends.TIER_TRANSITIONS_SQL),
    "daily_active_users": (trends.daily_active_users, trends.DAILY_ACTIVE_USERS_SQL),
    "rolling_28d_active_users": (trends.rolling_28d_active_users,
                                 trends.ROLLING_28D_ACTIVE_USERS_SQL),
    "activity_heatmap": (trends.activity_heatmap, trends.ACTIVITY_HEATMAP_SQL),
    "bot_activity_share": (trends.bot_activity_share, trends.BOT_ACTIVITY_SHARE_SQL),
    "new_users_monthly": (trends.new_users_monthly, trends.NEW_USERS_MONTHLY_SQL),
    "cohort_retention": (trends.cohort_retention, trends.COHORT_RETENTION_SQL),
    "repo_scores": (repositories.repo_scores, repositories.REPO_SCORES_SQL),
    "top_repos_monthly": (repositories.top_repos_monthly, repositories.TOP_REPOS_MONTHLY_SQL),
    "emerging_repos": (repositories.emerging_repos, repositories.EMERGING_REPOS_SQL),
    "repo_star_growth": (repositories.repo_star_growth, repositories.REPO_STAR_GROWTH_SQL),
    "owner_scores": (repositories.owner_scores, repositories.OWNER_SCORES_SQL),
    "org_talent_scores": (repositories.org_talent_scores, repositories.ORG_TALENT_SCORES_SQL),
    "release_cadence": (repositories.release_cadence, repositories.RELEASE_CADENCE_SQL),
    "push_commit_volume": (repositories.push_commit_volume, repositories.PUSH_COMMIT_VOLUME_SQL),
    "review_verdict_latest": (repositories.review_verdict_latest,
                              repositories.REVIEW_VERDICT_LATEST_SQL),
    "scored_events_review_filtered": (repositories.scored_events_review_filtered,
                                      repositories.SCORED_EVENTS_REVIEW_FILTERED_SQL),
    "review_queue": (repositories.review_queue, repositories.REVIEW_QUEUE_SQL),
    "merged_pull_requests": (repositories.merged_pull_requests,
                             repositories.MERGED_PULL_REQUESTS_SQL),
    "fork_root_attribution": (repositories.fork_root_attribution,
                              repositories.FORK_ROOT_ATTRIBUTION_SQL),
    "filter_review_agreement": (repositories.filter_review_agreement,
                                repositories.FILTER_REVIEW_AGREEMENT_SQL),
    "rescore_by_current_repo_name": (scoring.rescore_by_current_repo_name,
                                     repositories.RESCORE_BY_CURRENT_REPO_NAME_SQL),
    "late_arrivals": (archive_jobs.late_arrivals, archive_jobs.LATE_ARRIVALS_SQL),
    "archive_quality_by_shard": (archive_jobs.archive_quality_by_shard,
                                 archive_jobs.ARCHIVE_QUALITY_BY_SHARD_SQL),
    "actor_login_history": (archive_jobs.actor_login_history, archive_jobs.ACTOR_LOGIN_HISTORY_SQL),
    "repo_name_history": (archive_jobs.repo_name_history, archive_jobs.REPO_NAME_HISTORY_SQL),
    "dedup_archive_events": (archive_jobs.dedup_archive_events,
                             archive_jobs.DEDUP_ARCHIVE_EVENTS_SQL),
    "location_country_resolution": (talent.location_country_resolution,
                                    talent.LOCATION_COUNTRY_RESOLUTION_SQL),
    "profile_history_scd2": (talent.profile_history_scd2, talent.PROFILE_HISTORY_SCD2_SQL),
    "current_profiles_upsert": (talent.current_profiles_upsert, talent.CURRENT_PROFILES_UPSERT_SQL),
    "activity_by_location": (talent.activity_by_location, talent.ACTIVITY_BY_LOCATION_SQL),
    "country_tier_distribution": (talent.country_tier_distribution,
                                  talent.COUNTRY_TIER_DISTRIBUTION_SQL),
    "region_monthly_trend": (talent.region_monthly_trend, talent.REGION_MONTHLY_TREND_SQL),
    "top_users_by_country": (talent.top_users_by_country, talent.TOP_USERS_BY_COUNTRY_SQL),
    "company_talent_summary": (talent.company_talent_summary, talent.COMPANY_TALENT_SUMMARY_SQL),
    "user_profile_enriched": (talent.user_profile_enriched, talent.USER_PROFILE_ENRICHED_SQL),
    "hireable_talent_pool": (talent.hireable_talent_pool, talent.HIREABLE_TALENT_POOL_SQL),
    "country_category_matrix": (talent.country_category_matrix, talent.COUNTRY_CATEGORY_MATRIX_SQL),
    "talent_dashboard_monthly": (trends.talent_dashboard_monthly,
                                 trends.TALENT_DASHBOARD_MONTHLY_SQL),
    "false_positive_candidates": (scoring.false_positive_candidates,
                                  scoring.FALSE_POSITIVE_CANDIDATES_SQL),
    "keyword_first_seen": (scoring.keyword_first_seen, scoring.KEYWORD_FIRST_SEEN_SQL),
    "repo_language_mix": (repositories.repo_language_mix, repositories.REPO_LANGUAGE_MIX_SQL),
    "user_first_ai_repo": (users.user_first_ai_repo, users.USER_FIRST_AI_REPO_SQL),
    "talent_moves": (talent.talent_moves, talent.TALENT_MOVES_SQL),
    "taxonomy_change_impact": (scoring.taxonomy_change_impact, scoring.TAXONOMY_CHANGE_IMPACT_SQL),
    "missing_keyword_candidates": (scoring.missing_keyword_candidates, scoring.MISSING_KEYWORD_CANDIDATES_SQL),
    "talent_cube": (talent.talent_cube, talent.TALENT_CUBE_SQL),
    "org_member_overlap": (repositories.org_member_overlap, repositories.ORG_MEMBER_OVERLAP_SQL),
    "release_newcomers": (repositories.release_newcomers, repositories.RELEASE_NEWCOMERS_SQL),
    "star_campaigns": (repositories.star_campaigns, repositories.STAR_CAMPAIGNS_SQL),
    "talent_search": (users.talent_search, users.TALENT_SEARCH_SQL),
    "early_adopters": (users.early_adopters, users.EARLY_ADOPTERS_SQL),
    "user_similarity_topk": (users.user_similarity_topk, users.USER_SIMILARITY_TOPK_SQL),
    "ai_event_extract": (scoring.ai_event_extract, scoring.AI_EVENT_EXTRACT_SQL),
    "export_scored_events": (scoring.export_scored_events, scoring.EXPORT_SCORED_EVENTS_SQL),
    "compact_archive_shards": (archive_jobs.compact_archive_shards,
                               archive_jobs.COMPACT_ARCHIVE_SHARDS_SQL),
    "monthly_scoring_refresh": (users.monthly_scoring_refresh, users.MONTHLY_SCORING_REFRESH_SQL),
    "streaming_scored_events": (streams.streaming_scored_events,
                                streams.STREAMING_SCORED_EVENTS_SQL),
    "streaming_dedup_events": (streams.streaming_dedup_events, streams.STREAMING_DEDUP_EVENTS_SQL),
    "streaming_user_monthly_scores": (streams.streaming_user_monthly_scores,
                                      streams.STREAMING_USER_MONTHLY_SCORES_SQL),
    "streaming_hourly_category_counts": (streams.streaming_hourly_category_counts,
                                         streams.STREAMING_HOURLY_CATEGORY_COUNTS_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, scale):
    job, sql = CASES[name]
    folder = data_dir(scale)
    df = job(spark, folder)
    got = spark_rows(df)
    want = duck_rows(duck_for(folder), sql, df.columns)
    assert len(got) == len(want)
    got_set, want_set = set(got), set(want)
    missing = [r for r in want if r not in got_set][:5]
    extra = [r for r in got if r not in want_set][:5]
    assert got == want, f"missing {missing} extra {extra}"
