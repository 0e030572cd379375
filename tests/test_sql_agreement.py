"""Check that every query expressible in SQL returns the same rows as its reference statement."""

import pytest

from touchline.analytics import queries as analytics
from touchline.analytics import sql as analytics_sql
from touchline.discussions import queries as discussions
from touchline.discussions import sql as discussions_sql
from touchline.leagues import queries as leagues
from touchline.leagues import sql as leagues_sql
from touchline.matches import queries as matches
from touchline.matches import sql as matches_sql
from touchline.plans import queries as plans
from touchline.plans import sql as plans_sql
from touchline.quality import queries as quality
from touchline.quality import sql as quality_sql
from touchline.raw import queries as raw
from touchline.raw import sql as raw_sql
from touchline.serving import queries as serving
from touchline.serving import sql as serving_sql
from touchline.standings import queries as standings
from touchline.standings import sql as standings_sql
from touchline.streaming import queries as streaming
from touchline.streaming import sql as streaming_sql
from touchline.summaries import queries as summaries
from touchline.summaries import sql as summaries_sql
from touchline.weather import queries as weather
from touchline.weather import sql as weather_sql

STATEMENTS = {
    leagues.league_load: leagues_sql.LOADED_LEAGUES,
    leagues.team_load: leagues_sql.LOADED_TEAMS,
    leagues.stadium_points: leagues_sql.STADIUM_POINTS,
    leagues.stadium_geocode: leagues_sql.GEOCODED_STADIUMS,
    matches.match_ingest: matches_sql.LANDED_MATCHES,
    matches.match_corrections_merge: matches_sql.CORRECTED_MATCHES,
    matches.matches_transform: matches_sql.PROCESSED_MATCHES,
    matches.match_versions: matches_sql.MATCH_VERSIONS,
    matches.match_status_history: matches_sql.STATUS_PERIODS,
    matches.match_batch_gate: matches_sql.BATCH_METRICS,
    matches.missing_results: matches_sql.MISSING_RESULTS,
    weather.weather_worklist: weather_sql.PENDING_MATCHES,
    weather.weather_transform: weather_sql.IN_PLAY_MEANS,
    weather.weather_hourly: weather_sql.HOURLY_READINGS,
    weather.weather_means_observed: weather_sql.OBSERVED_MEANS,
    weather.weather_conditions: weather_sql.MATCH_CONDITIONS,
    weather.weather_location_check: weather_sql.LOCATION_ERRORS,
    standings.pending_standings_dates: standings_sql.PENDING_DATES,
    standings.standings_transform: standings_sql.LEAGUE_TABLES,
    standings.team_form_asof: standings_sql.FORM_BEFORE_MATCH,
    standings.position_moves: standings_sql.POSITION_MOVES,
    discussions.top_comments: discussions_sql.TOP_COMMENTS,
    discussions.thread_ingest: discussions_sql.DAILY_THREADS,
    discussions.discussions_transform: discussions_sql.PROCESSED_DISCUSSIONS,
    raw.file_inventory: raw_sql.FILE_INVENTORY,
    raw.raw_tables_register: raw_sql.RAW_TABLE_COUNTS,
    raw.raw_tables_compact: raw_sql.COMPACTED_DATES,
    raw.landed_extra_fields: raw_sql.EXTRA_FIELDS,
    raw.landed_schema_drift: raw_sql.FIELD_USAGE,
    plans.corrections_refresh: plans_sql.CORRECTED_DATES,
    quality.landed_file_errors: quality_sql.LOCATED_ERRORS,
    quality.rejected_document_errors: quality_sql.REJECTION_ERRORS,
    quality.rejection_causes: quality_sql.REJECTION_CAUSES,
    quality.table_freshness: quality_sql.LATEST_DATES,
    serving.league_front_pages: serving_sql.FRONT_PAGES,
    serving.match_documents_sync: serving_sql.MATCH_DOCUMENTS,
    serving.standings_documents_sync: serving_sql.STANDINGS_DOCUMENTS,
    serving.upcoming_matches_sync: serving_sql.TOMORROWS_FIXTURES,
    serving.summaries_sync: serving_sql.SERVED_SUMMARIES,
    serving.league_calendar: serving_sql.LEAGUE_CALENDAR,
    summaries.matchday_bundles: summaries_sql.MATCHES_BY_MATCH_DAY,
    quality.match_validate: quality_sql.MATCH_ERRORS,
    quality.league_validate: quality_sql.LEAGUE_ERRORS,
    quality.weather_validate: quality_sql.WEATHER_ERRORS,
    quality.standings_validate: quality_sql.STANDINGS_ERRORS,
    quality.thread_validate: quality_sql.THREAD_ERRORS,
    quality.rule_violation_counts: quality_sql.RULE_VIOLATIONS,
    quality.score_reconcile: quality_sql.SCORE_DISCREPANCIES,
    quality.standings_audit: quality_sql.AUDITED_STANDINGS,
    quality.match_coverage: quality_sql.MATCH_COVERAGE,
    quality.recent_pass_rates: quality_sql.RECENT_PASS_RATES,
    quality.daily_record_counts: quality_sql.DAILY_COUNTS,
    quality.cumulative_record_counts: quality_sql.CUMULATIVE_COUNTS,
    quality.quality_report: quality_sql.REPORT_FIGURES,
    analytics.league_table_rebuild: analytics_sql.REBUILT_TABLES,
    analytics.team_rolling_form: analytics_sql.ROLLING_FORM,
    analytics.weather_goal_effects: analytics_sql.GOAL_EFFECTS,
    analytics.fan_reaction_by_result: analytics_sql.COMMENT_VOLUME_BY_RESULT,
    analytics.approx_frequent_terms: analytics_sql.FREQUENT_TERMS,
    streaming.stream_match_landing: streaming_sql.FIRST_FINISHED_UPDATES,
    streaming.stream_live_scores: streaming_sql.SCOREBOARD,
    streaming.stream_league_points: streaming_sql.LEAGUE_POINTS,
    streaming.stream_match_weather: streaming_sql.MATCHES_WITH_WEATHER,
    streaming.stream_comment_rate: streaming_sql.COMMENT_RATES,
    streaming.stream_thread_documents: streaming_sql.THREAD_DOCUMENTS,
}

FREE_TEXT = {
    matches.match_batch_gate: ["summary"],
    weather.weather_conditions: ["icon", "description"],
    quality.quality_report: ["message"],
    quality.landed_file_errors: ["message"],
    quality.rejected_document_errors: ["message"],
}


@pytest.mark.parametrize("query", STATEMENTS, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(dataset, query):
    dataset.assert_agrees(query, STATEMENTS[query], FREE_TEXT.get(query, ()))
