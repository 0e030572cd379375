"""Registry of jobs by name, and of the chains that run several jobs in sequence."""

from collections.abc import Callable
from functools import partial

from touchline.discussions.records import transform_discussions
from touchline.discussions.threads import ingest_threads
from touchline.leagues.dimensions import load_leagues, load_teams
from touchline.linking.jobs import link_all_threads, link_recent_threads
from touchline.matches.processed import transform_matches
from touchline.matches.store import ingest_matches, merge_corrections
from touchline.models import humidity, links, mood, outcome, regimes
from touchline.plans.corrections import refresh_corrections
from touchline.quality.freshness import check_freshness
from touchline.quality.located import screen_landed_files
from touchline.quality.rejections import explain_rejections
from touchline.quality.report import write_quality_report
from touchline.quality.scans import scan_stores
from touchline.quality.screening import screen
from touchline.raw import formats
from touchline.raw.catalog import register_raw_tables
from touchline.raw.compaction import compact_raw_tables
from touchline.raw.convert import convert_files
from touchline.raw.extras import keep_extra_fields
from touchline.raw.processed import transform_named_tables
from touchline.serving import documents, pages
from touchline.serving.upcoming import sync_upcoming_matches
from touchline.standings.processed import transform_standings
from touchline.standings.store import ingest_standings
from touchline.streaming import files, forum, matches
from touchline.summaries.articles import generate_articles
from touchline.summaries.prompts import prepare_prompts
from touchline.weather.processed import transform_weather
from touchline.weather.store import ingest_weather
from touchline.workspace import JobResult

JOBS: dict[str, Callable[..., JobResult]] = {
    "league_load": load_leagues,
    "team_load": load_teams,
    "match_ingest": ingest_matches,
    "match_corrections_merge": merge_corrections,
    "corrections_refresh": refresh_corrections,
    "matches_transform": transform_matches,
    "weather_ingest": ingest_weather,
    "weather_transform": transform_weather,
    "standings_ingest": ingest_standings,
    "standings_transform": transform_standings,
    "thread_ingest": ingest_threads,
    "thread_link": link_recent_threads,
    "thread_link_backfill": link_all_threads,
    "discussions_transform": transform_discussions,
    "match_convert": partial(convert_files, file_format=formats.MATCH_FILES),
    "weather_convert": partial(convert_files, file_format=formats.WEATHER_FILES),
    "standings_convert": partial(convert_files, file_format=formats.STANDINGS_FILES),
    "discussion_convert": partial(convert_files, file_format=formats.DISCUSSION_FILES),
    "raw_tables_register": register_raw_tables,
    "raw_tables_compact": compact_raw_tables,
    "landed_extra_fields": keep_extra_fields,
    "landed_file_errors": screen_landed_files,
    "raw_tables_transform": transform_named_tables,
    "match_documents_sync": documents.sync_match_documents,
    "standings_documents_sync": documents.sync_standings_documents,
    "summaries_sync": documents.sync_summaries,
    "upcoming_matches_sync": sync_upcoming_matches,
    "league_pages_sync": pages.sync_pages,
    "summary_prompts": prepare_prompts,
    "summary_generate": generate_articles,
    "match_validate": partial(screen, kind="matches"),
    "league_validate": partial(screen, kind="leagues"),
    "weather_validate": partial(screen, kind="weather"),
    "standings_validate": partial(screen, kind="standings"),
    "thread_validate": partial(screen, kind="threads"),
    "rejected_document_errors": explain_rejections,
    "quality_scan_append": scan_stores,
    "table_freshness": check_freshness,
    "quality_report": write_quality_report,
    "stream_match_landing": matches.land_matches,
    "stream_live_scores": matches.update_scoreboard,
    "stream_league_points": matches.update_league_points,
    "stream_match_weather": matches.attach_weather,
    "stream_comment_rate": forum.update_comment_rates,
    "stream_thread_documents": forum.update_thread_documents,
    "stream_file_convert": files.convert_arriving_files,
    "match_outcome_model": outcome.train_outcome_model,
    "thread_link_model": links.train_link_model,
    "comment_mood_model": mood.train_mood_model,
    "humidity_gap_fill": humidity.train_humidity_model,
    "weather_regimes": regimes.cluster_weather,
}

_RAW_STEPS = (
    "match_convert",
    "weather_convert",
    "standings_convert",
    "discussion_convert",
    "raw_tables_register",
)

CHAINS: dict[str, tuple[str, ...]] = {
    "nightly_refresh": (
        "league_load",
        "team_load",
        "match_ingest",
        "matches_transform",
        "weather_ingest",
        "weather_transform",
        "standings_ingest",
        "standings_transform",
        "thread_link",
        "discussions_transform",
        "match_documents_sync",
        "standings_documents_sync",
    ),
    "raw_refresh": (*_RAW_STEPS, "landed_extra_fields", "raw_tables_compact"),
    "landed_files_refresh": (*_RAW_STEPS, "raw_tables_transform"),
    "summary_refresh": (
        "summary_generate",
        "standings_documents_sync",
        "summaries_sync",
    ),
    "quality_check": ("quality_scan_append", "table_freshness", "quality_report"),
}
