"""Entry points that run each data quality check on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from touchline.analytics.results import read_results
from touchline.discussions.records import DISCUSSION_STORE
from touchline.leagues.dimensions import TEAMS
from touchline.matches.processed import read_matches
from touchline.quality import crosschecks, freshness, rejections, report, scans
from touchline.quality.located import screen_landed_files
from touchline.quality.screening import count_rule_violations, screen
from touchline.standings.history import get_pre_match_form
from touchline.standings.store import STANDINGS_STORE
from touchline.weather.processed import MATCH_WEATHER
from touchline.workspace import Workspace


def match_validate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate each delivered match document and return its rule violations."""
    validated = screen(Workspace.scratch(spark, sf_dir), "matches").rows
    return validated.select("fetch_id", "id", "is_valid", "errors")


def landed_file_errors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return field-level validation errors for landed match, weather and standings files."""
    return screen_landed_files(Workspace.scratch(spark, sf_dir)).rows


def rejected_document_errors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return field-level errors for rejected match, league, weather, standings and thread documents."""
    return rejections.explain_rejections(Workspace.scratch(spark, sf_dir)).rows


def rejection_causes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count rejected documents per field and rule, and those for which it is the only cause."""
    return rejections.causes(rejected_document_errors(spark, sf_dir))


def table_freshness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the three latest dates of each processed table, with their row counts and age."""
    return freshness.check_freshness(Workspace.scratch(spark, sf_dir)).rows


def league_validate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate each fetched league document and return its rule violations."""
    validated = screen(Workspace.scratch(spark, sf_dir), "leagues").rows
    return validated.select("fetch_id", "id", "is_valid", "errors")


def weather_validate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate each stored weather document and return its rule violations."""
    validated = screen(Workspace.scratch(spark, sf_dir), "weather").rows
    return validated.select("match_id", "is_valid", "errors")


def standings_validate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate each stored standings document and return its violations and invalid entry count."""
    validated = screen(Workspace.scratch(spark, sf_dir), "standings").rows
    return validated.select("file_name", "is_valid", "errors", "bad_entries")


def thread_validate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate each thread, including its top comments, and return its rule violations."""
    validated = screen(Workspace.scratch(spark, sf_dir), "threads").rows
    return validated.select("thread_id", "is_valid", "errors")


def rule_violation_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count rejected documents per record rule, to prioritize the issues to raise with a source."""
    return count_rule_violations(Workspace.scratch(spark, sf_dir))


def score_reconcile(
    spark: SparkSession, sf_dir: str, hours: float | None = None
) -> DataFrame:
    """Return stored final scores that differ from the source, optionally for the last `hours` only."""
    workspace = Workspace.scratch(spark, sf_dir)
    feed = workspace.input("match_feed")
    return crosschecks.find_score_discrepancies(
        read_matches(workspace), feed, workspace.now, hours
    )


def standings_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare published games and points with the totals computed from stored results."""
    workspace = Workspace.scratch(spark, sf_dir)
    return crosschecks.audit_standings(
        workspace.read(STANDINGS_STORE), read_results(workspace)
    )


def match_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count matches with score, team, weather, discussion and form data per competition and month."""
    workspace = Workspace.scratch(spark, sf_dir)
    matches = read_matches(workspace)
    return crosschecks.coverage(
        matches,
        workspace.read(TEAMS),
        workspace.read(MATCH_WEATHER),
        workspace.read(DISCUSSION_STORE),
        get_pre_match_form(matches, workspace.read(STANDINGS_STORE)),
    )


def recent_pass_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each table's mean score over its most recent quality scans."""
    return scans.recent_pass_rates(
        Workspace.scratch(spark, sf_dir).read(scans.SCAN_HISTORY)
    )


def quality_scan_append(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scan the four stores and return the scores added to the scan history."""
    return scans.scan_stores(Workspace.scratch(spark, sf_dir)).rows


def daily_record_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count processed matches, weather rows and discussions per day over the last 30 days."""
    return report.daily_record_counts(
        report.count_records_by_date(Workspace.scratch(spark, sf_dir))
    )


def cumulative_record_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return running totals of matches, weather rows and discussions for each of the last 30 days."""
    workspace = Workspace.scratch(spark, sf_dir)
    return report.compute_cumulative_counts(
        report.count_records_by_date(workspace), workspace.today
    )


def quality_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the metrics of the daily quality report."""
    return report.write_quality_report(Workspace.scratch(spark, sf_dir)).rows
