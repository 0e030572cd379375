"""Thread matching query entry points that run on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from touchline.discussions.records import DISCUSSION_STORE
from touchline.discussions.threads import get_latest_threads
from touchline.leagues.dimensions import TEAMS, get_latest_valid_leagues
from touchline.linking import accuracy, identities, jobs, scoring
from touchline.linking.search import find_best_matches
from touchline.matches.processed import read_matches
from touchline.workspace import Workspace

HIGH_CONFIDENCE_SCORE = 100


def team_name_clean(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every known team name with the normalized form used for title matching."""
    workspace = Workspace.scratch(spark, sf_dir)
    return identities.clean_names(workspace.input("match_feed"), workspace.read(TEAMS))


def team_identity_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster team ids transitively by cleaned name, grouping re-registered and same-name clubs."""
    workspace = Workspace.scratch(spark, sf_dir)
    return identities.cluster_team_identities(
        workspace.input("match_feed"), workspace.read(TEAMS)
    )


def title_team_similarity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score the similarity (0-100) of each stored thread's title to its two team names."""
    return scoring.stored_team_similarity(
        Workspace.scratch(spark, sf_dir).read(DISCUSSION_STORE)
    )


def competition_similarity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score the similarity (0-100) of each stored thread's title and body to its competition."""
    records = Workspace.scratch(spark, sf_dir).read(DISCUSSION_STORE)
    return scoring.stored_competition_similarity(records)


def thread_match_best(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each thread with its highest-scoring same-day match, if any scores above 75."""
    workspace = Workspace.scratch(spark, sf_dir)
    return find_best_matches(
        get_latest_threads(workspace.input("forum_threads")), read_matches(workspace)
    )


def thread_match_aliases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Like `thread_match_best`, but also matches on competition aliases."""
    workspace = Workspace.scratch(spark, sf_dir)
    threads = get_latest_threads(workspace.input("forum_threads"))
    leagues = get_latest_valid_leagues(workspace.input("league_feed"), "aliases")
    return find_best_matches(
        threads, read_matches(workspace), leagues.toDF("competition_id", "aliases")
    )


def thread_match_fast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Like `thread_match_best`, but may miss links scoring below 100 to save comparisons."""
    workspace = Workspace.scratch(spark, sf_dir)
    threads = get_latest_threads(workspace.input("forum_threads"))
    return find_best_matches(
        threads, read_matches(workspace), exact_from=HIGH_CONFIDENCE_SCORE
    )


def thread_match_accuracy(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the accuracy of `thread_match_best` on labelled threads, by score bucket."""
    workspace = Workspace.scratch(spark, sf_dir)
    labelled = get_latest_threads(workspace.input("forum_threads")).filter(
        "is_labelled"
    )
    return accuracy.compute_accuracy_by_score(
        find_best_matches(labelled, read_matches(workspace)), labelled
    )


def thread_link(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Link the latest two days of threads and return each match's selected thread and outcome."""
    return jobs.link_recent_threads(Workspace.scratch(spark, sf_dir)).rows


def thread_link_backfill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill thread links for all dates and return counts per date."""
    return jobs.link_all_threads(Workspace.scratch(spark, sf_dir)).rows
