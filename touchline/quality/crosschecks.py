"""Cross-table reconciliation and coverage checks."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    equal_null,
    isnotnull,
    lit,
    min_by,
    struct,
    trunc,
    when,
    zeroifnull,
)

from touchline.analytics.results import unpivot_team_results
from touchline.discussions.records import threads_by_match
from touchline.functions.columns import all_of, has_elements
from touchline.functions.text import scoreline
from touchline.matches.processed import kicked_off_since
from touchline.matches.rules import FINAL_STATUSES
from touchline.operators.keyed import get_latest_per_key
from touchline.sources.schemas import FETCH_ORDER
from touchline.sources.scratch import materialize
from touchline.standings.entries import explode_overall_entries
from touchline.standings.history import TEAM_SEASON_KEY

# Sentinel stored when the source has no goal count.
UNKNOWN_GOALS = -1


def find_score_discrepancies(
    matches: DataFrame, feed: DataFrame, now: datetime, hours: float | None = None
) -> DataFrame:
    """Return stored final scores that differ from the latest record fetched from the source.

    If `hours` is set, only matches that kicked off at most that long before `now` are checked.
    """
    finished = matches.filter(
        col("status").isin(*FINAL_STATUSES)
        & (col("home_goals") != UNKNOWN_GOALS)
        & (col("away_goals") != UNKNOWN_GOALS)
    )
    source_scores = feed.select(
        col("id").alias("match_id"), *FETCH_ORDER, "score.full_time"
    )
    if hours is not None:
        finished = materialize(
            finished.filter(kicked_off_since(now - timedelta(hours=hours)))
        )
        source_scores = source_scores.join(finished, "match_id", "semi")
    return (
        finished.join(
            get_latest_per_key(source_scores, ["match_id"], FETCH_ORDER), "match_id"
        )
        .filter(col("full_time").isNotNull())
        .select(
            "match_id",
            "home_team",
            "away_team",
            scoreline("home_goals", "away_goals").alias("stored_score"),
            scoreline("full_time.home", "full_time.away").alias("source_score"),
            "kickoff",
            "competition_id",
        )
        .filter(col("stored_score") != col("source_score"))
    )


def audit_standings(documents: DataFrame, results: DataFrame) -> DataFrame:
    """Reconcile each published overall standings entry with the team's stored results to that date.

    A games mismatch suggests matches are missing from the store; a points mismatch suggests deductions.
    """
    published = explode_overall_entries(documents).select(
        *TEAM_SEASON_KEY,
        "fetch_date",
        "place",
        struct("played_games", "points").alias("entry"),
    )
    match_points = unpivot_team_results(results).select(
        *TEAM_SEASON_KEY, col("match_date").alias("fetch_date"), "points"
    )
    # Window partitions stay small because each has at most one row per date.
    cumulative_window = Window.partitionBy(*TEAM_SEASON_KEY).orderBy("fetch_date")
    verdict = (
        when(~equal_null("published_games", "stored_games"), "games_differ")
        .when(~equal_null("published_points", "stored_points"), "points_differ")
        .otherwise("agree")
    )
    return (
        published.unionByName(match_points, allowMissingColumns=True)
        .filter(col("season_id").isNotNull())
        .groupBy(*TEAM_SEASON_KEY, "fetch_date")
        .agg(
            min_by("entry", "place").alias("entry"),
            count("points").alias("games"),
            zeroifnull(F.sum("points")).alias("points"),
        )
        .withColumns(
            {name: F.sum(name).over(cumulative_window) for name in ("games", "points")}
        )
        .filter(col("entry").isNotNull())
        .select(
            "fetch_date",
            "competition_id",
            "team_id",
            col("entry.played_games").alias("published_games"),
            col("games").alias("stored_games"),
            col("entry.points").alias("published_points"),
            col("points").alias("stored_points"),
        )
        .withColumn("verdict", verdict)
    )


def coverage(
    matches: DataFrame,
    teams: DataFrame,
    weather: DataFrame,
    discussions: DataFrame,
    forms: DataFrame,
) -> DataFrame:
    """Count matches with each kind of related data, and with all kinds, per competition and month."""

    def select_with_flag(
        df: DataFrame, join_key: Column | str, flag_name: str
    ) -> DataFrame:
        return df.select(join_key, lit(True).alias(flag_name))

    with_threads = threads_by_match(discussions).filter(
        has_elements("threads.thread_id")
    )
    with_both_forms = forms.filter((col("home_form") != "") & (col("away_form") != ""))
    flag_columns = (
        "with_score",
        "with_team",
        "with_weather",
        "with_discussion",
        "with_form",
    )
    return (
        matches.dropna(subset=["match_date", "competition_id"])
        .withColumn("with_score", isnotnull("home_goals") & isnotnull("away_goals"))
        .join(
            select_with_flag(teams, col("id").alias("home_team_id"), "with_team"),
            "home_team_id",
            "left",
        )
        .join(select_with_flag(weather, "match_id", "with_weather"), "match_id", "left")
        .join(
            select_with_flag(with_threads, "match_id", "with_discussion"),
            "match_id",
            "left",
        )
        .join(
            select_with_flag(with_both_forms, "match_id", "with_form"),
            "match_id",
            "left",
        )
        .groupBy("competition_id", trunc("match_date", "month").alias("month_start"))
        .agg(
            count("*").alias("match_count"),
            *(count_if(name).alias(name) for name in flag_columns),
            count_if(all_of(*map(col, flag_columns))).alias("complete"),
        )
    )
