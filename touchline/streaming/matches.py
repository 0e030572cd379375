"""Match streaming jobs: ingestion, the live scoreboard, league points and weather."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from touchline.analytics.results import (
    game_columns,
    is_valid_game,
    unpivot_team_results,
)
from touchline.functions.columns import select_struct_fields
from touchline.functions.times import parse_instant, to_utc_date
from touchline.matches.processed import flatten_matches, process_matches
from touchline.matches.rules import FINAL_STATUSES, MATCH_RULES
from touchline.matches.store import full_time_goals, match_date, version_order
from touchline.operators.keyed import get_earliest_per_key, get_latest_per_key
from touchline.operators.validation import check, passes_rules
from touchline.sources.schemas import FETCH_ORDER
from touchline.sources.scratch import cached
from touchline.sources.table import MicroBatch
from touchline.streaming.runner import StreamSpec, TriggerConfig, run_streams
from touchline.weather.readings import (
    SUMMARY_MEASURES,
    compute_in_play_means,
    with_kickoff,
)
from touchline.workspace import JobResult, TableSpec, Workspace, job

LANDED_MATCHES = TableSpec("live/matches", key=("id",), partition_by=("match_date",))
QUARANTINED_MATCHES = TableSpec("live/quarantined_matches")
SCOREBOARD = TableSpec.by_key_range("live/scoreboard", "id")
COUNTED_GAMES = TableSpec.by_key_range("live/counted_games", "match_id")
LEAGUE_POINTS = TableSpec.by_key_range(
    "live/league_points", "competition_id", "season_id", "team_id"
)
LIVE_WEATHER = TableSpec("live/weather", partition_by=("match_date",))

_TOTAL_COLUMNS = ("played_games", "points", "goals_for", "goals_against")


@job
def land_matches(
    workspace: Workspace, pace: TriggerConfig = TriggerConfig()
) -> JobResult:
    """Upsert each match's earliest valid FINISHED update and quarantine invalid updates.

    Updates are ordered by fetch time, so a late-arriving row replaces one that was fetched after it.
    """
    feed = workspace.input_stream("match_feed", pace.files_per_batch)
    finished = feed.filter((col("status") == "FINISHED") & passes_rules(MATCH_RULES))
    earliest = get_earliest_per_key(finished, ["id"], FETCH_ORDER).select(
        "*", match_date()
    )
    invalid = (
        check(feed, MATCH_RULES).filter(~col("is_valid")).dropDuplicates(["fetch_id"])
    )
    landed_table = workspace.table(LANDED_MATCHES)
    quarantine_table = workspace.table(QUARANTINED_MATCHES)
    counts = run_streams(
        workspace,
        pace,
        StreamSpec("landed", earliest, landed_table.upsert),
        StreamSpec("quarantined", invalid, quarantine_table.append),
    )
    return JobResult(landed_table.read(), counts)


@job
def update_scoreboard(
    workspace: Workspace, pace: TriggerConfig = TriggerConfig()
) -> JobResult:
    """Upsert the latest valid state of each match."""
    feed = workspace.input_stream("match_feed", pace.files_per_batch)
    states = feed.filter(passes_rules(MATCH_RULES)).select(
        "id",
        "fetch_id",
        "status",
        parse_instant("utc_date").alias("kickoff"),
        parse_instant("last_updated").alias("last_updated"),
        *full_time_goals(),
        struct(*version_order()).alias("version"),
    )
    latest = get_latest_per_key(states, ["id"], ["version"]).drop("version")
    scoreboard = workspace.table(SCOREBOARD)
    counts = run_streams(
        workspace, pace, StreamSpec("scoreboard", latest, scoreboard.upsert)
    )
    return JobResult(scoreboard.read(), counts)


@job
def update_league_points(
    workspace: Workspace, pace: TriggerConfig = TriggerConfig()
) -> JobResult:
    """Incrementally update each team's season totals, retracting results that were corrected.

    The stream tracks each match's latest final result. Each micro-batch adds its results and
    subtracts their previously counted versions, so only the affected teams are rewritten.
    """
    games_table = workspace.table(COUNTED_GAMES)
    points_table = workspace.table(LEAGUE_POINTS)

    def compute_updated_totals(changed_games: DataFrame) -> DataFrame:
        contributions = _compute_team_deltas(changed_games, 1)
        if games_table.exists():
            contributions = contributions.union(
                _compute_team_deltas(games_table.lookup(changed_games), -1)
            )
            contributions = contributions.union(points_table.lookup(contributions))
        return contributions.groupBy(*points_table.key).agg(
            *(F.sum(name).alias(name) for name in _TOTAL_COLUMNS)
        )

    def upsert_batch(batch_df: DataFrame, batch: MicroBatch | None) -> int:
        with cached(batch_df) as changed_games:
            # Write points first: a replay after a restart must compute them from the previous games.
            points_table.upsert(compute_updated_totals(changed_games), batch)
            return games_table.upsert(changed_games, batch)

    feed = workspace.input_stream("match_feed", pace.files_per_batch)
    final_results = feed.filter(
        col("status").isin(*FINAL_STATUSES) & passes_rules(MATCH_RULES)
    )
    latest = get_latest_per_key(
        final_results.select(*game_columns(), *FETCH_ORDER), ["match_id"], FETCH_ORDER
    )
    counts = run_streams(
        workspace, pace, StreamSpec("league_points", latest, upsert_batch)
    )
    return JobResult(points_table.read().filter(col("played_games") > 0), counts)


@job
def attach_weather(
    workspace: Workspace, pace: TriggerConfig = TriggerConfig()
) -> JobResult:
    """Append a match's mean weather conditions once both its match and weather documents arrive.

    The stream-stream join buffers whichever arrives first, pruned to the columns the means need.
    """
    matches = workspace.input_stream("match_docs", pace.files_per_batch)
    weather_docs = workspace.input_stream("weather_docs", pace.files_per_batch)
    hourly_series = select_struct_fields("hourly", "time", *SUMMARY_MEASURES).alias(
        "hourly"
    )
    joined = with_kickoff(
        weather_docs.select("match_id", "latitude", "longitude", hourly_series),
        flatten_matches(process_matches(matches)),
    )
    table = workspace.table(LIVE_WEATHER)

    def append_batch(batch_df: DataFrame, batch: MicroBatch | None) -> int:
        means = compute_in_play_means(batch_df, SUMMARY_MEASURES)
        return table.append(
            means.withColumn("match_date", to_utc_date("kickoff")), batch
        )

    counts = run_streams(
        workspace, pace, StreamSpec("weather", joined, append_batch, "append")
    )
    return JobResult(table.read(), counts)


def _compute_team_deltas(games: DataFrame, sign: int) -> DataFrame:
    """Return each game's contribution to both teams' totals, multiplied by `sign`."""
    team_results = unpivot_team_results(
        games.filter(is_valid_game() & col("season_id").isNotNull())
    )
    delta_columns = (
        (sign * col(name)).cast("bigint").alias(name) for name in _TOTAL_COLUMNS
    )
    return team_results.withColumn("played_games", lit(1)).select(
        *LEAGUE_POINTS.key, *delta_columns
    )
