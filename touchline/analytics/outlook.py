"""Forecast final points and title probabilities for seasons in progress.

Expected points are exact. Title probabilities come from a Monte Carlo simulation. Each fixture is
seeded by its id, so a team can be simulated in any task and stay consistent with its opponents.
A season's teams are combined only through the maximum points total of each trial.
"""

from collections.abc import Iterable, Iterator
from datetime import datetime
from functools import reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count_if,
    expr,
    size,
    sort_array,
    spark_partition_id,
    struct,
    zeroifnull,
)

from touchline.analytics.results import (
    POINTS_BY_OUTCOME,
    game_columns,
    is_valid_game,
    unpivot_team_results,
)
from touchline.functions.columns import or_empty
from touchline.functions.times import parse_instant
from touchline.matches.rules import FINAL_STATUSES, MATCH_RULES
from touchline.matches.store import version_order
from touchline.operators.joins import lookup_join
from touchline.operators.keyed import get_latest_per_key
from touchline.operators.validation import passes_rules
from touchline.session import get_task_count
from touchline.sources.scratch import materialize

PLANNED_STATUSES = ("SCHEDULED", "TIMED")

# Keeps the standard error of each estimated probability within 0.0036.
TRIALS = 20_000

_SEASON_KEY = ["competition_id", "season_id"]
_TEAM_KEY = [*_SEASON_KEY, "team_id"]
_TRIAL_MAXIMA_SCHEMA = "competition_id long, season_id long, tops binary"


def simulate_season_outlook(feed: DataFrame, now: datetime) -> DataFrame:
    """Return `points`, `fixtures_left`, `expected_points` and `title_chance` per team for seasons
    with fixtures after `now`. Teams tied for first place share the title equally.

    A win is weighted as one plus the team's wins plus its opponent's losses in that season, and a
    draw as one plus both teams' draws. The latest valid version of each match is used.
    """
    teams = materialize(
        _aggregate_team_seasons(materialize(_build_team_matches(feed, now)))
    )
    seasons = teams.groupBy(*_SEASON_KEY).agg(
        F.max("points").alias("lead"), F.max("fixtures_left").alias("most_left")
    )
    active_teams = lookup_join(teams, seasons.filter("most_left > 0"), _SEASON_KEY)
    is_contender = col("points") + POINTS_BY_OUTCOME["W"] * col("fixtures_left") >= col(
        "lead"
    )
    chances = _estimate_title_chances(
        active_teams.filter(is_contender).select(*_TEAM_KEY, "points", "fixtures")
    )
    return (
        active_teams.select(*_TEAM_KEY, "points", "fixtures_left", "expected_points")
        .join(chances, _TEAM_KEY, "left")
        .fillna({"title_chance": 0.0})
    )


def _build_team_matches(feed: DataFrame, now: datetime) -> DataFrame:
    """Return one row per team and match, with null `outcome` and `points` for upcoming fixtures."""
    deliveries = feed.filter(passes_rules(MATCH_RULES)).select(
        *game_columns(), "status", "utc_date", struct(*version_order()).alias("version")
    )
    is_played = col("status").isin(*FINAL_STATUSES) & is_valid_game()
    is_upcoming = col("status").isin(*PLANNED_STATUSES) & (
        parse_instant("utc_date") > now
    )
    matches = (
        get_latest_per_key(deliveries, ["match_id"], ["version"])
        .dropna(subset=_SEASON_KEY)
        .filter(
            (col("home_team_id") != col("away_team_id")) & (is_played | is_upcoming)
        )
        .withColumn("is_played", is_played)
    )
    results = (
        expr(f"IF(is_played, {name}, NULL) AS {name}") for name in ("outcome", "points")
    )
    return unpivot_team_results(matches).select(
        *_TEAM_KEY, "match_id", "opponent_id", "at_home", *results
    )


def _aggregate_team_seasons(team_matches: DataFrame) -> DataFrame:
    outcome_counts = struct(
        *(count_if(col("outcome") == code).alias(code) for code in POINTS_BY_OUTCOME)
    )
    records = team_matches.groupBy(*_TEAM_KEY).agg(
        zeroifnull(F.sum("points")).alias("points"), outcome_counts.alias("own")
    )
    opponents = records.select(*_TEAM_KEY, "own").toDF(
        *_SEASON_KEY, "opponent_id", "other"
    )
    upcoming = team_matches.filter("outcome IS NULL").drop("points")
    enriched = lookup_join(
        lookup_join(upcoming, opponents, [*_SEASON_KEY, "opponent_id"]),
        records,
        _TEAM_KEY,
    )
    total_weight = "(3 + own.W + own.D + own.L + other.W + other.D + other.L)"
    fixture = expr(
        f"struct(match_id, at_home, (1 + own.W + other.L) / {total_weight} AS win,"
        f" (1 + own.D + other.D) / {total_weight} AS draw)"
    )
    schedules = enriched.groupBy(*_TEAM_KEY).agg(
        sort_array(collect_list(fixture)).alias("fixtures")
    )
    expected_points = aggregate(
        "fixtures",
        col("points").cast("double"),
        lambda acc, game: acc
        + POINTS_BY_OUTCOME["W"] * game["win"]
        + POINTS_BY_OUTCOME["D"] * game["draw"],
    )
    return (
        records.join(schedules, _TEAM_KEY, "left")
        .withColumn("fixtures", or_empty("fixtures"))
        .withColumn("fixtures_left", size("fixtures").cast("long"))
        .withColumn("expected_points", expected_points)
    )


def _estimate_title_chances(contenders: DataFrame) -> DataFrame:
    num_partitions = get_task_count(contenders.sparkSession)
    partitioned = contenders.repartitionByRange(
        num_partitions, *_TEAM_KEY
    ).sortWithinPartitions(*_TEAM_KEY)
    ordered = materialize(partitioned.withColumn("part", spark_partition_id()))
    maxima = (
        ordered.mapInArrow(_compute_partition_maxima, _TRIAL_MAXIMA_SCHEMA)
        .groupBy(*_SEASON_KEY)
        .applyInArrow(_reduce_season_maxima, _TRIAL_MAXIMA_SCHEMA)
    )
    schema = "competition_id long, season_id long, team_id long, title_chance double"
    # Replicate a season's maxima once per partition holding its teams; they sort before team rows.
    replicated_maxima = lookup_join(
        ordered.select("part", *_SEASON_KEY).distinct(), maxima, _SEASON_KEY
    )
    return (
        ordered.unionByName(replicated_maxima, allowMissingColumns=True)
        .repartitionById(num_partitions, "part")
        .sortWithinPartitions(*_TEAM_KEY)
        .mapInArrow(_compute_title_shares, schema)
    )


def _simulate_final_points(team: dict) -> np.ndarray:
    """Simulate the team's final points per trial. Away teams use 1 minus the home team's sample."""
    totals = np.full(TRIALS, team["points"], np.int32)
    for fixture in team["fixtures"]:
        samples = np.random.default_rng(fixture["match_id"] % 2**64).random(TRIALS)
        samples = samples if fixture["at_home"] else 1 - samples
        draw_points = POINTS_BY_OUTCOME["D"] * (
            samples < fixture["win"] + fixture["draw"]
        )
        totals += np.where(
            samples < fixture["win"], POINTS_BY_OUTCOME["W"], draw_points
        )
    return totals


def _merge_trial_maxima(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Merge two arrays holding each trial's maximum points and the number of teams tied on it."""
    max_points = np.maximum(first[0], second[0])
    return np.stack(
        [
            max_points,
            first[1] * (first[0] == max_points) + second[1] * (second[0] == max_points),
        ]
    )


def _compute_partition_maxima(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    teams = (team for batch in batches for team in batch.to_pylist())
    for season, season_teams in groupby(teams, itemgetter(*_SEASON_KEY)):
        team_maxima = (
            np.stack([_simulate_final_points(team), np.ones(TRIALS, np.int32)])
            for team in season_teams
        )
        row = dict(
            zip(_SEASON_KEY, season),
            tops=reduce(_merge_trial_maxima, team_maxima).tobytes(),
        )
        yield pa.RecordBatch.from_pylist([row])


def _deserialize_trial_maxima(serialized: bytes) -> np.ndarray:
    return np.frombuffer(serialized, np.int32).reshape(2, TRIALS)


def _reduce_season_maxima(parts: pa.Table) -> pa.Table:
    merged = reduce(
        _merge_trial_maxima,
        (_deserialize_trial_maxima(maxima.as_py()) for maxima in parts["tops"]),
    )
    return (
        parts.select(_SEASON_KEY)
        .slice(0, 1)
        .append_column("tops", pa.array([merged.tobytes()]))
    )


def _compute_title_shares(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        chances = []
        for row in batch.to_pylist():
            if row["tops"]:
                max_points, tie_counts = _deserialize_trial_maxima(row["tops"])
            else:
                chances.append(
                    np.mean((_simulate_final_points(row) == max_points) / tie_counts)
                )
        teams = batch.select(_TEAM_KEY).filter(batch["tops"].is_null())
        yield teams.append_column("title_chance", pa.array(chances, pa.float64()))
