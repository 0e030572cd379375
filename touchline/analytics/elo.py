"""Elo ratings per competition and team.

Each update depends on earlier results, so a competition is processed in order. Its results are
split into consecutive slices of bounded size; most competitions fit in one. Pass n processes the
n-th slice of every competition in parallel, starting from the previous pass's final ratings.
"""

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    floor,
    inline,
    lit,
    max_by,
    signum,
    size,
    struct,
)

from touchline.functions.columns import or_empty
from touchline.operators.frames import measure
from touchline.session import get_task_count
from touchline.sources.scratch import materialize

START_RATING = 1500.0
K_FACTOR = 20
SCALE = 400

ROWS_PER_PASS = 2_000_000

_SORT_COLUMNS = ("kickoff", "match_id")
_RATING_COLUMNS = ("home_before", "away_before", "home_after", "away_after")


def elo_ratings(games: DataFrame, slice_rows: int = ROWS_PER_PASS) -> DataFrame:
    """Compute both teams' Elo ratings before and after each game."""
    home_outcome = (signum(col("home_goals") - col("away_goals")) + 1) / 2
    results = games.select(
        "competition_id",
        *_SORT_COLUMNS,
        "home_team_id",
        "away_team_id",
        home_outcome.alias("actual"),
    )
    boundaries = _cuts(results, slice_rows)
    max_slice = measure(boundaries, most=F.max(size("cuts")))["most"] or 0
    boundaries = materialize(boundaries) if max_slice else boundaries.limit(0)
    crossed_boundaries = F.filter(
        or_empty("cuts"), lambda boundary: boundary <= col("kickoff")
    )
    sliced = results.join(boundaries, "competition_id", "left").withColumn(
        "slice", size(crossed_boundaries)
    )
    sliced = sliced.drop("cuts").withColumn("opening", lit(None).cast("double"))
    passes = [_replay_results(sliced.filter("slice = 0"))]
    for slice_id in range(1, max_slice + 1):
        if slice_id == 1:
            sliced = materialize(
                sliced.filter("slice > 0").sortWithinPartitions("slice")
            )
        passes[-1] = materialize(passes[-1])
        current_slice = sliced.filter(col("slice") == slice_id)
        initial_ratings = _get_final_ratings(passes[-1]).join(
            current_slice, "competition_id", "semi"
        )
        passes.append(
            _replay_results(
                current_slice.unionByName(initial_ratings, allowMissingColumns=True)
            )
        )
    rated = reduce(DataFrame.union, passes).filter(col("opening").isNull())
    return rated.select("match_id", "competition_id", *_RATING_COLUMNS)


def _cuts(results: DataFrame, slice_rows: int) -> DataFrame:
    """Compute each competition's slice boundaries: one kickoff time per `slice_rows` results.

    The window holds one row per kickoff time, not per result.
    """
    kickoff_window = Window.partitionBy("competition_id").orderBy("kickoff")
    rows_before = F.sum("count").over(kickoff_window) - col("count")
    return (
        results.groupBy("competition_id", "kickoff")
        .count()
        .withColumn("slice", floor(rows_before / slice_rows))
        .filter("slice > 0")
        .groupBy("competition_id", "slice")
        .agg(F.min("kickoff").alias("cut"))
        .groupBy("competition_id")
        .agg(collect_list("cut").alias("cuts"))
    )


def _get_final_ratings(rated: DataFrame) -> DataFrame:
    """Return each team's final rating in a pass. The rows have no kickoff, so they sort first."""
    team_ratings = (
        struct(
            col(f"{side}_team_id").alias("team_id"),
            col(f"{side}_after").alias("rating"),
        )
        for side in ("home", "away")
    )
    return (
        rated.select("competition_id", *_SORT_COLUMNS, inline(array(*team_ratings)))
        .filter(col("team_id").isNotNull())
        .groupBy("competition_id", col("team_id").alias("home_team_id"))
        .agg(max_by("rating", struct(*_SORT_COLUMNS)).alias("opening"))
    )


def _replay_results(df: DataFrame) -> DataFrame:
    """Add rating columns to result rows and to the rows that seed a team's `opening` rating."""
    rated_schema = df.withColumns(
        {name: col("opening") for name in _RATING_COLUMNS}
    ).schema
    return (
        df.repartition(get_task_count(df.sparkSession), "competition_id")
        .sortWithinPartitions("competition_id", *_SORT_COLUMNS)
        .mapInArrow(_rate, rated_schema)
    )


def _rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    input_columns = (
        "competition_id",
        "home_team_id",
        "away_team_id",
        "actual",
        "opening",
    )
    current_competition, ratings = None, {}
    for batch in batches:
        rows, rating_rows = (
            zip(*(batch[name].to_pylist() for name in input_columns)),
            [],
        )
        for competition, home, away, actual, initial_rating in rows:
            if competition != current_competition:
                current_competition, ratings = competition, {}
            before = ratings.get(home, START_RATING), ratings.get(away, START_RATING)
            if initial_rating is None:
                delta = K_FACTOR * (
                    actual - 1 / (1 + 10 ** ((before[1] - before[0]) / SCALE))
                )
                ratings[home], ratings[away] = before[0] + delta, before[1] - delta
            else:
                ratings[home] = initial_rating
            rating_rows.append((*before, ratings[home], ratings.get(away)))
        for index, name in enumerate(_RATING_COLUMNS):
            values = pa.array([row[index] for row in rating_rows], pa.float64())
            batch = batch.append_column(name, values)
        yield batch
