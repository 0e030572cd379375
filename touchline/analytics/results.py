"""Match results, and the league tables and rolling form derived from them."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    inline,
    lag,
    lit,
    max_by,
    regexp_count,
    row_number,
    split,
    struct,
    substring,
    when,
    zeroifnull,
)

from touchline.functions.times import parse_instant
from touchline.matches.store import MATCH_STORE, full_time_goals, match_date, team_ids
from touchline.operators.keyed import rank_descending
from touchline.operators.sequences import assign_range_slices
from touchline.standings.entries import OVERALL_STANDING_TYPE
from touchline.workspace import Workspace

POINTS_BY_OUTCOME = {"W": 3, "D": 1, "L": 0}
RANKING_COLUMNS = ("points", "goal_difference", "goals_for")
FORM_LENGTH = 5


def game_columns() -> list[Column]:
    """Return columns for a document's match, competition, season and team ids and its score."""
    return [
        col("id").alias("match_id"),
        col("competition.id").alias("competition_id"),
        col("season.id").alias("season_id"),
        *team_ids(),
        *full_time_goals(),
    ]


def is_valid_game() -> Column:
    """Check that `game_columns` have a competition, two different teams and non-negative goals."""
    return (
        col("competition_id").isNotNull()
        & (col("home_team_id") != col("away_team_id"))
        & (col("home_goals") >= 0)
        & (col("away_goals") >= 0)
    )


def results(documents: DataFrame) -> DataFrame:
    """Extract valid, finished games with a kickoff time from match documents."""
    return (
        documents.filter(col("status") == "FINISHED")
        .select(
            *game_columns(), parse_instant("utc_date").alias("kickoff"), match_date()
        )
        .filter(is_valid_game() & col("kickoff").isNotNull())
    )


def read_results(workspace: Workspace) -> DataFrame:
    """Read `results` from the match store. Every parameter named `games` expects this schema."""
    return results(workspace.read(MATCH_STORE))


def unpivot_team_results(games: DataFrame) -> DataFrame:
    """Unpivot each game to a row per team, deriving `outcome` (W, D, L) and `points` from goals."""

    def build_team_struct(side: str, opponent_side: str) -> Column:
        return struct(
            col(f"{side}_team_id").alias("team_id"),
            col(f"{opponent_side}_team_id").alias("opponent_id"),
            lit(side == "home").alias("at_home"),
            col(f"{side}_goals").alias("goals_for"),
            col(f"{opponent_side}_goals").alias("goals_against"),
        )

    def map_outcome(win: object, draw: object, loss: object) -> Column:
        scored = col("goals_for")
        conceded = col("goals_against")
        return (
            when(scored > conceded, win).when(scored == conceded, draw).otherwise(loss)
        )

    shared_columns = [
        name for name in games.columns if not name.startswith(("home_", "away_"))
    ]
    team_results = games.select(
        *shared_columns,
        inline(
            array(build_team_struct("home", "away"), build_team_struct("away", "home"))
        ),
    )
    outcome = map_outcome(*POINTS_BY_OUTCOME.keys())
    points = map_outcome(*POINTS_BY_OUTCOME.values())
    return team_results.withColumns({"outcome": outcome, "points": points})


def build_league_tables(games: DataFrame) -> DataFrame:
    """Build each season's overall, home and away tables; tied teams share a position."""
    table_key = ["competition_id", "season_id", "standing_type"]
    standing_types = array(
        lit(OVERALL_STANDING_TYPE), when(col("at_home"), "HOME").otherwise("AWAY")
    )
    outcomes = {"won": "W", "draw": "D", "lost": "L"}
    team_totals = (
        unpivot_team_results(games.filter(col("season_id").isNotNull()))
        .withColumn("standing_type", explode(standing_types))
        .groupBy(*table_key, "team_id")
        .agg(
            count("*").alias("played_games"),
            *(
                count_if(col("outcome") == code).alias(name)
                for name, code in outcomes.items()
            ),
            *(
                F.sum(name).alias(name)
                for name in ("points", "goals_for", "goals_against")
            ),
        )
        .withColumn("goal_difference", col("goals_for") - col("goals_against"))
    )
    ranked = rank_descending(team_totals, table_key, RANKING_COLUMNS, "table_position")
    metric_columns = [
        name for name in team_totals.columns if name not in (*table_key, "team_id")
    ]
    return ranked.select(*table_key, "team_id", "table_position", *metric_columns)


def compute_rolling_form(games: DataFrame, slices: int | None = None) -> DataFrame:
    """Compute each team's last five outcomes, form points and unbeaten run before each game."""
    order_by = ["kickoff", "match_id"]
    slice_window = Window.partitionBy("team_id", "slice").orderBy(*order_by)
    team_window = Window.partitionBy("team_id").orderBy("slice")
    loss_index = when(col("outcome") == "L", col("number"))

    def concat_lags(name: str, window: WindowSpec) -> Column:
        return concat_ws(
            "", *(lag(name, offset + 1).over(window) for offset in range(FORM_LENGTH))
        )

    def limit_to_preceding(window: WindowSpec) -> WindowSpec:
        return window.rowsBetween(Window.unboundedPreceding, -1)

    team_results = unpivot_team_results(games).select("team_id", *order_by, "outcome")
    numbered = (
        assign_range_slices(team_results, ["team_id"], order_by, slices)
        .withColumn("number", row_number().over(slice_window))
        .withColumn("recent", concat_lags("outcome", slice_window))
        .withColumn(
            "last_loss", F.max(loss_index).over(limit_to_preceding(slice_window))
        )
    )
    played_before = F.sum("played").over(team_window) - col("played")
    prior_loss_index = F.max(col("played_before") + col("last_loss")).over(
        limit_to_preceding(team_window)
    )
    carryover = (
        numbered.groupBy("team_id", "slice")
        .agg(
            count("*").alias("played"),
            F.max(loss_index).alias("last_loss"),
            max_by(concat("outcome", "recent"), "number").alias("ending"),
        )
        .withColumn("played_before", played_before)
        .select(
            "team_id",
            "slice",
            concat_lags("ending", team_window).alias("carried_recent"),
            (col("played_before") - zeroifnull(prior_loss_index)).alias("carried_run"),
        )
    )
    form = substring(concat("recent", "carried_recent"), 1, FORM_LENGTH)
    form_points = sum(
        points * regexp_count(form, lit(code))
        for code, points in POINTS_BY_OUTCOME.items()
    )
    unbeaten_run = col("number") - 1 + coalesce(-col("last_loss"), "carried_run")
    return numbered.join(carryover, ["team_id", "slice"]).select(
        "match_id",
        "team_id",
        "outcome",
        array_join(split(form, ""), ",").alias("form"),
        form_points.alias("form_points"),
        unbeaten_run.cast("int").alias("unbeaten_run"),
    )
