"""Team ratings adjusted for opponent strength (Colley's method)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, count_if, mode, pmod, xxhash64

from touchline.analytics.results import unpivot_team_results
from touchline.operators.joins import lookup_join
from touchline.operators.linear import solve_linear_system
from touchline.sources.scratch import materialize

TEAMS_PER_BLOCK = 2_000


def compute_colley_ratings(
    results: DataFrame, block_teams: int = TEAMS_PER_BLOCK
) -> DataFrame:
    """Return each team's win-loss record and Colley rating by solving the linear system:

        (2 + games) * rating - (sum of its opponents' ratings) = 1 + (wins - losses) / 2

    Teams mostly play within their competition, so competitions make good blocks for the solver.
    A competition with more than `block_teams` teams is hash-partitioned evenly into several blocks.
    """
    head_to_head = materialize(
        unpivot_team_results(results)
        .groupBy(col("team_id").alias("node"), col("opponent_id").alias("other"))
        .agg(
            count("*").alias("games"),
            count_if(col("outcome") == "W").alias("wins"),
            count_if(col("outcome") == "L").alias("losses"),
            F.min("competition_id").alias("competition_id"),
        )
    )
    stat_columns = ("games", "wins", "losses")
    teams = materialize(
        head_to_head.groupBy("node").agg(
            *(F.sum(name).alias(name) for name in stat_columns),
            mode("competition_id", deterministic=True).alias("competition_id"),
        )
    )
    bucket = pmod(xxhash64("node"), ceil(col("count") / block_teams))
    teams_with_counts = lookup_join(
        teams, teams.groupBy("competition_id").count(), "competition_id"
    )
    equations = teams_with_counts.select(
        "node",
        (2.0 + col("games")).alias("diagonal"),
        (1 + (col("wins") - col("losses")) / 2).alias("target"),
        xxhash64("competition_id", bucket).alias("block"),
    )
    ratings = solve_linear_system(
        equations, head_to_head.selectExpr("node", "other", "-double(games) AS weight")
    )
    return teams.join(ratings, "node").select(
        col("node").alias("team_id"), *stat_columns, col("value").alias("rating")
    )
