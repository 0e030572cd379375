"""Validation jobs that separate valid documents from invalid ones.

Each run overwrites one table in a single write. The `verdict=valid` partition holds the valid
documents unchanged, and `verdict=quarantined` holds the invalid ones with their `errors`.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode_outer,
    expr,
    isnotnull,
    lit,
    size,
    when,
)

from touchline.discussions.threads import validate_threads, get_latest_threads
from touchline.leagues.rules import LEAGUE_RULES
from touchline.matches.rules import MATCH_RULES
from touchline.operators.keyed import deduplicate_parquet_scan
from touchline.operators.validation import check
from touchline.standings.rules import INVALID_ENTRY_COUNT, STANDINGS_RULES
from touchline.standings.store import STANDINGS_STORE
from touchline.weather.rules import WEATHER_RULES
from touchline.weather.store import WEATHER_STORE
from touchline.workspace import JobResult, TableSpec, Workspace, job


def _validate_matches(workspace: Workspace) -> DataFrame:
    return check(
        deduplicate_parquet_scan(workspace.input("match_feed"), "fetch_id"), MATCH_RULES
    )


def _validate_leagues(workspace: Workspace) -> DataFrame:
    return check(workspace.input("league_feed"), LEAGUE_RULES)


def _validate_weather(workspace: Workspace) -> DataFrame:
    return check(workspace.read(WEATHER_STORE), WEATHER_RULES)


def _validate_standings(workspace: Workspace) -> DataFrame:
    validated_df = check(workspace.read(STANDINGS_STORE), STANDINGS_RULES)
    return validated_df.withColumn(
        "bad_entries", expr(f"IF(is_valid, 0, {INVALID_ENTRY_COUNT})")
    )


def threads_with_comments(workspace: Workspace) -> DataFrame:
    """Validate the latest threads and return them with their top `comments`, text blanked out."""
    threads_df = get_latest_threads(workspace.input("forum_threads"))
    # The rules only check that a comment has a body, so blank the text to avoid shuffling it.
    blanked_columns = {"body": when(isnotnull("body"), ""), "author": lit("")}
    comments_df = workspace.input("forum_comments").withColumns(blanked_columns)
    return validate_threads(threads_df, comments_df)


def _validate_threads(workspace: Workspace) -> DataFrame:
    return threads_with_comments(workspace).drop("comments")


VALIDATORS: dict[str, Callable[[Workspace], DataFrame]] = {
    "matches": _validate_matches,
    "leagues": _validate_leagues,
    "weather": _validate_weather,
    "standings": _validate_standings,
    "threads": _validate_threads,
}


def count_rule_violations(workspace: Workspace) -> DataFrame:
    """Count failing documents per `kind` and `rule`, and how many fail only that rule."""
    error_dfs = (
        validator(workspace).selectExpr(f"'{kind}' AS kind", "errors")
        for kind, validator in VALIDATORS.items()
    )
    return (
        reduce(DataFrame.union, error_dfs)
        .withColumn("rule", explode_outer("errors"))
        .filter("rule IS NOT NULL")
        .groupBy("kind", "rule")
        .agg(
            count("*").alias("documents"),
            count_if(size("errors") == 1).alias("sole_cause"),
        )
    )


def screened(kind: str) -> TableSpec:
    """Return the spec of the table that `screen` writes for a document kind."""
    return TableSpec(f"screened/{kind}", partition_by=("verdict",), gather=False)


@job
def screen(workspace: Workspace, kind: str) -> JobResult:
    """Validate all documents of a kind in `VALIDATORS`; return them with `is_valid` and `errors`."""
    verdict = when(col("is_valid"), "valid").otherwise("quarantined")
    table = workspace.table(screened(kind))
    observation = Observation()
    validated_df = VALIDATORS[kind](workspace).observe(
        observation, count_if("is_valid").alias("valid")
    )
    total_count = table.replace(
        validated_df.withColumn("verdict", verdict).drop("is_valid")
    )
    documents_df = (
        table.read().withColumn("is_valid", col("verdict") == "valid").drop("verdict")
    )
    return JobResult(
        documents_df,
        {**observation.get, "quarantined": total_count - observation.get["valid"]},
    )
