"""Build match facts, aggregate them by league and date, and format them as text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    lit,
    nullif,
    struct,
    substring,
    transform,
    when,
)

from touchline.discussions.records import DISCUSSION_STORE, threads_by_match
from touchline.functions.columns import collect_sorted, has_elements, or_empty
from touchline.functions.numbers import plain_decimal
from touchline.functions.text import scoreline, text_or_default, to_ascii
from touchline.matches.processed import read_matches
from touchline.standings.history import get_pre_match_form
from touchline.standings.store import STANDINGS_STORE
from touchline.weather.processed import MATCH_WEATHER
from touchline.weather.readings import SUMMARY_MEASURES
from touchline.workspace import Workspace

EXCERPT_LENGTH = 200


def build_match_facts(workspace: Workspace) -> DataFrame:
    """Enrich every match with its weather and both teams' form, where available."""
    matches = read_matches(workspace)
    weather = workspace.read(MATCH_WEATHER).select("match_id", *SUMMARY_MEASURES)
    team_form = get_pre_match_form(matches, workspace.read(STANDINGS_STORE))
    return matches.join(weather, "match_id", "left").join(team_form, "match_id", "left")


def build_match_facts_with_threads(workspace: Workspace) -> DataFrame:
    """Return match facts and `threads` for matches with a date, `league` and discussion record."""
    return (
        build_match_facts(workspace)
        .withColumnRenamed("competition", "league")
        .dropna(subset=["match_date", "league"])
        .join(threads_by_match(workspace.read(DISCUSSION_STORE)), "match_id")
    )


def matchday_bundles(match_facts: DataFrame) -> DataFrame:
    """Return one row per date and league, with match and weather arrays sorted by match ID."""
    match = struct(
        col("match_id").alias("id"),
        "status",
        "matchday",
        "stage",
        "home_team",
        "away_team",
        "home_goals",
        "away_goals",
        or_empty("threads.thread_id").alias("thread_ids"),
        "home_form",
        "away_form",
    )
    weather = struct("temperature_2m", "precipitation", "weathercode", "windspeed_10m")
    match_with_weather = struct(match.alias("matches"), weather.alias("weather"))
    return (
        match_facts.groupBy("match_date", "league")
        .agg(collect_sorted(match_with_weather, "match_id").alias("bundle"))
        .select("match_date", "league", "bundle.matches", "bundle.weather")
    )


def heading() -> Column:
    """Format a match heading as `Home vs Away`, in ASCII."""
    return to_ascii(
        concat(text_or_default("home_team"), lit(" vs "), text_or_default("away_team"))
    )


def brief() -> Column:
    """Format a `build_match_facts` row as a short summary, omitting lines with missing data."""
    precipitation = when(col("precipitation") > 0, plain_decimal("precipitation"))
    weather = concat(
        _wrap_text("Weather: ", plain_decimal("temperature_2m"), " degrees C, "),
        text_or_default(_wrap_text("Precipitation: ", precipitation, "mm, ")),
        _wrap_text(
            "Wind: ", text_or_default(plain_decimal("windspeed_10m"), "None"), " km/h"
        ),
    )
    return concat_ws(
        "\n",
        heading(),
        _wrap_text("Final Score: ", scoreline("home_goals", "away_goals")),
        weather,
        _wrap_text("Home team form: ", nullif("home_form", lit(""))),
        _wrap_text("Away team form: ", nullif("away_form", lit(""))),
    )


def excerpt() -> Column:
    """Format `threads` as ASCII lines with truncated bodies, or null if there are no threads."""

    def truncate_body(post: Column) -> Column:
        return substring(text_or_default(post["body"]), 1, EXCERPT_LENGTH)

    def format_score(post: Column) -> Column:
        return _wrap_text(" (Score: ", text_or_default(post["score"], "None"), ")\n")

    def format_comment(comment: Column) -> Column:
        return concat(
            _wrap_text("  Comment: ", truncate_body(comment), "..."),
            format_score(comment),
        )

    def format_thread(thread: Column) -> Column:
        return concat_ws(
            "",
            _wrap_text("- Thread: ", text_or_default(thread["title"])),
            format_score(thread),
            when(
                thread["body"] != "",
                _wrap_text("  Content: ", truncate_body(thread), "...\n"),
            ),
            transform(thread["comments"], format_comment),
        )

    lines = array_join(transform("threads", format_thread), "")
    return to_ascii(when(has_elements("threads"), lines))


def _wrap_text(prefix: str, value: Column, suffix: str = "") -> Column:
    """Add a literal prefix and suffix to the value. Return null if the value is null."""
    return concat(lit(prefix), value, lit(suffix))
