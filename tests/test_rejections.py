"""Test that rejected documents get field-level errors consistent with the validation results."""

import math

from tests.support.datasets import collect_sorted_tuples
from tests.support.samples import (
    comment,
    delivery,
    entry,
    league,
    match,
    standings,
    team,
    thread,
    weather,
)
from touchline.quality import queries, sql
from touchline.quality.rejections import causes, explain_rejections

VALIDATION_QUERIES = {
    "matches": ("fetch_id", sql.MATCH_ERRORS),
    "leagues": ("fetch_id", sql.LEAGUE_ERRORS),
    "weather": ("match_id", sql.WEATHER_ERRORS),
    "standings": ("file_name", sql.STANDINGS_ERRORS),
    "threads": ("thread_id", sql.THREAD_ERRORS),
}


def test_reported_errors_match_rule_violations_exactly(dataset):
    errors = dataset.run(queries.rejected_document_errors)
    assert {(row["kind"], row["document_key"], row["rule_name"]) for row in errors} == {
        (kind, str(row[key]), rule)
        for kind, (key, statement) in VALIDATION_QUERIES.items()
        for row in dataset.sql(statement)
        for rule in row["errors"]
    }


def test_errors_include_invalid_values_and_aggregate_by_cause(inputs):
    invalid = delivery(
        1, match(1, goals=(-1, 0), home_team=None, referees=[None, {"id": 4}])
    )
    inputs.add("match_feed", invalid, invalid, delivery(2, match(2)))
    inputs.add("league_feed", delivery(3, league(70, team(1), team(0))))
    inputs.add(
        "weather_docs",
        {"match_id": 4, **weather(rain=[None, -2.5, -math.inf, -1.5])},
        {"match_id": 5, **weather(rain=[-0.5]), "latitude": math.nan},
    )
    inputs.add("standings_docs", standings(0, entry(1), entry(2, played_games=9)))
    inputs.add("forum_threads", thread("t"))
    inputs.add("forum_comments", comment("a", "t", 1, body=None), comment("b", "t", 7))
    errors_df = explain_rejections(inputs.workspace).rows
    assert collect_sorted_tuples(errors_df, "document_key", "message") == [
        ("1", "home_team is required; found null."),
        ("1", "referees[0] is required; found null."),
        ("1", "referees[1].name is required; found null."),
        ("1", "score.full_time.home must be at least 0; found -1."),
        (
            "2025-04-05_70.json",
            "standings[0].entries[1] must have playedGames equal to won + draw + lost; "
            "found 9 against 1.",
        ),
        ("3", "teams[1].id must be at least 1; found 0."),
        ("4", "hourly.rain[1] must be at least 0; found -2.5."),
        ("4", "hourly.rain[3] must be at least 0; found -1.5."),
        ("5", "hourly.rain[0] must be at least 0; found -0.5."),
        ("5", "latitude is required; found null."),
        ("t", "comments[1].body is required; found null."),
    ]
    assert collect_sorted_tuples(
        causes(errors_df).filter("kind = 'weather'").drop("kind")
    ) == [
        ("hourly.rain[]", "precipitation", 2, 3, 1, "4"),
        ("latitude", "required", 1, 1, 0, "5"),
    ]


def test_empty_input_produces_no_errors(inputs):
    result = explain_rejections(inputs.workspace)
    assert result.counts == {"errors": 0} and causes(result.rows).isEmpty()
