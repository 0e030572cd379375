"""Query tests on small inputs with hand-computed results, covering ties, boundaries and nulls."""

from datetime import date, datetime, timedelta

import pytest

from tests.support.datasets import collect_sorted_tuples
from tests.support.samples import (
    KICKOFF,
    KICKOFF_EPOCH,
    SEASON,
    comment,
    delivery,
    entry,
    file,
    league,
    match,
    standings,
    thread,
    weather,
)
from touchline.queries import QUERIES


def april(day: int) -> date:
    return date(2025, 4, day)


def hourly(match_id: int, **series) -> dict:
    """Build a weather document with five hourly readings; the middle three cover the match."""
    return {"match_id": match_id, **weather(**series)}


def make_discussion_record(match_id: str, *comment_counts: int | None) -> dict:
    return {
        "match_id": match_id,
        "threads": [{"num_comments": count} for count in comment_counts],
    }


@pytest.fixture
def answer(inputs):
    return lambda name, *columns: collect_sorted_tuples(
        QUERIES[name](inputs.spark, inputs.folder), *columns
    )


def test_missing_results(inputs, answer):
    just_ended = "2025-04-13T21:00:00Z"
    ongoing = "2025-04-13T21:00:01Z"
    docs = [
        match(1),
        match(2),
        match(3, goals=(-1, 0)),
        match(None),
        match(6),
        match(6, days=30),
    ]
    docs += [
        match(n, status="TIMED", utc_date=ts)
        for n, ts in ((4, just_ended), (5, ongoing))
    ]
    inputs.add("match_docs", match(1))
    inputs.add(
        "match_feed",
        *(delivery(index, document) for index, document in enumerate(docs)),
    )
    expected = [(2, "not_loaded"), (3, "rejected"), (4, "no_result")]
    assert answer("missing_results", "match_id", "reason") == expected


def test_match_versions(inputs, answer):
    duplicate = delivery(3, match(1))
    null_id_rows = (delivery(index, match(None)) for index in (4, 5))
    inputs.add(
        "match_feed",
        delivery(1, match(1)),
        delivery(2, match(1, referees=[])),
        *null_id_rows,
    )
    inputs.add("match_feed", duplicate, duplicate)
    actual = [
        (*row[:2], row[3], row[4].minute, row[5].minute)
        for row in answer("match_versions")
    ]
    assert actual == [(1, 1, 2, 1, 3), (2, 1, 1, 2, 2), (4, None, 2, 4, 5)]


def test_position_moves(inputs, answer):
    inputs.add(
        "standings_docs",
        standings(0, entry(1, None), entry(1, 4), entry(1, 9)),
        standings(1, entry(1, 1), standing_type="HOME"),
        standings(2, entry(1, 2), standing_type=None),
        standings(3, entry(1, 5)),
        {**standings(4, entry(1, 7)), "season": {**SEASON, "id": 401}},
    )
    columns = "fetch_date", "previous_date", "places_gained", "best_position"
    assert answer("position_moves", *columns) == [
        (april(5), None, None, 4),
        (april(7), april(5), 2, 2),
        (april(8), april(7), -3, 2),
        (april(9), None, None, 7),
    ]


def test_file_inventory(inputs, answer):
    articles = "match_summaries"
    tables = "standings_data"
    expected = [
        ("loose.json", None, None, None, None, "ignored"),
        ("match_data/007.json", "match_data", "007", 7, None, "pending"),
        ("match_data/7.json", "match_data", "7", 7, None, "stored"),
        ("match_data/old/8.json", "match_data", None, None, None, "ignored"),
        (
            f"{articles}/a/2025-04-05_X.md",
            articles,
            "2025-04-05_X",
            None,
            april(5),
            "article",
        ),
        (f"{tables}/2025-02-30_1.json", tables, "2025-02-30_1", None, None, "pending"),
    ]
    inputs.add("match_docs", match(7))
    inputs.add("raw_files", *(file(row[0], "") for row in expected))
    assert answer("file_inventory") == expected


def test_league_calendar(inputs, answer):
    versions = (
        league(5, name="Old"),
        league(5, name="New"),
        league(5, name="Invalid", code="?"),
    )
    inputs.add(
        "league_feed", *(delivery(index, doc) for index, doc in enumerate(versions))
    )
    inputs.add("stored_teams", {"id": 1, "league_id": 5}, {"id": 2, "league_id": 6})
    at_midnight = match(3, days=0.375, status="POSTPONED")
    undated = match(4, utc_date="TBD")
    inputs.add(
        "match_docs", match(1), match(2), at_midnight, undated, match(5, home=2, away=1)
    )
    expected = (5, "New", None, 3, [april(5), april(6)], datetime(2025, 4, 6))
    assert answer("league_calendar") == [expected]


def test_rule_violation_counts(inputs, answer):
    two_violations = delivery(2, match(2, status="?", matchday=0))
    inputs.add(
        "match_feed", delivery(1, match(1, matchday=0)), two_violations, two_violations
    )
    inputs.add(
        "forum_threads", thread("a", upvote_ratio=1.0), thread("b", upvote_ratio=1.01)
    )
    assert answer("rule_violation_counts") == [
        ("matches", "matchday", 2, 1),
        ("matches", "status", 1, 0),
        ("threads", "upvote_ratio", 1, 1),
    ]


def test_standings_audit(inputs, answer):
    inputs.add("match_docs", match(1), match(2, 3, 4, goals=(1, 1)), match(3, days=1))
    entries = (
        entry(1),
        entry(1, points=9),
        entry(2, played_games=None),
        entry(3),
        entry(5),
    )
    inputs.add("standings_docs", standings(0, *entries))
    assert answer(
        "standings_audit", "team_id", "stored_games", "stored_points", "verdict"
    ) == [
        (1, 1, 3, "agree"),
        (2, 1, 0, "games_differ"),
        (3, 1, 1, "points_differ"),
        (5, 0, 0, "games_differ"),
    ]


def test_match_coverage(inputs, answer):
    inputs.add(
        "match_docs", match(1), match(2, home=3, goals=(1, None)), match(3, days=-5)
    )
    inputs.add("stored_teams", {"id": 1})
    inputs.add("weather_docs", hourly(1), hourly(3))
    inputs.add(
        "discussion_docs",
        make_discussion_record("1", 0),
        make_discussion_record("02", 0),
        make_discussion_record("3"),
    )
    inputs.add("standings_docs", standings(-5, entry(1), entry(2), entry(3, form="")))
    assert answer("match_coverage") == [
        (70, date(2025, 3, 1), 1, 1, 1, 0, 0, 0, 0),
        (70, april(1), 2, 1, 1, 1, 1, 1, 1),
    ]


def test_recent_pass_rates(inputs, answer):
    scans = [("matches", 0, score) for score in (0.0, 10.0, 20.0, 30.0)]
    scans += [
        ("matches", 1, 100.0),
        ("matches", 2, None),
        ("matches", -1, 7.0),
        ("Other", 0, None),
    ]
    for scan_id, (name, days, score) in enumerate(scans):
        start_time = KICKOFF + timedelta(days)
        result = {"job_start_time": start_time, "job_quality_result": {"score": score}}
        inputs.add(
            "quality_scans", {"scan_id": scan_id, "scanned_table": name, **result}
        )
    unscored = [
        (name, 0, 0.0) for name in ("Other", "discussions", "standings", "weather")
    ]
    assert answer("recent_pass_rates") == sorted([("matches", 4, 40.0), *unscored])


def test_league_table_rebuild(inputs, answer):
    excluded = match(4, 1, 1), match(5, status="AWARDED"), match(6, goals=(-1, 0))
    inputs.add(
        "match_docs",
        match(1, 1, 2),
        match(2, 3, 4),
        match(3, 2, 4, goals=(0, 0)),
        *excluded,
    )
    columns = "standing_type", "table_position", "team_id", "played_games", "points"
    assert answer("league_table_rebuild", *columns, "goal_difference") == [
        ("AWAY", 1, 4, 2, 1, -1),
        ("AWAY", 2, 2, 1, 0, -1),
        ("HOME", 1, 1, 1, 3, 1),
        ("HOME", 1, 3, 1, 3, 1),
        ("HOME", 3, 2, 1, 1, 0),
        ("TOTAL", 1, 1, 1, 3, 1),
        ("TOTAL", 1, 3, 1, 3, 1),
        ("TOTAL", 3, 2, 2, 1, -1),
        ("TOTAL", 3, 4, 2, 1, -1),
    ]


def test_weather_goal_effects(inputs, answer):
    cases = [(4.99, 0.0), (4.996, 0.004), (19.99, 0.0), (20.0, 0.01), (10.0, None)]
    for index, (temperature, precipitation) in enumerate(cases):
        inputs.add("match_docs", match(index, goals=(index, 1)))
        series = {
            "temperature_2m": [temperature] * 5,
            "precipitation": [precipitation] * 5,
        }
        inputs.add("weather_docs", hourly(index, **series))
    assert answer("weather_goal_effects") == [
        (70, "cold", False, 1, 1.0, 0.0),
        (70, "mild", False, 2, 2.5, 0.5),
        (70, "warm", True, 1, 4.0, 1.0),
    ]


def test_weather_conditions(inputs, answer):
    codes = [[99, 0, 0, 1, 99], [0, 2, 3], [49] * 5, [50] * 5, [100] * 5]
    inputs.add("match_docs", *map(match, range(6)))
    inputs.add(
        "weather_docs",
        *(hourly(n, weathercode=series) for n, series in enumerate(codes)),
    )
    assert answer("weather_conditions", "match_id", "weathercode", "sky") == [
        (0, 0, "clear"),
        (1, 3, "overcast"),
        (2, 49, "fog"),
        (3, 50, "rain"),
        (4, 100, "unknown"),
        (5, None, "unknown"),
    ]


def test_weather_location_check(inputs, answer):
    inputs.add("match_docs", match(1), match(2), match(3), match(4, home=3))
    inputs.add(
        "stored_teams",
        {"id": 1, "address": " 53.4, -2.2"},
        {"id": 3, "address": "north"},
    )
    latitudes = {1: 53.62, 2: 53.63, 3: 90.1, 4: 53.4}
    inputs.add(
        "weather_docs",
        *({**hourly(n), "latitude": lat} for n, lat in latitudes.items()),
    )
    # A degree of latitude is 111.195 km.
    assert answer("weather_location_check") == [
        (1, 1, pytest.approx(24.463, abs=1e-3), False),
        (2, 1, pytest.approx(25.575, abs=1e-3), True),
    ]


def test_weather_means_observed(inputs, answer):
    series = {
        "temperature_2m": [50.0, -1.0, None, -1.25, 50.0],
        "precipitation": [9.0, 0.5],
        "windspeed_10m": [0.0, 1.0, 1.0, 2.0, 0.0],
        "weathercode": [3, 3, None, 61, 3],
    }
    inputs.add("match_docs", match(1), match(2, days=1))
    inputs.add("weather_docs", hourly(1, **series), hourly(2))
    assert answer("weather_means_observed") == [(1, 3, 6, -1.13, None, 0.5, 1.33, 61)]


def test_fan_reaction_by_result(inputs, answer):
    inputs.add("match_docs", *map(match, range(1, 7)))
    volumes = {"1": [None], "2": [4, 6], "3": [10, None], "4": [3], "05": [99], "6": []}
    inputs.add(
        "discussion_docs",
        *(make_discussion_record(key, *counts) for key, counts in volumes.items()),
    )
    metrics = 4, 5.75, 6.5, 2
    assert answer("fan_reaction_by_result") == [(1, "W", *metrics), (2, "L", *metrics)]


def test_approx_frequent_terms(inputs, answer):
    # Out of 400 tokens, two occurrences exactly meet the 0.5% threshold and one falls below it.
    duplicate = comment("a", "t", body="Süß Élan2élan, rare " + "GOAL! " * 397)
    next_month = comment("c", "t", body="goal", created_utc=KICKOFF_EPOCH + 26 * 86_400)
    inputs.add(
        "forum_comments",
        duplicate,
        duplicate,
        comment("b", "t", created_utc=0),
        next_month,
    )
    assert answer("approx_frequent_terms") == [
        (april(1), "goal", 397, 400),
        (april(1), "élan", 2, 400),
        (date(2025, 5, 1), "goal", 1, 1),
    ]


def test_top_comments_with_duplicates_near_rank_limit(inputs, answer):
    ranked = [
        comment(f"c{index:02d}", "t", score=None if index else 0) for index in range(12)
    ]
    inputs.add("forum_comments", *ranked, *ranked[8:] * 3)
    inputs.add("forum_comments", *ranked[9:11])
    expected = [(index + 1, f"c{index:02d}") for index in range(10)]
    assert answer("top_comments", "comment_rank", "comment_id") == expected
