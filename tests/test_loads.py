"""Tests for the output and idempotency of the load jobs."""

import re
from dataclasses import replace
from datetime import date

import pytest

from tests.support.brute_force import (
    get_nested_field,
    finite_or_none,
    parse_json_object,
)
from tests.support.datasets import Inputs, rows_of, collect_sorted_tuples
from tests.support.samples import (
    COMPETITION,
    KICKOFF_EPOCH,
    SEASON,
    comment,
    delivery,
    file,
    league,
    match,
    standings,
    team,
    thread,
    weather,
)
from touchline.discussions.threads import DAILY_THREADS, ingest_threads
from touchline.leagues.dimensions import (
    REJECTED_LEAGUES,
    TEAMS,
    load_leagues,
    load_teams,
)
from touchline.matches.processed import read_matches, transform_matches
from touchline.matches.store import (
    MATCH_STORE,
    REJECTED_MATCHES,
    ingest_matches,
    merge_corrections,
)
from touchline.quality.sql import STANDINGS_ERRORS, WEATHER_ERRORS
from touchline.standings.queries import standings_ingest
from touchline.standings.sql import PENDING_DATES
from touchline.standings.store import (
    STANDINGS_STORE,
    ingest_standings,
    find_pending_dates,
)
from touchline.weather.queries import weather_ingest
from touchline.weather.sql import PENDING_MATCHES
from touchline.weather.store import WEATHER_STORE, ingest_weather


@pytest.mark.parametrize("load", [load_leagues, load_teams, ingest_matches])
def test_too_many_invalid_documents_abort_before_any_write(inputs, load, caplog):
    leagues = league(1, team(1)), league(2), league(3, code="pl")
    matches = match(1), match(2), match(None)
    inputs.add(
        "league_feed", *(delivery(n, document) for n, document in enumerate(leagues))
    )
    inputs.add(
        "match_feed", *(delivery(n, document) for n, document in enumerate(matches))
    )
    inputs.add("match_feed", delivery(0, matches[0]))
    result = load(inputs.workspace)
    assert (result.status, result.counts) == ("aborted", {"checked": 3, "rejected": 1})
    assert result.rows.isEmpty() and not inputs.warehouse.exists()
    assert "fetch_id 2: " in caplog.text


def test_league_load_retains_leagues_missing_from_feed(spark, inputs, tmp_path):
    inputs.add("league_feed", *(delivery(i, league(i)) for i in range(4)))
    load_leagues(inputs.workspace)
    assert collect_sorted_tuples(inputs.workspace.read(REJECTED_LEAGUES), "errors") == [
        (["league_id"],)
    ]

    next_inputs = Inputs(spark, tmp_path / "next")
    next_inputs.add("league_feed", delivery(9, league(2, name="Renamed")))
    loaded_df = load_leagues(
        replace(inputs.workspace, inputs=str(next_inputs.folder))
    ).rows
    assert collect_sorted_tuples(loaded_df, "id", "name") == [
        (1, "League 1"),
        (2, "Renamed"),
        (3, "League 3"),
    ]


def test_only_new_teams_are_geocoded(inputs):
    inputs.add(
        "stored_teams", {"id": 1, "name": "Old name"}, {"id": 9, "address": "1,1"}
    )
    inputs.add(
        "league_feed", delivery(1, league(70, team(1), {**team(2), "venue": "Park"}))
    )
    inputs.add(
        "geocodes",
        {
            "geocode_id": 1,
            "search_text": "FC Vélmor FC Vélmor England",
            "lat_lon": "2,2",
        },
        {
            "geocode_id": 2,
            "search_text": "Tarnwick Rovers Stadium Park, England",
            "lat_lon": "3,3",
        },
    )
    first_run = collect_sorted_tuples(
        load_teams(inputs.workspace).rows, "id", "address", "outcome"
    )
    assert first_run == [
        (1, None, "replaced"),
        (2, "3,3", "inserted"),
        (9, "1,1", "kept"),
    ]
    dimension_rows = collect_sorted_tuples(inputs.workspace.read(TEAMS))
    assert load_teams(inputs.workspace).counts["inserted"] == 0
    assert collect_sorted_tuples(inputs.workspace.read(TEAMS)) == dimension_rows


def test_match_ingest_keeps_first_valid_record_and_never_overwrites(inputs):
    inputs.add("match_docs", match(1))
    inputs.add(
        "match_feed",
        delivery(1, match(1, goals=(9, 9))),
        delivery(2, match(2, matchday=0)),
        delivery(3, match(2, season={**SEASON, "winner": team(1)})),
        delivery(4, match(2, goals=(9, 9))),
        delivery(5, match(3)),
        delivery(6, match(4, days=2)),
    )
    assert ingest_matches(inputs.workspace, competitions=[71]).counts["checked"] == 0
    assert (
        ingest_matches(inputs.workspace, last_date=date(2025, 4, 6)).counts["landed"]
        == 2
    )
    assert collect_sorted_tuples(inputs.workspace.read(REJECTED_MATCHES), "errors") == [
        (["matchday"],)
    ]
    assert collect_sorted_tuples(ingest_matches(inputs.workspace).rows, "id") == [(4,)]

    commits = inputs.commits()
    assert (
        ingest_matches(inputs.workspace).rows.isEmpty() and inputs.commits() == commits
    )
    stored_df = inputs.workspace.read(MATCH_STORE)
    assert (
        collect_sorted_tuples(stored_df, "score.full_time.home", "season.winner")
        == [(2, None)] * 4
    )


def test_correction_updates_match_date(inputs):
    inputs.add("match_docs", match(1), match(2), match(3, last_updated="TBD"))
    for hour in (18, 19):
        correction = match(1, days=hour, last_updated=f"2025-04-05T{hour}:00:00Z")
        inputs.add(
            "match_feed", delivery(hour, correction), delivery(2, match(2, days=1))
        )
        inputs.add("match_feed", delivery(3, match(3, days=1)))
        merge_corrections(inputs.workspace)
    assert collect_sorted_tuples(
        inputs.workspace.read(MATCH_STORE), "id", "match_date"
    ) == [
        (1, date(2025, 4, 24)),
        (2, date(2025, 4, 5)),
        (3, date(2025, 4, 6)),
    ]
    commits = inputs.commits()
    assert merge_corrections(inputs.workspace).counts == {"inserted": 0, "updated": 0}
    assert inputs.commits() == commits


def test_rebuild_overwrites_partitioned_table(inputs):
    inputs.add("match_docs", match(1), match(2, utc_date="TBD"))
    transform_matches(inputs.workspace)
    inputs.add("match_docs", match(3))
    assert read_matches(inputs.workspace).count() == 2
    assert transform_matches(inputs.workspace).counts == {"written": 3}
    assert read_matches(inputs.workspace).count() == 3
    assert list(inputs.warehouse.glob("processed/matches/match_date=2025-04-05"))


def test_weather_falls_back_from_archive_to_forecast(inputs):
    archive = weather(relativehumidity_2m=[None, 80])
    forecast = weather(hours=(15, 16))
    cases = {
        1: (archive, forecast, "saved", "archive", 5),
        2: (weather(relativehumidity_2m=[None]), forecast, "saved", "forecast", 2),
        3: (weather(relativehumidity_2m=[]), None, "no_data", "forecast", None),
        4: (weather(), forecast, "saved", "archive", 5),
        5: ('{"latitude": 53.4, "hou', forecast, "saved", "forecast", 2),
        6: (weather(rain=[-1]), forecast, "invalid", "archive", None),
        7: (weather(hours=()), forecast, "no_data", "archive", None),
        8: (None, [forecast], "no_data", "forecast", None),
        9: (archive, forecast, "saved", "forecast", 2),
        10: (archive, forecast, "no_point", None, None),
    }
    inputs.add(
        "stored_teams",
        {"id": 1, "address": "53.4,-2.2"},
        {"id": 3, "address": "Park Road"},
    )
    inputs.add(
        "match_docs", *map(match, range(1, 9)), match(9, days=6.5), match(10, home=3)
    )
    inputs.add("match_docs", match(11), match(12, home=4), match(13, utc_date=None))
    inputs.add("weather_docs", {"match_id": 11})
    for match_id, case in cases.items():
        for folder, response in zip(("weather_archive", "weather_forecast"), case):
            if response:
                inputs.add("raw_files", file(f"{folder}/{match_id}.json", response))

    result = ingest_weather(inputs.workspace)

    assert collect_sorted_tuples(result.rows) == [
        (match_id, *case[2:]) for match_id, case in cases.items()
    ]
    assert result.counts == {"saved": 5, "invalid": 1, "no_data": 3, "no_point": 1}
    commits = inputs.commits()
    assert (
        ingest_weather(inputs.workspace).counts["saved"] == 0
        and inputs.commits() == commits
    )
    stored_ids = collect_sorted_tuples(inputs.workspace.read(WEATHER_STORE), "match_id")
    assert stored_ids == [(1,), (2,), (4,), (5,), (9,), (11,)]


def test_weather_ingest_matches_python_reference(dataset, inputs):
    texts = {row["file_path"]: row["file_text"] for row in dataset.table("raw_files")}
    selected = {}
    for pending_match in dataset.sql(PENDING_MATCHES):
        archive, forecast = (
            parse_json_object(
                texts.get(f"weather_{source}/{pending_match['match_id']}.json")
            )
            for source in ("archive", "forecast")
        )
        humidity = get_nested_field(archive, "hourly", "relativehumidity_2m")
        is_humidity_empty = humidity is not None and all(
            finite_or_none(value) is None for value in humidity
        )
        if pending_match["lat"] is None:
            selected[pending_match["match_id"]] = None, None
        elif pending_match["age_days"] <= 1 or archive is None or is_humidity_empty:
            selected[pending_match["match_id"]] = "forecast", forecast
        else:
            selected[pending_match["match_id"]] = "archive", archive
    weather_docs = (
        {**(response or {}), "match_id": key} for key, (_, response) in selected.items()
    )
    inputs.add("weather_docs", *weather_docs)
    expected = []
    for validation in inputs.sql(WEATHER_ERRORS):
        source, document = selected[validation["match_id"]]
        hourly = get_nested_field(document, "hourly") or {}
        outcome = "saved" if validation["is_valid"] else "invalid"
        outcome = (
            "no_point" if not source else outcome if any(hourly.values()) else "no_data"
        )
        hour_count = len(hourly["time"]) if outcome == "saved" else None
        expected.append((validation["match_id"], outcome, source, hour_count))
    assert collect_sorted_tuples(
        weather_ingest(dataset.spark, dataset.folder)
    ) == sorted(expected)


def test_standings_ingest_matches_python_reference(dataset, inputs):
    pending_dates = {
        str(row["match_date"]): row["match_date"] for row in dataset.sql(PENDING_DATES)
    }
    keys, documents = {}, {}
    for raw_file in dataset.table("raw_files"):
        path_match = re.fullmatch(
            r"standings_data/(.{10})_([0-9]{1,18})\.json", raw_file["file_path"]
        )
        if path_match and path_match[1] in pending_dates:
            keys[path_match[0]] = (
                path_match[0],
                pending_dates[path_match[1]],
                int(path_match[2]),
            )
            snake_case = re.sub(
                '(?<=[a-z])(?=[A-Z][a-z]*":)', "_", raw_file["file_text"]
            ).lower()
            documents[path_match[0]] = parse_json_object(
                snake_case.replace('"table":', '"entries":')
            )
    winners = {}
    for path, document in documents.items():
        if document is not None:
            winners[path] = (document.get("season") or {}).pop("winner", None)
            null_keys = {"fetch_date": None, "competition_id": None}
            inputs.add("standings_docs", {**document, **null_keys, "file_name": path})
    valid_paths = {
        row["file_name"] for row in inputs.sql(STANDINGS_ERRORS) if row["is_valid"]
    }
    expected = []
    for path, document in documents.items():
        if path in valid_paths:
            entry_count = sum(len(group["entries"]) for group in document["standings"])
            details = (
                "saved",
                document["season"]["id"],
                get_nested_field(winners[path], "id"),
                entry_count,
            )
        else:
            details = "invalid" if path in winners else "unreadable", None, None, None
        expected.append((*keys[path], *details))
    assert collect_sorted_tuples(
        standings_ingest(dataset.spark, dataset.folder)
    ) == sorted(expected)


def test_standings_are_deduplicated_by_date_and_competition(inputs):
    def make_response(won: int) -> dict:
        counts = {"playedGames": 1, "won": won, "draw": 0, "lost": 0, "points": 3}
        goals = {"goalsFor": 2, "goalsAgainst": 1, "goalDifference": 1}
        table = [{"position": 1, "team": team(1), **counts, **goals}]
        season = {"id": 400, "startDate": "a", "endDate": "b", "winner": team(1)}
        return {
            "competition": COMPETITION,
            "season": season,
            "standings": [{"table": table}] * 2,
        }

    inputs.add("match_docs", match(1), match(2, days=1), match(3, days=30))
    inputs.add("standings_docs", standings(1))
    inputs.add(
        "raw_files",
        file("standings_data/2025-04-05_70.json", make_response(1)),
        file("standings_data/2025-04-05_070.json", make_response(1)),
        file("standings_data/2025-04-05_71.json", make_response(2)),
        file("standings_data/2025-04-05_72.json", "<html>"),
        file("standings_data/2025-04-05_73 (copy).json", make_response(1)),
        file("standings_data/2025-04-06_74.json", make_response(1)),
        file("standings_data/2025-05-05_75.json", make_response(1)),
    )
    report_df = ingest_standings(inputs.workspace).rows
    assert collect_sorted_tuples(
        report_df, "competition_id", "outcome", "season_winner", "entry_count"
    ) == [
        (70, "saved", 1, 2),
        (70, "saved", 1, 2),
        (71, "invalid", None, None),
        (72, "unreadable", None, None),
    ]
    assert ingest_standings(inputs.workspace).rows.isEmpty()
    stored_rows = collect_sorted_tuples(
        inputs.workspace.read(STANDINGS_STORE), "fetch_date", "season.winner"
    )
    assert stored_rows == [(date(2025, 4, 5), 1), (date(2025, 4, 6), None)]


def test_todays_standings_can_be_refetched(inputs):
    inputs.add("match_docs", match(1))
    args = read_matches(inputs.workspace), inputs.frame("standings_docs", standings(0))
    today = date(2025, 4, 5)
    assert find_pending_dates(*args, today).isEmpty()
    refetch_df = find_pending_dates(*args, today, refetch_today=True)
    assert collect_sorted_tuples(refetch_df) == [(today, date(2025, 4, 6), 1)]


def test_threads_are_stored_once_per_date_with_midnight_in_both_dates(inputs):
    midnight = KICKOFF_EPOCH + 9 * 3_600
    inputs.add("match_docs", match(1))
    inputs.add(
        "forum_threads",
        thread("live"),
        thread("midnight", created_utc=midnight),
        thread("spoiled"),
        thread("chat", flair="Chat"),
    )
    inputs.add("forum_comments", *(comment(f"c{i}", "live", i) for i in range(12)))
    inputs.add("forum_comments", comment("bad", "spoiled", body=None))

    first_run = ingest_threads(inputs.workspace)
    assert first_run.counts == {"invalid": 1, "written": 2}
    assert collect_sorted_tuples(first_run.rows) == [
        (date(2025, 4, 5), 2, ["midnight", "live"], 10)
    ]

    inputs.add("match_docs", match(2, days=1))
    second_run = ingest_threads(inputs.workspace)
    assert collect_sorted_tuples(second_run.rows) == [
        (date(2025, 4, 6), 1, ["midnight"], 0)
    ]
    [live_thread] = rows_of(
        inputs.workspace.read(DAILY_THREADS).filter("thread_id = 'live'")
    )
    assert [entry["score"] for entry in live_thread["comments"]] == list(
        range(11, 1, -1)
    )
