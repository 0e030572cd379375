import json
from dataclasses import replace
from datetime import timedelta

import pytest

from tests.support.datasets import rows_of, collect_sorted_tuples
from tests.support.samples import (
    COMPETITION,
    KICKOFF,
    delivery,
    entry,
    file,
    league,
    match,
    standings,
    team,
    thread,
    weather,
)
from touchline import cli
from touchline.discussions.records import DISCUSSION_STORE
from touchline.leagues.sql import LOADED_LEAGUES, LOADED_TEAMS
from touchline.matches.sql import LANDED_MATCHES
from touchline.matches.store import MATCH_STORE
from touchline.plans.catalog import CHAINS, JOBS
from touchline.plans.runs import RUN_LOG, count_nightly_output_rows, run
from touchline.raw.processed import LANDED_TABLES, count_landed_rows
from touchline.serving.documents import MATCH_DOCUMENTS, SUMMARY_DOCUMENTS
from touchline.serving.sql import STANDINGS_DOCUMENTS
from touchline.standings.sql import LEAGUE_TABLES
from touchline.standings.store import STANDINGS_STORE
from touchline.weather.sql import IN_PLAY_MEANS
from touchline.weather.store import WEATHER_STORE

NIGHTLY = CHAINS["nightly_refresh"]


def add_new_match_inputs(inputs) -> None:
    """Add one stored match and the complete source data for a second, new match."""
    counts = {"playedGames": 0, "won": 0, "draw": 0, "lost": 0, "points": 0}
    goals = {"goalsFor": 0, "goalsAgainst": 0, "goalDifference": 0}
    standings_payload = {
        "competition": COMPETITION,
        "season": {"id": 400, "startDate": "2024-08-10", "endDate": "2025-05-24"},
        "standings": [{"table": [{"position": 1, "team": team(1), **counts, **goals}]}],
    }
    geocode = {
        "geocode_id": 1,
        "search_text": "FC Vélmor FC Vélmor England",
        "lat_lon": "53.4,-2.2",
    }
    inputs.add("match_docs", match(1, home=3, away=4, days=-7))
    inputs.add("standings_docs", standings(-7, entry(3)))
    inputs.add("league_feed", delivery(1, league(70, team(1), team(2))))
    inputs.add("geocodes", geocode)
    inputs.add("match_feed", delivery(1, match(2)))
    inputs.add("forum_threads", thread("t"))
    inputs.add("raw_files", file("weather_archive/2.json", weather()))
    inputs.add(
        "raw_files", file("standings_data/2025-04-05_70.json", standings_payload)
    )


def test_nightly_chain_resumes_after_failure(inputs, monkeypatch):
    add_new_match_inputs(inputs)
    ingest = JOBS["weather_ingest"]

    def ingest_then_fail(workspace):
        ingest(workspace)
        raise InterruptedError("stopped before the run was recorded")

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setitem(JOBS, "weather_ingest", ingest_then_fail)
        run(inputs.workspace)
    assert tuple(run(inputs.workspace)) == NIGHTLY[NIGHTLY.index("weather_ingest") :]
    assert run(inputs.workspace) == {}

    assert dict(collect_sorted_tuples(count_nightly_output_rows(inputs.workspace))) == {
        "leagues": 1,
        "teams": 2,
        "matches_processed": 2,
        "weather_processed": 1,
        "standings_processed": 2,
        "discussions_processed": 1,
        "match_documents": 2,
        "standings_documents": 1,
    }
    [document] = rows_of(inputs.workspace.read(MATCH_DOCUMENTS).filter("match_id = 2"))
    assert (document["league"]["id"], document["location"]["lat"]) == (70, 53.4)
    assert (
        document["weather"]["temperature"],
        document["threads"][0]["thread_id"],
    ) == (10.0, "t")
    log = collect_sorted_tuples(inputs.workspace.read(RUN_LOG), "job", "status")
    assert log == sorted(
        [("weather_ingest", "failed"), *((job, "succeeded") for job in NIGHTLY)]
    )


def test_nightly_row_counts_reconcile_with_stores(dataset, inputs):
    workspace = replace(inputs.workspace, inputs=str(dataset.folder))
    run(workspace)
    counts = {
        row["job"]: json.loads(row["details"])
        for row in rows_of(workspace.read(RUN_LOG))
    }
    stores = {
        "match_docs": (MATCH_STORE, len(dataset.sql(LANDED_MATCHES))),
        "weather_docs": (WEATHER_STORE, counts["weather_ingest"]["saved"]),
        "standings_docs": (STANDINGS_STORE, counts["standings_ingest"]["saved"]),
        "discussion_docs": (DISCUSSION_STORE, counts["thread_link"]["inserted"]),
    }
    for name, (store, inserted_count) in stores.items():
        inputs.add(name, *rows_of(workspace.read(store)))
        assert len(inputs.table(name)) == len(dataset.table(name)) + inserted_count

    expected = {
        "leagues": dataset.sql(LOADED_LEAGUES),
        "teams": dataset.sql(LOADED_TEAMS),
        "matches_processed": inputs.table("match_docs"),
        "weather_processed": inputs.sql(IN_PLAY_MEANS),
        "standings_processed": inputs.sql(LEAGUE_TABLES),
        "discussions_processed": inputs.table("discussion_docs"),
        "match_documents": inputs.table("match_docs"),
        "standings_documents": inputs.sql(STANDINGS_DOCUMENTS),
    }
    actual = dict(collect_sorted_tuples(count_nightly_output_rows(workspace)))
    assert actual == {name: len(rows) for name, rows in expected.items()}


def test_landed_files_load_into_catalog_and_processed_tables(inputs):
    def make_match(match_id: int, day: str, **fields) -> dict:
        return {"id": match_id, "utcDate": f"2025-04-{day}T15:00:00Z", **fields}

    payload = {
        "fetchDate": "2025-04-05",
        "competitionId": "70",
        "standings": [{"table": [{}, {}]}],
    }
    season = {"id": 400, "startDate": "2024-08-10", "endDate": "2025-05-24"}
    versions = [
        make_match(2, "05"),
        make_match(2, "05", venue="not processed"),
        make_match(2, "05", stage="FINAL"),
    ]
    inputs.add("match_docs", match(1))
    inputs.add("weather_docs", {"match_id": 1, **weather()})
    inputs.add("standings_docs", standings(0, entry(1)))
    inputs.add(
        "raw_files",
        file("match_data/1.json", make_match(1, "09")),
        file("match_data/2.json", versions),
        file("match_data/3.json", {}),
        file("match_data/4.json", "{"),
        file("weather_archive/2.json", weather()),
        file("weather_forecast/2.json", weather(temperature_2m=[20.0] * 5)),
        file("weather_forecast/02.json", {**weather(), "latitude": 53.401}),
        file("standings_data/same.json", {**payload, "season": season}),
        file(
            "standings_data/won.json",
            {**payload, "season": {**season, "winner": team(1)}},
        ),
        file(
            "discussion_data/2.json",
            [{"match_id": "2", "match_date": "2025-04-05"}] * 2,
        ),
    )
    for hours in (0, 1):
        workspace = replace(
            inputs.workspace, now=inputs.workspace.now + timedelta(hours=hours)
        )
        run(workspace, "landed_files_refresh")
        assert collect_sorted_tuples(count_landed_rows(workspace)) == [
            ("discussions", "all", 2),
            ("discussions_processed", "2025-04-05", 2),
            ("matches", "all", 5),
            ("matches_processed", "2025-04-05", 3),
            ("matches_processed", "none", 1),
            ("standings", "all", 5),
            ("standings_processed", "2025-04-05", 2),
            ("weather", "all", 4),
            ("weather_processed", "2025-04-05", 3),
        ]
    means = collect_sorted_tuples(
        workspace.read(LANDED_TABLES["weather"]), "match_id", "temperature_2m"
    )
    assert means == [(1, 10.0), (2, 10.0), (2, 15.0)]


def test_summary_chain_publishes_first_complete_response_once(inputs, monkeypatch):
    def make_call(
        call_id: int, minutes: int, chunks: list, is_finished: bool = True
    ) -> dict:
        timing = {
            "called_at": KICKOFF + timedelta(minutes=minutes),
            "match_date": KICKOFF.date(),
        }
        response = {"chunks": chunks, "is_finished": is_finished}
        return {"call_id": call_id, "league": COMPETITION["name"], **timing, **response}

    inputs.add("match_docs", match(1), match(2, days=1))
    inputs.add("discussion_docs", {"match_id": "1"}, {"match_id": "2"})
    # The model responses are synthetic.
    truncated = make_call(4, 0, ["cut o"], False)
    blank = make_call(5, 1, ["⚽"])
    inputs.add(
        "model_calls", truncated, blank, make_call(2, 2, ["a piece ", None, "is lost"])
    )
    inputs.add("model_calls", make_call(3, 2, ["# Sü", "d"]), make_call(1, 3, ["late"]))
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr("touchline.summaries.articles.write_new_files", None)
        run(inputs.workspace, "summary_refresh")
    run(inputs.workspace, "summary_refresh")
    published = collect_sorted_tuples(
        inputs.workspace.read(SUMMARY_DOCUMENTS), "origin", "article", "synced_at"
    )
    assert [row[0] for row in published] == ["model", "template"] and published[0][
        1
    ] == "# Sud"

    run(
        replace(inputs.workspace, now=inputs.workspace.now + timedelta(days=1)),
        "summary_refresh",
    )
    rerun_df = inputs.workspace.read(SUMMARY_DOCUMENTS)
    assert (
        collect_sorted_tuples(rerun_df, "origin", "article", "synced_at") == published
    )


def test_chain_continues_after_aborted_load(inputs, monkeypatch):
    monkeypatch.setitem(CHAINS, "trial", ("league_load", "matches_transform"))
    inputs.add("league_feed", delivery(1, league(0)))
    inputs.add("match_docs", match(1))
    statuses = run(inputs.workspace, "trial")
    assert statuses == {"league_load": "aborted", "matches_transform": "succeeded"}
    details = [
        json.loads(text)
        for (text,) in collect_sorted_tuples(inputs.workspace.read(RUN_LOG), "details")
    ]
    assert details == [{"checked": 1, "rejected": 1}, {"written": 1}]


def test_unknown_job_name_raises(inputs):
    with pytest.raises(ValueError, match="Unknown job 'tidy_up'"):
        run(inputs.workspace, "tidy_up")


def test_cli_runs_jobs_and_queries(spark, inputs, tmp_path, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    inputs.add("match_feed", delivery(1, match(1)))
    input_args = ["--inputs", str(inputs.folder)]
    path_args = [*input_args, "--warehouse", str(inputs.warehouse)]

    cli.main(
        [
            "run",
            "upcoming_matches_sync",
            *path_args,
            "--now",
            "2025-04-05",
            "--day",
            "today",
        ]
    )
    assert json.loads(capsys.readouterr().out) == {"upcoming_matches_sync": "succeeded"}
    assert collect_sorted_tuples(inputs.workspace.read(RUN_LOG), "details") == [
        ('{"synced": 1}',)
    ]

    cli.main(
        ["query", "match_versions", *input_args, "--output", str(tmp_path / "out")]
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 1

    cli.main(["list"])
    assert "elo_ratings [query]" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        cli.main(["run", "league_load", *path_args, "--day", "today"])
