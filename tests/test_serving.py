from dataclasses import replace
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest

from tests.support.datasets import Inputs, rows_of, collect_sorted_tuples
from tests.support.samples import (
    COMPETITION,
    delivery,
    entry,
    file,
    league,
    match,
    standings,
)
from touchline.leagues.dimensions import load_leagues
from touchline.serving import documents, pages, upcoming


@pytest.mark.parametrize(
    "sync", [documents.sync_match_documents, documents.sync_standings_documents]
)
def test_sync_sets_synced_at_and_preserves_other_documents(
    spark, inputs, tmp_path, sync
):
    next_day_inputs = Inputs(spark, tmp_path / "next")
    for source, keys in ((inputs, (1, 2)), (next_day_inputs, (2,))):
        source.add("match_docs", *map(match, keys))
        source.add(
            "standings_docs",
            *(standings(0, entry(1), competition_id=key) for key in keys)
        )
    sync(inputs.workspace)
    tomorrow = inputs.workspace.now + timedelta(days=1)

    result = sync(
        replace(inputs.workspace, inputs=str(next_day_inputs.folder), now=tomorrow)
    )

    assert result.counts == {"synced": 1}
    sync_times = collect_sorted_tuples(result.rows, result.rows.columns[0], "synced_at")
    assert [(key, synced_at.day) for key, synced_at in sync_times] == [(1, 13), (2, 14)]


def test_standings_sync_skips_competition_without_overall_table_on_latest_date(inputs):
    inputs.add(
        "standings_docs",
        standings(0, entry(1)),
        standings(1, entry(1), standing_type="HOME"),
        standings(0, entry(2, 2), entry(3, None), competition_id=71),
        standings(1, competition_id=71),
    )
    [document] = rows_of(documents.sync_standings_documents(inputs.workspace).rows)
    team_names = [row["team_name"] for row in document["league_table"]]
    assert team_names == ["AC Bolzeria", "Tarnwick Rovers"]


def test_summary_sync_does_not_overwrite_existing_documents(inputs):
    inputs.add("raw_files", file("match_summaries/redo/day.md", "first"))
    assert documents.sync_summaries(inputs.workspace).counts == {"inserted": 1}
    inputs.add("raw_files", file("match_summaries/day.md", "second"))
    result = documents.sync_summaries(inputs.workspace)
    assert result.counts == {"inserted": 0}
    assert collect_sorted_tuples(result.rows, "doc_id", "article") == [("day", "first")]


def test_upcoming_matches_sync_keeps_single_date_partition(inputs):
    def read_upcoming_matches():
        [partition_path] = inputs.warehouse.glob("serving/upcoming/date=*")
        header, *match_rows = pq.read_table(partition_path).to_pylist()
        assert (header["part"], header["match_count"]) == ("header", len(match_rows))
        return [
            (
                date.fromisoformat(partition_path.name[5:]),
                [row["match_id"] for row in match_rows],
            )
        ]

    inputs.add(
        "match_feed",
        delivery(1, match(1, days=9.1)),
        delivery(2, match(2, days=9)),
        delivery(3, match(3, days=9, competition={**COMPETITION, "id": 71})),
        delivery(4, match(4, days=9)),
        delivery(5, match(4, days=12)),
    )
    upcoming.sync_upcoming_matches(inputs.workspace, "tomorrow", competitions=[70])
    assert read_upcoming_matches() == [(date(2025, 4, 14), [2, 1])]
    upcoming.sync_upcoming_matches(inputs.workspace, "today")
    assert read_upcoming_matches() == [(date(2025, 4, 13), [])]
    with pytest.raises(ValueError, match="yesterday"):
        upcoming.sync_upcoming_matches(inputs.workspace, "yesterday")


def test_page_and_document_lookups_filter_by_league_and_date(inputs):
    inputs.add("league_feed", delivery(1, league(5)), delivery(2, league(6)))
    inputs.add("stored_teams", {"id": 1, "league_id": 5}, {"id": 3, "league_id": 6})
    inputs.add(
        "match_docs", match(1, goals=(None, 0)), match(2, days=0.375), match(3, home=3)
    )
    match_date = date(2025, 4, 5)
    load_leagues(inputs.workspace)
    page_df = pages.get_league_day_page(
        pages.sync_pages(inputs.workspace).rows, 5, match_date
    )
    assert collect_sorted_tuples(page_df, "results") == [
        (["FC Vélmor -:0 Tarnwick Rovers"],)
    ]

    documents_df = documents.sync_match_documents(inputs.workspace).rows
    assert collect_sorted_tuples(
        pages.get_league_day_documents(documents_df, 5, match_date), "match_id"
    ) == [(1,)]
