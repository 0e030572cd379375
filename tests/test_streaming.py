"""Check that streaming results are unaffected by arrival order and restarts."""

import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException

from tests.support.datasets import assert_same_rows, rows_of, collect_sorted_tuples
from tests.support.samples import (
    KICKOFF_EPOCH,
    comment,
    delivery,
    match,
    thread,
    weather,
)
from touchline.sources.table import Table
from touchline.streaming import forum, matches, sql
from touchline.streaming.runner import TriggerConfig
from touchline.workspace import Workspace

ONE_FILE_PER_BATCH = TriggerConfig(files_per_batch=1)
EVERY_SECOND = TriggerConfig(interval="1 second")


@pytest.fixture
def run_with_a_stop(inputs, monkeypatch):
    """Return a runner that fails a stream right after its next upsert, then restarts it."""

    def run(stream):
        original_upsert = Table.upsert

        def upsert_then_fail(table, rows, batch=None):
            original_upsert(table, rows, batch)
            raise InterruptedError("stopped before the checkpoint")

        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(Table, "upsert", upsert_then_fail)
            stream(inputs.workspace)
        return stream(inputs.workspace).rows

    return run


def test_league_points_from_out_of_order_batches_match_reference_sql(spark, crowded):
    result = matches.update_league_points(
        Workspace.scratch(spark, crowded.folder), ONE_FILE_PER_BATCH
    )
    assert_same_rows(rows_of(result.rows), crowded.sql(sql.LEAGUE_POINTS))


def test_thread_documents_from_out_of_order_batches_match_reference_sql(spark, crowded):
    result = forum.update_thread_documents(
        Workspace.scratch(spark, crowded.folder), ONE_FILE_PER_BATCH
    )
    documents_df = result.rows.selectExpr(
        "* EXCEPT (comments)", "comments.id AS top_comment_ids"
    )
    assert_same_rows(rows_of(documents_df), crowded.sql(sql.THREAD_DOCUMENTS))


def test_late_arriving_first_delivery_replaces_landed_match(inputs):
    invalid_delivery = delivery(6, match(None))
    inputs.add(
        "match_feed", delivery(5, match(1, days=1)), invalid_delivery, invalid_delivery
    )
    matches.land_matches(inputs.workspace)
    inputs.add(
        "match_feed",
        delivery(2, match(1)),
        delivery(9, match(1, days=2)),
        invalid_delivery,
    )
    [landed_match] = rows_of(matches.land_matches(inputs.workspace).rows)
    assert (landed_match["fetch_id"], str(landed_match["match_date"])) == (
        2,
        "2025-04-05",
    )
    quarantined_df = inputs.workspace.read(matches.QUARANTINED_MATCHES)
    assert collect_sorted_tuples(quarantined_df, "fetch_id", "errors") == [
        (6, ["required"])
    ]


def test_scoreboard_ignores_stale_updates(inputs):
    stale_match = match(
        1, status="IN_PLAY", goals=(0, 0), last_updated="2025-04-05T15:10:00Z"
    )
    inputs.add("match_feed", delivery(1, match(1)))
    inputs.add(
        "match_feed",
        delivery(2, stale_match),
        delivery(3, {**stale_match, "last_updated": None}),
    )
    scoreboard_df = matches.update_scoreboard(inputs.workspace, ONE_FILE_PER_BATCH).rows
    assert collect_sorted_tuples(scoreboard_df, "fetch_id", "status", "home_goals") == [
        (1, "FINISHED", 2)
    ]


def test_corrections_retract_points_across_restart(inputs, run_with_a_stop):
    inputs.add(
        "match_feed", delivery(1, match(1)), delivery(2, match(2, home=1, away=3))
    )
    matches.update_league_points(inputs.workspace)
    overturned = match(1, goals=(0, 3), status="AWARDED")
    voided = match(2, home=1, away=3, goals=(None, None))
    inputs.add(
        "match_feed",
        delivery(3, overturned),
        delivery(4, voided),
        delivery(1, match(1)),
    )
    points_df = run_with_a_stop(matches.update_league_points)
    assert collect_sorted_tuples(points_df) == [
        (70, 400, 1, 1, 0, 0, 3),
        (70, 400, 2, 1, 3, 3, 0),
    ]


def test_comments_are_counted_exactly_once_across_restart(inputs, run_with_a_stop):
    inputs.add("forum_comments", comment("a", "t", 2, created_utc=KICKOFF_EPOCH + 300))
    forum.update_comment_rates(inputs.workspace)
    inputs.add(
        "forum_comments",
        comment("a", "t", 2, created_utc=KICKOFF_EPOCH + 300),
        comment("b", "t", None, created_utc=KICKOFF_EPOCH + 299),
        comment("c", "t", created_utc=0),
    )
    run_with_a_stop(forum.update_comment_rates)
    inputs.add("forum_comments", comment("d", "t", 5))
    rates_df = forum.update_comment_rates(inputs.workspace).rows
    assert collect_sorted_tuples(rates_df, "comment_count", "score_sum") == [
        (1, 2),
        (2, 5),
    ]


def test_comments_are_buffered_until_thread_arrives(inputs, run_with_a_stop):
    early_comments = [comment(f"c{n:02d}", "t", n) for n in range(12)]
    inputs.add("forum_comments", *early_comments, comment("lost", "never"))
    assert forum.update_thread_documents(inputs.workspace).rows.isEmpty()

    inputs.add("forum_threads", thread("t", "Edited", fetch_id=2))
    inputs.add(
        "forum_comments",
        early_comments[0],
        early_comments[11],
        comment("best", "t", 99),
    )
    run_with_a_stop(forum.update_thread_documents)
    inputs.add("forum_threads", thread("t", "Original", fetch_id=1))

    [document] = rows_of(forum.update_thread_documents(inputs.workspace).rows)
    assert (document["title"], document["comment_count"]) == ("Edited", 13)
    assert [top_comment["score"] for top_comment in document["comments"]] == [
        99,
        *range(11, 2, -1),
    ]
    assert document["comments"][0]["body"] == "what a game"


def test_missing_checkpoint_fails_stream_to_prevent_data_loss(inputs, tmp_path):
    inputs.add("match_feed", delivery(1, match(1)))
    matches.update_scoreboard(inputs.workspace)
    (inputs.warehouse / "checkpoints").rename(tmp_path / "lost")
    inputs.add("match_feed", delivery(2, match(2)))
    with pytest.raises(StreamingQueryException, match="was written by stream"):
        matches.update_scoreboard(inputs.workspace)


def test_weather_and_match_join_in_either_arrival_order(inputs):
    inputs.add("match_docs", match(1), match(3))
    inputs.add(
        "weather_docs", {"match_id": 2, **weather(temperature_2m=[9, 1, None, 2, 9])}
    )
    assert matches.attach_weather(inputs.workspace).rows.isEmpty()
    inputs.add("match_docs", match(2))
    inputs.add("weather_docs", {"match_id": 1, **weather()})
    joined_df = matches.attach_weather(inputs.workspace).rows
    assert collect_sorted_tuples(joined_df, "match_id", "temperature_2m") == [
        (1, 10.0),
        (2, 1.0),
    ]
    assert matches.attach_weather(inputs.workspace).counts == {"weather": 0}


def test_stream_with_trigger_interval_runs_until_stopped(spark, inputs):
    def wait_for_rows(expected_count: int) -> None:
        deadline = time.monotonic() + 120
        while len(inputs.commits()) < expected_count:
            assert time.monotonic() < deadline and not stream_future.done()
            time.sleep(0.2)
        assert inputs.workspace.read(matches.SCOREBOARD).count() == expected_count

    with ThreadPoolExecutor() as pool:
        stream_future = pool.submit(
            matches.update_scoreboard, inputs.workspace, EVERY_SECOND
        )
        try:
            for n in (1, 2):
                inputs.add("match_feed", delivery(n, match(n)))
                wait_for_rows(n)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert stream_future.result().counts == {"scoreboard": 2}
