"""Test model quality on sf0.1 (the smallest scale with enough data) and robustness on any input."""

import math
from collections import Counter
from datetime import UTC, datetime

import numpy as np
import pytest

from tests.support.datasets import Dataset, rows_of, collect_sorted_tuples
from tests.support.samples import entry, match, standings, weather
from touchline.analytics.results import read_results
from touchline.analytics.sql import RESULTS
from touchline.models import mood, outcome, queries
from touchline.models.regimes import WEATHER_REGIMES, cluster_weather
from touchline.weather.readings import MAIN_MEASURES
from touchline.weather.sql import HOURLY_READINGS, OBSERVED_MEANS

CUTOFF = datetime(2024, 7, 1)
CUTOFF_EPOCH = int(CUTOFF.replace(tzinfo=UTC).timestamp())
SENTIMENTS = ("positive", "negative", "neutral")


@pytest.fixture(scope="module")
def large(spark, data_root):
    return Dataset(spark, data_root / "sf0.1")


def outcome_losses(dataset) -> list[tuple[float, float]]:
    """Validate outcome predictions and return the (model, baseline) log loss for each."""
    train_counts, test_labels = Counter(), {}
    for result in dataset.sql(RESULTS):
        actual = "DHA"[np.sign(result["home_goals"] - result["away_goals"])]
        if result["kickoff"] < CUTOFF:
            train_counts[actual] += 1
        else:
            test_labels[result["match_id"]] = actual
    rows = dataset.run(queries.match_outcome_model)
    losses = []
    assert sorted((row["match_id"], row["actual"]) for row in rows) == sorted(
        test_labels.items()
    )
    for row in rows:
        probs = {"H": row["p_home"], "D": row["p_draw"], "A": row["p_away"]}
        assert all(0 < p < 1 for p in probs.values()) and math.isclose(
            sum(probs.values()), 1
        )
        prior = train_counts[row["actual"]] / train_counts.total()
        losses.append((-math.log(probs[row["actual"]]), -math.log(prior)))
    return losses


def mood_hits(dataset) -> list[bool]:
    """Validate sentiment predictions and return whether each held-out prediction is correct."""
    comments = {row["comment_id"]: row for row in dataset.table("forum_comments")}
    rows = dataset.run(queries.comment_mood_model)
    mood_by_body = {}
    hits = []
    assert sorted(row["comment_id"] for row in rows) == sorted(comments)
    for row in rows:
        source = comments[row["comment_id"]]
        pre_cutoff = (
            source["body"] is not None
            and 0 < (source["created_utc"] or 0) < CUTOFF_EPOCH
        )
        assert row["used_for_training"] is (
            source["label_mood"] in SENTIMENTS and pre_cutoff
        )
        assert row["mood"] == mood_by_body.setdefault(source["body"] or "", row["mood"])
        assert row["mood"] in SENTIMENTS and 0 <= row["confidence"] <= 1
        if source["label_mood"] in SENTIMENTS and not pre_cutoff:
            hits.append(row["mood"] == source["label_mood"])
    return hits


def humidity_errors(dataset) -> list[tuple[float, float]]:
    """Validate estimates and return the (model, baseline) absolute error per observed value."""
    train_values, expected = [], {}
    for reading in dataset.sql(HOURLY_READINGS):
        observed = reading["relativehumidity_2m"]
        if None in (
            reading["reading_time"],
            reading["temperature_2m"],
            reading["dewpoint_2m"],
        ):
            continue
        if reading["reading_time"] < CUTOFF and observed is not None:
            train_values.append(observed)
        else:
            expected[reading["match_id"], reading["hour_index"]] = observed
    rows = dataset.run(queries.humidity_gap_fill)
    assert {
        (row["match_id"], row["hour_index"]): row["observed"] for row in rows
    } == expected
    assert len(rows) == len(expected) and all(
        0 <= row["estimate"] <= 100 for row in rows
    )
    mean = sum(train_values) / (len(train_values) or 1)
    labeled = [row for row in rows if row["observed"] is not None]
    return [
        (abs(row["observed"] - row["estimate"]), abs(row["observed"] - mean))
        for row in labeled
    ]


def test_outcome_model_beats_class_prior_baseline(large):
    model_loss, baseline_loss = np.mean(outcome_losses(large), axis=0)
    assert model_loss < 0.97 * baseline_loss


def test_sentiment_model_accuracy_on_held_out_comments(large):
    assert np.mean(mood_hits(large)) >= 0.85


def test_humidity_model_beats_mean_baseline(large):
    model_mae, baseline_mae = np.mean(humidity_errors(large), axis=0)
    assert model_mae < baseline_mae / 5


def test_weather_clusters_are_compact(large):
    features = {
        row["match_id"]: [row[name] for name in MAIN_MEASURES]
        for row in large.sql(OBSERVED_MEANS)
        if all(row[name] is not None for name in MAIN_MEASURES)
    }
    rows = large.run(queries.weather_regimes)
    assert sorted(row["match_id"] for row in rows) == sorted(features)
    values = np.array([features[row["match_id"]] for row in rows])
    scaled = (values - values.mean(axis=0)) / values.std(axis=0)
    regimes = np.array([row["regime"] for row in rows])
    centroids = np.array(
        [scaled[regimes == regime].mean(axis=0) for regime in range(6)]
    )
    distances = np.linalg.norm(scaled[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(rows)), regimes]
    assert np.allclose(assigned_distances, [row["distance"] for row in rows])
    assert np.mean(distances.argmin(axis=1) == regimes) >= 0.97
    assert np.sum(assigned_distances**2) <= 0.5 * np.sum(scaled**2)


@pytest.mark.parametrize("check", [outcome_losses, mood_hits, humidity_errors])
def test_models_score_every_row_of_dirty_input(dataset, check):
    check(dataset)


def test_outcome_features_do_not_leak_match_day_or_future_data(inputs):
    def collect_match_features():
        features_df = outcome.build_outcome_features(
            read_results(inputs.workspace), inputs.workspace.input("standings_docs")
        )
        return rows_of(features_df.filter("match_id = 5"))

    inputs.add("match_docs", match(1, days=-7), match(5))
    inputs.add("standings_docs", standings(-7, entry(1)))
    before = collect_match_features()
    assert before[0]["margin"] > 0 and before[0]["published_points"] > 0
    inputs.add(
        "match_docs", match(2, goals=(0, 9), days=-0.5), match(9, goals=(0, 9), days=3)
    )
    inputs.add("standings_docs", standings(0, entry(2)), standings(3, entry(2)))
    assert collect_match_features() == before


@pytest.mark.parametrize("temperatures", [[], [4.0], [4.0, 4.0, 22.0]])
def test_weather_clustering_handles_fewer_matches_than_clusters(inputs, temperatures):
    constant_series = {name: [0.1] * 5 for name in MAIN_MEASURES}
    for match_id, temperature in enumerate(temperatures):
        inputs.add("match_docs", match(match_id))
        series = {**constant_series, "temperature_2m": [temperature] * 5}
        inputs.add("weather_docs", {"match_id": match_id, **weather(**series)})
    assignments_df = cluster_weather(inputs.workspace).rows
    assert collect_sorted_tuples(assignments_df, "distance") == [(0.0,)] * len(
        temperatures
    )
    written = collect_sorted_tuples(
        inputs.workspace.read(WEATHER_REGIMES), "temperature_2m", "match_count"
    )
    assert written == sorted(Counter(temperatures).items())
