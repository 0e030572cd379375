import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import UTC
from itertools import product, starmap
from math import prod
from statistics import mean, multimode

import numpy as np
import pytest

from tests.support import brute_force
from tests.support.brute_force import epoch_to_date, get_nested_field
from tests.support.datasets import (
    Dataset,
    assert_same_rows,
    rows_of,
    collect_sorted_tuples,
)
from tests.support.samples import COMPETITION, SEASON, comment, delivery, match
from touchline.analytics import queries, sql
from touchline.analytics.elo import elo_ratings
from touchline.analytics.results import read_results, compute_rolling_form
from touchline.analytics.strength import compute_colley_ratings
from touchline.matches.sql import STORED_MATCHES
from touchline.weather.sql import HOURLY_READINGS

TIMED_COMMENTS = "SELECT DISTINCT * FROM forum_comments WHERE created_utc > 0"
ANONYMOUS = {None, "", "None"}


@pytest.fixture
def lopsided(inputs):
    """Skewed results in which one team plays half of all games, often with tied kickoff times."""
    rng = random.Random(3)
    games = [
        match(
            match_id,
            *(rng.sample(range(2, 14), 2) if match_id % 2 else (1, rng.randint(2, 13))),
            goals=(rng.randint(0, 3), rng.randint(0, 2) * (match_id > 150)),
            days=match_id // 7,
            competition={**COMPETITION, "id": 70 + (match_id % 9 == 0)},
        )
        for match_id in range(240)
    ]
    inputs.add("match_docs", *games)
    return inputs


def expected_elo(dataset):
    ratings, rows = defaultdict(lambda: 1500.0), []
    for game in dataset.sql(f"{sql.RESULTS} ORDER BY kickoff, match_id"):
        home, away = (
            (game["competition_id"], game[side]) for side in ("home_id", "away_id")
        )
        row = {name: game[name] for name in ("match_id", "competition_id")}
        row.update(home_before=ratings[home], away_before=ratings[away])
        actual_score = (1 + np.sign(game["home_goals"] - game["away_goals"])) / 2
        delta = 20 * (
            actual_score - 1 / (1 + 10 ** ((ratings[away] - ratings[home]) / 400))
        )
        ratings[home] += delta
        ratings[away] -= delta
        rows.append({**row, "home_after": ratings[home], "away_after": ratings[away]})
    return rows


def expected_strength(dataset):
    team_results = dataset.sql(sql.TEAM_RESULTS)
    teams = sorted({row["team_id"] for row in team_results})
    team_index = {team: index for index, team in enumerate(teams)}
    matrix = 2 * np.eye(len(teams))
    team_stats = defaultdict(Counter)
    for row in team_results:
        team_id = row["team_id"]
        opponent_id = row["home_id"] + row["away_id"] - row["team_id"]
        matrix[team_index[team_id], [team_index[team_id], team_index[opponent_id]]] += [
            1,
            -1,
        ]
        team_stats[team_id].update(["games", row["outcome"]])
    rhs = [1 + (team_stats[team]["W"] - team_stats[team]["L"]) / 2 for team in teams]
    return [
        {
            "team_id": team,
            "games": team_stats[team]["games"],
            "wins": team_stats[team]["W"],
            "losses": team_stats[team]["L"],
            "rating": float(rating),
        }
        for team, rating in zip(teams, np.linalg.solve(matrix, rhs))
    ]


def test_elo_matches_python_reference(dataset):
    assert_same_rows(dataset.run(queries.elo_ratings), expected_elo(dataset))


def test_elo_matches_reference_across_slices(lopsided):
    ratings_df = elo_ratings(read_results(lopsided.workspace), slice_rows=60)
    assert_same_rows(rows_of(ratings_df), expected_elo(lopsided), tolerance=1e-12)


def test_colley_ratings_match_dense_solver(dataset):
    assert_same_rows(
        dataset.run(queries.team_strength_ratings), expected_strength(dataset)
    )


def test_colley_ratings_match_dense_solver_across_blocks(lopsided):
    ratings_df = compute_colley_ratings(read_results(lopsided.workspace), block_teams=5)
    assert_same_rows(rows_of(ratings_df), expected_strength(lopsided))


def test_expected_points_match_sql_and_title_probabilities_sum_to_one(dataset):
    rows = dataset.run(queries.season_outlook)
    totals = Counter()
    for row in rows:
        totals[row["competition_id"], row["season_id"]] += row.pop("title_chance")
    assert_same_rows(rows, dataset.sql(sql.EXPECTED_POINTS))
    assert list(totals.values()) == pytest.approx([1] * len(totals))


def test_title_probabilities_match_exhaustive_enumeration(inputs):
    games = [
        match(1, 1, 2),
        match(2, 3, 4, goals=(0, 0)),
        match(3, 1, 5, status="AWARDED"),
    ]
    pairings = [(2, 1), (2, 3), (3, 1), (4, 2), (4, 3)]
    fixtures = [
        match(-n, *pair, days=9, status="TIMED") for n, pair in enumerate(pairings)
    ]
    overdue = match(20, 6, 1, status="TIMED")
    past_season = match(21, season={**SEASON, "id": 399})
    inputs.add(
        "match_feed",
        *starmap(delivery, enumerate([*games, *fixtures, overdue, past_season])),
    )
    wins = Counter({1: 2})
    draws = Counter({3: 1, 4: 1})
    losses = Counter({2: 1, 5: 1})
    outcomes = [
        [
            (1 + wins[home] + losses[away], {home: 3}),
            (1 + draws[home] + draws[away], {home: 1, away: 1}),
            (1 + wins[away] + losses[home], {away: 3}),
        ]
        for home, away in pairings
    ]
    title_weights = Counter({5: 0})
    for scenario in product(*outcomes):
        points = sum(
            (Counter(gains) for _, gains in scenario), Counter({1: 6, 3: 1, 4: 1})
        )
        leaders = [team for team in points if points[team] == max(points.values())]
        title_weights.update(
            dict.fromkeys(
                leaders, prod(weight for weight, _ in scenario) / len(leaders)
            )
        )
    actual = {
        row["team_id"]: row["title_chance"]
        for row in inputs.run(queries.season_outlook)
    }
    assert actual == pytest.approx(
        {k: v / title_weights.total() for k, v in title_weights.items()}, abs=0.012
    )


def test_rolling_form_and_unbeaten_runs_span_slice_boundaries(lopsided):
    expected = lopsided.sql(sql.ROLLING_FORM)
    assert max(row["unbeaten_run"] for row in expected) > 70
    assert_same_rows(
        rows_of(compute_rolling_form(read_results(lopsided.workspace), slices=120)),
        expected,
    )


def test_phase_activity(dataset):
    kickoffs = {row["id"]: row["kickoff"] for row in dataset.sql(STORED_MATCHES)}
    match_by_thread = {
        link["thread_id"]: link["match_id"]
        for link in brute_force.best_matches(dataset)
    }
    groups = defaultdict(list)
    for row in dataset.sql(TIMED_COMMENTS):
        if (match_id := match_by_thread.get(row["thread_id"])) is not None:
            offset_seconds = (
                row["created_utc"] - kickoffs[match_id].replace(tzinfo=UTC).timestamp()
            )
            phase = (
                "before"
                if offset_seconds < 0
                else "during" if offset_seconds <= 7_200 else "after"
            )
            groups[match_id, phase].append(row)
    expected = [
        {
            "match_id": match_id,
            "phase": phase,
            "comment_count": len(rows),
            "fan_count": len({row["author"] for row in rows} - ANONYMOUS),
            "score_sum": sum(row["score"] or 0 for row in rows),
        }
        for (match_id, phase), rows in groups.items()
    ]
    assert_same_rows(dataset.run(queries.comment_phase_activity), expected)


def test_fan_reach_is_within_five_percent(dataset):
    fans = defaultdict(set, {("all", "all"): set()})
    for row in dataset.sql(TIMED_COMMENTS):
        if row["author"] not in ANONYMOUS:
            fans["all", "all"].add(row["author"])
            if day := epoch_to_date(row["created_utc"]):
                fans["day", f"{day}"].add(row["author"])
                fans["month", f"{day:%Y-%m}"].add(row["author"])
    rows = dataset.run(queries.approx_fan_reach)
    assert sorted((row["grain"], row["span"]) for row in rows) == sorted(fans)
    for row in rows:
        exact_count = len(fans[row["grain"], row["span"]])
        assert row["fan_estimate"] == pytest.approx(exact_count, rel=0.05, abs=2)


def test_quantile_rank_error_is_within_one_percent(dataset):
    areas = {
        row["id"]: get_nested_field(row, "area", "name")
        for row in dataset.table("match_docs")
    }
    groups = defaultdict(list)
    for reading in dataset.sql(HOURLY_READINGS):
        area = areas.get(reading["match_id"])
        for measure in ("temperature_2m", "windspeed_10m", "precipitation"):
            if None not in (area, reading["reading_time"], reading[measure]):
                groups[area, reading["reading_time"].month, measure].append(
                    reading[measure]
                )
    rows = dataset.run(queries.approx_weather_quantiles)
    assert len(rows) == len(groups)
    for row in rows:
        values = sorted(groups[row["area_name"], row["month_number"], row["measure"]])
        assert row["value_count"] == len(values)
        for column, quantile in (("p05", 0.05), ("p50", 0.5), ("p95", 0.95)):
            assert row[column] in values
            assert bisect_left(values, row[column]) <= (quantile + 0.01) * len(values)
            assert bisect_right(values, row[column]) >= (quantile - 0.01) * len(values)


def test_representative_comments_belong_to_their_match(dataset):
    threads_by_match = {
        record["match_id"]: {
            get_nested_field(thread, "thread_id") for thread in record["threads"] or []
        }
        for record in dataset.table("discussion_docs")
    }
    rows = dataset.run(queries.representative_fan_comment)
    assert (
        len({row["match_id"] for row in rows})
        == len(rows)
        >= 0.8 * len(threads_by_match)
    )
    assert all(
        row["thread_id"] in threads_by_match[row["match_id"]] and row["body"]
        for row in rows
    )


def test_representative_comments_match_held_out_mood_labels(inputs):
    # Synthetic comments. The minority moods share rare words, which must not determine the result.
    text_by_mood = {
        "positive": "brilliant joy",
        "negative": "awful shame",
        "neutral": "team news",
    }
    rng, moods, comments = random.Random(5), {}, []
    for match_id in range(40):
        dominant_mood, *other_moods = rng.sample(sorted(text_by_mood), 3)
        moods[str(match_id)] = dominant_mood
        for index, mood in enumerate([dominant_mood] * 4 + other_moods * 3):
            rare_words = " ".join(
                f"{'abcdefg'[match_id % 7] * (3 + match_id // 7)}{suffix}"
                for suffix in "xyz"
            )
            body = text_by_mood[mood] + f" {rare_words}" * (mood != dominant_mood)
            label = mood if match_id < 10 else None
            comments.append(
                comment(
                    f"{match_id}-{index}", f"t{match_id}", body=body, label_mood=label
                )
            )
    inputs.add("forum_comments", *comments)
    records = (
        {"match_id": key, "threads": [{"thread_id": f"t{key}"}]} for key in moods
    )
    inputs.add("discussion_docs", *records)
    result_df = queries.representative_fan_comment(inputs.spark, inputs.folder)
    expected = sorted(
        (key, text_by_mood[mood], mood, 0.4) for key, mood in moods.items()
    )
    assert (
        collect_sorted_tuples(result_df, "match_id", "body", "mood", "mood_share")
        == expected
    )


def test_representative_comments_beat_random_baseline_on_held_out_threads(
    inputs, data_root, record_property
):
    labelled = Dataset(inputs.spark, data_root / "sf0.1").sql(
        "SELECT DISTINCT * FROM forum_comments "
        "WHERE thread_id IS NOT NULL AND comment_id IS NOT NULL AND label_mood IS NOT NULL"
    )
    labels = defaultdict(dict)
    for row in labelled:
        labels[row["thread_id"]][row["comment_id"]] = row["label_mood"]
    held_out = {key for key, moods in labels.items() if len(moods) >= 5}
    masked = (
        r | {"label_mood": None} if r["thread_id"] in held_out else r for r in labelled
    )
    records = ({"match_id": key, "threads": [{"thread_id": key}]} for key in held_out)
    inputs.add("forum_comments", *masked)
    inputs.add("discussion_docs", *records)
    hits, baseline_rates = [], []
    for row in inputs.run(queries.representative_fan_comment):
        moods = labels[row["thread_id"]]
        dominant_moods = multimode(moods.values())
        hits.append(moods[row["comment_id"]] in dominant_moods)
        baseline_rates.append(mean(mood in dominant_moods for mood in moods.values()))
    record_property("majority_mood", (len(hits), mean(hits), mean(baseline_rates)))
    assert len(hits) > 100 and mean(hits) > mean(baseline_rates) + 0.1


def test_representative_comment_prefers_majority_opinion_over_top_score(inputs):
    # The comments are synthetic.
    stored_comment = {"id": "c0", "body": "the keeper was dreadful", "score": 2}
    inputs.add(
        "discussion_docs",
        {
            "match_id": "1",
            "threads": [{"thread_id": "t1", "comments": [stored_comment, None]}, None],
        },
        {"match_id": "2", "threads": [{"thread_id": "t2"}]},
        {"match_id": "3", "threads": [{"thread_id": "t3"}]},
    )
    inputs.add(
        "forum_comments",
        comment("c1", "t1", 3, body="dreadful keeper, dreadful defence"),
        comment("c2", "t1", 2, body="our defence looked dreadful again"),
        *[comment("c3", "t1", 900, body="anyone selling tickets?")] * 3,
        comment("c4", "t1", 999, body="[deleted]"),
        comment("c5", "t2", None, body="lonely voice"),
        comment("c6", "t3", body=None),
    )
    result_df = queries.representative_fan_comment(inputs.spark, inputs.folder)
    assert collect_sorted_tuples(result_df, "match_id", "comment_id", "candidates") == [
        ("1", "c1", 4),
        ("2", "c5", 1),
    ]
