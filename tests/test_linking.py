import random
from collections import Counter, defaultdict
from functools import cache
from itertools import chain, combinations, pairwise
from statistics import mean

import pytest
from pyspark.sql.functions import lit

from tests.support import brute_force
from tests.support.brute_force import cleaned, get_nested_field
from tests.support.datasets import assert_same_rows, rows_of, collect_sorted_tuples
from tests.support.samples import (
    KICKOFF,
    KICKOFF_EPOCH,
    comment,
    delivery,
    league,
    match,
    team,
    thread,
)
from touchline.discussions.records import DISCUSSION_STORE
from touchline.discussions.sql import VALIDATED_THREADS, CURRENT_THREADS, TOP_COMMENTS
from touchline.discussions.threads import get_latest_threads
from touchline.leagues.sql import LATEST_VALID_LEAGUES
from touchline.linking import profiles, queries, search
from touchline.linking.jobs import link_all_threads, link_recent_threads
from touchline.matches.processed import read_matches
from touchline.workspace import Workspace

FLAIRS = ["Post Match Thread", ":Match_thread:Match Thread"]


def team_names(dataset):
    feed = dataset.table("match_feed")
    sides = [row[side] for row in feed for side in ("home_team", "away_team")]
    return {
        (get_nested_field(side, "id"), get_nested_field(side, "name"))
        for side in sides + dataset.table("stored_teams")
    }


def stored_threads(dataset):
    for record in dataset.table("discussion_docs"):
        for index, stored_thread in enumerate(record["threads"] or []):
            texts = [
                (get_nested_field(stored_thread, name) or "").lower()
                for name in ("title", "body")
            ]
            yield {
                "match_id": record["match_id"],
                "thread_index": index,
            }, record, *texts


@cache
def expected_choices(dataset):
    """Return the expected links for valid threads and the thread selected for each linked match."""
    valid_threads = {
        row["thread_id"]: row
        for row in dataset.sql(VALIDATED_THREADS)
        if not row["errors"]
    }
    links = [
        link
        for link in brute_force.best_matches(dataset)
        if link["thread_id"] in valid_threads
    ]
    stored_by_match = {
        row["match_id"]: row["threads"] or []
        for row in dataset.table("discussion_docs")
    }
    comment_ids = defaultdict(list)
    candidates = defaultdict(list)
    for row in dataset.sql(f"{TOP_COMMENTS} ORDER BY comment_rank"):
        comment_ids[row["thread_id"]].append(row["comment_id"])
    for link in links:
        if link["match_id"] is not None:
            candidates[link["match_id"], link["thread_date"]].append(
                valid_threads[link["thread_id"]]
            )
    choices = []
    for (match_id, match_date), threads in candidates.items():
        selected = min(
            (row for row in threads if row["flair"] in FLAIRS),
            key=lambda row: (
                FLAIRS.index(row["flair"]),
                row["created_utc"],
                row["thread_id"],
            ),
            default=None,
        )
        existing_threads = stored_by_match.get(str(match_id))
        if selected is None:
            outcome = "no_flair"
        elif existing_threads is None:
            outcome = "inserted"
        else:
            is_known = selected["thread_id"] in [
                get_nested_field(entry, "thread_id") for entry in existing_threads
            ]
            outcome = "known" if is_known else "replaced"
        choices.append(
            {
                "match_id": match_id,
                "match_date": match_date,
                "outcome": outcome,
                "thread_id": get_nested_field(selected, "thread_id"),
                "thread_type": get_nested_field(selected, "flair"),
                "comment_ids": selected and comment_ids[selected["thread_id"]],
            }
        )
    return links, choices


def test_clean_names(dataset):
    names = {name for _, name in team_names(dataset) if name is not None}
    expected = [{"name": name, "clean_name": cleaned(name)} for name in names]
    assert_same_rows(dataset.run(queries.team_name_clean), expected)


def test_identity_clusters(dataset):
    names = defaultdict(set)
    for team_id, name in team_names(dataset):
        if team_id is not None:
            names[team_id] |= {cleaned(name)} - {""}
    expected = []
    for team_id, aliases in names.items():
        cluster, cluster_names = {team_id}, set(aliases)
        while neighbors := {
            other for other in names.keys() - cluster if names[other] & cluster_names
        }:
            cluster |= neighbors
            cluster_names = cluster_names.union(*(names[other] for other in neighbors))
        sizes = {"cluster_size": len(cluster), "name_count": len(aliases)}
        expected.append({"team_id": team_id, "cluster_id": min(cluster), **sizes})
    assert_same_rows(dataset.run(queries.team_identity_clusters), expected)


def test_title_similarity(dataset):
    expected = [
        {
            **key,
            "home_similarity": brute_force.word_set_ratio(
                cleaned(record["home_team"]), title
            ),
            "away_similarity": brute_force.word_set_ratio(
                cleaned(record["away_team"]), title
            ),
        }
        for key, record, title, _ in stored_threads(dataset)
    ]
    assert_same_rows(dataset.run(queries.title_team_similarity), expected)


def test_competition_similarity(dataset):
    expected = []
    for key, record, *texts in stored_threads(dataset):
        name = (record["competition"] or "").lower()
        title_score, body_score = (
            brute_force.partial_ratio(name, text) for text in texts
        )
        expected.append(
            {**key, "title_similarity": title_score, "body_similarity": body_score}
        )
    assert_same_rows(dataset.run(queries.competition_similarity), expected)


def test_best_match_equals_brute_force(dataset):
    assert_same_rows(
        dataset.run(queries.thread_match_best), brute_force.best_matches(dataset)
    )


def test_best_match_with_aliases_equals_brute_force(dataset):
    aliases = {row["id"]: row["aliases"] for row in dataset.sql(LATEST_VALID_LEAGUES)}
    expected = brute_force.best_matches(dataset, aliases)
    assert_same_rows(dataset.run(queries.thread_match_aliases), expected)


def test_fast_match_has_high_recall_and_no_invalid_links(dataset):
    exact = {row["thread_id"]: row for row in brute_force.best_matches(dataset)}
    fast = {row["thread_id"]: row for row in dataset.run(queries.thread_match_fast)}
    threads = {row["thread_id"]: row for row in dataset.sql(CURRENT_THREADS)}
    matches = {row["id"]: row for row in dataset.table("match_docs")}
    assert fast.keys() == exact.keys()
    for thread_id, row in fast.items():
        if row["match_id"] is not None:
            score = brute_force.match_score(
                threads[thread_id], matches[row["match_id"]]
            )
            assert row["match_score"] == pytest.approx(score) and score > 75
    for min_score, max_miss_rate, allowed_misses in ((100, 0, 0), (75, 0.15, 3)):
        linked = [
            row for row in exact.values() if (row["match_score"] or 0) >= min_score
        ]
        missed = [
            row
            for row in linked
            if fast[row["thread_id"]]["match_id"] != row["match_id"]
        ]
        assert len(missed) <= max(max_miss_rate * len(linked), allowed_misses)


def collapse_to_single_date(spark, data_root, day_step: int) -> tuple:
    """Sample one date in every `day_step` and move their threads and matches to a single date."""
    workspace = Workspace.scratch(spark, data_root / "sf0.1")
    threads_df = get_latest_threads(workspace.input("forum_threads"))
    threads_df = threads_df.filter(f"(created_utc DIV 86400) % {day_step} = 0")
    matches_df = read_matches(workspace).filter(
        f"unix_date(match_date) % {day_step} = 0"
    )
    matches_df = matches_df.withColumn("match_date", lit(KICKOFF.date()))
    return threads_df.withColumn("created_utc", lit(KICKOFF_EPOCH)), matches_df


def test_comparisons_scale_roughly_linearly_with_daily_volume(spark, data_root):
    counts = [
        search.search_candidates(
            *collapse_to_single_date(spark, data_root, day_step)
        ).effort()
        for day_step in (4, 2, 1)
    ]
    for smaller, larger in pairwise(counts):
        assert all(larger[name] <= 2.5 * smaller[name] for name in smaller), counts


def test_fast_match_miss_rate_stays_within_tolerance_under_date_skew(spark, data_root):
    threads_df, matches_df = collapse_to_single_date(spark, data_root, 3)
    exact, fast = (
        set(
            collect_sorted_tuples(
                search.find_best_matches(
                    threads_df, matches_df, exact_from=threshold
                ).dropna()
            )
        )
        for threshold in (75, queries.HIGH_CONFIDENCE_SCORE)
    )
    missed = [score for *_, score in exact - fast]
    assert (
        len(exact) > 2000
        and len(missed) < 0.15 * len(exact)
        and max(missed, default=0) < 100
    )


def test_accuracy_by_score_bucket(dataset):
    labelled_threads = dataset.sql(f"FROM ({CURRENT_THREADS}) WHERE is_labelled")
    labels = {row["thread_id"]: row["label_match_id"] for row in labelled_threads}
    buckets = defaultdict(list)
    for link in brute_force.best_matches(dataset):
        if link["thread_id"] in labels:
            bucket = link["match_score"] and round(link["match_score"], 6) // 5 * 5
            buckets[bucket].append(link["match_id"] == labels[link["thread_id"]])
    expected = [
        {
            "score_from": bucket,
            "threads": len(hits),
            "right_answers": sum(hits),
            "accuracy": mean(hits),
        }
        for bucket, hits in buckets.items()
    ]
    assert_same_rows(dataset.run(queries.thread_match_accuracy), expected)


def test_search_stays_exact_on_high_volume_date_without_rare_tokens(
    inputs, monkeypatch
):
    monkeypatch.setattr(profiles, "SHELF_FIXTURES", 10)
    monkeypatch.setattr(search, "AISLE_SHELVES", 10)
    rng = random.Random(5)
    words = ["ab", "abba", "bab", "a", "united", "unite", "ted", "nit", "v", "é"]

    def random_phrase(max_words: int) -> str:
        return " ".join(rng.choices(words, k=rng.randint(0, max_words)))

    def random_title() -> str:
        separator = rng.choice([" vs ", " v ", " 1-0 ", " 11--1 ", ""])
        return (
            rng.choice(["", "x"])
            + random_phrase(2)
            + separator
            + random_phrase(3)
            + rng.choice(["", "y"])
        )

    matches = [
        match(
            i,
            goals=rng.choices([0, 1, -1, None], k=2),
            home_team={"name": random_phrase(3)},
            away_team={"name": random_phrase(2)},
            competition={"name": random_phrase(2)},
        )
        for i in range(150)
    ]
    threads = [
        thread(f"t{i}", random_title(), body=random_phrase(3), flair=rng.choice(FLAIRS))
        for i in range(150)
    ]
    inputs.add("match_docs", *matches)
    inputs.add("forum_threads", *threads)
    expected = brute_force.best_matches(inputs)
    assert sum(row["match_id"] is not None for row in expected) > 50
    assert_same_rows(inputs.run(queries.thread_match_best), expected)


def run_search(inputs) -> search.SearchStages:
    threads_df = get_latest_threads(inputs.workspace.input("forum_threads"))
    return search.search_candidates(threads_df, read_matches(inputs.workspace))


def test_each_distinct_name_is_compared_once(inputs):
    teams = [{"name": f"real {letter * 3} united"} for letter in "abcdefghijkl"]
    pairings = enumerate(combinations(teams, 2))
    inputs.add(
        "match_docs", *(match(n, home_team=a, away_team=b) for n, (a, b) in pairings)
    )
    inputs.add(
        "forum_threads", thread("t", "real united vs real united", body="a draw")
    )
    stages = run_search(inputs)
    assert_same_rows(rows_of(stages.links()), brute_force.best_matches(inputs))
    assert stages.effort() == {"teams": 12, "titles": 1, "bodies": 1}


def test_competition_aliases_do_not_duplicate_team_comparisons(inputs):
    inputs.add("match_docs", match(1, competition={"id": 7, "name": "Crown Division"}))
    threads_df = get_latest_threads(inputs.frame("forum_threads", thread("t")))
    aliases_df = inputs.spark.sql(
        "SELECT 7L AS competition_id, array('Top Crown', 'CRD') AS aliases"
    )
    assert (
        search.search_candidates(
            threads_df, read_matches(inputs.workspace), aliases_df
        ).effort()["teams"]
        == 2
    )


def test_search_prunes_most_leagues_for_threads_about_unknown_matches(
    inputs, monkeypatch
):
    monkeypatch.setattr(search, "QUEUE_THREADS", 7, raising=False)
    rng = random.Random(3)

    def random_name() -> str:
        return "".join(
            rng.choice("bdgklmnrstvz") + rng.choice("aeiou") for _ in range(5)
        )

    fields = "home_team", "away_team", "competition"
    matches = [
        match(n, **{field: {"name": random_name()} for field in fields})
        for n in range(200)
    ]
    titles = [f"{random_name()} 2-1 {random_name()}" for _ in range(20)]
    threads = [
        thread(title, title, body=f"about {random_name()}", flair=FLAIRS[0])
        for title in titles
    ]
    inputs.add("match_docs", *matches)
    inputs.add("forum_threads", *threads)
    stages = run_search(inputs)
    expected = brute_force.best_matches(inputs)
    assert sum(row["match_id"] is not None for row in expected) > 10
    assert_same_rows(rows_of(stages.links()), expected)
    assert stages.visits.count() <= 3 * len(threads)


def test_fast_match_links_misspelled_and_shortened_names(inputs):
    teams = {
        "home_team": {"name": "Bosdavaskia Unión"},
        "away_team": {"name": "St. Velkimuth-Dul"},
    }
    inputs.add(
        "match_docs", match(1, **teams), match(2, competition={"name": "Lesser Cup"})
    )
    inputs.add(
        "forum_threads",
        thread("t", "Bosdavaskai 2-1 Velkimuth", body="", flair=FLAIRS[0]),
    )
    [link] = inputs.run(queries.thread_match_fast)
    assert link["match_id"] == 1 and link["match_score"] < queries.HIGH_CONFIDENCE_SCORE


def generate_ambiguous_day(
    rng: random.Random, day: int
) -> tuple[list[dict], list[dict], list[dict]]:
    """Generate leagues, matches and threads from a few short, similar words that may repeat."""
    letters = rng.choice(["ab", "abc", "avs", "asfc", "abcdefg", "aeiourstln"])
    lengths = rng.choices([1, 2, 2, 4, 4, 9], k=rng.choice([3, 6, 15, 40]))
    words = ["".join(rng.choices(letters, k=length)) for length in lengths] + [
        "v",
        "É",
        "as",
    ]

    def random_phrase(max_words: int) -> str:
        return " ".join(rng.choices(words, k=rng.randint(1, max_words)))

    def random_title() -> str:
        match_doc = rng.choice(matches)
        separator = rng.choice([" vs ", " VS. ", " v v ", " 1-1 ", ""])
        pairing = (
            match_doc["home_team"]["name"]
            + separator
            + (match_doc["away_team"]["name"] or "")
        )
        return rng.choice(
            [
                random_phrase(1),
                random_phrase(4),
                random_phrase(9),
                pairing,
                f"x{pairing}y {random_phrase(2)}",
            ]
        )

    leagues = [league(10 * day + i, aliases=[random_phrase(2), None]) for i in (1, 2)]
    matches = [
        match(
            100 * day + i,
            days=day,
            goals=rng.choices([0, 1, 2, 11, -1, None], k=2),
            home_team={"name": random_phrase(3)},
            away_team={
                "name": rng.choice([random_phrase(3), f"{random_phrase(1)} " * 2, None])
            },
            competition={"id": 10 * day + i % 3, "name": random_phrase(2)},
        )
        for i in range(rng.choice([5, 40, 70]))
    ]
    bodies = [
        None,
        random_phrase(2),
        f"{random_phrase(4)} 11-2",
        f"{random_phrase(4)}-1-1",
    ]
    threads = [
        thread(
            f"t{day}_{i}",
            random_title(),
            body=rng.choice(bodies),
            flair=rng.choice(FLAIRS),
            created_utc=KICKOFF_EPOCH + 86_400 * day,
        )
        for i in range(40)
    ]
    return (
        [delivery(league_doc["id"], league_doc) for league_doc in leagues],
        matches,
        threads,
    )


def test_upper_bound_pruning_never_drops_best_match(inputs):
    rng = random.Random(11)
    days = [generate_ambiguous_day(rng, day) for day in range(40)]
    for table, batches in zip(
        ("league_feed", "match_docs", "forum_threads"), zip(*days)
    ):
        inputs.add(table, *chain(*batches))
    aliases = {row["id"]: row["aliases"] for row in inputs.table("league_feed")}
    expected = brute_force.best_matches(inputs, aliases)
    assert_same_rows(inputs.run(queries.thread_match_aliases), expected)


def test_large_body_is_scored_without_truncation(inputs):
    filler = "1 - 2 ... " * 300_000 + "7" * 50_000
    inputs.add("match_docs", match(1), match(2))
    inputs.add(
        "forum_threads",
        thread(
            "huge", body=f"{filler} it ended 1-2 in the CROWN DIVISION", flair=FLAIRS[0]
        ),
    )
    [link] = inputs.run(queries.thread_match_best)
    assert (link["match_id"], link["match_score"]) == (1, 165.0)


def test_link_selects_threads_from_latest_two_dates(dataset):
    links, choices = expected_choices(dataset)
    dates = sorted({link["thread_date"] for link in links} - {None})[-2:]
    expected = [choice for choice in choices if choice["match_date"] in dates]
    assert_same_rows(dataset.run(queries.thread_link), expected)


def test_backfill_reports_counts_for_every_date(dataset):
    links, choices = expected_choices(dataset)
    counts = defaultdict(Counter)
    for link in links:
        counts[link["thread_date"]].update(
            thread_count=1, unmatched=int(link["match_id"] is None)
        )
    for choice in choices:
        counts[choice["match_date"]][choice["outcome"]] += 1
    columns = ("thread_count", "unmatched", "inserted", "replaced", "known", "no_flair")
    expected = [
        {"thread_date": thread_date, **{name: daily_counts[name] for name in columns}}
        for thread_date, daily_counts in counts.items()
    ]
    assert_same_rows(dataset.run(queries.thread_link_backfill), expected)


def test_linking_upserts_whole_records_and_is_idempotent(inputs):
    inputs.add("match_docs", match(1), match(2, home_team=team(3), away_team=team(4)))
    inputs.add(
        "discussion_docs",
        {"match_id": "1", "threads": [{"thread_id": "old"}, {"thread_id": "older"}]},
        {"match_id": "002", "threads": [{"thread_id": "unrelated"}]},
    )
    later_timestamps = [KICKOFF_EPOCH + days * 86_400 for days in (1, 2, 3)]
    inputs.add(
        "forum_threads",
        thread("live"),
        thread("post", flair=FLAIRS[0], created_utc=KICKOFF_EPOCH + 7_200),
        thread("second", "Bolzeria v Kesmond Town | Crown Division"),
        *(thread(f"invalid{ts}", None, created_utc=ts) for ts in later_timestamps),
    )
    inputs.add("forum_comments", comment("c1", "post", 1), comment("c2", "post", 9))

    result = link_recent_threads(inputs.workspace)

    assert (result.counts["processed"], result.counts["skipped"]) == (2, 0)
    stored_df = inputs.workspace.read(DISCUSSION_STORE)
    assert collect_sorted_tuples(stored_df, "match_id", "threads.thread_id") == [
        ("002", ["unrelated"]),
        ("1", ["post"]),
        ("2", ["second"]),
    ]
    [record] = rows_of(stored_df.filter("match_id = '1'"))
    assert (record["home_team"], record["competition"]) == (
        "FC Vélmor",
        "Crown Division",
    )
    assert [entry["id"] for entry in record["threads"][0]["comments"]] == ["c2", "c1"]

    commits = inputs.commits()
    assert link_all_threads(inputs.workspace).counts["known"] == 2
    assert inputs.commits() == commits
