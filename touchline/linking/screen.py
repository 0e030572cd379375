"""Prune the fixture buckets that cannot contain a thread's best match, in blocks of bounded size.

Coincidental string similarity can score above the threshold, and no index finds those matches.
Every thread in a block is therefore compared with every name in it, using bit-parallel operations.
Only the buckets that survive pruning are emitted as rows for regular scoring.
"""

from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from touchline.functions.subsequence import (
    prefix_lcs_lengths,
    lcs_upper_bound,
    window_ratios,
)
from touchline.linking.scoring import (
    SCALE,
    SCORE_DECIMALS,
    SCORELINE_POINTS,
    VERSUS_POINTS,
)

# Input columns for each side of the cogroup, and the output schema.
_PROFILE_TYPES = {
    **dict.fromkeys(
        ("title", "clean_title", "title_words", "body", "posted_scores"), "string"
    ),
    **dict.fromkeys(("title_tally", "body_tally"), "long"),
    **dict.fromkeys(("title_words_length", "body_length"), "int"),
}
THREAD_COLUMNS = ("thread_id", *_PROFILE_TYPES, "visited")
BUCKET_COLUMNS = ("competition", "part", "name", "teams.words", "fixtures", "may_pair")
PREFILTER_SCHEMA = f"""thread_id string, day date, floor double, titles long, bodies long,
    rivals array<struct<competition string, part long>>,
    {", ".join(map(" ".join, _PROFILE_TYPES.items()))}"""

# A thread's buckets are compared in passes that end at these ranks, highest upper bound first.
_PASS_BOUNDARIES = (0, 4, 48, np.inf)
_SCORE_TOLERANCE = 10.0 ** (1 - SCORE_DECIMALS)


def rival_shelves(threads: pa.Table, shelves: pa.Table) -> pa.Table:
    """Return each thread's candidate buckets (`rivals`) and comparison counts (`titles`, `bodies`).

    A bucket is a candidate if it is not in `visited`, could tie the thread's `best` score, and
    could reach its `floor` given a body that mentions the competition. Threads that needed no
    comparison are dropped. The profile columns used for scoring are null for threads without
    candidates.
    """
    if not (
        pairs := len(threads)
        and len(shelves)
        and _prune_buckets_by_team_score(threads, shelves)
    ):
        return _build_prefilter_result(
            threads[:0], shelves, *np.zeros((4, 0), np.int64)
        )
    row, bucket, lower, upper = map(np.concatenate, zip(*pairs))
    names = _column_to_numpy(shelves, "name")
    texts = [_column_to_numpy(threads, col) for col in ("title", "body")]
    min_score = _column_to_numpy(threads, "floor")
    best = _column_to_numpy(threads, "best").copy()
    title_score, body_score = (
        _mention_upper_bounds(text, row, names, bucket) for text in texts
    )

    def filter_viable(idx: np.ndarray) -> np.ndarray:
        can_tie = (
            upper[idx] + (title_score[idx] + body_score[idx]) / 2 / SCALE
            >= best[row[idx]] - _SCORE_TOLERANCE
        )
        can_qualify = (
            upper[idx] + (title_score[idx] + 100) / 2 / SCALE
            >= min_score[row[idx]] - _SCORE_TOLERANCE
        )
        return idx[can_tie & can_qualify]

    viable = filter_viable(np.arange(len(row)))
    viable = viable[
        np.lexsort(
            (-(upper + (title_score + body_score) / 2 / SCALE)[viable], row[viable])
        )
    ]
    rank = np.arange(len(viable)) - np.searchsorted(row[viable], row[viable])
    counts = np.zeros((2, len(threads)), np.int64)
    for start, end in pairwise(_PASS_BOUNDARIES):
        batch = viable[(start <= rank) & (rank < end)]
        for scores, text, count in zip((title_score, body_score), texts, counts):
            if len(batch := filter_viable(batch)):
                sides = names[bucket[batch]], text[row[batch]]
                scores[batch] = window_ratios(
                    *(pd.Series(side, dtype=object) for side in sides)
                )
                count += np.bincount(row[batch], minlength=len(threads))
        guaranteed = lower[batch] + (title_score[batch] + body_score[batch]) / 2 / SCALE
        np.maximum.at(
            best,
            row[batch],
            np.where(guaranteed >= min_score[row[batch]], guaranteed, 0),
        )
    viable = filter_viable(viable)
    return _build_prefilter_result(
        threads, shelves, row[viable], bucket[viable], *counts
    )


def _prune_buckets_by_team_score(
    threads: pa.Table, shelves: pa.Table
) -> list[tuple[np.ndarray, ...]]:
    """Return each thread's row index, viable buckets, and their lower and upper score bounds.

    The bounds apply to each bucket's best fixture and exclude the competition score.
    """
    team_lists, fixtures = (
        shelves[name].combine_chunks() for name in ("words", "fixtures")
    )
    bucket, fixtures = fixtures.value_parent_indices().to_numpy(), fixtures.flatten()
    name_ids, names = pd.factorize(team_lists.flatten().to_numpy(zero_copy_only=False))
    starts = pc.subtract(team_lists.offsets, team_lists.offsets[0]).to_numpy()[bucket]
    team_a, team_b = (
        name_ids[starts + fixtures.field(side).to_numpy()]
        for side in ("longer", "shorter")
    )
    variants = pc.binary_join_element_wise(
        *map(fixtures.field, ("goals", "goals_reversed")), " "
    )
    scoreline_ids, scorelines = pd.factorize(
        variants.fill_null("").to_numpy(zero_copy_only=False)
    )
    versus_bonus = VERSUS_POINTS * _column_to_numpy(shelves, "may_pair")[bucket]
    keys = zip(
        _column_to_numpy(shelves, "competition"),
        _column_to_numpy(shelves, "part").tolist(),
    )
    key_to_id, word_index = {}, {}
    key_ids = np.array([key_to_id.setdefault(key, len(key_to_id)) for key in keys])[
        bucket
    ]
    for name_id, name in enumerate(names):
        for word in name.split():
            word_index.setdefault(word, []).append(name_id)

    lengths = np.array([len(name) for name in names])
    pairs = []
    features = threads.select(
        ["title_words", "posted_scores", "floor", "visited"]
    ).to_pydict()
    lcs_lengths = prefix_lcs_lengths(features["title_words"], names)
    for row, (title, posted, min_score, visited) in enumerate(zip(*features.values())):
        lower, upper = _team_score_bounds(title, lcs_lengths[row], lengths, word_index)
        is_mentioned = [
            bool(posted) and any(map(posted.count, scoreline.split()))
            for scoreline in scorelines
        ]
        scoreline_bonus = (SCORELINE_POINTS * np.array(is_mentioned))[scoreline_ids]
        upper_bounds = upper[team_a] + upper[team_b] + scoreline_bonus + versus_bonus
        viable = np.flatnonzero(
            upper_bounds >= min_score - 100 / SCALE - _SCORE_TOLERANCE
        )
        is_unvisited = np.ones(len(key_to_id) + 1, bool)
        is_unvisited[
            [key_to_id.get(tuple(key.values()), -1) for key in visited or ()]
        ] = False
        if len(viable := viable[is_unvisited[key_ids[viable]]]):
            candidates, first_indices = np.unique(bucket[viable], return_index=True)
            bounds = (
                lower[team_a[viable]] + lower[team_b[viable]] + scoreline_bonus[viable],
                upper_bounds[viable],
            )
            bucket_bounds = (
                np.maximum.reduceat(bound, first_indices) for bound in bounds
            )
            pairs.append((np.full(len(candidates), row), candidates, *bucket_bounds))
    return pairs


def _team_score_bounds(
    title: str,
    lcs_lengths: np.ndarray,
    lengths: np.ndarray,
    word_index: dict[str, list[int]],
) -> tuple[np.ndarray, np.ndarray]:
    """Return lower and upper bounds on each team name's contribution to the score.

    `word_index` maps each word to the indices of the names that contain it.
    """
    weights = 200 / SCALE / np.maximum(lengths + len(title), 1)
    lower = lcs_lengths * weights
    upper = lcs_upper_bound(lcs_lengths, len(title), lengths) * weights
    shared_len = np.full(len(lengths), -1)
    for word in word_index.keys() & title.split(" "):
        shared_len[word_index[word]] += len(word) + 1
    # Shared words are moved to the front, so the order of the remaining characters is unknown.
    matched = np.flatnonzero(shared_len > 0)
    min_len = np.minimum(lengths[matched], len(title))
    lower[matched] = 200 / SCALE * shared_len[matched] / (shared_len[matched] + min_len)
    upper[matched] = np.maximum(lower[matched], min_len * weights[matched])
    return lower, upper


def _mention_upper_bounds(
    texts: np.ndarray, row: np.ndarray, names: np.ndarray, bucket: np.ndarray
) -> np.ndarray:
    """Return an upper bound on the competition mention score of each (text, name) pair.

    No substring has a longer common subsequence with the name than the full text does.
    """
    (row, rows), (bucket, buckets) = pd.factorize(row), pd.factorize(bucket)
    sides = texts[rows], names[buckets]
    lengths = [
        np.array([len(text) for text in side])[idx]
        for side, idx in zip(sides, (row, bucket))
    ]
    max_lcs = lcs_upper_bound(prefix_lcs_lengths(*sides)[row, bucket], *lengths)
    return 200 * max_lcs / np.maximum(max_lcs + np.minimum(*lengths), 1)


def _build_prefilter_result(
    threads: pa.Table,
    shelves: pa.Table,
    row: np.ndarray,
    bucket: np.ndarray,
    *counts: np.ndarray,
) -> pa.Table:
    keys = {
        name: shelves[name].take(bucket).combine_chunks()
        for name in ("competition", "part")
    }
    offsets = np.searchsorted(row, np.arange(len(threads) + 1))
    candidates = pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(keys.values(), [*keys])
    )
    thread_cols = {name: threads[name] for name in ("thread_id", "day", "floor")}
    result_cols = dict(zip(("titles", "bodies", "rivals"), (*counts, candidates)))
    has_candidates = pa.array(np.diff(offsets) > 0)
    profile_cols = {
        name: pc.if_else(has_candidates, threads[name], None) for name in _PROFILE_TYPES
    }
    return pa.table(thread_cols | result_cols | profile_cols).filter(counts[0] > 0)


def _column_to_numpy(table: pa.Table, name: str) -> np.ndarray:
    return table[name].to_numpy()
