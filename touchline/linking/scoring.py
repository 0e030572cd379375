"""Scores for thread-fixture pairs, and upper bounds that avoid fuzzy string comparison.

    score = (similarity of each team to the title + similarity of the competition) / 2.5 + bonuses

Competition similarity is the mean over title and body. The formulas are Spark SQL expressions
evaluated on a thread profile joined to a fixture bucket.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrays_zip, col, contains, posexplode, when

from touchline.functions.similarity import partial_ratio, word_set_ratio
from touchline.functions.text import clean_name, lowered, sorted_words

# Scoring weights, and the threshold a score must exceed to create a link.
SCALE = 2.5
SCORELINE_POINTS = 30
VERSUS_POINTS = 15
THRESHOLD = 75
VERSUS_WORDS = ("vs", "v")

# Compare scores at this precision so floating-point error does not affect the result.
SCORE_DECIMALS = 9


def score(team_score: str, competition_score: str, bonus_points: str) -> str:
    """Build SQL for the total score from exact components or their upper bounds."""
    return f"(({team_score}) + ({competition_score})) / {SCALE}D + ({bonus_points})"


def bonus(has_scoreline: str, has_versus: str) -> str:
    """Build SQL for the scoreline and versus bonuses; relaxed conditions give an upper bound."""
    return f"IF({has_scoreline}, {SCORELINE_POINTS}, 0) + IF({has_versus}, {VERSUS_POINTS}, 0)"


def mentions_scoreline(fixture: str) -> str:
    """Build SQL to check whether a post-match thread contains the scoreline, in either order."""
    fields = ("goals", "goals_reversed")
    return " OR ".join(
        f"contains(posted_scores, {fixture}.{field})" for field in fields
    )


def has_versus_pattern(*team_names: str) -> str:
    """Build SQL to check whether the title contains `A vs B` or `A v B`, in either team order."""
    versus_condition = " OR ".join(
        f"contains(clean_title, {first} || ' {versus} ' || {second})"
        for first, second in (team_names, team_names[::-1])
        for versus in VERSUS_WORDS
    )
    return f"contains(clean_title, {team_names[0]}) AND ({versus_condition})"


def competition_mention_score(column: str) -> Column:
    """Score the similarity (0-100) of the title or body to the competition name.

    An exact substring match scores 100 and skips fuzzy comparison of the text.
    """
    has_exact_match = (col("competition") != "") & contains(column, "competition")
    fuzzy_score = partial_ratio(
        "competition", when(has_exact_match, "").otherwise(col(column))
    )
    return when(has_exact_match, 100.0).otherwise(fuzzy_score)


def lcs_ratio(common: str, length: str, other_length: str) -> str:
    """Build SQL for string similarity given a longest common subsequence of length `common`."""
    return f"200D * ({common}) / greatest({length} + {other_length}, 1)"


def subsequence_ratio(subseq_length: str, length: str) -> str:
    """Build SQL for a string's similarity to a subsequence of up to `subseq_length` characters."""
    return lcs_ratio(
        f"least({subseq_length}, {length})", f"least({subseq_length}, {length})", length
    )


def shared_words_ratio(team: str) -> str:
    """Build SQL for a lower bound on team similarity from whole words shared with the title."""
    is_shared = "contains(' ' || title_words || ' ', ' ' || word || ' ')"
    merge_sql = f"(so_far, word) -> so_far + IF({is_shared}, length(word) + 1, 0)"
    finish_sql = subsequence_ratio(
        "greatest(shared, 0)", f"least({team}.length, title_words_length)"
    )
    return (
        f"aggregate(split({team}.words, ' '), -1, {merge_sql}, shared -> {finish_sql})"
    )


def letter_overlap_upper_bound(team: str) -> str:
    """Build SQL for an upper bound on team similarity, apart from `shared_words_ratio`.

    The bound holds because letters missing from the title cannot match.
    """
    overlap = _count_shared_letters("title", f"{team}.length", f"{team}.tally")
    return lcs_ratio(
        f"least({overlap}, title_words_length)", f"{team}.length", "title_words_length"
    )


def mention_upper_bound(column: str) -> str:
    """Build SQL for an upper bound on the mention score, assuming shared letters are contiguous."""
    overlap = _count_shared_letters(column, "competition_length", "competition_tally")
    return subsequence_ratio(overlap, f"least(competition_length, {column}_length)")


def stored_team_similarity(records: DataFrame) -> DataFrame:
    """Score the similarity of each stored thread's title to its discussion record's team names."""
    title_words = sorted_words(lowered("thread.title"))
    similarities = (
        word_set_ratio(sorted_words(clean_name(f"{side}_team")), title_words).alias(
            f"{side}_similarity"
        )
        for side in ("home", "away")
    )
    return _explode_threads(records).select("match_id", "thread_index", *similarities)


def stored_competition_similarity(records: DataFrame) -> DataFrame:
    """Score each stored thread's title and body against its competition using `partial_ratio`."""
    similarities = (
        partial_ratio(lowered("competition"), lowered(f"thread.{field}")).alias(
            f"{field}_similarity"
        )
        for field in ("title", "body")
    )
    return _explode_threads(records).select("match_id", "thread_index", *similarities)


def _count_shared_letters(column: str, length: str, bitmask: str) -> str:
    return f"{length} - bit_count({bitmask} & ~{column}_tally)"


def _explode_threads(records: DataFrame) -> DataFrame:
    # Zip only these two fields so nested column pruning skips the comments.
    texts = arrays_zip("threads.title", "threads.body")
    return records.select("*", posexplode(texts).alias("thread_index", "thread"))
