"""Brute-force reference implementations of the text metrics and thread matching, in pure Python."""

import json
import math
import unicodedata
from collections import defaultdict
from datetime import date, timedelta
from functools import cache

from tests.support.datasets import Dataset
from touchline.discussions.sql import CURRENT_THREADS
from touchline.matches.sql import STORED_MATCHES

AFFIXES = {"fc", "cf", "sc", "ac", "club", "cp", "cd", "ssd", "aas", "ssc", "as"}


def get_nested_field(value, *path):
    """Return the nested field at `path`, or None if it or any parent struct is missing."""
    for name in path:
        value = value.get(name) if isinstance(value, dict) else None
    return value


def parse_json_objects(text: str | None, lists_allowed: bool = True) -> list | None:
    try:
        value = json.loads(text or "")
    except ValueError:
        return None
    if isinstance(value, dict):
        return [value]
    if not (lists_allowed and isinstance(value, list)):
        return None
    objects = [item for item in value if item is not None]
    return objects if all(isinstance(item, dict) for item in objects) else None


def parse_json_object(text: str | None) -> dict | None:
    return (parse_json_objects(text, lists_allowed=False) or [None])[0]


def finite_or_none(number: float | None) -> float | None:
    return number if number is not None and math.isfinite(number) else None


def epoch_to_date(epoch_seconds: int | None) -> date | None:
    if epoch_seconds is None or not -62135596800 <= epoch_seconds <= 253402300799:
        return None
    return date(1970, 1, 1) + timedelta(days=epoch_seconds // 86400)


def ascii_only(text: str | None) -> str:
    return "".join(filter(str.isascii, unicodedata.normalize("NFKD", text or "")))


@cache
def cleaned(name: str | None) -> str:
    tokens = unicodedata.normalize("NFKD", (name or "").lower()).split()
    words = ("".join(char for char in token if "a" <= char <= "z") for token in tokens)
    return " ".join(word for word in words if word and word not in AFFIXES)


def similarity_ratio(left: str, right: str) -> float:
    lcs_row = [0] * (len(right) + 1)
    for left_char in left:
        diagonal = 0
        for index, right_char in enumerate(right, 1):
            above = lcs_row[index]
            lcs_row[index] = (
                diagonal + 1
                if left_char == right_char
                else max(above, lcs_row[index - 1])
            )
            diagonal = above
    return 200 * lcs_row[-1] / (len(left) + len(right) or 1)


@cache
def word_set_ratio(left: str, right: str) -> float:
    left_words = set(left.split())
    right_words = set(right.split())
    if not left_words or not right_words:
        return 0.0
    intersection = sorted(left_words & right_words)
    a, b, c = (
        " ".join(intersection + sorted(diff))
        for diff in ((), left_words - right_words, right_words - left_words)
    )
    return max(similarity_ratio(a, b), similarity_ratio(a, c), similarity_ratio(b, c))


@cache
def partial_ratio(left: str, right: str) -> float:
    if not left or not right:
        return 0.0
    if left in right or right in left:
        return 100.0
    return max(
        similarity_ratio(shorter, longer[max(start, 0) : start + len(shorter)])
        for shorter, longer in ((left, right), (right, left))
        if len(shorter) <= len(longer)
        for start in range(1 - len(shorter), len(longer))
    )


def match_score(thread: dict, match: dict, aliases=()) -> float:
    title, body = ((thread.get(name) or "").lower() for name in ("title", "body"))
    home, away = (
        cleaned(get_nested_field(match, side, "name"))
        for side in ("home_team", "away_team")
    )
    goals = [
        get_nested_field(match, "score", "full_time", side) for side in ("home", "away")
    ]
    mentions_score = None not in goals and any(
        "{}-{}".format(*order) in text
        for order in (goals, goals[::-1])
        for text in (title, body)
    )
    mentions_matchup = any(
        separator.join(order) in cleaned(title)
        for separator in (" vs ", " v ")
        for order in ((home, away), (away, home))
    )
    bonus = (
        30 * (mentions_score and thread.get("flair") == "Post Match Thread")
        + 15 * mentions_matchup
    )
    team_score = word_set_ratio(home, title) + word_set_ratio(away, title)
    if (team_score + 100) / 2.5 + bonus < 75:
        return 0.0
    competition_names = [
        (name or "").lower()
        for name in (get_nested_field(match, "competition", "name"), *aliases)
    ]
    competition_score = max(
        partial_ratio(name, title) + partial_ratio(name, body)
        for name in competition_names
    )
    return (team_score + competition_score / 2) / 2.5 + bonus


def best_matches(dataset: Dataset, aliases: dict | None = None) -> list[dict]:
    """Find each thread's best match by scoring it against every match on the same date."""
    matches_by_date = defaultdict(list)
    for match in dataset.sql(
        f"FROM ({STORED_MATCHES}) WHERE kickoff IS NOT NULL ORDER BY id"
    ):
        matches_by_date[match["match_date"]].append(match)
    rows = []
    for thread in dataset.sql(f"FROM ({CURRENT_THREADS}) WHERE created_utc > 0"):
        thread_date = epoch_to_date(thread["created_utc"])
        best_id = None
        best_score = None
        for match in matches_by_date[thread_date]:
            competition_aliases = (aliases or {}).get(
                get_nested_field(match, "competition", "id")
            ) or ()
            score = match_score(thread, match, competition_aliases)
            if score > (best_score or 75) + 1e-9:
                best_id, best_score = match["id"], score
        match_fields = {"match_id": best_id, "match_score": best_score}
        rows.append(
            {
                "thread_id": thread["thread_id"],
                "thread_date": thread_date,
                **match_fields,
            }
        )
    return rows
