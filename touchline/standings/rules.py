"""Validation rules for standings documents."""

from touchline.operators.field_rules import (
    sum_equals_rule,
    min_value_rule,
    child_patterns,
    required,
)
from touchline.operators.validation import (
    Rules,
    any_rule_violated,
    is_incomplete,
    missing,
)

_COUNTER_FIELDS = [
    f"entry.{name}"
    for name in (
        "played_games",
        "won",
        "draw",
        "lost",
        "points",
        "goals_for",
        "goals_against",
    )
]

_ENTRY_RULES: Rules = {
    "required": missing(
        "entry.team.id",
        "entry.team.name",
        "entry.position",
        *_COUNTER_FIELDS,
        "entry.goal_difference",
    ),
    "position": "entry.position < 1",
    "negative": f"least({', '.join(_COUNTER_FIELDS)}) < 0",
    "games": "bigint(entry.won) + entry.draw + entry.lost != entry.played_games",
    "goal_difference": "bigint(entry.goals_for) - entry.goals_against != entry.goal_difference",
}


def _any_entry(condition: str) -> str:
    return (
        f"exists(standings.entries, entries -> exists(entries, entry -> {condition}))"
    )


# One invalid entry invalidates the whole document; empty tables are allowed.
STANDINGS_RULES: Rules = {
    **{name: _any_entry(condition) for name, condition in _ENTRY_RULES.items()},
    "required": f"""
        {missing("competition.id", "competition.name", "competition.code")}
        OR {missing("season.id", "season.start_date", "season.end_date", "standings")}
        OR {is_incomplete("area", "id", "name")}
        OR exists(standings.entries, entries -> entries IS NULL)
        OR {_any_entry(_ENTRY_RULES["required"])}""",
}

# Number of entries in a document that violate at least one rule.
INVALID_ENTRY_COUNT = f"""
    zeroifnull(array_size(filter(
        flatten(array_compact(standings.entries)), entry -> {any_rule_violated(_ENTRY_RULES)})))"""

_ENTRY_PATH = "standings[].table[]"
_SOURCE_COUNTER_FIELDS = (
    "playedGames",
    "won",
    "draw",
    "lost",
    "points",
    "goalsFor",
    "goalsAgainst",
)

# Field-level equivalents of the rules above, for raw source files.
STANDINGS_FIELD_RULES = (
    required(
        *(
            "competition",
            "season",
            "standings",
            "standings[]",
            "standings[].table",
            _ENTRY_PATH,
        ),
        *child_patterns("competition", "id", "name", "code"),
        *child_patterns("season", "id", "startDate", "endDate"),
        *child_patterns(["area", f"{_ENTRY_PATH}.team"], "id", "name"),
        *child_patterns(
            _ENTRY_PATH, "team", "position", *_SOURCE_COUNTER_FIELDS, "goalDifference"
        ),
    ),
    min_value_rule("position", 1, f"{_ENTRY_PATH}.position"),
    min_value_rule(
        "negative", 0, *child_patterns(_ENTRY_PATH, *_SOURCE_COUNTER_FIELDS)
    ),
    sum_equals_rule("games", _ENTRY_PATH, "playedGames", "won + draw + lost"),
    sum_equals_rule(
        "goal_difference", _ENTRY_PATH, "goalDifference", "goalsFor - goalsAgainst"
    ),
)
