"""Validation rules for fetched league documents."""

from touchline.operators.field_rules import (
    min_value_rule,
    child_patterns,
    allowed_values_rule,
    required,
)
from touchline.operators.validation import Rules, missing, not_one_of

# Accepted league codes mapped to their countries.
COUNTRIES = {
    "PL": "England",
    "FL1": "France",
    "BL1": "Germany",
    "SA": "Italy",
    "PD": "Spain",
}

# One invalid team invalidates the whole document; a document with no teams is allowed.
LEAGUE_RULES: Rules = {
    "required": f"""
        {missing("id", "name", "code", "current_season.start_date", "current_season.end_date")}
        OR exists(teams, team -> {missing("team.id", "team.name")})""",
    "league_id": "id < 1",
    "team_id": "exists(teams, team -> team.id < 1)",
    "code": not_one_of("code", COUNTRIES),
}

# Field-level equivalents of the rules above.
LEAGUE_FIELD_RULES = (
    required(
        *("id", "name", "code", "current_season", "teams[]"),
        *child_patterns("current_season", "start_date", "end_date"),
        *child_patterns("teams[]", "id", "name"),
    ),
    min_value_rule("league_id", 1, "id"),
    min_value_rule("team_id", 1, "teams[].id"),
    allowed_values_rule("code", "code", list(COUNTRIES)),
)
