"""Validation rules for match documents."""

from touchline.operators.field_rules import (
    min_value_rule,
    child_patterns,
    allowed_values_rule,
    required,
)
from touchline.operators.validation import Rules, is_incomplete, missing, not_one_of

# Allowed enum values in the match feed.
STATUSES = (
    "SCHEDULED",
    "TIMED",
    "IN_PLAY",
    "PAUSED",
    "FINISHED",
    "POSTPONED",
    "CANCELLED",
    "SUSPENDED",
    "AWARDED",
)
WINNERS = ("HOME_TEAM", "AWAY_TEAM", "DRAW")
DURATIONS = ("REGULAR", "EXTRA_TIME", "PENALTY_SHOOTOUT")

# Statuses for which the score is final.
FINAL_STATUSES = ("FINISHED", "AWARDED")

MATCH_RULES: Rules = {
    "required": f"""
        {missing("id", "utc_date", "status")}
        OR {missing("home_team.id", "home_team.name", "away_team.id", "away_team.name")}
        OR {is_incomplete("area", "id", "name", "code")}
        OR {is_incomplete("competition", "id", "name", "code")}
        OR {is_incomplete("season", "id", "start_date", "end_date")}
        OR exists(referees, referee -> {missing("referee.id", "referee.name")})""",
    "status": not_one_of("status", STATUSES),
    "matchday": "matchday < 1",
    "winner": not_one_of("score.winner", WINNERS),
    "duration": not_one_of("score.duration", DURATIONS),
    "goals": """
        least(score.full_time.home, score.full_time.away,
              score.half_time.home, score.half_time.away) < 0""",
}

# Field-level equivalents of the rules above, for raw files. The empty path is the document root.
MATCH_FIELD_RULES = (
    required(
        *("", "id", "utcDate", "status", "homeTeam", "awayTeam", "referees[]"),
        *child_patterns(["homeTeam", "awayTeam", "referees[]"], "id", "name"),
        *child_patterns(["area", "competition"], "id", "name", "code"),
        *child_patterns("season", "id", "startDate", "endDate"),
    ),
    allowed_values_rule("status", "status", STATUSES),
    min_value_rule("matchday", 1, "matchday"),
    allowed_values_rule("winner", "score.winner", WINNERS),
    allowed_values_rule("duration", "score.duration", DURATIONS),
    min_value_rule(
        "goals",
        0,
        *child_patterns(["score.fullTime", "score.halfTime"], "home", "away"),
    ),
)
