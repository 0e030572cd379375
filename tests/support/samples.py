"""Factories for valid input rows that tests can override. All teams, people and posts are fictional."""

import json
from datetime import UTC, datetime, timedelta

KICKOFF = datetime(2025, 4, 5, 15, tzinfo=UTC)
KICKOFF_EPOCH = int(KICKOFF.timestamp())
TEAM_NAMES = {1: "FC Vélmor", 2: "Tarnwick Rovers", 3: "AC Bolzeria", 4: "Kesmond Town"}
COMPETITION = {"id": 70, "name": "Crown Division", "code": "PL"}
SEASON = {"id": 400, "start_date": "2024-08-10", "end_date": "2025-05-24"}


def team(team_id: int, name: str | None = None) -> dict:
    return {"id": team_id, "name": name or TEAM_NAMES.get(team_id, f"Team {team_id}")}


def match(
    match_id: int | None, home=1, away=2, goals=(2, 1), days: float = 0, **changes
) -> dict:
    """Build a finished match that starts `days` days after `KICKOFF`."""
    return {
        "id": match_id,
        "utc_date": f"{KICKOFF + timedelta(days=days):%Y-%m-%dT%H:%M:%SZ}",
        "status": "FINISHED",
        "last_updated": "2025-04-05T17:00:00Z",
        "competition": COMPETITION,
        "season": SEASON,
        "home_team": team(home),
        "away_team": team(away),
        "score": {"full_time": {"home": goals[0], "away": goals[1]}},
        **changes,
    }


def delivery(fetch_id: int, document: dict) -> dict:
    """Add fetch metadata to a document. A higher `fetch_id` gives a later `fetched_at`."""
    return {
        "fetch_id": fetch_id,
        "fetched_at": KICKOFF + timedelta(minutes=fetch_id),
        **document,
    }


def league(league_id: int, *teams: dict, **changes) -> dict:
    return {
        "id": league_id,
        "name": f"League {league_id}",
        "code": "PL",
        "current_season": {"start_date": "2024-08-10", "end_date": "2025-05-24"},
        "teams": list(teams),
        **changes,
    }


def weather(hours=(14, 15, 16, 17, 18), **series) -> dict:
    """Build a weather API response for the date of `KICKOFF`."""
    timestamps = [f"2025-04-05T{hour:02d}:00" for hour in hours]
    hourly = {"time": timestamps, "temperature_2m": [10.0] * len(timestamps), **series}
    return {"latitude": 53.4, "longitude": -2.2, "hourly": hourly}


def entry(team_id: int, position: int | None = 1, **changes) -> dict:
    stats = {"played_games": 1, "won": 1, "draw": 0, "lost": 0, "points": 3}
    goals = {"goals_for": 2, "goals_against": 1, "goal_difference": 1}
    return {
        "position": position,
        "team": team(team_id),
        "form": "W",
        **stats,
        **goals,
        **changes,
    }


def standings(
    days: int, *entries: dict, competition_id=70, standing_type="TOTAL"
) -> dict:
    """Build a stored standings snapshot fetched `days` days after `KICKOFF`."""
    fetch_date = KICKOFF.date() + timedelta(days=days)
    return {
        "file_name": f"{fetch_date}_{competition_id}.json",
        "fetch_date": fetch_date,
        "competition_id": competition_id,
        "competition": COMPETITION,
        "season": SEASON,
        "standings": [{"type": standing_type, "entries": list(entries)}],
    }


def thread(
    thread_id: str, title="Velmor vs Tarnwick Rovers | Crown Division", **changes
) -> dict:
    return {
        "fetch_id": 1,
        "thread_id": thread_id,
        "title": title,
        "body": "Crown Division",
        "created_utc": KICKOFF_EPOCH,
        "score": 5,
        "num_comments": 0,
        "flair": ":Match_thread:Match Thread",
        **changes,
    }


def comment(comment_id: str, thread_id: str, score: int | None = 1, **changes) -> dict:
    defaults = {
        "body": "what a game",
        "author": "fan_one",
        "created_utc": KICKOFF_EPOCH,
    }
    return {
        "comment_id": comment_id,
        "thread_id": thread_id,
        "score": score,
        **defaults,
        **changes,
    }


def file(path: str, content: object, modified_at: datetime = KICKOFF) -> dict:
    text = content if isinstance(content, str) else json.dumps(content)
    return {"file_path": path, "modified_at": modified_at, "file_text": text}
