"""Reference SQL for the standings queries."""

from touchline.functions.sql import TODAY
from touchline.matches.sql import STORED_MATCHES

ENTRIES = """
SELECT file_name, fetch_date, competition_id, season, coalesce(g.type, 'TOTAL') AS standing_type,
       group_number, generate_subscripts(g.entries, 1) AS entry_number, unnest(g.entries) AS e
FROM (
    SELECT *, unnest(standings) AS g, generate_subscripts(standings, 1) AS group_number
    FROM standings_docs
)
"""

PENDING_DATES = f"""
SELECT match_date, match_date + 1 AS request_date,
       (row_number() OVER (ORDER BY match_date DESC))::INT AS work_rank
FROM (
    SELECT match_date FROM ({STORED_MATCHES}) WHERE match_date <= {TODAY}
    EXCEPT SELECT fetch_date FROM standings_docs
)
"""

_TABLE_ORDER = "ORDER BY e.position NULLS FIRST, group_number, entry_number"

LEAGUE_TABLES = f"""
SELECT fetch_date, competition_id, standing_type, season.id AS season_id,
       season.start_date AS season_start_date, season.end_date AS season_end_date,
       season.current_matchday AS current_matchday, season.winner AS season_winner,
       list(struct_pack(
           "position" := e.position, team_id := e.team.id, played_games := e.played_games,
           form := e.form, won := e.won, draw := e.draw, lost := e.lost, points := e.points,
           goals_for := e.goals_for, goals_against := e.goals_against,
           goal_difference := e.goal_difference) {_TABLE_ORDER}) AS standings,
       list(struct_pack(
           team_name := e.team.name, team_short_name := e.team.short_name, team_tla := e.team.tla,
           team_crest := e.team.crest) {_TABLE_ORDER}) AS teams
FROM ({ENTRIES})
GROUP BY file_name, fetch_date, competition_id, standing_type, season
"""

FORM_BEFORE_MATCH = f"""
WITH history AS (
    SELECT e.team.id AS team_id, fetch_date, e.form AS form, e.position AS place
    FROM ({ENTRIES}) WHERE standing_type = 'TOTAL'
    QUALIFY row_number() OVER (
        PARTITION BY e.team.id, fetch_date ORDER BY competition_id, group_number, entry_number) = 1
)
SELECT m.id AS match_id,
       h.form AS home_form, h.place AS home_position, h.fetch_date AS home_form_date,
       a.form AS away_form, a.place AS away_position, a.fetch_date AS away_form_date
FROM ({STORED_MATCHES}) m
ASOF LEFT JOIN history h ON h.team_id = m.home_team.id AND m.match_date > h.fetch_date
ASOF LEFT JOIN history a ON a.team_id = m.away_team.id AND m.match_date > a.fetch_date
"""

POSITION_MOVES = f"""
WITH placed AS (
    SELECT competition_id, fetch_date, e.team.id AS team_id, season.id AS season_id,
           e.position AS table_position
    FROM ({ENTRIES})
    WHERE standing_type = 'TOTAL' AND season.id IS NOT NULL AND e.team.id IS NOT NULL
      AND e.position IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY file_name, e.team.id ORDER BY group_number, entry_number) = 1
)
SELECT *, lag(fetch_date) OVER w AS previous_date,
       lag(table_position) OVER w - table_position AS places_gained,
       min(table_position) OVER w AS best_position
FROM placed
WINDOW w AS (PARTITION BY competition_id, season_id, team_id ORDER BY fetch_date)
"""
