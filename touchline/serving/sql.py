"""Reference SQL for the serving queries."""

from touchline.discussions.sql import PROCESSED_DISCUSSIONS
from touchline.functions.sql import TODAY, to_utc
from touchline.leagues.sql import LATEST_VALID_LEAGUES, STADIUM_POINTS
from touchline.matches.sql import DELIVERIES, STORED_MATCHES
from touchline.standings.sql import LEAGUE_TABLES
from touchline.weather.sql import IN_PLAY_MEANS

MATCH_DOCUMENTS = f"""
SELECT m.id AS match_id, m.kickoff, m.status,
       m.home_team.name AS home_team, m.home_team.id AS home_team_id,
       m.away_team.name AS away_team, m.away_team.id AS away_team_id,
       h.logo AS home_team_logo, a.logo AS away_team_logo,
       m.home_goals AS home_score, m.away_goals AS away_score,
       struct_pack(id := l.id, name := l.name, logo := l.emblem) AS league,
       struct_pack(
           apparent_temperature := w.apparent_temperature, temperature := w.temperature_2m,
           precipitation := w.precipitation, wind_speed := w.windspeed_10m,
           cloud_cover := w.cloudcover, humidity := w.relativehumidity_2m,
           weathercode := w.weathercode) AS weather,
       h.venue, struct_pack(lat := p.lat, lon := p.lon) AS location,
       CASE WHEN len(d.threads) > 0 THEN d.threads END AS threads
FROM ({STORED_MATCHES}) m
LEFT JOIN stored_teams h ON h.id = m.home_team.id
LEFT JOIN stored_teams a ON a.id = m.away_team.id
LEFT JOIN ({STADIUM_POINTS}) p ON p.team_id = h.id
LEFT JOIN ({LATEST_VALID_LEAGUES}) l ON l.id = h.league_id
LEFT JOIN ({IN_PLAY_MEANS}) w ON w.match_id = m.id
LEFT JOIN ({PROCESSED_DISCUSSIONS}) d ON d.match_id = m.id::VARCHAR
"""

FRONT_PAGES = f"""
FROM ({MATCH_DOCUMENTS}) WHERE league.id IS NOT NULL
QUALIFY kickoff::DATE = max(kickoff::DATE) OVER (PARTITION BY league.id)
"""

STANDINGS_DOCUMENTS = f"""
SELECT competition_id, fetch_date, season_id, current_matchday,
       list_transform(standings, lambda e: struct_pack(
           "position" := e.position, team_id := e.team_id, played_games := e.played_games,
           won := e.won, draw := e.draw, lost := e.lost, points := e.points,
           goals_for := e.goals_for, goals_against := e.goals_against,
           goal_difference := e.goal_difference)) AS league_table,
       teams
FROM ({LEAGUE_TABLES})
QUALIFY fetch_date = max(fetch_date) OVER (PARTITION BY competition_id) AND standing_type = 'TOTAL'
"""

TOMORROWS_FIXTURES = f"""
SELECT id AS match_id, kickoff, status,
       d.home_team.name AS home_team, d.home_team.crest AS home_team_crest,
       d.away_team.name AS away_team, d.away_team.crest AS away_team_crest,
       competition.id AS competition_id, competition.name AS competition_name,
       competition.emblem AS competition_emblem, area.name AS area_name, area.flag AS area_flag
FROM ({DELIVERIES}) d WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, fetch_id DESC) = 1
    AND match_date = {TODAY} + 1
"""

SERVED_SUMMARIES = f"""
SELECT left(split(file_path, '/')[-1], -3) AS doc_id, file_path, file_text AS article,
       CASE WHEN {to_utc("modified_at")} < TIMESTAMP '2025-01-01' THEN 1 ELSE 2 END AS sync_run
FROM raw_files WHERE starts_with(file_path, 'match_summaries/') AND file_path LIKE '%.md'
QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY sync_run, file_path) = 1
"""

LEAGUE_CALENDAR = f"""
SELECT l.id AS league_id, l.name, l.emblem AS logo, count(*) AS match_count,
       list(DISTINCT match_date ORDER BY match_date) AS match_dates, max(kickoff) AS latest_kickoff
FROM ({STORED_MATCHES}) m
JOIN stored_teams t ON t.id = m.home_team.id
JOIN ({LATEST_VALID_LEAGUES}) l ON l.id = t.league_id
WHERE kickoff IS NOT NULL
GROUP BY l.id, l.name, l.emblem
"""
