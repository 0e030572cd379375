"""Reference SQL for the streaming output tables after all input has been processed."""

from touchline.analytics.sql import unpivot_teams_sql
from touchline.discussions.sql import CURRENT_THREADS
from touchline.functions.sql import from_epoch
from touchline.matches.sql import DELIVERIES
from touchline.weather.sql import IN_PLAY_MEANS

FIRST_FINISHED_UPDATES = f"""
SELECT id, fetch_id, kickoff, match_date, home_team.id AS home_team_id,
       away_team.id AS away_team_id, home_goals, away_goals
FROM ({DELIVERIES}) WHERE errors = [] AND status = 'FINISHED'
QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at, fetch_id) = 1
"""

SCOREBOARD = f"""
SELECT id, fetch_id, status, kickoff, updated_at AS last_updated, home_goals, away_goals
FROM ({DELIVERIES}) WHERE errors = []
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY updated_at DESC NULLS LAST, fetched_at DESC, fetch_id DESC) = 1
"""

_ELIGIBLE_MATCHES = f"""
SELECT competition.id AS competition_id, season.id AS season_id, home_team.id AS home_id,
       away_team.id AS away_id, home_goals, away_goals
FROM ({DELIVERIES}) WHERE errors = [] AND status IN ('FINISHED', 'AWARDED')
QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, fetch_id DESC) = 1
"""

LEAGUE_POINTS = f"""
SELECT competition_id, season_id, team_id, count(*) AS played_games, sum(earned)::BIGINT AS points,
       sum(scored)::BIGINT AS goals_for, sum(conceded)::BIGINT AS goals_against
FROM ({unpivot_teams_sql(_ELIGIBLE_MATCHES)})
WHERE competition_id IS NOT NULL AND season_id IS NOT NULL AND home_id <> away_id
  AND earned IS NOT NULL
GROUP BY competition_id, season_id, team_id
"""

MATCHES_WITH_WEATHER = f"""
SELECT match_id, kickoff, temperature_2m, precipitation, windspeed_10m, weathercode
FROM ({IN_PLAY_MEANS})
"""

COMMENT_RATES = f"""
SELECT thread_id, {from_epoch("(created_utc // 300 * 300)")} AS period_start,
       count(*) AS comment_count, sum(coalesce(score, 0))::BIGINT AS score_sum
FROM (SELECT DISTINCT * FROM forum_comments WHERE created_utc > 0)
WHERE period_start IS NOT NULL
GROUP BY thread_id, period_start
"""

THREAD_DOCUMENTS = f"""
SELECT thread_id, title, flair, score, coalesce(len(ids), 0) AS comment_count,
       coalesce(ids[1:10], []) AS top_comment_ids
FROM ({CURRENT_THREADS})
LEFT JOIN (
    SELECT thread_id, list(comment_id ORDER BY score DESC NULLS LAST, comment_id) AS ids
    FROM (SELECT DISTINCT * FROM forum_comments) GROUP BY thread_id
) USING (thread_id)
"""
