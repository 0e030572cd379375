"""Reference SQL for the analytics queries."""

from touchline.functions.sql import from_epoch
from touchline.matches.sql import DELIVERIES, STORED_MATCHES
from touchline.weather.sql import OBSERVED_MEANS

RESULTS = f"""
SELECT id AS match_id, kickoff, match_date, competition.id AS competition_id,
       season.id AS season_id, home_team.id AS home_id, away_team.id AS away_id,
       home_goals, away_goals
FROM ({STORED_MATCHES})
WHERE status = 'FINISHED' AND kickoff IS NOT NULL AND competition.id IS NOT NULL
  AND home_team.id <> away_team.id AND home_goals >= 0 AND away_goals >= 0
"""


def unpivot_teams_sql(matches_sql: str) -> str:
    """Build SQL that unpivots each match into one row per team, with its outcome and points."""
    return f"""
    SELECT *, ['L', 'D', 'W'][sign(scored - conceded) + 2] AS outcome,
           [0, 1, 3][sign(scored - conceded) + 2] AS earned
    FROM (
        SELECT *, unnest(['HOME', 'AWAY']) AS side, unnest([home_id, away_id]) AS team_id,
               unnest([home_goals, away_goals]) AS scored,
               unnest([away_goals, home_goals]) AS conceded
        FROM ({matches_sql})
    )"""


TEAM_RESULTS = unpivot_teams_sql(RESULTS)

REBUILT_TABLES = f"""
SELECT competition_id, season_id, standing_type, team_id,
       (rank() OVER (PARTITION BY competition_id, season_id, standing_type
           ORDER BY sum(earned) DESC, sum(scored - conceded) DESC, sum(scored) DESC))::INT
           AS table_position,
       count(*) AS played_games, count(*) FILTER (outcome = 'W') AS won,
       count(*) FILTER (outcome = 'D') AS draw, count(*) FILTER (outcome = 'L') AS lost,
       sum(earned)::BIGINT AS points, sum(scored)::BIGINT AS goals_for,
       sum(conceded)::BIGINT AS goals_against, sum(scored - conceded)::BIGINT AS goal_difference
FROM (SELECT *, unnest(['TOTAL', side]) AS standing_type FROM ({TEAM_RESULTS}))
WHERE season_id IS NOT NULL
GROUP BY competition_id, season_id, standing_type, team_id
"""

ROLLING_FORM = f"""
SELECT match_id, team_id, outcome,
       coalesce(reverse(string_agg(outcome, ',') OVER last_five), '') AS form,
       coalesce(sum(earned) OVER last_five, 0)::INT AS form_points,
       (n - 1 - coalesce(max(CASE WHEN outcome = 'L' THEN n END) OVER all_earlier, 0))::INT
           AS unbeaten_run
FROM (
    SELECT *, row_number() OVER (PARTITION BY team_id ORDER BY kickoff, match_id) AS n
    FROM ({TEAM_RESULTS})
)
WINDOW last_five AS (PARTITION BY team_id ORDER BY n ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING),
       all_earlier AS (
           PARTITION BY team_id ORDER BY n ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""

GOAL_EFFECTS = f"""
SELECT competition_id,
       CASE WHEN temperature_2m < 5 THEN 'cold' WHEN temperature_2m < 20 THEN 'mild'
            ELSE 'warm' END AS temperature_band,
       precipitation > 0 AS is_wet, count(*) AS match_count,
       avg(home_goals::BIGINT + away_goals) AS mean_goals,
       avg((home_goals > away_goals)::INT) AS home_win_share
FROM ({RESULTS}) JOIN ({OBSERVED_MEANS}) USING (match_id)
WHERE temperature_2m IS NOT NULL AND precipitation IS NOT NULL
GROUP BY competition_id, temperature_band, is_wet
"""

COMMENT_VOLUME_BY_RESULT = f"""
SELECT team_id, outcome, count(*) AS match_count, avg(volume) AS mean_volume,
       median(volume::DOUBLE) AS median_volume,
       first(r.match_id ORDER BY volume DESC, r.match_id) AS busiest_match_id
FROM ({TEAM_RESULTS}) r
JOIN (
    SELECT match_id, list_sum(list_transform(threads, lambda t: coalesce(t.num_comments, 0)))
           AS volume
    FROM discussion_docs WHERE len(threads) > 0
) d ON d.match_id = r.match_id::VARCHAR
GROUP BY team_id, outcome
"""

FREQUENT_TERMS = rf"""
SELECT month_start, term, count(*) AS count_estimate,
       (sum(count(*)) OVER (PARTITION BY month_start))::BIGINT AS term_total
FROM (
    SELECT date_trunc('month', {from_epoch("created_utc")})::DATE AS month_start,
           unnest(regexp_extract_all(lower(body), '\p{{L}}{{4,}}')) AS term
    FROM (SELECT DISTINCT * FROM forum_comments WHERE created_utc > 0)
)
WHERE month_start IS NOT NULL
GROUP BY month_start, term
QUALIFY 200 * count_estimate >= term_total
"""

_LATEST_MATCH_STATES = f"""
SELECT id AS match_id, competition.id AS competition_id, season.id AS season_id,
       home_team.id AS home_id, away_team.id AS away_id, home_goals, away_goals,
       status IN ('FINISHED', 'AWARDED') AND home_goals + away_goals::BIGINT IS NOT NULL AS played,
       status IN ('SCHEDULED', 'TIMED') AND kickoff > TIMESTAMP '2025-04-13 23:00:00' AS ahead
FROM ({DELIVERIES}) WHERE errors = []
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY updated_at DESC NULLS LAST, fetched_at DESC, fetch_id DESC) = 1
"""

# The season outlook without the title probabilities, which are estimates.
EXPECTED_POINTS = f"""
WITH views AS (
    SELECT *, IF(team_id = home_id, away_id, home_id) AS opponent_id
    FROM ({unpivot_teams_sql(_LATEST_MATCH_STATES)})
    WHERE competition_id IS NOT NULL AND season_id IS NOT NULL AND home_id <> away_id
      AND (played OR ahead)),
records AS (
    SELECT competition_id, season_id, team_id, count(*) FILTER (played AND earned = 3) AS won,
           count(*) FILTER (played AND earned = 1) AS drawn,
           count(*) FILTER (played AND earned = 0) AS lost, count(*) FILTER (played) AS games
    FROM views GROUP BY ALL)
SELECT own.competition_id, own.season_id, own.team_id, 3 * own.won + own.drawn AS points,
       count(v.match_id) AS fixtures_left,
       points + coalesce(sum((3 * (1 + own.won + other.lost) + 1 + own.drawn + other.drawn)
                             / (3 + own.games + other.games)), 0) AS expected_points
FROM records own
LEFT JOIN views v ON v.ahead AND (v.competition_id, v.season_id, v.team_id)
                               = (own.competition_id, own.season_id, own.team_id)
LEFT JOIN records other ON (other.competition_id, other.season_id, other.team_id)
                         = (v.competition_id, v.season_id, v.opponent_id)
GROUP BY own.competition_id, own.season_id, own.team_id, own.won, own.drawn
QUALIFY max(fixtures_left) OVER (PARTITION BY own.competition_id, own.season_id) > 0
"""
