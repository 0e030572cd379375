"""SQL equivalents of the job chain results."""

from touchline.matches.sql import MERGED_MATCHES, STORED_MATCHES
from touchline.weather.sql import HOURLY_READINGS

CORRECTED_DATES = f"""
WITH merged AS ({MERGED_MATCHES}), with_weather AS (
    SELECT DISTINCT id FROM merged JOIN ({HOURLY_READINGS}) ON match_id = id
    WHERE reading_time BETWEEN kickoff AND kickoff + INTERVAL 2 HOURS
), placed AS (
    SELECT match_date, outcome, id IN (FROM with_weather) AS has_weather,
           coalesce(home_goals, 0)::BIGINT + coalesce(away_goals, 0) AS goals
    FROM merged
    UNION ALL
    SELECT former.match_date, 'moved_out', false, 0
    FROM ({STORED_MATCHES}) former JOIN merged USING (id)
    WHERE former.match_date IS DISTINCT FROM merged.match_date
)
SELECT match_date, bool_or(outcome <> 'kept') AS touched,
       count(*) FILTER (outcome = 'inserted') AS inserted,
       count(*) FILTER (outcome = 'updated') AS updated,
       count(*) FILTER (outcome = 'moved_out') AS moved_out,
       count(*) FILTER (outcome <> 'moved_out') AS match_rows,
       count(*) FILTER (has_weather) AS weather_rows, sum(goals)::BIGINT AS served_goals
FROM placed
GROUP BY match_date
"""
