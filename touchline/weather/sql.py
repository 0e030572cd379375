"""SQL equivalents of the weather queries."""

from touchline.functions.sql import NOW, finite_or_null, parse_hour, round_half_up
from touchline.leagues.sql import STADIUM_POINTS
from touchline.matches.sql import STORED_MATCHES
from touchline.weather.readings import MAIN_MEASURES, MEASURES

_HOURLY_INDICES = "SELECT *, generate_subscripts(hourly.time, 1) AS i FROM weather_docs"
_IN_PLAY_FILTER = "reading_time BETWEEN kickoff AND kickoff + INTERVAL 2 HOURS"


def _hourly_value_sql(measure: str) -> str:
    return finite_or_null(f"hourly.{measure}[i]")


def _zero_filled_mean_sql(measure: str) -> str:
    mean = f"avg(coalesce({_hourly_value_sql(measure)}, 0)) FILTER (i <= len(hourly.{measure}))"
    return (
        f"{round_half_up(mean, 0)}::BIGINT"
        if measure == "weathercode"
        else round_half_up(mean, 2)
    )


HOURLY_READINGS = f"""
SELECT match_id, (i - 1)::INT AS hour_index, {parse_hour("hourly.time[i]")} AS reading_time,
       {", ".join(f"{_hourly_value_sql(name)} AS {name}" for name in MEASURES)}
FROM ({_HOURLY_INDICES})
"""

IN_PLAY_MEANS = f"""
SELECT match_id, {round_half_up(finite_or_null("latitude"), 2)} AS lat, {round_half_up(finite_or_null("longitude"), 2)} AS lon,
       kickoff, {", ".join(f"{_zero_filled_mean_sql(name)} AS {name}" for name in MEASURES)}
FROM (SELECT *, {parse_hour("hourly.time[i]")} AS reading_time FROM ({_HOURLY_INDICES}))
JOIN ({STORED_MATCHES}) ON id = match_id
WHERE {_IN_PLAY_FILTER}
GROUP BY match_id, latitude, longitude, kickoff
"""

OBSERVED_MEANS = f"""
SELECT match_id, count(*)::INT AS readings,
       ({" + ".join(f"count(*) - count({name})" for name in MAIN_MEASURES)})::INT AS missing_values,
       {", ".join(round_half_up(f"avg({name})", 2) + f" AS {name}" for name in MAIN_MEASURES)},
       first(weathercode ORDER BY code_count DESC, weathercode DESC NULLS LAST) AS weathercode
FROM (
    SELECT r.*, count(weathercode) OVER (PARTITION BY match_id, weathercode) AS code_count
    FROM ({HOURLY_READINGS}) r JOIN ({STORED_MATCHES}) ON id = match_id WHERE {_IN_PLAY_FILTER}
)
GROUP BY match_id
"""

# Excludes the free-form icon and description columns.
MATCH_CONDITIONS = f"""
SELECT id AS match_id, c AS weathercode,
       CASE WHEN c IS NULL OR c NOT BETWEEN 0 AND 99 THEN 'unknown'
            WHEN c <= 3 THEN ['clear', 'mainly_clear', 'partly_cloudy', 'overcast'][c + 1]
            WHEN c = 13 THEN 'lightning'
            WHEN c = 18 THEN 'squall'
            WHEN c IN (17, 29) OR c >= 91 THEN 'thunderstorm'
            WHEN c IN (8, 9, 19) OR c BETWEEN 30 AND 35 THEN 'whirl'
            WHEN c <= 12 OR c = 28 OR c BETWEEN 40 AND 49 THEN 'fog'
            WHEN c IN (22, 23, 26) OR c BETWEEN 36 AND 39 OR c BETWEEN 68 AND 79
                 OR c BETWEEN 83 AND 88 THEN 'snow'
            ELSE 'rain' END AS sky
FROM match_docs
LEFT JOIN (SELECT match_id, weathercode AS c FROM ({IN_PLAY_MEANS})) w ON w.match_id = id
"""

PENDING_MATCHES = f"""
SELECT id AS match_id, kickoff, team_id AS home_team_id, lat, lon,
       floor((epoch({NOW}) - epoch(kickoff)) / 86400)::INT AS age_days
FROM ({STORED_MATCHES}) JOIN ({STADIUM_POINTS}) ON team_id = home_team.id
WHERE kickoff IS NOT NULL AND id NOT IN (SELECT match_id FROM weather_docs)
"""

LOCATION_ERRORS = f"""
SELECT *, distance_km > 25 AS is_far
FROM (
    SELECT match_id, team_id AS home_team_id,
           2 * 6371 * asin(sqrt(least(1, pow(sin(radians(lat - latitude) / 2), 2)
               + cos(radians(lat)) * cos(radians(latitude))
                 * pow(sin(radians(lon - longitude) / 2), 2)))) AS distance_km
    FROM weather_docs
    JOIN match_docs ON id = match_id
    JOIN ({STADIUM_POINTS}) ON team_id = home_team.id
    WHERE in_range AND abs(latitude) <= 90 AND abs(longitude) <= 180
)
"""
