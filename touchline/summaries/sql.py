"""SQL equivalent of the `matchday_bundles` query."""

from touchline.matches.sql import STORED_MATCHES
from touchline.standings.sql import FORM_BEFORE_MATCH
from touchline.weather.sql import IN_PLAY_MEANS

MATCHES_BY_MATCH_DAY = f"""
SELECT m.match_date, m.competition.name AS league,
       list(struct_pack(
           id := m.id, status := m.status, matchday := m.matchday, stage := m.stage,
           home_team := m.home_team.name, away_team := m.away_team.name,
           home_goals := m.home_goals, away_goals := m.away_goals,
           thread_ids := list_transform(coalesce(d.threads, []), lambda t: t.thread_id),
           home_form := f.home_form, away_form := f.away_form) ORDER BY m.id) AS matches,
       list(struct_pack(
           temperature_2m := w.temperature_2m, precipitation := w.precipitation,
           weathercode := w.weathercode, windspeed_10m := w.windspeed_10m) ORDER BY m.id) AS weather
FROM ({STORED_MATCHES}) m
JOIN discussion_docs d ON d.match_id = m.id::VARCHAR
JOIN ({FORM_BEFORE_MATCH}) f ON f.match_id = m.id
LEFT JOIN ({IN_PLAY_MEANS}) w ON w.match_id = m.id
WHERE m.kickoff IS NOT NULL AND m.competition.name IS NOT NULL
GROUP BY m.match_date, m.competition.name
"""
