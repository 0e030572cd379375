"""SQL equivalents of the league and team queries."""

from touchline.functions.sql import SPACE, failed_rules, day, array_exists

_ERRORS = failed_rules(
    required=f"""id IS NULL OR name IS NULL OR code IS NULL OR current_season.start_date IS NULL
        OR current_season.end_date IS NULL OR {array_exists("teams", "x.id IS NULL OR x.name IS NULL")}""",
    league_id="id < 1",
    team_id=array_exists("teams", "x.id < 1"),
    code="code NOT IN ('PL', 'FL1', 'BL1', 'SA', 'PD')",
)

VALIDATED_LEAGUES = f"SELECT *, {_ERRORS} AS errors FROM league_feed"

_LOAD_ACCEPTED = (
    f"(SELECT 4 * count_if(errors <> []) <= count(*) FROM ({VALIDATED_LEAGUES}))"
)

LATEST_VALID_LEAGUES = f"""
SELECT * FROM ({VALIDATED_LEAGUES}) WHERE errors = []
QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, fetch_id DESC) = 1
"""

LOADED_LEAGUES = f"""
SELECT id, name, code, emblem AS logo,
       {day("current_season.start_date")} AS current_season_start_date,
       {day("current_season.end_date")} AS current_season_end_date,
       current_season.current_matchday AS current_season_matchday
FROM ({LATEST_VALID_LEAGUES}) WHERE {_LOAD_ACCEPTED}
"""

LISTED_TEAMS = f"""
SELECT team.id AS team_id, team, id AS league_id, code
FROM (
    SELECT *, unnest(teams) AS team, generate_subscripts(teams, 1) AS place
    FROM ({VALIDATED_LEAGUES}) WHERE errors = []
)
QUALIFY row_number() OVER (
    PARTITION BY team.id ORDER BY fetched_at DESC, fetch_id DESC, place DESC) = 1
"""

GEOCODED_STADIUMS = f"""
WITH parts AS (
    SELECT team_id, team.name AS t, coalesce(nullif(team.venue, ''), team.name) AS v,
           CASE code WHEN 'PL' THEN 'England' WHEN 'FL1' THEN 'France' WHEN 'BL1' THEN 'Germany'
                     WHEN 'SA' THEN 'Italy' WHEN 'PD' THEN 'Spain' END AS c
    FROM ({LISTED_TEAMS})
), tries AS (
    SELECT team_id, unnest(range(1, 9))::INT AS attempt, unnest([
        t || ' ' || v || ' ' || c,
        v || ' Football Stadium, ' || t || ', ' || c,
        t || ' Football Stadium, ' || v || ', ' || c,
        v || ' Soccer Ground, ' || t || ', ' || c,
        t || ' Home Stadium ' || v || ', ' || c,
        t || ' Stadium ' || v || ', ' || c,
        t || ', ' || v || ' Stadium, ' || c,
        v || ', ' || t || ' Football Club, ' || c]) AS search_text
    FROM parts
), hits AS (
    SELECT team_id, attempt, lat_lon AS address FROM tries JOIN geocodes USING (search_text)
    QUALIFY row_number() OVER (
        PARTITION BY team_id ORDER BY attempt, result_rank NULLS LAST, geocode_id) = 1
)
SELECT team_id, attempt, address FROM parts LEFT JOIN hits USING (team_id)
"""

LOADED_TEAMS = f"""
WITH incoming AS (SELECT * FROM ({LISTED_TEAMS}) WHERE {_LOAD_ACCEPTED})
SELECT team_id AS id, team.name AS name, team.tla AS tla, team.crest AS logo, team.venue AS venue,
       CASE WHEN s.id IS NULL THEN g.address ELSE s.address END AS address, i.league_id,
       CASE WHEN s.id IS NULL THEN 'inserted' ELSE 'replaced' END AS outcome
FROM incoming i
JOIN ({GEOCODED_STADIUMS}) g USING (team_id)
LEFT JOIN stored_teams s ON s.id = team_id
UNION ALL
SELECT *, 'kept' FROM stored_teams WHERE id NOT IN (SELECT team_id FROM incoming)
"""

_COORDINATE = rf"{SPACE}*([+-]?\d+(?:\.\d+)?){SPACE}*"

STADIUM_POINTS = f"""
SELECT team_id,
       CASE WHEN coalesce(address, '') = '' THEN 'missing'
            WHEN lat IS NULL THEN 'malformed' ELSE 'ok' END AS point_state,
       lat, lon, abs(lat) <= 90 AND abs(lon) <= 180 AS in_range
FROM (
    SELECT id AS team_id, address,
           try_cast(regexp_extract(address, '^{_COORDINATE},{_COORDINATE}$', 1) AS DOUBLE) AS lat,
           try_cast(regexp_extract(address, '^{_COORDINATE},{_COORDINATE}$', 2) AS DOUBLE) AS lon
    FROM stored_teams
)
"""
