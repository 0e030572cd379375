"""Reference SQL defining the expected results of the data quality queries."""

from collections.abc import Iterable

from touchline.analytics.sql import TEAM_RESULTS
from touchline.discussions.sql import VALIDATED_THREADS, CURRENT_THREADS, TOP_COMMENTS
from touchline.functions.sql import (
    NOW,
    TODAY,
    failed_rules,
    day,
    finite_or_null,
    array_exists,
)
from touchline.leagues.rules import COUNTRIES
from touchline.leagues.sql import VALIDATED_LEAGUES
from touchline.matches.rules import DURATIONS, STATUSES, WINNERS
from touchline.matches.sql import DELIVERIES, STORED_MATCHES
from touchline.raw.sql import JSON_FILES, JSON_VALUES
from touchline.standings.sql import ENTRIES, FORM_BEFORE_MATCH, LEAGUE_TABLES
from touchline.weather.sql import IN_PLAY_MEANS

MATCH_ERRORS = (
    f"SELECT fetch_id, id, errors = [] AS is_valid, errors FROM ({DELIVERIES})"
)
LEAGUE_ERRORS = (
    f"SELECT fetch_id, id, errors = [] AS is_valid, errors FROM ({VALIDATED_LEAGUES})"
)
THREAD_ERRORS = (
    f"SELECT thread_id, errors = [] AS is_valid, errors FROM ({VALIDATED_THREADS})"
)

_WEATHER_RULES = failed_rules(
    required=f"""{finite_or_null("latitude")} IS NULL OR {finite_or_null("longitude")} IS NULL
        OR hourly.time IS NULL OR hourly.temperature_2m IS NULL
        OR {array_exists("hourly.time", "x IS NULL")}""",
    latitude="isfinite(latitude) AND abs(latitude) > 90",
    longitude="isfinite(longitude) AND abs(longitude) > 180",
    temperature=array_exists("hourly.temperature_2m", "isfinite(x) AND abs(x) > 60"),
    precipitation=array_exists(
        "list_concat(hourly.precipitation, hourly.rain, hourly.snowfall)",
        "isfinite(x) AND x < 0",
    ),
    wind=array_exists(
        "list_concat(hourly.windspeed_10m, hourly.windgusts_10m)",
        "isfinite(x) AND x < 0",
    ),
)

WEATHER_ERRORS = f"""
SELECT match_id, errors = [] AS is_valid, errors
FROM (SELECT match_id, {_WEATHER_RULES} AS errors FROM weather_docs)
"""

_ENTRY_RULES = failed_rules(
    required="""e.team.id IS NULL OR e.team.name IS NULL
        OR list_count([e.position, e.played_games, e.won, e.draw, e.lost, e.points, e.goals_for,
                       e.goals_against, e.goal_difference]) < 9""",
    position="e.position < 1",
    negative="""list_min([e.played_games, e.won, e.draw, e.lost, e.points, e.goals_for,
        e.goals_against]) < 0""",
    games="e.won::BIGINT + e.draw + e.lost <> e.played_games",
    goal_difference="e.goals_for::BIGINT - e.goals_against <> e.goal_difference",
)

_DOCUMENT_RULES = failed_rules(
    required=f"""competition.id IS NULL OR competition.name IS NULL OR competition.code IS NULL
        OR season.id IS NULL OR season.start_date IS NULL OR season.end_date IS NULL
        OR area IS NOT NULL AND (area.id IS NULL OR area.name IS NULL)
        OR standings IS NULL OR {array_exists("standings", "x.entries IS NULL")}"""
)

STANDINGS_ERRORS = f"""
SELECT file_name, errors = [] AS is_valid, errors, bad_entries
FROM (
    SELECT file_name, coalesce(bad_count, 0)::INT AS bad_entries,
           list_sort(list_distinct(list_concat({_DOCUMENT_RULES}, entry_errors))) AS errors
    FROM standings_docs
    LEFT JOIN (
        SELECT file_name, flatten(list(errors)) AS entry_errors, count_if(errors <> []) AS bad_count
        FROM (SELECT file_name, {_ENTRY_RULES} AS errors FROM ({ENTRIES})) GROUP BY file_name
    ) USING (file_name)
)
"""

RULE_VIOLATIONS = f"""
SELECT kind, rule, count(*) AS documents, count(*) FILTER (errors = [rule]) AS sole_cause
FROM (
    SELECT kind, errors, unnest(errors) AS rule FROM (
        SELECT 'matches' AS kind, errors FROM ({MATCH_ERRORS})
        UNION ALL SELECT 'leagues', errors FROM ({LEAGUE_ERRORS})
        UNION ALL SELECT 'weather', errors FROM ({WEATHER_ERRORS})
        UNION ALL SELECT 'standings', errors FROM ({STANDINGS_ERRORS})
        UNION ALL SELECT 'threads', errors FROM ({THREAD_ERRORS})
    )
)
GROUP BY kind, rule
"""

SCORE_DISCREPANCIES = f"""
WITH answers AS (
    SELECT * FROM ({DELIVERIES})
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, fetch_id DESC) = 1
)
SELECT m.id AS match_id, m.home_team.name AS home_team, m.away_team.name AS away_team,
       m.home_goals || '-' || m.away_goals AS stored_score,
       coalesce(a.home_goals::VARCHAR, 'None') || '-' || coalesce(a.away_goals::VARCHAR, 'None')
           AS source_score,
       m.kickoff, m.competition.id AS competition_id
FROM ({STORED_MATCHES}) m JOIN answers a ON a.id = m.id
WHERE m.status IN ('FINISHED', 'AWARDED') AND m.home_goals <> -1 AND m.away_goals <> -1
  AND a.score.full_time IS NOT NULL
  AND (a.home_goals IS DISTINCT FROM m.home_goals OR a.away_goals IS DISTINCT FROM m.away_goals)
"""

AUDITED_STANDINGS = f"""
WITH published AS (
    SELECT fetch_date, competition_id, season.id AS season_id, e.team.id AS team_id,
           e.played_games AS published_games, e.points AS published_points
    FROM ({ENTRIES})
    WHERE standing_type = 'TOTAL' AND season.id IS NOT NULL AND e.team.id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY file_name, e.team.id ORDER BY group_number, entry_number) = 1
)
SELECT fetch_date, p.competition_id, p.team_id, published_games, count(earned) AS stored_games,
       published_points, coalesce(sum(earned), 0)::BIGINT AS stored_points,
       CASE WHEN published_games IS DISTINCT FROM stored_games THEN 'games_differ'
            WHEN published_points IS DISTINCT FROM stored_points THEN 'points_differ'
            ELSE 'agree' END AS verdict
FROM published p
LEFT JOIN ({TEAM_RESULTS}) r
  ON r.competition_id = p.competition_id AND r.season_id = p.season_id AND r.team_id = p.team_id
 AND r.match_date <= p.fetch_date
GROUP BY fetch_date, p.competition_id, p.team_id, published_games, published_points
"""

MATCH_COVERAGE = f"""
WITH details AS (
    SELECT competition.id AS competition_id, date_trunc('month', kickoff)::DATE AS month_start,
           home_goals IS NOT NULL AND away_goals IS NOT NULL AS score,
           home_team.id IN (SELECT id FROM stored_teams) AS team,
           m.id IN (SELECT match_id FROM ({IN_PLAY_MEANS})) AS weather,
           m.id::VARCHAR IN (SELECT match_id FROM discussion_docs WHERE len(threads) > 0) AS talk,
           home_form <> '' AND away_form <> '' AS form
    FROM ({STORED_MATCHES}) m JOIN ({FORM_BEFORE_MATCH}) f ON f.match_id = m.id
    WHERE kickoff IS NOT NULL AND competition.id IS NOT NULL
)
SELECT competition_id, month_start, count(*) AS match_count,
       count(*) FILTER (score) AS with_score, count(*) FILTER (team) AS with_team,
       count(*) FILTER (weather) AS with_weather, count(*) FILTER (talk) AS with_discussion,
       count(*) FILTER (form) AS with_form,
       count(*) FILTER (score AND team AND weather AND talk AND form) AS complete
FROM details GROUP BY competition_id, month_start
"""

_MONITORED_TABLES = "['matches', 'weather', 'discussions', 'standings']"

RECENT_PASS_RATES = f"""
WITH recent AS (
    SELECT scanned_table, job_quality_result.score AS score
    FROM quality_scans WHERE isfinite(job_quality_result.score)
    QUALIFY row_number() OVER (
            PARTITION BY scanned_table ORDER BY job_start_time DESC, scan_id DESC)
        <= CASE scanned_table WHEN 'weather' THEN 9 WHEN 'standings' THEN 5 ELSE 4 END
)
SELECT scanned_table, count(score)::INT AS scans_used, coalesce(avg(score), 0) AS pass_rate
FROM (SELECT scanned_table FROM quality_scans UNION SELECT unnest({_MONITORED_TABLES}))
LEFT JOIN recent USING (scanned_table)
GROUP BY scanned_table
"""

_DATED_RECORDS = f"""
SELECT 'matches' AS kind, kickoff, match_date AS record_date FROM ({STORED_MATCHES})
UNION ALL SELECT 'weather', kickoff, kickoff::DATE FROM ({IN_PLAY_MEANS})
UNION ALL SELECT 'discussions', NULL, {day("match_date")} FROM discussion_docs
"""

_COUNT_AGGREGATES = """count(*) FILTER (kind = 'matches') AS matches_count,
       count(*) FILTER (kind = 'weather') AS weather_count,
       count(*) FILTER (kind = 'discussions') AS discussions_count"""

DAILY_COUNTS = f"""
SELECT record_date AS report_date, {_COUNT_AGGREGATES}
FROM ({_DATED_RECORDS})
WHERE kickoff >= {NOW} - INTERVAL 30 DAYS OR kind = 'discussions' AND record_date >= {TODAY} - 30
GROUP BY record_date
"""

CUMULATIVE_COUNTS = f"""
SELECT report_date, {_COUNT_AGGREGATES}
FROM (SELECT {TODAY} - range::INT AS report_date FROM range(31))
JOIN ({_DATED_RECORDS}) ON record_date <= report_date
WHERE record_date >= (SELECT min(match_date) FROM ({STORED_MATCHES}))
GROUP BY report_date
"""

_UNPIVOTED_COUNTS = """unnest(['matches', 'weather', 'discussions']), report_date,
       unnest([matches_count, weather_count, discussions_count])"""

# Excludes the free-text message column.
REPORT_FIGURES = f"""
WITH recent AS (SELECT * FROM ({SCORE_DISCREPANCIES}) WHERE kickoff >= {NOW} - INTERVAL 24 HOURS)
SELECT 'pass_rate' AS section, scanned_table AS subject, {TODAY} AS report_date, pass_rate AS amount
FROM ({RECENT_PASS_RATES}) WHERE scanned_table IN {_MONITORED_TABLES}
UNION ALL SELECT 'daily', {_UNPIVOTED_COUNTS} FROM ({DAILY_COUNTS})
UNION ALL SELECT 'cumulative', {_UNPIVOTED_COUNTS} FROM ({CUMULATIVE_COUNTS})
UNION ALL SELECT 'discrepancy', match_id::VARCHAR, {TODAY}, 1 FROM recent
UNION ALL SELECT 'discrepancy_count', 'matches', {TODAY}, count(*) FROM recent
"""

LATEST_DATES = f"""
SELECT kind AS table_name, record_date, count(*) AS row_count,
       ({TODAY} - record_date)::INT AS days_behind
FROM ({_DATED_RECORDS} UNION ALL SELECT 'standings', NULL, fetch_date FROM ({LEAGUE_TABLES}))
WHERE record_date IS NOT NULL
GROUP BY kind, record_date
QUALIFY row_number() OVER (PARTITION BY kind ORDER BY record_date DESC) <= 3
"""

_SOURCE_COUNTER_PATTERN = "playedGames|won|draw|lost|points|goalsFor|goalsAgainst"

# Excludes the free-text message column.
LOCATED_ERRORS = rf"""
WITH present AS MATERIALIZED (
    SELECT *, regexp_extract(path, '(.*)\.', 1) AS parent, split(place, '.')[-1] AS key,
           CASE WHEN value_kind IN ('number', 'boolean') THEN value::DOUBLE
                WHEN regexp_full_match(value->>'$', '[+-]?\d+(\.\d+)?')
                THEN (value->>'$')::DOUBLE END AS number,
           CASE declared WHEN 'struct' THEN value_kind = 'object'
               WHEN 'array' THEN value_kind = 'list' WHEN 'string' THEN value_kind = 'text'
               WHEN 'double' THEN number IS NOT NULL ELSE (number % 1 = 0) IS TRUE END AS is_typed
    FROM ({JSON_VALUES})
    WHERE declared IS NOT NULL AND NOT regexp_matches(place, '^discussion|season\.winner')
), needs(places, keys) AS (VALUES
    ('match_data', 'id|utcDate|status|homeTeam|awayTeam'),
    ('.*(Team|\.team|referees\[]|standings_data\.area)', 'id|name'),
    ('.*competition|match_data\.area', 'id|name|code'), ('.*season', 'id|startDate|endDate'),
    ('weather_\w+', 'latitude|longitude|hourly'), ('.*hourly', 'time|temperature_2m'),
    ('standings_data', 'competition|season|standings'), ('.*standings\[]', 'table'),
    ('.*table\[]', 'team|position|goalDifference|{_SOURCE_COUNTER_PATTERN}')
), limits(rule_name, keys, lowest, highest) AS (VALUES
    ('matchday', 'matchday', 1, NULL), ('goals', 'home|away', 0, NULL),
    ('latitude', 'latitude', -90, 90), ('longitude', 'longitude', -180, 180),
    ('temperature', 'temperature_2m[]', -60, 60),
    ('precipitation', 'precipitation[]|rain[]|snowfall[]', 0, NULL),
    ('wind', 'windspeed_10m[]|windgusts_10m[]', 0, NULL),
    ('position', 'position', 1, NULL), ('negative', '{_SOURCE_COUNTER_PATTERN}', 0, NULL)
), sums(rule_name, signs) AS (VALUES
    ('games', MAP {{'won': 1, 'draw': 1, 'lost': 1, 'playedGames': -1}}),
    ('goal_difference', MAP {{'goalsFor': 1, 'goalsAgainst': -1, 'goalDifference': -1}})
), faults AS (
    SELECT file_path, item_index, path, value_kind,
           CASE WHEN value_kind = 'null' THEN
                    CASE WHEN declared = 'struct' AND key LIKE '%]'
                           OR key IN ('time[]', 'match_data') THEN 'required' END
                WHEN NOT is_typed THEN 'type'
                WHEN key = 'status' AND (value->>'$') NOT IN {STATUSES}
                  OR key = 'winner' AND (value->>'$') NOT IN {WINNERS}
                  OR key = 'duration' AND (value->>'$') NOT IN {DURATIONS} THEN key END AS rule_name
    FROM present
    UNION ALL
    SELECT file_path, item_index, path || '.' || needed,
           if(json_exists(value, needed), 'null', 'absent'), 'required'
    FROM (FROM present WHERE value_kind = 'object') JOIN needs ON regexp_full_match(place, places),
         unnest(split(keys, '|')) AS listed(needed)
    WHERE (value->>needed) IS NULL OR (value->needed)::VARCHAR IN ('NaN', 'Infinity', '-Infinity')
    UNION ALL
    SELECT file_path, item_index, path, value_kind, rule_name
    FROM present JOIN limits ON list_contains(split(keys, '|'), key)
    WHERE is_typed AND (number < lowest OR number > highest)
    UNION ALL
    SELECT file_path, item_index, parent, 'object', rule_name
    FROM present JOIN sums ON map_contains(signs, key) AND is_typed
    GROUP BY file_path, item_index, parent, rule_name
    HAVING count(*) = max(cardinality(signs)) AND sum(signs[key] * number) <> 0
)
SELECT file_path, item_index, path[2:] AS field_path, rule_name, value_kind
FROM faults WHERE rule_name IS NOT NULL
UNION ALL
SELECT file_path, 0, '', 'unreadable', NULL
FROM ({JSON_FILES}) WHERE documents IS NULL AND folder <> 'discussion_data'
"""

_TABLE_ENTRY_PATTERN = r"standings\[\]\.entries\[\]"
_STORED_COUNTER_PATTERN = "played_games|won|draw|lost|points|goals_for|goals_against"
_IS_MISSING = "type = 'NULL' OR NOT isfinite(number)"


def _not_in_sql(allowed_values: Iterable[str]) -> str:
    return f"(value ->> '$') NOT IN {tuple(allowed_values)}"


def _sum_mismatch_sql(total_field: str, *terms: str) -> str:
    sql_terms = (
        term if term in "+-" else f"(value ->> '{term}')::BIGINT" for term in terms
    )
    return f"(value ->> '{total_field}')::BIGINT <> {' '.join(sql_terms)}"


# Maps each document kind to (rule name, field path regex, violation condition) tuples.
_VALUE_RULES = {
    "matches": [
        ("required", "id|utc_date|status", _IS_MISSING),
        ("required", r"((home|away)_team|referees\[\])(\.id|\.name)?", _IS_MISSING),
        (
            "required",
            r"(area|competition)\.(id|name|code)|season\.(id|\w+_date)",
            _IS_MISSING,
        ),
        ("status", "status", _not_in_sql(STATUSES)),
        ("matchday", "matchday", "number < 1"),
        ("winner", r"score\.winner", _not_in_sql(WINNERS)),
        ("duration", r"score\.duration", _not_in_sql(DURATIONS)),
        ("goals", r"score\.\w+_time\.\w+", "number < 0"),
    ],
    "leagues": [
        ("required", r"id|name|code|current_season(\.\w+_date)?", _IS_MISSING),
        ("required", r"teams\[\](\.id|\.name)?", _IS_MISSING),
        ("league_id", "id", "number < 1"),
        ("team_id", r"teams\[\]\.id", "number < 1"),
        ("code", "code", _not_in_sql(COUNTRIES)),
    ],
    "weather": [
        (
            "required",
            r"latitude|longitude|hourly(\.time(\[\])?|\.temperature_2m)?",
            _IS_MISSING,
        ),
        ("latitude", "latitude", f"abs({finite_or_null('number')}) > 90"),
        ("longitude", "longitude", f"abs({finite_or_null('number')}) > 180"),
        (
            "temperature",
            r"hourly\.temperature_2m\[\]",
            f"abs({finite_or_null('number')}) > 60",
        ),
        (
            "precipitation",
            r"hourly\.(precipitation|rain|snowfall)\[\]",
            f"{finite_or_null('number')} < 0",
        ),
        (
            "wind",
            r"hourly\.wind(speed|gusts)_10m\[\]",
            f"{finite_or_null('number')} < 0",
        ),
    ],
    "standings": [
        (
            "required",
            r"competition(\.id|\.name|\.code)?|season(\.id|\.\w+_date)?",
            _IS_MISSING,
        ),
        (
            "required",
            r"area\.(id|name)|standings(\[\](\.entries(\[\])?)?)?",
            _IS_MISSING,
        ),
        ("required", rf"{_TABLE_ENTRY_PATTERN}\.team(\.id|\.name)?", _IS_MISSING),
        (
            "required",
            rf"{_TABLE_ENTRY_PATTERN}\.(position|goal_difference|{_STORED_COUNTER_PATTERN})",
            _IS_MISSING,
        ),
        ("position", rf"{_TABLE_ENTRY_PATTERN}\.position", "number < 1"),
        (
            "negative",
            rf"{_TABLE_ENTRY_PATTERN}\.({_STORED_COUNTER_PATTERN})",
            "number < 0",
        ),
        (
            "games",
            _TABLE_ENTRY_PATTERN,
            _sum_mismatch_sql("played_games", "won", "+", "draw", "+", "lost"),
        ),
        (
            "goal_difference",
            _TABLE_ENTRY_PATTERN,
            _sum_mismatch_sql("goal_difference", "goals_for", "-", "goals_against"),
        ),
    ],
    "threads": [
        ("required", "title|created_utc|score|num_comments", _IS_MISSING),
        ("created", "created_utc", "number <= 0"),
        ("num_comments", "num_comments", "number < 0"),
        (
            "upvote_ratio",
            "upvote_ratio",
            f"{finite_or_null('number')} NOT BETWEEN 0 AND 1",
        ),
        ("comment", r"comments\[\]\.\w+", _IS_MISSING),
        ("comment", r"comments\[\]\.created_utc", "number <= 0"),
    ],
}

_INVALID_VALUES = "\nUNION ALL\n".join(
    f"""SELECT kind, document_key, field_path, '{rule}' AS rule_name FROM nested
    WHERE kind = '{kind}' AND CASE WHEN regexp_full_match(field, '{field_pattern}') THEN {violation_sql} END"""
    for kind, rules in _VALUE_RULES.items()
    for rule, field_pattern, violation_sql in rules
)

REJECTION_ERRORS = rf"""
WITH threads AS (
    SELECT * FROM ({CURRENT_THREADS}) LEFT JOIN (
        SELECT thread_id,
               list(struct_pack(body, score, created_utc) ORDER BY comment_rank) AS comments
        FROM ({TOP_COMMENTS}) GROUP BY thread_id
    ) USING (thread_id)
),
delivered(kind, document_key, document) AS (
    SELECT DISTINCT 'matches', fetch_id::VARCHAR, to_json(own) FROM match_feed own
    UNION ALL SELECT 'leagues', fetch_id::VARCHAR, to_json(own) FROM league_feed own
    UNION ALL SELECT 'weather', match_id::VARCHAR, to_json(own) FROM weather_docs own
    UNION ALL SELECT 'standings', file_name, to_json(own) FROM standings_docs own
    UNION ALL SELECT 'threads', thread_id, to_json(own) FROM threads own
),
nested AS MATERIALIZED (
    SELECT kind, document_key, replace(fullkey[3:], '"', '') AS field_path, type, value,
           regexp_replace(field_path, '\[\d+\]', '[]', 'g') AS field,
           CASE WHEN type <> 'VARCHAR' THEN try_cast(atom::VARCHAR AS DOUBLE) END AS number
    FROM delivered, json_tree(document)
)
{_INVALID_VALUES}
"""

REJECTION_CAUSES = rf"""
SELECT kind, field, rule_name, count(*) AS documents, sum(errors)::BIGINT AS errors,
       count(*) FILTER (causes = 1) AS sole_cause, min(document_key) AS example_key
FROM (
    SELECT kind, document_key, regexp_replace(field_path, '\[\d+\]', '[]', 'g') AS field, rule_name,
           count(*) AS errors, count(*) OVER (PARTITION BY kind, document_key) AS causes
    FROM ({REJECTION_ERRORS}) GROUP BY kind, document_key, field, rule_name
)
GROUP BY kind, field, rule_name
"""
