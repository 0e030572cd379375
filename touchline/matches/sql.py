"""Reference SQL for the match queries."""

from touchline.functions.sql import (
    NOW,
    failed_rules,
    parse_timestamp,
    array_exists,
    to_utc,
)

_VALIDATION_ERRORS = failed_rules(
    required=f"""id IS NULL OR utc_date IS NULL OR status IS NULL
        OR home_team.id IS NULL OR home_team.name IS NULL
        OR away_team.id IS NULL OR away_team.name IS NULL
        OR area IS NOT NULL AND (area.id IS NULL OR area.name IS NULL OR area.code IS NULL)
        OR competition IS NOT NULL
           AND (competition.id IS NULL OR competition.name IS NULL OR competition.code IS NULL)
        OR season IS NOT NULL
           AND (season.id IS NULL OR season.start_date IS NULL OR season.end_date IS NULL)
        OR {array_exists("referees", "x.id IS NULL OR x.name IS NULL")}""",
    status="""status NOT IN ('SCHEDULED', 'TIMED', 'IN_PLAY', 'PAUSED', 'FINISHED', 'POSTPONED',
        'CANCELLED', 'SUSPENDED', 'AWARDED')""",
    matchday="matchday < 1",
    winner="score.winner NOT IN ('HOME_TEAM', 'AWAY_TEAM', 'DRAW')",
    duration="score.duration NOT IN ('REGULAR', 'EXTRA_TIME', 'PENALTY_SHOOTOUT')",
    goals="""score.full_time.home < 0 OR score.full_time.away < 0
        OR score.half_time.home < 0 OR score.half_time.away < 0""",
)

_PARSED_COLUMNS = f"""
    {parse_timestamp("utc_date")} AS kickoff, {parse_timestamp("utc_date")}::DATE AS match_date,
    {parse_timestamp("last_updated")} AS updated_at,
    score.full_time.home AS home_goals, score.full_time.away AS away_goals"""

STORED_MATCHES = f"SELECT *, {_PARSED_COLUMNS} FROM match_docs"
VALIDATED_STORED_MATCHES = f"SELECT id, {_VALIDATION_ERRORS} AS errors FROM match_docs"

DELIVERIES = f"""
SELECT * REPLACE ({to_utc("fetched_at")} AS fetched_at), {_PARSED_COLUMNS}, {_VALIDATION_ERRORS} AS errors
FROM match_feed QUALIFY row_number() OVER (PARTITION BY fetch_id) = 1
"""

LANDED_MATCHES = f"""
WITH candidates AS (
    SELECT * FROM ({DELIVERIES}) ANTI JOIN match_docs USING (id) WHERE status = 'FINISHED'
)
SELECT id, fetch_id, utc_date, home_team.id AS home_team_id, away_team.id AS away_team_id,
       home_goals, away_goals
FROM candidates
WHERE errors = [] AND (SELECT 4 * count_if(errors <> []) <= count(*) FROM candidates)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at, fetch_id) = 1
"""

MERGED_MATCHES = f"""
WITH newest AS (
    SELECT * FROM ({DELIVERIES}) WHERE errors = [] AND status IN ('FINISHED', 'AWARDED')
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY updated_at DESC NULLS LAST, fetched_at DESC, fetch_id DESC) = 1
), changes AS (
    SELECT n.id, CASE WHEN s.id IS NULL THEN 'inserted' ELSE 'updated' END AS outcome,
           n.status, n.updated_at AS last_updated, n.home_goals, n.away_goals,
           n.kickoff, n.match_date
    FROM newest n LEFT JOIN ({STORED_MATCHES}) s ON s.id = n.id
    WHERE s.id IS NULL OR n.updated_at > coalesce(s.updated_at, '-infinity'::TIMESTAMP)
)
SELECT * FROM changes
UNION ALL
SELECT id, 'kept', status, updated_at, home_goals, away_goals, kickoff, match_date
FROM ({STORED_MATCHES}) ANTI JOIN changes USING (id)
"""
CORRECTED_MATCHES = f"SELECT * EXCLUDE (kickoff, match_date) FROM ({MERGED_MATCHES})"

PROCESSED_MATCHES = f"""
SELECT id, kickoff AS utc_date, match_date, status, matchday, stage, updated_at AS last_updated,
       struct_pack(id := home_team.id, name := home_team.name) AS home_team,
       struct_pack(id := away_team.id, name := away_team.name) AS away_team,
       struct_pack(id := competition.id, name := competition.name) AS competition,
       struct_pack(
           winner := score.winner, duration := score.duration,
           full_time := struct_pack(home_team := home_goals, away_team := away_goals),
           half_time := struct_pack(
               home_team := score.half_time.home, away_team := score.half_time.away)) AS score,
       coalesce(list_transform(referees, lambda r: struct_pack(
           id := r.id, name := r.name, type := r.type,
           nationality := coalesce(r.nationality, 'None'))), []) AS referees
FROM ({STORED_MATCHES})
"""

MATCH_VERSIONS = f"""
SELECT min(fetch_id) AS first_fetch_id, id, status, count(DISTINCT fetch_id) AS deliveries,
       {to_utc("min(fetched_at)")} AS first_seen, {to_utc("max(fetched_at)")} AS last_seen
FROM match_feed
GROUP BY id, utc_date, status, matchday, stage, group_name, last_updated, venue, area, competition,
         season, home_team, away_team, score, referees
"""

STATUS_PERIODS = f"""
WITH marked AS (
    SELECT id, status, kickoff, fetched_at, fetch_id,
           status IS DISTINCT FROM lag(status) OVER w
               OR kickoff IS DISTINCT FROM lag(kickoff) OVER w AS opens
    FROM ({DELIVERIES}) WHERE errors = []
    WINDOW w AS (PARTITION BY id ORDER BY fetched_at, fetch_id)
), numbered AS (
    SELECT *, (sum(opens::INT) OVER (PARTITION BY id ORDER BY fetched_at, fetch_id))::INT
              AS period_number
    FROM marked
)
SELECT id, period_number, status, kickoff, min(fetched_at) AS valid_from,
       lead(min(fetched_at)) OVER (PARTITION BY id ORDER BY period_number) AS valid_to,
       count(*) AS deliveries
FROM numbered GROUP BY id, period_number, status, kickoff
"""

MISSING_RESULTS = f"""
WITH final AS (SELECT id, errors FROM ({DELIVERIES}) WHERE status IN ('FINISHED', 'AWARDED'))
SELECT id AS match_id, competition.id AS competition_id, kickoff, status,
       CASE WHEN id IN (SELECT id FROM final WHERE errors = []) THEN 'not_loaded'
            WHEN id IN (SELECT id FROM final) THEN 'rejected' ELSE 'no_result' END AS reason
FROM ({DELIVERIES}) ANTI JOIN match_docs USING (id) WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, fetch_id DESC) = 1
    AND kickoff <= {NOW} - INTERVAL 2 HOURS
"""

# Excludes the free-text summary column.
BATCH_METRICS = f"""
SELECT batch_date, total_count, total_count - invalid_count AS valid_count, invalid_count,
       invalid_count / total_count AS error_rate, 4 * invalid_count > total_count AS aborted,
       coalesce(invalid_ids[1:5], []) AS sample_fetch_ids,
       greatest(invalid_count - 5, 0) AS more_errors
FROM (
    SELECT fetched_at::DATE AS batch_date, count(*) AS total_count,
           count(*) FILTER (errors <> []) AS invalid_count,
           list(fetch_id ORDER BY fetched_at, fetch_id) FILTER (errors <> []) AS invalid_ids
    FROM ({DELIVERIES}) GROUP BY batch_date
)
"""
