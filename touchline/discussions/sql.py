"""Reference SQL for the thread and discussion queries."""

from touchline.functions.sql import failed_rules, day, from_epoch, finite_or_null
from touchline.matches.sql import STORED_MATCHES

CURRENT_THREADS = """
SELECT * FROM forum_threads
QUALIFY row_number() OVER (PARTITION BY thread_id ORDER BY fetch_id DESC) = 1
"""

TOP_COMMENTS = """
SELECT thread_id,
       (row_number() OVER (PARTITION BY thread_id ORDER BY score DESC NULLS LAST, comment_id))::INT
           AS comment_rank,
       comment_id, body, score, author, created_utc
FROM (SELECT DISTINCT * FROM forum_comments)
QUALIFY comment_rank <= 10
"""

_ERRORS = failed_rules(
    required="title IS NULL OR created_utc IS NULL OR score IS NULL OR num_comments IS NULL",
    created="created_utc <= 0",
    num_comments="num_comments < 0",
    upvote_ratio=f"{finite_or_null('upvote_ratio')} NOT BETWEEN 0 AND 1",
    comment="bad_comments > 0",
)

VALIDATED_THREADS = f"""
SELECT t.*, coalesce(held_comments, 0) AS held_comments, {_ERRORS} AS errors
FROM ({CURRENT_THREADS}) t
LEFT JOIN (
    SELECT thread_id, count(*) AS held_comments,
           count_if(body IS NULL OR score IS NULL OR coalesce(created_utc, 0) <= 0) AS bad_comments
    FROM ({TOP_COMMENTS}) GROUP BY thread_id
) USING (thread_id)
"""

DAILY_THREADS = f"""
SELECT match_date AS thread_date, count(*) AS thread_count,
       list(thread_id ORDER BY flair = 'Post Match Thread', created_utc DESC, thread_id DESC)
           AS thread_ids,
       sum(held_comments)::BIGINT AS comment_count
FROM (SELECT DISTINCT match_date, epoch(match_date)::BIGINT AS midnight FROM ({STORED_MATCHES}))
JOIN ({VALIDATED_THREADS}) ON created_utc BETWEEN midnight AND midnight + 86400
WHERE errors = [] AND flair IN (':Match_thread:Match Thread', 'Post Match Thread')
GROUP BY match_date
"""

PROCESSED_DISCUSSIONS = f"""
SELECT match_id, {day("d.match_date")} AS match_date, home_team, away_team, competition,
       list_transform(coalesce(d.threads, []), lambda t: struct_pack(
           thread_type := t.thread_type, thread_id := t.thread_id,
           created_at := {from_epoch("t.created_utc")},
           score := t.score, num_comments := t.num_comments,
           comments := list_transform(coalesce(t.comments, []), lambda c: struct_pack(
               id := c.id, body := c.body, score := c.score, author := c.author,
               created_at := {from_epoch("c.created_utc")})))) AS threads,
       list_transform(coalesce(d.threads, []),
           lambda t: struct_pack(title := t.title, body := t.body)) AS thread_texts
FROM discussion_docs d
"""
