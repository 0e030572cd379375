"""Reference implementations of selected corpus queries in DuckDB SQL."""

_LOWERCASE_TEXT = """
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"""
_NON_SPACE_WORDS = rf"regexp_extract_all({_LOWERCASE_TEXT}, '[^\x20\x09-\x0D]+')"
_ALPHANUMERIC_WORDS = (
    rf"regexp_extract_all({_LOWERCASE_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE
sets AS (
    SELECT doc_id, list_distinct([
        array_to_string(words[place : place + 4], ' ')
        FOR place IN range(1, least(len(words), greatest(len(words) - 4, 1)) + 1)]) AS shingles
    FROM (SELECT doc_id, {_NON_SPACE_WORDS} AS words FROM documents)),
postings AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT own.doc_id, other.doc_id AS other_id
    FROM postings own JOIN postings other USING (shingle)
    GROUP BY own.doc_id, other.doc_id, own.size, other.size
    HAVING 100 * count(*) >= 75 * (own.size + other.size - count(*))),
reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM sets
    UNION
    SELECT reach.doc_id, other_id FROM reach JOIN links ON links.doc_id = reached)
SELECT doc_id, any_value(len(shingles)) AS n_shingles, min(reached) AS component_id
FROM sets JOIN reach USING (doc_id)
GROUP BY doc_id"""

BENCHMARK_HITS = f"""
WITH
texts AS (SELECT doc_id, {_ALPHANUMERIC_WORDS} AS words FROM documents),
items AS (SELECT item_id, {_ALPHANUMERIC_WORDS} AS words FROM benchmark),
windows AS (
    SELECT item_id::VARCHAR AS item_id, least(len(words), 10) AS size, words[place] AS word,
           words[place : place + 9] AS wanted
    FROM items, range(1, least(len(words), greatest(len(words) - 9, 1)) + 1) AS starts(place)),
places AS (
    SELECT doc_id, place, word,
           list(word) OVER (
               PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS seen
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)),
hits AS (
    SELECT doc_id, count(DISTINCT hit) AS n_hit, list_sort(list_distinct(list(item_id))) AS ids
    FROM (SELECT doc_id, item_id, unnest(range(place, place + size)) AS hit
          FROM places JOIN windows USING (word) WHERE seen[:size] = wanted)
    GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(ids), 0) AS n_items,
       sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256,
       n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, strlen(coalesce(html, '')) AS payload_bytes
    FROM pages),
holders AS (
    SELECT *, CASE WHEN payload_bytes >= 1000
                   THEN nullif(max(page_id) OVER (PARTITION BY payload), page_id) END AS refers_to
    FROM payloads)
SELECT page_id, payload_bytes, sha1(payload) AS payload_digest,
       if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM holders"""
