"""Reference SQL for the queries on landed files and raw tables."""

from collections.abc import Iterator

from pyspark.sql.types import ArrayType, DataType, StructType

from touchline.functions.sql import day, digits, parse_hour, parse_timestamp, to_utc
from touchline.raw.extras import SHAPES
from touchline.standings.sql import ENTRIES

_ID_FOLDERS = "'match_data', 'weather_archive', 'weather_forecast', 'discussion_data'"

FILE_INVENTORY = rf"""
WITH named AS (
    SELECT file_path, split(file_path, '/') AS parts, parts[-1] AS name,
           CASE WHEN len(parts) > 1 THEN parts[1] END AS folder
    FROM raw_files
), keyed AS (
    SELECT *, CASE WHEN folder = 'match_summaries' AND name LIKE '%.md' THEN left(name, -3)
                   WHEN folder IN ({_ID_FOLDERS}, 'standings_data') AND len(parts) = 2
                        AND name LIKE '%.json' THEN left(name, -5) END AS file_key
    FROM named
)
SELECT file_path, folder, file_key,
       CASE WHEN folder IN ({_ID_FOLDERS}) THEN {digits("file_key")} END AS match_id,
       CASE WHEN folder NOT IN ({_ID_FOLDERS}) THEN {day("split(file_key, '_')[1]")} END
           AS file_date,
       CASE WHEN file_key IS NULL THEN 'ignored'
            WHEN folder = 'match_summaries' THEN 'article'
            WHEN folder = 'match_data' AND file_key IN (SELECT id::VARCHAR FROM match_docs)
              OR folder LIKE 'weather%'
                 AND file_key IN (SELECT w.match_id::VARCHAR FROM weather_docs w)
              OR folder = 'discussion_data'
                 AND file_key IN (SELECT d.match_id FROM discussion_docs d)
              OR folder = 'standings_data' AND name IN (SELECT file_name FROM standings_docs)
            THEN 'stored' ELSE 'pending' END AS file_state
FROM keyed
"""

RAW_TABLE_COUNTS = f"""
SELECT 'matches' AS table_name, count(*) AS row_count FROM match_docs
UNION ALL SELECT 'weather', count(*) FROM weather_docs
UNION ALL SELECT 'standings', count(*) FROM ({ENTRIES})
UNION ALL SELECT 'discussions', count(*) FROM discussion_docs
"""

# `documents` is null for a file that cannot be parsed.
JSON_FILES = f"""
SELECT file_path, {to_utc("modified_at")} AS modified_at, folder, file_state,
       CASE json_type(TRY_CAST(file_text AS JSON))
           WHEN 'OBJECT' THEN [file_text::JSON]
           WHEN 'ARRAY' THEN CASE WHEN folder IN ('match_data', 'discussion_data')
                                  THEN file_text::JSON::JSON[] END END AS documents
FROM raw_files JOIN ({FILE_INVENTORY}) USING (file_path)
WHERE file_state IN ('stored', 'pending')
"""

_EARLIEST_HOUR = f"list_min([{parse_hour('text')} FOR text IN hours])::DATE"

# Assumes each date partition is far smaller than the target file size, so it compacts to one file.
COMPACTED_DATES = f"""
WITH landed AS (
    SELECT folder, modified_at, document
    FROM ({JSON_FILES}), unnest(documents) AS listed(document)
    WHERE file_state = 'pending' AND document IS NOT NULL
      AND [1 FOR item IN documents IF json_type(item) <> 'OBJECT'] = []
), records(table_name, record_date, modified_at) AS (
    SELECT 'matches', {parse_timestamp("utc_date")}::DATE, modified_at FROM (
        SELECT utc_date, NULL AS modified_at FROM match_docs UNION ALL
        SELECT document->>'utcDate', modified_at FROM landed WHERE folder = 'match_data')
    UNION ALL
    SELECT 'weather', {_EARLIEST_HOUR}, modified_at FROM (
        SELECT hourly.time AS hours, NULL AS modified_at FROM weather_docs UNION ALL
        SELECT document->>'$.hourly.time[*]', modified_at FROM landed WHERE folder LIKE 'weather%')
    UNION ALL
    SELECT 'standings', fetch_date, NULL FROM ({ENTRIES})
    UNION ALL
    SELECT 'standings', {day("(document->>'fetchDate')")}, modified_at
    FROM landed, unnest(document->'$.standings[*].table[*]') WHERE folder = 'standings_data'
    UNION ALL
    SELECT 'discussions', {day("match_date")}, modified_at FROM (
        SELECT match_date, NULL AS modified_at FROM discussion_docs UNION ALL
        SELECT document->>'match_date', modified_at FROM landed WHERE folder = 'discussion_data')
)
SELECT table_name, record_date, count(*) AS row_count,
       count(*) FILTER (modified_at >= '2025-01-01') AS added_rows, 1::BIGINT AS file_count
FROM records
GROUP BY table_name, record_date
"""


def _iter_type_entries(schema_path: str, data_type: DataType) -> Iterator[str]:
    yield f"'{schema_path}': '{data_type.typeName()}'"
    if isinstance(data_type, ArrayType):
        yield from _iter_type_entries(f"{schema_path}[]", data_type.elementType)
    for field in data_type if isinstance(data_type, StructType) else ():
        yield from _iter_type_entries(f"{schema_path}.{field.name}", field.dataType)


_TYPE_MAP_ENTRIES = ", ".join(
    entry
    for shape in SHAPES
    for folder in shape.folders
    for entry in _iter_type_entries(folder, shape.schema)
)

# Every value of every document, with the `declared` type for its schema path (`place`), if any.
JSON_VALUES = rf"""
WITH RECURSIVE types AS (SELECT MAP {{{_TYPE_MAP_ENTRIES}}} AS type_at), nodes AS (
    SELECT file_path, modified_at, (generate_subscripts(documents, 1) - 1)::INT AS item_index,
           '' AS path, folder AS place, unnest(documents) AS value, false AS is_extra
    FROM ({JSON_FILES})
    UNION ALL
    SELECT file_path, modified_at, item_index, path || child.step,
           place || regexp_replace(child.step, '^\[\d+', '[') AS inner_place, child.value,
           is_extra OR (child.step LIKE '.%'
               AND type_at[replace(place, 'data.score[]', 'data.score')] = 'struct'
               AND type_at[replace(inner_place, 'data.score[]', 'data.score')] IS NULL) IS TRUE
    FROM types, (
        SELECT *, unnest(CASE json_type(value)
            WHEN 'OBJECT' THEN [
                {{step: '.' || regexp_replace(e.key, '[.\[\\]', '\\\0', 'g'), value: e.value}}
                FOR e IN map_entries(value::MAP(VARCHAR, JSON))]
            WHEN 'ARRAY' THEN [
                {{step: '[' || n - 1 || ']', value: item}} FOR item, n IN value::JSON[]]
            END) AS child
        FROM nodes)
)
SELECT nodes.*, path[2:] AS field_path, type_at[place] AS declared,
       CASE coalesce(json_type(value), 'NULL')
           WHEN 'NULL' THEN 'null' WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'list'
           WHEN 'VARCHAR' THEN 'text' WHEN 'BOOLEAN' THEN 'boolean'
           ELSE if(isfinite(value::DOUBLE), 'number', 'null') END AS value_kind
FROM nodes, types
"""

_EXTRA_LEAVES = f"""
FROM ({JSON_VALUES})
WHERE is_extra AND (value_kind NOT IN ('object', 'list') OR value::VARCHAR IN ('{{}}', '[]'))
"""

EXTRA_FIELDS = f"""
SELECT file_path, item_index, field_path, value_kind,
       CASE WHEN value_kind IN ('text', 'boolean') THEN value->>'$' END AS text_value,
       CASE WHEN value_kind = 'number' THEN value::DOUBLE END AS number_value
{_EXTRA_LEAVES}
"""

FIELD_USAGE = f"""
SELECT split(place, '.')[1] AS folder, place[len(folder) + 2:] AS field_pattern, value_kind,
       count(*) AS value_count, count(DISTINCT file_path) AS file_count,
       min(modified_at) AS first_seen, max(modified_at) AS last_seen
{_EXTRA_LEAVES}
GROUP BY place, value_kind
"""
