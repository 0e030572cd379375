"""Write a deliberately corrupted copy of the input tables. All corrupt values are synthetic.

Any value at any nesting level may be nulled or replaced. Only the keys are preserved, and duplicate
rows that share a key are corrupted identically.
"""

import json
import math
import random
from datetime import date, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from touchline.sources.schemas import INPUT_TABLES

CORRUPTION_RATE = 0.008

_NEVER_NULL = {
    "match_feed": {"fetched_at"},
    "league_feed": {"fetched_at"},
    "standings_docs": {"fetch_date", "competition_id"},
    "geocodes": {"search_text"},
    "forum_threads": {"thread_id"},
    "forum_comments": {"thread_id"},
    "quality_scans": {"job_start_time", "scanned_table"},
    "model_calls": {"called_at"},
}
# League and standings documents have so many values that the default rate would corrupt nearly all of them.
_CORRUPTION_RATES_BY_TABLE = {
    "league_feed": 0.002,
    "standings_docs": 0.002,
    "forum_threads": 0.02,
}

_TEXTS = [
    "",
    " ",
    "FC",
    "007",
    "ﬁancé ™ Ⅷ",
    "a b c\n",
    "Straße 𝔘 ⚽",
    "x vs y 1-1",
    "%s",
]
_TIMES = [
    "2024-02-30T12:00:00Z",
    "2024-03-09T24:00:00Z",
    "2024-03-09 15:30:00",
    "2024-03-09T15:30:00Z\n",
    "2024-3-9",
    "2025-04-13T00:00:00Z",
    "2025-04-14T23:59:59Z",
    "2025-03-14T23:00:00Z",
    "2025-03-14T22:59:59Z",
    "1500-01-01T00:00:00Z",
    "2025-03-14",
]
_INTEGERS = [0, -1, 1, 11, 100_001, 2_000_000_000]
_EPOCHS = [0, -1, 10**15, 1_700_006_400, 1_744_502_400]
_FLOATS = [math.nan, math.inf, -math.inf, -0.0, -0.004, 0.005, 2.675, 60.0, -90.0, 1e12]

_EDGE_CASE_FILES = {
    "README": "no folder",
    "match_data/.json": "{}",
    "match_data/007.json": '[{"id": 7, "score": []}, {"score": [{"fullTime": {"home": 1}}, {}]}]',
    "match_data/8.json": '{"id": 8} trailing',
    "match_data/9.json": "{'id': 9}",
    "match_data/10.json": "null",
    "match_data/11.json": '{"id": 11}{"id": 12}',
    "match_data/deep/12.json": '{"id": 12}',
    "match_data/13.JSON": '{"id": 13}',
    "weather_archive/1234567890123456789.json": '{"hourly": {"rain": [null, NaN, 2]}}',
    "weather_archive/14.json": '[{"latitude": 1}]',
    "weather_forecast/14.json": ' \n{"hourly": null}\n',
    "standings_data/2024-02-30_1.json": '{"standings":[null,{"table":[null]}],"fetchDate":"x"}',
    "standings_data/2024-02-03.json": '{"competitionId": "1e3", "standings": [{"table": [{}]}]}',
    "discussion_data/x y.json": '[{"threads": [{"title": "\\u00e9\\n\\ud83d\\ude00"}]}, {}]',
    "match_summaries/.md": "",
    "match_summaries/a/b/2024-01-01_Ä.b.md": " x\\n\\n\\n## y#z\n**Final Score: 1-0**\nw \n",
    "match_summaries/upper.MD": "# ignored",
}


def write_corrupted_copy(source_dir: Path, target_dir: Path, seed: int) -> None:
    for table_name in INPUT_TABLES:
        table = pq.read_table(source_dir / f"{table_name}.parquet")
        key_column, rows = table.schema.names[0], table.to_pylist()
        for row in rows:
            rng = random.Random(f"{seed} {table_name} {row[key_column]}")
            if table_name == "raw_files":
                row["file_text"] = _corrupt_json(row["file_text"], rng)
                continue
            for field in table.schema:
                if field.name not in {key_column, *_NEVER_NULL.get(table_name, ())}:
                    rate = _CORRUPTION_RATES_BY_TABLE.get(table_name, CORRUPTION_RATE)
                    row[field.name] = _corrupt_value(
                        row[field.name], field.name, rng, rate
                    )
        if table_name == "raw_files":
            rows += [
                {**rows[0], "file_path": path, "file_text": text}
                for path, text in _EDGE_CASE_FILES.items()
            ]
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema),
            target_dir / f"{table_name}.parquet",
        )


def _corrupt_json(text: str, rng: random.Random) -> str:
    try:
        document = json.loads(text)
    except ValueError:
        return text
    if not isinstance(document, dict):
        return text
    return json.dumps(
        {key: _corrupt_value(value, key, rng, 0.003) for key, value in document.items()}
    )


def _corrupt_value(value, field_name: str, rng: random.Random, rate: float):
    draw = rng.random()
    if value is None or draw < rate:
        return None
    should_corrupt = draw < 2 * rate
    if isinstance(value, dict):
        return {
            key: _corrupt_value(item, key, rng, rate) for key, item in value.items()
        }
    if isinstance(value, list):
        items = (
            rng.choice([[], value[: len(value) * 2 // 3], value * 2])
            if should_corrupt
            else value
        )
        return [_corrupt_value(item, field_name, rng, rate) for item in items]
    if not should_corrupt:
        return value
    if isinstance(value, str):
        return rng.choice(_TIMES if value[:2] == "20" and value[4:5] == "-" else _TEXTS)
    if isinstance(value, float):
        return rng.choice(_FLOATS)
    if isinstance(value, date):
        return value + timedelta(days=1)
    if isinstance(value, bool):
        return not value
    return rng.choice(_EPOCHS if field_name == "created_utc" else _INTEGERS)
