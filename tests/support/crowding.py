"""Copy the input tables with colliding keys and timestamps to exercise every tie-breaker.

Each table's rows are shuffled across several files, so a streaming read receives them out of order.
"""

import random
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from touchline.sources.schemas import INPUT_TABLES

FILES_PER_TABLE = 3

# Maximum number of distinct values for each of these numeric fields.
_CARDINALITIES = {
    "match_feed.id": 150,
    "league_feed.id": 3,
    "stored_teams.league_id": 3,
    "competition.id": 2,
    "season.id": 2,
    "home_team.id": 6,
    "away_team.id": 6,
    "team.id": 6,
    "teams.id": 9,
    "entries.position": 3,
    "forum_comments.score": 2,
    "geocodes.result_rank": 1,
    "threads.num_comments": 3,
}


def write_low_cardinality_copy(source_dir: Path, target_dir: Path) -> None:
    value_pools: dict[str, list[int]] = {}

    def reduce_cardinality(value, parent: str, name: str):
        if isinstance(value, dict):
            return {
                field: reduce_cardinality(item, name, field)
                for field, item in value.items()
            }
        if isinstance(value, list):
            return [reduce_cardinality(item, parent, name) for item in value]
        if isinstance(value, datetime):
            return datetime(value.year, 1, 1, tzinfo=value.tzinfo)
        if value is None or not (cardinality := _CARDINALITIES.get(f"{parent}.{name}")):
            return value
        pool = value_pools.setdefault(
            "team" if parent.endswith("team") else f"{parent}.{name}", []
        )
        if len(pool) < cardinality:
            pool.extend(range(value, value + cardinality))
        return pool[value % cardinality]

    for table_name in INPUT_TABLES:
        table = pq.read_table(source_dir / f"{table_name}.parquet")
        rows = [reduce_cardinality(row, "", table_name) for row in table.to_pylist()]
        random.Random(table_name).shuffle(rows)
        table_dir = target_dir / f"{table_name}.parquet"
        table_dir.mkdir()
        for file_index in range(FILES_PER_TABLE):
            part = pa.Table.from_pylist(rows[file_index::FILES_PER_TABLE], table.schema)
            pq.write_table(part, table_dir / f"{file_index}.parquet")
