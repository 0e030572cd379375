"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

# Column names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = [
    "row",
    "rank",
    "count",
    "word",
    "bits",
    "cuts",
    "rest",
    "score",
    "start_word",
    "a.b",
]

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "n_chars": pa.int64(),
    }
    | dict.fromkeys(CONFLICTING_COLUMNS, pa.string())
)

Row = tuple[int | None, str | None]


def generate_words(seed: object, num_words: int, vocabulary: int = 5000) -> list[str]:
    rng = random.Random(str(seed))
    return [f"w{rng.randrange(vocabulary)}" for _ in range(num_words)]


def apply_random_edits(words: list[str], seed: object, num_edits: int) -> list[str]:
    """Return a copy of `words` with random substitutions, deletions and insertions."""
    rng, words = random.Random(str(seed)), list(words)
    for i in range(num_edits):
        position = rng.randrange(len(words))
        num_removed, num_added = rng.choice([(1, 1), (1, 0), (0, 1)])
        words[position : position + num_removed] = [f"edit{seed}x{i}"] * num_added
    return words


def make_numbered_rows(*texts: list[str] | str | None) -> list[Row]:
    return [
        (i, " ".join(text) if isinstance(text, list) else text)
        for i, text in enumerate(texts)
    ]


EDGE_CASE_ROWS: list[Row] = [
    (None, "a row without an id"),
    (None, None),
    (9001, None),
    (9002, ""),
    (9003, " \t\n"),
    (9004, "123 ... 456"),
    (9005, "One"),
    (9006, "one"),
    *[(9007, " ".join(generate_words("repeated row", 70)))] * 3,
    (9008, "first version of a text"),
    (9008, "second version of a text"),
    (9008, None),
    (9009, " ".join(generate_words("very long", 30_000, 10**6))),
    (9010, "x" * 20_000),
    (9011, "spam " * 400),
    (9012, "ÄRGER ärger naïve 日本語のテキスト 🙂 <|endoftext|> nul\x00byte"),
    (-(2**63), "the lowest possible id"),
    (2**63 - 1, "The  lowest\npossible ID"),
]


def deduplicate_by_id(rows: list[Row]) -> dict[int, str | None]:
    """Map each non-null id to its lexicographically greatest text, preferring non-null texts."""
    sorted_rows = sorted(rows, key=lambda row: (row[1] is not None, row[1] or ""))
    return {row[0]: row[1] for row in sorted_rows if row[0] is not None}


def write_documents(
    spark: SparkSession, folder: Path, rows: list, files: int = 3
) -> DataFrame:
    """Write (id, text[, lang]) rows plus CONFLICTING_COLUMNS across Parquet files and load them."""
    records = [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": [*lang, None][0],
            "n_chars": len(text or "") or None,
        }
        | dict.fromkeys(CONFLICTING_COLUMNS, "kept")
        for doc_id, text, *lang in rows
    ]
    table_path = folder / "documents.parquet"
    table_path.mkdir(parents=True)
    for part_index in range(files):
        part_table = pa.Table.from_pylist(records[part_index::files], SCHEMA)
        pq.write_table(part_table, table_path / f"{part_index}.parquet")
    return spark.read.parquet(str(table_path))


def write_table(
    folder: Path, name: str, rows: list[tuple], **types: pa.DataType
) -> None:
    records = [dict(zip(types, row)) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, pa.schema(types)), folder / f"{name}.parquet"
    )


def write_benchmark(folder: Path, items: list[Row]) -> None:
    write_table(folder, "benchmark", items, item_id=pa.int64(), text=pa.string())


def non_space_words(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def alphanumeric_words(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def grams(words: list, size: int) -> list[tuple]:
    return [
        tuple(words[start : start + size]) for start in range(len(words) - size + 1)
    ]
