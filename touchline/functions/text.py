"""Unicode-aware text cleaning. Only NFKD normalization, which Spark lacks, runs outside the JVM."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    arrow_udf,
    coalesce,
    concat_ws,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    sort_array,
    trim,
)
from pyspark.sql.types import StringType

from touchline.functions.columns import ColumnOrName, to_column

SPACE = r"\p{IsWhite_Space}"

# Generic club prefixes and suffixes that fans omit from team names.
CLUB_AFFIXES = ("fc", "cf", "sc", "ac", "club", "cp", "cd", "ssd", "aas", "ssc", "as")


@arrow_udf(StringType())
def decompose(texts: pa.Array) -> pa.Array:
    """Apply Unicode NFKD normalization."""
    return pc.utf8_normalize(texts, "NFKD")


def text_or_default(value: ColumnOrName, default: str = "") -> Column:
    """Cast the value to a string, replacing null with `default`."""
    return coalesce(to_column(value).cast("string"), lit(default))


def lowered(text: ColumnOrName) -> Column:
    """Lowercase the text, treating null as an empty string."""
    return lower(text_or_default(text))


def strip(text: ColumnOrName) -> Column:
    """Strip leading and trailing whitespace; Spark's `trim` only removes the space character."""
    return regexp_replace(text, rf"\A{SPACE}+|(?<!{SPACE}){SPACE}+\z", "")


def to_ascii(text: ColumnOrName) -> Column:
    """Apply NFKD and drop non-ASCII characters: `Südklasse` becomes `Sudklasse`."""
    return regexp_replace(decompose(to_column(text)), r"[^\x00-\x7F]+", "")


def without_accents(text: ColumnOrName) -> Column:
    """Apply NFKD and drop combining accents, preserving non-Latin scripts."""
    return regexp_replace(decompose(to_column(text)), r"[\u0300-\u036F]+", "")


def normalize_letters(text: ColumnOrName) -> Column:
    """Normalize text to lowercase a-z and single spaces, treating null as an empty string."""
    letters = regexp_replace(decompose(lowered(text)), f"[^a-z{SPACE}]+", "")
    return trim(regexp_replace(letters, f"{SPACE}+", " "))


def clean_name(name: ColumnOrName) -> Column:
    """A team name as fans might type it: `1. FC Vélmor-Süd` becomes `velmorsud`."""
    affix_pattern = rf"\b(?:{'|'.join(CLUB_AFFIXES)})\b ?"
    return rtrim(regexp_replace(normalize_letters(name), affix_pattern, ""))


def word_set(text: ColumnOrName) -> Column:
    """Return the distinct whitespace-delimited words, sorted by code point."""
    words = regexp_extract_all(to_column(text), lit(f"[^{SPACE}]+"), 0)
    return sort_array(array_distinct(words))


def sorted_words(text: ColumnOrName) -> Column:
    """Join the words from `word_set` with single spaces."""
    return array_join(word_set(text), " ")


def extract_letter_tokens(text: ColumnOrName, min_length: int = 1) -> Column:
    """Extract lowercase tokens of at least `min_length` letters, in order of appearance."""
    return regexp_extract_all(lowered(text), lit(rf"\p{{L}}{{{min_length},}}"), 0)


def scoreline(
    home: ColumnOrName, away: ColumnOrName, separator: str = "-", missing: str = "None"
) -> Column:
    """Format home and away goals as a scoreline, such as `2-1`."""
    return concat_ws(
        separator, text_or_default(home, missing), text_or_default(away, missing)
    )
