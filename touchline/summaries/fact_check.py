"""Validate article content against stored match data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    min_by,
    nullif,
    posexplode_outer,
    regexp_extract,
    split,
    substring_index,
    when,
)

from touchline.functions.text import scoreline, strip, to_ascii
from touchline.functions.times import parse_date
from touchline.operators.joins import lookup_join
from touchline.operators.keyed import get_earliest_per_key
from touchline.summaries.articles import normalize_markdown
from touchline.summaries.facts import heading

_MATCH_DAY_KEY = ["match_date", "league"]


def check_facts(articles: DataFrame, matches: DataFrame) -> DataFrame:
    """Return a verdict for each actual or expected heading in articles named DATE_LEAGUE.

    The `verdict` is `omitted` (match has no section), `unknown_match` (section has no match),
    `no_score` (section states no score), `wrong_score` or `ok`. Duplicate headings resolve to the
    first section and the match with the lowest ID.
    """
    date_str, league = (
        regexp_extract("file_key", r"(?s)\A([^_]*)_(.*)\z", group) for group in (1, 2)
    )
    dated_articles = articles.withColumns(
        {"match_date": parse_date(date_str), "league": league}
    )
    dated_articles = dated_articles.filter(col("match_date").isNotNull())
    expected = lookup_join(
        dated_articles.select("file_path", *_MATCH_DAY_KEY),
        _get_expected_sections(matches),
        _MATCH_DAY_KEY,
    ).drop(*_MATCH_DAY_KEY)
    verdict = (
        when(col("section").isNull(), "omitted")
        .when(col("match_id").isNull(), "unknown_match")
        .when(col("stated_score").isNull(), "no_score")
        .when(col("stated_score") != col("stored_score"), "wrong_score")
        .otherwise("ok")
    )
    return (
        _extract_sections(dated_articles)
        .unionByName(expected, allowMissingColumns=True)
        .groupBy("file_path", "heading")
        .agg(
            F.min("match_id").alias("match_id"),
            min_by("stated_score", "section").alias("stated_score"),
            F.min("stored_score").alias("stored_score"),
            F.min("section").alias("section"),
        )
        .withColumn("verdict", verdict)
        .drop("section")
    )


def _extract_sections(articles: DataFrame) -> DataFrame:
    sections = split(concat(lit("\n"), normalize_markdown("file_text")), "\n## ")
    score = regexp_extract("text", "Final Score: ([0-9]+-[0-9]+)", 1)
    return (
        articles.select(
            "file_path", posexplode_outer(sections).alias("section", "text")
        )
        .filter("section > 0")
        .select(
            "file_path",
            "section",
            strip(substring_index("text", "\n", 1)).alias("heading"),
            nullif(score, lit("")).alias("stated_score"),
        )
    )


def _get_expected_sections(matches: DataFrame) -> DataFrame:
    sections = matches.dropna(subset=["match_date", "competition"]).select(
        "match_date",
        to_ascii("competition").alias("league"),
        strip(heading()).alias("heading"),
        "match_id",
        scoreline("home_goals", "away_goals").alias("stored_score"),
    )
    return get_earliest_per_key(sections, [*_MATCH_DAY_KEY, "heading"], ["match_id"])
