"""Precompute the thread and match features used for scoring."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_compact,
    array_distinct,
    array_join,
    ceil,
    col,
    collect_list,
    concat_ws,
    count,
    expr,
    greatest,
    length,
    lit,
    regexp_extract_all,
    sort_array,
    struct,
    transform,
    when,
)

from touchline.discussions.threads import POST_MATCH_FLAIR, creation_date
from touchline.functions.columns import or_empty
from touchline.functions.similarity import letter_bitmask
from touchline.functions.text import clean_name, lowered, sorted_words
from touchline.operators.joins import lookup_join, disable_broadcast
from touchline.operators.qgrams import GRAM_LENGTH

# A (day, competition) group is salted into multiple buckets when it exceeds either limit:
# distinct team names on one side of its fixtures, or total fixtures.
TEAMS_PER_BUCKET = 64
SHELF_FIXTURES = 2000

BUCKET_KEY = ["day", "competition", "part"]


def build_thread_profiles(threads: DataFrame) -> DataFrame:
    """Build one profile per current thread with a positive creation time; `day` is its UTC date."""
    # Every scoreline is a substring of one of these tokens, so scoreline checks can skip the body.
    score_tokens = regexp_extract_all(
        concat_ws(" ", "title", "body"), lit(r"(?<!\d)\d*+-[\d-]+"), 0
    )
    posted_scores = when(col("flair") == POST_MATCH_FLAIR, array_distinct(score_tokens))
    text_columns = ("title", "title_words", "body")
    return (
        threads.filter("created_utc > 0")
        .withColumns({"title": lowered("title"), "body": lowered("body")})
        .select(
            "thread_id",
            creation_date().alias("day"),
            "title",
            "body",
            clean_name("title").alias("clean_title"),
            sorted_words("title").alias("title_words"),
            *(
                letter_bitmask(column).alias(f"{column}_tally")
                for column in ("title", "body")
            ),
            array_join(posted_scores, " ").alias("posted_scores"),
        )
        .withColumns({f"{column}_length": length(column) for column in text_columns})
    )


def build_fixture_buckets(
    matches: DataFrame, aliases: DataFrame | None = None
) -> DataFrame:
    """Group fixtures into buckets, with one row per `day`, `competition` name and `part`.

    `teams` holds the bucket's distinct cleaned names, and each entry in `fixtures` references two
    of them by index. `rare_words` holds each name's words that occur in the fewest buckets that
    day. `aliases` provides alternative names per `competition_id`, which are added to the bucket.
    Competitions with the same name but different alias lists get different `part` values.
    """
    fixtures = _build_distinct_fixtures(matches, aliases)
    team_count = approx_count_distinct("longer", rsd=0.15)
    load_factors = team_count / TEAMS_PER_BUCKET, count("match_id") / SHELF_FIXTURES
    bucket_counts = fixtures.groupBy("day", "competition").agg(
        ceil(greatest(*load_factors)).alias("parts")
    )
    fixture = struct(
        "match_id", "goals", "goals_reversed", *map(_team, ("longer", "shorter"))
    )
    indexed_fixtures_sql = """transform(listed, own -> struct(
        own.match_id, own.goals, own.goals_reversed,
        int(array_position(teams.name, own.longer.name)) - 1 AS longer,
        int(array_position(teams.name, own.shorter.name)) - 1 AS shorter))"""
    buckets = (
        lookup_join(
            fixtures,
            disable_broadcast(bucket_counts.filter("parts > 1")),
            ["day", "competition"],
            "left",
        )
        .withColumn(
            "part", expr("pmod(xxhash64(match_id), nvl(parts, 1)) ^ xxhash64(aliases)")
        )
        .withColumns(
            {"competition_tally": letter_bitmask("competition"), "fixture": fixture}
        )
        # Partition by the word-count join key so the aggregation and the join share one shuffle.
        .repartition(*BUCKET_KEY)
        .groupBy(*BUCKET_KEY, "aliases", "clean_competition", "competition_tally")
        .agg(collect_list("fixture").alias("listed"))
        .selectExpr("*", "array_union(listed.longer, listed.shorter) AS teams")
        .selectExpr(
            "*", "array_union(listed.goals, listed.goals_reversed) AS scorelines"
        )
        .selectExpr("* EXCEPT (listed)", f"{indexed_fixtures_sql} AS fixtures")
    )
    return _with_rare_words(buckets).withColumn(
        "competition_length", length("competition")
    )


def _build_distinct_fixtures(
    matches: DataFrame, aliases: DataFrame | None
) -> DataFrame:
    """Build deduplicated fixtures, ordering teams by name length since scoring is symmetric.

    Among matches that would score identically against every thread, only the lowest id is kept,
    because it wins the tie-break.
    """
    alias_names = array().cast("array<string>")
    if aliases is not None:
        alias_names = array_distinct(
            transform(array_compact(or_empty("aliases")), lowered)
        )
        matches = lookup_join(
            matches, disable_broadcast(aliases), "competition_id", "left"
        )
    name_columns = {
        "home": "home_team",
        "away": "away_team",
        "clean_competition": "competition",
    }
    features = (
        matches.filter("match_date IS NOT NULL")
        .withColumns(
            {name: clean_name(source) for name, source in name_columns.items()}
        )
        .withColumn("ordered", sort_array(array("home_goals", "away_goals")))
        .withColumn("aliases", alias_names)
        .selectExpr(
            "match_id",
            "match_date AS day",
            "IF(length(home) < length(away), away, home) AS longer",
            "IF(length(home) < length(away), home, away) AS shorter",
            "lower(coalesce(competition, '')) AS competition",
            "aliases",
            "clean_competition",
            "ordered[1] || '-' || ordered[0] AS goals",
            "ordered[0] || '-' || ordered[1] AS goals_reversed",
        )
    )
    return features.groupBy(*features.columns[1:]).agg(
        F.min("match_id").alias("match_id")
    )


def _team(name: str) -> Column:
    words = sorted_words(name)
    features = {"name": col(name), "words": words, "length": length(words)}
    features["tally"] = letter_bitmask(words)
    return struct(*(value.alias(field) for field, value in features.items())).alias(
        name
    )


def _with_rare_words(buckets: DataFrame) -> DataFrame:
    name_words_sql = (
        "transform(teams.name || array(clean_competition), name -> split(name, ' '))"
    )
    indexable_words_sql = (
        f"filter(array_distinct(flatten(names)), word -> length(word) >= {GRAM_LENGTH})"
    )
    rarest_words_sql = "filter(words, own -> counts[own] = array_min(transform(words, word -> counts[word])))"
    tokenized = buckets.selectExpr(
        "* EXCEPT (clean_competition)", f"{name_words_sql} AS names"
    )
    postings = tokenized.selectExpr(
        *BUCKET_KEY, f"explode({indexable_words_sql}) AS word"
    )
    word_counts = (
        lookup_join(
            postings,
            disable_broadcast(postings.groupBy("day", "word").count()),
            ["day", "word"],
        )
        .groupBy(*BUCKET_KEY)
        .agg(expr("map_from_entries(collect_list(struct(word, count))) AS counts"))
    )
    # Only the words are shuffled for counting. The buckets keep their existing partitioning.
    return tokenized.join(
        disable_broadcast(word_counts), BUCKET_KEY, "left"
    ).selectExpr(
        "* EXCEPT (names, counts)",
        f"array_distinct(flatten(transform(names, words -> {rarest_words_sql}))) AS rare_words",
    )
