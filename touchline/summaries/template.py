"""Render template-based fallback articles for match days without a model-generated article.

Only structured match data is used, so these articles never contain user-generated content.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, concat_ws, lit, nullif, translate, when

from touchline.functions.columns import collect_sorted
from touchline.functions.numbers import plain_decimal
from touchline.functions.text import scoreline, text_or_default, to_ascii
from touchline.summaries.prompts import MATCH_DAY_KEY


def render_template_articles(matches: DataFrame) -> DataFrame:
    """Render one ASCII `article` per match day, with a section per match.

    Expects rows from `find_matches_without_article`.
    """
    title = _concat_parts(
        "# ", _to_single_line("league"), " Match Summary - ", col("match_date")
    )
    article_text = concat_ws(
        "\n\n", title, collect_sorted(_render_section(), "match_id")
    )
    articles = matches.groupBy(*MATCH_DAY_KEY).agg(
        concat(article_text, lit("\n")).alias("article")
    )
    return articles.withColumn("article", to_ascii("article"))


def _render_section() -> Column:
    home = _to_single_line("home_team")
    away = _to_single_line("away_team")
    home_goals = col("home_goals")
    away_goals = col("away_goals")
    outcome = (
        when(home_goals > away_goals, _concat_parts(home, " won at home."))
        .when(home_goals < away_goals, _concat_parts(away, " won away."))
        .when(home_goals == away_goals, "The match was drawn.")
        .otherwise("No result is on record.")
    )
    precipitation = when(col("precipitation") > 0, plain_decimal("precipitation"))
    weather_sentences = (
        _concat_parts(
            "It was played at ", plain_decimal("temperature_2m"), " degrees C."
        ),
        _concat_parts("Precipitation averaged ", precipitation, " mm an hour."),
    )
    form_sentences = (
        _concat_parts(
            f"The {side} came in on a run of ",
            nullif(_to_single_line(form_col), lit("")),
            ".",
        )
        for side, form_col in (("hosts", "home_form"), ("visitors", "away_form"))
    )
    return concat_ws(
        "\n\n",
        _concat_parts("## ", home, " vs ", away),
        _concat_parts("**Final Score: ", scoreline(home_goals, away_goals), "**"),
        concat_ws(" ", outcome, *weather_sentences),
        text_or_default(
            nullif(concat_ws(" ", *form_sentences), lit("")),
            "No form had been published.",
        ),
    )


def _to_single_line(col_name: str) -> Column:
    return translate(text_or_default(col_name), "\r\n", "  ")


def _concat_parts(*parts: str | Column) -> Column:
    """Concatenate string literals and columns. Return null if any part is null."""
    return concat(*(lit(part).cast("string") for part in parts))
