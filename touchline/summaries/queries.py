"""Entry points for running article queries on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from touchline.discussions.records import DISCUSSION_STORE
from touchline.functions.columns import has_elements
from touchline.matches.processed import read_matches
from touchline.sources.landing import ARTICLE_FOLDER, filter_article_files
from touchline.summaries import articles, fact_check, facts, prompts
from touchline.workspace import Workspace


def match_briefs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a short text summary of each match's result, weather and team form."""
    matches = facts.build_match_facts(Workspace.scratch(spark, sf_dir))
    return matches.select("match_id", facts.brief().alias("brief"))


def discussion_excerpts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return an ASCII excerpt of the threads and comments in each stored discussion."""
    discussions = Workspace.scratch(spark, sf_dir).read(DISCUSSION_STORE)
    non_empty = discussions.filter(has_elements("threads"))
    return non_empty.select("match_id", facts.excerpt().alias("excerpt"))


def matchday_bundles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group discussed matches by league and date, with score, form, threads and weather."""
    return facts.matchday_bundles(
        facts.build_match_facts_with_threads(Workspace.scratch(spark, sf_dir))
    )


def summary_prompts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the fact sheet and prompt for each league match day without an article."""
    return prompts.prepare_prompts(Workspace.scratch(spark, sf_dir)).rows


def summary_generate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Generate missing articles with a language model or the fallback template (see `origin`)."""
    generated = articles.generate_articles(Workspace.scratch(spark, sf_dir)).rows
    return generated.select(
        "match_date", "league", "file_path", "origin", "call_id", "article"
    )


def summary_clean(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all stored articles with normalized line breaks and headings."""
    files = filter_article_files(
        Workspace.scratch(spark, sf_dir).landed(ARTICLE_FOLDER)
    )
    return files.select(
        "file_path", articles.normalize_markdown("file_text").alias("cleaned")
    )


def summary_fact_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check stored articles for omitted matches, unknown matches and incorrect scores."""
    workspace = Workspace.scratch(spark, sf_dir)
    files = filter_article_files(workspace.landed(ARTICLE_FOLDER))
    return fact_check.check_facts(files, read_matches(workspace))
