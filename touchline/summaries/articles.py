"""Generate missing articles, store them idempotently, and normalize their Markdown for display.

The library does not bundle a language model. A recorded model response is used when available.
Otherwise the article is generated by a *writer* (any picklable function that maps a prompt to an
article, called on the executors), or rendered from a template if no writer is configured.
"""

from collections.abc import Callable
from pkgutil import resolve_name

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    isnull,
    lit,
    pandas_udf,
    regexp_replace,
)

from touchline.functions.columns import ColumnOrName
from touchline.functions.text import strip, to_ascii
from touchline.operators.keyed import filter_new_keys, get_earliest_per_key
from touchline.session import get_task_count
from touchline.sources.scratch import materialize, materialize_with_metrics
from touchline.sources.text_files import sanitize_path, write_new_files
from touchline.summaries.facts import build_match_facts_with_threads
from touchline.summaries.folder import (
    GENERATED_ARTICLES,
    read_articles,
    get_article_root,
)
from touchline.summaries.prompts import (
    MATCH_DAY_KEY,
    find_matches_without_article,
    build_prompts,
)
from touchline.summaries.template import render_template_articles
from touchline.workspace import JobResult, Workspace, job, logger

ArticleWriter = Callable[[str], str]

# Spark config key that specifies the writer as `package.module:function`.
WRITER_CONFIG_KEY = "spark.touchline.articleWriter"

# (pattern, replacement) pairs that fix Markdown for display, applied in order.
_MARKDOWN_REPLACEMENTS = (
    (r"\\n", "\n"),
    (r"(?<![\n#])#+", "\n\n$0"),
    (r"\n{3,}", "\n\n"),
    (r"\*\*Final Score[^\n]*\*\*\n(?!\n)", "$0\n"),
)


def normalize_markdown(article: ColumnOrName) -> Column:
    """Unescape newlines and restore blank lines before headings and after final scores."""
    for pattern, replacement in _MARKDOWN_REPLACEMENTS:
        article = regexp_replace(article, pattern, replacement)
    return strip(article)


def get_recorded_articles(model_calls: DataFrame, match_days: DataFrame) -> DataFrame:
    """Return the earliest finished, non-blank response with no null chunks per match day, if any."""
    responses = (
        model_calls.where("is_finished AND forall(chunks, chunk -> chunk IS NOT NULL)")
        .join(match_days, ["match_date", "league"])
        .withColumn("article", to_ascii(array_join("chunks", "")))
        .where(col("article").rlike(r"\S"))
        .select(*MATCH_DAY_KEY, "article", "called_at", "call_id")
    )
    earliest = get_earliest_per_key(responses, MATCH_DAY_KEY, ["called_at", "call_id"])
    return earliest.select(*MATCH_DAY_KEY, "call_id", "article")


def draft_articles(prompts: DataFrame, writer: ArticleWriter) -> DataFrame:
    """Call the writer for each match day, returning an ASCII `article` or an `error` on failure."""
    drafts = prompts.repartition(
        get_task_count(prompts.sparkSession), "file_path"
    ).withColumn(
        "draft",
        pandas_udf(_make_batch_generator(writer), "article string, error string")(
            "prompt"
        ),
    )
    return drafts.select(
        *MATCH_DAY_KEY, to_ascii("draft.article").alias("article"), "draft.error"
    )


@job
def generate_articles(
    workspace: Workspace, writer: ArticleWriter | None = None
) -> JobResult:
    """Generate each missing article and write it once to the table and the article folder.

    `origin` is `model` or `template`, and `call_id` identifies a recorded response. Slashes in
    league names are encoded as %2F. Articles are committed to the table before their files are
    written, so rerunning an interrupted job writes the remaining files without calling the writer
    again. Failed prompts are retried on the next run.
    """
    writer_name = workspace.spark.conf.get(WRITER_CONFIG_KEY, None)
    writer = writer or (resolve_name(writer_name) if writer_name else None)
    table = workspace.table(GENERATED_ARTICLES)
    existing_files = read_articles(workspace).select("file_path")
    known_paths = (
        existing_files.union(table.read().select("file_path"))
        if table.exists()
        else existing_files
    )
    pending = find_matches_without_article(
        build_match_facts_with_threads(workspace), existing_files
    )
    sanitized = pending.withColumn("file_path", sanitize_path("file_path"))
    matches = materialize(filter_new_keys(sanitized, known_paths, ["file_path"]))
    drafts, metrics = materialize_with_metrics(
        _get_or_generate_articles(matches, workspace.input("model_calls"), writer),
        failed=count("error"),
        first_error=F.min("error"),
    )
    if first_error := metrics.pop("first_error"):
        logger.warning(
            "%d prompts failed, one of them with: %s", metrics["failed"], first_error
        )
    metrics["generated"] = table.append(drafts.where(isnull("error")).drop("error"))
    articles = table.read()
    new_files = filter_new_keys(
        articles.select("file_path", "article"), existing_files, ["file_path"]
    )
    return JobResult(
        articles,
        {**metrics, "files": write_new_files(new_files, get_article_root(workspace))},
    )


def _get_or_generate_articles(
    matches: DataFrame, model_calls: DataFrame, writer: ArticleWriter | None
) -> DataFrame:
    match_counts = matches.groupBy(*MATCH_DAY_KEY).agg(
        count("*").cast("int").alias("match_count")
    )
    # Deduplicate by path, since league names that differ only in accents map to the same file.
    match_days = get_earliest_per_key(match_counts, ["file_path"], ["league"])
    recorded = materialize(get_recorded_articles(model_calls, match_days))
    pending = matches.join(
        filter_new_keys(match_days, recorded, MATCH_DAY_KEY),
        list(MATCH_DAY_KEY),
        "semi",
    )
    if writer:
        generated = draft_articles(build_prompts(pending), writer).withColumn(
            "origin", lit("model")
        )
    else:
        generated = render_template_articles(pending).withColumn(
            "origin", lit("template")
        )
    reused = recorded.selectExpr("*", "string(NULL) AS error", "'model' AS origin")
    return match_days.join(
        reused.unionByName(generated, allowMissingColumns=True), list(MATCH_DAY_KEY)
    )


def _make_batch_generator(writer: ArticleWriter) -> Callable[[pd.Series], pd.DataFrame]:
    def try_generate(prompt: str) -> tuple[str | None, str | None]:
        try:
            article = writer(prompt)
        except Exception as error:
            return None, repr(error)
        return (article, None) if article else (None, "empty article")

    def generate_batch(prompts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(map(try_generate, prompts), columns=["article", "error"])

    return generate_batch
