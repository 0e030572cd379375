"""Read landed and generated articles from the article folder."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from touchline.sources.filesystem import Location
from touchline.sources.landing import ARTICLE_FOLDER, filter_article_files, read_folder
from touchline.sources.text_files import sanitize_path
from touchline.workspace import TableSpec, Workspace

GENERATED_ARTICLES = TableSpec("summaries/articles", key=("file_path",))


def get_article_root(workspace: Workspace) -> str:
    """Return the root path for generated files: the landing folder if set, else the warehouse."""
    return workspace.landing or workspace.path("")


def read_articles(workspace: Workspace) -> DataFrame:
    """Read all article files, each with its `file_key`."""
    spark = workspace.spark
    files = workspace.landed(ARTICLE_FOLDER)
    if (
        not workspace.landing
        and Location(spark, workspace.path(ARTICLE_FOLDER)).exists()
    ):
        files = files.union(
            read_folder(spark, get_article_root(workspace), [ARTICLE_FOLDER])
        )
    return filter_article_files(files)


def with_origin(articles: DataFrame, workspace: Workspace) -> DataFrame:
    """Add an `origin` column: `model` or `template` for generated articles, otherwise `stored`."""
    generated_table = workspace.table(GENERATED_ARTICLES)
    if not generated_table.exists():
        return articles.withColumn("origin", lit("stored"))
    origins = generated_table.read().select(
        sanitize_path("file_path").alias("file_path"), "origin"
    )
    joined = articles.join(origins, "file_path", "left")
    return joined.select(*articles.columns, "origin").fillna({"origin": "stored"})
