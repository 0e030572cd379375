"""Inventory of the landing folder, based on file names only."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, explode, lit, substring_index, when

from touchline.functions.numbers import parse_id
from touchline.functions.times import parse_date
from touchline.raw.formats import FORMATS, JSON_FOLDERS
from touchline.sources import landing
from touchline.workspace import Workspace


def get_stored_paths(workspace: Workspace) -> DataFrame:
    """Return every `file_path` whose document is already in a store."""
    path_dfs = [
        file_format.stored_names(workspace)
        .withColumn("folder", explode(lit(list(file_format.folders))))
        .select(concat_ws("/", "folder", "file_name").alias("file_path"))
        for file_format in FORMATS
    ]
    return reduce(DataFrame.union, path_dfs)


def build_file_inventory(files: DataFrame, stored_paths: DataFrame) -> DataFrame:
    """Return each file's keys and `file_state`: `stored`, `pending`, `article` or `ignored`."""
    is_document = landing.is_json_in_folders(*JSON_FOLDERS)
    is_article = landing.is_article()
    file_key = when(is_document | is_article, landing.file_key())
    has_date_key = col("folder").isin(landing.STANDINGS_FOLDER, landing.ARTICLE_FOLDER)
    file_state = (
        when(is_article, "article")
        .when(col("file_key").isNull(), "ignored")
        .when(col("is_stored"), "stored")
        .otherwise("pending")
    )
    return (
        files.join(stored_paths.withColumn("is_stored", lit(True)), "file_path", "left")
        .withColumns({"folder": landing.top_folder(), "file_key": file_key})
        .select(
            "file_path",
            "folder",
            "file_key",
            when(~has_date_key, parse_id("file_key")).alias("match_id"),
            when(has_date_key, parse_date(substring_index("file_key", "_", 1))).alias(
                "file_date"
            ),
            file_state.alias("file_state"),
        )
    )
