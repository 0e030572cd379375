"""Cluster teams that share cleaned names and are therefore ambiguous in thread titles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, inline, lit, nullif

from touchline.functions.columns import select_struct_fields
from touchline.functions.text import clean_name
from touchline.operators.graph import connected_components
from touchline.operators.joins import lookup_join
from touchline.sources.scratch import materialize


def extract_team_mentions(feed: DataFrame, teams: DataFrame) -> DataFrame:
    """Union `id` and `name` from the match feed's home and away teams and the team dimension."""
    match_teams = array(
        select_struct_fields("home_team", "id", "name"),
        select_struct_fields("away_team", "id", "name"),
    )
    return feed.select(inline(match_teams)).union(teams.select("id", "name"))


def clean_names(feed: DataFrame, teams: DataFrame) -> DataFrame:
    """Return each distinct team name with its `clean_name`."""
    names = extract_team_mentions(feed, teams).select("name").dropna().distinct()
    return names.withColumn("clean_name", clean_name("name"))


def cluster_team_identities(feed: DataFrame, teams: DataFrame) -> DataFrame:
    """Map each team id to the lowest id transitively connected to it by shared cleaned names."""
    mentions = (
        extract_team_mentions(feed, teams).filter(col("id").isNotNull()).distinct()
    )
    cleaned_name = nullif(clean_name("name"), lit("")).alias("name")
    names = materialize(
        mentions.select(col("id").alias("team_id"), cleaned_name).distinct()
    )

    # Connect each team to the lowest id with the same name to avoid generating all pairs.
    min_ids = names.groupBy("name").agg(F.min("team_id").alias("lowest_id"))
    components = connected_components(
        lookup_join(names, min_ids, "name"), "team_id", "lowest_id"
    )
    non_root_counts = components.groupBy(col("root").alias("cluster_id")).count()
    members = (
        names.groupBy("team_id")
        .agg(count("name").alias("name_count"))
        .join(components, col("team_id") == col("node"), "left")
        .withColumn("cluster_id", coalesce("root", "team_id"))
    )
    return lookup_join(members, non_root_counts, "cluster_id", "left").selectExpr(
        "team_id", "cluster_id", "zeroifnull(count) + 1 AS cluster_size", "name_count"
    )
