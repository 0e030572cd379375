"""Use small datasets to test query plan properties that only matter at scale."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.support.samples import match
from touchline.discussions.queries import top_comments
from touchline.discussions.threads import get_latest_threads
from touchline.linking import search
from touchline.matches.processed import (
    kicked_off_since,
    read_matches,
    transform_matches,
)
from touchline.operators.joins import lookup_join, split_by_candidate_keys
from touchline.operators.keyed import deduplicate_by_key, deduplicate_parquet_scan
from touchline.queries import QUERIES
from touchline.serving.documents import standings_documents
from touchline.session import scoped_settings
from touchline.sources.scratch import materialize
from touchline.standings.processed import LEAGUE_TABLES
from touchline.workspace import Workspace

# Lower the thresholds so Spark treats a few thousand rows as large and skewed.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
}


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df) -> str:
        with scoped_settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
            df.explain()
        return capsys.readouterr().out

    return explain


def test_lookup_join_to_own_aggregate_splits_skewed_partition(spark, plan_of):
    df = spark.range(150_000, numPartitions=16).selectExpr(
        "id", "IF(id % 3 = 0, 0, id) AS key"
    )
    with scoped_settings(spark, LARGE_SCALE_CONF):
        counts_df = df.groupBy("key").count()
        joined_df = lookup_join(df, counts_df, "key").agg(F.sum("id"), F.max("count"))
        assert joined_df.collect()[0][1] == 50_000
    assert "skew=true" in plan_of(joined_df)


def test_top_comments_applies_group_limit_before_shuffle(spark, data_root, plan_of):
    plan = plan_of(top_comments(spark, data_root / "sf0.001"))
    assert re.search(r"Exchange .*\n.*WindowGroupLimit .* 10, Partial", plan)
    assert plan.count("Exchange") == 1


def test_deduplication_shuffles_only_candidate_duplicates(spark, plan_of):
    df = spark.range(5000).union(spark.range(10)).withColumn("payload", col("id") + 1)
    candidates_df, _ = split_by_candidate_keys(df, spark.range(10), "id")
    assert (
        20 <= candidates_df.count() < 25
        and deduplicate_by_key(df, "id").count() == 5000
    )
    assert (
        len(
            re.findall(
                r"Exchange hash\S*, payload", plan_of(deduplicate_by_key(df, "id"))
            )
        )
        == 1
    )


def test_parquet_deduplication_uses_single_scan_without_shuffle(
    spark, tmp_path, plan_of
):
    ids_df = (
        spark.range(5000)
        .union(spark.range(10))
        .union(spark.range(2500).selectExpr("7L"))
    )
    ids_df.withColumn("payload", col("id") + 1).write.parquet(str(tmp_path / "rows"))
    scan_df = spark.read.parquet(str(tmp_path / "rows"))
    for max_keys in (9, 10):
        deduplicated = deduplicate_parquet_scan(scan_df, "id", max_keys).collect()
        assert sorted(deduplicated) == [(row_id, row_id + 1) for row_id in range(5000)]
    plan = plan_of(deduplicate_parquet_scan(scan_df, "id"))
    assert (
        "Exchange hash" not in plan
        and len(re.findall(r"FileScan .*payload", plan)) == 1
    )


def test_older_league_tables_are_dropped_before_any_shuffle(spark, data_root, plan_of):
    standings_df = Workspace.scratch(spark, data_root / "sf0.001").read(LEAGUE_TABLES)
    plan = plan_of(standings_documents(standings_df))
    assert plan.rindex("Exchange hashpartitioning") < plan.index("LeftSemi")


def test_lookback_filter_prunes_older_partitions(inputs, plan_of):
    inputs.add("match_docs", match(1))
    transform_matches(inputs.workspace)
    recent_df = read_matches(inputs.workspace).filter(
        kicked_off_since(inputs.workspace.now)
    )
    assert re.search(
        r"PartitionFilters: \[[^]]*match_date#\d+ >= 2025-04-13", plan_of(recent_df)
    )


@pytest.mark.parametrize(
    ("name", "unread"),
    [
        ("file_inventory", ["file_text", "hourly", "threads"]),
        ("weather_means_observed", ["snowfall", "hourly_units", "referees", "score"]),
        ("weather_conditions", ["temperature_2m", "home_team"]),
        ("daily_record_counts", ["temperature_2m", "threads", "score"]),
        ("match_coverage", ["temperature_2m", "body", "referees"]),
        ("matchday_bundles", ["snowfall", "body", "referees"]),
        ("fan_reaction_by_result", ["body", "crest"]),
        ("competition_similarity", ["author"]),
        ("score_reconcile", ["half_time", "crest"]),
        ("league_day_pages", ["file_text", "referees"]),
        ("approx_fan_reach", ["body"]),
    ],
)
def test_unused_columns_are_pruned(spark, data_root, plan_of, name, unread):
    plan = plan_of(QUERIES[name](spark, data_root / "sf0.001"))
    read_schemas = " ".join(re.findall("ReadSchema: .*", plan))
    assert [column for column in unread if f"{column}:" in read_schemas] == []
    assert "Cartesian" not in plan and "NestedLoop" not in plan


def test_thread_matching_scores_small_fraction_of_same_day_pairs(spark, data_root):
    workspace = Workspace.scratch(spark, data_root / "sf0.1")
    matches_df = read_matches(workspace)
    candidates = search.search_candidates(
        get_latest_threads(workspace.input("forum_threads")), matches_df
    )
    scored_expr = (
        "filter(fixtures, own -> names[own.longer] || names[own.shorter] IS NOT NULL)"
    )
    pairs_df = materialize(
        candidates.with_names.selectExpr(
            "thread_id", f"explode({scored_expr}.match_id)"
        )
    )
    total_pairs = candidates.profiles.join(
        matches_df, col("day") == col("match_date")
    ).count()
    assert pairs_df.count() == pairs_df.distinct().count() < 0.1 * total_pairs
