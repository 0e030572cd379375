"""Check data skipping: Spark's scan metrics must show that lookups read a fraction of a table."""

from datetime import date, timedelta

import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tests.support.datasets import collect_sorted_tuples
from tests.support.samples import KICKOFF, KICKOFF_EPOCH, thread
from touchline.discussions import threads
from touchline.functions.times import start_of_week, to_utc_date
from touchline.serving import pages
from touchline.serving.documents import MATCH_DOCUMENTS


def measure_scan_rows(df: DataFrame) -> tuple[int, int]:
    """Run a filtered scan and return its result row count and scanned row count."""
    result_count = len(df.collect())
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return result_count, scan.metrics().apply("numOutputRows").value()


def test_document_lookups_by_league_and_date_or_id_use_data_skipping(spark, inputs):
    total_rows = 840_000
    table = inputs.workspace.table(MATCH_DOCUMENTS)
    documents_df = spark.range(total_rows).selectExpr(
        "id AS match_id",
        "struct(id % 101 AS id) AS league",
        f"timestamp_seconds({KICKOFF_EPOCH} + id % 28 * 86400) AS kickoff",
    )
    documents_df = documents_df.withColumn(
        "match_week", start_of_week(to_utc_date("kickoff"))
    )
    for batch_df in (documents_df, documents_df.filter("match_id < 28")):
        table.upsert(batch_df)
        match_date = KICKOFF.date() + timedelta(days=10)
        result_count, scanned_count = measure_scan_rows(
            pages.get_league_day_documents(table.read(), 50, match_date)
        )
        assert result_count == 297 and scanned_count < 0.05 * total_rows
        result_count, scanned_count = measure_scan_rows(
            pages.get_match_document(table.read(), 400_000)
        )
        assert result_count == 1 and scanned_count < 0.3 * total_rows
        assert (
            measure_scan_rows(
                table.read().filter("match_id BETWEEN 400000 AND 400001")
            )[1]
            > 0.9 * total_rows
        )


def test_recent_thread_lookup_skips_older_row_groups(inputs):
    posts = [
        thread(f"t{n}", fetch_id=n, created_utc=KICKOFF_EPOCH + 8640 * (n - 2000))
        for n in range(2001)
    ]
    backdated_post = thread("t2000", fetch_id=3000, created_utc=5)
    invalid_timestamp_post = thread("never", fetch_id=3001, created_utc=2**62)
    inputs.add("forum_threads", *posts)
    [path] = inputs.folder.glob("forum_threads.parquet/0001.parquet")
    pq.write_table(pq.read_table(path), path, row_group_size=50)
    fetches_df = inputs.frame("forum_threads", backdated_post, invalid_timestamp_post)

    latest_dates = [KICKOFF.date(), KICKOFF.date() - timedelta(days=1)]
    for today in (date(1969, 1, 1), KICKOFF.date(), date(2040, 1, 1)):
        assert threads.find_latest_creation_dates(fetches_df, 2, today) == latest_dates
    result_count, scanned_count = measure_scan_rows(
        fetches_df.filter(threads.created_since(latest_dates[-1]))
    )
    assert result_count == 17 and scanned_count < 0.05 * len(posts)
    recent_df = threads.get_latest_threads_since(fetches_df, latest_dates[-1])
    assert collect_sorted_tuples(recent_df, "fetch_id") == [
        (n,) for n in range(1984, 2000)
    ]
