"""Record count trends and the daily report of all data quality metrics."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    count_if,
    format_string,
    lit,
    when,
)

from touchline.discussions.records import DISCUSSIONS
from touchline.functions.columns import ColumnOrName, to_column
from touchline.functions.text import text_or_default
from touchline.matches.processed import kicked_off_since, read_matches
from touchline.operators.counting import count_rows_by_date, compute_running_totals
from touchline.quality.crosschecks import find_score_discrepancies
from touchline.quality.scans import SCAN_HISTORY, MONITORED_TABLES, recent_pass_rates
from touchline.sources.scratch import materialize, materialize_with_metrics
from touchline.sources.text_files import write_document
from touchline.weather.processed import MATCH_WEATHER
from touchline.workspace import JobResult, TableSpec, Workspace, job

TREND_PERIOD = timedelta(days=30)
RECONCILE_HOURS = 24
COUNTED_TABLES = ("matches", "weather", "discussions")
REPORT_SECTIONS = [
    "discrepancy_count",
    "discrepancy",
    "pass_rate",
    "daily",
    "cumulative",
]

COUNT_SERIES = TableSpec("quality/count_series")

_COUNT_COLUMNS = [f"{name}_count" for name in COUNTED_TABLES]


def count_records_by_date(workspace: Workspace) -> DataFrame:
    """Count rows in the three processed tables by `report_date` and `is_recent` (in the trend period).

    The trend period starts partway through a day, so its first date can have two rows.
    """
    tables = (
        read_matches(workspace),
        workspace.read(MATCH_WEATHER),
        workspace.read(DISCUSSIONS),
    )
    is_recent_kickoff = kicked_off_since(workspace.now - TREND_PERIOD)
    recency_flags = (
        is_recent_kickoff,
        is_recent_kickoff,
        col("match_date") >= workspace.today - TREND_PERIOD,
    )
    flagged_dfs = (
        df.select("match_date", is_recent).toDF("report_date", "is_recent")
        for df, is_recent in zip(tables, recency_flags)
    )
    return count_rows_by_date(
        dict(zip(_COUNT_COLUMNS, flagged_dfs)), "report_date", "is_recent"
    )


def daily_record_counts(counts: DataFrame) -> DataFrame:
    """Filter the output of `count_records_by_date` to rows from the start of the trend period on."""
    return counts.filter("is_recent").drop("is_recent")


def compute_cumulative_counts(counts: DataFrame, today: date) -> DataFrame:
    """Return running totals of `counts` since the first match date for each date in the trend period."""
    daily = counts.groupBy("report_date").agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    )
    return compute_running_totals(
        daily, "report_date", today - TREND_PERIOD, today, "matches_count"
    )


def build_report_metrics(
    pass_rates: DataFrame,
    daily: DataFrame,
    cumulative: DataFrame,
    discrepancies: DataFrame,
    today: date,
) -> DataFrame:
    """Return one row per metric, with `section`, `subject`, `report_date`, `amount` and `message`."""

    def build_metric_columns(
        section: str,
        subject: ColumnOrName,
        amount: ColumnOrName,
        message: Column,
        day: Column,
    ) -> list[Column]:
        return [
            lit(section).alias("section"),
            to_column(subject).cast("string").alias("subject"),
            day.alias("report_date"),
            to_column(amount).cast("double").alias("amount"),
            message.alias("message"),
        ]

    def build_count_series(section: str, counts: DataFrame, template: str) -> DataFrame:
        day = col("report_date")
        message = format_string(template, day.cast("string"), "subject", "count")
        unpivoted = counts.toDF("report_date", *COUNTED_TABLES).unpivot(
            day, None, "subject", "count"
        )
        return unpivoted.select(
            build_metric_columns(section, "subject", "count", message, day)
        )

    pass_rate_message = format_string(
        "Pass rate of %s: %.2f%%", "scanned_table", "pass_rate"
    )
    discrepancy_message = format_string(
        "%s vs %s (match %d): stored %s, but the source says %s",
        *(text_or_default(team, "unknown team") for team in ("home_team", "away_team")),
        "match_id",
        "stored_score",
        "source_score",
    )
    discrepancy_count = count("*")
    headline = when(
        discrepancy_count == 0,
        f"No score discrepancies in the last {RECONCILE_HOURS} hours.",
    )
    headline = headline.otherwise(
        format_string(
            f"Score discrepancies in the last {RECONCILE_HOURS} hours: %d",
            discrepancy_count,
        )
    )
    day = lit(today)
    summary_columns = build_metric_columns(
        "discrepancy_count", lit("matches"), discrepancy_count, headline, day
    )
    return (
        pass_rates.filter(col("scanned_table").isin(MONITORED_TABLES))
        .select(
            build_metric_columns(
                "pass_rate", "scanned_table", "pass_rate", pass_rate_message, day
            )
        )
        .union(build_count_series("daily", daily, "%s, %s: %d that day"))
        .union(build_count_series("cumulative", cumulative, "%s, %s: %d in total"))
        .union(
            discrepancies.select(
                build_metric_columns(
                    "discrepancy", "match_id", lit(1), discrepancy_message, day
                )
            )
        )
        .union(discrepancies.agg(*summary_columns))
    )


@job
def write_quality_report(workspace: Workspace) -> JobResult:
    """Write the daily report to `quality/reports/DATE.txt` and overwrite the count series table."""
    feed = workspace.input("match_feed")
    counts_by_date = materialize(count_records_by_date(workspace))
    metrics, counts = materialize_with_metrics(
        build_report_metrics(
            recent_pass_rates(workspace.read(SCAN_HISTORY)),
            daily_record_counts(counts_by_date),
            compute_cumulative_counts(counts_by_date, workspace.today),
            find_score_discrepancies(
                read_matches(workspace), feed, workspace.now, RECONCILE_HOURS
            ),
            workspace.today,
        ),
        discrepancies=count_if(col("section") == "discrepancy"),
    )
    sort_order = (
        array_position(lit(REPORT_SECTIONS), col("section")),
        "report_date",
        "subject",
    )
    report_path = workspace.path(f"quality/reports/{workspace.today}.txt")
    write_document(metrics, "message", sort_order, report_path)
    trends = metrics.filter(col("section").isin("daily", "cumulative")).drop("message")
    workspace.table(COUNT_SERIES).replace(trends)
    return JobResult(metrics, counts)
