import re
from datetime import datetime
from functools import cache

from tests.support.brute_force import cleaned, epoch_to_date, get_nested_field
from tests.support.datasets import assert_same_rows, collect_sorted_tuples
from tests.support.samples import KICKOFF, delivery, entry, match, standings
from touchline.discussions.queries import discussion_audit
from touchline.matches.sql import VALIDATED_STORED_MATCHES, STORED_MATCHES
from touchline.quality import queries, sql
from touchline.quality.report import COUNT_SERIES, write_quality_report
from touchline.quality.scans import SCAN_HISTORY, scan_stores
from touchline.quality.screening import screen
from touchline.session import scoped_settings


@cache
def expected_audit(dataset):
    matches = {row["id"]: row for row in dataset.sql(STORED_MATCHES)}
    rows = []
    for record in dataset.table("discussion_docs"):
        key, checks = record["match_id"], {"not_found": False}
        if match_row := re.fullmatch("[0-9]{1,18}", key) and matches.get(int(key)):
            post_date = epoch_to_date(
                get_nested_field((record["threads"] or [None])[0], "created_utc")
            )
            checks = {
                "match_date": post_date is not None
                and post_date == match_row["match_date"]
            }
            for side in ("home_team", "away_team"):
                checks[side] = cleaned(
                    get_nested_field(match_row, side, "name")
                ) in cleaned(record[side])
        passed = [name for name, is_valid in checks.items() if is_valid]
        failed = [name for name, is_valid in checks.items() if not is_valid]
        rows.append(
            {
                "match_id": key,
                "is_valid": not failed,
                "passed": passed,
                "failed": failed,
            }
        )
    return rows


def test_discussion_audit(dataset):
    assert_same_rows(dataset.run(discussion_audit), expected_audit(dataset))


def test_scan_score_is_percentage_of_valid_documents(dataset):
    validation_results = {
        "matches": dataset.sql(
            f"SELECT errors = [] AS is_valid FROM ({VALIDATED_STORED_MATCHES})"
        ),
        "weather": dataset.sql(sql.WEATHER_ERRORS),
        "standings": dataset.sql(sql.STANDINGS_ERRORS),
        "discussions": expected_audit(dataset),
    }
    expected = []
    for name, rows in validation_results.items():
        passed = sum(row["is_valid"] for row in rows)
        scan = {"scanned_table": name, "job_start_time": datetime(2025, 4, 13, 23)}
        score = 100 * passed / len(rows) if rows else None
        expected.append(
            {**scan, "checked": len(rows), "passed": passed, "score": score}
        )
    assert_same_rows(dataset.run(queries.quality_scan_append), expected)


def test_scan_is_idempotent(inputs):
    inputs.add(
        "quality_scans",
        {"scan_id": 7, "scanned_table": "other", "job_start_time": KICKOFF},
    )
    inputs.add("match_docs", match(1), match(2, status="?"))
    assert scan_stores(inputs.workspace).counts["matches"] == 50.0
    commits = inputs.commits()
    scan_stores(inputs.workspace)
    assert inputs.commits() == commits
    assert collect_sorted_tuples(inputs.workspace.read(SCAN_HISTORY), "scan_id") == [
        (n,) for n in range(7, 12)
    ]


def test_screening_keeps_valid_documents_unchanged_and_quarantines_the_rest(
    spark, inputs
):
    invalid_doc = standings(1, entry(1, won=2), entry(2, 0), entry(3))
    docs_df = inputs.frame("standings_docs", standings(0, entry(1)), invalid_doc)
    assert screen(inputs.workspace, "standings").counts == {
        "valid": 1,
        "quarantined": 1,
    }
    quarantined_df, valid_df = (
        spark.read.parquet(str(folder))
        for folder in sorted(inputs.warehouse.glob("screened/standings/verdict=*"))
    )
    assert (
        collect_sorted_tuples(valid_df, *docs_df.columns)
        == collect_sorted_tuples(docs_df)[:1]
    )
    assert collect_sorted_tuples(quarantined_df, "errors", "bad_entries") == [
        (["games", "position"], 2)
    ]


def test_report_with_and_without_recent_discrepancies(spark, inputs):
    def generate_report() -> str:
        with scoped_settings(
            spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
        ):
            write_quality_report(inputs.workspace)
        [report_path] = inputs.warehouse.glob("quality/reports/[0-9]*")
        assert report_path.name == "2025-04-13.txt"
        return report_path.read_text(encoding="utf-8")

    inputs.add("match_docs", match(1), match(2, days=8))
    inputs.add("match_feed", delivery(1, match(1, goals=(0, 0))))
    assert generate_report().startswith(
        "No score discrepancies in the last 24 hours.\nPass rate of"
    )

    inputs.add("match_feed", delivery(2, match(2, goals=(2, None))))
    line = (
        "FC Vélmor vs Tarnwick Rovers (match 2): stored 2-1, but the source says 2-None"
    )
    assert line in generate_report()
    section_counts_df = inputs.workspace.read(COUNT_SERIES).groupBy("section").count()
    assert collect_sorted_tuples(section_counts_df) == [
        ("cumulative", 27),
        ("daily", 6),
    ]
    assert queries.score_reconcile(spark, inputs.folder).count() == 2
    assert queries.score_reconcile(spark, inputs.folder, hours=8).count() == 1
