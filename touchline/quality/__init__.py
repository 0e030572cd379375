"""Data quality monitoring: validation runs, scans, cross-checks and the daily report."""
