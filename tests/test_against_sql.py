"""Queries over the smallest tables compared with SQL stating their expected results (DuckDB)."""

import math
import os

import duckdb
import pytest

from cellvet.jobs import audits, campaigns, cells, history, streams

CASES = {
    "site_format": (audits.site_format_audit, audits.SITE_FORMAT_SUMMARY_SQL),
    "report_lines": (audits.audit_report_lines, audits.SITE_FORMAT_REPORT_LINES_SQL),
    "user_counts": (audits.user_failure_counts, audits.USER_FAILURE_COUNTS_SQL),
    "discover": (campaigns.discover_campaign_files, campaigns.DISCOVER_CAMPAIGN_FILES_SQL),
    "duplicates": (cells.duplicate_cells, cells.DUPLICATE_CELLS_SQL),
    "versions": (cells.versions_per_field, cells.VERSIONS_PER_FIELD_SQL),
    "volume": (cells.daily_write_volume, cells.DAILY_WRITE_VOLUME_SQL),
    "hot_rows": (cells.hot_rows, cells.HOT_ROWS_SQL),
    "parse": (history.parse_result_history, history.PARSE_RESULT_HISTORY_SQL),
    "dedupe": (history.dedupe_retried_results, history.DEDUPE_RETRIED_RESULTS_SQL),
    "trend": (history.failure_trend, history.FAILURE_TREND_SQL),
    "keys": (history.key_failure_history, history.KEY_FAILURE_HISTORY_SQL),
    "latest": (history.latest_results_per_check, history.LATEST_RESULTS_PER_CHECK_SQL),
    "customer": (audits.customer_format_audit, audits.CUSTOMER_FORMAT_REPORT_SQL),
    "scorecard": (audits.check_scorecard, audits.CHECK_SCORECARD_SQL),
    "quarantine": (audits.quarantine_failing_rows, audits.QUARANTINE_FAILING_ROWS_SQL),
    "as_of": (audits.audit_as_of, audits.AUDIT_AS_OF_SQL),
    "activity": (audits.site_activity_audit, audits.SITE_ACTIVITY_SUMMARY_SQL),
    "optional": (audits.optional_field_audit, audits.OPTIONAL_FIELD_AUDIT_SQL),
    "user": (audits.user_phone_audit, audits.USER_PHONE_SUMMARY_SQL),
    "wide_user": (audits.wide_layout_audit, audits.USER_PHONE_SUMMARY_SQL),
    "stream_audit": (streams.stream_current_audit, audits.SITE_FORMAT_COUNTS_SQL),
    "stream_windows": (streams.stream_window_failures, streams.STREAM_WINDOW_FAILURES_SQL),
    "where_scope": (campaigns.where_scope_counts, campaigns.WHERE_SCOPE_COUNTS_SQL),
    "new_fixed": (history.new_and_fixed_keys, history.NEW_AND_FIXED_KEYS_SQL),
    "persistent": (history.persistent_failures, history.PERSISTENT_FAILURES_SQL),
    "spikes": (history.failure_spikes, history.FAILURE_SPIKES_SQL),
}


def norm(v):
    if isinstance(v, float):
        return round(v, 9) if not math.isnan(v) else "nan"
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


@pytest.fixture(scope="module")
def con(sf_small):
    c = duckdb.connect()
    for f in os.listdir(sf_small):
        if f.endswith(".parquet"):
            c.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM '{sf_small}/{f}'")
    return c


@pytest.mark.parametrize("case", sorted(CASES))
def test_matches_sql(spark, sf_small, con, case):
    job, sql = CASES[case]
    got = sorted((norm(tuple(r)) for r in job(spark, sf_small).collect()), key=repr)
    want = sorted((norm(tuple(r)) for r in con.execute(sql).fetchall()), key=repr)
    assert got == want
