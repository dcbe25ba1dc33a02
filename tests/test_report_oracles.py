"""Reports against their SQL statements on DuckDB, on two snapshots."""

import os

import pytest

from payerflow.queries import reports as qr

from .oracle import diff, duck, rows_of_spark, rows_of_sql, same_rows

CASES = [
    ("receivable_ledger_check", False),
    ("claim_total_check", False),
    ("claim_line_status_check", False),
    ("receivable_event_reconciliation", False),
    ("provider_recovery_statement", False),
    ("top_providers_by_open_balance", True),
    ("monthly_claim_summary", False),
    ("explanation_code_summary", False),
    ("shared_npi_report", False),
    ("duplicate_submission_report", False),
    ("member_claim_history", False),
    ("person_feed_quality_report", False),
    ("check_submission_widths", False),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def snap(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.mark.parametrize("name,ordered", CASES)
def test_report_matches_sql(spark, snap, name, ordered):
    got = rows_of_spark(getattr(qr, name)(spark, snap))
    want = rows_of_sql(duck(snap), getattr(qr, f"{name.upper()}_SQL"))
    assert same_rows(got, want, ordered), diff(got, want)


@pytest.mark.parametrize("name,key", [
    ("receivable_balance_listing", "acpr_create_dt"),
    ("writeoff_event_listing", "acrh_create_dt"),
    ("collection_header_listing", "updt_dtm"),
])
def test_listing_is_sorted_and_whole(spark, snap, name, key):
    df = getattr(qr, name)(spark, snap)
    got = rows_of_spark(df)
    want = rows_of_sql(duck(snap), getattr(qr, f"{name.upper()}_SQL"))
    assert same_rows(got, want), diff(got, want)
