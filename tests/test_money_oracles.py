"""Payment, recovery screening and write-off queries against their SQL on DuckDB."""

import os

import pytest

from payerflow.queries import money as qm

from .oracle import diff, duck, rows_of_spark, rows_of_sql, same_rows

NAMES = ["screen_payment_requests", "price_lines", "compute_payable", "create_receivables",
         "link_claims_to_receivables", "set_payment_status", "payment_outcome_summary",
         "screen_recovery_payments", "resolve_receivables", "provider_closed_balances",
         "select_writeoffs", "apply_writeoffs", "writeoff_history", "close_written_off",
         "writeoff_summary"]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def snap(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.mark.parametrize("name", NAMES)
def test_query_matches_sql(spark, snap, name):
    got = rows_of_spark(getattr(qm, name)(spark, snap))
    want = rows_of_sql(duck(snap), getattr(qm, f"{name.upper()}_SQL"))
    assert same_rows(got, want), diff(got, want)
