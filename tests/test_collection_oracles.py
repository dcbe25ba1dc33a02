"""Collection-cycle queries against their SQL on DuckDB."""

import os

import pytest

from payerflow.queries import collections as qc
from payerflow.queries import reports as qr

from .oracle import diff, duck, rows_of_spark, rows_of_sql, same_rows

NAMES = ["classify_receivables", "enroll_collections", "log_open_collections",
         "refresh_balances", "void_collections", "close_recovered", "hold_collections",
         "reopen_collections", "select_letters", "record_letters", "stop_letters",
         "run_collection_cycle"]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def snap(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.mark.parametrize("name", NAMES)
def test_step_matches_sql(spark, snap, name):
    got = rows_of_spark(getattr(qc, name)(spark, snap))
    want = rows_of_sql(duck(snap), getattr(qc, f"{name.upper()}_SQL"))
    assert same_rows(got, want), diff(got, want)


@pytest.mark.parametrize("name", ["collection_status_overview", "receivable_aging_report"])
def test_report_matches_sql(spark, snap, name):
    got = rows_of_spark(getattr(qr, name)(spark, snap))
    want = rows_of_sql(duck(snap), getattr(qc, f"{name.upper()}_SQL"))
    assert same_rows(got, want), diff(got, want)


def test_letters_are_ordered(spark, snap):
    rows = qc.select_letters(spark, snap).collect()
    keys = [(r.provider_type, r.acpr_ref_id) for r in rows]
    assert keys == sorted(keys)
