"""Physical plans of the packaged queries: no cartesian products, no
row-at-a-time Python, filters and column pruning at the scans."""


import pytest

from payerflow.queries import collections as qc
from payerflow.queries import intake as qi
from payerflow.queries import money as qm
from payerflow.queries import reports as qr


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


QUERIES = [
    (qi, "claim_status_summary"), (qi, "promote_lines"), (qi, "validate_tax_ids"),
    (qm, "payment_outcome_summary"), (qm, "recovery_receipts"), (qm, "writeoff_summary"),
    (qc, "run_collection_cycle"), (qc, "run_collection_days"), (qc, "select_letters"),
    (qr, "member_claim_history"), (qr, "receivable_aging_report"), (qr, "heavy_hitter_providers"),
]


@pytest.mark.parametrize("mod,name", QUERIES)
def test_no_cartesian_product_or_row_udf(spark, sf001, mod, name):
    plan = _plan(getattr(mod, name)(spark, sf001))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert bad not in plan, f"{name} plans a {bad}"


def test_filters_and_columns_reach_the_scan(spark, sf001):
    df = qm.provider_closed_balances(spark, sf001)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(acpr_sts), IsNotNull(acpr_net_amt), EqualTo(acpr_sts,A)" in text
    assert "ReadSchema: struct<acpr_ref_id:string,acpr_type:string,acpr_sub_type:string," in text


def test_numbering_windows_are_partitioned_by_bucket(spark, sf001):
    from payerflow.functions.numbering import with_consecutive_rank
    from payerflow.sources.tables import read_table
    subs = read_table(spark, sf001, "submissions")
    plan = _plan(with_consecutive_rank(subs, "submission_id", "rk"))
    windows = [line for line in plan.splitlines() if "Window [" in line and "row_number" in line]
    assert windows and all("_bucket" in line for line in windows)
