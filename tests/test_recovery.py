"""Ordered application of provider repayments."""

import os
from datetime import datetime, timedelta
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from pyspark.sql import functions as F

from payerflow.operators import recovery
from payerflow.queries import money as qm
from payerflow.sources import schemas

from .models import recovery_model

D = Decimal
T0 = datetime(2026, 1, 1, 9, 0)


def _frames(spark, payments, links, receivables):
    p = spark.createDataFrame(payments, schemas.RECOVERY_PAYMENTS)
    lk = spark.createDataFrame(links, schemas.CLAIM_LINKS)
    r = spark.createDataFrame(receivables, schemas.RECEIVABLES)
    return p, lk, r


def _receivable(ref, net, payee="P1", recov=D(0), sts="A", orig=None):
    return (ref, "MR", "M", T0, payee, sts, orig if orig is not None else net, net, recov, D(0), "C45")


def _pay(pid, amount, clcl="C1", prpr="P1", minutes=0):
    return (pid, T0 + timedelta(minutes=minutes), clcl, prpr, amount)


def test_refused_overpayment_leaves_balance_for_a_smaller_one(spark):
    pays = [_pay(1, D(300), minutes=1), _pay(2, D(900), minutes=2), _pay(3, D(400), minutes=3),
            _pay(4, D(300), minutes=4), _pay(5, D(5), minutes=5)]
    p, lk, r = _frames(spark, pays, [("C1", "P1", D(0), "ARI1", T0)], [_receivable("ARI1", D(1000))])
    run = recovery.apply_recoveries(p, lk, r)
    got = {row.payment_id: (row.error_code, row.remaining_net_amt) for row in run.outcomes.collect()}
    assert got == {1: (None, D(700)), 2: (50006, None), 3: (None, D(300)), 4: (None, D(0)),
                   5: (50004, None)}
    bal = run.balances().collect()[0]
    assert (bal.acpr_net_amt, bal.acpr_recov_amt, bal.acpr_sts, bal.accepted) == (D(0), D(1000), "I", 3)


def test_receipt_adds_earlier_recoveries(spark):
    p, lk, r = _frames(spark, [_pay(1, D(300))], [("C1", "P1", D(0), "ARI1", T0)],
                       [_receivable("ARI1", D(800), recov=D(200), orig=D(1000))])
    receipt = recovery.apply_recoveries(p, lk, r).receipts().collect()[0]
    assert (receipt.acpr_orig_amt, receipt.total_recovered_amt, receipt.remaining_net_amt,
            receipt.acpr_status) == (D(1000), D(500), D(500), "A")


def test_screening_order_and_zero_balance(spark):
    # Made-up repayments: blank ids, bad amounts and a payment on a zero balance.
    pays = [_pay(1, D(10), clcl="  "), _pay(2, D(10), prpr=None), _pay(3, D(0)),
            _pay(4, D(-1), clcl=None), _pay(5, D(10), clcl="C2")]
    links = [("C1", "P1", D(0), "ARI1", T0), ("C2", "P1", D(0), "ARI2", T0)]
    p, lk, r = _frames(spark, pays, links, [_receivable("ARI1", D(50)), _receivable("ARI2", D(0))])
    got = {row.payment_id: row.error_code for row in recovery.apply_recoveries(p, lk, r).outcomes.collect()}
    assert got == {1: 50001, 2: 50002, 3: 50003, 4: 50001, 5: 50005}


def test_payoff_moves_on_to_next_receivable_of_the_claim(spark):
    # One claim linked to two receivables of the same payee: once the lower
    # one is paid off, the next payment goes to the other.
    links = [("C1", "P1", D(0), "ARI1", T0), ("C1", "P1", D(0), "ARI2", T0),
             ("C9", "P1", D(0), "ARI2", T0)]
    pays = [_pay(1, D(50), minutes=1), _pay(2, D(30), clcl="C9", minutes=2),
            _pay(3, D(40), minutes=3), _pay(4, D(40), minutes=4)]
    recv = [_receivable("ARI1", D(50)), _receivable("ARI2", D(60))]
    p, lk, r = _frames(spark, pays, links, recv)
    got = {row.payment_id: (row.error_code, row.acpr_ref_id, row.remaining_net_amt)
           for row in recovery.apply_recoveries(p, lk, r).outcomes.collect()}
    assert got == {1: (None, "ARI1", D(0)), 2: (None, "ARI2", D(30)),
                   3: (50006, "ARI2", None), 4: (50006, "ARI2", None)}


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_table_run_matches_sequential_model(spark, name):
    snap = os.path.join(os.environ["TEST_DATA_DIR"], name)
    read = lambda t: pq.read_table(os.path.join(snap, f"{t}.parquet")).to_pylist()
    payments, receivables = read("recovery_payments"), read("receivables")
    links = [(l["clcl_id"], l["acpr_ref_id"]) for l in read("claim_links")]
    want, _ = recovery_model(payments, links, receivables)
    run = qm._recoveries(spark, snap)
    got = {r.payment_id: (r.error_code, r.acpr_ref_id, r.remaining_net_amt)
           for r in run.outcomes.collect()}
    assert len(got) == len(payments)
    bad = {k: (got[k], want[k]) for k in want if got[k] != want[k]}
    assert not bad, list(bad.items())[:5]


from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

_amounts = st.one_of(st.none(), st.decimals(min_value=-5, max_value=120, places=2))


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.sampled_from(["C1", "C2", "C3", " ", None]),
                          st.sampled_from(["P1", "P2", None]), _amounts,
                          st.integers(min_value=0, max_value=5)), min_size=1, max_size=25),
       st.lists(st.tuples(st.sampled_from(["ARI1", "ARI2", "ARI3"]),
                          st.decimals(min_value=0, max_value=150, places=2),
                          st.sampled_from(["A", "A", "I", "V"]), st.sampled_from(["P1", "P2"])),
                min_size=1, max_size=3, unique_by=lambda r: r[0]))
def test_random_runs_match_sequential_model(spark, pays, recvs):
    # Made-up repayments with blank ids, NULL and negative amounts, equal
    # timestamps and claims that reach one or several receivables.
    payments = [dict(payment_id=i + 1, paid_at=T0 + timedelta(hours=h), clcl_id=c, prpr_id=p,
                     recov_amt=None if a is None else D(a))
                for i, (c, p, a, h) in enumerate(pays)]
    links = [("C1", "ARI1"), ("C1", "ARI2"), ("C2", "ARI2"), ("C3", "ARI3")]
    receivables = [dict(acpr_ref_id=r, acpr_type="MR", acpr_sub_type="M", acpr_create_dt=T0,
                        acpr_payee_id=payee, acpr_sts=sts, acpr_orig_amt=D(net),
                        acpr_net_amt=D(net), acpr_recov_amt=D(0), acpr_woff_amt=D(0),
                        excd_id="C45") for r, net, sts, payee in recvs]
    want, _ = recovery_model(payments, links, receivables)
    p = spark.createDataFrame([tuple(x.values()) for x in payments], schemas.RECOVERY_PAYMENTS)
    lk = spark.createDataFrame([(c, "P1", D(0), r, T0) for c, r in links], schemas.CLAIM_LINKS)
    r = spark.createDataFrame([tuple(x.values()) for x in receivables], schemas.RECEIVABLES)
    got = {row.payment_id: (row.error_code, row.acpr_ref_id, row.remaining_net_amt)
           for row in recovery.apply_recoveries(p, lk, r).outcomes.collect()}
    assert got == want


def test_many_payments_settle_like_single_steps():
    import random

    import numpy as np

    from payerflow.operators.recovery import accepted_payments
    rng = random.Random(11)
    for _ in range(600):
        balance = rng.choice([1, 7, 64, 1000, 10 ** 6, 8 * 10 ** 18])
        top = max(1, int(balance * rng.choice([0.001, 0.1, 0.6, 1, 3, 50])))
        amounts = [min(rng.randint(1, top), 9 * 10 ** 18) for _ in range(rng.choice([3, 60, 400]))]
        left, want = balance, []
        for amount in amounts:
            want.append(amount <= left)
            left -= amount if want[-1] else 0
        assert accepted_payments(np.array(amounts, np.int64), balance).tolist() == want


def test_one_receivable_with_very_many_payments(spark):
    from payerflow.config import SNAPSHOT_AS_OF
    n = 300_000
    payments = spark.range(n, numPartitions=8).selectExpr(
        "id AS payment_id", f"TIMESTAMP_NTZ'{SNAPSHOT_AS_OF}' + make_dt_interval(0, 0, 0, id) AS paid_at", "'c' AS clcl_id",
        "'p' AS prpr_id", "CAST(IF(id % 3 = 0, 999999999999999.5, 0.01) AS DECIMAL(19,4)) AS recov_amt")
    links = spark.createDataFrame([("c", "r")], "clcl_id string, acpr_ref_id string")
    debt = spark.sql("SELECT 'r' acpr_ref_id, 'MR' acpr_type, 'M' acpr_sub_type, 'p' acpr_payee_id, 'A' acpr_sts, "
                     "CAST(1000 AS DECIMAL(19,4)) acpr_net_amt, CAST(NULL AS DECIMAL(19,4)) acpr_recov_amt, "
                     "CAST(1000 AS DECIMAL(19,4)) acpr_orig_amt")
    run = recovery.apply_recoveries(payments, links, debt)
    got = {r.error_code: (r["count"], r.last) for r in run.outcomes.groupBy("error_code").agg(
        F.count("*").alias("count"), F.max("payment_id").alias("last")).collect()}
    # A payment too large comes before every two small ones, and 100,000 of these pay all.
    assert got == {None: (100_000, 149_999), 50006: (50_000, 149_997), 50004: (150_000, n - 1)}
    assert [(float(r.acpr_net_amt), float(r.acpr_recov_amt), r.acpr_sts, r.accepted) for r in run.balances().collect()] == [
        (0.0, 1000.0, "I", 100_000)]
