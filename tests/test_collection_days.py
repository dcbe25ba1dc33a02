"""Fourteen daily collection cycles against a day-by-day model."""

import os
from datetime import datetime

import pytest

from payerflow.operators import collections as coll
from payerflow.queries import collections as qc
from payerflow.queries.common import snapshot

from .models import collection_days_model

RK = ["acpr_ref_id", "acpr_type", "acpr_sub_type"]
START = datetime(2026, 1, 1)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_fourteen_days_match_model(spark, name):
    snap = snapshot(spark, os.path.join(os.environ["TEST_DATA_DIR"], name))
    facts_df = qc._facts(snap)
    facts = {tuple(r[c] for c in RK): dict(
        sts=r.f_sts, type=r.f_type, excd=r.f_excd, net=r.f_net, create=r.f_create, cls=r.f_class,
        hold=r.f_hold, letter_rows=r.f_letter_rows) for r in facts_df.collect()}
    headers = {tuple(r[c] for c in RK): dict(
        status=r.status, create=r.acpr_create_dt, net=r.acpr_net_amt, last=r.last_ltr_dt,
        updt=r.updt_dtm) for r in snap.collections.collect()}
    want = collection_days_model(headers, facts, START, 14)
    got_rows = coll.run_days(snap.collections, facts_df, START, 14).collect()
    got = {tuple(r[c] for c in RK): (r.status, r.last_ltr_dt, r.acpr_net_amt, r.letters)
           for r in got_rows}
    expect = {k: (c["status"], c["last"], c["net"], c["letters"]) for k, c in want.items()}
    assert set(got) == set(expect)
    bad = {k: (got[k], expect[k]) for k in expect if got[k] != expect[k]}
    assert not bad, list(bad.items())[:5]


def test_one_day_fold_equals_single_cycle(spark):
    snap = snapshot(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))
    facts = qc._facts(snap)
    day = coll.run_cycle(snap.collections, facts, START, snap.claim_links, snap.claims,
                         snap.providers)
    single = {tuple(r[c] for c in RK): (r.status, r.last_ltr_dt, r.acpr_net_amt)
              for r in day.headers().collect()}
    folded = {tuple(r[c] for c in RK): (r.status, r.last_ltr_dt, r.acpr_net_amt)
              for r in coll.run_days(snap.collections, facts, START, 1).collect()}
    assert single == folded


def test_rerun_on_same_day_adds_no_events(spark):
    snap = snapshot(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))
    facts = qc._facts(snap)
    first = coll.run_cycle(snap.collections, facts, START, snap.claim_links, snap.claims,
                           snap.providers)
    headers = first.headers().cache()
    history = first.events().cache()
    again = coll.run_cycle(headers, facts, START, snap.claim_links, snap.claims, snap.providers,
                           history)
    assert again.events().count() == 0


from datetime import timedelta
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from payerflow.sources import schemas

_KEYS = [f"ARI{i:07d}" for i in range(6)]


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.sampled_from(_KEYS), st.integers(0, 12),
                          st.sampled_from(["A", "A", "I", "V"]), st.sampled_from(["MO", "MR"]),
                          st.sampled_from(["THS", "C45", None]),
                          st.one_of(st.none(), st.decimals(0, 120, places=2)),
                          st.sampled_from(["PAR", "NON-PAR", "VA", None]), st.booleans(),
                          st.integers(0, 3)),
                max_size=6, unique_by=lambda r: r[0]),
       st.lists(st.tuples(st.sampled_from(_KEYS),
                          st.sampled_from(["OPEN", "HOLD", "REOPEN", "CLOSE", "VOID"]),
                          st.integers(0, 12), st.one_of(st.none(), st.integers(0, 4)),
                          st.one_of(st.none(), st.decimals(0, 120, places=2))),
                max_size=4, unique_by=lambda r: r[0]))
def test_random_cases_match_model(spark, facts_in, headers_in):
    # Made-up receivables and cases: missing receivables, NULL balances,
    # unclassified payees, holds and every case status.
    key = lambda ref: (ref, "MR", "M")
    facts = {key(ref): dict(sts=sts, type=typ, excd=excd, net=net, create=START - timedelta(days=age),
                            cls=cls, hold=hold, letter_rows=rows)
             for ref, age, sts, typ, excd, net, cls, hold, rows in facts_in}
    headers = {key(ref): dict(status=status, create=START - timedelta(days=age),
                              net=net, last=None if gap is None else START - timedelta(days=gap),
                              updt=START)
               for ref, status, age, gap, net in headers_in}
    fdf = spark.createDataFrame(
        [(*k, f["create"], "P1", f["sts"], f["type"], f["excd"], f["net"], f["cls"], f["hold"],
          f["letter_rows"], True) for k, f in facts.items()],
        "acpr_ref_id string, acpr_type string, acpr_sub_type string, f_create timestamp_ntz, "
        "f_payee string, f_sts string, f_type string, f_excd string, f_net decimal(19,4), "
        "f_class string, f_hold boolean, f_letter_rows bigint, f_exists boolean")
    hdf = spark.createDataFrame(
        [(*k, h["create"], h["status"], h["updt"], h["last"], h["net"]) for k, h in headers.items()],
        schemas.COLLECTIONS)
    want = collection_days_model(headers, facts, START, 14)
    got = {tuple(r[c] for c in RK): (r.status, r.last_ltr_dt, r.acpr_net_amt, r.letters)
           for r in coll.run_days(hdf, fdf, START, 14).collect()}
    expect = {k: (c["status"], c["last"], None if c["net"] is None else Decimal(c["net"]),
                  c["letters"]) for k, c in want.items()}
    assert got == expect
