"""Month-end accounts, claim records and mailings on hand-made rows."""

import json
import os
from datetime import date, datetime, timedelta
from decimal import Decimal

from payerflow.config import SNAPSHOT_AS_OF
from payerflow.operators import accounts, collections as coll
from payerflow.operators.publishing import claim_documents
from payerflow.queries import collections as qc
from payerflow.sources import schemas
from payerflow.sources.tables import Snapshot

D = Decimal
RK = ("r1", "MR", "M")


def _frame(spark, schema, *rows):
    """Made-up rows given by their filled columns."""
    return spark.createDataFrame([tuple(r.get(f) for f in schema.fieldNames()) for r in rows], schema)


def _receivable(ref, payee="p", made=datetime(2025, 1, 31, 23, 59), orig="100", **more):
    return {"acpr_ref_id": ref, "acpr_type": "MR", "acpr_sub_type": "M", "acpr_payee_id": payee, "acpr_create_dt": made,
            "acpr_orig_amt": None if orig is None else D(orig), **more}


def _event(ref, when, amount, kind="R", reason="RECOVERY"):
    return {"acpr_ref_id": ref, "acpr_type": "MR", "acpr_sub_type": "M", "acrh_create_dt": when, "acrh_event_type": kind,
            "acrh_mctr_rsn": reason, "acrh_amt": None if amount is None else D(amount)}


def test_rollforward_fills_months_and_carries_balances(spark):
    receivables = _frame(spark, schemas.RECEIVABLES, _receivable("r1"), _receivable("r2", made=datetime(2025, 4, 1), orig="50"),
                         _receivable("r3", payee=None), _receivable("r4", payee="q", orig=None), _receivable("r5", payee="z", made=None))
    april = datetime(2025, 4, 30)
    events = _frame(spark, schemas.RECEIVABLE_EVENTS, _event("r1", april, "30.5"), _event("r1", april, "30.5"),
                    _event("r1", datetime(2025, 5, 1), "60", "W", "SWOF"), _event("r1", april, "9", "W", "HOLD"),
                    _event("r2", None, "1"), _event("r2", april, None), _event("r3", april, "1"), _event("gone", april, "1"))
    got = accounts.provider_account_rollforward(receivables, events).orderBy("prpr_id", "account_month").collect()
    assert [tuple(r) for r in got] == [
        ("p", date(2025, 1, 1), D(0), D(100), D(0), D(0), D(100)),
        ("p", date(2025, 2, 1), D(100), D(0), D(0), D(0), D(100)),
        ("p", date(2025, 3, 1), D(100), D(0), D(0), D(0), D(100)),
        ("p", date(2025, 4, 1), D(100), D(50), D(61), D(0), D(89)),
        ("p", date(2025, 5, 1), D(89), D(0), D(0), D(60), D(29)),
        ("q", date(2025, 1, 1), D(0), D(0), D(0), D(0), D(0))]


def test_unreported_claims_follow_a_worked_triangle(spark):
    # Charges by service month and months until they came in; November's and December's are still growing.
    triangle = {(2025, 9): [100, 50, 0, 10], (2025, 10): [200, 100, 30], (2025, 11): [80, 40], (2025, 12): [60]}
    rows = [{"clcl_id": f"{y}{m}{lag}", "clcl_tot_chg": D(charge), "clcl_low_svc_dt": date(y, m, 30),
             "clcl_input_dt": datetime(y, m, 1) + timedelta(days=31 * lag)}
            for (y, m), charges in triangle.items() for lag, charge in enumerate(charges)]
    rows += [{"clcl_id": "a", "clcl_tot_chg": D(999), "clcl_low_svc_dt": date(2025, 12, 1), "clcl_input_dt": datetime(2026, 1, 1)},
             {"clcl_id": "b", "clcl_tot_chg": D(999), "clcl_input_dt": datetime(2025, 12, 1)},
             {"clcl_id": "c", "clcl_low_svc_dt": date(2025, 12, 31), "clcl_input_dt": datetime(2025, 11, 1)}]
    got = accounts.unreported_claims_estimate(_frame(spark, schemas.CLAIMS, *rows), date(2025, 12, 31)).orderBy("service_month").collect()
    first, second, third = (150 + 300 + 120) / (100 + 200 + 80), (150 + 330) / (150 + 300), 160 / 150
    want = [(9, 160, 1.0), (10, 330, third), (11, 120, second * third), (12, 60, first * second * third)]
    assert [(r.service_month, r.reported_charge) for r in got] == [(date(2025, m, 1), D(c)) for m, c, _ in want]
    for r, (_, charge, factor) in zip(got, want):
        assert abs(r.factor - factor) < 1e-12 and abs(r.estimated_charge - charge * factor) < 1e-9
        assert abs(r.unreported_charge - charge * (factor - 1)) < 1e-9
    assert got[0].unreported_charge == 0


def test_claim_documents_as_exact_text(spark):
    odd = 'a"b\\c/d\n\t\x01é🙂'
    claims = _frame(spark, schemas.CLAIMS, {"clcl_id": "c1", "clcl_tot_chg": D(5)}, {"clcl_id": "c2"})
    lines = _frame(spark, schemas.CLAIM_LINES, {"clcl_id": "c1", "cdml_seq": 2, "proc_cd": odd},
                   {"clcl_id": "c1", "cdml_seq": 1, "cdml_chg_amt": D("1.5"), "cdml_allow": D(0)})
    links = _frame(spark, schemas.CLAIM_LINKS, *[{"clcl_id": "c1", "acpr_ref_id": r} for r in ("r2", "r1", "r1", "gone")])
    debts = _frame(spark, schemas.RECEIVABLES, _receivable("r1", acpr_sts="A", acpr_net_amt=D("0.01")), _receivable("r2"))
    moment = datetime(2025, 1, 31, 8, 5, 9)
    events = _frame(spark, schemas.RECEIVABLE_EVENTS, _event("r1", moment, "2"), _event("r1", moment, "2"), _event("r1", None, None))
    cases = _frame(spark, schemas.COLLECTIONS, {"acpr_ref_id": "r1", "acpr_type": "MR", "acpr_sub_type": "M", "status": "OPEN"})
    got = {r.clcl_id: r for r in claim_documents(claims, lines, links, debts, events, cases).collect()}
    assert (got["c2"].lines, got["c2"].receivables) == ("[]", "[]")
    empty = '"cdml_disallow":null,"cdml_disallow_excd":null}'
    assert got["c1"].lines == (
        '[{"cdml_seq":1,"proc_cd":null,"diag_cd":null,"cdml_chg_amt":"1.5000","cdml_allow":"0.0000",' + empty
        + ',{"cdml_seq":2,"proc_cd":"a\\"b\\\\c/d\\n\\t\\u0001é🙂","diag_cd":null,"cdml_chg_amt":null,"cdml_allow":null,' + empty + "]")
    paid = '{"acrh_create_dt":"2025-01-31T08:05:09.000000","acrh_event_type":"R","acrh_mctr_rsn":"RECOVERY","acrh_amt":"2.0000"}'
    unknown = '{"acrh_create_dt":null,"acrh_event_type":"R","acrh_mctr_rsn":"RECOVERY","acrh_amt":null}'
    assert got["c1"].receivables == (
        '[{"acpr_ref_id":"r1","acpr_type":"MR","acpr_sub_type":"M","acpr_sts":"A","acpr_orig_amt":"100.0000",'
        f'"acpr_net_amt":"0.0100","collection_status":"OPEN","events":[{unknown},{paid},{paid}]}},'
        '{"acpr_ref_id":"r2","acpr_type":"MR","acpr_sub_type":"M","acpr_sts":null,"acpr_orig_amt":"100.0000",'
        '"acpr_net_amt":null,"collection_status":null,"events":[]}]')
    assert json.loads(got["c1"].lines)[1]["proc_cd"] == odd


def test_mailings_hold_each_days_letters(spark, tmp_path):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    snap = Snapshot(spark, folder)
    mailed = {}
    for r in qc.collection_letter_batches(spark, folder).collect():
        mailed[r.mail_dt, r.prpr_id, r.prpr_add1, r.prpr_add2, r.prpr_city, r.prpr_state, r.prpr_cntry] = (
            r.prpr_name, r.letters, r.acpr_ref_ids, r.amount_due)
    headers, history, facts, days, want = snap.collections, snap.collection_events, qc._facts(snap), 3, {}
    for n in range(days):
        as_of = SNAPSHOT_AS_OF + timedelta(days=n)
        day = coll.run_cycle(headers, facts, as_of, snap.claim_links, snap.claims, snap.providers, history)
        day.cycle.write.parquet(f"{tmp_path}/{n}")
        day.cycle = spark.read.parquet(f"{tmp_path}/{n}")
        groups = {}
        for r in day.letters().collect():
            key = (as_of.date(), r.prpr_id, r.prpr_add1, r.prpr_add2, r.prpr_city, r.prpr_state, r.prpr_cntry)
            groups.setdefault(key, []).append(r)
        for key, rows in groups.items():
            owed = {(r.acpr_ref_id, r.acpr_type, r.acpr_sub_type): r.acpr_net_amt for r in rows}
            want[key] = (min((r.prpr_name for r in rows if r.prpr_name is not None), default=None),
                         len({(r.acpr_ref_id, r.acpr_type, r.acpr_sub_type, r.clcl_id) for r in rows}),
                         sorted({k[0] for k in owed}), sum(owed.values()))
        headers, history = day.headers(), history.unionByName(day.events())
    last = (SNAPSHOT_AS_OF + timedelta(days=days)).date()
    assert {k: v for k, v in mailed.items() if k[0] < last} == want
    assert len({k[0] for k in want}) == days
