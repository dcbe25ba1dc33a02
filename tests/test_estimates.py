"""Sketch-based estimates against exact brute-force answers."""

import math
import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from payerflow.queries import reports as qr


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def snap(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def _rows(snap, table):
    return pq.read_table(os.path.join(snap, f"{table}.parquet")).to_pylist()


def test_distinct_members_within_five_percent(spark, snap):
    exact, claims = defaultdict(set), defaultdict(int)
    for r in _rows(snap, "claims"):
        if r["prpr_id"] is not None:
            claims[r["prpr_id"]] += 1
            if r["meme_ck"] is not None:
                exact[r["prpr_id"]].add(r["meme_ck"])
    got = {r.prpr_id: (r.members_est, r.claims)
           for r in qr.approx_distinct_members_per_provider(spark, snap).collect()}
    assert set(got) == set(claims)
    for p, (est, n) in got.items():
        assert n == claims[p]
        assert abs(est - len(exact[p])) <= 0.05 * len(exact[p])


def test_quantiles_within_rank_tolerance(spark, snap):
    values = defaultdict(list)
    for r in _rows(snap, "claim_lines"):
        values[r["proc_cd"]]
        if r["cdml_chg_amt"] is not None:
            values[r["proc_cd"]].append(r["cdml_chg_amt"])
    for row in qr.approx_charge_quantiles_by_procedure(spark, snap).collect():
        vals = sorted(values[row.proc_cd])
        assert row.lines == len(vals)
        if not vals:
            assert row.p50 is None and row.p90 is None
            continue
        tol = max(1, 0.01 * len(vals))
        for q, est in ((0.5, row.p50), (0.9, row.p90)):
            target = math.ceil(q * len(vals))
            ranks = [i + 1 for i, v in enumerate(vals) if v == est]
            assert ranks and min(abs(r - target) for r in ranks) <= tol


def test_heavy_hitters_exact_thresholds(spark, snap):
    counts, n = defaultdict(int), 0
    for r in _rows(snap, "claim_lines"):
        n += 1
        if r["prpr_id"] is not None:
            counts[r["prpr_id"]] += 1
    got = {r.prpr_id: r.lines_est for r in qr.heavy_hitter_providers(spark, snap).collect()}
    assert {p for p, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(counts[p] >= 0.009 * n and abs(c - counts[p]) <= 0.001 * n for p, c in got.items())


def test_audit_sample_is_repeatable_and_sized(spark, snap):
    first = {r.clcl_id for r in qr.sample_paid_claims_for_audit(spark, snap).collect()}
    again = {r.clcl_id for r in qr.sample_paid_claims_for_audit(spark, snap).collect()}
    assert first == again
    population = [r for r in _rows(snap, "claims") if r["clcl_cur_sts"] in ("02", "91")]
    n = len(population)
    assert abs(len(first) - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1e-9
    assert first <= {r["clcl_id"] for r in population}
