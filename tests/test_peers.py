"""Peer groups and charge outliers, on made-up members and on a snapshot."""

import datetime as dt
import os
import random
from collections import Counter, defaultdict
from decimal import Decimal
from statistics import mean, median

from payerflow.operators.peers import member_charge_outliers, peer_groups
from payerflow.queries import performance as qp

CLAIM = "clcl_id string, meme_ck long, clcl_tot_chg decimal(19,4), clcl_low_svc_dt date"


def _likeness(a, b):
    return sum((a & b).values()) / sum((a | b).values())


def test_groups_hold_similar_members(spark):
    rng, care = random.Random(3), {}
    for member in range(1200):
        # Thirty kinds of patients, each with procedures of its own, and some that all have.
        kind = rng.randrange(30)
        care[member] = Counter(rng.choice([f"K{kind}-{rng.randrange(6)}", f"A{rng.randrange(20)}"]) for _ in range(15))
    rows = [(m, 2025, p, n) for m, lines in care.items() for p, n in lines.items()] + [(m, 2024, "A1", 1) for m in range(7)]
    got = peer_groups(spark.createDataFrame(rows, "meme_ck long, service_year int, proc_cd string, n_lines long")).collect()
    groups = defaultdict(list)
    for r in got:
        groups[r.service_year, r.peer_group].append(r.meme_ck)
    assert len(got) == 1207 and len({g for _, g in groups}) == len(groups)
    assert all(len(members) >= (20 if year == 2025 else 7) for (year, _), members in groups.items())
    inside = mean(_likeness(care[a], care[b]) for (year, _), members in groups.items() if year == 2025
                  for a in members for b in members if a != b)
    anyone = mean(_likeness(care[a], care[b]) for a, b in (rng.sample(range(1200), 2) for _ in range(20000)))
    assert inside >= 1.5 * anyone


def test_member_far_above_peers_stands_out(spark):
    day = dt.date(2025, 3, 1)
    claims = [(f"c{m}", m, Decimal(100 + m), day) for m in range(25)] + [("big", 3, Decimal(5000), day)]
    lines = [(c[0], "P1") for c in claims]
    claims += [("n", None, Decimal(9), day), ("u", 4, Decimal(9), None), ("free", 5, None, day), ("bare", 6, Decimal(1), day),
               ("old", 7, Decimal(1), dt.date(2020, 1, 1))]
    lines += [("n", "P1"), ("u", "P1"), ("free", None)]
    got = {r.meme_ck: r for r in member_charge_outliers(
        spark.createDataFrame(claims, CLAIM), spark.createDataFrame(lines, "clcl_id string, proc_cd string")).collect()}
    assert sorted(got) == list(range(25)) and {r.service_year for r in got.values()} == {2025}
    assert [m for m, r in got.items() if r.outlier] == [3]
    assert (got[3].total_charge, got[5].total_charge, got[6].total_charge) == (5103, 105, 107)
    assert (got[0].peer_median, got[0].peer_spread) == (113.0, 6.0)


def test_snapshot_figures_follow_from_the_groups(spark):
    rows = qp.member_charge_outliers(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")).collect()
    groups = defaultdict(list)
    for r in rows:
        groups[r.peer_group].append(r)
    assert len({(r.meme_ck, r.service_year) for r in rows}) == len(rows) > 500
    for members in groups.values():
        middle = median(float(r.total_charge) for r in members)
        spread = median(abs(float(r.total_charge) - middle) for r in members)
        assert all(abs(r.peer_median - middle) < 1e-6 and abs(r.peer_spread - spread) < 1e-6
                   and r.outlier == (float(r.total_charge) > r.peer_median + 5 * r.peer_spread) for r in members)
