"""Small sequential reference models, written from the business rules, used to
check the distributed jobs row by row."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal


def _blank(v):
    return v is None or str(v).strip(" ") == ""


def recovery_model(payments, links, receivables):
    """Apply payments one at a time in (paid_at, payment_id) order.

    ``payments``: dicts with payment_id, paid_at, clcl_id, prpr_id, recov_amt.
    ``links``: (clcl_id, acpr_ref_id) pairs.  ``receivables``: dicts keyed by
    the receivable key columns.  Returns {payment_id: (code, ref_id, remaining)}
    and the receivables after the run.
    """
    state = {(r["acpr_ref_id"], r["acpr_type"], r["acpr_sub_type"]): dict(r) for r in receivables}
    linked = {}
    for clcl, ref in set(links):
        linked.setdefault(clcl, set()).add(ref)
    out = {}
    for p in sorted(payments, key=lambda p: (p["paid_at"], p["payment_id"])):
        amt = p["recov_amt"]
        if _blank(p["clcl_id"]):
            out[p["payment_id"]] = (50001, None, None)
            continue
        if _blank(p["prpr_id"]):
            out[p["payment_id"]] = (50002, None, None)
            continue
        if amt is None or amt <= 0:
            out[p["payment_id"]] = (50003, None, None)
            continue
        refs = linked.get(p["clcl_id"], set())
        cands = sorted(k for k, r in state.items()
                       if k[0] in refs and r["acpr_sts"] == "A" and r["acpr_payee_id"] == p["prpr_id"])
        if not cands:
            out[p["payment_id"]] = (50004, None, None)
            continue
        k = cands[0]
        r = state[k]
        net = r["acpr_net_amt"]
        if net is not None and net <= 0:
            out[p["payment_id"]] = (50005, k[0], None)
        elif net is not None and amt > net:
            out[p["payment_id"]] = (50006, k[0], None)
        else:
            r["acpr_net_amt"] = None if net is None else net - amt
            r["acpr_recov_amt"] = (r["acpr_recov_amt"] or Decimal(0)) + amt
            if r["acpr_net_amt"] is not None and r["acpr_net_amt"] == 0:
                r["acpr_sts"] = "I"
            out[p["payment_id"]] = (None, k[0], r["acpr_net_amt"])
    return out, state


def _days(a: datetime | None, day: date):
    return None if a is None else (day - a.date()).days


def collection_days_model(headers, facts, first_day: datetime, days: int):
    """Run the daily collection cycle ``days`` times on plain dicts.

    ``headers``: key -> dict(status, create, net, last, updt).  ``facts``:
    key -> dict(sts, type, excd, net, create, cls, hold, letter_rows).
    Returns key -> dict(status, last, net, letters).
    """
    from datetime import timedelta
    cases = {k: dict(h, letters=0, has_open=False) for k, h in headers.items()}
    for n in range(days):
        now = first_day + timedelta(days=n)
        day = now.date()
        for k, f in facts.items():
            if k in cases:
                continue
            collectable = f["type"] == "MO" or (f["type"] == "MR" and f["excd"] in ("THS", "VXD", "PHI"))
            age = _days(f["create"], day)
            if (f["sts"] == "A" and collectable and f["net"] is not None and f["net"] >= 25
                    and f["cls"] is not None and age is not None
                    and age >= (1 if f["cls"] == "PAR" else 2)):
                cases[k] = dict(status="OPEN", create=f["create"], net=f["net"], last=None,
                                updt=now, letters=0, has_open=False)
        for k, c in cases.items():
            f = facts.get(k, {})
            if c["status"] == "OPEN" and not c["has_open"]:
                c["has_open"] = True
            live = c["status"] in ("OPEN", "HOLD", "REOPEN")
            if live:
                c["net"] = f.get("net") if f.get("net") is not None else Decimal(0)
                if f.get("sts") == "V":
                    c["status"] = "VOID"
                elif c["net"] == 0:
                    c["status"] = "CLOSE"
            hold = bool(f.get("hold"))
            if c["status"] in ("OPEN", "REOPEN") and hold:
                c["status"] = "HOLD"
            elif c["status"] == "HOLD" and not hold:
                c["status"] = "REOPEN"
            cls = f.get("cls")
            if c["status"] in ("OPEN", "REOPEN"):
                age, gap, net, first = _days(c["create"], day), _days(c["last"], day), c["net"], c["last"] is None
                due = False
                if net is not None and net >= 25 and age is not None:
                    if cls == "PAR":
                        due = (first and 1 <= age < 10) or (not first and gap >= 2 and age < 10 and (age < 7 or net >= 50))
                    elif cls == "NON-PAR":
                        due = (first and 2 <= age < 6) or (not first and gap >= 2 and age < 6)
                    elif cls == "VA":
                        due = (first and 1 <= age < 5) or (not first and gap >= 2 and age < 5)
                if due and f.get("letter_rows", 0) > 0:
                    c["letters"] += f["letter_rows"]
                    c["last"] = now
                stop = False
                if age is not None:
                    if cls == "PAR":
                        stop = age >= 10 or (age >= 7 and net is not None and net < 50)
                    elif cls == "NON-PAR":
                        stop = age >= 6
                    elif cls == "VA":
                        stop = age >= 5
                if stop:
                    c["status"] = "CLOSE"
    return cases
