"""Provider repayments applied continuously as they arrive.

Repayments may arrive up to ``lateness`` behind the latest ``paid_at``
seen.  Each micro-batch adds its rows to a pending table; every pending
payment older than (latest paid_at seen - lateness) can no longer be
preceded by a late arrival, so that prefix of the (paid_at, payment_id)
order is applied to the current receivables exactly as the batch run
would.  When the input ends the rest is flushed.  Batches commit
atomically under their batch id, so a restart neither loses nor repeats a
payment.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payerflow.functions.columns import ts_lit
from payerflow.operators import recovery
from payerflow.plans.jobs import Workspace, _conform
from payerflow.sources import schemas

LATENESS = timedelta(days=10)
RK = ["acpr_ref_id", "acpr_type", "acpr_sub_type"]

_OUTCOMES = "recovery_outcomes"
_PENDING = "pending_recovery_payments"


def _apply_ready(ws: Workspace, ready: DataFrame, job: str) -> None:
    """Apply ``ready`` payments in order and commit receivables, events, outcomes."""
    receivables = ws.table("receivables")
    run = recovery.apply_recoveries(ready, ws.table("claim_links"), receivables)
    pending = ws.begin(job)
    outcomes = pending.append(_OUTCOMES, run.outcomes.select(
        "payment_id", "paid_at", "clcl_id", "prpr_id", "recov_amt", "error_code", *RK,
        "remaining_net_amt", "total_recovered_amt", "acpr_status"))
    done = recovery.RecoveryRun(outcomes, receivables)
    pending.replace("receivables", _conform(done.next_receivables(), "receivables"))
    pending.append("receivable_events", _conform(done.history(), "receivable_events"))
    pending.publish()


def _unapplied(ws: Workspace) -> DataFrame:
    pending = ws.store.read(_PENDING, schemas.RECOVERY_PAYMENTS)
    if not ws.store.has(_OUTCOMES):
        return pending
    applied = ws.store.read(_OUTCOMES).select("payment_id")
    return pending.join(applied, "payment_id", "left_anti")


def start_recovery_stream(ws: Workspace, payments: DataFrame, checkpoint: str,
                          lateness: timedelta = LATENESS, available_now: bool = True):
    """Start applying a stream of repayments to the workspace's receivables."""

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        job = f"recovery_stream-{batch_id}"
        done = ws.store.jobs_done()
        if job in done:
            return
        if f"{job}-arrived" not in done:
            ws.store.commit(f"{job}-arrived", append={_PENDING: batch})
        horizon = ws.store.read(_PENDING, schemas.RECOVERY_PAYMENTS).agg(F.max("paid_at")).first()[0]
        if horizon is None:
            ws.store.commit(job)
            return
        cutoff = horizon - lateness
        ready = _unapplied(ws).where(F.col("paid_at") < ts_lit(cutoff))
        _apply_ready(ws, ready, job)

    writer = (payments.writeStream.foreachBatch(on_batch)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def flush(ws: Workspace) -> None:
    """Apply every payment still pending once the input has ended."""
    if not ws.store.has(_PENDING):
        return
    _apply_ready(ws, _unapplied(ws), f"recovery_stream-flush-{datetime.now():%Y%m%d%H%M%S%f}")


def stream_outcomes(ws: Workspace) -> DataFrame:
    return ws.store.read(_OUTCOMES).select("payment_id", "error_code", "acpr_ref_id",
                                           "remaining_net_amt")
