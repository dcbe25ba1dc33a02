"""Claim intake as a stream: each micro-batch of submissions is adjudicated
against the core claims the earlier batches left, and claim ids continue
the sequence across batches.

The last claim number is committed with each batch, so a restart resumes the
sequence exactly.
Batches commit atomically under their batch id: a replayed batch is
skipped, never adjudicated twice.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payerflow.plans import jobs
from payerflow.plans.jobs import Workspace

_DECISIONS = "intake_decisions"


def start_claim_intake(ws: Workspace, submissions: DataFrame, as_of: datetime, checkpoint: str,
                       available_now: bool = True):
    """Start adjudicating a stream of submissions into the workspace."""

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        job = f"claim_intake-{batch_id}"
        if job in ws.store.jobs_done():
            return
        jobs.adjudicate_submissions(ws, as_of, submissions=batch, job=job, keep_decisions_as=_DECISIONS)

    writer = (submissions.writeStream.foreachBatch(on_batch)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def intake_decisions(ws: Workspace) -> DataFrame:
    return ws.store.read(_DECISIONS).select(
        "submission_id", "clcl_id", "final_status", "meme_ck", "prpr_id",
        F.col("clcl_tot_chg").cast("decimal(19,4)"))
