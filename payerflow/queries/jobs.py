"""Packaged job runs over a snapshot folder.

Each run keeps its tables in ``state_dir``, where the next run or a restart goes
on from them, or else in a new folder under the session's checkpoint root.  It
starts from the snapshot's tables, commits every table version it writes and
returns its report read back from what it committed.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from payerflow.plans import jobs
from payerflow.queries import intake as _intake
from payerflow.queries.common import AS_OF, workspace
from payerflow.streaming import claim_intake, event_totals, recovery_stream
from payerflow.streaming.sources import stream_table


def load_member_master(spark: SparkSession, snapshot_dir: str, state_dir: str | None = None,
                       as_of: datetime = AS_OF) -> DataFrame:
    """Nightly member master load and its report."""
    return jobs.load_member_master(workspace(spark, snapshot_dir, "load_member_master", state_dir), as_of)


def adjudicate_submissions(spark: SparkSession, snapshot_dir: str, state_dir: str | None = None,
                           as_of: datetime = AS_OF) -> DataFrame:
    """Adjudicate the day's submissions, committing staging, core and rejects."""
    ws = workspace(spark, snapshot_dir, "adjudicate_submissions", state_dir)
    return jobs.adjudicate_submissions(ws, as_of).select(
        "submission_id", "clcl_id", "final_status", "meme_ck", "prpr_id", "clcl_tot_chg")


def process_payment_requests(spark: SparkSession, snapshot_dir: str, state_dir: str | None = None,
                             as_of: datetime = AS_OF) -> DataFrame:
    """Daily payment run and every request's outcome."""
    ws = workspace(spark, snapshot_dir, "process_payment_requests", state_dir)
    return jobs.process_payment_requests(ws, as_of).select(
        "request_id", "clcl_id", "accepted", "new_status", "clcl_tot_payable", "acpr_type",
        "acpr_orig_amt")


def apply_recovery_payments(spark: SparkSession, snapshot_dir: str, state_dir: str | None = None,
                            as_of: datetime = AS_OF) -> DataFrame:
    """Recovery run and every payment's outcome."""
    ws = workspace(spark, snapshot_dir, "apply_recovery_payments", state_dir)
    return jobs.apply_recovery_payments(ws, as_of).select(
        "payment_id", "error_code", "acpr_ref_id", "remaining_net_amt")


def run_collection_cycle(spark: SparkSession, snapshot_dir: str, state_dir: str | None = None,
                         as_of: datetime = AS_OF) -> DataFrame:
    """Daily collection run; its history events."""
    ws = workspace(spark, snapshot_dir, "run_collection_cycle", state_dir)
    events, _letters = jobs.run_collection_cycle(ws, as_of)
    return events


def collection_event_listing(spark: SparkSession, snapshot_dir: str, state_dir: str | None = None,
                             as_of: datetime = AS_OF) -> DataFrame:
    """The collection history after a daily cycle and a write-off run, newest first."""
    from payerflow.operators.reports import collection_event_listing as listing
    ws = workspace(spark, snapshot_dir, "collection_event_listing", state_dir)
    jobs.run_collection_cycle(ws, as_of)
    jobs.write_off_closed_balances(ws, as_of)
    return listing(ws.table("collection_events"))


def write_off_closed_balances(spark: SparkSession, snapshot_dir: str, state_dir: str | None = None,
                              as_of: datetime = AS_OF) -> DataFrame:
    """Write-off run and its summary."""
    ws = workspace(spark, snapshot_dir, "write_off_closed_balances", state_dir)
    return jobs.write_off_closed_balances(ws, as_of)


def run_claims_day(spark: SparkSession, snapshot_dir: str, state_dir: str | None = None,
                   as_of: datetime = AS_OF) -> DataFrame:
    """One business day of all jobs, each on the state the one before left."""
    ws = workspace(spark, snapshot_dir, "run_claims_day", state_dir)
    return jobs.run_claims_day(ws, as_of)


def run_claims_week(spark: SparkSession, snapshot_dir: str, state_dir: str | None = None,
                    as_of: datetime = AS_OF) -> DataFrame:
    """Seven business days from ``as_of`` on in one store, with the totals of every job."""
    return jobs.run_claims_week(workspace(spark, snapshot_dir, "run_claims_week", state_dir), as_of)


def record_step_audit(spark: SparkSession, snapshot_dir: str, state_dir: str | None = None,
                      as_of: datetime = AS_OF) -> DataFrame:
    """Step log of a business day: rows per step of each job under its run id."""
    ws = workspace(spark, snapshot_dir, "record_step_audit", state_dir)
    jobs.run_claims_day(ws, as_of)
    return ws.table("step_log")


def stream_receivable_event_totals(spark: SparkSession, snapshot_dir: str, state_dir: str | None = None,
                                   as_of: datetime = AS_OF) -> DataFrame:
    """Per-receivable event totals kept by a stream over the receivable history."""
    ws = workspace(spark, snapshot_dir, "stream_receivable_event_totals", state_dir)
    events = stream_table(spark, snapshot_dir, "receivable_events")
    event_totals.start_event_totals(events, ws.store, f"{ws.store.root}/_streams/receivable_event_totals").awaitTermination()
    return event_totals.event_totals_table(ws.store)


def stream_recovery_payments(spark: SparkSession, snapshot_dir: str, state_dir: str | None = None,
                             as_of: datetime = AS_OF) -> DataFrame:
    """Repayments applied as a stream; outcomes once the input is read."""
    ws = workspace(spark, snapshot_dir, "stream_recovery_payments", state_dir)
    payments = stream_table(spark, snapshot_dir, "recovery_payments")
    recovery_stream.start_recovery_stream(ws, payments, f"{ws.store.root}/_streams/recovery_payments").awaitTermination()
    recovery_stream.flush(ws)
    return recovery_stream.stream_outcomes(ws)


def stream_claim_intake(spark: SparkSession, snapshot_dir: str, state_dir: str | None = None,
                        as_of: datetime = AS_OF) -> DataFrame:
    """Submissions adjudicated as a stream; decisions once the input is read."""
    ws = workspace(spark, snapshot_dir, "stream_claim_intake", state_dir)
    subs = stream_table(spark, snapshot_dir, "submissions")
    claim_intake.start_claim_intake(ws, subs, as_of, f"{ws.store.root}/_streams/claim_intake").awaitTermination()
    return claim_intake.intake_decisions(ws)


# What the streams return once their input is read, as SQL over the snapshot
# tables (DuckDB dialect).

STREAM_RECEIVABLE_EVENT_TOTALS_SQL = """
SELECT acpr_ref_id, acpr_type, acpr_sub_type,
       CAST(coalesce(sum(CASE WHEN acrh_event_type = 'R' AND acrh_mctr_rsn = 'RECOVERY'
                              THEN acrh_amt END), 0) AS DECIMAL(19,4)) AS recovered,
       CAST(coalesce(sum(CASE WHEN acrh_event_type = 'W' AND acrh_mctr_rsn = 'SWOF'
                              THEN acrh_amt END), 0) AS DECIMAL(19,4)) AS written_off,
       count(*) FILTER (WHERE acrh_event_type = 'W' AND acrh_mctr_rsn = 'HOLD') AS holds,
       max(acrh_create_dt) AS last_event_dt
FROM receivable_events GROUP BY acpr_ref_id, acpr_type, acpr_sub_type
"""

STREAM_CLAIM_INTAKE_SQL = _intake.ADJUDICATE_SUBMISSIONS_SQL
