"""The steps of the daily jobs as runs of their own.

Each step reads the current tables of a :class:`Workspace`, commits what it
changes to the tables themselves and returns its rows.  Steps that run one after
the other leave the tables that the job made of them leaves.  What a step has
handled before it leaves alone: running it again, or after an interruption, adds
nothing, and the next day's rows are added to those of the days before.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payerflow.config import STATUS_PROVIDER_FAILED, STATUS_SUBMITTED
from payerflow.functions.columns import ts_lit
from payerflow.operators import collections as coll
from payerflow.operators import intake, payment, recovery, reports, validation, writeoff
from payerflow.operators.publishing import claim_documents
from payerflow.plans.adjudication import Adjudication, adjudicate
from payerflow.plans.jobs import (Workspace, _batch_results, _conform, _not_yet_in, day_job, errored_staging,
                                  logs_failure, member_master, numbered_submissions)

RK = coll.RK


def _add_once(ws: Workspace, step: str, rows: DataFrame, key: str, as_of: datetime,
              table: str | None = None, change: Callable | None = None) -> DataFrame:
    """Commit the rows that the step hasn't committed before; returns all of this batch.

    The rows are kept as the step returns them and added to ``table``, under
    whose name they can be read by step too (``table/step``);
    ``change(pending, rows)`` makes any other change that goes with them.
    """
    kept = f"steps/{step}"
    earlier = ws.store.has(kept)
    pending = ws.begin(day_job(step, as_of))
    new = pending.append(kept, _not_yet_in(ws, kept, rows, key))
    if table:
        pending.append(table, _conform(new, table))
        pending.also_as(f"{table}/{step}", kept)
    if change:
        change(pending, new)
    pending.publish()
    return _batch_results(ws, kept, rows, key) if earlier else new


# Intake

def _numbered(ws: Workspace, as_of: datetime) -> DataFrame:
    return numbered_submissions(ws, ws.table("submissions"), as_of)


@logs_failure
def stage_claim_headers(ws: Workspace, as_of: datetime) -> DataFrame:
    """Stage one header per submission, status 16."""
    rows = intake.stage_claim_headers(_numbered(ws, as_of), as_of)
    return _add_once(ws, "stage_claim_headers", rows, "submission_id", as_of, "stg_claims")


@logs_failure
def stage_claim_lines(ws: Workspace, as_of: datetime) -> DataFrame:
    """Stage the claims' lines, numbered per claim."""
    rows = intake.stage_claim_lines(_numbered(ws, as_of), as_of)
    return _add_once(ws, "stage_claim_lines", rows, "submission_id", as_of, "stg_lines")


@logs_failure
def stage_claim_providers(ws: Workspace, as_of: datetime) -> DataFrame:
    """Stage the providers submitted on the claims."""
    rows = intake.stage_claim_providers(_numbered(ws, as_of), as_of)
    return _add_once(ws, "stage_claim_providers", rows, "submission_id", as_of, "stg_providers")


@logs_failure
def stage_claim_members(ws: Workspace, as_of: datetime) -> DataFrame:
    """Stage the member details submitted on the claims."""
    rows = intake.stage_claim_members(_numbered(ws, as_of))
    return _add_once(ws, "stage_claim_members", rows, "submission_id", as_of, "stg_members")


@logs_failure
def apply_provider_match(ws: Workspace, as_of: datetime) -> DataFrame:
    """Write the chosen provider, or status 12, to the staged headers and lines.

    Claims that are not staged yet are staged with it.
    """
    numbered = _numbered(ws, as_of)
    chosen = F.when(F.col("prpr_id").isNull(), F.lit(STATUS_PROVIDER_FAILED)).otherwise(F.lit(STATUS_SUBMITTED))
    choice = validation.match_providers(numbered, ws.table("providers")).select(
        "submission_id", "prpr_id", chosen.alias("match_status"))
    lines = intake.stage_claim_lines(numbered, as_of).join(choice, "submission_id").select(
        "submission_id", "cdml_seq", "prpr_id", F.col("match_status").alias("cdml_cur_sts"))

    def update_staging(pending, _):
        matched = numbered.select("submission_id", "clcl_id").join(choice, "submission_id").drop("submission_id")
        for table, status, fresh in (("stg_claims", "clcl_cur_sts", intake.stage_claim_headers(numbered, as_of)),
                                     ("stg_lines", "cdml_cur_sts", intake.stage_claim_lines(numbered, as_of))):
            staged = ws.table(table)
            staged = staged.unionByName(_conform(fresh.join(staged.select("clcl_id"), "clcl_id", "left_anti"), table))
            match = matched.select("clcl_id", F.col("prpr_id").alias("match_prpr_id"), "match_status")
            hit = F.col("match_status").isNotNull() & F.col(status).isin(STATUS_SUBMITTED, STATUS_PROVIDER_FAILED)
            pending.replace(table, _conform(staged.join(match, "clcl_id", "left").withColumns({
                "prpr_id": F.when(hit, F.col("match_prpr_id")).otherwise(F.col("prpr_id")),
                status: F.when(hit, F.col("match_status")).otherwise(F.col(status))}), table))

    return _add_once(ws, "apply_provider_match", lines, "submission_id", as_of, change=update_staging)


# Checks and promotion

def _checked(ws: Workspace, as_of: datetime) -> Adjudication:
    """The checks' decisions on the current submissions, made once and stored."""
    numbered = _numbered(ws, as_of)
    members, numbers = member_master(ws)
    table = "checked_submissions"
    new = _not_yet_in(ws, table, numbered, "submission_id")
    if not ws.store.has(table) or not new.isEmpty():
        pending = ws.begin(day_job("check_submissions", as_of))
        pending.append(table, adjudicate(new, members, ws.table("providers"), ws.table("claims"), as_of).decisions)
        pending.publish()
    return Adjudication(_batch_results(ws, table, numbered, "submission_id"), as_of, numbers)


@logs_failure
def record_rejects(ws: Workspace, as_of: datetime) -> DataFrame:
    """Add one reject row per claim that failed a check, unless it is there."""
    rows = _checked(ws, as_of).rejects()
    known = ws.table("rejects").select("clcl_id", "rjct_reas")
    kept = "steps/record_rejects"
    if not ws.store.has(kept):
        rows = rows.join(known, ["clcl_id", "rjct_reas"], "left_anti").select(rows.columns)
    return _add_once(ws, "record_rejects", rows, "submission_id", as_of, "rejects")


@logs_failure
def promote_claims(ws: Workspace, as_of: datetime) -> DataFrame:
    """Add the headers that passed every check to the core claims."""
    return _add_once(ws, "promote_claims", _checked(ws, as_of).new_core_claims(), "submission_id", as_of, "claims")


@logs_failure
def promote_lines(ws: Workspace, as_of: datetime) -> DataFrame:
    """Add the promoted claims' lines to the core lines."""
    adj = _checked(ws, as_of)
    kept = "steps/promote_lines"
    core = ws.table("claim_lines")
    if ws.store.has(kept):
        # The step's own lines are told apart by their submission, not by what is in core.
        own = ws.store.read(kept).select("clcl_id", "cdml_seq")
        core = core.join(own, ["clcl_id", "cdml_seq"], "left_anti")
    return _add_once(ws, "promote_lines", adj.new_core_lines(core), "submission_id", as_of, "claim_lines")


@logs_failure
def purge_staging(ws: Workspace, as_of: datetime) -> DataFrame:
    """Clear the handled claims from all staging tables; claims that errored stay, as their last check left them."""
    adj = _checked(ws, as_of)

    def purge(pending, _):
        batch = adj.decisions.select("clcl_id")
        for table, errored in errored_staging(adj).items():
            others = ws.table(table).join(batch, "clcl_id", "left_anti")
            pending.replace(table, _conform(others, table).unionByName(errored))

    return _add_once(ws, "purge_staging", adj.remaining_staged(), "submission_id", as_of, change=purge)


@logs_failure
def check_submission_widths(ws: Workspace, as_of: datetime) -> DataFrame:
    """Write every submitted value that is too long to the violations."""
    rows = reports.check_submission_widths(ws.table("submissions"))
    return _add_once(ws, "check_submission_widths", rows, "submission_id", as_of,
                     change=lambda pending, new: pending.append("submission_violations", new))


@logs_failure
def publish_claim_documents(ws: Workspace, as_of: datetime) -> DataFrame:
    """Write every core claim as one nested record to a table that other systems read."""
    documents = claim_documents(*[ws.table(t) for t in (
        "claims", "claim_lines", "claim_links", "receivables", "receivable_events", "collections")])
    pending = ws.begin(day_job("publish_claim_documents", as_of))
    written = pending.replace("claim_documents", documents)
    pending.publish()
    return written


# Payment and repayments

def _payments(ws: Workspace, as_of: datetime) -> payment.PaymentRun:
    return payment.run_payments(ws.table("payment_requests"), ws.table("claims"), ws.table("claim_lines"), as_of)


@logs_failure
def create_receivables(ws: Workspace, as_of: datetime) -> DataFrame:
    """Add a receivable for each accepted claim that is not paid in full."""
    return _add_once(ws, "create_receivables", _payments(ws, as_of).receivables, "clcl_id", as_of, "receivables")


@logs_failure
def link_claims_to_receivables(ws: Workspace, as_of: datetime) -> DataFrame:
    """Add the links from those claims to their receivables."""
    return _add_once(ws, "link_claims_to_receivables", _payments(ws, as_of).links, "clcl_id", as_of, "claim_links")


def _recoveries(ws: Workspace) -> recovery.RecoveryRun:
    """The outcomes of the current repayments: as applied before, or as they would be now."""
    payments, receivables = ws.table("recovery_payments"), ws.table("receivables")
    run = recovery.apply_recoveries(_not_yet_in(ws, "recovery_outcomes", payments, "payment_id"),
                                    ws.table("claim_links"), receivables)
    if not ws.store.has("recovery_outcomes"):
        return run
    applied = _batch_results(ws, "recovery_outcomes", payments, "payment_id")
    return recovery.RecoveryRun(applied.unionByName(run.outcomes), receivables)


@logs_failure
def apply_recoveries(ws: Workspace, as_of: datetime) -> DataFrame:
    """Apply the repayments not applied yet and write the next receivables."""
    payments, receivables = ws.table("recovery_payments"), ws.table("receivables")
    run = recovery.apply_recoveries(_not_yet_in(ws, "recovery_outcomes", payments, "payment_id"),
                                    ws.table("claim_links"), receivables)
    pending = ws.begin(day_job("apply_recoveries", as_of))
    done = recovery.RecoveryRun(pending.append("recovery_outcomes", run.outcomes), receivables)
    pending.replace("receivables", _conform(done.next_receivables(), "receivables"))
    pending.publish()
    return recovery.RecoveryRun(_batch_results(ws, "recovery_outcomes", payments, "payment_id"), receivables).balances()


@logs_failure
def recovery_history(ws: Workspace, as_of: datetime) -> DataFrame:
    """Add one recovery event per accepted repayment."""
    return _add_once(ws, "recovery_history", _recoveries(ws).history(), "payment_id", as_of, "receivable_events")


# Collections

def collection_day(ws: Workspace, as_of: datetime) -> coll.CollectionDay:
    facts = coll.receivable_facts(*[ws.table(t) for t in (
        "receivables", "claim_links", "claims", "provider_warnings", "providers", "receivable_events")])
    return coll.run_cycle(ws.table("collections"), facts, as_of, ws.table("claim_links"), ws.table("claims"),
                          ws.table("providers"), ws.table("collection_events"))


def _change_cases(ws: Workspace, step: str, as_of: datetime, flag: str, status: Column, event: str | None,
                  last_letter: Column, columns: list[str], letters: bool = False) -> DataFrame:
    """Give the cases that a step of the cycle picks their new header, and log an event for each, if any.

    ``letters`` logs one event per letter instead.  A case that the cycle has
    just opened gets its header with the change.
    """
    rows = collection_day(ws, as_of).step_rows(flag)
    if letters:
        rows = rows.where(F.col("s.letters_today") > 0)
    case = rows.select(
        *RK, F.col("s.create").alias("acpr_create_dt"),
        status.alias("status"), ts_lit(as_of).alias("updt_dtm"),
        last_letter.alias("last_ltr_dt"), F.col("s.net").alias("acpr_net_amt"), F.col("s.letters_today").alias("letters"),
        F.col("s.letter_type").alias("letter_type"))
    pending = ws.begin(day_job(step, as_of))
    changed = pending.append(f"steps/{step}", case)
    headers = ws.table("collections")
    pending.replace("collections", headers.join(changed, RK, "left_anti").unionByName(_conform(changed, "collections")))
    if event or letters:
        earlier = (ws.table("collection_events").where(F.col("updt_dtm") == ts_lit(as_of)).groupBy(*RK)
                   .agg(F.max("event_seq").alias("last_seq")))
        texts = F.array_repeat("letter_type", F.col("letters").cast("int")) if letters else F.array(F.lit(event))
        events = (changed.join(earlier, RK, "left").select(*RK, "updt_dtm", "last_seq", F.posexplode(texts).alias("at", "text"))
                  .select(*RK, F.col("text").alias("status"), "updt_dtm",
                          (F.coalesce("last_seq", F.lit(0)) + F.col("at") + 1).alias("event_seq")))
        pending.append("collection_events", _conform(events, "collection_events"))
    pending.publish()
    return changed.select(*columns)


_STATUS_COLUMNS = [*RK, "status", "updt_dtm"]


@logs_failure
def enroll_collections(ws: Workspace, as_of: datetime) -> DataFrame:
    """Open a case for each receivable that has become collectable."""
    rows = collection_day(ws, as_of).step_rows("enrolled").select(
        *RK, F.col("f_create").alias("acpr_create_dt"), F.lit("OPEN").alias("status"), ts_lit(as_of).alias("updt_dtm"),
        F.lit(None).cast("timestamp_ntz").alias("last_ltr_dt"), F.col("f_net").alias("acpr_net_amt"))
    pending = ws.begin(day_job("enroll_collections", as_of))
    opened = pending.append("collections", _conform(rows, "collections"))
    pending.publish()
    return opened


@logs_failure
def log_open_collections(ws: Workspace, as_of: datetime) -> DataFrame:
    """Log an OPEN event for every open case that lacks one."""
    rows = collection_day(ws, as_of).step_rows("logged_open").select(
        *RK, F.lit("OPEN").alias("status"), ts_lit(as_of).alias("updt_dtm"), F.lit(1).alias("event_seq"))
    pending = ws.begin(day_job("log_open_collections", as_of))
    logged = pending.append("collection_events", _conform(rows, "collection_events"))
    pending.publish()
    return logged.select(*_STATUS_COLUMNS)


@logs_failure
def refresh_balances(ws: Workspace, as_of: datetime) -> DataFrame:
    """Copy the receivables' current balances to the live cases."""
    return _change_cases(ws, "refresh_balances", as_of, "refreshed", F.coalesce("h_status", F.lit("OPEN")), None,
                         F.col("s.previous_letter_dt"), [*RK, "acpr_net_amt", "updt_dtm"])


@logs_failure
def void_collections(ws: Workspace, as_of: datetime) -> DataFrame:
    """Void the live cases of voided receivables."""
    return _change_cases(ws, "void_collections", as_of, "voided", F.lit("VOID"), "VOID", F.col("s.previous_letter_dt"), _STATUS_COLUMNS)


@logs_failure
def close_recovered(ws: Workspace, as_of: datetime) -> DataFrame:
    """Close the live cases with nothing left to pay."""
    return _change_cases(ws, "close_recovered", as_of, "closed", F.lit("CLOSE"), "CLOSE", F.col("s.previous_letter_dt"), _STATUS_COLUMNS)


@logs_failure
def hold_collections(ws: Workspace, as_of: datetime) -> DataFrame:
    """Hold the open cases whose receivable has a hold."""
    return _change_cases(ws, "hold_collections", as_of, "held", F.lit("HOLD"), "HOLD", F.col("s.previous_letter_dt"), _STATUS_COLUMNS)


@logs_failure
def reopen_collections(ws: Workspace, as_of: datetime) -> DataFrame:
    """Reopen the held cases whose hold is gone."""
    return _change_cases(ws, "reopen_collections", as_of, "reopened", F.lit("REOPEN"), "HOLD REMOVED", F.col("s.previous_letter_dt"), _STATUS_COLUMNS)


@logs_failure
def record_letters(ws: Workspace, as_of: datetime) -> DataFrame:
    """Log each of today's letters and date its case."""
    return _change_cases(ws, "record_letters", as_of, "due", F.when(F.col("s.reopened"), F.lit("REOPEN")).otherwise(F.coalesce("h_status", F.lit("OPEN"))), None, ts_lit(as_of),
                         [*RK, "letters", "last_ltr_dt"], letters=True)


@logs_failure
def stop_letters(ws: Workspace, as_of: datetime) -> DataFrame:
    """Close the cases whose letter window has ended."""
    return _change_cases(ws, "stop_letters", as_of, "stopped", F.lit("CLOSE"), "STOP LETTERS", F.col("s.last"), _STATUS_COLUMNS)


# Write-off

def _selected_write_offs(ws: Workspace, step: str, as_of: datetime):
    """Today's write-offs, chosen once: its steps change what they are chosen by."""
    chosen = f"write_offs_chosen/{as_of:%Y-%m-%d}"
    if not ws.store.has(chosen):
        pending = ws.begin(day_job("select_writeoffs", as_of))
        pending.append(chosen, writeoff.select_writeoffs(ws.table("receivables"), ws.table("collections")))
        pending.publish()
    run = writeoff.WriteOffRun(ws.store.read(chosen), as_of)
    return run, day_job(step, as_of) in ws.store.jobs_done()


@logs_failure
def apply_writeoffs(ws: Workspace, as_of: datetime) -> DataFrame:
    """Write off the selected receivables and write the next receivables."""
    run, done = _selected_write_offs(ws, "apply_writeoffs", as_of)
    if not done:
        pending = ws.begin(day_job("apply_writeoffs", as_of))
        pending.replace("receivables", _conform(run.next_receivables(ws.table("receivables")), "receivables"))
        pending.publish()
    return run.written_off()


@logs_failure
def writeoff_history(ws: Workspace, as_of: datetime) -> DataFrame:
    """Add a write-off event per written-off receivable."""
    run, done = _selected_write_offs(ws, "writeoff_history", as_of)
    if not done:
        pending = ws.begin(day_job("writeoff_history", as_of))
        pending.append("receivable_events", _conform(run.history(), "receivable_events"))
        pending.publish()
    return run.history()


@logs_failure
def close_written_off(ws: Workspace, as_of: datetime) -> DataFrame:
    """Zero the written-off cases and log a WRITE-OFF event for each."""
    run, done = _selected_write_offs(ws, "close_written_off", as_of)
    if not done:
        pending = ws.begin(day_job("close_written_off", as_of))
        events = run.case_events(ws.table("collection_events"))
        pending.append("collection_events", _conform(events, "collection_events"))
        pending.replace("collections", _conform(run.next_collections(ws.table("collections")), "collections"))
        pending.publish()
    return run.closed_cases()
