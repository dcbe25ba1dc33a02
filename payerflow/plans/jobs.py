"""Batch jobs that read the current state, apply a step of the lifecycle and
commit the next state.

A :class:`Workspace` pairs a versioned :class:`TableStore` with the
snapshot it started from: a table is read from the store once a job has
committed it, and from the snapshot before that.  Each job commits all of
its tables and its step-log rows in one commit, so a job that fails leaves
the previous state visible and can simply be run again.
"""

from __future__ import annotations

import functools
from collections.abc import Callable
from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payerflow.config import STATUS_ERRORED
from payerflow.functions.columns import ts_lit
from payerflow.operators import collections as coll
from payerflow.operators import members as member_ops
from payerflow.operators import intake, payment, recovery, writeoff
from payerflow.plans.adjudication import Adjudication, adjudicate
from payerflow.plans.session import store_and_reread
from payerflow.plans.store import Pending, TableStore
from payerflow.sources import schemas
from payerflow.sources.tables import Snapshot, read_feed_lines

JOB_ID = "CLCL_PROCESSING"


class Workspace:
    """Current state of every table: committed versions over a starting snapshot."""

    def __init__(self, store: TableStore, snapshot: Snapshot):
        self.store = store
        self.snapshot = snapshot
        self.spark: SparkSession = store.spark

    def table(self, name: str) -> DataFrame:
        if self.store.has(name):
            schema = schemas.SOURCE_TABLES.get(name) or schemas.STATE_TABLES.get(name)
            known = name in schemas.SOURCE_TABLES or name in schemas.STATE_TABLES
            return self.store.read(name, schema, self.snapshot.table(name) if known else None)
        return self.snapshot.table(name)

    def begin(self, job: str) -> Pending:
        """Start a job's table writes over this state."""
        return self.store.begin(job, self.snapshot)


def _conform(df: DataFrame, name: str) -> DataFrame:
    """Select and cast ``df`` to the declared schema of table ``name``; columns not given are NULL."""
    schema = schemas.SOURCE_TABLES.get(name) or schemas.STATE_TABLES[name]
    return df.select(*[(F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                       for f in schema.fields])


def step_log_rows(spark: SparkSession, run_id: int, sp_name: str, steps: list[tuple[str, int]],
                  as_of: datetime, status: str = "C") -> DataFrame:
    """Step-log rows of one job: rows processed per step under ``run_id``."""
    rows = [(run_id, JOB_ID, sp_name, i + 1, desc, status, as_of, int(n))
            for i, (desc, n) in enumerate(steps)]
    return spark.createDataFrame(rows, schemas.STEP_LOG)


def error_log_rows(spark: SparkSession, run_id: int, sp_name: str, step_id: int,
                   message: str, detail: str, as_of: datetime) -> DataFrame:
    return spark.createDataFrame(
        [(run_id, JOB_ID, sp_name, step_id, message, detail, as_of)], schemas.ERROR_LOG)


def next_run_id(ws: Workspace) -> int:
    """Highest run id logged so far, plus one."""
    top = ws.table("step_log").agg(F.max("run_id")).first()[0]
    return 1 if top is None else int(top) + 1


def _count(df: DataFrame) -> int:
    return df.count()


def day_job(job: str, as_of: datetime) -> str:
    """Name under which a job's commit for one business day is known."""
    return f"{job}@{as_of:%Y-%m-%d}"


def _not_yet_in(ws: Workspace, table: str, rows: DataFrame, key: str) -> DataFrame:
    """The rows whose key an earlier run has not written to ``table``."""
    return rows.join(ws.store.read(table).select(key), key, "left_anti") if ws.store.has(table) else rows


def _batch_results(ws: Workspace, table: str, rows: DataFrame, key: str) -> DataFrame:
    """What all runs so far have written to ``table`` for these rows."""
    return ws.store.read(table).join(rows.select(key), key, "left_semi")


def log_steps(ws: Workspace, pending: Pending, sp_name: str, steps: list[tuple[str, int]], as_of: datetime,
              measured: str | None = None) -> None:
    """Add a job's step-log rows, under the next run id, to what it is about to commit.

    A job of the business day also leaves its totals: the rows of its headline
    step, the ``amount`` of the table ``measured`` and the claims in staging.
    """
    pending.append("step_log", step_log_rows(ws.spark, next_run_id(ws), sp_name, steps, as_of))
    if sp_name not in DAY_JOBS:
        return
    staged = pending.counts.get("stg_claims", {"rows": 0})["rows"]
    if ws.store.has("stg_claims"):
        staged += ws.table("stg_claims").count()
    amount = (pending.counts[measured]["amount"] or Decimal(0)) if measured else None
    pending.append("job_totals", ws.spark.createDataFrame(
        [(as_of.date(), sp_name, dict(steps)[_HEADLINE_STEP[sp_name]], amount, staged)], schemas.JOB_TOTALS))


def logs_failure(job):
    """Make a job that fails leave a step-log row with status E and an error-log row, then raise."""
    @functools.wraps(job)
    def run(ws: Workspace, as_of: datetime | None = None, *args, **kwargs):
        try:
            return job(ws, as_of, *args, **kwargs)
        except Exception as exc:
            step = DAY_JOBS.index(job.__name__) + 1 if job.__name__ in DAY_JOBS else 1
            record_failure(ws, job.__name__, step, f"{job.__name__} failed", exc,
                           as_of or datetime.now().replace(microsecond=0))
            raise
    return run


@logs_failure
def load_member_feed(ws: Workspace, as_of: datetime, path: str) -> DataFrame:
    """Load a delimited feed into the member feed table; returns the lines set aside in ``feed_quarantine``.

    The feed replaces the one before; malformed lines are kept from every load.
    """
    rows, malformed = read_feed_lines(ws.spark, path)
    pending = ws.begin(day_job("load_member_feed", as_of))
    pending.replace("person_raw", rows)
    aside = pending.append("feed_quarantine", malformed)
    log_steps(ws, pending, "load_member_feed", [("feed lines loaded", pending.counts["person_raw"]["rows"]),
                                                ("lines set aside", pending.counts["feed_quarantine"]["rows"])], as_of)
    pending.publish()
    return aside


@logs_failure
def load_member_master(ws: Workspace, as_of: datetime | None = None, person_raw: DataFrame | None = None) -> DataFrame:
    """Replace the member master with one built from the feed.

    The new master is written as a new version; the version being read is
    never overwritten, and a rerun on the same feed writes the same master.
    """
    feed = person_raw if person_raw is not None else ws.table("person_raw")
    master = member_ops.build_member_master(feed)
    pending = ws.begin("load_member_master")
    pending.replace("members", _conform(master, "members"))
    steps = [("feed rows read", _count(feed)), ("members loaded", pending.counts["members"]["rows"])]
    log_steps(ws, pending, "load_member_master", steps, as_of or datetime.now().replace(microsecond=0))
    pending.publish()
    return member_ops.member_load_report(feed, ws.table("members"))


def numbered_submissions(ws: Workspace, batch: DataFrame, as_of: datetime) -> DataFrame:
    """The batch's submissions with their claim ids, as stored.

    Submissions without an id get the next ones of the sequence and are stored
    with them, so every later step of any run finds the same ids and reads the
    stored rows.
    """
    table = "numbered_submissions"
    earlier = ws.store.has(table)
    new = _not_yet_in(ws, table, batch, "submission_id")
    if earlier and new.isEmpty():
        return _batch_results(ws, table, batch, "submission_id")
    last = ws.store.read("claim_numbers").agg(F.max("last_number")).first()[0] if earlier else 0
    pending = ws.begin(day_job("number_submissions", as_of))
    written = pending.append(table, intake.assign_claim_ids(new, as_of, last + 1))
    pending.append("claim_numbers", ws.spark.createDataFrame([(last + pending.counts[table]["rows"],)], "last_number long"))
    pending.publish()
    return _batch_results(ws, table, batch, "submission_id") if earlier else written


def member_master(ws: Workspace) -> tuple[DataFrame, Callable[[], DataFrame]]:
    """The members to match claims with, and how to get their member numbers."""
    if ws.store.has("members") or ws.snapshot.is_given("members"):
        members = ws.table("members")
        return members, lambda: members
    feed = ws.table("person_raw")
    return member_ops.member_match_rows(feed), lambda: member_ops.build_member_master(feed)


def errored_staging(adj: Adjudication) -> dict[str, DataFrame]:
    """What stays of a batch in each staging table: the claims that errored, as their last check left them."""
    staged = adj.decisions.where(F.col("final_status") == STATUS_ERRORED)
    lines = (adj.staged_lines().where(F.col("final_status") == STATUS_ERRORED)
             .withColumn("prpr_id", F.col("line_prpr_id")).withColumn("cdml_cur_sts", F.col("final_status")))
    tables = {"stg_claims": staged.withColumn("clcl_cur_sts", F.col("final_status")), "stg_lines": lines,
              "stg_providers": intake.stage_claim_providers(staged, adj.as_of), "stg_members": staged}
    return {name: _conform(rows, name) for name, rows in tables.items()}


@logs_failure
def adjudicate_submissions(ws: Workspace, as_of: datetime, submissions: DataFrame | None = None,
                           job: str | None = None,
                           keep_decisions_as: str | None = None) -> DataFrame:
    """Adjudicate the day's submissions and commit staging, core, rejects and log.

    Claim numbers go on from those that earlier runs gave out, claims that
    errored stay staged beside those of earlier days, and submissions decided
    before are not decided again.  Returns the decisions (one row per
    submission) as written.
    """
    batch = submissions if submissions is not None else ws.table("submissions")
    decisions = keep_decisions_as or "adjudication_decisions"
    subs = _not_yet_in(ws, decisions, numbered_submissions(ws, batch, as_of), "submission_id")
    members, numbers = member_master(ws)
    claims, claim_lines = ws.table("claims"), ws.table("claim_lines")
    existing_rejects = ws.table("rejects")
    pending = ws.begin(job or day_job("adjudicate_submissions", as_of))
    planned = adjudicate(subs, members, ws.table("providers"), claims, as_of, member_numbers=numbers)
    decided = pending.append(decisions, planned.decisions)
    adj = Adjudication(decided, as_of, numbers)

    check_rejects = adj.check_rejects(existing_rejects)
    rejects_so_far = existing_rejects.select("clcl_id").unionByName(check_rejects.select("clcl_id"))
    new_rejects = check_rejects.unionByName(adj.backfill_rejects(rejects_so_far))
    for name, rows in errored_staging(adj).items():
        pending.append(name, _not_yet_in(ws, name, rows, "clcl_id"))
    pending.append("claims", _conform(adj.new_core_claims(), "claims"), amount=F.sum("clcl_tot_chg"))
    pending.append("claim_lines", _conform(adj.new_core_lines(claim_lines), "claim_lines"))
    pending.append("rejects", _conform(new_rejects, "rejects"))
    steps = [("claims submitted", decisions), ("claims promoted", "claims"), ("lines promoted", "claim_lines"),
             ("rejects written", "rejects"), ("claims left in staging", "stg_claims")]
    log_steps(ws, pending, "adjudicate_submissions", [(text, pending.counts[t]["rows"]) for text, t in steps], as_of, "claims")
    pending.publish()
    return _batch_results(ws, decisions, batch, "submission_id")


@logs_failure
def process_payment_requests(ws: Workspace, as_of: datetime,
                             requests: DataFrame | None = None) -> DataFrame:
    """Apply the day's payment requests and commit claims, lines, receivables and links.

    Returns every request's outcome.  A rerun on the new state refuses the
    requests already applied, since their claims are no longer in status 01.
    """
    reqs = requests if requests is not None else ws.table("payment_requests")
    claims, claim_lines = ws.table("claims"), ws.table("claim_lines")
    planned = payment.run_payments(reqs, claims, claim_lines, as_of)
    pending = ws.begin(day_job("process_payment_requests", as_of))
    # The per-claim totals feed every output; write them once and reuse them.
    totals = pending.append("payment_totals", planned.totals, amount=F.sum("clcl_tot_payable"))
    run = payment.PaymentRun(planned.screened, planned.priced, totals,
                             payment.create_receivables(totals, as_of),
                             payment.link_claims_to_receivables(totals, as_of), as_of)
    outcomes = pending.append("payment_outcomes", run.outcomes(), accepted=F.count_if("accepted"))
    if pending.counts["payment_totals"]["rows"]:
        pending.replace("claims", _conform(run.next_claims(claims), "claims"))
        pending.replace("claim_lines", _conform(run.next_claim_lines(claim_lines), "claim_lines"))
    pending.append("receivables", _conform(run.receivables, "receivables"))
    pending.append("claim_links", _conform(run.links, "claim_links"))
    counts = pending.counts
    log_steps(ws, pending, "process_payment_requests", [
        ("requests read", counts["payment_outcomes"]["rows"]), ("requests accepted", counts["payment_outcomes"]["accepted"]),
        ("receivables opened", counts["receivables"]["rows"])], as_of, "payment_totals")
    pending.publish()
    return outcomes


@logs_failure
def apply_recovery_payments(ws: Workspace, as_of: datetime,
                            payments: DataFrame | None = None) -> DataFrame:
    """Apply provider repayments in order and commit receivables and history.

    Returns one row per payment with its outcome code and message.  The
    commit is all-or-nothing and payments with an outcome are left out, so
    neither a restart nor a rerun applies a payment twice.
    """
    batch = payments if payments is not None else ws.table("recovery_payments")
    pays = _not_yet_in(ws, "recovery_outcomes", batch, "payment_id")
    receivables = ws.table("receivables")
    run = recovery.apply_recoveries(pays, ws.table("claim_links"), receivables)
    pending = ws.begin(day_job("apply_recovery_payments", as_of))
    outcomes = pending.append("recovery_outcomes", run.outcomes,
                              refused=F.count_if(F.col("error_code").isNotNull()),
                              amount=F.sum(F.when(F.col("error_code").isNull(), F.col("recov_amt"))))
    done = recovery.RecoveryRun(outcomes, receivables)
    pending.replace("receivables", _conform(done.next_receivables(), "receivables"))
    pending.append("receivable_events", _conform(done.history(), "receivable_events"))
    counts = pending.counts
    log_steps(ws, pending, "apply_recovery_payments", [
        ("payments read", counts["recovery_outcomes"]["rows"]), ("payments accepted", counts["receivable_events"]["rows"]),
        ("payments refused", counts["recovery_outcomes"]["refused"])], as_of, "recovery_outcomes")
    pending.publish()
    return _batch_results(ws, "recovery_outcomes", batch, "payment_id")


@logs_failure
def run_collection_cycle(ws: Workspace, as_of: datetime) -> tuple[DataFrame, DataFrame]:
    """Run one daily collection cycle and commit headers and history.

    Returns (events of the run, letters of the run).
    """
    facts = coll.receivable_facts(
        ws.table("receivables"), ws.table("claim_links"), ws.table("claims"),
        ws.table("provider_warnings"), ws.table("providers"), ws.table("receivable_events"))
    day = coll.run_cycle(ws.table("collections"), facts, as_of, ws.table("claim_links"),
                         ws.table("claims"), ws.table("providers"), ws.table("collection_events"))
    pending = ws.begin(day_job("run_collection_cycle", as_of))
    cycle = pending.replace("collection_cases", day.cycle)
    written = coll.CollectionDay(cycle, as_of, day.claim_links, day.claims, day.providers)
    letters = pending.append("collection_letters", written.letters())
    pending.replace("collections", _conform(written.headers(), "collections"))
    events = pending.append("collection_events", _conform(written.events(), "collection_events"))
    log_steps(ws, pending, "run_collection_cycle", [
        (text, pending.counts[t]["rows"]) for text, t in (
            ("cases", "collection_cases"), ("events", "collection_events"), ("letters", "collection_letters"))], as_of)
    pending.publish()
    return events, letters


@logs_failure
def write_off_closed_balances(ws: Workspace, as_of: datetime) -> DataFrame:
    """Write off small closed balances; receivables, cases and both histories
    commit together or not at all.  Returns the write-off summary."""
    receivables, collections = ws.table("receivables"), ws.table("collections")
    plan = writeoff.plan_write_off(receivables, collections, as_of)
    pending = ws.begin(day_job("write_off_closed_balances", as_of))
    run = writeoff.WriteOffRun(pending.append("write_offs", plan.selected, amount=F.sum("acpr_net_amt")), as_of)
    pending.replace("receivables", _conform(run.next_receivables(receivables), "receivables"))
    pending.replace("collections", _conform(run.next_collections(collections), "collections"))
    pending.append("receivable_events", _conform(run.history(), "receivable_events"))
    pending.append("collection_events", _conform(run.case_events(ws.table("collection_events")), "collection_events"))
    log_steps(ws, pending, "write_off_closed_balances",
              [("receivables written off", pending.counts["write_offs"]["rows"])], as_of, "write_offs")
    pending.publish()
    return run.summary()


DAY_JOBS = ("adjudicate_submissions", "process_payment_requests", "apply_recovery_payments",
            "run_collection_cycle", "write_off_closed_balances")


def run_claims_day(ws: Workspace, as_of: datetime) -> DataFrame:
    """One business day: adjudicate, pay, recover, collect, write off.

    Each job reads the state the previous one committed.  A restart skips
    the jobs already committed and resumes at the first one not done.
    Returns one row per job with the rows it handled.
    """
    done = ws.store.jobs_done()
    counts: dict[str, int] = {}
    for job in DAY_JOBS:
        if day_job(job, as_of) not in done:
            _run_day_job(ws, job, as_of)
        counts[job] = _logged_rows(ws, job, as_of)
    return ws.spark.createDataFrame([(j, counts[j]) for j in DAY_JOBS], "job string, rows bigint")


def run_claims_week(ws: Workspace, first_day: datetime, days: int = 7) -> DataFrame:
    """Business days in a row, each on the state that the day before left.

    A day takes the submissions received and the repayments paid on it; what is
    older comes on the first day, what is younger or has no arrival on the
    last.  Payment requests all come on the first day.  A restart resumes at
    the first job not committed.  Returns one row per day and job: business_dt,
    job, rows, amount (charge promoted, payable set, repaid or written off) and
    staged_claims (in staging after the job).
    """
    given = ws.snapshot
    last_day = first_day + timedelta(days=days - 1)

    def day_of(moment):
        day = F.coalesce(F.to_date(moment), F.lit(last_day.date()))
        return F.greatest(F.lit(first_day.date()), F.least(day, F.lit(last_day.date())))

    # Dealt to their days once; a day reads its own rows only.
    submissions = store_and_reread(
        given.submissions.join(given.submission_arrivals, "submission_id", "left")
        .select(*given.submissions.columns, day_of("received_at").alias("day")), "week-submissions", by="day")
    payments = store_and_reread(given.recovery_payments.withColumn("day", day_of("paid_at")), "week-payments", by="day")
    if not ws.store.has("members") and not given.is_given("members"):
        # No master is loaded: the feed is numbered once for the week.
        given = given.with_tables(members=store_and_reread(
            _conform(member_ops.build_member_master(ws.table("person_raw")), "members"), "week-members"))
    requests = given.payment_requests
    for n in range(days):
        as_of = first_day + timedelta(days=n)
        today = F.col("day") == F.lit(as_of.date())
        run_claims_day(Workspace(ws.store, given.with_tables(
            submissions=submissions.where(today).drop("day"),
            recovery_payments=payments.where(today).drop("day"),
            payment_requests=requests if n == 0 else requests.limit(0))), as_of)
    return ws.store.read("job_totals").where(F.col("business_dt").between(first_day.date(), last_day.date()))


def _run_day_job(ws: Workspace, job: str, as_of: datetime) -> None:
    {"adjudicate_submissions": adjudicate_submissions, "process_payment_requests": process_payment_requests,
     "apply_recovery_payments": apply_recovery_payments, "run_collection_cycle": run_collection_cycle,
     "write_off_closed_balances": write_off_closed_balances}[job](ws, as_of)


_HEADLINE_STEP = {"adjudicate_submissions": "claims promoted",
                  "process_payment_requests": "requests accepted",
                  "apply_recovery_payments": "payments accepted",
                  "run_collection_cycle": "events",
                  "write_off_closed_balances": "receivables written off"}


def _logged_rows(ws: Workspace, job: str, as_of: datetime) -> int:
    """Rows that a committed job reported in the step log."""
    row = (ws.table("step_log").where((F.col("sp_name") == job) & (F.col("step_dtm") == ts_lit(as_of))
                                      & (F.col("step_desc") == _HEADLINE_STEP[job]))
           .agg(F.max(F.struct("run_id", "rows_processed")).alias("m")).first()[0])
    return 0 if row is None else int(row["rows_processed"])


def record_failure(ws: Workspace, sp_name: str, step_id: int, message: str, exc: BaseException,
                   as_of: datetime) -> int:
    """Log a failed step: a step-log row with status E and an error-log row."""
    run_id = next_run_id(ws)
    ws.store.commit(f"{sp_name}-failed", append={
        "step_log": step_log_rows(ws.spark, run_id, sp_name, [(message, 0)], as_of, status="E"),
        "error_log": error_log_rows(ws.spark, run_id, sp_name, step_id, message, repr(exc), as_of),
    })
    return run_id
