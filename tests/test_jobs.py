"""Jobs that commit table versions: business-day run, reruns and ledger laws."""

import os
import tempfile
from datetime import timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from payerflow.config import SNAPSHOT_AS_OF
from payerflow.operators import payment
from payerflow.operators.reports import receivable_ledger_check
from payerflow.plans import jobs
from payerflow.plans.store import TableStore
from payerflow.queries import money as qm
from payerflow.sources import schemas
from payerflow.sources.tables import Snapshot

from .oracle import diff, duck, rows_of_spark, rows_of_sql, same_rows

RK = ["acpr_ref_id", "acpr_type", "acpr_sub_type"]


@pytest.fixture()
def snap_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def _workspace(spark, snap_dir):
    return jobs.Workspace(TableStore(spark, tempfile.mkdtemp(prefix="run-store-")),
                          Snapshot(spark, snap_dir))


def test_payment_run_matches_sql_and_reruns_refuse(spark, snap_dir):
    ws = _workspace(spark, snap_dir)
    out = jobs.process_payment_requests(ws, SNAPSHOT_AS_OF).select(
        "request_id", "clcl_id", "accepted", "new_status", "clcl_tot_payable", "acpr_type",
        "acpr_orig_amt")
    got, want = rows_of_spark(out), rows_of_sql(duck(snap_dir), qm.PROCESS_PAYMENT_REQUESTS_SQL)
    assert same_rows(got, want), diff(got, want)
    priced = ws.table("claim_lines").where(F.col("cdml_disallow").isNotNull()
                                          & F.col("cdml_allow").isNotNull())
    assert priced.where(F.col("cdml_allow") + F.col("cdml_disallow") != F.col("cdml_chg_amt")).count() == 0
    again = jobs.process_payment_requests(ws, SNAPSHOT_AS_OF)
    assert again.where("accepted").count() == 0


def test_adjudication_rerun_adds_nothing(spark, snap_dir):
    ws = _workspace(spark, snap_dir)
    before = {t: ws.table(t).count() for t in ("claims", "claim_lines")}
    decided = jobs.adjudicate_submissions(ws, SNAPSHOT_AS_OF)
    promoted = decided.where("final_status = '01' AND NOT in_core").count()
    assert ws.table("claims").count() == before["claims"] + promoted
    assert ws.table("claim_lines").count() > before["claim_lines"]
    sizes = {t: ws.table(t).count() for t in ("claims", "claim_lines", "rejects")}
    jobs.adjudicate_submissions(ws, SNAPSHOT_AS_OF)
    assert {t: ws.table(t).count() for t in sizes} == sizes
    # Every submission ends in exactly one place: core (01), rejects (11-14) or staging (15).
    first_run = ws.table("adjudication_decisions").where(F.col("submission_id").isNotNull())
    statuses = {r.final_status: r["count"] for r in
                first_run.groupBy("final_status").count().collect()}
    assert ws.table("stg_claims").count() == statuses.get("15", 0)
    assert ws.table("rejects").count() == sum(statuses.get(s, 0) for s in ("11", "12", "13", "14"))


def test_business_day_keeps_ledgers_and_write_off_rerun_selects_nothing(spark, snap_dir):
    ws = _workspace(spark, snap_dir)
    before = {tuple(r[c] for c in RK) for r in receivable_ledger_check(ws.table("receivables")).collect()}
    screened = qm.screen_payment_requests(spark, snap_dir).where("accepted").count()
    day = {r.job: r.rows for r in jobs.run_claims_day(ws, SNAPSHOT_AS_OF).collect()}
    assert list(day) == list(jobs.DAY_JOBS)
    assert day["process_payment_requests"] >= screened > 0
    assert day["apply_recovery_payments"] > 0
    after = {tuple(r[c] for c in RK) for r in receivable_ledger_check(ws.table("receivables")).collect()}
    assert after <= before
    # A restart of a finished day runs nothing again and reports the same rows.
    again = {r.job: r.rows for r in jobs.run_claims_day(ws, SNAPSHOT_AS_OF).collect()}
    assert again == day
    assert ws.table("step_log").select("run_id").distinct().count() == 5
    assert jobs.write_off_closed_balances(ws, SNAPSHOT_AS_OF).count() == 0


def test_failed_job_is_logged_and_a_restart_resumes_there(spark):
    import shutil
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    broken = tempfile.mkdtemp(prefix="run-snap-")
    for name in os.listdir(source):
        if name != "payment_requests.parquet":
            shutil.copy(os.path.join(source, name), broken)
    store = TableStore(spark, tempfile.mkdtemp(prefix="run-store-"))
    with pytest.raises(Exception):
        jobs.run_claims_day(jobs.Workspace(store, Snapshot(spark, broken)), SNAPSHOT_AS_OF)
    ws = jobs.Workspace(store, Snapshot(spark, broken))
    errors = ws.table("error_log").collect()
    assert [(e.sp_name, e.step_id) for e in errors] == [("process_payment_requests", 2)]
    assert store.jobs_done() >= {jobs.day_job("adjudicate_submissions", SNAPSHOT_AS_OF)}
    shutil.copy(os.path.join(source, "payment_requests.parquet"), broken)
    ws = jobs.Workspace(store, Snapshot(spark, broken))
    day = {r.job: r.rows for r in jobs.run_claims_day(ws, SNAPSHOT_AS_OF).collect()}
    assert list(day) == list(jobs.DAY_JOBS)
    log = ws.table("step_log")
    assert log.where("sp_name = 'adjudicate_submissions'").select("run_id").distinct().count() == 1
    assert log.where("status = 'E'").count() == 1


def test_collection_event_listing_is_newest_first(spark, snap_dir):
    from payerflow.queries import jobs as qj
    rows = qj.collection_event_listing(spark, snap_dir).collect()
    assert rows and {r.status for r in rows} >= {"OPEN", "WRITE-OFF"}
    stamps = [r.updt_dtm for r in rows]
    assert stamps == sorted(stamps, reverse=True)


def test_member_master_load_report_matches_sql(spark, snap_dir):
    from payerflow.queries import intake as qi
    from payerflow.queries import jobs as qj
    got = rows_of_spark(qj.load_member_master(spark, snap_dir))
    want = rows_of_sql(duck(snap_dir), qi.LOAD_MEMBER_MASTER_SQL)
    assert same_rows(got, want), diff(got, want)


def test_second_business_day_continues_the_first(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    store = TableStore(spark, tempfile.mkdtemp(prefix="run-store-"))
    full = Snapshot(spark, folder)
    core_before = full.claims.count()
    days = [SNAPSHOT_AS_OF, SNAPSHOT_AS_OF + timedelta(days=1)]
    for day, half in zip(days, ("submission_id % 2 = 0", "submission_id % 2 = 1")):
        ws = jobs.Workspace(store, full.with_tables(submissions=full.submissions.where(half)))
        jobs.run_claims_day(ws, day)
    decided = ws.table("adjudication_decisions")
    assert decided.count() == decided.select("clcl_id").distinct().count() == full.submissions.count()
    numbers = sorted(int(r.clcl_id[3:]) for r in decided.select("clcl_id").collect())
    assert numbers == list(range(1, len(numbers) + 1))
    loaded = decided.where("final_status = '01' AND NOT in_core").count()
    assert ws.table("claims").count() == core_before + loaded
    assert ws.table("stg_claims").count() == decided.where("final_status = '15'").count()
    assert ws.table("step_log").select("run_id").distinct().count() == 10


def test_repayments_are_applied_once(spark):
    ws = _workspace(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    first = sorted(jobs.apply_recovery_payments(ws, SNAPSHOT_AS_OF).select("payment_id", "error_code").collect(), key=repr)
    owed = ws.table("receivables").agg(F.sum("acpr_net_amt")).first()[0]
    again = sorted(jobs.apply_recovery_payments(ws, SNAPSHOT_AS_OF).select("payment_id", "error_code").collect(), key=repr)
    assert again == first and ws.table("receivables").agg(F.sum("acpr_net_amt")).first()[0] == owed


def test_commit_after_a_stop_between_write_and_publish(spark):
    root = tempfile.mkdtemp(prefix="run-store-")
    TableStore(spark, root).commit("one", append={"t": spark.range(3)})
    TableStore(spark, root).begin("two").append("t", spark.range(5))  # stopped before it was published
    store = TableStore(spark, root)
    assert store.read("t").count() == 3
    store.commit("two", append={"t": spark.range(5)})
    assert TableStore(spark, root).read("t").count() == 8
    store.commit("three", replace={"t": spark.range(2)})
    assert TableStore(spark, root).read("t").count() == 2
    assert TableStore(spark, root).jobs_done() == {"one", "two", "three"}


def test_step_queries_commit_what_they_return(spark):
    from payerflow.queries import intake as qi
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    state = tempfile.mkdtemp(prefix="run-store-")
    first = qi.stage_claim_headers(spark, folder, state).count()
    assert qi.stage_claim_headers(spark, folder, state).count() == first > 0
    assert TableStore(spark, state).read("stg_claims/stage_claim_headers").where("clcl_cur_sts = '16'").count() == first


def test_week_numbers_the_member_feed_once(spark, monkeypatch):
    rows = {name: spark.createDataFrame([], schema) for name, schema in schemas.SOURCE_TABLES.items()}
    rows["person_raw"] = spark.createDataFrame([(1, "Ann", "Made Up", None, "A", "1/2/1980")], schemas.PERSON_RAW)
    numbered, build = [], jobs.member_ops.build_member_master
    monkeypatch.setattr(jobs.member_ops, "build_member_master", lambda feed: numbered.append(feed) or build(feed))
    ws = jobs.Workspace(TableStore(spark, tempfile.mkdtemp(prefix="run-store-")), Snapshot(spark, **rows))
    assert jobs.run_claims_week(ws, SNAPSHOT_AS_OF, days=2).count() == 10
    assert len(numbered) == 1


def test_a_payment_run_reads_the_claim_lines_once(spark):
    requests = spark.createDataFrame([(1, "C1", "X1", [(1, Decimal(10)), (2, Decimal(50)), (1, Decimal(25))])], schemas.PAYMENT_REQUESTS)
    claims = spark.createDataFrame([("C1", "01", Decimal(200)), ("C2", "01", Decimal(100))],
                                   "clcl_id string, clcl_cur_sts string, clcl_tot_chg decimal(19,4)").withColumns(
        {"clcl_sub_type": F.lit("M"), "prpr_id": F.lit("P1")})
    # Two lines of C1 and one of C2, each for 100.
    lines = jobs._conform(spark.range(3).select(
        F.when(F.col("id") < 2, "C1").otherwise("C2").alias("clcl_id"), (F.col("id") % 2 + 1).alias("cdml_seq"),
        F.lit(100).alias("cdml_chg_amt"), F.lit("01").alias("cdml_cur_sts")), "claim_lines")
    run = payment.run_payments(requests, claims, lines, SNAPSHOT_AS_OF)
    run.totals = spark.createDataFrame(run.totals.collect(), run.totals.schema)
    after = run.next_claim_lines(lines)
    assert [tuple(r) for r in after.select("clcl_id", "cdml_seq", "cdml_disallow", "cdml_disallow_excd", "cdml_cur_sts").sort("clcl_id", "cdml_seq").collect()] == [
        ("C1", 1, 25, "X1", "02"), ("C1", 2, 50, "X1", "02"), ("C2", 1, None, None, "01")]
    assert after._jdf.queryExecution().optimizedPlan().toString().count("Range (") == 1
