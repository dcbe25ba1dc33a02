"""Steps that run one after the other, and over several days, in one store."""

import os
import tempfile
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from payerflow.config import SNAPSHOT_AS_OF
from payerflow.plans import jobs, steps
from payerflow.plans.store import TableStore
from payerflow.queries import collections as qc
from payerflow.queries import intake as qi
from payerflow.queries import jobs as qj
from payerflow.sources.tables import Snapshot

NEXT_DAY = SNAPSHOT_AS_OF + timedelta(days=1)


def _folder(name):
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def _workspace(spark, snapshot):
    return jobs.Workspace(TableStore(spark, tempfile.mkdtemp(prefix="run-store-")), snapshot)


def _rows(df, *without):
    return sorted(repr(tuple(r)) for r in df.drop(*without).collect())


def _same_tables(one, other, names):
    for name in names:
        assert _rows(one.table(name)) == _rows(other.table(name)), name


def test_intake_steps_leave_what_the_job_leaves(spark):
    by_step, by_job = (_workspace(spark, Snapshot(spark, _folder("sf0.001"))) for _ in range(2))
    for step in (steps.stage_claim_headers, steps.stage_claim_lines, steps.stage_claim_providers, steps.stage_claim_members):
        step(by_step, SNAPSHOT_AS_OF)
    submitted = by_step.table("submissions").count()
    assert by_step.table("stg_claims").where("clcl_cur_sts = '16'").count() == submitted
    steps.apply_provider_match(by_step, SNAPSHOT_AS_OF)
    headers = by_step.table("stg_claims")
    assert headers.count() == submitted
    assert headers.where("(clcl_cur_sts = '12') = (prpr_id IS NULL)").count() == submitted
    for _ in range(2):
        for step in (steps.record_rejects, steps.promote_claims, steps.promote_lines, steps.purge_staging):
            step(by_step, SNAPSHOT_AS_OF)
    jobs.adjudicate_submissions(by_job, SNAPSHOT_AS_OF)
    _same_tables(by_step, by_job, ["claims", "claim_lines", "rejects", "stg_claims", "stg_lines", "stg_providers", "stg_members"])


def test_collection_steps_leave_what_the_job_leaves(spark):
    by_step, by_job = (_workspace(spark, Snapshot(spark, _folder("sf0.01"))) for _ in range(2))
    for step in (steps.enroll_collections, steps.log_open_collections, steps.refresh_balances, steps.void_collections,
                 steps.close_recovered, steps.hold_collections, steps.reopen_collections, steps.record_letters,
                 steps.stop_letters):
        assert step(by_step, SNAPSHOT_AS_OF).count() > 0
    jobs.run_collection_cycle(by_job, SNAPSHOT_AS_OF)
    _same_tables(by_step, by_job, ["collections", "collection_events"])
    for step in (steps.apply_writeoffs, steps.writeoff_history, steps.close_written_off):
        step(by_step, SNAPSHOT_AS_OF)
        step(by_step, SNAPSHOT_AS_OF)
    jobs.write_off_closed_balances(by_job, SNAPSHOT_AS_OF)
    _same_tables(by_step, by_job, ["receivables", "receivable_events", "collections", "collection_events"])


def test_money_steps_write_their_tables(spark):
    ws = _workspace(spark, Snapshot(spark, _folder("sf0.001")))
    before = {t: ws.table(t).count() for t in ("receivables", "claim_links", "receivable_events")}
    paid = steps.apply_recoveries(ws, SNAPSHOT_AS_OF).collect()
    events = [steps.recovery_history(ws, SNAPSHOT_AS_OF).count() for _ in range(2)]
    assert events[0] == events[1] == sum(r.accepted for r in paid) > 0
    balances = {(r.acpr_ref_id, r.acpr_type, r.acpr_sub_type): r.acpr_net_amt for r in ws.table("receivables").collect()}
    assert all(balances[r.acpr_ref_id, r.acpr_type, r.acpr_sub_type] == r.acpr_net_amt for r in paid)
    opened = [(steps.create_receivables(ws, SNAPSHOT_AS_OF).count(), steps.link_claims_to_receivables(ws, SNAPSHOT_AS_OF).count())
              for _ in range(2)]
    assert opened[0] == opened[1] and opened[0][0] > 0
    assert {t: ws.table(t).count() for t in before} == {
        "receivables": before["receivables"] + opened[0][0], "claim_links": before["claim_links"] + opened[0][1],
        "receivable_events": before["receivable_events"] + events[0]}


def test_second_day_brings_another_snapshot(spark):
    first, second = _folder("sf0.001"), _folder("sf0.01")
    state = tempfile.mkdtemp(prefix="run-store-")
    submissions = [spark.read.parquet(f"{f}/submissions.parquet").select("submission_id") for f in (first, second)]
    new = submissions[1].join(submissions[0], "submission_id", "left_anti").count()
    counts = [submissions[0].count(), submissions[0].count() + new]
    for folder, day, count in zip((first, second), (SNAPSHOT_AS_OF, NEXT_DAY), counts):
        returned = qi.stage_claim_headers(spark, folder, state, as_of=day)
        assert returned.count() == spark.read.parquet(f"{folder}/submissions.parquet").count()
        staged = TableStore(spark, state).read("stg_claims")
        assert staged.count() == staged.select("clcl_id").distinct().count() == count
    core = spark.read.parquet(f"{first}/claims.parquet").count()
    promoted = 0
    for folder, day in ((first, SNAPSHOT_AS_OF), (second, NEXT_DAY)):
        qi.promote_claims(spark, folder, state, as_of=day)
        promoted = TableStore(spark, state).read("steps/promote_claims").count()
        assert TableStore(spark, state).read("claims").count() == core + promoted
    qc.enroll_collections(spark, first, state)
    cases = TableStore(spark, state).read("collections").count()
    assert cases > spark.read.parquet(f"{first}/collections.parquet").count()
    qc.void_collections(spark, second, state, as_of=NEXT_DAY)
    assert TableStore(spark, state).read("collections").count() >= cases


def test_business_days_with_different_snapshots(spark):
    state = tempfile.mkdtemp(prefix="run-store-")
    days = [qj.run_claims_day(spark, folder, state, as_of=day).collect()
            for folder, day in ((_folder("odd"), SNAPSHOT_AS_OF), (_folder("sf0.001"), NEXT_DAY))]
    assert all(r.rows is not None for day in days for r in day)
    store = TableStore(spark, state)
    assert store.read("step_log").select("run_id").distinct().count() == 10
    claims = store.read("claims")
    core = spark.read.parquet(f"{_folder('odd')}/claims.parquet").count()
    loaded = store.read("adjudication_decisions").where("final_status = '01' AND NOT in_core").count()
    assert claims.count() == claims.select("clcl_id").distinct().count() == core + loaded


def test_a_failed_step_leaves_an_error_row(spark):
    ws = _workspace(spark, Snapshot(spark, tempfile.mkdtemp(prefix="run-empty-")))
    with pytest.raises(Exception):
        steps.create_receivables(ws, SNAPSHOT_AS_OF)
    assert [(e.sp_name, e.err_dtm) for e in ws.table("error_log").collect()] == [("create_receivables", SNAPSHOT_AS_OF)]


def test_streams_share_a_store(spark):
    state = tempfile.mkdtemp(prefix="run-store-")
    folder = _folder("sf0.001")
    totals = qj.stream_receivable_event_totals(spark, folder, state).count()
    assert qj.stream_recovery_payments(spark, folder, state).count() == spark.read.parquet(
        f"{folder}/recovery_payments.parquet").count()
    assert qj.stream_receivable_event_totals(spark, folder, state).count() == totals > 0


def test_interrupted_week_ends_like_one_without_a_stop(spark, monkeypatch):
    full = Snapshot(spark, _folder("sf0.001"))
    stopped, whole = (_workspace(spark, full) for _ in range(2))
    cycle, calls = jobs.run_collection_cycle, []

    def stop_once(ws, as_of):
        calls.append(as_of)
        if len(calls) == 2:
            raise RuntimeError("made-up stop")
        return cycle(ws, as_of)

    monkeypatch.setattr(jobs, "run_collection_cycle", stop_once)
    with pytest.raises(RuntimeError):
        jobs.run_claims_week(stopped, SNAPSHOT_AS_OF, days=3)
    week = jobs.run_claims_week(stopped, SNAPSHOT_AS_OF, days=3).orderBy("business_dt").collect()
    monkeypatch.undo()
    assert sorted(map(repr, week)) == sorted(map(repr, jobs.run_claims_week(whole, SNAPSHOT_AS_OF, days=3).collect()))
    _same_tables(stopped, whole, ["claims", "receivables", "collections", "collection_events", "stg_claims", "rejects"])
    assert [(r.business_dt, r.job) for r in week] and len(week) == 15
    decided = whole.table("adjudication_decisions")
    assert decided.count() == full.submissions.count()
    promoted = decided.where("final_status = '01' AND NOT in_core").agg(F.sum("clcl_tot_chg")).first()[0]
    assert sum(r.amount for r in week if r.job == "adjudicate_submissions") == promoted
    assert week[-1].staged_claims == decided.where("final_status = '15'").count()
    numbers = sorted(int(r.clcl_id[3:]) for r in decided.select("clcl_id").collect())
    assert numbers == list(range(1, len(numbers) + 1))
