"""Streaming runs end with the same result as the batch runs, also when the
input arrives in several files and out of time order."""

import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest

from payerflow.queries import intake as qi
from payerflow.queries import jobs as qj
from payerflow.queries import money as qm
from payerflow.operators.reports import event_totals
from payerflow.queries.common import snapshot

from .oracle import diff, rows_of_spark, same_rows


@pytest.fixture(autouse=True)
def one_file_per_batch(monkeypatch):
    monkeypatch.setattr("payerflow.streaming.sources.BATCH_BYTES", 1)


TABLES = ["person_raw", "providers", "provider_warnings", "claims", "claim_lines",
          "receivables", "claim_links", "receivable_events", "collections"]


def _split_snapshot(source, table, parts, key):
    """A copy of a snapshot whose ``table`` arrives as ``parts`` files."""
    folder = tempfile.mkdtemp(prefix="run-stream-")
    for t in TABLES + ["submissions", "payment_requests", "recovery_payments"]:
        if t != table:
            shutil.copy(os.path.join(source, f"{t}.parquet"), os.path.join(folder, f"{t}.parquet"))
    rows = pq.read_table(os.path.join(source, f"{table}.parquet"))
    rows = rows.sort_by(key)
    step = max(1, -(-rows.num_rows // parts))
    for i in range(parts):
        path = os.path.join(folder, f"{table}-{i:03d}.parquet")
        pq.write_table(rows.slice(i * step, step), path)
        _arrived(path, i)
    return folder


def _arrived(path, order):
    """Stamp a file's arrival time: the stream reads files in that order."""
    stamp = 1_700_000_000 + 60 * order
    os.utime(path, (stamp, stamp))


@pytest.fixture(scope="module")
def sf01():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_event_totals_stream_equals_batch(spark, sf01):
    folder = _split_snapshot(sf01, "receivable_events", 3, [("acrh_amt", "ascending")])
    got = rows_of_spark(qj.stream_receivable_event_totals(spark, folder))
    want = rows_of_spark(event_totals(snapshot(spark, sf01).receivable_events))
    assert same_rows(got, want), diff(got, want)


def test_recovery_stream_equals_batch(spark, sf01):
    # Files arrive by payment id, so rows come out of paid_at order.
    folder = _split_snapshot(sf01, "recovery_payments", 4, [("payment_id", "ascending")])
    got = rows_of_spark(qj.stream_recovery_payments(spark, folder))
    run = qm._recoveries(spark, sf01)
    want = rows_of_spark(run.outcomes.select("payment_id", "error_code", "acpr_ref_id",
                                             "remaining_net_amt"))
    assert same_rows(got, want), diff(got, want)


def test_claim_intake_stream_equals_batch(spark, sf01):
    folder = _split_snapshot(sf01, "submissions", 3, [("submission_id", "ascending")])
    got = rows_of_spark(qj.stream_claim_intake(spark, folder))
    want = rows_of_spark(qi.adjudicate_submissions(spark, sf01))
    assert same_rows(got, want), diff(got, want)


def test_recovery_stream_restarts_without_losing_or_repeating(spark, sf01):
    from payerflow.plans.jobs import Workspace
    from payerflow.plans.store import TableStore
    from payerflow.sources.tables import Snapshot
    from payerflow.streaming import recovery_stream
    from payerflow.streaming.sources import stream_table

    full = _split_snapshot(sf01, "recovery_payments", 4, [("payment_id", "ascending")])
    live = tempfile.mkdtemp(prefix="run-live-")
    parts = sorted(f for f in os.listdir(full) if f.startswith("recovery_payments-"))
    for i, f in enumerate(parts[:2]):
        shutil.copy(os.path.join(full, f), os.path.join(live, f))
        _arrived(os.path.join(live, f), i)
    ws = Workspace(TableStore(spark, tempfile.mkdtemp(prefix="run-store-")), Snapshot(spark, full))
    checkpoint = os.path.join(ws.store.root, "_stream")
    recovery_stream.start_recovery_stream(
        ws, stream_table(spark, live, "recovery_payments"), checkpoint).awaitTermination()
    for i, f in enumerate(parts[2:], start=2):
        shutil.copy(os.path.join(full, f), os.path.join(live, f))
        _arrived(os.path.join(live, f), i)
    recovery_stream.start_recovery_stream(
        ws, stream_table(spark, live, "recovery_payments"), checkpoint).awaitTermination()
    recovery_stream.flush(ws)
    got = rows_of_spark(recovery_stream.stream_outcomes(ws))
    want = rows_of_spark(qm._recoveries(spark, sf01).outcomes.select(
        "payment_id", "error_code", "acpr_ref_id", "remaining_net_amt"))
    assert same_rows(got, want), diff(got, want)


@pytest.mark.parametrize("name", ["stream_receivable_event_totals", "stream_claim_intake"])
def test_stream_matches_sql(spark, sf01, name):
    from .oracle import duck, rows_of_sql
    got = rows_of_spark(getattr(qj, name)(spark, sf01))
    want = rows_of_sql(duck(sf01), getattr(qj, f"{name.upper()}_SQL"))
    assert same_rows(got, want), diff(got, want)


def test_a_table_kept_as_a_folder_of_parts_is_read(spark):
    from payerflow.streaming.sources import stream_table
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    folder = tempfile.mkdtemp(prefix="run-stream-")
    events = spark.read.parquet(os.path.join(source, "receivable_events.parquet"))
    events.repartition(3).write.parquet(os.path.join(folder, "receivable_events.parquet"))
    query = (stream_table(spark, folder, "receivable_events").writeStream.format("memory").queryName("parts")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    assert spark.table("parts").count() == events.count()
