"""Shared plumbing of the packaged queries: snapshot access and run folders."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from payerflow.config import SNAPSHOT_AS_OF
from payerflow.operators.members import build_member_master, member_match_rows
from payerflow.plans.adjudication import Adjudication, adjudicate
from payerflow.plans.jobs import Workspace
from payerflow.plans.session import run_folder
from payerflow.plans.store import TableStore
from payerflow.sources.tables import Snapshot

AS_OF = SNAPSHOT_AS_OF


def snapshot(spark: SparkSession, snapshot_dir: str) -> Snapshot:
    return Snapshot(spark, snapshot_dir)


def adjudication(spark: SparkSession, snapshot_dir: str, as_of=AS_OF) -> Adjudication:
    """Adjudication plan of the snapshot's submissions."""
    snap = snapshot(spark, snapshot_dir)
    return adjudicate(snap.submissions, member_match_rows(snap.person_raw), snap.providers,
                      snap.claims, as_of,
                      member_numbers=lambda: build_member_master(snap.person_raw))


def workspace(spark: SparkSession, snapshot_dir: str, job: str, state_dir: str | None = None) -> Workspace:
    """The tables in ``state_dir``, or those of a new run, over the snapshot's."""
    return Workspace(TableStore(spark, state_dir or run_folder(spark, job)), snapshot(spark, snapshot_dir))


def step_query(step, *columns: str):
    """A query that runs one step of :mod:`payerflow.plans.steps` over a snapshot folder.

    ``state_dir`` is the folder of a lasting table store: the step goes on from
    its tables and commits to them.  Without it every call starts anew from
    the snapshot.  ``as_of`` is the business date.  ``columns``, if any, are
    those of the step's rows that the query returns.
    """
    def run(spark: SparkSession, snapshot_dir: str, state_dir: str | None = None, as_of: datetime = AS_OF) -> DataFrame:
        rows = step(workspace(spark, snapshot_dir, step.__name__, state_dir), as_of)
        return rows.select(*columns) if columns else rows
    run.__name__ = run.__qualname__ = step.__name__
    run.__doc__ = step.__doc__
    return run
