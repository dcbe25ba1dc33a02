"""Packaged month-end accounts and the claim records for other systems."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from payerflow.operators import accounts
from payerflow.plans import steps
from payerflow.queries.common import AS_OF, snapshot, step_query


def provider_account_rollforward(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Every provider's debt month by month."""
    snap = snapshot(spark, snapshot_dir)
    return accounts.provider_account_rollforward(snap.receivables, snap.receivable_events)


def unreported_claims_estimate(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """The reserve for claims still to come, at the end of the month before the business date."""
    return accounts.unreported_claims_estimate(snapshot(spark, snapshot_dir).claims, (AS_OF.replace(day=1) - timedelta(days=1)).date())


publish_claim_documents = step_query(steps.publish_claim_documents)
