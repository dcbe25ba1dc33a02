"""Running per-receivable totals of the receivable history, as a stream.

A stateful streaming aggregation keeps, per receivable key, the recovered
and written-off sums, the number of holds and the latest event time.  The
state lives in the query's checkpoint, so a restart continues the counts
without double counting; each micro-batch publishes the complete totals as
a new table version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from payerflow.operators.reports import event_totals
from payerflow.plans.store import TableStore


def start_event_totals(events: DataFrame, store: TableStore, checkpoint: str,
                       available_now: bool = True):
    """Start the totals stream over a streaming DataFrame of receivable events."""
    totals = event_totals(events)

    def publish(batch: DataFrame, batch_id: int) -> None:
        if f"event_totals-{batch_id}" in store.jobs_done():
            return
        store.commit(f"event_totals-{batch_id}", replace={"receivable_event_totals": batch})

    writer = (totals.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def event_totals_table(store: TableStore) -> DataFrame:
    return store.read("receivable_event_totals").select(
        "acpr_ref_id", "acpr_type", "acpr_sub_type", "recovered", "written_off", "holds",
        "last_event_dt")
