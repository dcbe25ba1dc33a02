"""Small-balance write-off of closed collection cases.

A closed balance is an active receivable with a positive balance and a
payee whose collection case is closed.  Every closed balance of a payee
whose closed total is under the limit is written off.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payerflow.config import WRITE_OFF_LIMIT
from payerflow.functions.columns import money, ts_lit
from payerflow.sources.schemas import MONEY

RK = ["acpr_ref_id", "acpr_type", "acpr_sub_type"]


def closed_balances(receivables: DataFrame, collections: DataFrame) -> DataFrame:
    """Active positive balances of known payees whose case is closed."""
    closed = collections.where(F.col("status") == "CLOSE").select(*RK).distinct()
    return (receivables.where((F.col("acpr_sts") == "A") & (F.col("acpr_net_amt") > 0)
                              & F.col("acpr_payee_id").isNotNull())
            .join(closed, RK, "left_semi"))


def provider_closed_balances(receivables: DataFrame, collections: DataFrame) -> DataFrame:
    """Per payee: total and number of closed balances."""
    return (closed_balances(receivables, collections)
            .groupBy(F.col("acpr_payee_id").alias("prpr_id"))
            .agg(F.sum("acpr_net_amt").cast(MONEY).alias("provider_net_amt"),
                 F.count(F.lit(1)).alias("receivables")))


def select_writeoffs(receivables: DataFrame, collections: DataFrame,
                     limit: int = WRITE_OFF_LIMIT) -> DataFrame:
    """Every closed balance of a payee whose closed total is under ``limit``.

    The per-payee total is a partial aggregate joined back by payee, so a
    payee holding many balances is summed map-side before the shuffle.
    """
    balances = closed_balances(receivables, collections)
    totals = provider_closed_balances(receivables, collections).where(
        F.col("provider_net_amt") < limit)
    return (balances.join(totals.withColumnRenamed("prpr_id", "acpr_payee_id"), "acpr_payee_id")
            .select(*RK, F.col("acpr_payee_id").alias("prpr_id"), "acpr_net_amt",
                    "provider_net_amt", "acpr_orig_amt", "acpr_recov_amt", "acpr_woff_amt"))


@dataclass
class WriteOffRun:
    """Lazy results of one write-off run."""

    selected: DataFrame
    as_of: datetime

    def written_off(self) -> DataFrame:
        """Selected receivables after the write-off."""
        return self.selected.select(
            *RK, "acpr_orig_amt", "acpr_recov_amt",
            money(F.coalesce("acpr_woff_amt", F.lit(0)) + F.col("acpr_net_amt")).alias("acpr_woff_amt"),
            F.lit(0).cast(MONEY).alias("acpr_net_amt"), F.lit("I").alias("acpr_sts"))

    def next_receivables(self, receivables: DataFrame) -> DataFrame:
        w = self.written_off().select(*RK, F.col("acpr_woff_amt").alias("_woff"),
                                      F.lit(True).alias("_hit"))
        return (receivables.join(w, RK, "left")
                .withColumn("acpr_woff_amt", F.when(F.col("_hit"), F.col("_woff"))
                            .otherwise(F.col("acpr_woff_amt")))
                .withColumn("acpr_net_amt", F.when(F.col("_hit"), F.lit(0).cast(MONEY))
                            .otherwise(F.col("acpr_net_amt")))
                .withColumn("acpr_sts", F.when(F.col("_hit"), F.lit("I"))
                            .otherwise(F.col("acpr_sts")))
                .select(*receivables.columns))

    def history(self) -> DataFrame:
        """One W/SWOF event per written-off receivable."""
        return self.selected.select(
            *RK, ts_lit(self.as_of).alias("acrh_create_dt"), F.lit("W").alias("acrh_event_type"),
            F.col("acpr_net_amt").alias("acrh_amt"), F.lit("SWOF").alias("acrh_mctr_rsn"))

    def closed_cases(self) -> DataFrame:
        """The written-off cases: still CLOSE, balance 0."""
        return self.selected.select(*RK, F.lit("CLOSE").alias("status"),
                                    F.lit(0).cast(MONEY).alias("acpr_net_amt"),
                                    ts_lit(self.as_of).alias("updt_dtm"))

    def next_collections(self, collections: DataFrame) -> DataFrame:
        c = self.closed_cases().select(*RK, F.lit(True).alias("_hit"))
        return (collections.join(c, RK, "left")
                .withColumn("acpr_net_amt", F.when(F.col("_hit"), F.lit(0).cast(MONEY))
                            .otherwise(F.col("acpr_net_amt")))
                .withColumn("updt_dtm", F.when(F.col("_hit"), ts_lit(self.as_of))
                            .otherwise(F.col("updt_dtm")))
                .select(*collections.columns))

    def case_events(self, earlier: DataFrame | None = None) -> DataFrame:
        """One WRITE-OFF event per written-off case, after the case's ``earlier`` events of that time."""
        events = self.selected.select(*RK, F.lit("WRITE-OFF").alias("status"),
                                      ts_lit(self.as_of).alias("updt_dtm"))
        if earlier is None:
            return events.withColumn("event_seq", F.lit(1))
        last = (earlier.where(F.col("updt_dtm") == ts_lit(self.as_of)).groupBy(*RK)
                .agg(F.max("event_seq").alias("last_seq")))
        return (events.join(last, RK, "left")
                .select(*events.columns, (F.coalesce("last_seq", F.lit(0)) + 1).alias("event_seq")))

    def summary(self) -> DataFrame:
        """Write-off report, by provider then receivable."""
        return (self.selected.select(
                    "prpr_id", *RK, "acpr_orig_amt", "acpr_recov_amt",
                    F.col("acpr_woff_amt").alias("current_woff_amt"),
                    F.col("acpr_net_amt").alias("write_off_amt"), "provider_net_amt",
                    F.lit("WRITE-OFF COMPLETED").alias("write_off_status"))
                .orderBy("prpr_id", "acpr_ref_id"))


def plan_write_off(receivables: DataFrame, collections: DataFrame, as_of: datetime,
                   limit: int = WRITE_OFF_LIMIT) -> WriteOffRun:
    return WriteOffRun(select_writeoffs(receivables, collections, limit), as_of)
