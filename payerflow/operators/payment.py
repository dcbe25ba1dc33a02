"""Payment of core claims.

A payment request names a claim and a deduction percentage per line.  The
first request for a claim still in status 01 is accepted; its lines are
priced, the claim's payable amount and status are set, and a provider
receivable with its claim link is opened for whatever was disallowed.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payerflow.config import (PAYMENT_REFUSED_TEXT, RECEIVABLE_DENIED, RECEIVABLE_PREFIX,
                              RECEIVABLE_REDUCED, STATUS_CORE, STATUS_PAID, STATUS_ZERO_PAID,
                              UNKNOWN_CLAIM_TEXT)
from payerflow.functions.columns import money, money_sum0, ts_lit
from payerflow.sources.schemas import MONEY


def screen_payment_requests(requests: DataFrame, claims: DataFrame) -> DataFrame:
    """Accept the first request of each claim still in status 01.

    ``claim_found`` tells whether the claim exists; an unknown claim is
    refused with its own text and changes nothing.
    """
    first = requests.groupBy("clcl_id").agg(F.min("request_id").alias("_first"))
    status = claims.select("clcl_id", F.col("clcl_cur_sts").alias("_sts"))
    found = F.col("_found")
    accepted = found & (F.col("_sts") == STATUS_CORE) & (F.col("request_id") == F.col("_first"))
    return (requests.join(first, "clcl_id", "left")
            .join(status.withColumn("_found", F.lit(True)), "clcl_id", "left")
            .select("request_id", "clcl_id", "excd_id", "deductions",
                    F.coalesce(found, F.lit(False)).alias("claim_found"),
                    F.coalesce(accepted, F.lit(False)).alias("accepted"))
            .withColumn("refusal",
                        F.when(F.col("accepted"), F.lit(None).cast("string"))
                        .when(F.col("claim_found"), F.lit(PAYMENT_REFUSED_TEXT))
                        .otherwise(F.lit(UNKNOWN_CLAIM_TEXT))))


def price_lines(claim_lines: DataFrame, accepted: DataFrame) -> DataFrame:
    """Price every line of the accepted claims.

    A listed line takes the percentage of the last deduction naming it:
    disallowed = charge x pct / 100 rounded half away from zero to four
    decimals, allowed = charge - disallowed (both NULL when charge or pct
    is NULL), stamped with the request's explanation code.  Unlisted lines
    keep their stored amounts and code.  ``listed`` marks priced lines.
    """
    return _priced(claim_lines.join(_deductions(accepted), "clcl_id"), claim_lines.columns)


def _deductions(accepted: DataFrame) -> DataFrame:
    """One row per accepted claim: the percentage and code of each line that its request lists."""
    listed = (accepted.select("clcl_id", "excd_id", F.posexplode("deductions").alias("_pos", "_d"))
              .where(F.col("_d.cdml_seq").isNotNull())
              .groupBy("clcl_id", F.col("_d.cdml_seq").cast("int").alias("_seq"))
              .agg(F.struct(F.max_by("_d.deduction_pcntg", "_pos").alias("pcntg"), F.first("excd_id").alias("excd")).alias("_d"))
              .groupBy("clcl_id").agg(F.map_from_entries(F.collect_list(F.struct("_seq", "_d"))).alias("_listed")))
    return accepted.select("clcl_id").where("clcl_id IS NOT NULL").distinct().join(listed, "clcl_id", "left")


def _priced(lines: DataFrame, columns: list[str]) -> DataFrame:
    """Price lines that carry their claim's ``_listed`` deductions, if any."""
    lines = lines.withColumn("_line", F.col("_listed")[F.col("cdml_seq").cast("int")]).withColumn(
        "deduction_pcntg", F.col("_line.pcntg"))
    disallow = money(F.round(F.col("cdml_chg_amt") * F.col("deduction_pcntg")
                             * F.lit(Decimal("0.01")), 4))
    is_listed = F.col("_line").isNotNull()
    return lines.select(
        *[c for c in columns if c not in ("cdml_allow", "cdml_disallow", "cdml_disallow_excd")],
        "deduction_pcntg",
        F.when(is_listed, money(F.col("cdml_chg_amt") - disallow)).otherwise(F.col("cdml_allow")).alias("cdml_allow"),
        F.when(is_listed, disallow).otherwise(F.col("cdml_disallow")).alias("cdml_disallow"),
        F.when(is_listed, F.col("_line.excd")).otherwise(F.col("cdml_disallow_excd")).alias("cdml_disallow_excd"),
        is_listed.alias("listed"))


def compute_payable(claims: DataFrame, priced: DataFrame, accepted: DataFrame) -> DataFrame:
    """Totals and payable amount of every accepted claim.

    payable = total allowed when it equals the header charge, else header
    charge - total disallowed.  The header total is used even where it
    differs from the lines.
    """
    sums = priced.groupBy("clcl_id").agg(
        money_sum0("cdml_allow").alias("tot_allow"),
        money_sum0("cdml_disallow").alias("tot_disallow"),
        F.count(F.lit(1)).alias("lines_updated"))
    acc = accepted.select("clcl_id", "request_id", "excd_id")
    head = claims.select("clcl_id", "clcl_sub_type", "prpr_id",
                         F.coalesce("clcl_tot_chg", F.lit(0)).cast(MONEY).alias("tot_chg"))
    t = (acc.join(head, "clcl_id").join(sums, "clcl_id", "left")
         .withColumn("tot_allow", F.coalesce("tot_allow", F.lit(0)).cast(MONEY))
         .withColumn("tot_disallow", F.coalesce("tot_disallow", F.lit(0)).cast(MONEY))
         .withColumn("lines_updated", F.coalesce("lines_updated", F.lit(0)).cast("bigint")))
    return t.withColumn(
        "clcl_tot_payable",
        F.when(F.col("tot_chg") == F.col("tot_allow"), F.col("tot_allow"))
        .otherwise(money(F.col("tot_chg") - F.col("tot_disallow"))))


def payment_status(totals: DataFrame) -> DataFrame:
    """91 when everything was disallowed (zero charge included), else 02."""
    return totals.withColumn(
        "new_status", F.when(F.col("tot_disallow") == F.col("tot_chg"), F.lit(STATUS_ZERO_PAID))
        .otherwise(F.lit(STATUS_PAID)))


def create_receivables(totals: DataFrame, as_of: datetime) -> DataFrame:
    """A receivable for each accepted claim whose allowed total differs from its charge."""
    return (totals.where(F.col("tot_chg") != F.col("tot_allow"))
            .select("clcl_id",
                    F.concat(F.lit(RECEIVABLE_PREFIX),
                             F.substring(F.col("clcl_id"), -7, 7)).alias("acpr_ref_id"),
                    F.when(F.col("tot_disallow") == F.col("tot_chg"), F.lit(RECEIVABLE_DENIED))
                    .otherwise(F.lit(RECEIVABLE_REDUCED)).alias("acpr_type"),
                    F.col("clcl_sub_type").alias("acpr_sub_type"),
                    ts_lit(as_of).alias("acpr_create_dt"),
                    F.col("prpr_id").alias("acpr_payee_id"),
                    F.lit("A").alias("acpr_sts"),
                    F.col("tot_disallow").alias("acpr_orig_amt"),
                    F.col("tot_disallow").alias("acpr_net_amt"),
                    F.lit(0).cast(MONEY).alias("acpr_recov_amt"),
                    F.lit(0).cast(MONEY).alias("acpr_woff_amt"),
                    "excd_id"))


def link_claims_to_receivables(totals: DataFrame, as_of: datetime) -> DataFrame:
    """Claim links of the new receivables; the amount is the claim's payable."""
    return (totals.where(F.col("tot_chg") != F.col("tot_allow"))
            .select("clcl_id", "prpr_id", F.col("clcl_tot_payable").alias("clov_amt"),
                    F.concat(F.lit(RECEIVABLE_PREFIX),
                             F.substring(F.col("clcl_id"), -7, 7)).alias("acpr_ref_id"),
                    ts_lit(as_of).alias("clov_create_dt")))


@dataclass
class PaymentRun:
    """Lazy results of one payment run."""

    screened: DataFrame
    priced: DataFrame
    totals: DataFrame
    receivables: DataFrame
    links: DataFrame
    as_of: datetime

    def outcomes(self) -> DataFrame:
        """One row per request: accepted or not, and what it did."""
        t = self.totals.select("request_id", "new_status", "clcl_tot_payable", "tot_chg",
                               "tot_disallow")
        r = self.receivables.select("clcl_id", "acpr_type", "acpr_orig_amt")
        return (self.screened.join(t, "request_id", "left")
                .join(r, "clcl_id", "left")
                .select("request_id", "clcl_id", "accepted", "refusal",
                        F.when(F.col("accepted"), F.col("new_status")).alias("new_status"),
                        F.when(F.col("accepted"), F.col("clcl_tot_payable")).alias("clcl_tot_payable"),
                        F.when(F.col("accepted"), F.col("acpr_type")).alias("acpr_type"),
                        F.when(F.col("accepted"), F.col("acpr_orig_amt")).alias("acpr_orig_amt"),
                        "tot_chg", "tot_disallow"))

    def next_claims(self, claims: DataFrame) -> DataFrame:
        """Claims with payable amount and status set on the paid ones."""
        t = self.totals.select("clcl_id", F.col("clcl_tot_payable").alias("_pay"),
                               F.col("new_status").alias("_sts"))
        return (claims.join(t, "clcl_id", "left")
                .withColumn("clcl_tot_payable", F.when(F.col("_sts").isNotNull(), F.col("_pay"))
                            .otherwise(F.col("clcl_tot_payable")))
                .withColumn("clcl_cur_sts", F.coalesce("_sts", "clcl_cur_sts"))
                .select(*claims.columns))

    def next_claim_lines(self, claim_lines: DataFrame) -> DataFrame:
        """Claim lines with prices and the claim's new status on paid claims.

        All lines are read once, each beside what its claim's request changes.
        """
        changes = self.totals.select("clcl_id", "new_status").join(_deductions(self.screened.where("accepted")), "clcl_id")
        lines = claim_lines.join(changes, "clcl_id", "left").withColumn("cdml_cur_sts", F.coalesce("new_status", "cdml_cur_sts"))
        return _priced(lines, claim_lines.columns).select(*claim_lines.columns)


def run_payments(requests: DataFrame, claims: DataFrame, claim_lines: DataFrame,
                 as_of: datetime) -> PaymentRun:
    """Plan a payment run over a table of requests."""
    screened = screen_payment_requests(requests, claims)
    accepted = screened.where("accepted")
    priced = price_lines(claim_lines, accepted)
    totals = payment_status(compute_payable(claims, priced, accepted))
    return PaymentRun(screened, priced, totals, create_receivables(totals, as_of),
                      link_claims_to_receivables(totals, as_of), as_of)


def outcome_summary(outcomes: DataFrame) -> DataFrame:
    """Accepted claims by (new status, receivable type) with charge, payable, disallowed."""
    return (outcomes.where("accepted").groupBy("new_status", "acpr_type")
            .agg(F.count(F.lit(1)).alias("claims"),
                 F.sum("tot_chg").cast(MONEY).alias("total_charge"),
                 F.sum("clcl_tot_payable").cast(MONEY).alias("total_payable"),
                 F.sum("tot_disallow").cast(MONEY).alias("total_disallowed")))
