"""Month-end accounts: provider debt month by month, and the reserve for claims still to come."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payerflow.sources.schemas import MONEY

RK = ["acpr_ref_id", "acpr_type", "acpr_sub_type"]
MOVEMENTS = ["new_debt", "recovered", "written_off"]


def provider_account_rollforward(receivables: DataFrame, receivable_events: DataFrame) -> DataFrame:
    """What each provider owed at the start and end of every month, and what changed it.

    New debt counts in the month a receivable was created, repayments and
    write-offs in the month of their event.  Months without any between a
    provider's first and last are filled in.  Movements without a provider or
    date are left out; NULL amounts count as 0.
    """
    def movement(rows: DataFrame, when: str, **amounts: Column) -> DataFrame:
        values = [F.coalesce(amounts.get(m, F.lit(None)), F.lit(0)).cast(MONEY).alias(m) for m in MOVEMENTS]
        return rows.where(F.col("acpr_payee_id").isNotNull() & F.col(when).isNotNull()).select(
            F.col("acpr_payee_id").alias("prpr_id"), F.trunc(F.col(when).cast("date"), "month").alias("account_month"), *values)

    def of(kind, reason):
        return F.when((F.col("acrh_event_type") == kind) & (F.col("acrh_mctr_rsn") == reason), F.col("acrh_amt"))

    counted = receivable_events.where("(acrh_event_type, acrh_mctr_rsn) IN (('R', 'RECOVERY'), ('W', 'SWOF'))")
    events = counted.join(receivables.select(*RK, "acpr_payee_id"), RK)
    monthly = (movement(receivables, "acpr_create_dt", new_debt=F.col("acpr_orig_amt"))
               .unionByName(movement(events, "acrh_create_dt", recovered=of("R", "RECOVERY"), written_off=of("W", "SWOF")))
               .groupBy("prpr_id", "account_month").agg(*[F.sum(m).alias(m) for m in MOVEMENTS]))
    months = monthly.groupBy("prpr_id").agg(F.min("account_month").alias("first"), F.max("account_month").alias("last")).select(
        "prpr_id", F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 MONTH"))).alias("account_month"))
    filled = months.join(monthly, ["prpr_id", "account_month"], "left").na.fill(0, MOVEMENTS)
    change = F.col("new_debt") - F.col("recovered") - F.col("written_off")
    closing = F.sum(change).over(Window.partitionBy("prpr_id").orderBy("account_month"))
    return filled.withColumn("closing", closing).select(
        "prpr_id", "account_month", (F.col("closing") - change).cast(MONEY).alias("opening"),
        *[F.col(m).cast(MONEY).alias(m) for m in MOVEMENTS], F.col("closing").cast(MONEY).alias("closing"))


def unreported_claims_estimate(claims: DataFrame, month: date) -> DataFrame:
    """Charges for care given up to the end of ``month`` whose claims have not come in yet.

    A run-off triangle: how much the charges reported so many months after the
    service month have grown by one month later, over all months old enough to
    tell, is how much those of younger months will grow too.  After the one
    pass over the claims all tables have a row per service month and age.
    """
    def number(day: str) -> Column:
        return F.year(day) * 12 + F.month(day)

    this_month = month.year * 12 + month.month
    reported = (claims.select(number("clcl_low_svc_dt").alias("served"), number("clcl_input_dt").alias("came"), "clcl_tot_chg")
                .where((F.col("served") <= this_month) & (F.col("came") <= this_month))
                .groupBy("served", F.greatest(F.col("came") - F.col("served"), F.lit(0)).alias("lag"))
                .agg(F.coalesce(F.sum("clcl_tot_chg"), F.lit(0)).alias("charge")))
    ages = reported.select("served", (F.lit(this_month) - F.col("served")).alias("age")).distinct()
    so_far = F.sum(F.coalesce("charge", F.lit(0))).over(Window.partitionBy("served").orderBy("lag"))
    triangle = (ages.withColumn("lag", F.explode(F.sequence(F.lit(0), "age"))).join(reported, ["served", "lag"], "left")
                .withColumn("charge", so_far))
    later = triangle.where("lag > 0").groupBy((F.col("lag") - 1).alias("lag")).agg(F.sum("charge").alias("later"))
    growth = (triangle.where("age > lag").groupBy("lag").agg(F.sum("charge").alias("now")).join(later, "lag")
              .select("lag", F.when(F.col("now") == 0, 1.0).otherwise(
                  F.col("later").cast("double") / F.col("now").cast("double")).alias("growth")))
    # One row per month of age, so this window is over a short table.
    to_come = growth.select(F.col("lag").alias("age"), F.product("growth").over(Window.orderBy(F.desc("lag"))).alias("factor"))
    factor = F.coalesce("factor", F.lit(1.0))
    charge = F.col("charge").cast("double")
    return triangle.where("lag = age").join(to_come, "age", "left").select(
        F.make_date(F.expr("(served - 1) div 12").cast("int"), (F.col("served") - 1) % 12 + 1, F.lit(1)).alias("service_month"),
        F.col("charge").cast(MONEY).alias("reported_charge"), factor.alias("factor"), (charge * factor).alias("estimated_charge"),
        (charge * factor - charge).alias("unreported_charge"))
