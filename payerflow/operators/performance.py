"""Trends and performance figures for the claims and collections desks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payerflow.config import REJECT_TEXT
from payerflow.sources.schemas import MONEY

RK = ["acpr_ref_id", "acpr_type", "acpr_sub_type"]


def claim_rejection_trends(decisions: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Rejected claims per day of arrival and reason, with their share of the day's submissions.

    Every day with a submission has a row for each reason, also where nothing
    was rejected for it.  Submissions without an arrival form a group without
    a date.
    """
    days = decisions.select("submission_id", "final_status").join(arrivals, "submission_id", "left").groupBy(
        F.to_date("received_at").alias("submission_day")).agg(
        F.count("*").alias("submissions"),
        F.array(*[F.struct(F.lit(text).alias("rjct_reas"), F.count_if(F.col("final_status") == status).alias("rejects"))
                  for status, text in REJECT_TEXT.items()]).alias("reasons"))
    return days.select("submission_day", "submissions", F.inline("reasons")).select(
        "submission_day", "rjct_reas", "rejects", "submissions", (F.col("rejects") / F.col("submissions")).alias("share"))


def repeat_reject_providers(decisions: DataFrame, arrivals: DataFrame, submissions: DataFrame) -> DataFrame:
    """Billing providers with submissions rejected for one reason on several days.

    A provider is the NPI as submitted, so those missing from the master
    count too.  A submission counts once under each NPI that it names, and not
    at all without an arrival.
    """
    billing = F.filter("providers", lambda p: p["clpr_type"] == "85")
    named = (submissions.select("submission_id", F.explode(billing).alias("p"))
             .select("submission_id", F.upper(F.rtrim("p.clpr_npi")).alias("npi")).where("npi <> ''").distinct())
    reason = F.coalesce(*[F.when(F.col("final_status") == status, text) for status, text in REJECT_TEXT.items()])
    days = (decisions.select("submission_id", reason.alias("rjct_reas"))
            .join(arrivals.where("received_at IS NOT NULL"), "submission_id").join(named, "submission_id")
            .groupBy("npi", "rjct_reas", F.to_date("received_at").alias("day")).agg(F.count("*").alias("n")))
    reasons = days.groupBy("npi", "rjct_reas").agg(
        F.count("*").alias("reject_days"), F.min("day").alias("first_day"), F.max("day").alias("last_day"),
        F.sum("n").alias("rejects"))
    return reasons.withColumn("submissions", F.sum("rejects").over(Window.partitionBy("npi"))).where(
        "rjct_reas IS NOT NULL AND reject_days > 1")


def provider_collection_performance(history: DataFrame, receivables: DataFrame, events: DataFrame) -> DataFrame:
    """Per provider: collection cases, letters, cases closed, days to close and money recovered.

    A case opens at its earliest logged event and closes at its earliest CLOSE
    or STOP LETTERS.  Only repayments after the opening count as recovered.
    """
    ended = F.col("status").isin("CLOSE", "STOP LETTERS")
    logged = history.groupBy(*RK).agg(
        F.min("updt_dtm").alias("opened"), F.min(F.when(ended, F.col("updt_dtm"))).alias("ended"),
        F.count_if(F.col("status").isin("INITIAL LETTER", "FOLLOW UP LETTER")).alias("letters"))
    cases = receivables.where("acpr_payee_id IS NOT NULL").select(*RK, "acpr_payee_id").join(logged, RK)
    repaid = (events.where("acrh_event_type = 'R' AND acrh_mctr_rsn = 'RECOVERY'")
              .select(*RK, "acrh_create_dt", "acrh_amt").join(cases.select(*RK, "opened"), RK)
              .where("acrh_create_dt > opened").groupBy(*RK).agg(F.sum("acrh_amt").alias("repaid")))
    return (cases.join(repaid, RK, "left").groupBy(F.col("acpr_payee_id").alias("prpr_id"))
            .agg(F.count("*").alias("cases"), F.sum("letters").alias("letters"), F.count("ended").alias("closed"),
                 F.avg(F.datediff(F.to_date("ended"), F.to_date("opened"))).alias("avg_days_to_close"),
                 F.coalesce(F.sum("repaid"), F.lit(0)).cast(MONEY).alias("recovered_amt")))
