"""Adjudication of a batch of submitted claims, from intake to core.

All checks are evaluated in one lazy plan keyed by submission: array
columns give the line roll-up, the service-date and the tax-id checks
inside each row, and only the member and provider matches need a join.  The
first failing check fixes the claim's final status:

    11 member, 12 provider, 13 service dates, 14 tax id,
    15 missing member/provider/span or low > high, else 01 (promoted).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payerflow.config import (BACKFILL_REJECT_TEXT, REJECT_TEXT, STATUS_CORE,
                              STATUS_DATES_FAILED, STATUS_ERRORED, STATUS_MEMBER_FAILED,
                              STATUS_PROVIDER_FAILED, STATUS_SUBMITTED, STATUS_TAX_FAILED)
from payerflow.functions.columns import array_size, ts_lit
from payerflow.operators import intake, validation
from payerflow.sources.schemas import MONEY


def _text_for(status, texts: dict[str, str]):
    expr = None
    for code, text in texts.items():
        expr = (F.when(status == code, F.lit(text)) if expr is None
                else expr.when(status == code, F.lit(text)))
    return expr


@dataclass
class Adjudication:
    """Lazy results of one adjudication run.

    ``decisions`` has one row per submission with every check's result and
    the final status; the other frames are the rows each table receives.
    """

    decisions: DataFrame
    as_of: datetime
    member_numbers: Callable[[], DataFrame] | None = None

    def staged_headers(self) -> DataFrame:
        return self.decisions.select(
            "submission_id", "clcl_id", "clcl_sub_type", "clcl_ntwk_ind", "clcl_pa_acct_no",
            "clcl_cur_sts", "clcl_input_dt")

    def staged_lines(self) -> DataFrame:
        """Staged lines carrying the final status and chosen provider of their claim."""
        lines = intake.stage_claim_lines(
            self.decisions.select("submission_id", "clcl_id", "clcl_sub_type", "clcl_ntwk_ind",
                                  "lines"), self.as_of)
        return lines.join(self.decisions.select("submission_id", "final_status",
                                                F.col("prpr_id").alias("line_prpr_id")),
                          "submission_id")

    def rejects(self) -> DataFrame:
        """One reject row per claim failing the member, provider, date or tax-id check."""
        failed = self.decisions.where(F.col("final_status").isin(
            STATUS_MEMBER_FAILED, STATUS_PROVIDER_FAILED, STATUS_DATES_FAILED, STATUS_TAX_FAILED))
        return failed.select(
            "submission_id", "clcl_id", "meme_ck", "clcl_sub_type", "clcl_tot_chg", "prpr_id",
            "clcl_pa_acct_no", _text_for(F.col("final_status"), REJECT_TEXT).alias("rjct_reas"),
            ts_lit(self.as_of).alias("updt_dtm"))

    def check_rejects(self, existing: DataFrame | None = None) -> DataFrame:
        """Reject rows written by the provider, date and tax-id checks.

        The member check writes none of its own.  A claim and reason already
        in ``existing`` is not written again.
        """
        rows = self.rejects().where(F.col("rjct_reas") != REJECT_TEXT[STATUS_MEMBER_FAILED])
        if existing is not None:
            rows = rows.join(existing.select("clcl_id", "rjct_reas"), ["clcl_id", "rjct_reas"],
                             "left_anti")
        return rows

    def backfill_rejects(self, existing: DataFrame) -> DataFrame:
        """Reject rows, worded from the status, for failed claims with none yet."""
        failed = self.decisions.where(F.col("final_status").isin(
            STATUS_MEMBER_FAILED, STATUS_PROVIDER_FAILED, STATUS_DATES_FAILED, STATUS_TAX_FAILED))
        return (failed.join(existing.select("clcl_id").distinct(), "clcl_id", "left_anti")
                .select("submission_id", "clcl_id", "meme_ck", "clcl_sub_type", "clcl_tot_chg",
                        "prpr_id", "clcl_pa_acct_no",
                        _text_for(F.col("final_status"), BACKFILL_REJECT_TEXT).alias("rjct_reas"),
                        ts_lit(self.as_of).alias("updt_dtm")))

    def new_core_claims(self) -> DataFrame:
        """Headers promoted to core as 01, unless their id is already there.

        The matched master row's member number is looked up in the numbered
        master that ``member_numbers`` returns.
        """
        promoted = self.decisions.where((F.col("final_status") == STATUS_CORE) & ~F.col("in_core"))
        if self.member_numbers is not None:
            numbers = validation.matched_member_numbers(promoted, self.member_numbers())
            promoted = (promoted.join(numbers, "submission_id", "left")
                        .withColumn("meme_id", F.col("matched_meme_id").cast("int")))
        return (promoted
                .select("submission_id", "clcl_id", "meme_ck", "meme_id", "clcl_sub_type",
                        "clcl_tot_chg", F.lit(None).cast(MONEY).alias("clcl_tot_payable"),
                        "clcl_ntwk_ind", "prpr_id", F.lit(STATUS_CORE).alias("clcl_cur_sts"),
                        "clcl_low_svc_dt", "clcl_high_svc_dt", "clcl_pa_acct_no",
                        ts_lit(self.as_of).alias("clcl_input_dt")))

    def new_core_lines(self, claim_lines: DataFrame) -> DataFrame:
        """Lines of promoted claims whose (clcl_id, cdml_seq) is not yet in core."""
        lines = self.staged_lines().where(F.col("final_status") == STATUS_CORE)
        prefix = intake.claim_id_prefix(self.as_of)
        existing = claim_lines.where(F.col("clcl_id").startswith(prefix))
        lines = lines.join(existing.select("clcl_id", "cdml_seq"), ["clcl_id", "cdml_seq"],
                           "left_anti")
        return lines.select(
            "submission_id", "clcl_id", "cdml_seq", "cdml_sub_type", "cdml_chg_amt",
            "cdml_ntwk_ind", "cdml_from_dt", "cdml_to_dt",
            F.lit(None).cast(MONEY).alias("cdml_allow"), F.lit(None).cast(MONEY).alias("cdml_disallow"),
            F.lit(None).cast("string").alias("cdml_disallow_excd"), "diag_cd", "proc_cd",
            F.col("line_prpr_id").alias("prpr_id"), F.lit(STATUS_CORE).alias("cdml_cur_sts"),
            "cdml_input_dt")

    def remaining_staged(self) -> DataFrame:
        """Claims left in staging after the purge: those that errored with 15."""
        return (self.decisions.where(F.col("final_status") == STATUS_ERRORED)
                .select("submission_id", "clcl_id", F.lit(STATUS_ERRORED).alias("clcl_cur_sts"),
                        array_size("lines").cast("bigint").alias("lines"),
                        array_size("providers").cast("bigint").alias("provider_rows")))


def adjudicate(submissions: DataFrame, members: DataFrame, providers: DataFrame,
               claims: DataFrame, as_of: datetime, start_seq: int = 1,
               member_numbers: Callable[[], DataFrame] | None = None) -> Adjudication:
    """Build the adjudication plan of a submission batch, numbered already or not.

    ``members`` holds the member master's matching columns (the master
    itself, or :func:`payerflow.operators.members.member_match_rows`);
    ``member_numbers`` returns the numbered master (see
    :func:`payerflow.operators.members.build_member_master`) and is only
    called when promoted claims need their member number.  ``claims`` are the core claims used to avoid loading an id twice.
    """
    numbered = submissions if "clcl_id" in submissions.columns else intake.assign_claim_ids(submissions, as_of, start_seq)
    roll = intake.line_rollup_columns(F.col("lines"))
    dates = validation.service_date_columns(F.col("lines"))
    base = numbered.select(
        "*",
        *[c.alias(n) for n, c in roll.items()],
        F.when(array_size("lines") > 0, dates["failed"]).alias("dates_failed"),
        dates["months"].alias("months"), dates["has_null"].alias("has_null"))

    member = validation.match_members(submissions, members).select(
        "submission_id", "matched_rows", F.col("meme_ck").alias("m_meme_ck"))
    provider = validation.match_providers(submissions, providers).select(
        "submission_id", "n_billing", "n_servicing", F.col("prpr_id").alias("p_prpr_id"),
        "match_role", "chosen_npi", "chosen_mctn_id")
    # Every id of the batch starts with the business date's prefix, so only
    # core claims with that prefix can collide; the prefix filter reaches the
    # Parquet scan and the batch's ids are the (small) semi-join side.
    batch_ids = numbered.select("clcl_id")
    in_core = (claims.where(F.col("clcl_id").startswith(intake.claim_id_prefix(as_of)))
               .select("clcl_id").join(batch_ids, "clcl_id", "left_semi").distinct()
               .withColumn("in_core", F.lit(True)))

    joined = (base.join(member, "submission_id", "left")
              .join(provider, "submission_id", "left")
              .join(in_core, "clcl_id", "left"))
    tax = validation.tax_check_columns(F.col("providers"), F.col("chosen_npi"),
                                       F.col("chosen_mctn_id"))
    member_ok = F.col("m_meme_ck").isNotNull()
    provider_ok = F.col("p_prpr_id").isNotNull()
    dates_ok = ~F.coalesce(F.col("dates_failed"), F.lit(False))
    tax_failed = F.when(provider_ok, tax["failed"])
    span_bad = (F.col("clcl_low_svc_dt").isNull() | F.col("clcl_high_svc_dt").isNull()
                | (F.col("clcl_low_svc_dt") > F.col("clcl_high_svc_dt")))
    final = (F.when(~member_ok, F.lit(STATUS_MEMBER_FAILED))
             .when(~provider_ok, F.lit(STATUS_PROVIDER_FAILED))
             .when(~dates_ok, F.lit(STATUS_DATES_FAILED))
             .when(tax_failed, F.lit(STATUS_TAX_FAILED))
             .when(span_bad, F.lit(STATUS_ERRORED))
             .otherwise(F.lit(STATUS_CORE)))
    decisions = joined.select(
        "submission_id", "clcl_id", "clcl_sub_type", "clcl_ntwk_ind",
        F.substring("clcl_pa_acct_no", 1, 7).alias("clcl_pa_acct_no"),
        F.lit(STATUS_SUBMITTED).alias("clcl_cur_sts"), ts_lit(as_of).alias("clcl_input_dt"),
        "meme_first_name", "meme_last_name", "mid_init", "birth_dt", "lines", "providers",
        "clcl_low_svc_dt", "clcl_high_svc_dt", "clcl_tot_chg", "months", "has_null",
        "dates_failed", "matched_rows", "n_billing", "n_servicing", "match_role",
        F.col("p_prpr_id").alias("chosen_prpr_id"),
        tax["checked_rows"].alias("checked_rows"), tax_failed.alias("tax_failed"),
        F.col("m_meme_ck").alias("meme_ck"), F.lit(None).cast("int").alias("meme_id"),
        F.when(member_ok, F.col("p_prpr_id")).alias("prpr_id"),
        F.when(member_ok, F.col("match_role")).alias("reached_role"),
        final.alias("final_status"),
        F.coalesce(F.col("in_core"), F.lit(False)).alias("in_core"),
        array_size("lines").alias("line_count"))
    return Adjudication(decisions, as_of, member_numbers)


def status_summary(decisions: DataFrame) -> DataFrame:
    """Claims, lines and charge per final status, with the provider role used."""
    return (decisions.groupBy("final_status")
            .agg(F.count(F.lit(1)).alias("claims"),
                 F.sum("line_count").cast("bigint").alias("lines"),
                 F.sum("clcl_tot_chg").cast(MONEY).alias("total_charge"),
                 F.count(F.when(F.col("reached_role") == "85", 1)).alias("billing_matches"),
                 F.count(F.when(F.col("reached_role") == "77", 1)).alias("servicing_matches")))
