"""Claim intake: number submitted claims and split them into staging rows.

A submission arrives as one nested row (its lines and providers are
arrays).  Numbering is a distributed rank; everything else is row-local
array work, so intake needs no shuffle beyond the numbering itself.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payerflow.config import CLAIM_SEQ_MAX, CLAIM_SEQ_WIDTH, STATUS_SUBMITTED
from payerflow.functions.columns import array_size, ts_lit
from payerflow.functions.numbering import with_consecutive_rank
from payerflow.sources.schemas import MONEY


# English month names; a claim id carries the first letter of its month's name.
MONTH_NAMES = ["January", "February", "March", "April", "May", "June", "July", "August",
               "September", "October", "November", "December"]


def claim_id_prefix(as_of: datetime) -> str:
    """Two-digit year and the first letter of the English month name."""
    return f"{as_of:%y}{MONTH_NAMES[as_of.month - 1][0]}"


def claim_id_for(rank: Column, as_of: datetime, start_seq: int = 1) -> Column:
    """Claim id for the ``rank``-th submission of a batch (1-based).

    The seven-digit sequence continues from ``start_seq`` and cycles back to
    1 after 9,999,999.
    """
    seq = F.pmod(F.lit(start_seq) + rank - 2, F.lit(CLAIM_SEQ_MAX)) + 1
    return F.concat(F.lit(claim_id_prefix(as_of)), F.lpad(seq.cast("string"), CLAIM_SEQ_WIDTH, "0"))


def assign_claim_ids(submissions: DataFrame, as_of: datetime, start_seq: int = 1) -> DataFrame:
    """Add ``clcl_id`` to every submission, numbered in submission_id order."""
    ranked = with_consecutive_rank(submissions, "submission_id", "_rank")
    return (ranked.withColumn("clcl_id", claim_id_for(F.col("_rank"), as_of, start_seq))
            .drop("_rank"))


def stage_claim_headers(numbered: DataFrame, as_of: datetime) -> DataFrame:
    """One staged header per submission, status 16, account number cut to 7."""
    return numbered.select(
        "submission_id", "clcl_id", "clcl_sub_type", "clcl_ntwk_ind",
        F.substring("clcl_pa_acct_no", 1, 7).alias("clcl_pa_acct_no"),
        F.lit(STATUS_SUBMITTED).alias("clcl_cur_sts"),
        ts_lit(as_of).alias("clcl_input_dt"))


def stage_claim_lines(numbered: DataFrame, as_of: datetime) -> DataFrame:
    """One staged line per element of ``lines``, numbered from 1."""
    return (numbered.select("submission_id", "clcl_id", "clcl_sub_type", "clcl_ntwk_ind",
                            F.posexplode("lines").alias("_pos", "_line"))
            .select("submission_id", "clcl_id",
                    (F.col("_pos") + 1).cast("smallint").alias("cdml_seq"),
                    F.col("clcl_sub_type").alias("cdml_sub_type"),
                    F.col("_line.cdml_chg_amt").alias("cdml_chg_amt"),
                    F.col("clcl_ntwk_ind").alias("cdml_ntwk_ind"),
                    F.col("_line.cdml_from_dt").alias("cdml_from_dt"),
                    F.col("_line.cdml_to_dt").alias("cdml_to_dt"),
                    F.col("_line.diag_cd").alias("diag_cd"),
                    F.col("_line.proc_cd").alias("proc_cd"),
                    F.lit(STATUS_SUBMITTED).alias("cdml_cur_sts"),
                    ts_lit(as_of).alias("cdml_input_dt")))


def stage_claim_providers(numbered: DataFrame, as_of: datetime) -> DataFrame:
    """One staged row per submitted provider, as submitted (no de-duplication)."""
    return (numbered.select("submission_id", "clcl_id", F.explode("providers").alias("_p"))
            .select("submission_id", "clcl_id", "_p.clpr_type", "_p.clpr_tax", "_p.clpr_npi",
                    "_p.clpr_state", ts_lit(as_of).alias("clpr_dt")))


def stage_claim_members(numbered: DataFrame) -> DataFrame:
    """The member details submitted on each claim, unchanged."""
    return numbered.select("submission_id", "clcl_id", "meme_first_name", "mid_init",
                           "meme_last_name", "birth_dt")


def line_rollup_columns(lines: Column) -> dict[str, Column]:
    """Earliest from-date, latest to-date and total charge of a line array.

    NULLs are skipped and each value is NULL when nothing is left, so a
    submission without lines gets three NULLs.  Computed inside the row:
    the lines of a claim never leave their submission.
    """
    charges = F.filter(F.transform(lines, lambda x: x["cdml_chg_amt"]), lambda v: v.isNotNull())
    total = F.when(
        array_size(charges) > 0,
        F.aggregate(charges, F.lit(0).cast("decimal(38,4)"),
                    lambda acc, v: (acc + v).cast("decimal(38,4)")))
    return {
        "clcl_low_svc_dt": F.array_min(F.transform(lines, lambda x: x["cdml_from_dt"])),
        "clcl_high_svc_dt": F.array_max(F.transform(lines, lambda x: x["cdml_to_dt"])),
        "clcl_tot_chg": total.cast(MONEY),
    }


def rollup_claim_totals(submissions: DataFrame) -> DataFrame:
    """Service span and total charge of each submission's lines."""
    cols = line_rollup_columns(F.col("lines"))
    return submissions.select("submission_id", *[c.alias(n) for n, c in cols.items()])
