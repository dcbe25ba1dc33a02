"""Control checks, summaries and listings over the claims tables.

All are single-pass aggregates or filters: partial aggregation runs
map-side, so a hot provider or member is pre-summed before any shuffle.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payerflow.functions.columns import calendar_days, is_blank, match_key, money, money_sum, money_sum0, ts_lit, us_date
from payerflow.sources.schemas import MONEY

RK = ["acpr_ref_id", "acpr_type", "acpr_sub_type"]


def _z(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0))


def receivable_ledger_check(receivables: DataFrame) -> DataFrame:
    """Receivables whose original differs from net + recovered + written off."""
    diff = money(_z("acpr_orig_amt") - (_z("acpr_net_amt") + _z("acpr_recov_amt") + _z("acpr_woff_amt")))
    return (receivables.select(*RK, "acpr_orig_amt", "acpr_net_amt", "acpr_recov_amt",
                               "acpr_woff_amt", diff.alias("difference"))
            .where(F.col("difference") != 0))


def claim_total_check(claims: DataFrame, claim_lines: DataFrame) -> DataFrame:
    """Core claims whose header total disagrees with their lines, or without lines."""
    sums = claim_lines.groupBy("clcl_id").agg(money_sum("cdml_chg_amt").alias("line_total"),
                                              F.count(F.lit(1)).alias("line_count"))
    return (claims.select("clcl_id", "clcl_tot_chg").join(sums, "clcl_id", "left")
            .select("clcl_id", "clcl_tot_chg", "line_total",
                    F.coalesce("line_count", F.lit(0)).cast("bigint").alias("line_count"))
            .where((F.col("line_count") == 0)
                   | ~F.col("clcl_tot_chg").eqNullSafe(F.col("line_total"))))


def claim_line_status_check(claims: DataFrame, claim_lines: DataFrame) -> DataFrame:
    """Core lines whose status differs from their header's, or without a header."""
    heads = claims.select("clcl_id", "clcl_cur_sts", F.lit(True).alias("_found"))
    return (claim_lines.select("clcl_id", "cdml_seq", "cdml_cur_sts").join(heads, "clcl_id", "left")
            .where(F.col("_found").isNull()
                   | ~F.col("cdml_cur_sts").eqNullSafe(F.col("clcl_cur_sts")))
            .select("clcl_id", "cdml_seq", "cdml_cur_sts", "clcl_cur_sts"))


def event_totals(receivable_events: DataFrame) -> DataFrame:
    """Per receivable key: recovered and written-off totals, holds, latest event."""
    is_r = (F.col("acrh_event_type") == "R") & (F.col("acrh_mctr_rsn") == "RECOVERY")
    is_w = (F.col("acrh_event_type") == "W") & (F.col("acrh_mctr_rsn") == "SWOF")
    is_h = (F.col("acrh_event_type") == "W") & (F.col("acrh_mctr_rsn") == "HOLD")
    return receivable_events.groupBy(*RK).agg(
        F.coalesce(F.sum(F.when(is_r, F.col("acrh_amt"))), F.lit(0)).cast(MONEY).alias("recovered"),
        F.coalesce(F.sum(F.when(is_w, F.col("acrh_amt"))), F.lit(0)).cast(MONEY).alias("written_off"),
        F.count(F.when(is_h, 1)).alias("holds"),
        F.max("acrh_create_dt").alias("last_event_dt"))


def receivable_event_reconciliation(receivables: DataFrame, receivable_events: DataFrame) -> DataFrame:
    """Receivables whose recovered or written-off amount disagrees with their history."""
    totals = event_totals(receivable_events)
    return (receivables.select(*RK, "acpr_recov_amt", "acpr_woff_amt").join(totals, RK, "left")
            .select(*RK, "acpr_recov_amt",
                    F.coalesce("recovered", F.lit(0)).cast(MONEY).alias("recovered_events"),
                    "acpr_woff_amt",
                    F.coalesce("written_off", F.lit(0)).cast(MONEY).alias("woff_events"))
            .where((F.col("recovered_events") != _z("acpr_recov_amt"))
                   | (F.col("woff_events") != _z("acpr_woff_amt"))))


def age_bucket(age: Column) -> Column:
    return (F.when(age < 0, "future").when(age <= 6, "0-6").when(age <= 13, "7-13")
            .when(age <= 29, "14-29").when(age <= 59, "30-59").when(age <= 89, "60-89")
            .when(age.isNotNull(), "90+"))


def receivable_aging_report(receivables: DataFrame, classes: DataFrame, as_of: datetime) -> DataFrame:
    """Active receivables by collection class and age bucket."""
    age = calendar_days("acpr_create_dt", ts_lit(as_of))
    return (receivables.where(F.col("acpr_sts") == "A")
            .join(classes.select(*RK, "provider_class"), RK, "left")
            .groupBy("provider_class", age_bucket(age).alias("age_bucket"))
            .agg(F.count(F.lit(1)).alias("receivables"),
                 money_sum0("acpr_net_amt").alias("net_amt")))


def provider_recovery_statement(receivables: DataFrame) -> DataFrame:
    """Per payee: receivables, active ones and the four amount totals."""
    return (receivables.where(F.col("acpr_payee_id").isNotNull())
            .groupBy(F.col("acpr_payee_id").alias("prpr_id"))
            .agg(F.count(F.lit(1)).alias("receivables"),
                 F.count(F.when(F.col("acpr_sts") == "A", 1)).alias("active"),
                 money_sum0("acpr_orig_amt").alias("orig_amt"),
                 money_sum0("acpr_recov_amt").alias("recov_amt"),
                 money_sum0("acpr_woff_amt").alias("woff_amt"),
                 money_sum0("acpr_net_amt").alias("net_amt")))


def top_providers_by_open_balance(receivables: DataFrame, top: int = 100) -> DataFrame:
    """The ``top`` payees with the highest open balance on active receivables."""
    balances = (receivables.where(F.col("acpr_payee_id").isNotNull())
                .groupBy(F.col("acpr_payee_id").alias("prpr_id"))
                .agg(F.coalesce(F.sum(F.when(F.col("acpr_sts") == "A", _z("acpr_net_amt"))),
                                F.lit(0)).cast(MONEY).alias("open_balance")))
    order = [F.col("open_balance").desc(), F.col("prpr_id").asc()]
    # Top-k first (per-partition heaps), then number the k rows.
    best = balances.orderBy(*order).limit(top)
    return best.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                       "prpr_id", "open_balance")


def monthly_claim_summary(claims: DataFrame) -> DataFrame:
    """Core claims per service month, network and status."""
    return (claims.groupBy(F.trunc("clcl_low_svc_dt", "month").alias("service_month"),
                           "clcl_ntwk_ind", "clcl_cur_sts")
            .agg(F.count(F.lit(1)).alias("claims"), money_sum("clcl_tot_chg").alias("total_charge"),
                 money_sum("clcl_tot_payable").alias("total_payable")))


def explanation_code_summary(claim_lines: DataFrame) -> DataFrame:
    """Priced lines per explanation code."""
    return (claim_lines.where(F.col("cdml_disallow").isNotNull())
            .groupBy("cdml_disallow_excd")
            .agg(F.count(F.lit(1)).alias("lines"), money_sum("cdml_chg_amt").alias("total_charge"),
                 money_sum("cdml_allow").alias("total_allowed"),
                 money_sum("cdml_disallow").alias("total_disallowed")))


def shared_npi_report(providers: DataFrame) -> DataFrame:
    """NPIs carried by more than one provider master row."""
    return (providers.where(F.col("prpr_npi").isNotNull())
            .groupBy(match_key("prpr_npi").alias("npi"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_distinct("prpr_id").alias("providers"))
            .where(F.col("rows") > 1))


def duplicate_submission_report(submissions: DataFrame) -> DataFrame:
    """Groups of submissions identical in everything but their id."""
    content = [c for c in submissions.columns if c != "submission_id"]
    return (submissions.groupBy(*content)
            .agg(F.min("submission_id").alias("first_submission_id"),
                 F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1)
            .select("first_submission_id", "copies"))


def person_feed_quality_report(person_raw: DataFrame) -> DataFrame:
    """Counts of the member feed's data problems, one row per issue."""
    untrimmed = lambda c: F.coalesce(F.col(c).rlike(r"^\s|\s$"), F.lit(False))
    flags = person_raw.agg(
        F.count(F.when(us_date("dob").isNull(), 1)).alias("dob_unparsed"),
        F.count(F.when(untrimmed("first_name") | untrimmed("last_name"), 1)).alias("name_untrimmed"),
        F.count(F.when(is_blank("email"), 1)).alias("email_missing"))
    ids = (person_raw.groupBy("id").agg(F.count(F.lit(1)).alias("n"))
           .agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).alias("id_repeated")))
    rows = (person_raw.groupBy(*person_raw.columns).agg(F.count(F.lit(1)).alias("n"))
            .agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("row_repeated")))
    stacked = [
        flags.select(F.expr("stack(3, 'dob_unparsed', dob_unparsed, 'name_untrimmed', name_untrimmed,"
                            " 'email_missing', email_missing) as (issue, rows)")),
        ids.select(F.lit("id_repeated").alias("issue"), F.col("id_repeated").alias("rows")),
        rows.select(F.lit("row_repeated").alias("issue"), F.col("row_repeated").alias("rows")),
    ]
    out = stacked[0].select("issue", F.col("rows").cast("bigint"))
    for part in stacked[1:]:
        out = out.unionByName(part.select("issue", F.col("rows").cast("bigint")))
    return out


def member_claim_history(claims: DataFrame) -> DataFrame:
    """Per member: claims by outcome, charge and payable totals, service span."""
    return claims.groupBy("meme_ck").agg(
        F.count(F.lit(1)).alias("claims"),
        F.count(F.when(F.col("clcl_cur_sts") == "02", 1)).alias("paid"),
        F.count(F.when(F.col("clcl_cur_sts") == "91", 1)).alias("denied"),
        money_sum("clcl_tot_chg").alias("total_charge"),
        money_sum("clcl_tot_payable").alias("total_payable"),
        F.min("clcl_low_svc_dt").alias("first_service_dt"),
        F.max("clcl_high_svc_dt").alias("last_service_dt"))


def collection_status_overview(collections: DataFrame, classes: DataFrame) -> DataFrame:
    """Collection cases per status and provider class."""
    return (collections.join(classes.select(*RK, "provider_class"), RK, "left")
            .groupBy("status", "provider_class")
            .agg(F.count(F.lit(1)).alias("headers"), money_sum("acpr_net_amt").alias("balance")))


def receivable_balance_listing(receivables: DataFrame) -> DataFrame:
    """Every receivable's balances, newest first."""
    return (receivables.orderBy(F.col("acpr_create_dt").desc_nulls_last())
            .select("acpr_ref_id", "acpr_payee_id", "acpr_orig_amt", "acpr_recov_amt",
                    "acpr_woff_amt", "acpr_net_amt", "acpr_sts"))


def writeoff_event_listing(receivable_events: DataFrame) -> DataFrame:
    """Small-balance write-off events, newest first."""
    return (receivable_events.where(F.col("acrh_mctr_rsn") == "SWOF")
            .orderBy(F.col("acrh_create_dt").desc_nulls_last()))


def collection_event_listing(collection_events: DataFrame) -> DataFrame:
    """Collection history events, newest first, in step order within a case."""
    return collection_events.orderBy(F.col("updt_dtm").desc_nulls_last(), "acpr_ref_id",
                                     "acpr_type", "acpr_sub_type", "event_seq")


def collection_header_listing(collections: DataFrame) -> DataFrame:
    """Collection headers, most recently updated first."""
    return collections.orderBy(F.col("updt_dtm").desc_nulls_last())


# Declared widths of the submitted fields, in characters.
SCALAR_WIDTHS = {"clcl_sub_type": 1, "clcl_ntwk_ind": 1, "clcl_pa_acct_no": 7,
                 "meme_first_name": 50, "meme_last_name": 50, "mid_init": 30}
LINE_WIDTHS = {"diag_cd": 7, "proc_cd": 7}
PROVIDER_WIDTHS = {"clpr_type": 2, "clpr_tax": 20, "clpr_npi": 50, "clpr_state": 50}


def check_submission_widths(submissions: DataFrame) -> DataFrame:
    """Every submitted value longer than its declared width."""
    def item(field, value, position, width):
        return F.struct(F.lit(field).alias("field"), position.cast("int").alias("position"),
                        F.length(value).alias("length"), F.lit(width).alias("width"))

    def element(array_col, name, width):
        return lambda x, i: item(f"{array_col}.{name}", x[name], i + 1, width)

    empty = F.array().cast("array<struct<field:string,position:int,length:int,width:int>>")
    parts = [F.array(*[item(n, F.col(n), F.lit(None), w) for n, w in SCALAR_WIDTHS.items()])]
    for array_col, widths in (("lines", LINE_WIDTHS), ("providers", PROVIDER_WIDTHS)):
        for n, w in widths.items():
            parts.append(F.coalesce(F.transform(array_col, element(array_col, n, w)), empty))
    found = F.filter(F.concat(*parts), lambda v: v["length"] > v["width"])
    return (submissions.select("submission_id", F.explode(found).alias("v"))
            .select("submission_id", "v.field", "v.position", "v.length", "v.width"))
