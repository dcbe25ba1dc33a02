"""Core claims as nested records for other systems."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RK = ["acpr_ref_id", "acpr_type", "acpr_sub_type"]


def _json(rows: Column) -> Column:
    """An array of records as JSON text, fields without a value included; NULL is an empty array."""
    return F.coalesce(F.to_json(rows, {"ignoreNullFields": "false"}), F.lit("[]"))


def _texts(row: Column, *names: str) -> list[Column]:
    return [row[n].cast("string").alias(n) for n in names]


def claim_documents(claims: DataFrame, claim_lines: DataFrame, claim_links: DataFrame, receivables: DataFrame,
                    receivable_events: DataFrame, collections: DataFrame) -> DataFrame:
    """One record per claim: its header, and its lines and receivables as JSON arrays.

    Lines are in order; receivables are sorted by key and hold their events,
    oldest first, and the status of their collection case.  Amounts are text
    with four decimals, times text with microseconds.
    """
    lines = claim_lines.groupBy("clcl_id").agg(F.sort_array(F.collect_list(F.struct(
        "cdml_seq", "proc_cd", "diag_cd", "cdml_chg_amt", "cdml_allow", "cdml_disallow", "cdml_disallow_excd"))).alias("rows"))
    lines = lines.select("clcl_id", _json(F.transform("rows", lambda r: F.struct(
        r.cdml_seq.alias("cdml_seq"), *_texts(r, "proc_cd", "diag_cd", "cdml_chg_amt", "cdml_allow", "cdml_disallow",
                                              "cdml_disallow_excd")))).alias("lines"))
    events = receivable_events.groupBy(*RK).agg(F.sort_array(F.collect_list(F.struct(
        "acrh_create_dt", "acrh_event_type", "acrh_mctr_rsn", "acrh_amt"))).alias("events"))
    events = events.select(*RK, F.transform("events", lambda e: F.struct(
        F.date_format(e.acrh_create_dt, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").alias("acrh_create_dt"),
        *_texts(e, "acrh_event_type", "acrh_mctr_rsn", "acrh_amt"))).alias("events"))
    debts = (receivables.select(*RK, "acpr_sts", "acpr_orig_amt", "acpr_net_amt")
             .join(collections.select(*RK, F.col("status").alias("collection_status")), RK, "left").join(events, RK, "left"))
    fields = F.struct(*RK, "acpr_sts", F.col("acpr_orig_amt").cast("string").alias("acpr_orig_amt"),
                      F.col("acpr_net_amt").cast("string").alias("acpr_net_amt"), "collection_status",
                      F.coalesce("events", F.array().cast(events.schema["events"].dataType)).alias("events"))
    linked = (claim_links.select("clcl_id", "acpr_ref_id").distinct().join(debts, "acpr_ref_id")
              .groupBy("clcl_id").agg(_json(F.sort_array(F.collect_list(fields))).alias("receivables")))
    return claims.select("clcl_id", "meme_ck", "prpr_id", "clcl_cur_sts", "clcl_tot_chg", "clcl_tot_payable", "clcl_low_svc_dt",
                         "clcl_high_svc_dt").join(lines, "clcl_id", "left").join(linked, "clcl_id", "left").na.fill(
        "[]", ["lines", "receivables"])
