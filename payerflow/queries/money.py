"""Packaged payment, recovery and write-off queries over a snapshot folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payerflow.operators import payment, recovery, writeoff
from payerflow.plans import steps
from payerflow.queries.common import AS_OF, snapshot, step_query

RK = ["acpr_ref_id", "acpr_type", "acpr_sub_type"]


def _payments(spark, snapshot_dir) -> payment.PaymentRun:
    snap = snapshot(spark, snapshot_dir)
    return payment.run_payments(snap.payment_requests, snap.claims, snap.claim_lines, AS_OF)


def screen_payment_requests(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Accepted and refused payment requests."""
    return _payments(spark, snapshot_dir).screened.select(
        "request_id", "clcl_id", "claim_found", "accepted", "refusal")


def price_lines(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Priced lines of the accepted claims."""
    return _payments(spark, snapshot_dir).priced.select(
        "clcl_id", "cdml_seq", "cdml_chg_amt", "deduction_pcntg", "cdml_allow", "cdml_disallow",
        "cdml_disallow_excd")


def compute_payable(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Totals and payable amount of the accepted claims."""
    return _payments(spark, snapshot_dir).totals.select(
        "clcl_id", "tot_chg", "tot_allow", "tot_disallow", "clcl_tot_payable")


create_receivables = step_query(steps.create_receivables)
link_claims_to_receivables = step_query(steps.link_claims_to_receivables)


def set_payment_status(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """New status of each accepted claim and how many lines took it."""
    return _payments(spark, snapshot_dir).totals.select(
        "clcl_id", F.col("new_status").alias("clcl_cur_sts"), "lines_updated")


def payment_outcome_summary(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Accepted claims by outcome."""
    return payment.outcome_summary(_payments(spark, snapshot_dir).outcomes())


def _recoveries(spark, snapshot_dir) -> recovery.RecoveryRun:
    snap = snapshot(spark, snapshot_dir)
    return recovery.apply_recoveries(snap.recovery_payments, snap.claim_links, snap.receivables)


def screen_recovery_payments(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Screening result of every repayment."""
    snap = snapshot(spark, snapshot_dir)
    return recovery.screen_recovery_payments(snap.recovery_payments).select(
        "payment_id", "error_code", "error_message")


def resolve_receivables(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """The receivable each repayment pays, on receivables as stored."""
    snap = snapshot(spark, snapshot_dir)
    return recovery.resolve_receivables(snap.recovery_payments, snap.claim_links, snap.receivables)


apply_recoveries = step_query(steps.apply_recoveries)
recovery_history = step_query(steps.recovery_history)


def recovery_receipts(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Receipts of the accepted repayments."""
    return _recoveries(spark, snapshot_dir).receipts()


def recovery_refusal_summary(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Repayments per outcome code."""
    return recovery.refusal_summary(_recoveries(spark, snapshot_dir).outcomes)


def _write_off(spark, snapshot_dir) -> writeoff.WriteOffRun:
    snap = snapshot(spark, snapshot_dir)
    return writeoff.plan_write_off(snap.receivables, snap.collections, AS_OF)


def provider_closed_balances(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Closed balances per provider."""
    snap = snapshot(spark, snapshot_dir)
    return writeoff.provider_closed_balances(snap.receivables, snap.collections)


def select_writeoffs(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Receivables selected for write-off."""
    return _write_off(spark, snapshot_dir).selected.select(
        *RK, "prpr_id", "acpr_net_amt", "provider_net_amt")


apply_writeoffs = step_query(steps.apply_writeoffs)
writeoff_history = step_query(steps.writeoff_history)
close_written_off = step_query(steps.close_written_off)


def writeoff_summary(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Write-off report."""
    return _write_off(spark, snapshot_dir).summary()


# SQL statements of what the payment, recovery and write-off queries return,
# over the snapshot tables under their own names (DuckDB dialect).  The
# business date is 2026-01-01.

PAYMENT_CTES = """
WITH firsts AS (SELECT clcl_id, min(request_id) AS first_id FROM payment_requests GROUP BY clcl_id),
scr AS (
  SELECT r.request_id, r.clcl_id, r.excd_id, r.deductions, c.clcl_id IS NOT NULL AS claim_found,
         coalesce(c.clcl_id IS NOT NULL AND c.clcl_cur_sts = '01' AND r.request_id = f.first_id,
                  false) AS accepted
  FROM payment_requests r LEFT JOIN firsts f ON f.clcl_id = r.clcl_id
  LEFT JOIN claims c ON c.clcl_id = r.clcl_id),
acc AS (SELECT * FROM scr WHERE accepted),
ded AS (
  SELECT a.clcl_id, a.excd_id, a.i, a.deductions[a.i].cdml_seq AS seq,
         a.deductions[a.i].deduction_pcntg AS pct
  FROM (SELECT *, unnest(range(1, coalesce(len(deductions), 0) + 1)) AS i FROM acc) a),
lastded AS (
  SELECT clcl_id, seq, pct, excd_id
  FROM (SELECT *, row_number() OVER (PARTITION BY clcl_id, seq ORDER BY i DESC) AS rn FROM ded)
  WHERE rn = 1),
priced AS (
  SELECT l.clcl_id, l.cdml_seq, l.cdml_chg_amt, d.pct AS deduction_pcntg,
         CASE WHEN d.clcl_id IS NOT NULL
              THEN CAST(l.cdml_chg_amt - CAST(round(l.cdml_chg_amt * d.pct * 0.01, 4) AS DECIMAL(19,4))
                        AS DECIMAL(19,4))
              ELSE l.cdml_allow END AS cdml_allow,
         CASE WHEN d.clcl_id IS NOT NULL
              THEN CAST(round(l.cdml_chg_amt * d.pct * 0.01, 4) AS DECIMAL(19,4))
              ELSE l.cdml_disallow END AS cdml_disallow,
         CASE WHEN d.clcl_id IS NOT NULL THEN d.excd_id ELSE l.cdml_disallow_excd END
           AS cdml_disallow_excd
  FROM claim_lines l JOIN acc ON acc.clcl_id = l.clcl_id
  LEFT JOIN lastded d ON d.clcl_id = l.clcl_id AND d.seq = l.cdml_seq),
sums AS (
  SELECT clcl_id, sum(cdml_allow) AS ta, sum(cdml_disallow) AS td, count(*) AS n
  FROM priced GROUP BY clcl_id),
tot AS (
  SELECT acc.request_id, acc.clcl_id, acc.excd_id, c.clcl_sub_type, c.prpr_id,
         CAST(coalesce(c.clcl_tot_chg, 0) AS DECIMAL(19,4)) AS tot_chg,
         CAST(coalesce(s.ta, 0) AS DECIMAL(19,4)) AS tot_allow,
         CAST(coalesce(s.td, 0) AS DECIMAL(19,4)) AS tot_disallow,
         coalesce(s.n, 0) AS lines_updated
  FROM acc JOIN claims c ON c.clcl_id = acc.clcl_id LEFT JOIN sums s ON s.clcl_id = acc.clcl_id),
pay AS (
  SELECT *,
         CASE WHEN tot_chg = tot_allow THEN tot_allow
              ELSE CAST(tot_chg - tot_disallow AS DECIMAL(19,4)) END AS clcl_tot_payable,
         CASE WHEN tot_disallow = tot_chg THEN '91' ELSE '02' END AS new_status,
         CASE WHEN tot_chg <> tot_allow THEN CASE WHEN tot_disallow = tot_chg THEN 'MO' ELSE 'MR' END
         END AS acpr_type
  FROM tot)
"""

SCREEN_PAYMENT_REQUESTS_SQL = PAYMENT_CTES + """
SELECT request_id, clcl_id, claim_found, accepted,
       CASE WHEN accepted THEN NULL WHEN claim_found THEN 'CLAIM ALREADY PAID OR DENIED'
            ELSE 'CLAIM NOT FOUND' END AS refusal
FROM scr
"""

PRICE_LINES_SQL = PAYMENT_CTES + """
SELECT clcl_id, cdml_seq, cdml_chg_amt, deduction_pcntg, cdml_allow, cdml_disallow,
       cdml_disallow_excd
FROM priced
"""

COMPUTE_PAYABLE_SQL = PAYMENT_CTES + """
SELECT clcl_id, tot_chg, tot_allow, tot_disallow, clcl_tot_payable FROM pay
"""

CREATE_RECEIVABLES_SQL = PAYMENT_CTES + """
SELECT clcl_id, 'ARI' || right(clcl_id, 7) AS acpr_ref_id, acpr_type,
       clcl_sub_type AS acpr_sub_type, TIMESTAMP '2026-01-01 00:00:00' AS acpr_create_dt,
       prpr_id AS acpr_payee_id, 'A' AS acpr_sts, tot_disallow AS acpr_orig_amt,
       tot_disallow AS acpr_net_amt, CAST(0 AS DECIMAL(19,4)) AS acpr_recov_amt,
       CAST(0 AS DECIMAL(19,4)) AS acpr_woff_amt, excd_id
FROM pay WHERE acpr_type IS NOT NULL
"""

LINK_CLAIMS_TO_RECEIVABLES_SQL = PAYMENT_CTES + """
SELECT clcl_id, prpr_id, clcl_tot_payable AS clov_amt, 'ARI' || right(clcl_id, 7) AS acpr_ref_id,
       TIMESTAMP '2026-01-01 00:00:00' AS clov_create_dt
FROM pay WHERE acpr_type IS NOT NULL
"""

SET_PAYMENT_STATUS_SQL = PAYMENT_CTES + """
SELECT clcl_id, new_status AS clcl_cur_sts, lines_updated FROM pay
"""

PROCESS_PAYMENT_REQUESTS_SQL = PAYMENT_CTES + """
SELECT s.request_id, s.clcl_id, s.accepted, p.new_status, p.clcl_tot_payable, p.acpr_type,
       CASE WHEN p.acpr_type IS NOT NULL THEN p.tot_disallow END AS acpr_orig_amt
FROM scr s LEFT JOIN pay p ON p.request_id = s.request_id
"""

PAYMENT_OUTCOME_SUMMARY_SQL = PAYMENT_CTES + """
SELECT new_status, acpr_type, count(*) AS claims,
       CAST(sum(tot_chg) AS DECIMAL(19,4)) AS total_charge,
       CAST(sum(clcl_tot_payable) AS DECIMAL(19,4)) AS total_payable,
       CAST(sum(tot_disallow) AS DECIMAL(19,4)) AS total_disallowed
FROM pay GROUP BY new_status, acpr_type
"""

RECOVERY_SCREEN_CTE = """
WITH scr AS (
  SELECT *,
         CASE WHEN clcl_id IS NULL OR trim(clcl_id) = '' THEN 50001
              WHEN prpr_id IS NULL OR trim(prpr_id) = '' THEN 50002
              WHEN recov_amt IS NULL OR recov_amt <= 0 THEN 50003 END AS code
  FROM recovery_payments)
"""

SCREEN_RECOVERY_PAYMENTS_SQL = RECOVERY_SCREEN_CTE + """
SELECT payment_id, code AS error_code,
       CASE code WHEN 50001 THEN 'CLCL_ID cannot be NULL or empty.'
                 WHEN 50002 THEN 'PRPR_ID cannot be NULL or empty.'
                 WHEN 50003 THEN 'Recovery amount must be greater than zero.' END AS error_message
FROM scr
"""

RESOLVE_RECEIVABLES_SQL = RECOVERY_SCREEN_CTE + """,
cand AS (
  SELECT DISTINCT p.payment_id, r.acpr_ref_id, r.acpr_type, r.acpr_sub_type
  FROM scr p JOIN claim_links l ON l.clcl_id = p.clcl_id
  JOIN receivables r ON r.acpr_ref_id = l.acpr_ref_id AND r.acpr_payee_id = p.prpr_id
                    AND r.acpr_sts = 'A'
  WHERE p.code IS NULL),
best AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY payment_id
                   ORDER BY acpr_ref_id, acpr_type, acpr_sub_type) AS rn FROM cand)
  WHERE rn = 1)
SELECT s.payment_id, b.acpr_ref_id, b.acpr_type, b.acpr_sub_type,
       coalesce(s.code, CASE WHEN b.payment_id IS NULL THEN 50004 END) AS error_code
FROM scr s LEFT JOIN best b ON b.payment_id = s.payment_id
"""

WRITEOFF_CTES = """
WITH closed AS (
  SELECT r.* FROM receivables r
  WHERE r.acpr_sts = 'A' AND r.acpr_net_amt > 0 AND r.acpr_payee_id IS NOT NULL
    AND EXISTS (SELECT 1 FROM collections c WHERE c.status = 'CLOSE'
                AND c.acpr_ref_id = r.acpr_ref_id AND c.acpr_type = r.acpr_type
                AND c.acpr_sub_type = r.acpr_sub_type)),
totals AS (
  SELECT acpr_payee_id, CAST(sum(acpr_net_amt) AS DECIMAL(19,4)) AS provider_net_amt,
         count(*) AS receivables
  FROM closed GROUP BY acpr_payee_id),
sel AS (
  SELECT c.*, t.provider_net_amt FROM closed c JOIN totals t USING (acpr_payee_id)
  WHERE t.provider_net_amt < 100)
"""

PROVIDER_CLOSED_BALANCES_SQL = WRITEOFF_CTES + """
SELECT acpr_payee_id AS prpr_id, provider_net_amt, receivables FROM totals
"""

SELECT_WRITEOFFS_SQL = WRITEOFF_CTES + """
SELECT acpr_ref_id, acpr_type, acpr_sub_type, acpr_payee_id AS prpr_id, acpr_net_amt,
       provider_net_amt
FROM sel
"""

APPLY_WRITEOFFS_SQL = WRITEOFF_CTES + """
SELECT acpr_ref_id, acpr_type, acpr_sub_type, acpr_orig_amt, acpr_recov_amt,
       CAST(coalesce(acpr_woff_amt, 0) + acpr_net_amt AS DECIMAL(19,4)) AS acpr_woff_amt,
       CAST(0 AS DECIMAL(19,4)) AS acpr_net_amt, 'I' AS acpr_sts
FROM sel
"""

WRITEOFF_HISTORY_SQL = WRITEOFF_CTES + """
SELECT acpr_ref_id, acpr_type, acpr_sub_type, TIMESTAMP '2026-01-01 00:00:00' AS acrh_create_dt,
       'W' AS acrh_event_type, acpr_net_amt AS acrh_amt, 'SWOF' AS acrh_mctr_rsn
FROM sel
"""

CLOSE_WRITTEN_OFF_SQL = WRITEOFF_CTES + """
SELECT acpr_ref_id, acpr_type, acpr_sub_type, 'CLOSE' AS status,
       CAST(0 AS DECIMAL(19,4)) AS acpr_net_amt, TIMESTAMP '2026-01-01 00:00:00' AS updt_dtm
FROM sel
"""

WRITEOFF_SUMMARY_SQL = WRITEOFF_CTES + """
SELECT acpr_payee_id AS prpr_id, acpr_ref_id, acpr_type, acpr_sub_type, acpr_orig_amt,
       acpr_recov_amt, acpr_woff_amt AS current_woff_amt, acpr_net_amt AS write_off_amt,
       provider_net_amt, 'WRITE-OFF COMPLETED' AS write_off_status
FROM sel ORDER BY prpr_id, acpr_ref_id
"""
