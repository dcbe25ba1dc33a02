"""Packaged collection-cycle queries over a snapshot folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from payerflow.operators import collections as coll
from payerflow.plans import steps
from payerflow.queries.common import AS_OF, snapshot, step_query

RK = coll.RK


def _facts(snap):
    return coll.receivable_facts(snap.receivables, snap.claim_links, snap.claims,
                                 snap.provider_warnings, snap.providers, snap.receivable_events)


def _day(spark, snapshot_dir) -> coll.CollectionDay:
    snap = snapshot(spark, snapshot_dir)
    return coll.run_cycle(snap.collections, _facts(snap), AS_OF, snap.claim_links, snap.claims,
                          snap.providers, snap.collection_events)


def classify_receivables(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Collection class of every receivable with a linked claim."""
    snap = snapshot(spark, snapshot_dir)
    return coll.classify_receivables(snap.receivables, snap.claim_links, snap.claims,
                                     snap.provider_warnings).drop("linked_claims")


enroll_collections = step_query(steps.enroll_collections)
log_open_collections = step_query(steps.log_open_collections)
refresh_balances = step_query(steps.refresh_balances)
void_collections = step_query(steps.void_collections)
close_recovered = step_query(steps.close_recovered)
hold_collections = step_query(steps.hold_collections)
reopen_collections = step_query(steps.reopen_collections)


def select_letters(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Letters due today."""
    return _day(spark, snapshot_dir).letters()


record_letters = step_query(steps.record_letters)
stop_letters = step_query(steps.stop_letters)


def run_collection_cycle(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """History events of one daily cycle."""
    return _day(spark, snapshot_dir).events()


def run_collection_days(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Headers after fourteen consecutive daily cycles."""
    snap = snapshot(spark, snapshot_dir)
    return coll.run_days(snap.collections, _facts(snap), AS_OF, 14,
                         snap.collection_events).select(
        *RK, "status", "last_ltr_dt", "acpr_net_amt", "letters")


def collection_letter_batches(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Fourteen days' letters as one mailing per day, provider and address."""
    snap = snapshot(spark, snapshot_dir)
    return coll.letter_batches(snap.collections, _facts(snap), AS_OF, 14, snap.claim_links, snap.claims, snap.providers,
                               snap.collection_events)


# SQL statements of one collection cycle on 2026-01-01 with an empty
# collection history, over the snapshot tables under their own names
# (DuckDB dialect).  Each step reads the state the one before left.

COLLECTION_CTES = """
WITH va AS (SELECT DISTINCT prpr_id FROM provider_warnings WHERE wmds_seq_no = '8017'),
lk AS (
  SELECT l.acpr_ref_id, count(*) AS n_claims, max(c.clcl_ntwk_ind) AS ntwk
  FROM claim_links l JOIN claims c ON c.clcl_id = l.clcl_id GROUP BY 1),
cls AS (
  SELECT r.acpr_ref_id, r.acpr_type, r.acpr_sub_type, lk.n_claims,
         CASE WHEN r.acpr_payee_id IN (SELECT prpr_id FROM va) THEN 'VA'
              WHEN lk.ntwk IN ('I', 'P') THEN 'PAR' WHEN lk.ntwk = 'O' THEN 'NON-PAR' END
           AS provider_class
  FROM receivables r JOIN lk ON lk.acpr_ref_id = r.acpr_ref_id),
holds AS (
  SELECT DISTINCT acpr_ref_id, acpr_sub_type FROM receivable_events
  WHERE acrh_event_type = 'W' AND acrh_mctr_rsn = 'HOLD'),
addr AS (SELECT prpr_id, count(*) AS n FROM providers GROUP BY 1),
f AS (
  SELECT r.acpr_ref_id, r.acpr_type, r.acpr_sub_type, r.acpr_create_dt AS f_create,
         r.acpr_payee_id AS f_payee, r.acpr_sts AS f_sts, r.excd_id AS f_excd,
         r.acpr_net_amt AS f_net, cls.provider_class AS f_class,
         h.acpr_ref_id IS NOT NULL AS f_hold
  FROM receivables r
  LEFT JOIN cls ON cls.acpr_ref_id = r.acpr_ref_id AND cls.acpr_type = r.acpr_type
               AND cls.acpr_sub_type = r.acpr_sub_type
  LEFT JOIN holds h ON h.acpr_ref_id = r.acpr_ref_id AND h.acpr_sub_type = r.acpr_sub_type),
keys AS (
  SELECT acpr_ref_id, acpr_type, acpr_sub_type FROM collections
  UNION SELECT acpr_ref_id, acpr_type, acpr_sub_type FROM receivables),
s0 AS (
  SELECT k.acpr_ref_id, k.acpr_type, k.acpr_sub_type, c.status, c.acpr_create_dt AS cr,
         c.acpr_net_amt AS net, c.last_ltr_dt AS last, c.updt_dtm AS updt,
         c.acpr_ref_id IS NOT NULL AS hdr, f.f_create, f.f_payee, f.f_sts, f.f_excd, f.f_net,
         f.f_class, coalesce(f.f_hold, false) AS f_hold
  FROM keys k
  LEFT JOIN collections c ON c.acpr_ref_id = k.acpr_ref_id AND c.acpr_type = k.acpr_type
                         AND c.acpr_sub_type = k.acpr_sub_type
  LEFT JOIN f ON f.acpr_ref_id = k.acpr_ref_id AND f.acpr_type = k.acpr_type
             AND f.acpr_sub_type = k.acpr_sub_type),
s1 AS (
  SELECT *,
         coalesce(NOT hdr AND f_sts = 'A'
                  AND (acpr_type = 'MO' OR (acpr_type = 'MR' AND f_excd IN ('THS', 'VXD', 'PHI')))
                  AND f_net >= 25 AND f_class IS NOT NULL
                  AND date_diff('day', CAST(f_create AS DATE), DATE '2026-01-01')
                      >= CASE WHEN f_class = 'PAR' THEN 1 ELSE 2 END, false) AS enrolled
  FROM s0),
s2 AS (
  SELECT * REPLACE (
           CASE WHEN enrolled THEN 'OPEN' ELSE status END AS status,
           CASE WHEN enrolled THEN f_create ELSE cr END AS cr,
           CASE WHEN enrolled THEN f_net ELSE net END AS net,
           CASE WHEN enrolled THEN NULL ELSE last END AS last,
           CASE WHEN enrolled THEN TIMESTAMP '2026-01-01 00:00:00' ELSE updt END AS updt),
         hdr OR enrolled AS exists_now
  FROM s1),
s3 AS (
  SELECT *, coalesce(status = 'OPEN', false) AS logged_open,
         coalesce(status IN ('OPEN', 'HOLD', 'REOPEN'), false) AS live
  FROM s2),
s4 AS (
  SELECT * REPLACE (
           CASE WHEN live THEN CAST(coalesce(f_net, 0) AS DECIMAL(19,4)) ELSE net END AS net)
  FROM s3),
s5 AS (
  SELECT *, live AND coalesce(f_sts = 'V', false) AS voided FROM s4),
s6 AS (
  SELECT *, live AND NOT voided AND coalesce(net = 0, true) AS closed FROM s5),
s7 AS (
  SELECT * REPLACE (CASE WHEN voided THEN 'VOID' WHEN closed THEN 'CLOSE' ELSE status END AS status)
  FROM s6),
s8 AS (
  SELECT *, coalesce(status IN ('OPEN', 'REOPEN'), false) AND f_hold AS held,
         coalesce(status = 'HOLD', false) AND NOT f_hold AS reopened
  FROM s7),
s9 AS (
  SELECT * REPLACE (CASE WHEN held THEN 'HOLD' WHEN reopened THEN 'REOPEN' ELSE status END AS status),
         date_diff('day', CAST(cr AS DATE), DATE '2026-01-01') AS age,
         date_diff('day', CAST(last AS DATE), DATE '2026-01-01') AS gap
  FROM s8),
s10 AS (
  SELECT *,
         coalesce(status IN ('OPEN', 'REOPEN') AND net >= 25 AND CASE
           WHEN f_class = 'PAR' THEN (last IS NULL AND age >= 1 AND age < 10)
                OR (last IS NOT NULL AND gap >= 2 AND age < 10 AND (age < 7 OR net >= 50))
           WHEN f_class = 'NON-PAR' THEN (last IS NULL AND age >= 2 AND age < 6)
                OR (last IS NOT NULL AND gap >= 2 AND age < 6)
           WHEN f_class = 'VA' THEN (last IS NULL AND age >= 1 AND age < 5)
                OR (last IS NOT NULL AND gap >= 2 AND age < 5)
           ELSE false END, false) AS due,
         CASE WHEN last IS NULL THEN 'INITIAL LETTER' ELSE 'FOLLOW UP LETTER' END AS letter_type
  FROM s9),
letters AS (
  SELECT s.acpr_ref_id, s.acpr_type, s.acpr_sub_type, s.cr AS acpr_create_dt,
         s.net AS acpr_net_amt, l.clcl_id, c.clcl_sub_type, p.prpr_id, p.prpr_name, p.prpr_add1,
         p.prpr_add2, p.prpr_city, p.prpr_state, p.prpr_cntry, s.last AS last_ltr_dt,
         s.f_class AS provider_type, s.letter_type
  FROM s10 s JOIN claim_links l ON l.acpr_ref_id = s.acpr_ref_id
  JOIN claims c ON c.clcl_id = l.clcl_id
  JOIN providers p ON p.prpr_id = s.f_payee
  WHERE s.due),
lcount AS (
  SELECT acpr_ref_id, acpr_type, acpr_sub_type, count(*) AS letters FROM letters GROUP BY 1, 2, 3),
s11 AS (
  SELECT *,
         coalesce(status IN ('OPEN', 'REOPEN') AND CASE
           WHEN f_class = 'PAR' THEN age >= 10 OR (age >= 7 AND net < 50)
           WHEN f_class = 'NON-PAR' THEN age >= 6
           WHEN f_class = 'VA' THEN age >= 5 END, false) AS stopped
  FROM s10),
events AS (
  SELECT acpr_ref_id, acpr_type, acpr_sub_type, 1 AS step, 'OPEN' AS status FROM s11 WHERE logged_open
  UNION ALL
  SELECT acpr_ref_id, acpr_type, acpr_sub_type, 2,
         CASE WHEN voided THEN 'VOID' WHEN closed THEN 'CLOSE' WHEN held THEN 'HOLD'
              ELSE 'HOLD REMOVED' END
  FROM s11 WHERE voided OR closed OR held OR reopened
  UNION ALL
  SELECT acpr_ref_id, acpr_type, acpr_sub_type, 3, letter_type FROM letters
  UNION ALL
  SELECT acpr_ref_id, acpr_type, acpr_sub_type, 4, 'STOP LETTERS' FROM s11 WHERE stopped)
"""

CLASSIFY_RECEIVABLES_SQL = COLLECTION_CTES + """
SELECT acpr_ref_id, acpr_type, acpr_sub_type, provider_class FROM cls
"""

ENROLL_COLLECTIONS_SQL = COLLECTION_CTES + """
SELECT acpr_ref_id, acpr_type, acpr_sub_type, f_create AS acpr_create_dt, 'OPEN' AS status,
       TIMESTAMP '2026-01-01 00:00:00' AS updt_dtm, CAST(NULL AS TIMESTAMP) AS last_ltr_dt,
       f_net AS acpr_net_amt
FROM s1 WHERE enrolled
"""

LOG_OPEN_COLLECTIONS_SQL = COLLECTION_CTES + """
SELECT acpr_ref_id, acpr_type, acpr_sub_type, 'OPEN' AS status,
       TIMESTAMP '2026-01-01 00:00:00' AS updt_dtm
FROM s3 WHERE logged_open
"""

REFRESH_BALANCES_SQL = COLLECTION_CTES + """
SELECT acpr_ref_id, acpr_type, acpr_sub_type, net AS acpr_net_amt,
       TIMESTAMP '2026-01-01 00:00:00' AS updt_dtm
FROM s4 WHERE live
"""

VOID_COLLECTIONS_SQL = COLLECTION_CTES + """
SELECT acpr_ref_id, acpr_type, acpr_sub_type, 'VOID' AS status,
       TIMESTAMP '2026-01-01 00:00:00' AS updt_dtm
FROM s5 WHERE voided
"""

CLOSE_RECOVERED_SQL = COLLECTION_CTES + """
SELECT acpr_ref_id, acpr_type, acpr_sub_type, 'CLOSE' AS status,
       TIMESTAMP '2026-01-01 00:00:00' AS updt_dtm
FROM s6 WHERE closed
"""

HOLD_COLLECTIONS_SQL = COLLECTION_CTES + """
SELECT acpr_ref_id, acpr_type, acpr_sub_type, 'HOLD' AS status,
       TIMESTAMP '2026-01-01 00:00:00' AS updt_dtm
FROM s8 WHERE held
"""

REOPEN_COLLECTIONS_SQL = COLLECTION_CTES + """
SELECT acpr_ref_id, acpr_type, acpr_sub_type, 'REOPEN' AS status,
       TIMESTAMP '2026-01-01 00:00:00' AS updt_dtm
FROM s8 WHERE reopened
"""

SELECT_LETTERS_SQL = COLLECTION_CTES + """
SELECT * FROM letters ORDER BY provider_type, acpr_ref_id
"""

RECORD_LETTERS_SQL = COLLECTION_CTES + """
SELECT acpr_ref_id, acpr_type, acpr_sub_type, letters,
       TIMESTAMP '2026-01-01 00:00:00' AS last_ltr_dt
FROM lcount
"""

STOP_LETTERS_SQL = COLLECTION_CTES + """
SELECT acpr_ref_id, acpr_type, acpr_sub_type, 'CLOSE' AS status,
       TIMESTAMP '2026-01-01 00:00:00' AS updt_dtm
FROM s11 WHERE stopped
"""

RUN_COLLECTION_CYCLE_SQL = COLLECTION_CTES + """
SELECT acpr_ref_id, acpr_type, acpr_sub_type, status,
       TIMESTAMP '2026-01-01 00:00:00' AS updt_dtm,
       CAST(row_number() OVER (PARTITION BY acpr_ref_id, acpr_type, acpr_sub_type ORDER BY step)
            AS INTEGER) AS event_seq
FROM events
"""

COLLECTION_STATUS_OVERVIEW_SQL = COLLECTION_CTES + """
SELECT c.status, cls.provider_class, count(*) AS headers,
       CAST(sum(c.acpr_net_amt) AS DECIMAL(19,4)) AS balance
FROM collections c LEFT JOIN cls ON cls.acpr_ref_id = c.acpr_ref_id
  AND cls.acpr_type = c.acpr_type AND cls.acpr_sub_type = c.acpr_sub_type
GROUP BY 1, 2
"""

RECEIVABLE_AGING_REPORT_SQL = COLLECTION_CTES + """
SELECT cls.provider_class,
       CASE WHEN age < 0 THEN 'future' WHEN age <= 6 THEN '0-6' WHEN age <= 13 THEN '7-13'
            WHEN age <= 29 THEN '14-29' WHEN age <= 59 THEN '30-59' WHEN age <= 89 THEN '60-89'
            WHEN age IS NOT NULL THEN '90+' END AS age_bucket,
       count(*) AS receivables, CAST(coalesce(sum(r.acpr_net_amt), 0) AS DECIMAL(19,4)) AS net_amt
FROM (SELECT *, date_diff('day', CAST(acpr_create_dt AS DATE), DATE '2026-01-01') AS age
      FROM receivables WHERE acpr_sts = 'A') r
LEFT JOIN cls ON cls.acpr_ref_id = r.acpr_ref_id AND cls.acpr_type = r.acpr_type
  AND cls.acpr_sub_type = r.acpr_sub_type
GROUP BY 1, 2
"""
