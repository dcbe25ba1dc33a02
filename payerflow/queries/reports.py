"""Packaged checks, reports, listings and estimates over a snapshot folder.

Where a report's result can be stated in plain SQL, the SQL is kept beside
it (``*_SQL``) and the tests run it on DuckDB over the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from payerflow.operators import collections as coll
from payerflow.operators import estimates, reports
from payerflow.queries import intake as _intake
from payerflow.plans import steps
from payerflow.queries.common import AS_OF, snapshot, step_query


def _classes(snap):
    return coll.classify_receivables(snap.receivables, snap.claim_links, snap.claims,
                                     snap.provider_warnings)


def receivable_ledger_check(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Receivables whose ledger does not add up."""
    return reports.receivable_ledger_check(snapshot(spark, snapshot_dir).receivables)


RECEIVABLE_LEDGER_CHECK_SQL = """
SELECT acpr_ref_id, acpr_type, acpr_sub_type, acpr_orig_amt, acpr_net_amt, acpr_recov_amt,
       acpr_woff_amt,
       CAST(coalesce(acpr_orig_amt, 0) - (coalesce(acpr_net_amt, 0) + coalesce(acpr_recov_amt, 0)
            + coalesce(acpr_woff_amt, 0)) AS DECIMAL(19,4)) AS difference
FROM receivables
WHERE coalesce(acpr_orig_amt, 0) <> coalesce(acpr_net_amt, 0) + coalesce(acpr_recov_amt, 0)
      + coalesce(acpr_woff_amt, 0)
"""


def claim_total_check(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Core claims whose header total disagrees with their lines."""
    snap = snapshot(spark, snapshot_dir)
    return reports.claim_total_check(snap.claims, snap.claim_lines)


CLAIM_TOTAL_CHECK_SQL = """
WITH s AS (SELECT clcl_id, CAST(sum(cdml_chg_amt) AS DECIMAL(19,4)) AS line_total,
                  count(*) AS line_count
           FROM claim_lines GROUP BY clcl_id)
SELECT c.clcl_id, c.clcl_tot_chg, s.line_total, coalesce(s.line_count, 0) AS line_count
FROM claims c LEFT JOIN s USING (clcl_id)
WHERE coalesce(s.line_count, 0) = 0 OR c.clcl_tot_chg IS DISTINCT FROM s.line_total
"""


def claim_line_status_check(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Core lines whose status differs from their header's."""
    snap = snapshot(spark, snapshot_dir)
    return reports.claim_line_status_check(snap.claims, snap.claim_lines)


CLAIM_LINE_STATUS_CHECK_SQL = """
SELECT l.clcl_id, l.cdml_seq, l.cdml_cur_sts, c.clcl_cur_sts
FROM claim_lines l LEFT JOIN claims c ON c.clcl_id = l.clcl_id
WHERE c.clcl_id IS NULL OR l.cdml_cur_sts IS DISTINCT FROM c.clcl_cur_sts
"""


def receivable_event_reconciliation(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Receivables whose amounts disagree with their event history."""
    snap = snapshot(spark, snapshot_dir)
    return reports.receivable_event_reconciliation(snap.receivables, snap.receivable_events)


RECEIVABLE_EVENT_RECONCILIATION_SQL = """
WITH e AS (
  SELECT acpr_ref_id, acpr_type, acpr_sub_type,
         sum(CASE WHEN acrh_event_type = 'R' AND acrh_mctr_rsn = 'RECOVERY' THEN acrh_amt END) AS r,
         sum(CASE WHEN acrh_event_type = 'W' AND acrh_mctr_rsn = 'SWOF' THEN acrh_amt END) AS w
  FROM receivable_events GROUP BY 1, 2, 3)
SELECT x.acpr_ref_id, x.acpr_type, x.acpr_sub_type, x.acpr_recov_amt,
       CAST(coalesce(e.r, 0) AS DECIMAL(19,4)) AS recovered_events, x.acpr_woff_amt,
       CAST(coalesce(e.w, 0) AS DECIMAL(19,4)) AS woff_events
FROM receivables x LEFT JOIN e USING (acpr_ref_id, acpr_type, acpr_sub_type)
WHERE coalesce(e.r, 0) <> coalesce(x.acpr_recov_amt, 0) OR coalesce(e.w, 0) <> coalesce(x.acpr_woff_amt, 0)
"""


def receivable_aging_report(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Active receivables by class and age bucket."""
    snap = snapshot(spark, snapshot_dir)
    return reports.receivable_aging_report(snap.receivables, _classes(snap), AS_OF)


def provider_recovery_statement(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Per provider: owed, recovered, written off and open."""
    return reports.provider_recovery_statement(snapshot(spark, snapshot_dir).receivables)


PROVIDER_RECOVERY_STATEMENT_SQL = """
SELECT acpr_payee_id AS prpr_id, count(*) AS receivables,
       count(*) FILTER (WHERE acpr_sts = 'A') AS active,
       CAST(coalesce(sum(acpr_orig_amt), 0) AS DECIMAL(19,4)) AS orig_amt,
       CAST(coalesce(sum(acpr_recov_amt), 0) AS DECIMAL(19,4)) AS recov_amt,
       CAST(coalesce(sum(acpr_woff_amt), 0) AS DECIMAL(19,4)) AS woff_amt,
       CAST(coalesce(sum(acpr_net_amt), 0) AS DECIMAL(19,4)) AS net_amt
FROM receivables WHERE acpr_payee_id IS NOT NULL GROUP BY acpr_payee_id
"""


def top_providers_by_open_balance(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """The 100 providers owing the most on active receivables."""
    return reports.top_providers_by_open_balance(snapshot(spark, snapshot_dir).receivables)


TOP_PROVIDERS_BY_OPEN_BALANCE_SQL = """
WITH b AS (
  SELECT acpr_payee_id AS prpr_id,
         CAST(coalesce(sum(CASE WHEN acpr_sts = 'A' THEN coalesce(acpr_net_amt, 0) END), 0)
              AS DECIMAL(19,4)) AS open_balance
  FROM receivables WHERE acpr_payee_id IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY open_balance DESC, prpr_id) AS INTEGER) AS rank,
       prpr_id, open_balance
FROM b ORDER BY open_balance DESC, prpr_id LIMIT 100
"""


def monthly_claim_summary(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Core claims per service month, network and status."""
    return reports.monthly_claim_summary(snapshot(spark, snapshot_dir).claims)


MONTHLY_CLAIM_SUMMARY_SQL = """
SELECT CAST(date_trunc('month', clcl_low_svc_dt) AS DATE) AS service_month, clcl_ntwk_ind,
       clcl_cur_sts, count(*) AS claims,
       CAST(sum(clcl_tot_chg) AS DECIMAL(19,4)) AS total_charge,
       CAST(sum(clcl_tot_payable) AS DECIMAL(19,4)) AS total_payable
FROM claims GROUP BY 1, 2, 3
"""


def explanation_code_summary(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Priced lines per explanation code."""
    return reports.explanation_code_summary(snapshot(spark, snapshot_dir).claim_lines)


EXPLANATION_CODE_SUMMARY_SQL = """
SELECT cdml_disallow_excd, count(*) AS lines,
       CAST(sum(cdml_chg_amt) AS DECIMAL(19,4)) AS total_charge,
       CAST(sum(cdml_allow) AS DECIMAL(19,4)) AS total_allowed,
       CAST(sum(cdml_disallow) AS DECIMAL(19,4)) AS total_disallowed
FROM claim_lines WHERE cdml_disallow IS NOT NULL GROUP BY 1
"""


def shared_npi_report(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """NPIs that would make a provider match ambiguous."""
    return reports.shared_npi_report(snapshot(spark, snapshot_dir).providers)


SHARED_NPI_REPORT_SQL = """
SELECT upper(rtrim(prpr_npi)) AS npi, count(*) AS rows, count(DISTINCT prpr_id) AS providers
FROM providers WHERE prpr_npi IS NOT NULL GROUP BY 1 HAVING count(*) > 1
"""


def duplicate_submission_report(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Claims submitted more than once with identical content."""
    return reports.duplicate_submission_report(snapshot(spark, snapshot_dir).submissions)


DUPLICATE_SUBMISSION_REPORT_SQL = """
SELECT min(submission_id) AS first_submission_id, count(*) AS copies
FROM submissions
GROUP BY clcl_sub_type, clcl_ntwk_ind, clcl_pa_acct_no, meme_first_name, meme_last_name,
         mid_init, birth_dt, lines, providers
HAVING count(*) > 1
"""


def person_feed_quality_report(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Counts of the member feed's data problems."""
    return reports.person_feed_quality_report(snapshot(spark, snapshot_dir).person_raw)


def member_claim_history(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Per member: core claims, outcomes, totals and service span."""
    return reports.member_claim_history(snapshot(spark, snapshot_dir).claims)


MEMBER_CLAIM_HISTORY_SQL = """
SELECT meme_ck, count(*) AS claims, count(*) FILTER (WHERE clcl_cur_sts = '02') AS paid,
       count(*) FILTER (WHERE clcl_cur_sts = '91') AS denied,
       CAST(sum(clcl_tot_chg) AS DECIMAL(19,4)) AS total_charge,
       CAST(sum(clcl_tot_payable) AS DECIMAL(19,4)) AS total_payable,
       min(clcl_low_svc_dt) AS first_service_dt, max(clcl_high_svc_dt) AS last_service_dt
FROM claims GROUP BY meme_ck
"""


def collection_status_overview(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Collection cases per status and provider class."""
    snap = snapshot(spark, snapshot_dir)
    return reports.collection_status_overview(snap.collections, _classes(snap))


def receivable_balance_listing(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Every receivable's balances, newest first."""
    return reports.receivable_balance_listing(snapshot(spark, snapshot_dir).receivables)


RECEIVABLE_BALANCE_LISTING_SQL = """
SELECT acpr_ref_id, acpr_payee_id, acpr_orig_amt, acpr_recov_amt, acpr_woff_amt, acpr_net_amt,
       acpr_sts
FROM receivables ORDER BY acpr_create_dt DESC
"""


def writeoff_event_listing(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Small-balance write-off events, newest first."""
    return reports.writeoff_event_listing(snapshot(spark, snapshot_dir).receivable_events)


WRITEOFF_EVENT_LISTING_SQL = """
SELECT * FROM receivable_events WHERE acrh_mctr_rsn = 'SWOF' ORDER BY acrh_create_dt DESC
"""


def collection_header_listing(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Collection headers, most recently updated first."""
    return reports.collection_header_listing(snapshot(spark, snapshot_dir).collections)


COLLECTION_HEADER_LISTING_SQL = """
SELECT * FROM collections ORDER BY updt_dtm DESC NULLS LAST
"""


check_submission_widths = step_query(steps.check_submission_widths)


def approx_distinct_members_per_provider(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Estimated distinct members per provider."""
    return estimates.approx_distinct_members_per_provider(snapshot(spark, snapshot_dir).claims)


def approx_charge_quantiles_by_procedure(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Estimated median and 90th percentile charge per procedure code."""
    return estimates.approx_charge_quantiles_by_procedure(snapshot(spark, snapshot_dir).claim_lines)


def heavy_hitter_providers(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Providers holding at least 1% of all core claim lines."""
    return estimates.heavy_hitter_providers(snapshot(spark, snapshot_dir).claim_lines)


def sample_paid_claims_for_audit(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """A repeatable 1% sample of paid and zero-paid claims."""
    return estimates.sample_paid_claims_for_audit(snapshot(spark, snapshot_dir).claims)


def recovery_likelihood_model(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Active receivables scored by the chance of full repayment."""
    from payerflow.operators import scoring
    snap = snapshot(spark, snapshot_dir)
    feats = scoring.receivable_features(snap.receivables, snap.claim_links, snap.claims,
                                        _classes(snap))
    return scoring.train_recovery_model(feats, held_out=0).score(feats)


PERSON_FEED_QUALITY_REPORT_SQL = "WITH " + _intake.MEMBER_MASTER_CTE + r"""
SELECT 'dob_unparsed' AS issue, count(*) FILTER (WHERE birth_dt IS NULL) AS rows FROM members
UNION ALL
SELECT 'id_repeated', coalesce(sum(n), 0)
FROM (SELECT id, count(*) AS n FROM person_raw GROUP BY id HAVING count(*) > 1)
UNION ALL
SELECT 'row_repeated', coalesce(sum(n - 1), 0)
FROM (SELECT count(*) AS n FROM person_raw GROUP BY id, first_name, last_name, email, midinit, dob)
UNION ALL
SELECT 'name_untrimmed',
       count(*) FILTER (WHERE regexp_matches(first_name, '^\s|\s$')
                        OR regexp_matches(last_name, '^\s|\s$'))
FROM person_raw
UNION ALL
SELECT 'email_missing', count(*) FILTER (WHERE email IS NULL OR trim(email) = '') FROM person_raw
"""


def _width_rows(field: str, width: int) -> str:
    return (f"SELECT submission_id, '{field}' AS field, CAST(NULL AS INTEGER) AS position, "
            f"length({field}) AS length, {width} AS width FROM submissions "
            f"WHERE length({field}) > {width}")


def _element_width_rows(array: str, field: str, width: int) -> str:
    return (f"SELECT submission_id, '{array}.{field}', CAST(i AS INTEGER), "
            f"length({array}[i].{field}), {width} "
            f"FROM (SELECT submission_id, {array}, "
            f"unnest(range(1, coalesce(len({array}), 0) + 1)) AS i FROM submissions) "
            f"WHERE length({array}[i].{field}) > {width}")


CHECK_SUBMISSION_WIDTHS_SQL = "\nUNION ALL\n".join(
    [_width_rows(f, w) for f, w in reports.SCALAR_WIDTHS.items()]
    + [_element_width_rows("lines", f, w) for f, w in reports.LINE_WIDTHS.items()]
    + [_element_width_rows("providers", f, w) for f, w in reports.PROVIDER_WIDTHS.items()])
