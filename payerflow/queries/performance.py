"""Packaged trend and performance queries over a snapshot folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from payerflow.operators import peers, performance
from payerflow.queries.common import adjudication, snapshot
from payerflow.queries.intake import ADJUDICATE_SUBMISSIONS_SQL


def claim_rejection_trends(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Rejected claims per day of arrival and reason."""
    return performance.claim_rejection_trends(adjudication(spark, snapshot_dir).decisions,
                                              snapshot(spark, snapshot_dir).submission_arrivals)


def provider_collection_performance(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """How each provider's collection cases went."""
    snap = snapshot(spark, snapshot_dir)
    return performance.provider_collection_performance(snap.collection_history, snap.receivables, snap.receivable_events)


def repeat_reject_providers(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Providers to help with billing: rejected for the same reason on several days."""
    snap = snapshot(spark, snapshot_dir)
    return performance.repeat_reject_providers(adjudication(spark, snapshot_dir).decisions,
                                               snap.submission_arrivals, snap.submissions)


def member_charge_outliers(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Members whose yearly charges lie far above those of members with similar claims."""
    snap = snapshot(spark, snapshot_dir)
    return peers.member_charge_outliers(snap.claims, snap.claim_lines)


# What the queries return, as SQL over the snapshot tables (DuckDB dialect).

CLAIM_REJECTION_TRENDS_SQL = f"""
WITH decided AS ({ADJUDICATE_SUBMISSIONS_SQL}),
dated AS (SELECT CAST(received_at AS DATE) AS submission_day, final_status
          FROM decided LEFT JOIN submission_arrivals USING (submission_id)),
reasons(final_status, rjct_reas) AS (VALUES REASONS),
days AS (SELECT submission_day, count(*) AS submissions FROM dated GROUP BY 1)
SELECT d.submission_day, r.rjct_reas, count(x.final_status) AS rejects, any_value(d.submissions) AS submissions,
       count(x.final_status) / any_value(d.submissions) AS share
FROM days d CROSS JOIN reasons r
LEFT JOIN dated x ON x.submission_day IS NOT DISTINCT FROM d.submission_day AND x.final_status = r.final_status
GROUP BY d.submission_day, r.rjct_reas
""".replace("REASONS", ", ".join(f"('{s}', '{t}')" for s, t in performance.REJECT_TEXT.items()))

PROVIDER_COLLECTION_PERFORMANCE_SQL = """
WITH cases AS (
  SELECT r.acpr_payee_id AS prpr_id, r.acpr_ref_id, r.acpr_type, r.acpr_sub_type, min(h.updt_dtm) AS opened,
         min(h.updt_dtm) FILTER (WHERE h.status IN ('CLOSE', 'STOP LETTERS')) AS ended,
         count(*) FILTER (WHERE h.status LIKE '%LETTER') AS letters
  FROM receivables r JOIN collection_history h USING (acpr_ref_id, acpr_type, acpr_sub_type)
  WHERE r.acpr_payee_id IS NOT NULL GROUP BY ALL)
SELECT prpr_id, count(*) AS cases, CAST(sum(letters) AS BIGINT) AS letters, count(ended) AS closed,
       avg(datediff('day', CAST(opened AS DATE), CAST(ended AS DATE))) AS avg_days_to_close,
       CAST(coalesce(sum((SELECT sum(e.acrh_amt) FROM receivable_events e
                          WHERE e.acpr_ref_id = cases.acpr_ref_id AND e.acpr_type = cases.acpr_type
                            AND e.acpr_sub_type = cases.acpr_sub_type AND e.acrh_event_type = 'R'
                            AND e.acrh_mctr_rsn = 'RECOVERY' AND e.acrh_create_dt > cases.opened)), 0)
            AS DECIMAL(19,4)) AS recovered_amt
FROM cases GROUP BY prpr_id
"""

REPEAT_REJECT_PROVIDERS_SQL = f"""
WITH decided AS ({ADJUDICATE_SUBMISSIONS_SQL}),
reasons(final_status, rjct_reas) AS (VALUES REASONS),
entries AS (SELECT submission_id, unnest(providers) AS p FROM submissions),
named AS (SELECT DISTINCT submission_id, upper(rtrim(p.clpr_npi, ' ')) AS npi FROM entries
          WHERE p.clpr_type = '85' AND rtrim(p.clpr_npi, ' ') <> ''),
arrived AS (SELECT npi, final_status, CAST(received_at AS DATE) AS submission_day
            FROM decided JOIN submission_arrivals USING (submission_id) JOIN named USING (submission_id))
SELECT npi, rjct_reas, count(DISTINCT submission_day) AS reject_days, min(submission_day) AS first_day,
       max(submission_day) AS last_day, count(*) AS rejects,
       (SELECT count(*) FROM arrived a WHERE a.npi = arrived.npi) AS submissions
FROM arrived JOIN reasons USING (final_status)
GROUP BY npi, rjct_reas HAVING count(DISTINCT submission_day) > 1
""".replace("REASONS", ", ".join(f"('{s}', '{t}')" for s, t in performance.REJECT_TEXT.items()))
