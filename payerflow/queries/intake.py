"""Packaged intake, master-data and adjudication queries over a snapshot folder.

Each function takes a session and the folder holding the snapshot tables
and returns a DataFrame; see the operator modules for the rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payerflow.config import STATUS_CORE, STATUS_SUBMITTED
from payerflow.operators import intake, members as member_ops, validation
from payerflow.plans import adjudication as adj_plan
from payerflow.plans import steps
from payerflow.queries.common import AS_OF, adjudication, snapshot, step_query
from payerflow.sources.tables import read_person_feed as _read_feed, table_path


def read_person_feed(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """The member feed as delivered, every row and value kept."""
    return _read_feed(spark, table_path(snapshot_dir, "person_raw"), "parquet")


def build_member_master(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """The member master built from the feed."""
    return member_ops.build_member_master(snapshot(spark, snapshot_dir).person_raw)


def load_provider_master(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """The provider master, built from the people with an employee record and their addresses."""
    snap = snapshot(spark, snapshot_dir)
    people = snap.entity_persons.withColumnRenamed("entity_id", "business_entity_id")
    employees = people.where("row_guid IS NOT NULL").select(
        "business_entity_id", F.col("national_id").alias("national_id_number"), F.col("birth_dt").alias("birth_date"),
        F.col("row_guid").alias("rowguid"))
    homes = snap.entity_addresses
    address = homes.select("address_id", "address_line1", "address_line2", "city",
                           F.col("state_code").alias("state_province_id")).dropDuplicates(["address_id"])
    state = homes.where("state_code IS NOT NULL").groupBy("state_code").agg(
        F.min("country_code").alias("country_region_code")).select(
        F.col("state_code").alias("state_province_id"), F.col("state_code").alias("state_province_code"),
        "country_region_code", F.lit(None).cast("string").alias("rowguid"))
    return member_ops.build_provider_master(
        people.select("business_entity_id", "first_name", "last_name"), employees,
        homes.select(F.col("entity_id").alias("business_entity_id"), "address_id").distinct(), address, state, AS_OF,
        guid_source="employee")


def assign_claim_ids(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Claim id of every submission."""
    subs = snapshot(spark, snapshot_dir).submissions
    return intake.assign_claim_ids(subs, AS_OF).select("submission_id", "clcl_id")


stage_claim_headers = step_query(steps.stage_claim_headers)
stage_claim_lines = step_query(steps.stage_claim_lines)
stage_claim_providers = step_query(steps.stage_claim_providers)
stage_claim_members = step_query(steps.stage_claim_members)


def rollup_claim_totals(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Service span and total charge of every submission."""
    return intake.rollup_claim_totals(snapshot(spark, snapshot_dir).submissions)


def match_members(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Member match of every submission."""
    snap = snapshot(spark, snapshot_dir)
    rows = member_ops.member_match_rows(snap.person_raw)
    return validation.match_members(snap.submissions, rows)


def match_providers(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Provider match of every submission."""
    snap = snapshot(spark, snapshot_dir)
    return validation.match_providers(snap.submissions, snap.providers).select(
        "submission_id", "n_billing", "n_servicing", "prpr_id", "match_role", "clcl_cur_sts")


apply_provider_match = step_query(steps.apply_provider_match)


def validate_service_dates(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Service-date check of every submission with lines."""
    return validation.validate_service_dates(snapshot(spark, snapshot_dir).submissions)


def validate_tax_ids(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Tax-id check of every submission with a chosen provider."""
    snap = snapshot(spark, snapshot_dir)
    choice = validation.match_providers(snap.submissions, snap.providers)
    return validation.validate_tax_ids(snap.submissions, choice)


def adjudicate_submissions(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Final status of every submission after all checks."""
    return adjudication(spark, snapshot_dir).decisions.select(
        "submission_id", "clcl_id", "final_status", "meme_ck", "prpr_id", "clcl_tot_chg")


def validate_final(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Final check of the claims that passed every other check."""
    d = adjudication(spark, snapshot_dir).decisions
    passed = d.where(F.col("final_status").isin(STATUS_CORE, "15"))
    return passed.select("submission_id", "clcl_low_svc_dt", "clcl_high_svc_dt",
                         F.when(F.col("final_status") == "15", F.lit("15"))
                         .otherwise(F.lit(STATUS_SUBMITTED)).alias("clcl_cur_sts"))


def cascade_status(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Every staged line with its claim's final status."""
    lines = adjudication(spark, snapshot_dir).staged_lines()
    return lines.select("submission_id", "cdml_seq", F.col("final_status").alias("cdml_cur_sts"))


record_rejects = step_query(steps.record_rejects)


def backfill_rejects(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Reject rows added for failed claims no check recorded."""
    a = adjudication(spark, snapshot_dir)
    return a.backfill_rejects(a.check_rejects()).select(
        "submission_id", "clcl_id", "rjct_reas", "updt_dtm")


promote_claims = step_query(steps.promote_claims)
promote_lines = step_query(
    steps.promote_lines, "submission_id", "clcl_id", "cdml_seq", "cdml_chg_amt", "cdml_from_dt", "cdml_to_dt",
    "cdml_allow", "cdml_disallow", "cdml_disallow_excd", "prpr_id", "cdml_cur_sts")
purge_staging = step_query(steps.purge_staging)


def claim_status_summary(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Claims, lines and charge per final adjudication status."""
    return adj_plan.status_summary(adjudication(spark, snapshot_dir).decisions)


# SQL statements of what the intake and adjudication queries return, over
# the snapshot tables under their own names (DuckDB dialect).  The business
# date is 2026-01-01 and the claim sequence starts at 1.  Names compare under
# full Unicode upper-casing, as Spark's upper() does: 'ß' upper-cases to 'SS'.

MEMBER_MASTER_CTE = """
feed AS (
  SELECT *, split_part(replace(trim(dob), 'T', ' '), ' ', 1) AS d FROM person_raw),
members AS (
  SELECT id AS meme_ck,
         CAST(50000 + row_number() OVER (
           ORDER BY id, first_name NULLS FIRST, last_name NULLS FIRST, email NULLS FIRST,
                    midinit NULLS FIRST, dob NULLS FIRST) AS INTEGER) AS meme_id,
         first_name, last_name, substr(midinit, 1, 1) AS mid_init,
         CASE
           WHEN regexp_matches(d, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') THEN
             try_cast(printf('%04d-%02d-%02d', CAST(split_part(d, '/', 3) AS INTEGER),
                             CAST(split_part(d, '/', 1) AS INTEGER),
                             CAST(split_part(d, '/', 2) AS INTEGER)) AS DATE)
           WHEN regexp_matches(d, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN try_cast(d AS DATE)
         END AS birth_dt
  FROM feed)
"""

ADJUDICATION_CTES = "WITH " + MEMBER_MASTER_CTE + """,
ids AS (
  SELECT submission_id,
         strftime(DATE '2026-01-01', '%y') || left(strftime(DATE '2026-01-01', '%B'), 1)
         || lpad(CAST((row_number() OVER (ORDER BY submission_id) - 1) % 9999999 + 1 AS VARCHAR),
                 7, '0') AS clcl_id
  FROM submissions),
sm AS (
  SELECT submission_id, upper(replace(rtrim(meme_first_name), 'ß', 'SS')) AS fn,
         upper(replace(rtrim(meme_last_name), 'ß', 'SS')) AS ln,
         birth_dt AS dob,
         CASE WHEN mid_init IS NULL OR trim(mid_init) = '' THEN NULL
              ELSE upper(replace(substr(mid_init, 1, 1), 'ß', 'SS')) END AS mi
  FROM submissions),
mk AS (
  SELECT meme_ck, meme_id, upper(replace(rtrim(first_name), 'ß', 'SS')) AS fn,
         upper(replace(rtrim(last_name), 'ß', 'SS')) AS ln,
         birth_dt AS dob,
         CASE WHEN mid_init IS NULL OR trim(mid_init) = '' THEN NULL
              ELSE upper(replace(substr(mid_init, 1, 1), 'ß', 'SS')) END AS mi
  FROM members),
mhits AS (
  SELECT sm.submission_id, count(*) AS n, min(mk.meme_ck) AS ck, min(mk.meme_id) AS mid
  FROM sm JOIN mk ON sm.fn = mk.fn AND sm.ln = mk.ln AND sm.dob = mk.dob
                 AND (sm.mi IS NULL OR mk.mi IS NULL OR sm.mi = mk.mi)
  GROUP BY 1),
mm AS (
  SELECT s.submission_id, coalesce(n, 0) AS matched_rows,
         CASE WHEN n = 1 THEN ck END AS meme_ck, CASE WHEN n = 1 THEN mid END AS meme_id
  FROM submissions s LEFT JOIN mhits USING (submission_id)),
sp AS (SELECT submission_id, unnest(providers) AS x FROM submissions),
pk AS (SELECT upper(rtrim(prpr_npi)) AS npi, prpr_id, mctn_id FROM providers
       WHERE prpr_npi IS NOT NULL),
pairs AS (
  SELECT sp.submission_id, sp.x.clpr_type AS role, pk.npi, pk.prpr_id, pk.mctn_id
  FROM sp JOIN pk ON upper(rtrim(sp.x.clpr_npi)) = pk.npi
  WHERE sp.x.clpr_type IN ('85', '77')),
pc AS (
  SELECT submission_id,
         count(*) FILTER (WHERE role = '85') AS nb, count(*) FILTER (WHERE role = '77') AS ns,
         max(prpr_id) FILTER (WHERE role = '85') AS pb, max(prpr_id) FILTER (WHERE role = '77') AS ps,
         max(npi) FILTER (WHERE role = '85') AS npib, max(npi) FILTER (WHERE role = '77') AS npis,
         max(mctn_id) FILTER (WHERE role = '85') AS tb, max(mctn_id) FILTER (WHERE role = '77') AS tsv
  FROM pairs GROUP BY 1),
pm AS (
  SELECT s.submission_id, coalesce(nb, 0) AS n_billing, coalesce(ns, 0) AS n_servicing,
         CASE WHEN nb = 1 THEN pb WHEN ns = 1 THEN ps END AS prpr_id,
         CASE WHEN nb = 1 THEN '85' WHEN ns = 1 THEN '77' END AS match_role,
         CASE WHEN nb = 1 THEN npib WHEN ns = 1 THEN npis END AS chosen_npi,
         CASE WHEN nb = 1 THEN tb WHEN ns = 1 THEN tsv END AS chosen_mctn
  FROM submissions s LEFT JOIN pc USING (submission_id)),
tx AS (
  SELECT pm.submission_id,
         count(sp.x) FILTER (WHERE sp.x.clpr_type IN ('85', '77')
                             AND upper(rtrim(sp.x.clpr_npi)) = pm.chosen_npi) AS checked_rows,
         coalesce(bool_or(sp.x.clpr_type IN ('85', '77')
                          AND upper(rtrim(sp.x.clpr_npi)) = pm.chosen_npi
                          AND (sp.x.clpr_tax IS NULL OR trim(sp.x.clpr_tax) = ''
                               OR pm.chosen_mctn IS NULL OR trim(pm.chosen_mctn) = ''
                               OR upper(trim(sp.x.clpr_tax)) <> upper(trim(pm.chosen_mctn)))),
                  false) AS failed
  FROM pm LEFT JOIN sp USING (submission_id)
  WHERE pm.prpr_id IS NOT NULL GROUP BY 1),
sl AS (SELECT submission_id, unnest(lines) AS x FROM submissions),
dd AS (SELECT submission_id, x.cdml_from_dt AS d FROM sl
       UNION ALL SELECT submission_id, x.cdml_to_dt FROM sl),
dv AS (
  SELECT submission_id, count(DISTINCT year(d) * 100 + month(d)) AS months,
         bool_or(d IS NULL) AS has_null
  FROM dd GROUP BY 1),
ro AS (
  SELECT s.submission_id, min(sl.x.cdml_from_dt) AS lo, max(sl.x.cdml_to_dt) AS hi,
         CAST(sum(sl.x.cdml_chg_amt) AS DECIMAL(19,4)) AS tot
  FROM submissions s LEFT JOIN sl USING (submission_id) GROUP BY 1),
adj AS (
  SELECT s.submission_id, ids.clcl_id, s.clcl_sub_type, s.clcl_ntwk_ind,
         substr(s.clcl_pa_acct_no, 1, 7) AS clcl_pa_acct_no, s.lines, s.providers,
         mm.meme_ck AS m_ck, mm.meme_id AS m_id, pm.prpr_id AS p_id, pm.match_role,
         ro.lo, ro.hi, ro.tot,
         CASE WHEN mm.meme_ck IS NULL THEN '11'
              WHEN pm.prpr_id IS NULL THEN '12'
              WHEN dv.submission_id IS NOT NULL AND (dv.has_null OR dv.months > 1) THEN '13'
              WHEN tx.failed THEN '14'
              WHEN ro.lo IS NULL OR ro.hi IS NULL OR ro.lo > ro.hi THEN '15'
              ELSE '01' END AS final_status,
         ids.clcl_id IN (SELECT clcl_id FROM claims WHERE clcl_id IS NOT NULL) AS in_core
  FROM submissions s JOIN ids USING (submission_id) JOIN mm USING (submission_id)
  JOIN pm USING (submission_id) JOIN ro USING (submission_id)
  LEFT JOIN dv USING (submission_id) LEFT JOIN tx USING (submission_id)),
staged_lines AS (
  SELECT a.submission_id, a.clcl_id, a.final_status, a.p_id, a.m_ck, i AS cdml_seq,
         a.lines[i] AS x
  FROM (SELECT *, unnest(range(1, coalesce(len(lines), 0) + 1)) AS i FROM adj) a)
"""

ASSIGN_CLAIM_IDS_SQL = ADJUDICATION_CTES + "SELECT submission_id, clcl_id FROM ids"

ROLLUP_CLAIM_TOTALS_SQL = ADJUDICATION_CTES + """
SELECT submission_id, lo AS clcl_low_svc_dt, hi AS clcl_high_svc_dt, tot AS clcl_tot_chg FROM ro
"""

MATCH_MEMBERS_SQL = ADJUDICATION_CTES + """
SELECT submission_id, matched_rows, meme_ck,
       CASE WHEN meme_ck IS NOT NULL THEN '16' ELSE '11' END AS clcl_cur_sts
FROM mm
"""

MATCH_PROVIDERS_SQL = ADJUDICATION_CTES + """
SELECT submission_id, n_billing, n_servicing, prpr_id, match_role,
       CASE WHEN prpr_id IS NULL THEN '12' ELSE '16' END AS clcl_cur_sts
FROM pm
"""

VALIDATE_SERVICE_DATES_SQL = ADJUDICATION_CTES + """
SELECT submission_id, months, has_null, has_null OR months > 1 AS failed FROM dv
"""

VALIDATE_TAX_IDS_SQL = ADJUDICATION_CTES + "SELECT submission_id, checked_rows, failed FROM tx"

ADJUDICATE_SUBMISSIONS_SQL = ADJUDICATION_CTES + """
SELECT submission_id, clcl_id, final_status, m_ck AS meme_ck,
       CASE WHEN final_status <> '11' THEN p_id END AS prpr_id, tot AS clcl_tot_chg
FROM adj
"""

CLAIM_STATUS_SUMMARY_SQL = ADJUDICATION_CTES + """
SELECT final_status, count(*) AS claims, sum(coalesce(len(lines), 0)) AS lines,
       CAST(sum(tot) AS DECIMAL(19,4)) AS total_charge,
       count(*) FILTER (WHERE final_status <> '11' AND match_role = '85') AS billing_matches,
       count(*) FILTER (WHERE final_status <> '11' AND match_role = '77') AS servicing_matches
FROM adj GROUP BY final_status
"""

VALIDATE_FINAL_SQL = ADJUDICATION_CTES + """
SELECT submission_id, lo AS clcl_low_svc_dt, hi AS clcl_high_svc_dt,
       CASE WHEN final_status = '15' THEN '15' ELSE '16' END AS clcl_cur_sts
FROM adj WHERE final_status IN ('01', '15')
"""

CASCADE_STATUS_SQL = ADJUDICATION_CTES + """
SELECT submission_id, CAST(cdml_seq AS SMALLINT) AS cdml_seq, final_status AS cdml_cur_sts
FROM staged_lines
"""

APPLY_PROVIDER_MATCH_SQL = ADJUDICATION_CTES + """
SELECT l.submission_id, CAST(l.cdml_seq AS SMALLINT) AS cdml_seq, pm.prpr_id,
       CASE WHEN pm.prpr_id IS NULL THEN '12' ELSE '16' END AS cdml_cur_sts
FROM staged_lines l JOIN pm USING (submission_id)
"""

RECORD_REJECTS_SQL = ADJUDICATION_CTES + """
SELECT submission_id, clcl_id, m_ck AS meme_ck, clcl_sub_type, tot AS clcl_tot_chg,
       CASE WHEN final_status <> '11' THEN p_id END AS prpr_id, clcl_pa_acct_no,
       CASE final_status
         WHEN '11' THEN 'Invalid member details submitted on claim'
         WHEN '12' THEN 'INVALID PROVIDER DETAILS SUBMITTED ON CLAIM'
         WHEN '13' THEN 'Service Span dates are not in same month and year'
         WHEN '14' THEN 'Provider Tax ID is incorrect for submitted Claim' END AS rjct_reas,
       TIMESTAMP '2026-01-01 00:00:00' AS updt_dtm
FROM adj WHERE final_status IN ('11', '12', '13', '14')
"""

BACKFILL_REJECTS_SQL = ADJUDICATION_CTES + """
SELECT submission_id, clcl_id, 'Invalid member details submitted on claim' AS rjct_reas,
       TIMESTAMP '2026-01-01 00:00:00' AS updt_dtm
FROM adj WHERE final_status = '11'
"""

PROMOTE_CLAIMS_SQL = ADJUDICATION_CTES + """
SELECT submission_id, clcl_id, m_ck AS meme_ck, m_id AS meme_id, clcl_sub_type,
       tot AS clcl_tot_chg, CAST(NULL AS DECIMAL(19,4)) AS clcl_tot_payable, clcl_ntwk_ind,
       p_id AS prpr_id, '01' AS clcl_cur_sts, lo AS clcl_low_svc_dt, hi AS clcl_high_svc_dt,
       clcl_pa_acct_no, TIMESTAMP '2026-01-01 00:00:00' AS clcl_input_dt
FROM adj WHERE final_status = '01' AND NOT in_core
"""

PROMOTE_LINES_SQL = ADJUDICATION_CTES + """
SELECT l.submission_id, l.clcl_id, CAST(l.cdml_seq AS SMALLINT) AS cdml_seq,
       l.x.cdml_chg_amt AS cdml_chg_amt, l.x.cdml_from_dt AS cdml_from_dt,
       l.x.cdml_to_dt AS cdml_to_dt, CAST(NULL AS DECIMAL(19,4)) AS cdml_allow,
       CAST(NULL AS DECIMAL(19,4)) AS cdml_disallow, CAST(NULL AS VARCHAR) AS cdml_disallow_excd,
       l.p_id AS prpr_id, '01' AS cdml_cur_sts
FROM staged_lines l
WHERE l.final_status = '01'
  AND NOT EXISTS (SELECT 1 FROM claim_lines c
                  WHERE c.clcl_id = l.clcl_id AND c.cdml_seq = l.cdml_seq)
"""

PURGE_STAGING_SQL = ADJUDICATION_CTES + """
SELECT submission_id, clcl_id, '15' AS clcl_cur_sts, coalesce(len(lines), 0) AS lines,
       coalesce(len(providers), 0) AS provider_rows
FROM adj WHERE final_status = '15'
"""

STAGE_CLAIM_HEADERS_SQL = ADJUDICATION_CTES + """
SELECT s.submission_id, ids.clcl_id, s.clcl_sub_type, s.clcl_ntwk_ind,
       substr(s.clcl_pa_acct_no, 1, 7) AS clcl_pa_acct_no, '16' AS clcl_cur_sts,
       TIMESTAMP '2026-01-01 00:00:00' AS clcl_input_dt
FROM submissions s JOIN ids USING (submission_id)
"""

STAGE_CLAIM_LINES_SQL = ADJUDICATION_CTES + """
SELECT l.submission_id, l.clcl_id, CAST(l.cdml_seq AS SMALLINT) AS cdml_seq,
       a.clcl_sub_type AS cdml_sub_type, l.x.cdml_chg_amt AS cdml_chg_amt,
       a.clcl_ntwk_ind AS cdml_ntwk_ind, l.x.cdml_from_dt AS cdml_from_dt,
       l.x.cdml_to_dt AS cdml_to_dt, l.x.diag_cd AS diag_cd, l.x.proc_cd AS proc_cd,
       '16' AS cdml_cur_sts, TIMESTAMP '2026-01-01 00:00:00' AS cdml_input_dt
FROM staged_lines l JOIN adj a USING (submission_id)
"""

STAGE_CLAIM_PROVIDERS_SQL = ADJUDICATION_CTES + """
SELECT sp.submission_id, ids.clcl_id, sp.x.clpr_type AS clpr_type, sp.x.clpr_tax AS clpr_tax,
       sp.x.clpr_npi AS clpr_npi, sp.x.clpr_state AS clpr_state,
       TIMESTAMP '2026-01-01 00:00:00' AS clpr_dt
FROM sp JOIN ids USING (submission_id)
"""

STAGE_CLAIM_MEMBERS_SQL = ADJUDICATION_CTES + """
SELECT s.submission_id, ids.clcl_id, s.meme_first_name, s.mid_init, s.meme_last_name, s.birth_dt
FROM submissions s JOIN ids USING (submission_id)
"""

READ_PERSON_FEED_SQL = "SELECT id, first_name, last_name, email, midinit, dob FROM person_raw"

LOAD_MEMBER_MASTER_SQL = "WITH " + MEMBER_MASTER_CTE + """
SELECT count(*) AS rows_read, count(*) AS members_written,
       count(*) FILTER (WHERE birth_dt IS NULL) AS birth_dt_null,
       (SELECT count(*) FROM (SELECT id FROM person_raw GROUP BY id HAVING count(*) > 1))
         AS ids_repeated
FROM members
"""

BUILD_MEMBER_MASTER_SQL = "WITH " + MEMBER_MASTER_CTE + """
SELECT meme_ck, first_name, last_name, mid_init, birth_dt FROM members
"""
