"""Declared schemas of every table the engine reads or writes.

Money is ``decimal(19,4)``; times are ``timestamp_ntz``.  Schemas are never
inferred: sources are read with these and writers cast to them.
"""

from pyspark.sql import types as T

MONEY = T.DecimalType(19, 4)
PCT = T.DecimalType(5, 2)
TS = T.TimestampNTZType()
S = T.StringType()


def _schema(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


PERSON_RAW = _schema(
    ("id", T.LongType()), ("first_name", S), ("last_name", S), ("email", S),
    ("midinit", S), ("dob", S))

MEMBERS = _schema(
    ("meme_ck", T.LongType()), ("meme_id", T.IntegerType()), ("first_name", S),
    ("last_name", S), ("mid_init", S), ("birth_dt", T.DateType()), ("meme_phone", S))

PROVIDERS = _schema(
    ("prpr_id", S), ("prpr_name", S), ("prpr_npi", S), ("mctn_id", S),
    ("prpr_add1", S), ("prpr_add2", S), ("prpr_city", S), ("prpr_state", S),
    ("prpr_cntry", S), ("prpr_term_dt", T.DateType()))

PROVIDER_WARNINGS = _schema(
    ("prpr_id", S), ("prwm_eff_dt", TS), ("prwm_term_dt", TS), ("wmds_seq_no", S))

LINE = _schema(
    ("cdml_chg_amt", MONEY), ("cdml_from_dt", T.DateType()), ("cdml_to_dt", T.DateType()),
    ("diag_cd", S), ("proc_cd", S))

SUBMITTED_PROVIDER = _schema(
    ("clpr_type", S), ("clpr_tax", S), ("clpr_npi", S), ("clpr_state", S))

SUBMISSIONS = _schema(
    ("submission_id", T.LongType()), ("clcl_sub_type", S), ("clcl_ntwk_ind", S),
    ("clcl_pa_acct_no", S), ("meme_first_name", S), ("meme_last_name", S),
    ("mid_init", S), ("birth_dt", T.DateType()),
    ("lines", T.ArrayType(LINE)), ("providers", T.ArrayType(SUBMITTED_PROVIDER)))

CLAIMS = _schema(
    ("clcl_id", S), ("meme_ck", T.LongType()), ("meme_id", T.LongType()),
    ("clcl_sub_type", S), ("clcl_tot_chg", MONEY), ("clcl_tot_payable", MONEY),
    ("clcl_ntwk_ind", S), ("prpr_id", S), ("clcl_cur_sts", S),
    ("clcl_low_svc_dt", T.DateType()), ("clcl_high_svc_dt", T.DateType()),
    ("clcl_pa_acct_no", S), ("clcl_input_dt", TS))

CLAIM_LINES = _schema(
    ("clcl_id", S), ("cdml_seq", T.ShortType()), ("cdml_sub_type", S),
    ("cdml_chg_amt", MONEY), ("cdml_ntwk_ind", S), ("cdml_from_dt", T.DateType()),
    ("cdml_to_dt", T.DateType()), ("cdml_allow", MONEY), ("cdml_disallow", MONEY),
    ("cdml_disallow_excd", S), ("diag_cd", S), ("proc_cd", S), ("prpr_id", S),
    ("cdml_cur_sts", S), ("cdml_input_dt", TS))

RECEIVABLES = _schema(
    ("acpr_ref_id", S), ("acpr_type", S), ("acpr_sub_type", S), ("acpr_create_dt", TS),
    ("acpr_payee_id", S), ("acpr_sts", S), ("acpr_orig_amt", MONEY),
    ("acpr_net_amt", MONEY), ("acpr_recov_amt", MONEY), ("acpr_woff_amt", MONEY),
    ("excd_id", S))

CLAIM_LINKS = _schema(
    ("clcl_id", S), ("prpr_id", S), ("clov_amt", MONEY), ("acpr_ref_id", S),
    ("clov_create_dt", TS))

RECEIVABLE_EVENTS = _schema(
    ("acpr_ref_id", S), ("acpr_type", S), ("acpr_sub_type", S), ("acrh_create_dt", TS),
    ("acrh_event_type", S), ("acrh_amt", MONEY), ("acrh_mctr_rsn", S))

COLLECTIONS = _schema(
    ("acpr_ref_id", S), ("acpr_type", S), ("acpr_sub_type", S), ("acpr_create_dt", TS),
    ("status", S), ("updt_dtm", TS), ("last_ltr_dt", TS), ("acpr_net_amt", MONEY))

COLLECTION_EVENTS = _schema(
    ("acpr_ref_id", S), ("acpr_type", S), ("acpr_sub_type", S), ("status", S),
    ("updt_dtm", TS), ("event_seq", T.IntegerType()))

DEDUCTION = _schema(("cdml_seq", T.IntegerType()), ("deduction_pcntg", PCT))

PAYMENT_REQUESTS = _schema(
    ("request_id", T.LongType()), ("clcl_id", S), ("excd_id", S),
    ("deductions", T.ArrayType(DEDUCTION)))

RECOVERY_PAYMENTS = _schema(
    ("payment_id", T.LongType()), ("paid_at", TS), ("clcl_id", S), ("prpr_id", S),
    ("recov_amt", MONEY))

REJECTS = _schema(
    ("clcl_id", S), ("meme_ck", T.LongType()), ("clcl_sub_type", S), ("clcl_tot_chg", MONEY),
    ("prpr_id", S), ("clcl_pa_acct_no", S), ("rjct_reas", S), ("updt_dtm", TS))

STAGED_PROVIDERS = _schema(
    ("clcl_id", S), ("clpr_type", S), ("clpr_tax", S), ("clpr_npi", S), ("clpr_state", S), ("clpr_dt", TS))

STAGED_MEMBERS = _schema(
    ("clcl_id", S), ("meme_first_name", S), ("mid_init", S), ("meme_last_name", S), ("birth_dt", T.DateType()))

STEP_LOG = _schema(
    ("run_id", T.IntegerType()), ("job_id", S), ("sp_name", S), ("step_id", T.IntegerType()),
    ("step_desc", S), ("status", S), ("step_dtm", TS), ("rows_processed", T.LongType()))

JOB_TOTALS = _schema(
    ("business_dt", T.DateType()), ("job", S), ("rows", T.LongType()), ("amount", MONEY), ("staged_claims", T.LongType()))

ERROR_LOG = _schema(
    ("run_id", T.IntegerType()), ("job_id", S), ("sp_name", S), ("step_id", T.IntegerType()),
    ("user_def_msg", S), ("sys_def_msg", S), ("err_dtm", TS))

SUBMISSION_ARRIVALS = _schema(("submission_id", T.LongType()), ("received_at", TS))

COLLECTION_HISTORY = _schema(
    ("acpr_ref_id", S), ("acpr_type", S), ("acpr_sub_type", S), ("status", S), ("updt_dtm", TS))

ENTITY_PERSONS = _schema(
    ("entity_id", T.LongType()), ("first_name", S), ("last_name", S), ("national_id", S),
    ("birth_dt", T.DateType()), ("row_guid", S))

ENTITY_ADDRESSES = _schema(
    ("entity_id", T.LongType()), ("address_id", T.LongType()), ("address_line1", S), ("address_line2", S),
    ("city", S), ("state_code", S), ("country_code", S))

# Tables of the claims snapshot, by name, with their declared schema.
SOURCE_TABLES = {
    "person_raw": PERSON_RAW,
    "providers": PROVIDERS,
    "provider_warnings": PROVIDER_WARNINGS,
    "submissions": SUBMISSIONS,
    "claims": CLAIMS,
    "claim_lines": CLAIM_LINES,
    "receivables": RECEIVABLES,
    "claim_links": CLAIM_LINKS,
    "receivable_events": RECEIVABLE_EVENTS,
    "collections": COLLECTIONS,
    "payment_requests": PAYMENT_REQUESTS,
    "recovery_payments": RECOVERY_PAYMENTS,
    "submission_arrivals": SUBMISSION_ARRIVALS,
    "collection_history": COLLECTION_HISTORY,
    "entity_persons": ENTITY_PERSONS,
    "entity_addresses": ENTITY_ADDRESSES,
}

# Tables the engine creates as it runs.
STATE_TABLES = {
    "members": MEMBERS,
    "stg_claims": CLAIMS,
    "stg_lines": CLAIM_LINES,
    "stg_providers": STAGED_PROVIDERS,
    "stg_members": STAGED_MEMBERS,
    "rejects": REJECTS,
    "collection_events": COLLECTION_EVENTS,
    "step_log": STEP_LOG,
    "error_log": ERROR_LOG,
    "job_totals": JOB_TOTALS,
}
