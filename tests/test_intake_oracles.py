"""Intake and adjudication queries against their SQL statements on DuckDB."""

import os

import pytest

from payerflow.queries import intake as qi

from .oracle import diff, duck, rows_of_spark, rows_of_sql, same_rows

NAMES = ["assign_claim_ids", "rollup_claim_totals", "match_members", "match_providers",
         "validate_service_dates", "validate_tax_ids", "adjudicate_submissions",
         "claim_status_summary", "validate_final", "cascade_status", "apply_provider_match",
         "record_rejects", "backfill_rejects", "promote_claims", "promote_lines", "purge_staging",
         "stage_claim_headers", "stage_claim_lines", "stage_claim_providers",
         "stage_claim_members", "read_person_feed"]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def snap(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.mark.parametrize("name", NAMES)
def test_query_matches_sql(spark, snap, name):
    got = rows_of_spark(getattr(qi, name)(spark, snap))
    want = rows_of_sql(duck(snap), getattr(qi, f"{name.upper()}_SQL"))
    assert same_rows(got, want), diff(got, want)


def test_member_master_matches_sql_apart_from_numbering(spark, snap):
    df = qi.build_member_master(spark, snap)
    got = rows_of_spark(df.select("meme_ck", "first_name", "last_name", "mid_init", "birth_dt"))
    want = rows_of_sql(duck(snap), qi.BUILD_MEMBER_MASTER_SQL)
    assert same_rows(got, want), diff(got, want)
    ids = sorted((r.meme_ck, r.meme_id) for r in df.select("meme_ck", "meme_id").collect())
    assert [m for _, m in ids] == list(range(50001, 50001 + len(ids)))
