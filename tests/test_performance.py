"""Trend and performance queries equal their SQL."""

import os

import pytest

from payerflow.queries import performance as qp

from .oracle import diff, duck, rows_of_spark, rows_of_sql, same_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["claim_rejection_trends", "provider_collection_performance", "repeat_reject_providers"])
def test_query_equals_its_sql(spark, folder, name):
    snap = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = rows_of_spark(getattr(qp, name)(spark, snap))
    want = rows_of_sql(duck(snap), getattr(qp, f"{name.upper()}_SQL"))
    assert want and same_rows(got, want), diff(got, want)
