"""Consecutive numbering is the same in every evaluation of a plan."""

import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from payerflow.functions.numbering import with_consecutive_rank
from payerflow.queries.common import adjudication


def test_claim_ids_survive_a_write(spark):
    snap = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    path = os.path.join(tempfile.mkdtemp(prefix="run-ids-"), "decisions")
    adjudication(spark, snap).decisions.select("submission_id", "clcl_id").write.parquet(path)
    written = spark.read.parquet(path)
    want = F.format_string("26J%07d", F.row_number().over(Window.orderBy("submission_id")))
    assert written.withColumn("want", want).where("clcl_id != want").count() == 0


def test_ties_and_nulls_take_consecutive_ranks(spark):
    # Made-up keys with repeats, a NULL and a wide range.
    rows = [(k, f"r{i}") for i, k in enumerate([5, 5, 5, None, 10**12, -3, 7, 7, 0])]
    df = spark.createDataFrame(rows, "k long, tag string")
    ranked = with_consecutive_rank(df, "k", "rk", tiebreak_cols=["tag"], buckets=3).collect()
    assert sorted(r.rk for r in ranked) == list(range(1, len(rows) + 1))
    order = [r.k for r in sorted(ranked, key=lambda r: r.rk)]
    assert order == [None, -3, 0, 5, 5, 5, 7, 7, 10**12]


def test_one_outlying_key_leaves_buckets_even(spark):
    df = spark.range(20_000).union(spark.createDataFrame([(10**15,)], "id long"))
    ranked = with_consecutive_rank(df, "id", "rk", buckets=8)
    assert ranked.where(F.col("rk") != F.least(F.col("id"), F.lit(20_000)) + 1).count() == 0
    plan = ranked._jdf.queryExecution().analyzed().toString()
    assert "_bucket" in plan
