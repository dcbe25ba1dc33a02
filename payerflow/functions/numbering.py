"""Consecutive numbering without funnelling rows through one task.

A global ``row_number()`` window moves every row to a single partition.
Here the numeric ordering key is cut into key-range buckets, each bucket
numbers its own rows in key order (a window partitioned by bucket), and a
per-bucket offset from a small table of bucket sizes (one row per bucket)
is added back.  The boundaries are quantiles of the key, so buckets are about
equally full however the keys are spread.  They are computed once and fixed in
the plan, so every evaluation numbers the rows the same way.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_BUCKETS_PER_PARTITION = 4


def with_consecutive_rank(df: DataFrame, order_col: str, rank_col: str = "rank",
                          tiebreak_cols: list[str] | None = None,
                          buckets: int | None = None) -> DataFrame:
    """Add ``rank_col`` = 1..n following the integer column ``order_col`` ascending.

    Rows with equal keys take consecutive ranks, ordered by ``tiebreak_cols``
    so that a recomputed task numbers them the same way.  NULL keys come
    first.
    """
    if not isinstance(df.schema[order_col].dataType, T.IntegralType):
        raise TypeError(f"{order_col} must be an integer column to be numbered by range")
    spark = df.sparkSession
    n = buckets or _BUCKETS_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))
    key = F.col(order_col)
    bounds = df.agg(F.percentile_approx(order_col, [i / n for i in range(1, n)], 20 * n)).first()[0] if n > 1 else None
    splits = [-float("inf"), *sorted({float(b) for b in bounds or []}), float("inf")]
    if len(splits) < 3:
        keyed = df.withColumn("_bucket", F.when(key.isNull(), -1).otherwise(0))
    else:
        # Keys too long for a double share their neighbours' bucket, in order.
        cut = Bucketizer(splits=splits, inputCol="_key", outputCol="_cut", handleInvalid="keep")
        keyed = (cut.transform(df.withColumn("_key", key.cast("double")))
                 .withColumn("_bucket", F.when(key.isNull(), -1).otherwise(F.col("_cut").cast("int"))).drop("_key", "_cut"))
    sizes = keyed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    # One row per bucket, so this unpartitioned window is over a small table.
    offsets = sizes.select(
        "_bucket",
        F.coalesce(F.sum("_n").over(Window.orderBy("_bucket").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    order = [key.asc_nulls_first()] + [F.col(c).asc_nulls_first() for c in (tiebreak_cols or [])]
    within = F.row_number().over(Window.partitionBy("_bucket").orderBy(*order))
    return (keyed.withColumn("_pos", within)
            .join(F.broadcast(offsets), "_bucket")
            .withColumn(rank_col, F.col("_offset") + F.col("_pos"))
            .drop("_bucket", "_pos", "_offset"))
