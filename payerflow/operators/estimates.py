"""Counts, quantile estimates and a repeatable audit sample.

Quantiles use the Greenwald-Khanna summary that Spark merges across
partitions; it is bounded in memory per group, so a hot procedure code costs
no more than any other.  The audit sample is decided per claim by a seeded hash.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payerflow.sources.schemas import MONEY


def approx_distinct_members_per_provider(claims: DataFrame) -> DataFrame:
    """Distinct members per provider, with the claim count.

    Claims are first counted per provider and member, so a hot provider's
    members are spread over all tasks and the count is exact; sketches were
    off by more than their stated error for some providers with few members.
    """
    pairs = claims.where(F.col("prpr_id").isNotNull()).groupBy("prpr_id", "meme_ck").agg(
        F.count(F.lit(1)).alias("claims"))
    return pairs.groupBy("prpr_id").agg(F.count("meme_ck").cast("double").alias("members_est"),
                                        F.sum("claims").alias("claims"))


def approx_charge_quantiles_by_procedure(claim_lines: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimated median and 90th percentile line charge per procedure code."""
    q = F.percentile_approx("cdml_chg_amt", [0.5, 0.9], accuracy)
    return (claim_lines.groupBy("proc_cd")
            .agg(F.count("cdml_chg_amt").alias("lines"), q.alias("_q"))
            .select("proc_cd", "lines", F.col("_q")[0].cast(MONEY).alias("p50"),
                    F.col("_q")[1].cast(MONEY).alias("p90")))


def heavy_hitter_providers(claim_lines: DataFrame, share: float = 0.01) -> DataFrame:
    """Providers holding at least ``share`` of all core claim lines.

    Counts are pre-summed per partition; the total is counted first.
    """
    counts = claim_lines.groupBy("prpr_id").agg(F.count(F.lit(1)).alias("lines_est"))
    least = claim_lines.count() * share
    return (counts.where(F.col("prpr_id").isNotNull() & (F.col("lines_est") >= least))
            .select("prpr_id", F.col("lines_est").cast("bigint")))


def sample_paid_claims_for_audit(claims: DataFrame, fraction: float = 0.01,
                                 seed: int = 1234) -> DataFrame:
    """A repeatable Bernoulli sample of paid and zero-paid claims.

    Whether a claim is drawn depends only on its id and the seed, so reruns
    and reorderings give the same sample.
    """
    buckets = 1_000_000
    drawn = F.pmod(F.xxhash64(F.lit(seed), F.col("clcl_id")), F.lit(buckets)) < int(fraction * buckets)
    return (claims.where(F.col("clcl_cur_sts").isin("02", "91") & drawn)
            .select("clcl_id", "prpr_id", "clcl_cur_sts", "clcl_tot_chg", "clcl_tot_payable"))
