"""Members compared with those who get similar care."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payerflow.functions.numbering import with_consecutive_rank
from payerflow.sources.schemas import MONEY

#: Members that a peer group has at least.
LEAST_PEERS = 20
#: Spreads above the group's median from which a member stands out.
OUTLYING_SPREADS = 5
_HASH_BITS = 16


def peer_groups(procedures: DataFrame, least_peers: int = LEAST_PEERS) -> DataFrame:
    """Group each year's members by the procedures on their lines.

    Takes meme_ck, service_year, proc_cd and n_lines, unique but for n_lines;
    returns meme_ck, service_year and peer_group.

    The least hash over all of a member's lines is the same for two members as
    often as their lines overlap.  Members sorted by three such hashes stand next
    to similar ones, and each year is cut into groups in that order, so no two
    members are ever compared.
    """
    def least_hash(seed: int):
        # The k-th line of a procedure has a hash of its own, so numbers of lines count.
        hashes = F.transform(F.sequence(F.lit(1), F.col("n_lines").cast("int")),
                             lambda k: F.shiftrightunsigned(F.xxhash64(F.lit(seed), "proc_cd", k), 64 - _HASH_BITS))
        return F.min(F.array_min(hashes))

    place = F.col("service_year").cast("long")
    for seed in range(3):
        place = F.shiftleft(place, _HASH_BITS) + F.col(f"h{seed}")
    members = procedures.groupBy("meme_ck", "service_year").agg(*[least_hash(seed).alias(f"h{seed}") for seed in range(3)])
    ranked = with_consecutive_rank(members.select("meme_ck", "service_year", place.alias("place")), "place",
                                   tiebreak_cols=["meme_ck"])
    # One row per year.
    years = ranked.groupBy("service_year").agg(F.min("rank").alias("first"), F.count("*").alias("members"))
    group = F.least(F.expr(f"(rank - first) div {least_peers}"), F.expr(f"greatest(members div {least_peers}, 1) - 1"))
    return ranked.join(F.broadcast(years), "service_year").select(
        "meme_ck", "service_year", (F.col("first") + group * least_peers).alias("peer_group"))


def member_charge_outliers(claims: DataFrame, lines: DataFrame) -> DataFrame:
    """Yearly charges of every member beside those of members with similar claims.

    Median and spread (the median distance from it) hardly move with the
    outliers themselves.  Claims without a member or service date are left out,
    and so are years in which a member has no line with a procedure.
    """
    dated = claims.where("meme_ck IS NOT NULL AND clcl_low_svc_dt IS NOT NULL").withColumn(
        "service_year", F.year("clcl_low_svc_dt"))
    member_year = ["meme_ck", "service_year"]
    procedures = (lines.where("proc_cd IS NOT NULL").select("clcl_id", "proc_cd")
                  .join(dated.select("clcl_id", *member_year).distinct(), "clcl_id")
                  .groupBy(*member_year, "proc_cd").agg(F.count("*").alias("n_lines")))
    charges = dated.groupBy(*member_year).agg(F.coalesce(F.sum("clcl_tot_chg"), F.lit(0)).cast(MONEY).alias("total_charge"))
    group = Window.partitionBy("peer_group")
    charge = F.col("total_charge").cast("double")
    return (peer_groups(procedures).join(charges, member_year)
            .withColumn("peer_median", F.median(charge).over(group))
            .withColumn("peer_spread", F.median(F.abs(charge - F.col("peer_median"))).over(group))
            .select(*member_year, "peer_group", "total_charge", "peer_median", "peer_spread",
                    (charge > F.col("peer_median") + OUTLYING_SPREADS * F.col("peer_spread")).alias("outlier")))
