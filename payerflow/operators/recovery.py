"""Provider repayments applied to receivables.

A repayment names a claim and a provider.  After screening, it pays the
lowest-keyed active receivable of that provider linked to the claim.
Payments are applied one at a time in (paid_at, payment_id) order: an
overpayment is refused while a later, smaller payment may still succeed, so
the balance is a fold, not a running sum.

Scale: candidate receivables are resolved once per distinct (claim,
provider) pair.  Nearly all pairs can pay one receivable only, and its payments
are settled many at a time: while at least half of a power of two is owed, every
payment below that half fits, so running sums tell at once how far a batch of
payments is accepted, and each such sweep halves what is owed.  Rows stream
through in order and only the balance is carried on, so a receivable may get any
number of payments.

Receivables that one pair can reach together are grouped into components over
that (small) graph; their payments depend on each other and are applied one by one.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payerflow.config import RECOVERY_ERRORS
from payerflow.functions.columns import is_blank
from payerflow.functions.components import connected_components
from payerflow.sources.schemas import MONEY

RK = ["acpr_ref_id", "acpr_type", "acpr_sub_type"]

# The fold below runs in Python workers; ship its code with the task so the
# workers need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _message(code_col):
    expr = F.lit(None).cast("string")
    for code, text in sorted(RECOVERY_ERRORS.items(), reverse=True):
        expr = F.when(code_col == code, F.lit(text)).otherwise(expr)
    return expr


def screen_recovery_payments(payments: DataFrame) -> DataFrame:
    """Screen each repayment: claim id, provider id and a positive amount.

    The first failing test wins: 50001 blank claim id, 50002 blank provider
    id, 50003 amount NULL or not positive.
    """
    code = (F.when(is_blank("clcl_id"), F.lit(50001))
            .when(is_blank("prpr_id"), F.lit(50002))
            .when(F.col("recov_amt").isNull() | (F.col("recov_amt") <= 0), F.lit(50003))
            .otherwise(F.lit(None).cast("int")))
    return payments.withColumn("error_code", code).withColumn("error_message",
                                                              _message(F.col("error_code")))


def candidate_receivables(payments: DataFrame, claim_links: DataFrame,
                          receivables: DataFrame) -> DataFrame:
    """Active receivables each (claim, provider) pair of the payments can pay.

    One row per pair with ``cands``: the linked receivables with status A
    and payee = provider, lowest key first, with their stored amounts.
    """
    pairs = payments.select("clcl_id", "prpr_id").distinct()
    links = claim_links.select("clcl_id", "acpr_ref_id").distinct()
    active = receivables.where(F.col("acpr_sts") == "A").select(
        *RK, F.col("acpr_payee_id").alias("prpr_id"), "acpr_net_amt", "acpr_recov_amt",
        "acpr_orig_amt")
    hits = pairs.join(links, "clcl_id").join(active, ["acpr_ref_id", "prpr_id"])
    return (hits.groupBy("clcl_id", "prpr_id")
            .agg(F.array_sort(F.collect_list(F.struct(
                *RK, "acpr_net_amt", "acpr_recov_amt", "acpr_orig_amt"))).alias("cands")))


def resolve_receivables(payments: DataFrame, claim_links: DataFrame,
                        receivables: DataFrame) -> DataFrame:
    """The receivable each repayment pays, on receivables as stored.

    Errors 50001-50003 as in screening, 50004 when no active receivable of
    the provider is linked to the claim.
    """
    screened = screen_recovery_payments(payments)
    valid = screened.where(F.col("error_code").isNull())
    cands = candidate_receivables(valid, claim_links, receivables)
    first = F.col("cands")[0]
    return (screened.join(cands, ["clcl_id", "prpr_id"], "left")
            .select("payment_id",
                    *[F.when(F.col("error_code").isNull(), first[c]).alias(c) for c in RK],
                    F.coalesce(F.col("error_code"),
                               F.when(F.col("cands").isNull(), F.lit(50004))).alias("error_code")))


def _components(cands: DataFrame) -> DataFrame:
    """Label receivables with the lowest receivable key they are tied to.

    Returns (rk, label) for receivables tied to another one; any other
    receivable is its own component.

    Two receivables are tied when one (claim, provider) pair can pay both.
    Pairs with a single candidate add no tie, so the graph is small.
    """
    key = lambda c: F.concat_ws("|", *[c[k] for k in RK])
    ties = cands.where(F.size("cands") > 1).select(
        F.explode(F.transform("cands", key)).alias("src"), F.array_min(F.transform("cands", key)).alias("dst"))
    return connected_components(ties).select(F.col("node").alias("rk"), F.col("component").alias("label"))


_FOLD_SCHEMA = T.StructType([
    T.StructField("payment_id", T.LongType()),
    T.StructField("error_code", T.IntegerType()),
    T.StructField("acpr_ref_id", T.StringType()),
    T.StructField("acpr_type", T.StringType()),
    T.StructField("acpr_sub_type", T.StringType()),
    T.StructField("remaining_net_amt", MONEY),
    T.StructField("total_recovered_amt", MONEY),
    T.StructField("acpr_status", T.StringType()),
])


def _fold_batches(batches):
    """Apply each component's payments in order, carrying balances across batches.

    Rows arrive sorted by (label, paid_at, payment_id); the state of a
    label is dropped as soon as the next label starts.
    """
    label, state = None, {}
    for pdf in batches:
        out = {f.name: [] for f in _FOLD_SCHEMA.fields}
        for row in pdf.itertuples(index=False):
            if row.label != label:
                label, state = row.label, {}
            chosen = None
            for c in row.cands:
                k = (c["acpr_ref_id"], c["acpr_type"], c["acpr_sub_type"])
                if k not in state:
                    recov = c["acpr_recov_amt"]
                    state[k] = [c["acpr_net_amt"], Decimal(0) if recov is None else recov, "A"]
                if state[k][2] == "A":
                    chosen = k
                    break
            amt = row.recov_amt
            code, remaining, recovered, status = None, None, None, None
            if chosen is None:
                code = 50004
            else:
                s = state[chosen]
                if s[0] is not None and s[0] <= 0:
                    code = 50005
                elif s[0] is not None and amt > s[0]:
                    code = 50006
                else:
                    s[0] = None if s[0] is None else s[0] - amt
                    s[1] = s[1] + amt
                    if s[0] is not None and s[0] == 0:
                        s[2] = "I"
                    remaining, recovered, status = s[0], s[1], s[2]
            out["payment_id"].append(row.payment_id)
            out["error_code"].append(code)
            out["acpr_ref_id"].append(None if chosen is None else chosen[0])
            out["acpr_type"].append(None if chosen is None else chosen[1])
            out["acpr_sub_type"].append(None if chosen is None else chosen[2])
            out["remaining_net_amt"].append(remaining)
            out["total_recovered_amt"].append(recovered)
            out["acpr_status"].append(status)
        frame = pd.DataFrame(out)
        frame["error_code"] = frame["error_code"].astype("Int32")
        yield frame


#: Ten-thousandths in a unit of money: balances and payments are settled as whole numbers.
_SCALE = 10_000
#: The largest whole number that is settled; a larger payment exceeds any balance.
_MOST = 9 * 10 ** 18
#: Payments to one receivable from which sweeps are faster than single steps.
_SWEEP = 50


def accepted_payments(amounts: np.ndarray, balance: int) -> np.ndarray:
    """Which of the payments, taken in order, fit what is still owed."""
    accepted = np.zeros(len(amounts), bool)
    if len(amounts) < _SWEEP:
        for i, amount in enumerate(amounts.tolist()):
            if amount <= balance:
                accepted[i] = True
                balance -= amount
        return accepted
    start = 0
    while start < len(amounts) and balance > 0:
        half = 1 << (balance.bit_length() - 1)
        rest = amounts[start:]
        small = rest < half
        # What is owed before each payment, if only small ones were accepted so far.
        owed = balance - np.cumsum(np.where(small, rest, 0)) + np.where(small, rest, 0)
        ends = np.where(small, owed - rest < half, rest <= owed)
        last = int(ends.argmax()) if ends.any() else len(rest) - 1
        accepted[start: start + last + 1] = small[: last + 1]
        if ends[last]:
            accepted[start + last] = True
        balance = int(owed[last]) - (int(rest[last]) if accepted[start + last] else 0)
        start += last + 1
    return accepted


def _settle_batches(batches):
    """Settle each receivable's payments; rows come sorted by receivable and time.

    Adds code (0 if accepted), remaining and paid, what the run has paid so far.
    """
    label, owed, balance = None, 0, 0
    for batch in batches:
        if not batch.num_rows:
            continue
        names, amounts, net = batch.column("label"), batch.column("amount").to_numpy(), batch.column("net").to_numpy()
        changed = np.flatnonzero(pc.not_equal(names[1:], names[:-1]).to_numpy(zero_copy_only=False)) + 1
        code, remaining, paid = np.zeros(len(amounts), np.int32), np.zeros(len(amounts), np.int64), np.zeros(len(amounts), np.int64)
        for start, end in zip([0, *changed.tolist()], [*changed.tolist(), len(amounts)]):
            name = names[start].as_py()
            if name != label:
                label, owed = name, int(net[start])
                balance = owed
            accepted = accepted_payments(amounts[start:end], balance)
            after = balance - np.cumsum(np.where(accepted, amounts[start:end], 0))
            code[start:end] = np.where(accepted, 0, np.where(after > 0, 50006, 50004 if owed > 0 else 50005))
            remaining[start:end], paid[start:end], balance = after, owed - after, int(after[-1])
        keep = [c for c in batch.schema.names if c not in ("label", "amount", "net")]
        yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in keep], pa.array(code), pa.array(remaining), pa.array(paid)],
                                         names=[*keep, "code", "remaining", "paid"])


def _settle(work: DataFrame, partitions: int) -> DataFrame:
    """Outcomes of payments that can pay one receivable only."""
    only = F.col("cands")[0]
    rows = work.select("payment_id", "paid_at", "label", *[only[c].alias(c) for c in RK], only["acpr_recov_amt"].alias("recov"),
                       F.least(F.col("recov_amt") * _SCALE, F.lit(_MOST)).cast("long").alias("amount"),
                       (only["acpr_net_amt"] * _SCALE).cast("long").alias("net"))
    settled = (rows.repartition(partitions, "label").sortWithinPartitions("label", "paid_at", "payment_id").drop("paid_at")
               .mapInArrow(_settle_batches, "payment_id long, acpr_ref_id string, acpr_type string, acpr_sub_type string, "
                           "recov decimal(19,4), code int, remaining long, paid long"))
    accepted, cents = F.col("code") == 0, F.lit(Decimal(1) / _SCALE)
    return settled.select(
        "payment_id", F.when(~accepted, F.col("code")).alias("error_code"),
        *[F.when(F.col("code") != 50004, F.col(c)).alias(c) for c in RK],
        F.when(accepted, F.col("remaining") * cents).cast(MONEY).alias("remaining_net_amt"),
        F.when(accepted, F.coalesce("recov", F.lit(0)) + F.col("paid") * cents).cast(MONEY).alias("total_recovered_amt"),
        F.when(accepted, F.when(F.col("remaining") == 0, "I").otherwise("A")).alias("acpr_status"))


@dataclass
class RecoveryRun:
    """Lazy results of one recovery run."""

    outcomes: DataFrame      # one row per payment
    receivables: DataFrame   # the stored receivables before the run

    def accepted(self) -> DataFrame:
        return self.outcomes.where(F.col("error_code").isNull())

    def balances(self) -> DataFrame:
        """Receivables that took at least one payment, as the run left them."""
        last = F.max(F.struct("paid_at", "payment_id", "remaining_net_amt",
                              "total_recovered_amt", "acpr_status"))
        return (self.accepted().groupBy(*RK)
                .agg(last.alias("_last"), F.count(F.lit(1)).alias("accepted"))
                .select(*RK, F.col("_last.remaining_net_amt").alias("acpr_net_amt"),
                        F.col("_last.total_recovered_amt").alias("acpr_recov_amt"),
                        F.col("_last.acpr_status").alias("acpr_sts"), "accepted"))

    def next_receivables(self) -> DataFrame:
        b = self.balances().select(*RK, F.col("acpr_net_amt").alias("_net"),
                                   F.col("acpr_recov_amt").alias("_recov"),
                                   F.col("acpr_sts").alias("_sts"), F.lit(True).alias("_hit"))
        cols = self.receivables.columns
        return (self.receivables.join(b, RK, "left")
                .withColumn("acpr_net_amt", F.when(F.col("_hit"), F.col("_net"))
                            .otherwise(F.col("acpr_net_amt")))
                .withColumn("acpr_recov_amt", F.when(F.col("_hit"), F.col("_recov"))
                            .otherwise(F.col("acpr_recov_amt")))
                .withColumn("acpr_sts", F.when(F.col("_hit"), F.col("_sts"))
                            .otherwise(F.col("acpr_sts")))
                .select(*cols))

    def history(self) -> DataFrame:
        """One R/RECOVERY event per accepted payment."""
        return self.accepted().select(
            "payment_id", *RK, F.col("paid_at").alias("acrh_create_dt"),
            F.lit("R").alias("acrh_event_type"), F.col("recov_amt").alias("acrh_amt"),
            F.lit("RECOVERY").alias("acrh_mctr_rsn"))

    def receipts(self) -> DataFrame:
        """A receipt per accepted payment."""
        orig = self.receivables.select(*RK, "acpr_orig_amt")
        return (self.accepted().join(orig, RK, "left")
                .select("payment_id", "clcl_id", "prpr_id", "acpr_ref_id", "acpr_orig_amt",
                        F.col("recov_amt").alias("current_recovery_amt"),
                        "total_recovered_amt", "remaining_net_amt", "acpr_status"))


def apply_recoveries(payments: DataFrame, claim_links: DataFrame,
                     receivables: DataFrame) -> RecoveryRun:
    """Plan a recovery run: screen, resolve and apply every payment in order."""
    screened = screen_recovery_payments(payments)
    valid = screened.where(F.col("error_code").isNull())
    cands = candidate_receivables(valid, claim_links, receivables)
    labels = _components(cands)
    first_key = F.concat_ws("|", *[F.col("cands")[0][c] for c in RK])
    work = (valid.join(cands.withColumn("rk", first_key), ["clcl_id", "prpr_id"])
            .join(labels, "rk", "left")
            .select("payment_id", "paid_at", "recov_amt", "cands",
                    F.coalesce("label", "rk").alias("label"), F.col("label").isNotNull().alias("tied")))
    n = int(payments.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # A balance that is not known or beyond whole numbers is left to the steps below.
    plain = ~F.col("tied") & F.coalesce(F.abs(F.col("cands")[0]["acpr_net_amt"]) < _MOST // _SCALE, F.lit(False))
    one_by_one = (work.where(~plain).repartition(n, "label")
                  .sortWithinPartitions("label", "paid_at", "payment_id")
                  .mapInPandas(_fold_batches, _FOLD_SCHEMA))
    folded = _settle(work.where(plain), n).unionByName(one_by_one)
    base = screened.select("payment_id", "paid_at", "clcl_id", "prpr_id", "recov_amt",
                           F.col("error_code").alias("_screen"))
    outcomes = (base.join(folded, "payment_id", "left")
                .select("payment_id", "paid_at", "clcl_id", "prpr_id", "recov_amt",
                        F.coalesce("_screen", "error_code",
                                   F.when(F.col("remaining_net_amt").isNull()
                                          & F.col("acpr_status").isNull(), F.lit(50004))
                                   ).alias("error_code"),
                        *[F.when(F.col("_screen").isNull(), F.col(c)).alias(c) for c in RK],
                        "remaining_net_amt", "total_recovered_amt", "acpr_status")
                .withColumn("error_message", _message(F.col("error_code"))))
    return RecoveryRun(outcomes, receivables)


def refusal_summary(outcomes: DataFrame) -> DataFrame:
    """Payments and amount per outcome code (NULL = accepted)."""
    return (outcomes.groupBy("error_code")
            .agg(F.count(F.lit(1)).alias("payments"),
                 F.sum("recov_amt").cast(MONEY).alias("amount")))
