"""Recovery likelihood model: held-out accuracy on made-up data with a known
signal, and a scoring run over a snapshot."""

import os
import random

from pyspark.sql import Observation
from pyspark.sql import functions as F

from payerflow.operators import scoring
from payerflow.queries import reports as qr


def test_model_learns_a_clear_signal(spark):
    rng = random.Random(3)
    rows = []
    # Made-up closed receivables: small denied debts are repaid, large reduced ones are not.
    for i in range(600):
        small = rng.random() < 0.5
        feats = {f: 0.0 for f in scoring.FEATURES}
        feats["log_orig"] = rng.uniform(1, 3) if small else rng.uniform(5, 8)
        feats["is_denied"] = 1.0 if small else 0.0
        feats["linked_claims"] = float(rng.randint(1, 3))
        rows.append((f"ARI{i:07d}", "MO", "M", "P1", "I", 0.0, 0.0, *feats.values(),
                     1.0 if small else 0.0))
    cols = ["acpr_ref_id", "acpr_type", "acpr_sub_type", "acpr_payee_id", "acpr_sts",
            "acpr_net_amt", "acpr_orig_amt", *scoring.FEATURES, "label"]
    df = spark.createDataFrame(rows, cols)
    model = scoring.train_recovery_model(df, held_out=0.25)
    assert model.auc_held_out is not None and model.auc_held_out > 0.95


def test_scores_every_active_receivable(spark):
    snap = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    scored = qr.recovery_likelihood_model(spark, snap)
    active = spark.read.parquet(os.path.join(snap, "receivables.parquet")).where("acpr_sts = 'A'")
    assert scored.count() == active.count()
    bad = scored.where((F.col("repay_probability") < 0) | (F.col("repay_probability") > 1)
                       | F.col("repay_probability").isNull()).count()
    assert bad == 0


def test_scores_in_a_session_that_observed_rows(spark):
    seen = Observation()
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("rows")).collect()
    assert seen.get == {"rows": 3}
    # Made-up receivables: large debts are not repaid.
    rows = [(f"ARI{i:07d}", "MO", "M", "P1", "A" if i % 5 == 0 else "I", 1.0, *[float(i % 7)] * len(scoring.FEATURES),
             None if i % 5 == 0 else float(i % 7 < 3)) for i in range(100)]
    features = spark.createDataFrame(rows, [*scoring.RK, "acpr_payee_id", "acpr_sts", "acpr_net_amt", *scoring.FEATURES, "label"])
    model = scoring.train_recovery_model(features)
    assert model.auc_held_out > 0.95
    assert model.score(features).where("repay_probability between 0 and 1").count() == 20
