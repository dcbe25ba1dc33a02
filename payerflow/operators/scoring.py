"""Likelihood that a provider repays an active receivable in full.

A logistic regression (Spark ML, trained with distributed tree
aggregation) learns from closed receivables whether the provider repaid
the original amount; it then scores the active ones.  Features are what is
known when a receivable is opened: its amount and type, its provider's class
and its linked claims.  Its payments and holds, and how its provider's other
debts ended, come with or after the outcome and are left out.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payerflow.plans.session import run_folder

RK = ["acpr_ref_id", "acpr_type", "acpr_sub_type"]

FEATURES = ["log_orig", "is_denied", "is_va", "is_par", "is_non_par", "linked_claims",
            "log_claim_charge", "payable_share"]


def receivable_features(receivables: DataFrame, claim_links: DataFrame, claims: DataFrame,
                        classes: DataFrame) -> DataFrame:
    """One row per receivable with its model features and, when closed, its label."""
    z = lambda c: F.coalesce(F.col(c), F.lit(0))
    linked = (claim_links.select("acpr_ref_id", "clcl_id")
              .join(claims.select("clcl_id", "clcl_tot_chg", "clcl_tot_payable"), "clcl_id")
              .groupBy("acpr_ref_id")
              .agg(F.count(F.lit(1)).alias("linked_claims"),
                   F.sum("clcl_tot_chg").cast("double").alias("claim_charge"),
                   F.sum("clcl_tot_payable").cast("double").alias("claim_payable")))
    orig = z("acpr_orig_amt").cast("double")
    return (receivables
            .join(linked, "acpr_ref_id", "left")
            .join(classes.select(*RK, "provider_class"), RK, "left")
            .select(*RK, "acpr_payee_id", "acpr_sts", "acpr_net_amt", "acpr_orig_amt",
                    F.log1p(F.greatest(orig, F.lit(0.0))).alias("log_orig"),
                    (F.col("acpr_type") == "MO").cast("double").alias("is_denied"),
                    (F.col("provider_class") == "VA").cast("double").alias("is_va"),
                    (F.col("provider_class") == "PAR").cast("double").alias("is_par"),
                    (F.col("provider_class") == "NON-PAR").cast("double").alias("is_non_par"),
                    z("linked_claims").cast("double").alias("linked_claims"),
                    F.log1p(F.greatest(F.coalesce("claim_charge", F.lit(0.0)), F.lit(0.0)))
                    .alias("log_claim_charge"),
                    F.when(F.col("claim_charge") > 0, F.col("claim_payable") / F.col("claim_charge"))
                    .otherwise(0.0).alias("payable_share"),
                    F.when(F.col("acpr_sts") == "I",
                           (z("acpr_recov_amt") >= z("acpr_orig_amt")).cast("double"))
                    .alias("label"))
            .na.fill(0.0, subset=FEATURES))


@dataclass
class RecoveryModel:
    model: PipelineModel
    auc_held_out: float | None

    def score(self, features: DataFrame) -> DataFrame:
        """Probability of full repayment for each active receivable."""
        active = features.where(F.col("acpr_sts") == "A")
        return (self.model.transform(active)
                .select(*RK, "acpr_payee_id", "acpr_net_amt",
                        vector_to_array("probability")[1].alias("repay_probability")))


def _fit(pipeline: Pipeline, rows: DataFrame) -> PipelineModel:
    """The fitted pipeline, stored and loaded again.

    A model fresh from training keeps its training summary and with it the
    session, which Spark can't send to tasks once any rows have been observed
    in it.  A loaded model has no summary.
    """
    folder = run_folder(rows.sparkSession, "recovery-model")
    pipeline.fit(rows).save(folder)
    return PipelineModel.load(folder)


def train_recovery_model(features: DataFrame, held_out: float = 0.2, seed: int = 7) -> RecoveryModel:
    """Fit on closed receivables; report the area under ROC on a held-out share."""
    closed = features.where(F.col("label").isNotNull())
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])
    auc = None
    if held_out:
        train, test = closed.randomSplit([1 - held_out, held_out], seed)
        if train.select("label").distinct().count() == 2 and test.select("label").distinct().count() == 2:
            fitted = _fit(pipeline, train)
            auc = BinaryClassificationEvaluator(labelCol="label").evaluate(fitted.transform(test))
    return RecoveryModel(_fit(pipeline, closed), auc)
