"""payerflow: a Spark-native medical claims engine.

It builds member and provider masters, stages and adjudicates submitted
claims, prices claim lines, opens provider receivables, applies provider
repayments, runs the collection-letter cycle and writes off small closed
balances, keeping reject, history and audit tables along the way.  Every
step is a DataFrame transformation; jobs in :mod:`payerflow.plans` chain
them and write versioned table snapshots.
"""

__version__ = "0.1.0"
