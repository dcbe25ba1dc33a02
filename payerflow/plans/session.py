"""Shared-storage locations a job may write to.

Lineage is cut and job state kept in the folder the cluster names in
``spark.checkpoint.dir`` (a shared file system, never a machine-local
temporary folder).  Only a session that runs on one machine may go without
that setting; it then uses a folder under the SQL warehouse.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set from its configuration."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = f"{warehouse.rstrip('/')}/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark).rstrip('/')}/payerflow/{job}-{uuid.uuid4().hex}"


def store_and_reread(df: DataFrame, job: str, by: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet to the shared checkpoint folder and read it back.

    This cuts the lineage as a checkpoint does, but the rows are computed once
    and later steps read only the columns they use.  Rows are kept apart by the
    column ``by``, if given, so that a filter on it reads only its own.
    """
    folder = run_folder(df.sparkSession, job)
    df.write.parquet(folder, partitionBy=by)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
