"""Streaming readers of snapshot tables.

A table that lands as one Parquet file per delivery in a folder is read
with that folder as the source and a file-name filter; a table kept as its
own folder of part files is read directly.  Schemas are always declared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from payerflow.sources import schemas


#: Input of one micro-batch, about.
BATCH_BYTES = 1 << 30


def stream_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Stream table ``name`` from ``folder``, about BATCH_BYTES per micro-batch."""
    reader = (spark.readStream.schema(schemas.SOURCE_TABLES[name])
              .option("maxBytesPerTrigger", BATCH_BYTES))
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    for own in (f"{folder.rstrip('/')}/{name}.parquet", f"{folder.rstrip('/')}/{name}"):
        path = jvm.org.apache.hadoop.fs.Path(own)
        if path.getFileSystem(conf).isDirectory(path):
            return reader.parquet(own)
    return reader.option("pathGlobFilter", f"{name}*.parquet").parquet(folder)
