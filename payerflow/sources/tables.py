"""Read the claims snapshot with declared schemas.

Every reader names its columns and types up front, so a drifting file fails
loudly instead of being silently re-typed, and Parquet scans read only the
columns a plan asks for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payerflow.sources import schemas


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under a snapshot folder."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one snapshot table with its declared schema."""
    schema = schemas.SOURCE_TABLES[name]
    return spark.read.schema(schema).parquet(table_path(root, name))


def read_person_feed(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Read the member feed exactly as delivered.

    The feed arrives as comma-separated text with a header line or as
    Parquet.  Either way the schema is declared, every row is kept (repeats
    included) and no value is trimmed, re-cased or parsed: ``dob`` stays
    text.
    """
    fmt = fmt or ("csv" if path.lower().endswith((".csv", ".txt")) else "parquet")
    reader = spark.read.schema(schemas.PERSON_RAW)
    if fmt == "csv":
        return (reader.option("header", True)
                .option("ignoreLeadingWhiteSpace", False)
                .option("ignoreTrailingWhiteSpace", False)
                .option("nullValue", None)
                .option("emptyValue", "")
                .option("escape", '"')
                .option("mode", "PERMISSIVE")
                .csv(path))
    return reader.parquet(path)


def read_feed_lines(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Read a delimited member feed: (its rows, its malformed lines).

    A line ends at a line feed only and every comma separates fields; quotes
    mean nothing.  It is well formed if it has all the feed's fields and starts
    with a 64-bit integer.  Other lines come back whole with a reason: FIELDS
    for a wrong number of fields, else ID.  Header and empty lines are left
    out; an empty field is NULL.
    """
    names = schemas.PERSON_RAW.fieldNames()
    lines = spark.read.option("lineSep", "\n").text(path).where(~F.col("value").isin("", ",".join(names)))
    # A minus limit keeps empty fields at the end.
    parsed = lines.select("value", F.split("value", ",", -1).alias("fields"))
    number = F.when(F.col("fields")[0].rlike(r"\A-?[0-9]+\z"), F.col("fields")[0]).try_cast("long")
    checked = parsed.select("value", "fields", F.when(F.size("fields") != len(names), "FIELDS")
                            .when(number.isNull(), "ID").alias("reason"))
    rows = checked.where("reason IS NULL").select(
        *[F.nullif(F.col("fields")[i], F.lit("")).cast(f.dataType).alias(f.name) for i, f in enumerate(schemas.PERSON_RAW.fields)])
    return rows, checked.where("reason IS NOT NULL").select(F.col("value").alias("line"), "reason")


class Snapshot:
    """Lazy access to the tables of one snapshot folder.

    ``snap.claims`` reads ``<root>/claims.parquet`` with its schema the first
    time it is used; tables can be replaced with ``with_tables`` so that a
    job can run on the state an earlier job left.
    """

    def __init__(self, spark: SparkSession, root: str | None = None, **frames: DataFrame):
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = dict(frames)
        self._replaced = set(frames)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.table(name)

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            if name in schemas.SOURCE_TABLES and self.root is not None:
                if name == "person_raw":
                    self._frames[name] = read_person_feed(
                        self.spark, table_path(self.root, name), "parquet")
                else:
                    self._frames[name] = read_table(self.spark, self.root, name)
            elif name in schemas.STATE_TABLES:
                self._frames[name] = self.spark.createDataFrame(
                    [], schemas.STATE_TABLES[name])
            else:
                raise KeyError(f"no table {name!r} in this snapshot")
        return self._frames[name]

    def is_stored(self, name: str) -> bool:
        """Whether the table is read as it lies in the snapshot's folder."""
        return self.root is not None and name not in self._replaced

    def is_given(self, name: str) -> bool:
        """Whether the table's rows were handed to this snapshot."""
        return name in self._replaced

    def with_tables(self, **frames: DataFrame) -> "Snapshot":
        merged = {name: self._frames[name] for name in self._replaced} | frames
        return Snapshot(self.spark, self.root, **merged)
