"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payerflow.plans.session import store_and_reread


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (src, dst) with the smallest node it reaches.

    Returns one row (node, component) per node that has an edge to another
    node; self loops, repeated edges and rows with a null end are ignored.
    Nodes may be of any type that can be ordered.

    Each round hangs every node's larger neighbours, then its smaller ones,
    under the smallest node of the neighbourhood.  That contracts long chains
    exponentially and never gathers a node's neighbours in one row: a node
    with very many edges costs a partially aggregated minimum and a join that
    adaptive execution can split.  Every round is written to the shared
    checkpoint folder, so a lost executor does not replay earlier rounds.
    """
    spark = edges.sparkSession
    kind = edges.schema["src"].dataType
    links = _distinct(edges.where(F.col("src") != F.col("dst")).select(
        F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")))
    links, state = _stored(links)
    while state[0]:
        both = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        hung = _hang(both, F.col("dst") > F.col("src"))
        links, new_state = _stored(_hang(hung, F.lit(True), keep_centre=True))
        if new_state == state:
            break
        state = new_state
    stars = links.select(F.col("src").alias("node"), F.col("dst").alias("component"))
    centres = links.select(F.col("dst").alias("node"), F.col("dst").alias("component")).distinct()
    if not state[0]:
        return spark.createDataFrame([], stars.schema)
    return stars.unionByName(centres).select(F.col("node").cast(kind), F.col("component").cast(kind))


def _distinct(links: DataFrame) -> DataFrame:
    return links.where(F.col("src") != F.col("dst")).distinct()


def _hang(links: DataFrame, moved, keep_centre: bool = False) -> DataFrame:
    """Link the neighbours that ``moved`` selects to their node's smallest neighbour.

    With ``keep_centre`` the node itself is linked to that neighbour too.
    """
    lowest = links.groupBy("src").agg(F.min("dst").alias("low")).select(
        "src", F.least("src", "low").alias("low"))
    out = links.join(lowest, "src").where(moved).select(F.col("dst").alias("src"),
                                                        F.col("low").alias("dst"))
    if keep_centre:
        out = out.unionByName(lowest.select("src", F.col("low").alias("dst")))
    return _distinct(out)


def _stored(links: DataFrame) -> tuple[DataFrame, tuple]:
    """Write the edges; return them with their number and a checksum."""
    links = store_and_reread(links, "components")
    row = links.agg(F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
    return links, tuple(row)
