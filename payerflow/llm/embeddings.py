"""Near-duplicate embeddings by random-hyperplane hashing.

Each hash table cuts the space with its own random hyperplanes; the sides that
a vector lies on name its bucket.  Vectors at a small angle fall into the same
bucket of at least one table with near certainty.  The more vectors there are,
the more planes a table has, so that unrelated ones seldom meet, and the more
tables make up for it.  Within a bucket cosines are computed in double
precision, block by block, so a bucket may be of any size.  Links then chain
into groups over the whole table.
"""

from __future__ import annotations

import itertools
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payerflow.functions.components import connected_components
from payerflow.plans.session import store_and_reread

#: Vectors of a bucket that are compared at once.
BLOCK = 1024
#: Chance that a pair at the least cosine shares no bucket.
MISSED = 5e-6
#: Planes on top of those that give every vector of a label a bucket of its own.
_SPARE_PLANES = 4
_SMALL_BUCKET = 16


def hash_sizes(most_vectors: int, least_cosine: float) -> tuple[int, int]:
    """Hash tables, and planes in each, for so many vectors of one label."""
    planes = min(max(most_vectors, 2).bit_length() + _SPARE_PLANES, 62)
    together = (1 - math.acos(max(-1.0, min(least_cosine, 1.0))) / math.pi) ** planes
    tables = 1 if together > 1 - MISSED else math.ceil(math.log(MISSED) / math.log1p(-together))
    return tables, planes


def _code_batches(tables: int, planes: int):
    """The bucket of every vector in every table; null if it has no direction."""
    def run(batches):
        cuts = {}
        for batch in batches:
            codes = []
            for value in batch.column("embedding"):
                vector = np.array([np.nan if x is None else x for x in value.as_py() or []], float)
                length = np.linalg.norm(vector) if np.isfinite(vector).all() else 0.0
                if not 0 < length < np.inf:
                    codes.append(None)
                    continue
                if len(vector) not in cuts:
                    cuts[len(vector)] = np.random.default_rng(len(vector)).standard_normal((tables * planes, len(vector)))
                sides = (cuts[len(vector)] @ (vector / length) > 0).reshape(tables, planes)
                codes.append(sides @ (1 << np.arange(planes)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(i) for i in range(batch.num_columns)] + [pa.array(codes, pa.list_(pa.int64()))],
                names=[*batch.schema.names, "codes"])
    return run


def _whole_blocks(batches):
    """Join sorted batches so that no block is cut; blocks of one vector length at a time."""
    held = None
    for batch in itertools.chain(batches, [None]):
        rows = pa.Table.from_batches([b for b in (held, batch) if b is not None]).combine_chunks() if held or batch else None
        if rows is None or not rows.num_rows:
            continue
        keys = np.array([rows.column(c).to_numpy() for c in ("width", "key_1", "key_2")])
        starts = np.concatenate([[0], np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1, [rows.num_rows]])
        if batch is not None:
            held = rows.slice(starts[-2]).combine_chunks().to_batches()[0]
            starts = starts[:-1]
        widths = keys[0, starts[:-1]]
        for width in np.unique(widths):
            own = np.flatnonzero(widths == width)
            first, last = starts[own[0]], starts[own[-1] + 1]
            yield rows.slice(first, last - first), np.append(starts[own], last) - first


def _pairs(starts: np.ndarray):
    """All pairs of rows that share a block, for blocks of any size below the large ones."""
    sizes = np.diff(starts)
    left_over = np.repeat(starts[1:], sizes) - np.arange(starts[0], starts[-1]) - 1
    left_over[np.repeat(sizes > _SMALL_BUCKET, sizes)] = 0
    for step in range(1, _SMALL_BUCKET):
        one = np.flatnonzero(left_over >= step)
        if len(one):
            yield one, one + step


def _spread(links: np.ndarray) -> np.ndarray:
    """The first row that each row reaches over a symmetric link matrix."""
    label = np.arange(len(links))
    while True:
        lower = np.minimum(label, np.where(links, label[None, :], len(links)).min(axis=1, initial=len(links)))
        lower = lower[lower]
        if (lower == label).all():
            return label
        label = lower


def _compare(least: float):
    """Links within each block, which is part of a bucket or two parts of a large one.

    A pair that meets in several tables counts in the first of them only.
    Returns each row's number of links (copies counted) and a row that its
    links lead to, as (node, n_links, reaches).
    """
    def run(batches):
        for rows, starts in _whole_blocks(batches):
            n = rows.num_rows
            node, copies, side, table, across = (rows.column(c).to_numpy() for c in ("node", "copies", "side", "table", "across"))
            vectors, codes = (rows.column(c).combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(n, -1)
                              for c in ("embedding", "codes"))
            vectors = vectors.astype(float)
            vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
            linked, reaches = np.zeros(n, np.int64), np.arange(n)

            def link(a, b):
                # The first table in which the two share a bucket.
                first = (codes[a] == codes[b]).argmax(axis=1) == table[a]
                np.add.at(linked, a[first], copies[b[first]])
                np.add.at(linked, b[first], copies[a[first]])

            ends = []
            for a, b in _pairs(starts):
                near = (np.einsum("ij,ij->i", vectors[a], vectors[b]) >= least) & (~across[a] | (side[a] != side[b]))
                ends.append((a[near], b[near]))
                link(a[near], b[near])
            for start, end in zip(starts, starts[1:]):
                if end - start > _SMALL_BUCKET:
                    own = slice(start, end)
                    near = vectors[own] @ vectors[own].T >= least
                    np.fill_diagonal(near, False)
                    if across[start]:
                        near &= side[own, None] != side[None, own]
                    ends.append((np.arange(start, end), start + _spread(near)))
                    for earlier in range(table[start]):
                        near &= codes[own, earlier, None] != codes[None, own, earlier]
                    linked[own] += near @ copies[own]
            if not ends:
                continue
            a, b = (np.concatenate(x) for x in zip(*ends))
            while (reaches[a] != reaches[b]).any():
                low = np.minimum(reaches[a], reaches[b])
                np.minimum.at(reaches, a, low)
                np.minimum.at(reaches, b, low)
                reaches = reaches[reaches]
            found = (linked > 0) | (reaches != np.arange(n))
            yield pa.RecordBatch.from_arrays([pa.array(node[found]), pa.array(linked[found]), pa.array(node[reaches[found]])],
                                             names=["node", "n_links", "reaches"])
    return run


def near_duplicate_vectors(vectors: DataFrame, least_cosine: float = 0.98) -> DataFrame:
    """Group vectors with the same label whose cosine is at least ``least_cosine``.

    ``vectors`` needs vec_id, embedding (numbers) and label; other columns are
    ignored.  Returns one row per input row: vec_id, n_links (other vectors
    linked directly), component_id (smallest vec_id reachable by links, itself
    included) and kept (vec_id equals component_id).

    Vectors that are null, empty or zero, or hold null, NaN or infinite parts,
    link with nothing, nor do those without a label or of different lengths.
    Equal vectors are compared once and counted as often as they occur.  A
    row without vec_id counts as a link of others but names no group.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding", "label")
    same = ["label", "embedding"]
    classes = store_and_reread(
        rows.where("label IS NOT NULL AND embedding IS NOT NULL").groupBy(*same)
        .agg(F.min("vec_id").alias("lowest_id"), F.count("*").alias("copies"))
        .withColumn("node", F.monotonically_increasing_id()), "vector-classes")
    most = classes.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    coded = store_and_reread(classes.mapInArrow(
        _code_batches(*hash_sizes(most, least_cosine)),
        f"label {rows.schema['label'].dataType.simpleString()}, embedding {rows.schema['embedding'].dataType.simpleString()}, "
        "lowest_id long, copies long, node long, codes array<long>"), "vector-codes")
    sound = coded.where("codes IS NOT NULL").withColumn("width", F.size("embedding"))
    places = sound.select("node", "label", "width", F.posexplode("codes").alias("table", "code"))
    bucket = ["label", "width", "table", "code"]
    shared = places.groupBy(*bucket).agg(F.count("*").alias("n")).where("n > 1")
    # A large bucket is cut into blocks, and every two blocks meet in a task of their own.
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    members = (places.join(shared, bucket).withColumn("n_blocks", blocks)
               .withColumn("side", F.pmod(F.xxhash64("node"), F.col("n_blocks")).cast("int"))
               .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
               .select("node", *bucket, "side", F.least("side", "other").alias("low"),
                       F.greatest("side", "other").alias("high"))
               .withColumn("across", F.col("low") != F.col("high")))
    block = [*bucket, "low", "high"]
    keys = {"key_1": F.xxhash64(*block), "key_2": F.xxhash64(F.lit(2), *block)}
    compared = (members.withColumns(keys).select("node", "width", *keys, "table", "side", "across")
                .join(sound.select("node", "embedding", "copies", "codes"), "node")
                .repartition(*keys).sortWithinPartitions("width", *keys)
                .mapInArrow(_compare(least_cosine), "node long, n_links long, reaches long"))
    found = store_and_reread(compared, "vector-links")
    groups = connected_components(found.select(F.col("node").alias("src"), F.col("reaches").alias("dst")))
    counts = found.groupBy("node").agg(F.sum("n_links").alias("linked"))
    named = sound.select("node", *same, "lowest_id", "copies").join(groups, "node", "left").join(counts, "node", "left")
    named = named.withColumn("component", F.coalesce("component", "node"))
    lowest = named.groupBy("component").agg(F.min("lowest_id").alias("component_id"))
    answers = named.join(lowest, "component").select(
        *same, (F.col("copies") - 1 + F.coalesce("linked", F.lit(0))).alias("n_links"), "component_id")
    return (rows.join(answers, same, "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))
