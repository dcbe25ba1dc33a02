"""Exact duplicates through an extendible-hash index kept on shared files.

The index has one entry per distinct text, placed by the leading bits of the
text's 64-bit hash.  Its directory starts as one bucket and doubles: a bucket
with more entries than it may hold is split by one more bit, and so on until
all fit.  Every row is sent to its bucket through the directory, and duplicates
are found there: a bucket belongs to one task at a time, which owns its range of
hashes.  Different texts with the same hash form a chain, whose links are told
apart by the bytes of their SHA-256 digests.

A stored index can be extended: a later batch of documents is matched against
the entries alone, without the texts that came before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payerflow.plans.session import store_and_reread

#: Entries that one bucket of the index may hold.
BUCKET_ENTRIES = 50_000
_DEEPEST = 24
#: Stands for a missing doc_id, so that rows with one come first.
_NO_ID = (1 << 63) - 1


def normalised(text: str):
    """The text with every run of ASCII white space replaced by one space."""
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _keyed(docs: DataFrame, *carried) -> DataFrame:
    """Every row's place in the index: text_hash, text_sha256 and keep_id, its own id."""
    text = normalised("text")
    # Declared never null, or joins would compute the digest once more to filter it.
    digest = F.coalesce(F.sha2(text, 256), F.lit(""))
    return docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("keep_id"),
                       F.xxhash64(text).alias("text_hash"), digest.alias("text_sha256"), *carried)


def leaf_of(depth: int):
    """The leading ``depth`` bits of a row's hash."""
    return F.shiftrightunsigned("text_hash", 64 - depth) if depth else F.lit(0).cast("long")


def directory_depth(n_rows: int, capacity: int) -> int:
    """Bits at which even crowded hashes fit their buckets."""
    return min(_DEEPEST, (n_rows // capacity).bit_length() + 2)


def bucket_directory(rows: DataFrame, deepest: int, capacity: int = BUCKET_ENTRIES) -> DataFrame:
    """Which bucket holds which hashes: (leaf, depth, bucket, n_entries).

    ``leaf`` is the leading ``deepest`` bits of a hash, and ``bucket`` the first
    ``depth`` of those bits.  Copies of a text take one entry, so entries are
    estimated by counting distinct hashes.  The directory has a few rows per
    ``capacity`` entries.
    """
    leaves = rows.groupBy(leaf_of(deepest).alias("leaf")).agg(F.approx_count_distinct("text_hash").alias("n"))
    # Every leaf counts towards the bucket it would be in at each depth.
    chain = leaves.select("leaf", "n", F.explode(F.sequence(F.lit(0), F.lit(deepest))).alias("depth")).withColumn(
        "bucket", F.expr(f"shiftright(leaf, {deepest} - depth)"))
    sizes = chain.groupBy("depth", "bucket").agg(F.sum("n").alias("n_entries"))
    fitting = sizes.where((F.col("n_entries") <= capacity) | (F.col("depth") == deepest))
    return (chain.join(fitting, ["depth", "bucket"]).groupBy("leaf")
            .agg(F.min(F.struct("depth", "bucket", "n_entries")).alias("b")).select("leaf", "b.*"))


def _stored_hashes(docs: DataFrame) -> DataFrame:
    """The documents' places, written down so that the texts are read and hashed once."""
    return store_and_reread(_keyed(docs), "text-hashes")


def build_index(docs: DataFrame, capacity: int = BUCKET_ENTRIES, stored: DataFrame | None = None) -> DataFrame:
    """Write the index of ``docs``, on top of a ``stored`` one if given, and return it.

    Entries: depth and number of the bucket, text_hash, text_sha256 (of the
    normalised text), keep_id (smallest doc_id with that text; the largest long
    if no row has one) and group_size.
    """
    return _index_of(_stored_hashes(docs), capacity, stored)


def _index_of(hashes: DataFrame, capacity: int, stored: DataFrame | None) -> DataFrame:
    rows = hashes.withColumn("group_size", F.lit(1).cast("long"))
    if stored is not None:
        rows = rows.unionByName(stored.select(rows.columns))
    deepest = directory_depth(rows.count(), capacity)
    directory = store_and_reread(bucket_directory(rows, deepest, capacity).drop("n_entries"), "text-directory")
    entries = (rows.withColumn("leaf", leaf_of(deepest)).join(directory, "leaf")
               .groupBy("depth", "bucket", "text_hash", "text_sha256")
               .agg(F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")))
    return store_and_reread(entries.repartition("depth", "bucket").sortWithinPartitions("depth", "bucket", "text_hash"),
                            "text-index")


def exact_duplicates(docs: DataFrame, capacity: int = BUCKET_ENTRIES, stored: DataFrame | None = None) -> DataFrame:
    """Find for every document the one that stays of those with the same text.

    Texts are the same when they are identical after each run of ASCII white
    space (space, tab, line feed, vertical tab, form feed, carriage return)
    is replaced by one space; a null text counts as empty.

    Returns one row per input row: doc_id, keep_id (smallest doc_id with that
    text), group_size (rows with that text), kept (doc_id equals keep_id) and
    text_sha256 of the normalised text.  With a ``stored`` index, the documents
    it was built from count too.  Rows that repeat a doc_id with the
    same text share its decision; a row without doc_id is kept only if no row
    with that text has one.  Columns other than doc_id and text are ignored,
    and an empty table gives an empty result.
    """
    hashes = _stored_hashes(docs)
    index = _index_of(hashes, capacity, stored).drop("depth", "bucket")
    return hashes.withColumnRenamed("keep_id", "own_id").join(index, ["text_hash", "text_sha256"]).select(
        F.expr(f"nullif(own_id, {_NO_ID})").alias("doc_id"), F.expr(f"nullif(keep_id, {_NO_ID})").alias("keep_id"),
        "group_size", (F.col("own_id") == F.col("keep_id")).alias("kept"), "text_sha256")


def drop_exact_duplicates(docs: DataFrame, capacity: int = BUCKET_ENTRIES) -> DataFrame:
    """The documents with one row for each distinct text, all columns kept.

    The row with the smallest doc_id stays (of repeated rows, one), as the
    index of :func:`build_index` has it.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document_row")
    # Ids are part of the key, so thousands of copies of one text don't meet in one task.
    key = ["keep_id", "text_hash", "text_sha256"]
    return (_keyed(docs, row).join(build_index(docs, capacity).select(key), key, "left_semi")
            .dropDuplicates(key).select("document_row.*"))
