"""Near-duplicate documents by circulant MinHash.

Two permutations make a whole signature: the first shuffles a document's
shingles, the second, shifted round by one more place each time, gives every
coordinate.  Shifting means that the coordinates of one shingle are a
contiguous run of the second permutation's table, so a signature is the
minimum over a few table slices.

Coordinates are grouped into bands.  Documents that share a band are sorted by
their following bands, which puts the most alike next to each other, and are
compared with their neighbours and with the band's first document.  That keeps
the number of comparisons in proportion to the documents even where thousands
share a band, and small bands are compared in full.  Every comparison that the
signatures do not rule out is confirmed on the full shingle sets.

Neighbours link nearly all of a large band.  What they leave apart is then
compared with the whole band, in blocks, so no two documents that share a band
stay apart without having been compared or linked through others.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payerflow.functions.components import connected_components
from payerflow.llm.words import WordHasher, shingles, text_slices
from payerflow.plans.session import store_and_reread

BANDS, ROWS = 24, 4
COORDINATES = BANDS * ROWS
_UNIVERSE_BITS = 20

#: Bands with at most so many documents are compared in full; in larger ones
#: each document meets so many neighbours on either side, and the first.
_SMALL_BAND = 8
_NEIGHBOURS = 4

#: Documents, and shingles of theirs, of a large band that are compared at once.
_BLOCK, _BLOCK_SHINGLES = 1024, 1 << 21

#: Standard errors below the threshold at which a pair's signatures rule it out.
_SIGNATURE_SLACK = 4.5


class _Sketcher:
    """Signatures from one shuffled and one circularly shifted permutation."""

    def __init__(self):
        size = 1 << _UNIVERSE_BITS
        second = np.random.default_rng(20_240_607).permutation(size).astype(np.uint32)
        self.shifted = np.lib.stride_tricks.sliding_window_view(
            np.concatenate([second, second[:COORDINATES]]), COORDINATES)

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        place = (hashes >> np.uint64(64 - _UNIVERSE_BITS)).astype(np.int64)
        first = (place * 0x5DEECE66D + 11) & ((1 << _UNIVERSE_BITS) - 1)
        out = np.full(COORDINATES, np.iinfo(np.uint32).max, np.uint32)
        for at in range(0, len(first), 512):
            np.minimum(out, self.shifted[first[at: at + 512]].min(axis=0), out=out)
        return out


def _sketch_batches(shingle_size: int):
    def run(batches):
        hasher, sketcher = WordHasher(), _Sketcher()
        for batch in batches:
            for first, texts in text_slices(batch.column("text")):
                sets = shingles(*hasher(texts), shingle_size)
                signatures = np.array([sketcher(s) for s in sets], np.uint32)
                bands = np.array([
                    [int.from_bytes(hashlib.blake2b(bytes([b]) + row[b * ROWS: (b + 1) * ROWS].tobytes(),
                                                    digest_size=8).digest(), "little", signed=True)
                     for b in range(BANDS)] if len(s) else [0] * BANDS
                    for s, row in zip(sets, signatures)], np.int64)
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(first, len(texts)),
                    batch.column("text_key").slice(first, len(texts)),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None
                              for s in sets], pa.binary()),
                    pa.array([row.astype(np.uint8).tobytes() for row in signatures], pa.binary()),
                    pa.ListArray.from_arrays(np.arange(0, bands.size + 1, BANDS, np.int32), bands.ravel()),
                ], names=["doc_id", "text_key", "n_shingles", "set_id", "signature", "bands"])
    return run


def _neighbour_batches(batches):
    """Pair each row with others of its band; rows come sorted by band and similarity.

    Rows are read ahead in blocks that end with a band, unless a band is
    longer than a block.
    """
    held, pivot = None, None
    for batch in batches:
        key, doc = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
        if held is not None:
            key, doc = np.concatenate([held[0], key]), np.concatenate([held[1], doc])
        fresh = 0 if held is None else len(held[0])
        starts = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
        run = np.cumsum(np.bincount(starts, minlength=len(key))) - 1
        first = doc[starts]
        if pivot is not None and len(key) and pivot[0] == key[0]:
            first[0] = pivot[1]
        left, right = [first[run[fresh:]]], [doc[fresh:]]
        place = np.arange(len(key)) - starts[run]
        for step in range(1, _SMALL_BAND):
            later = np.arange(max(fresh, step), len(key))
            later = later[(run[later] == run[later - step])
                          & ((step <= _NEIGHBOURS) | (place[later] < _SMALL_BAND))]
            left.append(doc[later - step])
            right.append(doc[later])
        if len(key):
            pivot = (key[-1], first[-1])
            held = key[1 - _SMALL_BAND:], doc[1 - _SMALL_BAND:]
        left, right = np.concatenate(left), np.concatenate(right)
        differ = left != right
        yield pa.RecordBatch.from_arrays([pa.array(left[differ], pa.binary()),
                                          pa.array(right[differ], pa.binary())], names=["a", "b"])


def _compare_blocks(percent: int):
    """Which documents left apart, and which of a block of their band, look alike.

    A pair that shares several bands is compared in the first of them only.
    """
    def run(block: pa.Table) -> pa.Table:
        block = block.combine_chunks()
        n, band = block.num_rows, block.column("band")[0].as_py()
        sizes, team, probe = (block.column(c).to_numpy() for c in ("n_shingles", "team", "probe"))
        signatures = np.frombuffer(b"".join(block.column("signature").to_pylist()), np.uint8).reshape(n, COORDINATES)
        bands = block.column("bands").chunk(0).flatten().to_numpy().reshape(n, BANDS)
        others = np.flatnonzero(~probe)
        alike = np.zeros(n, bool)
        for one in np.flatnonzero(probe):
            met = others[team[others] != team[one]]
            met = met[(signatures[met] == signatures[one]).sum(axis=1) >= _least_equal(percent)]
            met = met[(bands[met] == bands[one]).argmax(axis=1) == band]
            met = met[100 * np.minimum(sizes[met], sizes[one]) >= percent * np.maximum(sizes[met], sizes[one])]
            alike[met] = True
            alike[one] = len(met) > 0
        return block.select(["key", "block", "probe_block", "set_id", "team", "probe"]).filter(pa.array(alike))
    return run


def _confirm_blocks(shingle_size: int, percent: int):
    """Links between the documents left apart and the others of a block, on full sets.

    One link to each group that a document reaches is enough to join them.
    """
    def run(block: pa.Table) -> pa.Table:
        ids, team, probe = (block.column(c).to_numpy() for c in ("set_id", "team", "probe"))
        hasher = WordHasher()
        sets = [s for chunk in block.column("text").chunks for _, texts in text_slices(chunk)
                for s in shingles(*hasher(texts), shingle_size)]
        others = np.flatnonzero(~probe)
        sizes = np.array([len(sets[i]) for i in others])
        values = np.concatenate([sets[i] for i in others])
        order = np.argsort(values)
        values, owner = values[order], np.repeat(np.arange(len(others)), sizes)[order]
        left, right = [], []
        for one in np.flatnonzero(probe):
            start, end = (np.searchsorted(values, sets[one], side) for side in ("left", "right"))
            count = end - start
            places = np.arange(count.sum()) + np.repeat(start - np.cumsum(count) + count, count)
            both = np.bincount(owner[places], minlength=len(others))
            linked = others[100 * both >= percent * (sizes + len(sets[one]) - both)]
            linked = linked[np.unique(team[linked], return_index=True)[1]]
            linked = linked[team[linked] != team[one]]
            left += [ids[one]] * len(linked)
            right += ids[linked].tolist()
        return pa.table({"src": pa.array(left, pa.binary()), "dst": pa.array(right, pa.binary())})
    return run


def _least_equal(percent: int) -> float:
    """Equal coordinates below which a pair is far too unlikely to reach the threshold."""
    expected = COORDINATES * percent / 100
    return expected - _SIGNATURE_SLACK * (expected * (1 - percent / 100)) ** 0.5


def _confirm_batches(shingle_size: int, percent: int):
    def run(batches):
        hasher = WordHasher()
        for batch in batches:
            keep = np.zeros(batch.num_rows, bool)
            for (first, left), (_, right) in zip(_single(batch.column("text_a")),
                                                 _single(batch.column("text_b"))):
                a, b = shingles(*hasher([left, right]), shingle_size)
                both = len(np.intersect1d(a, b, assume_unique=True))
                keep[first] = 100 * both >= percent * (len(a) + len(b) - both)
            yield pa.RecordBatch.from_arrays(
                [batch.column("src").filter(pa.array(keep)), batch.column("dst").filter(pa.array(keep))],
                names=["src", "dst"])
    return run


def _single(column):
    return ((row, value.as_py() or b"") for row, value in enumerate(column.cast(pa.large_binary())))


def near_duplicates(docs: DataFrame, shingle_size: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets overlap by at least ``percent``.

    ``docs`` needs doc_id and text; other columns are ignored, whatever their
    names.  Texts are lower-cased (A-Z) and split at ASCII white space; a
    shingle is ``shingle_size`` consecutive words.  Two documents are linked
    when their shingle sets' intersection is at least ``percent`` % of their
    union, and links chain into groups.

    Returns one row per input row: doc_id, n_shingles (distinct shingles),
    component_id (smallest doc_id of its group) and kept (doc_id equals
    component_id).

    Texts shorter than a shingle count as one shingle.  Null, empty and blank
    texts have no shingle and stay alone.  Documents with equal sets are one
    group from the start, so copies cost no comparison.  Rows that repeat a
    doc_id each get a row; a row without doc_id is kept only if no other
    document is in its group.  An empty table gives an empty result.
    """
    return _groups(docs, shingle_size, percent).select(
        "doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def drop_near_duplicates(docs: DataFrame, shingle_size: int = 5, percent: int = 80) -> DataFrame:
    """One document of each near-duplicate group, and all that are in none; all columns kept.

    The one with the smallest doc_id stays, of repeated ids the one whose text
    hashes lowest.  Rows that repeat both id and text stay or go together;
    exact duplicates are best dropped before.
    """
    groups = _groups(docs, shingle_size, percent)
    alone = groups.where("group_key IS NULL").select("doc_id", "text_key")
    first = (groups.where("group_key IS NOT NULL").groupBy("group_key")
             .agg(F.min(F.struct(F.col("doc_id").isNull().alias("without"), "doc_id", "text_key")).alias("first"))
             .select("first.doc_id", "first.text_key"))
    keys = alone.unionByName(first).select(F.col("doc_id").alias("kept_id"), F.col("text_key").alias("kept_key"))
    return docs.join(keys, docs["doc_id"].eqNullSafe(keys["kept_id"])
                     & (F.xxhash64(docs["text"]) == keys["kept_key"]), "left_semi")


def _groups(docs: DataFrame, shingle_size: int, percent: int) -> DataFrame:
    """Each row's group: doc_id, text_key, n_shingles, group_key, component_id."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"),
                        F.xxhash64("text").alias("text_key"))
    sketches = store_and_reread(texts.mapInArrow(
        _sketch_batches(shingle_size),
        "doc_id long, text_key long, n_shingles long, set_id binary, signature binary, bands array<long>"),
        "near-duplicates")
    # One member stands for all documents with the same shingle set.
    sets = store_and_reread(
        sketches.where("set_id IS NOT NULL").groupBy("set_id")
        .agg(F.min_by(F.struct("doc_id", "text_key", "n_shingles", "signature", "bands"),
                      F.coalesce("doc_id", F.lit((1 << 63) - 1))).alias("m"), F.min("doc_id").alias("lowest_id"))
        .select("set_id", "lowest_id", "m.*"), "near-duplicates")
    groups = connected_components(_neighbour_links(texts, sets, shingle_size, percent))
    apart = _links_left_apart(texts, sets, groups, shingle_size, percent)
    groups = connected_components(groups.select(F.col("node").alias("src"), F.col("component").alias("dst"))
                                  .unionByName(apart))
    named = (groups.join(sets.select(F.col("set_id").alias("node"), "lowest_id"), "node")
             .select("node", "component", "lowest_id"))
    lowest = named.groupBy("component").agg(F.min("lowest_id").alias("component_id"))
    joined = named.join(lowest, "component").select(F.col("node").alias("set_id"), "component", "component_id")
    by_set = sets.select("set_id", "lowest_id").join(joined, "set_id", "left").select(
        "set_id", F.coalesce("component", "set_id").alias("group_key"),
        F.coalesce("component_id", "lowest_id").alias("component_id"))
    return (sketches.select("doc_id", "text_key", "n_shingles", "set_id").join(by_set, "set_id", "left")
            .select("doc_id", "text_key", "n_shingles", "group_key",
                    F.coalesce("component_id", "doc_id").alias("component_id")))


def _neighbour_links(texts: DataFrame, sets: DataFrame, shingle_size: int, percent: int) -> DataFrame:
    """Linked pairs of sets (src, dst) that are close to each other in a shared band."""
    rows = sets.select("set_id", F.posexplode("bands").alias("band", "key"), "bands").select(
        "key", "set_id", *[F.get("bands", (F.col("band") + i) % BANDS).alias(f"next_{i}") for i in (1, 2)])
    # Sorting by the next bands as well lets a very common band span several tasks.
    order = ["key", "next_1", "next_2", "set_id"]
    pairs = (rows.repartitionByRange(*order).sortWithinPartitions(*order).select("key", "set_id")
             .mapInArrow(_neighbour_batches, "a binary, b binary")
             .select(F.least("a", "b").alias("src"), F.greatest("a", "b").alias("dst")).distinct())

    def side(name, other):
        return sets.select(F.col("set_id").alias(name), *[F.col(c).alias(f"{c}_{other}") for c in (
            "doc_id", "text_key", "n_shingles", "signature")])

    likely = (pairs.join(side("src", "a"), "src").join(side("dst", "b"), "dst")
              .where(100 * F.least("n_shingles_a", "n_shingles_b")
                     >= percent * F.greatest("n_shingles_a", "n_shingles_b"))
              .mapInArrow(_alike_batches(_least_equal(percent)), "src binary, dst binary, doc_id_a long, "
                          "text_key_a long, doc_id_b long, text_key_b long"))
    likely = store_and_reread(likely, "near-duplicates")
    found = _texts_of(texts, likely.select(F.col("doc_id_a").alias("doc_id"), F.col("text_key_a").alias("text_key"))
                      .unionByName(likely.select(F.col("doc_id_b").alias("doc_id"),
                                                 F.col("text_key_b").alias("text_key"))))
    for end in ("a", "b"):
        likely = _with_text(likely, found, f"_{end}")
    return likely.select("src", "dst", "text_a", "text_b").mapInArrow(
        _confirm_batches(shingle_size, percent), "src binary, dst binary")


def _links_left_apart(texts: DataFrame, sets: DataFrame, groups: DataFrame, shingle_size: int,
                      percent: int) -> DataFrame:
    """Links (src, dst) between sets that share a large band but not yet a group.

    Most of a large band is in one group by now.  Only the members outside it
    are compared with the band, which is cut into blocks so that a task never
    holds more than two of them.
    """
    weight = F.lit(1 / _BLOCK) + F.col("n_shingles") / _BLOCK_SHINGLES
    named = sets.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left").select(
        "set_id", F.xxhash64(F.coalesce("component", "set_id")).alias("team"), weight.alias("weight"),
        F.posexplode("bands").alias("band", "key"))
    mixed = (named.groupBy("key").agg(F.count("*").alias("n"), F.min("team").alias("low"), F.max("team").alias("high"))
             .where((F.col("n") > _SMALL_BAND) & (F.col("low") != F.col("high"))).select("key"))
    members = store_and_reread(named.join(mixed, "key"), "near-duplicates")
    largest = (members.groupBy("key", "team").agg(F.sum("weight").alias("weight")).groupBy("key")
               .agg(F.max_by("team", F.struct("weight", "team")).alias("main"),
                    F.ceil(F.sum("weight")).cast("int").alias("blocks"),
                    F.ceil(F.sum("weight") - F.max("weight")).cast("int").alias("probe_blocks")))
    placed = members.join(largest, "key")

    def own(count):
        return F.pmod(F.xxhash64("set_id"), F.col(count)).cast("int")

    def every(count):
        return F.explode(F.sequence(F.lit(0), F.col(count) - 1))

    columns, tile = ["key", "band", "set_id", "team"], ["key", "block", "probe_block"]
    met = placed.select(*columns, F.lit(False).alias("probe"), own("blocks").alias("block"),
                        every("probe_blocks").alias("probe_block"))
    probes = placed.where("team <> main").select(*columns, F.lit(True).alias("probe"), every("blocks").alias("block"),
                                                 own("probe_blocks").alias("probe_block"))
    alike = store_and_reread(
        met.unionByName(probes).join(sets.select("set_id", "n_shingles", "signature", "bands"), "set_id")
        .groupBy(*tile).applyInArrow(_compare_blocks(percent), "key long, block int, probe_block int, "
                                     "set_id binary, team long, probe boolean")
        .join(sets.select("set_id", "doc_id", "text_key"), "set_id"), "near-duplicates")
    return (_with_text(alike, _texts_of(texts, alike.select("doc_id", "text_key")))
            .select(*tile, "set_id", "team", "probe", "text").groupBy(*tile)
            .applyInArrow(_confirm_blocks(shingle_size, percent), "src binary, dst binary"))


def _texts_of(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """The texts of the wanted documents (doc_id, text_key), once each."""
    # Texts and wanted documents grow with the corpus, so both are merged by key at any size.
    wanted = wanted.distinct().hint("merge")
    return texts.join(wanted, texts.doc_id.eqNullSafe(wanted.doc_id) & (texts.text_key == wanted.text_key),
                      "left_semi").dropDuplicates(["doc_id", "text_key"])


def _with_text(rows: DataFrame, found: DataFrame, end: str = "") -> DataFrame:
    """Add the text of the document that doc_id and text_key, with this ending, name."""
    own = found.select(*[F.col(c).alias(f"own_{c}") for c in ("doc_id", "text_key")], F.col("text").alias(f"text{end}"))
    return rows.join(own.hint("merge"), F.col(f"text_key{end}").eqNullSafe(F.col("own_text_key"))
                     & F.col(f"doc_id{end}").eqNullSafe(F.col("own_doc_id"))).drop("own_text_key", "own_doc_id")


def _alike_batches(least_equal: float):
    """Drop pairs whose signatures agree in far too few places to be alike."""
    def run(batches):
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, COORDINATES)
                    for c in ("signature_a", "signature_b"))
            keep = pa.array((a == b).sum(axis=1) >= least_equal)
            yield batch.select(["src", "dst", "doc_id_a", "text_key_a", "doc_id_b", "text_key_b"]).filter(keep)
    return run
