"""Language identification by the nearest centroid.

A text becomes a vector of its letter n-grams (one to three bytes, other
characters count as spaces), weighted by how rare each is and scaled to length
one.  Each language has several centroids, found by clustering its training
texts, so that one language may look different in different kinds of text.  A
text gets the language of the centroid at the smallest angle, unless even that
one is too far away.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payerflow.llm.words import mix, text_slices
from payerflow.plans.session import store_and_reread

UNKNOWN = "und"
#: Texts of each language to learn from, about; chosen by the hash of their id.
TRAINING_TEXTS = 1500
CENTROIDS = 4
_SIZE = 4096


class LetterCounter:
    """Counts hashed letter n-grams of texts, a slice at a time."""

    def __init__(self):
        self.letter = np.full(256, 32, np.uint64)
        for first, last in ((65, 90), (97, 122), (128, 255)):
            self.letter[first: last + 1] = np.arange(first, last + 1)
        self.letter[65:91] += np.uint64(32)
        self.place = [(mix(np.arange(1 << 8 * n, dtype=np.uint64) + np.uint64(n << 40)) % np.uint64(_SIZE)).astype(np.int32)
                      for n in (1, 2)]

    def __call__(self, texts: list[bytes]) -> np.ndarray:
        out = np.zeros((len(texts), _SIZE), np.float32)
        for row, text in enumerate(texts):
            # A long text is counted piece by piece.
            for at in range(0, len(text) + 1, 1 << 20):
                codes = self.letter[np.frombuffer(b" " + text[at: at + (1 << 20) + 2] + b" ", np.uint8)]
                pairs = codes[:-1] | codes[1:] << np.uint64(8)
                triples = pairs[:-1] | codes[2:] << np.uint64(16)
                triples = triples[codes[1:-1] != 32]
                places = np.concatenate([
                    self.place[0][codes[codes != 32]], self.place[1][pairs[pairs != 32 * 257]],
                    (triples * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(52)).astype(np.int32)])
                out[row] += np.bincount(places, minlength=_SIZE)
        return out


def _vectors(counts: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    weighted = np.log1p(counts) * rarity
    return weighted / np.maximum(np.linalg.norm(weighted, axis=1, keepdims=True), 1e-9)


def _grouped(texts: list[bytes], rows: int = 512):
    return ((at, texts[at: at + rows]) for at in range(0, len(texts), rows))


def _presence_batches(batches):
    """In how many texts of this partition each n-gram occurs."""
    counter, seen, n = LetterCounter(), np.zeros(_SIZE), 0
    for batch in batches:
        for _, texts in text_slices(batch.column("text")):
            for _, some in _grouped(texts):
                seen += (counter(some) > 0).sum(axis=0)
                n += len(some)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(_SIZE + 1)), pa.array(np.append(seen, n))],
                                     names=["place", "texts"])


def _cluster(vectors: np.ndarray) -> np.ndarray:
    """Centroids of unit vectors by angle, started far apart from each other."""
    centres = vectors.mean(axis=0, keepdims=True)
    for _ in range(min(CENTROIDS, len(vectors)) - 1):
        farthest = (vectors @ centres.T).max(axis=1).argmin()
        centres = np.vstack([centres, vectors[farthest]])
    for _ in range(12):
        nearest = (vectors @ centres.T).argmax(axis=1)
        centres = np.array([vectors[nearest == k].mean(axis=0) if (nearest == k).any() else c
                            for k, c in enumerate(centres)])
        centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-9)
    return centres


def _learn_language(rarity: np.ndarray):
    def run(table: pa.Table) -> pa.Table:
        counter, vectors = LetterCounter(), []
        table = table.sort_by("doc_id")
        for chunk in table.column("text").chunks:
            for _, texts in text_slices(chunk):
                vectors += [_vectors(counter(some), rarity) for _, some in _grouped(texts)]
        centres = _cluster(np.vstack(vectors)).astype(np.float32)
        return pa.table({"lang": [table.column("lang")[0].as_py()] * len(centres),
                         "n_texts": pa.array([table.num_rows] * len(centres), pa.int64()),
                         "centroid": list(centres)},
                        schema=pa.schema({"lang": pa.string(), "n_texts": pa.int64(), "centroid": pa.list_(pa.float32())}))
    return run


def learn_languages(docs: DataFrame) -> tuple[np.ndarray, list[str], np.ndarray]:
    """Learn from doc_id, text and lang: (n-gram weights, languages, centroids).

    About TRAINING_TEXTS texts of each language are used; rows without a
    language or without a letter are left out.
    """
    usable = docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("doc_id", "text", "lang")
    sizes = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}
    if not sizes:
        return np.ones(_SIZE), [], np.zeros((0, _SIZE))
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, TRAINING_TEXTS / n)])
    draw = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(5)), 11) / float(1 << 53)
    lowest = usable.groupBy("lang").agg(F.min_by("doc_id", draw).alias("first_id"))
    sample = store_and_reread(
        usable.join(F.broadcast(lowest), "lang")
        .where((draw < share[F.col("lang")]) | F.col("doc_id").eqNullSafe(F.col("first_id"))).drop("first_id"),
        "language-sample")
    seen = np.zeros(_SIZE + 1)
    for row in (sample.mapInArrow(_presence_batches, "place long, texts double")
                .groupBy("place").agg(F.sum("texts").alias("texts")).collect()):
        seen[row.place] = row.texts
    rarity = np.log((1 + seen[-1]) / (1 + seen[:-1])) + 0.1
    found = sample.groupBy("lang").applyInArrow(
        _learn_language(rarity), "lang string, n_texts long, centroid array<float>").collect()
    # Where a text is equally near to two, the more common language counts.
    found.sort(key=lambda r: (-sizes[r.lang], r.lang))
    return rarity, [r.lang for r in found], np.array([r.centroid for r in found])


def identify_languages(docs: DataFrame, model, least_similarity: float = 0.0) -> DataFrame:
    """Each document's doc_id, lang_pred and score.

    ``score`` is the cosine to the nearest centroid, 0 to 1.  ``lang_pred`` is
    'und' where the text is null or has no letter, where the score is below
    ``least_similarity``, or where nothing was learned.
    """
    rarity, languages, centroids = model
    names = np.array([*languages, UNKNOWN], object)

    def run(batches):
        counter = LetterCounter()
        for batch in batches:
            best, score = np.full(batch.num_rows, len(languages)), np.zeros(batch.num_rows)
            if languages:
                for first, texts in text_slices(batch.column("text")):
                    for at, some in _grouped(texts):
                        near = _vectors(counter(some), rarity) @ centroids.T
                        rows = slice(first + at, first + at + len(some))
                        best[rows], score[rows] = near.argmax(axis=1), np.clip(near.max(axis=1), 0, 1)
            known = batch.column("has_letter").to_numpy(zero_copy_only=False).astype(bool)
            score[~known] = 0
            best[~known | (score < least_similarity)] = len(languages)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names[best], pa.string()), pa.array(score)],
                                             names=["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                       F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("has_letter")).mapInArrow(
        run, "doc_id long, lang_pred string, score double")
