"""Toxicity scores by logistic regression over hashed word n-grams.

A document's features are the hashes of its words, of its pairs of adjacent
words and of its pairs with one word skipped between.  Weights are learned by
FTRL-proximal: every feature has its own learning rate, and an L1 penalty
keeps the weight of most features at exactly zero, so that the learned model
is a short table, small enough to send to every task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payerflow.llm.words import WordHasher, mix, text_slices

FEATURE_BITS = 20
#: Labelled documents to learn from; of more, those whose ids hash lowest.
TRAINING_DOCS = 40_000
#: Documents that one model learns from.  More make further models, learned
#: side by side, whose weights are averaged.
SHARD_DOCS = 8_000
#: A small training set is gone through again until so many documents were seen.
LEAST_STEPS = 24_000
MOST_PASSES = 30
LEARNING_RATE, SMOOTHING, L1, L2 = 3.0, 1.0, 12.0, 0.0
#: Toxic documents are few; each counts as so many.
TOXIC_WEIGHT = 3.0
#: Score from which a document counts as toxic.
THRESHOLD = 0.7
#: Bytes of text hashed at once: several workers share a machine's memory.
_SLICE_BYTES = 1 << 18

_GRAMS = ((1, 0x2545F491), (2, 0x9E6C63D1), (3, 0xC2B2AE35))


def gram_places(hashes: np.ndarray):
    """For words, adjacent pairs and skipping pairs: the feature that starts at
    each word, and the number of words that it spans."""
    for reach, salt in _GRAMS:
        value = hashes.copy()
        if reach > 1:
            value[: max(0, len(value) - reach + 1)] += hashes[reach - 1:] * np.uint64(0x9FB21C651E98DF25)
        yield (mix(value + np.uint64(salt)) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64), reach


def document_features(hashes: np.ndarray, counts: np.ndarray):
    """Each document's distinct features, as places in the weight table.

    Features of documents without words are empty.
    """
    grams, at = list(gram_places(hashes)), 0
    for count in counts.tolist():
        yield np.unique(np.concatenate([places[at: at + max(0, count - reach + 1)] for places, reach in grams])).astype(np.int32)
        at += count


class FtrlModel:
    """Logistic regression that learns one document at a time."""

    def __init__(self):
        size = (1 << FEATURE_BITS) + 1  # the last place is the intercept
        self.z, self.n, self.w = (np.zeros(size) for _ in range(3))

    def learn(self, features: np.ndarray, label: int) -> None:
        at = np.append(features, len(self.w) - 1)
        w = self.w[at]
        error = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
        error *= TOXIC_WEIGHT if label else 1.0
        seen = self.n[at]
        root, grown = np.sqrt(seen), np.sqrt(seen + error * error)
        z = self.z[at] + error - (grown - root) / LEARNING_RATE * w
        penalty = np.full(len(at), L1)
        penalty[-1] = 0
        w = np.where(np.abs(z) <= penalty, 0.0, (np.sign(z) * penalty - z) / ((SMOOTHING + grown) / LEARNING_RATE + L2))
        self.z[at], self.n[at], self.w[at] = z, seen + error * error, w


def _learn_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Learn one model; return its weights that are not zero.

    Of each text only its features are kept while the next ones come in.
    """
    hasher, ids, labels, features = WordHasher(), [], [], []
    for batch in batches:
        ids += batch.column("doc_id").to_pylist()
        labels += batch.column("toxic").to_pylist()
        for _, texts in text_slices(batch.column("text"), _SLICE_BYTES):
            features.extend(document_features(*hasher(texts)))
    by_id = sorted(range(len(ids)), key=ids.__getitem__)
    model, rng = FtrlModel(), np.random.default_rng(7)
    for _ in range(min(MOST_PASSES, max(1, -(-LEAST_STEPS // len(labels))))):
        for at in rng.permutation(len(labels)).tolist():
            model.learn(features[by_id[at]], labels[by_id[at]])
    places = np.flatnonzero(model.w)
    yield pa.RecordBatch.from_arrays([pa.array(places, pa.int64()), pa.array(model.w[places])], names=["place", "weight"])


def learn_toxicity(docs: DataFrame, labels: DataFrame) -> dict[int, float]:
    """Learn which features mark toxic texts: weights by feature, the intercept last.

    ``docs`` has doc_id and text, ``labels`` doc_id and toxic (0 or 1; rows
    without either are left out, and of repeated ids the higher label
    counts).  At most TRAINING_DOCS documents are used, so the labels can be
    sent to the documents and the texts need not be sorted by id.
    """
    chosen = (labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id")
              .agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCS))
    shards = max(1, -(-chosen.count() // SHARD_DOCS))
    models = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
              .withColumn("shard", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(shards)))
              .groupBy("shard").applyInArrow(_learn_shard, "place long, weight double"))
    return {r.place: r.weight for r in
            models.groupBy("place").agg((F.sum("weight") / shards).alias("weight")).collect()}


def _score_batches(weights: dict[int, float], text_field: int | None = None):
    """Add scores to the columns before the text.

    With ``text_field``, the text is that field of the only column.
    """
    def run(batches):
        table = np.zeros((1 << FEATURE_BITS) + 1)
        table[list(weights)] = list(weights.values())
        hasher = WordHasher()
        for batch in batches:
            columns = batch.columns if text_field is not None else batch.columns[:-1]
            column = batch.column(-1) if text_field is None else batch.column(0).field(text_field)
            for first, texts in text_slices(column, _SLICE_BYTES):
                hashes, counts = hasher(texts)
                total = np.full(len(texts), table[-1])
                owner = np.repeat(np.arange(len(texts)), counts)
                hits = []
                for places, reach in gram_places(hashes):
                    at = np.flatnonzero(table[places])
                    at = at[at + reach <= len(hashes)]
                    at = at[owner[at] == owner[at + reach - 1]]
                    hits.append((owner[at] << (FEATURE_BITS + 1)) | places[at])
                hits = np.unique(np.concatenate(hits))
                np.add.at(total, hits >> (FEATURE_BITS + 1), table[hits & ((2 << FEATURE_BITS) - 1)])
                yield pa.RecordBatch.from_arrays(
                    [c.slice(first, len(texts)) for c in columns] + [pa.array(1 / (1 + np.exp(-np.clip(total, -35, 35))))],
                    names=batch.schema.names[:len(columns)] + ["score"])
    return run


def score_toxicity(docs: DataFrame, weights: dict[int, float]) -> DataFrame:
    """Every document's doc_id, score (0 to 1) and predicted (1 from THRESHOLD on).

    A null or empty text gets the score of a text without any known feature;
    without weights every score is 0.5.
    """
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(_score_batches(weights), "doc_id long, score double")
            .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")))


def drop_toxic(docs: DataFrame, weights: dict[int, float]) -> DataFrame:
    """The documents that score below THRESHOLD, all columns kept, whatever their names.

    A null or empty text is judged like one without any known feature, and
    repeated rows stay or go together.  An empty table stays empty.
    """
    documents = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"))
    # The text is read from the document itself: a second copy would double what is sent to the workers.
    names = docs.columns if "text" in docs.columns else [c.lower() for c in docs.columns]
    schema = T.StructType([documents.schema["document"], T.StructField("score", T.DoubleType())])
    return (documents.mapInArrow(_score_batches(weights, names.index("text")), schema)
            .where(F.col("score") < THRESHOLD).select("document.*"))
