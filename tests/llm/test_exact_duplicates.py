import hashlib
import random
import re

from pyspark.sql import functions as F

from payerflow.llm.exact_duplicates import bucket_directory, build_index, drop_exact_duplicates, exact_duplicates

from .corpus import ODD_TEXTS, sentence


def _expected(rows):
    plain = [re.sub(r"[\x20\x09-\x0D]+", " ", text or "") for _, text in rows]
    groups = {}
    for (doc, _), text in zip(rows, plain):
        groups.setdefault(text, []).append(doc)
    return sorted((doc, min(groups[text]), len(groups[text]), doc == min(groups[text]),
                   hashlib.sha256(text.encode()).hexdigest()) for (doc, _), text in zip(rows, plain))


def test_groups_equal_a_dictionary_of_texts(spark):
    rng = random.Random(4)
    texts = list(ODD_TEXTS) * 3 + ["  lead", " lead", "lead", "a\tb", "a b", "a  b", "a b"]
    texts += [sentence(rng, 5)] * 40 + [sentence(rng, 6) for _ in range(200)]
    rng.shuffle(texts)
    rows = [(i * 3, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([(*r, 1, "z") for r in rows], "doc_id long, text string, group_size int, keep_id string")
    assert sorted(tuple(r) for r in exact_duplicates(docs, capacity=20).collect()) == _expected(rows)
    kept = {r[0] for r in _expected(rows) if r[3]}
    left = drop_exact_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(tuple(r) for r in left.select("doc_id", "text").collect()) == [r for r in rows if r[0] in kept]


def test_repeated_rows_and_missing_ids(spark):
    docs = spark.createDataFrame([(4, "a b"), (4, "a b"), (None, "a  b"), (None, "c"), (None, None), (1, None)],
                                 "doc_id long, text string")
    got = sorted(((r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_duplicates(docs).collect()), key=repr)
    assert got == sorted([(4, 4, 3, True), (4, 4, 3, True), (None, 4, 3, False), (None, None, 1, True),
                          (None, 1, 2, False), (1, 1, 2, True)], key=repr)
    left = sorted((tuple(r) for r in drop_exact_duplicates(docs).collect()), key=repr)
    assert left == sorted([(4, "a b"), (None, "c"), (1, None)], key=repr)


def test_later_batch_is_matched_against_the_stored_index(spark):
    rng = random.Random(5)
    pool = [sentence(rng, 3) for _ in range(60)]
    rows = [(i, rng.choice(pool)) for i in rng.sample(range(1000), 200)]
    first, second = (spark.createDataFrame(part, "doc_id long, text string") for part in (rows[:120], rows[120:]))
    # Only the entries of the first batch are at hand, none of its texts.
    stored = build_index(first, capacity=10)
    assert "text" not in stored.columns
    later = {doc for doc, _ in rows[120:]}
    assert sorted(tuple(r) for r in exact_duplicates(second, 10, stored).collect()) == [r for r in _expected(rows) if r[0] in later]


def test_buckets_hold_what_they_may_and_belong_to_one_task(spark):
    docs = spark.range(3000).selectExpr("id AS doc_id", "'t' || (id % 2000) AS text")
    index = build_index(docs, capacity=100).withColumn("task", F.input_file_name())
    buckets = index.groupBy("depth", "bucket").agg(F.count("*").alias("n"), F.countDistinct("task").alias("tasks")).collect()
    assert sum(b.n for b in buckets) == 2000 and len(buckets) > 20
    assert all(b.n < 130 and b.tasks == 1 for b in buckets)


def test_directory_splits_only_full_buckets(spark):
    # Half of the made-up hashes start with 0000, so that corner is split more often.
    hashes = spark.range(4000).select(F.xxhash64("id").alias("h"), "id").select(
        F.when(F.col("id") % 2 == 0, F.shiftrightunsigned("h", 4)).otherwise(F.col("h")).alias("text_hash"))
    directory = bucket_directory(hashes, 8, capacity=400)
    buckets = {(r.depth, r.bucket): r.n_entries for r in directory.collect()}
    assert 3600 < sum(buckets.values()) < 4400
    deepest = max(d for d, _ in buckets)
    assert all(n <= 400 or d == deepest for (d, _), n in buckets.items())
    assert len({d for d, _ in buckets}) > 1


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert exact_duplicates(docs).collect() == [] and drop_exact_duplicates(docs).collect() == []
