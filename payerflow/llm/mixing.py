"""Mix text sources to target weights.

Each source's documents are laid end to end and cut into blocks of a fixed
number of words.  Every source fills a number of output slots that matches its
target.  Slots fall on the output shards at random, so a shard's counts by
source are a multinomial draw given those totals.  A pseudorandom permutation
per source and pass maps slots to blocks: no block comes a second time before
all have come once.  Blocks are then joined to slots by their index.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from payerflow.plans.session import store_and_reread

#: Weights of the sources in code-point order, repeating.
WEIGHTS = (5, 2, 1)
#: A source is used at most so many times over.
MOST_PASSES = 3
BLOCK_WORDS = 64
SHARD_SLOTS = 8192

_CHUNK_DOCS = 10_000
_SLOT_RUN = 4096
#: A prime larger than most sources' block counts and small enough that its
#: product with a block number fits 64 bits; a second one serves its multiples.
_STEPS = (1_000_003, 999_983)

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sized: DataFrame, weights=WEIGHTS, most_passes: int = MOST_PASSES) -> DataFrame:
    """The words that the mix takes of every source.

    ``sized`` has source and size.  Sources get shares of the total size by
    weight.  One whose share exceeds ``most_passes`` times its own size stops
    there, and the rest is shared among the others by weight.  Returns
    source, source_no, source_size and target.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = sources.withColumn("source_no", F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.col("source_no") % len(weights) + 1).cast("int"))
    most = (F.col("source_size") * most_passes).cast("double")
    # Sources reach their limit in the order of limit / weight.  Before each,
    # what is left of the total is spread over it and those after it.
    order = W.orderBy(F.col("most") / F.col("weight"), "source_no")
    before = order.rowsBetween(W.unboundedPreceding, -1)
    rest = order.rowsBetween(0, W.unboundedFollowing)
    everything = W.partitionBy(F.lit(1))
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
             / F.sum("weight").over(rest))
    # It rises while sources reach their limit and falls after, so its peak
    # is the level that the others share.
    return (ranked.withColumn("weight", weight).withColumn("most", most).withColumn("level", level)
            .select("source", "source_no", "source_size",
                    F.least("most", F.max("level").over(everything) * F.col("weight")).alias("target")))


def _sized(docs: DataFrame) -> DataFrame:
    """Every document's words; row_no tells rows with the same id and text apart."""
    return store_and_reread(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
        F.xxhash64("text").alias("text_key"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.monotonically_increasing_id().alias("row_no")), "mix-sizes")


def _pieces(sized: DataFrame, sources: DataFrame, block_words: int) -> DataFrame:
    """The part of each document that lies in each block of its source.

    Positions are running totals within chunks of about ten thousand
    documents, plus the total of the chunks before, so that no task sees a
    whole source.
    """
    chunks = max(1, -(-sized.count() // _CHUNK_DOCS))
    names = sources.select(F.col("source").alias("name"), "source_no")
    rows = (sized.join(names, F.col("source").eqNullSafe(F.col("name"))).drop("source", "name")
            .withColumn("chunk", F.pmod(F.xxhash64("doc_id", "text_key"), F.lit(chunks))))
    earlier = W.partitionBy("source_no").orderBy("chunk").rowsBetween(W.unboundedPreceding, -1)
    offsets = rows.groupBy("source_no", "chunk").agg(F.sum("size").alias("n")).select(
        "source_no", "chunk", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    within = (W.partitionBy("source_no", "chunk").orderBy("doc_id", "text_key", "row_no")
              .rowsBetween(W.unboundedPreceding, 0))
    placed = (rows.withColumn("end", F.sum("size").over(within)).join(offsets, ["source_no", "chunk"])
              .withColumn("end", F.col("end") + F.col("offset"))
              .withColumn("start", F.col("end") - F.col("size")))
    block = F.expr(f"sequence(start div {block_words}, greatest(start, end - 1) div {block_words})")
    piece_start = F.greatest("start", F.col("block") * block_words)
    return placed.withColumn("block", F.explode(block)).select(
        "row_no", "source_no", "block", (piece_start - F.col("start")).alias("first_word"),
        (F.least("end", (F.col("block") + 1) * block_words) - piece_start).alias("n_words"))


def _slots(sources: DataFrame, block_words: int, shard_slots: int, seed: int) -> DataFrame:
    """Every output slot with the block that fills it: shard, source_no, block, pass_no."""
    blocks = F.ceil(F.col("source_size") / block_words).cast("long")
    quotas = (sources.where("source_size > 0").withColumn("n_blocks", blocks)
              .withColumn("n_slots", F.round(F.col("n_blocks") * F.col("target") / F.col("source_size")).cast("long"))
              .withColumn("n_shards", F.ceil(F.sum("n_slots").over(W.partitionBy(F.lit(1))) / shard_slots))
              .where("n_slots > 0"))
    runs = quotas.select("source_no", "n_blocks", "n_slots", "n_shards",
                         F.explode(F.expr(f"sequence(0L, (n_slots - 1) div {_SLOT_RUN})")).alias("run"))
    slots = (runs.repartition("source_no", "run")
             .select("source_no", "n_blocks", "n_shards", F.explode(F.expr(
                 f"sequence(run * {_SLOT_RUN}, least(n_slots, (run + 1) * {_SLOT_RUN}) - 1)")).alias("slot")))
    step = F.when(F.col("n_blocks") % _STEPS[0] == 0, F.lit(_STEPS[1])).otherwise(F.lit(_STEPS[0]))
    pass_no = F.expr("slot div n_blocks")
    turn = F.pmod(F.xxhash64(F.lit(seed), "source_no", pass_no), F.col("n_blocks"))
    return slots.select(
        F.pmod(F.xxhash64(F.lit(seed + 1), "source_no", "slot"), F.greatest("n_shards", F.lit(1))).alias("shard"),
        "source_no", pass_no.alias("pass_no"),
        F.pmod((F.col("slot") % F.col("n_blocks")) * step + turn, F.col("n_blocks")).alias("block"))


def mixture(docs: DataFrame, weights=WEIGHTS, most_passes: int = MOST_PASSES, block_words: int = BLOCK_WORDS,
            shard_slots: int = SHARD_SLOTS, seed: int = 17) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Draw the mix: (sized documents, source targets, pieces taken).

    A piece taken is a run of words of one document in one output slot: shard,
    pass_no, row_no, first_word, n_words.
    """
    sized = _sized(docs)
    sources = store_and_reread(source_targets(sized, weights, most_passes), "mix-sources")
    # Slots are many though they come from the short table of sources: without
    # the hint they would be taken for small and sent to every task.
    taken = _pieces(sized, sources, block_words).where("n_words > 0").join(
        _slots(sources, block_words, shard_slots, seed).hint("merge"), ["source_no", "block"])
    return sized, sources, taken.select("shard", "pass_no", "row_no", "first_word", "n_words")


def mix_report(docs: DataFrame, **options) -> DataFrame:
    """How much the mix takes of every document.

    Returns one row per input row: doc_id, size (words), source_size, target
    (words the mix wants of its source) and taken (words it takes, repeats
    counted).  A null source is a source of its own, last in order; a null or
    blank text has size 0 and gives nothing.  The same input gives the same
    mix.  An empty table gives an empty result.
    """
    sized, sources, pieces = mixture(docs, **options)
    taken = pieces.groupBy("row_no").agg(F.sum("n_words").alias("taken"))
    named = sources.select(F.col("source").alias("name"), "source_size", "target")
    return (sized.join(taken, "row_no", "left").join(named, F.col("source").eqNullSafe(F.col("name")))
            .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself, with the columns of ``docs``.

    A document comes once for every pass that takes all of its words, its text
    unchanged.  Of one that a pass takes in part, every passage is a row of its
    own: blocks that follow each other stay together, with the white space
    between their words as it was.  n_chars, if there is one, is counted anew.
    Null, empty and blank texts have no words and don't come.  An empty table
    stays empty.
    """
    sized, _, pieces = mixture(docs, **options)
    passes = pieces.groupBy("row_no", "pass_no").agg(
        F.sum("n_words").alias("taken"), F.sort_array(F.collect_list(F.struct(
            "first_word", (F.col("first_word") + F.col("n_words")).alias("end")))).alias("runs"))
    # A passage starts where no run ends, and ends where none starts.
    starts = F.filter("runs", lambda r, i: (i == 0) | (F.get("runs", i - 1)["end"] != r.first_word))
    ends = F.filter("runs", lambda r, i: (i == F.size("runs") - 1) | (F.get("runs", i + 1)["first_word"] != r.end))
    passages = F.zip_with(starts, ends, lambda a, b: F.struct(a.first_word.alias("first_word"), b.end.alias("end")))
    # Rows that agree in id, source and text are interchangeable.
    keys = ["doc_id", "source", "text_key"]
    drawn = passes.join(sized, "row_no").select(
        *[F.col(k).alias(f"drawn_{k}") for k in keys], (F.col("taken") == F.col("size")).alias("entire"), passages.alias("passages"))
    document = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document")
    whole = docs.select(document, F.col("doc_id").cast("long").alias("doc_id"),
                        F.col("source").cast("string").alias("source"),
                        F.xxhash64("text").alias("text_key")).dropDuplicates(keys)
    same = [F.col(k).eqNullSafe(F.col(f"drawn_{k}")) for k in keys]
    words = F.regexp_extract_all("document.text", F.lit(rf"{WORD}[\x20\x09-\x0D]*"), F.lit(0))
    parts = F.transform("passages", lambda p: F.regexp_replace(F.array_join(F.slice(
        "words", (p.first_word + 1).cast("int"), (p.end - p.first_word).cast("int")), ""), r"[\x20\x09-\x0D]+$", ""))
    mixed = (whole.join(drawn, same[0] & same[1] & same[2])
             .withColumn("words", F.when(~F.col("entire"), words))
             .select("document", F.explode(F.when(F.col("entire"), F.array("document.text")).otherwise(parts)).alias("mixed_text")))
    changed = {"text": F.col("mixed_text"), "n_chars": F.char_length("mixed_text").cast("long")}
    return mixed.select(*[changed.get(c, F.col(f"document.`{c}`")).alias(c) for c in docs.columns])
