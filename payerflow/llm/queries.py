"""The corpus operators applied to a folder of Parquet tables.

Each function takes the session and the folder and returns one row per row of
its table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payerflow.llm.bpe import round_trip, token_counts
from payerflow.llm.embeddings import near_duplicate_vectors
from payerflow.llm.exact_duplicates import exact_duplicates
from payerflow.llm.languages import identify_languages, learn_languages
from payerflow.llm.licenses import license_notices
from payerflow.llm.mixing import mix_report
from payerflow.llm.near_duplicates import near_duplicates
from payerflow.llm.toxicity import learn_toxicity, score_toxicity
from payerflow.llm.url_filter import Rule, judge_urls, learn_urls, urls_that_rules_decide

#: Domains and sections whose pages are always or never taken.
URL_RULES = [Rule("net", "/", "block"), Rule("example.net", "/en/", "allow"),
             Rule("example.com", "/de/", "block"), Rule("org", "/fr/", "allow")]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(folds: int):
    """The fold that a document is in, from its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents say almost the same: word pairs that overlap by 80 % or more."""
    return near_duplicates(_table(spark, folder, "documents"), shingle_size=2)


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents have the same text but for white space, and which of them stays."""
    return exact_duplicates(_table(spark, folder, "documents"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of the sources to their target weights takes."""
    return mix_report(_table(spark, folder, "documents"))


def labels_to_learn_from(spark: SparkSession, folder: str) -> DataFrame:
    """Two thirds of the labels; the others are held out to judge what was learned."""
    return _table(spark, folder, "labels").where(_fold(3) != 1)


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is toxic, learned from two thirds of the labelled ones."""
    docs = _table(spark, folder, "documents")
    weights = learn_toxicity(docs, labels_to_learn_from(spark, folder))
    return score_toxicity(docs, weights).select(
        "doc_id", F.coalesce(_fold(3) == 1, F.lit(False)).alias("held_out"), "score", "predicted")


def _tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token ids and the text they decode to, as digests."""
    return round_trip(_table(spark, folder, "documents"), _tokenizer())


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How many tokens every document has, and whether it exceeds a model's 1024."""
    return token_counts(_table(spark, folder, "documents"), _tokenizer())


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Which language every document is in, learned from three quarters of them."""
    docs = _table(spark, folder, "documents")
    return identify_languages(docs, learn_languages(docs.where(_fold(4) != 2))).select(
        "doc_id", F.coalesce(_fold(4) == 2, F.lit(False)).alias("held_out"), "lang_pred", "score")


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Which embeddings with the same label point almost the same way."""
    return near_duplicate_vectors(_table(spark, folder, "embeddings"))


def document_license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Every license notice in the documents, and where it stands."""
    return license_notices(_table(spark, folder, "documents"))


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages their URLs let into the corpus: by rule, else like the URLs that rules decide."""
    pages = _table(spark, folder, "pages")
    return judge_urls(pages, URL_RULES, learn_urls(urls_that_rules_decide(pages, URL_RULES)))
