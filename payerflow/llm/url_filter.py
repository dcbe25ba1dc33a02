"""Decide by its URL whether a web page enters the corpus.

A short list of rules decides for whole domains and their sections.  For all
other pages a logistic regression over hashed character n-grams of host and path
decides, learned from a small table of labelled URLs.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRAM_CHARS = 4
FEATURES = 1 << 14
#: URLs of either verdict that a model is learned from, at most.
MOST_LABELLED = 2000


class Rule(NamedTuple):
    """A verdict on a host, its subdomains and the paths that start with ``path``."""

    host: str
    path: str
    verdict: str

    def __str__(self):
        return self.host + self.path


def with_url_parts(pages: DataFrame) -> DataFrame:
    """Add host (A-Z in lower case) and path of ``url``; both are empty if it is null or has no ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract("url", parts, i), F.lit("")) for i in (1, 2))
    return pages.withColumns({"host": F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"),
                              "path": path})


def _fits(rule: Rule) -> Column:
    host = (F.col("host") == rule.host) | F.endswith("host", F.lit(f".{rule.host}"))
    return host & F.startswith("path", F.lit(rule.path))


def _by_rules(rules: list[Rule], value) -> Column:
    """``value`` of the longest rule that fits, of equally long ones that with the longer host; else null."""
    out = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(str(r)), len(r.host), r)):
        out = F.when(_fits(rule), F.lit(value(rule))).otherwise(out)
    return out


def urls_that_rules_decide(pages: DataFrame, rules: list[Rule], most: int = MOST_LABELLED) -> DataFrame:
    """Labelled URLs (url, blocked) drawn from the pages that a rule decides, at most ``most`` of either verdict.

    The same pages give the same draw, in whatever order they come.
    """
    decided = with_url_parts(pages.select("url")).select("url", _by_rules(rules, lambda r: r.verdict).alias("verdict"))
    drawn = [decided.where(F.col("verdict") == verdict).select("url").distinct()
             .orderBy(F.xxhash64("url"), "url").limit(most).withColumn("blocked", F.lit(blocked))
             for verdict, blocked in (("allow", 0), ("block", 1))]
    return drawn[0].unionByName(drawn[1])


def _with_characters(pages: DataFrame) -> DataFrame:
    return pages.withColumn("characters", F.regexp_extract_all(F.concat("host", "path"), F.lit("(?s)."), F.lit(0)))


def learn_urls(labelled: DataFrame) -> PipelineModel | None:
    """Learn from labelled URLs (url, blocked 0 or 1) which ones to block.

    Rows without a label are left out.  Without any labelled URL there is
    nothing to learn and the result is None.
    """
    known = with_url_parts(labelled.where("blocked IS NOT NULL").select("url", F.col("blocked").cast("double").alias("blocked")))
    # A small table: in one partition its sums, and so the model, come out the same every time.
    known = _with_characters(known).coalesce(1)
    if known.isEmpty():
        return None
    return Pipeline(stages=[
        NGram(n=GRAM_CHARS, inputCol="characters", outputCol="grams"),
        HashingTF(numFeatures=FEATURES, binary=True, inputCol="grams", outputCol="features"),
        LogisticRegression(labelCol="blocked", maxIter=50, regParam=0.001),
    ]).fit(known)


def judge_urls(pages: DataFrame, rules: list[Rule], model: PipelineModel | None) -> DataFrame:
    """Every page's verdict by its URL.

    ``pages`` needs page_id and url; other columns are ignored, whatever their
    names.  Returns one row per input row: page_id, host, path, rule (the one
    that decides, written as host and path, else null), verdict (allow or
    block) and score (how likely the model would block it).

    The longest rule that fits decides; where none does, the model blocks from
    a score of 0.5 on.  A null URL and one without ``://`` have an empty host
    and path and are judged like any other that no rule fits.  Without a model
    the score is null and the page is allowed.  Equal URLs get equal verdicts.
    An empty table gives an empty result.
    """
    judged = with_url_parts(pages.select("page_id", "url"))
    if model is None:
        judged = judged.withColumn("score", F.lit(None).cast("double"))
    else:
        judged = model.transform(_with_characters(judged)).withColumn("score", vector_to_array("probability")[1])
    by_model = F.when(F.col("score") >= 0.5, "block").otherwise("allow")
    return judged.select("page_id", "host", "path", _by_rules(rules, str).alias("rule"),
                         F.coalesce(_by_rules(rules, lambda r: r.verdict), by_model).alias("verdict"), "score")
