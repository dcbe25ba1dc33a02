import random

from payerflow.llm.languages import identify_languages, learn_languages

from .corpus import ODD_TEXTS

#: Made-up languages: each builds its words from its own syllables.
SYLLABLES = {"aa": ["the", "ing", "wh", "ou", "ed", "er"], "bb": ["sch", "ung", "ä", "ei", "er", "ich"],
             "cc": ["ción", "ñ", "os", "ar", "ue", "er"]}


def _text(rng, lang, n):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(n))


def test_held_out_texts(spark):
    rng = random.Random(2)
    rows = [(i, _text(rng, lang, rng.choice([4, 20, 300])), lang) for i in range(1200)
            for lang in [rng.choice(["aa", "aa", "bb", "cc"])]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(3)
    model = learn_languages(docs.where("doc_id < 800"))
    got = {r.doc_id: r for r in identify_languages(docs, model).collect()}
    held_out = [got[i].lang_pred == lang for i, _, lang in rows if i >= 800]
    assert len(got) == len(rows) and sum(held_out) >= 0.98 * len(held_out)
    assert all(0 <= r.score <= 1 for r in got.values())
    strict = identify_languages(docs, model, least_similarity=0.999).collect()
    assert {r.lang_pred for r in strict if r.score < 0.999} == {"und"}


def test_odd_texts(spark):
    docs = spark.createDataFrame([(i, t, "aa" if i % 2 else None) for i, t in enumerate(ODD_TEXTS)] + [(None, "b", "bb")],
                                 "doc_id long, text string, lang string")
    got = {r.doc_id: r.lang_pred for r in identify_languages(docs, learn_languages(docs)).collect()}
    for i, text in enumerate(ODD_TEXTS):
        assert (got[i] == "und") == (not any(c.isalpha() for c in text or "")), text


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "abc", None)], "doc_id long, text string, lang string")
    assert [r.lang_pred for r in identify_languages(docs, learn_languages(docs)).collect()] == ["und"]
    assert identify_languages(docs.limit(0), learn_languages(docs.limit(0))).collect() == []
