import random

from payerflow.llm.url_filter import Rule, judge_urls, learn_urls, urls_that_rules_decide

RULES = [Rule("net", "/", "block"), Rule("shop.net", "/en/", "allow"), Rule("org", "/fr/", "allow")]


def _pages(spark, urls):
    rows = [(i, u, "x", 1.0) for i, u in enumerate(urls)]
    return spark.createDataFrame(rows, "page_id long, url string, host string, probability double")


def test_longest_rule_decides(spark):
    cases = {  # url: host, path, rule
        "http://a.net/x?y": ("a.net", "/x", "net/"),
        "https://WWW.Shop.net/en/1#top": ("www.shop.net", "/en/1", "shop.net/en/"),
        "https://shop.net/En/1": ("shop.net", "/En/1", "net/"),
        "http://workshop.net/en/": ("workshop.net", "/en/", "net/"),
        "http://a.net": ("a.net", "", None),
        "http://net?/": ("net", "", None),
        "http://planet/": ("planet", "/", None),
        "x://b.org/fr/://c.net/": ("b.org", "/fr/://c.net/", "org/fr/"),
        "http://b.org/fr": ("b.org", "/fr", None),
        "http://ÄB.org/fr/\nz": ("Äb.org", "/fr/\nz", "org/fr/"),
        "a.net/x": ("", "", None), "": ("", "", None), None: ("", "", None), "://": ("", "", None),
        "http://c.net/" + "a" * 300_000: ("c.net", "/" + "a" * 300_000, "net/"),
    }
    got = judge_urls(_pages(spark, cases), RULES, None).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule) for r in got] == list(cases.values())
    allowed = {None: "allow", "net/": "block", "shop.net/en/": "allow", "org/fr/": "allow"}
    assert [r.verdict for r in got] == [allowed[r.rule] for r in got]


def _labelled(rng, n):
    """Made-up URLs: casino and pill shops are bad, schools and libraries good."""
    out = []
    for _ in range(n):
        blocked = rng.randrange(2)
        word = rng.choice(["casino", "pills", "jackpot"] if blocked else ["school", "library", "museum"])
        name = "".join(rng.choices("abcdefghij", k=6))
        out.append((rng.choice([f"https://{word}-{name}.com/{name}", f"http://{name}.com/{word}/{name}.html"]), blocked))
    return out


def test_model_judges_urls_it_has_not_seen(spark):
    rng = random.Random(3)
    model = learn_urls(spark.createDataFrame(_labelled(rng, 300) + [("http://x.com", None), (None, 0)], "url string, blocked int"))
    held_out = _labelled(rng, 300)
    got = judge_urls(_pages(spark, [u for u, _ in held_out]), RULES, model).orderBy("page_id").collect()
    right = sum((r.verdict == "block") == blocked for r, (_, blocked) in zip(got, held_out))
    assert right >= 290


def test_labels_come_from_rules_in_any_order(spark):
    urls = [f"http://a{i % 50}.net/{i % 7}" for i in range(400)] + ["http://b.org/fr/1", "http://c.com/", None]
    drawn = [urls_that_rules_decide(_pages(spark, order).repartition(n), RULES, most=20).collect()
             for n, order in ((3, urls), (7, urls[::-1]))]
    assert drawn[0] == drawn[1]
    assert sorted(r.blocked for r in drawn[0]) == [0] + [1] * 20


def test_empty_tables(spark):
    assert learn_urls(spark.createDataFrame([], "url string, blocked int")) is None
    assert judge_urls(_pages(spark, []), RULES, None).collect() == []
    one_sided = learn_urls(spark.createDataFrame([("http://a.com/", 1)], "url string, blocked int"))
    assert judge_urls(_pages(spark, ["http://b.com/", None]), RULES, one_sided).where("verdict = 'block'").count() == 2
