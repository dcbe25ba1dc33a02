import random
import re

import numpy as np

from payerflow.llm.licenses import align, license_notices, license_templates

from .corpus import ODD_TEXTS, sentence

SCHEMA = "doc_id long, text string"


def _found(spark, texts):
    rows = license_notices(spark.createDataFrame(list(enumerate(texts)), SCHEMA)).collect()
    return [[(r.license, texts[i][r.first_char:r.end_char]) for r in sorted(rows, key=lambda r: r.first_char) if r.doc_id == i]
            for i in range(len(texts))]


def test_every_template_is_found_at_its_place(spark):
    rng, rows, want = random.Random(9), [], set()
    for i, template in enumerate(license_templates()):
        before, after = sentence(rng, rng.randint(1, 80)) + "é. ", ".\n" + sentence(rng, rng.randint(1, 80))
        notice = re.sub(r"^\W+|\W+$", "", template.text)
        want.add((i, template.license, 1.0, len(before), len(before) + len(notice)))
        rows.append((i, before + (notice.upper() if i % 3 == 0 else notice.replace(" ", "\n", 1)) + after, "x"))
    rows += [(1000 + i, t, "x") for i, t in enumerate([*ODD_TEXTS, sentence(rng, 3000)])]
    got = license_notices(spark.createDataFrame(rows, "doc_id long, text string, license string").repartition(3)).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_relatives_are_told_apart(spark):
    want = {"Licensed under CC BY-ND 4.0": "CC-BY-ND-4.0", "Licensed under CC BY 3.0": "CC-BY-3.0",
            "Licensed under the ISC License": "ISC", "Released under the BSD 2-Clause License": "BSD-2-Clause",
            "This work is licensed under the GNU General Public License, version 2": "GPL-2.0",
            "Licensed under the GNU Lesser General Public License, version 3": "LGPL-3.0"}
    assert _found(spark, list(want)) == [[(license, text)] for text, license in want.items()]
    # Licenses without a template.
    assert _found(spark, ["Licensed under the MPL License", "Licensed under the MIT-0 License", "Licensed under CC BY 9.0",
                          "Licensed under the Eclipse Public License, Version 2.0"]) == [[]] * 4


def test_spans_are_short_and_repeated_notices_all_found(spark):
    mit = "Licensed under the MIT License"
    assert _found(spark, [f"This code is licensed. {mit}.", f"{mit}. " * 2000]) == [[("MIT", mit)], [("MIT", mit)] * 2000]


def test_changed_words_lower_the_coverage(spark):
    text = next(t.text for t in license_templates() if t.license == "MIT").strip().strip(".")
    changed = text.replace("free of charge", "free of all charge").replace("sublicense, ", "").replace("AUTHORS", "WRITERS")
    rows = license_notices(spark.createDataFrame([(1, changed), (2, text[:300]), (1, changed)], SCHEMA)).collect()
    assert [(r.doc_id, r.license, r.first_char, r.end_char) for r in rows] == [(1, "MIT", 0, len(changed))] * 2
    assert 0.95 < rows[0].coverage < 1


def test_empty_table(spark):
    assert license_notices(spark.createDataFrame([], SCHEMA)).collect() == []


def test_alignment_counts_common_words_in_order():
    rng = np.random.default_rng(3)
    for _ in range(200):
        a, b = rng.integers(0, 4, rng.integers(1, 6)), rng.integers(0, 4, rng.integers(1, 6))
        table = np.zeros((len(a) + 1, len(b) + 1), int)
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1, j + 1] = table[i, j] + 1 if x == y else max(table[i, j + 1], table[i + 1, j])
        assert align(a, b, 0, 6)[0] == table[-1, -1]
