import hashlib
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from payerflow.llm.bpe import BytePairEncoder, read_tokenizer, round_trip, token_counts, whole_tokens

from .corpus import ODD_TEXTS, sentence

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _texts():
    rng = random.Random(3)
    letters = [chr(i) for i in range(0x250)] + list("aaeeinrst   \n\t") * 9 + list("'s'll²½日本🙂　\x85​")
    texts = list(ODD_TEXTS) + ["".join(rng.choices(letters, k=rng.randrange(1, 80))) for _ in range(1500)]
    return texts + [sentence(rng, 300), "the cat sat on the mat " * 30_000, "ab" * 40_000, " " * 3000]


def test_digests_equal_the_tokenizers_library(spark):
    texts, library = _texts(), Tokenizer.from_file(PATH)
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n_tokens int")
    got = {r.doc_id: r for r in round_trip(docs, PATH).collect()}
    counted = {r.doc_id: r for r in token_counts(docs, PATH, limit=50).collect()}
    assert len(got) == len(counted) == len(texts)
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert got[i].n_tokens == counted[i].n_tokens == len(ids)
        assert got[i].ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        decoded = library.decode(ids, skip_special_tokens=False)
        assert got[i].decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest()
        assert counted[i].n_bytes == len((text or "").encode())
        assert counted[i].over_limit == (len(ids) > 50)


def test_pairs_are_compatible_exactly_when_merging_keeps_them():
    encoder, rng = BytePairEncoder(read_tokenizer(PATH)), np.random.default_rng(5)
    a, b = rng.integers(0, 50_256, (2, 20_000))
    a[:3000], b[:3000] = rng.integers(0, 300, (2, 3000))
    kept = [encoder.merge(encoder.spelled[x] + encoder.spelled[y]) == [x, y] for x, y in zip(a, b)]
    assert encoder.compatible(a, b).tolist() == kept
    assert 0 < sum(kept) < len(kept)


def test_whole_tokens_encode_as_one():
    library = Tokenizer.from_file(PATH)
    whole = list(whole_tokens(read_tokenizer(PATH)))
    assert len(whole) > 40_000
    cut = [w for w, e in zip(whole, library.encode_batch(whole, add_special_tokens=False)) if len(e.ids) != 1]
    # Only strings that the pattern cuts differ, and those never come up as words.
    encoder = BytePairEncoder(read_tokenizer(PATH))
    assert all(len(encoder.pattern.findall(w)) > 1 for w in cut)


@pytest.mark.parametrize("run", [round_trip, token_counts])
def test_empty_table(spark, run):
    assert run(spark.createDataFrame([], "doc_id long, text string"), PATH).collect() == []
