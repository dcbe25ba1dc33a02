"""Small corpora that the tests of the text operators build; all text is made up."""

import random

WORDS = ["ba", "do", "ki", "lu", "me", "no", "pa", "ri", "so", "tu", "va", "xe", "zo", "wu", "ny"]


def sentence(rng, n):
    return " ".join("".join(rng.choices(WORDS, k=rng.randint(1, 3))) for _ in range(n))


def edited(rng, text, changes):
    words = text.split(" ")
    for _ in range(changes):
        words[rng.randrange(len(words))] = "".join(rng.choices(WORDS, k=3))
    return " ".join(words)


#: Texts that trip tokenisers, splitters and hashes: empty, blank, odd spaces, one word, other scripts.
ODD_TEXTS = [None, "", " ", "\t\r\n\x0b\x0c", "a", "A", "a b", "A  B\n", "\x00 \x00", "naïve café Ärger",
             "日本語のテキスト 🙂🙂 👩‍👩‍👧", " x\u0085y", "1234567 89,000.5", "don't we'll I'M  ",
             "<|endoftext|> mid<|endoftext|>dle", "x" * 5000, "é" * 40]
