"""Byte-level BPE: encode, decode and count tokens.

A text is cut into words by the tokenizer's pattern and each distinct word is
encoded once.  Encoding speculates: it takes the longest token that fits, again
and again, then checks all adjacent tokens of all new words at once.  A
sequence is what BPE would give exactly when every adjacent pair is compatible,
that is, when no merge across the border between the two would have come before
the merges that made them.  Only words that fail go through the merges one by
one.

Counting takes a shorter way: vocabulary strings that are known to encode as
themselves count as one token without being encoded.
"""

from __future__ import annotations

import hashlib
import heapq
import json
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How byte-level tokenizers cut a text into words.
WORDS = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
         r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")

#: Encoded words that a worker remembers, words of a text handled at once, and texts whose ids are held at once.
_REMEMBERED = 500_000
_WORDS_AT_ONCE = 200_000
_ROWS_OF_IDS = 500
#: Longer words are merged one by one, in fewer steps for their length.
_SHORT = 48
_NEVER = np.iinfo(np.int64).max


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabulary files.

    Printable Latin-1 bytes stand for themselves; the others take the code
    points from 256 on, in order.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def read_tokenizer(path: str) -> dict:
    """Read a byte-level BPE tokenizer file into tables that can be sent to tasks."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    letters = _byte_letters()
    vocabulary = {bytes(letters[c] for c in token): i for token, i in spec["model"]["vocab"].items()
                  if all(c in letters for c in token)}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    size = 1 + max([*vocabulary.values(), *special.values()])
    spelled = [b""] * size
    for token, i in chain(vocabulary.items(), ((t.encode(), i) for t, i in special.items())):
        spelled[i] = token
    left, right, rank = (np.full(size, -1, np.int64) for _ in range(3))
    merges = {}
    for order, pair in enumerate(spec["model"]["merges"]):
        a, b = (bytes(letters[c] for c in part) for part in (pair.split(" ") if isinstance(pair, str) else pair))
        made, a, b = vocabulary[a + b], vocabulary[a], vocabulary[b]
        merges[a, b] = (order, made)
        if rank[made] < 0:
            left[made], right[made], rank[made] = a, b, order
    keys = np.array([a * size + b for a, b in merges], np.int64)
    by_key = np.argsort(keys)
    reach = {}
    for token in vocabulary:
        reach[token[:2]] = max(reach.get(token[:2], 0), len(token))
        reach[token[:1]] = max(reach.get(token[:1], 0), len(token)) if len(token) == 1 else reach.get(token[:1], 1)
    return {"vocabulary": {t: i for t, i in vocabulary.items() if t.decode("latin-1") not in special},
            "special": special, "spelled": spelled, "merges": merges, "left": left, "right": right,
            "rank": rank, "reach": reach, "pair_keys": keys[by_key],
            "pair_ranks": np.array([order for order, _ in merges.values()], np.int64)[by_key],
            "pair_makes": np.array([made for _, made in merges.values()], np.int64)[by_key],
            "byte_ids": np.array([vocabulary[bytes([b])] for b in range(256)], np.int64)}


class BytePairEncoder:
    def __init__(self, tables: dict):
        self.__dict__.update({k: v for k, v in tables.items() if isinstance(k, str)})
        self.pattern = regex.compile(WORDS)
        self.breaks = regex.compile("|".join(regex.escape(s) for s in self.special)) if self.special else None

    def words(self, text: str):
        """Lists of the text's words, at most _WORDS_AT_ONCE each.

        A special token's text stands in a list of its own, as its id.
        """
        at = 0
        for match in self.breaks.finditer(text) if self.breaks else ():
            yield from self._plain_words(text[at: match.start()])
            yield self.special[match.group()]
            at = match.end()
        yield from self._plain_words(text[at:] if at else text)

    def _plain_words(self, text: str):
        if len(text) <= _WORDS_AT_ONCE:
            yield self.pattern.findall(text)
        else:
            found = (m.group() for m in self.pattern.finditer(text))
            while some := list(islice(found, _WORDS_AT_ONCE)):
                yield some

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """The token ids of each word: greedy tokens where they prove right."""
        spelled = [word.encode("utf-8", "surrogatepass") for word in words]
        guesses = [self._longest_matches(word) for word in spelled]
        flat = np.fromiter(chain.from_iterable(guesses), np.int64)
        owner = np.repeat(np.arange(len(words)), [len(g) for g in guesses])
        inner = np.flatnonzero(owner[1:] == owner[:-1])
        pairs, which = np.unique(flat[inner] * len(self.spelled) + flat[inner + 1], return_inverse=True)
        wrong = ~self.compatible(pairs // len(self.spelled), pairs % len(self.spelled))[which]
        failed = np.unique(owner[inner[wrong]]).tolist()
        short = [i for i in failed if len(spelled[i]) <= _SHORT]
        for i, found in zip(short, self._merge_together([spelled[i] for i in short])):
            guesses[i] = found
        for i in failed:
            if len(spelled[i]) > _SHORT:
                guesses[i] = self.merge(spelled[i])
        return guesses

    def _merge_together(self, words: list[bytes]) -> list[list[int]]:
        """Encode many short words by their merges, one merge of each word at a time."""
        lengths = np.array([len(word) for word in words], np.int64)
        ids = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        owner = np.repeat(np.arange(len(words)), lengths)
        busy, done = np.arange(len(words)), [None] * len(words)
        while len(busy):
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            ranks, made = self._merges_of(ids[:-1], ids[1:])
            ranks = np.append(np.where(owner[1:] == owner[:-1], ranks, _NEVER), _NEVER)
            first = np.minimum.reduceat(ranks, starts)
            sizes = np.diff(starts, append=len(ids))
            for i in np.flatnonzero(first == _NEVER).tolist():
                done[busy[i]] = ids[starts[i]: starts[i] + sizes[i]].tolist()
            best = (ranks == np.repeat(first, sizes)) & (ranks < _NEVER)
            at = np.flatnonzero(best)
            at = at[np.diff(owner[at], prepend=-1) != 0]
            ids[at] = made[at]
            keep = np.repeat(first < _NEVER, sizes)
            keep[at + 1] = False
            busy, ids = busy[first < _NEVER], ids[keep]
            owner = np.unique(owner[keep], return_inverse=True)[1] if len(ids) else owner[:0]
        return done

    def _merges_of(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The order of each pair's merge (_NEVER if there is none) and the token it makes."""
        key = a * len(self.spelled) + b
        at = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == key, self.pair_ranks[at], _NEVER), self.pair_makes[at]

    def _longest_matches(self, word: bytes) -> list[int]:
        vocabulary, reach, out, at, end = self.vocabulary, self.reach, [], 0, len(word)
        while at < end:
            stop = min(end, at + reach.get(word[at: at + 2], 1))
            while (token := vocabulary.get(word[at: stop])) is None:
                stop -= 1
            out.append(token)
            at = stop
        return out

    def compatible(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether BPE leaves each pair of tokens as it is when they stand side by side.

        The merges that made the two tokens are undone, latest first.  At each
        step the two pieces at the border must not have merged with each other
        before one of them was merged into its own token.  Of equal merges the
        left one comes first.
        """
        a, b = a.copy(), b.copy()
        good, open_ = np.ones(len(a), bool), np.arange(len(a))
        a_until, b_until = np.full(len(a), _NEVER), np.full(len(a), _NEVER)
        while len(open_):
            x, y = a[open_], b[open_]
            across, _ = self._merges_of(x, y)
            good[open_] = ~((across < a_until[open_]) & (across <= b_until[open_]) & (across < _NEVER))
            x_rank, y_rank = self.rank[x], self.rank[y]
            more = good[open_] & ((x_rank >= 0) | (y_rank >= 0))
            undo_a = open_[more & (x_rank > y_rank)]
            undo_b = open_[more & (x_rank <= y_rank)]
            a_until[undo_a], a[undo_a] = self.rank[a[undo_a]], self.right[a[undo_a]]
            b_until[undo_b], b[undo_b] = self.rank[b[undo_b]], self.left[b[undo_b]]
            open_ = open_[more]
        return good

    def merge(self, word: bytes) -> list[int]:
        """Encode one word by its merges in order, in n log n steps."""
        ids = [self.vocabulary[word[i: i + 1]] for i in range(len(word))]
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        merges, last = self.merges, len(ids)
        queue = [(merges[pair][0], i, pair) for i, pair in enumerate(zip(ids, ids[1:])) if pair in merges]
        heapq.heapify(queue)
        while queue:
            _, i, pair = heapq.heappop(queue)
            j = after[i]
            if ids[i] != pair[0] or j >= last or ids[j] != pair[1]:
                continue
            ids[i], ids[j] = merges[pair][1], -1
            after[i] = k = after[j]
            if k < last:
                before[k] = i
            for x, y in ((before[i], i), (i, k)):
                if x >= 0 and y < last and (new := (ids[x], ids[y])) in merges:
                    heapq.heappush(queue, (merges[new][0], x, new))
        return [i for i in ids if i >= 0]

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.spelled.__getitem__, ids.tolist()))


def whole_tokens(tables: dict) -> dict[str, int]:
    """Vocabulary strings that encode as themselves, each with its count of one.

    A string that the pattern would cut, or that the merges leave in several
    tokens, is not among them.
    """
    encoder, out = BytePairEncoder(tables), {}
    for token, i in tables["vocabulary"].items():
        try:
            text = token.decode("utf-8")
        except UnicodeDecodeError:
            continue
        if encoder.merge(token) == [i]:
            out[text] = 1
    return out


def _encoded(column: pa.Array, encoder: BytePairEncoder, known: dict, value, special):
    """The words of a column of texts, encoded: (row, values of some of its words).

    ``known`` maps words to ``value`` of their ids.  Words are gathered from
    many texts before the new ones are encoded; a very long text comes in
    several parts.
    """
    parts, size = [], 0
    for row, text in enumerate(column):
        for words in encoder.words(text.as_py() or ""):
            parts.append((row, words))
            size += 1 if isinstance(words, int) else len(words)
            if size >= _WORDS_AT_ONCE:
                yield from _resolved(parts, encoder, known, value, special)
                parts, size = [], 0
    yield from _resolved(parts, encoder, known, value, special)


def _resolved(parts, encoder, known, value, special):
    if len(known) > _REMEMBERED:
        known.clear()
    new = set()
    for _, words in parts:
        if not isinstance(words, int):
            new.update(words)
    new = [word for word in new if word not in known]
    if new:
        known.update(zip(new, map(value, encoder.encode_words(new))))
    for row, words in parts:
        yield row, [special(words)] if isinstance(words, int) else map(known.__getitem__, words)


def _id_bytes(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


class _TextCode:
    """Token count and digests of one text, fed in parts."""

    def __init__(self, keep_ids: bool):
        self.n_tokens, self.ids, self.text, self.rest = 0, hashlib.sha256(), hashlib.sha256(), b""
        self.kept = [] if keep_ids else None

    def add(self, encoded: bytes, encoder: BytePairEncoder) -> None:
        self.n_tokens += len(encoded) // 4
        self.ids.update(encoded)
        if self.kept is not None:
            self.kept.append(encoded)
        data = self.rest + encoder.decode(np.frombuffer(encoded, "<u4"))
        # The last character may go on in the next part.
        cut = next((len(data) - k for k in range(1, min(4, len(data) + 1)) if data[-k] >= 0xC0), len(data))
        self._decoded(data[:cut])
        self.rest = data[cut:]

    def _decoded(self, data: bytes) -> None:
        self.text.update(data.decode("utf-8", "replace").encode())

    def row(self) -> tuple[int, str, str]:
        self._decoded(self.rest)
        return self.n_tokens, self.ids.hexdigest(), self.text.hexdigest()


def _coded_rows(column: pa.Array, encoder: BytePairEncoder, known: dict, keep_ids: bool = False):
    """The _TextCode of every text of a column, in order."""
    current, code = 0, None
    for row, encoded in _encoded(column, encoder, known, _id_bytes, lambda i: _id_bytes([i])):
        if code is None or row != current:
            if code is not None:
                yield code
            current, code = row, _TextCode(keep_ids)
        code.add(b"".join(encoded), encoder)
    if code is not None:
        yield code


def _encode_batches(shared):
    def run(batches):
        encoder = BytePairEncoder(shared.value)
        known = shared.value.setdefault("known ids", {})
        for batch in batches:
            rows = [code.row() for code in _coded_rows(batch.column("text"), encoder, known)]
            columns = list(zip(*rows)) if rows else [[], [], []]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.string()),
                 pa.array(columns[2], pa.string())], names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])
    return run


def _id_batches(shared):
    def run(batches):
        encoder = BytePairEncoder(shared.value)
        known = shared.value.setdefault("known ids", {})
        # The ids of few texts at a time: a worker shares its machine's memory with others.
        for rows in (batch.slice(at, _ROWS_OF_IDS) for batch in batches for at in range(0, batch.num_rows, _ROWS_OF_IDS)):
            if len(known) > _REMEMBERED // 2:
                known.clear()
            texts = rows.column("text")
            codes = list(_coded_rows(texts, encoder, known, keep_ids=True))
            sizes = np.array([0] + [code.n_tokens for code in codes], np.int64)
            ids = np.frombuffer(b"".join(part for code in codes for part in code.kept), "<u4").astype(np.int32)
            same = [code.row()[2] == hashlib.sha256((text.as_py() or "").encode()).hexdigest()
                    for code, text in zip(codes, texts)]
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.ListArray.from_arrays(np.cumsum(sizes).astype(np.int32), ids),
                 pa.array(same, pa.bool_())], names=["doc_id", "token_ids", "decodes_exactly"])
    return run


def encode(docs: DataFrame, tokenizer: str) -> DataFrame:
    """The token ids of every text: doc_id, token_ids, decodes_exactly.

    ``decodes_exactly`` tells whether decoding the ids gives the text again.
    A null text has no ids.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _id_batches(shared), "doc_id long, token_ids array<int>, decodes_exactly boolean")


def round_trip(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Encode every text to token ids and decode them again.

    ``tokenizer`` is the path of a byte-level BPE tokenizer file.  Special
    tokens written in a text count as such; none are added.  Returns doc_id,
    n_tokens, ids_sha256 (of the ids as little-endian 32-bit integers) and
    decoded_sha256 (of the decoded text in UTF-8), one row per input row.  A
    null text counts as empty and has no tokens.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _encode_batches(shared), "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def _count_batches(shared):
    def run(batches):
        encoder = BytePairEncoder(shared.value)
        whole = shared.value["whole"]
        known = shared.value.setdefault("known counts", dict(whole))
        for batch in batches:
            counts = np.zeros(batch.num_rows, np.int64)
            for row, found in _encoded(batch.column("text"), encoder, known, len, lambda _: 1):
                counts[row] += sum(found)
            if len(known) > _REMEMBERED // 2:
                known.clear()
                known.update(whole)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(counts)],
                                             names=["doc_id", "n_bytes", "n_tokens"])
    return run


def token_counts(docs: DataFrame, tokenizer: str, limit: int = 1024) -> DataFrame:
    """Count the tokens of every text.

    Words that are whole tokens count as one; only the others are encoded.
    Returns doc_id, n_bytes (of the text in UTF-8), n_tokens and over_limit
    (more than ``limit`` tokens), one row per input row.  A null text counts
    as empty.
    """
    tables = read_tokenizer(tokenizer)
    shared = docs.sparkSession.sparkContext.broadcast(tables | {"whole": whole_tokens(tables)})
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text")
            .mapInArrow(_count_batches(shared), "doc_id long, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit))
