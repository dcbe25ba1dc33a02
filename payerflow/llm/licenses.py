"""Find license notices and whole license texts in documents.

Every template, a whole license or a notice that names one, is fingerprinted:
of the hashes of its runs of three words, the lowest in each window of
neighbouring runs is kept.  The fingerprints form an inverted index, small
enough to go to every task.  Runs of a document that are in the index point to
a template and to where it would start; where enough of them agree, the two
word sequences are aligned within a band, which allows for changed, missing and
added words.  Licenses differ from their relatives by few words ("Lesser",
"ND", a version), so those must stand in the aligned text exactly.
"""

from __future__ import annotations

from bisect import bisect
from itertools import product
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payerflow.llm.words import WordHasher, mix, text_slices

LEAST_COVERAGE = 0.8


class Template(NamedTuple):
    """A text that shows a license, and the phrases that tell it from its relatives."""
    license: str
    text: str
    telling: tuple[str, ...]


#: Phrases of the whole texts in ``license_texts`` that their relatives lack.
_WHOLE_TEXTS = {
    "Apache-2.0": ("Apache License Version 2.0",),
    "BSD-2-Clause": ("provided with the distribution THIS SOFTWARE IS PROVIDED",),
    "BSD-3-Clause": ("endorse or promote products derived from this software",),
    "CC0-1.0": ("CC0 1.0 Universal",),
    "GPL-2.0": ("GNU General Public License Version 2, June 1991",),
    "GPL-3.0": ("GNU General Public License Version 3, 29 June 2007",),
    "ISC": ("provided that the above copyright notice and this permission notice appear in all copies",),
    "LGPL-2.1": ("GNU Lesser General Public License Version 2.1, February 1999",),
    "LGPL-3.0": ("GNU Lesser General Public License Version 3, 29 June 2007",),
    "MIT": ("shall be included in all copies or substantial portions",),
    "MPL-2.0": ("Mozilla Public License Version 2.0",),
}
#: GNU licenses: what stands between "GNU" and "Public License", and the version.
_GNU = {"GPL-2.0": ("General", "2"), "GPL-3.0": ("General", "3"), "LGPL-2.1": ("Lesser General", "2.1"),
        "LGPL-3.0": ("Lesser General", "3"), "AGPL-3.0": ("Affero General", "3")}
#: How short notices name the other licenses, with the phrases that must be exact.
_NAMES = {
    "Apache-2.0": ("the Apache License, Version 2.0", ("Apache License", "2.0")),
    "BSD-2-Clause": ("the BSD 2-Clause License", ("BSD 2-Clause",)),
    "BSD-3-Clause": ("the BSD 3-Clause License", ("BSD 3-Clause",)),
    "ISC": ("the ISC License", ("the ISC License",)),
    "MIT": ("the MIT License", ("the MIT License",)),
    "MPL-2.0": ("the Mozilla Public License, Version 2.0", ("Mozilla Public License", "2.0")),
}
_CREATIVE_COMMONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial",
                     "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
                     "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
#: How short notices begin, with what of it must be exact.
_OPENINGS = {"This work is licensed under": ("This work is licensed",), "Licensed under": (), "Released under": ()}


def license_templates() -> list[Template]:
    """Whole texts, file headers and short notices of common licenses."""
    folder = Path(__file__).parent / "license_texts"
    templates = [Template(name, (folder / f"{name}.txt").read_text(encoding="utf-8"), telling)
                 for name, telling in _WHOLE_TEXTS.items()]
    templates += [
        Template("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file "
                 "except in compliance with the License. You may obtain a copy of the License at", ("Apache License, Version 2.0",)),
        Template("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of "
                 "the MPL was not distributed with this file, You can obtain one at", ("Mozilla Public License, v. 2.0",))]
    names = [(license, *name) for license, name in _NAMES.items()]
    for license, (kind, version) in _GNU.items():
        title = f"GNU {kind} Public License"
        templates.append(Template(
            license, f"This program is free software: you can redistribute it and/or modify it under the terms of the {title} as "
            f"published by the Free Software Foundation, either version {version} of the License, or (at your option) any "
            "later version", (title, f"version {version} of the License")))
        names.append((license, f"the {title}, version {version}", (title, f"version {version}")))
    for (kind, title), version in product(_CREATIVE_COMMONS.items(), ("1.0", "2.0", "2.5", "3.0", "4.0")):
        license, scope = f"CC-{kind}-{version}", "International" if version == "4.0" else "Unported"
        exact = f"Creative Commons {title} {version}"
        names += [(license, f"CC {kind} {version}", (f"CC {kind} {version}",)), (license, f"a {exact} {scope} License", (exact,))]
    return templates + [Template(license, f"{opening} {name}", exact + telling)
                        for (license, name, telling), (opening, exact) in product(names, _OPENINGS.items())]


_RUN, _WINDOW = 3, 2
_SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())
# Bits of an alignment's cell, see align.
_FIRST, _ONE = 20, 1 << 40
_LAST = (1 << _FIRST) - 1


def _runs(words: np.ndarray) -> np.ndarray:
    out = np.zeros(max(0, len(words) - _RUN + 1), np.uint64)
    for k in range(_RUN):
        out = mix(out * np.uint64(31) + words[k: k + len(out)])
    return out


def _band(n_words: int) -> int:
    """How far an alignment may drift: an eighth of the template, two words at least."""
    return max(2, n_words // 8)


class _Index:
    """The templates' words, and their fingerprints sorted by hash."""

    def __init__(self, templates: list[Template]):
        hasher = WordHasher(_SEPARATORS)
        self.words = [hasher([t.text.encode()])[0] for t in templates]
        self.telling = [[hasher([phrase.encode()])[0] for phrase in t.telling] for t in templates]
        hashes, owners, places = [], [], []
        for number, words in enumerate(self.words):
            runs = _runs(words)
            windows = np.lib.stride_tricks.sliding_window_view(runs, min(_WINDOW, len(runs)))
            at = np.unique(np.arange(len(windows)) + windows.argmin(axis=1))
            hashes.append(runs[at])
            owners.append(np.full(len(at), number))
            places.append(at)
        # Of a template's words, 80 % can only be there if some of its fingerprints are.
        self.least_hits = np.array([max(1, len(at) // 8) for at in places])
        self.bands = np.array([_band(len(words)) for words in self.words])
        order = np.argsort(np.concatenate(hashes), kind="stable")
        self.hashes, self.owners, self.places = (np.concatenate(x)[order] for x in (hashes, owners, places))

    def candidates(self, runs: np.ndarray, row_of_run: np.ndarray):
        """(row, template, place in the slice where it would start), where enough runs agree."""
        low, high = (np.searchsorted(self.hashes, runs, side) for side in ("left", "right"))
        hits = np.repeat(np.arange(len(runs)), high - low)
        if not len(hits):
            return
        first = np.repeat(np.cumsum(high - low) - (high - low), high - low)
        entry = np.arange(len(hits)) - first + low[hits]
        row, owner, start = row_of_run[hits], self.owners[entry], hits - self.places[entry]
        order = np.lexsort((start, owner, row))
        row, owner, start = row[order], owner[order], start[order]
        new = (np.diff(row) != 0) | (np.diff(owner) != 0) | (np.diff(start) > self.bands[owner[1:]])
        edges = np.concatenate([[0], np.flatnonzero(new) + 1, [len(row)]])
        enough = np.diff(edges) >= self.least_hits[owner[edges[:-1]]]
        for a, b in zip(edges[:-1][enough].tolist(), edges[1:][enough].tolist()):
            while a < b:
                end = a + int(np.searchsorted(start[a:b], start[a] + self.bands[owner[a]], "right"))
                if end - a >= self.least_hits[owner[a]]:
                    yield int(row[a]), int(owner[a]), int(start[(a + end) // 2])
                a = end


def align(template: np.ndarray, text: np.ndarray, start: int, band: int) -> tuple[int, int, int]:
    """Align a template with the text from about ``start``, within a band.

    Returns the most words that agree in order, and the first and last place
    in the text of such an alignment: of several, the one that starts last.
    """
    width, left = 2 * band + 1, start - band
    near = np.zeros(len(template) + width, np.uint64)
    inside = np.zeros(len(near), bool)
    a, b = max(0, left), max(0, min(len(text), left + len(near)))
    near[a - left: b - left], inside[a - left: b - left] = text[a:b], True
    # A cell packs the words that agree, the first place and, so that less is more, the last.
    places = np.arange(len(near), dtype=np.int64)
    alone = _ONE | places << _FIRST | _LAST - places
    best = np.zeros(width + 1, np.int64)
    for i, word in enumerate(template):
        here = slice(i, i + width)
        longer = np.where(best[:-1], (best[:-1] & ~_LAST) + _ONE | _LAST - places[here], alone[here])
        row = np.maximum.accumulate(np.maximum(best[1:], np.where((near[here] == word) & inside[here], longer, 0)))
        best = np.append(row, row[-1])
    found = int(best[-1])
    if not found:
        return 0, 0, -1
    return found // _ONE, (found % _ONE >> _FIRST) + left, _LAST - (found & _LAST) + left


def _holds(text: np.ndarray, phrases: list[np.ndarray]) -> bool:
    """Does every phrase stand in the text, word for word?"""
    for phrase in phrases:
        at = np.flatnonzero(text[: max(0, len(text) - len(phrase) + 1)] == phrase[0])
        if not any(np.array_equal(text[i: i + len(phrase)], phrase) for i in at.tolist()):
            return False
    return True


def _without_overlaps(matches: list[tuple]) -> list[tuple]:
    """Of matches (-words, missing, first, last, ...) that overlap in a text, those with most words."""
    taken = []
    for match in sorted(matches):
        at = bisect(taken, match[2], key=lambda m: m[2])
        if (at == 0 or taken[at - 1][3] < match[2]) and (at == len(taken) or match[3] < taken[at][2]):
            taken.insert(at, match)
    return taken


def _scan_batches(templates: list[Template], least_coverage: float):
    def run(batches):
        index, hasher = _Index(templates), WordHasher(_SEPARATORS)
        for batch in batches:
            out = []
            ids = batch.column("doc_id")
            for first_row, texts in text_slices(batch.column("text")):
                found, counts = hasher(texts)
                starts, ends = hasher.spans
                begin = np.cumsum(counts) - counts
                offset = np.cumsum([0] + [len(t) + 1 for t in texts])
                runs = _runs(found)
                matches = {}
                for row, number, start in index.candidates(runs, np.repeat(np.arange(len(texts)), counts)[: len(runs)]):
                    own = found[begin[row]: begin[row] + counts[row]]
                    words, telling, band = index.words[number], index.telling[number], int(index.bands[number])
                    start -= int(begin[row])
                    if not _holds(own[max(0, start - band): max(0, start + len(words) + band)], telling):
                        continue
                    n, first, last = align(words, own, start, band)
                    if n >= least_coverage * len(words) and _holds(own[first: last + 1], telling):
                        matches.setdefault(row, []).append((-n, len(words) - n, first, last, number))
                for row, found_here in matches.items():
                    for n, missing, first, last, number in _without_overlaps(found_here):
                        left, right = (int(x) - int(offset[row]) for x in (starts[begin[row] + first], ends[begin[row] + last]))
                        text = texts[row]
                        out.append((ids[first_row + row].as_py(), templates[number].license, n / (n - missing),
                                    len(text[:left].decode()), len(text[:right].decode())))
            columns = list(zip(*out)) if out else [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.string(), pa.float64(), pa.int64(), pa.int64()))],
                names=["doc_id", "license", "coverage", "first_char", "end_char"])
    return run


def license_notices(docs: DataFrame, templates: list[Template] | None = None,
                    least_coverage: float = LEAST_COVERAGE) -> DataFrame:
    """The license notices and license texts in every document, one row for each.

    Returns doc_id, license, coverage (share of the template's words that the
    text has, in order) and the notice's place in the text: first_char and the
    place after its last character, end_char.  Case and punctuation do not
    matter.  Of matches that overlap, the one with most words counts; among
    equals the one that misses fewest, then the first.  A license without a template
    gives no row, and neither do null and empty texts or an empty table.
    Repeated rows are reported once each; other columns are ignored.
    """
    templates = license_templates() if templates is None else templates
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("text IS NOT NULL").mapInArrow(
        _scan_batches(templates, least_coverage),
        "doc_id long, license string, coverage double, first_char long, end_char long")
