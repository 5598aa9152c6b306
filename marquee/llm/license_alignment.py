"""License scans: find license texts and notices in documents by patience alignment.

A stretch of a document that can hold one copy of a template, but not two, is
aligned with it on the words that occur once in both: the longest run of such anchors in the same order is kept, and
the gaps between them are aligned in the same way.  The share of template
words that are matched is the license's coverage, so a notice with other
line breaks, punctuation or a few changed words is still found.  The words that
tell versions and variants apart, such as a version number, have to be matched.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from functools import cache
from importlib import resources
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.license_notices import NOTICES

COVERAGE = 0.8
# A license may be spread over this many times the template's words, and two more.
STRETCH = 1.25
_LETTERS = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def license_words(text: str | None) -> list[bytes]:
    """Runs of letters and digits in lower case; punctuation and line breaks do not count."""
    return text.encode("utf-8", "replace").translate(_LETTERS).lower().split() if text else []


class Traits(NamedTuple):
    """What a text must have to hold a copy of a template."""

    # For each word, how far from its place in a text a copy's stretch can begin (first, last).
    shifts: dict[bytes, list[tuple[int, int]]]
    # Places (first, last) of the template's words that must stand in the text side by side.
    telling: list[tuple[int, int]]
    # The words at these places.
    needed: frozenset[bytes]


@cache
def templates() -> list[tuple[str, list[bytes], Traits]]:
    """Name, words and traits of every notice and license text, in order of name.

    A file is named after its license; what follows an underscore tells its texts apart.
    """
    folder = resources.files(__package__) / "templates"
    found = [(f.name.removesuffix(".txt").partition("_")[0], f.read_text(encoding="utf-8")) for f in folder.iterdir()
             if f.name.endswith(".txt")]
    out = []
    for name, text in sorted([*found, *NOTICES]):
        words: list[bytes] = []
        telling = []
        for k, part in enumerate(re.split("[{}]", text)):
            own = license_words(part)
            if k % 2:
                telling.append((len(words), len(words) + len(own) - 1))
            words += own
        out.append((name, words, Traits(
            _shifts(words), telling, frozenset(w for first, last in telling for w in words[first:last + 1]))))
    return out


def _slack(template: list[bytes]) -> int:
    """How many words may be inserted in a copy; fewer than the template has, so copies stay apart."""
    return int(len(template) * STRETCH) + 2 - len(template)


def _shifts(template: list[bytes]) -> dict[bytes, list[tuple[int, int]]]:
    slack = _slack(template)
    out: dict[bytes, list[tuple[int, int]]] = {}
    for j in range(len(template) - 1, -1, -1):
        own = out.setdefault(template[j], [])
        if own and own[-1][1] >= -j - slack - 1:
            own[-1] = own[-1][0], -j
        else:
            own.append((-j - slack, -j))
    return out


def longest_increasing(values: list[int]) -> list[int]:
    """Positions of a longest strictly increasing subsequence, by patience sorting."""
    tops: list[int] = []
    at: list[int] = []
    before = [-1] * len(values)
    for i, value in enumerate(values):
        pile = bisect_left(tops, value)
        tops[pile:pile + 1] = [value]
        at[pile:pile + 1] = [i]
        before[i] = at[pile - 1] if pile else -1
    out = []
    i = at[-1] if at else -1
    while i >= 0:
        out.append(i)
        i = before[i]
    return out[::-1]


def _once(found: list[bytes], start: int, end: int) -> dict[bytes, int]:
    """Words that occur once between two places, with their place."""
    place: dict[bytes, int] = {}
    for i in range(start, end):
        place[found[i]] = -1 if found[i] in place else i
    return {w: i for w, i in place.items() if i >= 0}


def align(text: list[bytes], template: list[bytes]) -> list[tuple[int, int]]:
    """Matched places (in text, in template), increasing in both."""
    matched = []
    gaps = [(0, len(text), 0, len(template))]
    while gaps:
        a, b, c, d = gaps.pop()
        # Equal words next to a matched place belong together.
        while 0 < c < d and a < b and text[a] == template[c]:
            matched.append((a, c))
            a, c = a + 1, c + 1
        while c < d < len(template) and a < b and text[b - 1] == template[d - 1]:
            b, d = b - 1, d - 1
            matched.append((b, d))
        if a == b or c == d:
            continue
        own, others = _once(text, a, b), _once(template, c, d)
        shared = sorted((i, others[w]) for w, i in own.items() if w in others)
        anchors = [shared[i] for i in longest_increasing([j for _, j in shared])]
        if not anchors:
            continue
        matched += anchors
        edges = [(a - 1, c - 1), *anchors, (b, d)]
        gaps += [(i + 1, k, j + 1, m) for (i, j), (k, m) in zip(edges, edges[1:])]
    return sorted(matched)


def _tells(pairs: list[tuple[int, int]], telling: list[tuple[int, int]]) -> bool:
    place = {j: i for i, j in pairs}
    return all(first in place and all(place.get(j) == place[first] + j - first for j in range(first, last + 1))
               for first, last in telling)


def _copies(text: list[bytes], template: list[bytes], traits: Traits,
            coverage: float) -> Iterator[list[tuple[int, int]]]:
    """Matched places (in text, in template) of each copy of a template, from left to right.

    Every word of the text votes for the starts of the stretches in which it
    can stand for a word of the template.  Where enough words agree, the
    stretch is aligned, and the search goes on after the match.
    """
    least, slack, shifts = coverage * len(template), _slack(template), traits.shifts
    if sum(map(shifts.__contains__, text)) < least:
        return
    # Stretches can begin before the text if its license lacks the first words.
    before = len(template) + slack
    change = [0] * (len(text) + before + 1)
    for i, word in enumerate(text, before):
        for first, last in shifts.get(word, ()):
            change[i + first] += 1
            change[i + last + 1] -= 1
    votes = list(accumulate(change))
    at = done = 0
    while at < len(votes):
        if votes[at] < least:
            at += 1
            continue
        at = max(range(at, min(at + slack + 1, len(votes))), key=votes.__getitem__)
        start = max(at - before, done)
        pairs = [(start + i, j) for i, j in align(text[start:at + len(template) + slack - before], template)]
        if len(pairs) >= least and _tells(pairs, traits.telling):
            yield pairs
            done = pairs[-1][0] + 1
            at = max(at + 1, done - slack + before)
        else:
            at += slack // 4 + 1


def find_licenses(text: str | None, coverage: float = COVERAGE) -> list[tuple[str, float, int, int]]:
    """(name, coverage, first word, word after the last) of the licenses in a text, in its order.

    Of findings that overlap, the one with more matched words stays, then the
    one with more coverage, then the first by name.
    """
    found = license_words(text)
    held = set(found)
    hits = []
    for name, template, traits in templates():
        least = coverage * len(template)
        if len(found) < least or not traits.needed <= held or len(template) - len(traits.shifts.keys() - held) < least:
            continue
        for pairs in _copies(found, template, traits, coverage):
            hits.append((-len(pairs), -len(pairs) / len(template), name, pairs[0][0], pairs[-1][0] + 1))
    kept: list[tuple[str, float, int, int]] = []
    for _, share, name, start, end in sorted(hits):
        if all(end <= s or e <= start for _, _, s, e in kept):
            kept.append((name, -share, start, end))
    return sorted(kept, key=lambda x: x[2])


def scan_licenses(docs: DataFrame) -> DataFrame:
    """The licenses in each row of `docs` (doc_id, text), over its whole text.

    Returns doc_id, license (the name of the best covered one, null if there
    is none), coverage (0 if none), n_licenses, and findings: name, coverage,
    first_word and last_word (places in the text, from 0) of each.  Null and
    empty texts have none.
    """
    finding = pa.struct([("name", pa.string()), ("coverage", pa.float64()), ("first_word", pa.int64()),
                         ("last_word", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [[{"name": n, "coverage": c, "first_word": s, "last_word": e - 1}
                     for n, c, s, e in find_licenses(t)] for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, pa.list_(finding))],
                                             names=["doc_id", "findings"])

    best = F.array_max(F.transform("findings", lambda f: F.struct(
        f["coverage"].alias("coverage"), (f["last_word"] - f["first_word"]).alias("words"), f["name"].alias("name"))))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")) \
        .mapInArrow(run, "doc_id long, findings array<struct<name: string, coverage: double, first_word: long, "
                         "last_word: long>>") \
        .withColumn("best", best) \
        .select("doc_id", F.col("best.name").alias("license"),
                F.coalesce("best.coverage", F.lit(0.0)).alias("coverage"),
                F.size("findings").cast("long").alias("n_licenses"), "findings")
