"""Languages of texts, also of texts that mix several.

The script of a word, told by the ranges of its letters, leaves only those
languages as candidates that use it.  Each word gets a score for each of them
from the letter triples of known texts.  The best sequence of languages over
a text's words, where each change of language costs a fixed amount (the
Viterbi path), labels spans; a text's language is the one with most letters.

The paths of many texts are found together: a text's first word may change
the language at no cost, so all words form one sequence, which is cut into
equal lanes that advance side by side.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from math import isqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.batches import portions
from marquee.llm.storage import small_side

# Texts of each language from which its letter triples are learned, drawn by a hash of the id.
TRAINING_TEXTS = 10_000
TRIPLES = 1 << 16
# Weight of what all languages have in common, for triples that one of them lacks.
COMMON = 0.02
# A language uses a script if this share of its letters belong to it.
SCRIPT_SHARE = 0.02
# Cost of a change of language between two words, in natural logarithms of probability.
CHANGE = 12.0
# Cost of a language that does not use a word's script.
FOREIGN_SCRIPT = 1e4
UNKNOWN = "und"

# Unicode ranges (first and last code point) of the letters of common scripts.
SCRIPTS = {
    "Latin": ((0x0041, 0x024F), (0x0250, 0x02AF), (0x1E00, 0x1EFF), (0xFF21, 0xFF5A)),
    "Greek": ((0x0370, 0x03FF), (0x1F00, 0x1FFF)),
    "Cyrillic": ((0x0400, 0x052F), (0x1C80, 0x1C8F), (0x2DE0, 0x2DFF), (0xA640, 0xA69F)),
    "Armenian": ((0x0530, 0x058F),),
    "Hebrew": ((0x0590, 0x05FF),),
    "Arabic": ((0x0600, 0x06FF), (0x0750, 0x077F), (0x08A0, 0x08FF), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)),
    "Devanagari": ((0x0900, 0x097F),),
    "Bengali": ((0x0980, 0x09FF),),
    "Gurmukhi": ((0x0A00, 0x0A7F),),
    "Gujarati": ((0x0A80, 0x0AFF),),
    "Tamil": ((0x0B80, 0x0BFF),),
    "Telugu": ((0x0C00, 0x0C7F),),
    "Kannada": ((0x0C80, 0x0CFF),),
    "Malayalam": ((0x0D00, 0x0D7F),),
    "Sinhala": ((0x0D80, 0x0DFF),),
    "Thai": ((0x0E00, 0x0E7F),),
    "Lao": ((0x0E80, 0x0EFF),),
    "Tibetan": ((0x0F00, 0x0FFF),),
    "Myanmar": ((0x1000, 0x109F),),
    "Georgian": ((0x10A0, 0x10FF), (0x1C90, 0x1CBF)),
    "Hangul": ((0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)),
    "Ethiopic": ((0x1200, 0x139F),),
    "Khmer": ((0x1780, 0x17FF),),
    "Kana": ((0x3040, 0x30FF), (0x31F0, 0x31FF), (0xFF66, 0xFF9D)),
    "Han": ((0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x3FFFF)),
}
# Letters outside these ranges count as one more script.
SCRIPT_COUNT = len(SCRIPTS) + 2


@cache
def _letters() -> tuple[np.ndarray, np.ndarray]:
    """For each code point: the number of its script (0: no letter), and its lower case if that is one character."""
    script = np.full(0x110000, SCRIPT_COUNT - 1, np.uint8)
    for number, ranges in enumerate(SCRIPTS.values(), 1):
        for first, last in ranges:
            script[first:last + 1] = number
    script[[not chr(i).isalpha() for i in range(0x110000)]] = 0
    lower = np.arange(0x110000, dtype=np.uint32)
    for i in np.flatnonzero(script[:0x1E944]).tolist():
        if len(chr(i).lower()) == 1:
            lower[i] = ord(chr(i).lower())
    return script, lower


class Words(NamedTuple):
    """The words of some texts: runs of letters of one script.

    triple: a code for each letter with the ones beside it; first: each
    word's first one among these; text, start and size: its text, its place
    there and its letters; script: the number of its script.
    """

    triple: np.ndarray
    first: np.ndarray
    text: np.ndarray
    start: np.ndarray
    size: np.ndarray
    script: np.ndarray

    @classmethod
    def of(cls, texts: list[str | None]) -> Words:
        scripts, lower = _letters()
        texts = [t or "" for t in texts]
        # An empty character between texts ends the last word.
        code = np.frombuffer(("\0".join(texts) + "\0").encode("utf-32-le", "surrogatepass"), np.uint32)
        script = scripts[code]
        at = np.flatnonzero(script)
        code = lower[code] * (script > 0)
        own = script[at]
        # Letters of another script are no neighbours.
        before, after = script[at - 1] == own, script[at + 1] == own
        left, right = code[at - 1] * before, code[at + 1] * after
        # A product's upper bits depend on all of the three.
        mixed = ((left * np.uint32(961) + code[at]) * np.uint32(961) + right) * np.uint32(0x9E3779B1)
        first = np.flatnonzero(~before)
        begins = np.cumsum([0, *(len(t) + 1 for t in texts[:-1])])
        text = np.searchsorted(begins, at[first], "right") - 1
        return cls((mixed >> np.uint32(16)).astype(np.int64), first, text, at[first] - begins[text],
                   np.diff(first, append=len(at)), own[first])


class Model(NamedTuple):
    """Known languages with the scores of letter triples, and of scripts (0, or the cost of a foreign one)."""

    languages: list[str]
    triples: np.ndarray
    scripts: np.ndarray


def train(texts: DataFrame) -> Model:
    """Learn from `texts` (doc_id, text, lang); rows without lang teach nothing.

    At most about TRAINING_TEXTS texts of each language are read.  The model's
    size grows with the number of different values of lang.
    """
    texts = texts.where("lang is not null and text is not null") \
        .select("doc_id", F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang"))
    shares = texts.groupBy(F.col("lang").alias("of_lang")).agg((F.lit(TRAINING_TEXTS) / F.count("*")).alias("share"))
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
    sample = texts.join(small_side(shares, shares.count()), F.col("lang") == F.col("of_lang")) \
        .where(drawn < F.col("share")).select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for batch in portions(batches):
            own = batch.column("lang").to_pylist()
            names = sorted(set(own))
            words = Words.of(batch.column("text").to_pylist())
            kind = np.searchsorted(names, own)[words.text]
            # Scripts are counted behind the triples.
            triples = np.bincount(np.repeat(kind, words.size) * TRIPLES + words.triple, minlength=len(names) * TRIPLES)
            scripts = np.bincount(kind * SCRIPT_COUNT + words.script, words.size, len(names) * SCRIPT_COUNT)
            for name, a, b in zip(names, triples.reshape(-1, TRIPLES), scripts.reshape(-1, SCRIPT_COUNT)):
                total[name] = total.get(name, 0) + np.concatenate((a, b.astype(np.int64)))
        for name, counts in total.items():
            held = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(held), pa.string()), pa.array(held, pa.int32()), pa.array(counts[held], pa.int64())],
                names=["lang", "code", "n"])

    found = sample.mapInArrow(count, "lang string, code int, n long").groupBy("lang", "code").agg(F.sum("n").alias("n")) \
        .toArrow()
    languages = sorted(set(found.column("lang").to_pylist()))
    counts = np.zeros((len(languages), TRIPLES + SCRIPT_COUNT))
    if languages:
        counts[np.searchsorted(languages, found.column("lang").to_pylist()), found.column("code").to_numpy()] = \
            found.column("n").to_numpy()
    triples, scripts = counts[:, :TRIPLES], counts[:, TRIPLES:]
    triples = triples / np.maximum(triples.sum(1, keepdims=True), 1)
    common = (triples.mean(0) if languages else 0) + 1 / TRIPLES
    foreign = scripts < SCRIPT_SHARE * scripts.sum(1, keepdims=True)
    # A script that no language uses rules none out.
    foreign &= ~foreign.all(0)
    return Model(languages, np.log(triples + COMMON * common).T.astype(np.float32), -FOREIGN_SCRIPT * foreign.T)


def _advance(paths: np.ndarray, scores: np.ndarray, change: np.ndarray) -> np.ndarray:
    """The best paths one word further: those that stay, or change from the best one."""
    return np.maximum(paths, paths.max(-1, keepdims=True) - change) + scores


def best_until(scores: np.ndarray, change: np.ndarray) -> np.ndarray:
    """Score of the best path that ends with each word in each language, less a number for each word.

    scores: words x languages; change: what a change before each word costs.
    """
    words, languages = scores.shape
    steps = isqrt(words) + 1
    lanes = -(-words // steps)
    fill = lanes * steps - words
    scores = np.concatenate((scores, np.zeros((fill, languages)))).reshape(lanes, steps, languages).swapaxes(0, 1)
    change = np.concatenate((change, np.zeros(fill))).reshape(lanes, steps, 1).swapaxes(0, 1)
    # First from each language before a lane to each one at its end, then lane by lane, then inside all lanes.
    across = np.where(np.eye(languages, dtype=bool), 0.0, -np.inf)[None].repeat(lanes, 0)
    for s, c in zip(scores, change):
        across = _advance(across, s[:, None], c[:, None])
    starts = np.zeros((lanes, languages))
    for i in range(1, lanes):
        starts[i] = (starts[i - 1][:, None] + across[i - 1]).max(0)
        starts[i] -= starts[i].max()
    out = np.empty((steps, lanes, languages))
    for i in range(steps):
        out[i] = starts = _advance(starts, scores[i], change[i])
    return out.swapaxes(0, 1).reshape(-1, languages)[:words]


def best_languages(scores: np.ndarray, text: np.ndarray, change: float = CHANGE) -> np.ndarray:
    """The language of each word on the best path through its text (words x languages; ascending text numbers)."""
    if not len(scores):
        return np.empty(0, np.int64)
    # A change costs nothing where a text begins.
    cost = np.where(np.concatenate(([True], text[1:] != text[:-1])), 0.0, change)
    until = best_until(scores, cost)
    since = best_until(scores[::-1], np.concatenate(([0.0], cost[:0:-1])))[::-1]
    return (until + since - scores).argmax(1)


def _labelled(texts: list[str | None], model: Model) -> list[tuple[str, float, list[dict]]]:
    """Language, score and spans of each text."""
    words = Words.of(texts)
    out: list[tuple[str, float, list[dict]]] = [(UNKNOWN, 0.0, [])] * len(texts)
    many = len(model.languages)
    if not len(words.first) or not many:
        return out
    scores = np.add.reduceat(model.triples[words.triple], words.first, dtype=np.float64) + model.scripts[words.script]
    label = best_languages(scores, words.text)
    letters = np.bincount(words.text * many + label, words.size, len(texts) * many).reshape(-1, many)
    main = letters.argmax(1)
    # How much better the main language explains its own words than any other does.
    own = np.flatnonzero(label == main[words.text])
    total = np.stack([np.bincount(words.text[own], s[own], len(texts)) for s in scores.T], 1)
    behind = total - np.take_along_axis(total, main[:, None], 1)
    sure = 1 / np.exp(np.minimum(behind, 700)).sum(1)
    share = letters.max(1) / np.maximum(letters.sum(1), 1)
    cuts = np.flatnonzero(np.concatenate(([True], (np.diff(words.text) != 0) | (np.diff(label) != 0))))
    ends = np.append(cuts[1:], len(label)) - 1
    spans: dict[int, list[dict]] = {}
    for text, lang, start, end in zip(words.text[cuts].tolist(), label[cuts].tolist(), words.start[cuts].tolist(),
                                      (words.start + words.size)[ends].tolist()):
        spans.setdefault(text, []).append({"lang": model.languages[lang], "start": start, "end": end})
    for text, own_spans in spans.items():
        out[text] = (model.languages[main[text]], float(min(share[text] * sure[text], 1.0)), own_spans)
    return out


def label_languages(docs: DataFrame, model: Model) -> DataFrame:
    """(doc_id, lang_pred, score, spans) for each row of `docs` (doc_id, text).

    lang_pred is the language with most letters in the text (of equal ones the
    first by name), spans its stretches of one language, each with the places
    of its first character and the one after its last.  score, from 0 to 1, is
    the share of that language times the probability that its words are of no
    other known language.  Texts that are null or without letters, and all
    texts if no language is known, are `und` with score 0 and no spans.
    Repeated rows are returned as often as they occur; other columns are ignored.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)
    span = pa.struct([("lang", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            lang, score, spans = zip(*_labelled(batch.column("text").to_pylist(), sent.value))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(lang, pa.string()), pa.array(score, pa.float64()),
                 pa.array(spans, pa.list_(span))], names=["doc_id", "lang_pred", "score", "spans"])

    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        label, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double, "
               "spans array<struct<lang: string, start: long, end: long>>")
