"""Language-model scores of texts: likelihood over all ways to split words into subwords.

The vocabulary is that of an existing tokenizer.  A unigram score for each
subword is learned from the words of the training texts, and the probability
of a word is the sum over all its segmentations, computed by a forward
recursion in log space.  A word that occurs in the training texts has one
more way to be written, as a whole, with its discounted frequency.

Texts have habits: a language, a subject, repetitions.  Training texts come in
kinds, such as languages, each with its own word frequencies.  A text's
probability is the marginal over the kinds, and within each over all word
distributions around the usual one (a Dirichlet prior), so that words a text
has used are expected again.  Only training texts need to name their kind.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator
from math import lgamma, log, log10

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.words import words
from marquee.session import stored

# The most frequent words are counted up where a text is read; the others meet
# their counts in a join.  The result is the same for any number.
FREQUENT_WORDS = 100_000
ROUNDS = 3
# Words kept in a worker's cache, and words of one table of the recursion.
CACHE_WORDS = 500_000
BLOCK_WORDS = 4096
END = "</w>"
# Taken off each word's count, and left to new words.
DISCOUNT = 0.6
# How many words of its own weigh as much in a text as what holds in general.
PRIOR_WORDS = 3000.0
# The most frequent kinds of training texts are told apart; the others are one.
KINDS = 8
_STEP = np.uint64(0x100000001B3)
_MIX = np.uint64(0x9E3779B97F4A7C15)
# Bits of the table in which subwords are looked up.
_SLOTS = 19


class Vocabulary:
    """Subwords as byte strings, found by a hash of their bytes in an open table."""

    def __init__(self, pieces: list[tuple[bytes, bool]]):
        """pieces: bytes, and whether the piece can only end a word."""
        # Each single byte is a piece, so every word has a segmentation.
        every = dict.fromkeys([*((bytes([b]), e) for b in range(256) for e in (False, True)), *pieces])
        self.size = len(every)
        self.longest = max(len(p) for p, _ in every)
        codes = np.array([self._code(p, e) for p, e in every], np.uint64)
        self.slots = np.full(1 << _SLOTS, -1, np.int32)
        self.codes = np.zeros(1 << _SLOTS, np.uint64)
        for i, code in enumerate(codes.tolist()):
            at = self._slot(code)
            while self.slots[at] >= 0:
                at = (at + 1) % len(self.slots)
            self.slots[at], self.codes[at] = i, code
        self.taken = self.slots >= 0

    @staticmethod
    def _code(piece: bytes, ends: bool) -> int:
        code = 7
        for b in piece:
            code = (code * int(_STEP) + b + 1) % (1 << 64)
        return (code * 2 + ends) % (1 << 64)

    @staticmethod
    def _slot(code):
        if isinstance(code, int):
            return (code * int(_MIX) % (1 << 64)) >> (64 - _SLOTS)
        return (code * _MIX >> np.uint64(64 - _SLOTS)).astype(np.int64)

    def possible(self, codes: np.ndarray) -> np.ndarray:
        """False for most codes that are no pieces: their slot is free."""
        return self.taken[self._slot(codes)]

    def find(self, codes: np.ndarray) -> np.ndarray:
        """The number of each piece, or -1."""
        at = self._slot(codes)
        out = np.full(len(codes), -1, np.int32)
        # A free slot ends the search.
        left = np.flatnonzero(self.taken[at])
        while len(left):
            slot = at[left]
            same = self.codes[slot] == codes[left]
            out[left[same]] = self.slots[slot[same]]
            left = left[~same]
            at[left] = (at[left] + 1) % len(self.slots)
            left = left[self.taken[at[left]]]
        return out


def tokenizer_pieces(path: str) -> list[tuple[bytes, bool]]:
    """The vocabulary of a byte-level BPE file with END marks, as bytes."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    letters = {chr(b): b for b in printable}
    letters |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in printable)}
    with open(path, encoding="utf-8") as file:
        names = json.load(file)["model"]["vocab"]
    out = []
    for name in names:
        piece, ends = name.removesuffix(END), name.endswith(END)
        if piece and all(c in letters for c in piece):
            out.append((bytes(letters[c] for c in piece), ends))
    return out


class Lattice:
    """The arcs of a block of words of similar length: which subword spans which bytes."""

    def __init__(self, block: list[bytes], vocabulary: Vocabulary):
        self.n, self.width = len(block), max(map(len, block))
        self.lengths = np.array([len(w) for w in block])
        # One row for each byte position, so that what is found comes in the order of its start.
        padded = np.frombuffer(b"".join([w.ljust(self.width, b"\0") for w in block]), np.uint8) \
            .reshape(self.n, self.width).T.astype(np.uint64) + np.uint64(1)
        # arcs[(start, size)]: words, pieces; those from byte 0 are pieces of their own kind.
        self.arcs: dict[int, list[tuple[int, np.ndarray, np.ndarray]]] = {}
        code = np.full((self.width, self.n), 7, np.uint64)
        for size in range(1, min(self.width, vocabulary.longest) + 1):
            starts = self.width - size + 1
            code = code[:starts] * _STEP + padded[size - 1:]
            left = self.lengths - (np.arange(starts) + size)[:, None]
            named = code * np.uint64(2) + (left == 0)
            start, word = np.nonzero(vocabulary.possible(named) & (left >= 0))
            piece = vocabulary.find(named[start, word])
            held = piece >= 0
            word, start, piece = word[held], start[held], piece[held]
            cuts = np.searchsorted(start, np.arange(starts + 1)).tolist()
            for s in range(starts):
                if cuts[s] < cuts[s + 1]:
                    own = slice(cuts[s], cuts[s + 1])
                    self.arcs.setdefault(s, []).append(
                        (s + size, word[own], piece[own] + (0 if s else vocabulary.size)))

    def forward(self, scores: np.ndarray) -> np.ndarray:
        """Log probability of reaching each byte of each word, over all segmentations."""
        reached = np.full((self.n, self.width + 1), -np.inf)
        reached[:, 0] = 0.0
        for start in range(self.width):
            for end, word, piece in self.arcs.get(start, ()):
                reached[word, end] = np.logaddexp(reached[word, end], reached[word, start] + scores[piece])
        return reached

    def log_probability(self, scores: np.ndarray) -> np.ndarray:
        return self.forward(scores)[np.arange(self.n), self.lengths]

    def expected(self, scores: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """How often each subword is used, on average over the segmentations."""
        reached = self.forward(scores)
        total = reached[np.arange(self.n), self.lengths]
        left = np.full((self.n, self.width + 1), -np.inf)
        left[np.arange(self.n), self.lengths] = 0.0
        used = np.zeros(len(scores))
        for start in range(self.width - 1, -1, -1):
            for end, word, piece in self.arcs.get(start, ()):
                rest = scores[piece] + left[word, end]
                left[word, start] = np.logaddexp(left[word, start], rest)
                used += np.bincount(piece, np.exp(reached[word, start] + rest - total[word]) * counts[word],
                                    len(scores))
        return used


def blocks_of(found: list[bytes]) -> Iterator[np.ndarray]:
    """Positions of the words in blocks of similar length and bounded size."""
    lengths = np.array([len(w) for w in found])
    order = np.argsort(lengths, kind="stable")
    at = 0
    while at < len(order):
        room = max(1, BLOCK_WORDS * 16 // max(int(lengths[order[min(at + BLOCK_WORDS, len(order)) - 1]]), 16))
        yield order[at:at + room]
        at += room


class _Model:
    """Scores sent to the workers, with each worker's cache of the words' log probabilities."""

    loaded: dict[int, _Model] = {}

    def __init__(self, vocabulary: Vocabulary, scores: np.ndarray):
        self.vocabulary, self.scores = vocabulary, scores
        self.known: dict[bytes, float] = {}

    @classmethod
    def of(cls, sent: Broadcast, key: int) -> _Model:
        if key not in cls.loaded:
            cls.loaded.clear()
            cls.loaded[key] = cls(*sent.value)
        return cls.loaded[key]

    def learn(self, found: set[bytes]) -> None:
        """Make sure that `known` holds the log probability of these words."""
        if len(self.known) > CACHE_WORDS:
            self.known.clear()
        new = [w for w in found if w not in self.known]
        for at in blocks_of(new) if new else ():
            block = [new[i] for i in at]
            self.known.update(zip(block, Lattice(block, self.vocabulary).log_probability(self.scores).tolist()))


def _rising(log_a: np.ndarray, times: np.ndarray) -> np.ndarray:
    """log10 of a (a + 1) ... (a + times - 1), for a too small to be a number as well."""
    out = log_a.copy()
    more = np.flatnonzero(times > 1)
    out[more] += [lgamma(a + k) - lgamma(a + 1) for a, k in zip(np.exp(log_a[more]).tolist(), times[more].tolist())]
    return out / np.log(10)


def _log_sum(share: np.ndarray, log_rest: np.ndarray) -> np.ndarray:
    """log(share + exp(log_rest)), also where the share is 0 and the rest too small to be a number."""
    with np.errstate(divide="ignore"):
        return np.logaddexp(np.log(share), log_rest)


def _normalised(used: np.ndarray) -> np.ndarray:
    """Log probabilities of subwords inside and at the beginning of words, with a little added to each."""
    both = used.reshape(2, -1) + 0.01
    return np.log(both / both.sum(1, keepdims=True)).ravel()


def count_words(texts: DataFrame, kinds: int) -> DataFrame:
    """(word binary, n, n_0, n_1, ...): how often each word occurs in `texts` (text, kind), in all and by kind."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [Counter() for _ in range(kinds)]

        def out() -> Iterator[pa.RecordBatch]:
            for kind, own in enumerate(found):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(own), pa.binary()), pa.array(np.full(len(own), kind, np.int32)),
                     pa.array(list(own.values()), pa.int64())], names=["word", "kind", "n"])
                own.clear()
        for batch in batches:
            for text, kind in zip(*(c.to_pylist() for c in batch.columns)):
                found[kind].update(words(text))
            if sum(map(len, found)) > CACHE_WORDS:
                yield from out()
        yield from out()

    return texts.select("text", "kind").mapInArrow(run, "word binary, kind int, n long").groupBy("word").agg(
        F.sum("n").alias("n"),
        *[F.coalesce(F.sum(F.when(F.col("kind") == i, F.col("n"))), F.lit(0)).alias(f"n_{i}") for i in range(kinds)])


def learn_scores(counts: DataFrame, vocabulary: Vocabulary, rounds: int = ROUNDS) -> np.ndarray:
    """Log scores of the vocabulary's subwords, by expectation maximisation over the distinct words.

    Each word counts once: the scores are for new words, which resemble the
    rare ones.  Every round reads all words.
    """
    context = counts.sparkSession.sparkContext
    scores = _normalised(np.ones(2 * vocabulary.size))
    for _ in range(rounds):
        sent = context.broadcast((vocabulary, scores))

        def run(batches: Iterator[pa.RecordBatch], sent: Broadcast = sent) -> Iterator[pa.RecordBatch]:
            own, current = sent.value
            used = np.zeros(len(current))
            for batch in batches:
                found = batch.column(0).to_pylist()
                for at in blocks_of(found) if found else ():
                    used += Lattice([found[i] for i in at], own).expected(current, np.ones(len(at)))
            piece = np.flatnonzero(used)
            yield pa.RecordBatch.from_arrays([pa.array(piece), pa.array(used[piece])], names=["piece", "used"])

        # One row for each subword reaches the driver, however many words there are.
        rows = counts.select("word").mapInArrow(run, "piece long, used double").groupBy("piece") \
            .agg(F.sum("used").alias("used")).toArrow()
        used = np.zeros(2 * vocabulary.size)
        used[rows["piece"].to_numpy()] = rows["used"].to_numpy()
        scores = _normalised(used)
    return scores


def _with_kind(training: DataFrame) -> tuple[DataFrame, list[int]]:
    """Number the kinds of the training texts, the most frequent first; texts of each kind."""
    counted = stored(training.groupBy("kind").count(), "kinds")
    kinds = counted.orderBy(F.desc("count"), "kind").limit(KINDS).collect()
    total = counted.agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0]
    named = [r.kind for r in kinds[:KINDS - 1]]
    number = F.lit(len(named))
    for i, kind in enumerate(named):
        number = F.when(F.col("kind").eqNullSafe(F.lit(kind)), i).otherwise(number)
    sizes = [r["count"] for r in kinds[:len(named)]]
    if len(kinds) > len(named) or not kinds:
        sizes.append(total - sum(sizes))
    return training.select(F.col("text").cast("string").alias("text"), number.cast("int").alias("kind")), sizes


def score_texts(docs: DataFrame, training: DataFrame, vocabulary_path: str) -> DataFrame:
    """Score every text of `docs` (doc_id, text) by what `training` (text, kind) teaches.

    A text's tokens are its words and one end.  Returns doc_id, n_tokens,
    n_known (tokens that occur in the training texts), train_tokens,
    base_score (log10 probability by word counts with one added) and score
    (by the subword lattice).  Null and blank texts consist of their end.
    Null is a kind of its own.  Without training texts all subwords are
    equally likely.
    """
    spark = docs.sparkSession
    training, texts = _with_kind(training)
    kinds = [f"n_{i}" for i in range(len(texts))]
    counts = stored(count_words(training, len(kinds)), "word_counts")
    facts = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("v"),
                       *[F.coalesce(F.sum(k), F.lit(0)).alias(k) for k in kinds],
                       *[F.count(F.when(F.col(k) > 0, 1)).alias(f"distinct_{k}") for k in kinds]).first()
    ends = sum(texts)
    total, distinct = facts.n + ends, facts.v + (ends > 0)
    vocabulary = Vocabulary(tokenizer_pieces(vocabulary_path))
    scores = learn_scores(counts, vocabulary)
    rows = counts.orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).toArrow()
    frequent = {w: i for i, w in enumerate(rows["word"].to_pylist())}
    # The last row stands for all other words.
    table = np.vstack((np.column_stack([rows[c].to_numpy() for c in ("n", *kinds)]), np.zeros(1 + len(kinds)))) \
        .astype(np.float64)
    sent = spark.sparkContext.broadcast((vocabulary, scores))
    sent_counts = spark.sparkContext.broadcast((frequent, table))
    key = id(sent)
    sizes = [max(facts[k] + n, 1) for k, n in zip(kinds, texts)]
    # What a kind's words leave to the lattice, and the share of ends among its tokens.
    left = [DISCOUNT * facts[f"distinct_{k}"] / size or 0.5 for k, size in zip(kinds, sizes)]
    end = [n / size or 0.5 for n, size in zip(texts, sizes)]
    weights = [log10((n + 1) / (ends + len(kinds))) for n in texts]
    log_base = log10(total + distinct + 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, (common, held) = _Model.of(sent, key), sent_counts.value
        other = len(held) - 1
        for batch in batches:
            for start in range(0, len(batch), 256):
                part = batch.slice(start, 256)
                found = [Counter(words(t)) for t in part.column("text").to_pylist()]
                n = len(found)
                model.learn(set().union(*found))
                word = [w for own in found for w in own]
                times = np.array([k for own in found for k in own.values()], np.int64)
                text = np.repeat(np.arange(n), [len(own) for own in found])
                size = np.bincount(text, times, n).astype(np.int64) + 1
                place = np.array([common.get(w, other) for w in word], np.int64)
                new = np.array([model.known[w] for w in word], np.float64)
                often = np.flatnonzero(place < other)
                count, of_text, often_times = held[place[often]], text[often], times[often]
                length = _rising(np.full(n, log(PRIOR_WORDS)), size)
                score = np.empty((n, len(kinds)))
                for i in range(len(kinds)):
                    prior = _log_sum(np.maximum(count[:, i + 1] - DISCOUNT, 0) / sizes[i], log(left[i]) + new[often])
                    score[:, i] = np.bincount(of_text, _rising(log(PRIOR_WORDS) + prior, often_times), n) \
                        + log10(PRIOR_WORDS * end[i]) - length + weights[i]
                known = np.bincount(of_text, often_times, n).astype(np.int64) + (ends > 0)
                gain = np.bincount(of_text, often_times * np.log10(count[:, 0] + 1), n) + log10(ends + 1)
                rare = np.flatnonzero(place == other)
                offsets = pa.array(np.append(0, np.cumsum(np.bincount(text[rare], minlength=n))), pa.int32())
                lists = [pa.ListArray.from_arrays(offsets, pa.array(c, k)) for c, k in
                         (([word[i] for i in rare], pa.binary()), (times[rare], pa.int32()), (new[rare], pa.float64()))]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), *map(pa.array, (size, known, gain)),
                     pa.array(list(score), pa.list_(pa.float64())), *lists],
                    names=["doc_id", "n_tokens", "known", "gain", "scores", "rare", "times", "new"])

    read = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
                  .mapInArrow(run, "doc_id long, n_tokens long, known long, gain double, scores array<double>, "
                                   "rare array<binary>, times array<int>, new array<double>"), "read_texts")

    def rising(i: int) -> Column:
        """log10 of what a rare word adds to the text's probability under kind i."""
        share = F.greatest(F.coalesce(kinds[i], F.lit(0)) - DISCOUNT, F.lit(0.0)) / sizes[i]
        rest = F.col("new") + log(left[i])
        first = log(PRIOR_WORDS) + F.when(share > 0, F.log(share + F.exp(rest))).otherwise(rest)
        more = F.aggregate(F.sequence(F.lit(1), F.col("times") - 1), F.lit(0.0),
                           lambda a, j: a + F.log(F.exp(first) + j))
        return F.when(F.col("times") == 1, first).otherwise(first + more) / log(10)

    # Words outside the frequent ones: each is rare, so no key of this join is large.
    rare = read.select("doc_id", F.explode(F.arrays_zip("rare", "times", "new")).alias("r")) \
        .select("doc_id", F.col("r.rare").alias("word"), F.col("r.times").alias("times"), F.col("r.new").alias("new")) \
        .join(counts, "word", "left") \
        .groupBy(F.col("doc_id").alias("of_doc")).agg(
            F.sum(F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0)).alias("rare_known"),
            F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 1.0)).alias("rare_gain"),
            *[F.sum(rising(i)).alias(f"rare_{i}") for i in range(len(kinds))])
    by_kind = F.array(*[F.col("scores")[i] + F.coalesce(f"rare_{i}", F.lit(0.0)) for i in range(len(kinds))])
    best = F.array_max("by_kind")
    return read.drop("rare", "times", "new").join(rare, F.col("doc_id") == F.col("of_doc"), "left") \
        .withColumn("by_kind", by_kind).select(
            "doc_id", "n_tokens", (F.col("known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
            F.lit(total).cast("long").alias("train_tokens"),
            (F.col("gain") + F.coalesce("rare_gain", F.lit(0.0)) - F.col("n_tokens") * log_base).alias("base_score"),
            (best + F.log10(F.aggregate("by_kind", F.lit(0.0), lambda a, x: a + F.pow(F.lit(10.0), x - best))))
            .alias("score"))
