"""Packing documents into training windows, each filled with related texts.

Documents are dealt by their content into shards of bounded size: those that
are most like the same few landmark documents meet, wherever they are stored.
Each shard has its own BM25 inverted index, weighted by the document
frequencies and the mean length of all documents.  A window starts with a
seed document and takes the shard's unused documents in the order of their BM25 score for the seed until
it is full.  The document that no longer fits is cut, and its rest stays
available.  What remains of a shard at its end is cut into sequences whose
lengths are powers of two, which need no padding.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.batches import portions
from marquee.llm.tokens import word_tokens
from marquee.session import stored

WINDOW = 4096
END_OF_DOCUMENT = 2
# A shard's documents and tokens: the bound on a task's memory.
SHARD_DOCUMENTS = 2048
SHARD_TOKENS = 4_000_000
# Documents are sorted by their most similar landmarks, the first NEAREST of them in order.
LANDMARKS, NEAREST = 64, 3
# Landmarks come from this many documents, which also weigh the terms for the comparison with them.
DRAWN = 512
DRAWN_BYTES = 150, 200_000
# A term is common if more than one in so many of a shard's documents have it.
COMMON = 8
# Bytes of text encoded at a time: the more, the fewer words are met again.
PORTION_BYTES = 4_000_000
# BM25's usual constants: saturation of repeated terms, weight of the length.
K1, B = 1.2, 0.75

SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long")


class Corpus(NamedTuple):
    """Figures of all documents: their number, mean length, and how many have each token id."""

    size: int
    mean_length: float
    frequencies: np.ndarray

    def idf(self, terms: np.ndarray) -> np.ndarray:
        df = self.frequencies[terms]
        return np.log1p((self.size - df + 0.5) / (df + 0.5))


class Landmarks:
    """Documents to which all others are compared, as weighted terms."""

    def __init__(self, drawn: list[np.ndarray], terms: int):
        """drawn: ids of different documents; terms: how many different ids there are."""
        found = np.concatenate([np.zeros(0, np.int64), *map(np.unique, drawn)])
        corpus = Corpus(len(drawn), 1.0, np.bincount(found, minlength=terms))
        ids = drawn[:LANDMARKS]
        self.idf = corpus.idf(np.arange(terms)).astype(np.float32)
        self.weights = np.zeros((len(self.idf), len(ids)), np.float32)
        for i, own in enumerate(ids):
            terms, counts = np.unique(own, return_counts=True)
            weight = np.log1p(counts) * self.idf[terms]
            self.weights[terms, i] = weight / np.linalg.norm(weight)
        # Each landmark is followed by the most similar one that is left.
        alike = self.weights.T @ self.weights
        order = [0] if ids else []
        while len(order) < len(ids):
            alike[:, order[-1]] = -1
            order.append(int(alike[order[-1]].argmax()))
        self.weights = np.ascontiguousarray(self.weights[:, order])

    def code(self, terms: np.ndarray) -> int:
        """The landmarks most similar to these terms as one number; like documents have the same or a near one."""
        nearest = np.argsort(-(self.idf[terms] @ self.weights[terms]), kind="stable")[:NEAREST]
        code = 0
        for i in nearest.tolist():
            code = code * LANDMARKS + i
        return code


class Shard:
    """A BM25 inverted index over token ids, from which documents are taken one by one."""

    def __init__(self, ids: list[np.ndarray], corpus: Corpus):
        n = len(ids)
        # Narrow types, as a shard has millions of entries.
        self.terms, weights = [], []
        for own in ids:
            terms, counts = np.unique(own, return_counts=True)
            norm = K1 * (1 - B + B * len(own) / corpus.mean_length)
            self.terms.append(terms)
            weights.append((counts * (K1 + 1) / (counts + norm)).astype(np.float32))
        term = np.concatenate(self.terms)
        order = np.argsort(term, kind="stable").astype(np.int32)
        term = term[order]
        self.first = np.flatnonzero(np.concatenate(([True], term[1:] != term[:-1])))
        self.last = np.append(self.first[1:], len(term))
        self.known = term[self.first]
        self.docs = np.repeat(np.arange(n, dtype=np.int32), [len(t) for t in self.terms])[order]
        self.weights = np.concatenate(weights)[order]
        size = self.last - self.first
        self.weights *= np.repeat(corpus.idf(self.known).astype(np.float32), size)
        self.unused = np.ones(n, bool)
        # The long lists of common terms are added up as whole rows, one column for each document.
        common = np.flatnonzero(size * COMMON > n)
        self.row = np.full(len(size), -1)
        self.row[common] = np.arange(len(common))
        self.rows = np.zeros((len(common), n), np.float32)
        for row, i in zip(self.rows, common.tolist()):
            row[self.docs[self.first[i]:self.last[i]]] = self.weights[self.first[i]:self.last[i]]

    def neighbours(self, seed: int) -> np.ndarray:
        """Unused documents, the most similar to `seed` first; ties in order of arrival."""
        at = np.searchsorted(self.known, self.terms[seed])
        row = self.row[at]
        common = self.rows[row[row >= 0]].sum(0, np.float64)
        at = at[row < 0]
        first, size = self.first[at], self.last[at] - self.first[at]
        # All positions of the seed's other inverted lists, one list after another.
        step = np.repeat(first - (np.cumsum(size) - size), size)
        hits = step + np.arange(len(step))
        score = common + np.bincount(self.docs[hits], self.weights[hits], len(self.unused))
        left = np.flatnonzero(self.unused)
        return left[np.argsort(-score[left], kind="stable")]


def pack_lengths(ids: list[np.ndarray], window: int, corpus: Corpus) -> Iterator[list[tuple[int, int, int]]]:
    """Sequences of pieces (document, start, length) that cover each id once."""
    place = [0] * len(ids)
    for i, own in enumerate(ids):
        while len(own) - place[i] >= window:
            yield [(i, place[i], window)]
            place[i] += window
    tails = [i for i, own in enumerate(ids) if len(own) > place[i]]
    if not tails:
        return
    shard = Shard([ids[i][place[i]:] for i in tails], corpus)
    room, sequence = window, []
    for seed in range(len(tails)):
        while shard.unused[seed]:
            # The seed comes first, then its neighbours.
            shard.unused[seed] = False
            for k in [seed, *shard.neighbours(seed).tolist()]:
                i = tails[k]
                take = min(len(ids[i]) - place[i], room)
                sequence.append((i, place[i], take))
                place[i] += take
                room -= take
                shard.unused[k] = place[i] < len(ids[i])
                if not room:
                    yield sequence
                    room, sequence = window, []
                    break
    # The last, partly filled window: one sequence for each power of two in it.
    used = window - room
    while used:
        size = 1 << (used.bit_length() - 1)
        used -= size
        part = []
        while size:
            i, start, length = sequence.pop(0)
            take = min(length, size)
            part.append((i, start, take))
            size -= take
            if take < length:
                sequence.insert(0, (i, start + take, length - take))
        yield part


def _stored_type(terms: int) -> str:
    """The narrowest type for ids below `terms`."""
    return "<u2" if terms <= 1 << 16 else "<u4"


def _encoded(docs: DataFrame, tokenizer_path: str, drawn: list[np.ndarray]) -> DataFrame:
    """doc_id, ids, n_ids and code of each document; then, for each task, a row with its document frequencies."""
    counts = pa.struct([("term", pa.int64()), ("n", pa.int64())])
    names = ["doc_id", "ids", "n_ids", "code", "frequencies"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = word_tokens(tokenizer_path)
        landmarks = Landmarks(drawn, tokens.size)
        total = np.zeros(tokens.size, np.int64)
        for batch in portions(batches, most=PORTION_BYTES):
            raw, codes = [], []
            for own in tokens.encode_all(batch.column("text")):
                own = np.append(own, np.uint32(END_OF_DOCUMENT))
                # With counts, numpy sorts, which is faster here than its search for distinct values.
                terms, _ = np.unique(own, return_counts=True)
                total[terms] += 1
                codes.append(landmarks.code(terms))
                raw.append(own.astype(_stored_type(tokens.size)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([x.tobytes() for x in raw], pa.binary()),
                 pa.array(map(len, raw), pa.int64()), pa.array(codes, pa.int64()),
                 pa.nulls(len(raw), pa.list_(counts))], names=names)
        own = [{"term": t, "n": n} for t, n in enumerate(total.tolist()) if n]
        yield pa.RecordBatch.from_arrays(
            [pa.nulls(1, pa.int64()), pa.nulls(1, pa.binary()), pa.nulls(1, pa.int64()), pa.nulls(1, pa.int64()),
             pa.array([own], pa.list_(counts))], names=names)

    return docs.mapInArrow(
        run, "doc_id long, ids binary, n_ids long, code long, frequencies array<struct<term: long, n: long>>")


def _corpus(encoded: DataFrame) -> Corpus:
    size, total = encoded.agg(F.count("n_ids"), F.sum("n_ids")).first()
    found = encoded.where("frequencies is not null").select(F.inline("frequencies")) \
        .groupBy("term").agg(F.sum("n").alias("n")).collect()
    frequencies = np.zeros(max((r.term for r in found), default=0) + 1, np.int64)
    for term, n in found:
        frequencies[term] = n
    return Corpus(size, (total or 1) / max(size, 1), frequencies)


def _drawn(docs: DataFrame, tokenizer_path: str) -> list[np.ndarray]:
    """The ids of different documents, drawn by the hash of their doc_id."""
    order = F.xxhash64("doc_id"), "doc_id"
    # First the keys alone, so that few texts leave their tasks.
    keys = [r.doc_id for r in docs.where("doc_id is not null").select("doc_id").orderBy(*order).limit(DRAWN).collect()]
    rows = docs.where(F.col("doc_id").isin(keys) & F.octet_length("text").between(*DRAWN_BYTES)) \
        .orderBy(*order, "text").limit(DRAWN).collect()
    texts = pa.array(dict.fromkeys(r.text for r in rows), pa.string())
    return [own.copy() for own in word_tokens(tokenizer_path).encode_all(texts)]


def _in_shards(texts: DataFrame) -> DataFrame:
    """`texts` with the number of each document's shard, dealt by it and sorted."""
    # A short document counts as this many tokens, which bounds a shard's documents.
    weight = F.greatest("n_ids", F.lit(SHARD_TOKENS // SHARD_DOCUMENTS))
    start, places = 0, []
    for code, size in texts.groupBy("code").agg(F.sum(weight).alias("size")).orderBy("code").collect():
        places.append((code, start, size))
        start += size
    places = texts.sparkSession.createDataFrame(places, "code long, first long, size long")
    # A code's documents are spread evenly over its share of the shards, also if they are all equal.
    shard = F.floor((F.col("first") + F.floor(F.rand(0) * F.col("size"))) / SHARD_TOKENS)
    return texts.join(F.broadcast(places), "code").select("doc_id", "ids", shard.alias("shard")) \
        .repartition(start // SHARD_TOKENS + 1, "shard").sortWithinPartitions("shard", "doc_id", "ids")


def pack(docs: DataFrame, tokenizer_path: str, window: int = WINDOW) -> DataFrame:
    """One row per piece of a document, with its place in a sequence of at most `window` ids.

    docs: doc_id and text; other columns are ignored.  A document's ids are
    those of its text followed by one END_OF_DOCUMENT, so a null or empty text
    has one id.  Every id is in exactly one piece.  `start` counts its
    document's ids before the piece, `offset` the ids before it in its
    sequence, and ids_crc32 is the checksum of its ids as little-endian
    unsigned 32-bit integers.  A repeated row is packed as often as it occurs.
    Sequences are full, or as long as a power of two.  window: a power of two.

    The ids are stored once under the checkpoint folder.  A group of equal or
    related texts that is larger than a shard is spread over several.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    encoded = stored(_encoded(docs, tokenizer_path, _drawn(docs, tokenizer_path)), "packing_ids")
    corpus = _corpus(encoded)
    kind = _stored_type(word_tokens(tokenizer_path).size)

    def pieces(names: list, ids: list[np.ndarray], first: int) -> tuple[pa.RecordBatch, int]:
        rows, number = [], first
        for number, sequence in enumerate(pack_lengths(ids, window, corpus), first + 1):
            offset = 0
            for i, start, length in sequence:
                rows.append((names[i], start, length, zlib.crc32(ids[i][start:start + length]),
                             len(ids[i]), number, offset))
                offset += length
        return pa.RecordBatch.from_arrays(
            [pa.array(c, pa.int64()) for c in zip(*rows)],
            names=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]), number

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Sequence numbers of different tasks never meet.
        number = TaskContext.get().partitionId() << 40
        names, ids, size, current = [], [], 0, None
        for batch in portions(batches, "ids"):
            for doc_id, own, shard in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "ids", "shard"))):
                # Chance can make a shard larger than planned.
                if ids and (shard != current or len(ids) >= 2 * SHARD_DOCUMENTS or size >= 1.25 * SHARD_TOKENS):
                    out, number = pieces(names, ids, number)
                    yield out
                    names, ids, size = [], [], 0
                current = shard
                names.append(doc_id)
                ids.append(np.frombuffer(own, kind).astype("<u4"))
                size += len(ids[-1])
        if ids:
            yield pieces(names, ids, number)[0]

    return _in_shards(encoded.where("ids is not null")).mapInArrow(run, SCHEMA)
