"""Ranked lexical search: the documents with the highest term scores for each query text.

One pass over the documents keeps, for each, how often it has the terms of the
queries.  The documents of a task then form shards with inverted lists of
bounded size, and each query is answered in two ways at once:

* its **short lists** are read term at a time and summed into accumulators;
* these are then one more sorted list, with a bound like the others, beside
  the **long lists**, which are read document at a time.  Lists whose bounds
  together cannot reach the scores found so far bring up no documents; they
  are only looked up for documents that can still get there.

Documents are taken in ranges, so that each step works on many at once.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.batches import portions
from marquee.session import stored

K = 10
# Queries are answered in groups of about so many bytes, each by one pass over the documents.
QUERY_BYTES = 16_000_000
# Inverted list entries of one shard: the bound on a task's memory.
SHARD_ENTRIES = 1_000_000
# A list is short if it has less than one in so many of the shard's documents.
SHORT = 32
# Documents of one range.
RANGE = 4096

# Digits, letters and all bytes of other characters are parts of terms; only A-Z change case.
_TERM_BYTES = bytes(ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b if b > 127 else 32 for b in range(256))


def terms(text: str | None) -> list[bytes]:
    """The runs of ASCII letters, digits and non-ASCII characters of `text`; none if it is null."""
    return text.encode("utf-8", "surrogatepass").translate(_TERM_BYTES).split() if text else []


def term_weight(documents: int, holding: int) -> int:
    """The weight of a term that `holding` of all `documents` have."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


class Postings(NamedTuple):
    """A list of documents, ascending, with what each gains from it; `bound` is the largest gain."""

    docs: np.ndarray
    gains: np.ndarray
    bound: int


def summed(lists: list[Postings]) -> Postings:
    """One list with the total gain of each document."""
    docs = np.concatenate([x.docs for x in lists]) if lists else np.empty(0, np.int64)
    if not len(docs):
        return Postings(docs, docs, 0)
    order = np.argsort(docs, kind="stable")
    docs = docs[order]
    first = np.flatnonzero(np.concatenate(([True], docs[1:] != docs[:-1])))
    gains = np.add.reduceat(np.concatenate([x.gains for x in lists])[order], first)
    return Postings(docs[first], gains, int(gains.max()))


class Best:
    """The k best documents found so far for one query."""

    def __init__(self, k: int):
        self.k = k
        self.ids, self.scores = np.empty(0, np.int64), np.empty(0, np.int64)

    @property
    def least(self) -> int:
        """The lowest score that still matters; at equal scores the smaller id wins."""
        return int(self.scores[-1]) if len(self.scores) == self.k else 1

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        ids, scores = np.concatenate((self.ids, ids)), np.concatenate((self.scores, scores))
        kept = np.lexsort((ids, -scores))[:self.k]
        self.ids, self.scores = ids[kept], scores[kept]


class Shard:
    """Inverted lists of some documents.  doc and term: positions of each entry, documents ascending."""

    def __init__(self, ids: np.ndarray, doc: np.ndarray, term: np.ndarray, gains: np.ndarray):
        self.ids = ids
        order = np.argsort(term, kind="stable")
        self.docs, self.gains, term = doc[order], gains[order], term[order]
        self.terms, self.first = np.unique(term, return_index=True)
        self.last = np.append(self.first[1:], len(term))
        self.bounds = np.maximum.reduceat(self.gains, self.first) if len(term) else self.gains

    def lists(self, query: dict[int, int]) -> list[Postings]:
        """The lists of a query's terms (number -> occurrences in the query)."""
        at = np.searchsorted(self.terms, list(query))
        return [Postings(self.docs[self.first[i]:self.last[i]], self.gains[self.first[i]:self.last[i]] * n,
                         int(self.bounds[i]) * n)
                for i, (term, n) in zip(at.tolist(), query.items()) if i < len(self.terms) and self.terms[i] == term]

    def search(self, query: dict[int, int], best: Best) -> None:
        """Add the shard's best documents for `query` to `best`."""
        found = self.lists(query)
        short = [x for x in found if len(x.docs) * SHORT < len(self.ids)]
        # The accumulators of the short lists become one list among the long ones.
        lists = [x for x in (summed(short), *(x for x in found if len(x.docs) * SHORT >= len(self.ids))) if x.bound]
        lists.sort(key=lambda x: -x.bound)
        # rest[i]: what a document can gain from list i and all after it.
        rest = [*np.cumsum([x.bound for x in lists][::-1])[::-1].tolist(), 0]
        cuts = [np.searchsorted(x.docs, np.arange(0, len(self.ids) + RANGE, RANGE)) for x in lists]
        for r in range(-(-len(self.ids) // RANGE)):
            leading = next(i for i, bound in enumerate(rest) if bound < best.least)
            now = summed([Postings(x.docs[c[r]:c[r + 1]], x.gains[c[r]:c[r + 1]], x.bound)
                          for x, c in zip(lists[:leading], cuts)])
            docs, scores = now.docs, now.gains
            for i in range(leading, len(lists) + 1):
                able = scores + rest[i] >= best.least
                docs, scores = docs[able], scores[able]
                if i == len(lists) or not len(docs):
                    break
                other, c = lists[i], cuts[i]
                at = c[r] + np.searchsorted(other.docs[c[r]:c[r + 1]], docs)
                at[at == len(other.docs)] = 0
                scores = scores + np.where(other.docs[at] == docs, other.gains[at], 0)
            if len(docs):
                best.add(self.ids[docs], scores)


def _occurrences(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """Per document: its number of terms, and how often it has each of the numbered ones."""
    sent = docs.sparkSession.sparkContext.broadcast(numbers)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = sent.value
        for batch in portions(batches):
            sizes, held, times = [], [], []
            for text in batch.column("text").to_pylist():
                found = terms(text)
                own = Counter(map(known.get, found))
                own.pop(None, None)
                sizes.append(len(found))
                held.append(list(own))
                times.append(list(own.values()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(held, pa.list_(pa.int32())),
                 pa.array(times, pa.list_(pa.int32()))], names=["doc_id", "size", "terms", "times"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")) \
        .mapInArrow(count, "doc_id long, size long, terms array<int>, times array<int>")


def _answers(docs: DataFrame, queries: dict[int | None, list[bytes]], k: int) -> DataFrame:
    """Each task's best documents for all `queries`."""
    numbers = {term: i for i, term in enumerate(sorted({t for own in queries.values() for t in own}))}
    asked = [(item, dict(Counter(map(numbers.__getitem__, own)))) for item, own in queries.items()]
    held = stored(_occurrences(docs, numbers), "occurrences")
    total = held.agg(F.count_if(F.col("size") > 0).alias("documents"), F.sum("size").alias("terms")).first()
    weights = np.full(len(numbers), term_weight(total.documents, 0), np.int64)
    for term, n in held.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[term] = term_weight(total.documents, n)
    sent = docs.sparkSession.sparkContext.broadcast((asked, weights))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked, weights = sent.value
        best = [Best(k) for _ in asked]

        def answer(parts: list[tuple[np.ndarray, ...]]) -> None:
            ids, size, held, term, times = map(np.concatenate, zip(*parts))
            doc = np.repeat(np.arange(len(ids)), held)
            length = 25 + 75 * size * total.documents // total.terms
            times = times.astype(np.int64)
            shard = Shard(ids, doc, term, weights[term] * (1_000_000_000 * times // (1000 * times + 8 * length[doc])))
            for (_, query), found in zip(asked, best):
                shard.search(query, found)

        waiting, entries = [], 0
        for batch in batches:
            ids, size = (batch.column(i).to_numpy() for i in range(2))
            held = np.diff(batch.column("terms").offsets.to_numpy())
            waiting.append((ids, size, held, *(batch.column(i).flatten().to_numpy() for i in (2, 3))))
            entries += len(waiting[-1][3])
            if entries >= SHARD_ENTRIES:
                answer(waiting)
                waiting, entries = [], 0
        if waiting:
            answer(waiting)
        for (item, _), found in zip(asked, best):
            yield pa.RecordBatch.from_arrays(
                [pa.array([item] * len(found.ids), pa.int64()), pa.array(found.ids), pa.array(found.scores)],
                names=["item_id", "doc_id", "score"])

    # A document without terms of the queries has no score; one without an id cannot be named.
    return held.where("doc_id is not null and size(terms) > 0") \
        .mapInArrow(search, "item_id long, doc_id long, score long")


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = K) -> DataFrame:
    """(item_id, rank, doc_id, score): each query's k documents with the highest scores above 0.

    docs: doc_id and text; queries: item_id and text; other columns are
    ignored.  With fewer than k such documents all are returned; equal scores
    are ranked by doc_id.  A text with several rows of one item_id counts
    once, different texts of one item_id are one query.  Null texts have no
    terms, so such queries get no rows.  Documents without an id count in the
    statistics but are not returned; one stored twice is ranked twice.

    Scores are integers: for each term of the query (repeats included) its
    weight, from the number of documents that have it, times a factor that
    grows with its occurrences in the document and falls with the document's
    length.
    """
    items = queries.select(F.col("item_id").cast("long").alias("item_id"),
                           F.col("text").cast("string").alias("text")).where("text is not null").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = -(-size // QUERY_BYTES)
    out = docs.sparkSession.createDataFrame([], "item_id long, doc_id long, score long")
    for group in range(groups):
        found: dict[int | None, list[bytes]] = {}
        # About QUERY_BYTES of query texts.
        for item, text in items.where(F.pmod(F.xxhash64("item_id"), F.lit(groups)) == group).collect():
            found.setdefault(item, []).extend(terms(text))
        if any(found.values()):
            out = out.unionByName(_answers(docs, found, k))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return out.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k) \
        .select("item_id", "rank", "doc_id", "score")
