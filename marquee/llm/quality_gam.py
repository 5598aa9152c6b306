"""A text quality classifier: a generalised additive model with pairwise interactions.

A text is described by counts over the whole of it.  The score adds one value
per feature and one per chosen pair of features, each looked up in a table
by the features' bins.  The tables are learned by cyclic boosting: in turn,
every feature gets a small step of a shallow tree fitted to what the others
leave unexplained.  The tables can be read and plotted one by one.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.batches import portions

# Labelled texts to learn from, at most; drawn by a hash of their ids.
TRAINING_ROWS = 40_000
BINS = 32
PAIR_BINS = 8
PAIRS = 6
ROUNDS = 120
RATE = 0.15
KEEP_SCORE = 0.7

FEATURES = ("log_words", "word_length", "upper", "digits", "symbols", "marks", "brackets",
            "exclaimed", "sentence_ends", "distinct_words", "distinct_lines", "line_words",
            "top_word", "long_words", "non_ascii", "ending_symbols")

_KIND = np.zeros(256, np.int64)
for _kind, _letters in enumerate((b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"#$%&*+=@^_~\\/|",
                                  b",;:'\"-", b"<>[]{}()", b"!?", b"."), 1):
    _KIND[list(_letters)] = _kind
_KIND[128:] = 8
_SYMBOLS = tuple(bytes([b]) for b in b"#$%&*+=@^_~\\/|!")


def describe(text: str | None) -> list[float]:
    """FEATURES of the whole text; all zero for a null or blank one."""
    raw = text.encode("utf-8", "replace") if text else b""
    found = raw.lower().split()
    if not found:
        return [0.0] * len(FEATURES)
    n, size = len(found), len(raw)
    kinds = np.bincount(_KIND[np.frombuffer(raw, np.uint8)], minlength=9) / size
    lines = [x for x in raw.split(b"\n") if x]
    counts = Counter(found)
    lengths = list(map(len, found))
    return [np.log1p(n), sum(lengths) / n, kinds[1], kinds[2], kinds[3], kinds[4], kinds[5], kinds[6],
            kinds[7] * size / n, len(counts) / n, len(set(lines)) / max(len(lines), 1),
            min(n / max(len(lines), 1), 1000.0), max(counts.values()) / n,
            sum(x > 20 for x in lengths) / n, kinds[8], sum(x.endswith(_SYMBOLS) for x in found) / n]


@dataclass
class Model:
    """Bin edges of every feature, a table for each, and tables for pairs of them."""

    edges: list[np.ndarray]
    start: float
    tables: list[np.ndarray]
    pairs: list[tuple[int, int]]
    pair_edges: list[np.ndarray]
    pair_tables: list[np.ndarray]

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of good quality for each row of features."""
        total = np.full(len(x), self.start)
        for i, edges in enumerate(self.edges):
            total += self.tables[i][np.searchsorted(edges, x[:, i])]
        coarse = {i: np.searchsorted(self.pair_edges[i], x[:, i]) for pair in self.pairs for i in pair}
        for (i, j), table in zip(self.pairs, self.pair_tables):
            total += table[coarse[i], coarse[j]]
        return 1 / (1 + np.exp(-total))


def _edges(values: np.ndarray, bins: int) -> np.ndarray:
    return np.unique(np.quantile(values, np.arange(1, bins) / bins, method="lower"))


def _tree(gradient: np.ndarray, weight: np.ndarray, depth: int = 2) -> np.ndarray:
    """Step values by bin: a tree of at most `depth` levels over the ordered bins."""
    g, h = gradient.sum(), weight.sum()
    if depth and len(gradient) > 1:
        left_g, left_h = np.cumsum(gradient)[:-1], np.cumsum(weight)[:-1]
        gain = left_g ** 2 / (left_h + 1) + (g - left_g) ** 2 / (h - left_h + 1)
        cut = int(np.argmax(gain)) + 1
        if gain[cut - 1] > g ** 2 / (h + 1) + 1e-9:
            return np.concatenate((_tree(gradient[:cut], weight[:cut], depth - 1),
                                   _tree(gradient[cut:], weight[cut:], depth - 1)))
    return np.full(len(gradient), g / (h + 1))


def _quadrants(gradient: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, float]:
    """Step values of the best pair of cuts, one in each direction, and their gain."""
    g, h = (np.pad(x.cumsum(0).cumsum(1), ((1, 0), (1, 0))) for x in (gradient, weight))
    parts = []
    for c in (g, h):
        top, left, both = c[1:-1, -1:], c[-1:, 1:-1], c[1:-1, 1:-1]
        parts.append((both, top - both, left - both, c[-1, -1] - top - left + both))
    gain = sum(a ** 2 / (b + 1) for a, b in zip(*parts))
    if not gain.size:
        return np.zeros_like(gradient), 0.0
    r, c = np.unravel_index(int(np.argmax(gain)), gain.shape)
    values = [a[r, c] / (b[r, c] + 1) for a, b in zip(*parts)]
    out = np.empty_like(gradient)
    out[:r + 1, :c + 1], out[:r + 1, c + 1:], out[r + 1:, :c + 1], out[r + 1:, c + 1:] = values
    return out, float(gain[r, c])


def fit(x: np.ndarray, y: np.ndarray, rounds: int = ROUNDS) -> Model:
    """Learn the tables from rows of features and labels 0 and 1.

    Without rows every score is 0.5; with one label only, all scores lean to it.
    """
    n, width = x.shape
    share = (y.sum() + 0.5) / (n + 1)
    model = Model([np.empty(0)] * width, float(np.log(share / (1 - share))), [np.zeros(1)] * width,
                  [], [np.empty(0)] * width, [])
    if not n:
        return model
    model.edges = [_edges(x[:, i], BINS) for i in range(width)]
    model.pair_edges = [_edges(x[:, i], PAIR_BINS) for i in range(width)]
    fine = [np.searchsorted(e, x[:, i]) for i, e in enumerate(model.edges)]
    coarse = [np.searchsorted(e, x[:, i]) for i, e in enumerate(model.pair_edges)]
    model.tables = [np.zeros(len(e) + 1) for e in model.edges]
    total = np.full(n, model.start)

    def left() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return y - p, p * (1 - p)

    for _ in range(rounds):
        for i, bins in enumerate(fine):
            g, h = (np.bincount(bins, v, len(model.tables[i])) for v in left())
            step = RATE * _tree(g, h)
            model.tables[i] += step
            total += step[bins]

    def grid(i: int, j: int) -> tuple[np.ndarray, np.ndarray]:
        shape = len(model.pair_edges[i]) + 1, len(model.pair_edges[j]) + 1
        return tuple(np.bincount(coarse[i] * shape[1] + coarse[j], v, shape[0] * shape[1]).reshape(shape)
                     for v in left())

    gains = sorted(((_quadrants(*grid(i, j))[1], i, j) for i in range(width) for j in range(i)), reverse=True)
    model.pairs = [(i, j) for _, i, j in gains[:PAIRS]]
    model.pair_tables = [np.zeros((len(model.pair_edges[i]) + 1, len(model.pair_edges[j]) + 1))
                         for i, j in model.pairs]
    for _ in range(rounds // 2):
        for (i, j), table in zip(model.pairs, model.pair_tables):
            step = RATE * _quadrants(*grid(i, j))[0]
            table += step
            total += step[coarse[i], coarse[j]]
    return model


def _described(docs: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            rows = [describe(t) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(rows, pa.list_(pa.float64()))], names=["doc_id", "features"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.col("text").cast("string").alias("text")) \
        .mapInArrow(run, "doc_id long, features array<double>")


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Model:
    """Fit a model to the texts of `docs` that `labels` (doc_id, quality 0 or 1) marks.

    At most `rows` labelled texts are used, those with the lowest hash of
    their id; they are all that reaches the driver.  Rows without a label,
    and labels without a text row, are ignored.
    """
    chosen = labels.where("quality in (0, 1)") \
        .select(F.col("doc_id").cast("long").alias("labelled"), F.col("quality").cast("double").alias("quality")) \
        .orderBy(F.xxhash64("labelled"), "quality").limit(rows)
    found = _described(docs.join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled"), "left_semi")) \
        .join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled")) \
        .select("features", "quality", "doc_id").toArrow().sort_by([("doc_id", "ascending"), ("quality", "ascending")])
    x = np.array(found["features"].to_pylist(), np.float64).reshape(-1, len(FEATURES))
    return fit(x, found["quality"].to_numpy())


def score(docs: DataFrame, model: Model) -> DataFrame:
    """(doc_id, score) for each row of `docs` (doc_id, text): the probability of good quality, 0 to 1.

    Null and blank texts are scored like any other, by their zero features.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            x = np.array([describe(t) for t in batch.column("text").to_pylist()]).reshape(-1, len(FEATURES))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sent.value.score(x))],
                                             names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.col("text").cast("string").alias("text")).mapInArrow(run, "doc_id long, score double")


def keep_good(docs: DataFrame, model: Model, least: float = KEEP_SCORE) -> DataFrame:
    """The rows of `docs` whose text scores at least `least`; columns stay as they are.

    The score is found where the row is read, so nothing is shuffled.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)
    # Any name may occur among the columns, also one with a dot, which mapInArrow does not take.
    rows = docs.toDF(*[f"c{i}" for i in range(len(docs.columns))])
    text = rows.columns[docs.columns.index("text")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, text):
            x = np.array([describe(t) for t in batch.column(text).to_pylist()]).reshape(-1, len(FEATURES))
            yield batch.filter(pa.array(sent.value.score(x) >= least))

    return rows.mapInArrow(run, rows.schema).toDF(*docs.columns)
