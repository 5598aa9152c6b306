"""Groups of near-duplicate texts: a size-aware join on word n-gram sets.

Two texts link when the Jaccard similarity of their sets of five-word
shingles is at least 0.75.  Sets are compared as in size-aware overlap joins:

* **small sets** list all their subsets of the size that a link needs, so two
  sets link exactly when they list the same subset;
* **large sets** are found through inverted lists of their rarest shingles,
  and compared in full.

The size that divides them is the one with the least estimated work.
Texts with equal sets count as one.  Links between the members of one group
add nothing to the groups, so each text is first compared with the most
typical member of every inverted list it is in, and the exact search then
skips pairs that are already joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.batches import portions
from marquee.llm.storage import new_name, small_side
from marquee.llm.words import WordHashes, shingles, words
from marquee.operators.components import components
from marquee.session import stored

SHINGLE_WORDS = 5
# The texts of each shingle are counted in hashed counters: as many for each text, up to a bound on memory.
COUNTERS_PER_TEXT = 64
COUNTERS = 1 << 16, 1 << 24
# Counters added up in one place.
COUNTERS_TOGETHER = 1 << 14
# Texts whose counts fit into 16 bits.
COUNTED_TOGETHER = 65_000
LARGEST_LISTED_SET = 16
# Small sets whose subsets are listed at a time.
LISTED_TOGETHER = 500
# Cells over which a set's shingles are counted, to tell most unlike sets apart without reading them.
CELLS = 128

_hashes = WordHashes()


def _needed(a: int, b: int) -> int:
    """Shared shingles at which sets of a and b shingles reach 75 of 100."""
    return -(-3 * (a + b) // 7)


def _partner_sizes(n: int) -> range:
    """Sizes that a set linked with one of n shingles can have."""
    return range(-(-3 * n // 4), 4 * n // 3 + 1)


def subset_count(n: int) -> int:
    """Subsets that a set of n shingles lists."""
    return sum(comb(n, _needed(n, m)) for m in _partner_sizes(n))


def prefix_length(n: int) -> int:
    """Rarest shingles of which a linked partner must hold at least one."""
    return n - -(-3 * n // 4) + 1


def _set_of(text: str | None) -> np.ndarray:
    return shingles(_hashes.of(words(text)), SHINGLE_WORDS)


def _cell_counts(found: np.ndarray, cells: int = CELLS) -> np.ndarray:
    """Shingles in each cell, up to 127.  Two sets' counts differ by no more in all than the sets do."""
    return np.minimum(np.bincount(found & (cells - 1), minlength=cells), 127).astype(np.int8)


def _fine_counts(found: np.ndarray) -> np.ndarray | None:
    """Counts in more cells, about one for four shingles; None for sets that CELLS are enough for."""
    cells = 1 << (len(found) // 4).bit_length()
    return _cell_counts(found, cells) if cells > CELLS else None


def _levels(docs: DataFrame, total: int) -> np.ndarray:
    """How common shingles are in all of `docs`: a level from 0 to 255 for each hashed counter.

    A shingle's level is that of the counter `shingle & (len(levels) - 1)`,
    which counts all texts with this shingle or, by chance, with another one
    of that counter.
    """
    least, most = COUNTERS
    size = min(max(1 << (COUNTERS_PER_TEXT * total).bit_length(), least), most)
    parts = size // COUNTERS_TOGETHER

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, texts = np.zeros(size, np.uint16), 0

        def out() -> pa.RecordBatch:
            held = [pa.compress(x.tobytes(), "zstd", asbytes=True) for x in np.split(counts, parts)]
            return pa.RecordBatch.from_arrays([pa.array(range(parts), pa.int32()), pa.array(held, pa.binary())],
                                              names=["part", "counts"])

        for batch in portions(batches):
            for text in batch.column("text").to_pylist():
                counts[_set_of(text) & (size - 1)] += 1
                texts += 1
                if texts == COUNTED_TOGETHER:
                    yield out()
                    counts[:], texts = 0, 0
        if texts:
            yield out()

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, held in zip(batch.column("part").to_pylist(), batch.column("counts")):
                raw = pa.decompress(held.as_buffer(), 2 * COUNTERS_TOGETHER, "zstd")
                sums.setdefault(part, np.zeros(COUNTERS_TOGETHER, np.int64))
                sums[part] += np.frombuffer(raw, np.uint16)
        # Ten levels for each doubling.
        levels = [np.minimum(10 * np.log2(np.maximum(x, 1)), 255).astype(np.uint8).tobytes() for x in sums.values()]
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array(levels, pa.binary())],
                                         names=["part", "levels"])

    rows = docs.select("text").mapInArrow(count, "part int, counts binary") \
        .repartition(min(parts, 64), "part").mapInArrow(add, "part int, levels binary").collect()
    levels = np.zeros((parts, COUNTERS_TOGETHER), np.uint8)
    for part, held in rows:
        levels[part] = np.frombuffer(held, np.uint8)
    return levels.ravel()


def _signatures(docs: DataFrame, levels: np.ndarray) -> DataFrame:
    """Per text: its set's size and digest, lookup keys, and the whole set if it is small."""
    known = docs.sparkSession.sparkContext.broadcast(levels)
    schema = ("doc_id long, n_shingles long, digest_a long, digest_b long, "
              "rarest array<long>, small_set array<long>, cells array<tinyint>, fine array<tinyint>, "
              "usual double")

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        levels = known.value
        for batch in portions(batches):
            rows = []
            for text in batch.column("text").to_pylist():
                found = _set_of(text)
                n = len(found)
                if not n:
                    rows.append((0, *[None] * 7))
                    continue
                digest = xxhash.xxh3_128_digest(found.tobytes())
                # The rarest first, equally common ones by their hash: one order for all sets.
                common = levels[found & (len(levels) - 1)]
                ordered = found[np.argsort(common, kind="stable")]
                rows.append((n, *np.frombuffer(digest, np.int64).tolist(),
                             ordered[:prefix_length(n)],
                             found if n <= LARGEST_LISTED_SET else None, _cell_counts(found),
                             _fine_counts(found), float(common.mean())))
            kinds = (pa.int64(), pa.int64(), pa.int64(), *[pa.list_(pa.int64())] * 2, *[pa.list_(pa.int8())] * 2,
                     pa.float64())
            columns = [pa.array(c, k) for c, k in zip(zip(*rows), kinds)] if rows else \
                [pa.array([], k) for k in kinds]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *columns],
                names=["doc_id", "n_shingles", "digest_a", "digest_b", "rarest", "small_set", "cells",
                       "fine", "usual"])

    return docs.mapInArrow(sign, schema)


def _boundary(sets: DataFrame) -> int:
    """The largest size whose sets list subsets: the one with the least estimated work.

    Work is counted in rows: subsets listed by the small sets, and for the
    others the entries met in the inverted lists of their rarest shingles.
    """
    sizes = {r.n_shingles: r["count"] for r in sets.where(F.col("n_shingles") <= LARGEST_LISTED_SET)
             .groupBy("n_shingles").count().collect()}
    lists = sets.where(F.col("n_shingles") <= LARGEST_LISTED_SET) \
        .select(F.explode("rarest").alias("s")) \
        .agg(F.count("*").alias("n"), F.approx_count_distinct("s").alias("d")).first()
    met = 1 + lists.n / max(lists.d, 1)

    def work(limit: int) -> float:
        return sum(c * (subset_count(n) if n <= limit else prefix_length(n) * met)
                   for n, c in sizes.items())

    return min(range(LARGEST_LISTED_SET + 1), key=lambda limit: (work(limit), limit))


def _subset_links(sets: DataFrame, limit: int) -> DataFrame:
    """Links between sets of at most `limit` shingles, enough to connect their groups."""
    def subsets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, LISTED_TOGETHER) for b in batches for i in range(0, len(b), LISTED_TOGETHER)):
            rows = []
            for doc_id, found in zip(*(batch.column(i).to_pylist() for i in range(2))):
                n = len(found)
                for m in _partner_sizes(n):
                    if m <= limit:
                        for chosen in combinations(found, _needed(n, m)):
                            key = np.array((min(n, m), max(n, m), *chosen), np.int64).tobytes()
                            rows.append((xxhash.xxh3_128_digest(key), doc_id, n <= m, n >= m))
            columns = list(zip(*rows)) or [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in
                 zip(columns, (pa.binary(), pa.int64(), pa.bool_(), pa.bool_()))],
                names=["subset", "id", "lower", "upper"])

    # A subset is listed for one pair of sizes.  Each set of one size links
    # with each of the other, so the smallest id of either side connects all.
    listed = sets.where((F.col("n_shingles") > 0) & (F.col("n_shingles") <= limit)) \
        .select("id", "small_set").mapInArrow(
            subsets, "subset binary, id long, lower boolean, upper boolean")
    heads = listed.groupBy("subset").agg(
        F.min(F.when(F.col("lower"), F.col("id"))).alias("low"),
        F.min(F.when(F.col("upper"), F.col("id"))).alias("high"),
        F.count("*").alias("n")).where("n > 1 and low is not null and high is not null")
    joined = listed.join(heads, "subset")
    return joined.where("upper").select(F.col("id").alias("a"), F.col("low").alias("b")) \
        .unionByName(joined.where("lower").select(F.col("id").alias("a"), F.col("high").alias("b"))) \
        .where("a != b").distinct()


def _folded(own: str, other: str) -> Column:
    """The counts of `own` in as many cells as `other` has, if that is half of them, else as they are."""
    half = F.size(other)
    return F.when(F.size(own) == 2 * half, F.zip_with(
        F.slice(own, F.lit(1), half), F.slice(own, half + 1, half), lambda x, y: x.cast("int") + y)) \
        .otherwise(F.col(own).cast("array<int>"))


def _alike(sets: DataFrame, pairs: DataFrame, counts: str = "cells") -> DataFrame:
    """The pairs (a, b) whose `counts` do not rule out a link; without counts they are kept."""
    pairs = stored(pairs, "pairs")
    left = sets.select(F.col("id").alias("a"), F.col("n_shingles").alias("n_a"), F.col(counts).alias("cells_a"))
    right = sets.select(F.col("id").alias("b"), F.col("n_shingles").alias("n_b"), F.col(counts).alias("cells_b"))
    # Sizes of linked sets differ by a third at most, so one has at most twice the other's cells.
    apart = F.when(F.col("cells_a").isNull() | F.col("cells_b").isNull(), 0).otherwise(F.aggregate(
        F.zip_with(_folded("cells_a", "cells_b"), _folded("cells_b", "cells_a"), lambda x, y: F.abs(x - y)),
        F.lit(0), lambda total, x: total + x))
    # Linked sets differ by at most a seventh of their sizes' sum.
    return left.join(small_side(pairs, pairs.count()), "a").join(right, "b") \
        .where(7 * apart <= F.col("n_a") + F.col("n_b")).select("a", "b")


def _linked(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs (a, b) whose whole sets are similar enough."""
    def whole_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"),
                 pa.array([_set_of(t) for t in batch.column("text").to_pylist()],
                          pa.list_(pa.int64()))], names=["doc_id", "held"])

    ids = stored(pairs.select(F.explode(F.array("a", "b")).alias("wanted")).distinct(), "wanted")
    held = docs.join(small_side(ids, ids.count()), F.col("doc_id") == F.col("wanted"), "left_semi") \
        .mapInArrow(whole_sets, "doc_id long, held array<long>")
    held = stored(held, "sets")
    left = held.select(F.col("doc_id").alias("a"), F.col("held").alias("held_a"))
    right = held.select(F.col("doc_id").alias("b"), F.col("held").alias("held_b"))
    shared = F.size(F.array_intersect("held_a", "held_b"))
    union = F.size("held_a") + F.size("held_b") - shared
    return pairs.join(left, "a").join(right, "b").where(100 * shared >= 75 * union) \
        .select("a", "b")


def _open_lists(entries: DataFrame) -> DataFrame:
    """The inverted lists whose texts are not yet in one group."""
    lists = entries.groupBy("shingle").agg(F.min("group").alias("low"), F.max("group").alias("high")) \
        .where("low < high").select("shingle")
    return entries.join(lists, "shingle")


def _open_entries(entries: DataFrame, joined: DataFrame) -> DataFrame:
    """The entries of open lists, each with its text's group."""
    joined = joined.select(F.col("id").alias("member"), "component")
    grouped = entries.join(joined, F.col("id") == F.col("member"), "left") \
        .select("shingle", "id", "n", "rest", "usual", F.coalesce("component", "id").alias("group"))
    return stored(_open_lists(grouped), "entries")


def _possible(n_a: Column, rest_a: Column, n_b: Column, rest_b: Column) -> Column:
    """Whether sets of these sizes can be linked if this is the first shingle that they share.

    All sets keep their shingles in one order, so from the first shared one on
    they share no more than the shorter rest.  Each linked pair passes in the
    list of its first shared shingle.
    """
    return (7 * F.least(rest_a, rest_b) >= 3 * (n_a + n_b)) & (4 * n_a >= 3 * n_b) & (4 * n_b >= 3 * n_a)


def _typical_pairs(entries: DataFrame) -> DataFrame:
    """Each text with the most typical one of every list: the text with the most common shingles on average.

    At most one row for each entry, however long a list is.
    """
    typical = entries.groupBy("shingle").agg(F.max(F.struct(
        "usual", (-F.col("id")).alias("minus_id"), F.col("n").alias("n_b"),
        F.col("group").alias("group_b"), F.col("rest").alias("rest_b"))).alias("t")) \
        .select("shingle", (-F.col("t.minus_id")).alias("b"), "t.n_b", "t.group_b", "t.rest_b")
    return entries.join(typical, "shingle") \
        .where((F.col("group") != F.col("group_b"))
               & _possible(F.col("n"), F.col("rest"), F.col("n_b"), F.col("rest_b"))) \
        .select(F.col("id").alias("a"), "b").distinct()


def _all_pairs(entries: DataFrame) -> DataFrame:
    """Every pair of texts in different groups that can be linked.

    Entries are first compared with the sizes in their list, which leaves out
    most texts that only share a passage or differ a little too much.
    """
    sizes = entries.groupBy(F.col("shingle").alias("of"), F.col("n").alias("size")).agg(F.max("rest").alias("most"))
    entries = stored(_open_lists(entries.join(
        sizes, (F.col("shingle") == F.col("of"))
        & _possible(F.col("n"), F.col("rest"), F.col("size"), F.col("most")), "left_semi")), "entries")
    x, y = entries.alias("x"), entries.alias("y")
    return x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.group") < F.col("y.group"))
                  & _possible(F.col("x.n"), F.col("x.rest"), F.col("y.n"), F.col("y.rest"))) \
        .select(F.col("x.id").alias("a"), F.col("y.id").alias("b")).distinct()


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of `docs` (doc_id, text; unique ids).

    n_shingles is the size of the text's set of distinct five-word shingles
    (a text of one to four words is one shingle).  component_id is the
    smallest doc_id that links lead to, its own included.  Null and blank
    texts have no shingle and stay alone.  Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.col("text").cast("string").alias("text"))
    signed = stored(_signatures(docs, _levels(docs, docs.count())), "signatures")
    digest = ["digest_a", "digest_b"]
    filled = signed.where("n_shingles > 0")
    copies = stored(filled.groupBy(*digest).agg(F.min("doc_id").alias("id"), F.count("*").alias("n"))
                    .where("n > 1").drop("n"), "copies")
    copies = small_side(copies, copies.count())
    # One row for each distinct set, under the smallest id that has it.
    classed = filled.join(copies, digest, "left").withColumn("id", F.coalesce("id", "doc_id"))
    sets = classed.where("id = doc_id")

    # Sets of up to `limit` shingles are done among themselves; those that can
    # have a larger partner are looked up with the large ones.
    limit = _boundary(sets)
    links = stored(_subset_links(sets, limit), "links")
    entries = sets.where(F.col("n_shingles") > 3 * limit // 4) \
        .select(F.posexplode("rarest").alias("place", "shingle"), "id", "usual",
                F.col("n_shingles").cast("int").alias("n")) \
        .select("shingle", "id", "n", "usual", (F.col("n") - F.col("place")).alias("rest"))
    lists = entries.groupBy("shingle").agg(F.count("*").alias("held")).where("held > 1").select("shingle")
    entries = stored(entries.join(lists, "shingle"), "entries")
    for pairs in (_typical_pairs, _all_pairs):
        joined = stored(components(links), "components")
        entries = _open_entries(entries, joined)
        # A few cells rule out most pairs; larger sets need more cells, which only the pairs left are compared by.
        found = stored(_alike(sets, _alike(sets, pairs(entries)), "fine"), "found")
        links = links.unionByName(stored(_linked(docs, found), "links"))
    joined = components(links)

    member = joined.select(F.col("id").alias("member"), "component")
    grouped = classed.join(member, F.col("id") == F.col("member"), "left") \
        .select("doc_id", "n_shingles", F.coalesce("component", "id").alias("component_id"))
    return grouped.unionByName(
        signed.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """The rows of `docs` without near duplicates: the smallest doc_id of each group stays.

    Columns stay as they are.  Texts without words are no duplicates and stay.
    Rows that share a doc_id are one document, of which the first row by its
    values stays.  Rows without a doc_id belong to no group and stay.
    """
    docs = _one_row_each(docs)
    first = near_duplicate_groups(docs.where("doc_id is not null")).where("doc_id != component_id")
    return _without(docs, stored(first.select("doc_id"), "duplicates"))


def _without(docs: DataFrame, ids: DataFrame, kind: str = "left_anti") -> DataFrame:
    """The rows of `docs` whose doc_id is not in `ids` (doc_id); with left_semi, those where it is."""
    name = new_name(docs, "left_out")
    ids = ids.withColumnRenamed("doc_id", name)
    return docs.join(small_side(ids, ids.count()), F.col("doc_id") == F.col(name), kind)


def _one_row_each(docs: DataFrame) -> DataFrame:
    """`docs` with one row for each doc_id; only the rows that share one are shuffled."""
    shared = stored(docs.where("doc_id is not null").groupBy("doc_id").agg(F.count("*").alias("n"))
                    .where("n > 1").select("doc_id"), "shared_ids")
    if shared.isEmpty():
        return docs
    one = F.min(F.struct(*[F.col(f"`{c}`") for c in docs.columns])).alias("row")
    return _without(docs, shared).unionByName(
        _without(docs, shared, "left_semi").groupBy("doc_id").agg(one).select("row.*"))
