"""Mixing text sources to target weights by systematic sampling.

A source's target decides how many copies of each of its documents are
expected.  Going through a source's documents in order of size, the expected
copies are summed up from one random offset, and a document is taken once for
every whole number that its sum passes.  Because neighbours have similar
sizes, the words taken come close to the target.  All steps are DataFrame
operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.storage import new_name

# Weights of the sources in code-point order, repeating.
WEIGHTS = (1, 2, 3)
MOST_COPIES = 3
# Documents of similar size share a class (about 3 % wide); each class of a
# source is dealt into slices, so a source that holds most rows is spread.
CLASSES_PER_E = 32
SLICES = 64


def word_count(text: Column) -> Column:
    """Runs of characters other than space and U+0009 to U+000D; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                   most: int = MOST_COPIES) -> DataFrame:
    """Add `target` to (source, source_size): its share of all words, by weight.

    No target is above `most` times its source's size; what a capped source
    leaves is shared among the others by weight.  One row per source: the
    table is as short as the list of sources.
    """
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.row_number().over(by_name) - 1) % len(weights) + 1)
    cap = F.col("source_size") * float(most)
    # Sources reach their cap in the order of cap to weight.  `level` is the
    # share of one unit of weight if just the sources before have reached it;
    # it rises up to the first source that stays below its cap.
    full = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = full.rowsBetween(Window.unboundedPreceding, -1), full.rowsBetween(0, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) \
        / F.sum("weight").over(after)
    capped = F.col("level") * F.col("weight") >= F.col("cap")
    return (sizes.withColumn("weight", weight).withColumn("cap", cap).withColumn("level", level)
            .withColumn("share", F.max(F.when(~capped, F.col("level"))).over(everything))
            .withColumn("target", F.when(capped | F.col("share").isNull(), F.col("cap"))
                        .otherwise(F.col("share") * F.col("weight")))
            .select("source", "source_size", "target"))


def sample_copies(docs: DataFrame, seed: int = 0) -> DataFrame:
    """(doc_id, size, source, source_size, target, copies) for each row of `docs`.

    docs: doc_id, text, source.  size is the number of words of the text (null
    text: 0), copies how often the mix takes the document: 0 to 3 times.
    Documents without words count no words but are drawn like the others.
    Null is a source of its own.  The same rows and seed give the same copies,
    whatever the partitioning; identical rows share one place in the order and
    differ by at most one copy.
    """
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size")) \
        .withColumn("class", F.floor(F.log(F.col("size") + 1.0) * CLASSES_PER_E)) \
        .withColumn("slice", F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(SLICES)))
    # At most classes * slices rows for each source, whatever the row count.
    slices = sized.groupBy("source", "class", "slice").agg(
        F.sum("size").alias("words"), F.count("*").alias("rows"))
    targets = source_targets(slices.groupBy("source").agg(F.sum("words").alias("source_size"))) \
        .withColumnRenamed("source", "of_source")
    in_order = Window.partitionBy("source").orderBy("class", "slice") \
        .rowsBetween(Window.unboundedPreceding, -1)
    places = slices.withColumn("earlier", F.coalesce(F.sum("rows").over(in_order), F.lit(0))) \
        .join(targets, F.col("source").eqNullSafe(F.col("of_source"))) \
        .select(F.col("source").alias("s"), F.col("class").alias("c"), F.col("slice").alias("l"),
                "earlier", "source_size", "target")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64(F.lit(seed), F.lit("offset"), "source"), F.lit(1 << 30)) / float(1 << 30)
    place = F.col("earlier") + F.row_number().over(
        Window.partitionBy("source", "class", "slice").orderBy("size", "doc_id"))
    return (sized.join(places, F.col("source").eqNullSafe(F.col("s")) & (F.col("class") == F.col("c"))
                       & (F.col("slice") == F.col("l")))
            .withColumn("place", place).withColumn("rate", rate).withColumn("offset", offset)
            .withColumn("copies", (F.floor(F.col("place") * F.col("rate") + F.col("offset"))
                                   - F.floor((F.col("place") - 1) * F.col("rate") + F.col("offset"))).cast("int"))
            .select("doc_id", "size", "source", "source_size", "target", "copies"))


def mix(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The rows of `docs`, each as often as the mix takes it; columns stay as they are.

    Rows that share a doc_id, or have none, are all taken as often as the one
    of them that is taken most.
    """
    taken_id, copies, copy = (new_name(docs, name) for name in ("taken_id", "taken_copies", "taken_copy"))
    taken = sample_copies(docs, seed).where("copies > 0") \
        .groupBy(F.col("doc_id").alias(taken_id)).agg(F.max("copies").alias(copies))
    return docs.join(taken, F.col("doc_id").eqNullSafe(F.col(taken_id))) \
        .withColumn(copy, F.explode(F.sequence(F.lit(1), F.col(copies)))) \
        .select(*[F.col(f"`{c}`") for c in docs.columns])
