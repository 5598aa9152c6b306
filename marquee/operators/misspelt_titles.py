"""Films that the catalog lists a second time under a slightly different spelling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions import single_spaces
from marquee.session import stored

# A title may have one edit for each five characters, and two at most.
CHARACTERS_PER_EDIT = 5
MAX_EDITS = 2
# Titles that share a part and are compared in one place.
BLOCK = 256


def _edits(length) -> Column:
    return F.least(F.floor(length / CHARACTERS_PER_EDIT), F.lit(MAX_EDITS))


def _part(length, edits: int, part: int, shift: int = 0) -> Column:
    """Hash of one of the edits + 1 equal parts of a title of `length`, read `shift` characters further on."""
    start, end = (F.floor(length * i / (edits + 1)).cast("int") for i in (part, part + 1))
    return F.xxhash64("year", length, F.lit(part), F.substring("title", start + shift + 1, end - start))


def _keys(shifted: bool) -> Column:
    """The parts by which a title is found, or (`shifted`) those by which it looks for titles as long or shorter.

    A title cut into one part more than it may have edits keeps one part
    unchanged.  That part moves by the characters added or lost before it; the
    others must be added or lost after it, so few places are possible.
    """
    found = []
    for edits in range(1, MAX_EDITS + 1):
        for longer in range(edits + 1 if shifted else 1):
            length = F.col("length") - longer
            for shift in range(-edits, edits + 1):
                if abs(shift) + abs(longer - shift) <= (edits if shifted else 0):
                    for part in range(edits + 1):
                        inside = F.floor(length * part / (edits + 1)) + shift >= 0
                        found.append(F.when((_edits(length) == edits) & inside, _part(length, edits, part, shift)))
    return F.explode(F.array_distinct(F.array_compact(F.array(*found))))


def _odd_characters(title: str) -> Column:
    """Which characters a title has an odd number of times, as 64 bits that several characters may share.

    An edit flips two bits at most, which rules out most pairs quickly.
    """
    bit = lambda c: F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.xxhash64(c), F.lit(64)).cast("int"))
    return F.aggregate(F.split(title, ""), F.lit(0).cast("long"), lambda bits, c: bits.bitwiseXOR(bit(c)))


def match_misspelt_titles(movies: DataFrame, block: int = BLOCK) -> DataFrame:
    """Pairs of different titles of one year that few edits turn into each other.

    An edit adds, drops or replaces one character (Unicode code point).  Two
    titles match with at most two edits, and at most one for each five
    characters of the shorter one.  Case and the kind and number of spaces do
    not matter; titles without a year, and empty ones, match nothing.

    Every title gets a few keys, whatever its length, and only titles that
    share one are compared, in the join that finds them: very many titles can
    share a word, so only pairs that match are kept and shuffled.  A key that
    very many titles have is dealt into blocks, so that no task compares all
    of them.
    """
    titles = stored(
        movies.where(F.col("year").isNotNull() & (F.col("title") != ""))
        .groupBy("year", F.lower(single_spaces("title")).alias("title"))
        .agg(F.sort_array(F.collect_set("movieId")).alias("ids"))
        .select(F.monotonically_increasing_id().alias("id"), "year", "title", F.length("title").alias("length"),
                _odd_characters("title").alias("odd"), "ids"),
        "titles")
    keyed = titles.select("id", "year", "title", "length", "odd", _keys(False).alias("key"))
    blocks = keyed.groupBy("key").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    held = keyed.join(blocks, "key").select(
        "year", "key", F.pmod(F.xxhash64("id"), "blocks").cast("int").alias("block"), F.col("id").alias("x"),
        F.col("title").alias("held_title"), F.col("length").alias("held_length"), F.col("odd").alias("held_odd"))
    looking = titles.select("id", "year", "title", "length", "odd", _keys(True).alias("key")).join(blocks, "key") \
        .select("year", "key", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"),
                F.col("id").alias("y"), "title", "length", "odd")
    num_edits = F.levenshtein("title", "held_title", MAX_EDITS)
    pairs = looking.join(held, ["year", "key", "block"]) \
        .where((F.col("x") != F.col("y")) & (F.bit_count(F.col("odd").bitwiseXOR(F.col("held_odd"))) <= 2 * MAX_EDITS)) \
        .where((num_edits > 0) & (num_edits <= _edits(F.least("length", "held_length")))) \
        .select(F.least("x", "y").alias("x"), F.greatest("x", "y").alias("y"), num_edits.alias("num_edits")).distinct()

    def side(id_name: str, name: str) -> DataFrame:
        return titles.select(F.col("id").alias(id_name), "year", F.struct("title", "ids").alias(name))

    return pairs.join(side("x", "one"), "x").join(side("y", "other").drop("year"), "y") \
        .select("year", F.least("one", "other").alias("a"), F.greatest("one", "other").alias("b"), "num_edits") \
        .select("year", F.col("a.title").alias("title_a"), F.col("b.title").alias("title_b"), "num_edits",
                F.col("a.ids").alias("movieIds_a"), F.col("b.ids").alias("movieIds_b"))
