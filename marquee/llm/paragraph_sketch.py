"""Document fingerprints: invertible sketches that show what changed between versions.

A text is cut into pieces at the ends of its paragraphs and, within them,
after words that a hash picks, so that an edit changes only the pieces it
touches.  The fingerprint is an invertible Bloom lookup table of the pieces'
digests.  Subtracting two fingerprints leaves the digests that differ, and
peeling the table reads them out.  When too many differ for the table's size,
both texts are sketched again with twice the cells.
"""

from __future__ import annotations

from base64 import b85encode
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.words import WordHashes, mix

# Longer texts are cut into longer pieces, about this many or up to twice as many.
PIECES = 32
TABLES = 3
# Texts that are sketched and compared together.
GROUP = 256
_SALTS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)

_hashes = WordHashes()


class Words:
    """The words of a group of texts: their hashes, whether they end a paragraph, and counts."""

    def __init__(self, texts: list[str], known: dict[str, tuple[np.ndarray, np.ndarray]] | None = None):
        """known: hashes and ends of texts that were read before; new ones are added."""
        known = {} if known is None else known
        for text in texts:
            if text not in known:
                lines = [x.split() for x in text.encode("utf-8", "replace").split(b"\n")]
                codes = _hashes.of([w for x in lines for w in x])
                last = np.zeros(len(codes), bool)
                last[np.cumsum([len(x) for x in lines if x], dtype=np.int64) - 1] = True
                known[text] = codes, last
        self.codes = codes = [known[text][0] for text in texts]
        self.ends = [known[text][1] for text in texts]
        # Pieces end after one word in 2**level, as the length of the text asks.
        self.levels = np.array([max(0, (len(c) // PIECES).bit_length() - 1) for c in codes], np.int64)

    def digests(self, levels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Distinct 32-bit digests of all texts' pieces, and the text that each belongs to.

        A piece that occurs again in its text gets another digest for each copy.
        """
        codes = np.concatenate(self.codes)
        if not len(codes):
            return np.empty(0, np.uint32), np.empty(0, np.int64)
        text = np.repeat(np.arange(len(self.codes)), [len(c) for c in self.codes])
        length = np.int64(1) << levels[text]
        ends = np.concatenate(self.ends) | (codes & (length - 1).astype(np.uint64) == 0)
        # Repeated words may never be picked: no piece is longer than twice the usual length.
        ends |= _places(ends) % (2 * length) == 2 * length - 1
        place = _places(ends)
        starts = np.flatnonzero(place == 0)
        piece = mix(np.add.reduceat(mix(codes + place.astype(np.uint64)), starts))
        text = text[starts]
        order = np.lexsort((piece, text))
        piece, text = piece[order], text[order]
        new = np.append(True, (piece[1:] != piece[:-1]) | (text[1:] != text[:-1]))
        copy = np.arange(len(piece)) - np.maximum.accumulate(np.where(new, np.arange(len(piece)), 0))
        keys = mix(piece + copy.astype(np.uint64)) >> np.uint64(32)
        both = np.unique(text.astype(np.uint64) << np.uint64(32) | keys)
        return both.astype(np.uint32), (both >> np.uint64(32)).astype(np.int64)


def _places(ends: np.ndarray) -> np.ndarray:
    """Each word's place in its piece, from 0."""
    at = np.arange(len(ends))
    return at - np.maximum.accumulate(np.where(np.append(True, ends[:-1]), at, 0))


def _check(keys: np.ndarray) -> np.ndarray:
    return (mix(keys.astype(np.uint64) + np.uint64(0x5851F42D4C957F2D)) >> np.uint64(40)).astype(np.uint16)


class Sketches:
    """Invertible Bloom lookup tables of a group of texts, one after another.

    A cell holds the number of digests in it, their XOR and the XOR of their
    checks.  Each digest is in one cell of each of its text's three tables.
    """

    def __init__(self, cells: np.ndarray):
        self.cells = cells
        self.first = np.append(0, np.cumsum(TABLES * cells))
        self.count = np.zeros(self.first[-1], np.int32)
        self.key = np.zeros(self.first[-1], np.uint32)
        self.check = np.zeros(self.first[-1], np.uint16)

    def add(self, keys: np.ndarray, text: np.ndarray, signs: np.ndarray | int = 1) -> None:
        """Put digests in (sign 1), or take them out (sign -1)."""
        signs = np.broadcast_to(np.int32(signs), keys.shape)
        check = _check(keys)
        for table, salt in enumerate(_SALTS):
            at = self.first[text] + table * self.cells[text] + \
                (mix(keys + np.uint64(salt)) % self.cells[text].astype(np.uint64)).astype(np.int64)
            np.add.at(self.count, at, signs)
            np.bitwise_xor.at(self.key, at, keys)
            np.bitwise_xor.at(self.check, at, check)

    def minus(self, other: Sketches) -> Sketches:
        out = Sketches(self.cells)
        out.count, out.key, out.check = self.count - other.count, self.key ^ other.key, self.check ^ other.check
        return out

    def peel(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Read out the digests: (digest, text, sign) and which texts' tables were too full."""
        found = [(np.empty(0, np.uint32), np.empty(0, np.int64), np.empty(0, np.int32))]
        owner = np.repeat(np.arange(len(self.cells)), TABLES * self.cells)
        for _ in range(self.cells.max(initial=0) * TABLES):
            single = np.flatnonzero(np.abs(self.count) == 1)
            single = single[self.check[single] == _check(self.key[single])]
            if not len(single):
                break
            both, first = np.unique(owner[single].astype(np.uint64) << np.uint64(32) | self.key[single],
                                    return_index=True)
            found.append((both.astype(np.uint32), (both >> np.uint64(32)).astype(np.int64),
                          self.count[single][first]))
            self.add(*found[-1][:2], -found[-1][2])
        left = (self.count != 0) | (self.key != 0) | (self.check != 0)
        full = np.bincount(owner, left, len(self.cells)) > 0
        return *(np.concatenate(x) for x in zip(*found)), full

    def written(self, text: int) -> str:
        own = slice(self.first[text], self.first[text + 1])
        return b85encode(self.count[own].astype(np.uint8).tobytes() + self.key[own].tobytes()
                         + self.check[own].tobytes()).decode()


def cells_for(pieces: np.ndarray) -> np.ndarray:
    """Cells of each table for texts of so many pieces: enough to read out about as many differences."""
    return np.maximum(4, 1 << np.ceil(np.log2(np.maximum(pieces, 1) / 2.5 + 1)).astype(np.int64))


def fingerprints(words: Words) -> list[str]:
    """Level, number of pieces and cells of each whole text; equal texts have equal ones."""
    keys, text = words.digests(words.levels)
    pieces = np.bincount(text, minlength=len(words.codes))
    sketches = Sketches(cells_for(pieces))
    sketches.add(keys, text)
    return [f"{level}.{n}.{sketches.written(i)}" for i, (level, n) in enumerate(zip(words.levels, pieces))]


def likeness(a: Words, b: Words) -> np.ndarray:
    """The share of pieces that the texts of each pair have in common, 0 to 1; 1 for two blank texts.

    Sketches are subtracted and read out; pairs that differ in too many
    pieces for that are sketched again with twice the cells.
    """
    n = len(a.codes)
    levels = np.maximum(a.levels, b.levels)
    (keys_a, text_a), (keys_b, text_b) = a.digests(levels), b.digests(levels)
    total = np.bincount(text_a, minlength=n) + np.bincount(text_b, minlength=n)
    differing = np.zeros(n)
    cells = cells_for(total / 2)
    open_pairs = np.arange(n)
    while len(open_pairs):
        renumbered = np.full(n, -1)
        renumbered[open_pairs] = np.arange(len(open_pairs))
        own, other = Sketches(cells[open_pairs]), Sketches(cells[open_pairs])
        for sketches, keys, text in ((own, keys_a, text_a), (other, keys_b, text_b)):
            wanted = renumbered[text] >= 0
            sketches.add(keys[wanted], renumbered[text[wanted]])
        _, text, _, full = own.minus(other).peel()
        differing[open_pairs] = np.bincount(text, minlength=len(open_pairs))
        open_pairs = open_pairs[full]
        cells[open_pairs] *= 2
    return 1.0 - differing / np.maximum(total, 1)


def compare_versions(rows: DataFrame) -> DataFrame:
    """Fingerprint each text and its edited version, and compare the text with two others.

    rows: doc_id, text, edited_text and next_text; null texts count as empty,
    other columns are ignored.  Returns doc_id, n_chars (of text),
    edited_sha256, fingerprint, edited_fingerprint, near_edited and near_next:
    the likeness of the text to its edited version and to the next text.
    """
    schema = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
              "edited_fingerprint string, near_edited double, near_next double")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), GROUP):
                part = batch.slice(start, GROUP)
                known: dict = {}
                text, edited, following = (Words(part.column(n).to_pylist(), known)
                                           for n in ("text", "edited_text", "next_text"))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:3], pa.array(fingerprints(text)), pa.array(fingerprints(edited)),
                     pa.array(likeness(text, edited)), pa.array(likeness(text, following))],
                    names=["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
                           "near_edited", "near_next"])

    own, edited, following = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in
                              ("text", "edited_text", "next_text"))
    return rows.select(F.col("doc_id").cast("long").alias("doc_id"), F.length(own).cast("long").alias("n_chars"),
                       F.sha2(edited, 256).alias("edited_sha256"), own.alias("text"),
                       edited.alias("edited_text"), following.alias("next_text")).mapInArrow(run, schema)
