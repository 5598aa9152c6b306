"""Token ids of whole texts by a word-level BPE file, many texts at a time.

The tokenizer drops white space and never joins characters across it, so a
text's ids are those of its words in turn.  Texts repeat words, so each
different word of a batch is encoded once, and all new pieces of these words
go to the tokenizer's model in one call.
"""

from __future__ import annotations

import codecs
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

# Up to U+017F characters are unchanged by the tokenizer's normal form (NFC),
# and lower case needs no context.  Words with others are left to the tokenizer.
_OTHERS = r"[^\x{0}-\x{17F}]"
# The file's own split pattern for the plain characters, in lower case; line feeds part the words.
_LETTERS, _NUMBERS = "a-zªµºß-öø-ſ", "0-9²³¹¼-¾"
_PIECE = re.compile(rf"\n|'(?:[stmd]|re|ve|ll)|[{_LETTERS}]+|[{_NUMBERS}]|[^ \t-\r\x85\xa0{_LETTERS}{_NUMBERS}]+")
# Stands between the ids of two words; no id is as large.
_BETWEEN = b"\xff\xff\xff\xff"
# The end of a piece in the file's vocabulary.
_END = "</w>"
# Pieces that a worker remembers, twice at most.
CACHE_PIECES = 200_000


def _byte_letters() -> str:
    """Each byte's character in the vocabulary: itself if printable, else one from U+0100 on; the space is kept."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    letters = {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)} | {0x20: " "}
    return "".join(letters[b] for b in range(256))


class _Pieces:
    """Pieces of words -> their ids as little-endian unsigned 32-bit integers, in bounded memory."""

    def __init__(self, tokenizer: Tokenizer):
        # The model alone: pieces are already in normal form.
        self.model = Tokenizer(tokenizer.model)
        self.model.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        names = tokenizer.get_vocab(with_added_tokens=False)
        self.ends = np.zeros(max(names.values()) + 1, bool)
        self.ends[[i for name, i in names.items() if name.endswith(_END)]] = True
        self.letters = _byte_letters()
        self.known, self.aside = {"\n": _BETWEEN}, {}

    def ids(self, found: list[str]) -> bytes:
        """The ids of all pieces in turn."""
        new = set(found).difference(self.known)
        if len(self.known) + len(new) > CACHE_PIECES:
            # Only pieces that occur again come back.
            self.known, self.aside = {"\n": _BETWEEN}, self.known
            new = set(found).difference(self.known)
        again = new.intersection(self.aside)
        self.known.update(zip(again, map(self.aside.__getitem__, again)))
        new = list(new.difference(again))
        if new:
            letters = codecs.charmap_decode(" ".join(new).encode(), "strict", self.letters)[0]
            ids = np.array(self.model.encode_batch_fast([letters], add_special_tokens=False)[0].ids, "<u4")
            ends = (4 * np.flatnonzero(self.ends[ids]) + 4).tolist()
            self.known.update(zip(new, map(ids.tobytes().__getitem__, map(slice, [0, *ends], ends))))
        return b"".join(map(self.known.__getitem__, found))


class WordTokens:
    """Encodes texts as the tokenizer file at `path` does, without special tokens."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        # All ids are below this number.
        self.size = max(self.tokenizer.get_vocab().values()) + 1
        self.pieces = _Pieces(self.tokenizer)

    def _words(self, found: pa.StringArray) -> pa.BinaryArray:
        """The ids of each word."""
        odd = pc.match_substring_regex(found, _OTHERS)
        plain = pc.if_else(odd, "", found)
        joined = pc.binary_join(pa.ListArray.from_arrays([0, len(plain)], plain), "\n")[0].as_py()
        ids = self.pieces.ids(_PIECE.findall(joined.lower())).split(_BETWEEN)
        at = np.flatnonzero(odd)
        for i, own in zip(at.tolist(), self.tokenizer.encode_batch_fast(found.take(pa.array(at)).to_pylist(),
                                                                        add_special_tokens=False)):
            ids[i] = np.array(own.ids, "<u4").tobytes()
        return pa.array(ids, pa.binary())

    def encode_all(self, texts: pa.StringArray) -> list[np.ndarray]:
        """The ids of each text; a null text has none."""
        split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        found = split.flatten().dictionary_encode()
        if not len(found):
            return [np.zeros(0, "<u4")] * len(texts)
        ids = self._words(found.dictionary).cast(pa.large_binary()).take(found.indices)
        _, ends, data = ids.buffers()
        ends = np.frombuffer(ends, np.int64)[:len(ids) + 1] // 4
        cuts = ends[split.offsets.to_numpy() - split.offsets[0].as_py()].tolist()
        return list(map(np.frombuffer(data, "<u4", ends[-1]).__getitem__, map(slice, cuts, cuts[1:])))

    def encode(self, text: str | None) -> bytes:
        """The ids of one text, four bytes each."""
        return self.encode_all(pa.array([text and text.encode("utf-8", "replace").decode()], pa.string()))[0].tobytes()


_loaded: dict[str, WordTokens] = {}


def word_tokens(path: str) -> WordTokens:
    """The tokenizer at `path`, loaded once for each Python worker."""
    if path not in _loaded:
        _loaded[path] = WordTokens(path)
    return _loaded[path]
