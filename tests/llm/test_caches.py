"""Bounded caches and portions of batches."""

import pyarrow as pa

from marquee.llm import words
from marquee.llm.batches import portions


def test_a_full_cache_keeps_what_is_used(monkeypatch):
    monkeypatch.setattr(words, "CACHE_BYTES", 20 * (words.ENTRY_BYTES + 3))
    computed = []
    cache = words.WordCache(lambda w: computed.append(w) or len(w))
    for i in range(200):
        assert cache[b"the"] == 3 and cache[b"%03d" % i] == 3
        assert len(cache) + len(cache.aside) <= 42
    assert computed.count(b"the") == 1 and len(computed) == 201


def test_portions_hold_all_rows_in_order():
    texts = ["a" * n for n in (5, 0, 900, 20_000, 3, 3)] + [None, ""] * 50
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts))), pa.array(texts)], names=["id", "text"])
    found = list(portions(iter([batch, batch.slice(0, 0), batch.slice(2)]), most=2000))
    assert [x for b in found for x in b.column("text").to_pylist()] == texts + texts[2:]
    assert len(found) > 10 and all(len(b) for b in found)
