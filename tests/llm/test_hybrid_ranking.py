"""Ranked search against scores of all documents."""

import math
import random
import re
from collections import Counter

import pytest

from marquee.llm import hybrid_ranking as ranking

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_terms(text):
    return TERM.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def brute_force(docs, queries, k):
    counts = {i: Counter(plain_terms(text)) for i, text in docs}
    sizes = {i: sum(c.values()) for i, c in counts.items()}
    n, total = sum(s > 0 for s in sizes.values()), sum(sizes.values())
    holding = Counter(term for c in counts.values() for term in c)
    out = set()
    for item, text in queries:
        scores = Counter()
        for term in plain_terms(text):
            weight = math.floor(1000 * math.log((2 * n + 2) / (2 * holding[term] + 1)))
            for i, own in counts.items():
                length = 25 + 75 * sizes[i] * n // total
                scores[i] += weight * (10 ** 9 * own[term] // (1000 * own[term] + 8 * length))
        best = sorted((-s, i) for i, s in scores.items() if s > 0)[:k]
        out |= {(item, rank, i, -s) for rank, (s, i) in enumerate(best, 1)}
    return out


@pytest.mark.parametrize("entries, size", [(1_000_000, 4096), (300, 16)])
def test_matches_brute_force(spark, monkeypatch, entries, size):
    monkeypatch.setattr(ranking, "SHARD_ENTRIES", entries)
    monkeypatch.setattr(ranking, "RANGE", size)
    rnd = random.Random(3)
    # Made-up words, some of them in most documents and some in few.
    words = ["The", "of", "été", "x1", "日本", *(f"w{i}" for i in range(80))]
    odds = [60, 50, 30, 20, 10, *(1 + i % 5 for i in range(80))]
    text = lambda n: rnd.choice((" ", "-", "\n")).join(rnd.choices(words, odds, k=n))
    docs = [(i, text(rnd.randrange(1, 40))) for i in range(400)] + [(400, None), (401, ""), (402, "the " * 9000), (403, "?!")]
    docs += [(404 + i, docs[7][1]) for i in range(20)]
    queries = [(i, text(rnd.randrange(1, 9))) for i in range(30)] + [(30, "the the of"), (31, "unknown"), (32, ""), (33, None)]
    table = spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id long, text string, size int, terms string")
    asked = spark.createDataFrame([*queries, queries[0]], "item_id long, text string")
    found = ranking.rank_documents(table.repartition(3), asked, k=7).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == brute_force(docs, queries, 7)


def test_queries_in_groups_give_the_same(spark, monkeypatch):
    docs = spark.createDataFrame([(i, f"a{i % 3} b{i % 5}") for i in range(40)] + [(None, "a1")], "doc_id long, text string")
    asked = spark.createDataFrame([(i, f"a{i % 3} b{i % 4}") for i in range(9)], "item_id long, text string")
    whole = set(ranking.rank_documents(docs, asked).collect())
    monkeypatch.setattr(ranking, "QUERY_BYTES", 20)
    assert set(ranking.rank_documents(docs, asked).collect()) == whole and len(whole) > 50
    assert ranking.rank_documents(docs.limit(0), asked).count() == ranking.rank_documents(docs, asked.limit(0)).count() == 0
