"""Exact numbering within groups, checked against a brute-force numbering."""

import random

import pytest
from pyspark.sql import functions as F

from marquee.operators.numbering import number_within


def brute_force(rows, bound=None):
    out = {}
    groups = {}
    for key, value, tag in rows:
        groups.setdefault(key, []).append((value, tag))
    for key, items in groups.items():
        items.sort()
        for pos, (value, tag) in enumerate(items, start=1):
            if bound is None or pos <= bound:
                out[(key, value, tag)] = pos
    return out


@pytest.fixture(scope="module")
def skewed(spark):
    rnd = random.Random(7)
    # One key holds about a third of the rows; a null key forms its own group.
    rows = []
    for i in range(3000):
        key = "hot" if i % 3 == 0 else (None if i % 97 == 0 else f"k{rnd.randrange(40)}")
        rows.append((key, rnd.randrange(500), i))
    df = spark.createDataFrame(rows, "key string, value int, tag int").repartition(13)
    return rows, df


@pytest.mark.parametrize("bound", [None, 5, 2000])
def test_matches_brute_force(spark, skewed, bound):
    rows, df = skewed
    got = number_within(df, ["key"], [F.col("value").asc(), F.col("tag").asc()],
                        bound=bound).collect()
    assert {(r["key"], r["value"], r["tag"]): r["rank"] for r in got} == \
        brute_force(rows, bound)


def test_global_numbering(spark, skewed):
    rows, df = skewed
    got = number_within(df.select("value", "tag"), [], [F.col("value"), F.col("tag")],
                        name="n").collect()
    expected = sorted((v, t) for _, v, t in rows)
    assert sorted(r["n"] for r in got) == list(range(1, len(rows) + 1))
    assert [(r["value"], r["tag"]) for r in sorted(got, key=lambda r: r["n"])] == expected


def test_zero_bound_returns_nothing(spark, skewed):
    _, df = skewed
    assert number_within(df, ["key"], [F.col("value")], bound=0).count() == 0


def test_draw_numbering_is_a_bijection_per_key(spark, skewed):
    from marquee.operators.numbering import number_for_draws

    rows, df = skewed
    numbered, sizes = number_for_draws(df, ["key"], ["value", "tag"], buckets=16)
    got = numbered.collect()
    per_key = {}
    for r in got:
        per_key.setdefault(r["key"], []).append(r["draw"])
    expected = {}
    for key, _, _ in rows:
        expected[key] = expected.get(key, 0) + 1
    assert {k: sorted(v) for k, v in per_key.items()} == \
        {k: list(range(1, n + 1)) for k, n in expected.items()}
    assert {r["key"]: r["_n"] for r in sizes.collect()} == expected
    again = number_for_draws(df.repartition(5), ["key"], ["value", "tag"], buckets=16)[0]
    assert sorted(map(tuple, again.collect()), key=repr) == sorted(map(tuple, got), key=repr)


def test_copies_of_one_row_are_numbered_exactly(spark):
    from marquee.operators.numbering import fold_copies, number_for_draws

    # A made-up group where one row is repeated 5,000 times.
    rows = [("k", 1, 0)] * 5000 + [("k", 0, i) for i in range(20)] + [("j", 2, 0)] * 3
    df = spark.createDataFrame(rows, "key string, value int, tag int").repartition(6)
    chunks = fold_copies(df, chunk=512).collect()
    assert sum(r["_copies"] for r in chunks) == len(rows)
    assert max(r["_copies"] for r in chunks) <= 512
    ranked = number_within(df, ["key"], [F.col("value"), F.col("tag")]).collect()
    assert sorted(r["rank"] for r in ranked if r["key"] == "k") == list(range(1, 5021))
    assert {r["rank"] for r in ranked if r["value"] == 0} == set(range(1, 21))
    drawn, sizes = number_for_draws(df, ["key"], ["value", "tag"], buckets=8)
    per_key = {}
    for r in drawn.collect():
        per_key.setdefault(r["key"], []).append(r["draw"])
    assert sorted(per_key["k"]) == list(range(1, 5021))
    assert sorted(per_key["j"]) == [1, 2, 3]
    assert {r["key"]: r["_n"] for r in sizes.collect()} == {"k": 5020, "j": 3}
