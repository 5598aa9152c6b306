"""Users erased from the stored ratings: what stays, what is left on disk, and stopped runs."""

from collections import Counter

import pytest

from marquee import schemas
from marquee.operators.ratings import movie_analytics
from marquee.plans.erasure import RatingStore

LOG = [(u, m, 0.5 * (1 + (u * m) % 10), 10 ** 9 + u) for u in range(40) for m in (1, 2, 3) if m < 3 or u < 12] \
    + [(7, None, 3.0, 1), (7, 1, None, 1), (7, 1, float("nan"), 1)] + [(8, 1, 4.0, 5)] * 30


def plain(df):
    return Counter(map(repr, df.collect()))


def test_erased_users_leave_no_rating_behind(spark, tmp_path, monkeypatch):
    movies = spark.createDataFrame([(1, "A", 2000, ["Drama"]), (1, "B", None, []), (2, "C", 1999, []), (3, "D", 1, [])],
                                   schemas.MOVIES)
    log = spark.createDataFrame(LOG, schemas.RAW_RATINGS)
    users = lambda *ids: spark.createDataFrame([(i,) for i in ids], "userId long")
    store = RatingStore(spark, str(tmp_path), buckets=4)
    store.create(movies, log)
    gone = set()
    for ids in ((8, 8, 999), (7, 3), (8,), (None,)):
        expected = sum(r[0] in set(ids) - gone for r in LOG)
        assert store.erase(users(*ids)) == expected
        gone |= set(ids)
        kept = log.where(~log.userId.isin([i for i in gone if i is not None]))
        assert plain(store.ratings()) == plain(kept.select(*schemas.RAW_RATINGS.names))
        assert plain(store.gold()) == plain(movie_analytics(movies, kept))
        everywhere = spark.read.option("recursiveFileLookup", "true").schema(schemas.RAW_RATINGS).parquet(f"{tmp_path}/ratings")
        assert plain(everywhere) == plain(kept)
    assert {r.movieId for r in store.gold().collect()} == {1, 2}

    # A run that stops before its version is listed changes nothing, and one that stops after it is finished later.
    before = plain(store.gold())
    for method in ("_add_row", "_empty_replaced"):
        with monkeypatch.context() as patch:
            calls = []
            def stop(*args):
                calls.append(args)
                if method == "_add_row" or len(calls) > 1:
                    raise RuntimeError("stopped")
            patch.setattr(store, method, stop)
            with pytest.raises(RuntimeError, match="stopped"):
                store.erase(users(20))
        if method == "_add_row":
            assert plain(store.gold()) == before
    store = RatingStore(spark, str(tmp_path))
    assert store.buckets == 4 and store.erase(users(20)) == 0
    everywhere = spark.read.option("recursiveFileLookup", "true").schema(schemas.RAW_RATINGS).parquet(f"{tmp_path}/ratings")
    assert everywhere.where("userId in (3, 7, 8, 20)").count() == 0
