"""Incremental gold: merging later ratings equals rebuilding from all of them."""

from pyspark.sql import functions as F

from marquee.operators import catalog, ratings
from marquee.plans.merge import GoldStore
from marquee.sources import tables


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_merge_equals_rebuild_and_is_idempotent(spark, data_root, tmp_path):
    folder = f"{data_root}/odd"
    movies = catalog.clean_movies(tables.raw_movies(spark, folder))
    all_ratings = tables.raw_ratings(spark, folder)
    cutoff = 1577836800
    store = GoldStore(spark, str(tmp_path / "store"))
    assert store.apply(movies, all_ratings.where(F.col("timestamp") < cutoff), "early")
    early = rows(store.gold())
    assert early == rows(ratings.movie_analytics(
        movies, all_ratings.where(F.col("timestamp") < cutoff)))
    later = all_ratings.where(F.col("timestamp") >= cutoff)
    assert store.apply(movies, later, "late")
    assert not store.apply(movies, later, "late")
    assert rows(store.gold()) == rows(ratings.movie_analytics(movies, all_ratings))
    assert store.current_version() == 1


def test_merge_resumes_after_unrecorded_run(spark, data_root, tmp_path):
    folder = f"{data_root}/odd"
    movies = catalog.clean_movies(tables.raw_movies(spark, folder))
    all_ratings = tables.raw_ratings(spark, folder)
    store = GoldStore(spark, str(tmp_path / "store"))
    split = 1262304000  # 2010-01-01 00:00 UTC
    store.apply(movies, all_ratings.where(F.col("timestamp") < split), "before-2010")
    # A run that wrote its tables but stopped before its ledger row: version 1
    # is in both logs yet is not current, so the retry redoes it from version 0.
    later = all_ratings.where(F.col("timestamp") >= split)
    store.sums_log.write(ratings.rating_sums(later), 1)
    store.gold_log.write(ratings.movie_analytics(movies, later), 1)
    assert store.current_version() == 0
    assert rows(store.gold()) == rows(ratings.movie_analytics(
        movies, all_ratings.where(F.col("timestamp") < split)))
    store.apply(movies, later, "from-2010")
    assert rows(store.gold()) == rows(ratings.movie_analytics(movies, all_ratings))


def test_merges_across_full_versions_equal_rebuild(spark, data_root, tmp_path):
    folder = f"{data_root}/odd"
    movies = catalog.clean_movies(tables.raw_movies(spark, folder))
    all_ratings = tables.raw_ratings(spark, folder)
    store = GoldStore(spark, str(tmp_path / "store"), compact_every=2)
    edges = [0, 1104537600, 1262304000, 1420070400, 1577836800, 2**40]  # 2005..2020 UTC
    for lo, hi in zip(edges, edges[1:]):
        part = all_ratings.where((F.col("timestamp") >= lo) & (F.col("timestamp") < hi))
        assert store.apply(movies, part, f"{lo}-{hi}")
    assert store.current_version() == 4
    assert rows(store.gold()) == rows(ratings.movie_analytics(movies, all_ratings))
    assert rows(store.sums()) == rows(ratings.rating_sums(all_ratings))
