"""Physical plan checks: no Python UDFs, no Cartesian products, pushdown,
partial aggregation, and per-group limits before the shuffle."""

import re

import pytest

from marquee.operators import catalog, lookups, ratings
from marquee.sources import tables


# A bucket's offset in its group is compared with the limit before the join.
BEHIND_LIMIT = re.compile(r"Filter .*coalesce\(_we\d+#\d+L, 0\) < cast\(_limit#\d+")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


def test_gold_plan(spark, folder):
    movies = catalog.clean_movies(tables.raw_movies(spark, folder))
    gold = ratings.movie_analytics(movies, tables.raw_ratings(spark, folder))
    text = plan(gold)
    assert "PythonUDF" not in text and "BatchEvalPython" not in text
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
    assert "partial_sum" in text and "partial_count" in text
    assert "PushedFilters: [IsNotNull(movieId)]" in text
    # Only the two rating columns the job uses are read.
    assert "ReadSchema: struct<movieId:bigint,rating:double>" in text


def test_top_of_every_genre_limits_before_shuffle(spark, folder):
    movies = catalog.clean_movies(tables.raw_movies(spark, folder))
    text = plan(lookups.top_by_every_genre(movies))
    # Years are counted in every task, and those behind the limit never join.
    assert "partial_count" in text and BEHIND_LIMIT.search(text)


def test_lookups_have_no_pairwise_joins(spark, folder):
    movies = catalog.clean_movies(tables.raw_movies(spark, folder))
    gold = ratings.movie_analytics(movies, tables.raw_ratings(spark, folder))
    requests = tables.query_requests(spark, folder)
    for df in (lookups.top_by_genre_batch(movies, requests),
               lookups.recommend_batch(gold, requests, seed=1),
               lookups.recommend_every_genre(gold, seed=1)):
        text = plan(df)
        assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
        assert "PythonUDF" not in text


def test_single_lookups_keep_a_few_rows_per_task(spark, folder):
    movies = catalog.clean_movies(tables.raw_movies(spark, folder))
    gold = ratings.movie_analytics(movies, tables.raw_ratings(spark, folder))
    for n in (25, 1001):
        text = plan(lookups.top_by_genre(movies, "drama", n))
        assert "partial_count" in text and BEHIND_LIMIT.search(text)
    assert "TakeOrderedAndProject(limit=1" in plan(lookups.recommend(gold, "comedy", seed=1))
    assert "TakeOrderedAndProject(limit=10" in plan(catalog.genre_distribution(movies))


def test_sketch_is_merged_from_partial_sketches(spark, folder):
    movies = catalog.clean_movies(tables.raw_movies(spark, folder))
    assert "partial_approx_top_k" in plan(catalog.approx_top_genres(movies))
