"""Rating summaries, the gold table and the recommendation pool."""

import random

import pytest

from marquee.operators import catalog, ratings

# Made-up rating sets of one movie each:
# (ratings, rounded mean, count, in gold, in the pool)
CASES = [
    ([5.0] * 10, 5.0, 10, False, False),
    ([5.0] * 10 + [None, float("nan")], 5.0, 10, False, False),
    ([5.0] * 11, 5.0, 11, True, False),
    ([5.0] * 50, 5.0, 50, True, False),
    ([4.0] * 51, 4.0, 51, True, False),
    ([4.0] * 50 + [4.5], 4.01, 51, True, True),
    ([4.0] * 199 + [5.0], 4.0, 200, True, False),
    ([3.0] * 9 + [3.5] * 3, 3.12, 12, True, False),
    ([4.0] * 39 + [5.0], 4.03, 40, True, False),
]


@pytest.fixture(scope="module")
def tables(spark):
    movies = spark.createDataFrame(
        [(str(i + 1), f"M{i + 1} (2000)", "Drama") for i in range(len(CASES))]
        + [("1", "Again (2001)", "Comedy"), ("999", "Unrated", "Drama")],
        "movieId string, title string, genres string")
    rows = [(1, i + 1, r, 0) for i, (rs, *_rest) in enumerate(CASES) for r in rs]
    rows += [(1, None, 5.0, 0), (1, -5, 4.0, 0)]
    ratings_df = spark.createDataFrame(rows, "userId long, movieId long, rating double, "
                                             "timestamp long")
    return catalog.clean_movies(movies), ratings_df


def test_summary_ignores_null_and_nan(spark, tables):
    _, rs = tables
    got = {r["movieId"]: r for r in ratings.rating_summary(rs).collect()}
    assert got[2]["num_ratings"] == 10 and got[2]["average_rating"] == 5.0
    assert got[-5]["num_ratings"] == 1
    assert None not in got


def test_gold_and_pool_boundaries(spark, tables):
    movies, rs = tables
    gold = ratings.movie_analytics(movies, rs)
    rows = gold.collect()
    by_id = {}
    for r in rows:
        by_id.setdefault(r["movieId"], []).append(r)
    pool = {r["movieId"] for r in ratings.filter_highly_rated(gold).collect()}
    for i, (_, mean, count, in_gold, in_pool) in enumerate(CASES):
        mid = i + 1
        assert (mid in by_id) == in_gold, mid
        assert (mid in pool) == in_pool, mid
        if in_gold:
            assert by_id[mid][0]["average_rating"] == mean
            assert by_id[mid][0]["num_ratings"] == count
    # Catalog id 1 is listed twice but has only 10 ratings; 999 and -5 never appear.
    assert 1 not in by_id and 999 not in by_id and -5 not in by_id
    assert ratings.analytics_row_count(gold).first()["num_rows"] == len(rows)


def test_duplicate_catalog_id_gets_summary_twice(spark, tables):
    movies, rs = tables
    joined = ratings.join_movie_ratings(movies, ratings.rating_summary(rs))
    assert joined.where("movieId = 1").count() == 2


def test_means_do_not_depend_on_the_order_of_ratings(spark):
    rnd = random.Random(5)
    rows = [(m, rnd.randrange(1, 51) / 10) for m in range(100) for _ in range(20)]
    results = []
    for _ in range(3):
        rnd.shuffle(rows)
        log = spark.createDataFrame(rows, "movieId long, rating double").repartition(rnd.randrange(2, 9))
        results.append(sorted(map(tuple, ratings.rating_summary(log).collect())))
    assert results[0] == results[1] == results[2]


def test_resends_count_once_and_months_follow_utc(spark):
    # Made up: a resend of a null, a NaN and a usual rating, and one at the end of a month.
    rows = [(1, 5, 4.0, 1580515199), (1, 5, 4.0, 1580515199), (1, 5, 3.0, 1580515200), (2, 5, None, 7), (2, 5, None, 7),
            (3, 5, float("nan"), 9), (3, 5, float("nan"), 9), (4, None, 2.0, 9), (4, 6, 1.0, 9)]
    log = spark.createDataFrame(rows, "userId long, movieId long, rating double, timestamp long")
    once = ratings.without_resends(log)
    assert once.count() == 6
    assert {tuple(r) for r in ratings.rating_summary(once).collect()} == {(5, 3.5, 2), (6, 1.0, 1)}
    movies = spark.createDataFrame([(5, ["a", "a", "b"]), (5, ["b"]), (7, ["c"])], "movieId long, genres array<string>")
    found = {(str(r.month), r.genre): (r.num_ratings, r.average_rating)
             for r in ratings.genre_ratings_by_month(movies, log).collect()}
    assert found == {(m, g): v for g in "ab" for m, v in
                     (("2020-01-01", (2, 4.0)), ("2020-02-01", (1, 3.0)))}
