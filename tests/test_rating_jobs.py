"""The rating log's checks, similar movies, personal picks and published gold, beyond their SQL statements."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from marquee.operators import lookups, personal_picks, ratings, similar_movies
from marquee.plans import dataset_jobs, publishing
from marquee.sources import tables

RATINGS = "userId long, movieId long, rating double, timestamp long"


def test_every_row_of_the_log_lands_in_one_output(spark, data_root, scratch):
    folder = f"{data_root}/odd"
    plain = lambda df: Counter(map(repr, df.select("userId", "movieId", "rating", "timestamp").collect()))
    rejected = dataset_jobs.validate_rating_log(spark, folder, scratch)
    accepted = spark.read.parquet(f"{scratch}/ratings.parquet").where("accepted = 'true'")
    assert plain(rejected) + plain(accepted) == plain(tables.raw_ratings(spark, folder))
    assert rejected.where("size(reasons) = 0").count() == 0 and accepted.where("size(reasons) > 0").count() == 0


@pytest.mark.parametrize("block", [1, 3, 100])
def test_pairs_of_a_user_with_many_likes_are_counted_once(spark, block):
    likes = {(u, m) for u in range(6) for m in range(40) if (u * m) % 7 < 5 or u == 0}
    found = {(r.a, r.b): r.num_common for r in similar_movies.common_users(
        spark.createDataFrame(sorted(likes), "userId long, movieId long"), block).collect()}
    expected = Counter((a, b) for u in range(6) for a in range(40) for b in range(a + 1, 40)
                       if {(u, a), (u, b)} <= likes)
    assert found == expected


@pytest.mark.parametrize("popular", [0, 4, 100])
def test_similar_movies_are_those_of_comparing_all(spark, monkeypatch, popular):
    monkeypatch.setattr(similar_movies, "COUNTED_TOGETHER", 50)
    likes = {(u, m) for u in range(12) for m in range(1, 40) if (u * u + m * m) % (m % 5 + 2) == 0}
    fans = {m: {u for u, x in likes if x == m} for m in range(1, 40)}
    expected = set()
    for m, own in fans.items():
        near = sorted((-len(own & f) / len(own | f), o, len(own & f)) for o, f in fans.items() if o != m and own & f)
        expected |= {(m, i + 1, o, n, -s) for i, (s, o, n) in enumerate(near[:3])}
    log = spark.createDataFrame([(u, m, 5.0, 0) for u, m in sorted(likes)], RATINGS)
    found = similar_movies.similar_movies(log.select("movieId").distinct(), log, 3, popular)
    assert {tuple(r) for r in found.collect()} == expected


def test_few_pairs_leave_the_counting_tasks(spark):
    likes = spark.createDataFrame([(1, p) for p in range(1, 301)], "userId long, place int")
    assert similar_movies._candidates(likes, 4, 300, 10).count() == 300 * 10


def test_means_keep_all_digits(spark):
    values = {1: [1e-10], 2: [1 / 3] * 3, 3: [1e300, -1e300, 4.5], 4: [3.7, 0.1, 5.0], 5: [float("inf")], 6: [None], 7: [0.0]}
    rows = [(1, m, r, 0) for m, own in values.items() for r in own]
    found = {r.movieId: r.average_rating for r in ratings.rating_summary(spark.createDataFrame(rows, RATINGS)).collect()}
    assert found[1] == 1e-10 and found[2] == 1 / 3 and found[4] == pytest.approx(8.8 / 3, rel=1e-15)
    assert found[3] == 1.5 and found[5] == float("inf") and found[6] is None and found[7] == 0


def test_predictions_beat_the_movies_means(spark, data_root):
    folder = f"{data_root}/sf0.01"
    found = dataset_jobs.recommend_for_every_user(spark, folder).toPandas()
    log = tables.raw_ratings(spark, folder).where("rating between 0.5 and 5").toPandas()
    known, later = log[log.timestamp < dataset_jobs.KNOWN_UNTIL], log[log.timestamp >= dataset_jobs.KNOWN_UNTIL]
    held = found[found.held_out_rating.notna()]
    means = held.movieId.map(known.groupby("movieId").rating.mean())
    error = lambda p: ((held.held_out_rating - p) ** 2).mean()
    assert len(held) > 1000 and error(held.predicted_rating) < 0.95 * error(means)
    assert not found.duplicated(["userId", "movieId"]).any()
    assert not set(zip(found.userId, found.movieId)) & set(zip(known.userId, known.movieId))
    assert set(zip(held.userId, held.movieId)) <= set(zip(later.userId, later.movieId))
    ranked = found[found["rank"].notna()].sort_values(["userId", "rank"])
    assert (ranked.groupby("userId")["rank"].apply(list).map(len) == 10).all()
    assert ranked.groupby("userId").predicted_rating.apply(lambda p: p.is_monotonic_decreasing).all()


def test_picks_do_not_depend_on_blocks(spark, data_root, monkeypatch):
    folder = f"{data_root}/sf0.001"
    rows = lambda: {(r.userId, r.movieId, r["rank"]) for r in dataset_jobs.recommend_for_every_user(spark, folder).collect()}
    whole = rows()
    monkeypatch.setattr(personal_picks, "MOVIE_BLOCK", 20)
    monkeypatch.setattr(personal_picks, "USER_BLOCK", 3)
    assert rows() == whole


def test_picks_are_those_of_scoring_every_movie(spark):
    """Also for users who know most of the best movies; in eighths, so that many predictions are equal."""
    movies = [(m, (m * 7 % 16) / 8, [[], [0], [1], [0, 1], None][m % 5]) for m in range(1, 200)]
    users = [(u, u / 8, [m for m, usual, places in movies if usual >= 2 - u / 4 and (places or [u % 2])[0] == u % 2],
              [(0, u % 3 / 4), (1, 0.5)] if u else None, [(m, 3.0) for m in range(u, 400, 37)] or None) for u in range(9)]
    expected = set()
    for u, own, seen, tastes, later in users:
        worth = {m: 3 + usual + own + sum(dict(tastes or {}).get(p, 0) for p in places or ()) / len(places or [0])
                 for m, usual, places in movies if m not in seen}
        best = sorted(worth, key=lambda m: (-worth[m], m))[:4]
        expected |= {(u, m, worth[m], dict(later).get(m)) for m in {*best, *dict(later)} & set(worth)}
    profiles = spark.createDataFrame(users, "userId long, own double, seen array<long>, "
                                     "tastes array<struct<place int, taste double>>, "
                                     "later array<struct<movieId long, rating double>>")
    table = spark.createDataFrame(movies, "movieId long, usual double, places array<int>").toArrow()
    assert {tuple(r) for r in personal_picks._best_of_block(profiles, table, 3.0, 4).collect()} == expected


def test_replayed_answers_are_those_of_their_time(spark, data_root, scratch):
    folder = f"{data_root}/sf0.01"
    answers = dataset_jobs.replay_requests_on_published_gold(spark, folder, scratch).collect()
    log, requests = tables.raw_ratings(spark, folder), tables.query_requests(spark, folder)
    assert len(answers) == requests.where("endpoint = 'recommend'").count()
    movies = dataset_jobs.clean_movies(spark, folder)
    moments = sorted({r.published_at for r in answers})
    for moment in (moments[0], moments[-1]):
        own = {r.request_id: r for r in answers if r.published_at == moment}
        gold = ratings.movie_analytics(movies, log.where(F.timestamp_seconds("timestamp") < F.lit(moment)))
        expected = lookups.recommend_batch(gold, requests.where(F.col("request_id").isin(list(own))), dataset_jobs.SEED)
        for r in expected.collect():
            assert all(own[r.request_id][c] == r[c] for c in expected.columns)
    versions = {r.published_at: r.num_rows for r in publishing.PublishedGold(spark, scratch).versions().collect()}
    assert len(versions) == len(moments)

    # Ratings that come in later change no answer, and nothing is published again.
    late = log.withColumn("rating", F.lit(0.5))
    again = publishing.replay_requests(spark, movies, log.union(late), requests, scratch, dataset_jobs.SEED).collect()
    assert set(again) == set(answers)


def test_totals_have_no_row_for_moments_that_change_nothing(spark):
    log = spark.createDataFrame([(1, 7, 4.0, 5), (2, 7, 3.0, 9), (3, 7, 5.0, 10), (4, 7, 1.0, 39), (1, 8, 2.0, 21), (2, 8, 1.0, 40)],
                                RATINGS)
    found = publishing.running_totals(log, [10, 20, 30, 40]).select("movieId", "since", "until", F.col("rating_sum").cast("double"),
                                                                    "num_ratings")
    assert {tuple(r) for r in found.collect()} == {(7, 10, 20, 7.0, 2), (7, 20, 40, 12.0, 3), (7, 40, None, 13.0, 4),
                                                   (8, 30, None, 2.0, 1)}


def test_a_missing_catalog_has_no_report(spark, tmp_path):
    assert dataset_jobs.genre_distribution(spark, str(tmp_path)).count() == 0


def test_a_bad_id_fails_the_streamed_counts(spark, tmp_path):
    spark.createDataFrame([("abc", "Bad id", "Drama")], "movieId string, title string, genres string") \
        .write.parquet(f"{tmp_path}/raw_movies.parquet")
    with pytest.raises(Exception, match="not integer text"):
        dataset_jobs.stream_genre_counts(spark, str(tmp_path), f"{tmp_path}/out").collect()
