"""Most-recent-by-genre and random recommendation lookups."""

from collections import Counter

import pytest

from marquee.operators import catalog, lookups, ratings

# A made-up catalog: repeated rows, a genre listed twice, case variants, a
# leading space and a near-miss token.
CATALOG = [
    ("1", "A (2001)", "Drama|Comedy"),
    ("2", "B (2005)", "drama"),
    ("3", "C", "Drama"),
    ("4", "D (1999)", "Drama|DRAMA"),
    ("5", "E (2010)", " Drama|Dram"),
    ("6", "F (2003)", "Comedy"),
    ("4", "D (1999)", "Drama|DRAMA"),
]


@pytest.fixture(scope="module")
def movies(spark):
    raw = spark.createDataFrame(CATALOG, "movieId string, title string, genres string")
    return catalog.clean_movies(raw)


def ids(df):
    return [(r["rank"], r["movieId"], r["genre"]) for r in df.orderBy("rank").collect()]


def test_top_by_genre_order_and_matching(movies):
    got = ids(lookups.top_by_genre(movies, "DRAMA", 10))
    # Newest first, null year last; ' Drama' and 'Dram' do not match; the
    # repeated catalog row and the row listing Drama twice give extra rows.
    assert got == [(1, 2, "drama"), (2, 1, "Drama"), (3, 4, "DRAMA"), (4, 4, "DRAMA"),
                   (5, 4, "Drama"), (6, 4, "Drama"), (7, 3, "Drama")]


@pytest.mark.parametrize("top_n,expected", [(0, 0), (3, 3), (99, 7), (-2, 5), (-99, 0)])
def test_top_by_genre_limits(movies, top_n, expected):
    got = ids(lookups.top_by_genre(movies, "drama", top_n))
    assert len(got) == expected
    assert [r[0] for r in got] == list(range(1, expected + 1))


def test_top_by_genre_needs_genre(movies):
    with pytest.raises(ValueError):
        lookups.top_by_genre(movies, "", 3)
    with pytest.raises(ValueError):
        lookups.top_by_genre(movies, None, 3)


def test_batch_equals_single_lookups(spark, movies):
    reqs = [(1, "drama", "3"), (2, "Drama", None), (3, "sci", "5"), (4, "", "5"),
            (5, None, "2"), (6, "drama", "7.5"), (7, "drama", "-2"), (8, "comedy", "0"),
            (9, "comedy", " +1 "), (10, "drama", "1000")]
    requests = spark.createDataFrame(
        [(i, "top_by_genre", g, n) for i, g, n in reqs] + [(11, "recommend", "x", "1")],
        "request_id long, endpoint string, genre string, top_n string")
    answers = lookups.top_by_genre_batch(movies, requests).collect()
    by_req = {}
    for r in answers:
        by_req.setdefault(r["request_id"], []).append(r)
    assert set(by_req) == set(range(1, 11))
    status = {k: {r["status"] for r in v} for k, v in by_req.items()}
    assert status[3] == {"no_match"} and status[4] == {"invalid"}
    assert status[5] == {"invalid"} and status[6] == {"invalid"}
    assert status[8] == {"ok"} and by_req[8][0]["rank"] is None
    for rid, genre, top_n in [(1, "drama", 3), (2, "Drama", 10), (7, "drama", -2),
                              (9, "comedy", 1), (10, "drama", 1000)]:
        single = ids(lookups.top_by_genre(movies, genre, top_n))
        batch = sorted((r["rank"], r["movieId"], r["genre"]) for r in by_req[rid])
        assert batch == single, rid


def test_empty_catalog_is_no_data(spark, movies):
    requests = spark.createDataFrame([(1, "top_by_genre", "drama", "3")],
                                     "request_id long, endpoint string, genre string, "
                                     "top_n string")
    got = lookups.top_by_genre_batch(movies.limit(0), requests).collect()
    assert [(r["status"], r["rank"]) for r in got] == [("no_data", None)]


@pytest.fixture(scope="module")
def gold(spark):
    rows = [("1", "A (2001)", "Drama|Comedy"), ("2", "B (2002)", "Drama|drama"),
            ("3", "C (2003)", "Comedy"), ("3", "C (2003)", "Comedy"), ("4", "D", "")]
    movies = catalog.clean_movies(
        spark.createDataFrame(rows, "movieId string, title string, genres string"))
    rs = [(1, m, 4.5, 0) for m in (1, 2, 3, 4) for _ in range(60)]
    rs = spark.createDataFrame(rs, "userId long, movieId long, rating double, timestamp long")
    return ratings.movie_analytics(movies, rs)


def test_pool_counts(gold):
    got = {r["genre_key"]: r["num_candidates"] for r in
           lookups.recommend_pool_by_genre(ratings.filter_highly_rated(gold)).collect()}
    assert got == {"drama": 3, "comedy": 3, None: 5}


def test_recommend_draws_a_candidate(spark, gold):
    got = lookups.recommend(gold, "DRAMA", seed=1).collect()
    assert len(got) == 1 and got[0]["movieId"] in (1, 2)
    assert got[0]["genres"] in ("Drama", "drama")
    anyone = lookups.recommend(gold, None, seed=1).collect()
    assert len(anyone) == 1 and anyone[0]["genres"].startswith("[")
    assert lookups.recommend(gold, "Polka", seed=1).count() == 0


def test_recommend_batch_is_repeatable_and_uniform(spark, gold):
    requests = spark.createDataFrame(
        [(i, "recommend", "drama" if i % 2 else None, None) for i in range(400)],
        "request_id long, endpoint string, genre string, top_n string")
    first = {r["request_id"]: tuple(r) for r in
             lookups.recommend_batch(gold, requests, seed=5).collect()}
    again = {r["request_id"]: tuple(r) for r in
             lookups.recommend_batch(gold.repartition(7), requests.repartition(3), seed=5)
             .collect()}
    assert first == again
    drama = Counter((v[2], v[5]) for k, v in first.items() if k % 2)
    # Three drama candidates: (1, Drama), (2, Drama), (2, drama).
    assert set(drama) == {(1, "Drama"), (2, "Drama"), (2, "drama")}
    assert all(40 <= n <= 95 for n in drama.values())
    anyone = Counter(v[2] for k, v in first.items() if k % 2 == 0)
    # Five pool rows; movie 3 is listed twice so it is drawn about twice as often.
    assert anyone[3] > anyone[1] and anyone[3] > anyone[2]


def test_every_genre_pick_is_a_candidate(gold):
    got = {r["genre_key"]: r for r in lookups.recommend_every_genre(gold, seed=3).collect()}
    assert set(got) == {"drama", "comedy", None}
    assert got["comedy"]["genre"] == "Comedy" and got[None]["genre"] is None


def test_status_counts(spark, movies, gold):
    requests = spark.createDataFrame(
        [(1, "top_by_genre", "drama", "2"), (2, "top_by_genre", "x", None),
         (3, "recommend", "drama", None), (4, "recommend", "polka", "2"),
         (5, "top_by_genre", None, None)],
        "request_id long, endpoint string, genre string, top_n string")
    answers = lookups.answer_requests(movies, gold, requests, seed=1)
    assert answers.select("request_id").distinct().count() == 5
    got = {(r["endpoint"], r["status"]): r["num_requests"]
           for r in lookups.request_status_counts(answers).collect()}
    assert got == {("top_by_genre", "ok"): 1, ("top_by_genre", "no_match"): 1,
                   ("top_by_genre", "invalid"): 1, ("recommend", "ok"): 1,
                   ("recommend", "no_match"): 1}


def test_top_by_every_genre(movies):
    got = lookups.top_by_every_genre(movies, 2).collect()
    keys = Counter(r["genre_key"] for r in got)
    assert keys == {"drama": 2, "comedy": 2, " drama": 1, "dram": 1}
    assert all(r["genre_key"] != "" for r in got)


def test_statuses_agree_with_answers(spark, movies, gold):
    requests = spark.createDataFrame(
        [(i, "top_by_genre" if i % 3 else "recommend", g, n) for i, (g, n) in enumerate(
            [("drama", "2"), ("x", None), ("drama", None), ("", "2"), (None, "x"),
             ("comedy", "-9"), ("Polka", None), ("COMEDY", "0"), ("drama", "1")])],
        "request_id long, endpoint string, genre string, top_n string")
    from_answers = {(r["endpoint"], r["status"]): r["num_requests"] for r in
                    lookups.request_status_counts(
                        lookups.answer_requests(movies, gold, requests, seed=2)).collect()}
    direct = {(r["endpoint"], r["status"]): r["num_requests"] for r in
              lookups.count_request_statuses(
                  lookups.request_statuses(movies, gold, requests)).collect()}
    assert direct == from_answers


def test_single_draws_pick_candidates(spark, gold):
    picks = {lookups.recommend(gold, "drama", seed=s).first()["movieId"]
             for s in range(6)}
    assert picks <= {1, 2}
    assert lookups.recommend(gold, None, seed=4).count() == 1


def test_race_keys_draw_in_proportion_to_weight(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    # Four made-up candidates of one key with weights 1, 1, 2 and 4.
    cands = spark.createDataFrame(
        [(i, "t", 2000, "g", 0, 4.5, 60, "['g']", w) for i, w in enumerate([1, 1, 2, 4])],
        "movieId long, title string, year int, genre string, pos int, "
        "average_rating double, num_ratings long, genres_text string, _w long") \
        .withColumn("genre_key", F.lit("g"))
    scored = cands.withColumn("seed", F.explode(F.sequence(F.lit(0), F.lit(3999)))) \
        .withColumn("_s", lookups.draw_score(F.col("seed").cast("bigint")))
    first = Window.partitionBy("seed").orderBy("_s")
    wins = {r["movieId"]: r["count"] for r in
            scored.withColumn("_n", F.row_number().over(first)).where("_n = 1")
            .groupBy("movieId").count().collect()}
    for movie, weight in enumerate([1, 1, 2, 4]):
        assert abs(wins[movie] / 4000 - weight / 8) < 0.03, wins


def test_every_genre_pick_per_key(spark, gold):
    got = {r["genre_key"]: (r["movieId"], r["genre"]) for r in
           lookups.recommend_every_genre(gold, seed=11).collect()}
    assert got["drama"] in {(1, "Drama"), (2, "Drama"), (2, "drama")}
    assert got["comedy"] in {(1, "Comedy"), (3, "Comedy")}


def test_empty_pool_still_reports_the_any_genre_row(gold):
    empty = gold.where("num_ratings < 0")
    got = [tuple(r) for r in lookups.recommend_pool_by_genre(empty).collect()]
    assert got == [(None, 0)]
    assert lookups.recommend_every_genre(empty, seed=1).count() == 0


def test_batch_mixes_small_and_large_limits(spark):
    # A made-up catalog: 1,200 drama entries and a few comedies.
    rows = [(str(i), f"D{i} ({1900 + i % 120})", "Drama") for i in range(1200)]
    rows += [(str(5000 + i), f"C{i} (2000)", "Comedy|Drama") for i in range(5)]
    movies = catalog.clean_movies(
        spark.createDataFrame(rows, "movieId string, title string, genres string"))
    requests = spark.createDataFrame(
        [(1, "top_by_genre", "drama", "-3"), (2, "top_by_genre", "comedy", "2"),
         (3, "top_by_genre", "Drama", "1100"), (4, "top_by_genre", "comedy", "-1")],
        "request_id long, endpoint string, genre string, top_n string")
    answers = lookups.top_by_genre_batch(movies, requests).collect()
    for rid, genre, top_n in [(1, "drama", -3), (2, "comedy", 2), (3, "Drama", 1100),
                              (4, "comedy", -1)]:
        single = ids(lookups.top_by_genre(movies, genre, top_n))
        batch = sorted((r["rank"], r["movieId"], r["genre"]) for r in answers
                       if r["request_id"] == rid)
        assert batch == single, rid
    assert sum(1 for r in answers if r["request_id"] == 1) == 1202


def test_long_and_short_limits_take_one_way(spark):
    # Made up: more entries than a thousand, some of one year, some without a year.
    movies = spark.range(1100).selectExpr(
        "id movieId", "concat('t', id) title", "if(id % 7 = 0, null, cast(1990 + id % 5 as int)) year",
        "array('Drama') genres")
    longest = [tuple(r) for r in lookups.top_by_genre(movies, "drama", 1100).orderBy("rank").collect()]
    assert [r[0] for r in longest] == list(range(1, 1101))
    for n in (3, 1000, 1001):
        assert [tuple(r) for r in lookups.top_by_genre(movies, "drama", n).orderBy("rank").collect()] == longest[:n]
    plan = lookups.top_by_genre(movies, "drama", 1001)._jdf.queryExecution().toString()
    assert "ExistingRDD" not in plan
