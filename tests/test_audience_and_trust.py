"""Misspelt titles, audiences and trusted ratings against plain versions of themselves."""

import random
import re
from collections import defaultdict
from datetime import date

import pytest
from pyspark.sql import functions as F

from marquee.operators import audience, misspelt_titles
from marquee.plans import dataset_jobs
from marquee.sources import tables
from tests.test_plans import plan

MOVIES = "movieId long, title string, year int, genres array<string>"
RATINGS = "userId long, movieId long, rating double, timestamp long"


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(last + (x != y), row[j] + 1, row[j - 1] + 1)
    return row[-1]


def misspelt(rows):
    """All titles of a year compared with each other."""
    ids = defaultdict(lambda: defaultdict(set))
    for movie, title, year, *_ in rows:
        if title and year is not None:
            ids[year][" ".join(title.lower().split())].add(movie)
    out = {}
    for year, own in ids.items():
        for a in own:
            for b in own:
                if a < b and abs(len(a) - len(b)) <= 2 and min(len(a), len(b)) >= 5:
                    n = edits(a, b)
                    if n <= min(2, min(len(a), len(b)) // 5):
                        out[year, a, b] = (n, sorted(own[a]), sorted(own[b]))
    return out


def found(df):
    rows = df.collect()
    out = {(r.year, r.title_a, r.title_b): (r.num_edits, r.movieIds_a, r.movieIds_b) for r in rows}
    assert len(out) == len(rows)
    return out


@pytest.mark.parametrize("block", [2, 1000])
def test_misspelt_titles_are_those_of_comparing_all(spark, block):
    rnd = random.Random(7)
    # Made up: titles of all lengths about the limits, and up to three edits of each.
    titles = ["".join(rnd.choices("abé😀 ", k=rnd.choice((4, 5, 6, 9, 10, 11, 12, 30)))).strip() for _ in range(120)]
    for title in titles[:120]:
        for _ in range(3):
            at = rnd.randrange(len(title) + 1)
            title = title[:at] + rnd.choice(("", "x", "é", "😀")) + title[at + rnd.randrange(2):]
            titles.append(title.strip())
    rows = [(i, t, rnd.choice((1, 1, 1, 2, None)), None) for i, t in enumerate(titles)]
    expected = misspelt(rows)
    assert len(expected) > 150
    assert found(misspelt_titles.match_misspelt_titles(spark.createDataFrame(rows + rows[:9], MOVIES), block)) == expected


def test_only_matching_titles_leave_the_join_that_compares_them(spark):
    # Made up: all share their beginning, and two differ by characters that take four bytes each.
    titles = [f"The Silent {w}" for w in ("Harbor", "Harbour", "Garden", "Mirror", "\U0001F600\U0001F601", "\U0001F602\U0001F603")]
    rows = [(i, title, 1990, ["Drama"]) for i, title in enumerate(titles)]
    matches = misspelt_titles.match_misspelt_titles(spark.createDataFrame(rows, MOVIES))
    assert re.search(r"Join \[[^\n]*block[^\n]*levenshtein", plan(matches))
    assert found(matches) == misspelt(rows) and len(misspelt(rows)) == 2


def test_misspelt_titles_of_whole_catalogs(spark, data_root):
    for sample in ("odd", "sf0.01"):
        movies = dataset_jobs.clean_movies(spark, f"{data_root}/{sample}")
        assert found(dataset_jobs.match_misspelt_titles(spark, f"{data_root}/{sample}")) == misspelt(movies.collect())
    assert misspelt_titles.match_misspelt_titles(movies.limit(0)).count() == 0


def test_audiences_are_near_the_true_numbers(spark, data_root, scratch):
    folder = f"{data_root}/sf0.01"
    rows = dataset_jobs.audience_by_period(spark, folder, scratch).collect()
    genres = defaultdict(set)
    for movie in dataset_jobs.clean_movies(spark, folder).collect():
        genres[movie.movieId] |= set(movie.genres)
    users = defaultdict(set)
    log = tables.raw_ratings(spark, folder).where("movieId is not null and rating is not null and not isnan(rating)")
    for r in log.withColumn("day", F.to_date(F.timestamp_seconds("timestamp"))).collect():
        for genre in genres[r.movieId]:
            users[genre, r.day.year * 12 + r.day.month].add(r.userId)
    assert {(r.genre, r.month.year * 12 + r.month.month) for r in rows} == set(users) and len(rows) == len(users)
    wrong = []
    for r in rows:
        month = r.month.year * 12 + r.month.month
        year = set().union(*(users.get((r.genre, m), ()) for m in range(month - 11, month + 1)))
        for given, true in ((r.num_users, users[r.genre, month]), (r.num_users_12_months, year)):
            error = abs(given - len(true)) / max(0.05 * len(true), 1)
            assert error <= 2
            wrong.append(error > 1)
    assert sum(wrong) <= 0.01 * len(wrong)

    # Any other period comes from the stored summaries alone.
    stored = spark.read.parquet(f"{scratch}/users_by_month.parquet")
    for r in audience.audience_between(stored, date(2010, 3, 1), date(2015, 7, 31)).collect():
        true = set().union(*(own for (g, m), own in users.items() if g == r.genre and 2010 * 12 + 3 <= m <= 2015 * 12 + 7))
        assert abs(r.num_users - len(true)) <= max(0.1 * len(true), 2)


def plainly_trusted(movies, log):
    latest = {}
    for user, movie, rating, time in log:
        if movie in movies and rating is not None and 0.5 <= rating <= 5:
            latest[user, movie] = max(latest.get((user, movie), (float("-inf"), 0)), (float("-inf") if time is None else time, rating))
    by_movie, by_user = defaultdict(dict), defaultdict(dict)
    for (user, movie), (_, rating) in latest.items():
        by_movie[movie][user] = rating
    by_movie = {m: own for m, own in by_movie.items() if len(own) > 10}
    for movie, own in by_movie.items():
        for user, rating in own.items():
            by_user[user][movie] = rating
    weights, change = dict.fromkeys(by_user, 1.0), 1
    while change > 1e-9:
        trusted = {m: sum(weights[u] * r for u, r in own.items()) / sum(weights[u] for u in own) for m, own in by_movie.items()}
        new = {u: 1 / (1 + sum((r - trusted[m]) ** 2 for m, r in own.items()) / len(own)) for u, own in by_user.items()}
        change, weights = max((abs(new[u] - weights[u]) for u in new), default=0), new
    return {m: (trusted[m], sum(own.values()) / len(own), len(own)) for m, own in by_movie.items()} if by_movie else {}, weights


@pytest.mark.parametrize("sample", ["odd", "sf0.001"])
def test_trusted_ratings_match_a_plain_loop(spark, data_root, scratch, sample):
    folder = f"{data_root}/{sample}"
    movies = {r.movieId for r in dataset_jobs.clean_movies(spark, folder).collect()}
    expected, weights = plainly_trusted(movies, [tuple(r) for r in tables.raw_ratings(spark, folder).collect()])
    rows = {r.movieId: tuple(r)[1:] for r in dataset_jobs.trusted_ratings(spark, folder, scratch).collect()}
    assert rows.keys() == expected.keys() and len(rows) > 0
    assert all(rows[m] == pytest.approx(expected[m], abs=1e-8) for m in rows)
    written = {r.userId: r.weight for r in spark.read.parquet(f"{scratch}/user_weights.parquet").collect()}
    assert written == pytest.approx(weights, abs=1e-8)
