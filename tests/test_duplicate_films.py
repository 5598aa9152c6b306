"""Ids of one film against a plain search for groups."""

import random

from marquee.operators.duplicate_films import match_duplicate_movies
from marquee.plans import dataset_jobs

SCHEMA = "movieId long, title string, year int, genres array<string>"


def groups(rows):
    """{id: (smallest id of its group, ids in it)}, by joining rows with equal titles one after another."""
    group = {r[0]: {r[0]} for r in rows}
    seen = {}
    for movie, title, year in {(r[0], r[1], r[2]) for r in rows}:
        if title and year is not None:
            other = seen.setdefault((year, " ".join(title.lower().split())), movie)
            if group[other] is not group[movie]:
                group[other] |= group[movie]
                for i in group[movie]:
                    group[i] = group[other]
    return {i: (min(own), len(own)) for i, own in group.items()}


def found(df):
    return {r.movieId: (r.film_id, r.num_ids) for r in df.collect()}


def test_chains_of_any_length_are_one_film(spark):
    rnd = random.Random(4)
    # Made up: each id also has the next one's title, in another spelling.
    chain = [(i, f"Part{i}", 1999, None) for i in range(60)] + [(i, f" PART{i + 1}", 1999, None) for i in range(59)]
    others = [(100 + i, rnd.choice(("A  b", "a B", "É", "é", "", "C")), rnd.choice((None, 1, 2)), None) for i in range(80)]
    rows = [(i, t.strip(), y, g) for i, t, y, g in chain + others + others[:9]]
    rnd.shuffle(rows)
    result = found(match_duplicate_movies(spark.createDataFrame(rows, SCHEMA)))
    assert result == groups(rows) and result[59] == (0, 60)


def test_whole_catalog_and_empty_one(spark, data_root):
    for sample in ("odd", "sf0.01"):
        movies = dataset_jobs.clean_movies(spark, f"{data_root}/{sample}")
        assert found(dataset_jobs.match_duplicate_movies(spark, f"{data_root}/{sample}")) == \
            groups([tuple(r) for r in movies.collect()])
    assert match_duplicate_movies(movies.limit(0)).count() == 0
