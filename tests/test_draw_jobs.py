"""Jobs whose answers are random draws, checked against brute-force candidate
sets computed by DuckDB from the same tables."""

import os
from collections import defaultdict

import pytest

from marquee.plans import dataset_jobs
from marquee.sql_statements import sql_statements
from tests.compare import duckdb_rows

STATEMENTS = sql_statements()


def candidates(folder):
    """genre key (None = any genre) -> set of (movieId, title, year, genre or None,
    average_rating, num_ratings)."""
    _, pool = duckdb_rows(STATEMENTS["filter_highly_rated"], folder)
    out = defaultdict(set)
    for movie_id, title, year, genres, avg, n in pool:
        out[None].add((movie_id, title, year, None, round(avg, 9), n))
        for g in genres:
            if g.lower() != "":
                out[g.lower()].add((movie_id, title, year, g, round(avg, 9), n))
    return out


def request_key(genre):
    return None if genre is None or genre == "" else genre.lower()


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def sample(request, data_root):
    folder = f"{data_root}/{request.param}"
    _, reqs = duckdb_rows("SELECT request_id, endpoint, genre FROM query_requests", folder)
    return folder, candidates(folder), reqs


def test_draws_do_not_depend_on_shuffle_settings(spark, data_root):
    folder = f"{data_root}/odd"
    before = {name: sorted(map(repr, getattr(dataset_jobs, name)(spark, folder).collect()))
              for name in ("recommend_batch", "recommend_every_genre", "recommend")}
    saved = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions",
                                              "spark.sql.adaptive.enabled")}
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        after = {name: sorted(map(repr, getattr(dataset_jobs, name)(spark, folder).collect()))
                 for name in before}
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
    assert after == before
