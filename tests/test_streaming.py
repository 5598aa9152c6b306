"""Streams: restart after a stop, replayed batches, equality with batch jobs."""

import os
import shutil

import pyarrow.parquet as pq
import pytest

from marquee.operators import catalog, lookups, ratings
from marquee.sources import tables
from marquee.streaming import catalog_stream, ratings_stream, requests_stream


def split_into_files(src: str, folder: str, name: str, parts: int) -> list[str]:
    """Copy a Parquet table into `parts` files, kept back in a staging folder."""
    table = pq.read_table(src)
    os.makedirs(folder, exist_ok=True)
    staged = []
    step = -(-table.num_rows // parts)
    for i in range(parts):
        path = os.path.join(folder, f"{name}-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        staged.append(path)
    return staged


def release(staged, inbox, upto):
    """Move the first `upto` staged files into the stream's source folder."""
    os.makedirs(inbox, exist_ok=True)
    for path in staged[:upto]:
        target = os.path.join(inbox, os.path.basename(path))
        if not os.path.exists(target):
            shutil.copy(path, target)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def odd(data_root):
    return f"{data_root}/odd"


def test_ingest_stream_survives_restart(spark, odd, tmp_path):
    staged = split_into_files(f"{odd}/raw_movies.parquet", str(tmp_path / "stage"),
                              "raw_movies", 4)
    inbox, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    release(staged, inbox, 2)
    source = catalog_stream.raw_catalog_stream(spark, inbox, max_files_per_trigger=1)
    catalog_stream.stream_ingest_catalog(spark, source, out, ckpt)
    release(staged, inbox, 4)
    source = catalog_stream.raw_catalog_stream(spark, inbox, max_files_per_trigger=1)
    movies, vocab = catalog_stream.stream_ingest_catalog(spark, source, out, ckpt)
    expected = catalog.clean_movies(tables.raw_movies(spark, odd))
    assert rows(movies) == rows(expected)
    assert sorted(r["genre"] for r in vocab.collect()) == \
        sorted(r["genre"] for r in catalog.unique_genres(tables.raw_movies(spark, odd)).collect())


def test_genre_count_stream_survives_restart(spark, odd, tmp_path):
    staged = split_into_files(f"{odd}/raw_movies.parquet", str(tmp_path / "stage"),
                              "raw_movies", 3)
    inbox = str(tmp_path / "in")
    for upto in (1, 3):
        release(staged, inbox, upto)
        source = catalog_stream.raw_catalog_stream(spark, inbox, max_files_per_trigger=1)
        counts = catalog_stream.stream_genre_counts(spark, source, str(tmp_path / "counts"),
                                                    str(tmp_path / "ckpt"))
    expected = catalog.genre_counts(catalog.clean_movies(tables.raw_movies(spark, odd)))
    assert rows(counts) == rows(expected)


def test_gold_stream_survives_restart_and_keeps_late_rows(spark, odd, tmp_path):
    staged = split_into_files(f"{odd}/raw_ratings.parquet", str(tmp_path / "stage"),
                              "raw_ratings", 4)
    inbox = str(tmp_path / "in")
    movies = catalog.clean_movies(tables.raw_movies(spark, odd))
    for upto in (1, 2, 4):
        release(staged, inbox, upto)
        source = ratings_stream.raw_ratings_stream(spark, inbox, max_files_per_trigger=1)
        gold = ratings_stream.stream_movie_analytics(spark, movies, source,
                                                     str(tmp_path / "gold"),
                                                     str(tmp_path / "ckpt"))
    expected = ratings.movie_analytics(movies, tables.raw_ratings(spark, odd))
    assert rows(gold) == rows(expected)


def test_answer_stream_answers_each_request_once(spark, odd, tmp_path):
    movies_path, gold_path = str(tmp_path / "movies"), str(tmp_path / "gold")
    movies = catalog.clean_movies(tables.raw_movies(spark, odd))
    movies.write.parquet(movies_path)
    ratings.movie_analytics(movies, tables.raw_ratings(spark, odd)).write.parquet(gold_path)
    staged = split_into_files(f"{odd}/query_requests.parquet", str(tmp_path / "stage"),
                              "query_requests", 3)
    inbox = str(tmp_path / "in")
    for upto in (2, 3):
        release(staged, inbox, upto)
        source = requests_stream.request_stream(spark, inbox, max_files_per_trigger=1)
        answers = requests_stream.stream_answer_requests(
            spark, movies_path, gold_path, source, str(tmp_path / "answers"),
            str(tmp_path / "ckpt"), seed=42)
    expected = lookups.answer_requests(spark.read.parquet(movies_path),
                                       spark.read.parquet(gold_path),
                                       tables.query_requests(spark, odd), seed=42)
    assert rows(answers) == rows(expected)


def test_replayed_batch_gives_same_table(spark, tmp_path):
    from marquee.streaming.versioned import VersionedTable

    table = VersionedTable(spark, str(tmp_path / "t"))
    first = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v long")
    table.upsert(first, "k", 0)
    change = spark.createDataFrame([("b", 5), ("c", 1)], "k string, v long")
    table.upsert(change, "k", 1)
    table.upsert(change, "k", 1)  # the same micro-batch run again
    assert rows(table.read()) == [("a", 1), ("b", 5), ("c", 1)]


def test_bad_id_stops_the_stream_before_it_is_written(spark, tmp_path):
    import pyarrow as pa

    inbox, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    os.makedirs(inbox)

    def arrive(name, rows):
        table = pa.table({k: [r[i] for r in rows]
                          for i, k in enumerate(["movieId", "title", "genres"])})
        pq.write_table(table, os.path.join(inbox, name))

    arrive("a.parquet", [("1", "A (2000)", "Drama"), ("2", "B", "Comedy")])
    source = catalog_stream.raw_catalog_stream(spark, inbox, max_files_per_trigger=1)
    movies, _ = catalog_stream.stream_ingest_catalog(spark, source, out, ckpt)
    assert movies.count() == 2
    arrive("b.parquet", [("3", "C", "War"), ("x3", "D", "War")])
    source = catalog_stream.raw_catalog_stream(spark, inbox, max_files_per_trigger=1)
    with pytest.raises(Exception, match="not integer text"):
        catalog_stream.stream_ingest_catalog(spark, source, out, ckpt)
    assert sorted(r["movieId"] for r in spark.read.parquet(out + "/movies").collect()) == [1, 2]


def test_stream_jobs_read_tables_stored_as_folders(spark, odd, tmp_path):
    from marquee.plans import dataset_jobs

    base = str(tmp_path / "tables")
    for name in ("raw_movies", "raw_ratings", "query_requests"):
        spark.read.parquet(f"{odd}/{name}.parquet").repartition(3) \
            .write.parquet(f"{base}/{name}.parquet")
    assert rows(dataset_jobs.stream_ingest_catalog(spark, base)) == \
        rows(dataset_jobs.clean_movies(spark, odd))
    assert rows(dataset_jobs.stream_genre_counts(spark, base)) == \
        rows(dataset_jobs.genre_counts(spark, odd))
    assert rows(dataset_jobs.stream_movie_analytics(spark, base)) == \
        rows(dataset_jobs.movie_analytics(spark, odd))
    assert rows(dataset_jobs.stream_answer_requests(spark, base)) == \
        rows(dataset_jobs.answer_request_log(spark, odd))


def test_change_log_resolves_newest_rows_and_compacts(spark, tmp_path):
    from marquee.streaming.changelog import ChangeLog

    schema = "k string, v long"
    log = ChangeLog(spark, str(tmp_path / "log"), "k",
                    spark.createDataFrame([], schema).schema, compact_every=2)

    def batch(*pairs):
        return spark.createDataFrame(list(pairs), schema)

    log.write(batch(("a", 1), ("b", 1)), 0)          # full
    log.write(batch(("b", 2), ("c", 1), ("c", 9)), 1)  # change batch; key c has two rows
    assert rows(log.read()) == [("a", 1), ("b", 2), ("c", 1), ("c", 9)]
    log.write(batch(("a", 3)), 2)                    # full: holds the whole table
    log.write(batch(("a", 3)), 2)                    # the same micro-batch again
    assert rows(spark.read.parquet(str(tmp_path / "log" / "batch=2"))) == \
        [("a", 3), ("b", 2), ("c", 1), ("c", 9)]
    log.write(batch(("c", 4)), 3)
    assert rows(log.read()) == [("a", 3), ("b", 2), ("c", 4)]
    assert rows(log.read(before=2)) == [("a", 1), ("b", 2), ("c", 1), ("c", 9)]


def test_gold_stream_compacts_without_changing_results(spark, odd, tmp_path):
    staged = split_into_files(f"{odd}/raw_ratings.parquet", str(tmp_path / "stage"),
                              "raw_ratings", 5)
    inbox = str(tmp_path / "in")
    movies = catalog.clean_movies(tables.raw_movies(spark, odd))
    release(staged, inbox, 5)
    source = ratings_stream.raw_ratings_stream(spark, inbox, max_files_per_trigger=1)
    gold = ratings_stream.stream_movie_analytics(spark, movies, source, str(tmp_path / "gold"),
                                                 str(tmp_path / "ckpt"), compact_every=2)
    expected = ratings.movie_analytics(movies, tables.raw_ratings(spark, odd))
    assert rows(gold) == rows(expected)
