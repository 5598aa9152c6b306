"""Sources and sinks: exact round trips and the ingestion job's guards."""

import os
import pathlib

import pytest
from pyspark.sql import functions as F

from marquee import schemas
from marquee.operators import catalog, ratings
from marquee.sources import files

# Made-up catalog rows with quoting, spacing and line-break hazards.
ODD_ROWS = [
    ("1", 'Bridge, The "Great" (1996)', "Drama|Comedy"),
    ("2", "  Leading and trailing  (2001)", ""),
    ("3", "Line\nbreak (1999)", "a||"),
    ("4", "Tab\there, back\\slash (1990)\r", "Children's|Say \"hi\""),
    ("5", "", None),
    ("6", None, "(no genres listed)"),
    ("7", "Ünïcödé ドラマ Ελληνικά (2020)", "Comédie|Drama"),
    ("8", "x" * 5000, "Drama|Drama"),
]


@pytest.fixture(scope="module")
def movies(spark):
    raw = spark.createDataFrame(ODD_ROWS, "movieId string, title string, genres string")
    return catalog.clean_movies(raw)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_json_round_trip(spark, movies, scratch):
    path = f"{scratch}/movies.json"
    files.write_json(movies, path)
    back = files.scan_movies_json(spark, path)
    assert back.schema == schemas.MOVIES
    assert rows(back) == rows(movies)
    # Null years are written, not omitted.
    text = "".join(open(os.path.join(path, f), encoding="utf-8").read()
                   for f in os.listdir(path) if f.endswith(".json"))
    assert '"year":null' in text


def test_csv_round_trip_of_id_title_year(spark, movies, scratch):
    path = f"{scratch}/itY.csv"
    files.write_csv(catalog.movie_id_title_year(movies), path, ["movieId", "title", "year"])
    assert rows(files.scan_id_title_year_csv(spark, path)) == \
        rows(catalog.movie_id_title_year(movies))
    first = sorted(f for f in os.listdir(path) if f.endswith(".csv"))[0]
    assert open(os.path.join(path, first), encoding="utf-8").readline() == "movieId,title,year\n"


def test_gold_csv_round_trip(spark, movies, scratch):
    rs = spark.createDataFrame([(1, m, 3.5, 0) for m in range(1, 9) for _ in range(12)],
                               "userId long, movieId long, rating double, timestamp long")
    gold = ratings.movie_analytics(movies, rs)
    path = f"{scratch}/gold.csv"
    files.write_analytics_csv(gold, path)
    back = files.scan_analytics_csv(spark, path)
    assert rows(back) == rows(gold)
    assert back.where(F.col("year").isNull()).count() == gold.where(F.col("year").isNull()).count()


def test_sorted_text(spark, scratch):
    df = spark.createDataFrame([(g,) for g in ["b", "B", "", "a", "É"]], "genre string")
    path = f"{scratch}/vocab.txt"
    files.write_sorted_text(df.repartition(3), "genre", path)
    lines = []
    for name in sorted(os.listdir(path)):
        if name.startswith("part-"):
            lines += open(os.path.join(path, name), encoding="utf-8").read().splitlines()
    assert lines == ["", "B", "a", "b", "É"]


def test_missing_file_gives_no_rows(spark, scratch):
    df = files.scan_or_empty(spark, f"{scratch}/nope.csv", files.scan_movies_csv,
                             schemas.RAW_MOVIES)
    assert df.count() == 0


def test_catalog_csv_reader(spark, scratch):
    path = f"{scratch}/movies.csv"
    with open(path, "w", encoding="utf-8") as fh:
        fh.write('genres,extra,movieId,title\n'
                 'Drama,z,1,"A, ""quoted"" (1995)"\n'
                 'Comedy,z,2,"Two\nlines (2000)"\n')
    got = rows(catalog.clean_movies(files.scan_movies_csv(spark, path)))
    assert got == [(1, 'A, "quoted"', 1995, ["Drama"]), (2, "Two\nlines", 2000, ["Comedy"])]
    with open(f"{scratch}/bad.csv", "w", encoding="utf-8") as fh:
        fh.write("movieid,title,genres\n1,A,B\n")
    with pytest.raises(files.MissingColumnsError):
        files.scan_movies_csv(spark, f"{scratch}/bad.csv")


def test_a_column_that_differs_only_in_case_does_no_harm(spark, scratch):
    (path := pathlib.Path(scratch, "movies.csv")).write_text("MOVIEID,movieId,title,genres\nx,1,A (2000),Drama\n")
    assert [tuple(r) for r in files.scan_movies_csv(spark, str(path)).collect()] == [("1", "A (2000)", "Drama")]
    path.write_text("movieid,title,genres\n1,A,Drama\n")
    with pytest.raises(files.MissingColumnsError):
        files.scan_movies_csv(spark, str(path))


def test_ingestion_job_checks_its_input(spark, scratch):
    from marquee.plans import dataset_jobs

    assert dataset_jobs.ingest_catalog(spark, scratch).count() == 0
    for names in (("movieid", "title", "genres"), ("movieId", "title")):
        folder = f"{scratch}/{len(names)}"
        spark.createDataFrame([("1",) * len(names)], list(names)).write.parquet(f"{folder}/raw_movies.parquet")
        assert dataset_jobs.ingest_catalog(spark, folder, f"{folder}/out").count() == 0
        assert not pathlib.Path(folder, "out").exists()
