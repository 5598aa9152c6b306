"""Catalog cleaning, genre vocabulary and genre counts."""

import pytest
from pyspark.sql import functions as F

from marquee.operators import catalog

# Made-up catalog rows: repeated genres in two spellings, a placeholder inside a list, and no year.
ROWS = [
    ("301", "Lantern Street", "Noir|noir|Noir"),
    ("-5", "\tThe Third Tide (1931) (1962)", "(no genres listed)|Sea"),
    ("+88", "Glass (0042)\n", ""),
]


def raw(spark, rows=ROWS):
    return spark.createDataFrame(rows, "movieId string, title string, genres string")


def test_a_record_for_each_row(spark):
    found = {tuple(r)[:3] + (tuple(r.genres),) for r in catalog.clean_movies(raw(spark)).collect()}
    assert found == {(301, "Lantern Street", None, ("Noir", "noir", "Noir")),
                     (-5, "The Third Tide (1931)", 1962, ("(no genres listed)", "Sea")), (88, "Glass", 42, ("",))}


def test_vocabulary_keeps_spellings_apart_and_leaves_out_the_placeholder(spark):
    assert dict(catalog.unique_genres(raw(spark)).collect()) == {"": 1, "Noir": 2, "Sea": 3, "noir": 4}


def test_clean_movies_odd_rows(spark):
    rows = [(" 7 ", None, None), ("+7", "B (2001)", "Drama|drama| Drama"),
            ("007", "", "a||"), ("7", "C (2001)", "Drama|drama| Drama")]
    got = catalog.clean_movies(raw(spark, rows)).collect()
    assert len(got) == 4 and {r["movieId"] for r in got} == {7}
    by_title = {r["title"]: r for r in got}
    assert by_title[""]["genres"] in ([""], ["a", "", ""])
    assert by_title["B"]["genres"] == ["Drama", "drama", " Drama"]


def test_vocabulary_is_exact_and_sorted(spark):
    rows = [("1", "x", "Drama|drama|Drama |"), ("2", "y", "(no genres listed)|Émigré"),
            ("3", "z", None)]
    got = catalog.unique_genres(raw(spark, rows)).orderBy("position").collect()
    assert [r["genre"] for r in got] == ["", "Drama", "Drama ", "drama", "Émigré"]


def test_genre_counts_law(spark):
    rows = ROWS + [("301", "Lantern Street", "Noir|Sea")]
    movies = catalog.clean_movies(raw(spark, rows))
    counts = {r["genre"]: r["num_movies"] for r in catalog.genre_counts(movies).collect()}
    assert counts == {"Noir": 3, "noir": 1, "Sea": 2, "(no genres listed)": 1, "": 1}
    assert sum(counts.values()) == catalog.explode_genres(movies).count()


def test_explode_positions(spark):
    movies = catalog.clean_movies(raw(spark, [("1", "A", "x|y|x")]))
    got = [(r["genre"], r["pos"]) for r in catalog.explode_genres(movies).orderBy("pos").collect()]
    assert got == [("x", 0), ("y", 1), ("x", 2)]


def test_distribution_ties_go_to_earlier_genre(spark):
    rows = [(str(i), "t", g) for i, g in enumerate(
        ["B|A", "C|D", "E|F", "G|H", "I|J", "K|L", "M|N", "O|P"])]
    movies = catalog.clean_movies(raw(spark, rows))
    got = catalog.genre_distribution(movies).orderBy("rank").collect()
    assert [r["genre"] for r in got] == list("ABCDEFGHIJ")
    assert [r["rank"] for r in got] == list(range(1, 11))


def test_approx_top_genres_matches_exact_on_small_vocabulary(spark):
    rows = [(str(i), "t", "|".join(["G%d" % (i % k) for k in (3, 7, 11, 13)]))
            for i in range(500)]
    movies = catalog.clean_movies(raw(spark, rows))
    exact = {r["genre"]: r["num_movies"] for r in catalog.genre_distribution(movies).collect()}
    approx = {r["genre"]: r["num_movies"] for r in catalog.approx_top_genres(movies).collect()}
    assert approx == exact


def test_split_title_year_keeps_raw(spark):
    rows = [("1", None, "x"), ("2", "A (1995) ", "x")]
    got = {r["raw_title"]: (r["title"], r["year"]) for r in
           catalog.split_title_year(raw(spark, rows)).collect()}
    assert got == {None: ("", None), "A (1995) ": ("A (1995)", None)}


def test_invalid_ids_are_found(spark):
    rows = [("1", "a", "x"), ("7.0", "b", "x"), ("abc", "c", "x")]
    bad = sorted(r[0] for r in catalog.invalid_movie_ids(raw(spark, rows)).collect())
    assert bad == ["7.0", "abc"]
    assert catalog.clean_movies(raw(spark, rows)).where(F.col("title") == "a").count() == 1


def test_approx_top_genres_within_tolerance_when_sketch_overflows(spark):
    # Ten heavy made-up genres with 5,000 to 14,000 entries each, plus 120,000
    # single-entry junk tokens, more than the sketch keeps counters for.
    heavy = spark.range(95000).select(
        F.array(F.concat(F.lit("G"), (F.floor(F.sqrt(F.col("id") * 2 + 0.25) - 0.5) % 10)
                         .cast("string"))).alias("genres"))
    junk = spark.range(120000).select(
        F.array(F.concat(F.lit("junk"), F.col("id").cast("string"))).alias("genres"))
    movies = heavy.unionByName(junk)
    exact = {r["genre"]: r["num_movies"] for r in catalog.genre_counts(movies).collect()}
    tenth = sorted(exact.values(), reverse=True)[9]
    approx = {r["genre"]: r["num_movies"] for r in
              catalog.approx_top_genres(movies, max_items_tracked=16384).collect()}
    assert len(approx) <= 10
    for genre, n in approx.items():
        assert abs(n - exact[genre]) <= 0.01 * exact[genre]
    assert {g for g, n in exact.items() if n > 1.02 * tenth} <= set(approx)
    assert not {g for g in approx if exact[g] < 0.98 * tenth}


def test_large_vocabulary_takes_the_range_numbering(spark):
    tokens = [f"g{i:05d}" for i in range(1500)] + ["(no genres listed)", "Zeta", "alpha"]
    rows = [(str(i), "t", "|".join(tokens[i::7])) for i in range(7)]
    got = catalog.unique_genres(raw(spark, rows)).orderBy("position").collect()
    expected = sorted(t for t in tokens if t != "(no genres listed)")
    assert [r["genre"] for r in got] == expected
    assert [r["position"] for r in got] == list(range(1, len(expected) + 1))


def test_a_bad_id_fails_every_genre_count(spark):
    movies = catalog.clean_movies(raw(spark, ROWS + [("abc", "Bad id", "Drama")]))
    for count in (catalog.genre_counts, catalog.genre_distribution, catalog.approx_top_genres):
        with pytest.raises(Exception, match="not integer text"):
            count(movies).collect()


def test_sketch_counts_stay_exact_beside_a_long_tail(spark):
    # Made up: three common genres among many tokens that occur once.
    common = spark.range(600).selectExpr("id movieId", "array(concat('g', id % 3)) genres")
    rare = spark.range(1000, 41000).selectExpr("id movieId", "array(concat('rare', id)) genres")
    top = catalog.approx_top_genres(common.union(rare), k=3, max_items_tracked=1024).collect()
    assert {(r["genre"], r["num_movies"]) for r in top} == {("g0", 200), ("g1", 200), ("g2", 200)}
