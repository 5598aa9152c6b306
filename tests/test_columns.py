"""Column functions on hand-made edge cases."""

import pytest

from marquee.functions import (
    cast_movie_id,
    extract_year,
    format_genre_list,
    parse_genre_list,
    parse_top_n,
    round_rating,
    split_genres,
    strip_title,
    try_movie_id,
)

TITLES = [
    ("A (1995)", "A", 1995),
    ("A(1995)", "A", 1995),
    ("A", "A", None),
    ("A (1995) ", "A (1995)", None),
    ("(1995)", "", 1995),
    ("A (1984) (2001)", "A (1984)", 2001),
    ("A (2006–2007)", "A (2006–2007)", None),
    ("A (0042)", "A", 42),
    ("\tA (1995)", "A", 1995),
    ("A (1995)\n", "A", 1995),
    ("A (1995)\r", "A (1995)", None),
    ("A (1995)\n\n", "A (1995)", None),
    ("　A (1995)", "A", 1995),
    ("\x1cA\x1f", "A", None),
    ("A (199)", "A (199)", None),
    ("A (١٩٩٥)", "A (١٩٩٥)", None),
    ("", "", None),
    ("Café Ñandú (2001) [3D]", "Café Ñandú (2001) [3D]", None),
]


def test_title_and_year(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in TITLES], "t string")
    got = {r["t"]: (r["title"], r["year"]) for r in
           df.select("t", strip_title("t").alias("title"), extract_year("t").alias("year"))
           .collect()}
    for raw, title, year in TITLES:
        assert got[raw] == (title, year), raw


def test_movie_id_parsing(spark):
    good = [(" 7 ", 7), ("+7", 7), ("007", 7), ("-3", -3), ("\t12\n", 12)]
    bad = ["7.0", "", "abc", "1_0", "9" * 30, None]
    df = spark.createDataFrame([(v,) for v, _ in good] + [(v,) for v in bad], "v string")
    got = {r["v"]: r["id"] for r in df.select("v", try_movie_id("v").alias("id")).collect()}
    for text, value in good:
        assert got[text] == value
    for text in bad:
        assert got[text] is None
    ok = spark.createDataFrame([(v,) for v, _ in good], "v string")
    assert sorted(r[0] for r in ok.select(cast_movie_id("v")).collect()) == [-3, 7, 7, 7, 12]
    with pytest.raises(Exception, match="not integer text"):
        spark.createDataFrame([("7.0",)], "v string").select(cast_movie_id("v")).collect()


def test_split_genres_keeps_everything(spark):
    rows = [("Adventure|Animation|Children",), ("",), (None,), ("a||b|",),
            ("Drama|drama| Drama",), ("(no genres listed)",)]
    got = [r[0] for r in spark.createDataFrame(rows, "g string")
           .select(split_genres("g")).collect()]
    assert got == [["Adventure", "Animation", "Children"], [""], [""], ["a", "", "b", ""],
                   ["Drama", "drama", " Drama"], ["(no genres listed)"]]


def test_rounding_is_half_even_on_scaled_double(spark):
    cases = [(3.125, 3.12), (4.025, 4.03), (4.005, 4.0), (4.0, 4.0), (2.675, 2.68), (1.005, 1.0)]
    df = spark.createDataFrame([(x,) for x, _ in cases], "x double")
    got = [r[0] for r in df.select(round_rating("x")).collect()]
    assert got == [y for _, y in cases]


def test_top_n_parsing(spark):
    cases = [(None, 10), ("5", 5), (" 3", 3), ("+4", 4), ("0", 0), ("-2", -2),
             ("1000", 1000), ("7.5", None), ("abc", None), ("", None),
             ("99999999999999999999999", 2**63 - 1)]
    df = spark.createDataFrame([(v,) for v, _ in cases], "v string")
    got = [r[0] for r in df.select(parse_top_n("v", 10)).collect()]
    assert got == [n for _, n in cases]


def test_genre_list_text_round_trip(spark):
    lists = [["A", "B"], [""], ["Children's"], ['Say "hi"'], ["back\\slash"], ["tab\there"],
             ["Comédie", "ドラマ"], [], ["A", "A"]]
    df = spark.createDataFrame([(x,) for x in lists], "g array<string>")
    out = df.select("g", format_genre_list("g").alias("text")) \
        .select("g", "text", parse_genre_list("text").alias("back")).collect()
    assert out[0]["text"] == "['A', 'B']"
    assert out[1]["text"] == "['']"
    for row in out:
        assert row["back"] == row["g"], row["text"]


def test_coerce_year(spark):
    from marquee.functions import coerce_year

    df = spark.createDataFrame([("1995.0",), ("1995",), ("abc",), (None,), ("",)], "y string")
    assert [r[0] for r in df.select(coerce_year("y")).collect()] == [1995, 1995, None, None, None]
    with pytest.raises(Exception, match="not whole"):
        spark.createDataFrame([("1995.5",)], "y string").select(coerce_year("y")).collect()
