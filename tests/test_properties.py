"""Property checks of the text rules against plain-Python statements of them."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from marquee.functions import extract_year, parse_top_n, split_genres, strip_title, try_movie_id

# Characters that exercise the title rules: digits, parentheses, ASCII and
# Unicode whitespace, line terminators, and a non-ASCII digit.
TITLE_ALPHABET = "A (0)19\n\r\t \x1c\x1f　  ١"
YEAR = re.compile(r"\(([0-9]{4})\)$")
SUFFIX = re.compile(r"\s*\([0-9]{4}\)$")


def python_title_year(text):
    match = YEAR.search(text)
    return SUFFIX.sub("", text, count=1).strip(), int(match.group(1)) if match else None


def python_id(text):
    if text is None or not re.fullmatch(r"\s*[+-]?[0-9]+\s*", text):
        return None
    value = int(text)
    return value if -(2**63) <= value < 2**63 else None


titles = st.lists(st.one_of(st.sampled_from(["(1995)", " (2001)", "(0042)", "(19", "95)"]),
                            st.text(alphabet=TITLE_ALPHABET, max_size=4)),
                  max_size=6).map("".join)


@settings(max_examples=25, deadline=None)
@given(st.lists(titles, min_size=1, max_size=40))
def test_title_and_year_follow_the_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [(r[0], r[1]) for r in df.select(strip_title("t"), extract_year("t")).collect()]
    assert got == [python_title_year(v) for v in values]


ids = st.one_of(st.from_regex(r"\A[ \t]?[+-]?[0-9]{1,20}[ \n]?\Z"),
                st.text(alphabet="0123456789+-. _a\t", max_size=6))


@settings(max_examples=25, deadline=None)
@given(st.lists(ids, min_size=1, max_size=40))
def test_ids_follow_the_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(try_movie_id("v")).collect()]
    assert got == [python_id(v) for v in values]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(st.none(), ids), min_size=1, max_size=40))
def test_top_n_follows_the_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(parse_top_n("v", 10)).collect()]
    expected = []
    for v in values:
        if v is None:
            expected.append(10)
        elif re.fullmatch(r"\s*[+-]?[0-9]+\s*", v):
            expected.append(max(min(int(v), 2**63 - 1), -(2**63)))
        else:
            expected.append(None)
    assert got == expected


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet="ab|  D", max_size=8)),
                min_size=1, max_size=30))
def test_split_follows_str_split(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "g string")
    got = [r[0] for r in df.select(split_genres("g")).collect()]
    assert got == [(v or "").split("|") for v in values]


token_lists = st.lists(st.text(alphabet=st.characters(codec="utf-8", exclude_categories=("Cs",)),
                               max_size=6), max_size=4)


@settings(max_examples=20, deadline=None)
@given(st.lists(token_lists, min_size=1, max_size=20))
def test_genre_list_text_round_trips(spark, lists):
    from marquee.functions import format_genre_list, parse_genre_list

    df = spark.createDataFrame([(x,) for x in lists], "g array<string>")
    got = [r[0] for r in df.select(parse_genre_list(format_genre_list("g"))).collect()]
    assert got == lists


titles_text = st.text(alphabet=st.sampled_from(list('ab ,"\'\n\r\t\\é') + ["ド", " "]),
                      max_size=8)


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 10**12), titles_text,
                          st.one_of(st.none(), st.integers(0, 9999))),
                min_size=1, max_size=15))
def test_id_title_year_csv_round_trips(spark, tmp_path_factory, rows):
    from marquee.sources import files

    path = str(tmp_path_factory.mktemp("csv") / "export.csv")
    df = spark.createDataFrame(rows, "movieId long, title string, year int")
    files.write_csv(df, path, ["movieId", "title", "year"])
    back = sorted(tuple(r) for r in files.scan_id_title_year_csv(spark, path).collect())
    assert back == sorted(rows)
