"""Column functions: each takes and returns a Spark Column, JVM-side."""

from marquee.functions.columns import (
    WHITESPACE_RANGES,
    cast_movie_id,
    coerce_year,
    extract_year,
    format_genre_list,
    is_integer_text,
    lower_genre,
    nan_to_null,
    parse_genre_list,
    parse_top_n,
    round_rating,
    single_spaces,
    split_genres,
    strip_title,
    trim_whitespace,
    try_movie_id,
)

__all__ = [
    "WHITESPACE_RANGES",
    "cast_movie_id",
    "coerce_year",
    "extract_year",
    "format_genre_list",
    "is_integer_text",
    "lower_genre",
    "nan_to_null",
    "parse_genre_list",
    "parse_top_n",
    "round_rating",
    "single_spaces",
    "split_genres",
    "strip_title",
    "trim_whitespace",
    "try_movie_id",
]
