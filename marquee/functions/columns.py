"""Scalar column functions of the catalog and rating tables.

All of them are compositions of built-in Spark expressions, so they stay
inside whole-stage code generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that count as whitespace when titles, ids and request arguments
# are trimmed: the Unicode White_Space set plus the four information
# separators U+001C..U+001F, i.e. exactly the characters for which Python's
# str.isspace() is true.  Ranges are inclusive (first, last) code points.
WHITESPACE_RANGES = (
    (0x09, 0x0D),
    (0x1C, 0x1F),
    (0x20, 0x20),
    (0x85, 0x85),
    (0xA0, 0xA0),
    (0x1680, 0x1680),
    (0x2000, 0x200A),
    (0x2028, 0x2029),
    (0x202F, 0x202F),
    (0x205F, 0x205F),
    (0x3000, 0x3000),
)


def _java_class(ranges) -> str:
    parts = []
    for lo, hi in ranges:
        part = f"\\x{{{lo:X}}}"
        if hi != lo:
            part += f"-\\x{{{hi:X}}}"
        parts.append(part)
    return "[" + "".join(parts) + "]"


# Java regular expressions; Spark evaluates them with java.util.regex.
_WS = _java_class(WHITESPACE_RANGES)
# (?d) makes '\n' the only line terminator, so '$' matches at the very end or
# before one final '\n', never before a final '\r'.
_YEAR_AT_END = r"(?d)\(([0-9]{4})\)$"
_YEAR_SUFFIX = r"(?d)" + _WS + r"*\([0-9]{4}\)$"
_TRIM = r"\A" + _WS + r"+|" + _WS + r"+\z"
_INTEGER_TEXT = r"\A" + _WS + r"*([+-]?[0-9]+)" + _WS + r"*\z"
# A genre token that can be written between single quotes as it is.
_PLAIN_TOKEN = r"\A[^'\\\x00-\x1F\x7F]*\z"

_LONG_MIN = -(2**63)
_LONG_MAX = 2**63 - 1


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_whitespace(c) -> Column:
    """Remove Unicode whitespace from both ends (F.trim removes only spaces)."""
    return F.regexp_replace(_col(c), _TRIM, "")


def single_spaces(c) -> Column:
    """Each run of Unicode whitespace as one space."""
    return F.regexp_replace(_col(c), _WS + "+", " ")


def extract_year(title) -> Column:
    """Four ASCII digits in the parentheses that end the untrimmed title.

    One final newline may follow; a trailing space or carriage return means
    no year.  '(0042)' gives 42.  No year gives null.
    """
    digits = F.regexp_extract(_col(title), _YEAR_AT_END, 1)
    return F.when(digits != "", digits.cast("int"))


def strip_title(title) -> Column:
    """Drop the final parenthesised year and the whitespace before it, then trim."""
    return trim_whitespace(F.regexp_replace(_col(title), _YEAR_SUFFIX, ""))


def is_integer_text(c) -> Column:
    """True when the text is an integer: optional whitespace, sign, ASCII digits."""
    return _col(c).rlike(_INTEGER_TEXT)


def _integer_digits(c) -> Column:
    return F.regexp_extract(_col(c), _INTEGER_TEXT, 1)


def try_movie_id(c) -> Column:
    """Parse id text to BIGINT, or null when it is not integer text."""
    # No match extracts '', which try_cast turns into null.
    return _integer_digits(c).try_cast("bigint")


def cast_movie_id(c) -> Column:
    """Parse id text to BIGINT; any text that is not an integer fails the job.

    Surrounding whitespace, a sign and leading zeros are accepted ('+7',
    ' 7 ', '007'); '7.0', '' or 'abc' raise an error when the row is computed.
    """
    raw = _col(c)
    value = try_movie_id(raw)
    message = F.concat(F.lit("movieId is not integer text: "),
                       F.coalesce(raw, F.lit("<null>")))
    return F.coalesce(value, F.raise_error(message).cast("bigint"))


def split_genres(genres) -> Column:
    """Split the pipe-separated genre text, keeping order, case, empties, repeats.

    Null is read as empty text, which gives [''].
    """
    return F.split(F.coalesce(_col(genres), F.lit("")), "[|]", -1)


def lower_genre(c) -> Column:
    """Full Unicode lower-casing, the comparison form of a genre."""
    return F.lower(_col(c))


def nan_to_null(c) -> Column:
    """NaN becomes null, so that it is neither averaged nor counted."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def round_rating(c) -> Column:
    """Two decimals: x * 100 as a double, rounded half to even, divided by 100."""
    return F.rint(_col(c) * 100) / 100


def coerce_year(c) -> Column:
    """Year read back from text or a float column: '1995.0' gives 1995.

    Unparseable text gives null; a fractional year is an error.
    """
    as_double = _col(c).cast("string").try_cast("double")
    whole = F.floor(as_double) == as_double
    return (F.when(as_double.isNull(), F.lit(None).cast("int"))
            .when(whole, as_double.cast("int"))
            .otherwise(F.raise_error(F.concat(F.lit("year is not whole: "),
                                              _col(c).cast("string"))).cast("int")))


def format_genre_list(c) -> Column:
    """A genre list as list text: ['A', 'B'] with tokens in single quotes.

    A token holding a quote, backslash or control character is written as a
    double-quoted JSON string instead, which parse_genre_list also reads.
    """
    def token(t: Column) -> Column:
        as_json = F.to_json(F.array(t))
        quoted = F.concat(F.lit("'"), t, F.lit("'"))
        return F.when(t.rlike(_PLAIN_TOKEN), quoted).otherwise(
            F.substring(as_json, F.lit(2), F.length(as_json) - 2))
    return F.when(_col(c).isNotNull(),
                  F.concat(F.lit("["), F.array_join(F.transform(_col(c), token), ", "),
                           F.lit("]")))


def parse_genre_list(c) -> Column:
    """Turn list text (single- or double-quoted tokens) back into an array."""
    return F.from_json(_col(c), "array<string>", {"allowSingleQuotes": "true"})


def parse_top_n(c, default: int) -> Column:
    """The top_n argument as BIGINT: null means `default`; invalid text gives null.

    Valid text is optional whitespace, an optional sign and ASCII digits.
    Values beyond the BIGINT range are clamped, which keeps their meaning
    ("all rows" or "drop all rows").
    """
    raw = _col(c)
    exact = _integer_digits(raw).try_cast("decimal(38,0)")
    huge = F.when(F.regexp_extract(raw, _INTEGER_TEXT, 1).startswith("-"),
                  F.lit(_LONG_MIN)).otherwise(F.lit(_LONG_MAX))
    clamped = F.when(exact.isNull(), huge).otherwise(
        F.least(F.greatest(exact, F.lit(_LONG_MIN).cast("decimal(38,0)")),
                F.lit(_LONG_MAX).cast("decimal(38,0)")).cast("bigint"))
    return (F.when(raw.isNull(), F.lit(default).cast("bigint"))
            .when(is_integer_text(raw), clamped))
