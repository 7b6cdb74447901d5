"""Search term classification and parsing.

A term that parses as a number in JavaScript searches catalog numbers by its integer part. Any other
term searches names, and an empty term matches nothing.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

EMPTY = "empty"
ID = "id"
NAME = "name"

# JavaScript's numeric literals. A whitespace-only string also parses as a number. Unlike Unicode,
# JavaScript treats U+FEFF as whitespace, but not U+0085.
_SPACE = r"[\t-\r\p{Z}\uFEFF]*+"
_DECIMAL = r"[+-]?(?:Infinity|(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?)"
_OTHER_BASES = r"0[xX][0-9a-fA-F]++|0[oO][0-7]++|0[bB][01]++"
_NUMBER = rf"\A{_SPACE}(?:{_DECIMAL}|{_OTHER_BASES})?{_SPACE}\z"

_HEX_DIGITS = rf"\A{_SPACE}0[xX]([0-9a-fA-F]+)"
_INTEGER_DIGITS = rf"\A{_SPACE}[+-]?0*([0-9]+)"

# Spark's conv is limited to 64 bits. Apache Commons Lang, bundled with Spark, supports arbitrary precision.
_HEX_DIGITS_IN_BIGINT = 15
_PARSE_BIG_INTEGER = ("org.apache.commons.lang3.math.NumberUtils", "createBigInteger")


def search_mode(term: Column) -> Column:
    """Classify a search term as ``empty``, ``id`` or ``name``."""
    return (
        F.when(term.isNull() | (term == ""), EMPTY)
        .when(term.rlike(_NUMBER), ID)
        .otherwise(NAME)
    )


def id_prefix(term: Column) -> Column:
    """Return the integer part of a numeric term as a decimal string, or ``NaN`` if it has no leading digits.

    For a column of terms, use :func:`short_id_prefix` and :func:`long_hex_prefix` on separate rows.
    """
    return F.when(is_long_hex(term), long_hex_prefix(term)).otherwise(
        short_id_prefix(term)
    )


def is_long_hex(term: Column) -> Column:
    """Return whether a term is a hexadecimal number that may overflow 64 bits; never null."""
    return term.rlike(
        rf"\A{_SPACE}0[xX][0-9a-fA-F]{{{_HEX_DIGITS_IN_BIGINT + 1},}}+{_SPACE}\z"
    ).eqNullSafe(True)


def short_id_prefix(term: Column) -> Column:
    """Return the :func:`id_prefix` of any numeric term except a long hexadecimal one."""
    hex_digits = F.regexp_extract(term, _HEX_DIGITS, 1)
    digits = F.regexp_extract(term, _INTEGER_DIGITS, 1)
    return (
        F.when(
            F.length(hex_digits).between(1, _HEX_DIGITS_IN_BIGINT),
            F.conv(hex_digits, 16, 10),
        )
        .when(digits == "", "NaN")
        .when(
            term.rlike(rf"\A{_SPACE}-") & (digits != "0"), F.concat(F.lit("-"), digits)
        )
        .otherwise(digits)
    )


def long_hex_prefix(term: Column) -> Column:
    """Convert a hexadecimal number of any length to an exact decimal string. This call blocks predicate pushdown."""
    return F.reflect(
        *map(F.lit, _PARSE_BIG_INTEGER),
        F.concat(F.lit("0x"), F.regexp_extract(term, _HEX_DIGITS, 1)),
    )
