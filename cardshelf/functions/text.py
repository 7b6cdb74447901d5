"""Column expressions for strings and string arrays."""

from pyspark.sql import Column
from pyspark.sql import functions as F

LIST_SEPARATOR = "|"

_WORD = r"[\p{L}\p{Nd}]+"


def is_nonempty(column: str) -> Column:
    """Return whether a string column is neither null nor empty. The result is never null."""
    return F.col(column).isNotNull() & (F.col(column) != "")


def null_to_empty(text: Column | str) -> Column:
    """Replace null with the empty string."""
    return F.coalesce(text, F.lit(""))


def words(text: Column | str) -> Column:
    """Tokenize text into lowercase runs of letters and decimal digits, preserving order and duplicates."""
    return F.regexp_extract_all(F.lower(text), F.lit(_WORD), 0)


def join_sorted_distinct(
    values: Column | str, separator: str = LIST_SEPARATOR
) -> Column:
    """Sort and join an array's distinct non-null elements. A null array yields an empty string."""
    return null_to_empty(
        F.array_join(F.sort_array(F.array_distinct(values)), separator)
    )


def prefix_with_label(label: str, values: Column | str) -> Column:
    """Format each non-null element as ``label:element``. A null array yields an empty array."""
    prefixed = F.transform(
        F.array_compact(values), lambda value: F.concat(F.lit(f"{label}:"), value)
    )
    return F.coalesce(prefixed, F.array().cast("array<string>"))


def common_prefix_length(left: Column, right: Column) -> Column:
    """Return the length of two strings' common prefix in code points, or 0 if either is null."""
    min_length = F.least(
        F.char_length(null_to_empty(left)), F.char_length(null_to_empty(right))
    )
    matching_lengths = F.filter(
        F.sequence(F.lit(0), min_length), lambda n: F.left(left, n) == F.left(right, n)
    )
    return F.coalesce(F.array_max(matching_lengths), F.lit(0))
