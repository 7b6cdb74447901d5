"""Strict validation and small transformations of JSON strings."""

import re
import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

_STANDARD_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# End marker key, randomized to avoid collisions with keys in the input.
_END_KEY = f"end_{uuid.uuid4().hex}"
_LEADING_STRING = r'\A"(?:[^"\\]++|\\.)*+"'
# Maps prefixes of Spark's variant type names to JSON types. Any other prefix is a number.
_JSON_TYPES = {
    "ST": "string",
    "AR": "array",
    "OB": "object",
    "BO": "boolean",
    "VO": "null",
}


def is_json_object(text: Column) -> Column:
    """Return whether the text is exactly one complete JSON object; never null."""
    return _ends_with_marker(_parse_with_marker(text))


def json_field(text: Column, key: str, data_type: str) -> Column:
    """Extract a typed top-level field in one parse; null unless the text is exactly one complete JSON object."""
    parsed = F.array(_parse_with_marker(text, f"`{key}`:{data_type}"))
    return F.transform(
        parsed,
        lambda objects: F.when(_ends_with_marker(objects), F.get(objects, 0)[key]),
    )[0]


def remove_line_breaks(line: Column | str) -> Column:
    """Replace line breaks with spaces. This is safe for valid JSON, where they can only be whitespace."""
    return F.regexp_replace(line, r"[\r\n]", " ")


def strip_trailing_comma(line: Column | str) -> Column:
    """Strip the trailing comma that older landed files have after every record, leaving standard JSON."""
    return F.regexp_replace(line, r",[ \t\r\n]*\z", "")


def is_blank(line: Column | str) -> Column:
    """Return whether a line is empty or contains only spaces."""
    return F.trim(line) == ""


def is_record_line(line: Column | str) -> Column:
    """Return whether a line is one JSON object, optionally followed by a comma."""
    return is_json_object(strip_trailing_comma(line))


def json_value(record: Column | str, key: str) -> Column:
    """Extract a top-level value as text. Strings are decoded and other values are returned as JSON."""
    return F.from_json(record, f"`{key}` string")[key]


def drop_json_key(record: Column, key: str) -> Column:
    """Remove a top-level key from a JSON object. The object must be compact, as Spark's parser emits it.

    The key is removed by string slicing and nothing else is decoded. A round trip through ``variant`` would
    round long numbers and, on a JVM whose default charset is not UTF-8, corrupt non-ASCII text.
    """
    key_token, comma = f'"{key}":', F.lit(",")

    def is_top_level(prefix: Column) -> Column:
        return F.json_object_keys(
            F.concat(F.rtrim(prefix, comma), F.lit("}"))
        ).isNotNull()

    def drop_entry_after(prefix: Column) -> Column:
        start = F.length(prefix) + len(key_token) + 1
        quoted = F.regexp_substr(F.substr(record, start), F.lit(_LEADING_STRING))
        value = F.when(F.substr(record, start, F.lit(1)) == '"', quoted).otherwise(
            json_value(record, key)
        )
        suffix = F.substr(record, start + F.length(F.coalesce(value, F.lit("null"))))
        without_first_entry = F.concat(prefix, F.ltrim(suffix, comma))
        return F.when(prefix == "{", without_first_entry).otherwise(
            F.concat(F.rtrim(prefix, comma), suffix)
        )

    # Nested objects may contain the same key, so check every occurrence.
    occurrences = F.sequence(
        F.lit(1), F.regexp_count(record, F.lit(re.escape(key_token)))
    )
    prefixes = F.transform(
        occurrences,
        lambda n: F.call_function("substring_index", record, F.lit(key_token), n),
    )
    without_key = F.get(
        F.transform(F.filter(prefixes, is_top_level), drop_entry_after), 0
    )
    return F.coalesce(F.when(record.contains(key_token), without_key), record)


def set_json_key(record: Column, key: str, value: Column) -> Column:
    """Set a top-level key of a compact JSON object to a string or null."""
    without_key = drop_json_key(record, key)
    suffix = F.when(without_key == "{}", "}").otherwise(
        F.overlay(without_key, F.lit(","), 1)
    )
    return F.concat(
        F.rtrim(F.to_json(F.create_map(F.lit(key), value)), F.lit("}")), suffix
    )


def json_type(value: Column | str) -> Column:
    """Return the JSON type of a variant: string, number, boolean, array, object or null."""
    type_map = F.create_map(
        *(F.lit(part) for entry in _JSON_TYPES.items() for part in entry)
    )
    spark_type = F.coalesce(F.schema_of_variant(value), F.lit("VOID"))
    return F.coalesce(
        F.try_element_at(type_map, F.substring(spark_type, 1, 2)), F.lit("number")
    )


def _parse_with_marker(text: Column, *fields: str) -> Column:
    """Parse the text with an end marker appended, because Spark's parsers ignore anything after the first value."""
    wrapped = F.concat(F.lit("["), text, F.lit(f',{{"{_END_KEY}":true}}]'))
    return F.from_json(
        wrapped,
        f"array<struct<{','.join([f'{_END_KEY}:boolean', *fields])}>>",
        _STANDARD_JSON,
    )


def _ends_with_marker(objects: Column) -> Column:
    """Return whether the parsed array is exactly one object followed by the end marker."""
    expected = F.array(F.lit(None).cast("boolean"), F.lit(True))
    actual = F.transform(
        objects,
        lambda parsed: F.when(parsed.isNull(), False).otherwise(parsed[_END_KEY]),
    )
    return actual.eqNullSafe(expected)
