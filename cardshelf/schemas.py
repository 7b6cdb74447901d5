"""Explicit schemas for all records and tables. The library never uses schema inference."""

from collections.abc import Mapping

CARDS = "cards"
TRANSLATIONS = "translations"
KINDS = (CARDS, TRANSLATIONS)

# JSON keys declared by the raw tables, in the card API's casing.
CARD_FIELDS = {
    "id": "string",
    "name": "string",
    "manaCost": "string",
    "cmc": "float",
    "colors": "array<string>",
    "colorIdentity": "array<string>",
    "type": "string",
    "types": "array<string>",
    "subtypes": "array<string>",
    "rarity": "string",
    "setName": "string",
    "text": "string",
    "flavor": "string",
    "artist": "string",
    "power": "string",
    "toughness": "string",
    "layout": "string",
    "multiverseid": "string",
    "imageUrl": "string",
    "variations": "array<string>",
    "printings": "array<string>",
    "originalText": "string",
    "originalType": "string",
    "legalities": "array<struct<format:string,legality:string>>",
    "names": "array<string>",
}
TRANSLATION_FIELDS = {
    "name": "string",
    "text": "string",
    "type": "string",
    "flavor": "string",
    "imageUrl": "string",
    "language": "string",
    "multiverseid": "string",
    "cardid": "string",
}
DECLARED_FIELDS = {CARDS: CARD_FIELDS, TRANSLATIONS: TRANSLATION_FIELDS}
PARTITION_FIELDS = {
    "partition_year": "int",
    "partition_month": "int",
    "partition_day": "int",
}

# The key under which the API nests a card's translations.
NESTED_TRANSLATIONS = "foreignNames"

# The published catalog: its language, its columns, and their widths in the serving database.
SERVED_LANGUAGE = "German"
SERVING_WIDTHS = {"name": 60, "multiverseid": 10, "imageurl": 150}
SERVED_COLUMNS = tuple(SERVING_WIDTHS)
REDUCED_FIELDS = dict.fromkeys(SERVED_COLUMNS, "string")

# DataFrames use lowercase column names; only JSON keys and database columns keep the API's casing.
CARD_COLUMNS = tuple(key.lower() for key in CARD_FIELDS)
_API_SPELLING = {key.lower(): key for key in CARD_FIELDS | TRANSLATION_FIELDS}


def to_api_key(column: str) -> str:
    """Return the API's JSON key for a column name, such as ``imageUrl`` for ``imageurl``."""
    return _API_SPELLING.get(column, column)


def ddl(fields: Mapping[str, str]) -> str:
    """Format a mapping of field names to types as a Spark DDL string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in fields.items())
