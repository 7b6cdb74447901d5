"""Column expressions for card and translation rows."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardshelf.functions.text import (
    LIST_SEPARATOR,
    is_nonempty,
    prefix_with_label,
    null_to_empty,
)
from cardshelf.schemas import CARD_COLUMNS, CARD_FIELDS


def has_image_in(language: str) -> Column:
    """Return whether a translation matches ``language`` exactly and has an image; never null."""
    return F.col("language").eqNullSafe(language) & is_nonempty("imageurl")


def serialize_for_comparison(columns: Sequence[str]) -> Column:
    """Serialize card columns to JSON strings that are equal if and only if the values are equal.

    Null, the empty string and the empty array are all distinct, and array order is significant.
    """
    # Adding zero normalizes a cost of -0.0 to 0.0: the two are equal but serialize differently.
    return F.to_json(
        F.struct(
            *(
                (F.col(name) + 0.0).alias(name) if name == "cmc" else name
                for name in columns
            )
        )
    )


def fingerprint(columns: Sequence[str] = CARD_COLUMNS) -> Column:
    """Hash a card's columns with SHA-256, so comparing versions shuffles 32 bytes instead of long strings."""
    return F.unhex(F.sha2(serialize_for_comparison(columns), 256))


def traits() -> Column:
    """Combine a card's colors, types and subtypes into one array, such as ``["color:A", "type:Unit"]``."""
    return F.concat(
        prefix_with_label("color", "colors"),
        prefix_with_label("type", "types"),
        prefix_with_label("subtype", "subtypes"),
    )


def legal_formats() -> Column:
    """Return the play formats in which a card is legal, each as ``legal:format``."""
    return prefix_with_label(
        "legal",
        F.filter("legalities", lambda entry: entry["legality"] == "Legal")["format"],
    )


def serialize_list_columns() -> dict[str, Column]:
    """Map each array column of a card to an expression that joins it into a string, for flat exports."""
    arrays = {
        key.lower(): F.col(key.lower())
        for key, data_type in CARD_FIELDS.items()
        if data_type == "array<string>"
    }
    arrays["legalities"] = F.transform(
        F.array_compact("legalities"),
        lambda entry: F.concat_ws(
            ":", null_to_empty(entry["format"]), null_to_empty(entry["legality"])
        ),
    )
    return {
        name: F.array_join(values, LIST_SEPARATOR) for name, values in arrays.items()
    }
