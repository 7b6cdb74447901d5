"""Parse API responses into card and translation records.

A raw record is a JSON object stored as a compact string in the ``record`` column. It preserves every key
that the API sent, declared or not, including nested values. Strings and integers are preserved exactly. A
number with a fraction or an exponent becomes the nearest double, or the string "Infinity" on overflow.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardshelf.functions.json_text import (
    is_json_object,
    json_field,
    set_json_key,
    drop_json_key,
)
from cardshelf.functions.text import is_nonempty
from cardshelf.operators.joins import numbers_fit_broadcast
from cardshelf.schemas import CARDS, NESTED_TRANSLATIONS, to_api_key

VALID_PAGE_STATES = ("ok", "empty")

# The minimal schema needed to count a card's translations; the parser skips all other fields.
_MINIMAL_CARD_SCHEMA = f"struct<{NESTED_TRANSLATIONS}:array<struct<>>>"


def filter_latest_requests(df: DataFrame, responses: DataFrame) -> DataFrame:
    """Keep the rows whose ``request_id`` is the latest for its run date and page.

    The latest requests are computed from the ids alone. If those can be broadcast, ``df`` is not shuffled.
    """
    latest = responses.groupBy("run_date", "page").agg(
        F.max("request_id").alias("request_id")
    )
    strategy = "broadcast" if numbers_fit_broadcast(responses) else "merge"
    return df.join(latest.select("request_id").hint(strategy), "request_id")


def parse_records(record_type: str = "string", key: str = CARDS) -> Column:
    """Parse the records under ``key`` from a ``body`` that is known to be valid."""
    return F.from_json("body", f"`{key}` array<{record_type}>")[key]


def page_records(record_type: str = "string", key: str = CARDS) -> Column:
    """Return the records in ``body``, or null unless it is one complete JSON object with an array under ``key``."""
    return json_field(F.col("body"), key, f"array<{record_type}>")


def has_records(key: str = CARDS) -> Column:
    """Return true where ``body`` is one complete JSON object with an array under ``key``."""
    return page_records("struct<>", key).isNotNull()


def classify_pages(pages: DataFrame) -> DataFrame:
    """Add ``page_state`` and the ``card_records`` and ``translation_records`` counts for each page."""
    parsed_cards = F.col("_outline")
    state = (
        F.when(F.size(parsed_cards) > 0, "ok")
        .when(parsed_cards.isNotNull(), "empty")
        .when(~is_nonempty("body"), "no_body")
        .when(is_json_object(F.col("body")), "no_cards")
        .otherwise("not_object")
    )
    translations = F.flatten(F.array_compact(parsed_cards[NESTED_TRANSLATIONS]))
    return pages.withColumn("_outline", page_records(_MINIMAL_CARD_SCHEMA)).select(
        *pages.columns,
        state.alias("page_state"),
        F.coalesce(F.array_size(parsed_cards), F.lit(0))
        .cast("bigint")
        .alias("card_records"),
        F.coalesce(F.array_size(translations), F.lit(0))
        .cast("bigint")
        .alias("translation_records"),
    )


def is_valid_page() -> Column:
    """Return true where a classified page has an array of cards, even an empty one."""
    return F.col("page_state").isin(*VALID_PAGE_STATES)


def extract_records(pages: DataFrame, key: str = CARDS) -> DataFrame:
    """Explode each ``body`` into one raw ``record`` per array element. A body without the array fails the job.

    Pages already processed by :func:`classify_pages` are not validated again.
    """
    is_classified = key == CARDS and "page_state" in pages.columns
    records = (
        F.when(is_valid_page(), parse_records(key=key))
        if is_classified
        else page_records(key=key)
    )
    error = F.raise_error(
        F.concat(
            F.lit("Page "), F.col("page").cast("string"), F.lit(f" has no {key} array")
        )
    )
    return pages.withColumn("record", F.explode(F.coalesce(records, error))).drop(
        "body"
    )


def drop_nested(records: DataFrame, field: str = NESTED_TRANSLATIONS) -> DataFrame:
    """Remove ``field`` from every raw record that has it."""
    return records.withColumn("record", drop_json_key(F.col("record"), field))


def explode_children(
    records: DataFrame,
    field: str = NESTED_TRANSLATIONS,
    key: str = "id",
    foreign_key: str = "cardid",
) -> DataFrame:
    """Explode each raw record into its nested records, adding the parent's key to each as ``foreign_key``."""
    parent = F.from_json("record", f"`{key}` string, `{field}` array<string>")
    # Expanding the parent with inline() keeps Spark from parsing the JSON again to check for children.
    return (
        records.select(
            *records.drop("record").columns,
            F.inline(F.array(parent)).alias("_parent", "_children"),
        )
        .withColumn("record", F.explode("_children"))
        .withColumn(
            "record", set_json_key(F.col("record"), foreign_key, F.col("_parent"))
        )
        .drop("_parent", "_children")
    )


def json_encode(df: DataFrame) -> DataFrame:
    """Serialize each row as a JSON ``line``, using its raw ``record`` if present and all columns otherwise."""
    if "record" in df.columns:
        return df.withColumnRenamed("record", "line")
    return df.select(
        F.to_json(
            F.struct(*(F.col(name).alias(to_api_key(name)) for name in df.columns))
        ).alias("line")
    )


def union_pages(*batches: DataFrame) -> DataFrame:
    """Union batches by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda acc, batch: acc.unionByName(batch, allowMissingColumns=True), batches
    )
