"""Data quality checks on API responses and landed files, run before downstream use."""

from http import HTTPStatus

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardshelf.functions.json_text import (
    is_blank,
    is_json_object,
    is_record_line,
    json_type,
)
from cardshelf.operators.ordering import find_runs
from cardshelf.operators.records import (
    classify_pages,
    is_valid_page,
    filter_latest_requests,
    page_records,
    parse_records,
    union_pages,
)
from cardshelf.schemas import CARDS, DECLARED_FIELDS, NESTED_TRANSLATIONS, TRANSLATIONS

# A successfully fetched page closes the preceding refetch range and opens the next one.
_CLOSES, _FAILED, _OPENS = 0, 1, 2


def page_audit(responses: DataFrame) -> DataFrame:
    """Return the request count and the outcome of the latest response for each run and page.

    Response bodies are reduced to a few metrics map-side, so they are never shuffled.
    """
    outcome = F.struct(
        "http_status", "page_state", "card_records", "translation_records"
    )
    return (
        classify_pages(responses)
        .groupBy("run_date", "page")
        .agg(
            F.count("*").alias("requests"),
            F.max_by(outcome, "request_id").alias("last"),
        )
        .select("run_date", "page", "requests", "last.*")
    )


def page_refetch_ranges(responses: DataFrame) -> DataFrame:
    """Return each run's ranges of failed or missing pages, from page 1 to the highest recorded page.

    Missing pages are never enumerated, so an outlier page number adds no cost.
    """
    roles = F.when(is_valid_page(), F.array(F.lit(_CLOSES), F.lit(_OPENS))).otherwise(
        F.array(F.lit(_FAILED))
    )
    markers = page_audit(responses.filter(F.col("page") >= 1)).select(
        "run_date", "page", F.explode(roles).alias("role")
    )
    ranges = find_runs(
        markers,
        ["page", "role"],
        lambda _prev, marker: marker["role"] != _OPENS,
        groups=["run_date"],
    )
    has_open_marker = F.col("first.role") == _OPENS
    has_close_marker = F.col("last.role") == _CLOSES
    prev_valid_page = F.when(has_open_marker, F.col("first.page")).otherwise(0)
    last_page = F.col("last.page") - has_close_marker.cast("int")
    failed_pages = (
        F.col("length") - has_open_marker.cast("int") - has_close_marker.cast("int")
    )
    return ranges.filter(prev_valid_page < last_page).select(
        "run_date",
        (prev_valid_page + 1).alias("first_page"),
        last_page.alias("last_page"),
        failed_pages.alias("failed_pages"),
        (last_page - prev_valid_page - failed_pages).alias("missing_pages"),
    )


def fetch_health(responses: DataFrame) -> DataFrame:
    """Summarize each run's request failures and retry outcomes, and whether it ``reached_end``.

    A page is ``recovered`` if it succeeded after an earlier failure, and ``spoiled`` if it failed after
    an earlier success. A run requests a fixed page range, so unless an empty page follows the last
    page with cards, the catalog may extend beyond that range.
    """
    status = F.col("http_status")
    is_valid = is_valid_page()
    request_conditions = {
        "requests": F.lit(True),
        "timeouts": status.isNull(),
        "http_errors": status != HTTPStatus.OK.value,
        "unusable_bodies": (status == HTTPStatus.OK.value) & ~is_valid,
    }
    pages = (
        classify_pages(responses)
        .groupBy("run_date", "page")
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in request_conditions.items()
            ),
            (F.bool_or(is_valid) & F.bool_or(~is_valid)).alias("had_both"),
            F.max_by("page_state", "request_id").alias("page_state"),
        )
    )
    last_filled, last_empty = (
        F.max(F.when(F.col("page_state") == state, F.col("page")))
        for state in ("ok", "empty")
    )
    return pages.groupBy("run_date").agg(
        *(F.sum(name).alias(name) for name in request_conditions),
        F.count("*").alias("page_count"),
        F.count_if(~is_valid).alias("failed_pages"),
        F.count_if(is_valid & F.col("had_both")).alias("recovered_pages"),
        F.count_if(~is_valid & F.col("had_both")).alias("spoiled_pages"),
        last_filled.alias("last_filled_page"),
        F.coalesce(last_empty > last_filled, last_empty.isNotNull()).alias(
            "reached_end"
        ),
    )


def page_overlaps(responses: DataFrame) -> DataFrame:
    """Return the cards that appear on multiple pages of the same run.

    Overlaps mean the listing shifted during pagination, so other cards may have been skipped.
    """
    page_cards = responses.select(
        "request_id", "run_date", "page", F.inline(page_records("struct<id:string>"))
    )
    return (
        filter_latest_requests(page_cards.dropna(subset="id"), responses)
        .groupBy("run_date", "id")
        .agg(
            F.count_distinct("page").alias("page_count"),
            F.min("page").alias("first_page"),
            F.max("page").alias("last_page"),
            F.count("*").alias("records"),
        )
        .filter(F.col("page_count") > 1)
    )


def field_census(responses: DataFrame) -> DataFrame:
    """Count records per run, kind, key and JSON type, and flag whether the raw table schema declares the key."""
    record_type = "map<string,variant>"
    nested = parse_records(f"struct<{NESTED_TRANSLATIONS}:array<{record_type}>>")[
        NESTED_TRANSLATIONS
    ]
    by_kind = (
        F.lit(CARDS),
        parse_records(record_type),
        F.lit(TRANSLATIONS),
        F.flatten(F.array_compact(nested)),
    )
    counts_per_response = (
        responses.filter(is_json_object(F.col("body")))
        .select(
            "run_date",
            "request_id",
            F.stack(F.lit(2), *by_kind).alias("kind", "records"),
        )
        .select("run_date", "request_id", "kind", F.explode("records").alias("record"))
        .select(
            "run_date",
            "request_id",
            "kind",
            F.explode("record").alias("key_name", "value"),
        )
        .groupBy(
            "run_date",
            "request_id",
            "kind",
            "key_name",
            json_type("value").alias("json_type"),
        )
        .count()
    )
    return (
        filter_latest_requests(counts_per_response, responses)
        .groupBy("run_date", "kind", "key_name", "json_type")
        .agg(F.sum("count").alias("records"))
        .withColumn("declared", F.array_contains(_declared_keys(), F.col("key_name")))
    )


def find_invalid_lines(landed_lines: DataFrame) -> DataFrame:
    """Return the landed lines that would fail a load or silently lose data, each with its first ``fault``.

    The faults are ``blank``, ``broken``, ``no_id`` and ``key_case`` (a declared key in the wrong case).
    """
    ids = F.from_json("line_text", "id string, cardid string")
    card_id = F.when(F.col("kind") == CARDS, ids["id"]).otherwise(ids["cardid"])
    undeclared_keys = F.array_except(F.json_object_keys("line_text"), _declared_keys())
    has_case_mismatch = F.exists(
        undeclared_keys,
        lambda key: key.rlike(r"\A[A-Za-z]+\z")
        & F.array_contains(_declared_keys(lower_case=True), F.lower(key)),
    )
    fault = (
        F.when(is_blank("line_text"), "blank")
        .when(~is_record_line("line_text"), "broken")
        .when(card_id.isNull(), "no_id")
        .when(has_case_mismatch, "key_case")
    )
    return landed_lines.withColumn("fault", fault).dropna(subset="fault")


def card_sightings(
    landed_lines: DataFrame, cards: DataFrame, responses: DataFrame
) -> DataFrame:
    """Summarize when and how often each card appears in landed files, snapshots and API pages."""
    card_schema = "struct<id:string,name:string>"
    run_date = F.col("run_date").alias("day")
    line_cards = F.when(
        is_record_line("line_text"), F.array(F.from_json("line_text", card_schema))
    )
    page_cards = responses.select(
        "request_id", run_date, F.inline(page_records(card_schema))
    )
    sources = {
        "line_records": landed_lines.filter(F.col("kind") == CARDS).select(
            run_date, F.inline(line_cards)
        ),
        "snapshot_records": cards.select(
            F.col("snapshot_date").alias("day"), "id", "name"
        ),
        "page_records": filter_latest_requests(page_cards, responses),
    }
    occurrences = union_pages(
        *(df.withColumn(count_col, F.lit(True)) for count_col, df in sources.items())
    )
    return (
        occurrences.dropna(subset="id")
        .groupBy("id")
        .agg(
            F.min("day").alias("first_seen"),
            F.max("day").alias("last_seen"),
            F.count_distinct("day").alias("days_seen"),
            *(F.count(count_col).alias(count_col) for count_col in sources),
            F.count_distinct("name").alias("name_count"),
        )
    )


def _declared_keys(lower_case: bool = False) -> Column:
    """Return the declared JSON keys for a row's ``kind``."""
    keys = {
        kind: F.lit([key.lower() if lower_case else key for key in fields])
        for kind, fields in DECLARED_FIELDS.items()
    }
    return F.when(F.col("kind") == CARDS, keys[CARDS]).otherwise(keys[TRANSLATIONS])
