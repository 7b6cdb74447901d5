"""Queries that replay full stored tables through the streaming jobs in batches, restarting between batches."""

from pyspark.sql import DataFrame, SparkSession

from cardshelf.sources.tables import read_table
from cardshelf.streaming.catalog import ImageUpsert, LocalizedCatalog, PageIngest
from cardshelf.streaming.inbox import replay
from cardshelf.streaming.searches import SearchMisses, SearchTraffic, SearchVisits
from cardshelf.workspace import scratch_folder


def stream_page_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the translations from the latest response for each page."""
    return replay(PageIngest(spark, scratch_folder(spark, "page-ingest")), data_dir)


def stream_localized_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the German catalog rows for all snapshots, each emitted once both its card and translation arrive."""
    return replay(LocalizedCatalog(spark, scratch_folder(spark, "catalog")), data_dir)


def stream_image_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest image for each card and language."""
    return replay(ImageUpsert(spark, scratch_folder(spark, "images")), data_dir)


def stream_search_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count keystrokes per search mode in one-hour windows that slide every 15 minutes."""
    return replay(SearchTraffic(spark, scratch_folder(spark, "traffic")), data_dir)


def stream_search_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each session's keystrokes into visits to the search page."""
    return replay(SearchVisits(spark, scratch_folder(spark, "visits")), data_dir)


def stream_search_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the search prefixes that returned no results at least three times in a day."""
    serving_cards = read_table(spark, data_dir, "serving_cards")
    return replay(
        SearchMisses(spark, scratch_folder(spark, "misses"), serving_cards), data_dir
    )
