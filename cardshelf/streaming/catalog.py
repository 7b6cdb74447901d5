"""Streaming jobs that incrementally update catalog tables from API responses, cards and translations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardshelf.operators.catalog import (
    CARD_SNAPSHOT_KEY,
    filter_nonempty,
    filter_translations_with_images,
)
from cardshelf.operators.joins import skew_join
from cardshelf.operators.records import filter_latest_requests, page_records
from cardshelf.operators.snapshots import dated
from cardshelf.schemas import (
    CARDS,
    NESTED_TRANSLATIONS,
    PARTITION_FIELDS,
    SERVED_LANGUAGE,
    TRANSLATIONS,
)
from cardshelf.sources.files import BODY_OPTIONS
from cardshelf.sources.merge_table import MergeTable
from cardshelf.sources.storage import Folder
from cardshelf.streaming.arrivals import append_to_dedup_log
from cardshelf.streaming.job import StreamingJob
from cardshelf.workspace import materialize

_RESPONSE_COLUMNS = ("request_id", "run_date", "page", "http_status", "body")
_IMAGE_COLUMNS = ("cardid", "language", "imageurl", *PARTITION_FIELDS)


class PageIngest(StreamingJob):
    """Ingest the translations from each page of each run, keeping only the latest request per page.

    A page without translations keeps a hidden tombstone row, so that an older, late-arriving response
    is still recognised as stale. Responses without an array of cards are quarantined.
    """

    INPUTS = {"api_pages": _RESPONSE_COLUMNS}

    _ENTRY = "struct<language:string,name:string,multiverseid:string,imageUrl:string>"
    _CARD = f"struct<id:string,{NESTED_TRANSLATIONS}:array<{_ENTRY}>>"
    _SCHEMA = (
        f"run_date date, page bigint, request_id bigint, cardid string, entry {_ENTRY}"
    )
    _QUARANTINE_SCHEMA = (
        "request_id bigint, run_date date, page bigint, http_status int, body string"
    )
    # Pages are requested roughly in order, so a batch touches only a few blocks of a run.
    _PAGES_PER_BLOCK = 1000
    _BLOCKS_PER_RUN = 64

    def __init__(
        self, spark: SparkSession, root: str, interval: str | None = None
    ) -> None:
        super().__init__(spark, root, interval)
        block = F.pmod(
            F.floor(F.col("page") / self._PAGES_PER_BLOCK), F.lit(self._BLOCKS_PER_RUN)
        )
        partition = F.unix_date("run_date") * self._BLOCKS_PER_RUN + block
        self._table = MergeTable(spark, f"{root}/table", self._SCHEMA, partition)

    def result(self) -> DataFrame:
        translations = (
            self._table.read()
            .dropna(subset="entry")
            .select("run_date", "page", "cardid", "entry.*")
        )
        return translations.withColumnRenamed("imageUrl", "imageurl")

    def quarantine(self) -> DataFrame:
        """Read the responses quarantined for an invalid body, with their ``request_id`` and ``batch`` ID."""
        Folder(self.spark, f"{self.root}/quarantine").create()
        return self.spark.read.schema(
            f"{self._QUARANTINE_SCHEMA}, batch bigint"
        ).parquet(f"{self.root}/quarantine")

    def _prepare(self, responses: DataFrame) -> DataFrame:
        parsed = responses.select(
            *_RESPONSE_COLUMNS, page_records(self._CARD).alias("cards")
        )
        return parsed.withColumn("body", F.when(F.col("cards").isNull(), F.col("body")))

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        responses = materialize(batch)
        invalid = responses.filter(F.col("cards").isNull()).drop("cards")
        invalid.write.options(**BODY_OPTIONS).parquet(
            f"{self.root}/quarantine/batch={batch_id}", "overwrite"
        )
        self._table.merge(responses, batch_id, self._replace_pages)

    @staticmethod
    def _replace_pages(existing: DataFrame, responses: DataFrame) -> DataFrame:
        request_key = ["run_date", "page", "request_id"]
        translated_cards = F.filter(
            "cards", lambda card: F.size(card[NESTED_TRANSLATIONS]) > 0
        )
        incoming = responses.select(
            *request_key, F.inline_outer(translated_cards)
        ).select(
            *request_key,
            F.col("id").alias("cardid"),
            F.explode_outer(NESTED_TRANSLATIONS).alias("entry"),
        )
        requests = (
            existing.select(request_key)
            .distinct()
            .unionByName(responses.select(request_key))
        )
        return filter_latest_requests(existing.unionByName(incoming), requests)


class LocalizedCatalog(StreamingJob):
    """Incrementally join cards to translations, appending each distinct row once both sides have arrived.

    Rows are buffered in a persisted table because a stream-stream join would keep the state for all
    images of one card in a single task. Each batch is joined only against its own date partitions.
    """

    INPUTS = {
        CARDS: ("id", "name", "multiverseid", *PARTITION_FIELDS),
        TRANSLATIONS: _IMAGE_COLUMNS,
    }

    _SCHEMA = "snapshot_date date, id string, name string, multiverseid string, imageurl string"

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        interval: str | None = None,
        language: str = SERVED_LANGUAGE,
    ) -> None:
        super().__init__(spark, root, interval)
        self._language = language
        self._day = F.unix_date("snapshot_date")
        self._table = MergeTable(spark, f"{root}/table", self._SCHEMA, self._day)

    def result(self) -> DataFrame:
        return self._table.read()

    def _prepare(self, cards: DataFrame, translations: DataFrame) -> DataFrame:
        """Union cards and images into one stream. Image rows have a non-null ``imageurl``."""
        printings = dated(cards).select(*CARD_SNAPSHOT_KEY, "name", "multiverseid")
        images = filter_translations_with_images(
            dated(translations), self._language
        ).withColumnRenamed("cardid", "id")
        combined = printings.unionByName(
            images.select(*CARD_SNAPSHOT_KEY, "imageurl"), allowMissingColumns=True
        )
        return combined.dropna(subset="id")

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        """Join new cards to all images and existing cards to new images, then append the matches."""
        new_and_old = append_to_dedup_log(
            batch, batch_id, f"{self.root}/arrivals", self._day
        )
        (new_cards, new_images), (old_cards, old_images) = map(
            self._by_kind, new_and_old
        )
        new_card_matches = skew_join(
            old_images.unionByName(new_images), new_cards, CARD_SNAPSHOT_KEY
        )
        old_card_matches = skew_join(old_cards, new_images, CARD_SNAPSHOT_KEY)
        self._table.append(
            new_card_matches.unionByName(old_card_matches),
            self._table.partitions_of(batch),
            batch_id,
        )

    @staticmethod
    def _by_kind(df: DataFrame) -> tuple[DataFrame, DataFrame]:
        is_image = F.col("imageurl").isNotNull()
        return df.filter(~is_image).drop("imageurl"), df.filter(is_image).select(
            *CARD_SNAPSHOT_KEY, "imageurl"
        )


class ImageUpsert(StreamingJob):
    """Upsert the latest image per card and language, with the first and last dates on which it had one.

    The aggregation is order-independent, so each batch writes only its own keys as a layer, and layers
    are merged on read. Compaction is tiered: every eighth batch compacts the previous seven layers,
    every 64th also the seven larger ones, and so on. This keeps write amplification low.
    """

    INPUTS = {TRANSLATIONS: _IMAGE_COLUMNS}
    LAYERS_PER_MERGE = 8

    _KEYS = ("cardid", "language")
    _SCHEMA = "cardid string, language string, imageurl string, first_date date, last_date date, layer int"

    def __init__(
        self, spark: SparkSession, root: str, interval: str | None = None
    ) -> None:
        super().__init__(spark, root, interval)
        self._table = MergeTable(spark, f"{root}/table", self._SCHEMA, F.col("layer"))

    def result(self) -> DataFrame:
        return self._combined(self._table.read())

    def _prepare(self, translations: DataFrame) -> DataFrame:
        day = F.col("snapshot_date")
        images = filter_nonempty(dated(translations)).dropna(subset=self._KEYS)
        return images.select(
            *self._KEYS, "imageurl", day.alias("first_date"), day.alias("last_date")
        )

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        """Write the batch as a layer, compacting lower tiers when they are full.

        Batches are counted in base ``LAYERS_PER_MERGE``, with one layer per digit position and value.
        A carry compacts all layers of the lower positions.
        """
        counter, tier_offset = batch_id + 1, 0
        while counter % self.LAYERS_PER_MERGE == 0:
            counter //= self.LAYERS_PER_MERGE
            tier_offset += self.LAYERS_PER_MERGE
        layer = tier_offset + counter % self.LAYERS_PER_MERGE
        layers_to_compact = set(range(tier_offset))
        merged = self._combined(
            batch.unionByName(self._table.read(layers_to_compact).drop("layer"))
        )
        self._table.overwrite(
            merged.withColumn("layer", F.lit(layer)),
            layers_to_compact | {layer},
            batch_id,
        )

    def _combined(self, images: DataFrame) -> DataFrame:
        return (
            images.groupBy(*self._KEYS)
            .agg(
                F.min("first_date").alias("first_date"),
                F.max(F.struct("last_date", "imageurl")).alias("newest"),
            )
            .select(*self._KEYS, "newest.imageurl", "first_date", "newest.last_date")
        )
