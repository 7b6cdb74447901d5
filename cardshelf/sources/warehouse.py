"""The folders and external tables under a warehouse root::

cards/YYYY/MM/DD           JSON lines, table ``cards``
translations/YYYY/MM/DD    JSON lines, table ``translations``
reduced                    CSV, table ``reduced``
"""

import hashlib
import uuid
from collections.abc import Iterable, Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardshelf.functions.dates import date_partition_path
from cardshelf.operators.snapshots import date_parts, snapshot_days
from cardshelf.schemas import DECLARED_FIELDS, PARTITION_FIELDS, REDUCED_FIELDS
from cardshelf.sources.external import (
    database_create,
    insert_overwrite,
    partition_add,
    table_create,
    table_drop,
)
from cardshelf.sources.files import (
    CSV_OPTIONS,
    JSON_OPTIONS,
    csv_scan,
    lines_scan,
    lower_case_columns,
    snapshot_land,
)
from cardshelf.workspace import scratch_folder

REDUCED = "reduced"

# Overwrite only the date partitions present in the inserted data.
_DYNAMIC_OVERWRITE_OPTIONS = {"partitionOverwriteMode": "dynamic"}


class Warehouse:
    """A root folder and its database in the Spark catalog.

    If ``database`` is omitted, its name is derived from the root, so different roots never share tables.
    """

    def __init__(
        self, spark: SparkSession, root: str, database: str | None = None
    ) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = (
            database
            or f"cardshelf_{hashlib.sha256(self.root.encode()).hexdigest()[:12]}"
        )
        database_create(spark, self.database, self.folder("_database"))

    def folder(self, name: str) -> str:
        """Return the path of a folder under the root."""
        return f"{self.root}/{name}"

    def table_name(self, name: str) -> str:
        """Return the qualified table name for use in SQL."""
        return f"{self.database}.{name}"

    def table(self, name: str) -> DataFrame:
        """Read a table with lowercase column names."""
        return lower_case_columns(self.spark.table(self.table_name(name)))

    def drop(self, name: str) -> None:
        """Drop a table from the catalog without deleting its files."""
        table_drop(self.spark, self.table_name(name))

    def register(self, kind: str, days: Iterable[date] = ()) -> None:
        """Register the raw table for ``kind`` and its partitions for ``days`` if they do not exist."""
        table = self.table_name(kind)
        folder = self.folder(kind)
        fields = DECLARED_FIELDS[kind] | PARTITION_FIELDS
        table_create(
            self.spark,
            table,
            fields,
            "json",
            folder,
            tuple(PARTITION_FIELDS),
            JSON_OPTIONS | _DYNAMIC_OVERWRITE_OPTIONS,
        )
        partition_add(self.spark, table, days, folder)

    def show_only(self, kind: str, day: date) -> None:
        """Recreate the raw table with ``day`` as its only partition. Files for other days are kept."""
        self.drop(kind)
        self.register(kind, [day])

    def land(self, kind: str, lines: DataFrame, day: date) -> str:
        """Overwrite one day's files and return their folder. A registered partition is refreshed immediately."""
        folder = snapshot_land(lines, self.folder(kind), day)
        if self.spark.catalog.tableExists(self.table_name(kind)):
            self.spark.catalog.refreshTable(self.table_name(kind))
        return folder

    def file_by_day(
        self, lines: DataFrame, days_by_folder: Mapping[str, Iterable[date]]
    ) -> None:
        """Overwrite several days in one pass, writing each ``line`` under the folder that lists its ``run_date``.

        Spark names partition folders ``column=value``, so a staging table maps them to ``YYYY/MM/DD``.
        """
        table = self.table_name(f"lines_{uuid.uuid4().hex}")
        fields = {"line": "string"} | PARTITION_FIELDS
        table_create(
            self.spark,
            table,
            fields,
            "text",
            self.folder("_staging"),
            tuple(PARTITION_FIELDS),
            _DYNAMIC_OVERWRITE_OPTIONS,
        )
        try:
            for name, days in days_by_folder.items():
                partition_add(self.spark, table, days, self.folder(name))
            insert_overwrite(_rebalance_by_day(date_parts(lines, "run_date")), table)
        finally:
            table_drop(self.spark, table)

    def landed_lines(self, kinds_and_days: Iterable[tuple[str, date]]) -> DataFrame:
        """Read each raw ``line`` in the given partitions, deriving ``kind`` and ``run_date`` from its file path."""
        lines = lines_scan(
            self.spark,
            [
                date_partition_path(self.folder(kind), day)
                for kind, day in kinds_and_days
            ],
        )
        kind, year, month, day = (
            F.split_part("file", F.lit("/"), F.lit(index)) for index in (-5, -4, -3, -2)
        )
        return lines.select(
            kind.alias("kind"), F.make_date(year, month, day).alias("run_date"), "line"
        )

    def archive(self, kind: str, snapshots: DataFrame) -> list[date]:
        """Write and register every day in ``snapshots``, and return those days. Other partitions are unchanged.

        The partitions are registered first, so that a single insert writes all of them in one pass.
        """
        days = snapshot_days(snapshots)
        self.register(kind, days)
        insert_overwrite(_rebalance_by_day(snapshots), self.table_name(kind))
        return days

    def declare_reduced(self, file_format: str = "csv") -> None:
        """Recreate the reduced table over the existing files in its folder."""
        table = self.table_name(REDUCED)
        options = CSV_OPTIONS if file_format == "csv" else None
        self.drop(REDUCED)
        table_create(
            self.spark,
            table,
            REDUCED_FIELDS,
            file_format,
            self.folder(REDUCED),
            options=options,
        )

    def replace_reduced(self, catalog: DataFrame, file_format: str = "csv") -> None:
        """Recreate the reduced table and overwrite its files. Parquet preserves nulls; CSV does not."""
        self.declare_reduced(file_format)
        insert_overwrite(catalog, self.table_name(REDUCED))

    def reduced_export(self) -> DataFrame:
        """Read the reduced table's CSV files as three string columns for the serving database."""
        return csv_scan(self.spark, self.folder(REDUCED))


def open_warehouse(spark: SparkSession, root: str | None = None) -> Warehouse:
    """Open the warehouse at ``root`` or, if omitted, create an empty one in a new scratch folder."""
    return Warehouse(spark, root or scratch_folder(spark, "warehouse"))


def _rebalance_by_day(df: DataFrame) -> DataFrame:
    """Rebalance by date to avoid one file per task per day. Spark still splits a large day across tasks."""
    return df.hint("rebalance", *PARTITION_FIELDS)
