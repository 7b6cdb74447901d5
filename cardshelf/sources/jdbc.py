"""JDBC access to the serving table.

Statements run through Spark's JDBC catalog, which handles each database's SQL dialect. Rows are
transferred directly between the executors and the database.
"""

import time
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from functools import cache

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardshelf.operators.widths import is_too_wide
from cardshelf.schemas import (
    REDUCED_FIELDS,
    SERVED_COLUMNS,
    SERVING_WIDTHS,
    to_api_key,
    ddl,
)
from cardshelf.session import is_local_mode
from cardshelf.workspace import create_small_df

URL_SETTING = "spark.cardshelf.jdbc.url"
EMBEDDED_URL = "jdbc:derby:memory:cardshelf;create=true"
BATCH_ROWS = 10_000
LOAD_ATTEMPTS = 3
CREATE_ATTEMPTS = 5

_CATALOG_CLASS = "org.apache.spark.sql.execution.datasources.v2.jdbc.JDBCTableCatalog"
_DIALECTS_WITH_INDEXES = ("mysql", "postgresql")

# The table has no numeric partition column, so parallel reads partition it on a row hash.
_ROW_HASH = {
    "mysql": "CRC32(CONCAT_WS('', {0}, {1}, {2}))",
    "postgresql": "ABS(CAST(HASHTEXT(CONCAT({0}, {1}, {2})) AS BIGINT))",
}
_PORTABLE_ROW_HASH = "COALESCE(LENGTH({0}) + 3 * LENGTH({1}) + 5 * LENGTH({2}), 0)"


class ColumnWidthError(ValueError):
    """Raised when values exceed the serving table's column widths. The table is left unchanged."""

    def __init__(
        self, total_count: int, oversized_count: int, widths: Mapping[str, int]
    ) -> None:
        super().__init__(
            f"{oversized_count} of {total_count} rows exceed the serving widths {dict(widths)}"
        )
        self.rows = total_count
        self.wide_rows = oversized_count


class RowCountMismatchError(RuntimeError):
    """Raised when the loaded row count differs from the source row count on every attempt."""


@dataclass(frozen=True)
class ServingTable:
    """The location and connection settings of a serving table.

    Attributes:
        properties: JDBC connection properties, such as ``user`` and ``password``.
        connections: maximum number of concurrent connections for a load or scan.
        load_steps: number of steps per load. Each reads the catalog and commits; a load can stop between steps.
        name_splits: name prefixes, such as ``("D", "M", "S")``, used as range partition boundaries for
            scans. If set, the name is indexed on MySQL and PostgreSQL, and each connection reads only its
            range. Otherwise rows are hash-partitioned, which is balanced but costs a full scan per connection.
    """

    url: str = field(repr=False)
    database: str = "cardshelf"
    name: str = "cards"
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    load_steps: int = 1
    name_splits: Sequence[str] = ()

    def __post_init__(self) -> None:
        if not all(split.isalnum() for split in self.name_splits):
            raise ValueError("Name splits must consist of letters and digits.")

    @property
    def dialect(self) -> str:
        """The database dialect, parsed from the JDBC URL."""
        return self.url.split(":")[1]

    @property
    def stored_name(self) -> str:
        """The physical table name. Derby uppercases the new name of a renamed table."""
        return self.name.upper() if self.dialect == "derby" else self.name

    @property
    def sql_name(self) -> str:
        """The qualified table name, quoted for the database's dialect."""
        return f"{self.quote(self.database)}.{self.quote(self.stored_name)}"

    def quote(self, identifier: str) -> str:
        """Quote and escape an identifier for the database's dialect."""
        quote_char = "`" if self.dialect == "mysql" else '"'
        return quote_char + identifier.replace(quote_char, quote_char * 2) + quote_char

    def column_types(
        self, widths: Mapping[str, int] = SERVING_WIDTHS
    ) -> dict[str, str]:
        """Map columns to VARCHAR types sized for ``widths``. Derby counts UTF-16 units, up to two per character."""
        units_per_char = 2 if self.dialect == "derby" else 1
        return {
            to_api_key(name): f"varchar({units_per_char * widths[name]})"
            for name in SERVED_COLUMNS
        }

    def scan_predicates(self) -> list[str]:
        """Return partition predicates in the database's dialect. Each row matches exactly one."""
        name_col, *other_cols = (
            self.quote(to_api_key(column)) for column in SERVED_COLUMNS
        )
        if not self.name_splits:
            row_hash = _ROW_HASH.get(self.dialect, _PORTABLE_ROW_HASH).format(
                name_col, *other_cols
            )
            return [
                f"MOD({row_hash}, {self.connections}) = {bucket}"
                for bucket in range(self.connections)
            ]
        # Each range excludes all earlier ranges, because the database's collation may order the splits differently.
        lower_bounds = [f"{name_col} >= '{split}'" for split in self.name_splits]
        upper_bounds = [f"{name_col} < '{split}'" for split in self.name_splits]
        first, *middle = (
            " AND ".join([*lower_bounds[:i], upper_bound])
            for i, upper_bound in enumerate(upper_bounds)
        )
        return [f"({first} OR {name_col} IS NULL)", *middle, " AND ".join(lower_bounds)]

    def sibling(self, suffix: str) -> "ServingTable":
        """Return an auxiliary table with the same settings and ``suffix`` appended to its name."""
        return replace(self, name=f"{self.name}_{suffix}")


def serving_schema_create(spark: SparkSession, table: ServingTable) -> None:
    """Create the table's database if it does not exist."""
    database = f"{_register_catalog(spark, table)}.`{table.database}`"
    for attempt in range(1, CREATE_ATTEMPTS + 1):
        try:
            spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {database}")
            return
        except AnalysisException:
            # Spark's check-then-create is not atomic. A concurrent job creating the database can fail either step.
            if attempt == CREATE_ATTEMPTS:
                raise
            time.sleep(0.1 * attempt)


def serving_table_create(
    spark: SparkSession, table: ServingTable, widths: Mapping[str, int] = SERVING_WIDTHS
) -> None:
    """Create the table in an existing database."""
    table_name = _qualified_table_name(spark, table)
    spark.sql(f"CREATE TABLE {table_name} ({ddl(table.column_types(widths))})")
    if table.name_splits and table.dialect in _DIALECTS_WITH_INDEXES:
        spark.sql(f"CREATE INDEX by_name_{uuid.uuid4().hex} ON {table_name} (name)")


def row_count(spark: SparkSession, table: ServingTable) -> int:
    """Return the row count reported by the database, or 0 if the table does not exist yet."""
    return (
        spark.table(_qualified_table_name(spark, table)).count()
        if _table_exists(spark, table)
        else 0
    )


def jdbc_load(catalog: DataFrame, table: ServingTable) -> None:
    """Append catalog rows in batches, writing nulls as empty strings."""
    df = catalog.fillna("").select(
        *(F.col(name).alias(to_api_key(name)) for name in SERVED_COLUMNS)
    )
    writer = df.write.options(batchsize=BATCH_ROWS, numPartitions=table.connections)
    writer.jdbc(
        table.url, table.sql_name, mode="append", properties=dict(table.properties)
    )


def split_by_hash(catalog: DataFrame, num_buckets: int) -> list[DataFrame]:
    """Split the catalog into ``num_buckets`` DataFrames by a hash of the served columns."""
    bucket = F.pmod(F.hash(*SERVED_COLUMNS), F.lit(num_buckets))
    return (
        [catalog.filter(bucket == i) for i in range(num_buckets)]
        if num_buckets > 1
        else [catalog]
    )


def jdbc_scan(
    spark: SparkSession, table: ServingTable, predicates: Sequence[str] | None = None
) -> DataFrame:
    """Read the table with one connection per predicate, defaulting to ``table.scan_predicates()``.

    Return an empty DataFrame if the table does not exist yet.
    """
    if not _table_exists(spark, table):
        return create_small_df(spark, [], ddl(REDUCED_FIELDS))
    properties = {"fetchsize": str(BATCH_ROWS), **table.properties}
    predicates = list(predicates or table.scan_predicates())
    df = spark.read.jdbc(
        table.url, table.sql_name, predicates=predicates, properties=properties
    )
    return df.select(
        *(F.col(to_api_key(name)).alias(name, metadata={}) for name in SERVED_COLUMNS)
    )


def serving_table_replace(
    catalog: DataFrame,
    table: ServingTable,
    widths: Mapping[str, int] = SERVING_WIDTHS,
    between_steps: Callable[[], None] = lambda: None,
    before_swap: Callable[[], None] = lambda: None,
) -> int:
    """Replace the table's contents with ``catalog`` and return the row count.

    The rows are validated, loaded into a staging table and counted there before two renames swap it
    in, so a failure preserves the old rows. ``catalog`` is read at least twice.

    Raises:
        ColumnWidthError: a value exceeds its column width. Values are never truncated.
    """
    spark = catalog.sparkSession
    total_count, oversized_count = catalog.agg(
        F.count("*"), F.count_if(is_too_wide(widths))
    ).first()
    if oversized_count:
        raise ColumnWidthError(total_count, oversized_count, widths)
    staging = table.sibling("staging")
    backup = table.sibling("retired")
    serving_schema_create(spark, table)
    recover_swap(spark, table)
    _load_and_verify(catalog, total_count, staging, widths, between_steps)
    before_swap()
    if _table_exists(spark, table):
        _rename_table(spark, table, backup)
    _rename_table(spark, staging, table)
    _drop_table(spark, backup)
    return total_count


def recover_swap(spark: SparkSession, table: ServingTable) -> None:
    """Recover from an interrupted swap: drop the backup table if the new one is live, otherwise restore it."""
    backup = table.sibling("retired")
    if not _table_exists(spark, backup):
        return
    if _table_exists(spark, table):
        _drop_table(spark, backup)
    else:
        _rename_table(spark, backup, table)


@contextmanager
def scratch_table(spark: SparkSession, **attributes: object) -> Iterator[ServingTable]:
    """Yield a uniquely named temporary serving table with the given attributes, and drop it on exit.

    The table uses the database configured in ``spark.cardshelf.jdbc.url``. If that is unset, it falls
    back to an embedded Derby database, which only works in local mode.
    """
    url = spark.conf.get(URL_SETTING, None)
    if url is None and not is_local_mode(spark):
        raise RuntimeError(
            f"Set {URL_SETTING} to a database that every executor can reach."
        )
    table = ServingTable(
        url or EMBEDDED_URL, name=f"cards_{uuid.uuid4().hex}", **attributes
    )
    try:
        yield table
    finally:
        for temp_table in (table, table.sibling("staging")):
            _drop_table(spark, temp_table)


def _load_and_verify(
    catalog: DataFrame,
    expected_count: int,
    staging: ServingTable,
    widths: Mapping[str, int],
    between_steps: Callable[[], None],
) -> None:
    """Load a fresh staging table and verify its row count, retrying from scratch on a mismatch.

    Tasks commit independently, so a task that runs twice inserts duplicate rows.
    """
    spark = catalog.sparkSession
    for _ in range(LOAD_ATTEMPTS):
        _drop_table(spark, staging)
        serving_table_create(spark, staging, widths)
        for step, batch in enumerate(split_by_hash(catalog, staging.load_steps)):
            if step:
                between_steps()
            jdbc_load(batch, staging)
        loaded_count = row_count(spark, staging)
        if loaded_count == expected_count:
            return
    raise RowCountMismatchError(
        f"Sent {expected_count} rows to {staging.sql_name}, but it holds {loaded_count}"
    )


@cache
def _catalog_alias(connection: tuple[tuple[str, str], ...]) -> str:
    """Return a random catalog name, cached per connection, that does not expose credentials."""
    return f"serving_{uuid.uuid4().hex}"


def _register_catalog(spark: SparkSession, table: ServingTable) -> str:
    connection = {"url": table.url, **table.properties}
    alias = _catalog_alias(tuple(sorted(connection.items())))
    spark.conf.set(f"spark.sql.catalog.{alias}", _CATALOG_CLASS)
    for key, value in connection.items():
        spark.conf.set(f"spark.sql.catalog.{alias}.{key}", value)
    return alias


def _qualified_table_name(spark: SparkSession, table: ServingTable) -> str:
    return f"{_register_catalog(spark, table)}.`{table.database}`.`{table.stored_name}`"


def _table_exists(spark: SparkSession, table: ServingTable) -> bool:
    return spark.catalog.tableExists(_qualified_table_name(spark, table))


def _drop_table(spark: SparkSession, table: ServingTable) -> None:
    spark.sql(f"DROP TABLE IF EXISTS {_qualified_table_name(spark, table)}")


def _rename_table(
    spark: SparkSession, table: ServingTable, target: ServingTable
) -> None:
    spark.sql(
        f"ALTER TABLE {_qualified_table_name(spark, table)} RENAME TO `{target.database}`.`{target.stored_name}`"
    )
