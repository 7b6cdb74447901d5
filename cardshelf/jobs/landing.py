"""Load externally landed files and validate their lines."""

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardshelf.functions.json_text import (
    is_blank,
    is_record_line,
    remove_line_breaks,
    strip_trailing_comma,
)
from cardshelf.operators.ingest_audits import find_invalid_lines
from cardshelf.operators.joins import broadcast_if_small
from cardshelf.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def load_snapshots(
    warehouse: Warehouse, landed_lines: DataFrame, kind: str
) -> dict[date, int]:
    """Load the lines of one kind by run date, leaving its raw table pointing at the latest valid snapshot.

    A day with any malformed line is rejected. Its lines are written under ``refused/``, so they cannot
    corrupt a directory that is in use. Blank lines are ignored.

    Returns:
        The number of malformed lines for each rejected day.
    """
    lines = landed_lines.filter(F.col("kind") == kind).select(
        "run_date", F.col("line_text").alias("line")
    )
    is_malformed = ~is_blank("line") & ~is_record_line("line")
    # Only one count per day is collected to the driver.
    malformed_counts = dict(
        lines.groupBy("run_date").agg(F.count_if(is_malformed)).collect()
    )
    rejected_days = {
        day: count for day, count in sorted(malformed_counts.items()) if count
    }
    accepted_days = sorted(malformed_counts.keys() - rejected_days.keys())
    output_line = F.when(
        F.col("run_date").isin(accepted_days), remove_line_breaks("line")
    ).otherwise(F.col("line"))
    warehouse.file_by_day(
        lines.withColumn("line", output_line),
        {kind: accepted_days, f"refused/{kind}": rejected_days},
    )
    for day, count in rejected_days.items():
        logger.warning("Refused the %s of %s: %d broken lines", kind, day, count)
    warehouse.register(kind)
    for day in accepted_days:
        warehouse.show_only(kind, day)
    return rejected_days


def quarantine_invalid_lines(landed_lines: DataFrame, root: str) -> DataFrame:
    """Write invalid lines, unchanged, to ``root/quarantine`` and valid lines to ``root/clean``.

    Valid lines are written as standard JSON Lines, partitioned by kind and run date.

    Returns:
        The quarantined lines, each with its ``fault``.
    """
    invalid_df = find_invalid_lines(landed_lines)
    invalid_df.write.parquet(f"{root}/quarantine", "overwrite")
    quarantine_df = landed_lines.sparkSession.read.schema(invalid_df.schema).parquet(
        f"{root}/quarantine"
    )
    (
        landed_lines.join(
            broadcast_if_small(quarantine_df.select("line_id")), "line_id", "left_anti"
        )
        .select(
            "kind",
            "run_date",
            remove_line_breaks(strip_trailing_comma("line_text")).alias("line"),
        )
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("kind", "run_date")
        .text(f"{root}/clean")
    )
    return quarantine_df
