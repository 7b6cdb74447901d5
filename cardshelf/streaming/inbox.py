"""Stream Parquet files from inbox folders, and replay historical data through them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardshelf.sources.storage import Folder
from cardshelf.sources.tables import TABLE_SCHEMAS, read_table
from cardshelf.streaming.job import StreamingJob
from cardshelf.workspace import run_concurrently, scratch_folder

DELIVERIES = 3


def read_inbox(
    spark: SparkSession, folder: str, table: str, max_bytes_per_batch: int | None = None
) -> DataFrame:
    """Stream files recursively from ``folder`` using the declared schema of ``table``."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[table]).option(
        "recursiveFileLookup", "true"
    )
    if max_bytes_per_batch is not None:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_batch)
    return reader.parquet(folder)


def start_inbox_stream(job: StreamingJob, inbox: str) -> StreamingQuery:
    """Start a job that reads each input table from the ``inbox`` subfolder of the same name."""
    return job.start(
        *(read_inbox(job.spark, f"{inbox}/{name}", name) for name in job.INPUTS)
    )


def replay(
    job: StreamingJob, data_dir: str, num_batches: int = DELIVERIES
) -> DataFrame:
    """Replay stored input tables through a new job and return its result.

    Rows are split round-robin into ``num_batches`` batches, regardless of event time or key. The job
    stops after each batch and resumes from its checkpoint for the next.
    """
    spark = job.spark
    folder = scratch_folder(spark, "replay")

    def stage_batches(name: str) -> None:
        batch_index = F.pmod(F.monotonically_increasing_id(), F.lit(num_batches))
        df = read_table(spark, data_dir, name).select(
            *job.INPUTS[name], batch_index.alias("delivery")
        )
        df.write.partitionBy("delivery").parquet(f"{folder}/outbox/{name}")
        Folder(spark, f"{folder}/inbox/{name}").create()

    run_concurrently(spark, stage_batches, job.INPUTS)
    for batch_dir in (f"delivery={index}" for index in range(num_batches)):
        for name in job.INPUTS:
            outbox = Folder(spark, f"{folder}/outbox/{name}")
            if batch_dir in outbox.entries():
                outbox.move(batch_dir, Folder(spark, f"{folder}/inbox/{name}"))
        start_inbox_stream(job, f"{folder}/inbox").awaitTermination()
    return job.result()
