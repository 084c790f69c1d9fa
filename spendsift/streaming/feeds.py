"""Input sources for the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, percentile_approx, unix_micros
from pyspark.sql.types import StructType

from spendsift.storage import literal
from spendsift.streaming.job import StreamJob
from spendsift.workspace import create_scratch_dir


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    max_bytes_per_batch: int = 2**36,
) -> DataFrame:
    """Stream rows from Parquet files as they land in ``folder``; see ``schema.TABLE_SCHEMAS``."""
    reader = spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", max_bytes_per_batch
    )
    # By default Spark skips files modified more than a week before the newest file.
    return reader.option("maxFileAge", "36500d").parquet(literal(str(folder)))


def read_folder_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Return a stream that makes ``StatementFileStream`` scan ``folder`` once per micro-batch.

    Spark's file source skips empty files and names that start with ``_`` or ``.``. Each batch
    therefore contains only the folder path, and the job compares a full listing against the files
    it has already recorded. To poll continuously, start the job with a ``processingTime`` trigger.
    """
    ticks = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    return ticks.select(lit(str(folder)).alias("folder"))


def backfill(
    job: StreamJob, df: DataFrame, arrival_col: str, num_batches: int = 3
) -> DataFrame:
    """Backfill a new job from a stored table, in order of arrival, and return its result.

    The rows are written in ``num_batches`` batches of roughly equal size. The job is started once
    per batch and resumes from its checkpoint, as it would in a scheduled run.
    """
    spark = df.sparkSession
    arrival_micros = unix_micros(arrival_col)
    if job.store().version:
        raise ValueError(
            f"The job in {job.path} has run before; a replay would double its rows."
        )
    landing_dir = create_scratch_dir(spark, "feed")
    stream = read_parquet_stream(spark, landing_dir, df.schema)
    fractions = [i / num_batches for i in range(num_batches)]
    (quantiles,) = df.agg(percentile_approx(arrival_micros, fractions, 100)).first()
    boundaries = sorted(set((quantiles or [])[1:]))
    for start, end in zip([None, *boundaries], [*boundaries, None]):
        batch = df if start is None else df.filter(arrival_micros >= start)
        batch = batch if end is None else batch.filter(arrival_micros < end)
        batch.write.mode("append").parquet(landing_dir)
        job.start(stream).awaitTermination()
    return job.result()
