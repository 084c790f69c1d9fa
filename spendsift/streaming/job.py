"""Base class for streaming jobs: checkpointing, a table store and exactly-once batch processing."""

from __future__ import annotations

from abc import ABC, abstractmethod
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery

from spendsift.sinks.store import PARTITION_COLUMN, TableStore, StoreTransaction
from spendsift.storage import exists, write_text_atomically, read_text

NUM_BUCKETS = 16
FIRST_COMPACTION_THRESHOLD = 8


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables under ``path``.

    Each batch's changes are committed atomically along with its batch ID. If the job stops after
    the commit but before Spark checkpoints it, the replayed batch is detected and skipped.

    Data that later batches look up is partitioned by month or hashed by key into ``buckets``, and
    a batch reads only the partitions it affects. Choose many more buckets than there are keys in a
    batch; the count is fixed on the job's first run. All tables are compacted each time the batch
    count doubles, so compaction costs no more than the original writes.
    """

    output_mode = "append"
    result_table: str

    def __init__(self, spark: SparkSession, path: str, buckets: int = NUM_BUCKETS):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._first_buckets = buckets

    def start(self, stream: DataFrame, **trigger) -> StreamingQuery:
        """Start or resume the query. Without ``trigger`` options, process available data and stop."""
        return (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.path}/checkpoint")
            .trigger(**(trigger or {"availableNow": True}))
            .foreachBatch(partial(self._commit_batch, self.store()))
            .start()
        )

    def store(self) -> TableStore:
        """Return the job's table store as of its last committed batch."""
        return TableStore(self.spark, f"{self.path}/tables")

    def result(self) -> DataFrame:
        """Return the result table that the job maintains."""
        return self.store().read(self.result_table).drop(PARTITION_COLUMN)

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming plan, using Spark's state store."""
        return stream

    @abstractmethod
    def apply(
        self, batch: DataFrame, store: TableStore, transaction: StoreTransaction
    ) -> None:
        """Write the batch's changes to ``transaction``; ``store`` has the tables before the batch."""

    def in_buckets(self, df: DataFrame, key: str) -> DataFrame:
        """Add the partition column by hashing ``key`` into a bucket."""
        return df.withColumn(PARTITION_COLUMN, pmod(xxhash64(key), self._buckets))

    @cached_property
    def _buckets(self) -> int:
        location = f"{self.path}/buckets"
        if not exists(self.spark, location):
            write_text_atomically(self.spark, location, str(self._first_buckets))
        return int(read_text(self.spark, location))

    def _commit_batch(self, store: TableStore, batch: DataFrame, batch_id: int) -> None:
        if store.has_batch(batch_id):
            # Already committed, but the batch must still be evaluated to advance Spark's state store.
            batch.write.format("noop").mode("overwrite").save()
            return
        transaction = store.begin()
        self.apply(batch, store, transaction)
        transaction.commit(batch_id)
        if (
            batch_id + 1 >= FIRST_COMPACTION_THRESHOLD
            and (batch_id + 1).bit_count() == 1
        ):
            store.compact()


def touched_by(df: DataFrame, history: DataFrame) -> DataFrame:
    """Prune ``history`` to the partitions present in ``df``.

    The number of collected partition values is bounded by the number of buckets or months.
    """
    partitions = [
        partition for (partition,) in df.select(PARTITION_COLUMN).distinct().collect()
    ]
    return history.filter(col(PARTITION_COLUMN).isin(partitions))
