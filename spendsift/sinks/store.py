"""Parquet tables with atomic, incremental updates.

A transaction writes only new folders: the added rows, and tombstones for keys whose earlier rows
are deleted. A small commit file then publishes them atomically. The cost of an update is therefore
proportional to the change, and folders left by an interrupted run are never read. Only one writer
at a time is supported.

A table that contains ``PARTITION_COLUMN`` is partitioned by it, which enables partition pruning.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from copy import deepcopy

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType

from spendsift.operators.skew import salted_join
from spendsift.storage import hadoop_path, literal, write_text_atomically, read_text

PARTITION_COLUMN = "part"


class TableStore:
    """A snapshot of the named tables in one folder, as of the latest commit."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        file_system, commits_dir = hadoop_path(spark, f"{self.path}/commits")
        entries = (
            file_system.listStatus(commits_dir)
            if file_system.exists(commits_dir)
            else []
        )
        file_names = [entry.getPath().getName() for entry in entries]
        self.version = max(
            (int(name) for name in file_names if name.isdigit()), default=0
        )
        self._state = {"batch_id": None, "tables": {}}
        if self.version:
            self._state = json.loads(read_text(spark, self._commit_path(self.version)))

    def __contains__(self, name: str) -> bool:
        return name in self._state["tables"]

    def has_batch(self, batch_id: int) -> bool:
        """Return whether this streaming micro-batch has already been committed."""
        return (
            self._state["batch_id"] is not None and batch_id <= self._state["batch_id"]
        )

    def read(self, name: str, like: DataFrame | None = None) -> DataFrame:
        """Read a table. If it does not exist, return an empty DataFrame with ``like``'s schema."""
        if name not in self and like is not None:
            return like.filter(lit(False))
        return self._current_rows(self._state["tables"][name])

    def begin(self) -> StoreTransaction:
        """Start a transaction. Its changes are invisible to readers until ``commit``."""
        return StoreTransaction(self)

    def compact(self, *names: str) -> None:
        """Rewrite the given tables (default: all) as one folder each to speed up reads."""
        transaction = self.begin()
        for name in names or self._state["tables"]:
            transaction.overwrite(name, self.read(name))
        transaction.commit()

    def _current_rows(self, metadata: dict) -> DataFrame:
        df = self._scan(StructType.fromJson(metadata["schema"]), metadata["rows"])
        if metadata["deletes"]:
            key = metadata["key"]
            deletes_df = self._scan(df.schema, metadata["deletes"])
            latest_deletes_df = deletes_df.groupBy(*key).agg(
                F.max("_version").alias("_deleted")
            )
            if metadata["row_key"] == key:
                joined_df = df.join(latest_deletes_df, key, "left")
            else:
                joined_df = salted_join(
                    df, latest_deletes_df, key, metadata["row_key"], "left"
                )
            is_current = col("_version") >= coalesce("_deleted", lit(0))
            df = joined_df.filter(is_current).select(df.columns)
        return df.drop("_version")

    def _scan(self, schema: StructType, folders: Sequence[str]) -> DataFrame:
        paths = [f"{self.path}/{folder}" for folder in folders]
        reader = self.spark.read.schema(schema)
        if PARTITION_COLUMN in schema.names:
            reader = reader.option("basePath", paths[0].rpartition("/")[0])
        return reader.parquet(*map(literal, paths)).select(schema.names)

    def _commit_path(self, version: int) -> str:
        return f"{self.path}/commits/{version:010d}"


class StoreTransaction:
    """A set of changes to a store's tables that are committed atomically.

    Write methods return the rows read back from storage, so later steps need not recompute them.
    """

    def __init__(self, store: TableStore):
        self._store = store
        self._version = store.version + 1
        self._state = deepcopy(store._state)

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append rows to a table, creating it if it does not exist."""
        folder, written_df = self._write(name, df)
        initial_metadata = {
            "schema": written_df.schema.jsonValue(),
            "rows": [],
            "deletes": [],
        }
        self._state["tables"].setdefault(name, initial_metadata)["rows"].append(folder)
        return written_df.drop("_version")

    def overwrite(self, name: str, df: DataFrame) -> DataFrame:
        """Replace all rows of a table."""
        self._state["tables"].pop(name, None)
        return self.append(name, df)

    def upsert(
        self, name: str, df: DataFrame, key: Sequence[str], row_key: Sequence[str] = ()
    ) -> DataFrame:
        """Insert rows, replacing all earlier rows with the same non-null ``key``.

        If ``key`` is not unique, ``row_key`` lists the columns that identify a row within a key.
        """
        written_df = self.append(name, df)
        self._mark_deleted(name, self._state["tables"][name]["rows"][-1], key, row_key)
        return written_df

    def delete(
        self, name: str, keys_df: DataFrame, row_key: Sequence[str] = ()
    ) -> None:
        """Delete previously committed rows that match a row in ``keys_df``."""
        self._mark_deleted(
            name, self._write(name, keys_df)[0], keys_df.columns, row_key
        )

    def read(self, name: str) -> DataFrame:
        """Read a table, including this transaction's uncommitted changes."""
        return self._store._current_rows(self._state["tables"][name])

    def commit(self, batch_id: int | None = None) -> None:
        """Commit the transaction. Streaming jobs pass the ID of the completed micro-batch."""
        if batch_id is not None:
            self._state["batch_id"] = batch_id
        store = self._store
        write_text_atomically(
            store.spark, store._commit_path(self._version), json.dumps(self._state)
        )
        store.version, store._state = self._version, self._state

    def _write(self, name: str, df: DataFrame) -> tuple[str, DataFrame]:
        folder = f"{name}/update={self._version:010d}-{uuid.uuid4().hex}"
        versioned_df = df.withColumn("_version", lit(self._version))
        writer = versioned_df.write
        if PARTITION_COLUMN in df.columns:
            writer = versioned_df.hint("rebalance", PARTITION_COLUMN).write.partitionBy(
                PARTITION_COLUMN
            )
        writer.parquet(f"{self._store.path}/{folder}")
        return folder, self._store._scan(versioned_df.schema, [folder])

    def _mark_deleted(
        self, name: str, folder: str, key: Sequence[str], row_key: Sequence[str]
    ) -> None:
        if name not in self._store:
            return
        metadata = self._state["tables"][name]
        if metadata.setdefault("key", list(key)) != list(key):
            raise ValueError(
                f"Table {name} is keyed by {metadata['key']}, not by {list(key)}."
            )
        metadata["row_key"] = list(row_key or key)
        metadata["deletes"].append(folder)
