"""Storage for corpus-sized intermediate tables in the session's shared checkpoint directory.

A materialized table survives executor loss, so its upstream shuffle files are released as soon as
it is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendsift.storage import hadoop_path, literal
from spendsift.workspace import create_scratch_dir, session_setting

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class ScratchStore:
    """Materializes DataFrames as temporary tables. As a context manager, deletes them on exit."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._own_folders: dict[DataFrame, str] = {}

    def __enter__(self) -> ScratchStore:
        return self

    def __exit__(self, *error) -> None:
        self.drop(*self._own_folders)

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as Parquet and return a DataFrame that reads it back."""
        scratch_dir = create_scratch_dir(self._spark, "corpus")
        writer = df.write.option("parquet.compression.codec.zstd.level", "1")
        with session_setting(self._spark, _SHUFFLE_CLEANUP_CONF, "true"):
            writer.parquet(f"{scratch_dir}/rows", compression="zstd")
        stored_df = self._spark.read.schema(df.schema).parquet(
            literal(f"{scratch_dir}/rows")
        )
        self._own_folders[stored_df] = scratch_dir
        return stored_df

    def drop(self, *dfs: DataFrame) -> None:
        """Delete the files backing DataFrames returned by ``store``."""
        for df in dfs:
            file_system, path = hadoop_path(self._spark, self._own_folders.pop(df))
            file_system.delete(path, True)
            file_system.cancelDeleteOnExit(path)


def keep(df: DataFrame) -> DataFrame:
    """Materialize ``df`` until the application ends, so lazily evaluated results can read it."""
    return ScratchStore(df.sparkSession).store(df)
