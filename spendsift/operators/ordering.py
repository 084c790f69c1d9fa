"""Scalable row numbering, running totals and lag for groups of any size.

A window function sends each group to one task. These operators range-partition instead, so a
large group spans many partitions, and carry one value per partition across the boundaries.
The sorted rows are checkpointed because range boundaries are resampled on each evaluation.

``order_by`` must define a total order within each group.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    inline,
    lag,
    length,
    lit,
    max_by,
    monotonically_increasing_id,
    nvl2,
    octet_length,
    spark_partition_id,
    split,
    struct,
    to_json,
)

from spendsift.functions.columns import ColumnOrName, long_array, quoted
from spendsift.operators.skew import SkewAwareRows
from spendsift.workspace import materialize, pin

# Footer rows are broadcast if their estimated total size does not exceed this threshold.
MAX_BROADCAST_BYTES = 8 * 2**20


class SortedRows:
    """A DataFrame sorted by ``group_keys`` and then ``order_by``, with stable partitioning."""

    def __init__(
        self,
        table: DataFrame,
        order_by: Sequence[ColumnOrName],
        group_keys: Sequence[str] = (),
    ):
        self._columns = table.columns
        self._within = list(group_keys)
        position_cols = {
            "_part": spark_partition_id(),
            "_place": monotonically_increasing_id(),
        }
        self._pinned = pin(
            table.orderBy(*group_keys, *order_by).withColumns(position_cols)
        )

    @property
    def rows(self) -> DataFrame:
        """The sorted rows, ready to be written without another shuffle."""
        return self._pinned.drop("_part", "_place")

    def numbered(self, name: str = "line_no") -> DataFrame:
        """Add a 1-based row number within each group as the first column."""
        offset_df = self._carry(F.count("*"), less=F.min("_place"))
        row_number = col("_carry") + col("_place") + 1
        return offset_df.select(row_number.alias(name), *self._columns)

    def with_total_before(self, count: str, name: str) -> DataFrame:
        """Add each group's running sum of integer column ``count``, excluding the current row."""
        running_window = self._run().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        prefix_sum = col("_carry") + F.sum(count).over(running_window) - col(count)
        return self._carry(F.sum(count), less=lit(0)).select(
            *self._columns, prefix_sum.alias(name)
        )

    def with_previous(
        self, columns: Sequence[str], name: str = "previous"
    ) -> DataFrame:
        """Add a struct of ``columns`` from the group's previous row; null for its first row."""
        values = struct(*columns)
        last_values_df = self._pinned.groupBy("_part", *self._within).agg(
            max_by(values, "_place").alias("_last")
        )
        boundary_df = last_values_df.withColumn(
            "_carry", lag("_last").over(self._runs_of_group())
        )
        joined_df = self._join_runs(boundary_df.filter(col("_carry").isNotNull()))
        previous = coalesce(lag(values).over(self._run()), "_carry")
        return joined_df.select(*self._columns, previous.alias(name))

    def with_closing_rows(
        self, footer_aggs: Mapping[str, Column]
    ) -> tuple[DataFrame, DataFrame]:
        """Append a footer row to each group with its keys and ``footer_aggs``, and nulls elsewhere.

        Returns two DataFrames of the same rows: one sorted and ready to be written, and one with
        row numbers as in ``numbered``.
        """
        footer_cols = dict.fromkeys(self._columns, lit(None))
        footer_cols |= {name: col(name) for name in self._within} | dict(footer_aggs)
        footer = struct(
            *(
                footer_cols[name].cast(dtype).alias(name)
                for name, dtype in self.rows.dtypes
            )
        )
        groups_df = self._pinned.groupBy(*self._within).agg(
            F.max("_place"), F.count("*"), footer
        )
        footers_df = materialize(
            groups_df.drop(*self._within).toDF("_place", "_rows", "_closing")
        )
        (size_bytes,) = footers_df.agg(F.sum(octet_length(to_json("_closing")))).first()
        if (size_bytes or 0) <= MAX_BROADCAST_BYTES:
            sorted_df = self._pinned.join(broadcast(footers_df), "_place", "left")
        else:
            sorted_df = self._pinned.join(footers_df, "_place", "left").orderBy(
                "_place"
            )
        row_and_footer = array(struct(*map(quoted, self._columns)), "_closing")
        rows = sorted_df.select(
            inline(F.slice(row_and_footer, 1, nvl2("_closing", lit(2), lit(1))))
        )
        return rows, self.numbered().union(
            footers_df.select(col("_rows") + 1, "_closing.*")
        )

    def _run(self):
        """Return the window over a run, i.e. one group's rows within one partition."""
        return Window.partitionBy("_part", *self._within).orderBy("_place")

    def _runs_of_group(self):
        """Return the window over a group's runs, which has at most one row per partition."""
        return Window.partitionBy(*self._within).orderBy("_part")

    def _carry(self, size: Column, less: Column) -> DataFrame:
        """Add offset ``_carry``: total ``size`` of the group's earlier runs minus this run's ``less``."""
        runs_df = self._pinned.groupBy("_part", *self._within).agg(
            size.alias("_size"), less.alias("_less")
        )
        if self._within:
            running_total = F.sum("_size").over(self._runs_of_group())
            offset = running_total - col("_size") - col("_less")
            return self._join_runs(runs_df.withColumn("_carry", offset))

        partitions = sorted(runs_df.collect())
        starts = accumulate((run["_size"] for run in partitions), initial=0)
        offsets = {
            run["_part"]: start - run["_less"] for run, start in zip(partitions, starts)
        }
        offset_array = long_array(
            offsets.get(part_id, 0) for part_id in range(max(offsets, default=0) + 1)
        )
        return self._pinned.withColumn("_carry", offset_array[col("_part")])

    def _join_runs(self, runs_df: DataFrame) -> DataFrame:
        # A struct join key is null-safe, so groups with null keys match too.
        join_key = struct("_part", *self._within).alias("_run")
        carry_df = materialize(runs_df.select(join_key, "_carry"))
        return self._pinned.select("*", join_key).join(carry_df, "_run", "left")


class _PresortedRows(SortedRows):
    """Sorted rows read from non-splittable files. Each file is treated as a partition."""

    def __init__(self, table: DataFrame, group_keys: Sequence[str]):
        self._columns = table.columns
        self._within = list(group_keys)
        file_name = table.metadataColumn("_metadata")["file_name"]
        position_cols = {"_part": file_name, "_place": monotonically_increasing_id()}
        self._pinned = pin(table.withColumns(position_cols))

    def _runs_of_group(self):
        """Return the window over a group's ``part-<task>-<job>.c<count>`` files, in write order."""
        task_id = split("_part", "-")[1].cast("int")
        return Window.partitionBy(*self._within).orderBy(
            task_id, length("_part"), "_part"
        )


def number_presorted_rows(
    lines: DataFrame, group_keys: Sequence[str], name: str = "line_no"
) -> DataFrame:
    """Number each group's rows in a report read back from storage, without re-sorting it."""
    return _PresortedRows(lines, group_keys).numbered(name)


def number_rows(
    table: DataFrame,
    order_by: Sequence[ColumnOrName],
    group_keys: Sequence[str] = (),
    name: str = "line_no",
) -> DataFrame:
    """Add consecutive 1-based row numbers, globally or per ``group_keys`` group."""
    return SortedRows(table, order_by, group_keys).numbered(name)


def with_previous(
    table: DataFrame,
    columns: Sequence[str],
    order_by: Sequence[ColumnOrName],
    group_keys: Sequence[str],
) -> DataFrame:
    """Add ``previous``, a struct of ``columns`` from the group's previous row; null for the first.

    Small groups use a regular window, so only skewed groups incur the range sort.
    """
    non_skewed_df, skewed_df = SkewAwareRows(materialize(table), group_keys).split()
    window = Window.partitionBy(*group_keys).orderBy(*order_by)
    result = non_skewed_df.withColumn("previous", lag(struct(*columns)).over(window))
    if skewed_df is None:
        return result
    return result.unionByName(
        SortedRows(skewed_df, order_by, group_keys).with_previous(columns)
    )
