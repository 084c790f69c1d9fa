"""Streaming jobs that monitor daily load quality, unmatched merchants and re-exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    countDistinct,
    count_if,
    lit,
    struct,
    trunc,
)

from spendsift.functions.dates import utc_date
from spendsift.functions.money import share
from spendsift.operators import cleaning, signs
from spendsift.operators.expenses import with_merchant
from spendsift.operators.exports import EXPORT_KEY
from spendsift.operators.keywords import KeywordMatcher
from spendsift.schema import MONEY_COLUMNS, SOURCE_KEYS
from spendsift.sinks.store import PARTITION_COLUMN, TableStore, StoreTransaction
from spendsift.streaming.job import NUM_BUCKETS, StreamJob, touched_by
from spendsift.workspace import temporary_tables


class LoadQualityStream(StreamJob):
    """Maintains ``daily`` counts of ingested rows, invalid values and rule matches by UTC day.

    Distinct source counts are not additive across batches, so counts are stored per day and
    source, then re-aggregated for the days present in each batch.
    """

    result_table = "daily"

    def __init__(self, spark: SparkSession, path: str, keywords: KeywordMatcher):
        super().__init__(spark, path)
        self._keywords = keywords

    def apply(
        self, batch: DataFrame, store: TableStore, transaction: StoreTransaction
    ) -> None:
        flags = {
            "bad_money_rows": cleaning.count_invalid_amounts() > 0,
            "bad_date_rows": cleaning.count_invalid_dates() > 0,
            "matched_rows": col("winner").isNotNull(),
        }
        parsed = cleaning.with_parsed_dates(cleaning.with_parsed_amounts(batch))
        with_matches = self._keywords.with_winner(cleaning.clean_text(parsed))
        counts = with_matches.groupBy(
            utc_date("loaded_at").alias("load_date"), *SOURCE_KEYS
        ).agg(
            count("*").alias("rows_read"),
            *(count_if(flag).alias(name) for name, flag in flags.items()),
        )
        by_month = counts.withColumn(PARTITION_COLUMN, trunc("load_date", "month"))
        appended = transaction.append("by_source", by_month)
        history = touched_by(appended, transaction.read("by_source"))
        # Safe to collect: there is at most one row per calendar day.
        load_dates = [
            day for (day,) in appended.select("load_date").distinct().collect()
        ]
        daily = (
            history.filter(col("load_date").isin(load_dates))
            .groupBy("load_date")
            .agg(
                F.sum("rows_read").alias("rows_read"),
                countDistinct(*SOURCE_KEYS).alias("sources"),
                *(F.sum(name).alias(name) for name in flags),
            )
        )
        daily = daily.withColumn("matched_share", share("matched_rows", "rows_read"))
        transaction.upsert("daily", daily, ["load_date"])


class NewMerchantStream(StreamJob):
    """Maintains a ``queue`` of merchants that match no keyword rule, with their first occurrence.

    Keywords are matched per micro-batch, which allows joining a rulebook of any size.
    """

    result_table = "queue"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keywords: KeywordMatcher,
        buckets: int = NUM_BUCKETS,
    ):
        super().__init__(spark, path, buckets)
        self._keywords = keywords

    def apply(
        self, batch: DataFrame, store: TableStore, transaction: StoreTransaction
    ) -> None:
        with_matches = self._keywords.with_winner(cleaning.clean_text(batch))
        unmatched = with_merchant(with_matches.filter(col("winner").isNull())).dropna(
            subset="merchant"
        )
        occurrences = unmatched.select(
            "merchant",
            col("loaded_at").alias("first_seen"),
            col("loaded_at").alias("last_seen"),
            col("row_id").alias("first_row_id"),
            col("description_clean").alias("first_description"),
            lit(1).alias("rows_seen"),
        )
        with temporary_tables(self.spark) as materialize_temp:
            incoming = materialize_temp(self._merged(occurrences))
            existing = touched_by(incoming, store.read("queue", like=incoming))
            entries = incoming.unionByName(
                existing.join(incoming.select("merchant"), "merchant", "semi")
            )
            transaction.upsert(
                "queue", self._merged(entries), [PARTITION_COLUMN, "merchant"]
            )

    def _merged(self, entries: DataFrame) -> DataFrame:
        earliest = F.min(struct("first_seen", "first_row_id", "first_description"))
        merged = entries.groupBy("merchant").agg(
            earliest["first_seen"].alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            earliest["first_row_id"].alias("first_row_id"),
            earliest["first_description"].alias("first_description"),
            F.sum("rows_seen").alias("rows_seen"),
        )
        return self.in_buckets(merged, "merchant")


class ReexportStream(StreamJob):
    """Maintains the ``sources`` table, with one row per source summarizing its latest export.

    Spark's state store deduplicates redelivered rows and holds each export's running aggregates.
    Deduplication state is keyed by row, so a very large export does not skew a single task.
    """

    output_mode = "update"
    result_table = "sources"

    def prepare(self, feed: DataFrame) -> DataFrame:
        row_key = [*EXPORT_KEY, "source_row"]
        deduplicated = cleaning.with_parsed_amounts(
            feed.select(*row_key, *MONEY_COLUMNS).dropDuplicates(row_key)
        )
        metric_aggs = [count("*").alias("rows_read"), *signs.spending_aggs_by_mode()]
        exports = deduplicated.groupBy(*EXPORT_KEY).agg(
            *signs.sign_count_aggs(), *metric_aggs
        )
        return exports.withColumn("sign_mode", signs.sign_mode()).select(
            *EXPORT_KEY,
            "rows_read",
            "sign_mode",
            signs.select_metric_for_mode("expenses").alias("expenses"),
            (-signs.select_metric_for_mode("spend")).alias("total_amount"),
        )

    def apply(
        self, batch: DataFrame, store: TableStore, transaction: StoreTransaction
    ) -> None:
        appended = transaction.append("exports", self.in_buckets(batch, "source_dir"))
        # An export's metrics are appended each time it grows, so the highest row count is current.
        metric_columns = ["rows_read", "sign_mode", "expenses", "total_amount"]
        latest = F.max(struct("exported_at", *metric_columns))
        sources = (
            touched_by(appended, transaction.read("exports"))
            .join(appended.select(*SOURCE_KEYS), list(SOURCE_KEYS), "left_semi")
            .groupBy(*SOURCE_KEYS)
            .agg(
                latest["exported_at"].alias("exported_at"),
                countDistinct("exported_at").alias("exports_seen"),
                *(latest[name].alias(name) for name in metric_columns),
            )
        )
        transaction.upsert("sources", sources, SOURCE_KEYS)
