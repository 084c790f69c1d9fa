"""Pipeline that turns raw documents into training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
``sf_dir`` is the directory containing the ``documents``, ``labels`` and ``benchmark`` tables. All
stages except the last preserve their input columns, and empty input always yields empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from spendsift.llm.decontamination import remove_contamination
from spendsift.llm.line_dedup import drop_repeated_lines
from spendsift.llm.quality_classifier import filter_by_quality_score
from spendsift.llm.queries import quality_model, read_table, sequence_report
from spendsift.llm.scratch import ScratchStore
from spendsift.llm.simhash import drop_near_duplicates


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the line classifier, including null and blank texts.

    Each row is evaluated independently.
    """
    return filter_by_quality_score(docs, quality_model(spark, sf_dir))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence in each set of near-duplicates.

    All rows are retained, even if their text becomes empty. Null texts stay null, and duplicate
    rows receive the same edits.
    """
    return _recompute_n_chars(drop_repeated_lines(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping one row with the smallest ID per SimHash cluster.

    Texts with no words form a single cluster.
    """
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove benchmark passages and drop unrecoverable documents. Null texts are retained."""
    benchmark_df = read_table(spark, sf_dir, "benchmark")
    return _recompute_n_chars(remove_contamination(docs, benchmark_df, window_words=10))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each row into power-of-two-length sequences. A null text yields only its end token."""
    return sequence_report(docs)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build training sequences from ``documents``, checkpointing each stage to Parquet."""
    scratch = ScratchStore(spark)
    docs = read_table(spark, sf_dir, "documents")
    for stage_index, (_, stage) in enumerate(STAGES):
        previous_docs = docs
        docs = scratch.store(stage(spark, docs, sf_dir))
        if stage_index:
            scratch.drop(previous_docs)
    return docs


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )
