"""Document likelihood under a unigram subword model, marginalized over all segmentations.

Pieces never cross word boundaries, so a text's lattice is a chain of word lattices and its marginal
probability is the product of theirs. The forward algorithm therefore runs once per distinct word in
the corpus. Scores for the most frequent words, which would skew a join, are broadcast up to a size
limit; the remaining words are looked up with a join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    floor,
    length,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
)

from spendsift.functions.columns import evaluate_once
from spendsift.llm.batches import build_list_array, split_batches, split_words, text_udf
from spendsift.llm.documents import doc_id
from spendsift.llm.lattice import Lattice, PieceVocabulary
from spendsift.llm.scratch import ScratchStore, keep

SMOOTHING = 0.5
_COUNT_SLICE_BYTES = 8 * 2**20
_LATTICE_BYTES = 2**17
_BYTES_PER_ENTRY = 32
_SUM_COLUMNS = ("n_known", "base_score", "score")
_PARTIAL_SCORE_SCHEMA = (
    "struct<n_words: bigint, n_known: double, base_score: double, score: double, "
    "rare_words: array<binary>>"
)


def score_likelihood(
    docs: DataFrame,
    vocabulary: PieceVocabulary,
    held_out: Column | None = None,
    adaptation_steps: int = 2,
    broadcast_bytes: int = 16 * 2**20,
) -> DataFrame:
    """Compute each document's log10 probability under the subword model and a word-count baseline.

    Text is split on ASCII whitespace, A to Z are lowercased, and one end token is appended.
    ``score`` comes from the subword lattice. The vocabulary's pieces are fixed; its scores weight
    the lattice and serve as the prior for ``adaptation_steps`` of expectation maximization (EM) on
    all documents that are not ``held_out``. With zero steps they are used unchanged. ``base_score``
    uses smoothed counts over the ``train_tokens`` training tokens. ``n_known`` is how many of the
    document's ``n_tokens`` occur in the training data.

    Null or blank text contains only the end token. Every input row is counted and scored, including
    duplicates and rows with a null id. Without training rows, the vocabulary's original scores are
    used. Empty input produces empty output.
    """
    is_held_out = lit(False) if held_out is None else coalesce(held_out, lit(False))
    texts = docs.select(
        doc_id(), is_held_out.alias("held_out"), col("text").cast("binary")
    )
    with ScratchStore(docs.sparkSession) as scratch:
        word_counts = scratch.store(count_words(texts))
        n_train_docs = texts.filter(~col("held_out")).count()
        totals = word_counts.agg(F.sum("trained"), count_if(col("trained") > 0)).first()
        n_train_tokens = (totals[0] or 0) + n_train_docs
        n_distinct = totals[1] + (n_train_docs > 0)
        smoothed_total = n_train_tokens + SMOOTHING * (n_distinct + 1)
        end_prob = (n_train_docs + SMOOTHING) / (n_train_tokens + 2 * SMOOTHING)

        log_probs = adapt_scores(word_counts, vocabulary, adaptation_steps)
        word_log_prob = word_log10_likelihood(
            col("text"), vocabulary._replace(log_probs=log_probs)
        )
        word_scores = scratch.store(
            word_counts.select(
                col("text").alias("word"),
                "occurrences",
                (col("trained") > 0).cast("double").alias("n_known"),
                log10((col("trained") + SMOOTHING) / smoothed_total).alias(
                    "base_score"
                ),
                (word_log_prob + math.log10(1 - end_prob)).alias("score"),
            )
        )
        doc_scores = keep(
            _sum_word_scores(texts, word_scores, broadcast_bytes, scratch)
        )
    return doc_scores.select(
        "doc_id",
        "held_out",
        (col("n_words") + 1).alias("n_tokens"),
        (col("n_known").cast("long") + int(n_train_docs > 0)).alias("n_known"),
        lit(n_train_tokens).cast("long").alias("train_tokens"),
        (
            col("base_score") + math.log10((n_train_docs + SMOOTHING) / smoothed_total)
        ).alias("base_score"),
        (col("score") + math.log10(end_prob)).alias("score"),
    )


def count_words(texts: DataFrame) -> DataFrame:
    """Count each word (``text``) overall (``occurrences``) and in training rows (``trained``)."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _COUNT_SLICE_BYTES):
            words = split_words(batch["text"], lower=True)
            encoded = words.values.dictionary_encode()
            word_ids = encoded.indices.to_numpy()
            n_distinct = len(encoded.dictionary)
            is_training = np.repeat(
                ~batch["held_out"].to_numpy(zero_copy_only=False), words.counts
            )
            yield pa.record_batch(
                {
                    "text": encoded.dictionary.cast(pa.binary()),
                    "occurrences": np.bincount(word_ids, minlength=n_distinct),
                    "trained": np.bincount(word_ids[is_training], minlength=n_distinct),
                }
            )

    counts = texts.mapInArrow(
        count_partition, "text binary, occurrences long, trained long"
    )
    return counts.groupBy("text").sum("occurrences", "trained").toDF(*counts.columns)


def adapt_scores(
    words: DataFrame, vocabulary: PieceVocabulary, steps: int
) -> np.ndarray:
    """Return the piece log probabilities after ``steps`` EM iterations on ``words``.

    The vocabulary's scores act as a prior with a total weight of one pseudo-count per piece. Each
    iteration collects one value per piece to the driver.
    """
    log_probs = vocabulary.log_probs
    prior_counts = np.exp(log_probs) * len(log_probs)
    for _ in range(steps):
        train_words = words.filter(col("trained") > 0)
        counts = prior_counts + _compute_expected_counts(
            train_words, vocabulary._replace(log_probs=log_probs)
        )
        log_probs = np.log(counts / counts.sum())
    return log_probs


def word_log10_likelihood(word: Column, vocabulary: PieceVocabulary) -> Column:
    """Return the log10 probability of a space followed by ``word``, summed over segmentations."""
    _, log_probs, branches, piece_at = vocabulary

    def score_words(words: pa.Array) -> pa.Array:
        log_likelihoods = Lattice(words, branches, piece_at).log_likelihoods(log_probs)
        return pa.array(log_likelihoods / math.log(10))

    return text_udf(score_words, "double", _LATTICE_BYTES)(word)


def _compute_expected_counts(
    words: DataFrame, vocabulary: PieceVocabulary
) -> np.ndarray:
    _, log_probs, branches, piece_at = vocabulary

    def run_e_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(log_probs))
        for batch in split_batches(batches, _LATTICE_BYTES):
            lattice = Lattice(batch["text"], branches, piece_at)
            counts += lattice.expected_uses(log_probs, batch["trained"].to_numpy())
        yield pa.record_batch(
            {"piece": np.flatnonzero(counts), "uses": counts[counts != 0]}
        )

    partial_counts = words.select("text", "trained").mapInArrow(
        run_e_step, "piece long, uses double"
    )
    piece_ids, counts = partial_counts.groupBy("piece").sum("uses").toArrow().columns
    return np.bincount(piece_ids.to_numpy(), counts.to_numpy(), len(log_probs))


def _sum_word_scores(
    texts: DataFrame,
    word_scores: DataFrame,
    broadcast_bytes: int,
    scratch: ScratchStore,
) -> DataFrame:
    """Return each row's ``n_words`` and the ``word_scores`` metrics summed over its words."""
    frequent_words = (
        _select_frequent_words(word_scores, broadcast_bytes)
        .select("word", *_SUM_COLUMNS)
        .toArrow()
    )
    broadcast_scores = texts.sparkSession.sparkContext.broadcast(
        frequent_words.combine_chunks()
    )

    def sum_frequent_scores(batch: pa.Array) -> pa.Array:
        words = split_words(batch, lower=True)
        values = words.values.cast(pa.binary())
        row_indices = words.owners
        lookup_indices = (
            pc.index_in(values, broadcast_scores.value["word"]).fill_null(-1).to_numpy()
        )
        is_frequent = lookup_indices >= 0
        is_rare = lookup_indices < 0
        metrics = (
            broadcast_scores.value[name].to_numpy()[lookup_indices[is_frequent]]
            for name in _SUM_COLUMNS
        )
        sums = [
            np.bincount(row_indices[is_frequent], metric, len(batch)).astype(float)
            for metric in metrics
        ]
        rare_words = build_list_array(
            values.filter(is_rare), row_indices[is_rare], len(batch)
        )
        field_names = ["n_words", *_SUM_COLUMNS, "rare_words"]
        return pa.StructArray.from_arrays(
            [words.counts, *sums, rare_words], field_names
        )

    frequent_sums = text_udf(
        sum_frequent_scores, _PARTIAL_SCORE_SCHEMA, _COUNT_SLICE_BYTES
    )(col("text"))
    row_id = monotonically_increasing_id().alias("row")
    partial_scores = scratch.store(
        evaluate_once(texts, sums=frequent_sums).select(
            row_id, "doc_id", "held_out", "sums.*"
        )
    )
    rare_scores = partial_scores.select(
        "row", explode("rare_words").alias("word")
    ).join(word_scores, "word")
    combined = partial_scores.drop("rare_words").unionByName(
        rare_scores.select("row", *_SUM_COLUMNS), True
    )
    return combined.groupBy("row").agg(
        *(F.max(name).alias(name) for name in ("doc_id", "held_out", "n_words")),
        *(F.sum(name).alias(name) for name in _SUM_COLUMNS),
    )


def _select_frequent_words(word_scores: DataFrame, budget_bytes: int) -> DataFrame:
    """Select the most frequent words that fit in ``budget_bytes``.

    Words are binned by frequency at half powers of two, and only whole bins are selected.
    """
    frequency_bin = floor(2 * log2("occurrences"))
    bin_sizes = (
        word_scores.groupBy(frequency_bin)
        .agg(F.sum(length("word") + _BYTES_PER_ENTRY))
        .collect()
    )
    for bin_index, size in sorted(bin_sizes, reverse=True):
        budget_bytes -= size
        if budget_bytes < 0:
            return word_scores.filter(frequency_bin > bin_index)
    return word_scores
