"""Document quality classifier using a conditional random field (CRF) to label lines good or bad."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, broadcast, col, length, xxhash64

from spendsift.functions.columns import evaluate_once
from spendsift.llm.batches import (
    build_binary_array,
    flatten_binary_array,
    build_list_array,
    sizes_to_offsets,
    find_run_starts,
    split_words,
    text_udf,
)
from spendsift.llm.crf import ChainCrf, fit_crf
from spendsift.llm.documents import doc_id
from spendsift.llm.scratch import ScratchStore

QUALITY_THRESHOLD = 0.7
# Byte classes whose frequency within a line is used as a feature.
_BYTE_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,;:",
    "!?",
    "\"'()-/",
    "#$%&*+<=>@[\\]^_`{|}~",
)
_BYTE_CLASS_LOOKUP = bytes(
    next(
        (
            class_id
            for class_id, chars in enumerate(_BYTE_CLASSES)
            if chr(code) in chars
        ),
        255,
    )
    for code in range(256)
)
_NUM_LINE_FEATURES = len(_BYTE_CLASSES) + 7
_FEATURE_TYPE = np.dtype("<f4")
_SCORE_SCHEMA = "struct<score: double, line_scores: array<float>>"


@dataclass(frozen=True)
class QualityModel:
    """A fitted CRF and its feature standardization parameters, a few hundred bytes in total."""

    crf: ChainCrf
    centre: np.ndarray
    scale: np.ndarray

    def assess(self, text: Column) -> Column:
        """Return a struct of ``line_scores`` and ``score``, their mean weighted by line length.

        A line's score is the marginal probability that it is good. Blank lines are not scored, and
        a null or blank text scores 0.
        """
        return text_udf(self._assess, _SCORE_SCHEMA)(text)

    def _assess(self, texts: pa.Array) -> pa.Array:
        features, doc_indices, line_sizes = extract_line_features(texts)
        line_counts = np.bincount(doc_indices, minlength=len(texts))
        context_features = _add_context_features(
            (features - self.centre) / self.scale, line_counts
        )
        line_probs = self.crf.marginals(context_features, line_counts)
        doc_sizes = np.bincount(doc_indices, line_sizes, len(texts))
        scores = np.bincount(
            doc_indices, line_probs * line_sizes, len(texts)
        ) / np.maximum(doc_sizes, 1)
        line_scores = build_list_array(
            line_probs.astype(np.float32), doc_indices, len(texts)
        )
        return pa.StructArray.from_arrays(
            [scores, line_scores], ["score", "line_scores"]
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 10_000,
    max_lines: int = 200_000,
) -> QualityModel:
    """Fit a quality model on the documents in ``labels`` (``doc_id``, ``quality`` 0 or 1).

    Training uses a hash-based sample of at most ``max_documents`` whole documents and ``max_lines``
    lines. Lines inherit their document's label, except that a line of a bad document is relabelled
    good if an initial model without context features predicts it is. This gives the CRF label
    transitions to learn from.

    Null ids, null labels and documents with conflicting labels are ignored. With no training
    examples, the model accepts every text that contains a word.
    """
    valid_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy(doc_id())
        .agg(avg("quality").alias("quality"))
        .filter(col("quality").isin(0, 1))
        .join(docs.select(doc_id()), "doc_id", "left_semi")
    )
    sampled_labels = valid_labels.orderBy(xxhash64("doc_id")).limit(max_documents)
    examples = docs.select(doc_id(), "text").join(broadcast(sampled_labels), "doc_id")
    features, line_counts, doc_labels = _collect_examples(
        examples, max_documents, max_lines
    )

    centre = np.zeros(_NUM_LINE_FEATURES)
    scale = np.ones(_NUM_LINE_FEATURES)
    if len(features):
        centre = features.mean(axis=0)
        scale = features.std(axis=0) + 0.1
    features = (features - centre) / scale
    line_labels = np.repeat(doc_labels, line_counts)
    ones = np.ones(len(features), np.int64)
    features_with_bias = np.column_stack([features, ones])
    predicted_good = (
        fit_crf(features_with_bias, ones, line_labels).marginals(
            features_with_bias, ones
        )
        > 0.5
    )
    crf = fit_crf(
        _add_context_features(features, line_counts),
        line_counts,
        line_labels | predicted_good,
    )
    return QualityModel(crf, centre, scale)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``line_scores``, using only the text and no shuffle.

    A null or blank text scores 0. Returns one row per input row, including duplicates and null ids.
    """
    texts = docs.select(doc_id(), "text")
    return evaluate_once(texts, found=model.assess(col("text"))).select(
        "doc_id", "found.*"
    )


def filter_by_quality_score(
    docs: DataFrame, model: QualityModel, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Return the rows whose quality score is at least ``threshold``."""
    return docs.filter(model.assess(col("text"))["score"] >= threshold)


def extract_line_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the features, document index and total word bytes of each non-blank line."""
    words = split_words(texts)
    if not len(words.values):
        empty = np.empty(0, np.int64)
        return np.empty((0, _NUM_LINE_FEATURES), _FEATURE_TYPE), empty, empty
    newlines = np.flatnonzero(
        np.frombuffer(flatten_binary_array(texts)[0], np.uint8) == ord("\n")
    )
    line_first_words = np.union1d(
        np.searchsorted(words.starts, newlines), words.first_words
    )[:-1]
    n_words = np.diff(line_first_words, append=len(words.values))
    line_indices = np.repeat(np.arange(len(line_first_words)), n_words)

    word_bytes, word_offsets = flatten_binary_array(words.values)
    byte_classes = np.frombuffer(word_bytes.translate(_BYTE_CLASS_LOOKUP), np.uint8)
    starts = word_offsets[line_first_words]
    ends = word_offsets[line_first_words + n_words]
    line_sizes = ends - starts
    class_counts = [
        np.diff(
            np.searchsorted(np.flatnonzero(byte_classes == class_id), ends), prepend=0
        )
        for class_id in range(len(_BYTE_CLASSES))
    ]

    def compute_repeat_ratio(line_word_keys: np.ndarray) -> np.ndarray:
        return 1 - np.bincount(line_indices[find_run_starts(line_word_keys)]) / n_words

    line_word_keys = (
        line_indices << 32 | words.values.dictionary_encode().indices.to_numpy()
    )
    features = [
        *(np.sqrt(count / line_sizes) for count in class_counts),
        n_words / (n_words + 20),
        np.tanh(line_sizes / n_words / 16),
        compute_repeat_ratio(line_word_keys),
        compute_repeat_ratio(np.sort(line_word_keys)) ** 2,
        byte_classes[starts] == 0,
        byte_classes[ends - 1] == 2,
        byte_classes[ends - 1] == 3,
    ]
    return (
        np.column_stack(features).astype(_FEATURE_TYPE),
        words.owners[line_first_words],
        line_sizes,
    )


def _add_context_features(features: np.ndarray, line_counts: np.ndarray) -> np.ndarray:
    """Concatenate each line's features and bias term with those of the previous and next lines."""
    current = np.column_stack([features, np.ones(len(features))])
    previous = np.roll(current, 1, axis=0)
    following = np.roll(current, -1, axis=0)
    doc_offsets = sizes_to_offsets(line_counts[line_counts > 0])
    previous[doc_offsets[:-1]] = following[doc_offsets[1:] - 1] = 0
    return np.hstack([current, previous, following])


def _collect_examples(
    examples: DataFrame, max_documents: int, max_lines: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Collect the line features, line counts and labels of the examples that fit the limits."""
    row_bytes = _NUM_LINE_FEATURES * _FEATURE_TYPE.itemsize

    def serialize_features(texts: pa.Array) -> pa.Array:
        features, doc_indices, _ = extract_line_features(texts)
        offsets = (
            sizes_to_offsets(np.bincount(doc_indices, minlength=len(texts))) * row_bytes
        )
        return build_binary_array(features.tobytes(), offsets).cast(pa.binary())

    with ScratchStore(examples.sparkSession) as scratch:
        features_col = text_udf(serialize_features, "binary")(col("text")).alias(
            "features"
        )
        sample_key = xxhash64("doc_id", "text").alias("draw")
        featurized = scratch.store(
            examples.select(sample_key, "quality", features_col).distinct()
        )
        sizes = (
            featurized.select("draw", length("features"))
            .orderBy("draw")
            .limit(max_documents)
        )
        remaining_bytes, selected_keys = max_lines * row_bytes, []
        for key, size in sizes.collect():
            if size <= remaining_bytes:
                remaining_bytes -= size
                selected_keys.append(key)
        key_table = pa.table({"draw": pa.array(selected_keys, pa.int64())})
        sample = featurized.join(
            broadcast(examples.sparkSession.createDataFrame(key_table)), "draw"
        )
        sample = sample.toArrow().sort_by("draw")
    data, offsets = flatten_binary_array(sample["features"].combine_chunks())
    features = (
        np.frombuffer(data, _FEATURE_TYPE)
        .reshape(-1, _NUM_LINE_FEATURES)
        .astype(np.float64)
    )
    return (
        features,
        np.diff(offsets) // row_bytes,
        sample["quality"].to_numpy().astype(np.int64),
    )
