"""Detect and remove benchmark contamination using an FM-index per training shard.

Each task splits its documents into shards, indexes the words of one shard at a time and searches
it for every benchmark window (word n-gram). The search needs no shuffle. The benchmark is
broadcast in blocks of bounded size, with one pass over the corpus per block.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat,
    length,
    lit,
    sort_array,
)

from spendsift.functions.columns import evaluate_once
from spendsift.llm.batches import (
    TokenizedBatch,
    build_list_array,
    concat_ranges,
    find_run_starts,
    split_words,
    text_udf,
)
from spendsift.llm.documents import (
    SPANS_SCHEMA,
    doc_id,
    document_key,
    restored,
    alias_passthrough_columns,
    remove_spans,
)
from spendsift.llm.fm_index import FmIndex
from spendsift.llm.scratch import ScratchStore, keep

# Every non-alphanumeric ASCII character is a word separator.
SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
SHARD_BYTES = 4 * 2**20
BLOCK_BYTES = 16 * 2**20
_BYTES_PER_ITEM = 64
_MATCH_SCHEMA = f"struct<n_words: bigint, n_hit: bigint, item_ids: array<string>, spans: {SPANS_SCHEMA}>"
# FM-index symbols. Benchmark words missing from the shard map to ``_ABSENT``, which never matches.
_DOCUMENT_END, _ABSENT, _FIRST_WORD = 1, 2, 3


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, sorted ``item_ids`` and ``spans`` per document.

    A window is ``window_words`` consecutive words of a ``benchmark`` item (``item_id``, ``text``),
    or the whole item if it is shorter. Matching ignores ASCII case. Every word in a matching window
    counts as a hit, and consecutive hits are merged into one span of byte offsets to remove.

    Null texts have no words. Items with a null id produce hits but are omitted from ``item_ids``,
    which is deduplicated. Each input row yields one output row, including duplicates and rows with
    a null id. Empty input yields empty output.
    """
    texts_df = docs.select(doc_id(), "text")
    matches_df = _match_benchmark(
        texts_df, benchmark, window_words, shard_bytes, block_bytes
    )
    item_ids = sort_array(array_distinct("found.item_ids")).alias("item_ids")
    return matches_df.select(
        "doc_id", "found.n_words", "found.n_hit", item_ids, "found.spans"
    )


def remove_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove the spans reported by ``find_contamination``, leaving clean rows unchanged.

    An edited document is dropped if no words remain, or if removing a span creates a new match
    from the surrounding words. The result therefore contains no benchmark window.
    """
    match_args = benchmark, window_words, shard_bytes, block_bytes
    text, n_hit = col("text"), col("found.n_hit")
    keyed_df = docs.select(
        document_key(), *alias_passthrough_columns(docs), text.cast("binary")
    )
    with ScratchStore(docs.sparkSession) as scratch:
        contaminated_df = _match_benchmark(
            keyed_df.select("document", "text"), *match_args
        ).filter(n_hit > 0)
        contaminated_df = contaminated_df.select(
            "document", "found.spans", "text"
        ).dropDuplicates(["document"])
        cleaned_df = scratch.store(
            contaminated_df.withColumn("text", remove_spans(text, col("spans")))
        )
        is_retained = ((n_hit == 0) & (col("found.n_words") > 0)).alias("is_saved")
        edits_df = keep(
            _match_benchmark(cleaned_df, *match_args).select(
                "document", "spans", is_retained
            )
        )
    retained_df = keyed_df.join(edits_df, "document", "left").filter(
        coalesce("is_saved", lit(True))
    )
    return restored(retained_df, docs, remove_spans(text, col("spans")).cast("string"))


def _match_benchmark(
    df: DataFrame,
    benchmark: DataFrame,
    window_words: int,
    shard_bytes: int,
    block_bytes: int,
) -> DataFrame:
    """Add a ``found`` column with the matches in ``text``, merged across all benchmark blocks."""
    if window_words < 1:
        raise ValueError("A window needs at least one word.")
    scratch = ScratchStore(df.sparkSession)
    df = df.withColumn("found", lit(None).cast(_MATCH_SCHEMA))
    block = checkpoint_df = None
    for items in _iter_benchmark_blocks(benchmark, block_bytes):
        if block is not None:
            df = scratch.store(df)
            block.destroy()
            if checkpoint_df is not None:
                scratch.drop(checkpoint_df)
            checkpoint_df = df
        block = df.sparkSession.sparkContext.broadcast(items)
        search_udf = text_udf(
            partial(_search_shard, block, window_words), _MATCH_SCHEMA, shard_bytes
        )
        df = evaluate_once(df, more=search_udf(col("text"), col("found.spans")))
        item_ids = coalesce(concat("found.item_ids", "more.item_ids"), "more.item_ids")
        merged_matches = col("more").withField("item_ids", item_ids)
        df = df.withColumn("found", merged_matches).drop("more")
    return df


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield one or more blocks of items, each exceeding ``block_bytes`` by at most one item."""
    schema = pa.schema({"item_id": pa.string(), "text": pa.binary()})
    items_df = benchmark.select(
        col("item_id").cast("string"), col("text").cast("binary")
    )
    block, size = [], 0
    for item_id, text in items_df.filter(length("text") > 0).toLocalIterator():
        if size >= block_bytes:
            yield pa.RecordBatch.from_pylist(block, schema)
            block, size = [], 0
        block.append({"item_id": item_id, "text": bytes(text)})
        size += len(text) + len(item_id or "") + _BYTES_PER_ITEM
    yield pa.RecordBatch.from_pylist(block, schema)


def _search_shard(
    block: Broadcast, window_words: int, texts: pa.Array, earlier_spans: pa.Array
) -> pa.Array:
    items = block.value
    words = split_words(texts, SEPARATORS, lower=True)
    text_indices = words.owners
    encoded = words.values.dictionary_encode()
    symbols = encoded.indices.to_numpy() + _FIRST_WORD
    text_ends = words.first_words[1:]
    index = FmIndex(
        np.insert(symbols, text_ends, _DOCUMENT_END),
        len(encoded.dictionary) + _FIRST_WORD,
    )

    item_words = split_words(items["text"], SEPARATORS, lower=True)
    item_word_ids = pc.index_in(item_words.values, encoded.dictionary).fill_null(
        _ABSENT - _FIRST_WORD
    )
    window_items, window_starts, lengths = _build_windows(item_words, window_words)
    rows, counts = index.search(
        item_word_ids.to_numpy() + _FIRST_WORD, window_starts, lengths
    )

    # Deduplicate identical windows across items so that each phrase is located only once.
    matched_windows = np.stack([rows, counts, lengths], axis=1)[counts > 0]
    phrases, window_phrase_ids = np.unique(matched_windows, axis=0, return_inverse=True)
    match_phrase_ids = np.repeat(np.arange(len(phrases)), phrases[:, 1])
    positions = index.locate(concat_ranges(phrases[:, 0], phrases[:, 1]))
    match_text_indices = np.searchsorted(
        text_ends + np.arange(len(text_ends)), positions
    )
    match_starts = positions - match_text_indices

    earlier_starts, earlier_ends = _spans_to_word_ranges(words, earlier_spans)
    range_starts = np.concatenate([match_starts, earlier_starts])
    range_ends = np.concatenate(
        [match_starts + phrases[match_phrase_ids, 2], earlier_ends]
    )
    size = len(text_indices) + 1
    coverage = np.cumsum(
        np.bincount(range_starts, minlength=size)
        - np.bincount(range_ends, minlength=size)
    )
    hit_words = np.flatnonzero(coverage)

    hit_texts, hit_items = _join_on_phrase(
        (match_phrase_ids, match_text_indices),
        (window_phrase_ids.ravel(), window_items[counts > 0]),
    )
    item_ids = items["item_id"].take(hit_items)
    has_id = item_ids.is_valid().to_numpy(zero_copy_only=False)
    fields = {
        "n_words": pa.array(words.counts),
        "n_hit": pa.array(np.bincount(text_indices[hit_words], minlength=len(texts))),
        "item_ids": build_list_array(
            item_ids.drop_null(), hit_texts[has_id], len(texts)
        ),
        "spans": _merge_hit_spans(words, hit_words, text_indices[hit_words]),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _build_windows(
    words: TokenizedBatch, window_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the item index, start word index and length of every window."""
    lengths = np.minimum(words.counts, window_words)
    window_counts = np.where(lengths > 0, words.counts - lengths + 1, 0)
    item_indices = np.repeat(np.arange(len(window_counts)), window_counts)
    return (
        item_indices,
        concat_ranges(words.first_words[:-1], window_counts),
        lengths[item_indices],
    )


def _join_on_phrase(
    phrase_texts: tuple[np.ndarray, np.ndarray],
    phrase_items: tuple[np.ndarray, np.ndarray],
) -> np.ndarray:
    """Return the sorted, distinct (text, item) index pairs that share a phrase."""
    phrases, texts = np.unique(np.stack(phrase_texts), axis=1)
    item_phrases, items = np.unique(np.stack(phrase_items), axis=1)
    starts = np.searchsorted(item_phrases, phrases)
    counts = np.searchsorted(item_phrases, phrases, "right") - starts
    return np.unique(
        np.stack([np.repeat(texts, counts), items[concat_ranges(starts, counts)]]),
        axis=1,
    )


def _spans_to_word_ranges(
    words: TokenizedBatch, spans: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Convert byte spans to start (inclusive) and end (exclusive) word indices."""
    counts = pc.list_value_length(spans).fill_null(0).to_numpy()
    text_offsets = np.repeat(words.text_starts[:-1], counts)
    starts, ends = (
        text_offsets + bound.to_numpy() for bound in spans.flatten().flatten()
    )
    return np.searchsorted(words.starts, starts), np.searchsorted(words.starts, ends)


def _merge_hit_spans(
    words: TokenizedBatch, hit_words: np.ndarray, text_indices: np.ndarray
) -> pa.Array:
    """Merge consecutive hit words into spans, with byte offsets relative to each text."""
    run_starts = find_run_starts(hit_words - np.arange(len(hit_words)), text_indices)
    first_words = hit_words[run_starts]
    last_words = first_words + np.diff(run_starts, append=len(hit_words)) - 1
    text_offsets = words.text_starts[text_indices[run_starts]]
    spans = pa.StructArray.from_arrays(
        [
            words.starts[first_words] - text_offsets,
            words.ends[last_words] - text_offsets,
        ],
        ["start", "end"],
    )
    return build_list_array(spans, text_indices[run_starts], len(words.counts))
