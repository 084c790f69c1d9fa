"""Tokenize text on executors using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer, pre_tokenizers

from spendsift.llm.batches import (
    sizes_to_offsets,
    concat_ranges,
    split_batches,
    split_words,
    text_udf,
)

# Split patterns that never match whitespace, so no token can span two words.
_WORD_SEPARABLE_PATTERNS = (
    r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+",
)
# Normalizers whose output for a word does not depend on neighboring words.
_WORD_SEPARABLE_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "NFD"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
# After lowercasing, the patterns above split such a word into two pre-tokens: its letters and
# any trailing punctuation.
_PLAIN_WORD = r"^([a-z]+)([!#$%&*,.:;?]*)$"
_CACHE_BYTES = 28 * 2**20
_SLICE_BYTES = 2 * 2**20
# Uncached words are encoded in batches of this size, joined into one string with an end marker
# after each word.
_WORDS_PER_STRING = 256
_END_MARKER = b" ` "


def resolve_vocabulary_path(name: str) -> str:
    """Return the path of ``name`` in the folder set by the TOKENIZER_DIR environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class TokenEncoder:
    """Encodes each document as token ids, without adding special tokens, and appends ``end_id``.

    The tokenizer file is read once on the driver and broadcast; its size scales with the
    vocabulary. If tokens are guaranteed not to span whitespace, each worker caches encodings by
    word to avoid re-encoding repeated words.
    """

    def __init__(self, spark: SparkSession, tokenizer_file: str, end_id: int):
        definition = Path(tokenizer_file).read_text(encoding="utf-8")
        max_id = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
        self.end_id = end_id
        self.dtype = np.dtype("<u2" if max_id < 2**16 else "<u4")
        self.is_word_bound = _is_word_separable(json.loads(definition))
        self._shared = spark.sparkContext.broadcast({"definition": definition})

    def encode(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Yield batch slices, each with its concatenated token ids and per-document offsets."""
        # Workers retain broadcast values across tasks, so a cache stored there is reused too.
        state = self._shared.value
        if "cache" not in state:
            state["cache"] = _WordCache(state["definition"], self.dtype)
        cache = state["cache"]
        for batch in split_batches(batches, _SLICE_BYTES):
            if self.is_word_bound:
                words = split_words(batch["text"])
                ids, word_offsets = cache.encode(words.values)
                offsets = word_offsets[words.first_words]
            else:
                ids_per_doc = list(map(cache.ids_of, batch["text"].to_pylist()))
                ids = np.concatenate(ids_per_doc)
                offsets = sizes_to_offsets(list(map(len, ids_per_doc)))
            yield batch, np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
                len(offsets)
            )


class _WordCache:
    """Per-worker cache of token ids by word.

    When full, it evicts the newer half of its entries, which tend to be the rarer words.
    """

    def __init__(self, definition: str, dtype: np.dtype):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        model_only = Tokenizer(tokenizer.model)
        model_only.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        self.ids_of = partial(_encode_text, tokenizer, dtype=dtype)
        self._ids_of_units = partial(_encode_text, model_only, dtype=dtype)
        self._knows_plain_words = _knows_plain_words(json.loads(definition))
        self._words = pa.chunked_array([], pa.large_binary())
        self._ids = np.empty(0, dtype)
        self._offsets = np.zeros(1, np.int64)

    def encode(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``words`` and the per-word offsets."""
        while len(self._words) and self._words.nbytes + self._ids.nbytes > _CACHE_BYTES:
            num_retained = len(self._words) // 2
            self._words, self._offsets = (
                self._words[:num_retained],
                self._offsets[: num_retained + 1],
            )
            self._ids = self._ids[: self._offsets[-1]]
        dict_encoded = words.dictionary_encode()
        distinct = dict_encoded.dictionary
        hit_positions = pc.index_in(self._words, distinct).fill_null(-1).to_numpy()
        cache_indices = np.full(len(distinct), -1)
        cache_indices[hit_positions[hit_positions >= 0]] = np.flatnonzero(
            hit_positions >= 0
        )

        misses = np.flatnonzero(cache_indices < 0)
        if self._knows_plain_words:
            # Fast path: plain words skip normalization and pre-tokenization, which account for
            # most of the tokenizer's cost.
            lowered = pc.ascii_lower(distinct.take(misses).view(pa.large_string()))
            is_plain = pc.match_substring_regex(lowered, _PLAIN_WORD).to_numpy(
                zero_copy_only=False
            )
            pretokenized = pc.replace_substring_regex(
                lowered.filter(is_plain), _PLAIN_WORD, r"\1 \2"
            )
            plain_misses = misses[is_plain]
            misses = misses[~is_plain]
            cache_indices[plain_misses] = self._add(
                distinct.take(plain_misses), pretokenized, self._ids_of_units
            )
        cache_indices[misses] = self._add(
            distinct.take(misses), distinct.take(misses), self.ids_of
        )

        word_indices = dict_encoded.indices.to_numpy()
        starts = self._offsets[cache_indices]
        ends = self._offsets[cache_indices + 1]
        sizes = (ends - starts)[word_indices]
        return self._ids[concat_ranges(starts[word_indices], sizes)], sizes_to_offsets(
            sizes
        )

    def _add(
        self, words: pa.Array, texts: pa.Array, encode_fn: Callable[[bytes], np.ndarray]
    ) -> np.ndarray:
        """Cache ``words`` with the token ids of their ``texts`` and return their cache indices."""
        if not len(words):
            return np.empty(0, np.int64)
        texts = texts.view(pa.large_binary())
        marker_ids = encode_fn(_END_MARKER)
        segments = [(self._ids, [len(self._ids)])]
        for start in range(0, len(texts), _WORDS_PER_STRING):
            batch = texts.slice(start, _WORDS_PER_STRING).to_pylist()
            ids = encode_fn(_END_MARKER.join([*batch, b""]))
            ends = np.flatnonzero(ids == marker_ids[0]) if len(marker_ids) == 1 else []
            if len(ends) == len(batch):
                segments.append((np.delete(ids, ends), np.diff(ends, prepend=-1) - 1))
            else:
                # The marker is not a single token, or a word contains it: encode word by word.
                segments.extend(
                    (word_ids, [len(word_ids)]) for word_ids in map(encode_fn, batch)
                )
        self._ids, sizes = map(np.concatenate, zip(*segments))
        self._offsets = np.concatenate([self._offsets[:-1], np.cumsum(sizes)])
        self._words = pa.chunked_array([*self._words.chunks, words])
        return np.arange(len(self._words) - len(words), len(self._words))


def crc32_of(ids: np.ndarray) -> int:
    """Return the CRC-32 of ``ids`` as little-endian uint32 values, regardless of their dtype."""
    return zlib.crc32(ids.astype("<u4"))


def ids_crc32(packed_ids: Column, dtype: np.dtype) -> Column:
    """Apply ``crc32_of`` to a binary column of token ids packed as ``dtype``."""

    def compute_checksums(values: pa.Array) -> pa.Array:
        return pa.array(
            [crc32_of(np.frombuffer(ids, dtype)) for ids in values.to_pylist()]
        )

    return text_udf(compute_checksums, "long")(packed_ids)


def _encode_text(tokenizer: Tokenizer, text: bytes, dtype: np.dtype) -> np.ndarray:
    strings = [text.decode(errors="replace")]
    return np.array(
        tokenizer.encode_batch_fast(strings, add_special_tokens=False)[0].ids, dtype
    )


def _is_word_separable(definition: dict) -> bool:
    """Return whether encoding a text is equivalent to encoding each word independently."""
    first, *rest = _get_stage_steps(definition, "pre_tokenizer") or [{"type": None}]
    drops_whitespace = first["type"] in ("Whitespace", "WhitespaceSplit") or first in [
        {
            "type": "Split",
            "pattern": {"Regex": pattern},
            "behavior": "Removed",
            "invert": True,
        }
        for pattern in _WORD_SEPARABLE_PATTERNS
    ]
    added_tokens = [token["content"] for token in definition.get("added_tokens", [])]
    return (
        drops_whitespace
        and all(step["type"] == "ByteLevel" for step in rest)
        and all(
            step in _WORD_SEPARABLE_NORMALIZERS
            for step in _get_stage_steps(definition, "normalizer")
        )
        and all(token.split() == [token] for token in added_tokens)
        and not definition["model"].get("dropout")
    )


def _knows_plain_words(definition: dict) -> bool:
    """Return whether a word-separable tokenizer supports the ``_PLAIN_WORD`` fast path.

    This requires that the pattern's two pre-tokens reach the model unchanged.
    """
    first, *rest = _get_stage_steps(definition, "pre_tokenizer") or [{"type": None}]
    return (
        first["type"] == "Split"
        and not any(
            step.get("add_prefix_space") or step.get("use_regex", True) for step in rest
        )
        and {"type": "Lowercase"} in _get_stage_steps(definition, "normalizer")
        and all(
            token["content"][:1] in "<[" for token in definition.get("added_tokens", [])
        )
    )


def _get_stage_steps(definition: dict, stage: str) -> list[dict]:
    config = definition.get(stage)
    if config is None:
        return []
    return (
        config[f"{stage.replace('_', '')}s"]
        if config["type"] == "Sequence"
        else [config]
    )
