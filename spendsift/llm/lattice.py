"""A lattice of all subword segmentations for a batch of words.

See Kudo, "Subword Regularization" (2018), for the unigram model and its lattice.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece

from spendsift.llm.batches import flatten_binary_array, find_run_starts, runs

# SentencePiece encodes a word's leading space as this character.
_WORD_START = "\N{LOWER ONE EIGHTH BLOCK}"


class PieceVocabulary(NamedTuple):
    """Subword pieces as byte strings, with their natural log probabilities and a lookup trie.

    ``branches`` holds the sorted key ``256 * parent + byte`` of each non-root node, so a node's id
    is its index in ``branches`` plus one. ``piece_at`` maps a node to the piece ending there, or -1.
    """

    pieces: list[bytes]
    log_probs: np.ndarray
    branches: np.ndarray
    piece_at: np.ndarray


def read_vocabulary(model_file: str) -> PieceVocabulary:
    """Load the pieces and scores from a SentencePiece model file.

    Unigram scores are already log probabilities. BPE scores are negated integer merge ranks, which
    are converted to probabilities using Zipf's law.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_unused,
        model.is_byte,
    )
    piece_ids = [
        i
        for i in range(model.get_piece_size())
        if not any(check(i) for check in special_checks)
    ]
    scores = np.array([model.get_score(i) for i in piece_ids])
    if (scores == scores.round()).all():
        scores = -np.log(1 + np.minimum(-scores, len(piece_ids)))
    pieces = (
        model.id_to_piece(i).replace(_WORD_START, " ").encode() for i in piece_ids
    )
    return build_vocabulary(dict(zip(pieces, scores)))


def build_vocabulary(scores: dict[bytes, float]) -> PieceVocabulary:
    """Normalize log ``scores`` and build the trie.

    Missing single bytes are added with the minimum score so that any word can be segmented.
    """
    min_score = min(scores.values(), default=0.0)
    scores = {bytes([code]): min_score for code in range(256)} | scores
    prefixes = {piece[:end] for piece in scores for end in range(len(piece) + 1)}
    node_ids = {
        prefix: i
        for i, prefix in enumerate(sorted(prefixes, key=lambda p: (len(p), p)))
    }
    branches = np.array(
        [256 * node_ids[prefix[:-1]] + prefix[-1] for prefix in node_ids if prefix]
    )
    piece_at = np.full(len(node_ids), -1)
    piece_at[[node_ids[piece] for piece in scores]] = np.arange(len(scores))
    weights = np.array(list(scores.values()))
    return PieceVocabulary(
        list(scores), weights - np.logaddexp.reduce(weights), branches, piece_at
    )


class Lattice:
    """A DAG with a node per byte boundary of each space-prefixed word and an edge per piece."""

    def __init__(self, words: pa.Array, branches: np.ndarray, piece_at: np.ndarray):
        data, offsets = flatten_binary_array(words)
        nodes_per_word = np.diff(offsets) + 2
        self._firsts = offsets[:-1] + 2 * np.arange(len(words))
        self._lasts = self._firsts + nodes_per_word - 1
        self._word_of_node = np.repeat(np.arange(len(words)), nodes_per_word)
        next_byte = np.zeros(len(self._word_of_node), np.int64)
        next_byte[self._firsts], next_byte[self._lasts] = ord(" "), -1
        next_byte[next_byte == 0] = np.frombuffer(data, np.uint8)

        starts = ends = np.flatnonzero(next_byte >= 0)
        trie_nodes = np.zeros(len(starts), np.int64)
        edges = [np.empty((3, 0), np.int64)]
        while len(starts):
            branch_keys = 256 * trie_nodes + next_byte[ends]
            branch_indices = np.minimum(
                np.searchsorted(branches, branch_keys), len(branches) - 1
            )
            active = np.flatnonzero(
                (branches[branch_indices] == branch_keys) & (next_byte[ends] >= 0)
            )
            starts = starts[active]
            ends = ends[active] + 1
            trie_nodes = branch_indices[active] + 1
            pieces = piece_at[trie_nodes]
            edges.append(np.stack([starts, ends, pieces]).compress(pieces >= 0, axis=1))
        self._starts, self._ends, self._pieces = np.hstack(edges)

    def log_likelihoods(self, log_probs: np.ndarray) -> np.ndarray:
        """Return each word's natural log probability, marginalized over all its segmentations."""
        return self._path_sums(self._firsts, self._starts, self._ends, log_probs)[
            self._lasts
        ]

    def expected_uses(
        self, log_probs: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return the expected count of each piece, weighting words by ``word_counts``."""
        forward = self._path_sums(self._firsts, self._starts, self._ends, log_probs)
        backward = self._path_sums(self._lasts, self._ends, self._starts, log_probs)
        word_indices = self._word_of_node[self._starts]
        edge_log_probs = (
            forward[self._starts] + log_probs[self._pieces] + backward[self._ends]
        )
        edge_counts = (
            np.exp(edge_log_probs - forward[self._lasts][word_indices])
            * word_counts[word_indices]
        )
        return np.bincount(self._pieces, edge_counts, len(log_probs))

    def _path_sums(
        self,
        origins: np.ndarray,
        sources: np.ndarray,
        targets: np.ndarray,
        log_probs: np.ndarray,
    ) -> np.ndarray:
        """Sum path probabilities from each word's origin in log space, one depth at a time."""
        depths = np.abs(targets - origins[self._word_of_node[targets]])
        order = np.argsort(depths * len(self._word_of_node) + targets)
        sources = sources[order]
        targets = targets[order]
        weights = log_probs[self._pieces[order]]
        log_sums = np.zeros(len(self._word_of_node))
        for edges in runs(depths[order]):
            run_starts = find_run_starts(targets[edges])
            incoming_scores = log_sums[sources[edges]] + weights[edges]
            log_sums[targets[edges][run_starts]] = np.logaddexp.reduceat(
                incoming_scores, run_starts
            )
        return log_sums
