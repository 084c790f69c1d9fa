"""Match keyword rules against descriptions.

A keyword matches if it is a literal substring of the text, both upper-cased; word boundaries are
ignored. Matches rank by lowest priority, leftmost start, longest keyword, then smallest category.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    get,
    posexplode,
    sha2,
    sort_array,
    struct,
    upper,
)

from spendsift.functions.columns import evaluate_once
from spendsift.functions.text import char_ngrams
from spendsift.operators.skew import salted_join
from spendsift.workspace import materialize

RULE_COLUMNS = ("priority", "category", "keyword")
_RULE_TYPE = "struct<priority:int,category:string,keyword:string>"

MAX_BROADCAST_RULES = 250_000
MAX_BROADCAST_BYTES = 8 * 2**20
# Matching copies its input several times, so process each batch in chunks of about this size.
_CHUNK_BYTES = 2**20


class KeywordMatcher:
    """Matches text against a table of ``priority``, ``category`` and ``keyword``.

    Rules within the size limits are broadcast as an Aho-Corasick automaton, which scans each text
    once regardless of the keyword count and needs no shuffle. Larger rule sets fall back to a join.
    """

    def __init__(
        self, keyword_rules: DataFrame, max_broadcast_rules: int = MAX_BROADCAST_RULES
    ):
        self._max_broadcast_rules = max_broadcast_rules
        self._usable = keyword_rules.filter(col("keyword") != "").select(
            col("priority").cast("int"), "category", upper("keyword").alias("keyword")
        )

    @property
    def rules(self) -> DataFrame:
        """The distinct rules with upper-cased keywords, excluding empty keywords."""
        return self._usable.distinct()

    @property
    def is_broadcast(self) -> bool:
        """Whether the rules are small enough to broadcast and match without a shuffle."""
        return self._index is not None

    def with_hits(self, rows: DataFrame, text: str = "description") -> DataFrame:
        """Add ``hits``: an array of the distinct rules that match the text, best match first."""
        if self._index is None:
            return self._join_hits(rows, text)
        return evaluate_once(rows, hits=_find_all_matches(self._index, upper(text)))

    def with_winner(self, rows: DataFrame, text: str = "description") -> DataFrame:
        """Add ``winner``: the top-ranked rule that matches the text, or null."""
        if self._index is None:
            return (
                self._join_hits(rows, text)
                .withColumn("winner", get("hits", 0))
                .drop("hits")
            )
        return evaluate_once(rows, winner=_find_best_match(self._index, upper(text)))

    @cached_property
    def _index(self) -> Broadcast | None:
        rules = self._usable.limit(self._max_broadcast_rules + 1).toArrow()
        if (
            rules.num_rows > self._max_broadcast_rules
            or rules.nbytes > MAX_BROADCAST_BYTES
        ):
            return None
        return self._usable.sparkSession.sparkContext.broadcast(_build_index(rules))

    def _join_hits(self, rows: DataFrame, text: str) -> DataFrame:
        """Equi-join the rules to each distinct text's character n-grams of every keyword length."""
        keyed_rows = materialize(rows.withColumn("_text_id", sha2(upper(text), 256)))
        distinct_texts = keyed_rows.select(
            "_text_id", upper(text).alias("text")
        ).distinct()
        keyword_lengths = self._usable.agg(collect_set(F.length("keyword"))).scalar()
        ngrams = distinct_texts.withColumn("length", explode(keyword_lengths)).select(
            "_text_id",
            posexplode(char_ngrams("text", col("length"))).alias("start", "keyword"),
        )
        sort_key = struct(
            "priority",
            "start",
            -F.length("keyword"),
            struct(*RULE_COLUMNS).alias("rule"),
        )
        matches = (
            salted_join(materialize(ngrams), self.rules, ["keyword"], ["_text_id"])
            .groupBy("_text_id", *RULE_COLUMNS)
            .agg(F.min("start").alias("start"))
            .groupBy("_text_id")
            .agg(sort_array(collect_list(sort_key))["rule"].alias("hits"))
        )
        joined = salted_join(keyed_rows, matches, ["_text_id"], rows.columns, "left")
        return joined.select(*rows.columns, coalesce("hits", array()).alias("hits"))


def _build_index(rules: pa.Table) -> tuple[pa.StructArray, ahocorasick.Automaton]:
    """Build an array of the distinct rules and an automaton that maps keywords to its indices."""
    distinct_rules = rules.group_by(list(RULE_COLUMNS)).aggregate([])
    distinct_rules = distinct_rules.sort_by(
        [(name, "ascending") for name in RULE_COLUMNS]
    ).to_pylist()
    automaton = ahocorasick.Automaton()
    for rule_index, rule in enumerate(distinct_rules):
        keyword = rule["keyword"]
        entry = (rule["priority"], len(keyword), rule_index)
        automaton.add_word(keyword, [*automaton.get(keyword, []), entry])
    automaton.make_automaton()
    return pa.array(distinct_rules, pa.struct(rules.schema)), automaton


def _chunk_texts(texts: pa.Array) -> list[pa.Array]:
    """Split ``texts`` into ordered chunks, each under ``_CHUNK_BYTES`` excluding its first text."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    boundaries = np.flatnonzero(np.diff(end_offsets // _CHUNK_BYTES)) + 1
    return [texts[start:end] for start, end in pairwise([0, *boundaries, len(texts)])]


def _iter_ranked_matches(
    automaton: ahocorasick.Automaton, texts: pa.Array
) -> Iterator[list[int]]:
    """Yield the distinct indices of the matching rules for each text, best match first."""
    for text in texts.to_numpy(zero_copy_only=False):
        rank_by_rule = {}
        for end, entries in automaton.iter(text) if automaton else ():
            for priority, length, rule_index in entries:
                rank_by_rule.setdefault(
                    rule_index, (priority, end - length, -length, rule_index)
                )
        yield sorted(rank_by_rule, key=rank_by_rule.get)


def _find_best_match(index: Broadcast, text: Column) -> Column:
    def match_chunk(texts: pa.Array) -> pa.Array:
        rules, automaton = index.value
        encoded = texts.dictionary_encode()
        best_indices = [
            matches[0] if matches else None
            for matches in _iter_ranked_matches(automaton, encoded.dictionary)
        ]
        return rules.take(pa.array(best_indices, pa.int32()).take(encoded.indices))

    @arrow_udf(_RULE_TYPE)
    def best_keyword_hit(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([match_chunk(chunk) for chunk in _chunk_texts(texts)])

    return best_keyword_hit(text)


def _find_all_matches(index: Broadcast, text: Column) -> Column:
    def match_chunk(texts: pa.Array) -> pa.Array:
        rules, automaton = index.value
        encoded = texts.fill_null("").dictionary_encode()
        matches = list(_iter_ranked_matches(automaton, encoded.dictionary))
        rule_indices = pa.array(matches, pa.list_(pa.int32())).take(encoded.indices)
        return pa.ListArray.from_arrays(
            rule_indices.offsets, rules.take(rule_indices.values)
        )

    @arrow_udf(f"array<{_RULE_TYPE}>")
    def all_keyword_hits(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([match_chunk(chunk) for chunk in _chunk_texts(texts)])

    return all_keyword_hits(text)
