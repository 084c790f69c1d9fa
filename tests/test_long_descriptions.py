"""Test keyword matching on long descriptions, using synthetic text and rules."""

import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from spendsift.operators import keywords
from spendsift.operators.keywords import KeywordMatcher

TEA = (2, "Food", "TEA")
BUS = (2, "Travel", "BUS")
RENT = (1, "Home", "RENT")


@pytest.fixture(scope="module")
def matcher(spark):
    return KeywordMatcher(
        spark.createDataFrame([TEA, BUS, RENT], keywords.RULE_COLUMNS)
    )


@pytest.mark.parametrize(
    "match", [keywords._find_best_match, keywords._find_all_matches]
)
@pytest.mark.parametrize(
    ("count", "word", "repeats"), [(2000, "xyz ", 2000), (1, "TEA ", 250_000)]
)
def test_matching_peak_memory_is_bounded(
    matcher, monkeypatch, match, count, word, repeats
):
    texts = pa.array([f"{i} 🛒 {word * repeats}TEA" for i in range(count)])
    index = matcher._index
    # Stub out the UDF decorator so the function runs in-process, where tracemalloc can measure it.
    monkeypatch.setattr(F, "arrow_udf", lambda _: lambda func: func)
    tracemalloc.start()
    try:
        actual = match(index, texts)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    rule = dict(zip(keywords.RULE_COLUMNS, TEA))
    assert (
        actual.to_pylist()
        == [rule if match is keywords._find_best_match else [rule]] * count
    )
    assert peak_bytes < 16 * 2**20


def test_long_descriptions_are_fully_scanned_and_matches_stay_aligned_with_rows(
    spark, matcher
):
    padding = "é" * 600_000
    cases = [
        (f"TEA{padding}BUS TEA", [TEA, BUS]),
        (None, []),
        ("bus", [BUS]),
        (padding, []),
        ("", []),
        (f"BUS TEA BUS{padding}RENT", [RENT, BUS, TEA]),
        (None, []),
    ] * 2
    df = spark.createDataFrame(
        [(text,) for text, _ in cases], "description string"
    ).coalesce(1)
    actual = (
        matcher.with_winner(matcher.with_hits(df)).select("hits", "winner").collect()
    )
    assert actual == [(hits, hits[0] if hits else None) for _, hits in cases]
