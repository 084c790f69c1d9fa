"""Test text statistics against a Python reference and host filtering on synthetic sites."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from spendsift.llm import queries
from spendsift.llm.host_rules import fit_beta_prior, apply_host_rules
from tests.helpers import assert_same_rows, collect_tuples
from tests.llm import corpus

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_text_stats(text):
    words = corpus.split_on_whitespace(text)
    lines = [
        line for line in (text or "").split("\n") if corpus.split_on_whitespace(line)
    ]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeat_starts = [
        start for start, trigram in enumerate(trigrams) if trigram_counts[trigram] > 1
    ]
    repeat_positions = {
        start + offset for start in repeat_starts for offset in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeat_positions),
        len(words) < 50 or 100 * len(repeat_positions) > 50 * len(words),
    )


def test_text_stats_match_reference(spark):
    rng = random.Random(2)
    unique_words = [f"w{i}" for i in range(100)]
    texts = [
        " ".join(unique_words[:49]),
        " ".join(unique_words[:50]),
        "a a a a",
        "x\n\n \nx\nx \nx\r\n",
    ]
    texts += [
        " ".join(unique_words[:75] + unique_words[:25]),
        " ".join(unique_words[:74] + unique_words[:26]),
    ]
    texts += [" ".join(rng.choices("ab\n<", k=80)) for _ in range(10)]
    rows = [
        *enumerate(texts + [corpus.junk(rng) for _ in range(8)]),
        *corpus.edge_case_rows(),
    ]
    result = apply_host_rules(corpus.documents(spark, rows))
    expected = [(doc_id, *reference_text_stats(text)) for doc_id, text in rows]
    assert_same_rows(result.select("doc_id", *COUNT_COLUMNS), expected)
    assert [row[-1] for row in expected[:6]] == [True, False, True, True, False, True]


def test_drops_spam_host_and_shrinks_small_host_rate_toward_prior(spark):
    rng = random.Random(3)
    page_counts = {f"https://www.Site{i}.example/a?b": (38, 2) for i in range(30)}
    page_counts |= {"spam.example": (10, 90), "small.example": (1, 2), None: (2, 0)}
    pages = [
        (text, source)
        for source, (num_good, num_bad) in page_counts.items()
        for text in [
            *(corpus.random_text(rng) for _ in range(num_good)),
            *["too short"] * num_bad,
        ]
    ]
    result = apply_host_rules(
        corpus.documents(spark, [(i, *page) for i, page in enumerate(pages)])
    )
    rows = collect_tuples(result, "host", "kept", "host_failure_rate")
    kept_per_host = Counter(host for host, is_kept, _ in rows if is_kept)
    assert kept_per_host == {f"site{i}.example": 38 for i in range(30)} | {
        "small.example": 1,
        "": 2,
    }
    failure_rates = {host: rate for host, _, rate in rows}
    assert 0.05 < failure_rates["site0.example"] < failure_rates["small.example"] < 0.5
    assert 0.5 < failure_rates["spam.example"] < 0.9


def test_fit_beta_prior_recovers_true_parameters(spark):
    rng = np.random.default_rng(4)
    doc_counts = rng.integers(5, 200, 5000)
    failures = rng.binomial(doc_counts, rng.beta(2, 8, len(doc_counts)))
    hosts = spark.createDataFrame(
        zip(doc_counts.tolist(), failures.tolist()), ["documents", "failures"]
    )
    assert fit_beta_prior(hosts) == pytest.approx((2, 8), rel=0.1)


def test_query_matches_sql_spec(spark, small_data):
    expected = corpus.run_sql_spec(small_data, "host_quality")
    assert_same_rows(queries.host_quality(spark, small_data), expected)
