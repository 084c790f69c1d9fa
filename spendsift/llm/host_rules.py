"""Host-level quality filtering, which also drops otherwise acceptable pages from spam domains."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    get,
    greatest,
    least,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    try_parse_url,
    var_pop,
)

from spendsift.functions.columns import evaluate_once
from spendsift.llm.documents import doc_id, text_or_empty
from spendsift.llm.scratch import keep
from spendsift.operators.skew import salted_join

SYMBOLS = "[#*$%&|<>]"
REPEAT_NGRAM_SIZE = 3
# Bounds on the prior's effective sample size, in documents.
MIN_PRIOR_STRENGTH = 2.0
MAX_PRIOR_STRENGTH = 1_000.0


@dataclass(frozen=True)
class QualityRules:
    """Per-document quality thresholds and the maximum failure rate per host."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbols_per_100_words: int = 10
    max_duplicate_line_percent: int = 30
    max_host_failure_rate: float = 0.5


def apply_host_rules(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the ``compute_rule_signals`` columns, host verdict and ``kept`` flag per document.

    A document is kept unless it fails a base rule (length, repeated words) or its host is
    rejected. The other rules (symbols, duplicate lines) only affect the host's failure rate.

    Each input row is counted once and yields one output row, including duplicates and rows with a
    null id. Null texts have no words. Null and blank sources are grouped under the host ``""``.
    Empty input yields empty output.
    """
    signals_df = keep(compute_rule_signals(docs, rules))
    verdicts_df = compute_host_verdicts(signals_df, rules).select(
        "host", "host_failure_rate", "host_kept"
    )
    joined_df = salted_join(signals_df, verdicts_df, ["host"], ["doc_id", "word_chars"])
    is_kept = ~col("base_failed") & col("host_kept")
    return joined_df.select(
        *signals_df.columns, "host_failure_rate", "host_kept", is_kept.alias("kept")
    )


def compute_rule_signals(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute per-document quality metrics and failure flags in one scan, without a shuffle.

    ``word_chars`` counts code points in words, ``n_dup_lines`` counts non-blank lines that duplicate
    an earlier line, and ``n_repeat_words`` counts words covered by a repeated trigram.
    """
    tokenized_df = evaluate_once(
        docs.select(
            doc_id(), extract_host(col("source")).alias("host"), text_or_empty()
        ),
        words=regexp_extract_all("text", lit(r"\S+"), 0),
        lines=F.filter(split("text", "\n"), lambda line: line.rlike(r"\S")),
    )
    ngrams_df = evaluate_once(tokenized_df, windows=_sorted_ngrams(col("words")))
    repeats_df = evaluate_once(
        ngrams_df, repeats=_repeated_ngram_starts(col("windows"))
    )
    counts_df = repeats_df.select(
        "doc_id",
        size("words").cast("long").alias("n_words"),
        length(array_join("words", "")).cast("long").alias("word_chars"),
        regexp_count("text", lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (size("lines") - size(array_distinct("lines")))
        .cast("long")
        .alias("n_dup_lines"),
        _count_covered_words(col("repeats")).alias("n_repeat_words"),
        size("lines").cast("long").alias("n_lines"),
        "host",
    )

    def exceeds_percent(count_col: str, max_percent: int, total_col: str) -> Column:
        return 100 * col(count_col) > max_percent * col(total_col)

    too_short = col("n_words") < rules.min_words
    base_failed = too_short | exceeds_percent(
        "n_repeat_words", rules.max_repeat_percent, "n_words"
    )
    any_failed = (
        base_failed
        | exceeds_percent("n_symbols", rules.max_symbols_per_100_words, "n_words")
        | exceeds_percent("n_dup_lines", rules.max_duplicate_line_percent, "n_lines")
    )
    return counts_df.withColumns({"base_failed": base_failed, "any_failed": any_failed})


def compute_host_verdicts(
    signals_df: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``documents``, ``failures``, smoothed ``host_failure_rate`` and ``host_kept`` by host.

    The rate is the posterior mean under a beta prior fitted to all hosts, so small hosts shrink
    toward the mean across hosts while large hosts stay close to their observed rate.
    """
    host_stats_df = keep(
        signals_df.groupBy("host").agg(
            count("*").alias("documents"), count_if("any_failed").alias("failures")
        )
    )
    alpha, beta = fit_beta_prior(host_stats_df)
    rate = (col("failures") + alpha) / (col("documents") + alpha + beta)
    return host_stats_df.withColumns(
        {"host_failure_rate": rate, "host_kept": rate <= rules.max_host_failure_rate}
    )


def fit_beta_prior(host_stats_df: DataFrame) -> tuple[float, float]:
    """Estimate alpha and beta for true host failure rates by the beta-binomial method of moments.

    Hosts are weighted equally regardless of size. Variance due to sampling alone is subtracted.
    """
    rate = col("failures") / col("documents")
    moments = host_stats_df.agg(
        avg(rate), var_pop(rate), avg(1 / col("documents"))
    ).first()
    mean, variance, mean_inverse_size = (moment or 0.0 for moment in moments)
    max_variance = mean * (1 - mean)
    excess_variance = variance - max_variance * mean_inverse_size
    strength = (
        (max_variance - variance) / excess_variance
        if excess_variance > 1e-12
        else MAX_PRIOR_STRENGTH
    )
    strength = min(max(strength, MIN_PRIOR_STRENGTH), MAX_PRIOR_STRENGTH)
    return mean * strength, (1 - mean) * strength


def extract_host(source: Column) -> Column:
    """Return the URL's host, or else the source name, lowercased and without a leading ``www.``."""
    name = trim(source)
    host = coalesce(try_parse_url(name, lit("HOST")), name, lit(""))
    return regexp_replace(lower(host), r"^www\.", "")


def _sorted_ngrams(words: Column) -> Column:
    """Return every n-gram with its start index, sorted so that duplicates are adjacent."""
    first_words = F.slice(
        words, 1, greatest(size(words) - REPEAT_NGRAM_SIZE + 1, lit(0))
    )

    def build_ngram(_: Column, start: Column) -> Column:
        phrase = concat_ws(
            " ", *(words[start + offset] for offset in range(REPEAT_NGRAM_SIZE))
        )
        return struct(phrase.alias("phrase"), start.alias("start"))

    return sort_array(transform(first_words, build_ngram))


def _repeated_ngram_starts(ngrams: Column) -> Column:
    def is_duplicate(ngram: Column, index: Column) -> Column:
        prev_ngram = get(ngrams, index - 1)
        next_ngram = get(ngrams, index + 1)
        return (ngram["phrase"] == prev_ngram["phrase"]) | (
            ngram["phrase"] == next_ngram["phrase"]
        )

    return sort_array(F.filter(ngrams, is_duplicate)["start"])


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the n-grams at the sorted ``starts``, counting overlaps once."""
    word_counts = transform(
        starts,
        lambda start, index: least(
            get(starts, index + 1) - start, lit(REPEAT_NGRAM_SIZE)
        ),
    )
    return aggregate(word_counts, lit(0).cast("long"), lambda acc, x: acc + x)
