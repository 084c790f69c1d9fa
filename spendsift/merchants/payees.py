"""Extract payee names, e.g. ``Corner Bakeshop`` from ``POS CORNER BAKESHOP #217   SPRINGFIELD``.

No predefined lists of prefixes or towns are needed. Formatting patterns are learned from each
account's descriptions and pooled across accounts, so accounts with little data benefit too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    countDistinct,
    count_if,
    desc,
    explode,
    initcap,
    left,
    lit,
    nullif,
    posexplode,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    struct,
    substr,
    substring_index,
    upper,
    when,
)

from spendsift.functions.columns import max_by_weight
from spendsift.functions.text import collapse_spaces, present, trim
from spendsift.operators.skew import salted_join
from spendsift.workspace import materialize, run_concurrently

# A prefix must start at least this share of an account's descriptions and be followed by at
# least this many distinct initials.
MIN_PREFIX_SHARE = 0.5
MIN_PREFIX_INITIALS = 5
# A town must end the descriptions of at least this many payees and rarely end a name itself.
MIN_TOWN_PAYEES = 2
# An account is considered to truncate at a given length if at least this share of its rows, with
# at least this many distinct names, have exactly that length and very few are longer.
MIN_TRUNCATED_SHARE = 0.2
MIN_TRUNCATED_NAMES = 3
# Truncated names shorter than this are too ambiguous to complete.
MIN_TRUNCATED_LENGTH = 8
TRUNCATED_NAME_PENALTY = 5

_DESCRIPTION_KEY = ["source_dir", "description_clean"]

# A name ends at a store number, a long number, or the spaces that banks use to pad a column.
_REFERENCE = r"(?:#\S*+|\S*?[0-9]{3}\S*+)"
_NAME_END = rf"(?:\s++{_REFERENCE}|(?<!\s) {{3}}(?!\s))"
_NAME_AND_REST = rf"(?sU)\A(.*?)((?<=\S){_NAME_END}.*)?\z"
_TRAILING_SYMBOLS = r"(?<=[\p{L}\p{M}\p{N}.)])[^\p{L}\p{M}\p{N}.)]++\z"
# Payment processors prepend their own short name and an asterisk to the merchant name.
_PROCESSOR_PREFIX = r"\A\p{L}{2,6} ?\* ?(?=\p{L})"


def extract_payees(transactions: DataFrame) -> DataFrame:
    """Return one row per account and distinct description, with the extracted ``payee``.

    ``prefix``, ``town`` and ``reference`` hold the removed parts. ``was_cut`` is true if the bank
    truncated the description and the payee was restored from untruncated ones.
    """
    descriptions = materialize(_split_descriptions(transactions))
    prefixes, towns, truncation_lengths = run_concurrently(
        transactions.sparkSession,
        lambda: materialize(learn_prefixes(descriptions)),
        lambda: materialize(learn_towns(descriptions)),
        lambda: materialize(learn_truncation_lengths(descriptions)),
    )
    for lookup, join_key in (
        (prefixes, "first_word"),
        (towns, "last_word"),
        (truncation_lengths, "length"),
    ):
        descriptions = salted_join(
            descriptions, lookup, [join_key], _DESCRIPTION_KEY, "left"
        )

    payees = _restore_truncated_names(materialize(_strip_prefix_and_town(descriptions)))
    return payees.select(
        *_DESCRIPTION_KEY,
        "transactions",
        initcap(coalesce("restored", "payee")).alias("payee"),
        "prefix",
        "town",
        "reference",
        col("restored").isNotNull().alias("was_cut"),
    )


def learn_prefixes(descriptions: DataFrame) -> DataFrame:
    """Return each ``first_word`` that occurs mostly in accounts where it starts most descriptions."""
    first_word_counts = descriptions.groupBy("source_dir", "first_word").agg(
        count("*").alias("opened"), countDistinct("next_initial").alias("initials")
    )
    top_words = first_word_counts.groupBy("source_dir").agg(
        F.max(struct("opened", "initials", "first_word")).alias("top"),
        F.sum("opened").alias("descriptions"),
    )
    is_candidate = (col("top.opened") >= MIN_PREFIX_SHARE * col("descriptions")) & (
        col("top.initials") >= MIN_PREFIX_INITIALS
    )
    candidates = (
        top_words.filter(is_candidate)
        .groupBy("top.first_word")
        .agg(F.sum("top.opened").alias("uses"))
    )
    return (
        candidates.join(descriptions.groupBy("first_word").count(), "first_word")
        .filter(col("uses") >= MIN_PREFIX_SHARE * col("count"))
        .select("first_word", lit(True).alias("is_prefix"))
    )


def learn_towns(descriptions: DataFrame) -> DataFrame:
    """Return each ``last_word`` that usually follows, not precedes, store numbers and padding."""
    trailing_word = col("last_word")
    name_last_word = _last_word(col("name"))
    occurrences = descriptions.filter(col("rest") != "").select(
        "name",
        posexplode(array(trailing_word, name_last_word)).alias("in_front", "last_word"),
    )
    counts = (
        occurrences.distinct()
        .groupBy("last_word")
        .agg(
            count_if(col("in_front") == 0).alias("behind"),
            F.sum("in_front").alias("in_front"),
        )
    )
    is_town = (col("behind") >= MIN_TOWN_PAYEES) & (col("behind") > 3 * col("in_front"))
    return counts.filter(is_town).select("last_word", lit(True).alias("is_town"))


def learn_truncation_lengths(descriptions: DataFrame) -> DataFrame:
    """Return each truncation ``length`` that is common among accounts that truncate descriptions."""
    account_window = Window.partitionBy("source_dir")
    row_count = col("rows")
    longer_count = (
        F.sum(row_count).over(account_window.orderBy(desc("length"))) - row_count
    )
    is_spike = (
        row_count >= MIN_TRUNCATED_SHARE * F.sum(row_count).over(account_window)
    ) & (row_count >= 5 * longer_count)
    length_counts = materialize(
        descriptions.groupBy("source_dir", "length")
        .agg(F.sum("transactions").alias("rows"), countDistinct("name").alias("names"))
        .withColumn("piles_up", is_spike)
        .filter(col("piles_up") & (col("names") >= MIN_TRUNCATED_NAMES))
        .groupBy("length")
        .count()
    )
    is_common = (
        col("count") >= MIN_TRUNCATED_SHARE * length_counts.agg(F.max("count")).scalar()
    )
    return length_counts.filter(is_common).select("length", lit(True).alias("is_width"))


def _split_descriptions(transactions: DataFrame) -> DataFrame:
    """Deduplicate descriptions per account and split each into ``name`` and trailing ``rest``."""
    raw_description = col("cell")
    normalized = upper(trim(raw_description))
    name = collapse_spaces(regexp_extract(normalized, _NAME_AND_REST, 1))
    return (
        transactions.select("source_dir", present("description").alias("cell"))
        .groupBy(
            "source_dir",
            collapse_spaces(trim(raw_description)).alias("description_clean"),
        )
        .agg(count("*").alias("transactions"), F.max(raw_description).alias("cell"))
        .filter(col("description_clean") != "")
        .withColumns(
            {
                "length": F.length(raw_description),
                "name": regexp_replace(name, _TRAILING_SYMBOLS, ""),
                "rest": regexp_extract(normalized, _NAME_AND_REST, 2),
            }
        )
        .withColumns(
            {
                "first_word": substring_index("name", " ", 1),
                "next_initial": regexp_substr("name", lit("(?<= ).")),
                "last_word": _last_word(concat("name", "rest")),
                "reference": regexp_substr("rest", lit(rf"(?U)(?<=\s){_REFERENCE}")),
            }
        )
        .drop("cell")
    )


def _strip_prefix_and_town(descriptions: DataFrame) -> DataFrame:
    """Derive ``payee`` by stripping the learned prefix and town from each name."""
    name, body = col("name"), col("body")
    has_prefix = col("is_prefix") & name.contains(" ")
    unprefixed = when(has_prefix, substr(name, F.length("first_word") + 2)).otherwise(
        name
    )
    town_in_name = col("is_town") & (col("rest") == "")
    is_truncated = col("is_width") & (col("rest") == "")
    without_last_word = regexp_replace(body, r" \S++\z", "")
    prefix = F.trim(left(name, F.length(name) - F.length(body)))
    return descriptions.withColumn(
        "body", regexp_replace(unprefixed, _PROCESSOR_PREFIX, "")
    ).select(
        *_DESCRIPTION_KEY,
        "transactions",
        "reference",
        "body",
        when(town_in_name, without_last_word).otherwise(body).alias("payee"),
        nullif(prefix, lit("")).alias("prefix"),
        when(col("is_town"), initcap("last_word")).alias("town"),
        when(is_truncated, body).alias("stump"),
        when(is_truncated, without_last_word).alias("stem"),
    )


def _restore_truncated_names(stripped: DataFrame) -> DataFrame:
    """Add ``restored``: the completed name, or else the name without its truncated town."""
    completions = materialize(_find_completions(stripped))
    for join_key in ("stump", "stem"):
        lookup = completions.toDF(join_key, f"after_{join_key}")
        stripped = salted_join(stripped, lookup, [join_key], _DESCRIPTION_KEY, "left")
    complete_stem = when(col("after_stem") == col("stem"), col("stem"))
    restored = coalesce(nullif("after_stump", "payee"), nullif(complete_stem, "payee"))
    return stripped.withColumn("restored", restored)


def _find_completions(stripped: DataFrame) -> DataFrame:
    """Map each truncated name to the payee whose full name and town most often start with it.

    Covers both the truncated name (``stump``) and that name without its last word (``stem``).
    A complete name can match a truncation length by chance, so each truncated name is also a
    down-weighted candidate for itself. This stops a rare, longer misspelling from replacing it.
    """
    length = F.length("body")
    is_truncated = col("stem").isNotNull()
    # Truncation occurs only at the learned lengths, which bounds the size of the collected set.
    lookup_lengths = stripped.select(
        explode(array(F.length("stump"), F.length("stem"))).alias("cut")
    )
    lookup_lengths = (
        lookup_lengths.filter(col("cut") >= MIN_TRUNCATED_LENGTH)
        .agg(collect_set("cut"))
        .scalar()
    )
    valid_lengths = F.filter("asked", lambda prefix_length: prefix_length <= length)
    prefix_lengths = when(is_truncated, array(length, F.length("stem"))).otherwise(
        valid_lengths
    )
    weight = F.sum("transactions") / when(
        is_truncated, TRUNCATED_NAME_PENALTY
    ).otherwise(1)
    return (
        stripped.filter(length >= MIN_TRUNCATED_LENGTH)
        .groupBy("body", "payee", "stem")
        .agg(weight.alias("weight"))
        .withColumn("asked", lookup_lengths)
        .withColumn("cut_at", explode(prefix_lengths))
        .groupBy(left("body", "cut_at").alias("start"))
        .agg(
            max_by_weight("payee", "weight").alias("payee"),
            bool_or(is_truncated).alias("is_asked_for"),
        )
        .filter("is_asked_for")
        .drop("is_asked_for")
    )


def _last_word(text: Column) -> Column:
    """Return the last word if it is three or more letters and not the only word, else null."""
    return regexp_substr(text, lit(r"(?U)(?<=\s)\p{L}{3,}+\z"))
