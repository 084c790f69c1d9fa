"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from spendsift.llm.queries import TOKENIZER_FILE
from spendsift.llm.tokens import resolve_vocabulary_path
from spendsift.sql_specs import load_sql_spec

SCHEMAS = {
    "documents": pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    ),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
    "labels": pa.schema({"doc_id": pa.int64(), "quality": pa.int32()}),
}
# Column names that the operators use internally, plus two that require quoting.
CONFLICTING_COLUMN_NAMES = (
    "score document others found more edited fingerprint first lines removed_lines n_lines key "
    "size item start length spans words host row held_out block offset part a.b c`d"
).split()
_SYLLABLES = "ba de fi go ku la me ni po ru sa te vi wo zu é ño ß".split()


def words(rng, num_words):
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def random_sentence(rng, num_words=12):
    return " ".join(words(rng, num_words)).capitalize() + "."


def random_text(rng, num_lines=4, words_per_line=20):
    return "\n".join(random_sentence(rng, words_per_line) for _ in range(num_lines))


def junk(rng, num_lines=4):
    """Generate low-quality text: symbol noise, all caps, a navigation menu or a repeated word."""
    corrupt = rng.choice(
        [
            lambda tokens: " ".join(word + rng.choice("#$%&*") * 3 for word in tokens),
            lambda tokens: " ".join(word.upper() + "!!" for word in tokens),
            " | ".join,
            lambda tokens: " ".join(tokens[:1] * len(tokens)),
        ]
    )
    return "\n".join(corrupt(words(rng, 20)) for _ in range(num_lines))


def edge_case_rows(long_words=20_000):
    """Return (id, text) rows with nulls, blanks, duplicates, extreme ids and a very long text."""
    rng = random.Random(5)
    duplicate_text = random_text(rng)
    return [
        (-(2**63), random_text(rng)),
        (1001, None),
        (1002, ""),
        (1003, " \t\n\x0b\x0c\r\n"),
        (1004, "ÉCOLE İstanbul ΣΑΣ 🛒 no\xa0break é ́x 日本語 の\x00文\x1c it's"),
        (1005, "One <|endoftext|> ` two`"),
        (1006, duplicate_text),
        (1006, duplicate_text),
        (1006, random_text(rng)),
        (1007, duplicate_text),
        (1008, random_sentence(rng, long_words)),
        (1009, "a" * 3000),
        (None, random_text(rng)),
        (None, duplicate_text),
        (None, None),
        (2**63 - 1, duplicate_text + " " + random_sentence(rng)),
    ]


def make_arrow_table(name, rows):
    schema = SCHEMAS[name]
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def table(spark, name, rows):
    return spark.createDataFrame(make_arrow_table(name, rows))


def documents(spark, rows):
    """Build a multi-partition documents DataFrame with ``CONFLICTING_COLUMN_NAMES`` added."""
    extra_cols = (lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES)
    return (
        table(spark, "documents", rows)
        .repartition(3, "doc_id")
        .select("*", *extra_cols)
    )


def write_corpus(output_dir, **tables):
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])),
            Path(output_dir) / f"{name}.parquet",
        )
    return str(output_dir)


def run_sql_spec(data_dir, name):
    with duckdb.connect() as connection:
        for view in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {view} AS FROM '{data_dir}/{view}.parquet'"
            )
        return connection.sql(load_sql_spec(name)).to_arrow_table()


def assert_other_columns_preserved(result_df, input_df):
    assert result_df.dtypes == input_df.dtypes
    assert all(
        row[name] == name
        for row in result_df.collect()
        for name in CONFLICTING_COLUMN_NAMES
    )


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def split_on_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@cache
def _load_tokenizer(name):
    return Tokenizer.from_file(resolve_vocabulary_path(name))


def reference_token_ids(text, eos_id, tokenizer_file=TOKENIZER_FILE):
    """Encode the whole text in one call to the tokenizer library and append ``eos_id``."""
    return [
        *_load_tokenizer(tokenizer_file)
        .encode(text or "", add_special_tokens=False)
        .ids,
        eos_id,
    ]


def reference_connected_components(nodes, is_linked):
    """Map each node to the smallest node in its connected component by comparing all pairs."""
    components = []
    for node in nodes:
        linked = [
            component
            for component in components
            if any(is_linked(node, other) for other in component)
        ]
        components = [component for component in components if component not in linked]
        components.append({node}.union(*linked))
    return {node: min(component) for component in components for node in component}
