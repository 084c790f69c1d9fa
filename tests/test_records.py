"""Test CSV record parsing on synthetic input, much of it malformed."""

import csv
import io
import random
import re

import pytest
from pyspark.sql.functions import col

from spendsift import workspace
from spendsift.catalog import all_queries
from spendsift.sources.formats import DELIMITERS, QUOTES
from spendsift.sources.records import split_records
from tests.helpers import write_dataset

FILE_JOBS = [
    "statements_to_reports",
    "resume_statement_load",
    "scan_headerless",
    "enriched_files_to_reports",
]


def test_split_records_matches_csv_module(spark):
    rng = random.Random(3)
    cases = [(None, ",", '"')]
    for _ in range(20_000):
        delimiter = rng.choice(DELIMITERS)
        quote = rng.choice(QUOTES)
        alphabet = [
            *"ab é🛒\\$\0\x85\u2028\r\n,'\"",
            "\r\n",
            *[delimiter] * 3,
            *[quote] * 5,
        ]
        cases.append(
            ("".join(rng.choices(alphabet, k=rng.randrange(14))), delimiter, quote)
        )
    text_df = spark.createDataFrame(
        cases, "text string, delimiter string, quote_char string"
    )
    parsed_df = text_df.withColumn("records", split_records(col("text")))
    for text, delimiter, quote, records in parsed_df.collect():
        stream = io.StringIO(text or "", newline="")
        assert records == list(
            csv.reader(stream, delimiter=delimiter, quotechar=quote)
        ), text


def test_long_fields_and_records_are_not_truncated(spark):
    text = '"' + 'a""\n' * 50_000 + '"' + ",b" * 50_000
    text_df = spark.createDataFrame(
        [(text, ",", '"')], ["text", "delimiter", "quote_char"]
    )
    (records,) = text_df.select(split_records(col("text"))).first()
    assert records == [['a"\n' * 50_000, *"b" * 50_000]]


@pytest.mark.parametrize("name", FILE_JOBS)
def test_file_text_is_not_passed_to_python_udfs(
    spark, tmp_path, monkeypatch, capsys, name
):
    original_write_and_scan = workspace._write_and_scan

    def explain_and_write(df, path):
        df.explain("formatted")
        return original_write_and_scan(df, path)

    monkeypatch.setattr(workspace, "_write_and_scan", explain_and_write)
    data_dir = write_dataset(
        tmp_path,
        input_paths=[{"input_path": "in"}],
        statement_files=[
            {"file_path": "in/a.csv", "file_bytes": b"Description,Amount\nTEA,-1\n"}
        ],
        enriched_files=[
            {"file_path": "b.csv", "file_text": "Category,_signed_amount\nTea,-1\n"}
        ],
    )
    all_queries()[name](spark, data_dir)
    plans = capsys.readouterr().out
    assert re.search("ReadSchema: .*file_(bytes|text)", plans)
    udf_calls = re.findall(r"\) ArrowEvalPython.*\nInput .*\nArguments: (.*)", plans)
    assert udf_calls
    assert not re.search(r"\b(body|header_text|lead_line)#", " ".join(udf_calls))
