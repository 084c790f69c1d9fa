"""Streaming tests: sign convention changes, out-of-order data and crashes before or after commit."""

import re
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, rand

from spendsift.dataset import Dataset
from spendsift.operators import categorize, keywords
from spendsift.schema import TABLE_SCHEMAS
from spendsift.sinks.store import StoreTransaction
from spendsift.sql_specs import load_sql_spec
from spendsift.streaming import ledgers, monitors
from spendsift.streaming.feeds import read_folder_stream, read_parquet_stream, backfill
from spendsift.streaming.files import StatementFileStream
from spendsift.streaming.job import touched_by
from spendsift.streaming.ledgers import ExpenseLedgerStream, MonthlyTotalsStream
from spendsift.streaming.monitors import (
    LoadQualityStream,
    NewMerchantStream,
    ReexportStream,
)
from tests.helpers import (
    NOON,
    make_arrow_table,
    assert_same_rows,
    make_file_table,
    numbered,
    get_physical_plan,
    rulebook,
    run_sql,
    statement_rows,
    collect_tuples,
    write_files,
)

JOBS = {
    "stream_expense_ledger": lambda spark, path, rules: ExpenseLedgerStream(
        spark, path, rules
    ),
    "stream_monthly_totals": lambda spark, path, rules: MonthlyTotalsStream(
        spark, path, rules
    ),
    "stream_load_quality": lambda spark, path, rules: LoadQualityStream(
        spark, path, rules.keywords
    ),
    "stream_new_merchants": lambda spark, path, rules: NewMerchantStream(
        spark, path, rules.keywords
    ),
    "stream_reexport_upsert": lambda spark, path, _: ReexportStream(spark, path),
}


def run_until_crash(job, stream_df, after_commit):
    """Run the job and simulate a crash just before or just after it commits a micro-batch."""
    original_commit = StoreTransaction.commit

    def failing_commit(txn, batch_id):
        if after_commit:
            original_commit(txn, batch_id)
        raise RuntimeError("killed")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(StoreTransaction, "commit", failing_commit)
        with pytest.raises(StreamingQueryException, match="killed"):
            job.start(stream_df).awaitTermination()


@pytest.mark.parametrize("name", JOBS)
def test_arrival_order_and_crashes_do_not_change_result(
    spark, odd_data, tmp_path, name
):
    dataset = Dataset(spark, odd_data)
    input_df = dataset.table(
        "reexport_rows" if "reexport" in name else "statement_rows"
    )
    (tmp_path / "feed").mkdir()
    stream_df = read_parquet_stream(spark, f"{tmp_path}/feed", input_df.schema)
    batched_df = input_df.withColumn("delivery", floor(rand(1) * 4)).checkpoint()
    for batch_index in range(4):
        batch_df = batched_df.filter(col("delivery") == batch_index).drop("delivery")
        batch_df.write.mode("append").parquet(f"{tmp_path}/feed")
        job = JOBS[name](spark, tmp_path / "job", dataset.rulebook)
        if batch_index in (1, 2):
            run_until_crash(job, stream_df, after_commit=batch_index == 2)
        job.start(stream_df).awaitTermination()
    expected = run_sql(odd_data, load_sql_spec(name))
    assert_same_rows(job.result().select(expected.column_names), expected)


def test_ledger_and_totals_update_when_inferred_sign_convention_changes(
    spark, tmp_path
):
    batches = [
        ([{"amount": "3", "description": "HOTEL"}], [("Trips", 1, -3)]),
        ([{"amount": "-5", "description": "COFFEE"}], [("Household", 1, -5)]),
        ([{"amount": "1", "description": "BUS"}] * 9, [("Trips", 10, -12)]),
        ([{"debit": "junk"}], []),
        ([{"debit": "7", "description": "ATM"}], [("Cash & ATM", 1, -7)]),
    ]
    input_df = statement_rows(
        spark,
        [
            {**row, "posted_date": "2024-01-05", "memo": str(batch_index)}
            for batch_index, (batch_rows, _) in enumerate(batches)
            for row in batch_rows
        ],
    )
    ledger_job = ExpenseLedgerStream(spark, tmp_path / "ledger", rulebook(spark))
    totals_job = MonthlyTotalsStream(spark, tmp_path / "totals", rulebook(spark))
    for batch_index, (_, expected) in enumerate(batches):
        input_df.filter(col("memo") == str(batch_index)).write.mode("append").parquet(
            f"{tmp_path}/feed"
        )
        stream_df = read_parquet_stream(
            spark, f"{tmp_path}/feed", TABLE_SCHEMAS["statement_rows"]
        )
        for job in (ledger_job, totals_job):
            job.start(stream_df).awaitTermination()
        by_group = ledger_job.result().groupBy("category_group")
        assert (
            collect_tuples(by_group.agg(count("*"), F.sum("signed_amount"))) == expected
        )
        assert collect_tuples(totals_job.result().drop("month")) == expected


def test_folder_stream_loads_each_file_exactly_once(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    job = StatementFileStream(spark, tmp_path / "job", rulebook(spark))
    write_files(input_dir, {"a/jan 1.csv": b"Payee;Debit\nHOTEL;9\n"})
    write_files(input_dir, {"a/bad.csv": b"x,y\n", "notes.txt": b"x"})
    run_until_crash(job, read_folder_stream(spark, str(input_dir)), after_commit=False)
    job.start(read_folder_stream(spark, str(input_dir))).awaitTermination()
    new_files = {
        name: b"Memo,Amt\rBUS,-2" for name in ("feb.csv", "_mar.csv", ".apr.csv")
    }
    write_files(input_dir / "b", {**new_files, "zero.csv": b""})
    run_until_crash(job, read_folder_stream(spark, str(input_dir)), after_commit=True)
    job.start(read_folder_stream(spark, str(input_dir))).awaitTermination()

    assert_same_rows(
        job.result().select("source_dir", "source_file", "category", "signed_amount"),
        [(f"{input_dir}/a", "jan 1.csv", "Lodging", -9)]
        + [(f"{input_dir}/b", name, "Airfare", -2) for name in new_files],
    )
    expected_statuses = [("loaded",)] * 4 + [("no_description",), ("empty",)]
    assert_same_rows(job.store().read("files").select("status"), expected_statuses)


def test_job_processes_multiple_batches_per_run_and_resumes_after_compaction(
    spark, tmp_path
):
    job = NewMerchantStream(spark, tmp_path / "job", rulebook(spark).keywords)
    input_df = statement_rows(spark, [{"description": "OAK VET"}])
    for _ in range(2):
        for _ in range(2):
            input_df.coalesce(1).write.mode("append").parquet(f"{tmp_path}/feed")
        stream_df = read_parquet_stream(
            spark, f"{tmp_path}/feed", input_df.schema, max_bytes_per_batch=1
        )
        job.start(stream_df).awaitTermination()
        job.store().compact("queue")
    assert job.store().has_batch(3)
    assert collect_tuples(job.result(), "merchant", "rows_seen") == [("OAK VET", 4)]


def test_redelivered_files_are_deduplicated(spark, tmp_path):
    files_df = make_file_table(spark, {"a.csv": b"Payee,Debit\nHOTEL,9\n"})
    job = StatementFileStream(spark, tmp_path / "job", rulebook(spark))
    for batch_df in (files_df.union(files_df), files_df):
        batch_df.write.mode("append").parquet(f"{tmp_path}/feed")
        job.start(
            read_parquet_stream(spark, f"{tmp_path}/feed", files_df.schema)
        ).awaitTermination()
    assert collect_tuples(job.result(), "file_path", "signed_amount") == [("a.csv", -9)]


def test_backfill_raises_if_job_has_already_run(spark, tmp_path):
    input_df = statement_rows(spark, [{"description": "OAK VET"}])
    job = NewMerchantStream(spark, tmp_path, rulebook(spark).keywords)
    assert collect_tuples(
        backfill(job, input_df, "loaded_at"), "merchant", "rows_seen"
    ) == [("OAK VET", 1)]
    with pytest.raises(ValueError, match="run before"):
        backfill(job, input_df, "loaded_at")


@pytest.mark.parametrize("name", [*list(JOBS)[:4], "stream_statement_files"])
def test_rulebooks_too_large_to_broadcast_give_the_same_result(
    spark, tmp_path, monkeypatch, name
):
    merchants = ("HOTEL", "OAK VET")
    rows = [
        {"description": merchant, "debit": "9", "posted_date": "2024-01-05"}
        for merchant in merchants
    ]
    backfill_args = statement_rows(spark, rows), "loaded_at"
    if name not in JOBS:
        backfill_args = (
            make_file_table(spark, {"a.csv": b"Payee,Debit\nHOTEL,9\n"}),
            "modified_at",
        )

    def run_backfill(job_dir):
        job = JOBS.get(name, StatementFileStream)(
            spark, tmp_path / job_dir, rulebook(spark)
        )
        return collect_tuples(backfill(job, *backfill_args))

    broadcast_result = run_backfill("broadcast")
    monkeypatch.setattr(keywords, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(categorize, "GROUP_RULES_PER_PASS", 2)
    assert broadcast_result
    assert_same_rows(run_backfill("joined"), broadcast_result)


@pytest.mark.parametrize(
    ("name", "batches"),
    [(name, 30 if name == "stream_load_quality" else 3) for name in JOBS],
)
def test_micro_batch_reads_only_affected_partitions(
    spark, tmp_path, monkeypatch, name, batches
):
    lookups = []

    def spy_touched_by(df, history_df):
        affected_df = touched_by(df, history_df)
        partition_filters = re.findall(
            r"PartitionFilters: \[(.*?)\]", get_physical_plan(affected_df)
        )
        lookups.append((partition_filters, len(history_df.inputFiles())))
        return affected_df

    for module in (ledgers, monitors):
        monkeypatch.setattr(module, "touched_by", spy_touched_by)
    table_name = "reexport_rows" if "reexport" in name else "statement_rows"
    (tmp_path / "feed").mkdir()
    for batch_index in range(batches):
        row = {
            "source_dir": f"account {batch_index}",
            "description": "X" * (batch_index + 1),
            "debit": "1",
        }
        row |= dict.fromkeys(
            ["loaded_at", "exported_at"], NOON + timedelta(days=batch_index)
        )
        rows = numbered([{**row, "posted_date": f"{2000 + batch_index}-01-05"}])
        pq.write_table(
            make_arrow_table(table_name, rows),
            tmp_path / "feed" / f"{batch_index}.parquet",
        )
    job = JOBS[name](spark, tmp_path / "job", rulebook(spark))
    job.start(
        read_parquet_stream(spark, f"{tmp_path}/feed", TABLE_SCHEMAS[table_name], 1)
    ).awaitTermination()

    assert job.result().count() == batches
    assert all(
        filters and all("part" in predicate for predicate in filters)
        for filters, _ in lookups[1:]
    )
    assert max(file_count for _, file_count in lookups) <= 17
