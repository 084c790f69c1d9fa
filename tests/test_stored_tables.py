"""Tests for stored tables under repeated, out-of-order and interrupted writes."""

from datetime import timedelta
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col

from spendsift import workspace
from spendsift.dataset import Dataset
from spendsift.plans.archive_load import ExpenseArchive
from spendsift.plans.reexports import MonthlyTotals, StatementTable
from spendsift.plans.relabelling import ExpenseHistory
from spendsift.sinks.store import TableStore, StoreTransaction
from spendsift.sources.archives import TableArchive
from tests.helpers import (
    NOON,
    assert_same_rows,
    make_file_table,
    numbered,
    rulebook,
    statement_rows,
    table,
    collect_tuples,
    write_dataset,
)

HOTEL = b"Payee,Debit\nHOTEL,9\n"


class SimulatedCrash(Exception):
    """Raised to simulate the job being killed."""


def stop(*_):
    raise SimulatedCrash


def make_key_value_df(spark, *rows):
    return spark.createDataFrame(list(rows), "key string, value int")


def test_changes_apply_in_commit_order(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    operations = [
        lambda txn: txn.append(
            "t", make_key_value_df(spark, ("a", 1), ("a", 2), ("b", 3), ("c", 4))
        ),
        lambda txn: txn.upsert(
            "t", make_key_value_df(spark, ("a", 5), ("d", 6)), ["key"]
        ),
        lambda txn: txn.delete(
            "t", make_key_value_df(spark, ("b", 0), ("d", 0)).select("key")
        ),
        lambda txn: txn.append("t", make_key_value_df(spark, ("b", 7))),
    ]
    for operation in operations:
        txn = store.begin()
        operation(txn)
        txn.commit()
    expected = [("a", 5), ("b", 7), ("c", 4)]
    assert_same_rows(TableStore(spark, tmp_path).read("t"), expected)
    store.compact("t")
    assert_same_rows(TableStore(spark, tmp_path).read("t"), expected)


def test_uncommitted_and_conflicting_transactions_are_not_visible(spark, tmp_path):
    first_txn, second_txn = (TableStore(spark, tmp_path).begin() for _ in range(2))
    first_txn.append("t", make_key_value_df(spark, ("a", 1)))
    second_txn.append("t", make_key_value_df(spark, ("b", 2)))
    assert "t" not in TableStore(spark, tmp_path)
    second_txn.commit()
    with pytest.raises(FileExistsError):
        first_txn.commit()
    assert collect_tuples(TableStore(spark, tmp_path).read("t")) == [("b", 2)]


def test_temporary_tables_use_checkpoint_dir_and_are_deleted_on_exit(spark):
    with workspace.temporary_tables(spark) as materialize:
        (file_path,) = materialize(spark.range(1).coalesce(1)).inputFiles()
        assert spark.conf.get("spark.checkpoint.dir") in file_path
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        spark.read.parquet(file_path)


def test_cluster_without_checkpoint_dir_raises():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_dir(
            SimpleNamespace(sparkContext=spark_context, conf={})
        )


@pytest.mark.parametrize("finished_batches", [0, 2])
def test_resumed_load_matches_uninterrupted_load(
    spark, odd_data, tmp_path, finished_batches
):
    dataset = Dataset(spark, odd_data)
    archive = dataset.requested_statements
    baseline = ExpenseArchive(spark, tmp_path / "unbroken", dataset.rulebook)
    baseline.load(archive)

    interrupted = ExpenseArchive(spark, tmp_path / "stopped", dataset.rulebook)
    batches = interrupted.pending_batches(archive, min_batches=3)
    for batch in batches[:finished_batches]:
        interrupted.write_batch(batch).commit()
    interrupted.write_batch(batches[finished_batches])

    resumed = ExpenseArchive(spark, tmp_path / "stopped", dataset.rulebook)
    (remaining_batch,) = resumed.pending_batches(archive)
    new_file_count = remaining_batch.files.filter(~col("recorded")).count()
    assert new_file_count == sum(
        batch.files.count() for batch in batches[finished_batches:]
    )
    resumed.load(archive)
    (retry_batch,) = resumed.pending_batches(archive)
    unreadable_df = baseline.files().filter(col("status") == "unreadable")
    assert_same_rows(
        retry_batch.files.select("file_path"), unreadable_df.select("file_path")
    )
    resumed.write_batch(retry_batch).commit()
    assert_same_rows(resumed.expenses(), baseline.expenses())
    assert_same_rows(resumed.files(), baseline.files())


def test_missing_and_unreadable_files_are_loaded_once_available(spark, tmp_path):
    paths_df = table(
        spark, "input_paths", [("early.csv",), ("late.csv",), ("locked.csv",)]
    )
    target = ExpenseArchive(spark, tmp_path / "store [1]", rulebook(spark))
    target.load(
        TableArchive(
            make_file_table(spark, {"early.csv": HOTEL, "locked.csv": None}), paths_df
        )
    )
    assert_same_rows(
        target.files().select("status"), [("loaded",), ("missing",), ("unreadable",)]
    )

    all_files_df = make_file_table(
        spark, dict.fromkeys(["early.csv", "late.csv", "locked.csv"], HOTEL)
    )
    assert [target.load(TableArchive(all_files_df, paths_df)) for _ in range(2)] == [
        1,
        0,
    ]
    assert (
        collect_tuples(target.files(), "status", "expenses", "error")
        == [("loaded", 1, None)] * 3
    )


def test_batches_do_not_reread_source_archive(spark, tmp_path):
    files = [(f"{i}.csv", NOON, HOTEL) for i in range(64)]
    archive = Dataset(
        spark, write_dataset(tmp_path, statement_files=files)
    ).all_statements
    target = ExpenseArchive(spark, tmp_path / "store", rulebook(spark))
    batches = target.pending_batches(archive, min_batches=16)
    (tmp_path / "statement_files.parquet").unlink()
    target.write_batch(batches[-1]).commit()
    assert len(batches) == 16
    assert target.expenses().count() == batches[-1].archive.requested().count() == 4


def test_export_merge_is_order_independent_and_crash_safe(
    spark, odd_data, tmp_path, monkeypatch
):
    dataset = Dataset(spark, odd_data)
    exports_df = dataset.table("reexport_rows")
    bulk_table, incremental_table = (
        StatementTable(spark, tmp_path / name) for name in "ab"
    )
    bulk_table.create(dataset.rows)
    bulk_table.merge(exports_df)

    incremental_table.create(dataset.rows)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(StoreTransaction, "commit", stop)
        incremental_table.merge(exports_df)
    for days in (1, 2, 0, 2):
        version_filter = col("exported_at") == NOON + timedelta(days=days)
        StatementTable(spark, tmp_path / "b").merge(exports_df.filter(version_filter))
    assert_same_rows(StatementTable(spark, tmp_path / "b").rows(), bulk_table.rows())


def test_refresh_deletes_empty_months_and_ignores_stale_exports(spark, tmp_path):
    def make_export_df(days, **column_values):
        rows = numbered([{"exported_at": NOON + timedelta(days=days), **column_values}])
        return table(spark, "reexport_rows", rows)

    hotel_row = {"description": "HOTEL", "posted_date": "2024-01-05", "debit": "9"}
    other_file_row = {
        **hotel_row,
        "source_file": "feb.csv",
        "posted_date": "2024-02-05",
    }
    totals = MonthlyTotals(spark, tmp_path, rulebook(spark))
    totals.create(statement_rows(spark, [hotel_row, other_file_row]))
    february_total = ("2024-02", "Trips", -9, -9, "unchanged")
    assert_same_rows(
        totals.refresh(make_export_df(2, credit="9")),
        [("2024-01", "Trips", -9, None, "deleted"), february_total],
    )
    assert_same_rows(totals.refresh(make_export_df(1, **hotel_row)), [february_total])
    assert collect_tuples(totals.report()) == [february_total[:3]]


def test_relabelling_logs_each_change_once(spark, tmp_path):
    rows = [
        {"description": "HOTEL", "category": "Stay", "debit": "9"},
        {"description": "BUS", "debit": "2"},
    ]
    history = ExpenseHistory(spark, tmp_path)
    history.create(statement_rows(spark, rows), rulebook(spark))
    updated_rules = rulebook(spark, [(1, "Airfare", "bus")])
    history.relabel(updated_rules)
    assert not any(
        changed
        for (changed,) in collect_tuples(history.relabel(updated_rules), "changed")
    )
    assert collect_tuples(
        history.changes(), "row_id", "old_category", "new_category"
    ) == [(1, "Lodging", "Stay")]
    assert_same_rows(
        history.expenses().select("row_id", "category"), [(1, "Stay"), (2, "Airfare")]
    )
