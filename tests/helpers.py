"""Helpers for building test tables and comparing results."""

import csv
import io
import threading
from collections import Counter
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from spendsift.operators.categorize import Rulebook
from spendsift.schema import TABLE_SCHEMAS
from spendsift.sql_specs import load_sql_spec

NOON = datetime(2024, 6, 1, 12, tzinfo=UTC)

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp": pa.timestamp("us", "UTC"),
}

KEYWORD_RULES = [
    (1, "Coffee", "ROASTERY"),
    (1, "Coffee", "COFFEE"),
    (2, "Cash & ATM", "ATM"),
    (3, "Dining", "RIDE EATS"),
    (3, "Dining", "FOODS"),
    (4, "Gas/Automotive", "ESSO"),
    (5, "Groceries", "WHOLE FOODS"),
    (6, "Lodging", "HOTEL"),
    (7, "Mobile Pay", "ePAY"),
    (8, "Transit", "RIDE"),
    (9, "Airfare", "AIRLINE"),
    (9, "Airfare", "AA "),
    (9, "Airfare", "BUS"),
]
GROUP_RULES = [
    (1, "coffee|dining|grocery|groceries", "Household"),
    (2, "shopping|pharmacy", "Other_Services"),
    (3, r"lodging|airfare|gas[_\s]*/[_\s]*automotive", "Trips"),
]


def make_arrow_table(table_name, rows):
    """Build an Arrow table with the named schema from tuples or dicts, which may omit columns."""
    fields = [field.split() for field in TABLE_SCHEMAS[table_name].split(", ")]
    schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in fields])
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def table(spark, table_name, rows):
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def numbered(rows):
    """Fill in default ids, source columns and load timestamps for statement row dicts."""
    defaults = {
        "source_dir": "home/checking",
        "source_file": "jan.csv",
        "loaded_at": NOON,
    }
    return [
        {**defaults, "row_id": row_number, "source_row": row_number, **row}
        for row_number, row in enumerate(rows, start=1)
    ]


def statement_rows(spark, rows):
    return table(spark, "statement_rows", numbered(rows))


def make_file_table(spark, contents):
    """Build a ``statement_files`` DataFrame from a mapping of path to file bytes."""
    return table(
        spark,
        "statement_files",
        [(path, NOON, data) for path, data in contents.items()],
    )


def rulebook(spark, keyword_rules=KEYWORD_RULES, group_rules=GROUP_RULES):
    return Rulebook(
        table(spark, "keyword_rules", keyword_rules),
        table(spark, "group_rules", group_rules),
    )


def write_dataset(output_dir, **tables):
    """Write a Parquet dataset. Omitted rule tables use default rules; other tables are empty."""
    default_rules = {
        "keyword_rules": KEYWORD_RULES,
        "draft_rules": KEYWORD_RULES,
        "group_rules": GROUP_RULES,
    }
    for name in TABLE_SCHEMAS:
        rows = {**default_rules, **tables}.get(name, [])
        pq.write_table(
            make_arrow_table(name, rows), Path(output_dir) / f"{name}.parquet"
        )
    return str(output_dir)


def write_files(output_dir, contents):
    for name, data in contents.items():
        path = Path(output_dir) / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(data)


def resolve_latest_version(report_dir):
    """Return the path of a report's latest version, or ``report_dir`` if it is unversioned."""
    pointers = {
        int(path.name.split("-")[1]): path
        for path in Path(report_dir).glob("version-*")
    }
    return Path(report_dir, pointers[max(pointers)].read_text() if pointers else "")


def read_csv_lines(report_dir, as_dicts=True):
    """Read the rows of a report's part files, in order, with the standard CSV reader."""
    rows = []
    for part_file in sorted(resolve_latest_version(report_dir).rglob("part-*.csv")):
        with part_file.open(encoding="utf-8", newline="") as file:
            rows += csv.DictReader(file) if as_dicts else csv.reader(file)
    return rows


def read_table(data_dir, table_name):
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()


def run_sql(data_dir, sql):
    """Run a DuckDB query against the tables in a dataset directory."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def run_sql_spec(data_dir, spec_name):
    """Run the named SQL spec and return its rows as dicts."""
    return run_sql(data_dir, load_sql_spec(spec_name)).to_pylist()


def get_physical_plan(df):
    """Return a DataFrame's formatted physical plan, including per-operator details."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def collect_tuples(result, *columns):
    """Collect a DataFrame or Arrow table as tuples of Python values, preserving row order."""
    if not isinstance(result, pa.Table):
        result = result.toArrow()
    result = result.select(columns) if columns else result
    values = (
        [_to_python_value(value) for value in column.to_pylist()]
        for column in result.columns
    )
    return list(zip(*values))


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, rounding floats to 12 significant digits."""

    def to_multiset(rows):
        rows = rows if isinstance(rows, list) else collect_tuples(rows)
        return Counter(
            tuple(_normalize_for_comparison(_to_python_value(value)) for value in row)
            for row in rows
        )

    actual = to_multiset(actual)
    expected = to_multiset(expected)
    extra = list(actual - expected)
    missing = list(expected - actual)
    assert not extra and not missing, (
        f"{len(extra)} extra, e.g. {str(extra[:3])[:900]}; "
        f"{len(missing)} lacking, e.g. {str(missing[:3])[:900]}"
    )


@contextmanager
def losing_shuffle_output(spark, first_pause=0.2):
    """Simulate shuffle output loss by unregistering all map outputs at increasing intervals."""
    tracker = spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    executor_id = spark.sparkContext.getConf().get("spark.executor.id")
    stop_event = threading.Event()

    def drop_shuffle_outputs():
        interval = first_pause
        while not stop_event.wait(interval):
            tracker.removeOutputsOnExecutor(executor_id)
            interval *= 1.1

    thread = threading.Thread(target=drop_shuffle_outputs)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()


def _to_python_value(value):
    if isinstance(value, Decimal):
        return float(value)
    if isinstance(value, datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    return value


def _normalize_for_comparison(value):
    if isinstance(value, list):
        return tuple(value)
    return float(f"{value:.12g}") if isinstance(value, float) else value
