"""Read CSV files that already contain categories and signed amounts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_intersect, col, get, lit, size, when

from spendsift.functions.dates import parse_date
from spendsift.functions.money import parse_money
from spendsift.functions.paths import path_basename
from spendsift.functions.text import present
from spendsift.sources.archives import Archive
from spendsift.sources.formats import plain_dialect
from spendsift.sources.layouts import find_column_index
from spendsift.sources.statements import filter_requested_files

# Maps the exact header names in enriched files to output column names.
ENRICHED_HEADERS = {
    "posted_date": "posted_date",
    "_description_clean": "description_clean",
    "_signed_amount": "signed_amount",
    "Category": "category",
    "CategoryOriginal": "category_original",
    "CategoryGroup": "category_group",
}


def scan_enriched(archive: Archive, extra_headers: Sequence[str] = ()) -> DataFrame:
    """Union comma-separated files with different schemas into one typed DataFrame.

    Text is not trimmed, and missing values and columns are null. ``extra`` holds the values for
    ``extra_headers``, and ``headers_found`` lists the requested headers present in the row's file.
    """
    return read_enriched_records(archive, extra_headers).filter(
        col("source_row").isNotNull()
    )


def read_enriched_records(
    archive: Archive, extra_headers: Sequence[str] = ()
) -> DataFrame:
    """Like ``scan_enriched``, plus a row with a null ``source_row`` per file with no records."""
    headers = [*ENRICHED_HEADERS, *extra_headers]

    def select_data_records(chunks_df: DataFrame) -> DataFrame:
        header = col("header")
        start_index = when(col("piece") == 0, 2).otherwise(1)
        data_records = F.slice("records", start_index, size("records"))
        return chunks_df.select(
            "file_path",
            "piece",
            array(*(find_column_index(header, name) for name in headers)).alias(
                "places"
            ),
            array_intersect(lit(headers), header).alias("headers_found"),
            F.filter(data_records, lambda record: size(record) > 0).alias("records"),
        )

    files = archive.open(plain_dialect)
    records_df = filter_requested_files(
        files.explode(select_data_records), files, archive
    )
    cells = [present(get("cells", col("places")[i])) for i in range(len(headers))]
    extra_cells = array(*cells[len(ENRICHED_HEADERS) :]).cast("array<string>")
    df = records_df.select(
        "file_path",
        "source_row",
        path_basename("file_path").alias("source_file"),
        *(cell.alias(name) for cell, name in zip(cells, ENRICHED_HEADERS.values())),
        extra_cells.alias("extra"),
        "headers_found",
    )
    raw_amount = col("signed_amount")
    parsed_amount = when(~raw_amount.rlike("[$,()]"), parse_money(raw_amount))
    return df.withColumns(
        {"posted_date": parse_date("posted_date"), "signed_amount": parsed_amount}
    )
