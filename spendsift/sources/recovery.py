"""Recover transactions from malformed exports that the standard reader parses incorrectly.

The standard reader detects the format once per file and treats every quote as valid. This reader
detects it per record, and accepts a quote only if the resulting record matches its header.

Delimiters, quotes and line breaks are ASCII, so files are split into sections and records as raw
bytes (represented as Latin-1 text). Records are decoded only after they have been repartitioned.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    call_function,
    coalesce,
    col,
    concat,
    decode,
    encode,
    exists,
    floor,
    get,
    greatest,
    is_valid_utf8,
    length,
    lit,
    nullif,
    posexplode,
    position,
    printf,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    substr,
    transform,
    try_validate_utf8,
    when,
)

from spendsift.functions.columns import evaluate_once, max_by_weight, union_by_name
from spendsift.functions.dates import parse_date
from spendsift.functions.money import parse_money
from spendsift.functions.text import header_name, occurrences
from spendsift.operators.ordering import number_rows
from spendsift.operators.skew import salted_join
from spendsift.schema import DATE_COLUMNS, MONEY_COLUMNS
from spendsift.sources import formats
from spendsift.sources.archives import filter_csv_files, with_lineage
from spendsift.sources.formats import (
    DELIMITERS,
    FALLBACK_ENCODING,
    LINE_BREAK,
    dialect_pattern,
)
from spendsift.sources.headerless import infer_column_indexes
from spendsift.sources.layouts import (
    LABEL_ALIASES,
    ROLE_ALIASES,
    cells_by_role,
    resolve_role_indexes,
)
from spendsift.sources.statements import STATEMENT_COLUMNS, has_a_value
from spendsift.workspace import materialize

# Additional header aliases accepted during recovery, after stripping units such as "($)".
EXTRA_ROLE_ALIASES = {
    "transaction_date": ("trans_date", "txn_date"),
    "posted_date": ("post_date", "posting_date", "booking_date"),
    "description": ("narrative", "particulars", "merchant", "name", "text"),
    "debit": ("withdrawals", "money_out", "paid_out"),
    "credit": ("deposits", "money_in", "paid_in"),
}
WINDOWS_ENCODING = "cp1252"

_ALL_ROLE_ALIASES = {
    role: names + EXTRA_ROLE_ALIASES.get(role, ())
    for role, names in ROLE_ALIASES.items()
}
_ESCAPED_DELIMITERS = "".join(map(re.escape, DELIMITERS))
_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}".encode().decode("latin-1")
_UTF8_CHAR_PATTERN = (
    r"[\xc2-\xdf][\x80-\xbf]|[\xe0-\xef][\x80-\xbf]{2}|[\xf0-\xf4][\x80-\xbf]{3}"
)


def _header_cell_lookahead(*roles: str) -> str:
    """Build a regex lookahead for a line with a cell matching a header alias of any given role."""
    aliases = "|".join(
        alias.replace("_", "[ _]+")
        for role in roles
        for alias in _ALL_ROLE_ALIASES[role]
    )
    return (
        rf"(?=(?:[^\r\n]*?[{_ESCAPED_DELIMITERS}])?[ \"']*(?:{aliases})[ _]*(?:\([^)\r\n]*\))?"
        rf"[ \"']*(?![^{_ESCAPED_DELIMITERS}\r\n]))"
    )


# A header line has a money column and a description column, and no date-like or amount-like values.
_HEADER_START_PATTERN = (
    r"(?i)(?<=[\r\n])(?![^\r\n]*?[0-9][-/.][0-9])"
    + _header_cell_lookahead(*MONEY_COLUMNS)
    + _header_cell_lookahead("description")
)
# Signs of a wrong encoding: symbols in or before words, isolated letters, and unexpected case changes.
_MOJIBAKE_PATTERN = (
    r"[^\x00-\x7f](?:(?<=\p{L}[^\p{L}\p{Z}’])|(?<=[^\p{L}\p{Z}’])(?=\p{L})"
    r"|(?<=\P{L}\p{L})(?!\p{L})|(?<=\p{Lu}\p{Lu}\p{Ll})|(?<=\p{Ll}\p{Lu}))"
)
_THOUSANDS_COMMA_PATTERN = (
    r"(?<=(?:\A|[,$(])[+-]?[0-9]{1,3}),(?=[0-9]{3}(?:,[0-9]{3})*\.[0-9])"
)
_RECORDS_PER_BLOCK = 1_000


def recover_transactions(files: DataFrame) -> DataFrame:
    """Return all transactions of each CSV file that needed a repair, as statement rows.

    The result can replace the standard reader's rows for that file, including for sign convention
    detection: every record the standard reader keeps is returned, with or without a valid amount,
    unless a repair merged or split it. Free text is dropped only around tables that the standard
    reader cannot load. ``repairs`` lists the repairs applied to each row, if any:

    - ``encoding``: Windows or Latin-1 text, or UTF-8 lines in a mixed-encoding file
    - ``byte_order_mark``: a BOM that the standard reader would treat as text
    - ``preamble``: free text above the header
    - ``new_header``: the layout changes within the file
    - ``header_names``: a role matched by a relaxed alias, such as ``Amount ($)`` or ``Narrative``
    - ``no_header``: the columns were inferred from their content
    - ``delimiter``: the line uses a different delimiter from its header
    - ``quoting``: an unclosed quote, or an unescaped quote inside a cell
    - ``split_cell``: an unquoted delimiter inside the description or an amount
    """
    sections = materialize(
        _filter_repair_candidates(_detect_section_layouts(_split_sections(files)))
    )
    has_header = col("places").isNotNull()
    records = union_by_name(
        [
            _split_records(sections.filter(has_header)),
            _infer_headerless_layouts(_split_records(sections.filter(~has_header))),
        ]
    )
    transactions = materialize(
        _extract_transactions(_merge_split_cells(_split_cells(records)))
    )
    repaired_files = (
        transactions.filter(col("repairs") != "").select("file_path").distinct()
    )
    recovered = salted_join(
        transactions, repaired_files, ["file_path"], ["line"], "left_semi"
    )
    numbered = number_rows(recovered, ["section", "line"], ["file_path"], "source_row")
    return with_lineage(numbered).select(*STATEMENT_COLUMNS, "repairs")


def _split_sections(files: DataFrame) -> DataFrame:
    """Split each file at every header line. Section 0 is the text before the first header."""
    content = col("file_bytes")
    sections = col("sections")
    is_utf8 = is_valid_utf8(content.cast("string"))
    text = concat(lit("\n"), decode(content, "ISO-8859-1"))
    bom_pattern = rf"(?<=[\r\n]){_BYTE_ORDER_MARK}"
    has_unexpected_bom = substr(text, when(is_utf8, 2).otherwise(1)).rlike(bom_pattern)
    split_files = evaluate_once(
        filter_csv_files(files).filter(content.isNotNull()),
        is_utf8=is_utf8,
        repairs=_append_repairs(array(), {"byte_order_mark": has_unexpected_bom}),
        sections=split(regexp_replace(text, bom_pattern, ""), _HEADER_START_PATTERN),
    )
    first_section = formats.detect_dialect(
        split_files.drop("file_bytes").withColumn("file_text", sections[0])
    )
    first_section = evaluate_once(
        first_section, places=resolve_role_indexes(_parse_header_names())
    )
    has_money_column = greatest(*(col("places")[role] for role in MONEY_COLUMNS)) >= 0
    is_only_section = size(sections) == 1
    # Accept a header that the pattern missed if the standard reader would recognize it.
    starts_with_header = coalesce(
        (col("places.description") >= 0) & (is_only_section | has_money_column),
        lit(False),
    )
    second_section_header = regexp_extract(get(sections, 1), r"\A[^\r\n]*+", 0)
    has_preamble = ~is_only_section & ~starts_with_header & (col("body") != "")
    annotated = evaluate_once(
        first_section,
        first_table=when(is_only_section | starts_with_header, 0).otherwise(1),
        first_header=when(starts_with_header, col("lead_line")).otherwise(
            second_section_header
        ),
        repairs=_append_repairs("repairs", {"preamble": has_preamble}),
    )
    exploded = annotated.select(
        "file_path",
        "is_utf8",
        "repairs",
        "first_table",
        "first_header",
        (size(sections) - col("first_table") > 1).alias("has_siblings"),
        posexplode(sections).alias("section", "file_text"),
    )
    return exploded.filter(col("section") >= col("first_table"))


def _detect_section_layouts(sections: DataFrame) -> DataFrame:
    """Detect each section's dialect, encoding, column count (``width``) and role indexes (``places``)."""
    has_invalid_utf8 = ~col("is_utf8")
    non_utf8_bytes = encode(
        regexp_replace("body", _UTF8_CHAR_PATTERN, ""), "ISO-8859-1"
    )
    windows_errors, fallback_errors = (
        regexp_count(
            formats.decode_single_byte(non_utf8_bytes, encoding), lit(_MOJIBAKE_PATTERN)
        )
        for encoding in (WINDOWS_ENCODING, FALLBACK_ENCODING)
    )
    with_headers = evaluate_once(
        formats.detect_dialect(sections),
        names=_parse_header_names(),
        is_windows=has_invalid_utf8 & (windows_errors < fallback_errors),
    )
    names_without_units = transform(
        "names", lambda name: regexp_replace(name, r"_*\(.*\)\z", "")
    )
    with_indexes = evaluate_once(
        with_headers.withColumn("bare", names_without_units),
        plain=resolve_role_indexes(col("names")),
        loose=resolve_role_indexes(col("bare"), _ALL_ROLE_ALIASES),
    )
    # The column matched by the standard reader takes precedence over a relaxed alias match.
    role_indexes = struct(
        *(
            coalesce(nullif(col("plain")[name], lit(-1)), col("loose")[name]).alias(
                name
            )
            for name in (*ROLE_ALIASES, *LABEL_ALIASES)
        )
    )
    has_header = col("first_header").isNotNull()
    repair_conditions = {
        "encoding": col("is_windows")
        | (has_invalid_utf8 & col("body").rlike(_UTF8_CHAR_PATTERN)),
        "new_header": col("lead_line") != col("first_header"),
        "header_names": has_header & (role_indexes != col("plain")),
        "no_header": ~has_header,
    }
    return with_indexes.select(
        "file_path",
        "section",
        "has_siblings",
        "is_windows",
        "delimiter",
        "quote_char",
        "body",
        when(has_header, role_indexes).alias("places"),
        size("names").alias("width"),
        _append_repairs("repairs", repair_conditions).alias("repairs"),
    )


def _parse_header_names() -> Column:
    cells = _unquote_cells(
        _extract_raw_cells(_decode_text(col("lead_line"), lit(False)))
    )
    return transform(cells, lambda cell: header_name(cell))


def _decode_text(latin1_text: Column, is_windows: Column) -> Column:
    """Decode the text as UTF-8 if valid, otherwise with its section's single-byte encoding."""
    content = encode(latin1_text, "ISO-8859-1")
    return coalesce(
        try_validate_utf8(content.cast("string")),
        when(is_windows, formats.decode_single_byte(content, WINDOWS_ENCODING)),
        formats.decode_single_byte(content, FALLBACK_ENCODING),
    )


def _valid_record_pattern(delimiter: str, quote: str, delimiter_count: str) -> str:
    """Build a regex for a record with ``delimiter_count`` delimiters and properly closed quotes."""
    delimiter = re.escape(delimiter)
    cell = rf"(?:{quote}(?:[^{quote}]++|{quote}{quote})*+{quote}|(?!{quote})[^{delimiter}\r\n]*+)"
    return rf"{cell}(?:{delimiter}{cell}){{{delimiter_count}}}+(?![^\r\n])"


def _filter_repair_candidates(sections: DataFrame) -> DataFrame:
    """Filter out files that a cheap regex check shows are well-formed, which is most of them."""

    def build_body_pattern(delimiter: str, quote: str) -> str:
        return rf"\A(?:(?:{_valid_record_pattern(delimiter, quote, '%d,%d')})?+(?:{LINE_BREAK}|\z))*+\z"

    min_delimiters = floor(col("width") / 2)
    max_delimiters = col("width") - 1
    is_well_formed = regexp_like(
        "body",
        printf(dialect_pattern(build_body_pattern), min_delimiters, max_delimiters),
    )
    may_need_repair = col("has_siblings") | (size("repairs") > 0) | ~is_well_formed
    return evaluate_once(sections, is_suspect=may_need_repair).filter("is_suspect")


def _split_records(sections: DataFrame) -> DataFrame:
    """Split sections into records, repartition to distribute large sections, and decode the records.

    A quoted cell may span any number of lines. The first matching record pattern is used.
    """

    def build_record_pattern(delimiter: str, quote: str) -> str:
        delimiters = dict.fromkeys([delimiter, *DELIMITERS])
        valid_patterns = [
            _valid_record_pattern(candidate, quote, "%1$d") for candidate in delimiters
        ]
        valid_patterns.append(_valid_record_pattern(delimiter, quote, "0,%1$d"))
        sep = re.escape(delimiter)
        full_line = rf"(?:[^{sep}\r\n]*+{sep}){{%1$d}}[^\r\n]*+"
        single_line_record = rf"{full_line}(?=[\r\n]*+(?:\z|{full_line}))"
        quoted_cell = rf"(?<![^{sep}\r\n]){quote}(?:[^{quote}]++|{quote}{quote})*+{quote}(?![^{sep}\r\n])"
        ragged_record = rf"(?:[^{quote}\r\n]++|{quoted_cell}|{quote})++"
        return rf"(?=[^\r\n])(?:{'|'.join([*valid_patterns, single_line_record, ragged_record])})"

    pattern = printf(dialect_pattern(build_record_pattern), col("width") - 1)
    records = posexplode(regexp_extract_all("body", pattern, 0)).alias("line", "record")
    lines = sections.select("*", records).drop("body")
    return evaluate_once(
        lines.filter((col("line") > 0) | col("places").isNull()).repartition(
            "file_path", "section", floor(col("line") / _RECORDS_PER_BLOCK)
        ),
        record=_decode_text(col("record"), col("is_windows")),
    )


def _infer_headerless_layouts(records: DataFrame) -> DataFrame:
    """Infer role indexes and column counts for headerless files and add them to their records."""
    cells = _unquote_cells(_extract_raw_cells(col("record")))
    tokenized = materialize(records.drop("places", "width").withColumn("cells", cells))
    index_columns = {
        "posted_date": "date",
        "amount": "money",
        "description": "description",
    }
    role_indexes = (
        (col(index_columns[role]) if role in index_columns else lit(-1)).alias(role)
        for role in (*ROLE_ALIASES, *LABEL_ALIASES)
    )
    widths = (
        tokenized.groupBy("file_path", size("cells").alias("width"))
        .count()
        .groupBy("file_path")
        .agg(max_by_weight("width", "count").alias("width"))
    )
    layouts = (
        infer_column_indexes(tokenized)
        .dropna()
        .select("file_path", struct(*role_indexes).alias("places"))
    )
    layouts = layouts.join(widths, "file_path")
    return salted_join(tokenized.drop("cells"), layouts, ["file_path"], ["line"])


def _split_cells(records: DataFrame) -> DataFrame:
    """Split records into ``raw`` cells, switching delimiter if only another one yields enough cells."""
    record = col("record")
    delimiter = col("delimiter")
    unquoted_text = col("bare")

    def build_quoted_cell_pattern(_: str, quote: str) -> str:
        content = f"(?:[^{quote}]++|{quote}{quote})*+"
        return f"(?<![^{_ESCAPED_DELIMITERS}]){quote}{content}{quote}(?![^{_ESCAPED_DELIMITERS}])"

    without_quoted_cells = regexp_replace(
        record, dialect_pattern(build_quoted_cell_pattern), ""
    )
    records = evaluate_once(records, bare=without_quoted_cells)
    has_enough_cells = {
        sep: occurrences(unquoted_text, sep) >= col("width") - 1 for sep in DELIMITERS
    }
    delimiter_count = length(unquoted_text) - length(replace(unquoted_text, delimiter))
    fallback_delimiter = when(
        delimiter_count * 2 < col("width") - 1,
        coalesce(
            *(when(condition, sep) for sep, condition in has_enough_cells.items())
        ),
    )
    with_delimiter = evaluate_once(records, other=fallback_delimiter).withColumns(
        {
            "delimiter": coalesce("other", delimiter),
            "repairs": _append_repairs(
                "repairs", {"delimiter": col("other").isNotNull()}
            ),
        }
    )
    return evaluate_once(with_delimiter, raw=_extract_raw_cells(record))


def _merge_split_cells(records: DataFrame) -> DataFrame:
    """Repair records with too many cells by merging a split amount or, failing that, description."""
    raw = col("raw")
    width = col("width")
    start = col("places.description")
    extra_count = size(raw) - width
    with_merged_amount = _extract_raw_cells(
        regexp_replace("record", _THOUSANDS_COMMA_PATTERN, "")
    )
    description = call_function(
        "concat_ws", col("delimiter"), F.slice(raw, start + 1, extra_count + 1)
    )
    with_merged_description = concat(
        F.slice(raw, 1, start),
        array(description),
        F.slice(raw, start + extra_count + 2, width),
    )
    candidates = evaluate_once(
        records,
        one_amount=when(extra_count > 0, with_merged_amount),
        one_description=when(extra_count > 0, with_merged_description),
    )
    repaired_cells = (
        when(extra_count <= 0, None)
        .when(
            (size("one_amount") == width) & _has_money("one_amount"), col("one_amount")
        )
        .when(
            ~_has_money("raw") & _has_money("one_description"), col("one_description")
        )
    )
    return evaluate_once(candidates, mended=repaired_cells)


def _extract_transactions(records: DataFrame) -> DataFrame:
    """Map cells to role columns, and drop blank records and free text around a table."""
    quote = col("quote_char")

    def has_invalid_quoting(cell: Column) -> Column:
        unescaped = replace(substr(cell, lit(2)), concat(quote, quote))
        closes_at_end = position(quote, unescaped) == greatest(
            length(unescaped), lit(1)
        )
        return cell.startswith(quote) & ~closes_at_end

    repair_conditions = {
        "quoting": exists("raw", has_invalid_quoting),
        "split_cell": col("mended").isNotNull(),
    }
    parsed = evaluate_once(
        records,
        cells=_unquote_cells(coalesce("mended", "raw")),
        repairs=array_join(_append_repairs("repairs", repair_conditions), ","),
    )
    role_columns = cells_by_role(col("cells"), col("places"))
    has_amount_or_date = coalesce(*map(parse_money, MONEY_COLUMNS)).isNotNull()
    has_amount_or_date |= coalesce(*map(parse_date, DATE_COLUMNS)).isNotNull()
    may_be_free_text = col("repairs").contains("no_header") | (
        col("repairs").contains("preamble") & (size("cells") < col("width"))
    )
    is_non_blank = has_a_value(F.slice("cells", 1, col("width")))
    transactions = evaluate_once(parsed, **role_columns).filter(
        is_non_blank & (has_amount_or_date | ~may_be_free_text)
    )
    return transactions.select("file_path", "section", "line", "repairs", *role_columns)


def _extract_raw_cells(record: Column) -> Column:
    """Split a record into cells, keeping quotes. A quote is valid only if closed before a delimiter."""

    def build_cell_pattern(delimiter: str, quote: str) -> str:
        delimiter = re.escape(delimiter)
        # An inner quote pair is either an escaped quote ("") or two unescaped quotes around text.
        inner_pair = (
            f"{quote}{quote}|(?<!{delimiter}){quote}[^{quote}{delimiter}]++{quote}"
        )
        return f"({quote}(?:[^{quote}]++|{inner_pair})*+{quote}|[^{delimiter}]*+){delimiter}"

    return regexp_extract_all(
        concat(record, "delimiter"), dialect_pattern(build_cell_pattern), 1
    )


def _unquote_cells(cells: Column) -> Column:
    quote = col("quote_char")

    def unquote(cell: Column) -> Column:
        inner = substr(
            cell, lit(2), length(cell) - 1 - cell.endswith(quote).cast("int")
        )
        unescaped = replace(inner, concat(quote, quote), quote)
        return when(cell.startswith(quote), unescaped).otherwise(cell)

    return transform(cells, unquote)


def _has_money(raw_cells: str) -> Column:
    money_cells = array(
        *(get(raw_cells, col("places")[role]) for role in MONEY_COLUMNS)
    )
    return exists(
        _unquote_cells(money_cells), lambda cell: parse_money(cell).isNotNull()
    )


def _append_repairs(repairs: Column | str, conditions: Mapping[str, Column]) -> Column:
    """Append to the ``repairs`` array the name of each repair whose condition is true."""
    names = (
        when(condition, lit([name])).otherwise(array())
        for name, condition in conditions.items()
    )
    return concat(repairs, *names)
