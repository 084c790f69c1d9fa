"""Column names and table schemas shared across the library."""

# A source is one statement file. Files with the same name in different folders are distinct.
SOURCE_KEYS = ("source_dir", "source_file")
POSITION_KEYS = (*SOURCE_KEYS, "source_row")

DATE_COLUMNS = ("transaction_date", "posted_date", "entry_date")
TEXT_COLUMNS = ("description", "memo", "category", "txn_type")
MONEY_COLUMNS = ("debit", "credit", "amount")
CELL_COLUMNS = (*DATE_COLUMNS, *TEXT_COLUMNS, *MONEY_COLUMNS)

_SOURCE_FIELDS = "source_dir string, source_file string"
_ROW_FIELDS = "source_row bigint, loaded_at timestamp, " + ", ".join(
    f"{c} string" for c in CELL_COLUMNS
)
_FILE_FIELDS = "file_path string, modified_at timestamp, file_bytes binary"
_KEYWORD_RULE_FIELDS = "priority int, category string, keyword string"

TABLE_SCHEMAS = {
    "statement_rows": f"row_id bigint, {_SOURCE_FIELDS}, {_ROW_FIELDS}",
    "reexport_rows": f"{_SOURCE_FIELDS}, exported_at timestamp, {_ROW_FIELDS}",
    "reviewed_labels": "row_id bigint, reviewed_at timestamp, category string",
    "statement_files": _FILE_FIELDS,
    "damaged_files": _FILE_FIELDS,
    "input_paths": "input_path string",
    "enriched_files": "file_path string, file_text string",
    "keyword_rules": _KEYWORD_RULE_FIELDS,
    "draft_rules": _KEYWORD_RULE_FIELDS,
    "group_rules": "rule_position bigint, label_pattern string, category_group string",
}
