"""Training data preparation for a document corpus: filtering, deduplication, scoring and packing.

Every operator takes a DataFrame with an integer ``doc_id`` column and a ``text`` column. Reporting
operators read only the columns they reference. Operators that filter or edit documents pass all
other columns through unchanged, regardless of their names.

Nothing else in the library depends on this subpackage.
"""
