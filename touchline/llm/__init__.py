"""Prepare text corpora for language-model training.

Every operator takes a DataFrame with an integer `doc_id` and a `text`, and handles edge cases the
same way: rows with a null `doc_id` are dropped, rows are deduplicated by `doc_id` (keeping the
maximum text), null text is treated as empty, text is never truncated, other columns are ignored or
passed through regardless of their names, and empty input produces empty output.
"""
