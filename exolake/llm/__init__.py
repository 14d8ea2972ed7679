"""Prepare a text corpus for language model training: filter, deduplicate, score and pack it.

Every operator takes a DataFrame with an integer `doc_id` column and a `text` column. Unless
documented otherwise, all operators follow these rules:

- Null text is treated as empty. A null `doc_id` is allowed and sorts last.
- Text of any length is processed without truncation. Empty input produces empty output.
- Each input row produces one output row. Rows with the same id but different text are distinct
  documents. Rows with the same id and text are duplicates of one document and share its result.
- Other columns are passed through, unless an output column of the same name overwrites them.

No other module in the library imports this package.
"""
