"""Operators that turn documents, web pages and conversations into training data for language models.

All operators follow these conventions; see each module's docstring for details:

- Null text is treated as empty, and invalid UTF-8 is decoded as U+FFFD.
- Texts of any length are processed without truncation.
- Empty input produces an empty result with the full output schema.
- Operators that return their input rows pass through extra columns, whatever their names. A column
  is overwritten only if its name matches an output column.
- IDs may be null or non-unique. Rows with the same ID and text are *duplicates* of one document.

Nothing else in the library imports this package.
"""
