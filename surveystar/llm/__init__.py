"""Operators that turn a corpus of documents into training data for language models.

Documents are rows with a bigint ``doc_id`` and a ``text`` column. All operators follow these conventions:

- Texts are never truncated, and null text is treated as an empty string.
- Reports return ``doc_id`` and the operator's output columns, and filters return exactly their
  input columns. Extra input columns therefore never cause name collisions.
- Empty input produces an empty result with the usual schema.

Each operator's docstring describes how it handles ties, duplicate rows and null ids.
"""
