"""Operators for preparing a text corpus for language model training.

All operators take a DataFrame with ``doc_id`` and ``text`` columns and follow these conventions:

* Extra columns are ignored regardless of name, and filters pass them through unchanged.
* Each row is one document. Null or duplicate ``doc_id`` values are preserved, and duplicate rows
  are treated as separate documents with the same text.
* Null text is treated as empty, text is never truncated, and empty input yields empty output.
"""
