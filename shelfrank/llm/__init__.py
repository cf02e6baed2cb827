"""Operators that prepare a text corpus for training language models.

All operators take a DataFrame with ``doc_id`` and ``text`` columns and follow these conventions:

* Null text is treated as empty, and text is never truncated.
* Per-document results have one row per input row. Rows with a null or duplicate ``doc_id`` are each evaluated
  by their own text, and empty input yields an empty result with the usual schema.
* Extra columns are ignored regardless of name. Operators that return the documents themselves preserve them.
"""
