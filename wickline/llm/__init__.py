"""Text preprocessing for LLM training: filtering, deduplication, tokenization and packing.

Operators take a DataFrame with an integer ``doc_id`` and a ``text`` column, and follow these rules:

- Each row is one document. Rows with duplicate or null IDs are processed normally and keep their
  original ``doc_id``.
- Null text is treated as an empty string, and long texts are never truncated.
- Extra columns may have any name. Filters preserve them, and reports omit them.
- Empty input produces empty output.
"""
