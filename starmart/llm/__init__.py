"""Corpus preprocessing for language-model training: filtering, near-deduplication, tokenization, scoring and packing.

Document operators read only ``doc_id`` and ``text``, so other columns may have any name. They operate on rows,
not ids: rows with a null or duplicate id are processed like any other. Null text is treated as empty, and invalid
UTF-8 bytes as replacement characters. Text is never truncated, and empty input produces empty output.
"""
