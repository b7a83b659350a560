"""Preparing text corpora for training language models.

Extraction, tokens, filters, deduplication, personal data, scoring and packing, each an operator
over DataFrames. Documents are rows of ``(doc_id, text)`` with any further columns.
"""
