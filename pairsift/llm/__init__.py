"""Cleaning, deduplicating, tokenising and packing text for language-model training.

Document operators read the ``doc_id`` and ``text`` columns. Unless documented otherwise, each
returns every input row with its output columns added, overwriting any input columns of the same
name. Null text is treated as an empty string.
"""
