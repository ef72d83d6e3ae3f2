"""DataFrame operators: corpora, features, matching, scoring, selection and its evaluation.

A *corpus* has the text columns ``src`` and ``trg`` and unique key columns, ``pair_id`` by default.
A table of *features* has the non-null columns ``src_phrase`` and ``trg_phrase``; an empty
``trg_phrase`` places no constraint on the target text.
"""
