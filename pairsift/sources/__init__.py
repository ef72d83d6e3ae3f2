"""Readers and writers for text files, input tables and stored corpora."""
