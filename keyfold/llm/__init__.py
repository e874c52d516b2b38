"""Preparation of text corpora for language-model training.

Operators take DataFrames with ``doc_id`` and ``text`` columns and return
DataFrames; ``queries`` holds the ready-made jobs over a data folder.
"""
