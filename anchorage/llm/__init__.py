"""Preparation of text corpora for language-model training.

Each module holds one operator with its own docstring; :mod:`anchorage.llm.jobs`
applies them to a folder of Parquet tables.
"""
