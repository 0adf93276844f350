"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator that takes and returns DataFrames: mixing
sources, toxicity, exact and near deduplication, personal data, subword
encoding, main text of web pages, repeated passages and word-level language.
Nothing else in the library imports this package.
"""
