"""Operators that prepare text for training language models.

Each module holds one operator over DataFrames: chat formatting, packing,
source mixing, document fingerprints, language-model scoring, main-text
extraction from web pages, exact top-k search, quality classification,
near-duplicate grouping and license scans.  `jobs` applies them to tables.
"""
