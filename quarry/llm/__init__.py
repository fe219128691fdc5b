"""Operators for preparing text corpora for language-model training.

Each module holds one operator on DataFrames and the query that runs it over a folder of
tables: n-gram similarity join, quality rules, toxicity, WARC archives, secret scanning,
byte-level BPE, embedding near-duplicates, sharding, source mixing, class-based
language-model scoring, Merkle manifests, fill-in-the-middle examples and document fingerprints.
"""
