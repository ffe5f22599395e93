"""Preparing text corpora for language-model training.

Each module holds one operator: quality scores and rules, exact and near
duplicates, language and licence detection, source mixing, tokenizing,
language-model scores and web archives. Functions take DataFrames; the
``*_job`` form reads the tables it needs from a folder of Parquet tables.
"""
