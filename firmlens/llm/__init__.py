"""Preparing text corpora for training language models.

Operators over a ``documents`` table (doc_id, text, lang, source, n_chars):
quality rules, line, substring, exact and near-duplicate removal, secret and
licence scans, language-model scores, source mixing and sequence packing.
Every operator takes DataFrames and returns DataFrames; the ``run_<name>``
functions apply one to the ``documents`` table of a data folder.
"""
