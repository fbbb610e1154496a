"""Preparing text corpora for language-model training: filters, deduplication, scans and token files.

Each module holds one operator with a general interface over DataFrames, and the query that
applies it to its whole table in an input folder.
"""
