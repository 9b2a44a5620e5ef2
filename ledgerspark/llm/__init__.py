"""Operators that prepare text corpora for language-model training.

Each module holds one operator over a table of documents, pages or token files; `jobs` runs them over a folder
of Parquet tables. Nothing else in the library imports this package.
"""
