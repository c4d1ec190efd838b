"""Preparation of text corpora for language-model training.

Each module holds one operator over a DataFrame of documents, pages or
messages, and a ``*_report`` function that runs it over a folder of tables.
Nothing else in the library imports this subpackage.
"""
