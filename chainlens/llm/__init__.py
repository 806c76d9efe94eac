"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operation on a DataFrame of documents, pages, messages
or vectors; ``queries`` applies them to the tables of a corpus folder.
"""
