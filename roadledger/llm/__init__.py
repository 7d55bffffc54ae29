"""Operators that prepare text corpora for training language models.

Each module holds one operator over a table of documents, pages or conversations;
``queries`` applies them to a folder of stored tables. Nothing else in the library
depends on this subpackage.
"""
