"""Operators that turn a table of documents into training data for language models.

Operators read a ``text`` column, plus ``doc_id`` where a document identifier is needed. Each task processes a few
megabytes of text at a time, or a single text if that is larger, and needs tens of times that size in working memory.
"""
