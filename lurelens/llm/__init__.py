"""Operators that prepare a text corpus for training language models.

Documents are rows with an integer ``doc_id`` and a ``text``. Unless an operator states otherwise, null text is treated
as empty, ids may be null or duplicated, other columns are ignored regardless of their names, and empty input
produces empty output. Nothing else in the library depends on this package.

Text is processed about one megabyte at a time. Longer texts are split into overlapping chunks without changing results,
so a Python worker holds little more than a few copies of the text. The Jaccard join also holds its shingle set.
"""
