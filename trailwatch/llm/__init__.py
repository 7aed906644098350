"""Operators that turn a table of documents into training data for language models.

Documents are rows with ``doc_id`` and ``text`` columns. Each module defines one operator, and
``queries`` applies them to the tables in a data folder. The rest of trailwatch does not depend on
this package.
"""
