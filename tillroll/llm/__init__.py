"""Operators that prepare text, web pages and embeddings for training language models.

Each module holds one operator with its own general interface and, where a
named job exists, the thin ``(spark, root)`` function of that job. Nothing
outside this subpackage imports it.
"""
