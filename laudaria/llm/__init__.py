"""Operators that turn crawled pages and documents into training data for language models.

Documents are rows with an integer `doc_id` and a `text`. Operators read only the columns they name,
so extra input columns never collide with their own, and they return one row per input row unless
documented otherwise. A null or duplicate `doc_id` is passed through like any other. An empty input
produces an empty result with the usual schema.
"""
