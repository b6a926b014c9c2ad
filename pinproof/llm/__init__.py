"""Transformations that prepare a text corpus for language model training.

Each takes and returns DataFrames. Documents have ``doc_id`` and ``text`` columns; web pages have
``page_id``, ``url`` and ``html``. A transformation that adds columns overwrites input columns with
the same names and passes all others through, regardless of their names.
"""
