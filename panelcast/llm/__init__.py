"""Operators that prepare a text corpus for training language models.

Documents are rows with an integer ``doc_id`` and a string ``text``. Ids may be null or duplicated, and other columns
are not read unless an operator documents it. Output columns overwrite existing columns of the same name. Each text is
processed as a single unit, so task memory scales with the longest text.
"""
