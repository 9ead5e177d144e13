"""Operators that turn a text corpus into training data.

They take a DataFrame with an integer ``doc_id`` and a string ``text``. Null text is treated as
empty. An operator that adds a column overwrites any input column of that name and preserves the
rest. Most operators scan their input more than once, so it should be materialized.
"""
