"""Operators that turn a raw corpus into training data for language models.

They take tables with an integer ``doc_id`` and a ``text`` column. Operators named ``with_...`` preserve
all input rows and columns, except that an added column overwrites an existing one with the same name.
"""
