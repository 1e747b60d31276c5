"""Operators that prepare a text corpus for training a language model.

Each takes a DataFrame with ``doc_id`` and ``text`` and reads only the columns it names, so extra
input columns cannot collide with its own. Null text is treated as an empty string, texts are never
truncated, and empty input produces an empty result. Each operator documents how it handles null
ids, duplicate rows and ties.

``queries`` applies the operators to the tables in a data directory. Nothing else in the library
depends on this package.
"""
