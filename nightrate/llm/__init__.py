"""Operators that turn a table of documents into training data for language models.

Input tables have a long `doc_id` column and a string `text` column. Operators read only these two, so extra columns
never collide with internal column names. Nothing else in the library depends on this package.
"""
