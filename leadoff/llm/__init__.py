"""Operators that turn a text corpus into training data for language models.

A *document* is a row with a `doc_id` and a `text`. A *word* is a run of characters other than
space, tab, line feed, vertical tab, form feed and carriage return. Operators that add columns
preserve the input columns, but overwrite any that share a name with an output column.
"""
