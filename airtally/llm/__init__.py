"""Operators that prepare a text corpus for language model training.

Unless documented otherwise, operators take `docs`, a DataFrame with an integer `doc_id` and a string `text`.
Per-document operators add columns to the input, replacing any with the same name. Cross-document operators return
`doc_id` and their own output columns, ignoring all others. `jobs` applies each operator to a data directory.
"""
