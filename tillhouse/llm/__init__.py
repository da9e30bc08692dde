"""Text corpus preprocessing for language model training.

Operators take documents as a DataFrame with an integer `doc_id` and a string `text`. Other columns are read
only when explicitly requested, so they may have any name. Nothing else in the library depends on this package.
"""
