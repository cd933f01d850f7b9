"""Text corpus preprocessing for language model training.

The operators take DataFrames of documents (an integer ``doc_id`` and a ``text`` column) or of
embeddings. They read no other columns, so extra columns are safe regardless of name. Nothing
else in the library depends on this package.
"""
