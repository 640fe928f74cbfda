"""Operators that turn raw documents and chats into training data for language models.

Document operators take a DataFrame with `doc_id` and `text`. Unless documented otherwise, they
preserve all rows and columns and append their output columns, overwriting any with the same name.
Tasks process documents in bounded batches, so memory use scales only with the longest document.
"""
