"""Prepare text corpora as training data for language models.

Operators take a DataFrame of documents with a `text` column and, where required, a `doc_id`.
Each row is treated as a separate document, regardless of its ID. Other columns pass through
unchanged, unless an operator overwrites one with an output column of the same name.

Nothing else in the library depends on this package.
"""
