"""Text corpus preparation for language-model training: filtering, deduplication and packing.

Operators take a DataFrame of documents with `doc_id` and `text`. Each row is a separate document,
even if its id is null or duplicated, and null text is treated as empty. `queries` applies each
operator to a folder of tables; see this package's README.md for details.
"""
