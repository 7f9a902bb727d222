"""Text corpus preparation for language model training: filtering, deduplication, mixing and tokenization.

Document rows have an integer `doc_id` and a `text` column; vector rows have an integer `vec_id` and an `embedding`.
Nothing else in the library depends on this package.
"""
