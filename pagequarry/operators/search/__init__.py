"""Search operators that retrieve pages for queries.

Queries must be unique by `query_id` and pages by `doc_id`. Hits are ranked by descending score, with ties broken by
ascending doc_id, so results are deterministic.
"""
