"""Instrumentation that counts the work done inside token search tasks."""

from collections import Counter

import pyarrow as pa

from pagequarry.operators.search import postings


def track_tile_counts(monkeypatch, scorer_cls):
    """Patch tiles to run in-process and return a live counter of postings `read` and pairs `scored`."""
    counts = Counter()
    original_totals = postings.Postings.totals
    original_scores = scorer_cls.scores

    def counted_totals(self, tokens, weights):
        counts["read"] += self.lengths[tokens].sum()
        return original_totals(self, tokens, weights)

    def counted_scores(self, row, pages):
        counts["scored"] += len(pages)
        return original_scores(self, row, pages)

    def compare_in_process(queries, pages, kernel, schema, tiling, k):
        sweep = tiling.sweep(kernel, schema, k)
        hits = sweep.meet(
            queries.toArrow().combine_chunks(),
            sweep.page_blocks(pages.toArrow().to_batches()),
        )
        return queries.sparkSession.createDataFrame(pa.Table.from_batches(hits))

    monkeypatch.setattr(postings.Postings, "totals", counted_totals)
    monkeypatch.setattr(scorer_cls, "scores", counted_scores)
    monkeypatch.setattr(postings, "compare_all", compare_in_process)
    return counts
