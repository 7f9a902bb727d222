"""Check that the documented commands work and that queries match their SQL equivalents, where one exists."""

import re
import shlex

import pyarrow.parquet as pq
from pagequarry.llm import queries, queries_sql
from tests.llm.corpora import (
    make_documents_df,
    make_invalid_vectors,
    generate_overlapping_documents,
    make_vectors_df,
)
from tests.support.checks import assert_matches_sql


def test_repeated_passages_match_sql(spark, tmp_path):
    rows = [*generate_overlapping_documents(5, 60, 100), (1000, None), (1001, " \n")]
    pq.write_table(
        make_documents_df(spark, rows).toArrow(), tmp_path / "documents.parquet"
    )
    assert_matches_sql(
        queries.repeated_passages(spark, str(tmp_path)),
        tmp_path,
        queries_sql.PASSAGE_DEDUP_SQL,
    )


def test_embedding_groups_match_sql(spark, tmp_path):
    rows = [(n, [1.0, n * n / 40]) for n in range(-3, 12)] + [
        (50, [-1.0, 0.0]),
        *make_invalid_vectors(2),
    ]
    pq.write_table(
        make_vectors_df(spark, rows).toArrow(), tmp_path / "embeddings.parquet"
    )
    assert_matches_sql(
        queries.embedding_groups(spark, str(tmp_path)),
        tmp_path,
        queries_sql.COSINE_COMPONENTS_SQL,
    )
