import math
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, when

from pagequarry.errors import InputError
from pagequarry.llm import queries
from pagequarry.llm.documents import unit_hash
from pagequarry.llm.mixing import mix_sources
from tests.llm.corpora import make_documents_df, with_colliding_columns
from tests.support.checks import physical_plan, collect_rows, stored


@pytest.fixture
def corpus(spark):
    """Return ten-character documents from three sources: tiny (2 rows), books (1,998) and web (10,000)."""
    source = (
        when(col("id") < 2, "tiny").when(col("id") < 2000, "books").otherwise("web")
    )
    return (
        spark.range(12_000)
        .select("id", lit("x" * 10), source)
        .toDF("doc_id", "text", "source")
    )


def poisson_quantile(probability, mean):
    count, cdf = 0, math.exp(-mean)
    while cdf <= probability:
        count += 1
        cdf += math.exp(count * math.log(mean) - mean - math.lgamma(count + 1))
    return count


def assert_counts_match_inverse_cdf(documents_df, mixed_df, rates):
    draws = collect_rows(
        documents_df.select("doc_id", "source", unit_hash(lit(0), "doc_id", "text"))
    )
    expected = [
        (doc_id, copy)
        for doc_id, source, u in draws
        for copy in range(poisson_quantile(u, rates[source]))
    ]
    assert Counter(collect_rows(mixed_df.select("doc_id", "copy"))) == Counter(expected)


def test_counts_are_poisson_quantiles_and_proportions_match_weights(
    corpus, broadcasting
):
    mixed_df = mix_sources(corpus, {"tiny": 1, "books": 2, "web": 1, "absent": 5})
    assert_counts_match_inverse_cdf(
        corpus, mixed_df, {"tiny": 1500, "books": 6000 / 1998, "web": 0.3}
    )
    sizes = dict(collect_rows(mixed_df.groupBy("source").count()))
    assert sizes == pytest.approx({"tiny": 3000, "books": 6000, "web": 3000}, rel=0.06)


def test_default_weight_is_square_root_of_source_size(corpus):
    sizes = {"tiny": 2, "books": 1998, "web": 10_000}
    rows_per_weight = 12_000 / sum(map(math.sqrt, sizes.values()))
    rates = {
        source: rows_per_weight * math.sqrt(size) / size
        for source, size in sizes.items()
    }
    assert_counts_match_inverse_cdf(corpus, mix_sources(corpus), rates)


def test_output_order_is_shuffled_and_depends_only_on_seed(corpus):
    rows = collect_rows(mix_sources(corpus).select("doc_id", "copy", "source"))
    assert rows == collect_rows(
        mix_sources(corpus.repartition(7)).select("doc_id", "copy", "source")
    )
    assert rows != collect_rows(
        mix_sources(corpus, seed=1).select("doc_id", "copy", "source")
    )
    books_fraction = math.sqrt(1998) / (
        math.sqrt(2) + math.sqrt(1998) + math.sqrt(10_000)
    )
    for chunk in (rows[:2000], rows[-2000:]):
        assert sum(source == "books" for _, _, source in chunk) / 2000 == pytest.approx(
            books_fraction, abs=0.04
        )


def test_handles_edge_case_rows(spark, broadcasting):
    rows = [
        (1, "a" * 299_998, "long"),
        (2, None, "long"),
        (3, "b", None),
        (3, "b", None),
        (None, "", None),
    ]
    rows += [(4, "", "blank"), (5, None, "blank"), (6, "c" * 100_000, "unwanted")]
    documents_df = with_colliding_columns(make_documents_df(spark, rows, "source"))
    mixed_df = mix_sources(
        documents_df, {"long": 299_998, None: 2, "blank": 1}, scale=3
    )
    assert_counts_match_inverse_cdf(
        documents_df, mixed_df, {"long": 4, None: 4, "blank": 3, "unwanted": 0}
    )
    assert set(collect_rows(mixed_df.select("draw", "count"))) == {("extra", "extra")}


def test_empty_input_unknown_source_and_negative_weight(spark, corpus):
    assert not collect_rows(mix_sources(make_documents_df(spark, [], "source")))
    assert not collect_rows(mix_sources(corpus, {"absent": 1}))
    with pytest.raises(InputError):
        mix_sources(corpus, {"web": -1})


def test_sample_mix_preserves_size_and_avoids_python_udfs(spark, sample):
    mixed_df = queries.source_mix(spark, sample)
    assert not [
        node
        for node in ("Python", "Arrow", "RDD", "Cartesian", "NestedLoop")
        if node in physical_plan(mixed_df)
    ]
    documents = stored(sample, "documents")
    rows = collect_rows(mixed_df)
    assert {row[:5] for row in rows} < set(documents)
    assert len(rows) == pytest.approx(len(documents), rel=0.12)
