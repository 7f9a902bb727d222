import re

import pytest
from pyspark.sql.functions import col, length, lit

import corpus_pipeline
from pagequarry.llm.queries import BYTE_VOCABULARY
from pagequarry.llm.stages import run_stages
from pagequarry.llm.tables import read_documents, read_labels
from pagequarry.llm.toxicity import train_toxicity_model
from pagequarry.sources.scratch import materialize
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    with_colliding_columns,
)
from tests.llm.test_byte_bpe import load_tiktoken_encoder
from tests.llm.test_simhash import brute_force_duplicate_groups
from tests.llm.test_substring_dedup import brute_force_dedup
from tests.support.checks import collect_rows, stored

# English insults injected into the sample data.
SAMPLE_INSULTS = (
    "clown|disgusting|idiot|loser|moron|pathetic|scum|stupid|trash|worthless"
)


def run_pipeline_stages(spark, documents_df, data_dir):
    results = [documents_df]
    for name, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], data_dir), name))
    assert all(result.dtypes == documents_df.dtypes for result in results[:-1])
    return results[1:]


def test_each_stage_transforms_previous_stage_output(spark, sample, tokenizer_dir):
    *stage_dfs, encoded_df = run_pipeline_stages(
        spark, read_documents(spark, sample), sample
    )
    filtered, deduped, trimmed, mixed = (
        collect_rows(df.select("doc_id", "text")) for df in stage_dfs
    )

    documents_df = read_documents(spark, sample)
    scores = collect_rows(
        documents_df.select(
            "doc_id",
            train_toxicity_model(documents_df, read_labels(spark, sample))
            .rating()
            .score,
        )
    )
    assert set(dict(filtered)) == {doc_id for doc_id, score in scores if score < 0.5}
    # The sample has too few non-English toxic labels to train on, and some texts labelled toxic contain no insult.
    texts = dict(collect_rows(documents_df.select("doc_id", "text")))
    for doc_id, _, toxic in stored(sample, "labels"):
        if not toxic or re.search(SAMPLE_INSULTS, texts[doc_id]):
            assert (doc_id not in dict(filtered)) == toxic
    detected = [
        doc_id not in dict(filtered)
        for doc_id, _, toxic in stored(sample, "labels")
        if toxic
    ]
    assert sum(detected) > 0.6 * len(detected)

    assert sorted(dict(deduped)) == sorted(
        {min_id for _, _, min_id in brute_force_duplicate_groups(filtered)}
    )
    expected_words = {
        doc_id: words
        for doc_id, n_words, words in brute_force_dedup(deduped, 50)
        if words or not n_words
    }
    assert {
        doc_id: text.encode().split() for doc_id, text in trimmed
    } == expected_words and set(trimmed) != set(deduped)
    assert stage_dfs[2].filter(length("text") != col("n_chars")).isEmpty()
    assert set(mixed) < set(trimmed) and len(set(mixed)) < len(mixed)

    encode = load_tiktoken_encoder(tokenizer_dir / BYTE_VOCABULARY)
    expected = [(doc_id, encode(text), True) for doc_id, text in mixed]
    assert sorted(
        collect_rows(encoded_df.select("doc_id", "token_ids", "round_trips"))
    ) == sorted(expected)


def test_all_stages_handle_edge_case_rows(spark, sample):
    rows = [
        (*row, None, source)
        for row, source in zip(make_edge_case_rows(), ["a", "b", None] * 99)
    ]
    documents_df = make_documents_df(spark, rows, "lang", "source").withColumn(
        "n_chars", lit(None).cast("long")
    )
    *stage_dfs, encoded_df = run_pipeline_stages(
        spark, with_colliding_columns(documents_df), sample
    )
    assert set(collect_rows(stage_dfs[-1].select("document", "n_removed", "copy"))) == {
        ("extra",) * 3
    }
    assert encoded_df.filter("round_trips").count() == stage_dfs[-1].count() > 0
    filtered_ids, deduped_ids = (
        [doc_id for (doc_id,) in collect_rows(df.select("doc_id"))]
        for df in stage_dfs[:2]
    )
    assert len(filtered_ids) == len(rows)
    assert set(deduped_ids) == {
        min_id for *_, min_id in brute_force_duplicate_groups(make_edge_case_rows())
    }


def test_pipeline_handles_empty_corpus(spark, sample, tmp_path):
    for table in ("documents", "labels"):
        spark.read.parquet(f"{sample}/{table}.parquet").limit(0).write.parquet(
            f"{tmp_path}/{table}.parquet"
        )
    assert not collect_rows(
        corpus_pipeline.run(spark, str(tmp_path)).select("doc_id", "token_ids")
    )


def test_failed_run_resumes_after_last_completed_stage(spark, sample, tmp_path):
    def failing_stage(*_):
        raise RuntimeError("stopped")

    mix_stage, encode_stage = corpus_pipeline.STAGES[-2:]
    with pytest.raises(RuntimeError, match="stopped"):
        run_stages(
            spark, [mix_stage, (encode_stage[0], failing_stage)], sample, str(tmp_path)
        )
    resumed_df = run_stages(
        spark, [(mix_stage[0], failing_stage), encode_stage], sample, str(tmp_path)
    )
    assert (
        resumed_df.filter("round_trips").count()
        == spark.read.parquet(str(tmp_path / mix_stage[0])).count()
        > 0
    )
