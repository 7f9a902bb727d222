"""Stages of the training-data pipeline, and a runner that executes them in sequence.

A stage takes the Spark session, the previous stage's output documents and the input data directory. All stages process
texts in full, without truncation, and return an empty result for empty input. Columns that a stage does not use pass
through, regardless of their names.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size, when

from pagequarry.llm.byte_bpe import ByteBpe
from pagequarry.llm.documents import unwrap_documents, wrap_documents
from pagequarry.llm.mixing import mix_sources
from pagequarry.llm.queries import BYTE_VOCABULARY
from pagequarry.llm.simhash import drop_near_duplicates
from pagequarry.llm.substring_dedup import remove_repeated_passages
from pagequarry.llm.tables import read_documents, read_labels, read_vocabulary
from pagequarry.llm.toxicity import drop_toxic, train_toxicity_model
from pagequarry.operators.balance import repartition_for_compute
from pagequarry.plans import report
from pagequarry.sources.datasets import get_completion_time, write_parquet
from pagequarry.sources.filesystem import discard_temporary_folder, join
from pagequarry.sources.scratch import create_scratch_folder, sparing_disk

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def filter_toxicity(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in `data_dir`.

    Null and empty texts count as non-toxic, and duplicate rows are either all kept or all dropped.
    """
    return drop_toxic(
        repartition_for_compute(docs),
        train_toxicity_model(docs, read_labels(spark, data_dir)),
    )


def keep_one_per_group(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group.

    Null and blank texts form one group, and at most one copy of a duplicate row is kept.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove passages that occur in earlier documents, and recompute n_chars.

    A document is dropped if all its words are removed. Null and empty texts are kept, and rows with the same id are
    not deduplicated against each other.
    """
    deduped = remove_repeated_passages(
        wrap_documents(docs, doc_id=col("doc_id"), text=col("text"))
    )
    is_modified = col("n_removed") > 0
    updated_cols = {"text": col("text")}
    if "n_chars" in docs.columns:
        updated_cols["n_chars"] = when(is_modified, length("text")).otherwise(
            col("document.n_chars")
        )
    return unwrap_documents(
        deduped.filter(~is_modified | (col("text") != "")), **updated_cols
    )


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Resample and shuffle documents so that each source's share is proportional to the square root of its size.

    A null source counts as a separate source, a null text has size zero, and duplicate rows are sampled identically.
    """
    return unwrap_documents(
        mix_sources(
            wrap_documents(
                docs, **{name: col(name) for name in ("doc_id", "text", "source")}
            )
        )
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace `text` with `token_ids`, `n_tokens` and `round_trips` (whether the ids decode to the original text).

    A null text has no tokens, and duplicate rows are all encoded. Existing columns with these names are overwritten.
    """
    codec = ByteBpe(read_vocabulary(spark, BYTE_VOCABULARY))
    encoded = wrap_documents(repartition_for_compute(docs), trip=codec.round_trip())
    round_trips = col("trip.decoded") == coalesce("document.text", lit("")).cast(
        "binary"
    )
    n_tokens = size("trip.token_ids").cast("long")
    return unwrap_documents(
        encoded,
        token_ids=col("trip.token_ids"),
        n_tokens=n_tokens,
        round_trips=round_trips,
    ).drop("text")


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    data_dir: str,
    work: str | None = None,
) -> DataFrame:
    """Run the named stages in order on the documents in `data_dir`, checkpointing each result under `work`.

    Without `work`, results go to scratch storage and last at most until the application exits. A stage already
    completed in `work` is skipped unless an upstream output is newer. New inputs need a new work directory.
    """
    docs = read_documents(spark, data_dir, "source")
    previous_dir = None
    for name, stage in stages:
        output_dir = join(work, name) if work else create_scratch_folder(spark, name)
        completed_at = get_completion_time(spark, output_dir)
        if completed_at is None or (
            previous_dir and completed_at < get_completion_time(spark, previous_dir)
        ):
            with sparing_disk(spark):
                report(
                    name,
                    documents=write_parquet(stage(spark, docs, data_dir), output_dir),
                )
        if previous_dir and not work:
            discard_temporary_folder(spark, previous_dir)
        docs = spark.read.parquet(output_dir)
        previous_dir = output_dir
    return docs
