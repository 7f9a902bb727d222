"""Pipeline that turns raw documents into training token ids: filter, deduplicate, mix and encode.

Each stage's output is checkpointed to shared storage and read back, so losing an executor recomputes at most the
current stage. See `pagequarry.llm.stages` for a description of each stage.
"""

from pyspark.sql import DataFrame, SparkSession

from pagequarry.llm import stages

STAGES = [
    ("toxicity", stages.filter_toxicity),
    ("simhash_near_dedup", stages.keep_one_per_group),
    ("substring_dedup", stages.cut_repeated_passages),
    ("source_mixing", stages.mix_to_target_weights),
    ("byte_bpe", stages.encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, work: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir`. With a `work` directory, outputs persist and a run can resume."""
    return stages.run_stages(spark, STAGES, sf_dir, work)
