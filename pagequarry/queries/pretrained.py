"""Inference jobs that use pretrained models. Every executor needs the `pretrained` extra and the model weights."""

from pyspark.sql import DataFrame, SparkSession

from pagequarry import model_choices
from pagequarry.plans.retrieval import search_images
from pagequarry.queries import layout, texts
from pagequarry.queries.collection import RANKED_HIT_COLUMNS, Collection
from pagequarry.sources.filesystem import join
from pagequarry.sources.scratch import create_scratch_folder


def page_ocr_pretrained_model(
    spark: SparkSession, data_dir: str, model: str = "paddle"
) -> DataFrame:
    """Run OCR on every scan with a pretrained English text detector and recogniser, and return the stored text."""
    return texts.page_ocr_job(spark, data_dir, model_choices.ocr_engine(spark, model))


def text_embedding_pretrained_model(
    spark: SparkSession, data_dir: str, model: str = "sentence"
) -> DataFrame:
    """Embed all pages and queries with a pretrained sentence encoder and return the stored vectors."""
    return texts.text_embedding_job(
        spark, data_dir, model_choices.text_embedder(spark, model)
    )


def image_embedding_pretrained_model(
    spark: SparkSession, data_dir: str, model: str = "clip"
) -> DataFrame:
    """Embed images with a pretrained vision encoder and return the stored vector for each page and category."""
    return layout.layout_image_embedding_job(
        spark, data_dir, model_choices.image_embedder(spark, model)
    )


def text_to_image_search(
    spark: SparkSession,
    data_dir: str,
    image_model: str = "clip",
    text_model: str = "clip",
    k: int = 10,
) -> DataFrame:
    """Return the top `k` scans per query without OCR, using image and text encoders that share an embedding space."""
    inputs = Collection(spark, data_dir).paths("scans", "search_queries")
    output = create_scratch_folder(spark, "image-search")
    embedders = model_choices.image_embedder(
        spark, image_model
    ), model_choices.text_embedder(spark, text_model)
    search_images(spark, *inputs, output, *embedders, k)
    return spark.read.parquet(join(output, "results")).select(*RANKED_HIT_COLUMNS)
