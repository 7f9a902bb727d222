"""Model selection from a KIND or KIND:ARGUMENT spec string, as passed on the command line."""

import pkgutil
from collections.abc import Callable
from functools import partial
from typing import TypeVar

from pyspark.sql import SparkSession

from pagequarry.errors import InputError
from pagequarry.models import png, pretrained
from pagequarry.models.interfaces import ImageDecoder
from pagequarry.operators.detection import RegionDetector
from pagequarry.operators.image_embedding import ImageEmbedder
from pagequarry.operators.ocr import OcrEngine, build_glyph_engine
from pagequarry.operators.text_embedding import (
    EncoderEmbedder,
    HashingEmbedder,
    TextEmbedder,
    build_word_vector_embedder,
)
from pagequarry.sources.tables import read_glyphs, read_token_vectors

Model = TypeVar("Model")


def ocr_engine(spark: SparkSession, choice: str) -> OcrEngine:
    """glyphs:FONT_TABLE, paddle[:LANGUAGE] or python:MODULE:LOADER"""
    return _resolve_choice(
        choice,
        glyphs=lambda path: build_glyph_engine(read_glyphs(spark, path)),
        paddle=lambda language: OcrEngine(
            _make_loader(pretrained.PaddleRecogniser, language),
            pretrained.decode_any_image,
        ),
        python=lambda name: OcrEngine(pkgutil.resolve_name(name)),
    )


def text_embedder(spark: SparkSession, choice: str) -> TextEmbedder:
    """words:VECTOR_TABLE, hashing[:BUCKETS], sentence[:MODEL], clip[:MODEL], onnx:FOLDER or python:MODULE:LOADER"""
    return _resolve_choice(
        choice,
        words=lambda path: build_word_vector_embedder(read_token_vectors(spark, path)),
        hashing=lambda buckets: HashingEmbedder(
            int(buckets or HashingEmbedder.buckets)
        ),
        sentence=lambda model: EncoderEmbedder(
            _make_loader(pretrained.TransformerEncoder, model)
        ),
        clip=lambda model: EncoderEmbedder(_make_loader(pretrained.ClipEncoder, model)),
        onnx=lambda folder: EncoderEmbedder(
            partial(pretrained.OnnxTextEncoder, folder)
        ),
        python=lambda name: EncoderEmbedder(pkgutil.resolve_name(name)),
    )


def image_embedder(spark: SparkSession, choice: str) -> ImageEmbedder:
    """grid, clip[:MODEL], onnx:FILE or python:MODULE:LOADER"""
    return _resolve_choice(
        choice,
        grid=lambda _: ImageEmbedder(),
        clip=lambda model: ImageEmbedder(
            _make_loader(pretrained.ClipEncoder, model), pretrained.decode_any_image
        ),
        onnx=lambda path: ImageEmbedder(partial(pretrained.OnnxImageEncoder, path)),
        python=lambda name: ImageEmbedder(pkgutil.resolve_name(name)),
    )


def region_detector(spark: SparkSession, choice: str) -> RegionDetector:
    """patches or python:MODULE:LOADER"""
    return _resolve_choice(
        choice,
        patches=lambda _: RegionDetector(),
        python=lambda name: RegionDetector(pkgutil.resolve_name(name)),
    )


def image_decoder(choice: str) -> ImageDecoder:
    """png, any (which needs Pillow) or python:MODULE:FUNCTION"""
    return _resolve_choice(
        choice,
        png=lambda _: png.decode,
        any=lambda _: pretrained.decode_any_image,
        python=pkgutil.resolve_name,
    )


def _resolve_choice(choice: str, **factories: Callable[[str], Model]) -> Model:
    kind, _, argument = choice.partition(":")
    if kind not in factories:
        raise InputError(f"unknown model '{kind}'; choose from {', '.join(factories)}")
    return factories[kind](argument)


def _make_loader(adapter: Callable[..., Model], argument: str) -> Callable[[], Model]:
    return partial(adapter, argument) if argument else adapter
