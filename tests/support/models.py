"""Fake models for testing how jobs call a model. They do not measure model quality."""

import os
import uuid
from collections import Counter
from pathlib import Path

import numpy as np
from pyspark import TaskContext
from tokenizers import Tokenizer, models, pre_tokenizers


class CallLog:
    """File-backed log that lets fake models record calls from any worker process."""

    def __init__(self, folder):
        self.folder = Path(folder)
        self.folder.mkdir(parents=True)

    def note(self, kind, *values):
        (self.folder / f"{kind}-{uuid.uuid4().hex}").write_text(
            "".join(f"{value}\n" for value in values)
        )

    def entries(self, kind):
        return sorted(
            line
            for path in self.folder.glob(f"{kind}-*")
            for line in path.read_text().splitlines()
        )


class SizeReader:
    """Fake OCR reader that reports its input's shape, dtype and writability, and raises on pages 333 pixels wide."""

    def __init__(self, call_log=None):
        self.diary = call_log
        if call_log:
            call_log.note("load", os.getpid())

    def read_lines(self, page):
        if self.diary:
            self.diary.note("page", page.shape[1])
        if page.shape[1] == 333:
            raise RuntimeError("cannot read this page")
        return [
            f" shape\t{page.shape}",
            "",
            f"{page.dtype} writable={page.flags.writeable}",
        ]


class DoomedReader(SizeReader):
    """Fake OCR reader that kills its worker process on the third page of each task's first attempt."""

    def __init__(self, call_log):
        super().__init__(call_log)
        self.pages_by_attempt = Counter()

    def read_lines(self, page):
        task = TaskContext.get()
        self.pages_by_attempt[task.taskAttemptId()] += 1
        if (
            task.attemptNumber() == 0
            and self.pages_by_attempt[task.taskAttemptId()] == 3
        ):
            self.diary.note("crash", task.partitionId())
            os._exit(1)
        return super().read_lines(page)


class OutOfMemoryReader(SizeReader):
    """Fake OCR reader that raises MemoryError, failing the job, once `pages` pages have been logged."""

    def __init__(self, call_log, pages):
        super().__init__(call_log)
        self.pages = pages

    def read_lines(self, page):
        if len(self.diary.entries("page")) >= self.pages:
            raise MemoryError
        return super().read_lines(page)


class HalfSplitReader(SizeReader):
    """Fake OCR reader that returns one word box for each half of the image, right half first."""

    def read_words(self, page):
        self.read_lines(page)
        height = page.shape[0]
        half_width = page.shape[1] / 2
        return [
            (1, "right", half_width, 0, half_width, height, 0.5),
            (1, "left", 0, 0, half_width, height, 0.5),
        ]


def blank_page(content):
    return np.zeros((400, int(content), 3), np.uint8)


def fail_with(error, content):
    raise error


class WordLengths:
    """Fake text encoder that embeds each word as (length, 1) and pads with NaN."""

    def __init__(self, call_log=None):
        self.diary = call_log
        if call_log:
            call_log.note("load", os.getpid())

    def encode_tokens(self, texts, max_tokens):
        if self.diary:
            self.diary.note("batch", len(texts))
            self.diary.note("text", *texts)
        tokens = np.full((len(texts), max_tokens, 2), np.nan)
        for row, text in zip(tokens, texts):
            for i, word in enumerate(text.split()[:max_tokens]):
                row[i] = len(word), 1
        return tokens, ~np.isnan(tokens[:, :, 0])


class ImageSizes:
    """Fake image encoder that returns (width, height) and raises on any batch containing an image 13 pixels wide."""

    def __init__(self, call_log=None):
        self.diary = call_log
        if call_log:
            call_log.note("load", os.getpid())

    def encode_images(self, images):
        if any(image.shape[1] == 13 for image in images):
            raise RuntimeError("cannot encode this image")
        if self.diary:
            self.diary.note("image", *(image.shape[1] for image in images))
        return np.array([image.shape[1::-1] for image in images])


def missing_model():
    raise FileNotFoundError("the weights are not installed")


def write_onnx_text_model(folder, words, weights):
    """Write a word-level tokenizer and an ONNX embedding lookup model. Row 0 is for padding and unknown words."""
    tokenizer = Tokenizer(
        models.WordLevel(
            {word: row for row, word in enumerate(["?", *words])}, unk_token="?"
        )
    )
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    tokenizer.save(str(folder / "tokenizer.json"))
    shape = b"".join(_encode_field(1, size) for size in weights.shape)
    table = _encode_field(
        5,
        shape
        + _encode_field(2, _FLOAT)
        + _encode_field(8, "table")
        + _encode_field(9, weights.astype("<f4").tobytes()),
    )
    gather_node = _encode_node("Gather", ["table", "input_ids"], "out")
    (folder / "model.onnx").write_bytes(
        _encode_model(gather_node + table, "input_ids", _INT64)
    )


def write_onnx_image_model(path):
    """Write an ONNX model that returns the mean of each colour channel."""
    nodes = _encode_node("GlobalAveragePool", ["pixel_values"], "means") + _encode_node(
        "Flatten", ["means"], "out"
    )
    path.write_bytes(_encode_model(nodes, "pixel_values", _FLOAT))


# Minimal protobuf encoder for the models above. Type codes and field numbers come from onnx.proto.
_FLOAT, _INT64 = 1, 7


def _encode_varint(value):
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )


def _encode_field(field_number, value):
    if isinstance(value, int):
        return _encode_varint(field_number << 3) + _encode_varint(value)
    data = value.encode() if isinstance(value, str) else value
    return _encode_varint(field_number << 3 | 2) + _encode_varint(len(data)) + data


def _encode_node(op_type, inputs, output):
    return _encode_field(
        1,
        b"".join(_encode_field(1, name) for name in inputs)
        + _encode_field(2, output)
        + _encode_field(4, op_type),
    )


def _encode_model(body, input_name, input_type):
    def encode_value_info(name, element_type):
        return _encode_field(1, name) + _encode_field(
            2, _encode_field(1, _encode_field(1, element_type))
        )

    graph = (
        body
        + _encode_field(2, "test")
        + _encode_field(11, encode_value_info(input_name, input_type))
        + _encode_field(12, encode_value_info("out", _FLOAT))
    )
    return (
        _encode_field(1, 8)
        + _encode_field(7, graph)
        + _encode_field(8, _encode_field(2, 17))
    )
