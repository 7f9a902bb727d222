"""Interfaces for pluggable models, and model caching per Python worker."""

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import lru_cache
from typing import Generic, NamedTuple, Protocol, TypeVar

import numpy as np

from pagequarry.models.pixels import Picture, fit

Model = TypeVar("Model")

# Decodes an image file into a Picture, or into an 8-bit RGB array of shape (height, width, 3).
ImageDecoder = Callable[[bytes], Picture | np.ndarray]
# Exceptions a decoder raises for an unreadable file. Any other exception fails the job.
DECODING_ERRORS = (ValueError, OSError, EOFError, SyntaxError)
# Exceptions from a model that indicate a problem with the worker rather than the image. These also fail the job.
ENVIRONMENT_ERRORS = (ImportError, MemoryError)


class Recogniser(Protocol):
    """Extracts text from a page preprocessed by `model_input`."""

    def read_lines(self, page: np.ndarray) -> Sequence[str]:
        """Return the text lines, in reading order, from an 8-bit RGB array of shape (height, width, 3)."""


class Word(NamedTuple):
    """A recognised word: 1-based line number, text, bounding box (top-left origin) and confidence from 0 to 1."""

    line: int
    text: str
    x: float
    y: float
    width: float
    height: float
    confidence: float


class WordRecogniser(Protocol):
    """Locates the words on a page. A model with a custom `prepare` may report its downscale factor via `zoom`."""

    def read_words(self, page: np.ndarray) -> Sequence[Word]:
        """Return the words, with bounding boxes in the pixel coordinates of `page`."""


class TokenEncoder(Protocol):
    """Computes an embedding for each token of a text."""

    def encode_tokens(
        self, texts: Sequence[str], max_tokens: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return embeddings of shape (texts, tokens, dimensions) and a (texts, tokens) mask, where 0 means ignore."""


class ImageEncoder(Protocol):
    """Computes embeddings for whole images preprocessed by `model_input`."""

    def encode_images(self, images: Sequence[np.ndarray]) -> np.ndarray:
        """Return one embedding row per image. Inputs are 8-bit RGB images of any size."""


class Detector(Protocol):
    """Detects regions on a page preprocessed by `model_input`."""

    def find_boxes(self, page: np.ndarray) -> np.ndarray:
        """Return one (x, y, width, height) row per region, in the pixel coordinates of `page`."""


def open_picture(content: bytes | None, decode: ImageDecoder) -> Picture | None:
    """Decode an image, returning None if the content is missing or unreadable."""
    try:
        return Picture.of(decode(content)) if content else None
    except (FileNotFoundError, PermissionError):
        # The image is already in memory, so the error concerns a file that the decoder itself depends on.
        raise
    except DECODING_ERRORS:
        return None


def model_input(
    model: Recogniser | ImageEncoder, picture: Picture, max_side: int
) -> np.ndarray:
    """Preprocess an image with the model's `prepare` method if it has one, or else downscale it to `max_side`."""
    return (
        model.prepare(picture) if hasattr(model, "prepare") else fit(picture, max_side)
    )


@dataclass(frozen=True)
class WorkerModel(Generic[Model]):
    """A handle that is serialized with tasks and loads its model at most once per Python worker."""

    load: Callable[[], Model] = field(compare=False)
    key: uuid.UUID = field(default_factory=uuid.uuid4)

    def __call__(self) -> Model:
        return _load_cached_model(self)


def cache_per_worker(load: Callable[[], Model]) -> WorkerModel[Model]:
    """Wrap a loader so that all tasks and micro-batches using the returned handle share one model per worker."""
    return load if isinstance(load, WorkerModel) else WorkerModel(load)


# Sized for the models of one pipeline: a recogniser, a text encoder and an image encoder.
@lru_cache(maxsize=3)
def _load_cached_model(handle: WorkerModel[Model]) -> Model:
    return handle.load()
