"""Adapters for pretrained models. Each imports its framework lazily on the worker, so all frameworks are optional.

Frameworks and weights must be available on the executors, for example through `spark-submit --archives`. A missing
model fails the job; there is no fallback to a built-in model.
"""

import io
import os
from collections.abc import Sequence

import numpy as np

from pagequarry.models import pixels, png

# Default checkpoints: a 384-dimensional sentence encoder and a 512-dimensional joint image-text encoder.
SENTENCE_MODEL = "sentence-transformers/all-MiniLM-L6-v2"
CLIP_MODEL = "openai/clip-vit-base-patch32"

# CLIP's published input format: image size, per-channel mean and standard deviation, and context length.
CLIP_SIDE = 224
CLIP_MEAN = (0.48145466, 0.4578275, 0.40821073)
CLIP_STD = (0.26862954, 0.26130258, 0.27577711)
CLIP_MAX_TOKENS = 77


def decode_any_image(content: bytes) -> pixels.Picture | np.ndarray:
    """Decode JPEG, TIFF or any other format Pillow supports. Images over Pillow's size limit must be PNG."""
    from PIL import Image

    try:
        with Image.open(io.BytesIO(content)) as image:
            return np.asarray(image.convert("RGB"))
    except Image.DecompressionBombError:
        return png.decode(content)


class PaddleRecogniser:
    """Adapter for PaddleOCR text detection and recognition."""

    def __init__(self, language: str = "en"):
        from paddleocr import PaddleOCR

        self.reader = PaddleOCR(lang=language)

    def read_lines(self, page: np.ndarray) -> list[str]:
        return [
            line
            for result in self.reader.predict(page)
            for line in result.get("rec_texts", ())
        ]


class TransformerEncoder:
    """Encodes tokens as the last hidden states of a Hugging Face text model, loaded by name or from a folder."""

    def __init__(self, model: str = SENTENCE_MODEL):
        import transformers

        self.tokenizer = transformers.AutoTokenizer.from_pretrained(model)
        self.network = transformers.AutoModel.from_pretrained(model).requires_grad_(
            False
        )

    def encode_tokens(
        self, texts: Sequence[str], max_tokens: int
    ) -> tuple[np.ndarray, np.ndarray]:
        batch = self._tokenize(texts, max_tokens)
        return (
            self.network(**batch).last_hidden_state.numpy(),
            batch["attention_mask"].numpy(),
        )

    def _tokenize(self, texts: Sequence[str], max_tokens: int):
        return self.tokenizer(
            list(texts),
            padding=True,
            truncation=True,
            max_length=max_tokens,
            return_tensors="pt",
        )


class ClipEncoder(TransformerEncoder):
    """Hugging Face CLIP text and image encoder. Each text is returned as a single token: its joint-space embedding."""

    def __init__(self, model: str = CLIP_MODEL):
        import transformers

        super().__init__(model)
        self.prepare_images = transformers.AutoImageProcessor.from_pretrained(model)

    def encode_tokens(
        self, texts: Sequence[str], max_tokens: int
    ) -> tuple[np.ndarray, np.ndarray]:
        pooled = self.network.text_model(
            **self._tokenize(texts, min(max_tokens, CLIP_MAX_TOKENS))
        ).pooler_output
        return _as_single_tokens(self.network.text_projection(pooled).numpy())

    def encode_images(self, images: Sequence[np.ndarray]) -> np.ndarray:
        batch = self.prepare_images(
            list(map(np.array, images)),
            input_data_format="channels_last",
            return_tensors="pt",
        )
        return self.network.visual_projection(
            self.network.vision_model(**batch).pooler_output
        ).numpy()


class OnnxTextEncoder:
    """A text model exported to a folder as model.onnx and tokenizer.json. Its first output may already be pooled."""

    def __init__(self, folder: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(os.path.join(folder, "tokenizer.json"))
        self.tokenizer.enable_padding(
            **{**(self.tokenizer.padding or {}), "length": None}
        )
        self.session = _create_onnx_session(os.path.join(folder, "model.onnx"))

    def encode_tokens(
        self, texts: Sequence[str], max_tokens: int
    ) -> tuple[np.ndarray, np.ndarray]:
        self.tokenizer.enable_truncation(max_tokens)
        encodings = self.tokenizer.encode_batch(list(texts))
        inputs = {
            "input_ids": np.array([encoding.ids for encoding in encodings], np.int64),
            "attention_mask": np.array(
                [encoding.attention_mask for encoding in encodings], np.int64
            ),
            "token_type_ids": np.array(
                [encoding.type_ids for encoding in encodings], np.int64
            ),
        }
        output = self.session.run(
            None, {spec.name: inputs[spec.name] for spec in self.session.get_inputs()}
        )[0]
        return (
            (output, inputs["attention_mask"])
            if output.ndim == 3
            else _as_single_tokens(output)
        )


class OnnxImageEncoder:
    """An ONNX image model that expects CLIP preprocessing: centre crop, resize and normalization."""

    def __init__(self, path: str, side: int = CLIP_SIDE):
        self.session = _create_onnx_session(path)
        self.side = side

    def encode_images(self, images: Sequence[np.ndarray]) -> np.ndarray:
        crops = np.stack(
            [
                pixels.resize(pixels.centre_crop(image), self.side, self.side)
                for image in images
            ]
        )
        batch = (
            ((crops / 255 - CLIP_MEAN) / CLIP_STD)
            .astype(np.float32)
            .transpose(0, 3, 1, 2)
        )
        return self.session.run(None, {self.session.get_inputs()[0].name: batch})[0]


def _as_single_tokens(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return vectors[:, None], np.ones((len(vectors), 1))


def _create_onnx_session(path: str):
    import onnxruntime

    # Spark sets OMP_NUM_THREADS to the cores per task. Without this cap, each worker starts a thread per machine core.
    options = onnxruntime.SessionOptions()
    options.intra_op_num_threads = int(os.environ.get("OMP_NUM_THREADS", "1"))
    return onnxruntime.InferenceSession(path, options)
