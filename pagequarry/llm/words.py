"""Word tokenization for search, splitting on ASCII punctuation, whitespace and control characters."""

import numpy as np
import pyarrow as pa

from pagequarry.llm.batches import to_byte_buffers, to_binary

# Maps each word byte to itself, lowercasing A-Z, and each delimiter byte to zero.
_BYTE_NORMALIZATION_TABLE = np.array(
    [byte * (byte > 127 or chr(byte).isalnum()) for byte in bytes(range(256)).lower()],
    np.uint8,
)


def split_words(texts: pa.Array) -> pa.ListArray:
    """Split each full text into words as UTF-8 bytes, lowercasing only A-Z. A null text yields an empty list."""
    data, offsets = to_byte_buffers(texts.fill_null(""))
    normalized = _BYTE_NORMALIZATION_TABLE[data]
    in_word = normalized != 0
    prev_in_word = np.zeros(len(data) + 1, bool)
    prev_in_word[1:] = in_word
    prev_in_word[offsets] = False
    is_word_start = in_word & ~prev_in_word[:-1]
    word_bytes = normalized[in_word]
    words = to_binary(
        word_bytes, np.append(np.flatnonzero(is_word_start[in_word]), len(word_bytes))
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(np.flatnonzero(is_word_start), offsets).astype(np.int32), words
    )
