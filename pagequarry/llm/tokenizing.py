"""Token ids from the tokenizers library, which is asked about each distinct word only once."""

import os
import re
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from pagequarry.llm.batches import MEGABYTE, flat_map_pieces, slice_by_text_bytes

MAX_CACHE_BYTES = 64 * MEGABYTE

_ID_LIST_TYPE = pa.list_(pa.int32())
_PROBE_TEXT = " It's 20°C  in\tSão Paulo,\r\n\n\x0b\x0cof the (many) words. "
# These neither combine with nor depend on their neighbours.
_LATIN_LETTERS = [letter for letter in map(chr, range(0x250)) if letter.isalpha()]


class CachingTokenizer:
    """Encodes texts without special tokens, by a tokenizer that is given as its JSON definition.

    A tokenizer that drops white space gives a text the ids of its words in turn, so the words can be remembered.
    Any other tokenizer is handed whole texts, which is several times slower.

    Most of the library's time goes into normalizing and splitting. A word of plain letters is never split and is
    normalized letter by letter, so it is spelled from a table and handed straight to the library's model.
    """

    def __init__(self, definition: bytes):
        # A task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_buffer(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.drops_white_space = self._encode_whole([_PROBE_TEXT])[0] == sum(
            self._encode_whole(["", *_PROBE_TEXT.split()]), []
        )
        self.spelling = self._plain_letters()
        self.known_words = pa.array([], pa.string())
        self.known_ids = pa.array([], _ID_LIST_TYPE)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each whole text. No text may be null."""
        if not self.drops_white_space:
            return _encode_in_batches(texts, self._encode_whole)
        return flat_map_pieces(pc.ascii_split_whitespace(texts), self._look_up)

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        # The remembered words are looked up among the given ones, whose hash table is much the smaller.
        matches = pc.index_in(self.known_words, words)
        places = np.full(len(words), -1)
        places[matches.drop_null()] = pc.indices_nonzero(matches.is_valid())
        new_words = words.filter(places < 0)
        ids = pa.concat_arrays(
            [self.known_ids, _encode_in_batches(new_words, self._encode_words)]
        )
        places[places < 0] = np.arange(len(self.known_ids), len(ids))
        if self.known_words.nbytes + new_words.nbytes + ids.nbytes <= MAX_CACHE_BYTES:
            self.known_words, self.known_ids = (
                pa.concat_arrays([self.known_words, new_words]),
                ids,
            )
        return ids.take(places)

    def _encode_words(self, words: list[str]) -> Iterable[list[int]]:
        is_plain = re.compile(
            f"[{''.join(map(chr, self.spelling))}]+" if self.spelling else "(?!)"
        ).fullmatch
        others = iter(
            self._encode_whole([word for word in words if not is_plain(word)])
        )
        tokenize = self.tokenizer.model.tokenize
        for word in words:
            yield (
                [token.id for token in tokenize(word.translate(self.spelling))]
                if is_plain(word)
                else next(others)
            )

    def _encode_whole(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self.tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    def _plain_letters(self) -> dict[int, str]:
        """What the model is shown of each letter that stays in one piece with its neighbours wherever it stands."""
        normalizer = self.tokenizer.normalizer
        splitter = self.tokenizer.pre_tokenizer
        added = self.tokenizer.get_added_tokens_decoder().values()
        if splitter is None or any(token.content.isalpha() for token in added):
            return {}

        def pieces(text: str) -> list[str]:
            normalized = text if normalizer is None else normalizer.normalize_str(text)
            return [piece for piece, _ in splitter.pre_tokenize_str(normalized)]

        spelling = {}
        for letter in _LATIN_LETTERS:
            if (alone := "".join(pieces(letter))) and pieces(f"{letter}a{letter}") == [
                f"{alone}a{alone}"
            ]:
                spelling[ord(letter)] = alone
        return spelling


def _encode_in_batches(
    texts: pa.Array, encode: Callable[[list[str]], Iterable[list[int]]]
) -> pa.ListArray:
    """Encode a few texts at a time, since the library's answer takes about a hundred bytes per token."""
    lots = (
        texts[part].to_numpy(zero_copy_only=False).tolist()
        for part in slice_by_text_bytes(texts, 1 << 13)
    )
    return pa.chunked_array(
        [pa.array(encode(lot), _ID_LIST_TYPE) for lot in lots], _ID_LIST_TYPE
    ).combine_chunks()
