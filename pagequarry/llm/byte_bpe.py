"""Byte-level BPE (Sennrich et al., 2016; Radford et al., 2019), with merges vectorized over batches of texts.

Each task deduplicates the words in its part of the corpus and builds an inverted index from token pairs to their
positions in those words. Merges are then applied in rank order, each to all of its positions in one step, and only
the adjacent pairs are reindexed. The token ids are identical to those from encoding one word at a time.
"""

import base64
import heapq
import sys
from functools import cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from pagequarry.errors import InputError
from pagequarry.llm.batches import (
    MEGABYTE,
    slice_by_size,
    to_byte_buffers,
    flat_map_pieces,
    concat_ranges,
    run_starts,
    to_binary,
    true_runs,
)
from pagequarry.llm.documents import map_texts
from pagequarry.models.interfaces import cache_per_worker
from pagequarry.session import ship_library

# GPT-2 pre-tokenization pattern. Merges never cross the word boundaries it defines.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Each applicable merge costs one step however few positions it affects, so large batches amortize the overhead.
MERGE_BATCH_BYTES = 16 * MEGABYTE
# Merging needs about 50 bytes of memory per byte of distinct words, so larger inputs are processed in slices.
DISTINCT_BYTES = 3 * MEGABYTE

# Long words get at most one split point per window of this many bytes.
_SPLIT_POINT_SPACING = 4096
_NONE = -1


class ByteBpe:
    """Column functions for a BPE vocabulary, loaded from a rank file with a base64 token and its rank on each line.

    Results depend only on the text, whatever its length: duplicate rows get the same ids, and an empty table stays
    empty.
    """

    def __init__(self, rank_file: bytes):
        if not all(
            map(
                _parse_ranks(rank_file).__contains__,
                (bytes([byte]) for byte in range(256)),
            )
        ):
            raise InputError("a byte-level vocabulary must have a token for every byte")
        self.vocabulary = cache_per_worker(partial(Vocabulary, rank_file))

    def encode(self) -> Column:
        """Encode each full `text` as token ids, without special tokens. Null or empty text gives an empty array."""
        return map_texts(
            lambda texts: self.vocabulary().encode(texts),
            "array<int>",
            MERGE_BATCH_BYTES,
        )

    def round_trip(self) -> Column:
        """Return the `token_ids` of each text and their `decoded` bytes, computed in a single Python UDF pass."""

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            token_ids = self.vocabulary().encode(texts)
            decoded = self.vocabulary().decode(token_ids)
            return pa.StructArray.from_arrays(
                [token_ids, decoded], ["token_ids", "decoded"]
            )

        return map_texts(
            encode_and_decode, "token_ids array<int>, decoded binary", MERGE_BATCH_BYTES
        )

    def decode(self, token_ids: Column | str) -> Column:
        """Decode token ids to bytes. Returns null if the array is null or contains a null or unknown id."""
        ship_library(SparkSession.active())

        @arrow_udf("binary")
        def decode(id_lists: pa.Array) -> pa.Array:
            return self.vocabulary().decode(id_lists)

        return decode(token_ids)


class Vocabulary:
    """Tokens indexed by rank, plus the merge table for token pairs. Ranks must follow the training merge order."""

    def __init__(self, rank_file: bytes):
        ranks = _parse_ranks(rank_file)
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        # Sentinel id: one past the last token, and never part of a merge.
        self.fence = max(tokens_by_rank) + 1
        self.tokens = pa.array(
            map(tokens_by_rank.get, range(self.fence + 1)), pa.binary()
        )
        self.byte_tokens = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = sorted(
            (ranks[token[:split_at]] << 32 | ranks[token[split_at:]], rank)
            for token, rank in ranks.items()
            for split_at in range(1, len(token))
            if token[:split_at] in ranks and token[split_at:] in ranks
        )
        self._pairs, self._merged = np.array([*merges, (2**63 - 1, _NONE)]).T.copy()
        # Marks the byte pairs that are adjacent in some token. No merge can span any other byte pair.
        self._adjoin = np.zeros((256, 256), bool)
        left, right = (
            list(b"".join(token[part] for token in ranks))
            for part in (slice(-1), slice(1, None))
        )
        self._adjoin[left, right] = True

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged token id of each pair, which is also its merge rank, or -1 if the pair has no merge."""
        pairs = left.astype(np.int64) << 32 | right
        indices = np.searchsorted(self._pairs, pairs)
        return np.where(self._pairs[indices] == pairs, self._merged[indices], _NONE)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode an in-memory array of texts as token ids."""
        return flat_map_pieces(
            _split_chunks(texts),
            lambda chunks: flat_map_pieces(_pretokenize(chunks), self._encode_words),
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode an in-memory array of token id lists to bytes."""
        clamped_ids = pc.min_element_wise(
            id_lists.values.view(pa.uint32()), pa.scalar(self.fence, pa.uint32())
        )
        joined = pc.binary_join(
            pa.ListArray.from_arrays(id_lists.offsets, self.tokens.take(clamped_ids)),
            b"",
        )
        return pc.if_else(id_lists.is_valid(), joined, None)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words. A word in the vocabulary maps directly to its token, even if no merge sequence produces it."""
        exact_ids = pc.index_in(words.cast(pa.binary()), self.tokens)
        single_tokens = pa.ListArray.from_arrays(
            np.arange(len(words) + 1, dtype=np.int32), exact_ids
        )
        encoded = pc.if_else(exact_ids.is_valid(), single_tokens, self._replay(words))
        pa.default_memory_pool().release_unused()
        return encoded

    def _replay(self, words: pa.Array) -> pa.ListArray:
        """Apply the merges in size-bounded slices, split between words or between two bytes that no token spans."""
        data, offsets = to_byte_buffers(words)
        can_merge = self._adjoin[data[:-1], data[1:]]
        can_merge = can_merge[
            : len(can_merge) // _SPLIT_POINT_SPACING * _SPLIT_POINT_SPACING
        ].reshape(-1, _SPLIT_POINT_SPACING)
        split_points = (
            1
            + np.arange(len(can_merge)) * _SPLIT_POINT_SPACING
            + can_merge.argmin(axis=1)
        )
        bounds = np.union1d(offsets, split_points[~can_merge.all(axis=1)])
        pieces = to_binary(data, bounds)
        slices = slice_by_size(np.diff(bounds), DISTINCT_BYTES) or [slice(0)]
        tokens = pa.concat_arrays(
            [_MergeState(pieces[part], self).run() for part in slices]
        )
        pa.default_memory_pool().release_unused()
        return pa.ListArray.from_arrays(
            tokens.offsets.take(np.searchsorted(bounds, offsets)), tokens.values
        )


class _MergeState:
    """A doubly linked list of all tokens, with sentinels between words, and an inverted index of adjacent pairs."""

    def __init__(self, words: pa.Array, vocabulary: Vocabulary):
        data, offsets = to_byte_buffers(words)
        self.vocabulary = vocabulary
        self.token = np.insert(vocabulary.byte_tokens[data], offsets, vocabulary.fence)
        positions = np.arange(len(self.token), dtype=np.int32)
        self.before = positions - 1
        self.after = positions + 1
        # Current merge rank of the pair starting at each position. Index entries that disagree with it are stale.
        self.rank_at = np.full(len(positions), _NONE, np.int32)
        self.index: dict[int, list[np.ndarray]] = {}
        self.due: list[int] = []
        for chunk in np.array_split(positions[:-1], 1 + len(positions) // MEGABYTE):
            self._index_pairs(chunk)

    def run(self) -> pa.ListArray:
        while self.due:
            rank = heapq.heappop(self.due)
            positions = np.concatenate(self.index.pop(rank))
            if len(positions := positions[self.rank_at[positions] == rank]):
                self._merge(self._leftmost(np.sort(positions)), rank)
        tokens = self.token[self.token != _NONE]
        is_sentinel = tokens == self.vocabulary.fence
        sentinels = np.flatnonzero(is_sentinel)
        return pa.ListArray.from_arrays(
            (sentinels - np.arange(len(sentinels))).astype(np.int32),
            tokens[~is_sentinel],
        )

    def _leftmost(self, positions: np.ndarray) -> np.ndarray:
        """Resolve overlapping pairs, as in a run of one letter, by keeping every other pair from the left."""
        overlaps = self.after[positions[:-1]] == positions[1:]
        if not overlaps.any():
            return positions
        chain_starts = np.flatnonzero(np.insert(~overlaps, 0, True))
        return positions[
            concat_ranges(np.diff(chain_starts, append=len(positions))) % 2 == 0
        ]

    def _merge(self, positions: np.ndarray, rank: int) -> None:
        right = self.after[positions]
        successors = self.after[right]
        self.token[positions], self.token[right], self.rank_at[right] = (
            rank,
            _NONE,
            _NONE,
        )
        self.after[positions], self.before[successors] = successors, positions
        # Mark the merged positions so that a left neighbour that was also just merged is not indexed twice.
        self.rank_at[positions] = _NONE - 1
        left = self.before[positions]
        self._index_pairs(
            np.concatenate([left[self.rank_at[left] >= _NONE], positions])
        )

    def _index_pairs(self, positions: np.ndarray) -> None:
        self.rank_at[positions] = ranks = self.vocabulary.merged(
            self.token[positions], self.token[self.after[positions]]
        )
        entries = np.sort((ranks << 32 | positions)[ranks != _NONE])
        ranks = entries >> 32
        positions = entries.astype(np.int32)
        starts = run_starts(ranks)
        for rank, (start, end) in zip(
            ranks[starts].tolist(), pairwise([*starts.tolist(), len(positions)])
        ):
            if rank not in self.index:
                self.index[rank] = []
                heapq.heappush(self.due, rank)
            self.index[rank].append(positions[start:end])


def _parse_ranks(rank_file: bytes) -> dict[bytes, int]:
    fields = rank_file.split()
    return dict(zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2])))


def _split_chunks(texts: pa.Array) -> pa.ListArray:
    """Split texts before each space next to a visible ASCII character, where `SPLIT_PATTERN` always starts a word.

    Chunks repeat almost as often as words, so the slow regex only has to run on the distinct ones.
    """
    data, offsets = to_byte_buffers(texts)
    is_visible = np.pad((data > ord(" ")) & (data < 0x7F), 1)
    is_boundary = np.append(
        (data == ord(" ")) & (is_visible[:-2] | is_visible[2:]), True
    )
    # Never split before the last byte of a text, since its right neighbour belongs to the next text.
    is_boundary[offsets - 1] = False
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary)
    return pa.ListArray.from_arrays(
        np.searchsorted(bounds, offsets).astype(np.int32), to_binary(data, bounds)
    )


def _pretokenize(chunks: pa.Array) -> pa.ListArray:
    # The pattern that excludes unsupported characters is slower and rarely needed, so use it only when they occur.
    unsupported = _unsupported_char_class()
    has_unsupported = (
        unsupported
        and pc.any(
            pc.match_substring_regex(chunks.view(pa.string()), unsupported)
        ).as_py()
    )
    restricted_pattern = regex.sub(
        r"\\p\{[LN]\}", lambda match: f"[{match[0]}--{unsupported}]", SPLIT_PATTERN
    )
    find_words = regex.compile(
        restricted_pattern if has_unsupported else SPLIT_PATTERN, regex.VERSION1
    ).findall
    words = (
        find_words(chunk.decode(errors="replace"))
        for chunk in chunks.to_numpy(zero_copy_only=False)
    )
    return pa.array(words, pa.list_(pa.string()))


@cache
def _unsupported_char_class() -> str:
    """Return a regex character class of the letters and digits newer than tiktoken's Unicode tables, or '' if none.

    tiktoken drops text that its pattern does not match, so encoding with a single-byte vocabulary reveals which
    characters it supports.
    """
    alnum_class = r"[\p{L}\p{N}]"
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "ignore")
    )
    alnum_chars = "".join(regex.findall(f"{alnum_class}+", all_chars))
    probe = tiktoken.Encoding(
        "probe", pat_str=alnum_class, mergeable_ranks=byte_ranks, special_tokens={}
    )
    is_unsupported = np.zeros(sys.maxunicode + 1, bool)
    is_unsupported[list(map(ord, alnum_chars))] = True
    is_unsupported[
        list(map(ord, bytes(probe.encode_ordinary(alnum_chars)).decode()))
    ] = False
    char_ranges = "".join(
        f"{chr(start)}-{chr(end - 1)}" for start, end in true_runs(is_unsupported)
    )
    return char_ranges and f"[{char_ranges}]"
