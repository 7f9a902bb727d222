"""NumPy and Arrow idioms that the operators use inside their tasks."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MEGABYTE = 1 << 20


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """The places at which a run of equal keys begins."""
    begins = np.zeros(len(keys[0]), bool)
    begins[:1] = True
    for key in keys:
        begins[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(begins)


def run_lengths(*keys: np.ndarray) -> np.ndarray:
    """The length of each run of equal keys."""
    return np.diff(run_starts(*keys), append=len(keys[0]))


def true_runs(flags: np.ndarray) -> np.ndarray:
    """One row of start and end for each maximal run of true flags."""
    padded = np.zeros(len(flags) + 2, bool)
    padded[1:-1] = flags
    return np.flatnonzero(padded[1:] != padded[:-1]).reshape(-1, 2)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of consecutive parts begins, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(lengths: np.ndarray, starts: np.ndarray | int = 0) -> np.ndarray:
    """range(start, start + length) for each length, one after another."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def first_occurrence_indices(values: np.ndarray | pa.Array) -> np.ndarray:
    """For each value, the place of its first occurrence."""
    codes = pa.array(values).dictionary_encode().indices.to_numpy()
    return run_starts(np.maximum.accumulate(codes))[codes]


def is_duplicated(values: np.ndarray) -> np.ndarray:
    """Whether each value occurs more than once. If few do, sorting takes less time and room than a hash table."""
    ordered = np.sort(values)
    return pc.is_in(
        values, pa.array(ordered[1:][ordered[1:] == ordered[:-1]])
    ).to_numpy(zero_copy_only=False)


def slice_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Cut rows into about equal slices, none of which exceeds `limit` by more than its last row."""
    offsets = lengths_to_offsets(sizes)
    total = max(1, offsets[-1])
    starts = run_starts(offsets[:-1] * -(-total // limit) // total)
    return [slice(*bounds) for bounds in pairwise([*starts.tolist(), len(sizes)])]


def slice_by_text_bytes(texts: pa.Array, limit: int) -> list[slice]:
    """Cut texts into slices of about `limit` bytes at most, which bounds the memory that work on a slice needs."""
    return slice_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), limit)


def to_byte_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and the offsets of the texts in them. No text may be null."""
    texts = texts.cast(pa.large_binary())
    _, offsets, content = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(content or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The raw bytes of the values between each two consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def flat_map_pieces(
    pieces: pa.ListArray, expand: Callable[[pa.Array], pa.ListArray]
) -> pa.ListArray:
    """Replace each piece of each list by the list that `expand`, which sees each distinct piece once, gives for it."""
    coded = pieces.flatten().dictionary_encode()
    expanded = expand(coded.dictionary).take(coded.indices)
    bounds = pc.subtract(pieces.offsets, pieces.offsets[0])
    return pa.ListArray.from_arrays(expanded.offsets.take(bounds), expanded.values)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Cut batches that are sorted by an integer key anew, so that the rows of a key are never parted."""
    held, held_key = [], None
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        if keys[-1] != held_key:
            last_group = int(np.searchsorted(keys, keys[-1]))
            if held or last_group:
                yield pa.concat_batches([*held, batch[:last_group]])
            held = []
            held_key = keys[-1]
            batch = batch[last_group:]
        held.append(batch)
    if held:
        yield pa.concat_batches(held)
