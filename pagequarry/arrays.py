"""Moving columns of vectors between Arrow and NumPy inside a task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ArrowColumn = pa.Array | pa.ChunkedArray


def list_lengths(lists: ArrowColumn) -> np.ndarray:
    """The length of each list; a null list is empty."""
    return pc.list_value_length(lists).fill_null(0).to_numpy()


def list_parent_indices(lists: ArrowColumn) -> np.ndarray:
    """For each element of the flattened lists, the number of the list that it came from."""
    return np.repeat(np.arange(len(lists)), list_lengths(lists))


def split_lists(
    lists: ArrowColumn, values: np.ndarray | None = None
) -> Iterator[np.ndarray]:
    """Each list's elements, or its share of `values`, which has one for every element of the flattened lists."""
    values = pc.list_flatten(lists).to_numpy() if values is None else values
    ends = list_lengths(lists).cumsum().tolist()
    return (values[start:end] for start, end in zip([0, *ends], ends))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions of several runs, end to end."""
    return np.arange(lengths.sum()) + (starts - lengths.cumsum() + lengths).repeat(
        lengths
    )


def to_matrix(vectors: ArrowColumn, max_width: int | None = None) -> np.ndarray:
    """One row of doubles per vector. Short and null vectors are padded with zeros; a null element becomes NaN."""
    if max_width is not None and list_lengths(vectors).max(initial=0) > max_width:
        vectors = (
            pc.list_slice(vectors, 0, max_width)
            if max_width
            else pa.nulls(len(vectors), vectors.type)
        )
    lengths = list_lengths(vectors)
    values = pc.list_flatten(vectors).to_numpy(zero_copy_only=False)
    width = int(lengths.max(initial=0))
    if len(values) == len(lengths) * width:
        return values.astype(np.float64).reshape(len(lengths), width)
    matrix = np.zeros((len(lengths), width))
    matrix[np.arange(width) < lengths[:, None]] = values
    return matrix


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """One Arrow list per row, with the matrix's element type."""
    rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(rows + 1, dtype=np.int32) * width, matrix.ravel()
    )
