"""Group corpus positions by hash, optimized for the case where nearly every hash is unique.

Shuffling one row per hash would take several times the size of the text. Instead, each task partitions its postings
by hash range (shard) and sends them as packed arrays of about ten bytes per posting. Hashes are truncated before the
shuffle, which can add false positives but never loses a match.
"""

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pagequarry.llm.batches import (
    to_byte_buffers,
    first_occurrence_indices,
    is_duplicated,
    run_starts,
    to_binary,
)
from pagequarry.llm.documents import map_batches
from pagequarry.llm.hashing import mix_hashes

POSTINGS_PER_SHARD = 1_000_000
# Above this many shards, a batch has too few postings per shard, so a two-stage shuffle is used to reduce the fan-out.
MAX_DIRECT_SHARDS = 4096

_FIELD_DTYPES = {
    "key": np.uint32,
    "doc_id": np.int64,
    "position": np.int32,
    "repeated": np.bool_,
    "shard": np.int32,
}
_PACKET_SCHEMA = "route int, " + ", ".join(f"{name} binary" for name in _FIELD_DTYPES)


class Postings(NamedTuple):
    """Positions in documents, each with the 64-bit hash of the content at that position."""

    hash: np.ndarray
    doc_id: np.ndarray
    position: np.ndarray


class Matches(NamedTuple):
    """Postings whose hash occurs more than once. Postings with the same `group`, a small integer, share a hash.

    If a hash repeats within a batch, all its postings in that batch are flagged as `repeated`. Only the first joins
    the group; the rest are salted into singleton groups. A group therefore has at most one posting per batch, however
    frequent its hash is.
    """

    group: np.ndarray
    doc_id: np.ndarray
    position: np.ndarray
    repeated: np.ndarray


def match_postings(
    texts: DataFrame,
    make_postings: Callable[[pa.RecordBatch], Iterator[Postings]],
    expected_postings: int,
    process_matches: Callable[[Matches], pa.Table],
    schema: str,
) -> DataFrame:
    """Match postings by hash across all batches of `texts`, and return the output of `process_matches` for each shard."""
    shuffle_partitions = int(
        texts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    shards = max(
        2 * shuffle_partitions, math.ceil(expected_postings / POSTINGS_PER_SHARD)
    )
    fan_out = math.isqrt(shards) if shards > MAX_DIRECT_SHARDS else 1

    def pack_postings(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for postings in make_postings(batch):
            fields = _assign_shards(postings, shards)
            salt = int(postings.hash.sum()) % fan_out
            yield _pack(fields, fields["shard"] // fan_out * fan_out + salt)

    def repack_by_shard(packets: pa.Table) -> pa.Table:
        fields = _unpack(packets)
        return pa.Table.from_batches([_pack(fields, fields["shard"])])

    def match_shard(packets: pa.Table) -> pa.Table:
        fields = _unpack(packets)
        match_indices = np.flatnonzero(
            fields["repeated"] | is_duplicated(fields["key"])
        )
        group_ids = first_occurrence_indices(fields["key"][match_indices])
        return process_matches(
            Matches(
                group_ids,
                *(fields[name][match_indices] for name in Matches._fields[1:]),
            )
        )

    # A posting's route depends on its batch, so sort to ensure that a retried task forms the same batches.
    packets = map_batches(
        texts.sortWithinPartitions(*texts.columns), pack_postings, _PACKET_SCHEMA
    )
    if fan_out > 1:
        packets = packets.groupBy("route").applyInArrow(repack_by_shard, _PACKET_SCHEMA)
    return packets.groupBy("route").applyInArrow(match_shard, schema)


def _assign_shards(postings: Postings, shards: int) -> dict[str, np.ndarray]:
    is_repeated = is_duplicated(postings.hash)
    hashes = postings.hash.copy()
    # Salt later occurrences of a hash with their offset from the first occurrence and their document ID.
    first_indices = first_occurrence_indices(hashes[is_repeated])
    hashes[is_repeated] += (
        (np.arange(len(first_indices)) - first_indices)
        * (2 * postings.doc_id[is_repeated] + 1)
    ).astype(np.uint64)
    hashes = mix_hashes(hashes)
    values = (
        hashes,
        postings.doc_id,
        postings.position,
        is_repeated,
        (hashes >> 32) * shards >> 32,
    )
    return {
        name: value.astype(dtype, copy=False)
        for (name, dtype), value in zip(_FIELD_DTYPES.items(), values)
    }


def _pack(fields: dict[str, np.ndarray], routes: np.ndarray) -> pa.RecordBatch:
    order = np.argsort(
        routes.astype(np.min_scalar_type(routes.max(initial=0))), kind="stable"
    )
    routes = routes[order]
    starts = run_starts(routes)
    offsets = np.append(starts, len(routes))
    packed = {
        name: to_binary(values[order], offsets) for name, values in fields.items()
    }
    return pa.record_batch({"route": routes[starts], **packed})


def _unpack(packets: pa.Table) -> dict[str, np.ndarray]:
    return {
        name: to_byte_buffers(packets[name].combine_chunks())[0].view(dtype)
        for name, dtype in _FIELD_DTYPES.items()
    }
