"""Length-delimited records of token ids. All numbers are little-endian.

    uint64  length of the payload        payload:  int64  doc_id, 0 if null
    uint32  masked CRC-32 of the length            uint8  1 if doc_id is not null
    bytes   payload                                uint8  bytes per token id, 2 or 4
    uint32  masked CRC-32 of the payload           bytes  the unsigned token ids

The framing follows TFRecord, but uses zlib's CRC-32 instead of CRC-32C, which Python's standard library lacks.
"""

import struct
import zlib
from collections.abc import Iterator

import numpy as np

_LENGTH = struct.Struct("<Q")
_CHECKSUM = struct.Struct("<I")
_HEADER = struct.Struct("<q?B")
# Checksums are rotated and offset by this constant so they stay reliable for data with embedded checksums.
_MASK_DELTA = 0xA282EAD8


class CorruptRecordError(ValueError):
    """Raised when a record is truncated or fails checksum validation."""


def frame_record(doc_id: int | None, token_ids: np.ndarray) -> bytes:
    """Serialize one record, using two bytes per token id if all ids fit and four otherwise."""
    width = 2 if token_ids.max(initial=0) < 1 << 16 else 4
    payload = (
        _HEADER.pack(doc_id or 0, doc_id is not None, width)
        + token_ids.astype(f"<u{width}").tobytes()
    )
    length = _LENGTH.pack(len(payload))
    return b"".join(
        (length, _masked_checksum(length), payload, _masked_checksum(payload))
    )


def parse_records(data: bytes) -> Iterator[tuple[int | None, np.ndarray]]:
    """Yield the doc_id and token ids of each consecutive record in a buffer, such as a whole file. Needs no index."""
    remaining = memoryview(data)
    while remaining:
        length, remaining = _read_verified_field(remaining, _LENGTH.size)
        payload, remaining = _read_verified_field(remaining, _LENGTH.unpack(length)[0])
        doc_id, has_id, width = _HEADER.unpack_from(payload)
        yield doc_id if has_id else None, np.frombuffer(
            payload, f"<u{width}", offset=_HEADER.size
        )


def _read_verified_field(data: memoryview, size: int) -> tuple[memoryview, memoryview]:
    field, remaining = data[:size], data[size:]
    if remaining[: _CHECKSUM.size] != _masked_checksum(field):
        raise CorruptRecordError("a record is cut off or does not match its checksum")
    return field, remaining[_CHECKSUM.size :]


def _masked_checksum(data: bytes | memoryview) -> bytes:
    checksum = zlib.crc32(data)
    return _CHECKSUM.pack(
        ((checksum >> 15 | checksum << 17) + _MASK_DELTA) & 0xFFFFFFFF
    )
