"""PNG encoding and page rendering for tests, plus an unoptimized reference PNG decoder."""

import string
import struct
import zlib

import numpy as np

# Synthetic font of random bitmaps, in which 'l' and '1' share the same glyph.
SYMBOLS = string.ascii_letters + "0123é."
FONT = {
    symbol: np.random.default_rng(ord(symbol)).integers(0, 2, (12, 8))
    for symbol in SYMBOLS
}
FONT |= {" ": np.zeros((12, 8), int), "l": FONT["1"]}

PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"
SAMPLES_PER_PIXEL = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}


def encode_chunk(chunk_type, data):
    return (
        struct.pack(">I", len(data))
        + chunk_type
        + data
        + struct.pack(">I", zlib.crc32(chunk_type + data))
    )


def encode_png(samples, depth=8, colour=0, filters=(0,), palette=None):
    """Encode a (height, width) or (height, width, samples) array as a PNG, cycling through `filters` by scanline."""
    height, width = samples.shape[:2]
    bits = (
        samples.reshape(height, -1, 1).astype(np.uint16)
        >> np.arange(depth - 1, -1, -1, dtype=np.int16)
    ) & 1
    rows = np.packbits(bits.reshape(height, -1).astype(np.uint8), axis=1).tolist()
    bytes_per_pixel = max(1, depth * SAMPLES_PER_PIXEL[colour] // 8)
    data = bytearray()
    for y, row in enumerate(rows):
        filter_type, prev_row = filters[y % len(filters)], (
            rows[y - 1] if y else [0] * len(row)
        )
        data.append(filter_type)
        filtered = (
            (row[x] - _predict(filter_type, row, prev_row, x, bytes_per_pixel)) % 256
            for x in range(len(row))
        )
        data += bytes(filtered if filter_type else row)
    header = encode_chunk(
        b"IHDR", struct.pack(">IIBBBBB", width, height, depth, colour, 0, 0, 0)
    )
    palette_chunk = (
        b""
        if palette is None
        else encode_chunk(b"PLTE", palette.astype(np.uint8).tobytes())
    )
    compressed = zlib.compress(data)
    return (
        PNG_SIGNATURE
        + header
        + palette_chunk
        + encode_chunk(b"IDAT", compressed[:9])
        + encode_chunk(b"IDAT", compressed[9:])
        + encode_chunk(b"IEND", b"")
    )


def render_page(text, width=320, height=300):
    """Render text wrapped onto the font's grid as a binary image, where 0 is foreground and 1 is background."""
    scale = -(-max(width, height) // 1000)
    page = np.ones((height, width), np.uint8)
    chars_per_line = width // (8 * scale)
    for i, symbol in enumerate(text):
        top = i // chars_per_line * 12 * scale
        left = i % chars_per_line * 8 * scale
        page[top : top + 12 * scale, left : left + 8 * scale] = 1 - np.kron(
            FONT[symbol], np.ones((scale, scale), int)
        )
    return page


def scan(text, width=320, height=300):
    return encode_png(render_page(text, width, height), depth=1)


def decode_png(content, channels=False):
    """Decode a greyscale or RGB PNG to per-pixel means, or to all samples if `channels`. Return None if invalid."""
    if not content or not content.startswith(PNG_SIGNATURE):
        return None
    remaining, chunks = content[8:], {}
    while b"IEND" not in chunks:
        length = int.from_bytes(remaining[:4], "big")
        chunk_type = remaining[4:8]
        if remaining[: length + 12] != encode_chunk(
            chunk_type, remaining[8 : length + 8]
        ):
            return None
        chunks[chunk_type], remaining = (
            chunks.get(chunk_type, b"") + remaining[8 : length + 8],
            remaining[length + 12 :],
        )
    width, height, depth, colour = struct.unpack(">IIBB", chunks[b"IHDR"][:10])
    scanlines = (
        np.frombuffer(zlib.decompress(chunks[b"IDAT"]), np.uint8)
        .reshape(height, -1)
        .tolist()
    )
    rows = [[0] * len(scanlines[0])]
    samples_per_pixel = SAMPLES_PER_PIXEL[colour]
    for filter_type, *row in scanlines:
        for x in range(len(row) if filter_type else 0):
            row[x] = (
                row[x] + _predict(filter_type, row, rows[-1], x, samples_per_pixel)
            ) % 256
        rows.append(row)
    values = np.array(rows[1:], np.uint8)
    if depth == 1:
        values = np.unpackbits(values, axis=1)[:, :width] * np.uint8(255)
    pixels = values.reshape(height, width, samples_per_pixel)
    return pixels if channels else pixels.mean(axis=2)


def _predict(filter_type, row, prev_row, x, bytes_per_pixel):
    left, up, upper_left = (
        (row[x - bytes_per_pixel], prev_row[x], prev_row[x - bytes_per_pixel])
        if x >= bytes_per_pixel
        else (0, prev_row[x], 0)
    )
    if filter_type == 4:
        return min(
            (left, up, upper_left),
            key=lambda neighbour: abs(left + up - upper_left - neighbour),
        )
    return (0, left, up, (left + up) // 2)[filter_type]
