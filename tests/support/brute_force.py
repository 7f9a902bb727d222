"""Brute-force, single-machine reference implementations for results that cannot be expressed in SQL."""

import csv
import io
import math
import re
from collections import defaultdict
from functools import cache

import numpy as np

from tests.support.checks import stored
from tests.support.pictures import decode_png

csv.field_size_limit(2**30)


@cache
def readings(folder, max_chars=800):
    """Return the expected OCR result (doc_id, text, outcome) for each row of the scans table."""
    font = sorted(stored(folder, "glyphs"))
    return [
        (doc_id, *_read(image and image["bytes"], font, max_chars))
        for doc_id, image in stored(folder, "scans")
    ]


@cache
def image_vectors(folder):
    vectors = {}
    for path, content in stored(folder, "image_files"):
        if (grey := decode_png(content)) is not None:
            y, x = np.indices(grey.shape)
            cells = 8 * (8 * y // grey.shape[0]) + 8 * x // grey.shape[1]
            means = [
                grey[cells == cell].mean() / 255 if (cells == cell).any() else 0
                for cell in range(64)
            ]
            vectors[path] = np.array(means, np.float32)
    return vectors


def text_vectors(folder, texts, max_chars=512, max_tokens=128):
    """Compute the built-in embedding for each non-blank text in an id-to-text mapping."""
    weights = dict(stored(folder, "token_vectors"))
    vectors = {}
    for key, text in texts.items():
        if text and text.strip():
            tokens = [
                token.lower() for token in re.findall("[A-Za-z0-9]+", text[:max_chars])
            ][:max_tokens]
            mean = np.mean(
                [weights[token] for token in tokens if token in weights]
                or [[0.0] * 64],
                axis=0,
            )
            vectors[key] = (mean / max(np.linalg.norm(mean), 1e-12)).astype(np.float32)
    return vectors


def passages(text, max_chars=512):
    remaining = (text or "").strip()
    while remaining:
        breaks = [
            i
            for i in range(min(max_chars, len(remaining)) + 1)
            if not remaining[i : i + 1].strip()
        ]
        end = max(breaks, default=max_chars)
        chunk = remaining[:end].rstrip()
        offsets = [
            0,
            *[token.start() for token in re.finditer("[A-Za-z0-9]+", chunk)][128::128],
            len(chunk),
        ]
        yield from (chunk[start:stop] for start, stop in zip(offsets, offsets[1:]))
        remaining = remaining[end:].lstrip()


def load_valid_vectors(folder, table):
    rows = ((key, vector or []) for key, vector in stored(folder, table))
    return {
        key: np.array(v)
        for key, v in rows
        if len(v) == 64 and None not in v and np.isfinite(v).all()
    }


def inner_product(left, right):
    """Return the dot product of two possibly malformed vectors, or None if a null element or NaN excludes the pair."""
    pairs = list(zip([] if left is None else left, [] if right is None else right))
    if any(a is None or b is None for a, b in pairs):
        return None
    total = sum(float(a) * float(b) for a, b in pairs)
    return None if math.isnan(total) else float(np.float32(total))


def nearest(queries, pages, k):
    """Return (query_id, rank, doc_id, similarity) for each query's top `k` pages, given id-to-vector mappings."""
    hits = []
    for query_id, query in queries.items():
        scores = (
            (doc_id, inner_product(query, vector)) for doc_id, vector in pages.items()
        )
        ranking = sorted(
            (hit for hit in scores if hit[1] is not None),
            key=lambda hit: (-hit[1], hit[0]),
        )
        hits += [
            (query_id, rank, *hit) for rank, hit in enumerate(ranking[:k], start=1)
        ]
    return hits


def relevant(folder):
    return {
        (query_id, doc_id)
        for query_id, doc_id, score in stored(folder, "judgments")
        if (score or 0) > 0
    }


def compute_updated_hits(folder):
    """Rerun the search after OCR of pending scans, adding each hit's old rank and its query's new and old precision."""
    old_texts = dict(stored(folder, "page_texts"))
    new_texts = old_texts | {
        doc_id: text
        for doc_id, text, _ in readings(folder)
        if status(old_texts.get(doc_id)) != "ok"
    }
    queries = text_vectors(folder, dict(stored(folder, "search_queries")))
    relevant_pairs = relevant(folder)
    before, after = (
        nearest(queries, text_vectors(folder, texts), 10)
        for texts in (old_texts, new_texts)
    )
    old_ranks = {(query_id, doc_id): rank for query_id, rank, doc_id, _ in before}

    def precision(hits, query_id):
        flags = [
            (query_id, hit[2]) in relevant_pairs for hit in hits if hit[0] == query_id
        ]
        return sum(flags) / len(flags) if flags else None

    return [
        (
            *hit,
            old_ranks.get(hit[0:3:2]),
            precision(after, hit[0]),
            precision(before, hit[0]),
        )
        for hit in after
    ]


def status(text):
    if (text or "").startswith(
        "Error_Load_Model"
    ) or "Descriptors cannot be created directly" in (text or ""):
        return "error"
    return "ok" if (text or "").strip() else "empty"


def reports(folder):
    """Parse the report CSV files into records, keyed by archived folder and then by report table."""
    folders = defaultdict(dict)
    for name, file_name, content in stored(folder, "report_files"):
        if match := re.fullmatch(
            r"web_data_(queries|results|ocr|metrics)\.csv", file_name
        ):
            records = csv.DictReader(io.StringIO(content, newline=""))
            folders[name][match[1]] = [
                {key: value for key, value in record.items() if value}
                for record in records
            ]
    return folders


def number(text):
    try:
        return float(text) if math.isfinite(float(text)) else None
    except (TypeError, ValueError):
        return None


def group_by_first_column(rows):
    """Group rows by their first column and sort each group by the second."""
    groups = defaultdict(list)
    for key, *rest in sorted(rows, key=lambda row: row[1]):
        groups[key].append(tuple(rest))
    return dict(groups)


def _read(content, font, max_chars):
    if (grey := decode_png(content)) is None:
        return "", "broken" if content else "no_image"
    if min(grey.shape) < 300:
        return "", "too_small"
    scale = math.ceil(max(grey.shape) / 1000)
    templates = np.array([bitmap for _, bitmap in font], bool)
    lines = []
    for top in range(0, grey.shape[0] - 12 * scale + 1, 12 * scale):
        bitmap = grey[top : top + 12 * scale : scale, ::scale] < 128
        cells = np.array(
            [
                bitmap[:, 8 * n : 8 * n + 8].ravel()
                for n in range(grey.shape[1] // (8 * scale))
            ]
        )
        lines.append(
            "".join(
                font[best][0]
                for best in (cells[:, None] != templates).sum(axis=2).argmin(axis=1)
            )
        )
    text = " ".join(" ".join(lines).split())
    return (text[:max_chars], "ok") if len(text) >= 10 else ("", "no_text")
