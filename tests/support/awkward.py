"""A small synthetic test collection with deliberately corrupted and edge-case rows in every table."""

import math
import os
import random
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from pagequarry.functions.text import WHITESPACE
from tests.support.pictures import FONT, encode_png, render_page, scan

NAN, INF = math.nan, math.inf
WORDS = "amber basin cedar dune ember fern grove heath inset juniper kiwi moss".split()
# The emoji sorts last in code point order, but not in UTF-16 order.
PAGE_IDS = [f"report-{n}-p1" for n in range(60)] + [
    "cover-0-p1",
    "étude-1",
    "ÉTUDE-0",
    f"x{chr(0xFF5E)}",
    "x😀",
]
QUERY_IDS = [f"q-{n}" for n in range(24)]

_VECTOR_TYPE = pa.list_(pa.float32())
_DOUBLE_LIST_TYPE = pa.list_(pa.float64())
_ANNOTATION_TYPE = pa.struct(
    {
        "bbox": _DOUBLE_LIST_TYPE,
        "category_id": pa.int32(),
        "area": pa.float64(),
        "iscrowd": pa.int32(),
        "segmentation": pa.list_(_DOUBLE_LIST_TYPE),
    }
)
SCHEMAS = {
    "layout_pages": {
        "id": pa.int64(),
        "image": pa.struct({"path": pa.string()}),
        "annotations": pa.list_(_ANNOTATION_TYPE),
        "journal": pa.string(),
        "annotated_at": pa.timestamp("us"),
    },
    "image_files": {"path": pa.string(), "content": pa.binary()},
    "scans": {
        "id": pa.string(),
        "image": pa.struct({"bytes": pa.binary(), "path": pa.string()}),
    },
    "glyphs": {"symbol": pa.string(), "dots": pa.list_(pa.int32())},
    "page_texts": {"doc_id": pa.string(), "text_ocr": pa.string()},
    "search_queries": {"id": pa.string(), "text": pa.string()},
    "token_vectors": {"token": pa.string(), "weights": _VECTOR_TYPE},
    "page_vectors": {"doc_id": pa.string(), "embedding": _VECTOR_TYPE},
    "query_vectors": {"query_id": pa.string(), "embedding": _VECTOR_TYPE},
    "embeddings": {
        "vec_id": pa.int64(),
        "embedding": _VECTOR_TYPE,
        "label": pa.int32(),
    },
    "judgments": {
        "query_id": pa.string(),
        "corpus_id": pa.string(),
        "score": pa.int32(),
    },
    "run_hits": {
        "query_id": pa.string(),
        "doc_id": pa.string(),
        "similarity": pa.float32(),
        "rank": pa.int32(),
    },
    "report_files": {
        "folder": pa.string(),
        "file_name": pa.string(),
        "content": pa.string(),
    },
}


def table(name, rows):
    """Build an Arrow table from row tuples, using the schema of the named collection table."""
    return pa.Table.from_pylist(
        [dict(zip(SCHEMAS[name], row)) for row in rows], pa.schema(SCHEMAS[name])
    )


def write_table(folder, name, rows):
    path = Path(folder) / f"{name}.parquet"
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(table(name, rows), path)
    return str(path)


def corrupt_parquet_rows(path):
    """Zero out the row data of a Parquet file, preserving its footer, size and timestamps."""
    content = path.read_bytes()
    file_stat = path.stat()
    footer_offset = len(content) - 8 - int.from_bytes(content[-8:-4], "little")
    path.write_bytes(content[:4] + bytes(footer_offset - 4) + content[footer_offset:])
    os.utime(path, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))


def write_collection(folder, empty=False):
    """Write all tables. If `empty` is set, only the model weight tables are populated."""
    rng = random.Random(7)
    weights = {
        "glyphs": [
            (symbol, bitmap.ravel().tolist()) for symbol, bitmap in FONT.items()
        ],
        "token_vectors": [(word, _make_vector(rng)) for word in [*WORDS[:-1], "k"]],
    }
    rows = {
        "layout_pages": _make_layout_pages(rng),
        "image_files": _make_image_files(),
        "scans": _make_scans(rng),
        "page_texts": list(zip(PAGE_IDS[4:], _make_texts(rng, len(PAGE_IDS)))),
        "search_queries": list(
            zip(
                [*reversed(QUERY_IDS[:-1]), "q | bar"], _make_texts(rng, len(QUERY_IDS))
            )
        ),
        "page_vectors": list(zip(PAGE_IDS[2:], _make_vectors(rng, len(PAGE_IDS) - 2))),
        "query_vectors": list(
            zip(reversed(QUERY_IDS[:-2]), _make_vectors(rng, len(QUERY_IDS) - 2))
        ),
        "embeddings": [
            (n, vector, rng.choice([0, 1, 2, None]))
            for n, vector in enumerate(_make_vectors(rng, 40))
        ],
        "judgments": _make_judgments(rng),
        "run_hits": _make_run_hits(rng),
        "report_files": _make_report_files(),
    }
    for name in SCHEMAS:
        write_table(folder, name, weights.get(name) or ([] if empty else rows[name]))
    return str(folder)


def region(bbox=(10, 10, 20, 20), category=1, area=400.0):
    return {
        "bbox": bbox and list(bbox),
        "category_id": category,
        "area": area,
        "iscrowd": 0,
        "segmentation": [[1, 2]],
    }


def page(page_id, annotations, day=0.0, path="", journal="j0"):
    image = None if path is None else {"path": path or f"img/{page_id}.png"}
    return (
        page_id,
        image,
        annotations,
        journal,
        datetime(2025, 3, 1) + timedelta(days=day),
    )


def _make_layout_pages(rng):
    def make_regions(count, max_size=150):
        bbox_ranges = (-20, 600), (-20, 780), (1, max_size), (1, max_size)
        boxes = ([rng.uniform(*bounds) for bounds in bbox_ranges] for _ in range(count))
        return [
            region(box, rng.choice([1, 1, 1, 2, 3, 4, 5]), box[2] * box[3])
            for box in boxes
        ]

    invalid_boxes = [None, (), (1, 2, 3), (10, 10, 20, 20, 5)]
    invalid_boxes += [(1, None, 3, 4), (NAN, 1, 2, 3), (1, 1, INF, 2), (1, 1, 0, 5)]
    edge_case_regions = [
        None,
        dict.fromkeys(region()),
        *(region(box) for box in invalid_boxes),
        region(),
        region(area=None),
        region(),
        *(
            region((n, 90, 5, 5), 3, area)
            for n, area in enumerate([NAN, INF, -INF, 0.0, -7.0])
        ),
        *(
            region(category=category_id, area=12.5)
            for category_id in (None, 0, 9, 9, -1)
        ),
        region(category=7, area=None),
        region((0.0, 0.0, 4, 4), 2),
        region((-0.0, 0.0, 4, 4), 2),
        region((-0.5, -120, 4, 4), 2),
    ]
    return [
        page(1, edge_case_regions, journal=None),
        page(1, edge_case_regions, journal=None),
        page(2, make_regions(3) + [region(category=8), region(category=4, area=1e30)]),
        page(2, [], day=5),
        page(3, None, day=9.99999, path=None),
        page(3, make_regions(4), day=1),
        page(4, make_regions(2), day=2, path="img/old.png"),
        page(4, make_regions(5), day=3, path="img/A b+c%20(1).png", journal="J0"),
        page(
            5,
            make_regions(300, max_size=60)
            + [region((-1e7, -1e7, 1e9, 1e9)), region((1e12, 1e12, 3, 3))] * 2,
        ),
        page(6, [region(category=5), region(category=4)], path="img/6.PNG"),
        (7, {"path": ""}, make_regions(1), "", datetime(2024, 12, 31, 23, 59, 59)),
        (8, {"path": None}, [None], "j1", datetime(2025, 3, 31)),
        *(
            page(
                n,
                make_regions(rng.randrange(9)),
                rng.uniform(0, 6),
                journal=f"j{n % 3}",
            )
            for n in range(10, 30)
        ),
        *(page(n, make_regions(3), 4, "img/shared.png") for n in range(30, 36)),
    ]


def _make_image_files():
    rng = np.random.default_rng(1)
    valid_pngs = [
        encode_png(rng.integers(0, 256, (27, 20)), filters=(0, 1, 2, 3, 4))
        for _ in range(12)
    ]
    return [
        *((f"img/{n}.png", content) for n, content in enumerate(valid_pngs, start=10)),
        (
            "img/1.png",
            encode_png(rng.integers(0, 256, (13, 9, 3)), colour=2, filters=(2, 1)),
        ),
        ("img/5.png", encode_png(rng.integers(0, 2, (3, 5)), depth=1)),
        *(
            (path, valid_pngs[0])
            for path in ("img/6.png", "img/A b+c%20(1).png", "img/shared.png", "")
        ),
        ("img/22.png", b""),
        ("img/23.png", valid_pngs[1][:-12]),
        (
            "img/24.png",
            valid_pngs[2][:60] + bytes([valid_pngs[2][60] ^ 1]) + valid_pngs[2][61:],
        ),
        ("img/25.png", b"<html>"),
    ]


def _make_scans(rng):
    def make_sentence(word_count):
        return " ".join(rng.choices(WORDS, k=word_count))

    valid_png = scan("Amber  basin 123 é. cedar")
    bitmap = render_page("grove heath fern")
    noisy_bitmap = bitmap ^ (np.random.default_rng(2).random(bitmap.shape) < 0.01)
    rgb_pixels = np.where(bitmap[:, :, None], [128, 128, 128], [255, 128, 0])
    contents = [
        *(
            None,
            b"",
            b"GIF89a",
            valid_png[:-1],
            valid_png[:50],
            valid_png[:-20] + bytes(4) + valid_png[-16:],
            valid_png,
            valid_png,
        ),
        *(
            scan(make_sentence(4), *size)
            for size in ((299, 900), (900, 299), (300, 300), (1062, 400), (303, 2001))
        ),
        *map(
            scan,
            (
                "",
                "nine char",
                "ten  chars",
                "ten chars.",
                "tall hall wall",
                "unheard of words only",
            ),
        ),
        scan("a" * 799 + " b" + make_sentence(9)),
        encode_png(noisy_bitmap, depth=1),
        encode_png(bitmap + 127, filters=(2,)),
        encode_png(rgb_pixels, colour=2),
        *(scan(make_sentence(12)) for _ in range(10)),
    ]
    rows = [
        (doc_id, {"bytes": content, "path": "scan.png"})
        for doc_id, content in zip(PAGE_IDS, reversed(contents))
    ]
    return [*rows, ("imageless", None), *rows[:8]]


def _make_texts(rng, count):
    edge_cases = [
        None,
        "",
        WHITESPACE,
        "Error_Load_Model: amber",
        "x Descriptors cannot be created directly.",
        " Error_Load_Model or error_load_model",
        "\N{ZERO WIDTH SPACE}",
        " " * 512 + "amber basin cedar",
        f"{WHITESPACE}AMBER{WHITESPACE}Basin\r\n\n",
        'a "quoted", back\\slash\\" | bar\rCR\r\nCRLF\nLF ',
        "#1 \N{KELVIN SIGN} İ e\N{COMBINING ACUTE ACCENT} \0 ambér_dune",
        "😀" * 349 + "\n😀" + "fern " * 200,
        "😀" * 350,
        "k " * 100 + "7 " * 28 + "amber " * 3000,
        "??? !!! ...",
        "nine char",
    ]
    random_texts = [
        " ".join(rng.choices(WORDS, k=rng.randint(2, 30))) for _ in range(count)
    ]
    return [*edge_cases, *(text for text in random_texts for _ in range(2))][:count]


def _make_vector(rng):
    return [rng.gauss(0.1, 0.08) for _ in range(64)]


def _make_vectors(rng, count):
    base = _make_vector(rng)
    edge_cases = [
        None,
        [],
        [0.0] * 64,
        [-0.0] * 64,
        base[:32],
        base[:3] + [INF],
        [*base, 1.0, NAN],
        [5 * x for x in base],
    ]
    invalid_elements = (40, NAN), (50, None), (0, None), (60, -INF)
    edge_cases += [
        base[:index] + [value] + base[index + 1 :] for index, value in invalid_elements
    ]
    duplicate_count = count // 4
    return [
        *edge_cases,
        *(_make_vector(rng) for _ in range(count - len(edge_cases) - duplicate_count)),
        *[[1.5 * x for x in base]] * duplicate_count,
    ]


def _make_judgments(rng):
    query_ids = [*QUERY_IDS[:20], *["q-0"] * 10, "q-23", "q-unknown", None]
    page_ids = [*PAGE_IDS, "unknown", None]
    rows = [
        (
            rng.choice(query_ids),
            rng.choice(page_ids),
            rng.choice([0, 0, 1, 1, 2, 7, -1, None]),
        )
        for _ in range(700)
    ]
    return rows + rows[:30]


def _make_run_hits(rng):
    rows = []
    for query_id in ["q-unknown", *QUERY_IDS[:-1]]:
        sparse_ranks = sorted(rng.sample(range(-2, 60), 25))
        fixed_ranks = {
            "q-1": [11, 12],
            "q-2": [70, 40_000, 2**31 - 1],
            "q-3": [0, 1, 3],
        }.get(query_id)
        for rank in fixed_ranks or rng.choice(
            [range(1, 11), range(1, 4), sparse_ranks]
        ):
            similarity = rng.choice(
                [*[1 / (3 + rank)] * 8, 0.25, 0.25, rng.random(), None, NAN, INF]
            )
            rows.append(
                (
                    query_id,
                    rng.choice([*PAGE_IDS, *["cover-0-p1"] * 15, "unknown"]),
                    similarity,
                    rank,
                )
            )
    return rows


def _make_report_files():
    metric_values = [
        "0.1",
        "nan",
        "n/a",
        '"0,3"',
        "1e-1",
        " 0.2 ",
        "inf",
        "1e999",
        "1d",
        "0x1p0",
        ".5",
        "1.",
        "+0.7",
        "",
    ]
    base_files = {
        "queries": 'query_id,query_text\na," one, ""two""\n\nthree\\ "\na,second\n,no id\nb,\nc,""\n',
        "results": (
            "query_id,doc_id,similarity,rank\na,p,0.5,1\na,p,0.5,1\nb,q,nan,1.5\n,p,1e-2,x\nz,,,-3\nc,r,2,9999999999"
        ),
        "ocr": 'doc_id,text_ocr\np,"é\r\n😀"\np,later\nq, \x1c\nr,Error_Load_Model\ns,\n,orphan\n',
        "metrics": "query_id,precision_at_10\nb,n/a\nb,0.9\n"
        + "".join(f"a,{value}\n" for value in metric_values),
    }
    files_by_folder = {
        "usual": base_files,
        "reordered": {
            "queries": 'extra,"query_text",query_id\r\n1,"x\r\ny",a\r\n',
            "results": "rank,doc_id,query_id\r\n2,p,a\r\n\r\n",
            "ocr": 'text_ocr,doc_id\r\n"' + 'long "" text\n' * 20_000 + '",p\r\n',
            "metrics": "precision_at_10,query_id\r\n"
            + "".join(f"{n / 10},a\r\n" for n in range(11)),
        },
        "headers only": {
            name: content.partition("\n")[0] for name, content in base_files.items()
        },
        "empty files": dict.fromkeys(base_files, ""),
        "renamed": base_files | {"metrics": "query_id,precision\na,0.5\n"},
        "miscased": {
            "OCR": base_files["ocr"],
            "metrics": "query_id,precision_at_10\na,0\nb,0.0\n",
        },
        "stray": {"notes": "no CSV here"},
    }
    return [
        (folder, f"web_data_{name}.csv", text)
        for folder, files in files_by_folder.items()
        for name, text in files.items()
    ]
