"""Test column expressions against hand-computed expected values."""

import math
import sys

import pytest
from pyspark.sql.functions import array, col

from pagequarry.functions import geometry, numbers, text, vectors


@pytest.fixture
def apply(spark):
    """Return a helper that evaluates a column function on rows of arguments with the given Spark types."""

    def evaluate(function, types, *rows):
        names = [f"argument_{i}" for i in range(len(types))]
        df = spark.createDataFrame(
            rows,
            ", ".join(f"{name} {data_type}" for name, data_type in zip(names, types)),
        )
        result = function(*map(col, names))
        return [
            row[0]
            for row in df.select(
                array(*result) if isinstance(result, tuple) else result
            ).collect()
        ]

    return evaluate


def assert_text_cases(apply, function, cases):
    assert apply(function, ["string"], *((case,) for case in cases)) == list(
        cases.values()
    )


def test_whitespace_matches_python_isspace(apply):
    characters = "".join(
        chr(code) for code in range(sys.maxunicode + 1) if not 0xD800 <= code < 0xE000
    )
    assert (
        text.WHITESPACE == "".join(filter(str.isspace, characters))
        and len(text.WHITESPACE) == 29
    )
    [cleaned] = apply(
        lambda column: text.clean_text(column, max_chars=len(characters)),
        ["string"],
        (characters,),
    )
    assert cleaned.split(" ") == characters.split()


def test_clean_text(apply):
    cases = {
        None: "",
        "a" * 9: "",
        "a" * 10: "a" * 10,
        " alpha \n beta ": "alpha beta",
        "😀" * 801: "😀" * 800,
    }
    assert_text_cases(
        apply,
        text.clean_text,
        cases | {"a" * 799 + " b": "a" * 799 + " ", "a" + " " * 20 + "b": ""},
    )


def test_prepare_embedding_text(apply):
    assert_text_cases(
        apply,
        text.prepare_embedding_text,
        {None: None, "   ": None, " " + "a" * 600: " " + "a" * 511},
    )


def test_ocr_status(apply):
    cases = {
        "Error_Load_Model: x": "error",
        "x Error_Load_Model": "ok",
        " \x1f": "empty",
        None: "empty",
    }
    assert_text_cases(
        apply,
        text.ocr_status,
        cases | {"so Descriptors cannot be created directly!": "error"},
    )


def test_summarize_text(apply):
    cases = {
        None: "",
        "a" * 350: "a" * 350,
        "$1\\" * 117: "$1\\" * 116 + "$1…",
        "\ta\n\nb\r c\n": "a  b\r c",
    }
    assert_text_cases(apply, text.summarize_text, cases)


def test_split_passages_prefers_whitespace_boundaries(apply):
    cases = {
        None: [],
        " \n": [],
        " ab c\n de  fghi ": ["ab c", "de", "fghi"],
        "😀" * 7 + " x": ["😀" * 5, "😀😀 x"],
    }
    assert_text_cases(apply, lambda column: text.split_passages(column, 5), cases)


def test_tokens_are_ascii_only(apply):
    assert_text_cases(
        apply,
        text.tokenize,
        {None: [], "Ab-1 café_X \N{KELVIN SIGN}": ["ab", "1", "caf", "x"]},
    )


def test_terms_are_counted_per_row(apply):
    counts = apply(
        text.term_counts, ["array<string>"], (list("cabaca"),), (["x"],), ([],), (None,)
    )
    assert counts == [[("a", 3), ("b", 1), ("c", 2)], [("x", 1)], [], None]


def test_lines_are_joined_in_order(apply):
    assert apply(
        text.join_ocr_lines, ["array<string>"], (["b", "a"],), ([],), (None,)
    ) == ["b a", "", ""]


def test_query_label_splits_on_first_separator(apply):
    def round_trip(query_id, query_text):
        return text.split_query_label(text.query_label(query_id, query_text))

    assert apply(round_trip, ["string"] * 2, ("q", "a | b"), ("q", None)) == [
        ["q", "a | b"],
        ["q", ""],
    ]


def test_only_plain_numbers_are_parsed(apply):
    invalid_cases = dict.fromkeys(
        [None, "", "x", "nan", "inf", "1e999", "0,3", "1d", "0x1p0", "1\n", "."]
    )
    assert_text_cases(
        apply,
        numbers.parse_decimal,
        {"0.1": 0.1, " 1e-1 ": 0.1, "-.5": -0.5, "+2.": 2.0} | invalid_cases,
    )
    assert_text_cases(
        apply,
        numbers.parse_integer,
        {" 7": 7, "-3": -3, "1.0": None, "9999999999": None} | invalid_cases,
    )


def test_dot_product(apply):
    pairs = (
        ([1.0, 2, 3], [4.0, 5, 6]),
        ([1.0, None], [3.0]),
        (None, [1.0]),
        ([], [1.0]),
        ([None], [1.0]),
    )
    pairs = [
        [
            vector and [None if x is None else float(x) for x in vector]
            for vector in pair
        ]
        for pair in pairs
    ]
    assert apply(vectors.dot_product, ["array<float>"] * 2, *pairs) == [
        32,
        3,
        0,
        0,
        None,
    ]
    assert apply(
        vectors.dot_product, ["array<float>"] * 2, ([1e8, 1.0, -1e8], [1.0, 1.0, 1.0])
    ) == [1]


def test_mean_pooling_ignores_masked_tokens(apply):
    tokens = [[1.0, 2.0], [3.0, 4.0], [9.0, math.nan]]
    types = ["array<array<float>>", "array<int>"]
    pooled = apply(
        vectors.mean_pooling, types, (tokens, [1, 1, 0]), (tokens, [0, 0, 0])
    )
    assert pooled == [[2, 3], [0, 0]]


def test_l2_normalize(apply):
    normalized = apply(
        vectors.l2_normalize, ["array<float>"], ([3.0, 4.0],), ([0.0, 0.0],), (None,)
    )
    assert normalized == [pytest.approx([0.6, 0.8]), [0, 0], None]


def test_vector_status(apply):
    cases = [
        None,
        [],
        [1.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, math.inf],
        [-math.inf, 1.0],
        [0.0, -3e38],
    ]
    statuses = apply(
        lambda vector: vectors.vector_status(vector, 2),
        ["array<float>"],
        *((case,) for case in cases),
    )
    assert statuses == ["missing"] * 2 + ["wrong_length"] + ["not_finite"] * 4 + ["ok"]


def test_minimum_size_check_and_fit_dimensions(apply):
    sizes = (300, 300), (299, 900), (900, 299), (None, None)
    assert apply(geometry.passes_size_gate, ["int"] * 2, *sizes) == [
        True,
        False,
        False,
        False,
    ]
    fitted = apply(
        geometry.fit_dimensions, ["int"] * 2, (800, 600), (2000, 1000), (1062, 400)
    )
    assert fitted == [[800, 600], [1000, 500], [999, 376]]


def test_intersection_over_union(apply):
    def compute_iou(first, second):
        return geometry.intersection_over_union(
            geometry.Box.of(first), geometry.Box.of(second)
        )

    square = [0.0, 0.0, 2.0, 2.0]
    small_box = [0.1, 0.7, 0.2, 0.1]
    pairs = (
        (square, [1.0, 1.0, 2.0, 2.0]),
        (square, [2.0, 0.0, 1.0, 1.0]),
        (square, [5.0] * 4),
        (small_box, small_box),
    )
    assert apply(compute_iou, ["array<double>"] * 2, *pairs) == [1 / 7, 0, 0, 1]
