"""Small synthetic corpora for the tests."""

import math
import random

import pyarrow as pa
from pyspark.sql.functions import create_map, lit

# Names that the operators use for intermediate or output columns.
COLLIDING_COLUMN_NAMES = (
    "document variant own first node start end edges content excerpts cut count copy draw least lot rate size weight "
    "bucket score key hash position n_removed removed_spans token_ids toxicity language"
).split()


def make_documents_df(spark, rows, *extra_columns):
    """Create a DataFrame with doc_id, text and any extra string columns."""
    schema = pa.schema(
        [
            ("doc_id", pa.int64()),
            *((name, pa.string()) for name in ("text", *extra_columns)),
        ]
    )
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def with_colliding_columns(df):
    extra_columns = {name: lit("extra") for name in COLLIDING_COLUMN_NAMES}
    return df.withColumns(extra_columns | {"a.b": create_map(lit("x"), lit(1))})


def generate_words(rng, n_words, vocab_size=5000):
    return [f"w{rng.randrange(vocab_size)}" for _ in range(n_words)]


def generate_overlapping_documents(seed, n_documents, vocab_size):
    """Generate documents from random words and slices of earlier documents. IDs are independent of creation order."""
    rng = random.Random(seed)
    texts = [generate_words(rng, 400, vocab_size)]
    for _ in range(n_documents - 1):
        words = []
        for _ in range(rng.randrange(1, 5)):
            source = rng.choice(texts)
            start = rng.randrange(len(source))
            words += source[start : start + rng.choice([24, 49, 50, 51, 75, 300])]
            words += generate_words(rng, rng.randrange(40), vocab_size)
        texts.append(words)
    ids = rng.sample(range(-5, 10 * n_documents), n_documents)
    return list(zip(ids, map(" ".join, texts)))


def make_edge_case_rows():
    """Return rows with nulls, blanks, unusual whitespace, periodic and very long texts, and duplicate rows and IDs."""
    rng = random.Random(1)
    shared = generate_words(rng, 120)
    other = generate_words(rng, 90)
    long = generate_words(rng, 40_000)
    return [
        (None, " ".join(shared)),
        (None, " ".join(generate_words(rng, 60))),
        (None, None),
        (2001, None),
        (2002, ""),
        (2003, " \t\n\x0b\x0c\r"),
        (2004, "One"),
        (2005, "Two  WORDS"),
        (2006, " ".join(shared)),
        (2007, "\n " + " \t\r\n".join(shared) + "\x0c"),
        (2008, " ".join(shared)),
        (2009, " ".join(other)),
        (2009, " ".join(other)),
        (2009, " ".join(["moved", *shared[7:], *other[:60]])),
        (
            2010,
            " ".join(
                [*other[30:], "ÉCOLE", "😀", *shared[:49], "\x00", *shared[60:110]]
            ),
        ),
        (2011, "spam " * 700),
        (2012, "ham " + "spam " * 900 + "eggs " + "spam " * 49),
        (2013, " ".join(long)),
        (2014, " ".join([*long[5:30_000], "änderung", *long[30_001:]])),
        (2015, "é" * 150),
        (2016, "ê" + "é" * 70 + "è"),
    ]


def make_vectors_df(spark, rows):
    """Create a DataFrame with vec_id and embedding columns."""
    column_types = {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
    arrays = [
        pa.array([row[i] for row in rows], dtype)
        for i, dtype in enumerate(column_types.values())
    ]
    return spark.createDataFrame(pa.table(arrays, list(column_types)))


def make_invalid_vectors(dimensions):
    """Return two rows of each kind of vector that cannot be normalized: null, empty, zero or with an invalid value."""
    invalid_vectors = [
        [value] + [1.0] * (dimensions - 1)
        for value in (None, math.nan, math.inf, -math.inf)
    ]
    return list(
        enumerate([None, [], [0.0] * dimensions, *invalid_vectors] * 2, start=100_000)
    )
