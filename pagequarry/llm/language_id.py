"""Language identification by cross-parsing (Ziv and Merhav, 1993).

A text is split into the longest phrases that occur in a language's reference text. Encoding one phrase takes about
log2(reference length) bits, so phrase count * log2(reference length) / text length estimates the cross entropy without
favouring languages with longer references. The prediction is the language that needs the fewest bits.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    lit,
    pmod,
    sort_array,
    xxhash64,
)

from pagequarry.errors import InputError
from pagequarry.llm.batches import to_byte_buffers
from pagequarry.llm.documents import map_batches, map_texts
from pagequarry.llm.suffix_automaton import SuffixAutomaton
from pagequarry.operators.balance import top_k_per_group
from pagequarry.sources import filesystem
from pagequarry.sources.scratch import create_scratch_folder

UNDETERMINED = "und"
# Number of full documents sampled for each language's reference text.
SAMPLE_ROWS = 128

# Up to this rank, Spark applies the per-language limit within each task before the shuffle.
_PRETRUNCATE_ROWS = 1000
_AUTOMATON_DTYPES = {"classes": np.uint8, "masks": np.uint32, "targets": np.uint32}
# ASCII digits, punctuation and whitespace carry little language signal, so they are all mapped to a space.
_BYTE_NORMALIZATION_TABLE = np.array(
    [byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)],
    np.uint8,
)


class LanguageModel:
    """Language classifier with one suffix automaton per (lang, text) reference row.

    The automata are built in Spark tasks and distributed to the executors as files. Prediction loads one at a time, so
    memory use does not grow with the number of languages.
    """

    def __init__(self, references: DataFrame):
        spark = references.sparkSession
        model_dir = create_scratch_folder(spark, "language-model")
        schema = "lang string, n_bytes long, " + ", ".join(
            f"{name} binary" for name in _AUTOMATON_DTYPES
        )
        automata = map_batches(
            references.select(col("lang").cast("string"), "text"),
            _build_automata,
            schema,
        )
        automata.write.option("maxRecordsPerFile", 1).parquet(
            model_dir, "append", compression="zstd"
        )
        self.references = (
            spark.read.schema(schema).parquet(model_dir).select("lang", "n_bytes")
        )
        self.files = []
        for path in filesystem.find(spark, model_dir, "part-*"):
            spark.sparkContext.addFile(path)
            self.files.append(path.rpartition("/")[2])

    def identify(self) -> Column:
        """Return a struct of the predicted `lang`, its probability `score` and `bits_per_byte` for each full `text`.

        Texts that are null or contain no letters get 'und' with a score of 0, as do all texts if the model is empty.
        Ties go to the language that sorts first. The prediction depends only on the text, so duplicate rows get the
        same result. The score is relative to the known languages; a high `bits_per_byte` indicates an unknown one.
        """
        return map_texts(
            partial(_predict_languages, self.files),
            "lang string, score double, bits_per_byte double",
        )


def train_language_model(
    documents: DataFrame, sample_rows: int = SAMPLE_ROWS
) -> LanguageModel:
    """Train a model on the full texts of up to `sample_rows` documents per `lang`, sampled by hash.

    Duplicate texts count once. Rows with a null language or no letters are skipped, and empty input produces a model
    with no languages. Only the doc_id, lang and text columns are used.
    """
    if sample_rows < 1:
        raise InputError("a reference must have at least one text")
    labelled_df = documents.select(
        "lang", "text", xxhash64("doc_id", "text").alias("draw")
    )
    labelled_df = labelled_df.filter(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    )
    if sample_rows > _PRETRUNCATE_ROWS:
        salted_df = labelled_df.withColumn("salt", pmod("draw", lit(_PRETRUNCATE_ROWS)))
        labelled_df = top_k_per_group(
            salted_df, ["lang", "salt"], ["draw"], sample_rows
        )
    samples_by_lang = top_k_per_group(
        labelled_df, ["lang"], ["draw"], sample_rows
    ).groupBy("lang")
    references = samples_by_lang.agg(
        array_join(sort_array(collect_set("text")), " ").alias("text")
    )
    return LanguageModel(
        references.repartition(documents.sparkSession.sparkContext.defaultParallelism)
    )


def _build_automata(references: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for i, lang in enumerate(references["lang"].to_pylist()):
        reference = normalize_texts(references["text"][i : i + 1])[0].tobytes()
        fields = zip(_AUTOMATON_DTYPES.items(), SuffixAutomaton.of(reference))
        arrays = {
            name: [values.astype(dtype).tobytes()] for (name, dtype), values in fields
        }
        yield pa.record_batch({"lang": [lang], "n_bytes": [len(reference)], **arrays})


def _read_automata(files: Iterable[str]) -> Iterator[tuple[str, int, SuffixAutomaton]]:
    for filename in files:
        for row in (
            pq.ParquetFile(SparkFiles.get(filename)).read(use_threads=False).to_pylist()
        ):
            arrays = (
                np.frombuffer(row[name], dtype)
                for name, dtype in _AUTOMATON_DTYPES.items()
            )
            yield row["lang"], row["n_bytes"], SuffixAutomaton.from_masks(*arrays)


def _predict_languages(files: Iterable[str], texts: pa.Array) -> pa.Array:
    data, offsets = normalize_texts(texts)
    valid_idx = np.flatnonzero(
        pc.match_substring_regex(texts, r"\p{L}").to_numpy(zero_copy_only=False)
    )
    best_langs = np.full(len(texts), UNDETERMINED, object)
    min_bits = np.full(len(texts), np.inf)
    lengths = np.diff(offsets)
    log_evidence = np.full(len(valid_idx), -np.inf)
    scores = np.zeros(len(texts))
    for lang, n_bytes, automaton in _read_automata(files):
        bits = automaton.count_phrases(
            data, offsets[valid_idx], lengths[valid_idx]
        ) * np.log2(n_bytes + 256)
        is_better = (bits < min_bits[valid_idx]) | (
            (bits == min_bits[valid_idx]) & (best_langs[valid_idx] > lang)
        )
        best_langs[valid_idx[is_better]], min_bits[valid_idx[is_better]] = (
            lang,
            bits[is_better],
        )
        log_evidence = np.logaddexp2(log_evidence, -bits)
        scores[valid_idx] = np.exp2(-min_bits[valid_idx] - log_evidence).round(9)
    bits_per_byte = pa.array(min_bits / np.maximum(lengths, 1), mask=np.isinf(min_bits))
    fields = [pa.array(best_langs, pa.string()), pa.array(scores), bits_per_byte]
    return pa.StructArray.from_arrays(fields, ["lang", "score", "bits_per_byte"])


def normalize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of the lowercased texts, with exactly one space after each word."""
    data, offsets = to_byte_buffers(
        pc.binary_join_element_wise(pc.utf8_lower(texts), "", " ")
    )
    data = _BYTE_NORMALIZATION_TABLE[data]
    is_space = data == ord(" ")
    is_extra_space = is_space & np.roll(is_space, 1)
    return data[~is_extra_space], offsets - np.searchsorted(
        np.flatnonzero(is_extra_space), offsets
    )
