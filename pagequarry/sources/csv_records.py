"""Parallel reader for CSV files whose fields may contain line breaks.

Spark's CSV source reads a multiline file in a single task, because a task that starts mid-file cannot tell whether it
is inside quotes. There are only two possible quote states, so this module reads the files as plain text splits and
evaluates each line for both. Composing these state transitions over the lines of a split, and then over the splits of
a file, determines the record boundaries and record numbers.

Parsing follows RFC 4180, with the leniency of pandas and Python's csv module: only a quote at the start of a field
opens a quoted section. Any other quote outside such a section, as in `5" disk`, is a literal character.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    first,
    get,
    lag,
    last,
    length,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    regexp_extract,
    regexp_extract_all,
    replace,
    sort_array,
    struct,
    transform,
    url_decode,
    when,
)

from pagequarry.sources.filesystem import escape_glob
from pagequarry.sources.scratch import materialize

# All quantifiers are possessive to avoid backtracking and stack overflows on long fields.
_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
_DELIMITED_FIELD_PATTERN = rf'((?:"{_QUOTED_TEXT_PATTERN}")?+[^,]*+),'
_QUOTED_FIELD_PATTERN = rf'(?s)\A"({_QUOTED_TEXT_PATTERN})"?+(.*+)'
_UNCLOSED_QUOTE_PATTERN = (
    rf'\A(?:(?:"{_QUOTED_TEXT_PATTERN}"|(?!"))[^,]*+,)*+"{_QUOTED_TEXT_PATTERN}\z'
)
_MULTILINE_FIELD_PATTERN = rf'(?:"{_QUOTED_TEXT_PATTERN}")?+(?:[^,\r\n]++|\r(?!\n))*+'
# Matches one record in the full text of a file, up to the first line ending outside quotes.
RECORD_PATTERN = rf"(?=[^\r\n]|\r(?!\n))(?:\A\x{{FEFF}})?+{_MULTILINE_FIELD_PATTERN}(?:,{_MULTILINE_FIELD_PATTERN})*+"

_SPLIT_KEYS = ("file", "start")
_OUTSIDE, _INSIDE = _STATES = range(2)


def read_records(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read CSV files with headers, or folders of them, into `file`, `header`, `record` (1-based) and `fields` columns.

    Lines end in LF or CRLF, blank lines between records are skipped, and empty fields are null. If a file ends inside
    quotes, its unterminated record is parsed line by line to bound the record size. Earlier records are unaffected.
    """
    text_df = spark.read.text([escape_glob(str(path)) for path in paths], lineSep="\n")
    file_path = url_decode(replace("_metadata.file_path", lit("+"), lit("%2B")))
    line = col("value")
    lines_df = text_df.select(
        file_path.alias("file"),
        col("_metadata.file_block_start").alias("start"),
        monotonically_increasing_id().alias("line"),
        _quote_state_transitions(line).alias("ends"),
        (~line.isin("", "\r")).alias("is_filled"),
        line,
    )
    numbered_df = _assign_record_numbers(materialize(lines_df, "csv-lines")).where(
        col("record") > 0
    )
    is_single_line = col("opens") & col("closes")
    sorted_lines = sort_array(collect_list(struct("start", "line", line)))
    multiline_df = (
        numbered_df.where(~is_single_line)
        .groupBy("file", "header", "record")
        .agg(array_join(sorted_lines.value, "\n"))
    )
    records_df = (
        numbered_df.where(is_single_line & col("is_filled"))
        .select("file", "header", "record", line)
        .union(multiline_df)
    )
    return records_df.select(
        "file",
        "header",
        "record",
        split_fields(_strip_trailing_cr(line)).alias("fields"),
    )


def field_named(name: str) -> Column:
    """Look up a record's field by header name. The result is null if the file has no such column."""
    return get("fields", array_position("header", name).cast("int") - 1)


def split_fields(record: Column) -> Column:
    """Split a record into an array of unquoted fields. Empty fields become null."""
    quote, escaped_quote = lit('"'), lit('""')

    def unquote(field: Column) -> Column:
        inner = field.substr(lit(2), length(field) - 2)
        is_well_formed = field.endswith(quote) & ~replace(
            inner, escaped_quote
        ).contains(quote)
        quoted_text, suffix = (
            regexp_extract(field, _QUOTED_FIELD_PATTERN, group) for group in (1, 2)
        )
        return (
            when(field.isin("", '"', '""'), None)
            .when(~field.startswith(quote), field)
            .when(is_well_formed, replace(inner, escaped_quote, quote))
            .otherwise(concat(replace(quoted_text, escaped_quote, quote), suffix))
        )

    return transform(
        regexp_extract_all(concat(record, lit(",")), lit(_DELIMITED_FIELD_PATTERN), 1),
        unquote,
    )


def _quote_state_transitions(line: Column) -> Column:
    """Return the quote state at the end of a line, as an array indexed by the state at its start."""
    has_quote = line.contains('"')
    from_outside = has_quote & line.rlike(_UNCLOSED_QUOTE_PATTERN)
    from_inside = ~has_quote | concat(lit('"'), line).rlike(_UNCLOSED_QUOTE_PATTERN)
    return array(from_outside, from_inside).cast("array<int>")


def _compose_transitions(df: DataFrame, running_window: WindowSpec) -> DataFrame:
    """Compose transitions so that `ends` is indexed by the state at the start of the window instead of the row.

    A transition preserves, swaps or resets the state, so only the last reset and the number of swaps since then matter.
    """
    from_outside = col("ends")[_OUTSIDE]
    from_inside = col("ends")[_INSIDE]
    swaps = col("swaps")
    last_reset = last(
        when(from_outside == from_inside, from_outside - swaps), ignorenulls=True
    )
    df = df.withColumn(
        "swaps", count_if(from_outside > from_inside).over(running_window)
    )
    end_states = array(
        *((coalesce("reset", lit(state)) + swaps) % 2 for state in _STATES)
    ).cast("array<int>")
    return (
        df.withColumn("reset", last_reset.over(running_window))
        .withColumn("ends", end_states)
        .drop("swaps", "reset")
    )


def _assign_record_numbers(lines_df: DataFrame) -> DataFrame:
    """Add each line's `record` number (0 for the header), `opens` and `closes` boundary flags, and file `header`."""
    split_window = Window.partitionBy(*_SPLIT_KEYS).orderBy("line")
    running_window = split_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    lines_df = _compose_transitions(lines_df, running_window).withColumn(
        "n_filled", count_if("is_filled").over(running_window)
    )
    joined_df = lines_df.join(
        _resolve_split_states(lines_df).hint("merge"), list(_SPLIT_KEYS)
    )
    end_state = get("ends", "inherited")
    is_unterminated = coalesce(col("line") > col("loose_after"), lit(False))
    opens_record = is_unterminated | (
        coalesce(lag(end_state).over(split_window), "inherited") == _OUTSIDE
    )
    closes_record = is_unterminated | (end_state == _OUTSIDE)
    is_record_end = closes_record & col("is_filled")
    record_number = (
        col("n_earlier")
        + count_if(is_record_end).over(running_window)
        - is_record_end.cast("int")
    )
    return joined_df.withColumns(
        {"opens": opens_record, "closes": closes_record, "record": record_number}
    )


def _resolve_split_states(lines_df: DataFrame) -> DataFrame:
    """Compute each split's initial quote state (`inherited`), record offset (`n_earlier`) and file `header`.

    `loose_after` is the line after which no more records terminate in the file.
    """
    is_non_blank = col("is_filled")
    line_id = col("line")
    non_blank_count = col("n_filled")

    def aggregate_for_state(state: int) -> Column:
        closes_record = col("ends")[state] == _OUTSIDE
        return struct(
            count_if(closes_record & is_non_blank).alias("n_closed"),
            F.max(when(closes_record, line_id)).alias("last_closed"),
            (
                F.max(non_blank_count)
                - F.max(when(closes_record, non_blank_count).otherwise(0))
            ).alias("n_loose"),
        )

    splits_df = lines_df.groupBy(*_SPLIT_KEYS).agg(
        max_by("ends", line_id).alias("ends"),
        array(*map(aggregate_for_state, _STATES)).alias("cases"),
        min_by("value", when(is_non_blank, line_id)).alias("first_line"),
    )
    file_window = Window.partitionBy("file").orderBy("start")
    split_stats = get("cases", "inherited")
    splits_df = _compose_transitions(splits_df, file_window).withColumn(
        "inherited", lag(col("ends")[_OUTSIDE], 1, _OUTSIDE).over(file_window)
    )
    tail_start = F.max(
        when(split_stats.last_closed.isNotNull(), col("start")).otherwise(0)
    )
    splits_df = splits_df.withColumn(
        "is_tail", col("start") >= tail_start.over(Window.partitionBy("file"))
    )
    record_count = split_stats.n_closed + when(
        col("is_tail"), split_stats.n_loose
    ).otherwise(0)
    return splits_df.select(
        *_SPLIT_KEYS,
        "inherited",
        (F.sum(record_count).over(file_window) - record_count).alias("n_earlier"),
        when(col("is_tail"), coalesce(split_stats.last_closed, lit(-1))).alias(
            "loose_after"
        ),
        split_fields(
            _strip_trailing_cr(first("first_line", ignorenulls=True).over(file_window))
        ).alias("header"),
    )


def _strip_trailing_cr(record: Column) -> Column:
    return when(
        record.endswith("\r"), record.substr(lit(1), length(record) - 1)
    ).otherwise(record)
