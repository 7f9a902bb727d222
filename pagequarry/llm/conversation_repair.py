"""Repair conversations to an optional system turn, then alternating user and assistant turns, ending on the assistant.

Rows are globally sorted and split into bounded segments, regardless of conversation boundaries. A run is the part of
a conversation within one segment. For each run, the minimum-cost edits (routes) between its possible entry and exit
states are computed; see `edit_lattice`. Route costs are merged hierarchically in bounded groups, and the selected
routes are propagated back down, so no task holds an entire long conversation while it is searched or edited.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_zip,
    arrow_udf,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    get,
    inline,
    left,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    right,
    rtrim,
    sequence,
    sha2,
    size,
    sort_array,
    spark_partition_id,
    split,
    struct,
    substr,
    transform,
    translate,
    unhex,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from pagequarry.errors import InputError
from pagequarry.llm import edit_lattice as edits
from pagequarry.llm.documents import map_groups
from pagequarry.llm.edit_lattice import (
    Costs,
    Turn,
    join_routes,
    merge_routes,
    routes_through,
)
from pagequarry.sources.scratch import materialize, sparing_disk

# Maximum number of rows, or of runs, in a single search.
SEGMENT_ROWS = 512
GROUP_RUNS = 512
FAULT_TYPES = ("blank", "duplicate", "truncated")
# Allowed pairs of consecutive roles, written as initials.
VALID_ROLE_TRANSITIONS = ("su", "ua", "au")

_SORT_COLUMNS = ("conv_id", "turn", "role", "text")
_ROUTES_SCHEMA = "array<struct<entry: int, exit: int, cost: long, script: string>>"
_RUN_SCHEMA = (
    "start long, n_rows int, first_initial string, last_initial string, first_turn long, last_turn long, n_turns int, "
    f"blank int, duplicate int, truncated int, illegal int, routes {_ROUTES_SCHEMA}"
)


class RepairResult(NamedTuple):
    """A `report` with one row per conversation, and the repaired `turns`."""

    report: (
        DataFrame  # conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit
    )
    turns: DataFrame  # conv_id, place (sort key within the conversation), turn, role, text, edit


def repair_conversations(
    conversations: DataFrame, costs: Costs = Costs()
) -> RepairResult:
    """Detect the faults in each conversation and apply its minimum-cost repair. Expects conv_id, turn, role and text.

    Rows are ordered by turn (nulls first), role and text. Each row gets the first fault that applies: `blank` if its
    text is null or only ASCII whitespace, `duplicate` if an earlier row has the same role and text, or `truncated` if
    its full text does not end in . ! or ?. Roles are compared by initial. `illegal` counts adjacent pairs that are not
    in VALID_ROLE_TRANSITIONS, including any pair with a null role. `gaps` counts skipped turn numbers.

    Blank and duplicate rows are deleted (D). Other rows are kept (K), deleted or assigned a new role (R), and empty
    turns with no turn number may be inserted (I). `audit` is the sequence of edit codes, with cost ties broken
    lexicographically. Because it is a single value, the report collects one character per row of a conversation; the
    repaired turns need no such aggregation.

    Rows with a null conv_id form one conversation. Other columns are ignored, and empty input gives empty results.
    """
    if min(costs.rerole, costs.delete, costs.insert) < 1 or costs.truncated < 0:
        raise InputError(
            "edits must cost at least 1, and the surcharge for truncation must not be negative"
        )
    with sparing_disk(conversations.sparkSession):
        rows = materialize(
            _assign_positions(conversations), "ordered-turns", lasting=True
        )
        runs = materialize(_build_runs(rows, costs), "turn-runs")
        plans = materialize(
            _choose_routes(runs, costs, SEGMENT_ROWS * GROUP_RUNS),
            "repair-plans",
            lasting=True,
        )
    return RepairResult(_build_report(plans), _apply_edit_scripts(rows, plans))


def _assign_positions(conversations: DataFrame) -> DataFrame:
    """Sort rows and add an increasing `position` (contiguous per partition), a text `digest` and a text `fault`."""
    rows = conversations.select("conv_id", col("turn").cast("long"), "role", "text")
    # Salt with the source partition id so that even large groups of identical rows are split across partitions.
    partitioned = rows.withColumn("task", spark_partition_id()).repartitionByRange(
        *_SORT_COLUMNS, "task"
    )
    last_char = right(rtrim(coalesce("text", lit("")), lit(" \t\n\x0b\x0c\r")), lit(1))
    return partitioned.sortWithinPartitions(*_SORT_COLUMNS).select(
        *_SORT_COLUMNS,
        monotonically_increasing_id().alias("position"),
        unhex(sha2("text", 256)).alias("digest"),
        when(last_char == "", "blank")
        .when(~last_char.isin(*".!?"), "truncated")
        .alias("fault"),
    )


def _build_runs(rows: DataFrame, costs: Costs) -> DataFrame:
    """Flag duplicates and return one summary row per segment and conversation."""
    first_seen = (
        rows.groupBy("conv_id", "role", "digest")
        .agg(F.min("position").alias("first"))
        .select("first")
    )
    is_duplicate = col("first").isNull() & ~col("fault").eqNullSafe("blank")
    flagged = rows.join(
        first_seen.hint("merge"), col("position") == col("first"), "left"
    ).select(
        call_function("div", col("position"), lit(SEGMENT_ROWS)).alias("segment"),
        "conv_id",
        "position",
        "turn",
        coalesce(left("role", lit(1)), lit("")).alias("initial"),
        when(is_duplicate, "duplicate").otherwise(col("fault")).alias("fault"),
    )
    schema = f"conv_id {rows.schema['conv_id'].dataType.simpleString()}, {_RUN_SCHEMA}"
    summarize = partial(
        _summarize_runs, costs=costs, schema=to_arrow_schema(StructType.fromDDL(schema))
    )
    return map_groups(flagged, "segment", summarize, schema)


def _summarize_runs(
    batch: pa.RecordBatch, costs: Costs, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    summaries = []
    for _, segment in groupby(
        zip(*batch.sort_by("position").to_pydict().values()), itemgetter(0)
    ):
        runs = [list(zip(*run)) for _, run in groupby(segment, itemgetter(1))]
        for index, (_, conv_ids, positions, turns, initials, faults) in enumerate(runs):
            # Only the first and last runs of a segment can continue in another segment.
            routes = routes_through(
                tuple(map(Turn, initials, faults)),
                costs,
                index > 0,
                index < len(runs) - 1,
            )
            n_illegal = sum(
                prev + curr not in VALID_ROLE_TRANSITIONS
                for prev, curr in pairwise(initials)
            )
            turn_numbers = set(turns) - {None}
            boundaries = (
                initials[0],
                initials[-1],
                min(turn_numbers, default=None),
                turns[-1],
            )
            counts = len(turn_numbers), *map(faults.count, FAULT_TYPES), n_illegal
            summaries.append(
                (
                    conv_ids[0],
                    positions[0],
                    len(positions),
                    *boundaries,
                    *counts,
                    routes,
                )
            )
    yield pa.RecordBatch.from_struct_array(pa.array(summaries, pa.struct(schema)))


def _choose_routes(runs: DataFrame, costs: Costs, span: int) -> DataFrame:
    """Replace each run's candidate routes with the `cost` and `script` of the one in the minimum-cost repair.

    If a conversation has too many runs for one search, runs in each window of `span` positions are merged recursively.
    """
    unresolved = runs.where(size("routes") > 1)
    is_last_level = (
        unresolved.groupBy("conv_id").count().where(col("count") > GROUP_RUNS).isEmpty()
    )
    routes_type = to_arrow_type(DataType.fromDDL(_ROUTES_SCHEMA))

    @arrow_udf(_ROUTES_SCHEMA)
    def search(groups: pa.Array) -> pa.Array:
        run_lists = (
            [[tuple(route.values()) for route in run] for run in group.as_py()]
            for group in groups
        )
        merged = [
            [join_routes(run_list, costs)] if is_last_level else merge_routes(run_list)
            for run_list in run_lists
        ]
        return pa.array(merged, routes_type)

    group = lit(0) if is_last_level else call_function("div", col("start"), lit(span))
    run_costs = struct(
        "start",
        transform("routes", lambda route: route.dropFields("script")).alias("routes"),
    )
    groups = unresolved.withColumn("group", group).groupBy("conv_id", "group")
    groups = groups.agg(
        F.min("start").alias("start"), sort_array(collect_list(run_costs)).alias("runs")
    )
    groups = groups.withColumns(
        {"starts": col("runs.start"), "routes": search("runs.routes")}
    ).drop("group", "runs")
    if is_last_level:
        resolved = groups.withColumn("script", col("routes")[0].script)
    else:
        resolved = _choose_routes(
            materialize(groups, "merged-runs"), costs, span * GROUP_RUNS
        )

    # Each `pick` is a lowercase letter indexing a route, followed by any closing inserts for a conversation's last run.
    selections = regexp_extract_all("script", lit("[a-z][A-Z]*"), 0)
    selections = resolved.select(
        inline(arrays_zip("starts", selections)).alias("start", "pick")
    )
    joined = runs.join(selections.hint("merge"), "start", "left").fillna({"pick": "a"})
    route = get("routes", F.ascii("pick") - ord("a"))
    inserts = substr("pick", lit(2))
    plan = {
        "cost": route.cost + costs.insert * length(inserts),
        "script": concat(route.script, inserts),
    }
    return joined.withColumns(plan).drop("routes", "pick")


def _build_report(plans: DataFrame) -> DataFrame:
    """Aggregate the fault counts, repair cost and audit string for each conversation."""

    def count_boundaries(predicate) -> Column:
        return size(
            F.filter(
                "runs",
                lambda run, index: (index > 0) & predicate(get("runs", index - 1), run),
            )
        )

    run = struct(
        "start", "first_initial", "last_initial", "first_turn", "last_turn", "script"
    )
    aggregated = plans.groupBy("conv_id").agg(
        sort_array(collect_list(run)).alias("runs"),
        (
            F.max("last_turn").cast("decimal(20)")
            - F.min("first_turn")
            + 1
            - F.sum("n_turns")
        ).alias("gaps"),
        *(F.sum(name).alias(name) for name in (*FAULT_TYPES, "illegal", "cost")),
    )
    n_shared_turns = count_boundaries(
        lambda prev, curr: prev.last_turn == curr.first_turn
    )
    n_illegal = count_boundaries(
        lambda prev, curr: ~concat(prev.last_initial, curr.first_initial).isin(
            *VALID_ROLE_TRANSITIONS
        )
    )
    return aggregated.select(
        "conv_id",
        coalesce(col("gaps") + n_shared_turns, lit(0)).try_cast("long").alias("gaps"),
        *FAULT_TYPES,
        (col("illegal") + n_illegal).alias("illegal"),
        "cost",
        _to_audit_script(array_join("runs.script", "")).alias("audit"),
    )


def _apply_edit_scripts(rows: DataFrame, plans: DataFrame) -> DataFrame:
    """Apply the edit scripts. Each row gets its edit and any preceding inserts; trailing inserts go to the last row."""
    insert_codes = edits.INSERT_USER + edits.INSERT_ASSISTANT
    step = col("step")
    steps = regexp_extract_all(
        "script", lit(f"[{insert_codes}]*[^{insert_codes}](?:[{insert_codes}]+$)?"), 0
    )
    positions = sequence("start", col("start") + col("n_rows") - 1)
    row_edits = plans.select(
        inline(arrays_zip(positions.alias("position"), steps.alias("steps")))
    )
    joined = rows.join(row_edits.where(col("steps") != edits.KEEP), "position", "left")
    exploded = joined.select(
        "*",
        posexplode(split(coalesce("steps", lit(edits.KEEP)), "")).alias("n", "step"),
    )
    is_kept = step == edits.KEEP
    is_user = step.isin(edits.INSERT_USER, edits.MAKE_USER)
    return exploded.where(step != edits.DELETE).select(
        "conv_id",
        struct("position", "n").alias("place"),
        when(~step.isin(*insert_codes), col("turn")).alias("turn"),
        when(is_kept, col("role"))
        .when(is_user, "user")
        .otherwise("assistant")
        .alias("role"),
        when(step.isin(*insert_codes), "").otherwise(col("text")).alias("text"),
        _to_audit_script(step).alias("edit"),
    )


def _to_audit_script(script: Column) -> Column:
    return translate(
        script,
        edits.INSERT_ASSISTANT + edits.MAKE_ASSISTANT,
        edits.INSERT_USER + edits.MAKE_USER,
    )
