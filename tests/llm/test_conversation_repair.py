"""All chat turns here are made up for the tests."""

import random
from collections import defaultdict
from hashlib import sha256
from itertools import pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, concat, lit, shiftright, when

from pagequarry.llm import conversation_repair, queries
from pagequarry.llm.conversation_repair import repair_conversations
from pagequarry.llm.edit_lattice import (
    Costs,
    Turn,
    join_routes,
    merge_routes,
    routes_through,
)
from tests.llm.chats import (
    find_min_cost_repair,
    detect_turn_defects,
    brute_force_repairs,
)
from tests.llm.corpora import with_colliding_columns
from tests.support.checks import collect_rows

SCHEMA = "conv_id long, turn long, role string, text string"
ROLES = ["user", "user", "assistant", "assistant", "system", "tool", "", None]
TURNS = st.tuples(
    st.sampled_from(ROLES),
    st.sampled_from(["", "a.", "b!", "c? ", "d.", "e.", "f.", "g", "h"]),
)


def expand_route(route, runs):
    scripts = (
        routes[ord(letter) - ord("a")].script
        for routes, letter in zip(runs, route.script)
    )
    return route._replace(script="".join(scripts) + route.script[len(runs) :])


def run_repair_search(rows, cuts=(), group_runs=25, knows_ends=(True, True)):
    turns = tuple(
        Turn((role or "")[:1], fault)
        for (role, _), fault in zip(rows, detect_turn_defects(rows))
    )
    bounds = pairwise(sorted({0, len(rows), *(cut for cut in cuts if cut < len(rows))}))
    opens, closes = knows_ends
    runs = [
        routes_through(turns[a:b], Costs(), opens and a == 0, closes and b == len(rows))
        for a, b in bounds
    ]
    while len(runs) > group_runs:
        groups = [
            runs[start : start + group_runs]
            for start in range(0, len(runs), group_runs)
        ]
        runs = [
            [expand_route(route, group) for route in merge_routes(group)]
            for group in groups
        ]
    *_, cost, script = expand_route(join_routes(runs, Costs()), runs)
    return cost, script.translate(str.maketrans("JS", "IR"))


def run_repair(spark, rows):
    report, turns = repair_conversations(
        with_colliding_columns(spark.createDataFrame(rows, SCHEMA))
    )
    said = defaultdict(tuple)
    for conv_id, role, text in collect_rows(
        turns.orderBy("place").select("conv_id", "role", "text")
    ):
        said[conv_id] += ((role, text),)
    return {
        conv_id: (*figures, said[conv_id]) for conv_id, *figures in collect_rows(report)
    }


@given(st.lists(TURNS, max_size=4))
@settings(deadline=None, max_examples=60)
def test_the_search_finds_the_least_of_all_possible_repairs(rows):
    assert run_repair_search(rows) == find_min_cost_repair(rows, exhaustive=True)[:2]


@given(
    st.lists(TURNS, max_size=25),
    st.sets(st.integers(1, 24)),
    st.integers(2, 6),
    st.tuples(*[st.booleans()] * 2),
)
@settings(deadline=None, max_examples=600)
def test_the_repair_does_not_depend_on_where_a_conversation_is_cut(
    rows, cuts, group_runs, knows_ends
):
    assert (
        run_repair_search(rows, cuts)
        == run_repair_search(rows)
        == find_min_cost_repair(rows)[:2]
    )
    assert run_repair_search(rows, cuts, group_runs, knows_ends) == run_repair_search(
        rows
    )


@pytest.mark.parametrize("segment_rows, group_runs", [(2, 8), (4, 512), (512, 512)])
def test_nulls_ties_and_repeats_match_brute_force(
    spark, monkeypatch, segment_rows, group_runs
):
    def bounded(search):
        def checked(runs, *costs):
            assert len(runs) <= group_runs
            return search(runs, *costs)

        return checked

    monkeypatch.setattr(conversation_repair, "SEGMENT_ROWS", segment_rows)
    monkeypatch.setattr(conversation_repair, "GROUP_RUNS", group_runs)
    for search in (join_routes, merge_routes):
        monkeypatch.setattr(conversation_repair, search.__name__, bounded(search))
    chance = random.Random(0)

    def row():
        text = chance.choice(
            [
                None,
                " \n",
                "Same.",
                *(f"{chance.random()}{end}" for end in (".", "!\t", "?", "\xa0")),
            ]
        )
        turn = chance.choice([None, *range(-2, 40)])
        return (
            chance.choice([None, *[7] * 40, *range(80)]),
            turn,
            chance.choice(ROLES),
            text,
        )

    rows = [row() for _ in range(700)] + [
        (100, None, None, None),
        (101, 0, "user", "long " * 400_000 + "end."),
    ]
    assert run_repair(spark, rows + rows[:50]) == brute_force_repairs(rows + rows[:50])


def test_a_huge_conversation_is_searched_in_many_tasks(spark):
    number = col("id")
    role = when((number % 2 == 0) | (number == 5001), "user").otherwise("assistant")
    rows = spark.range(12_000).select(lit(1), number, role, concat(number, lit(".")))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        report, turns = repair_conversations(
            rows.toDF("conv_id", "turn", "role", "text")
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert collect_rows(report) == [
        (1, 0, 0, 0, 0, 2, 3, "K" * 5001 + "R" + "K" * 6998)
    ]
    assert (
        max(
            size
            for _, size in collect_rows(
                turns.groupBy(shiftright("place.position", 33)).count()
            )
        )
        < 3000
    )


def test_costs_decide_between_a_new_role_and_inserts(spark):
    said = [("a", 0, "user", "Hi."), ("a", 1, "user", "Hello.")]
    rows = spark.createDataFrame(said, SCHEMA.replace("conv_id long", "conv_id string"))
    assert collect_rows(
        repair_conversations(rows, Costs(rerole=9)).report.select("cost", "audit")
    ) == [(6, "KIKI")]
    [(*_, audit, digest)] = collect_rows(queries.conversation_repairs(rows))
    assert (audit, digest) == ("KR", sha256(b"user:Hi.\nassistant:Hello.").hexdigest())


def test_an_empty_table(spark):
    assert run_repair(spark, []) == {} and not collect_rows(
        queries.conversation_repairs(spark.createDataFrame([], SCHEMA))
    )
