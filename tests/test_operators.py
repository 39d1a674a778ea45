"""Test the generic operators against brute-force implementations on small inputs with a hot key."""

from collections import Counter
from itertools import combinations, product
from random import Random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from fleetpulse.operators.components import connected_components
from fleetpulse.operators.intervals import merge_intervals
from fleetpulse.operators.joins import salted_left_join
from fleetpulse.operators.linear_systems import ConvergenceError, solve_linear_system
from fleetpulse.operators.nested import flatten
from fleetpulse.operators.outages import with_explained
from fleetpulse.operators.percentiles import percentile, rank_distinct_values
from fleetpulse.operators.problems import (
    PROBLEM_SLOTS,
    Rule,
    push_problems,
    without_problems,
)
from fleetpulse.operators.sequences import ORDINAL_COLUMN, RunningAggregate, Sequences
from fleetpulse.plans.faults.pairs import find_frequent_pairs
from fleetpulse.settings import DEFAULTS, MINUTE, Settings
from tests.support import assert_same_rows, frame


@pytest.fixture(scope="module")
def series(spark):
    """Return a skewed DataFrame in which key 0 holds half of the rows, all with the same timestamp."""
    rng = Random(3)
    rows = [(0, 5, n, rng.choice([None, 1, 2, 9])) for n in range(150)]
    rows += [
        (rng.randint(1, 30), rng.randrange(9), n, rng.choice([None, 3, 4]))
        for n in range(150, 300)
    ]
    return frame(spark, "key int, moment int, id int, value int", rows)


def test_ordinals_are_consecutive_in_sort_order(series):
    numbered_df = Sequences.by_order(series, ["key"], ["moment", "id"]).rows
    assert [
        row[ORDINAL_COLUMN]
        for row in numbered_df.orderBy("key", "moment", "id").collect()
    ] == list(range(300))


@pytest.mark.parametrize("block_size", [1, 2, 7, 1000])
def test_blocked_windows_match_full_partition_windows(series, block_size):
    def build_lag_lead_columns(window):
        return {
            "back": F.lag("value", 3).over(window),
            "ahead": F.lead("value", 2).over(window),
        }

    numbered_df = Sequences.by_order(series, ["key"], ["moment", "id"]).rows
    blocked = (
        Sequences(numbered_df, ["key"], ORDINAL_COLUMN, block_size)
        .nearby(build_lag_lead_columns, before=3, after=2)
        .running(
            total=RunningAggregate(F.sum, "value"),
            peak=RunningAggregate(F.max, "value", inclusive=False),
            low=RunningAggregate(F.min, "value", backward=True),
        )
    )
    key_window = Window.partitionBy("key").orderBy("moment", "id")
    expected_df = series.withColumns(
        {
            **build_lag_lead_columns(key_window),
            "total": F.zeroifnull(F.sum("value").over(key_window)),
            "peak": F.max("value").over(
                key_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            "low": F.min("value").over(
                key_window.rowsBetween(0, Window.unboundedFollowing)
            ),
        }
    )
    assert_same_rows(
        blocked.rows.select(expected_df.columns).collect(), expected_df.collect()
    )


@pytest.mark.parametrize("gap", [0, 3])
def test_merge_intervals_matches_sequential_sweep(spark, gap):
    rng = Random(gap)
    starts = [(rng.choice("aaab"), rng.randint(-400, 400)) for _ in range(250)]
    intervals = [
        (key, start, start + rng.choice([0] * 30 + [1, 2, 90]), 1)
        for key, start in starts
    ]
    expected = []
    for key, start, end, _ in sorted(intervals):
        if expected and expected[-1][0] == key and start <= expected[-1][2] + gap:
            expected[-1][2:] = max(end, expected[-1][2]), expected[-1][3] + 1
        else:
            expected.append([key, start, end, 1])
    df = frame(spark, "key string, start bigint, end bigint, parts int", intervals)
    assert_same_rows(
        merge_intervals(df, "key", gap, sums=["parts"]).collect(), expected
    )


def test_percentiles_are_exact_with_null_keys_and_values(series):
    df = series.selectExpr(
        "nullif(key, 0) AS key", "double(value * (id % 11)) AS value"
    )
    fractions = (0.0, 0.5, 0.9, 1.0)
    ranked_df = rank_distinct_values(df, ["key"], "value")
    actual_df = ranked_df.groupBy("key").agg(
        *(percentile("value", p) for p in fractions)
    )
    expected_df = df.groupBy("key").agg(*(F.percentile("value", p) for p in fractions))
    assert_same_rows(actual_df.collect(), expected_df.collect())


def test_connected_components_of_chain_star_and_pair_graphs(spark):
    edges = [(n, n + 1) for n in range(299)] + [(1000, n) for n in range(1001, 1100)]
    edges += [(2000, 2001), (2001, 2000), (3000, 3000)]
    labels_df = connected_components(frame(spark, "a int, b int", edges))
    components = (
        labels_df.groupBy("component")
        .agg(F.sort_array(F.collect_list("node")))
        .collect()
    )
    assert sorted(nodes for _, nodes in components) == [
        list(range(300)),
        list(range(1000, 1100)),
        [2000, 2001],
    ]
    assert all(label in nodes for label, nodes in components)


def test_solver_matches_numpy_or_raises_convergence_error(spark):
    matrix = np.array([[4.0, -1, 2], [-1, 3, 0], [2, 0, 5]])
    target = [1.0, -2.0, 7.0]
    equations_df = frame(
        spark,
        "unknown int, diagonal double, target double",
        zip(range(3), matrix.diagonal(), target),
    )
    entries = [
        (row, column, weight)
        for (row, column), weight in np.ndenumerate(matrix)
        if row != column
    ]
    off_diagonal_df = frame(spark, "unknown int, other int, weight double", entries)
    expected = enumerate(np.linalg.solve(matrix, target).tolist())
    assert_same_rows(
        solve_linear_system(equations_df, off_diagonal_df, 1e-12).collect(), expected
    )
    with pytest.raises(ConvergenceError):
        solve_linear_system(equations_df, off_diagonal_df, 1e-12, max_steps=1)


def test_salted_left_join_matches_left_join(spark):
    left_df = frame(
        spark,
        "key int, name string",
        [(1, "a"), (1, "b"), (2, "c"), (2, "d"), (3, "e")],
    )
    right_df = frame(
        spark,
        "key int, detail string",
        [(1, "x"), (1, "x"), (3, None), (4, "y"), (None, "z")],
    )
    assert_same_rows(
        salted_left_join(left_df, right_df, "key").collect(),
        left_df.join(right_df, "key", "left").collect(),
    )


@pytest.mark.parametrize("window", [1, 7])
def test_outage_explains_signals_within_outage_window(spark, window):
    outage_minutes = [-30, -14, 0, 1, 20, 41]
    outages_df = frame(
        spark,
        "facility_id bigint, minute bigint",
        [(1, minute) for minute in outage_minutes],
    )
    signals = product((1, 2), [*range(-50, 60), None], (True, False))
    fleet_df = frame(
        spark, "facility_id bigint, signal_minute bigint, silent boolean", signals
    )
    fleet_df = fleet_df.withColumn("position_id", F.monotonically_increasing_id())
    explained_df = with_explained(
        fleet_df, outages_df, Settings(outage_window=window * MINUTE)
    ).filter("explained")
    minutes_in_window = {
        minute + offset
        for minute in outage_minutes
        for offset in range(-window, window + 1)
    }
    expected = [(1, minute, True, True) for minute in minutes_in_window]
    assert_same_rows(explained_df.drop("position_id").collect(), expected)


@pytest.mark.parametrize("min_tickets", [1, 3])
def test_frequent_pairs_are_exact_for_tickets_with_many_diagnostics(spark, min_tickets):
    rng = Random(5)
    diagnostics = [f"d{n:02}" for n in range(60)]
    tickets = [
        diagnostics,
        diagnostics[:50],
        *(rng.sample(diagnostics[:12], rng.randint(1, 4)) for _ in range(30)),
    ]
    pair_counts = Counter(
        pair for ticket in tickets for pair in combinations(sorted(ticket), 2)
    )
    rows = [
        (ticket_id, diagnostic)
        for ticket_id, ticket in enumerate(tickets)
        for diagnostic in ticket
    ]
    pairs_df = find_frequent_pairs(
        frame(spark, "occurrence_id bigint, diagnostic string", rows), min_tickets
    )
    assert_same_rows(
        pairs_df.collect(),
        [(*pair, n) for pair, n in pair_counts.items() if n >= min_tickets],
    )


def test_problem_stack_keeps_latest_four_labels(spark):
    cases = {
        "": "Normal",
        "Desconectado A": "A",
        "A B": "B A",
        "A A": "A A",
        "A A B": "B A",
        "A B A": "A B A",
        "A Desconectado B": "B A",
        "A B C D E": "E D C B",
    }
    rules = [
        Rule(f"get(split(pushes, ' '), {index}) = '{label}'", label)
        for index in range(5)
        for label in ("Desconectado", *"ABCDE")
    ]
    df = without_problems(
        frame(spark, "pushes string", [(pushes,) for pushes in cases]), DEFAULTS.labels
    )
    rows = (
        push_problems(df, rules, DEFAULTS.labels)
        .select("pushes", *PROBLEM_SLOTS)
        .collect()
    )
    assert {pushes: " ".join(slots).rstrip() for pushes, *slots in rows} == cases


def test_rule_rejects_empty_label():
    with pytest.raises(ValueError, match="label"):
        Rule("silent", "")


def test_flatten_expands_nested_structs_and_preserves_arrays(spark):
    schema = "a struct<b: struct<`c.d`: struct<e: int>>, list: array<int>>"
    flat_df = flatten(
        frame(spark, schema, [({"b": {"c.d": {"e": 1}}, "list": []},), (None,)])
    )
    assert flat_df.columns == ["a_b_c.d_e", "a_list"]
    assert_same_rows(flat_df.collect(), [(1, []), (None, None)])


def test_flatten_rejects_column_name_collisions(spark):
    with pytest.raises(ValueError, match="a_b"):
        flatten(frame(spark, "a struct<b: int>, a_b int", []))
