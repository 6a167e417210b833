"""Tests for strongly connected components (SCCs) and Shapley values against reference implementations."""

import random
from itertools import permutations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tapewatch import settings
from tapewatch.jobs.wash import report_wash_trading
from tapewatch.kernels.cycles import strongly_connected_components
from tapewatch.operators import components, wash
from tapewatch.operators.components import (
    find_components_through_edges,
    find_strongly_connected_components,
)
from tapewatch.sources.tables import TRADES
from tests.support.folders import (
    assert_rows_equal,
    read_json_records,
    limits,
    select_columns,
    collect_rows,
)


def reference_scc_labels(edges, num_vertices):
    reachable = np.eye(num_vertices, dtype=bool)
    for source, target in edges:
        reachable[source, target] = True
    for intermediate in range(num_vertices):
        reachable |= np.outer(reachable[:, intermediate], reachable[intermediate])
    return (reachable & reachable.T).argmax(axis=1).tolist()


@given(st.lists(st.tuples(st.integers(0, 11), st.integers(0, 11)), max_size=30))
def test_scc_kernel_matches_reference(edges):
    sources, targets = np.array(edges, np.int64).reshape(-1, 2).T
    assert strongly_connected_components(
        sources, targets, 12
    ).tolist() == reference_scc_labels(edges, 12)


def test_scc_kernel_handles_long_cycle():
    sources = np.arange(50_000)
    assert not strongly_connected_components(
        sources, np.roll(sources, 1), len(sources)
    ).any()


@pytest.mark.parametrize("task_edges", [8, 10_000])
def test_distributed_scc_matches_reference(spark, task_edges):
    rng = random.Random(3)
    edges = {(rng.randrange(120), rng.randrange(120)) for _ in range(170)}
    edges |= (
        {(n, n + 1) for n in range(119, 299)}
        | {(199, 120)}
        | {(n + 3, n) for n in range(200, 296, 5)}
    )
    roots = reference_scc_labels(edges, 300)
    with limits(spark, {settings.MAX_EDGES_PER_TASK: task_edges}):
        actual = find_strongly_connected_components(
            spark.createDataFrame(sorted(edges), "src bigint, dst bigint")
        ).collect()
    assert sorted(actual) == [
        (vertex, root) for vertex, root in enumerate(roots) if roots.count(root) > 1
    ]


def test_hub_component_is_not_solved_in_single_task(spark, monkeypatch):
    original_solve = components._solve_small_pieces
    edge_counts = []

    def record_edge_count(edges_df, scope):
        edge_counts.append(edges_df.count())
        return original_solve(edges_df, scope)

    monkeypatch.setattr(components, "_solve_small_pieces", record_edge_count)
    star = [pair for account in range(200) for pair in ((account, 500), (500, account))]
    edges_df = spark.createDataFrame(
        [*star, (500, 600), (600, 601), (601, 600)], "src bigint, dst bigint"
    )
    assert find_strongly_connected_components(edges_df).groupBy("root").count().orderBy(
        "root"
    ).collect() == [(0, 201), (600, 2)]
    assert edge_counts == [2]


@pytest.mark.parametrize("length", [2, 5, 6, 7, 30, 31])
def test_cycle_forms_one_component_regardless_of_length(spark, length):
    cycle = [(n, (n + 1) % length) for n in range(length)]
    upstream = [(100, 101), (101, 100), (101, 0)]
    downstream = [(0, 200), (200, 201), (201, 200)]
    actual = find_strongly_connected_components(
        spark.createDataFrame(
            [*cycle, *upstream, *downstream], "src bigint, dst bigint"
        )
    ).collect()
    assert sorted(actual) == [
        *((n, 0) for n in range(length)),
        (100, 100),
        (101, 100),
        (200, 200),
        (201, 200),
    ]


def test_long_path_from_hub_takes_one_pass_without_splitting_by_label(
    spark, monkeypatch
):
    original_expand, hops = components._ahead, []
    monkeypatch.setattr(
        components, "_ahead", lambda *args: hops.append(1) or original_expand(*args)
    )
    monkeypatch.setattr(
        components,
        "_solve_large_pieces",
        lambda *_: pytest.fail("the search was given up"),
    )
    star = [pair for account in range(1, 20) for pair in ((account, 0), (0, account))]
    long_cycle = [(0, 100), *((n, n + 1) for n in range(100, 160)), (160, 0)]
    outgoing_path = [(130, 200), *((n, n + 1) for n in range(200, 250)), (250, 249)]
    actual = find_strongly_connected_components(
        spark.createDataFrame(
            [*star, *long_cycle, *outgoing_path], "src bigint, dst bigint"
        )
    ).collect()
    assert sorted(actual) == [
        *((n, 0) for n in (*range(20), *range(100, 161))),
        (249, 249),
        (250, 249),
    ]
    assert len(hops) == components._HOPS_PER_PASS


def test_each_search_pass_reads_only_remaining_arcs(spark, monkeypatch):
    original_spread = components._spread
    arc_counts = []
    monkeypatch.setattr(
        components,
        "_spread",
        lambda arcs_df, *args: arc_counts.append(arcs_df.count())
        or original_spread(arcs_df, *args),
    )
    star = [pair for account in range(1, 50) for pair in ((account, 0), (0, account))]
    long_cycle = [(0, 100), *((n, n + 1) for n in range(100, 109)), (109, 0)]
    with limits(spark, {settings.MAX_EDGES_PER_TASK: 2}):
        actual = find_strongly_connected_components(
            spark.createDataFrame([*star, *long_cycle], "src bigint, dst bigint")
        ).collect()
    assert sorted(actual) == [(n, 0) for n in (*range(50), *range(100, 110))]
    assert arc_counts == [2 * (98 + 11), 2 * 7, 2 * 4]


def test_vertex_is_expanded_once_per_direction(spark, monkeypatch):
    original_expand, expanded = components._ahead, []

    def record_frontier(arcs_df, frontier_df, scope):
        expanded.extend(frontier_df.select("forward", "vertex").collect())
        return original_expand(arcs_df, frontier_df, scope)

    monkeypatch.setattr(components, "_ahead", record_frontier)
    edges = [
        pair
        for n in range(1, 30)
        for pair in ((0, n), (n, 0), (n, n + 100), (n + 100, 0))
    ]
    assert (
        find_strongly_connected_components(
            spark.createDataFrame(edges, "src bigint, dst bigint")
        ).count()
        == 59
    )
    assert len(expanded) == len(set(expanded)) == 2 * 59


def test_disjoint_cycles_without_hub_are_distributed_across_tasks(spark, monkeypatch):
    original_solve = components._solve_small_pieces
    bucket_sizes = []

    def record_bucket_sizes(edges_df, scope):
        bucket_sizes.extend(
            size
            for _, size in edges_df.groupBy(F.pmod("piece", F.lit(8))).count().collect()
        )
        return original_solve(edges_df, scope)

    monkeypatch.setattr(components, "_solve_small_pieces", record_bucket_sizes)
    cycles_df = spark.range(30_000).selectExpr(
        "id as src", "id - id % 6 + (id + 1) % 6 as dst"
    )
    assert (
        find_strongly_connected_components(cycles_df)
        .filter("root = vertex - vertex % 6")
        .count()
        == 30_000
    )
    assert len(bucket_sizes) == 8 and max(bucket_sizes) < 30_000 / 6


def test_single_search_finds_hub_components_in_all_large_scopes(spark):
    star = [pair for account in range(1, 12) for pair in ((account, 50), (50, account))]
    edges = [
        (symbol, *pair)
        for symbol in "abc"
        for pair in [*star[2 * "abc".index(symbol) :], (70, 71), (71, 70)]
    ]
    with limits(spark, {settings.MAX_EDGES_PER_TASK: 8}):
        components_df = find_strongly_connected_components(
            spark.createDataFrame(edges, "symbol string, src bigint, dst bigint"),
            ["symbol"],
        )
    sizes = sorted(components_df.groupBy("symbol", "root").count().collect())
    assert sizes == [
        ("a", 1, 12),
        ("a", 70, 2),
        ("b", 2, 11),
        ("b", 70, 2),
        ("c", 3, 10),
        ("c", 70, 2),
    ]


def test_incremental_search_finds_cycles_created_by_new_edges(spark):
    rng = random.Random(8)
    dag_edges = {tuple(sorted(rng.sample(range(80), 2))) for _ in range(200)}
    new_edges = [(60, 20), (79, 70), (5, 1), (30, 30), (12, 77)]
    roots = reference_scc_labels([*dag_edges, *new_edges], 80)
    all_edges, new_edges = (
        spark.createDataFrame(sorted(edges), "src bigint, dst bigint")
        for edges in ({*dag_edges, *new_edges}, new_edges)
    )
    expected = [
        (vertex, root) for vertex, root in enumerate(roots) if roots.count(root) > 1
    ]
    assert (
        sorted(find_components_through_edges(all_edges, new_edges).collect())
        == expected
        != []
    )


def test_highest_degree_vertex_is_excluded_when_not_on_cycle(spark):
    two_cycles = [(n, n ^ 1) for n in range(8)]
    hub_edges = [(0, 9), (2, 9), (9, 4), (9, 6)]
    actual = find_strongly_connected_components(
        spark.createDataFrame([*two_cycles, *hub_edges], "src bigint, dst bigint")
    ).collect()
    assert sorted(actual) == [(n, n & ~1) for n in range(8)]


@pytest.mark.parametrize(
    "edges", [[], [("a", "a")], [("a", "b"), ("b", "c"), ("c", "d")]]
)
def test_graph_without_multi_vertex_cycles_has_no_components(spark, edges):
    assert (
        find_strongly_connected_components(
            spark.createDataFrame(edges, "src string, dst string")
        ).collect()
        == []
    )


def test_shapley_values_equal_mean_marginal_contribution(spark):
    edges = [
        ("a", "b", 100),
        ("b", "boss", 150),
        ("boss", "a", 200),
        ("c", "boss", 300),
        ("boss", "c", 250),
        ("a", "a", 7),
    ]
    orderings = list(permutations(["a", "b", "c", "boss"]))

    def compute_coalition_value(members):
        return sum(
            volume
            for buyer, seller, volume in edges
            if buyer in members and seller in members
        )

    def compute_shapley_value(account):
        positions = ((order, order.index(account)) for order in orderings)
        return sum(
            compute_coalition_value(order[: position + 1])
            - compute_coalition_value(order[:position])
            for order, position in positions
        ) / len(orderings)

    rows = [(*edge, 1) for edge in [*edges, ("c", "outsider", 900)]]
    shares_df = wash.member_shares(
        spark.createDataFrame(
            rows, "buyer string, seller string, volume long, trade_count long"
        )
    )
    assert {row.account: row.shapley_value for row in shares_df.collect()} == {
        name: compute_shapley_value(name) for name in orderings[0]
    }
    assert wash.summarize_communities(shares_df).collect() == [
        ("a", 4, 1007, 6, "boss", 450.0)
    ]


def test_wash_trading_job_writes_report_files(spark, made_up, tmp_path):
    with limits(spark, {settings.PAGE_ITEMS: 10}):
        members = collect_rows(
            report_wash_trading(spark, TRADES.path(made_up.path), str(tmp_path))
        )

    pages = read_json_records(tmp_path / "communities.json")
    written_members = [
        {"account": account, "community_id": page["community_id"]}
        for page in pages
        for account in page["accounts"]
    ]
    assert_rows_equal(
        written_members, select_columns(members, "account", "community_id"), "account"
    )
    assert [page["community_rank"] for page in pages] == sorted(
        page["community_rank"] for page in pages
    )
    assert all(
        page["is_suspect_group"] == (page["community_rank"] == 1) for page in pages
    )
    assert_rows_equal(
        read_json_records(tmp_path / "shapley_values.json"), members, "account"
    )
    assert spark.read.csv(f"{tmp_path}/shapley_values.csv", header=True).count() == len(
        members
    )

    trades = made_up.table("trades")
    distinct_count = len({trade["trade_id"] for trade in trades})
    expected_counts = {
        "used": distinct_count - 2,
        "skipped": 2,
        "repeated": len(trades) - distinct_count,
    }
    assert read_json_records(tmp_path / "trade_counts.json") == [expected_counts]
