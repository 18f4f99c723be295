"""Test connected components and shortest distances against a breadth-first search in Python."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import pairwise
from unittest.mock import patch

import pytest

from recoup.operators import graph
from tests.support.comparing import index_by_key
from tests.support.tables import create_df

CHAIN_LENGTH = 600


def path(prefix: str, length: int) -> list[tuple[str, str]]:
    return list(pairwise(f"{prefix}{number}" for number in range(length)))


_rng = random.Random(0)
EDGES = [
    *path("chain", CHAIN_LENGTH),
    *path("ring", 9),
    ("ring8", "ring0"),
    *path("unreached", 6),
    ("unreached5", "unreached0"),
    *[("hub", f"spoke{number}") for number in range(200)],
    *path("lasso", 5),
    ("hub", "lasso0"),
    ("lasso4", "hub"),
    *[(f"web{_rng.randrange(60)}", f"web{_rng.randrange(60)}") for _ in range(70)],
    ("chain1", "chain0"),
    ("loop", "loop"),
    ("hub", None),
    (None, None),
]
SOURCES = [
    "chain0",
    "chain0",
    "chain100",
    "ring3",
    "spoke7",
    "spoke10",
    "web1",
    "web2",
    "alone",
]


def search(edges, sources) -> dict[str, tuple[int, str]]:
    neighbours = defaultdict(set)
    for src, dst in filter(all, edges):
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    nearest, frontier, hops = {}, {source: source for source in sources}, 0
    while frontier:
        nearest |= {node: (hops, source) for node, source in frontier.items()}
        candidates = [
            (dst, source)
            for node, source in frontier.items()
            for dst in neighbours[node]
        ]
        frontier = {
            dst: source
            for dst, source in sorted(candidates)[::-1]
            if dst not in nearest
        }
        hops += 1
    return nearest


@pytest.fixture
def stored_tables():
    """Spy on `materialize` to count scratch tables. The operator writes a few per iteration."""
    with patch.object(graph, "materialize", wraps=graph.materialize) as materialize_spy:
        yield materialize_spy


def test_connected_components_converges_quickly_on_long_chains(spark, stored_tables):
    result = graph.connected_components(create_df(spark, "a string, b string", EDGES))
    nodes_by_component = defaultdict(set)
    for node, component in index_by_key(result, "node", "component").items():
        nodes_by_component[component].add(node)
    connected_nodes = {
        endpoint
        for edge in EDGES
        if all(edge) and edge[0] != edge[1]
        for endpoint in edge
    }
    assert set().union(*nodes_by_component.values()) == connected_nodes
    assert all(
        nodes == search(EDGES, [root]).keys()
        for root, nodes in nodes_by_component.items()
    )
    assert stored_tables.call_count < 30


def test_nearest_sources_converges_quickly_on_long_chains(spark, stored_tables):
    sources_df = create_df(spark, "s string", list(zip([*SOURCES, None])))
    result = graph.nearest_sources(
        create_df(spark, "a string, b string", EDGES), sources_df
    )
    assert index_by_key(result, "node", "hops", "source") == search(EDGES, SOURCES)
    assert stored_tables.call_count < 30


def test_nearest_sources_converges_quickly_on_chains_with_branches(
    spark, stored_tables
):
    leaf_edges = [(f"comb{number}", f"tooth{number}") for number in range(0, 200, 2)]
    shortcut_edges = [
        ("comb20", "bypass"),
        ("bypass", "comb30"),
        ("comb150", "comb152"),
    ]
    edges = [*path("comb", 200), *leaf_edges, *shortcut_edges]
    sources = ["tooth0", "tooth60"]
    result = graph.nearest_sources(
        create_df(spark, "a string, b string", edges),
        create_df(spark, "s string", list(zip(sources))),
    )
    assert index_by_key(result, "node", "hops", "source") == search(edges, sources)
    assert stored_tables.call_count < 30


@pytest.mark.parametrize(("width", "length"), [(2, 24), (7, 7)], ids=["ladder", "grid"])
def test_grid_is_traversed_once_and_each_iteration_writes_only_its_frontier(
    spark, width, length
):
    row_paths = [path(f"{row}/", length) for row in range(width)]
    vertical_edges = [
        (f"{row - 1}/{n}", f"{row}/{n}")
        for row in range(1, width)
        for n in range(length)
    ]
    edges = [*(edge for row_path in row_paths for edge in row_path), *vertical_edges]
    with patch.object(graph, "_Wave", wraps=graph._Wave) as frontier_spy:
        result = graph.nearest_sources(
            create_df(spark, "a string, b string", edges),
            create_df(spark, "s string", [("0/0",)]),
        )
    assert index_by_key(result, "node", "hops", "source") == search(edges, ["0/0"])
    assert frontier_spy.call_count < width + length
    assert (
        sum(call.args[0].count() for call in frontier_spy.call_args_list)
        <= width * length
    )
