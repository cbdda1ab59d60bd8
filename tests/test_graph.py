"""Test connected components and hop distances against a reference breadth-first search."""

import random
from collections import defaultdict

import pytest

from roadpulse.operators import graph
from roadpulse.queries import traffic
from tests.compare import assert_rows, fetch_sql_rows


def find_nearest_sources(edges, sources):
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    visited, frontier, hops = (
        {},
        {node: node for node in sources if node in neighbours},
        0,
    )
    while frontier:
        visited |= {node: (hops, source) for node, source in frontier.items()}
        candidates = [
            (source, neighbour)
            for node, source in frontier.items()
            for neighbour in neighbours[node]
        ]
        candidates.sort(reverse=True)
        frontier, hops = {
            node: source for source, node in candidates if node not in visited
        }, hops + 1
    return {node: visited.get(node, (None, None)) for node in neighbours}


def make_edge_case_graph(chain_length):
    """Return edges for a chain with shuffled IDs, a hub, random links and an isolated node."""
    rng = random.Random(3)
    chain = [f"c{i}" for i in rng.sample(range(chain_length), chain_length)]
    hub_edges = [("hub", f"s{i}") for i in range(300)]
    random_edges = [
        (f"r{rng.randrange(200)}", f"r{rng.randrange(200)}") for _ in range(150)
    ]
    return [
        *zip(chain, chain[1:]),
        *hub_edges,
        *random_edges,
        *random_edges,
        ("lone", "lone"),
    ]


def test_connected_components_when_graph_exceeds_edges_per_task(spark):
    edges = make_edge_case_graph(3000)
    expected = {}
    for node in sorted(find_nearest_sources(edges, [])):
        if node not in expected:
            members = [
                n
                for n, (hops, _) in find_nearest_sources(edges, [node]).items()
                if hops is not None
            ]
            expected |= dict.fromkeys(members, (node, len(members)))
    components_df = graph.connected_components(
        spark.createDataFrame(edges, "a string, b string"), edges_per_task=200
    )
    assert_rows(
        components_df.drop("ancestors"),
        [(node, *rest) for node, rest in expected.items()],
    )


@pytest.mark.parametrize(
    "chain_length, edges_per_task", [(5000, graph.EDGES_PER_TASK), (400, 150)]
)
def test_distances_within_and_across_regions(spark, chain_length, edges_per_task):
    edges = make_edge_case_graph(chain_length)
    sources = ["c1", "c2", "c3", "s7", "s5", "r1", "absent"]
    distances_df = graph.nearest_sources(
        spark.createDataFrame(edges, "a string, b string"),
        spark.createDataFrame([(node,) for node in sources], "node string"),
        edges_per_task,
    )
    assert_rows(
        distances_df,
        [(node, *rest) for node, rest in find_nearest_sources(edges, sources).items()],
    )


def test_hops_to_nearest_jam(spark, data_dir):
    links = [
        tuple(row.values())
        for row in fetch_sql_rows(data_dir, "SELECT a, b FROM links")
    ]
    jammed_sql = "SELECT monitor_id FROM cells QUALIFY jammed AND minute_ts = max(minute_ts) OVER ()"
    sources = [row["monitor_id"] for row in fetch_sql_rows(data_dir, jammed_sql)]
    assert sources
    expected = [
        (node, *rest) for node, rest in find_nearest_sources(links, sources).items()
    ]
    assert_rows(traffic.hops_to_nearest_jam(spark, data_dir), expected)


def test_connected_chain_is_partitioned_across_tasks(spark):
    chain_df = spark.range(600).selectExpr(
        "format_string('%04d', id) a", "format_string('%04d', id + 1) b"
    )
    region_sizes = [
        n
        for _, n in graph._assign_regions(chain_df, graph.EDGES_PER_TASK)
        .groupBy("region")
        .count()
        .collect()
    ]
    assert sum(region_sizes) == 600 and max(region_sizes) < 300
