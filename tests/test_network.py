"""Tests for the iterative analyses against brute-force Python references, and for time window boundaries."""

import random
from collections import Counter, defaultdict
from itertools import pairwise
from statistics import fmean

import pytest

from lateline import schemas
from lateline.network import knock_on, queries, segments, trips
from lateline.operators import graphs
from lateline.sql_text import get_query_sql
from tests.support.awkward import SILVER_ROWS
from tests.support.compare import assert_matches_sql, assert_same_rows, collect_tuples
from tests.support.rows import time_at, make_df, make_silver_df, silver_row, write_rows

MICROSECOND = 1 / 60e6
DATED_ROWS = [row for row in SILVER_ROWS if row["trip_id"] and row["ingested_at"]]


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def mean_by_key(pairs):
    return {key: fmean(values) for key, values in group_by_key(pairs).items()}


def journeys():
    """Return the latest (stop, delay) for each stop call, grouped by trip and date and ordered by stop sequence."""
    observations_by_call = group_by_key(
        ((row["trip_id"], row["ingested_at"].date(), row["stop_sequence"]), row)
        for row in DATED_ROWS
        if row["stop_id"] and (row["stop_sequence"] or 0) > 0
    )
    latest_by_call = {
        call_key: max(
            rows,
            key=lambda row: (row["ingested_at"], row["delay_seconds"], row["stop_id"]),
        )
        for call_key, rows in sorted(observations_by_call.items())
    }
    return group_by_key(
        (call_key[:2], (row["stop_id"], row["delay_seconds"]))
        for call_key, row in latest_by_call.items()
    ).values()


def reference_page_rank(weights, iterations):
    nodes = {node for edge in weights for node in edge}
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        contributions = Counter()
        for node in nodes:
            out_weights = Counter(
                {dst: weight for (src, dst), weight in weights.items() if src == node}
            ) or Counter(nodes)
            for target, weight in out_weights.items():
                contributions[target] += scores[node] * weight / out_weights.total()
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }
    return [
        (
            node,
            sum(weight for (_, dst), weight in weights.items() if dst == node),
            scores[node],
        )
        for node in nodes
    ]


def reference_nearest_origins(edges, origins):
    """Map each reachable node to (hops, nearest origin), using a separate breadth-first search per origin."""
    candidates = []
    for origin in origins:
        visited, frontier, hops = set(), {origin}, 0
        while frontier:
            candidates += [(node, (hops, origin)) for node in frontier]
            visited |= frontier
            frontier, hops = {
                dst for src, dst in edges if src in frontier
            } - visited, hops + 1
    return {
        node: min(node_candidates)
        for node, node_candidates in group_by_key(candidates).items()
    }


@pytest.fixture
def tiny_tasks(monkeypatch):
    """Lower the per-task edge limit so that nodes with more than two edges are treated as hubs."""
    monkeypatch.setattr(graphs, "_LINKS_PER_TASK", 2)


def test_salting_hubs_preserves_results(spark, tiny_tasks):
    weights = {
        edge: 1 + spoke for spoke in range(1, 7) for edge in ((0, spoke), (spoke, 9))
    } | {(20, 21): 1}
    rows = [(*edge, weight, 1) for edge, weight in weights.items()]
    edges_df = make_df(spark, "source int, target int, weight bigint, length int", rows)
    assert_same_rows(graphs.page_rank(edges_df, 2), reference_page_rank(weights, 2))
    expected = [
        (node, origin, hops)
        for node, (hops, origin) in reference_nearest_origins(weights, [0]).items()
    ]
    assert_same_rows(
        graphs.find_nearest_origins(edges_df, make_df(spark, "node int", [(0,)])),
        expected,
    )
    members = group_by_key(
        (component, node)
        for node, component in collect_tuples(graphs.connected_components(edges_df))
    )
    assert sorted(map(sorted, members.values())) == [[*range(7), 9], [20, 21]]


def test_stop_centrality(spark, awkward_dir):
    consecutive_calls = (pair for journey in journeys() for pair in pairwise(journey))
    weights = Counter(
        (src, dst)
        for (src, delay), (dst, _) in consecutive_calls
        if src != dst and delay > 60
    )
    assert_same_rows(
        queries.stop_centrality(spark, awkward_dir), reference_page_rank(weights, 20)
    )


def test_page_rank_handles_dangling_and_source_nodes(spark):
    weights = {("start", "a"): 1, ("a", "b"): 3, ("b", "a"): 1, ("a", "end"): 2}
    edges_df = make_df(
        spark,
        "source string, target string, weight bigint",
        [(*edge, weight) for edge, weight in weights.items()],
    )
    assert_same_rows(graphs.page_rank(edges_df, 3), reference_page_rank(weights, 3))


def test_downstream_reach(spark):
    mean_delays = mean_by_key(call for journey in journeys() for call in journey)
    edges = {
        (src, dst) for journey in journeys() for (src, _), (dst, _) in pairwise(journey)
    }
    nearest = reference_nearest_origins(
        edges, sorted(mean_delays, key=lambda stop: (-mean_delays[stop], stop))[:2]
    )
    downstream_df = segments.find_downstream_stops(
        make_silver_df(spark, SILVER_ROWS), worst=2
    )
    assert_same_rows(
        downstream_df,
        [
            (stop, origin, hops, mean_delays[stop])
            for stop, (hops, origin) in nearest.items()
        ],
    )


def test_nearest_origins_follows_directed_edges_through_cycles_and_long_chains(spark):
    edges = [*pairwise(range(24)), (23, 5), (40, 0), (30, 31), (31, 2), (31, 32)]
    origins = [30, 0, 99]
    edges_df = make_df(
        spark, "source int, target int, length int", [(*edge, 1) for edge in edges]
    )
    nearest_df = graphs.find_nearest_origins(
        edges_df, make_df(spark, "node int", list(zip(origins)))
    )
    expected = reference_nearest_origins(edges, origins)
    assert_same_rows(
        nearest_df, [(node, origin, hops) for node, (hops, origin) in expected.items()]
    )


def test_shorter_path_with_transfers_replaces_longer_direct_path(spark):
    long_route = [f"s{i:03}" for i in range(400)]
    shuttles = list(pairwise(["s000", *(f"x{i}" for i in range(7)), "s081"]))
    rows = [
        silver_row(
            600 if stop == "s000" else 0, trip=str(trip), stop=stop, sequence=sequence
        )
        for trip, stops in enumerate([long_route, *shuttles])
        for sequence, stop in enumerate(stops, start=1)
    ]
    downstream_df = segments.find_downstream_stops(
        make_silver_df(spark, rows), worst=1, min_calls=1
    )
    expected = reference_nearest_origins([*pairwise(long_route), *shuttles], ["s000"])
    assert_same_rows(
        downstream_df.select("stop_id", "hops"),
        [(stop, hops) for stop, (hops, _) in expected.items()],
    )


def test_connected_components_of_long_chain_hub_and_self_loop(spark):
    chain = random.Random(1).sample(range(500), 500)
    spokes = range(1001, 1300)
    edges = [*pairwise(chain), *((spoke, 1000) for spoke in spokes), (2000, 2000)]
    components_df = graphs.connected_components(
        make_df(spark, "source int, target int", edges)
    )
    members = group_by_key(
        (component, node) for node, component in collect_tuples(components_df)
    )
    assert sorted(map(sorted, members.values())) == [
        sorted(chain),
        [1000, *spokes],
        [2000],
    ]


def test_connected_components_of_random_graph(spark):
    rng = random.Random(2)
    edges = [(rng.randrange(400), rng.randrange(400)) for _ in range(220)]
    expected = []
    for edge in map(set, edges):
        overlapping = [nodes for nodes in expected if nodes & edge]
        expected = [nodes for nodes in expected if nodes not in overlapping] + [
            edge.union(*overlapping)
        ]
    components_df = graphs.connected_components(
        make_df(spark, "source int, target int", edges)
    )
    members = group_by_key(
        (component, node) for node, component in collect_tuples(components_df)
    )
    assert sorted(map(sorted, members.values())) == sorted(map(sorted, expected))


def test_route_hour_effects(spark, awkward_dir):
    rows = [
        (row["route_id"], f"{row['ingested_at']:%F %H}", row["delay_seconds"])
        for row in DATED_ROWS
    ]
    hour_effects = defaultdict(float)
    for _ in range(10):
        route_effects = mean_by_key(
            (route, delay - hour_effects[hour]) for route, hour, delay in rows
        )
        hour_effects = mean_by_key(
            (hour, delay - route_effects[route]) for route, hour, delay in rows
        )
    delays_by_route = group_by_key((route, delay) for route, _, delay in rows)
    expected = [
        (route, len(delays), fmean(delays), route_effects[route])
        for route, delays in delays_by_route.items()
    ]
    assert_same_rows(queries.route_hour_effects(spark, awkward_dir), expected)


def test_routes_are_paired_once_when_hub_spans_multiple_tasks(spark, tmp_path):
    rng = random.Random(5)
    rows = [
        silver_row(rng.randrange(600), time_at(60 * hour), route=str(n))
        for n in range(150)
        for hour in range(3)
    ]
    write_rows(tmp_path / "silver_observations.parquet", schemas.SILVER_SCHEMA, rows)
    query = queries.route_delay_correlation
    assert_matches_sql(query(spark, str(tmp_path)), get_query_sql(query), str(tmp_path))


def test_trip_run_splits_only_when_gap_exceeds_30_minutes(spark):
    rows = [
        silver_row(time=time_at(minutes))
        for minutes in (935, 965, 995, 1025 + MICROSECOND)
    ]
    runs_df = trips.sessionize_trip_runs(make_silver_df(spark, rows)).select(
        "first_seen", "polls"
    )
    assert_same_rows(runs_df, [(time_at(935), 3), (time_at(1025 + MICROSECOND), 1)])


def test_trip_run_first_and_last_delays_use_min_and_max_stop_sequence(spark):
    min_sequence, max_sequence = -(2**31), 2**31 - 1
    observations = [
        (min_sequence, -5),
        (min_sequence, 7),
        (0, 50),
        (None, 900),
        (max_sequence, -9),
        (max_sequence, -8),
    ]
    runs_df = trips.sessionize_trip_runs(
        make_silver_df(
            spark,
            [silver_row(delay, sequence=sequence) for sequence, delay in observations],
        )
    )
    assert collect_tuples(
        runs_df.select("first_delay_seconds", "last_delay_seconds", "max_delay_seconds")
    ) == [(7, -8, 900)]


def test_severe_delay_marks_other_trips_exposed_for_15_minutes(spark):
    offsets = {
        "same moment": 0,
        "just after": MICROSECOND,
        "at the limit": 15,
        "too late": 15 + MICROSECOND,
    }
    rows = [
        silver_row(901, time_at(7), trip="severe"),
        silver_row(0, time_at(8), trip="severe", sequence=2),
    ]
    rows += [
        silver_row(0, time_at(7 + offset), trip=name)
        for name, offset in offsets.items()
    ]
    exposed_df = knock_on.with_exposure(
        make_silver_df(spark, rows), knock_on.EXPOSURE_WINDOW
    ).filter("is_exposed")
    assert_same_rows(exposed_df.select("trip_id"), [("just after",), ("at the limit",)])
