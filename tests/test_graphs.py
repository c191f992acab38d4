"""Tests for shared-card and shared-email graph queries against Python references on small graphs."""

import random
from collections import defaultdict, deque
from statistics import mean

import pytest

from orderlake.queries import rings
from tests import exports
from tests.builders import NOON, at, message
from tests.comparison import assert_rows_equal


def make_customer_card_edges(chain_length: int) -> list[tuple]:
    """Build (customer, card) edges: a chain, high-degree nodes, a random subgraph and edge cases."""
    rng = random.Random(0)
    chain = [
        (f"chain{n + offset}", f"joint{n}")
        for n in range(chain_length)
        for offset in (0, 1)
    ]
    # Add branches and alternate paths. The midpoint is equidistant from the fraudsters at each end.
    chain += [
        (f"side{n}", f"joint{n + offset}")
        for n in range(0, chain_length, 3)
        for offset in (0, 1)
    ]
    chain += [(customer, "last") for customer in (f"chain{chain_length}", "Far")]
    hot_card_edges = [(f"v{n}", "voucher") for n in range(25)]
    hot_customer_edges = [
        ("guest", card) for card in ("voucher", *(f"own{n}" for n in range(15)))
    ]
    random_edges = [
        (f"t{rng.randrange(40)}", f"k{rng.randrange(40)}") for _ in range(45)
    ]
    edge_cases = [
        ("", ""),
        ("é", ""),
        ("Z", ""),
        ("voucher", "guest"),
        ("cash", None),
        (None, "joint0"),
    ]
    return (
        chain
        + hot_card_edges
        + hot_customer_edges
        + random_edges
        + edge_cases
        + chain[:3]
    )


FRAUDSTERS = {"chain0", "Far", "v3", "v17", "t5", "t20", "Z", "cash"}
# Erasure requests as (customer ID, email) pairs. The synthetic values reuse the graph's node IDs.
REQUESTS = [
    *(
        ("chain0", None),
        (None, " JOINT3 "),
        ("chain7", "joint0"),
        ("guest", "k1"),
        ("guest", None),
    ),
    *(
        ("voucher", None),
        ("unknown", "unknown"),
        (None, "unknown"),
        ("", ""),
        ("guest", None),
    ),
]


@pytest.fixture(params=["long chain", "at_scale"])
def links(request) -> list[tuple]:
    """Provide a chain too long for one iteration per hop, or a short one using large-scale plans."""
    if request.param == "long chain":
        return make_customer_card_edges(301)
    request.getfixturevalue("at_scale")
    return make_customer_card_edges(15)


@pytest.fixture
def export(spark, links, tmp_path) -> str:
    messages, reviews = [], []
    for i, (customer, card) in enumerate(links):
        order_id = f"o{i}"
        is_fraud = customer in FRAUDSTERS
        messages.append(
            message(order_id, customer_id=customer, card_id=card, customer_email=card)
        )
        # Add a stale order version and a superseded review, both of which must be ignored.
        messages.append(message(order_id, customer_email=None, updated_at=NOON))
        reviews += [
            (order_id, not is_fraud, at(days=1)),
            (order_id, is_fraud, at(days=2)),
        ]
    tables = {
        "order_messages": messages,
        "fraud_reviews": [(i, *review) for i, review in enumerate(reviews)],
        "erasure_requests": [
            (i, *identifiers, NOON) for i, identifiers in enumerate(REQUESTS)
        ],
    }
    return exports.write(tmp_path, tables)


def build_adjacency_list(edges) -> dict[tuple, set]:
    """Build a bipartite graph of nodes like ``("member", "guest")``, skipping edges with nulls."""
    graph = defaultdict(set)
    for member, hub in edges:
        if member is not None and hub is not None:
            graph["member", member].add(("hub", hub))
            graph["hub", hub].add(("member", member))
    return graph


def shortest_path_lengths(
    graph: dict, source: tuple, target_type: str = "member"
) -> dict[str, int]:
    """Return the BFS distance from ``source`` to each reachable node of ``target_type``."""
    distances, queue = {source: 0}, deque([source])
    while queue:
        node = queue.popleft()
        for neighbor in graph.get(node, set()) - distances.keys():
            distances[neighbor] = distances[node] + 1
            queue.append(neighbor)
    return {
        node_id: distance
        for (node_type, node_id), distance in distances.items()
        if node_type == target_type
    }


def test_fraud_rings_match_connected_components(spark, export, links):
    graph, expected = build_adjacency_list(links), []
    for node in graph:
        if node[0] == "member":
            customers = shortest_path_lengths(graph, node)
            cards = shortest_path_lengths(graph, node, "hub")
            expected.append((node[1], min(customers), len(customers), len(cards)))
    assert_rows_equal(rings.fraud_ring_components(spark, export), expected)


def test_exposure_hops_match_distance_to_nearest_fraudster(spark, export, links):
    candidates_by_customer = defaultdict(list)
    for source in FRAUDSTERS:
        for customer, distance in shortest_path_lengths(
            build_adjacency_list(links), ("member", source)
        ).items():
            candidates_by_customer[customer].append((distance // 2, source))
    expected = [
        (customer, *min(candidates))
        for customer, candidates in candidates_by_customer.items()
    ]
    assert_rows_equal(rings.fraud_exposure_hops(spark, export), expected)


def test_risk_propagation_matches_reference_after_ten_iterations(spark, export, links):
    graph = build_adjacency_list(links)
    initial_risk = {
        node: float(node[1] in FRAUDSTERS) for node in graph if node[0] == "member"
    }
    risk = initial_risk
    for _ in range(10):
        card_risk = {
            node: mean(map(risk.get, graph[node])) for node in graph if node[0] == "hub"
        }
        risk = {
            node: (initial_risk[node] + mean(map(card_risk.get, graph[node]))) / 2
            for node in initial_risk
        }

    actual = rings.fraud_risk_propagation(spark, export).collect()
    assert len(actual) == len(risk)
    scores = {("member", row.customer_id): row.risk for row in actual}
    assert scores == pytest.approx(risk, abs=1e-12)
    assert all(row.confirmed == (row.customer_id in FRAUDSTERS) for row in actual)
