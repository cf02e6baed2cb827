import random
from itertools import pairwise

from shelfrank.operators.graphs import connected_components, shortest_depths
from tests.support import rows


def test_connected_components_labels_long_chains_with_min_id_in_any_order(spark):
    nodes = random.Random(2).sample(range(-500, 500), 600)
    chains = [nodes[:400], sorted(nodes[400:598]), nodes[598:]]
    edges = [(max(pair), min(pair)) for chain in chains for pair in pairwise(chain)]
    actual = connected_components(
        spark.createDataFrame(
            [*edges, *edges[:9], (777, 777)], "high BIGINT, low BIGINT"
        )
    )
    assert rows(actual) == sorted(
        (node, min(chain)) for chain in chains for node in chain if node != min(chain)
    )


def test_shortest_depths_is_unbounded_and_ignores_cycles_and_longer_paths(spark):
    edges = [*pairwise(range(13)), (0, 2), (12, 0), (5, 5), (5, 6), (99, 0)]
    start_nodes = spark.createDataFrame([(0,), (0,), (50,)], "node BIGINT")
    actual = shortest_depths(
        spark.createDataFrame(edges, "source BIGINT, target BIGINT"), start_nodes
    )
    assert rows(actual) == [
        (0, 1),
        (1, 2),
        *[(node, node) for node in range(2, 13)],
        (50, 1),
    ]
