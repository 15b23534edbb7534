import random
from itertools import pairwise

from staycourse.llm.components import EDGE_SCHEMA, find_connected_components
from staycourse.operators.frames import create_literal_df
from tests.llm.helpers import connected_components


def test_component_id_is_min_node_for_long_paths_stars_and_duplicate_edges(spark):
    nodes = random.Random(1).sample(range(-(10**12), 10**12), 900)
    path = list(pairwise(nodes[:300]))
    star = [(max(nodes[300:800]), n) for n in nodes[300:800]]
    edges = path + star + list(zip(nodes[800::2], nodes[801::2])) * 2
    actual = find_connected_components(
        create_literal_df(spark, [*edges, (None, nodes[0])], EDGE_SCHEMA)
    ).collect()
    expected = connected_components(nodes, edges)
    assert sorted(actual) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )
