"""Test the connected components operator."""

import random
from collections import defaultdict
from itertools import pairwise

from meterhouse import scratch
from meterhouse.operators.components import connected_components
from meterhouse.sources import files
from meterhouse.sources.literals import create_literal_table

CHAIN = [f"chain {number}" for number in random.Random(0).sample(range(300), 300)]
STAR = [f"star {number}" for number in range(200)]
RING = ["a", "b", "c"]


def test_chain_star_and_ring_form_separate_components(spark):
    edges = [*pairwise(CHAIN), *((leaf, STAR[0]) for leaf in STAR), *pairwise(RING * 3)]
    edges_df = create_literal_table(
        spark, [*edges, ("alone", "alone")], "a string, b string"
    )
    nodes_by_component = defaultdict(list)
    for node, component in connected_components(edges_df).collect():
        nodes_by_component[component].append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, [CHAIN, STAR, RING])
    )
    assert all(component in nodes for component, nodes in nodes_by_component.items())


def test_graph_without_edges_has_no_components(spark):
    assert (
        connected_components(
            create_literal_table(spark, [], "a bigint, b bigint")
        ).collect()
        == []
    )


def test_removes_intermediate_results_from_scratch_folder(spark, tmp_path, monkeypatch):
    # Other applications may be writing to the session's own scratch folder.
    monkeypatch.setattr(scratch, "shared_folder", lambda _: str(tmp_path))
    components_df = connected_components(
        create_literal_table(spark, list(pairwise(range(12))), "a int, b int")
    )
    assert components_df.select("component").distinct().count() == 1
    assert len(files.list_children(spark, str(tmp_path))) == 1
