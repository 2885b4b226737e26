import random

import pytest

from tradelens.llm import components


def _plain(edges):
    reach = {}
    for a, b in edges:
        if a != b:
            group = reach.get(a, {a}) | reach.get(b, {b})
            for node in group:
                reach[node] = group
    return {(node, min(group)) for node, group in reach.items()}


@pytest.mark.parametrize("task_edges", [components.TASK_EDGES, 0])
def test_components_of_paths_stars_and_loops(spark, monkeypatch, task_edges):
    monkeypatch.setattr(components, "TASK_EDGES", task_edges)
    rng = random.Random(4)
    path = list(range(-20, 40))
    rng.shuffle(path)
    edges = [*zip(path, path[1:]), *[(100, i) for i in range(101, 160)], (7000, 7000), (8000, 8001), (8001, 8000), (8000, 8001)]
    edges += [(rng.randrange(200, 500), rng.randrange(200, 500)) for _ in range(120)]
    rng.shuffle(edges)
    found = components.connected_components(spark.createDataFrame(edges, "a long, b long").repartition(5)).collect()
    assert len(found) == len(_plain(edges)) and {tuple(r) for r in found} == _plain(edges)
    assert components.connected_components(spark.createDataFrame([], "a long, b long")).collect() == []
