"""Influence and recommendations against plain versions on small graphs with odd edges."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest

from tidewater.operators import influence as module
from tidewater.operators.influence import InfluenceDidNotSettle, influence
from tidewater.operators.paths import two_step_paths
from tidewater.plans import network

from .oracle import assert_matches_sql


def _graph(seed: int) -> tuple[list[int], list[tuple[int, int]]]:
    """A graph with self-loops, parallel edges, a popular vertex, a long chain and ends."""
    rng = random.Random(seed)
    edges = [(rng.randrange(40), rng.randrange(40)) for _ in range(120)]
    edges += [(k, 7) for k in range(40)] + [(7, k) for k in range(0, 40, 3)] + edges[:15] + [(3, 3), (3, 3)]
    edges += [(k, k + 1) for k in range(100, 130)]
    return [*range(45), *range(100, 131)], edges


def _solution(ids, edges) -> dict[int, float]:
    place = {v: k for k, v in enumerate(ids)}
    outs = defaultdict(int)
    for a, _ in edges:
        outs[a] += 1
    passed = np.zeros((len(ids), len(ids)))
    for a, b in edges:
        passed[place[b], place[a]] += 0.85 / outs[a]
    return dict(zip(ids, np.linalg.solve(np.eye(len(ids)) - passed, np.full(len(ids), 0.15))))


@pytest.mark.parametrize("cell", [100_000, 4])
def test_influence_equals_the_solution(spark, cell):
    ids, edges = _graph(cell)
    got = influence(spark.createDataFrame([(i,) for i in ids], "id long"), spark.createDataFrame(edges, "src long, dst long"), cell=cell)
    found = {r.id: r.influence for r in got.collect()}
    want = _solution(ids, edges)
    assert found.keys() == want.keys()
    assert max(abs(found[i] / want[i] - 1) for i in ids) < 1e-3


def test_influence_of_a_graph_without_edges(spark):
    ids = spark.createDataFrame([(1,), (2,)], "id long")
    got = influence(ids, spark.createDataFrame([], "src long, dst long")).collect()
    assert {r.id: round(r.influence, 12) for r in got} == {1: 0.15, 2: 0.15}


def test_values_that_have_not_settled_are_an_error(spark):
    ids, edges = _graph(1)
    with pytest.raises(InfluenceDidNotSettle):
        influence(spark.createDataFrame([(i,) for i in ids], "id long"), spark.createDataFrame(edges, "src long, dst long"), max_rounds=module.ROUNDS_PER_WRITE)


@pytest.mark.parametrize("cell", [2000, 2])
def test_every_path_is_formed_once(spark, cell):
    links = sorted({e for e in _graph(3)[1] if e[0] != e[1]})
    got = two_step_paths(spark.createDataFrame(links, "src long, dst long"), cell=cell).collect()
    want = [(a, d) for a, b in links for c, d in links if b == c]
    assert sorted(map(tuple, got)) == sorted(want)


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_recommendations_match_sql(spark, request, which):
    tables = request.getfixturevalue(which)
    assert_matches_sql(network.follower_recommendations(spark, tables), network.FOLLOWER_RECOMMENDATIONS_SQL, tables)


def test_only_changes_that_matter_are_passed_on(spark):
    """Vertex 1 passes its change on to 2; that of 3 is too small and waits."""
    _, lists = module._targets(spark.createDataFrame([(1, 2), (3, 4)], "src long, dst long"), 10)
    rows = [(1, 1, 1, 1.0, 0.5, 0.0), (2, None, None, 1.0, 0.0, 0.0), (3, 1, 1, 1.0, 0.0, 1e-9), (4, None, None, 1.0, 0.0, 0.0)]
    state = spark.createDataFrame(rows, "id long, outs long, cells int, value double, due double, kept double")
    got = {r.id: (r.value, r.due, r.kept) for r in module._pass_on(state, lists, 1e-6, 0.85).collect()}
    assert got == {1: (1.0, 0.0, 0.0), 2: (1.425, 0.425, 0.0), 3: (1.0, 0.0, 1e-9), 4: (1.0, 0.0, 0.0)}
