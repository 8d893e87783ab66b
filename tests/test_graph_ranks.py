"""PageRank on a small made-up graph, against a dense solution."""

import numpy as np
import pytest

from reelstar.plans.graph import person_pagerank


def test_ranks_equal_a_dense_solution(spark):
    random = np.random.default_rng(7)
    edges = sorted({(int(m), int(p)) for m, p in zip(random.integers(0, 40, 150), random.zipf(1.6, 150) % 70)})
    edges += [(100, 500), (101, 500), (102, 501), (103, 502), (103, 503)]  # two people alone, and a pair apart from the rest
    people = sorted({p for _, p in edges})
    held = np.zeros((len(people), 104))
    for m, p in edges:
        held[people.index(p), m] = 1
    links = held @ held.T
    np.fill_diagonal(links, 0)
    total, n = links.sum(axis=1), len(people)
    spread = np.where(total > 0, links / np.where(total > 0, total, 1), 1 / n)
    expected = np.linalg.solve(np.eye(n) - 0.85 * spread, np.full(n, 0.15 / n))
    found = {r.person_id: r.score for r in person_pagerank(spark.createDataFrame(edges, "movie_id bigint, person_id bigint")).collect()}
    assert [found[p] for p in people] == pytest.approx(expected.tolist(), rel=1e-8)
    assert sum(found.values()) == pytest.approx(1)
    assert person_pagerank(spark.createDataFrame([], "movie_id bigint, person_id bigint")).count() == 0
