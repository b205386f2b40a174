"""Searches over vectors against brute force.  All vectors are made up for the tests."""

import math

import numpy as np
import pytest

from anchorage.llm import hard_negatives, neighbours

SCHEMA = "id long, label int, vector array<double>, score string"  # `score` is also the name of a column inside the operators
NAN, INF = float("nan"), float("inf")


def made_up(n, width=6, groups=4):
    """Clustered vectors, some equal, and rows that take no part."""
    rnd = np.random.default_rng(3)
    centres = rnd.normal(size=(groups, width))
    rows = [(i, i % 5, (centres[i % groups] + 0.3 * rnd.normal(size=width)).tolist(), "x") for i in range(n)]
    rows += [(n + i, i % 5, rows[0][2], "x") for i in range(n // 3)]  # a third as many are alike
    rows += [rows[7], (2 * n, None, [1.0] * width, None), (2 * n + 1, 1, None, None), (2 * n + 2, 1, [1.0, None] + [0.0] * (width - 2), None),
             (2 * n + 3, 1, [NAN] * width, None), (2 * n + 4, 1, [INF] + [0.0] * (width - 1), None), (None, 1, [1.0] * width, None),
             (2 * n + 5, 2, [0.0] * width, None), (2 * n + 6, 2, [0.5], None), (2 * n + 7, 3, [], None)]
    return rows


def taking_part(rows, width=6):
    own = {(i, label, tuple(v) + (0.0,) * (width - len(v))) for i, label, v, _ in rows
           if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    return sorted(own, key=lambda r: r[0])


@pytest.fixture(scope="module")
def rows():
    return made_up(1500)


def test_hard_negatives_equal_brute_force(spark, rows, monkeypatch):
    monkeypatch.setattr(hard_negatives, "LEAF_ROWS", 16)
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 64)
    own = [r for r in taking_part(rows) if r[1] is not None]
    ids, labels = np.array([r[0] for r in own]), np.array([r[1] for r in own])
    x, expected = np.floor(256 * np.array([r[2] for r in own])).astype(int), set()
    for a in np.flatnonzero(ids % 50 == 0):
        scores = x @ x[a]
        order = [i for i in np.lexsort((ids, -scores)) if i != a]
        for p in [i for i in order if labels[i] == labels[a]][:5]:
            fit = [i for i in order if labels[i] != labels[a] and 50 * scores[p] <= 100 * scores[i] <= 95 * scores[p]][:3]
            expected |= {(ids[a], ids[p], k, ids[i], scores[p], scores[i]) for k, i in enumerate(fit, 1)}
    found = [tuple(r) for r in hard_negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA), "id % 50 = 0").collect()]
    assert len(found) == len(expected) and set(found) == expected


def test_tiles_hold_every_row_once():
    x = np.random.default_rng(0).normal(size=(1000, 3))
    x[:400] = 1
    leaves = hard_negatives.tiles(x, 30)
    assert sorted(np.concatenate(leaves)) == list(range(1000)) and max(map(len, leaves)) <= 30


@pytest.mark.parametrize("recall", [1.0, 0.95])
def test_neighbours_reach_the_wanted_recall(spark, rows, recall):
    own = [r for r in taking_part(rows) if any(r[2])]
    ids, x = np.array([r[0] for r in own]), np.array([r[2] for r in own])
    found = {}
    for r in neighbours.nearest_neighbours(spark.createDataFrame(rows, SCHEMA), "id % 10 = 0", recall=recall).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["id"], r["score"]))
    hits = total = 0
    for a in np.flatnonzero(ids % 10 == 0):
        distances = np.sqrt(((x - x[a])**2).sum(axis=1))
        true = [i for i in np.lexsort((ids, distances)) if i != a][:10]
        got = found[ids[a]]
        assert got == sorted(got, key=lambda m: (m[1], m[0])) and len(got) == 10
        assert all(score == distances[np.searchsorted(ids, i)] for i, score in got)
        hits, total = hits + len({i for i, _ in got} & set(ids[true])), total + 10
    assert hits >= (total if recall == 1 else 0.9 * total)


def test_leaves_are_visited_best_bin_first():
    x = np.random.default_rng(1).normal(size=(3000, 4))
    tree = neighbours.fitted_tree(x)
    count = tree.leaf.max() + 1
    order = neighbours.visited(tree, x[0], count)
    assert sorted(order) == list(range(count)) and order[:5] == neighbours.visited(tree, x[0], 5)
    assert set(neighbours.leaves_of(tree, x)) <= set(range(count)) and order[0] == neighbours.leaves_of(tree, x[:1])[0]


def test_empty_tables_and_few_rows(spark):
    for data in ([], [(0, 1, [1.0, 2.0], None)]):
        table = spark.createDataFrame(data, SCHEMA)
        assert hard_negatives.hard_negatives(table, "id % 50 = 0").count() == 0
        assert neighbours.nearest_neighbours(table, "id % 10 = 0").count() == 0
    pair = spark.createDataFrame([(0, 1, [1.0, 2.0], None), (1, 1, [1.0, 4.0], None)], SCHEMA)
    assert [tuple(r) for r in neighbours.nearest_neighbours(pair, "id = 0").collect()] == [(0, 1, 1, 2.0)]
