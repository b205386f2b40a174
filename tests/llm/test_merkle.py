"""The manifest and its shared proofs against a plain tree built leaf by leaf.  All rows are made up for the tests."""

import zlib
from hashlib import sha256

import numpy as np
import pytest

from anchorage.llm import jobs, merkle

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, place int"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(row, more=0):
    values = [row[0], row[1], row[2], None if row[3] is None else row[3] + more, row[4]]
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def folded(nodes):
    """The root over ``nodes`` and, for each, the levels of (place in its pair, digests beside it)."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, k in zip(paths, at, strict=True):
            path.append((k % 2, nodes[k - k % 2:k - k % 2 + 2][:k % 2] + nodes[k + 1:k - k % 2 + 2]))
        at = [k // 2 for k in at]
        nodes = [digest(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0], paths


def climb(leaf, path):
    for place, beside in path:
        leaf = digest(*beside, leaf) if place else digest(leaf, *beside)
    return leaf


def expected(rows):
    groups = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf_of(r))):
        groups.setdefault(row[2], []).append(row)
    names = sorted(groups, key=lambda x: (x is not None, (x or "").encode()))
    trees = {n: folded([leaf_of(r) for r in groups[n]]) for n in names}
    root, tops = folded([trees[n][0] for n in names])
    out = []
    for name, top in zip(names, tops, strict=True):
        for row, path in zip(groups[name], trees[name][1], strict=True):
            path = path + top
            wrong = row[0] is not None and zlib.crc32(str(row[0]).encode()) % 7 == 0
            found = climb(leaf_of(row, int(wrong)), path)
            out.append((row[0], leaf_of(row), trees[name][0], root, digest(*(d for _, beside in path for d in beside)), found, found == root))
    return out


def order(rows):
    return sorted(rows, key=str)


@pytest.mark.parametrize("levels", [2, 10])
def test_proofs_equal_those_of_a_plain_tree(spark, tmp_path, monkeypatch, levels):
    monkeypatch.setattr(merkle, "LEVELS", levels)
    rows = [(3 * i - 40, "web", ["en", "de", "en", None, "é"][i % 5], i, f"text {i} ü", 7) for i in range(150)]
    rows += [(9000, None, "one", None, None, None), (9001, "", "", 0, "", 1), (None, "x", "en", 4, "nameless", 2),
             (5, "x", "en", 4, "again", 2), (5, "x", "en", 4, "again", 2), (7, "long", "de", 9, "z" * 300_000, 3)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    got = [tuple(r) for r in jobs.document_proofs(spark, str(tmp_path)).collect()]
    assert order(got) == order(expected(rows))
    assert {r[-1] for r in got} == {True, False}


def test_some_leaves_are_proved_with_nodes_that_they_lack(spark):
    rows = [(i, "a" if i < 37 else "b", digest(str(i)), None) for i in range(60)]
    tree = merkle.manifest(spark.createDataFrame(rows, "id long, name string, leaf string, claimed string"), "name", "id")
    some = merkle.proved(tree, tree.leaves.where("id in (0, 1, 36, 50)"), "id").collect()
    assert {r["id"] for r in some} == {0, 1, 36, 50} and {r["folded_root"] for r in some} == {tree.root}


def test_no_fewer_nodes_would_do():
    rnd = np.random.default_rng(1)
    for size in range(1, 40):
        places = set(rnd.integers(0, size, rnd.integers(1, size + 1)).tolist())
        own, missing, n, level = places, set(), size, 0
        while n > 1:  # a node is missing if its pair is needed and no own leaf lies under it
            missing |= {(level, p ^ 1) for p in own if p ^ 1 < n and p ^ 1 not in own}
            own, n, level = {p >> 1 for p in own}, (n + 1) // 2, level + 1
        found = merkle.missing_nodes(np.array(sorted(places)), size)
        assert set(found) == missing and len(found) == len(missing)


def test_an_empty_table_has_no_root(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert jobs.document_proofs(spark, str(tmp_path)).count() == 0
