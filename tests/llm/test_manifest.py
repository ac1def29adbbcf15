"""Manifests against a tree built node by node."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest
from meterflow.llm.manifest import verified_rows

COLUMNS = ["id", "name", "text"]
KIND = "id long, name string, text string, now string, place string, digest string"


def _digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def _leaf(*values) -> str:
    return _digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def _tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The top, and what stands beside each leaf's path."""
    paths, own = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, k in zip(paths, own):
            start = k - k % 8
            path.append(("".join(nodes[start:k]), "".join(nodes[k + 1 : start + 8])))
        own = [k // 8 for k in own]
        nodes = [_digest(*nodes[k : k + 8]) for k in range(0, len(nodes), 8)]
    return nodes[0], paths


def _expected(rows: list[tuple]) -> list[tuple]:
    branches = {}
    for row in rows:
        branches.setdefault(row[1], []).append((row[0], _leaf(*row[:3]), _leaf(*row[:2], row[3])))
    names = sorted(branches, key=lambda b: (b is not None, (b or "").encode()))
    trees = [_tree([leaf for _, leaf, _ in sorted(branches[b], key=lambda r: (r[0] is not None, r))]) for b in names]
    root, crown = _tree([top for top, _ in trees])
    out = []
    for name, (top, paths), above in zip(names, trees, crown):
        for (i, leaf, now), path in zip(sorted(branches[name], key=lambda r: (r[0] is not None, r)), paths):
            nodes = [now]
            for before, after in path + above:
                nodes.append(_digest(before, nodes[-1], after))
            proof = _digest(*(b + a for b, a in path + above))
            out.append((i, leaf, top, root, proof, nodes if now != leaf else [], nodes[-1], nodes[-1] == root))
    return out


@pytest.mark.parametrize("levels", [1, 2, 4])
def test_manifest_of_branches_of_all_sizes(spark, levels):
    rng = random.Random(levels)
    sizes = {None: 9, "": 1, "a": 8, "B": 65, "é": 530, "z": 0, "-": 2}
    names = [name for name, size in sizes.items() for _ in range(size)]
    rng.shuffle(names)
    rows = []
    for i, name in enumerate(names):
        text = rng.choice([None, "", "Text", "é" * 4000, f"row {i}"])
        rows.append((3 * i, name, text, text and rng.choice([text, text.lower()]), "x", "y"))
    documents = spark.createDataFrame(rows, KIND).repartition(7)
    result = verified_rows(documents, COLUMNS, "name", "id", {"text": "now"}, levels).collect()
    assert sorted(map(tuple, result)) == sorted(_expected(rows))


def test_equal_rows_and_rows_without_an_id(spark):
    rows = [(None, "a", "x", "x"), (1, "a", "x", "x"), (1, "a", "x", "x"), (1, "a", "b", "c"), (None, None, None, None)]
    documents = spark.createDataFrame([(*r, "", "") for r in rows], KIND)
    result = verified_rows(documents, COLUMNS, "name", "id", {"text": "now"}).collect()
    assert sorted(map(tuple, result), key=str) == sorted(_expected(rows), key=str)


def test_one_row_is_its_own_root(spark):
    (row,) = verified_rows(spark.createDataFrame([(5, "a", "x", "", "", "")], KIND), COLUMNS, "name", "id").collect()
    assert row.leaf == row.subroot == row.root == row.folded_root == _leaf(5, "a", "x")
    assert row.verified and row.version == [] and row.proof_sha256 == _digest()


def test_no_rows(spark):
    assert verified_rows(spark.createDataFrame([], KIND), COLUMNS, "name", "id").collect() == []
