"""The manifest equals a plain recursive tree, on groups of one row to several blocks and on odd rows."""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from devicelens.llm import merkle

FIELDS = ["doc_id", "source", "text"]
SHAPE = "doc_id long, source string, text string, size int, tree string"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def row_digest(row):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def prove(leaves):
    """(root, each leaf's other digests in order) of a list of digests."""
    proofs, groups, nodes = [[] for _ in leaves], [[i] for i in range(len(leaves))], list(leaves)
    while len(nodes) > 1:
        for i, group in enumerate(groups):
            run = range(i - i % 3, min(i - i % 3 + 3, len(nodes)))
            for leaf in group:
                proofs[leaf] += [nodes[j] for j in run if j != i]
        groups = [sum(groups[i:i + 3], []) for i in range(0, len(nodes), 3)]
        nodes = [digest(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0], proofs


def manifest(rows):
    groups = defaultdict(list)
    for row in rows:
        groups[row[1]].append(((row[0] is not None, row[0] or 0), row_digest(row[:3]), row[0]))
    trees = [(sorted(groups[g]), *prove([r[1] for r in sorted(groups[g])]))
             for g in sorted(groups, key=lambda g: (g is not None, (g or "").encode()))]
    root, above = prove([t[1] for t in trees])
    return sorted((str(key), leaf, subroot, root, digest(*proof, *upper), root)
                  for (leaves, subroot, proofs), upper in zip(trees, above) for (_, leaf, key), proof in zip(leaves, proofs))


@pytest.mark.parametrize("levels", [1, 2, 6])
def test_equals_a_recursive_tree(spark, monkeypatch, levels):
    """Small blocks make the rows of a few hundred leaves pass several rounds."""
    monkeypatch.setattr(merkle, "LEVELS", levels)
    monkeypatch.setattr(merkle, "BLOCK", 3 ** levels)
    sizes = {"a": 1, "b": 2, "é": 3, "Z": 4, None: 28 if levels < 6 else 750, "": 10}
    rows = [(i * 7 - 20, g, f"text\n{i} é" * (i % 3), 1, "x") for g, n in sizes.items() for i in range(n)]
    rows += [(5, "b", None, 1, "x"), (5, "b", None, 1, "x"), (None, "b", "no key", 1, None)]
    found = merkle.build_manifest(spark.createDataFrame(rows, SHAPE), FIELDS, "doc_id", "source", keep=["size", "tree"])
    assert found.columns == ["doc_id", "leaf", "subroot", "root", "proof", "size", "tree"]
    got = found.select(F.col("doc_id").cast("string"), "leaf", "subroot", "root", merkle.proof_digest("proof"),
                       merkle.folded_root("leaf", "proof")).collect()
    assert sorted((str(r[0]), *r[1:]) for r in got) == manifest(rows)


def test_one_row_and_no_rows(spark):
    table = spark.createDataFrame([(1, None, "only", 1, "x")], SHAPE)
    row = merkle.build_manifest(table, FIELDS, "doc_id", "source").first()
    assert row["leaf"] == row["subroot"] == row["root"] == row_digest((1, None, "only")) and row["proof"] == []
    assert merkle.build_manifest(table.limit(0), FIELDS, "doc_id", "source").count() == 0


def test_a_changed_row_does_not_fit_its_proof(spark):
    rows = [(i, "s", f"text {i}", 0, "x") for i in range(5)]
    found = merkle.build_manifest(spark.createDataFrame(rows, SHAPE), FIELDS, "doc_id", "source")
    changed = merkle.row_digest("doc_id", F.lit("s"), F.concat(F.lit("text "), "doc_id", F.when(F.col("doc_id") == 3, "!").otherwise("")))
    wrong = found.where(merkle.folded_root(changed, "proof") != F.col("root")).collect()
    assert [r["doc_id"] for r in wrong] == [3]
